"""Near-duplicate documents by the similarity of their sets of word shingles.

A document's signature comes from one permutation: its shingle hashes fall into
bins, and each bin keeps its smallest one.  An empty bin borrows from a bin that
random probes of its own find (optimal densification), so short documents are
comparable too.  Signatures are cut into bands; documents that agree on a whole
band share a bucket.

In a bucket every document is first compared with one centre only, a star, which
keeps the number of pairs in proportion to the documents.  That settles a bucket
whose documents all hang together.  In the others, documents may still resemble
each other but not the centre: in these, the documents outside the largest group
are compared with all others, in blocks.
Every link is confirmed on the full sets.

At the similarity of 0.85 two documents share no bucket in about one of 100
million cases (1 - 0.85^5)^32; at higher ones still less often.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.llm.exact_dedup import FILTER_BITS, bitmaps, is_set
from strata.llm.hot_groups import join_groups
from strata.session import checkpoint_dir

SHINGLE_WORDS = 3
#: Least similarity of linked documents in percent: shared shingles of all shingles.
SIMILARITY = 85
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
#: Documents of a bucket compared at once.
BLOCK = 256
#: Distinct shingles counted at once when blocks are compared.
COLUMNS = 8192

_random = np.random.default_rng(42)
#: Odd multipliers that make one number of the words' places in a shingle, or of a band's rows.
FACTORS = _random.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
#: For each bin, the order in which it looks for one to borrow from.
PROBES = np.argsort(_random.random((BINS, BINS)), axis=1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Numbers of 64 bits, each turned into another such that all bits depend on all."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, shingle: int = SHINGLE_WORDS) -> np.ndarray:
    """Hashes of a text's distinct shingles in ascending order; a text of fewer words is one shingle, none has none."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    width = min(shingle, len(words))
    n = len(words) - width + 1 if words else 0
    total = np.zeros(n, dtype=np.uint64)
    for i in range(width):
        total += hashes[i:i + n] * FACTORS[i]
    return np.unique(mixed(total))


def band_keys(hashes: np.ndarray) -> np.ndarray:
    """One number for each band of the signature of a set that is not empty."""
    # Bins follow the order of the hashes, so the first hash in a bin is its smallest.
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    first = np.searchsorted(bins, np.arange(BINS))
    full = bins[np.minimum(first, len(bins) - 1)] == np.arange(BINS)
    empty = np.flatnonzero(~full)
    probes = PROBES[empty]
    first[empty] = first[probes[np.arange(len(empty)), full[probes].argmax(axis=1)]]
    rows = hashes[first].reshape(BANDS, ROWS) * FACTORS[:ROWS]
    return mixed(rows.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py()) for t in batch.column(1)]
        keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
        digests = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(digests, pa.binary()), pa.array(map(len, sets), pa.int64()), pa.array(keys, pa.list_(pa.int64()))],
            ["row", "digest", "n_shingles", "keys"])


def _hash(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(0, len(batch), 256):
            sets = [s for t in batch.column(0).slice(i, 256) if len(s := shingle_set(t.as_py()))]
            digests = pa.array([xxhash.xxh3_128_digest(s.tobytes()) for s in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([digests, pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64()))], ["digest", "hashes"])


def similar(shared: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` are similar enough to be linked."""
    return 100 * shared >= SIMILARITY * (a + b - shared)


def _sets(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists of a column, and where each list starts and the last one ends."""
    return column.flatten().to_numpy(), np.asarray(column.offsets) - column.offsets[0].as_py()


def _compare_with_centre(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the first row of each star, its centre, and the others; the rows of a star follow each other."""
    star, centre, hashes = None, None, None
    for batch in batches:
        stars, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        values, cuts = _sets(batch.column(2))
        found = []
        starts = np.flatnonzero(np.diff(stars, prepend=stars[:1] - 1)) if len(stars) else []
        for a, b in zip(starts, [*starts[1:], len(stars)]):
            if stars[a] != star:
                star, centre, hashes, a = stars[a], nodes[a], np.sort(values[cuts[a]:cuts[a + 1]]), a + 1
            if a < b:
                others = values[cuts[a]:cuts[b]]
                at = np.minimum(np.searchsorted(hashes, others), len(hashes) - 1)
                shared = np.add.reduceat((hashes[at] == others).astype(np.int64), cuts[a:b] - cuts[a])
                found.append((nodes[a:b][near := similar(shared, np.diff(cuts[a:b + 1]), len(hashes))], np.full(near.sum(), centre)))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])


def shared_shingles(some: list[np.ndarray], others: list[np.ndarray]) -> np.ndarray:
    """How many values each of some sets shares with each of others."""
    sets = some + others
    distinct, column = np.unique(np.concatenate(sets), return_inverse=True)
    row = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    both = np.zeros(len(distinct), dtype=bool)
    both[np.intersect1d(column[row < len(some)], column[row >= len(some)])] = True  # only these can be shared
    kept = both[column]
    row, column = row[kept], (np.cumsum(both) - 1)[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(some), len(others)), dtype=np.int64)
    for start in range(0, both.sum(), COLUMNS):
        a, b = np.searchsorted(column, [start, start + COLUMNS])
        holds = np.zeros((len(sets), COLUMNS), dtype=np.float32)
        holds[row[a:b], column[a:b] - start] = 1
        shared += (holds[:len(some)] @ holds[len(some):].T).astype(np.int64)
    return shared


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the outliers of a block, which come first, and its other rows, unless they hang together already."""
    def linked(some: list[tuple], others: list[tuple]) -> pa.RecordBatch:
        nodes, roots, sets = zip(*some)
        other_nodes, other_roots, other_sets = zip(*others)
        size, other_size = (np.array(list(map(len, x))) for x in (sets, other_sets))
        near = similar(shared_shingles(list(sets), list(other_sets)), size[:, None], other_size)
        a, b = np.nonzero(near & (np.array(roots)[:, None] != np.array(other_roots)))
        return pa.RecordBatch.from_arrays([pa.array(np.array(nodes)[a]), pa.array(np.array(other_nodes)[b])], ["a", "b"])

    block, outliers, others = None, [], []
    for batch in batches:
        values, cuts = _sets(batch.column(4))
        for i, (of, place, node, root) in enumerate(zip(*(batch.column(c).to_pylist() for c in range(4)))):
            if others and (of != block or len(others) == BLOCK):
                if outliers:  # chance may deal a block none
                    yield linked(outliers, others)
                others = []
            if of != block:
                block, outliers = of, []
            (others if place else outliers).append((node, root, values[cuts[i]:cuts[i + 1]].copy()))
    if others and outliers:
        yield linked(outliers, others)


def near_links(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) that connect all similar sets of ``nodes`` (``node``, ``digest``, ``keys``), which are those of ``docs``."""
    keyed = nodes.select("node", F.explode("keys").alias("key"))
    buckets = keyed.groupBy("key").agg(F.min("node").alias("centre"), F.count("*").alias("n")).where("n > 1").checkpoint()
    members = join_groups(keyed, buckets, "key", "n").checkpoint()

    # The texts are hashed again; a bitmap of fixed size tells which sets share a bucket, and only these leave their task.
    wanted = members.select("node").distinct().join(nodes.select("node", "digest"), "node")
    number = F.pmod(F.xxhash64("digest"), F.lit(FILTER_BITS))
    hashed = docs.select(F.col("text").cast("binary")).mapInArrow(_hash, "digest binary, hashes array<long>")
    maybe = (hashed.withColumn("bucket", F.bitmap_bucket_number(number)).join(F.broadcast(bitmaps(wanted.select(number.alias("n")))), "bucket")
             .where(is_set(F.col("bits"), number)))
    sets = maybe.groupBy("digest").agg(F.any_value("hashes").alias("hashes")).join(wanted, "digest").select("node", "hashes").checkpoint()

    # Large stars are dealt over several tasks, each with the centre.
    spokes = members.where("node <> centre").groupBy("centre", "node").agg(F.max("n").alias("n"))
    parts = F.ceil(F.col("n") / BLOCK)
    spokes = spokes.select("centre", "node", F.xxhash64("centre", parts, F.pmod(F.xxhash64("node"), parts)).alias("star")).checkpoint()
    rows = spokes.select("star", "node", F.lit(1).alias("place")).union(spokes.select("star", F.col("centre").alias("node"), F.lit(0)).distinct())
    links = (rows.join(sets, "node").repartition("star").sortWithinPartitions("star", "place").select("star", "node", "hashes")
             .mapInArrow(_compare_with_centre, "a long, b long").checkpoint())

    # What is left are buckets whose documents do not all hang together.  Those outside
    # the largest part of a bucket are compared with all that share a bucket with that part.
    rooted = (members.where("n > 2").select("key", "node").join(component_roots(links), "node", "left")
              .select("key", "node", F.coalesce("root", "node").alias("root")))
    parts = rooted.groupBy("key", "root").agg(F.count("*").alias("n"))
    open_ = (parts.groupBy("key").agg(F.max_by("root", F.struct("n", "root")).alias("main"), F.sum("n").alias("n"), F.count("*").alias("parts"))
             .where("parts > 1").select("key", "main", "n").checkpoint())
    if open_.isEmpty():
        return links
    around = join_groups(rooted, open_, "key", "n").select("main", "node", "root").distinct().checkpoint()
    sizes = around.groupBy("main").agg(F.count("*").alias("n"), F.ceil(F.count_if(F.col("root") != F.col("main")) / BLOCK).alias("outliers"))
    dealt = join_groups(around, sizes.withColumn("others", F.ceil(F.col("n") / (8 * BLOCK))).checkpoint(), "main", "n")
    number = F.xxhash64("node")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    some = dealt.where("root <> main").withColumn("i", F.pmod(number, F.col("outliers"))).withColumn("j", every("others")).withColumn("place", F.lit(0))
    rest = dealt.withColumn("j", F.pmod(number, F.col("others"))).withColumn("i", every("outliers")).withColumn("place", F.lit(1))
    blocks = some.unionByName(rest).select(F.xxhash64("main", "i", "j").alias("block"), "place", "node", "root")
    more = (blocks.join(sets, "node").repartition("block").sortWithinPartitions("block", "place").select("block", "place", "node", "root", "hashes")
            .mapInArrow(_compare_blocks, "a long, b long"))
    return links.union(more)


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents (``doc_id``, ``text``) linked by the similarity of their shingle sets.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id that
    links reach) and ``kept``, true for one row of each group, that with the
    smallest id.  Texts without words, null ones too, are linked with nothing
    and kept.  Missing ids come last: they name no group that has another id.
    Each row comes back once, also where ids or rows repeat.
    """
    checkpoint_dir(docs.sparkSession)
    # The id travels beside the text, whatever its type is.
    own = docs.select(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.monotonically_increasing_id().alias("at")).alias("row"),
                      F.col("text").cast("binary").alias("text"))
    row_type = own.schema["row"].dataType.simpleString()
    rows = own.mapInArrow(_sign, f"row {row_type}, digest binary, n_shingles long, keys array<long>").checkpoint()
    nodes = (rows.where("digest IS NOT NULL").groupBy("digest").agg(F.min("row").alias("first"), F.count("*").alias("n"), F.any_value("keys").alias("keys"))
             .withColumn("node", F.monotonically_increasing_id()).checkpoint())
    roots = component_roots(near_links(docs, nodes)).withColumnRenamed("node", "linked")
    grouped = nodes.join(roots, nodes["node"] == roots["linked"], "left").select("digest", "first", "n", F.coalesce("root", "node").alias("root")).checkpoint()
    groups = grouped.groupBy("root").agg(F.min("first").alias("keep"), F.count("*").alias("sets")).checkpoint()
    named = join_groups(grouped.select("digest", "n", "root"), groups, "root", "sets").select("digest", "n", "keep").checkpoint()
    out = join_groups(rows.select("row", "digest", "n_shingles"), named, "digest", "n", "left")
    keep = F.coalesce("keep", "row")
    return out.select("row.doc_id", "n_shingles", keep["doc_id"].alias("component_id"), (keep["at"] == F.col("row.at")).alias("kept"))


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, by the similarity of shingle sets."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
