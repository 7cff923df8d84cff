"""Near-duplicate documents by SimHash fingerprints.

Every document gets a 64-bit fingerprint of its word shingles.  Fingerprints
that differ in few bits are found by the general pigeonhole principle: with
the bits split into m parts and thresholds t1..tm that sum to (distance - m +
1), two fingerprints within the distance agree up to t_i bits in at least one
part i.  Bits that vary together share a part, which leaves the other parts
more selective, and dynamic programming picks the thresholds with the fewest
estimated candidates.  Every candidate is verified on all 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.components import component_roots
from strata.session import checkpoint_dir

BITS = 64
SHINGLE_WORDS, MAX_DISTANCE = 3, 3
#: Fingerprints compared with each other in one block; larger buckets are split into pairs of blocks.
BLOCK = 2048
SEED = 42


def fingerprint_of(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as an unsigned number; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    n = max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = ends[min(shingle, len(words)) - 1:]
    total = np.zeros(BITS, dtype=np.int64)
    for i in range(0, n, 1 << 15):
        cuts = map(slice, starts[i:min(n, i + (1 << 15))].tolist(), last[i:i + (1 << 15)].tolist())
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(SEED)), np.uint64)
        total += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * total > n, bitorder="little").view(np.uint64)[0])


def fingerprint(text: Column, shingle: int = SHINGLE_WORDS) -> Column:
    """Fingerprint of a text column as a (signed) long; null texts have no words.

    Words are what white space separates, with A-Z in lower case; a text of
    fewer words than a shingle is one shingle.  A bit is set if it is set in
    more than half of the shingles' 64-bit hashes, repeats included.
    """
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle) if t else 0 for t in texts], dtype=np.uint64).view(np.int64))

    return hashed(text.cast("binary"))


def _bits_of(values: np.ndarray) -> np.ndarray:
    return np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def bit_moments(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and for each pair of bits how many have both set."""
    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((BITS, BITS))
        n = 0
        for batch in batches:
            bits = _bits_of(batch["fp"].to_numpy(np.int64)).astype(np.float32)
            total += bits.T @ bits
            n += len(bits)
        at = np.arange(BITS * BITS + 1)
        yield pd.DataFrame({"at": at, "n": np.append(total.ravel(), n)})

    rows = prints.select("fp").mapInPandas(partial, "at int, n double").groupBy("at").agg(F.sum("n").alias("n")).collect()
    out = np.zeros(BITS * BITS + 1)
    for r in rows:
        out[r["at"]] = r["n"]
    return int(out[-1]), out[:-1].reshape(BITS, BITS)


def group_bits(n: int, together: np.ndarray, parts: int) -> list[list[int]]:
    """Split the bits into parts of equal size so that correlated bits share a part."""
    p = np.diag(together) / max(n, 1)
    spread = np.sqrt(np.maximum(p * (1 - p), 1e-9))
    likeness = np.abs(together / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(likeness, 0)
    free, out = set(range(BITS)), []
    for k in range(parts):
        size = (BITS - sum(map(len, out))) // (parts - k)
        left = sorted(free)
        part = [left[int(likeness[np.ix_(left, left)].max(axis=1).argmax())]]
        free.discard(part[0])
        while len(part) < size:
            left = sorted(free)
            part.append(left[int(likeness[np.ix_(left, part)].sum(axis=1).argmax())])
            free.discard(part[-1])
        out.append(sorted(part))
    return out


def plan_thresholds(n: int, p: np.ndarray, parts: list[list[int]], distance: int) -> tuple[float, list[int]]:
    """Thresholds per part that sum to (distance - parts + 1), with their estimated cost.

    The cost of a part at a threshold is its probes (keys within that many
    bits) and its candidates, estimated from how often each bit is set.  A
    threshold of -1 leaves the part out.
    """
    best = {0: (0.0, [])}
    for part in parts:
        differ = np.zeros(distance + 1)
        differ[0] = 1
        for b in part:
            q = 2 * p[b] * (1 - p[b])
            differ = differ * (1 - q) + np.concatenate([[0], differ[:-1]]) * q
        probes = np.cumsum([len(list(combinations(range(len(part)), d))) if d < 3 else np.inf for d in range(distance + 1)])
        costs = {-1: 0.0} | {t: n * probes[t] + n * float(n) * differ[:t + 1].sum() / 2 for t in range(distance + 1)}
        options: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, c in costs.items():
                if spent + t + 1 not in options or cost + c < options[spent + t + 1][0]:
                    options[spent + t + 1] = (cost + c, [*chosen, t])
        best = options
    return best[distance + 1]


def masks(parts: list[list[int]], thresholds: list[int]) -> list[int]:
    """Bit masks such that two fingerprints agree under one of them exactly if some part differs in up to its threshold."""
    out = []
    for part, t in zip(parts, thresholds):
        for left_out in combinations(part, t) if t >= 0 else ():
            out.append(sum(1 << b for b in part if b not in left_out))
    return out


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _forest(a: np.ndarray, b: np.ndarray) -> list[tuple[int, int]]:
    """Of the given links, as few as keep the same fingerprints connected."""
    parent: dict[int, int] = {}

    def top(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = x = parent[up]
        return x

    kept = []
    for x, y in zip(a.tolist(), b.tolist()):
        if (rx := top(x)) != (ry := top(y)):
            parent[rx] = ry
            kept.append((x, y))
    return kept


def _compare(distance: int):
    """Verify the fingerprints of each bucket ``g``; the rows of a bucket come one after the other."""
    def linked(g: np.ndarray, fp: np.ndarray) -> Iterator[pd.DataFrame]:
        found, at, step = [], np.arange(len(g)), 1
        while len(at := at[at + step < len(g)]) and len(at := at[g[at] == g[at + step]]):
            near = at[np.bitwise_count(fp[at] ^ fp[at + step]) <= distance]
            found.append((fp[near], fp[near + step]))
            step += 1
        if found and (links := _forest(*map(np.concatenate, zip(*found)))):
            yield pd.DataFrame(np.array(links, dtype=np.int64), columns=["a", "b"])

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = fp = np.zeros(0, dtype=np.int64)
        for batch in batches:
            g, fp = np.concatenate([g, batch["g"]]), np.concatenate([fp, batch["fp"]])
            whole = np.searchsorted(g, g[-1]) if len(g) else 0  # the last bucket may go on in the next batch
            yield from linked(g[:whole], fp[:whole])
            g, fp = g[whole:], fp[whole:]
        yield from linked(g, fp)

    return compared


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints within ``distance`` bits.

    ``prints`` has each fingerprint once, in ``fp``.  Links that others imply
    may be left out: following links reaches the same fingerprints.  A bucket
    of more than ``BLOCK`` fingerprints is compared in pairs of blocks.
    """
    n, together = bit_moments(prints)
    n = max(n, 1)  # an empty table costs nothing whatever the plan
    plans = []
    for m in range(2, distance + 2):
        parts = group_bits(n, together, m)
        cost, thresholds = plan_thresholds(n, np.diag(together) / max(n, 1), parts, distance)
        plans.append((cost, masks(parts, thresholds)))
    chosen = min(plans)[1]
    keyed = prints.select("fp", F.explode(F.array(*(
        F.xxhash64(F.lit(k), F.col("fp").bitwiseAND(F.lit(_signed(mask)))) for k, mask in enumerate(chosen)))).alias("g"))
    large = keyed.groupBy("g").count().where(F.col("count") > BLOCK).select("g", F.ceil(F.col("count") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("fp", F.lit("block")), F.col("blocks"))
    split = (keyed.join(large, "g").select("g", "fp", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .select(F.xxhash64("g", F.least("own", "other"), F.greatest("own", "other")).alias("g"), "fp"))
    buckets = keyed.join(large, "g", "left_anti").union(split)
    return buckets.repartition("g").sortWithinPartitions("g").mapInPandas(_compare(distance), "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose fingerprints are linked.

    Returns ``doc_id``, ``fp`` and ``component_id``, the smallest id that links
    reach.  Documents with the same fingerprint are linked.  Rows with a null
    id belong to groups but do not name them; a group of such rows only has a
    null ``component_id``.  Repeated rows come back as often as they are given.
    """
    checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", fingerprint(F.col("text"), shingle).alias("fp")).checkpoint()
    first = rows.groupBy("fp").agg(F.min("doc_id").alias("doc_id")).checkpoint()
    roots = component_roots(near_links(first.select("fp"), distance))
    linked = first.join(roots.withColumnRenamed("node", "fp"), "fp")
    named = linked.join(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("fp", "component_id")
    groups = first.join(named, "fp", "left").select("fp", F.coalesce("component_id", "doc_id").alias("component_id"))
    return rows.join(groups, "fp").select("doc_id", "fp", "component_id")


def group_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
