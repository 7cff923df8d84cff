"""How the word use of sources differs, and by which words.

Within each language every source is compared with every other one and with the
language as a whole, by the chi-squared distance of smoothed word shares.
Shares are whole numbers of a thousand millionth, so results are exact and don't
depend on the order of addition.

Words are counted in tasks without making a string of each: a word of up to 8
bytes is packed into one 64-bit number, one of up to 16 bytes into two, which
are sorted by radix and counted as runs.  Longer words are sorted as bytes, in
buckets of similar length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: What each byte becomes: small letters and bytes outside ASCII stay, A-Z turn small, all else is 0 and ends a word.
LETTERS = np.array([b if 97 <= b <= 122 or b > 127 else 0 for b in bytes(range(256)).lower()], dtype=np.uint8)
#: Keeps the first 0 to 8 bytes of a packed word.
FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - n)) for n in range(9)], dtype=np.uint64)
#: Bytes of text counted at once; a longer document is counted alone.
CHUNK_BYTES = 8 << 20
#: A share of one, and its two factors: dividing by one after the other keeps products within 64 bits.
WHOLE, COARSE, FINE = 1_000_000_000, 32_000, 31_250
#: Documents of a language that must hold a word for it to count.
MIN_DOCS = 3
TOP_WORDS = 200
COUNTED = "lang string, source string, word string, uses long, docs long"


def radix_order(words: list[np.ndarray]) -> np.ndarray:
    """Stable ascending order of rows of packed words, the most significant first; sorts 16 bits at a time."""
    order = None
    for word in reversed(words):
        for shift in range(0, 64, 16):
            digit = (word >> np.uint64(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = np.argsort(digit, kind="stable") if order is None else order[np.argsort(digit[order], kind="stable")]
    return np.arange(len(words[0])) if order is None else order


def count_runs(columns: list[np.ndarray], group: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and number of documents of each run of equal words in one group; rows are sorted by word, group and document."""
    new = np.ones(len(doc), dtype=bool)
    new[1:] = group[1:] != group[:-1]
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    starts = np.flatnonzero(new)
    new[1:] |= doc[1:] != doc[:-1]
    return starts, np.diff(starts, append=len(doc)), np.add.reduceat(new.astype(np.int64), starts)


def count_words(text: np.ndarray, ends: np.ndarray, groups: np.ndarray) -> Iterator[tuple[list[bytes], np.ndarray, np.ndarray, np.ndarray]]:
    """Words, groups, uses and documents of a run of texts.

    Each text ends at one of ``ends``, with a byte that is no letter; the texts
    come in ascending order of their ``groups``.
    """
    letters = np.zeros(len(text) + 17, dtype=np.uint8)  # a word may be read up to 16 bytes from its start
    letters[1:len(text) + 1] = LETTERS[text]
    inside = letters != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    start, size = edges[::2], edges[1::2] - edges[::2]
    per_doc = np.diff(np.searchsorted(start, ends + 1), prepend=0)
    doc = np.repeat(np.arange(len(ends)), per_doc)
    at_each_byte = np.ndarray(len(letters) - 7, dtype=">u8", buffer=letters, strides=(1,))

    def packed(at: np.ndarray, skip: int) -> np.ndarray:
        return at_each_byte[start[at] + skip].astype(np.uint64) & FIRST_BYTES[np.minimum(size[at] - skip, 8)]

    for low, high in ((0, 8), (8, 16)):
        at = np.flatnonzero((size > low) & (size <= high))
        if len(at):
            words = [packed(at, skip) for skip in range(0, high, 8)]
            order = radix_order(words)
            words, owner = [w[order] for w in words], doc[at[order]]
            first, uses, docs = count_runs(words, groups[owner], owner)
            texts = np.stack([w[first] for w in words], axis=1).astype(">u8").view(f"S{high}").ravel().tolist()
            yield texts, groups[owner[first]], uses, docs
    long = np.flatnonzero(size > 16)
    bucket = np.ceil(np.log2(size[long])).astype(int)
    raw = letters.tobytes() if len(long) else b""
    for b in np.unique(bucket):
        at = long[bucket == b]
        words = np.array([raw[s:s + n] for s, n in zip(start[at].tolist(), size[at].tolist())], dtype=f"S{1 << b}")
        order = np.argsort(words, kind="stable")
        words, owner = words[order], doc[at[order]]
        first, uses, docs = count_runs([words], groups[owner], owner)
        yield words[first].tolist(), groups[owner[first]], uses, docs


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        known: dict[tuple[str, str], int] = {}
        group = np.array([known.setdefault(pair, len(known)) for pair in zip(*(batch.column(i).to_pylist() for i in (0, 1)))], dtype=np.int64)
        order = np.argsort(group, kind="stable")
        group, texts = group[order], batch.column(2).take(pa.array(order))
        names = [pa.array(column, pa.string()) for column in zip(*known)]
        ends = np.cumsum([len(t.as_buffer()) for t in texts])
        i = 0
        while i < len(ends):
            begin = ends[i - 1] if i else 0
            j = max(i + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES, "right")))
            text = np.frombuffer(b"".join(t.as_buffer() for t in texts[i:j]), dtype=np.uint8)
            for words, of, uses, docs in count_words(text, ends[i:j] - begin, group[i:j]):
                of = pa.array(of)
                yield pa.RecordBatch.from_arrays(
                    [names[0].take(of), names[1].take(of), pa.array(words, pa.binary()).cast(pa.string()), pa.array(uses), pa.array(docs)],
                    ["lang", "source", "word", "uses", "docs"])
            i = j


def kept_words(docs: DataFrame) -> DataFrame:
    """Words in at least ``MIN_DOCS`` documents of a language: ``lang``, ``word``, ``uses`` and ``by``, the uses in each source."""
    # A line break ends each text, so that words of two texts never meet.
    counts = (docs.select("lang", "source", F.concat("text", F.lit("\n")).cast("binary")).mapInArrow(_count, COUNTED)
              .groupBy("lang", "source", "word").agg(F.sum("uses").alias("uses"), F.sum("docs").alias("docs")))
    by_word = counts.groupBy("lang", "word").agg(
        F.sum("uses").alias("uses"), F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "uses")).alias("by"))
    return by_word.where(F.col("docs") >= MIN_DOCS).select("lang", "word", "uses", "by")


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def share(uses, total):
    """One more than the smoothed share of a word with that many of all ``total`` uses, as numbers or as columns.

    ``total`` counts each word once more than it is used.
    """
    div = _div if isinstance(uses, Column) else np.floor_divide
    coarse = (uses + 1) * COARSE
    return 1 + div(coarse, total) * FINE + div(coarse % total * FINE, total)


def distance(p, q):
    """What one word adds to the chi-squared distance of share ``p`` from ``q``."""
    return _div((p - q) * (p - q), q) if isinstance(p, Column) else (p - q) ** 2 // q


def _compare(sources: dict[str, tuple[list[str], list[int]]]):
    """Sums up the distances of all pairs of a language's sources over its words.

    ``sources`` has the names and totals of each language's sources.  A sum
    starts with all words absent from both sources.  Then the second one's words
    are put in, then the first one's, so that only words in use cost time.
    """
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs, by = batch.column(0).dictionary_encode(), batch.column(1)
            rows = np.repeat(np.arange(len(by)), np.diff(by.offsets.to_numpy()))
            used = by.flatten()
            names, uses = used.field("source").dictionary_encode(), used.field("uses").to_numpy()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                known, totals = sources[lang]
                totals, index = np.array(totals), {s: i for i, s in enumerate(known)}
                absent, total = share(np.int64(0), totals), sums.setdefault(lang, np.zeros((len(known), len(known)), dtype=np.int64))
                neither = distance(absent[:, None], absent)
                mine = np.flatnonzero(langs.indices.to_numpy() == code)
                step = max(1, (1 << 21) // len(known))
                for i in range(0, len(mine), step):
                    part = mine[i:i + step]
                    at = np.flatnonzero(np.isin(rows, part))
                    source = np.array([index.get(s, -1) for s in names.dictionary.to_pylist()])[names.indices.to_numpy()[at]]
                    row, p = np.searchsorted(part, rows[at]), share(uses[at], totals[source])
                    shares = np.tile(absent, (len(part), 1))
                    shares[row, source] = p
                    total += len(part) * neither
                    for s in range(len(known)):
                        own = source == s
                        if own.any():
                            here, others = p[own][:, None], shares[row[own]]
                            total[:, s] += (distance(absent, here) - neither[:, s]).sum(axis=0)
                            total[s] += (distance(here, others) - distance(absent[s], others)).sum(axis=0)
        for lang, total in sums.items():
            names = sources[lang][0]
            for s, row in enumerate(total):
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names)), pa.array([names[s]] * len(names)), pa.array(names), pa.array(row)],
                                                 ["lang", "source", "item", "value"])

    return compared


def audit_sources(docs: DataFrame) -> DataFrame:
    """Compare the sources of each language (``lang``, ``source``, ``text``; nulls are empty).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``.
    Part ``pair`` has the distance from each other source of the language, part
    ``term`` the ``TOP_WORDS`` words that a source uses more than its language
    and that add most to the distance.  Sources without words count as well.  A
    language whose words are all rare has distances of 0.  The names and totals
    of the sources go to the driver and to all tasks: the result has a row for
    each pair of them, so they are few.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    words = kept_words(docs).checkpoint()
    by_lang = words.groupBy("lang").agg(F.count("*").alias("words"), F.sum("uses").alias("lang_uses"))
    used = words.select("lang", "word", F.col("uses").alias("lang_uses"), F.explode("by").alias("own")).select("lang", "word", "lang_uses", "own.*")
    by_source = used.groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    totals = (docs.select("lang", "source").distinct().join(by_source, ["lang", "source"], "left").join(by_lang, "lang", "left")
              .select("lang", "source", (F.coalesce("uses", F.lit(0)) + F.coalesce("words", F.lit(0))).alias("total"),
                      (F.col("lang_uses") + F.col("words")).alias("lang_total")).checkpoint())

    sources: dict[str, tuple[list[str], list[int]]] = {}
    for r in totals.orderBy("lang", "source").collect():
        names, sizes = sources.setdefault(r["lang"], ([], []))
        names.append(r["source"])
        sizes.append(r["total"])
    sums = (words.select("lang", "by").mapInArrow(_compare(sources), "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    others = totals.select("lang", F.col("source").alias("item"))
    pairs = (totals.select("lang", "source").join(others, "lang").where("source <> item").join(sums, ["lang", "source", "item"], "left")
             .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    p, q = share(F.col("uses"), F.col("total")), share(F.col("lang_uses"), F.col("lang_total"))
    shares = used.join(F.broadcast(totals), ["lang", "source"]).select("lang", "source", F.col("word").alias("item"), p.alias("p"), q.alias("q"))
    terms = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), "item", distance(F.col("p"), F.col("q")).alias("value"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= TOP_WORDS))


def audit_documents(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of all documents differ in their words."""
    return audit_sources(spark.read.parquet(f"{root}/documents.parquet"))
