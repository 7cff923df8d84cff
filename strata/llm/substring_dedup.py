"""Remove passages that repeat within or across documents.

A window's anchor is its word group with the least hash.  Equal windows have
equal anchors, so only windows with the same anchor need to be compared, and
each window of the corpus is looked at in one place only:

1. Count anchors; windows whose anchor occurs once cannot repeat.
2. Successive windows with one anchor form a passage.  Equal passages are
   kept once; all their copies are repeated.
3. The distinct passages are the reference, dealt into shards by anchor.  Each
   shard has a suffix automaton, and passages that occur once are streamed
   through it to find the parts that other passages have too.

An anchor with more passages than fit a shard has its windows counted one by
one instead, which spreads them over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.exact_dedup import bitmaps
from strata.llm.suffix_automaton import SuffixAutomaton
from strata.session import checkpoint_dir

WINDOW, GRAM = 35, 8
#: Words of a shard, and the most that passages of one anchor may have there.
SHARD_WORDS = 100_000
#: Size of the filter of repeated anchors in bits (16 MB); the more of them, the more passages are looked at in vain.
FILTER_BITS = 1 << 27


def _hashes(words: list[bytes]) -> np.ndarray:
    """A 32-bit number for each word; different windows get equal numbers about once in four billion near copies."""
    return (pd.util.hash_array(np.array(words, dtype=object), categorize=False) >> np.uint64(32)).astype(np.uint32)


def _slide(values: np.ndarray, width: int, best) -> np.ndarray:
    """The best of each ``width`` values in a row."""
    size = 1
    while 2 * size <= width:
        values, size = best(values[:-size], values[size:]), 2 * size
    return best(values[:len(values) - width + size], values[width - size:]) if width > size else values


def _grams(words: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` words from each place on."""
    n = len(words) - GRAM + 1
    grams = np.zeros(n, dtype=np.uint64)
    for i in range(GRAM):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + words[i:i + n]
    grams ^= grams >> np.uint64(29)
    grams *= np.uint64(0xBF58476D1CE4E5B9)
    return (grams >> np.uint64(1)).view(np.int64)


def window_anchors(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window the least hash of its word groups; equal windows have equal ones."""
    return _slide(_grams(words), window - GRAM + 1, np.minimum) if len(words) >= window else np.zeros(0, np.int64)


def anchor_places(words: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """The hashes of a text's anchors, once for each place where a window has its anchor."""
    if len(words) < window:
        return np.zeros(0, np.int64)
    grams, width = _grams(words), window - GRAM + 1
    edge = np.full(width - 1, -1)
    least = np.concatenate([edge, _slide(grams, width, np.minimum), edge])
    return grams[_slide(least, width, np.maximum) == grams]


def repeated_anchors(docs: DataFrame, window: int) -> np.ndarray:
    """Which anchors may occur more than once, as bits by their hash."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros(0, np.int64)]
            for text in batch["text"]:
                found.append(anchor_places(_hashes(text.split()), window))
            h, n = np.unique(np.concatenate(found), return_counts=True)
            yield pd.DataFrame({"h": h, "n": n})

    counts = docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(counted, "h long, n long")
    again = counts.groupBy("h").agg(F.sum("n").alias("n")).where("n > 1").select((F.col("h") % FILTER_BITS + 1).alias("n"))
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)
    for r in bitmaps(again).toLocalIterator():
        at = (r["bucket"] - 1) * 4096  # numbers and buckets count from 1
        bits[at:at + 4096] |= np.frombuffer(r["bits"], dtype=np.uint8)[:len(bits) - at]
    return bits


def open_passages(docs: DataFrame, bits: np.ndarray, window: int) -> DataFrame:
    """Successive windows with one anchor that may repeat: ``key``, ``doc_id``, ``start``, ``anchor``, ``words`` (packed hashes) and their number ``text``."""
    shared = docs.sparkSession.sparkContext.broadcast(bits)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = shared.value
        for batch in batches:
            rows = []
            for key, doc_id, text in zip(batch["key"], batch["doc_id"], batch["text"]):
                words = _hashes(text.split())
                anchors = window_anchors(words, window)
                if not len(anchors):
                    continue
                cuts = np.flatnonzero(np.diff(anchors)) + 1
                first, last = np.append(0, cuts), np.append(cuts, len(anchors))
                at = anchors[first] % FILTER_BITS
                open_ = (bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
                for a, b, anchor in zip(first[open_].tolist(), last[open_].tolist(), anchors[first[open_]].tolist()):
                    rows.append((key, doc_id, a, anchor, words[a:b + window - 1].tobytes()))
            yield pd.DataFrame(rows, columns=["key", "doc_id", "start", "anchor", "words"])

    rows = docs.mapInPandas(found, f"key long, doc_id {dict(docs.dtypes)['doc_id']}, start long, anchor long, words binary")
    return rows.withColumn("text", F.xxhash64("words"))


def _match(window: int):
    """Passages come sorted by anchor; those of an anchor share an automaton, and those with ``once`` are streamed through it."""
    def matched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, size, automaton = None, 0, SuffixAutomaton()
        waiting: list[tuple[int, bytes]] = []

        def stream() -> list[tuple[int, int, int]]:
            return [(text, a, b) for text, words in waiting
                    for a, b in automaton.repeats(np.frombuffer(words, dtype=np.uint32).tolist(), window, 2)]

        for batch in batches:
            out = []
            for anchor, text, once, words in zip(batch["anchor"], batch["text"], batch["once"], batch["words"]):
                if anchor != current and size > SHARD_WORDS:
                    out += stream()
                    size, automaton, waiting = 0, SuffixAutomaton(), []
                current = anchor
                numbers = np.frombuffer(words, dtype=np.uint32).tolist()
                automaton.add(numbers)
                size += len(numbers)
                if once:
                    waiting.append((text, words))
            yield pd.DataFrame(out, columns=["text", "a", "b"])
        yield pd.DataFrame(stream(), columns=["text", "a", "b"])

    return matched


def count_windows(passages: DataFrame, window: int) -> DataFrame:
    """Windows of distinct passages (``text``, ``words``) that occur more than once, as (``text``, ``a``, ``b``)."""
    places = F.sequence(F.lit(0).cast("long"), (F.octet_length("words") / 4).cast("long") - window)
    windows = passages.select("text", "words", F.explode(places).alias("a")).select(
        "text", "a", F.expr(f"xxhash64(substring(words, int(a * 4 + 1), {4 * window}))").alias("h"))
    again = windows.groupBy("h").count().where("count > 1").select("h")
    return windows.join(again, "h").select("text", "a", (F.col("a") + window).alias("b"))


def repeated_ranges(docs: DataFrame, window: int = WINDOW, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Ranges of words covered by repeated windows, as (``key``, ``doc_id``, ``a``, ``b``); ``docs`` has ``key``, ``doc_id`` and binary ``text``.

    Which passages to compare is found by their numbers alone; only then are
    their words read from the documents again.
    """
    checkpoint_dir(docs.sparkSession)
    passages = open_passages(docs, repeated_anchors(docs, window), window)
    spans = passages.select("key", "doc_id", "start", "anchor", "text", (F.octet_length("words") / 4).cast("int").alias("size")).checkpoint()
    texts = spans.groupBy("text").agg(F.min("anchor").alias("anchor"), F.min("size").alias("size"), (F.count("*") == 1).alias("once"))
    groups = texts.groupBy("anchor").agg(F.sum("size").alias("total"), F.bool_or("once").alias("any_once")).where("any_once")
    members = texts.join(groups, "anchor").select("text", "anchor", "once", (F.col("total") > shard_words).alias("crowded"))
    rows = members.join(passages.groupBy("text").agg(F.first("words").alias("words")), "text")

    dealt = rows.where("not crowded").select("anchor", "text", "once", "words").repartition("anchor").sortWithinPartitions("anchor")
    found = dealt.mapInPandas(_match(window), "text long, a long, b long").union(count_windows(rows.where("crowded"), window))
    whole = texts.where("not once").select("text", F.lit(0).cast("long").alias("a"), F.col("size").cast("long").alias("b"))
    return spans.join(found.union(whole), "text").select("key", "doc_id", (F.col("start") + F.col("a")).alias("a"), (F.col("start") + F.col("b")).alias("b"))


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove each word covered by ``window`` words in a row that also start elsewhere.

    Words are what ASCII white space separates.  Takes ``doc_id`` and ``text``
    and returns a row per row: ``doc_id``, the kept words as ``text``, joined by
    one space, ``n_words`` and ``n_removed``.  All copies of a passage go,
    within one document too; windows are judged on the texts as given.  Null
    texts have no words.
    """
    rows = docs.select(F.xxhash64("doc_id", "text").alias("key"), "doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    ranges = (repeated_ranges(rows, window).groupBy("key", "doc_id")
              .agg(F.collect_set(F.col("a") * F.lit(1 << 32) + F.col("b")).alias("ranges")))

    @F.pandas_udf("text string, n_words long, n_removed long")
    def kept(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        out = []
        for text, cuts in zip(texts, ranges):
            words = text.split()
            keep = np.ones(len(words), dtype=bool)
            for cut in () if cuts is None else cuts:
                keep[int(cut) >> 32:int(cut) & 0xFFFFFFFF] = False
            left = words if keep.all() else [w for w, k in zip(words, keep) if k]
            out.append((b" ".join(left).decode(), len(words), len(words) - len(left)))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    r = ranges.select("key", F.col("doc_id").alias("id"), "ranges")
    joined = rows.join(r, (rows["key"] == r["key"]) & rows["doc_id"].eqNullSafe(r["id"]), "left")
    return joined.select("doc_id", kept("text", "ranges").alias("k")).select("doc_id", "k.text", "k.n_words", "k.n_removed")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Words of every document, how many repeated passages take away, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
