"""Ranked lexical search by one scan of the documents, without an index.

All search terms go into one Aho-Corasick automaton that every task gets as a
broadcast.  Terms are guarded by a separator on both sides, so the automaton
finds whole terms only, and one run over a text gives the frequency of every
search term in it.  Each term leads to the items that contain it, whose scores
it adds to.  The documents are read twice: for the frequencies of the terms in
the collection, then for the scores, of which a task keeps the best of each
item only.

Terms are runs of letters, digits and all characters outside ASCII, with A-Z in
lower case.  The score is BM25 in integers, with k1 = 1.2 and b = 0.75, so it is
the same on every machine and in any order of addition.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Bytes that stand for themselves in a term: digits, small letters and everything outside ASCII.
TERM_BYTES = frozenset(b"0123456789abcdefghijklmnopqrstuvwxyz") | frozenset(range(128, 256))
SEPARATORS = bytes(b if b in TERM_BYTES else 32 for b in bytes(range(256)).lower())
TOP = 20
#: Bytes of item text whose terms share an automaton; more items are searched in several scans.
BLOCK_BYTES = 16 << 20
#: Documents scored at once are such that their scores, one for each item, are no more than this.
SCORES = 1 << 22
#: Parts in which each item's candidates are ranked before they meet.
PARTS = 64


def separated(text: bytes | None) -> bytes:
    """A text's terms with at least one space before and after each."""
    return b" " + (text or b"").translate(SEPARATORS) + b" "


@dataclass
class Searcher:
    """An automaton over the distinct terms of some items, and which items each term leads to, how many times."""

    automaton: ahocorasick.Automaton
    starts: np.ndarray  # where each term's items start in the next two
    items: np.ndarray
    times: np.ndarray
    n_items: int

    @classmethod
    def of(cls, texts: list[bytes | None]) -> Searcher:
        found: dict[bytes, list[tuple[int, int]]] = {}
        for i, text in enumerate(texts):
            for term, times in Counter(separated(text).split()).items():
                found.setdefault(term, []).append((i, times))
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for at, term in enumerate(found):
            automaton.add_word(f" {term.decode('latin-1')} ", at)
        if found:
            automaton.make_automaton()
        flat = np.array([pair for pairs in found.values() for pair in pairs], dtype=np.int64).reshape(-1, 2)
        return cls(automaton, np.cumsum([0, *map(len, found.values())]), flat[:, 0], flat[:, 1], len(texts))

    def count(self, text: bytes | None) -> tuple[int, Counter]:
        """How many terms a text has, and how often each search term is among them."""
        clean = separated(text)
        return len(clean.split()), Counter(map(itemgetter(1), self.automaton.iter(clean.decode("latin-1"))))


def collection_counts(docs: DataFrame, searcher) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms in all documents, and documents that hold each search term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = searcher.value
        n_docs = n_terms = 0
        holding = np.zeros(len(s.starts) - 1, dtype=np.int64)
        for batch in batches:
            for text in batch.column(0):
                n, counts = s.count(text.as_py())
                n_docs, n_terms = n_docs + (n > 0), n_terms + n
                holding[list(counts)] += 1
        at = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *at], pa.int32()), pa.array([n_docs, n_terms, *holding[at]], pa.int64())], ["at", "n"])

    rows = docs.select(F.col("text").cast("binary")).mapInArrow(count, "at int, n long").groupBy("at").agg(F.sum("n").alias("n")).collect()
    found = {r["at"]: r["n"] for r in rows}
    holding = np.zeros(len(searcher.value.starts) - 1, dtype=np.int64)
    for at, n in found.items():
        if at >= 0:
            holding[at] = n
    return found.get(-2, 0), found.get(-1, 0), holding


def best(item: np.ndarray, score: np.ndarray, no_id: np.ndarray, doc: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each item, equal ones by ascending document id, missing ids last."""
    order = np.lexsort((doc, no_id, -score, item))
    ranked = item[order]
    first = np.searchsorted(ranked, ranked)  # where each row's item starts
    return order[np.arange(len(order)) - first < k]


def score_documents(docs: DataFrame, searcher, n_docs: int, n_terms: int, holding: np.ndarray, k: int) -> DataFrame:
    """The ``k`` best documents of each item in each task: ``item`` (its position), ``doc_id``, ``score``."""
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in holding.tolist()], dtype=np.int64)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        s = searcher.value
        kept = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool), np.zeros(0, np.int64)]
        least = np.zeros(s.n_items, dtype=np.int64)  # scores below an item's k-th best so far cannot count
        step = max(1, SCORES // max(1, s.n_items))
        for batch in batches:
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                term, times, length = [], [], []
                for text in part.column(1):
                    n, counts = s.count(text.as_py())
                    length.append((n, len(counts)))
                    term += counts.keys()
                    times += counts.values()
                if not term:
                    continue
                term, tf = np.array(term), np.array(times, dtype=np.int64)
                n, held = np.array(length, dtype=np.int64).T
                m = np.repeat(100 - 25 + 25 * n * n_docs // n_terms, held)
                worth = weights[term] * (1_000_000_000 * tf // (1000 * tf + 12 * m))
                # Each term of a document adds to the scores of all items that it leads to.
                width = s.starts[term + 1] - s.starts[term]
                link = np.arange(width.sum()) + np.repeat(s.starts[term] - np.cumsum(width) + width, width)
                scores = np.zeros((len(part), s.n_items), dtype=np.int64)
                np.add.at(scores, (np.repeat(np.repeat(np.arange(len(part)), held), width), s.items[link]), np.repeat(worth, width) * s.times[link])
                row, item = np.nonzero((scores > 0) & (scores >= least))
                ids = part.column(0)
                new = [item, scores[row, item], ids.is_null().to_numpy(zero_copy_only=False)[row], ids.fill_null(0).to_numpy()[row]]
                kept = [np.concatenate(pair) for pair in zip(kept, new)]
                top = best(*kept, k)
                kept = [x[top] for x in kept]
                full, last = np.bincount(kept[0], minlength=s.n_items) == k, np.searchsorted(kept[0], np.arange(s.n_items), "right") - 1
                least[full] = kept[1][last[full]]
        item, score, no_id, doc = kept
        yield pa.RecordBatch.from_arrays([pa.array(item.astype(np.int32)), pa.array(doc, mask=no_id), pa.array(score)], ["item", "doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")).mapInArrow(scored, "item int, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = TOP) -> DataFrame:
    """The ``k`` best documents (integer ``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0 only; equal scores rank by ascending id, missing ids last.  Null and
    empty texts have no terms: such items find nothing, such documents are never
    found.  Each row of ``items`` is an item of its own and each row of ``docs``
    a document, also where ids repeat.  Items are taken to the driver in blocks
    of ``BLOCK_BYTES`` (or one longer item); each block scans the documents.
    """
    spark = docs.sparkSession
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    items = items.select("item_id", F.col("text").cast("binary").alias("text"), F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)).alias("block"))
    found = []
    for block in range(blocks):
        rows = items.where(F.col("block") == block).collect()
        searcher = spark.sparkContext.broadcast(Searcher.of([r["text"] and bytes(r["text"]) for r in rows]))
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
        if len(searcher.value.starts) == 1:  # no item of the block has a term
            found.append(names.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0))
            continue
        candidates = score_documents(docs, searcher, *collection_counts(docs, searcher), k)
        order = [F.desc("score"), F.asc_nulls_last("doc_id")]
        part = Window.partitionBy("item", F.pmod(F.xxhash64("doc_id"), F.lit(PARTS))).orderBy(*order)
        ranked = candidates.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= k)
        ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= k)
        found.append(ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    out = found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def search_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """The documents most like each benchmark item, to see which passages a corpus may have leaked."""
    return search(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
