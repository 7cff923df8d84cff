"""Find benchmark items, also reworded ones, in documents.

Documents are cut into overlapping passages of the words that the benchmark
uses.  A distributed randomised SVD of all passages' TF-IDF vectors gives a
latent space; passages near an item there are candidates.  A candidate counts
as a match if the item's words occur in order (longest common subsequence) and
its telling words, the answer, are among them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.workers import release
from strata.session import checkpoint_dir

#: Words between the starts of two passages; a passage has twice as many.
STEP = 24
RANK, OVERSAMPLING = 256, 16
#: Cosine from which a passage is a candidate, and the shares of an item's words and answer that a match has in order.
MIN_COSINE, MIN_OVERLAP, MIN_ANSWER = 0.15, 0.7, 0.6
#: Of the length that a match would have in an item's direction, the share that a candidate must have.
MIN_REACH = 0.8
#: Words in more than this share of passages say little; they count in the SVD only for items that have hardly any other.
COMMON, FEW = 0.003, 5
PUNCTUATION = b".,;:!?\"'()[]{}"


def words_of(text: bytes) -> list[bytes]:
    """Words in lower case (A-Z) without ASCII punctuation."""
    return text.lower().translate(None, PUNCTUATION).split()


@dataclass
class Benchmark:
    """Items as lists of term numbers; 0 is any word that no item has."""
    ids: list
    items: list[np.ndarray]
    answers: list[np.ndarray | None]
    terms: dict[bytes, int]


def read_benchmark(rows: DataFrame) -> Benchmark:
    """Bring the benchmark (``item_id``, ``text``, maybe ``answer``) to the driver; items without a word are left out.

    The benchmark is a set of questions written by people, so its size does not grow with the corpus.
    """
    answer = F.col("answer").cast("string") if "answer" in rows.columns else F.lit(None).cast("string")
    out = Benchmark([], [], [], {})
    code = lambda words: np.array([out.terms.setdefault(w, len(out.terms) + 1) for w in words], dtype=np.int32)
    for r in rows.select("item_id", "text", answer.alias("answer")).distinct().sort("item_id", "text").collect():
        if words := words_of((r["text"] or "").encode()):
            out.ids.append(r["item_id"])
            out.items.append(code(words))
            out.answers.append(code(words_of(r["answer"].encode())) if r["answer"] else None)
    return out


def code_documents(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """Documents (``doc_id``, ``text``) with their words as packed 32-bit term numbers, in ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    @F.pandas_udf("binary")
    def coded(texts: pd.Series) -> pd.Series:
        number = shared.value.get
        return pd.Series([np.array([number(w, 0) for w in words_of(t)], dtype=np.int32).tobytes() if t else b"" for t in texts])

    return docs.select("doc_id", coded(F.col("text").cast("binary")).alias("terms")).where(F.length("terms") > 0)


def _passages(rows: pd.Series, weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The weighted terms of a batch's passages, by passage, and the number of each document's first passage."""
    codes = [np.frombuffer(x, dtype=np.int32) for x in rows]
    firsts = np.cumsum([0, *(-(-len(c) // STEP) for c in codes)])
    term, size = np.concatenate(codes), [len(c) for c in codes]
    at = np.flatnonzero(weight[term] > 0)
    start = np.repeat(np.cumsum([0, *size[:-1]]), size)[at]
    passage = np.repeat(firsts[:-1], size)[at] + (at - start) // STEP
    # Each word is in the passage that starts in its block and in the one before.
    second = at - start >= STEP
    both = np.concatenate([passage, passage[second] - 1])
    order = np.argsort(both, kind="stable")
    return np.concatenate([term[at], term[at][second]])[order], both[order], firsts


def _summed(coded: DataFrame, part) -> np.ndarray:
    """Sum over all documents what ``part`` makes of a batch of them: one array a task, added in a tree."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        total = 0
        for batch in batches:
            for i in range(0, len(batch), 256):
                total = total + part(batch["terms"].iloc[i:i + 256])
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"sum": [total.astype(np.float32).tobytes()]})

    tasks = 2 * coded.sparkSession.sparkContext.defaultParallelism
    sums = coded.coalesce(tasks).mapInPandas(run, "sum binary").rdd.map(lambda r: np.frombuffer(r["sum"], dtype=np.float32))
    return sums.treeAggregate(np.zeros(1, np.float32), np.add, np.add)


def term_weights(coded: DataFrame, bench: Benchmark) -> np.ndarray:
    """Inverse frequency of each term, by its occurrences per block of ``STEP`` words; 0 for common terms."""
    n_terms = len(bench.terms) + 1

    def counted(rows: pd.Series) -> np.ndarray:
        codes = np.frombuffer(b"".join(rows), dtype=np.int32)
        out = np.bincount(codes, minlength=n_terms)
        out[0] = len(codes) // STEP
        return out

    found = np.resize(_summed(coded, counted), n_terms)
    weight = np.log(np.maximum(found[0], found) + 1) - np.log(found + 1) + 1
    common = found > COMMON * found[0]
    for item in bench.items:
        rarest = np.unique(item)
        common[rarest[np.argsort(found[rarest], kind="stable")[:FEW]]] = False
    weight[common] = 0
    weight[0] = 0
    return weight.astype(np.float32)


def latent_terms(coded: DataFrame, weight: np.ndarray, rank: int = RANK, seed: int = 0) -> np.ndarray:
    """Term vectors (terms x rank): the leading right singular vectors of the passages' TF-IDF matrix A.

    One pass over the passages sums Y = A'(A R) for a random R with some more
    columns than the rank.  The singular vectors of A are those of the Nystrom
    approximation Y (R'Y)^-1 Y' of A'A, which is small enough for the driver.
    """
    size = min(rank + OVERSAMPLING, len(weight))
    random, _ = np.linalg.qr(np.random.default_rng(seed).standard_normal((len(weight), size)))
    shared = coded.sparkSession.sparkContext.broadcast((random * weight[:, None]).astype(np.float32))

    def part(rows: pd.Series) -> np.ndarray:
        out = np.zeros((len(weight), size), dtype=np.float32)
        term, passage, _ = _passages(rows, weight)
        if len(term):
            cuts = np.flatnonzero(np.diff(passage, prepend=-1))
            made = np.add.reduceat(shared.value[term], cuts, axis=0)
            order = np.argsort(term, kind="stable")
            row = np.repeat(np.arange(len(cuts)), np.diff(cuts, append=len(term)))[order]
            cuts = np.flatnonzero(np.diff(term[order], prepend=-1))
            found = term[order][cuts]
            out[found] = np.add.reduceat(made[row], cuts, axis=0) * weight[found, None]
        return out.ravel()

    sketch = np.resize(_summed(coded, part), (len(weight), size)).astype(np.float64)
    shift = 1e-6 * max(np.linalg.norm(sketch), 1e-9)
    sketch += shift * random
    core = random.T @ sketch
    values, turn = np.linalg.eigh((core + core.T) / 2)
    left, _, _ = np.linalg.svd(sketch @ (turn / np.sqrt(np.maximum(values, shift / 10))), full_matrices=False)
    return left[:, :rank].astype(np.float32)


def common_length(item: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence; bit i of the state stands for the item's i-th word."""
    at: dict[int, int] = {}
    for i, t in enumerate(item.tolist()):
        at[t] = at.get(t, 0) | 1 << i
    full = (1 << len(item)) - 1
    state = full
    for t in words.tolist():
        if hit := at.get(t, 0) & state:
            state = (state + hit | state & ~hit) & full
    return len(item) - state.bit_count()


def find_matches(docs: DataFrame, benchmark: DataFrame, min_overlap: float = MIN_OVERLAP) -> DataFrame:
    """Documents (``doc_id``, ``text``) that hold an item of the benchmark.

    Returns ``doc_id``, ``item_id``, ``cosine`` and ``overlap`` (the share of
    the item's words found in order), the best of each pair.  Null and empty
    texts match nothing; an empty benchmark or corpus gives no rows.  Repeated
    items are searched once, repeated documents give their pairs once.
    """
    spark = docs.sparkSession
    bench = read_benchmark(benchmark)
    schema = f"doc_id {dict(docs.dtypes)['doc_id']}, item int, cosine double, overlap double"
    ids = spark.createDataFrame([(i, x) for i, x in enumerate(bench.ids)], f"item int, item_id {dict(benchmark.dtypes)['item_id']}")
    checkpoint_dir(spark)
    if not bench.items:
        return docs.sparkSession.createDataFrame([], schema).join(ids, "item").select("doc_id", "item_id", "cosine", "overlap")
    coded = code_documents(docs, bench.terms).checkpoint()
    weight = term_weights(coded, bench)
    vectors = latent_terms(coded, weight) * weight[:, None]
    wanted = np.stack([vectors[x].sum(axis=0) for x in bench.items])
    size = np.linalg.norm(wanted, axis=1)
    # A passage that holds an item reaches about as far in its direction as the item does, less what is reworded or lies in other passages.
    covered = np.array([min(1, 1.5 * STEP / len(x)) for x in bench.items])
    reach = (MIN_REACH * min_overlap * covered * size).astype(np.float32)
    wanted /= np.maximum(size[:, None], 1e-9)
    answers = [a if a is not None else x[weight[x] >= np.quantile(weight[x], 0.75)] for x, a in zip(bench.items, bench.answers)]
    shared = spark.sparkContext.broadcast((vectors, wanted.T.astype(np.float32), reach, bench.items, answers))

    def searched(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        release()
        vectors, wanted, reach, items, answers = shared.value
        lengths = np.linalg.norm(vectors, axis=1)
        for batch in batches:
            for i in range(0, len(batch), 256):
                rows = batch.iloc[i:i + 256]
                term, passage, firsts = _passages(rows["terms"], weight)
                # A passage whose terms' lengths do not add up to the least reach cannot be a candidate.
                far = np.bincount(passage, lengths[term], minlength=firsts[-1])[passage] >= reach.min()
                term, passage = term[far], passage[far]
                if not len(term):
                    continue
                cuts = np.flatnonzero(np.diff(passage, prepend=-1))
                latent = np.add.reduceat(vectors[term], cuts, axis=0)
                size = np.linalg.norm(latent, axis=1)
                long = size >= reach.min()
                latent, size, at = latent[long], size[long], passage[cuts][long]
                along = latent @ wanted
                best: dict[tuple[int, int], tuple[float, float]] = {}
                for p, k in np.argwhere(along >= np.maximum(reach, MIN_COSINE * size[:, None])).tolist():
                    row = int(np.searchsorted(firsts, at[p], side="right")) - 1
                    start = (int(at[p]) - int(firsts[row])) * STEP
                    words = np.frombuffer(rows["terms"].iloc[row], dtype=np.int32)
                    near = words[max(0, start - len(items[k])):start + 2 * STEP + len(items[k])]
                    overlap = common_length(items[k], near) / len(items[k])
                    if overlap >= min_overlap and common_length(answers[k], near) >= MIN_ANSWER * len(answers[k]):
                        best[row, k] = max(best.get((row, k), (0, 0)), (overlap, float(along[p, k] / size[p])))
                if best:
                    yield pd.DataFrame([(rows["doc_id"].iloc[r], k, c, o) for (r, k), (o, c) in best.items()],
                                       columns=["doc_id", "item", "cosine", "overlap"])

    found = coded.mapInPandas(searched, schema).groupBy("doc_id", "item").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
    return found.join(F.broadcast(ids), "item").select("doc_id", "item_id", "cosine", "overlap")


def find_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item."""
    return find_matches(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
