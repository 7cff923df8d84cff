"""Language identification by compression.

One byte context tree per language, fitted on labelled documents, gives the
exact length in bits to which that language's statistics compress a text; the
language with the shortest code wins.  The statistics are frozen after the
fit, so the result for a text depends on nothing but the text.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.context_tree import ContextTree, fit
from strata.llm.workers import release

UNDETERMINED = "und"
#: Texts scored at once.
ROWS = 500
#: Labelled documents learned from, per language, and the most characters taken of each.
SAMPLE_DOCS, SAMPLE_CHARS = 400, 50_000
#: Characters learned from over all languages, which bounds the memory of the fit.
TOTAL_CHARS = 20_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept out of training: a quarter of the ids, by checksum."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def train(labelled: DataFrame, docs: int = SAMPLE_DOCS, chars: int = SAMPLE_CHARS, order: int = 3) -> ContextTree:
    """Fit the models on a sample of rows (``doc_id``, ``text``, ``lang``).

    Of each language the ``docs`` rows with the smallest hash of their id are
    used; only these reach Spark's driver.  Of a text longer than ``chars``
    characters, or than its share of ``TOTAL_CHARS``, a slice from a random
    place is taken.  Rows without a text or language are left out.
    """
    rows = labelled.select("text", "lang", F.xxhash64("doc_id", "text").alias("h")).where(
        F.col("lang").isNotNull() & F.col("text").isNotNull())
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return fit({}, order)
    # A cut on the hash that about 1.2 times the wanted rows pass, so that no task sorts a whole language.
    cut = F.create_map(*(F.lit(x) for lang, n in counts.items()
                         for x in (lang, min(1.0, (1.2 * docs + 30) / n))))
    share = F.col("h") / F.lit(2.0 ** 64) + F.lit(0.5)
    size = max(1, min(chars, TOTAL_CHARS // sum(min(docs, n) for n in counts.values())))
    start = F.pmod("h", F.greatest(F.length("text") - size, F.lit(0)) + 1).cast("int") + 1
    part = F.substring("text", start, F.lit(size)).cast("binary")
    samples: dict[str, list] = defaultdict(list)
    for r in rows.where(share <= cut[F.col("lang")]).select("h", "lang", part.alias("text")).collect():
        samples[r["lang"]].append((r["h"], bytes(r["text"])))
    return fit({k: [t for _, t in sorted(v)[:docs]] for k, v in samples.items()}, order)


def identify(text: Column, model: ContextTree, spark: SparkSession) -> Column:
    """A struct of ``lang`` and ``score`` (0 to 1) for a text column.

    ``score`` is the posterior probability of the language when all are
    equally likely beforehand.  A null text, one without a letter, and any
    text when nothing was learned, get ``und`` with score 0.  Ties go to the
    language first in the alphabet.
    """
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def scored(texts: pd.Series) -> pd.DataFrame:
        release()
        tree = shared.value
        lang = np.full(len(texts), UNDETERMINED, dtype=object)
        score = np.zeros(len(texts))
        rows = np.flatnonzero(texts.notna().to_numpy())
        for start in range(0, len(rows) if tree.labels else 0, ROWS):
            part = rows[start:start + ROWS]
            bits = tree.code_lengths([texts.iloc[i] for i in part])
            best = bits.argmin(axis=1)
            lang[part] = np.array(tree.labels, dtype=object)[best]
            score[part] = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
        return pd.DataFrame({"lang": lang, "score": score})

    return scored(F.when(text.rlike(r"\p{L}"), text).cast("binary"))


def predict_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document, learned from the documents not held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = train(docs.where(~held_out()))
    found = docs.select("doc_id", identify(F.col("text"), model, spark).alias("found"))
    return found.select("doc_id", held_out().alias("held_out"),
                        F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))
