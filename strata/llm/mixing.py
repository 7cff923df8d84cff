"""Mix sources to target weights by temperature.

A source's weight is its share of all tokens to the power alpha, normalised:
alpha 1 keeps the natural mix and alpha 0 gives every source the same weight.
Alpha is bisected to meet a target entropy of the weights, or to flatten them
as far as no source is repeated more often than allowed.  The weights are then
realised under a token budget: a source is read in whole passes, and of a last
pass the first blocks of a random permutation are taken.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_dir

#: Most passes over a source for each pass over the least repeated one.
MAX_REPEATS = 1.5
#: Blocks that a source's documents are dealt into; a quota is met to within one block.
BLOCKS = 4096


def word_count(text: str = "text") -> Column:
    """Words of a text, the default measure of its tokens; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def weights_at(tokens: dict, alpha: float) -> dict:
    """Normalised weights of sources with the given tokens; sources without tokens get none."""
    total = sum(tokens.values())
    raw = {k: (n / total) ** alpha if n else 0.0 for k, n in tokens.items()} if total else dict.fromkeys(tokens, 0.0)
    norm = sum(raw.values()) or 1
    return {k: x / norm for k, x in raw.items()}


def entropy(weights: dict) -> float:
    return -sum(w * math.log(w) for w in weights.values() if w > 0)


def repetition(tokens: dict, weights: dict) -> float:
    """How often the most repeated source is read for each pass over the least repeated one."""
    rates = [weights[k] / n for k, n in tokens.items() if n]
    return max(rates) / min(rates) if rates else 1.0


def find_exponent(tokens: dict, target_entropy: float | None = None, max_repeats: float = MAX_REPEATS) -> float:
    """The exponent in [0, 1] whose weights have the target entropy or, without one, repeat sources as much as allowed.

    Both the entropy and the repetition fall as the exponent grows; where the
    aim cannot be met, the nearest end of the range is returned.
    """
    def too_flat(alpha: float) -> bool:
        weights = weights_at(tokens, alpha)
        return entropy(weights) > target_entropy if target_entropy is not None else repetition(tokens, weights) > max_repeats

    low, high = 0.0, 1.0
    if not too_flat(low):
        return low
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def mix(docs: DataFrame, copy: str | None = None, tokens: Column | None = None, budget: int | None = None,
        target_entropy: float | None = None, max_repeats: float = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """Repeat or leave out documents so that sources come in their target weights.

    ``docs`` has the columns ``doc_id``, ``text`` and ``source`` (null is a
    source of its own) and keeps all its columns; a document that is taken n
    times comes back as n rows, numbered from 0 in a column named ``copy`` if
    that is given.  ``tokens`` measures a row and defaults to the words of
    ``text``.  Without a ``budget`` in tokens, the least repeated source is
    read exactly once, so that no document is left out.  Rows without tokens
    are kept once.  One row per source reaches the driver.
    """
    block = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(BLOCKS))
    place = F.xxhash64("source", block, F.lit(seed + 1))  # puts a source's blocks in random order
    tokens = word_count() if tokens is None else tokens
    blocks = (docs.select("source", place.alias("place"), tokens.alias("tokens")).where("tokens > 0")
              .groupBy("source", "place").agg(F.sum("tokens").alias("tokens")))
    checkpoint_dir(docs.sparkSession)
    blocks = blocks.checkpoint()
    total = {r["source"]: r["tokens"] for r in blocks.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    weights = weights_at(total, find_exponent(total, target_entropy, max_repeats))
    if budget is None:
        budget = max((n / weights[k] for k, n in total.items()), default=0)
    reads = {k: budget * weights[k] / n for k, n in total.items()}
    quotas = docs.sparkSession.createDataFrame(
        [(k, int(x + 1e-9), max(0.0, (x - int(x + 1e-9)) * total[k])) for k, x in reads.items()],
        f"source {dict(docs.dtypes)['source']}, passes int, rest double")

    # A last pass takes the blocks up to the one that comes nearest to the quota.
    so_far = F.sum("tokens").over(Window.partitionBy("source").orderBy("place"))
    taken = blocks.withColumn("so_far", so_far).alias("b").join(F.broadcast(quotas).alias("q"), F.col("b.source").eqNullSafe(F.col("q.source")))
    plan = taken.groupBy("q.source", "passes").agg(F.max(F.when(F.expr("so_far - tokens / 2 <= rest"), F.col("place"))).alias("last"))

    own = "mix"
    while any(c.lower().startswith(own) for c in docs.columns):
        own += "_"
    plan = plan.select(F.struct("source", "passes", "last").alias(own))
    times = F.when(tokens > 0, F.col(f"{own}.passes") + F.coalesce((place <= F.col(f"{own}.last")).cast("int"), F.lit(0))).otherwise(1)
    rows = docs.join(F.broadcast(plan), docs["source"].eqNullSafe(F.col(f"{own}.source")), "left").withColumn(own, times)
    number = F.explode(F.sequence(F.lit(0), F.col(own) - 1)).alias(copy or own)
    rows = rows.where(F.col(own) > 0).select(*(docs[c] for c in docs.columns), number)
    return rows if copy else rows.drop(own)


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents of the mix, once for each copy."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "source", "text")
    return mix(docs, copy="copy").select("doc_id", "source", "copy")
