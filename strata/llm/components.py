"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def component_roots(links: DataFrame) -> DataFrame:
    """The smallest node of each linked node's component, as (``node``, ``root``).

    ``links`` has the columns ``a`` and ``b``, undirected, in any order and
    with repeats; links to oneself and nulls are ignored.  Each round hangs
    every node's larger neighbours on its smallest one, then every node and
    its smaller neighbours on the smallest of those, which needs a number of
    rounds that grows with the logarithm of the graph.  A node's neighbours
    are only aggregated and joined, never gathered, and each round is
    checkpointed.
    """
    checkpoint_dir(links.sparkSession)
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        large = (both.where("b > a").join(least, "a")
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        pairs = (small.select("a", F.col("m").alias("b"))
                 .union(small.where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b")))
                 .distinct().checkpoint())
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
