"""Validity intervals and neighbouring versions, computed over range partitions.

A version is valid from its own start until the day before the next
version's start; the last version is open (NULL end).  "Next" and "previous"
follow a total order within a key.

A window partitioned by the key would put every version of a key into one
task.  Instead the rows are range-partitioned and sorted on (key, order) and
checkpointed (``ordered_partitions``), so a key with very many versions is
spread over several partitions.  Inside each partition the neighbour comes
from a window over (partition, key) slices; for the last row of a partition
(first row, for the previous neighbour) it comes from the first (last) row of
the next (previous) non-empty partition when that row has the same key.
Only one boundary row per partition is collected to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.keys import ordered_partitions
from strata.operators.ordering import Order, asc


def _same_keys(keys: list[str], prefix: str) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def with_neighbour(
    df: DataFrame, keys: list[str], orders: list[Order], value: str, name: str, following: bool = True
) -> DataFrame:
    """Add ``name``: ``value`` of the next (or previous) row of the same keys under ``orders``.

    NULL for the last (first) row of a key.  Keys are compared NULL-safely.
    """
    spark = df.sparkSession
    tagged = ordered_partitions(df, [asc(k, True) for k in keys] + orders)
    w = Window.partitionBy("_pid", *keys).orderBy("_pos")
    local = (F.lead if following else F.lag)(F.col(value)).over(w)
    # The neighbour partition contributes its first row (following) or last row (preceding).
    pick = F.min_by if following else F.max_by
    edges = tagged.groupBy("_pid").agg(
        pick(F.struct(*[F.col(k) for k in keys], F.col(value).alias("_value")), "_pos").alias("edge"),
        F.min("_pos").alias("_min_pos"),
        F.max("_pos").alias("_max_pos"),
    )
    # Per partition, the edge row of the nearest non-empty partition after (before) it.
    ordered_rows = sorted(edges.collect(), key=lambda r: r["_pid"])
    links = []
    seq = ordered_rows if following else list(reversed(ordered_rows))
    for i, r in enumerate(seq):
        nxt = seq[i + 1]["edge"] if i + 1 < len(seq) else None
        bound = r["_max_pos"] if following else r["_min_pos"]
        links.append((r["_pid"], bound, *(list(nxt) if nxt is not None else [None] * (len(keys) + 1))))
    key_types = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    schema = ", ".join(
        ["_pid int", "_bound bigint"]
        + [f"`_n_{k}` {key_types[k]}" for k in keys]
        + [f"_n_value {key_types[value]}"]
    )
    link_df = spark.createDataFrame(links, schema)
    joined = tagged.withColumn("_local", local).join(F.broadcast(link_df), "_pid")
    at_edge = (F.col("_pos") == F.col("_bound")) & _same_keys(keys, "_n_")
    out = joined.withColumn(name, F.when(at_edge, F.col("_n_value")).otherwise(F.col("_local")))
    return out.select(*df.columns, name)


def with_validity_end(df: DataFrame, keys: list[str], start: str, end: str, orders: list[Order]) -> DataFrame:
    """Set ``end`` to the next version's start minus one day (NULL for the last)."""
    nxt = with_neighbour(df.drop(end) if end in df.columns else df, keys, orders, start, "_next_start")
    return nxt.withColumn(end, F.date_sub(F.col("_next_start"), 1)).drop("_next_start")


def with_previous(df: DataFrame, keys: list[str], orders: list[Order], value: str, name: str) -> DataFrame:
    """Add ``name``: the value of the version before, in the given order (NULL for the first)."""
    return with_neighbour(df, keys, orders, value, name, following=False)
