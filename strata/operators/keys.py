"""Dense surrogate keys and global ranks without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted on the full order
(``orderBy``), the result is checkpointed so that partition boundaries and
in-partition order are fixed, and each row's number is

    (rows in all earlier partitions) + (its position in its partition) + 1.

The position comes from ``monotonically_increasing_id`` (partition index in
the upper bits, position in the lower 33 bits) evaluated over the
checkpointed partitions.  The per-partition counts are one row per
partition, so collecting them to the driver is bounded by the partition
count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.operators.ordering import Order
from strata.session import checkpoint_dir

_POSITION_BITS = 33


def ordered_partitions(df: DataFrame, orders: list[Order]) -> DataFrame:
    """Range-partitioned, sorted and checkpointed copy of ``df`` with ``_pid`` and ``_pos``."""
    checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*[o.spark() for o in orders]).checkpoint(eager=True)
    mid = F.monotonically_increasing_id()
    return ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (mid - F.shiftleft(F.spark_partition_id().cast("bigint"), _POSITION_BITS)).alias("_pos"),
    )


def _partition_offsets(tagged: DataFrame, weight: str | None = None) -> DataFrame:
    """Cumulative row count (or weight) of all earlier partitions, per partition."""
    measure = F.count(F.lit(1)) if weight is None else F.sum(weight)
    counts = sorted((r["_pid"], r["n"] or 0) for r in tagged.groupBy("_pid").agg(measure.alias("n")).collect())
    running, rows = 0, []
    for pid, n in counts:
        rows.append((pid, running))
        running += n
    spark = tagged.sparkSession
    return spark.createDataFrame(rows, "_pid int, _offset bigint")


def with_dense_key(df: DataFrame, key: str, orders: list[Order]) -> DataFrame:
    """Prepend ``key``: rows numbered 1..N without gaps in the given order.

    Make ``orders`` total (end with every column) so that the numbering of
    distinct rows is deterministic; rows equal in every ordered column are
    interchangeable.
    """
    tagged = ordered_partitions(df, orders)
    offsets = _partition_offsets(tagged)
    numbered = tagged.join(F.broadcast(offsets), "_pid").withColumn(key, F.col("_offset") + F.col("_pos") + 1)
    return numbered.select(key, *df.columns)


def rank_of_values(values: DataFrame, column: str, orders: list[Order], name: str, weight: str) -> DataFrame:
    """Rank each distinct value: 1 + total ``weight`` of all values before it.

    ``values`` holds one row per distinct ``column`` value and its ``weight``
    (the number of rows carrying it), so ties share the lowest rank.  Runs on
    the distinct values only, range-partitioned like ``with_dense_key``.
    """
    tagged = ordered_partitions(values, orders)
    offsets = _partition_offsets(tagged, weight)
    # Within a partition, the weight of the values before each value.
    w = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(weight).over(w), F.lit(0))
    ranked = tagged.join(F.broadcast(offsets), "_pid").withColumn(name, (F.col("_offset") + before + 1))
    return ranked.select(column, name)
