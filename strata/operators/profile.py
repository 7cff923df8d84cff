"""Column profiles of raw text tables.

``column_profile`` unpivots a table to (column, value) pairs and counts each
distinct pair once; every statistic (rows, NULLs, blanks, padded values,
distinct values, text lengths) is then derived from that per-value count, so
the whole profile of a table is one shuffle whose map side already combines
repeated values.  ``null_counts`` needs no shuffle at all: one aggregate row
per table.  ``approx_profile`` replaces the exact distinct count with
HyperLogLog++ and re-counts exactly only the columns whose estimate is small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from strata.functions.text import is_blank, is_padded
from strata.operators.quality import union_all

# Timestamps are profiled on their ISO text.
TIMESTAMP_TEXT = "yyyy-MM-dd HH:mm:ss"
# Estimated distinct counts below this are re-counted exactly.
EXACT_BELOW = 1000


def as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    c = F.col(f"`{name}`")
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return F.date_format(c, TIMESTAMP_TEXT)
    return c.cast("string")


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, nulls, blanks, padded, distinct_values, min/max length."""
    pairs = F.array(
        *[F.struct(F.lit(i).alias("ordinal"), as_text(df, c).alias("value")) for i, c in enumerate(df.columns)]
    )
    long = df.select(F.explode(pairs).alias("p")).select("p.ordinal", "p.value")
    per_value = long.groupBy("ordinal", "value").agg(F.count(F.lit(1)).alias("n"))
    v, n = F.col("value"), F.col("n")
    stats = per_value.groupBy("ordinal").agg(
        F.sum(n).alias("rows"),
        F.coalesce(F.sum(F.when(v.isNull(), n)), F.lit(0)).alias("nulls"),
        F.coalesce(F.sum(F.when(is_blank(v), n)), F.lit(0)).alias("blanks"),
        F.coalesce(F.sum(F.when(is_padded(v), n)), F.lit(0)).alias("padded"),
        F.count(v).alias("distinct_values"),
        F.min(F.length(v)).alias("min_length"),
        F.max(F.length(v)).alias("max_length"),
    )
    names = df.sparkSession.createDataFrame(list(enumerate(df.columns)), "ordinal int, column_name string")
    return stats.join(F.broadcast(names), "ordinal").select(
        F.lit(table_name).alias("table_name"),
        "column_name",
        F.col("rows").cast("bigint"),
        F.col("nulls").cast("bigint"),
        F.col("blanks").cast("bigint"),
        F.col("padded").cast("bigint"),
        F.col("distinct_values").cast("bigint"),
        F.col("min_length").cast("int"),
        F.col("max_length").cast("int"),
    )


def _unpivot_one_row(agg: DataFrame, table_name: str, columns: list[str], measures: list[str]) -> DataFrame:
    """Turn one aggregate row with ``{measure}_{i}`` fields into one row per column."""
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), *[F.col(f"{m}_{i}").alias(m) for m in measures])
            for i, c in enumerate(columns)
        ]
    )
    return agg.select(F.explode(rows).alias("r")).select(F.lit(table_name).alias("table_name"), "r.*")


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows and NULLs; a single pass with no shuffle."""
    aggs = []
    for i, c in enumerate(df.columns):
        aggs.append(F.count(F.lit(1)).alias(f"rows_{i}"))
        aggs.append((F.count(F.lit(1)) - F.count(F.col(f"`{c}`"))).alias(f"nulls_{i}"))
    return _unpivot_one_row(df.agg(*aggs), table_name, df.columns, ["rows", "nulls"])


def approx_profile(df: DataFrame, table_name: str, rsd: float = 0.01) -> DataFrame:
    """Exact rows and NULLs with an estimated distinct count per column.

    Columns whose estimate is below ``EXACT_BELOW`` are counted exactly in a
    second pass over just those columns, so small domains are reported
    without estimation error.  Only one aggregate row per table reaches the
    driver.
    """
    aggs = []
    for i, c in enumerate(df.columns):
        col = as_text(df, c)
        aggs += [
            F.count(F.lit(1)).alias(f"rows_{i}"),
            (F.count(F.lit(1)) - F.count(col)).alias(f"nulls_{i}"),
            F.approx_count_distinct(col, rsd).alias(f"approx_{i}"),
        ]
    first = df.agg(*aggs).first()
    small = [i for i in range(len(df.columns)) if first[f"approx_{i}"] < EXACT_BELOW]
    exact = {}
    if small:
        row = df.agg(*[F.countDistinct(as_text(df, df.columns[i])).alias(f"d_{i}") for i in small]).first()
        exact = {i: row[f"d_{i}"] for i in small}
    rows = [
        (table_name, c, first[f"rows_{i}"], first[f"nulls_{i}"], exact.get(i, first[f"approx_{i}"]))
        for i, c in enumerate(df.columns)
    ]
    schema = "table_name string, column_name string, rows bigint, nulls bigint, approx_distinct bigint"
    return df.sparkSession.createDataFrame(rows, schema)


def profile_tables(tables: dict[str, DataFrame], profiler) -> DataFrame:
    """Apply a per-table profiler to each named table and union the results."""
    return union_all([profiler(df, name) for name, df in tables.items()])
