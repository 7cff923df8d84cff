"""Keep one row per key: the first under a given order.

Implemented as ``groupBy(key).agg(min(struct(sort key, row)))``.  Unlike a
``row_number()`` window this aggregates partially before the shuffle, so a
key that holds a large share of the rows is reduced to one row per input
partition on the map side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.ordering import Order, sort_key_fields


def first_per_key(df: DataFrame, keys: list[str], orders: list[Order]) -> DataFrame:
    """One row per distinct ``keys`` value: the first row under ``orders``.

    ``orders`` should end with enough columns to make the choice total
    (rows tied on every ordered column are then identical in them).
    Output columns and their order are those of ``df``.
    """
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    payload = [c for c in df.columns if c not in keys]
    best = F.min(F.struct(*sort_key_fields(orders, dtypes), F.struct(*payload).alias("_row"))).alias("_best")
    picked = df.groupBy(*keys).agg(best)
    return picked.select(*[F.col(k) if k in keys else F.col(f"_best._row.{k}").alias(k) for k in df.columns])
