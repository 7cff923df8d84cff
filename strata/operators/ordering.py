"""Sort keys shared by aggregations and windows.

A struct compares field by field, so ``min(struct(...))`` returns the first
row of a group under a lexicographic order.  These helpers build struct
fields that encode direction and NULL placement explicitly, which lets a
top-1 per group run as a partial (map-side) aggregation instead of a window.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DateType, FractionalType, IntegralType, StringType, TimestampNTZType, TimestampType


@dataclass(frozen=True)
class Order:
    """One sort term: a column, a direction and where NULLs go."""

    column: str
    descending: bool = False
    nulls_first: bool = False

    def spark(self) -> Column:
        c = F.col(self.column)
        if self.descending:
            return c.desc_nulls_first() if self.nulls_first else c.desc_nulls_last()
        return c.asc_nulls_first() if self.nulls_first else c.asc_nulls_last()


def asc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, False, nulls_first)


def desc(column: str, nulls_first: bool = False) -> Order:
    return Order(column, True, nulls_first)


def _descending_value(c: Column, dtype: DataType) -> Column:
    """A value whose ascending order is the descending order of ``c``."""
    if isinstance(dtype, DateType):
        return -F.unix_date(c)
    if isinstance(dtype, (TimestampType, TimestampNTZType)):
        return -F.unix_micros(c.cast("timestamp"))
    if isinstance(dtype, IntegralType):
        return -c.cast("decimal(20,0)")
    if isinstance(dtype, FractionalType):
        return -c
    if isinstance(dtype, StringType):
        raise TypeError("descending text keys are not supported in a struct sort key")
    raise TypeError(f"cannot sort {dtype} descending in a struct sort key")


def sort_key_fields(orders: list[Order], dtypes: dict[str, DataType]) -> list[Column]:
    """Struct fields whose ascending comparison follows ``orders``."""
    fields: list[Column] = []
    for i, o in enumerate(orders):
        c = F.col(o.column)
        null_rank = c.isNotNull() if o.nulls_first else c.isNull()
        value = _descending_value(c, dtypes[o.column]) if o.descending else c
        fields.append(null_rank.alias(f"_n{i}"))
        fields.append(value.alias(f"_v{i}"))
    return fields
