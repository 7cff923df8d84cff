"""Data-quality building blocks.

A *check* returns the offending rows (empty means the data passed); a
*profile* returns values to inspect.  A predicate that evaluates to NULL
flags nothing.  Group counts use ``groupBy().count()``, which combines on the
map side, so a key that repeats in a large share of rows costs no more than
any other key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import is_padded


def repeated_keys(df: DataFrame, key: str, count_name: str = "row_count", flag_null: bool = False) -> DataFrame:
    """Key values held by more than one row (NULL is one value).

    With ``flag_null`` a NULL key is reported even when it occurs once.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    cond = F.col(count_name) > 1
    if flag_null:
        cond = cond | F.col(key).isNull()
    return counts.where(cond)


def padded_rows(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows where any of ``columns`` has leading or trailing spaces."""
    return df.where(any_true([is_padded(c) for c in columns]))


def any_true(conds: list[Column]) -> Column:
    """OR of predicates where NULL counts as false."""
    return reduce(lambda a, b: a | b, [F.coalesce(c, F.lit(False)) for c in conds])


def distinct_values(df: DataFrame, *columns: str) -> DataFrame:
    """The distinct values (NULL included) of the given columns."""
    return df.select(*columns).distinct()


def violation_count(name: str, check: DataFrame, **labels: str) -> DataFrame:
    """One row: the labels, the check name and the number of rows the check returns."""
    cols = [F.lit(v).alias(k) for k, v in labels.items()]
    return check.agg(F.count(F.lit(1)).alias("violations")).select(*cols, F.lit(name).alias("name"), "violations")


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)
