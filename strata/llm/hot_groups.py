"""Joining rows with their groups when a few groups hold a large part of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more than one in this many of all grouped rows are joined by broadcast; there are fewer than that.
SHARE = 1000


def join_groups(rows: DataFrame, groups: DataFrame, key: str, size: str, how: str = "inner") -> DataFrame:
    """``rows`` joined (``inner`` or ``left``) with ``groups``, which has one row per ``key`` and its number of rows in ``size``.

    Rows of large groups stay where they are, so that none of them fills a
    task.  Both tables are read several times and should be checkpoints or cheap.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    is_large = F.col(size) * SHARE > total
    large, small = F.broadcast(groups.where(is_large)), groups.where(~is_large)
    rest = rows.join(large.select(key), key, "left_anti")
    if how == "left":  # rows without a key would all meet in one task
        keyless = rest.where(F.col(key).isNull())
        rest = rest.where(F.col(key).isNotNull())
        return rows.join(large, key).unionByName(rest.join(small, key, "left")).unionByName(keyless, allowMissingColumns=True)
    return rows.join(large, key).unionByName(rest.join(small, key))
