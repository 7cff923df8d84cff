"""Left outer equi-joins that stay balanced when join keys are skewed.

Sales lines reference customers and products very unevenly (one customer or
product can carry a large share of all lines).  A plain sort-merge join would
send every line of such a key to one task.  ``left_lookups`` therefore

1. broadcasts each right side whose size, measured first, is within the given
   rows and bytes (text and nested columns are measured, other columns count
   at their fixed width) - the left side is not shuffled for it;
2. for all the others reads the left side once to find the keys that hold more
   than ``1/hot_share`` of its rows, whatever column they are in, and then joins
   with a *salt*: rows of a hot key, and rows without a key, are dealt over many
   tasks, and the right rows of hot keys are repeated once per salt value.

So however many large tables are looked up, the left side is read twice: once
for the hot keys, once for the join.  Semantics are exactly those of
``left.join(right, on, "left")``: unmatched left rows survive with NULLs, NULL
keys never match and repeated right keys multiply rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, MapType

DEFAULT_BROADCAST_ROWS = 2_000_000
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024
DEFAULT_HOT_SHARE = 64
# Bytes of a right side that one task may hold as a hash table; the left side then needs no sort.
DEFAULT_HASHED_BYTES = 16 * 1024 * 1024
# Bytes per value of fixed-width types (text and binary are measured).
_FIXED_WIDTH = {"boolean": 1, "byte": 1, "short": 2, "integer": 4, "date": 4, "float": 4}


@dataclass(frozen=True)
class Lookup:
    """One table to look up: rows of ``right`` whose ``right_key`` equals the left side's ``left_key``.

    ``extra`` is an additional join predicate written with column names that
    are unique across both sides (a range condition, for example).
    """

    right: DataFrame
    left_key: str
    right_key: str
    extra: Column | None = None


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df`` in one job: lengths of texts and nested values summed, other types at fixed width."""
    kinds = {f.name: f.dataType.typeName() for f in df.schema.fields}
    nested = [c for c, kind in kinds.items() if kind in ("array", "map", "struct")]
    text = [c for c, kind in kinds.items() if kind in ("string", "binary")]
    fixed = sum(_FIXED_WIDTH.get(kind, 8) for c, kind in kinds.items() if c not in text)
    values = [F.col(f"`{c}`") for c in text] + [F.to_json(F.struct(F.col(f"`{c}`"))) for c in nested]
    text_bytes = [F.coalesce(F.sum(F.octet_length(v)), F.lit(0)) for v in values]
    total = F.lit(0)
    for t in text_bytes:
        total = total + t
    row = df.agg(F.count(F.lit(1)).alias("n"), total.alias("b")).first()
    return row["n"], row["b"] + row["n"] * fixed


def hot_keys(df: DataFrame, columns: list[str], share: int = DEFAULT_HOT_SHARE) -> dict[str, list[int]]:
    """Hashes (``xxhash64``) of the values with more than ``1/share`` of the rows, for each column, in one pass.

    Each task counts in a sketch of fixed size, so neither memory nor what is
    moved grows with the number of distinct values.  Counts are exact for few
    values, else off by far less than such a share; a value close to it may be
    taken or left, which changes only how rows are dealt.
    """
    names = list(dict.fromkeys(columns))
    hashes = [F.when(F.col(c).isNotNull(), F.xxhash64(c)) for c in names]
    # Two more than can be that frequent, as missing values may be listed too.
    top = [F.call_function("approx_top_k", h, F.lit(share + 2), F.lit(max(4096, 64 * share))).alias(f"_{i}") for i, h in enumerate(hashes)]
    found = df.agg(F.count(F.lit(1)).alias("_rows"), *top).first()
    return {c: [v["item"] for v in found[f"_{i}"] or [] if v["item"] is not None and v["count"] * share > found["_rows"]]
            for i, c in enumerate(names)}


def _can_salt(left: DataFrame, lookup: Lookup) -> bool:
    """Hot keys are told by their hashes, so both sides need one type whose equal values hash alike."""
    mine, other = left.schema[lookup.left_key].dataType, lookup.right.schema[lookup.right_key].dataType
    return mine == other and not isinstance(mine, FractionalType)


def salted_lookups(left: DataFrame, lookups: list[Lookup], hot_share: int = DEFAULT_HOT_SHARE, hashed: list[Lookup] = ()) -> DataFrame:
    """Look up tables too large to broadcast; reads ``left`` twice however many they are.

    A task's share of the tables in ``hashed`` is held as a hash table instead of sorting both sides.
    """
    salted = [x for x in lookups if _can_salt(left, x)]
    hot = hot_keys(left, [x.left_key for x in salted], hot_share) if salted else {}
    # The salt depends on the row alone, so that a repeated task deals its rows in the same way.
    own = F.xxhash64(*[F.col(f"`{f.name}`") for f in left.schema.fields if not isinstance(f.dataType, MapType)])
    out, names = left, left.columns
    for key, hashes in hot.items():
        spread = F.col(key).isNull() | F.xxhash64(key).isin(hashes)
        out = out.withColumn(f"_salt_{key}", F.when(spread, F.pmod(own, F.lit(hot_share))).otherwise(0).cast("int"))
    for x in lookups:
        right, on = x.right, F.col(x.left_key) == F.col(x.right_key)
        if x in salted:
            repeated = F.xxhash64(x.right_key).isin(hot[x.left_key])
            copies = F.when(repeated, F.sequence(F.lit(0), F.lit(hot_share - 1))).otherwise(F.array(F.lit(0)))
            right = right.withColumn("_copy", F.explode(copies))
            on = on & (F.col(f"_salt_{x.left_key}") == F.col("_copy"))
        right = right.hint("shuffle_hash") if x in hashed else right
        out = out.join(right, on if x.extra is None else on & x.extra, "left").drop("_copy")
        names = names + x.right.columns
    return out.select(*[F.col(f"`{c}`") for c in names])


def left_lookups(
    left: DataFrame,
    lookups: list[Lookup],
    broadcast_rows: int | None = None,
    hot_share: int = DEFAULT_HOT_SHARE,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN every table of ``lookups`` on its key, skew-safe.

    Column names must be unique over all sides.  Output columns: all of
    ``left``, then those of each table that was broadcast, then those of the
    others (right keys included).
    """
    max_rows = DEFAULT_BROADCAST_ROWS if broadcast_rows is None else broadcast_rows
    max_bytes = DEFAULT_BROADCAST_BYTES if broadcast_bytes is None else broadcast_bytes
    large, hashed = [], []
    partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    for x in lookups:
        rows, size = measured_size(x.right)
        if rows <= max_rows and size <= max_bytes:
            on = F.col(x.left_key) == F.col(x.right_key)
            left = left.join(F.broadcast(x.right), on if x.extra is None else on & x.extra, "left")
        else:
            large.append(x)
            # Rows of a table take some 32 bytes besides their values.
            if size + 32 * rows <= partitions * DEFAULT_HASHED_BYTES:
                hashed.append(x)
    return salted_lookups(left, large, hot_share, hashed) if large else left


def left_lookup(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    broadcast_rows: int | None = None,
    hot_share: int = DEFAULT_HOT_SHARE,
    extra: Column | None = None,
    broadcast_bytes: int | None = None,
) -> DataFrame:
    """``left`` LEFT JOIN ``right`` ON left_key = right_key [AND extra], skew-safe; see ``left_lookups``."""
    return left_lookups(left, [Lookup(right, left_key, right_key, extra)], broadcast_rows, hot_share, broadcast_bytes)
