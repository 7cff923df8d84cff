"""Parsing raw extract text into typed values.

Raw extracts are all text.  Every parser returns NULL for text it cannot
read instead of failing, so one bad cell never stops a load (this also holds
with ANSI mode on, since only ``try_*`` conversions are used).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import col_

INT_TEXT = r"^ *-?[0-9]+ *\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_TEXT = r"^[0-9]{8}\z"

# Value classes for type inference, tried in this order after trimming spaces.
SIGNED_INT = r"^[+-]?[0-9]+\z"
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+|[0-9]+)([eE][+-]?[0-9]+)?\z"
DATE_YMD_DASH = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})\z"
DATE_YMD_SLASH = r"^([0-9]{4})/([0-9]{1,2})/([0-9]{1,2})\z"
DATE_MDY_SLASH = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})\z"


def int_text(c: Column | str) -> Column:
    """Integer text (optional minus, digits, outer spaces) as int; else NULL.

    Values outside the int range are NULL as well.
    """
    c = col_(c)
    return F.when(c.rlike(INT_TEXT), F.trim(c).try_cast("int"))


def iso_date(c: Column | str) -> Column:
    """A valid ``yyyy-MM-dd`` calendar date; anything else is NULL."""
    c = col_(c)
    return F.when(c.rlike(ISO_DATE_TEXT), c.try_cast("date"))


def compact_date(c: Column | str) -> Column:
    """A ``yyyyMMdd`` date: 0, NULL or a length other than 8 is NULL.

    Impossible calendar dates are NULL; there is no range check.
    """
    c = col_(c)
    return F.when(c.rlike(COMPACT_DATE_TEXT), F.concat_ws("-", c.substr(1, 4), c.substr(5, 2), c.substr(7, 2)).try_cast("date"))


def _date_from_parts(y: Column, m: Column, d: Column) -> Column:
    iso = F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))
    return F.try_to_date(iso, "yyyy-MM-dd")


def loose_date(c: Column | str) -> Column:
    """A valid date written ``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy``; else NULL."""
    c = col_(c)

    def part(pattern: str, i: int) -> Column:
        return F.regexp_extract(c, pattern, i)

    return (
        F.when(c.rlike(DATE_YMD_DASH), _date_from_parts(part(DATE_YMD_DASH, 1), part(DATE_YMD_DASH, 2), part(DATE_YMD_DASH, 3)))
        .when(c.rlike(DATE_YMD_SLASH), _date_from_parts(part(DATE_YMD_SLASH, 1), part(DATE_YMD_SLASH, 2), part(DATE_YMD_SLASH, 3)))
        .when(c.rlike(DATE_MDY_SLASH), _date_from_parts(part(DATE_MDY_SLASH, 3), part(DATE_MDY_SLASH, 1), part(DATE_MDY_SLASH, 2)))
    )


def value_type(c: Column | str) -> Column:
    """Classify raw text as ``int``, ``double``, ``date`` or ``string``.

    Rules, first match wins, outer spaces ignored: NULL or empty -> string;
    optional sign and digits -> int; decimal or exponent number -> double;
    a valid date as ``yyyy-M-d``, ``yyyy/M/d`` or ``M/d/yyyy`` -> date;
    anything else -> string.
    """
    t = F.trim(col_(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit("string"))
        .when(t.rlike(SIGNED_INT), F.lit("int"))
        .when(t.rlike(DECIMAL_NUMBER), F.lit("double"))
        .when(loose_date(t).isNotNull(), F.lit("date"))
        .otherwise(F.lit("string"))
    )
