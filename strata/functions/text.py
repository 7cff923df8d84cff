"""Text cleansing and code decoding.

All functions take and return Columns and use only built-in expressions, so
they stay inside whole-stage code generation.  "Spaces" means the space
character only: tabs and other white space are data and are kept.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NA = "n/a"

# Code tables of the CRM and ERP extracts (code -> label).
MARITAL_STATUS_CODES = {"S": "Single", "M": "Married"}
GENDER_CODES = {"F": "Female", "M": "Male"}
PRODUCT_LINE_CODES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# ERP genders: single letters and spelled-out words.
GENDER_SYNONYMS = {"Female": ["F", "FEMALE"], "Male": ["M", "MALE"]}
# ERP countries, matched case-sensitively after trimming.
COUNTRY_SYNONYMS = {"Germany": ["DE"], "United States": ["US", "USA"]}


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Remove leading and trailing space characters (tabs survive)."""
    return F.trim(col_(c))


def is_padded(c: Column | str) -> Column:
    """True when a value has outer spaces; NULL for NULL input."""
    c = col_(c)
    return c != trim_spaces(c)


def is_blank(c: Column | str) -> Column:
    """True for empty or all-space text; NULL for NULL input."""
    return trim_spaces(c) == ""


def decode(
    c: Column | str,
    labels: Mapping[str, Sequence[str] | str],
    default: Column | str | None = NA,
    fold_case: bool = True,
) -> Column:
    """Map a code to its label after trimming spaces (and upper-casing).

    ``labels`` maps each label to one code or a list of codes.  Unmatched
    values, NULL included, give ``default``; a Column default passes values
    through.
    """
    key = trim_spaces(c)
    if fold_case:
        key = F.upper(key)
    out = None
    for label, codes in labels.items():
        codes = [codes] if isinstance(codes, str) else list(codes)
        cond = key.isin(*codes)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    fallback = default if isinstance(default, Column) else F.lit(default)
    return out.otherwise(fallback) if out is not None else fallback


def _by_label(codes: Mapping[str, str]) -> dict[str, str]:
    return {label: code for code, label in codes.items()}


def marital_status(c: Column | str) -> Column:
    """S -> Single, M -> Married (any case, padded); else n/a."""
    return decode(c, _by_label(MARITAL_STATUS_CODES))


def crm_gender(c: Column | str) -> Column:
    """F -> Female, M -> Male; a spelled-out word is not a code and gives n/a."""
    return decode(c, _by_label(GENDER_CODES))


def product_line(c: Column | str) -> Column:
    """M, R, S, T -> Mountain, Road, Other Sales, Touring; else n/a."""
    return decode(c, _by_label(PRODUCT_LINE_CODES))


def erp_gender(c: Column | str) -> Column:
    """F/FEMALE -> Female, M/MALE -> Male in any case; else n/a."""
    return decode(c, GENDER_SYNONYMS)


def country_name(c: Column | str) -> Column:
    """Country codes to names, case-sensitively; blank or NULL -> n/a.

    Values that are no known code pass through trimmed, case unchanged.
    """
    trimmed = trim_spaces(c)
    named = decode(c, COUNTRY_SYNONYMS, default=trimmed, fold_case=False)
    return F.when(trimmed.isNull() | (trimmed == ""), F.lit(NA)).otherwise(named)


def category_id(product_key: Column | str) -> Column:
    """Characters 1-5 of a raw product key, hyphens turned into underscores."""
    return F.translate(F.substring(col_(product_key), 1, 5), "-", "_")


def product_number(product_key: Column | str) -> Column:
    """The product number: a raw product key from character 7, up to 100 characters."""
    return F.substring(col_(product_key), 7, 100)


def strip_prefix(c: Column | str, prefix: str = "NAS", keep: int = 100) -> Column:
    """Remove one leading, case-sensitive prefix (keeping up to ``keep`` characters)."""
    c = col_(c)
    return F.when(c.startswith(prefix), F.substring(c, len(prefix) + 1, keep)).otherwise(c)


def strip_hyphens(c: Column | str) -> Column:
    """Remove every hyphen."""
    return F.translate(col_(c), "-", "")


def prefer_known(primary: Column | str, fallback: Column | str, unknown: str = NA) -> Column:
    """The primary value unless it is unknown or NULL, then the fallback, then unknown."""
    return F.coalesce(F.nullif(col_(primary), F.lit(unknown)), col_(fallback), F.lit(unknown))
