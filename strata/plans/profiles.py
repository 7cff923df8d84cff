"""Load-monitoring profiles of the six raw extracts, and schema conformance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators.profile import approx_profile, column_profile, null_counts, profile_tables
from strata.sources.extracts import read_extract, read_extracts
from strata.sources.schema import CUSTOMER_SCHEMA, conform


def profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """NULLs, blanks, padded values, distinct values and text lengths of every raw column."""
    return profile_tables(read_extracts(spark, root), column_profile)


def table_row_null_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row and NULL counts of every raw column (blank text is not NULL)."""
    return profile_tables(read_extracts(spark, root), null_counts)


def approx_profile_columns(spark: SparkSession, root: str) -> DataFrame:
    """Exact row and NULL counts with approximate distinct counts of every raw column."""
    return profile_tables(read_extracts(spark, root), approx_profile)


def conform_schema(spark: SparkSession, root: str) -> DataFrame:
    """The raw customer extract with its declared names, order and types."""
    return conform(read_extract(spark, root, "crm_cust_info"), CUSTOMER_SCHEMA)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_RAW = {
    "crm_cust_info": ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr",
                      "cst_create_date"],
    "crm_prd_info": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "crm_sales_details": ["sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt",
                          "sls_sales", "sls_quantity", "sls_price", "dwh_source_file", "dwh_received_ts"],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["ID", "CAT", "SUBCAT", "MAINTENANCE"],
}


def _text(c: str) -> str:
    return f"strftime({c}, '%Y-%m-%d %H:%M:%S')" if c == "dwh_received_ts" else c


PROFILE_COLUMNS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({_text(c)}) AS nulls,
       count(*) FILTER (WHERE trim({_text(c)}, ' ') = '') AS blanks,
       count(*) FILTER (WHERE {_text(c)} <> trim({_text(c)}, ' ')) AS padded,
       count(DISTINCT {_text(c)}) AS distinct_values, CAST(min(length({_text(c)})) AS INTEGER) AS min_length,
       CAST(max(length({_text(c)})) AS INTEGER) AS max_length FROM {t}"""
    for t, cols in _RAW.items()
    for c in cols
)

TABLE_ROW_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls FROM {t}"
    for t, cols in _RAW.items()
    for c in cols
)

CONFORM_SCHEMA_SQL = """
SELECT CASE WHEN regexp_full_match(cst_id, ' *-?[0-9]+ *') THEN TRY_CAST(trim(cst_id, ' ') AS INTEGER) END AS cst_id,
       cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
       CASE WHEN regexp_full_match(cst_create_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(cst_create_date AS DATE) END
         AS cst_create_date
FROM crm_cust_info
"""
