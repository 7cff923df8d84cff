"""Silver layer: the six cleansing jobs, raw extract -> typed table.

Each ``cleanse_*`` function is a pure DataFrame -> DataFrame transformation
and each same-named job (``silver_*``) reads its extract from a root folder.
Only the customer job (latest version per id) and the product job (validity
intervals over range partitions) shuffle; the other four are single
projections that run in the scan's stage.

Every table gets ``dwh_create_date`` = the load date ``as_of``.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.amounts import derived_price, repaired_sales
from strata.functions.parse import compact_date, int_text, iso_date
from strata.functions.text import (
    category_id,
    country_name,
    crm_gender,
    erp_gender,
    marital_status,
    product_line,
    product_number,
    strip_hyphens,
    strip_prefix,
    trim_spaces,
)
from strata.operators.latest import first_per_key
from strata.operators.ordering import asc, desc
from strata.operators.validity import with_validity_end
from strata.sources.extracts import read_extract

CUSTOMER_COLUMNS = [
    "cst_id", "cst_key", "cst_firstname", "cst_lastname",
    "cst_marital_status", "cst_gndr", "cst_create_date",
]
PRODUCT_COLUMNS = [
    "prd_id", "cat_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt",
]
SALES_COLUMNS = [
    "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
    "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
]

# The silver tables and the raw extract each one is built from (same name).
SILVER_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details",
    "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2",
]


def _stamp(df: DataFrame, as_of: date) -> DataFrame:
    return df.withColumn("dwh_create_date", F.lit(as_of))


def typed_customers(raw: DataFrame) -> DataFrame:
    """CRM customer rows typed and cleansed, every version kept."""
    return raw.select(
        int_text("cst_id").alias("cst_id"),
        F.col("cst_key"),
        trim_spaces("cst_firstname").alias("cst_firstname"),
        trim_spaces("cst_lastname").alias("cst_lastname"),
        marital_status("cst_marital_status").alias("cst_marital_status"),
        crm_gender("cst_gndr").alias("cst_gndr"),
        iso_date("cst_create_date").alias("cst_create_date"),
    )


# Which version of a customer wins: newest create date (NULL loses), then the
# smallest remaining values in column order, NULLs last.
CUSTOMER_VERSION_ORDER = [desc("cst_create_date")] + [
    asc(c) for c in ["cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]
]


def cleanse_customers(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Latest cleansed version per customer id; rows without an id are dropped.

    NULL ids are dropped before the shuffle, so they never pile up in one
    task.
    """
    typed = typed_customers(raw).where(F.col("cst_id").isNotNull())
    return _stamp(first_per_key(typed, ["cst_id"], CUSTOMER_VERSION_ORDER), as_of)


# Order of the versions of one product: start (NULL first), id (NULL first),
# then the remaining raw columns.
PRODUCT_VERSION_ORDER = [asc("prd_start_dt", True), asc("prd_id", True)] + [
    asc(f"_raw_{c}", True) for c in ["prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]
]


def typed_products(raw: DataFrame) -> DataFrame:
    """Product versions typed and cleansed, with the raw columns kept for ordering."""
    return raw.select(
        int_text("prd_id").alias("prd_id"),
        category_id("prd_key").alias("cat_id"),
        product_number("prd_key").alias("prd_key"),
        trim_spaces("prd_nm").alias("prd_nm"),
        F.coalesce(int_text("prd_cost"), F.lit(0)).alias("prd_cost"),
        product_line("prd_line").alias("prd_line"),
        iso_date("prd_start_dt").alias("prd_start_dt"),
        *[F.col(c).alias(f"_raw_{c}") for c in ["prd_key", "prd_nm", "prd_cost", "prd_line", "prd_end_dt"]],
    )


def cleanse_products(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every product version, its end date recomputed from the next version's start."""
    ended = with_validity_end(typed_products(raw), ["prd_key"], "prd_start_dt", "prd_end_dt", PRODUCT_VERSION_ORDER)
    return _stamp(ended.select(*PRODUCT_COLUMNS), as_of)


def typed_sales(raw: DataFrame, keep: list[str] = ()) -> DataFrame:
    """Order lines with parsed dates and numbers, before any repair (plus ``keep`` columns)."""
    return raw.select(
        "sls_ord_num",
        "sls_prd_key",
        int_text("sls_cust_id").alias("sls_cust_id"),
        compact_date("sls_order_dt").alias("sls_order_dt"),
        compact_date("sls_ship_dt").alias("sls_ship_dt"),
        compact_date("sls_due_dt").alias("sls_due_dt"),
        int_text("sls_sales").alias("sls_sales"),
        int_text("sls_quantity").alias("sls_quantity"),
        int_text("sls_price").alias("sls_price"),
        *keep,
    )


def repair_sales(typed: DataFrame) -> DataFrame:
    """Repair amounts from the price as read, then derive prices from the repaired amounts."""
    fixed = typed.withColumn("sls_sales", repaired_sales("sls_sales", "sls_quantity", "sls_price"))
    return fixed.withColumn("sls_price", derived_price("sls_sales", "sls_quantity", "sls_price"))


def cleanse_sales(raw: DataFrame, as_of: date = DEFAULT_AS_OF, keep: list[str] = ()) -> DataFrame:
    """Order lines with compact dates parsed, numbers typed, amounts and prices repaired.

    One row per input row; a pure projection, so no shuffle.  ``keep`` names
    raw columns to carry along after the silver columns.
    """
    return _stamp(repair_sales(typed_sales(raw, keep)).select(*SALES_COLUMNS, *keep), as_of)


def cleanse_demographics(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP demographics: NAS prefix removed, future birth dates dropped, gender normalised."""
    bdate = iso_date("bdate")
    return _stamp(
        raw.select(
            strip_prefix("cid").alias("cid"),
            F.when(bdate <= F.lit(as_of), bdate).alias("bdate"),
            erp_gender("gen").alias("gen"),
        ),
        as_of,
    )


def cleanse_locations(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP locations: hyphens removed from ids, country codes mapped to names."""
    return _stamp(raw.select(strip_hyphens("cid").alias("cid"), country_name("cntry").alias("cntry")), as_of)


def cleanse_categories(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP categories with lower-case column names; values are kept as delivered."""
    return _stamp(raw.select(*[F.col(c).alias(c.lower()) for c in ["ID", "CAT", "SUBCAT", "MAINTENANCE"]]), as_of)


CLEANSERS = {
    "crm_cust_info": cleanse_customers,
    "crm_prd_info": cleanse_products,
    "crm_sales_details": cleanse_sales,
    "erp_cust_az12": cleanse_demographics,
    "erp_loc_a101": cleanse_locations,
    "erp_px_cat_g1v2": cleanse_categories,
}


def cleanse(name: str, raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Run the silver job of one extract."""
    return CLEANSERS[name](raw, as_of)


def silver_table(spark: SparkSession, root: str, name: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """The silver table ``name`` computed from the raw extract under ``root``."""
    return cleanse(name, read_extract(spark, root, name), as_of)


# Jobs: read one extract from ``root`` and cleanse it.
def silver_customers(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Latest cleansed version per customer id, from the raw customer extract under ``root``."""
    return silver_table(spark, root, "crm_cust_info", as_of)


def silver_products(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed product versions with recomputed end dates, from the raw product extract under ``root``."""
    return silver_table(spark, root, "crm_prd_info", as_of)


def silver_sales(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed order lines, from the raw sales extract under ``root``."""
    return silver_table(spark, root, "crm_sales_details", as_of)


def silver_demographics(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed ERP demographics, from the raw extract under ``root``."""
    return silver_table(spark, root, "erp_cust_az12", as_of)


def silver_locations(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Cleansed ERP locations, from the raw extract under ``root``."""
    return silver_table(spark, root, "erp_loc_a101", as_of)


def silver_categories(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """ERP categories with lower-case column names, from the raw extract under ``root``."""
    return silver_table(spark, root, "erp_px_cat_g1v2", as_of)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each silver job returns, over
# the raw extracts registered as views under their own names.  Tests compare
# the Spark jobs with it.


def _sql_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, ' *-?[0-9]+ *') THEN TRY_CAST(trim({c}, ' ') AS INTEGER) END"


def _sql_iso_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST({c} AS DATE) END"


def _sql_compact_date(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[0-9]{{8}}') THEN CAST(try_strptime({c}, '%Y%m%d') AS DATE) END"


AS_OF_SQL = "DATE '2025-01-01'"

SILVER_CUSTOMERS_SQL = f"""
WITH typed AS (
  SELECT {_sql_int('cst_id')} AS cst_id,
         cst_key,
         trim(cst_firstname, ' ') AS cst_firstname,
         trim(cst_lastname, ' ') AS cst_lastname,
         CASE upper(trim(cst_marital_status, ' ')) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END
           AS cst_marital_status,
         CASE upper(trim(cst_gndr, ' ')) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
         {_sql_iso_date('cst_create_date')} AS cst_create_date
  FROM crm_cust_info
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST,
           cst_key ASC NULLS LAST, cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST,
           cst_marital_status ASC NULLS LAST, cst_gndr ASC NULLS LAST) AS rn
  FROM typed WHERE cst_id IS NOT NULL
)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date,
       {AS_OF_SQL} AS dwh_create_date
FROM ranked WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = f"""
WITH typed AS (
  SELECT {_sql_int('prd_id')} AS prd_id,
         replace(substring(prd_key, 1, 5), '-', '_') AS cat_id,
         substring(prd_key, 7, 100) AS prd_key,
         trim(prd_nm, ' ') AS prd_nm,
         coalesce({_sql_int('prd_cost')}, 0) AS prd_cost,
         CASE upper(trim(prd_line, ' ')) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road'
              WHEN 'S' THEN 'Other Sales' WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
         {_sql_iso_date('prd_start_dt')} AS prd_start_dt,
         prd_key AS raw_key, prd_nm AS raw_nm, prd_cost AS raw_cost, prd_line AS raw_line, prd_end_dt AS raw_end
  FROM crm_prd_info
)
SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST,
            prd_id ASC NULLS FIRST, raw_key ASC NULLS FIRST, raw_nm ASC NULLS FIRST, raw_cost ASC NULLS FIRST,
            raw_line ASC NULLS FIRST, raw_end ASC NULLS FIRST) - 1 AS DATE) AS prd_end_dt,
       {AS_OF_SQL} AS dwh_create_date
FROM typed
"""

SILVER_SALES_SQL = f"""
WITH typed AS (
  SELECT sls_ord_num, sls_prd_key,
         {_sql_int('sls_cust_id')} AS sls_cust_id,
         {_sql_compact_date('sls_order_dt')} AS sls_order_dt,
         {_sql_compact_date('sls_ship_dt')} AS sls_ship_dt,
         {_sql_compact_date('sls_due_dt')} AS sls_due_dt,
         {_sql_int('sls_sales')} AS s, {_sql_int('sls_quantity')} AS q, {_sql_int('sls_price')} AS p
  FROM crm_sales_details
), fixed AS (
  SELECT *, CASE WHEN s IS NULL OR s <= 0 OR s <> CAST(q AS BIGINT) * abs(CAST(p AS BIGINT))
                 THEN TRY_CAST(CAST(q AS BIGINT) * abs(CAST(p AS BIGINT)) AS INTEGER) ELSE s END AS s2
  FROM typed
)
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt,
       s2 AS sls_sales, q AS sls_quantity,
       CASE WHEN p IS NULL OR p <= 0 THEN CASE WHEN q <> 0 THEN CAST(trunc(CAST(s2 AS DOUBLE) / q) AS INTEGER) END
            ELSE p END AS sls_price,
       {AS_OF_SQL} AS dwh_create_date
FROM fixed
"""

SILVER_DEMOGRAPHICS_SQL = f"""
SELECT CASE WHEN starts_with(cid, 'NAS') THEN substring(cid, 4, 100) ELSE cid END AS cid,
       CASE WHEN {_sql_iso_date('bdate')} <= {AS_OF_SQL} THEN {_sql_iso_date('bdate')} END AS bdate,
       CASE WHEN upper(trim(gen, ' ')) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen, ' ')) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = f"""
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN trim(cntry, ' ') = 'DE' THEN 'Germany'
            WHEN trim(cntry, ' ') IN ('US', 'USA') THEN 'United States'
            WHEN cntry IS NULL OR trim(cntry, ' ') = '' THEN 'n/a'
            ELSE trim(cntry, ' ') END AS cntry,
       {AS_OF_SQL} AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = f"""
SELECT ID AS id, CAT AS cat, SUBCAT AS subcat, MAINTENANCE AS maintenance, {AS_OF_SQL} AS dwh_create_date
FROM erp_px_cat_g1v2
"""

# Silver table name -> reference SQL.
SILVER_SQL = {
    "crm_cust_info": SILVER_CUSTOMERS_SQL,
    "crm_prd_info": SILVER_PRODUCTS_SQL,
    "crm_sales_details": SILVER_SALES_SQL,
    "erp_cust_az12": SILVER_DEMOGRAPHICS_SQL,
    "erp_loc_a101": SILVER_LOCATIONS_SQL,
    "erp_px_cat_g1v2": SILVER_CATEGORIES_SQL,
}


def with_silver_sql(body: str) -> str:
    """Prefix ``body`` with the silver tables as CTEs named ``silver_<table>``."""
    ctes = ",\n".join(f"silver_{name} AS ({sql})" for name, sql in SILVER_SQL.items())
    return f"WITH {ctes}\n{body}"
