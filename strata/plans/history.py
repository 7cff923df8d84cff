"""Version history: product costs over time, sales matched to the version of
their date, every customer version with its validity, and merging customer
changes into a cleansed customer table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.operators.latest import first_per_key
from strata.operators.lookup import left_lookup
from strata.operators.ordering import asc
from strata.operators.validity import with_previous, with_validity_end
from strata.plans import silver
from strata.plans.gold import build_dim_products
from strata.sources import catalog, store
from strata.sources.extracts import read_extract

# --------------------------------------------------------------------------- products


def product_cost_history_of(raw_products: DataFrame) -> DataFrame:
    """Each product version with the previous version's cost and the change.

    Versions of a product number are ordered as the silver product job
    orders them, so the previous version is the one whose end date this
    version's start date sets.
    """
    order = silver.PRODUCT_VERSION_ORDER
    typed = with_validity_end(silver.typed_products(raw_products), ["prd_key"], "prd_start_dt", "prd_end_dt", order)
    typed = with_previous(typed, ["prd_key"], order, "prd_cost", "prev_cost")
    return typed.select(
        "prd_key", "prd_id", "prd_start_dt", "prd_end_dt", "prd_cost", "prev_cost",
        F.try_subtract("prd_cost", "prev_cost").alias("cost_change"),
    )


def fact_sales_as_of_version_of(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Each order line with the product version valid on its order date.

    A version is valid from its start to its end date, both inclusive, with a
    NULL end meaning open.  Lines without such a version appear once with
    NULL version columns; a NULL order or start date matches nothing.  The
    equality on the product number carries the join (hot numbers are split
    off by ``left_lookup``); the date range is an extra predicate.
    """
    versions = products.select(
        F.col("prd_key").alias("_v_key"),
        F.col("prd_start_dt").alias("_v_start"),
        F.col("prd_end_dt").alias("_v_end"),
        "prd_id",
        F.col("prd_cost").alias("version_cost"),
    )
    lines = sales.select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_prd_key").alias("product_number"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_sales").alias("sales_amount"),
    )
    within = (F.col("order_date") >= F.col("_v_start")) & (
        F.col("_v_end").isNull() | (F.col("order_date") <= F.col("_v_end"))
    )
    matched = left_lookup(lines, versions, "product_number", "_v_key", extra=within)
    return matched.select("order_number", "product_number", "order_date", "sales_amount", "prd_id", "version_cost")


def product_margins_of(sales: DataFrame, versions: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Sales, cost of sales and margin of each dimension product, at the cost valid when each line was ordered.

    A line counts towards the margin if it has such a cost, an amount and a
    quantity.  Products without sales have zeros.
    """
    costs = versions.select(F.col("prd_key").alias("_key"), F.col("prd_start_dt").alias("_start"), F.col("prd_end_dt").alias("_end"), "prd_cost")
    lines = sales.select("sls_prd_key", "sls_order_dt", "sls_sales", "sls_quantity")
    valid = (F.col("sls_order_dt") >= F.col("_start")) & (F.col("_end").isNull() | (F.col("sls_order_dt") <= F.col("_end")))
    # Each line has one valid version at most, as the next one's start ends a version.
    costed = F.col("_key").isNotNull() & F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull()
    cost = F.col("sls_quantity").cast("bigint") * F.col("prd_cost")
    sold = left_lookup(lines, costs, "sls_prd_key", "_key", extra=valid).groupBy(F.col("sls_prd_key").alias("_number")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sls_sales").alias("total_sales"),
        F.sum(F.when(costed, F.col("sls_sales"))).alias("costed_sales"), F.sum(F.when(costed, cost)).alias("cost_of_sales"))
    rows = left_lookup(dim_products.select("product_key", "product_number", "product_name", "category"), sold, "product_number", "_number")
    sums = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("lines", "total_sales", "costed_sales", "cost_of_sales")]
    margin = F.col("costed_sales") - F.col("cost_of_sales")
    return rows.select("product_key", "product_number", "product_name", "category", *sums).select(
        "*", margin.alias("margin"), F.when(F.col("costed_sales") != 0, margin / F.col("costed_sales")).alias("margin_rate"))


# --------------------------------------------------------------------------- customers

SCD2_COLUMNS = ["cst_id", "cst_key", "cst_firstname", "cst_lastname", "cst_marital_status", "cst_gndr"]


def customer_history_scd2_of(raw_customers: DataFrame) -> DataFrame:
    """Every cleansed version of each customer with valid_from, valid_to and is_current.

    Rows without an id or a create date are dropped; one row survives per id
    and create date, chosen like the silver customer job breaks ties.
    """
    typed = silver.typed_customers(raw_customers).where(
        F.col("cst_id").isNotNull() & F.col("cst_create_date").isNotNull()
    )
    tie_order = [asc(c) for c in SCD2_COLUMNS[1:]]
    versions = first_per_key(typed, ["cst_id", "cst_create_date"], tie_order)
    dated = with_validity_end(versions, ["cst_id"], "cst_create_date", "valid_to", [asc("cst_create_date")])
    return dated.select(
        *SCD2_COLUMNS,
        F.col("cst_create_date").alias("valid_from"),
        "valid_to",
    ).withColumn("is_current", F.col("valid_to").isNull())


def merge_customer_changes(existing: DataFrame, changes_raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Merge raw customer records into a cleansed customer table (an upsert by id).

    Per ``cst_id`` the result holds the version the silver customer job would
    pick among the existing row and the changes: matched ids are updated,
    new ids inserted, ids absent from the changes pass through untouched
    (they are not re-aggregated).  Applying the same changes again gives the
    same table.
    """
    changes = silver.typed_customers(changes_raw).where(F.col("cst_id").isNotNull())
    changed_ids = changes.select(F.col("cst_id").alias("_id")).distinct()
    untouched = existing.join(changed_ids, existing["cst_id"] == changed_ids["_id"], "left_anti")
    touched_existing = existing.join(changed_ids, existing["cst_id"] == changed_ids["_id"], "left_semi")
    candidates = touched_existing.select(*silver.CUSTOMER_COLUMNS).unionByName(changes)
    merged = first_per_key(candidates, ["cst_id"], silver.CUSTOMER_VERSION_ORDER)
    return untouched.unionByName(merged.withColumn("dwh_create_date", F.lit(as_of)))


# --------------------------------------------------------------------------- jobs over raw extracts


def product_cost_history(spark: SparkSession, root: str) -> DataFrame:
    """Each product version with the previous version's cost and the change, from the raw extracts under ``root``."""
    return product_cost_history_of(read_extract(spark, root, "crm_prd_info"))


def fact_sales_as_of_version(spark: SparkSession, root: str) -> DataFrame:
    """Each order line with the product version valid on its order date, from the raw extracts under ``root``."""
    return fact_sales_as_of_version_of(
        silver.silver_table(spark, root, "crm_sales_details"), silver.silver_table(spark, root, "crm_prd_info")
    )


def report_product_margins(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Profitability of each product at the costs of the time, from the raw extracts under ``root``."""
    s = {name: silver.silver_table(spark, root, name, as_of) for name in ("crm_sales_details", "crm_prd_info", "erp_px_cat_g1v2")}
    products = build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"])
    return product_margins_of(s["crm_sales_details"], s["crm_prd_info"], products)


def customer_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """Every cleansed version of each customer with valid_from, valid_to and is_current, from the raw extracts under ``root``."""
    return customer_history_scd2_of(read_extract(spark, root, "crm_cust_info"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

PRODUCT_COST_HISTORY_SQL = silver.SILVER_PRODUCTS_SQL.replace(
    "SELECT prd_id, cat_id, prd_key, prd_nm, prd_cost, prd_line, prd_start_dt,",
    "SELECT prd_key, prd_id, prd_start_dt,",
).replace(
    "       {AS_OF_SQL} AS dwh_create_date".replace("{AS_OF_SQL}", silver.AS_OF_SQL),
    """       prd_cost,
       lag(prd_cost) OVER w AS prev_cost,
       prd_cost - lag(prd_cost) OVER w AS cost_change""",
).replace(
    "FROM typed\n",
    """FROM typed
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST, raw_key ASC NULLS FIRST,
             raw_nm ASC NULLS FIRST, raw_cost ASC NULLS FIRST, raw_line ASC NULLS FIRST, raw_end ASC NULLS FIRST)
""",
)

FACT_SALES_AS_OF_VERSION_SQL = silver.with_silver_sql("""
SELECT s.sls_ord_num AS order_number, s.sls_prd_key AS product_number, s.sls_order_dt AS order_date,
       s.sls_sales AS sales_amount, p.prd_id, p.prd_cost AS version_cost
FROM silver_crm_sales_details s
LEFT JOIN silver_crm_prd_info p
  ON p.prd_key = s.sls_prd_key AND s.sls_order_dt >= p.prd_start_dt
 AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)
""")

CUSTOMER_HISTORY_SCD2_SQL = silver.SILVER_CUSTOMERS_SQL.split("), ranked AS (")[0] + """), one AS (
  SELECT *, row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY cst_key ASC NULLS LAST,
           cst_firstname ASC NULLS LAST, cst_lastname ASC NULLS LAST, cst_marital_status ASC NULLS LAST,
           cst_gndr ASC NULLS LAST) AS rn
  FROM typed WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL
)
SELECT cst_id, cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr, cst_create_date AS valid_from,
       CAST(lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) - 1 AS DATE) AS valid_to,
       lead(cst_create_date) OVER (PARTITION BY cst_id ORDER BY cst_create_date) IS NULL AS is_current
FROM one WHERE rn = 1
"""


def upsert_customer_table(
    spark: SparkSession, database: str, table: str, changes_raw: DataFrame, db_root: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Merge raw customer changes into the registered table ``database.table``.

    Matched ids are updated and new ids inserted; the result is written as a
    new committed version (keyed by the current version and the change
    files, so applying the same changes twice is recognised) and the table is
    re-pointed to it.  Returns the merged table.
    """
    current = spark.table(f"{database}.{table}")
    load_id = store.load_id_for("upsert", as_of, inputs=[current, changes_raw])
    done = store.committed_tables(spark, db_root, load_id).get(table)
    if done is None:
        merged = merge_customer_changes(current, changes_raw, as_of)
        done = store.write_committed(merged, db_root, table, load_id)
    catalog.point_table(spark, database, table, done.location)
    return spark.table(f"{database}.{table}")
