"""The six raw extracts of the CRM and ERP systems.

An extract is a table of nullable strings exactly as a header-aware CSV
reader returns it: empty fields are NULL, padding and case are kept.  The
landing pipeline stores them as Parquet (one file or folder per extract under
a root); headered CSV folders can be read with ``fmt="csv"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Extract name -> its columns, in delivery order.
EXTRACT_COLUMNS: dict[str, list[str]] = {
    "crm_cust_info": [
        "cst_id", "cst_key", "cst_firstname", "cst_lastname",
        "cst_marital_status", "cst_gndr", "cst_create_date",
    ],
    "crm_prd_info": ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"],
    "crm_sales_details": [
        "sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_order_dt", "sls_ship_dt",
        "sls_due_dt", "sls_sales", "sls_quantity", "sls_price",
    ],
    "erp_cust_az12": ["cid", "bdate", "gen"],
    "erp_loc_a101": ["cid", "cntry"],
    "erp_px_cat_g1v2": ["ID", "CAT", "SUBCAT", "MAINTENANCE"],
}

EXTRACTS = list(EXTRACT_COLUMNS)

# Landing columns the sales extract carries besides its nine order-line fields.
SALES_LANDING_COLUMNS = ["dwh_source_file", "dwh_received_ts"]


def extract_path(root: str, name: str, fmt: str = "parquet") -> str:
    return f"{root.rstrip('/')}/{name}.{fmt}" if fmt == "parquet" else f"{root.rstrip('/')}/{name}"


def spread(df: DataFrame) -> DataFrame:
    """Spread a scan that yields fewer splits than the session has cores.

    A file written as one row group is read by one task, which would then do
    every row's parsing alone.  Such a scan is round-robin repartitioned to
    the default parallelism; a scan that already has enough splits (any
    large input) is left untouched, so no shuffle is added at scale.
    """
    try:
        target = df.sparkSession.sparkContext.defaultParallelism
        splits = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect): leave the scan as it is.
        return df
    return df.repartition(target) if splits < target else df


def read_extract(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw extract from ``root``."""
    if fmt == "csv":
        return spread(spark.read.csv(extract_path(root, name, fmt), header=True))
    return spread(spark.read.format(fmt).load(extract_path(root, name, fmt)))


def read_extracts(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All six raw extracts, by name."""
    return {name: read_extract(spark, root, name, fmt) for name in EXTRACTS}
