"""Loaders: bronze registration, silver and gold loads, the end-to-end refresh,
and incremental and partitioned sales loads.

Writes go through ``strata.sources.store`` (committed directories plus a load
log) and tables are registered in Spark's catalog under the databases
``bronze``, ``silver`` and ``gold``.  A load id derived from the load date, the input
files and the number of the run makes every loader restartable: tables already
committed under the id are kept, the rest are rewritten in full.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor, as_completed
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.parse import compact_date, int_text
from strata.operators.profile import column_profile
from strata.operators.quality import union_all
from strata.plans import checks, gold, silver
from strata.session import warehouse_dir
from strata.sources import catalog, landing, store
from strata.sources.extracts import EXTRACTS, read_extract, read_extracts
from strata.sources.schema import SILVER_SCHEMAS, conform

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
GOLD_RELATIONS = ["dim_customers", "dim_products", "fact_sales"]


def db_root(warehouse: str, database: str) -> str:
    return f"{warehouse.rstrip('/')}/{database}"


def _counts(spark: SparkSession, rows: list[tuple[str, int]], name_col: str, count_col: str) -> DataFrame:
    return spark.createDataFrame(rows, f"{name_col} string, {count_col} bigint")


# --------------------------------------------------------------------------- bronze


def bronze_tables(listing: DataFrame, lines: DataFrame) -> DataFrame:
    """The bronze definition of each table name: its defining file and inferred columns.

    Several files may share a table name; the one with the smallest path
    defines the table.  A defining file without lines gives no rows.
    """
    manifest = landing.discover_sources(listing)
    defining = manifest.groupBy("table_name").agg(F.min("path").alias("path"))
    files = manifest.join(defining, ["table_name", "path"])
    schema = landing.infer_schema(lines)
    return files.join(schema, "file_id").select(
        "table_name", "source", "path", "ordinal", "column_name", "data_type"
    )


def load_bronze_tables(spark: SparkSession, listing: DataFrame, lines: DataFrame, landing_root: str) -> DataFrame:
    """Register every landed extract as a raw CSV table in ``bronze``.

    Each table points at its defining file under ``landing_root`` with the
    header skipped; an already registered table is left unchanged.  Returns
    one row per table and column.  Only table definitions (a few rows per
    table) reach the driver.
    """
    defs = bronze_tables(listing, lines)
    columns: dict[tuple[str, str], list[tuple[int, str, str]]] = {}
    for r in defs.collect():
        columns.setdefault((r.table_name, r.path), []).append((r.ordinal, r.column_name, r.data_type))
    root = landing_root.rstrip("/")
    for (table, path), cols in sorted(columns.items()):
        catalog.register_csv_table(spark, BRONZE, table, table_columns(sorted(cols)), f"{root}/{path}")
    return defs


def table_columns(cols: list[tuple[int, str, str]]) -> list[tuple[str, str]]:
    """Catalog column definitions from inferred (ordinal, name, type).

    An empty header name becomes ``_c<position>`` (as Spark's CSV reader
    names it) and a repeated name gets its position appended, since a table
    cannot have blank or duplicate column names.
    """
    out, seen = [], set()
    for ordinal, name, dtype in cols:
        safe = name or f"_c{ordinal - 1}"
        if safe.lower() in seen:
            safe = f"{safe}_{ordinal}"
        seen.add(safe.lower())
        out.append((safe, dtype))
    return out


# --------------------------------------------------------------------------- silver


def load_silver_tables(
    spark: SparkSession,
    raw: dict[str, DataFrame],
    warehouse: str,
    as_of: date = DEFAULT_AS_OF,
    load_id: str | None = None,
    tables: list[str] | None = None,
    reuse_finished: bool = False,
    state: str | None = None,
) -> DataFrame:
    """Cleanse, type, write and register the six silver tables; return row counts.

    Every run replaces all tables.  One that follows an unfinished run over the
    same inputs and load date resumes it: tables already committed are kept, the
    others rewritten in full.  ``tables`` limits the load to some tables;
    ``reuse_finished`` keeps what a finished run over the same inputs wrote.
    ``state`` says when inputs are the same; by default the files they read do.
    """
    root = db_root(warehouse, SILVER)
    load_id = load_id or store.run_id(spark, root, state or silver_load_id(raw, as_of), silver.SILVER_TABLES, reuse_finished)
    done = store.committed_tables(spark, root, load_id)
    wanted = tables or silver.SILVER_TABLES
    pending = [n for n in wanted if n not in done]

    def write(name: str) -> store.Committed:
        typed = conform(silver.cleanse(name, raw[name], as_of), SILVER_SCHEMAS[name])
        return store.write_attempt(typed, root, name, load_id)

    # The six tables are independent: their jobs run concurrently, each into
    # its own directory.  Each is logged here, one at a time, as soon as it is
    # written, so a restart after a failure finds the tables that were finished.
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        writes = {pool.submit(write, name): name for name in pending}
        failed = None
        for finished in as_completed(writes):
            name = writes[finished]
            if finished.exception():
                failed = failed or finished.exception()
            else:
                done[name] = store.log_commit(spark, root, load_id, name, finished.result())
    if failed:
        raise failed
    for name in wanted:
        catalog.point_table(spark, SILVER, name, done[name].location)
    names = [n for n in silver.SILVER_TABLES if n in done and (tables is None or n in tables)]
    return _counts(spark, [(n, done[n].rows) for n in names], "table_name", "rows")


def silver_load_id(raw: dict[str, DataFrame], as_of: date) -> str:
    """The state of a silver load's inputs and its date."""
    return store.load_id_for("silver", as_of, inputs=[raw[n] for n in EXTRACTS])


def load_silver_from_lines(
    spark: SparkSession, listing: DataFrame, lines: DataFrame, warehouse: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Load silver straight from landed CSV text, whatever files and header variants hold it.

    Returns rows, NULLs and distinct values of every silver column, read back
    from the written tables.
    """
    state = store.load_id_for("landed text", as_of, inputs=[listing, lines])
    load_silver_tables(spark, landing.extracts_of(listing, lines), warehouse, as_of, state=state)
    profiles = []
    for name, table in read_silver(spark).items():
        columns = spark.createDataFrame([(c,) for c in table.columns], "column_name string")
        found = column_profile(table, name).select("column_name", "rows", "nulls", "distinct_values")
        counts = [F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in ("rows", "nulls", "distinct_values")]
        profiles.append(columns.join(found, "column_name", "left").select(F.lit(name).alias("table_name"), "column_name", *counts))
    return union_all(profiles)


def read_silver(spark: SparkSession) -> dict[str, DataFrame]:
    """The registered silver tables, by name."""
    return {name: spark.table(f"{SILVER}.{name}") for name in silver.SILVER_TABLES}


# --------------------------------------------------------------------------- gold


def load_gold_tables(spark: SparkSession, warehouse: str, load_id: str | None = None) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales in ``gold`` from registered silver.

    The dimensions are written first and the fact is built from the written
    dimensions, so all three share one numbering.  Returns row counts.
    """
    s = read_silver(spark)
    load_id = load_id or store.load_id_for("gold", inputs=list(s.values()))
    root = db_root(warehouse, GOLD)
    done = store.committed_tables(spark, root, load_id)
    builders = {
        "dim_customers": lambda: gold.build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"]),
        "dim_products": lambda: gold.build_dim_products(s["crm_prd_info"], s["erp_px_cat_g1v2"]),
    }
    pending = [n for n in builders if n not in done]
    # The two dimensions are independent and are built and written concurrently.
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        written = dict(zip(pending, pool.map(lambda n: store.write_attempt(builders[n](), root, n, load_id), pending)))
    for name in builders:
        if name in written:
            done[name] = store.log_commit(spark, root, load_id, name, written[name])
        catalog.point_table(spark, GOLD, name, done[name].location)
    if "fact_sales" not in done:
        fact = gold.build_fact_sales(
            s["crm_sales_details"], spark.table(f"{GOLD}.dim_products"), spark.table(f"{GOLD}.dim_customers")
        )
        done["fact_sales"] = store.write_committed(fact, root, "fact_sales", load_id)
    catalog.point_table(spark, GOLD, "fact_sales", done["fact_sales"].location)
    return _counts(spark, [(n, done[n].rows) for n in GOLD_RELATIONS], "relation", "rows")


def read_star(spark: SparkSession) -> gold.Star:
    return gold.Star(*(spark.table(f"{GOLD}.{n}") for n in GOLD_RELATIONS))


# --------------------------------------------------------------------------- checks and refresh


def quality_report(spark: SparkSession, raw_sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """C1-C19 on the registered silver and gold tables: check_id, layer, violations."""
    silver_rows = checks.silver_quality_suite_of(read_silver(spark), raw_sales, as_of).select(
        "check_id", F.lit("silver").alias("layer"), "violations"
    )
    gold_rows = checks.gold_quality_suite_of(read_star(spark)).select(
        "check_id", F.lit("gold").alias("layer"), "violations"
    )
    return silver_rows.unionByName(gold_rows)


@dataclass
class Sources:
    """Where a warehouse refresh reads from."""

    listing: DataFrame
    lines: DataFrame
    landing_root: str
    raw: dict[str, DataFrame]


def refresh(spark: SparkSession, sources: Sources, warehouse: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bronze, silver and gold loads, then every quality check on the loaded tables.

    Each step is restartable and a rerun on the same input changes nothing.
    """
    load_bronze_tables(spark, sources.listing, sources.lines, sources.landing_root)
    load_silver_tables(spark, sources.raw, warehouse, as_of)
    load_gold_tables(spark, warehouse)
    return quality_report(spark, sources.raw["crm_sales_details"], as_of)


# --------------------------------------------------------------------------- sales loads

QUARANTINE = "quarantine"


def quarantine_reason(raw_sales: DataFrame) -> F.Column:
    """Why a raw order line cannot be loaded (first failure wins), NULL when it can."""
    return (
        F.when(int_text("sls_cust_id").isNull(), F.lit("bad_customer_id"))
        .when(compact_date("sls_order_dt").isNull(), F.lit("bad_order_date"))
        .when(int_text("sls_quantity").isNull(), F.lit("bad_quantity"))
    )


def split_sales(raw_sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> tuple[DataFrame, DataFrame]:
    """(loadable cleansed lines, quarantined raw lines with their reason)."""
    tagged = raw_sales.withColumn("reason", quarantine_reason(raw_sales))
    passing = silver.cleanse_sales(tagged.where(F.col("reason").isNull()).drop("reason"), as_of)
    failing = tagged.where(F.col("reason").isNotNull())
    return passing, failing


def load_sales_with_quarantine(
    spark: SparkSession, raw_sales: DataFrame, warehouse: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write loadable lines to silver sales and the rest to ``quarantine``; return the quarantined rows."""
    passing, failing = split_sales(raw_sales, as_of)
    load_id = store.load_id_for("quarantine", as_of, inputs=[raw_sales])
    for database, df in ((SILVER, conform(passing, SILVER_SCHEMAS["crm_sales_details"])), (QUARANTINE, failing)):
        root = db_root(warehouse, database)
        done = store.committed_tables(spark, root, load_id).get("crm_sales_details")
        done = done or store.write_committed(df, root, "crm_sales_details", load_id)
        catalog.point_table(spark, database, "crm_sales_details", done.location)
    return spark.table(f"{QUARANTINE}.crm_sales_details")


def with_order_month(sales: DataFrame) -> DataFrame:
    return sales.withColumn("order_month", F.date_format("sls_order_dt", "yyyy-MM"))


def write_sales_by_month(
    spark: SparkSession, sales: DataFrame, warehouse: str, table: str = "crm_sales_details_by_month"
) -> DataFrame:
    """Write silver sales partitioned by order month (yyyy-MM; NULL dates in their own partition).

    Each write is a new committed version that replaces the table in full.
    Date-bounded queries on the registered table read only their months.
    Returns rows per order month, read back from the written table.
    """
    root = db_root(warehouse, SILVER)
    load_id = uuid.uuid4().hex[:16]
    by_month = with_order_month(sales)
    # Few files per month; adaptive execution gives large months more writers.
    clustered = by_month.hint("rebalance", F.col("order_month"))
    done = store.write_committed(clustered, root, table, load_id, partition_by=["order_month"])
    catalog.point_table(spark, SILVER, table, done.location, partitioned=True)
    return spark.table(f"{SILVER}.{table}").groupBy("order_month").agg(F.count(F.lit(1)).alias("rows"))


DELIVERY_LOG = "_deliveries"
DELIVERY_SCHEMA = "dwh_source_file string, received_ts timestamp_ntz, rows bigint"


def append_sales_deliveries(
    spark: SparkSession,
    raw_sales: DataFrame,
    warehouse: str,
    as_of: date = DEFAULT_AS_OF,
    table: str = "crm_sales_details_incremental",
    files_per_batch: int = 500,
) -> DataFrame:
    """Append each landing file's cleansed lines to a silver table exactly once.

    Deliveries (``dwh_source_file``) are loaded in order of receipt, in
    batches of ``files_per_batch`` files.  Every delivery lands in its own
    partition, written with dynamic partition overwrite, and is then recorded
    in the delivery log; a rerun or restart skips logged deliveries and
    rewrites any partition whose delivery was written but not yet logged, so
    no line is lost or doubled.  Only the list of pending file names (one
    row per delivery, not per line) reaches the driver.  Returns one row per
    loaded delivery: file, receipt time and lines appended.
    """
    root = f"{db_root(warehouse, SILVER)}/{table}"
    log_dir = f"{root}/{DELIVERY_LOG}"
    logged = store.read_written(spark, log_dir, DELIVERY_SCHEMA)
    if logged is None:
        logged = spark.createDataFrame([], DELIVERY_SCHEMA)
    deliveries = raw_sales.groupBy("dwh_source_file").agg(
        F.min("dwh_received_ts").alias("received_ts"), F.count(F.lit(1)).alias("rows")
    )
    pending = (
        deliveries.join(logged.select("dwh_source_file"), "dwh_source_file", "left_anti")
        .orderBy("received_ts", "dwh_source_file")
        .collect()
    )
    for start in range(0, len(pending), files_per_batch):
        batch = pending[start : start + files_per_batch]
        lines = raw_sales.where(F.col("dwh_source_file").isin([r.dwh_source_file for r in batch]))
        cleansed = silver.cleanse_sales(lines, as_of, keep=["dwh_source_file"])
        # Few files per delivery; adaptive execution gives large deliveries more writers.
        (
            cleansed.hint("rebalance", F.col("dwh_source_file"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("dwh_source_file")
            .parquet(root)
        )
        log = spark.createDataFrame([(r.dwh_source_file, r.received_ts, r.rows) for r in batch], DELIVERY_SCHEMA)
        log.coalesce(1).write.mode("append").parquet(log_dir)
    catalog.point_table(spark, SILVER, table, root, partitioned=True)
    return spark.read.schema(DELIVERY_SCHEMA).parquet(log_dir)


# --------------------------------------------------------------------------- reconciliation


def reconcile_counts(raw: dict[str, DataFrame], as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows per entity in raw, silver and gold, so dropped or multiplied rows show up."""
    s = {name: silver.cleanse(name, df, as_of) for name, df in raw.items()}
    star = gold.build_star(s)
    layers = [
        ("customers", raw["crm_cust_info"], s["crm_cust_info"], star.dim_customers),
        ("products", raw["crm_prd_info"], s["crm_prd_info"], star.dim_products),
        ("sales", raw["crm_sales_details"], s["crm_sales_details"], star.fact_sales),
    ]
    counts = union_all(
        [
            df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(entity).alias("entity"), F.lit(layer).alias("layer"), "n")
            for entity, *frames in layers
            for layer, df in zip(("raw_rows", "silver_rows", "gold_rows"), frames)
        ]
    )
    wide = counts.groupBy("entity").pivot("layer", ["raw_rows", "silver_rows", "gold_rows"]).agg(F.first("n"))
    return wide.select("entity", *[F.col(c).cast("bigint") for c in ("raw_rows", "silver_rows", "gold_rows")])


# --------------------------------------------------------------------------- jobs over a folder of tables


def landing_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return read_extract(spark, root, "landing_files"), read_extract(spark, root, "landing_lines")


def sources_of(spark: SparkSession, root: str) -> Sources:
    listing, lines = landing_inputs(spark, root)
    return Sources(listing, lines, root, read_extracts(spark, root))


def load_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Register the landed extracts listed under ``root`` as bronze tables; one row per table column."""
    listing, lines = landing_inputs(spark, root)
    return load_bronze_tables(spark, listing, lines, root)


def load_silver(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write and register the six silver tables from the raw extracts under ``root``; rows per table."""
    return load_silver_tables(spark, read_extracts(spark, root), warehouse_dir(spark), as_of)


def load_silver_from_csv(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write and register the six silver tables from the landed CSV text under ``root``; a profile of each column."""
    return load_silver_from_lines(spark, *landing_inputs(spark, root), warehouse_dir(spark), as_of)


def load_gold(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Load silver from ``root`` unless that is done for these extracts, then publish gold."""
    load_silver_tables(spark, read_extracts(spark, root), warehouse_dir(spark), as_of, reuse_finished=True)
    return load_gold_tables(spark, warehouse_dir(spark))


def refresh_warehouse(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Bronze, silver and gold loads from ``root``, then every quality check; one row per check."""
    return refresh(spark, sources_of(spark, root), warehouse_dir(spark), as_of)


def reconcile_layer_counts(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Rows of customers, products and sales in raw, silver and gold, from ``root``."""
    return reconcile_counts(read_extracts(spark, root), as_of)


def quarantine_sales_rows(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Load readable order lines and quarantine the rest; returns the quarantined lines."""
    return load_sales_with_quarantine(spark, read_extract(spark, root, "crm_sales_details"), warehouse_dir(spark), as_of)


def write_sales_partitioned(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Write silver sales partitioned by order month; rows per month."""
    return write_sales_by_month(spark, silver.silver_table(spark, root, "crm_sales_details", as_of), warehouse_dir(spark))


def append_sales_increment(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Append each delivery of the raw sales extract once; one row per delivery."""
    return append_sales_deliveries(spark, read_extract(spark, root, "crm_sales_details"), warehouse_dir(spark), as_of)


def discover_sources(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of the CSV extracts in the landing listing under ``root``."""
    return landing.discover_sources(read_extract(spark, root, "landing_files"))


def csv_scan(spark: SparkSession, root: str) -> DataFrame:
    """Fields of every landed data line under its file header, from ``root``."""
    return landing.csv_scan(read_extract(spark, root, "landing_lines"))


def classify_values(spark: SparkSession, root: str) -> DataFrame:
    """Every landed value with its inferred type, from ``root``."""
    return landing.classify_values(read_extract(spark, root, "landing_lines"))


def infer_schema(spark: SparkSession, root: str) -> DataFrame:
    """Column names and types of every landed file, from ``root``."""
    return landing.infer_schema(read_extract(spark, root, "landing_lines"))


def detect_schema_drift(spark: SparkSession, root: str) -> DataFrame:
    """Landed extract files whose header differs from the expected layout, from ``root``."""
    listing, lines = landing_inputs(spark, root)
    return landing.detect_schema_drift(listing, lines)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for what the loaders return.

LOAD_SILVER_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({silver.SILVER_SQL[name]})) AS rows"
    for name in silver.SILVER_TABLES
)

# The next two also read the star's tables as gold_<relation>.
LOAD_GOLD_SQL = silver.with_silver_sql("""
SELECT 'dim_customers' AS relation, (SELECT count(*) FROM gold_dim_customers) AS rows
UNION ALL SELECT 'dim_products', (SELECT count(*) FROM gold_dim_products)
UNION ALL SELECT 'fact_sales', (SELECT count(*) FROM gold_fact_sales)
""")

RECONCILE_LAYER_COUNTS_SQL = silver.with_silver_sql("""
SELECT 'customers' AS entity, (SELECT count(*) FROM crm_cust_info) AS raw_rows,
       (SELECT count(*) FROM silver_crm_cust_info) AS silver_rows, (SELECT count(*) FROM gold_dim_customers) AS gold_rows
UNION ALL
SELECT 'products', (SELECT count(*) FROM crm_prd_info), (SELECT count(*) FROM silver_crm_prd_info),
       (SELECT count(*) FROM gold_dim_products)
UNION ALL
SELECT 'sales', (SELECT count(*) FROM crm_sales_details), (SELECT count(*) FROM silver_crm_sales_details),
       (SELECT count(*) FROM gold_fact_sales)
""")

QUARANTINE_SALES_ROWS_SQL = """
SELECT * FROM (
  SELECT *, CASE
    WHEN NOT coalesce(regexp_full_match(sls_cust_id, ' *-?[0-9]+ *'), false)
      OR TRY_CAST(trim(sls_cust_id, ' ') AS INTEGER) IS NULL THEN 'bad_customer_id'
    WHEN NOT coalesce(regexp_full_match(sls_order_dt, '[0-9]{8}'), false)
      OR try_strptime(sls_order_dt, '%Y%m%d') IS NULL THEN 'bad_order_date'
    WHEN NOT coalesce(regexp_full_match(sls_quantity, ' *-?[0-9]+ *'), false)
      OR TRY_CAST(trim(sls_quantity, ' ') AS INTEGER) IS NULL THEN 'bad_quantity'
  END AS reason
  FROM crm_sales_details
) WHERE reason IS NOT NULL
"""

WRITE_SALES_PARTITIONED_SQL = silver.with_silver_sql("""
SELECT strftime(sls_order_dt, '%Y-%m') AS order_month, count(*) AS rows FROM silver_crm_sales_details GROUP BY 1
""")

APPEND_SALES_INCREMENT_SQL = """
SELECT dwh_source_file, min(dwh_received_ts) AS received_ts, count(*) AS rows FROM crm_sales_details GROUP BY 1
"""

DISCOVER_SOURCES_SQL = """
SELECT file_id, split_part(path, '/', 2) AS source,
       lower(split_part(path, '/', 2) || '_' || regexp_replace(string_split(path, '/')[-1], '\\.csv$', '')) AS table_name,
       path
FROM landing_files WHERE suffix(path, '.csv') AND len(string_split(path, '/')) >= 3
"""


def load_bronze_from_folder(spark: SparkSession, root: str) -> DataFrame:
    """Register the CSV extracts found under ``root`` as bronze tables.

    Files are listed with Spark (no content read), and only the first lines
    of each table's defining file are read for type inference.
    """
    listing = landing.list_files(spark, root)
    manifest = landing.discover_sources(listing)
    defining = manifest.groupBy("table_name").agg(F.min("path").alias("path")).join(manifest, ["table_name", "path"])
    lines = landing.read_head_lines(spark, root, defining.select("file_id", "path"))
    return load_bronze_tables(spark, listing, lines, root)
