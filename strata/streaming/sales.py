"""Streaming ingestion of sales deliveries and daily totals maintained from it.

``start_sales_ingest`` reads raw order lines as they arrive (one file per
delivery, in order of receipt) and appends each *new* distinct line, cleansed,
to a silver sink.  Every micro-batch

1. deals its lines out by order month, together with the 16-byte digests
   (NULL-aware, of the nine raw fields) of the lines that the sink holds for
   these months (partition pruning),
2. keeps one row per digest with its earliest receipt time, unless the sink
   has it, and
3. appends the rest where it is, partitioned by order month.

So each line is moved once.

Step 2 is what remembers received lines across deliveries, however late a
repeat comes; it also makes a replayed batch (after a restart) append
nothing twice.  The streaming checkpoint records which files were consumed.

``start_daily_totals`` follows the sink as a stream.  For each batch it
recomputes the totals of the order months the batch touched from the sink
and overwrites just those partitions of the totals table, so late lines
update past days and a replay never double counts.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from strata import DEFAULT_AS_OF
from strata.functions.parse import compact_date
from strata.plans.silver import SALES_COLUMNS, _sql_compact_date, _sql_int, cleanse_sales
from strata.sources.store import read_written

RAW_SALES_SCHEMA = ", ".join(f"{c} string" for c in SALES_COLUMNS) + ", dwh_source_file string, dwh_received_ts timestamp_ntz"
INGESTED_COLUMNS = SALES_COLUMNS + ["first_received_ts"]
#: Lines of one order month that a task takes from a batch; larger months are dealt over several tasks and files.
MONTH_SHARE = 250_000


def line_digest(columns: list[str]) -> F.Column:
    """MD5 of the raw fields in 16 bytes; NULL and empty text hash differently."""
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def read_sales_stream(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw order lines arriving as Parquet files under ``source_dir``, oldest file first."""
    reader = spark.readStream.schema(RAW_SALES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def order_month(day: F.Column | str) -> F.Column:
    return F.date_format(day, "yyyy-MM")


def of_same_months(sink: DataFrame, lines: DataFrame) -> DataFrame:
    """The rows of ``sink`` in the order months of ``lines``.

    The months, bounded by the calendar, are collected and compared as
    literals, so that only their partitions are read.
    """
    return of_months(sink, [r[0] for r in lines.select("order_month").distinct().collect()])


def of_months(sink: DataFrame, months: list[str | None]) -> DataFrame:
    """The rows of ``sink`` in the given order months."""
    wanted = F.col("order_month").isin([m for m in months if m is not None])
    return sink.where(wanted | F.col("order_month").isNull() if None in months else wanted)


def distinct_lines(raw: DataFrame, as_of: date) -> DataFrame:
    """One cleansed row per distinct raw line with its first receipt time.

    Lines are dealt out before they are compared: most come once, so comparing
    them where they are read would hold whole files in memory and save nothing.
    """
    distinct = raw.repartition(*SALES_COLUMNS).groupBy(*SALES_COLUMNS).agg(F.min("dwh_received_ts").alias("first_received_ts"))
    return cleanse_sales(distinct, as_of, keep=["first_received_ts"]).drop("dwh_create_date")


def new_lines(batch: DataFrame, sink: DataFrame | None, as_of: date, share: int = MONTH_SHARE) -> DataFrame:
    """The batch's distinct raw lines not yet in ``sink``, cleansed, with first receipt time.

    The lines of a month end up in one task, or in several if there are more
    than ``share``, so they can be written by month without being moved again.
    """
    lines = batch.select(
        line_digest(SALES_COLUMNS).alias("line_digest"), order_month(compact_date("sls_order_dt")).alias("order_month"),
        F.lit(False).alias("known"), F.col("dwh_received_ts").alias("received_ts"), F.struct(*SALES_COLUMNS).alias("line"))
    months = {r.order_month: r["count"] for r in lines.groupBy("order_month").count().collect()}
    if sink is not None:
        held = of_months(sink, list(months)).select("line_digest", "order_month", F.lit(True).alias("known"))
        lines = lines.unionByName(held, allowMissingColumns=True)
    tasks = F.lit(1)
    for month, count in months.items():
        if count > share:
            tasks = F.when(F.col("order_month").eqNullSafe(F.lit(month)), -(-count // share)).otherwise(tasks)
    dealt = lines.withColumn("_task", F.xxhash64("order_month", F.pmod(F.xxhash64("line_digest"), tasks))).repartition("_task")
    distinct = dealt.groupBy("_task", "order_month", "line_digest").agg(
        F.max("known").alias("known"), F.min("received_ts").alias("first_received_ts"), F.first("line", ignorenulls=True).alias("line"))
    fresh = distinct.where("NOT known").select("line.*", "first_received_ts", "line_digest", "order_month")
    return cleanse_sales(fresh, as_of, keep=["first_received_ts", "line_digest", "order_month"]).drop("dwh_create_date")


def start_sales_ingest(
    source: DataFrame, sink_dir: str, checkpoint: str, as_of: date = DEFAULT_AS_OF, available_now: bool = True
) -> StreamingQuery:
    """Start the ingest stream from ``source`` (raw lines) into the Parquet sink ``sink_dir``."""
    spark = source.sparkSession

    def ingest(batch: DataFrame, batch_id: int) -> None:
        fresh = new_lines(batch, read_written(spark, sink_dir), as_of)
        fresh.write.mode("append").partitionBy("order_month").parquet(sink_dir)

    writer = source.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_sales(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The ingested silver lines: one row per distinct raw line with its first receipt time."""
    return spark.read.parquet(sink_dir).select(*INGESTED_COLUMNS)


# --------------------------------------------------------------------------- daily totals

TOTALS_SCHEMA = "order_date date, total_sales bigint, lines bigint, orders bigint, order_month string"


def daily_totals_of(lines: DataFrame) -> DataFrame:
    """Totals per order date of ingested lines (NULL order dates left out)."""
    return (
        lines.where(F.col("sls_order_dt").isNotNull())
        .groupBy(F.col("sls_order_dt").alias("order_date"))
        .agg(
            F.sum("sls_sales").cast("bigint").alias("total_sales"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("sls_ord_num").alias("orders"),
        )
    )


def start_daily_totals(spark: SparkSession, sink_dir: str, totals_dir: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain daily totals in ``totals_dir`` from lines appended to the ingest sink."""
    lines_schema = spark.read.parquet(sink_dir).schema

    def refresh(batch: DataFrame, batch_id: int) -> None:
        touched = of_same_months(spark.read.parquet(sink_dir), batch.where(F.col("order_month").isNotNull()))
        totals = daily_totals_of(touched).withColumn("order_month", order_month("order_date"))
        (
            totals.repartition("order_month")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("order_month")
            .parquet(totals_dir)
        )

    stream = spark.readStream.schema(lines_schema).parquet(sink_dir)
    writer = stream.writeStream.foreachBatch(refresh).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_totals(spark: SparkSession, totals_dir: str) -> DataFrame:
    """The maintained daily totals."""
    return spark.read.schema(TOTALS_SCHEMA).parquet(totals_dir).select("order_date", "total_sales", "lines", "orders")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the final state of both streams.

_DISTINCT_LINES = f"""
WITH d AS (
  SELECT {", ".join(SALES_COLUMNS)}, min(dwh_received_ts) AS first_received_ts
  FROM crm_sales_details GROUP BY {", ".join(SALES_COLUMNS)}
), typed AS (
  SELECT sls_ord_num, sls_prd_key, {_sql_int('sls_cust_id')} AS sls_cust_id,
         {_sql_compact_date('sls_order_dt')} AS sls_order_dt, {_sql_compact_date('sls_ship_dt')} AS sls_ship_dt,
         {_sql_compact_date('sls_due_dt')} AS sls_due_dt, {_sql_int('sls_sales')} AS s,
         {_sql_int('sls_quantity')} AS q, {_sql_int('sls_price')} AS p, first_received_ts
  FROM d
), fixed AS (
  SELECT *, CASE WHEN s IS NULL OR s <= 0 OR s <> CAST(q AS BIGINT) * abs(CAST(p AS BIGINT))
                 THEN TRY_CAST(CAST(q AS BIGINT) * abs(CAST(p AS BIGINT)) AS INTEGER) ELSE s END AS s2
  FROM typed
), lines AS (
  SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, s2 AS sls_sales,
         q AS sls_quantity,
         CASE WHEN p IS NULL OR p <= 0 THEN CASE WHEN q <> 0 THEN CAST(trunc(CAST(s2 AS DOUBLE) / q) AS INTEGER) END
              ELSE p END AS sls_price,
         first_received_ts
  FROM fixed
)
"""

STREAM_SALES_INGEST_SQL = _DISTINCT_LINES + "SELECT * FROM lines"

STREAM_DAILY_SALES_TOTALS_SQL = _DISTINCT_LINES + """
SELECT sls_order_dt AS order_date, CAST(sum(sls_sales) AS BIGINT) AS total_sales, count(*) AS lines,
       count(DISTINCT sls_ord_num) AS orders
FROM lines WHERE sls_order_dt IS NOT NULL GROUP BY 1
"""
