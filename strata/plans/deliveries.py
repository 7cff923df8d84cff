"""What deliveries bring: values that cleansing changes, months that grow late, days that stand out."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.plans.loads import quarantine_reason
from strata.plans.silver import repair_sales, typed_sales
from strata.sources.extracts import read_extract
from strata.streaming.sales import distinct_lines

#: Sales columns that can only be lost, and those that can be repaired as well.
READ_COLUMNS = ["sls_cust_id", "sls_order_dt", "sls_ship_dt", "sls_due_dt", "sls_quantity"]
REPAIRED_COLUMNS = ["sls_sales", "sls_price"]
#: Calendar days whose deliveries say what a day should bring.
USUAL_DAYS = 28


def audit_sales_cleansing_of(raw: DataFrame) -> DataFrame:
    """Every delivered sales value that cleansing dropped, replaced or filled in, with the file that brought it.

    One pass: the raw text, the value read from it and the repaired value stand
    in one row.  Writing a number or date in another form is no change.
    """
    columns = READ_COLUMNS + REPAIRED_COLUMNS
    beside = raw.select("*", *[F.col(c).alias(f"_raw_{c}") for c in columns])
    typed = typed_sales(beside, [f"_raw_{c}" for c in columns] + ["dwh_source_file"])
    repaired = repair_sales(typed.select("*", *[F.col(c).alias(f"_read_{c}") for c in REPAIRED_COLUMNS]))

    def change(c: str) -> Column:
        changed = F.col(f"_raw_{c}").isNotNull() & F.col(c).isNull()
        if c in REPAIRED_COLUMNS:
            changed = changed | (F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"_read_{c}")))
        return F.when(changed, F.struct(F.lit(c).alias("column_name"), F.col(f"_raw_{c}").alias("raw_value"), F.col(c).cast("string").alias("silver_value")))

    changes = F.explode(F.array_compact(F.array(*[change(c) for c in columns])))
    return repaired.select("sls_ord_num", "sls_prd_key", "dwh_source_file", changes.alias("c")).select("sls_ord_num", "sls_prd_key", "dwh_source_file", "c.*")


def sales_restatement_of(raw: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """How the sales of each order month grew with the months in which its lines arrived.

    A line counts at its first receipt, however often it is delivered.
    """
    lines = distinct_lines(raw, as_of).where(F.col("sls_order_dt").isNotNull())
    ordered, received = F.col("sls_order_dt"), F.col("first_received_ts")
    later = (F.year(received) - F.year(ordered)) * 12 + F.month(received) - F.month(ordered)
    grown = lines.groupBy(F.trunc(ordered, "month").alias("order_month"), later.cast("int").alias("months_later")).agg(
        F.count(F.lit(1)).alias("new_lines"), F.coalesce(F.sum("sls_sales"), F.lit(0)).cast("bigint").alias("new_sales"))
    month = Window.partitionBy("order_month")  # one row for each month of receipt
    known = F.sum("new_sales").over(month.orderBy("months_later"))
    total = F.sum("new_sales").over(month)
    return grown.select("*", known.alias("known_sales"), F.when(total != 0, known / total).alias("known_share"))


def monitor_deliveries_of(raw: DataFrame) -> DataFrame:
    """Lines received on each calendar day, and whether that is missing, low, high or normal.

    The expected number is the median of the ``USUAL_DAYS`` days before, so
    later deliveries never change what was said about a day.
    """
    received = raw.groupBy(F.to_date("dwh_received_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("lines"), F.count(quarantine_reason(raw)).alias("unreadable_lines"))
    span = received.agg(F.min("day").alias("first"), F.max("day").alias("last")).where(F.col("first").isNotNull())
    days = span.select(F.explode(F.sequence("first", "last")).alias("day"))
    every = days.join(received, "day", "left").select("day", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("lines", "unreadable_lines")])
    # Each day tells the days after it what it brought.
    told = every.select(F.explode(F.sequence(F.date_add("day", 1), F.date_add("day", USUAL_DAYS))).alias("day"), F.col("lines").alias("told"))
    usual = told.groupBy("day").agg(F.when(F.count(F.lit(1)) == USUAL_DAYS, F.median("told")).alias("expected_lines"))
    lines, expected = F.col("lines"), F.col("expected_lines")
    status = (F.when(lines == 0, "missing").when(expected.isNull(), "unknown").when(lines < expected / 2, "low")
              .when(lines > expected * 2, "high").otherwise("normal"))
    return every.join(usual, "day", "left").select("day", "lines", "unreadable_lines", "expected_lines", status.alias("status"))


def audit_sales_cleansing(spark: SparkSession, root: str) -> DataFrame:
    """Every sales value that cleansing changes, from the raw extract under ``root``."""
    return audit_sales_cleansing_of(read_extract(spark, root, "crm_sales_details"))


def sales_restatement(spark: SparkSession, root: str) -> DataFrame:
    """How each order month's sales grew with late deliveries, from the raw extract under ``root``."""
    return sales_restatement_of(read_extract(spark, root, "crm_sales_details"))


def monitor_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries day by day with the days that stand out, from the raw extract under ``root``."""
    return monitor_deliveries_of(read_extract(spark, root, "crm_sales_details"))
