"""Streaming jobs: final state, replays and restarts.

Inputs are the raw tables written by the test as arriving files."""

from __future__ import annotations

import os
import tempfile
from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from strata.plans.silver import silver_table
from strata.sources.extracts import read_extract
from strata.streaming import customers as customer_stream
from strata.streaming import sales as sales_stream
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_spark


def land_by_receipt_day(spark, raw, landing):
    days = raw.withColumn("receipt_day", F.date_format("dwh_received_ts", "yyyyMMdd"))
    days.repartition("receipt_day").write.partitionBy("receipt_day").parquet(landing)
    for part in os.listdir(landing):
        if part.startswith("receipt_day="):
            ts = datetime.strptime(part.split("=")[1], "%Y%m%d").replace(tzinfo=timezone.utc).timestamp()
            for name in os.listdir(os.path.join(landing, part)):
                os.utime(os.path.join(landing, part, name), (ts, ts))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sales_ingest_and_daily_totals(spark, folder):
    root = data_dir(folder)
    base = tempfile.mkdtemp(prefix="stream-")
    land_by_receipt_day(spark, read_extract(spark, root, "crm_sales_details"), f"{base}/landing")
    source = sales_stream.read_sales_stream(spark, f"{base}/landing", 300).drop("receipt_day")
    sales_stream.start_sales_ingest(source, f"{base}/silver", f"{base}/cp1").awaitTermination()
    con = duck(root)
    assert_same_rows(sales_stream.ingested_sales(spark, f"{base}/silver"), con, sales_stream.STREAM_SALES_INGEST_SQL)
    # a restart with nothing new adds nothing; a fresh checkpoint replaying everything adds nothing either
    sales_stream.start_sales_ingest(source, f"{base}/silver", f"{base}/cp1").awaitTermination()
    sales_stream.start_sales_ingest(source, f"{base}/silver", f"{base}/cp-replay").awaitTermination()
    assert_same_rows(sales_stream.ingested_sales(spark, f"{base}/silver"), con, sales_stream.STREAM_SALES_INGEST_SQL)
    sales_stream.start_daily_totals(spark, f"{base}/silver", f"{base}/totals", f"{base}/cp2").awaitTermination()
    sales_stream.start_daily_totals(spark, f"{base}/silver", f"{base}/totals", f"{base}/cp2-replay").awaitTermination()
    assert_same_rows(sales_stream.daily_totals(spark, f"{base}/totals"), con, sales_stream.STREAM_DAILY_SALES_TOTALS_SQL)


def test_late_lines_update_past_days(spark):
    base = tempfile.mkdtemp(prefix="stream-late-")
    cols = "sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, sls_ship_dt string, " \
           "sls_due_dt string, sls_sales string, sls_quantity string, sls_price string, dwh_source_file string, " \
           "dwh_received_ts timestamp_ntz"
    # made-up order lines
    line = ("SO1", "P1", "1", "20240101", "20240102", "20240110", "10", "1", "10")
    early = spark.createDataFrame([line + ("f1", datetime(2024, 1, 1)), (("SO2",) + line[1:]) + ("f1", datetime(2024, 1, 1))], cols)
    early.write.parquet(f"{base}/landing/batch=1")
    source = sales_stream.read_sales_stream(spark, f"{base}/landing").drop("batch")
    sales_stream.start_sales_ingest(source, f"{base}/silver", f"{base}/cp").awaitTermination()
    sales_stream.start_daily_totals(spark, f"{base}/silver", f"{base}/totals", f"{base}/cpt").awaitTermination()
    # a repeat of SO1 and a new line for the same past day arrive months later
    late = spark.createDataFrame([line + ("f9", datetime(2024, 6, 1)), (("SO3",) + line[1:]) + ("f9", datetime(2024, 6, 1))], cols)
    late.write.parquet(f"{base}/landing/batch=9")
    sales_stream.start_sales_ingest(source, f"{base}/silver", f"{base}/cp").awaitTermination()
    sales_stream.start_daily_totals(spark, f"{base}/silver", f"{base}/totals", f"{base}/cpt").awaitTermination()
    ingested = {r.sls_ord_num: r.first_received_ts for r in sales_stream.ingested_sales(spark, f"{base}/silver").collect()}
    assert ingested == {"SO1": datetime(2024, 1, 1), "SO2": datetime(2024, 1, 1), "SO3": datetime(2024, 6, 1)}
    totals = [tuple(r) for r in sales_stream.daily_totals(spark, f"{base}/totals").collect()]
    assert totals == [(datetime(2024, 1, 1).date(), 30, 3, 3)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_change_stream(spark, folder):
    root = data_dir(folder)
    base = tempfile.mkdtemp(prefix="cust-stream-")
    # arrival in an arbitrary order and batching
    read_extract(spark, root, "crm_cust_info").repartition(6).write.parquet(f"{base}/landing")
    source = customer_stream.read_customer_stream(spark, f"{base}/landing", 2)
    customer_stream.start_customer_changes(source, f"{base}/table", f"{base}/cp").awaitTermination()
    want = sorted(rows_of_spark(silver_table(spark, root, "crm_cust_info")))
    assert sorted(rows_of_spark(customer_stream.current_customers(spark, f"{base}/table"))) == want
    customer_stream.start_customer_changes(source, f"{base}/table", f"{base}/cp").awaitTermination()
    assert sorted(rows_of_spark(customer_stream.current_customers(spark, f"{base}/table"))) == want


def test_customer_changes_touch_only_their_bucket(spark):
    base = tempfile.mkdtemp(prefix="cust-buckets-")
    cols = customer_stream.RAW_CUSTOMER_SCHEMA
    # made-up customer records
    first = spark.createDataFrame(
        [(str(i), f"CU{i}", "Ann", "Lee", "S", "F", "2022-01-01") for i in range(1, 41)], cols
    )
    customer_stream.apply_changes(spark, base, first)
    before = customer_stream.bucket_folders(spark, base)
    older = spark.createDataFrame([("7", "CU7", "Old", "Name", "M", "M", "2020-01-01")], cols)
    newer = spark.createDataFrame([("9", "CU9", "New", "Name", "M", "M", "2023-01-01")], cols)
    customer_stream.apply_changes(spark, base, older)
    customer_stream.apply_changes(spark, base, newer)
    table = {r.cst_id: r.cst_firstname for r in customer_stream.current_customers(spark, base).collect()}
    assert len(table) == 40 and table[7] == "Ann" and table[9] == "New"
    after = customer_stream.bucket_folders(spark, base)
    changed = [bucket for bucket in before if after[bucket] != before[bucket]]
    assert after.keys() == before.keys()
    assert len(changed) <= 2


def test_stop_before_the_switch_loses_no_customer(spark, monkeypatch):
    base = tempfile.mkdtemp(prefix="cust-stop-")
    # made-up customer records
    rows = [(str(i), f"CU{i}", "Ann", "Lee", "S", "F", "2022-01-01") for i in range(1, 41)]
    customer_stream.apply_changes(spark, base, spark.createDataFrame(rows, customer_stream.RAW_CUSTOMER_SCHEMA))
    newer = spark.createDataFrame([("9", "CU9", "New", "Name", "M", "M", "2023-01-01")], customer_stream.RAW_CUSTOMER_SCHEMA)

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(customer_stream, "switch_buckets", stop)
        with pytest.raises(RuntimeError):
            customer_stream.apply_changes(spark, base, newer)
    names = lambda: {r.cst_id: r.cst_firstname for r in customer_stream.current_customers(spark, base).collect()}
    assert names() == {i: "Ann" for i in range(1, 41)}
    customer_stream.apply_changes(spark, base, newer)
    assert names() == {i: "New" if i == 9 else "Ann" for i in range(1, 41)}


def test_only_the_months_of_a_batch_are_read(spark):
    base = tempfile.mkdtemp(prefix="months-") + "/lines"
    lines = spark.createDataFrame([("a", "2024-01"), ("b", "2024-02"), ("c", None)], "line_key string, order_month string")
    lines.write.partitionBy("order_month").parquet(base)
    seen = sales_stream.of_same_months(spark.read.parquet(base), lines.where("line_key <> 'b'"))
    assert {r.line_key for r in seen.collect()} == {"a", "c"}
    plan = seen._jdf.queryExecution().executedPlan().toString()
    assert "2024-01" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]


def test_lines_of_a_batch_are_moved_once_to_find_the_new_ones(spark):
    base = tempfile.mkdtemp(prefix="once-") + "/lines"
    # made-up order lines
    line = ("SO1", "P1", "1", "20240105", "20240106", "20240107", "10", "1", "10", "a.csv", datetime(2024, 1, 5))
    batch = spark.createDataFrame([line, line, ("SO2", *line[1:])], sales_stream.RAW_SALES_SCHEMA)
    sales_stream.new_lines(batch.limit(1), None, date(2025, 1, 1)).write.partitionBy("order_month").parquet(base)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fresh = sales_stream.new_lines(batch, spark.read.parquet(base), date(2025, 1, 1))
        plan = fresh._jdf.queryExecution().executedPlan().toString()
        assert [r.sls_ord_num for r in fresh.collect()] == ["SO2"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
    assert plan.count("Exchange hashpartitioning") == 1  # the batch's lines with the digests of known ones


def test_lines_are_dealt_out_by_the_month_they_are_written_to(spark):
    # made-up order lines, one of them without a readable date
    rows = [(f"SO{i}", "P1", "1", day, None, None, "10", "1", "10", "a.csv", datetime(2024, 3, i % 9 + 1))
            for day in ("20240105", "20240205", "n/a") for i in range(40)]
    batch = spark.createDataFrame(rows + rows[:20], sales_stream.RAW_SALES_SCHEMA)

    def tasks_by_month(share):
        fresh = sales_stream.new_lines(batch, None, date(2025, 1, 1), share)
        assert fresh.count() == 120
        placed = fresh.select("order_month", F.spark_partition_id().alias("task")).distinct().groupBy("order_month").count()
        return {r.order_month: r["count"] for r in placed.collect()}

    usual = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert tasks_by_month(1000) == {"2024-01": 1, "2024-02": 1, None: 1}
        assert max(tasks_by_month(5).values()) > 1
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", usual)
