"""Loaders: written tables, catalog registration, reruns and restarts."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans import checks, gold, loads, silver
from strata.sources import store
from strata.sources.extracts import read_extract, read_extracts
from tests.conftest import assert_same_rows, data_dir, duck, duck_with_star, rows_of_spark


@pytest.fixture()
def warehouse():
    return tempfile.mkdtemp(prefix="strata-wh-")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_silver_and_gold(spark, warehouse, folder):
    root = data_dir(folder)
    con = duck(root)
    raw = read_extracts(spark, root)
    counts = loads.load_silver_tables(spark, raw, warehouse)
    assert_same_rows(counts, con, loads.LOAD_SILVER_SQL)
    # registered, typed, and equal to the in-memory jobs
    for name in silver.SILVER_TABLES:
        table = spark.table(f"silver.{name}")
        assert table.schema.simpleString() == silver.cleanse(name, raw[name]).schema.simpleString()
        assert_same_rows(table, con, silver.SILVER_SQL[name])
    again = loads.load_silver_tables(spark, raw, warehouse)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(counts))
    con = duck_with_star(root, gold.star_from_raw(spark, root))
    assert_same_rows(loads.load_gold_tables(spark, warehouse), con, loads.LOAD_GOLD_SQL)
    assert_same_rows(loads.load_gold_tables(spark, warehouse), con, loads.LOAD_GOLD_SQL)
    report = loads.quality_report(spark, raw["crm_sales_details"])
    assert_same_rows(report.where("layer = 'silver'").drop("layer"), con, f"SELECT check_id, violations FROM ({checks.SILVER_QUALITY_SUITE_SQL})")
    assert {r.check_id for r in report.where("layer = 'gold'").collect()} == {"C17", "C18", "C19"}


def test_restart_after_partial_silver_load(spark, warehouse):
    root = data_dir("sf0.01")
    raw = read_extracts(spark, root)
    load_id = loads.silver_load_id(raw, loads.DEFAULT_AS_OF)
    loads.load_silver_tables(spark, raw, warehouse, tables=["crm_cust_info", "crm_prd_info"])
    # a write that stopped half-way: files in an attempt directory, never logged
    partial = f"{loads.db_root(warehouse, 'silver')}/crm_sales_details/load={load_id}/attempt=stopped"
    silver.cleanse_sales(raw["crm_sales_details"]).limit(100).write.parquet(partial)
    counts = dict(rows_of_spark(loads.load_silver_tables(spark, raw, warehouse)))
    full = {n: silver.cleanse(n, raw[n]).count() for n in silver.SILVER_TABLES}
    assert counts == full
    assert spark.table("silver.crm_sales_details").count() == full["crm_sales_details"]
    log = store.read_log(spark, loads.db_root(warehouse, "silver")).where(F.col("load_id").startswith(load_id))
    assert log.count() == 6 and log.select("load_id").distinct().count() == 1


def test_bronze_registration(spark, warehouse):
    root = data_dir("sf0.01")
    listing, lines = loads.landing_inputs(spark, root)
    defs = loads.load_bronze_tables(spark, listing, lines, root)
    tables = {r.table_name for r in defs.select("table_name").distinct().collect()}
    assert tables and all(spark.catalog.tableExists(f"bronze.{t}") for t in tables)
    before = {t: spark.catalog.getTable(f"bronze.{t}") for t in tables}
    again = loads.load_bronze_tables(spark, listing, lines, root)
    assert sorted(rows_of_spark(again)) == sorted(rows_of_spark(defs))
    # smallest path defines each table
    manifest = {}
    for r in loads.landing.discover_sources(listing).collect():
        manifest.setdefault(r.table_name, []).append(r.path)
    for r in defs.collect():
        assert r.path == min(manifest[r.table_name])
    assert set(before) == tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quarantine_and_partitioned_and_increment(spark, warehouse, folder):
    root = data_dir(folder)
    con = duck(root)
    raw_sales = read_extract(spark, root, "crm_sales_details")
    quarantined = loads.load_sales_with_quarantine(spark, raw_sales, warehouse)
    assert_same_rows(quarantined, con, loads.QUARANTINE_SALES_ROWS_SQL)
    loaded = spark.table("silver.crm_sales_details").count()
    assert loaded + quarantined.count() == raw_sales.count()

    by_month = loads.write_sales_by_month(spark, silver.cleanse_sales(raw_sales), warehouse)
    assert_same_rows(by_month, con, loads.WRITE_SALES_PARTITIONED_SQL)

    inc = loads.append_sales_deliveries(spark, raw_sales, warehouse, files_per_batch=700)
    assert_same_rows(inc, con, loads.APPEND_SALES_INCREMENT_SQL)
    again = loads.append_sales_deliveries(spark, raw_sales, warehouse)
    assert again.count() == inc.count()
    table = spark.table("silver.crm_sales_details_incremental").drop("dwh_source_file")
    assert_same_rows(table, con, silver.SILVER_SALES_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reconcile_counts(spark, folder):
    root = data_dir(folder)
    con = duck_with_star(root, gold.star_from_raw(spark, root))
    assert_same_rows(loads.reconcile_layer_counts(spark, root), con, loads.RECONCILE_LAYER_COUNTS_SQL)


def test_discover_sources_sql(spark):
    root = data_dir("sf0.01")
    assert_same_rows(loads.discover_sources(spark, root), duck(root), loads.DISCOVER_SOURCES_SQL)


def test_bronze_column_names_are_safe():
    cols = [(1, "id", "int"), (2, "", "string"), (3, "ID", "string"), (4, "name", "date")]
    assert loads.table_columns(cols) == [("id", "int"), ("_c1", "string"), ("ID_3", "string"), ("name", "date")]


def test_bronze_from_files_on_storage(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    import os

    def put(rel, text):
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as f:
            f.write(text)

    # made-up extract files: a byte-order mark, CRLF endings, quoted commas, a later copy and a non-CSV file
    put("landing/crmfiles/b1/cust_info.csv",
        "﻿cst_id,cst_key,cst_firstname,cst_create_date\r\n1,CU1,\"Ann, Jr.\",2020-01-02\r\n2,CU2,Bo,2021-03-04\r\n")
    put("landing/crmfiles/b2/cust_info.csv", "cst_id,cst_key\n9,CU9\n")
    put("landing/crmfiles/b1/readme.txt", "not an extract\n")
    defs = loads.load_bronze_from_folder(spark, root)
    got = sorted((r.table_name, r.ordinal, r.column_name, r.data_type, r.path) for r in defs.collect())
    assert got == [
        # the text reader drops a byte-order mark at the start of a file
        ("crmfiles_cust_info", 1, "cst_id", "int", "landing/crmfiles/b1/cust_info.csv"),
        ("crmfiles_cust_info", 2, "cst_key", "string", "landing/crmfiles/b1/cust_info.csv"),
        ("crmfiles_cust_info", 3, "cst_firstname", "string", "landing/crmfiles/b1/cust_info.csv"),
        ("crmfiles_cust_info", 4, "cst_create_date", "date", "landing/crmfiles/b1/cust_info.csv"),
    ]
    table = spark.table("bronze.crmfiles_cust_info")
    assert table.count() == 2
    assert sorted(r[2] for r in table.collect()) == ["Ann, Jr.", "Bo"]


def test_command_line_runs_a_job(spark, capsys):
    from strata.__main__ import jobs, main

    names = jobs()
    assert {"refresh_warehouse", "load_silver", "sales_by_customer", "silver_customers"} <= set(names)
    assert not {"star_from_raw", "silver_from_raw", "landing_inputs", "sources_of"} & set(names)
    out = tempfile.mkdtemp(prefix="cli-") + "/result"
    main(["sales_kpis", data_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(out).count() == 1


def test_replaced_extract_is_loaded_again(spark, scratch_dir):
    """An extract replaced under the same name reaches silver on the next load."""
    root = os.path.join(scratch_dir, "replaced")
    for name in ("crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101", "erp_px_cat_g1v2"):
        spark.read.parquet(os.path.join(data_dir("sf0.001"), f"{name}.parquet")).write.parquet(f"{root}/{name}.parquet")
    before = {r.table_name: r.rows for r in loads.load_silver(spark, root).collect()}
    sales = spark.read.parquet(os.path.join(data_dir("sf0.001"), "crm_sales_details.parquet")).limit(10)
    sales.coalesce(1).write.mode("overwrite").parquet(f"{root}/crm_sales_details.parquet")
    spark.catalog.refreshByPath(f"{root}/crm_sales_details.parquet")
    after = {r.table_name: r.rows for r in loads.load_silver(spark, root).collect()}
    assert before["crm_sales_details"] > 10 and after == before | {"crm_sales_details": 10}
    assert spark.table("silver.crm_sales_details").count() == 10


def test_finished_tables_survive_a_failed_load(spark, scratch_dir, monkeypatch):
    """When one table fails, the others are logged and a restart writes only the failed one."""
    raw = read_extracts(spark, data_dir("sf0.001"))
    real = loads.silver.cleanse

    def failing(name, df, as_of):
        if name == "erp_px_cat_g1v2":
            raise RuntimeError("stopped")
        return real(name, df, as_of)

    monkeypatch.setattr(loads.silver, "cleanse", failing)
    warehouse = os.path.join(scratch_dir, "failed")
    with pytest.raises(RuntimeError):
        loads.load_silver_tables(spark, raw, warehouse, load_id="stopped-load")
    monkeypatch.undo()
    root = loads.db_root(warehouse, loads.SILVER)
    first = store.committed_tables(spark, root, "stopped-load")
    assert len(first) == 5
    loads.load_silver_tables(spark, raw, warehouse, load_id="stopped-load")
    second = store.committed_tables(spark, root, "stopped-load")
    assert len(second) == 6 and all(second[n] == c for n, c in first.items())
