"""Profiles, schema conformance and version-history queries."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.plans import history, profiles
from strata.plans.silver import silver_table
from strata.sources.extracts import read_extract
from tests.conftest import assert_same_rows, data_dir, duck, rows_of_duck, rows_of_spark

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_columns(spark, folder):
    root = data_dir(folder)
    assert_same_rows(profiles.profile_columns(spark, root), duck(root), profiles.PROFILE_COLUMNS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_table_row_null_counts(spark, folder):
    root = data_dir(folder)
    assert_same_rows(profiles.table_row_null_counts(spark, root), duck(root), profiles.TABLE_ROW_NULL_COUNTS_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_profile_within_error(spark, folder):
    root = data_dir(folder)
    got = {(r[0], r[1]): r[2:] for r in rows_of_spark(profiles.approx_profile_columns(spark, root))}
    want = {(r[0], r[1]): (r[2], r[3], r[6]) for r in rows_of_duck(duck(root), profiles.PROFILE_COLUMNS_SQL)}
    assert got.keys() == want.keys()
    for key, (rows, nulls, exact) in want.items():
        g_rows, g_nulls, approx = got[key]
        assert (g_rows, g_nulls) == (rows, nulls), key
        if exact < 100:
            assert approx == exact, key
        else:
            assert abs(approx - exact) <= 0.05 * exact, key


@pytest.mark.parametrize("folder", FOLDERS)
def test_conform_schema(spark, folder):
    root = data_dir(folder)
    got = profiles.conform_schema(spark, root)
    assert got.schema.simpleString() == (
        "struct<cst_id:int,cst_key:string,cst_firstname:string,cst_lastname:string,"
        "cst_marital_status:string,cst_gndr:string,cst_create_date:date>"
    )
    assert_same_rows(got, duck(root), profiles.CONFORM_SCHEMA_SQL)


def test_conform_edge_values(spark):
    from strata.sources.schema import conform

    df = spark.createDataFrame(
        [("n/a", "2023-02-30"), ("1.5", "12/03/2022"), (" 7 ", "2024-02-29"), ("99999999999", None)], "a string, b string"
    )
    got = [tuple(r) for r in conform(df, "a int, b date").collect()]
    assert [g[0] for g in got] == [None, None, 7, None]
    assert [str(g[1]) if g[1] else None for g in got] == [None, None, "2024-02-29", None]


@pytest.mark.parametrize("folder", FOLDERS)
def test_product_cost_history(spark, folder):
    root = data_dir(folder)
    assert_same_rows(history.product_cost_history(spark, root), duck(root), history.PRODUCT_COST_HISTORY_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_fact_sales_as_of_version(spark, folder):
    root = data_dir(folder)
    assert_same_rows(history.fact_sales_as_of_version(spark, root), duck(root), history.FACT_SALES_AS_OF_VERSION_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_customer_history_scd2(spark, folder):
    root = data_dir(folder)
    assert_same_rows(history.customer_history_scd2(spark, root), duck(root), history.CUSTOMER_HISTORY_SCD2_SQL)


@pytest.mark.parametrize("folder", FOLDERS)
def test_merge_customer_changes_equals_full_load(spark, folder):
    root = data_dir(folder)
    raw = read_extract(spark, root, "crm_cust_info")
    early = F.col("cst_create_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.col("cst_create_date") < "2023-01-01")
    from strata.plans.silver import cleanse_customers

    existing = cleanse_customers(raw.where(F.coalesce(early, F.lit(False))))
    changes = raw.where(~F.coalesce(early, F.lit(False)))
    once = history.merge_customer_changes(existing, changes)
    twice = history.merge_customer_changes(once, changes)
    full = sorted(rows_of_spark(silver_table(spark, root, "crm_cust_info")))
    assert sorted(rows_of_spark(once)) == full
    assert sorted(rows_of_spark(twice)) == full
