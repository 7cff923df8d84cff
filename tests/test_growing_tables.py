"""Stable customer keys, the stored fact, and reloads of silver, over a few rows made up for the test."""

from __future__ import annotations

import os
from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.operators.lookup import Lookup, left_lookups
from strata.plans import checks, loads, silver, stable_keys
from strata.sources import store
from strata.sources.extracts import read_extracts
from tests.conftest import data_dir

D = date(2024, 1, 2)
SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def customers(spark, *ids):
    return spark.createDataFrame([(i, "changed") for i in ids], "cst_id int, cst_firstname string")


def test_keys_stay_and_new_customers_get_the_next(spark, scratch_dir):
    root = os.path.join(scratch_dir, "keys")
    assert rows(stable_keys.extend_keys(customers(spark, 30, 10, None, 30), root, 1)) == [(1, 10, 1), (2, 30, 1)]
    second = [(1, 10, 1), (2, 30, 1), (3, 5, 2), (4, 20, 2)]
    assert rows(stable_keys.extend_keys(customers(spark, 20, 10, 5), root, 2)) == second
    assert rows(stable_keys.extend_keys(customers(spark, 20, 10, 5), root, 2)) == second  # the same load again
    assert rows(stable_keys.extend_keys(customers(spark, 20, 10), root, 3)) == second  # a load without new customers
    assert rows(stable_keys.extend_keys(customers(spark, 1), root, 4)) == sorted([*second, (5, 1, 4)])


def test_lines_get_their_key_when_the_customer_comes(spark, scratch_dir):
    root = os.path.join(scratch_dir, "fact")

    def line(order, customer):
        return (order, "P", customer, D, D, D, 6, 2, 3)

    def stored(df):
        return sorted((r.order_number, r.customer_key, r.load, r.key_added_later) for r in df.collect())

    keys = stable_keys.extend_keys(customers(spark, 10), root, 1)
    first = spark.createDataFrame([line("A", 10), line("A", 10), line("B", 20), line("C", 99)], SALES)
    assert sorted(stored(stable_keys.extend_fact(first, keys, root, 1)), key=repr) == sorted(
        [("A", 1, 1, False), ("A", 1, 1, False), ("B", None, 1, False), ("C", None, 1, False)], key=repr)
    keys = stable_keys.extend_keys(customers(spark, 10, 20), root, 2)
    second = spark.createDataFrame([line("D", 20), line("E", None)], SALES)
    for _ in range(2):  # repeating a load changes nothing
        got = stable_keys.extend_fact(second, keys, root, 2)
        assert got.columns == stable_keys.FACT_COLUMNS
        assert sorted(stored(got), key=repr) == sorted(
            [("A", 1, 1, False), ("A", 1, 1, False), ("B", 2, 1, True), ("C", None, 1, False), ("D", 2, 2, False), ("E", None, 2, False)], key=repr)
    assert got.where("order_number = 'B'").select(*stable_keys.FACT_COLUMNS[3:9]).first() == (D, D, D, 6, 2, 3)


def test_a_rerun_replaces_silver_and_keeps_its_tables_readable(spark, scratch_dir, monkeypatch):
    """After a change to the cleansing the next run writes all tables anew; a switched table is never dropped."""
    raw = read_extracts(spark, data_dir("sf0.001"))
    warehouse = os.path.join(scratch_dir, "rerun")
    loads.load_silver_tables(spark, raw, warehouse)
    real, dropped = loads.silver.cleanse, []
    changed = lambda name, df, as_of: real(name, df, as_of).limit(3) if name == "erp_loc_a101" else real(name, df, as_of)
    monkeypatch.setattr(loads.silver, "cleanse", changed)
    real_sql = type(spark).sql
    monkeypatch.setattr(type(spark), "sql", lambda self, query, *a, **k: (dropped.append(query) if "DROP" in query else None, real_sql(self, query, *a, **k))[1])
    counts = dict(rows(loads.load_silver_tables(spark, raw, warehouse)))
    assert counts["erp_loc_a101"] == spark.table("silver.erp_loc_a101").count() == 3
    assert not dropped
    log = store.read_log(spark, loads.db_root(warehouse, loads.SILVER))
    assert sorted(r["count"] for r in log.groupBy("load_id").count().collect()) == [6, 6]
    monkeypatch.undo()
    loads.load_silver_tables(spark, raw, warehouse, reuse_finished=True)
    assert store.read_log(spark, loads.db_root(warehouse, loads.SILVER)).count() == 12


@pytest.fixture()
def landed(spark):
    """Landed files made up for the test: swapped, missing, repeated and unknown columns, other cases, odd line ends."""
    files = {
        "landing/erp/a/loc_a101.csv": ["﻿CNTRY , cid", "DE,CU-1\r", "", '"Côte, d\'Ivoire",CU-2'],
        "landing/erp/b/c/LOC_A101.csv": ["cid,extra,CID,cntry", "CU-3,x,wrong,US", "CU-3,x,wrong,US"],
        "landing/erp/d/loc_a101.csv": ["cid", "CU-4,FR"],
        "landing/erp/a/cust_az12.csv": ["cid,bdate,gen"],
        "landing/erp/a/cust_az12.txt": ["cid,bdate,gen", "no,1990-01-01,F"],
        "landing/crm/a/prd_info.csv": ["prd_nm,prd_id,prd_start_dt", "No key,1,2020-01-01", "No key either,2,2021-01-01"],
        "landing/crm/a/other.csv": ["cid", "CU-9"],
    }
    listing = spark.createDataFrame([(i, path) for i, path in enumerate(files)], "file_id bigint, path string")
    lines = spark.createDataFrame([(i, n + 1, text) for i, content in enumerate(files.values()) for n, text in enumerate(content)],
                                  "file_id bigint, line_no int, line string")
    return listing, lines


def test_large_lookup_sorts_neither_side(spark):
    left = spark.range(200).select((F.col("id") % 7).alias("k"), "id")
    right = spark.range(5).select(F.col("id").alias("r"), (F.col("id") * 10).alias("v"))
    found = left_lookups(left, [Lookup(right, "k", "r")], broadcast_rows=0)
    plan = found._jdf.queryExecution().sparkPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
    assert sorted((r.id, r.v) for r in found.collect()) == [(i, i % 7 * 10 if i % 7 < 5 else None) for i in range(200)]


def test_fact_orphans_with_and_without_gaps_in_the_keys(spark):
    fact = spark.createDataFrame([("a", 1, 1), ("b", 2, 1), ("c", None, 2), ("d", 3, 9), ("e", 3, None), ("a", 2, 1)],
                                 "order_number string, customer_key long, product_key long")
    products = spark.createDataFrame([(1, "p"), (2, "q")], "product_key long, product_name string")
    for customers, orphans in (([1, 2, 3], "cde"), ([1, 3, 3], "abcddee"), ([], "aabcde")):
        dimension = spark.createDataFrame([(k, f"n{k}") for k in customers], "customer_key long, first_name string")
        found = checks.check_fact_orphans_of(fact, dimension, products).collect()
        assert sorted(r.order_number for r in found) == list(orphans)
        assert all(r.first_name == (f"n{r.customer_key}" if r.customer_key in customers else None) for r in found)
