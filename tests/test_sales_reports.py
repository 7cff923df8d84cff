"""Baskets, margins, deliveries, recovered links, changed customers and the gold catalog, over rows made up for the test."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from strata.plans import baskets, customers, deliveries, gold, history
from tests.conftest import assert_same_rows, data_dir, duck

RAW_SALES = ("sls_ord_num string, sls_prd_key string, sls_cust_id string, sls_order_dt string, sls_ship_dt string, sls_due_dt string, "
             "sls_sales string, sls_quantity string, sls_price string, dwh_source_file string, dwh_received_ts timestamp_ntz")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_bought_together(spark, folder):
    root = data_dir(folder)
    assert_same_rows(baskets.products_bought_together(spark, root), duck(root), baskets.PRODUCTS_BOUGHT_TOGETHER_SQL)


def test_pairs_of_a_large_order_are_dealt_over_blocks(spark):
    orders = spark.createDataFrame([("big", f"p{i:02}") for i in range(40)] + [("small", "p01"), ("small", "P01"), ("one", "x")], "order_id string, product string")
    want = sorted([(f"p{i:02}", f"p{j:02}") for i in range(40) for j in range(i + 1, 40)] + [("P01", "p01")])
    assert rows(baskets.product_pairs(orders, block=7)) == want


def test_pairs_are_formed_without_joining_orders(spark):
    orders = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), (None, "x"), (None, "y")], "order_id string, product string")
    pairs = baskets.product_pairs(orders)
    assert "Join" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert rows(pairs) == [("x", "y")]


def raw_line(order="S1", customer="10", ordered="20240115", sales="6", quantity="2", price="3", received=datetime(2024, 1, 16), file="f1", shipped="20240117"):
    return (order, "P1", customer, ordered, shipped, "20240120", sales, quantity, price, file, received)


def test_audit_of_cleansing(spark):
    raw = spark.createDataFrame([
        raw_line(quantity=" 2"),  # read as 2: no change
        raw_line("S2", customer="n/a", ordered="0", shipped=None),
        raw_line("S3", sales="7", price="-3"), raw_line("S3", sales="7", price="-3"),
        raw_line("S4", sales=None, price=None), raw_line("S5", sales="x", quantity="1.5", file="f2"),
        raw_line("S6", sales="8", quantity="2", price=None)], RAW_SALES)
    repaired = [("S3", "P1", "f1", "sls_price", "-3", "3"), ("S3", "P1", "f1", "sls_sales", "7", "6")]
    assert rows(deliveries.audit_sales_cleansing_of(raw)) == sorted([
        ("S2", "P1", "f1", "sls_cust_id", "n/a", None), ("S2", "P1", "f1", "sls_order_dt", "0", None), *repaired, *repaired,
        ("S5", "P1", "f2", "sls_quantity", "1.5", None), ("S5", "P1", "f2", "sls_sales", "x", None), ("S6", "P1", "f1", "sls_price", None, "4")], key=repr)


def test_restatement_with_an_early_and_a_late_delivery(spark):
    raw = spark.createDataFrame([
        raw_line("S1", received=datetime(2023, 12, 30)), raw_line("S2"), raw_line("S2", received=datetime(2024, 3, 1), file="f9"),
        raw_line("S3", sales="12", quantity="4", received=datetime(2024, 3, 1)), raw_line("S4", ordered="0"),
        raw_line("S5", ordered="20240201", sales=None, price=None)], RAW_SALES)
    assert rows(deliveries.sales_restatement_of(raw)) == sorted([
        (date(2024, 1, 1), -1, 1, 6, 6, 0.25), (date(2024, 1, 1), 0, 1, 6, 12, 0.5), (date(2024, 1, 1), 2, 1, 12, 24, 1.0),
        (date(2024, 2, 1), -1, 1, 0, 0, None)], key=repr)


def test_days_that_stand_out(spark):
    first = datetime(2024, 1, 1, 23, 30)
    per_day = [4] * 28 + [0, 1, 2, 9] + [4] * 3
    raw = spark.createDataFrame([raw_line(received=first + timedelta(days=i), customer="?" if k == 0 else "1") for i, n in enumerate(per_day) for k in range(n)], RAW_SALES)
    got = {r.day: r for r in deliveries.monitor_deliveries_of(raw).collect()}
    assert len(got) == len(per_day)
    tell = [(got[date(2024, 1, 1) + timedelta(days=i)].status, got[date(2024, 1, 1) + timedelta(days=i)].expected_lines) for i in range(27, 33)]
    assert tell == [("unknown", None), ("missing", 4.0), ("low", 4.0), ("normal", 4.0), ("high", 4.0), ("normal", 4.0)]
    assert got[date(2024, 1, 1)].unreadable_lines == 1 and got[date(2024, 1, 29)].lines == 0
    assert deliveries.monitor_deliveries_of(raw.limit(0)).collect() == []


def test_links_to_customers_written_differently(spark):
    people = spark.createDataFrame([(1, "CU1"), (2, "cu 2 "), (3, "CU-2"), (4, " - ")], "cst_id int, cst_key string")
    births = spark.createDataFrame([("CU1",), ("nasNASCU1",), ("CU2",), ("CU2",), ("NAS",)], "cid string")
    places = spark.createDataFrame([("CU9",), ("CU-2",)], "cid string")
    twice = [("erp_cust_az12", "CU2", 2, "cu 2 "), ("erp_cust_az12", "CU2", 3, "CU-2")] * 2
    assert rows(customers.recover_erp_links_of(people, births, places)) == sorted(
        [("erp_cust_az12", "nasNASCU1", 1, "CU1"), *twice, ("erp_cust_az12", "NAS", None, None), ("erp_loc_a101", "CU9", None, None)], key=repr)


def test_changes_between_customer_loads(spark):
    schema = "cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date date"
    day, later = date(2021, 1, 1), date(2022, 2, 2)
    old = spark.createDataFrame([(1, "K1", "A", None, "n/a", "Male", day, day), (2, "K2", "B", None, "n/a", "Male", day, day), (3, "K3", "C", "x", "n/a", "Male", day, day)], schema)
    new = spark.createDataFrame([(1, "K1", "A", None, "n/a", "Male", day, later), (3, "K3", "c", None, "n/a", "Male", later, day), (4, "K4", "D", None, "n/a", "Male", day, day)], schema)
    changed = [(3, "changed", "cst_firstname", "C", "c"), (3, "changed", "cst_lastname", "x", None), (3, "changed", "cst_create_date", "2021-01-01", "2022-02-02")]
    assert rows(customers.compare_customers(old, new)) == sorted([(2, "removed", None, None, None), (4, "added", None, None, None), *changed], key=repr)
    swapped = {"added": "removed", "removed": "added", "changed": "changed"}
    assert rows(customers.compare_customers(new, old)) == sorted([(i, swapped[c], n, b, a) for i, c, n, a, b in rows(customers.compare_customers(old, new))], key=repr)


def test_margins_at_the_cost_of_the_time(spark):
    sales = spark.createDataFrame([("P", date(2024, 1, 5), 10, 2), ("P", date(2024, 1, 5), 10, 2), ("P", date(2024, 3, 1), 9, 1), ("P", None, 5, 1), ("P", date(2024, 3, 1), None, 1),
                                   ("Q", date(2024, 3, 1), 7, 1)], "sls_prd_key string, sls_order_dt date, sls_sales int, sls_quantity int")
    versions = spark.createDataFrame([("P", date(2024, 1, 1), date(2024, 1, 31), 4), ("P", date(2024, 2, 1), None, 5)], "prd_key string, prd_start_dt date, prd_end_dt date, prd_cost int")
    products = spark.createDataFrame([(1, "P", "Pe", "C"), (2, "P", "Pe", "D"), (3, "Z", None, None), (4, "Q", "Qu", None)], "product_key bigint, product_number string, product_name string, category string")
    figures = (5, 34, 29, 21, 8, 8 / 29)
    assert rows(history.product_margins_of(sales, versions, products)) == sorted(
        [(1, "P", "Pe", "C", *figures), (2, "P", "Pe", "D", *figures), (3, "Z", None, None, 0, 0, 0, 0, 0, None), (4, "Q", "Qu", None, 1, 7, 0, 0, 0, None)], key=repr)


def test_values_that_do_not_fit_the_documented_types(spark):
    people = spark.createDataFrame([(1, "é" * 26, None), (1 << 40, "abc", date(2024, 1, 1))], "customer_key bigint, first_name string, birthdate date")
    star = gold.Star(people, people.limit(0), people.limit(0).select("customer_key"))
    got = gold.check_gold_catalog_of(star).collect()
    assert [tuple(r) for r in got] == [
        ("dim_customers", "customer_key", "INT", 2, 1, None), ("dim_customers", "first_name", "VARCHAR(50)", 2, 1, 52), ("dim_customers", "birthdate", "DATE", 2, 0, None),
        ("dim_products", "customer_key", "INT", 0, 0, None), ("dim_products", "first_name", "VARCHAR(50)", 0, 0, None), ("dim_products", "birthdate", "DATE", 0, 0, None),
        ("fact_sales", "customer_key", "INT", 0, 0, None)]
