"""Silver jobs against their reference SQL, on regular and odd data."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from strata.plans import silver
from tests.conftest import assert_same_rows, data_dir, duck

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("table", silver.SILVER_TABLES)
def test_silver_matches_reference(spark, folder, table):
    root = data_dir(folder)
    got = silver.silver_table(spark, root, table)
    assert_same_rows(got, duck(root), silver.SILVER_SQL[table])


def test_silver_schemas(spark):
    root = data_dir("sf0.001")
    expected = {
        "crm_cust_info": "cst_id int, cst_key string, cst_firstname string, cst_lastname string, "
        "cst_marital_status string, cst_gndr string, cst_create_date date, dwh_create_date date",
        "crm_prd_info": "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, "
        "prd_line string, prd_start_dt date, prd_end_dt date, dwh_create_date date",
        "crm_sales_details": "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, "
        "sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int, dwh_create_date date",
        "erp_cust_az12": "cid string, bdate date, gen string, dwh_create_date date",
        "erp_loc_a101": "cid string, cntry string, dwh_create_date date",
        "erp_px_cat_g1v2": "id string, cat string, subcat string, maintenance string, dwh_create_date date",
    }
    for table, ddl in expected.items():
        got = silver.silver_table(spark, root, table).schema.simpleString()
        want = "struct<" + ",".join(f"{n}:{t}" for n, t in (p.strip().split(" ") for p in ddl.split(","))) + ">"
        assert got == want, table


def test_amount_and_price_repairs(spark):
    # made-up order lines: (sales, quantity, price) -> (sales out, price out), as text like the raw extract.
    cases = [
        (("60", "2", "30"), (60, 30)),
        ((None, "2", "30"), (60, 30)),
        (("-60", "2", "30"), (60, 30)),
        (("50", "2", "30"), (60, 30)),
        (("50", "2", "-30"), (60, 30)),
        (("60", "2", None), (60, 30)),
        (("7", "2", None), (7, 3)),
        (("60", "2", "0"), (0, 0)),
        (("-5", "2", None), (None, None)),
        (("60", "0", "30"), (0, 30)),
        (("60", "0", None), (60, None)),
        (("60", None, "30"), (60, 30)),
        (("60", "-2", "30"), (-60, 30)),
        (("60", "N/A", "30"), (60, 30)),
        (("60", " 2", "30"), (60, 30)),
    ]
    rows = [("SO1", "P", "1", "20240315", "20240316", "20240320", s, q, p) for (s, q, p), _ in cases]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in silver.SALES_COLUMNS))
    got = [(r.sls_sales, r.sls_price) for r in silver.cleanse_sales(raw).collect()]
    assert got == [want for _, want in cases]


def test_compact_dates(spark):
    values = ["20240315", "20600101", "0", "2024031", "20230230", None, " 2024031", "abcdefgh"]
    raw = spark.createDataFrame([(v,) for v in values], "d string")
    from strata.functions.parse import compact_date

    got = [r[0] for r in raw.select(compact_date("d")).collect()]
    assert got == [date(2024, 3, 15), date(2060, 1, 1), None, None, None, None, None, None]


def test_odd_numbers_and_dates(spark):
    """Early years, days a month lacks, signs, points and spaces."""
    from strata.functions.parse import compact_date, int_text

    texts = ["10000101", "02040101", "20240229", "20230229", "20240431", "20241301", "+2024010", "2024.010", " 0007 ", "-0"]
    read = spark.createDataFrame([(t,) for t in texts], "t string").select(compact_date("t").alias("d"), int_text("t").alias("i"))
    days, numbers = zip(*read.collect())
    assert list(days) == [date(1000, 1, 1), date(204, 1, 1), date(2024, 2, 29)] + [None] * 7
    assert list(numbers) == [10000101, 2040101, 20240229, 20230229, 20240431, 20241301, None, None, 7, 0]


def test_customer_latest_version(spark):
    cols = silver.CUSTOMER_COLUMNS
    # made-up customer versions
    rows = [
        ("1", "CU1", "A", "X", "S", "F", "2020-01-01"),
        ("1", "CU1", "B", "X", "S", "F", "2021-01-01"),
        ("1", "CU1", "C", "X", "S", "F", None),
        (" 2 ", "CU2", "b", "Y", "M", "M", "2022-05-05"),
        ("2", "CU2", "a", "Y", "M", "M", "2022-05-05"),
        ("2", "CU2", "a", "Y", "M", "M", "2022-05-05"),
        (None, "CU3", "Z", "Z", "S", "F", "2022-01-01"),
        ("n/a", "CU4", "Z", "Z", "S", "F", "2022-01-01"),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.cst_id: r.cst_firstname for r in silver.cleanse_customers(raw).collect()}
    assert got == {1: "B", 2: "a"}


def test_product_validity(spark):
    cols = ["prd_id", "prd_key", "prd_nm", "prd_cost", "prd_line", "prd_start_dt", "prd_end_dt"]
    # made-up product versions
    rows = [
        ("1", "AB-CD-P1", "n", "10", "M ", "2023-03-01", "2020-01-01"),
        ("2", "AB-CD-P1", "n", "10", "M ", "2024-03-01", None),
        ("3", "XY-ZZ-P2", "n", None, "r", "2024-01-01", None),
    ]
    raw = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols))
    got = {r.prd_id: (r.cat_id, r.prd_key, r.prd_end_dt, r.prd_cost, r.prd_line) for r in silver.cleanse_products(raw).collect()}
    assert got == {
        1: ("AB_CD", "P1", date(2024, 2, 29), 10, "Mountain"),
        2: ("AB_CD", "P1", None, 10, "Mountain"),
        3: ("XY_ZZ", "P2", None, 0, "Road"),
    }


def test_decoders(spark):
    from strata.functions import text

    # made-up raw codes
    df = spark.createDataFrame(
        [(" s ", "f", "R ", "female", "DE", "NASCU1"), ("M", "Female", "s", " Male ", " USA ", "NASNAS1"),
         ("X", None, "Z", " ", "de", "nasCU1"), (None, "m", None, None, " Peru", None)],
        "ms string, g string, pl string, eg string, c string, cid string",
    )
    got = df.select(
        text.marital_status("ms"), text.crm_gender("g"), text.product_line("pl"),
        text.erp_gender("eg"), text.country_name("c"), text.strip_prefix("cid"),
    ).collect()
    assert [tuple(r) for r in got] == [
        ("Single", "Female", "Road", "Female", "Germany", "CU1"),
        ("Married", "n/a", "Other Sales", "Male", "United States", "NAS1"),
        ("n/a", "n/a", "n/a", "n/a", "de", "nasCU1"),
        ("n/a", "Male", "n/a", "n/a", "Peru", None),
    ]
    assert df.select(text.country_name(F.lit(" "))).first()[0] == "n/a"
