"""Erasing customers and forecasting demand, over a few rows made up for the test and over the sales extract."""

from __future__ import annotations

import os
from datetime import date, datetime

from pyspark.sql import functions as F

from strata.plans import demand, erasure
from strata.sources.extracts import EXTRACT_COLUMNS, read_extract
from strata.streaming.sales import RAW_SALES_SCHEMA, new_lines
from tests.conftest import data_dir


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def extracts(spark):
    """Made-up extracts: an older version with another key, a row without id, a key that two customers share, repeats."""
    def table(name, *given):
        columns = EXTRACT_COLUMNS[name]
        return spark.createDataFrame([(*r, *[None] * (len(columns) - len(r))) for r in given], ", ".join(f"{c} string" for c in columns))

    return {
        "crm_cust_info": table("crm_cust_info", ("1", "CU1"), (" 1", "CU-9 "), ("n/a", "cu1"), (None, "CU7"), ("2", "CU2"), ("3", "CU2"), ("4", "-"), ("5", "CU5")),
        "erp_cust_az12": table("erp_cust_az12", ("NASCU1",), ("NASCU1",), ("CU9",), ("CU2",), ("-",), ("CU5",)),
        "erp_loc_a101": table("erp_loc_a101", ("CU-1", "DE"), ("CU-2", "US"), ("CU-5", "FR")),
        "crm_sales_details": table("crm_sales_details", ("A", "P", "1"), ("A", "P", "1"), ("B", "P", " 3"), ("C", "P", "5"), ("D", "P", None), ("E", "P", "x")),
        "crm_prd_info": table("crm_prd_info", ("1", "CP-TE-P")),
        "erp_px_cat_g1v2": table("erp_px_cat_g1v2", ("CP_TE", "Parts")),
    }


def test_erased_customers_are_gone_everywhere(spark, scratch_dir):
    raw = extracts(spark)
    requests = spark.createDataFrame([(1,), (2,), (3,), (4,), (3,), (99,), (None,)], "customer_id int")
    warehouse = os.path.join(scratch_dir, "erasure")
    done = erasure.erase_customers(spark, raw, requests, warehouse)
    assert done.proof.columns == ["customer_id", "crm_rows", "demographics_rows", "location_rows", "sales_lines"]
    assert rows(done.proof) == [(1, 3, 3, 1, 2), (2, 1, 1, 1, 0), (3, 1, 1, 1, 1), (4, 1, 0, 0, 0), (99, 0, 0, 0, 0)]
    left = {name: rows(df.select(*df.columns[:3])) for name, df in done.extracts.items()}
    assert [r[:2] for r in left["crm_cust_info"]] == [("5", "CU5"), (None, "CU7")]
    assert [r[0] for r in left["erp_cust_az12"]] == ["-", "CU5"] and [r[0] for r in left["erp_loc_a101"]] == ["CU-5"]
    assert left["crm_sales_details"] == sorted([("A", "P", None)] * 2 + [("B", "P", None), ("C", "P", "5"), ("D", "P", None), ("E", "P", "x")], key=repr)
    assert [r.customer_id for r in spark.table("gold.dim_customers").collect()] == [5]
    assert spark.table("gold.fact_sales").count() == 6
    again = erasure.plan_erasure(done.extracts, requests)
    assert rows(again.proof) == [(i, 0, 0, 0, 0) for i in (1, 2, 3, 4, 99)]
    assert {name: rows(df.select(*df.columns[:3])) for name, df in again.extracts.items()}.items() <= left.items()


def test_forecast_weighs_late_months_more(spark):
    """September weighs 12, August 11, and so on; later orders, repeats and unreadable rows do not count."""
    def line(product, day, units, received=1):
        return ("A", product, "1", day, None, None, "5", units, "5", "f", datetime(2024, 1, received))

    known = [line("p", "20240930", "78"), line("p", "20240930", "78", 2), line("p", "20231001", "78"), line("q", "20230930", "5"), line("r", "20240901", "-3")]
    unused = [line("p", "20241001", "999"), line("s", "20241001", "9"), line("t", "20240901", "x"), line("u", None, "1")]
    months = [date(2024, 10, 1), date(2024, 11, 1), date(2024, 12, 1)]
    for given in (known, known + unused):
        got = demand.forecast_demand(spark.createDataFrame(given, RAW_SALES_SCHEMA))
        assert rows(got) == [(p, m, units) for p, units in (("p", 13.0), ("q", 0.0), ("r", 0.0)) for m in months]


def test_forecast_is_no_worse_than_a_plain_mean(spark):
    raw = read_extract(spark, data_dir("sf0.01"), "crm_sales_details")
    units = new_lines(raw, None, date(2025, 1, 1)).where("sls_quantity IS NOT NULL").groupBy(
        F.col("sls_prd_key").alias("product_number"), F.trunc("sls_order_dt", "month").alias("month")).agg(F.sum("sls_quantity").alias("units"))
    mean = units.where("month BETWEEN '2023-10-01' AND '2024-09-01'").groupBy("product_number").agg((F.sum("units") / 12).alias("mean"))
    both = demand.forecast_demand(raw).join(units, ["product_number", "month"], "left").join(mean, "product_number", "left").fillna(0)
    error = lambda c: F.sum(F.abs(F.greatest(F.col(c), F.lit(0)) - F.col("units")))
    ours, plain = both.agg(error("forecast_units"), error("mean")).first()
    assert ours <= 1.02 * plain
