"""Shared fixtures: one local Spark session and DuckDB comparisons.

The folder holding the sf0.001, sf0.01, sf0.1 and odd table sets comes from
the TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb
import pytest
from pyspark.sql import SparkSession

RAW_TABLES = [
    "crm_cust_info", "crm_prd_info", "crm_sales_details", "erp_cust_az12",
    "erp_loc_a101", "erp_px_cat_g1v2", "landing_files", "landing_lines",
]


def data_dir(name: str) -> str:
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="strata-test-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("strata-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(os.path.join(scratch, "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="strata-scratch-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_with_star(folder: str, star) -> duckdb.DuckDBPyConnection:
    """``duck`` with the three relations of ``star`` as gold_<relation> tables."""
    con = duck(folder)
    for name in ("dim_customers", "dim_products", "fact_sales"):
        con.register(f"gold_{name}", getattr(star, name).toArrow())
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, date):
        return v
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(spark_df, con, sql: str, ordered: bool = False):
    got = rows_of_spark(spark_df)
    want = rows_of_duck(con, sql)
    if ordered:
        assert got == want
        return
    missing = Counter(want) - Counter(got)
    extra = Counter(got) - Counter(want)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(want)} expected; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
