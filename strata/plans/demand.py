"""Forecast the demand for each product."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.sources.extracts import read_extract
from strata.streaming.sales import distinct_lines

#: The first month to forecast, how many months, and how many months before say what to expect.
FIRST_MONTH, MONTHS, HISTORY = date(2024, 10, 1), 3, 12


def forecast_demand(raw: DataFrame, first_month: date = FIRST_MONTH, months: int = MONTHS, history: int = HISTORY) -> DataFrame:
    """Units of each product that will be ordered in each of the ``months`` from ``first_month`` on.

    The forecast is the mean of the last ``history`` months, in which a month
    weighs more the later it is; months without an order count as 0.  Orders from
    ``first_month`` on are not looked at, and a line delivered twice counts once.
    """
    start = F.lit(first_month)
    lines = distinct_lines(raw, DEFAULT_AS_OF).where((F.col("sls_order_dt") < start) & F.col("sls_quantity").isNotNull())
    ago = (F.year(start) - F.year("sls_order_dt")) * 12 + F.month(start) - F.month("sls_order_dt")
    weight = F.greatest(history + 1 - ago, F.lit(0))
    mean = F.sum(weight * F.col("sls_quantity").cast("bigint")) / (history * (history + 1) / 2)
    expected = lines.groupBy(F.col("sls_prd_key").alias("product_number")).agg(F.greatest(mean, F.lit(0.0)).alias("forecast_units"))
    ahead = F.explode(F.sequence(start, F.add_months(start, months - 1), F.expr("INTERVAL 1 MONTH")))
    return expected.select("product_number", ahead.alias("month"), "forecast_units")


def forecast_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Demand for each product in the last quarter of 2024, from the raw sales extract under ``root``."""
    return forecast_demand(read_extract(spark, root, "crm_sales_details"))
