"""Reports against their reference SQL; approximate reports within their error bounds."""

from __future__ import annotations

import pytest

from strata.plans import reports
from strata.plans.gold import star_from_raw
from strata.plans.silver import silver_table
from tests.conftest import assert_same_rows, data_dir, duck_with_star, rows_of_duck, rows_of_spark

STAR_REPORTS = {
    "sales_by_customer": (reports.sales_by_customer_of, reports.SALES_BY_CUSTOMER_SQL),
    "report_customers": (reports.report_customers_of, reports.REPORT_CUSTOMERS_SQL),
    "report_sales_monthly": (reports.report_sales_monthly_of, reports.REPORT_SALES_MONTHLY_SQL),
    "sales_kpis": (reports.sales_kpis_of, reports.SALES_KPIS_SQL),
    "top_customers": (reports.top_customers_of, reports.TOP_CUSTOMERS_SQL),
    "top_products": (reports.top_products_of, reports.TOP_PRODUCTS_SQL),
    "top_products_per_category": (reports.top_products_per_category_of, reports.TOP_PRODUCTS_PER_CATEGORY_SQL),
    "sales_by_country": (reports.sales_by_country_of, reports.SALES_BY_COUNTRY_SQL),
    "sales_by_category": (reports.sales_by_category_of, reports.SALES_BY_CATEGORY_SQL),
    "sales_by_product_line": (reports.sales_by_product_line_of, reports.SALES_BY_PRODUCT_LINE_SQL),
    "running_sales_by_country": (reports.running_sales_by_country_of, reports.RUNNING_SALES_BY_COUNTRY_SQL),
    "yoy_sales_growth": (reports.yoy_sales_growth_of, reports.YOY_SALES_GROWTH_SQL),
    "customer_order_frequency": (reports.customer_order_frequency_of, reports.CUSTOMER_ORDER_FREQUENCY_SQL),
    "customer_cohort_retention": (reports.customer_cohort_retention_of, reports.CUSTOMER_COHORT_RETENTION_SQL),
    "customer_rfm_segments": (reports.customer_rfm_segments_of, reports.CUSTOMER_RFM_SEGMENTS_SQL),
    "customer_age_gender_mix": (reports.customer_age_gender_mix_of, reports.CUSTOMER_AGE_GENDER_MIX_SQL),
    "sales_by_month_and_category": (reports.sales_by_month_and_category_of, reports.SALES_BY_MONTH_AND_CATEGORY_SQL),
}

SALES_REPORTS = {
    "order_summary": (reports.order_summary_of, reports.ORDER_SUMMARY_SQL),
    "fulfilment_lead_times": (reports.fulfilment_lead_times_of, reports.FULFILMENT_LEAD_TIMES_SQL),
    "late_shipments": (reports.late_shipments_of, reports.LATE_SHIPMENTS_SQL),
}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def env(request, spark):
    root = data_dir(request.param)
    star = star_from_raw(spark, root)
    return star, silver_table(spark, root, "crm_sales_details"), duck_with_star(root, star)


@pytest.mark.parametrize("name", sorted(STAR_REPORTS))
def test_star_report(env, name):
    star, _, con = env
    fn, sql = STAR_REPORTS[name]
    assert_same_rows(fn(star), con, sql)


@pytest.mark.parametrize("name", sorted(SALES_REPORTS))
def test_sales_report(env, name):
    _, sales, con = env
    fn, sql = SALES_REPORTS[name]
    assert_same_rows(fn(sales), con, sql)


def test_monthly_active_customers_within_error(env):
    star, _, con = env
    got = dict(rows_of_spark(reports.approx_monthly_active_customers_of(star)))
    want = dict(
        rows_of_duck(
            con,
            "SELECT CAST(date_trunc('month', order_date) AS DATE), count(DISTINCT customer_key) FROM gold_fact_sales "
            "WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1",
        )
    )
    assert got.keys() == want.keys()
    for month, exact in want.items():
        assert abs(got[month] - exact) <= 0.05 * exact, month


def test_order_value_quantiles_within_rank_error(env):
    _, sales, con = env
    values = sorted(
        v for (v,) in rows_of_duck(
            con,
            reports.with_silver_sql(
                "SELECT CAST(sum(sls_sales) AS BIGINT) FROM silver_crm_sales_details GROUP BY sls_ord_num "
                "HAVING sum(sls_sales) IS NOT NULL"
            ),
        )
    )
    n = len(values)
    got = rows_of_spark(reports.approx_order_value_quantiles_of(sales))
    assert [q for q, _ in got] == [0.5, 0.9, 0.99]
    for q, v in got:
        assert v in values
        lo = values.index(v) + 1
        hi = n - values[::-1].index(v)
        assert lo <= (q + 0.01) * n and hi >= (q - 0.01) * n, (q, v)
