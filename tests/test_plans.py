"""Plan properties that keep the jobs scalable, read from ``explain()``."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.operators import lookup
from strata.plans import checks, deliveries, demand, gold, history, loads, profiles, reports, silver
from tests.conftest import data_dir


def plan_of(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def single_partition_parents(tree: str) -> list[str]:
    """The operator directly above each single-partition exchange in a plan tree."""
    lines = tree.splitlines()
    parents = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        depth = len(line) - len(line.lstrip(" :+-"))
        for above in reversed(lines[:i]):
            if len(above) - len(above.lstrip(" :+-")) < depth:
                parents.append(above.strip(" :+-"))
                break
    return parents


JOBS = {
    "silver_customers": silver.silver_customers,
    "silver_products": silver.silver_products,
    "silver_sales": silver.silver_sales,
    "dim_customers": gold.dim_customers,
    "dim_products": gold.dim_products,
    "fact_sales": gold.fact_sales,
    "sales_by_customer": reports.sales_by_customer,
    "report_customers": reports.report_customers,
    "customer_rfm_segments": reports.customer_rfm_segments,
    "top_products_per_category": reports.top_products_per_category,
    "top_customers": reports.top_customers,
    "top_products": reports.top_products,
    "running_sales_by_country": reports.running_sales_by_country,
    "customer_history_scd2": history.customer_history_scd2,
    "product_cost_history": history.product_cost_history,
    "silver_quality_suite": checks.silver_quality_suite,
    "check_fact_orphans": checks.check_fact_orphans,
    "check_sales_consistency": checks.check_sales_consistency,
    "customer_cohort_retention": reports.customer_cohort_retention,
    "yoy_sales_growth": reports.yoy_sales_growth,
    "sales_kpis": reports.sales_kpis,
    "approx_order_value_quantiles": reports.approx_order_value_quantiles,
    "fact_sales_as_of_version": history.fact_sales_as_of_version,
    "profile_columns": profiles.profile_columns,
    "csv_scan": loads.csv_scan,
    "infer_schema": loads.infer_schema,
}


@pytest.fixture(scope="module")
def plans(spark):
    root = data_dir("sf0.001")
    return {name: plan_of(job(spark, root), "simple") for name, job in JOBS.items()}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_evaluation(plans, name):
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in plans[name], (name, marker)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_single_partition_only_below_global_aggregates(plans, name):
    """Rows reach one partition only as partial aggregates of a global total, never for a window or sort."""
    for parent in single_partition_parents(plans[name]):
        assert "Aggregate" in parent.split("(")[0], (name, parent)


@pytest.mark.parametrize(
    "job", [silver.silver_sales, silver.silver_demographics, silver.silver_locations, silver.silver_categories]
)
def test_projection_jobs_do_not_shuffle_by_key(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "hashpartitioning" not in plan and "rangepartitioning" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_of(reports.order_summary(spark, data_dir("sf0.001")))
    assert "dwh_source_file" not in plan and "dwh_received_ts" not in plan


def test_detector_sees_single_partition_exchanges(spark, plans):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    windowed = spark.range(100).withColumn("rn", F.row_number().over(Window.orderBy("id")))
    parents = single_partition_parents(plan_of(windowed, "simple"))
    assert parents and not any("Aggregate" in p.split("(")[0] for p in parents)
    assert single_partition_parents(plans["silver_quality_suite"])


@pytest.mark.parametrize("job", [deliveries.sales_restatement, checks.check_redelivered_sales, demand.forecast_product_demand])
def test_lines_are_dealt_out_before_they_are_compared(spark, job):
    """The tasks that read the extract keep no table of its lines, which would grow with the files."""
    plan = plan_of(job(spark, data_dir("sf0.001")), "simple")
    assert "Aggregate" in plan and "Aggregate" not in plan.split("Exchange hashpartitioning")[-1]


@pytest.mark.parametrize("report", [
    reports.sales_by_customer_of, reports.running_sales_by_country_of, reports.sales_by_country_of, reports.yoy_sales_growth_of,
])
def test_facts_are_not_read_again_for_frequent_customers(spark, monkeypatch, report):
    star = gold.star_from_raw(spark, data_dir("sf0.001"))
    want = sorted(map(str, report(star).collect()))
    searched = []
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_ROWS", 0)
    monkeypatch.setattr(lookup, "hot_keys", lambda df, columns, share: searched.append(columns) or {c: [] for c in columns})
    assert sorted(map(str, report(star).collect())) == want
    assert not searched
