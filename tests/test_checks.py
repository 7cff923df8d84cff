"""Quality checks and suites against their reference SQL."""

from __future__ import annotations

import pytest

from strata.plans import checks
from strata.plans.gold import star_from_raw
from tests.conftest import assert_same_rows, data_dir, duck, duck_with_star

JOBS = {
    "check_customer_pk": checks.check_customer_pk,
    "check_customer_padding": checks.check_customer_padding,
    "profile_marital_status": checks.profile_marital_status,
    "check_product_pk": checks.check_product_pk,
    "check_product_padding": checks.check_product_padding,
    "check_product_cost": checks.check_product_cost,
    "profile_product_line": checks.profile_product_line,
    "check_validity_order": checks.check_validity_order,
    "check_raw_due_date": checks.check_raw_due_date,
    "check_sales_date_order": checks.check_sales_date_order,
    "check_birthdate_range": checks.check_birthdate_range,
    "profile_gender": checks.profile_gender,
    "check_category_padding": checks.check_category_padding,
    "profile_maintenance": checks.profile_maintenance,
    "check_erp_key_unique": checks.check_erp_key_unique,
    "check_gender_conflicts": checks.check_gender_conflicts,
    "check_sales_orphans": checks.check_sales_orphans,
    "check_unmatched_categories": checks.check_unmatched_categories,
    "check_redelivered_sales": checks.check_redelivered_sales,
}
ORDERED = {
    "check_sales_consistency": checks.check_sales_consistency,
    "profile_country": checks.profile_country,
}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_check(spark, folder, name):
    root = data_dir(folder)
    assert_same_rows(JOBS[name](spark, root), duck(root), checks.CHECK_SQL[name])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_check(spark, folder, name):
    root = data_dir(folder)
    assert_same_rows(ORDERED[name](spark, root), duck(root), checks.CHECK_SQL[name], ordered=True)


def test_checks_fire_on_odd_data(spark):
    """The odd tables must make the row-level checks return rows, not pass vacuously."""
    root = data_dir("odd")
    for name in ["check_customer_pk", "check_product_padding", "check_raw_due_date", "check_erp_key_unique",
                 "check_redelivered_sales", "check_sales_orphans"]:
        assert JOBS[name](spark, root).count() > 0, name


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_multiplication(spark, folder):
    root = data_dir(folder)
    con = duck_with_star(root, star_from_raw(spark, root))
    assert_same_rows(checks.check_fact_multiplication(spark, root), con, checks.CHECK_FACT_MULTIPLICATION_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quality_suites(spark, folder):
    root = data_dir(folder)
    assert_same_rows(checks.silver_quality_suite(spark, root), duck(root), checks.SILVER_QUALITY_SUITE_SQL)
    facts = star_from_raw(spark, root).fact_sales
    orphans = facts.where("customer_key IS NULL OR product_key IS NULL").count()
    got = {r["name"]: r["violations"] for r in checks.gold_quality_suite(spark, root).collect()}
    assert got == {"check_customer_key_unique": 0, "check_product_key_unique": 0, "check_fact_orphans": orphans}
