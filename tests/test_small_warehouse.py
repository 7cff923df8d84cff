"""A warehouse of a few rows made up for the test, with the star and the checks' rows stated by hand."""

from __future__ import annotations

from datetime import date

import pytest

from strata.plans import checks, gold

D1, D2, D3 = date(2020, 1, 1), date(2021, 6, 1), date(2024, 3, 5)


@pytest.fixture(scope="module")
def tables(spark):
    def table(rows, schema):
        return spark.createDataFrame(rows, schema)

    return {
        "crm_cust_info": table(
            [(20, "K2", "Bo", "Ek", "Single", "n/a", D2), (10, "K1", "Al", "Ode", "Married", "Male", D1), (30, "K3", None, None, "n/a", "n/a", None)],
            "cst_id int, cst_key string, cst_firstname string, cst_lastname string, cst_marital_status string, cst_gndr string, cst_create_date date"),
        # K1's gender comes from the customer table; K2 has two rows here, so it gets two customers.
        "erp_cust_az12": table([("K1", D1, "Female"), ("K2", D1, "Female"), ("K2", D2, "n/a"), ("K9", D1, "Male")], "cid string, bdate date, gen string"),
        "erp_loc_a101": table([("K1", "Germany"), ("K2", "France")], "cid string, cntry string"),
        "crm_prd_info": table(
            [(1, "AA_BB", "P1", "Old", 5, "Road", D1, D2), (2, "AA_BB", "P1", "New", 6, "Road", D2, None), (3, "XX_YY", "P0", "Lost", 7, "n/a", D1, None)],
            "prd_id int, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"),
        "erp_px_cat_g1v2": table([("AA_BB", "Bikes", "Racing", "Yes")], "id string, cat string, subcat string, maintenance string"),
        "crm_sales_details": table(
            [("S1", "P1", 10, D3, D3, D3, 12, 2, 6), ("S2", "P1", 20, D3, D3, D3, 6, 1, 6), ("S3", "P7", 10, D3, D3, D3, 1, 1, 1),
             ("S4", "P0", None, D3, D3, D3, 7, 1, 7), ("S5", "P7", 99, None, D3, D3, 2, 1, 2)],
            "sls_ord_num string, sls_prd_key string, sls_cust_id int, sls_order_dt date, sls_ship_dt date, sls_due_dt date, "
            "sls_sales int, sls_quantity int, sls_price int"),
    }


@pytest.fixture(scope="module")
def star(tables):
    return gold.build_star(tables)


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dim_customers(star):
    assert star.dim_customers.columns == gold.DIM_CUSTOMER_COLUMNS
    assert rows(star.dim_customers) == [
        (1, 10, "K1", "Al", "Ode", "Germany", "Married", "Male", D1, D1),
        (2, 20, "K2", "Bo", "Ek", "France", "Single", "Female", D1, D2),
        (3, 20, "K2", "Bo", "Ek", "France", "Single", "n/a", D2, D2),
        (4, 30, "K3", None, None, None, "n/a", "n/a", None, None),
    ]


def test_dim_products(star):
    assert star.dim_products.columns == gold.DIM_PRODUCT_COLUMNS
    assert rows(star.dim_products) == [
        (1, 3, "P0", "Lost", "XX_YY", None, None, None, 7, "n/a", D1),
        (2, 2, "P1", "New", "AA_BB", "Bikes", "Racing", "Yes", 6, "Road", D2),
    ]


def test_dim_products_history(tables):
    got = gold.build_dim_products_history(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])
    assert got.columns == gold.PRODUCT_HISTORY_COLUMNS
    assert rows(got) == [
        (1, 3, "P0", "Lost", "XX_YY", None, None, None, 7, "n/a", D1, None, True),
        (2, 1, "P1", "Old", "AA_BB", "Bikes", "Racing", "Yes", 5, "Road", D1, D2, False),
        (3, 2, "P1", "New", "AA_BB", "Bikes", "Racing", "Yes", 6, "Road", D2, None, True),
    ]


def test_fact_sales(star):
    assert star.fact_sales.columns == gold.FACT_COLUMNS
    assert rows(star.fact_sales) == [
        ("S1", 2, 1, D3, D3, D3, 12, 2, 6),
        ("S2", 2, 2, D3, D3, D3, 6, 1, 6),
        ("S2", 2, 3, D3, D3, D3, 6, 1, 6),
        ("S3", None, 1, D3, D3, D3, 1, 1, 1),
        ("S4", 1, None, D3, D3, D3, 7, 1, 7),
        ("S5", None, None, None, D3, D3, 2, 1, 2),
    ]


def test_repeated_surrogate_keys_are_reported(star):
    customers, products = star.dim_customers, star.dim_products
    assert rows(checks.check_customer_key_unique_of(customers)) == []
    assert rows(checks.check_customer_key_unique_of(customers.union(customers.where("customer_key = 2")))) == [(2, 2)]
    assert rows(checks.check_product_key_unique_of(products.union(products).where("product_key = 1"))) == [(1, 2)]


def test_facts_without_a_dimension_row_are_reported(star):
    got = checks.check_fact_orphans_of(star.fact_sales, star.dim_customers, star.dim_products)
    assert sorted((r.order_number, r.c_customer_key, r.p_product_key) for r in got.collect()) == [("S3", 1, None), ("S4", None, 1), ("S5", None, None)]


def test_unmatched_categories_are_reported(tables):
    assert rows(checks.check_unmatched_categories_of(tables["crm_prd_info"], tables["erp_px_cat_g1v2"])) == [("XX_YY", 1, 1)]
