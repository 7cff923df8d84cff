"""Data-quality checks and profiles of the silver and gold layers.

The silver suite (C1-C16) and the gold suite (C17-C19) run after a load and
report how many rows each check returns; every check is also a query of its
own returning the offending rows.  Further checks cover what the suites
miss: repeated ERP keys, CRM/ERP gender conflicts, orphan sales, unmatched
categories and re-delivered raw lines.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.text import is_padded
from strata.operators.lookup import Lookup, left_lookup, left_lookups
from strata.operators.quality import distinct_values, padded_rows, repeated_keys, union_all, violation_count
from strata.plans import gold
from strata.plans.silver import SALES_COLUMNS, _sql_int, silver_table, with_silver_sql
from strata.session import checkpoint_dir
from strata.sources.extracts import read_extract
from strata.sources.schema import CUSTOMER_SCHEMA, conform

EARLIEST_BIRTHDATE = date(1924, 1, 1)
# Raw compact due dates must lie in [1900-01-01, 2050-01-01] (as yyyyMMdd integers).
DUE_DATE_LOW, DUE_DATE_HIGH = 19000101, 20500101


# --------------------------------------------------------------------------- silver checks


def check_customer_pk_of(customers: DataFrame) -> DataFrame:
    """Customer ids that repeat or are NULL (a NULL id is reported even once)."""
    return repeated_keys(customers, "cst_id", "row_count", flag_null=True)


def check_customer_padding_of(customers: DataFrame) -> DataFrame:
    """Customer keys with outer spaces (silver never trims keys)."""
    return customers.where(is_padded("cst_key")).select("cst_key")


def profile_marital_status_of(customers: DataFrame) -> DataFrame:
    """Distinct marital statuses."""
    return distinct_values(customers, "cst_marital_status")


def check_product_pk_of(products: DataFrame) -> DataFrame:
    """C4: product version ids that repeat or are NULL."""
    return repeated_keys(products, "prd_id", "row_count", flag_null=True)


def check_product_padding_of(products: DataFrame) -> DataFrame:
    """Product names with outer spaces, every offending row."""
    return products.where(is_padded("prd_nm")).select("prd_nm")


def check_product_cost_of(products: DataFrame) -> DataFrame:
    """Negative or NULL costs; zero passes."""
    return products.where((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()).select("prd_cost")


def profile_product_line_of(products: DataFrame) -> DataFrame:
    """Distinct product lines."""
    return distinct_values(products, "prd_line")


def check_validity_order_of(products: DataFrame) -> DataFrame:
    """Versions whose end date falls before their start date."""
    return products.where(F.col("prd_end_dt") < F.col("prd_start_dt"))


def check_raw_due_date_of(raw_sales: DataFrame) -> DataFrame:
    """Raw compact due dates that cannot be valid (calendar validity not checked).

    The value is read as an integer (other text is not reported); it is
    flagged when at most 0, not 8 digits long, after 20500101 or before
    19000101.  A zero is shown as NULL.
    """
    raw = F.col("sls_due_dt")
    v = F.when(raw.rlike(r"^-?[0-9]+\z"), raw.try_cast("int"))
    bad = (v <= 0) | (F.length(v.cast("string")) != 8) | (v > DUE_DATE_HIGH) | (v < DUE_DATE_LOW)
    return raw_sales.select(v.alias("sls_due_dt")).where(bad).select(F.nullif("sls_due_dt", F.lit(0)).alias("sls_due_dt"))


def check_sales_date_order_of(sales: DataFrame) -> DataFrame:
    """Order lines dated after their ship or due date."""
    return sales.where((F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt")))


def check_sales_consistency_of(sales: DataFrame) -> DataFrame:
    """C11: distinct (sales, quantity, price) breaking sales = quantity * price, sorted.

    Also reported: any of the three NULL or at most 0.  The product is
    computed in 64 bits.
    """
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (
        s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0)
        | (s.cast("bigint") != q.cast("bigint") * p.cast("bigint"))
    )
    return (
        sales.where(bad)
        .select("sls_sales", "sls_quantity", "sls_price")
        .distinct()
        .orderBy(s.asc_nulls_last(), q.asc_nulls_last(), p.asc_nulls_last())
    )


def check_birthdate_range_of(demographics: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the load date."""
    b = F.col("bdate")
    return demographics.where((b < F.lit(EARLIEST_BIRTHDATE)) | (b > F.lit(as_of))).select("bdate").distinct()


def profile_gender_of(demographics: DataFrame) -> DataFrame:
    """Distinct ERP genders."""
    return distinct_values(demographics, "gen")


def profile_country_of(locations: DataFrame) -> DataFrame:
    """C14: distinct countries as stored, sorted by code point, NULLs last."""
    return distinct_values(locations, "cntry").orderBy(F.col("cntry").asc_nulls_last())


def check_category_padding_of(categories: DataFrame) -> DataFrame:
    """Category rows with outer spaces in category, subcategory or maintenance."""
    return padded_rows(categories, ["cat", "subcat", "maintenance"])


def profile_maintenance_of(categories: DataFrame) -> DataFrame:
    """Distinct maintenance flags as stored."""
    return distinct_values(categories, "maintenance")


# --------------------------------------------------------------------------- gold checks


def check_customer_key_unique_of(dim_customers: DataFrame) -> DataFrame:
    """C17: repeated customer surrogate keys."""
    return repeated_keys(dim_customers, "customer_key", "duplicate_count")


def check_product_key_unique_of(dim_products: DataFrame) -> DataFrame:
    """Repeated product surrogate keys."""
    return repeated_keys(dim_products, "product_key", "duplicate_count")


def lacks_row(fact: DataFrame, key: str, dimension: DataFrame, dimension_key: str) -> tuple[DataFrame, F.Column]:
    """``fact`` and a condition that holds for its rows whose ``key`` no row of ``dimension`` has.

    Surrogate keys are numbered without gaps, and then the first and last one
    tell which exist.  Where keys are missing in between, they are looked up.
    """
    k = F.col(dimension_key)
    keys = dimension.agg(F.min(k).alias("first"), F.max(k).alias("last"), F.countDistinct(k).alias("n")).first()
    if keys["n"] == 0:
        return fact, F.lit(True)
    if keys["last"] - keys["first"] + 1 == keys["n"]:
        return fact, ~F.coalesce(F.col(key).between(keys["first"], keys["last"]), F.lit(False))
    known = dimension.select(k.alias(f"_known_{key}")).where(F.col(f"_known_{key}").isNotNull()).distinct()
    return left_lookup(fact, known, key, f"_known_{key}"), F.col(f"_known_{key}").isNull()


def check_fact_orphans_of(fact: DataFrame, dim_customers: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Facts missing from either dimension, with the columns of all three.

    The orphans are found by their keys first, so that only they are joined
    with the dimensions' columns: two left joins, as a fact may miss one only.
    """
    c = dim_customers.withColumnRenamed("customer_key", "c_customer_key")
    p = dim_products.withColumnRenamed("product_key", "p_product_key")
    rows, no_customer = lacks_row(fact, "customer_key", c, "c_customer_key")
    rows, no_product = lacks_row(rows, "product_key", p, "p_product_key")
    checkpoint_dir(fact.sparkSession)
    orphans = rows.where(no_customer | no_product).select(*fact.columns).checkpoint()
    joined = left_lookups(orphans, [Lookup(c, "customer_key", "c_customer_key"), Lookup(p, "product_key", "p_product_key")])
    return joined.select(*fact.columns, *c.columns, *p.columns)


# --------------------------------------------------------------------------- further checks


def check_erp_key_unique_of(demographics: DataFrame, locations: DataFrame, categories: DataFrame) -> DataFrame:
    """ERP lookup keys held by more than one silver row, per table."""
    parts = [
        (demographics, "erp_cust_az12", "cid"),
        (locations, "erp_loc_a101", "cid"),
        (categories, "erp_px_cat_g1v2", "id"),
    ]
    return union_all(
        [
            repeated_keys(df.select(F.col(key).alias("key_value")), "key_value").select(
                F.lit(name).alias("table_name"), "key_value", "row_count"
            )
            for df, name, key in parts
        ]
    )


def check_gender_conflicts_of(customers: DataFrame, demographics: DataFrame) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree (one row per matched pair)."""
    demo = demographics.select(F.col("cid"), F.col("gen").alias("erp_gender"))
    pairs = left_lookup(customers.select("cst_id", "cst_key", F.col("cst_gndr").alias("crm_gender")), demo, "cst_key", "cid")
    known = (F.col("crm_gender") != "n/a") & (F.col("erp_gender") != "n/a")
    return pairs.where(F.col("cid").isNotNull() & known & (F.col("crm_gender") != F.col("erp_gender"))).select(
        "cst_id", "cst_key", "crm_gender", "erp_gender"
    )


def check_sales_orphans_of(sales: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Order lines whose product number or customer id is unknown to silver.

    Each side is reduced to its distinct keys before the lookup.
    """
    known_products = products.select(F.col("prd_key").alias("_prd")).distinct().where(F.col("_prd").isNotNull())
    known_customers = customers.select(F.col("cst_id").alias("_cst")).distinct().where(F.col("_cst").isNotNull())
    lines = sales.select("sls_ord_num", "sls_prd_key", "sls_cust_id")
    flagged = left_lookups(lines, [Lookup(known_products, "sls_prd_key", "_prd"), Lookup(known_customers, "sls_cust_id", "_cst")])
    out = flagged.select(
        "sls_ord_num", "sls_prd_key", "sls_cust_id",
        F.col("_prd").isNull().alias("missing_product"),
        F.col("_cst").isNull().alias("missing_customer"),
    )
    return out.where(F.col("missing_product") | F.col("missing_customer"))


def check_unmatched_categories_of(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Category ids of products (NULL included) with no row in the category lookup."""
    ids = categories.select(F.col("id").alias("_id")).distinct().where(F.col("_id").isNotNull())
    per_cat = products.groupBy("cat_id").agg(
        F.countDistinct("prd_key").alias("products"), F.count(F.lit(1)).alias("versions")
    )
    return per_cat.join(ids, per_cat["cat_id"] == ids["_id"], "left_anti")


def check_redelivered_sales_of(raw_sales: DataFrame) -> DataFrame:
    """Raw order lines delivered more than once, with copies, files and receipt times.

    Grouping compares the nine order-line fields exactly; NULL equals NULL.
    Lines are dealt out first, as most come once: comparing them where they are
    read would hold whole files in memory.
    """
    return (
        raw_sales.repartition(*SALES_COLUMNS)
        .groupBy(*SALES_COLUMNS)
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.countDistinct("dwh_source_file").alias("files"),
            F.min("dwh_received_ts").alias("first_received_ts"),
            F.max("dwh_received_ts").alias("last_received_ts"),
        )
        .where(F.col("copies") > 1)
    )


def check_fact_multiplication_of(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Sales keys that match more than one dimension row, so gold repeats their lines.

    One row per dimension and key value with several matching rows:
    dimension, key_value, matches (dimension rows) and lines (silver sales
    lines carrying the key, each repeated ``matches`` times in the fact).
    Dimension keys and sales lines are each aggregated before the join, so a
    hot key costs one row on each side.
    """
    parts = []
    for dim_name, dim, dim_key, sales_key in (
        ("dim_products", dim_products, "product_number", "sls_prd_key"),
        ("dim_customers", dim_customers, "customer_id", "sls_cust_id"),
    ):
        repeated = repeated_keys(dim.select(F.col(dim_key).cast("string").alias("key_value")), "key_value", "matches")
        lines = (
            sales.where(F.col(sales_key).isNotNull())
            .groupBy(F.col(sales_key).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("lines"))
        )
        parts.append(
            repeated.where(F.col("key_value").isNotNull())
            .join(lines, "key_value")
            .select(F.lit(dim_name).alias("dimension"), "key_value", "matches", "lines")
        )
    return union_all(parts)


def check_fact_multiplication(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Sales keys that match more than one dimension row, so gold repeats their lines, from the raw extracts under ``root``."""
    s = gold.silver_from_raw(spark, root, as_of)
    star = gold.build_star(s)
    return check_fact_multiplication_of(s["crm_sales_details"], star.dim_products, star.dim_customers)


# --------------------------------------------------------------------------- suites

SILVER_CHECKS = [
    ("C1", "check_customer_pk"),
    ("C2", "check_customer_padding"),
    ("C3", "profile_marital_status"),
    ("C4", "check_product_pk"),
    ("C5", "check_product_padding"),
    ("C6", "check_product_cost"),
    ("C7", "profile_product_line"),
    ("C8", "check_validity_order"),
    ("C9", "check_raw_due_date"),
    ("C10", "check_sales_date_order"),
    ("C11", "check_sales_consistency"),
    ("C12", "check_birthdate_range"),
    ("C13", "profile_gender"),
    ("C14", "profile_country"),
    ("C15", "check_category_padding"),
    ("C16", "profile_maintenance"),
]
GOLD_CHECKS = [("C17", "check_customer_key_unique"), ("C18", "check_product_key_unique"), ("C19", "check_fact_orphans")]


def silver_check_results(silver: dict[str, DataFrame], raw_sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Each silver check's result rows, by check name, on loaded silver tables."""
    c, p = silver["crm_cust_info"], silver["crm_prd_info"]
    s, d = silver["crm_sales_details"], silver["erp_cust_az12"]
    loc, cat = silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    return {
        "check_customer_pk": check_customer_pk_of(c),
        "check_customer_padding": check_customer_padding_of(c),
        "profile_marital_status": profile_marital_status_of(c),
        "check_product_pk": check_product_pk_of(p),
        "check_product_padding": check_product_padding_of(p),
        "check_product_cost": check_product_cost_of(p),
        "profile_product_line": profile_product_line_of(p),
        "check_validity_order": check_validity_order_of(p),
        "check_raw_due_date": check_raw_due_date_of(raw_sales),
        "check_sales_date_order": check_sales_date_order_of(s),
        "check_sales_consistency": check_sales_consistency_of(s),
        "check_birthdate_range": check_birthdate_range_of(d, as_of),
        "profile_gender": profile_gender_of(d),
        "profile_country": profile_country_of(loc),
        "check_category_padding": check_category_padding_of(cat),
        "profile_maintenance": profile_maintenance_of(cat),
    }


def _distinct_with_null(c: str) -> F.Column:
    """Distinct values of ``c`` with NULL counted as one value."""
    return F.countDistinct(c) + F.max(F.when(F.col(c).isNull(), 1).otherwise(0))


def _counts_row(df: DataFrame, measures: dict[str, F.Column]) -> DataFrame:
    """One aggregate over ``df``, unpivoted to (name, violations) rows."""
    agg = df.agg(*[m.alias(n) for n, m in measures.items()])
    pairs = F.array(*[F.struct(F.lit(n).alias("name"), F.col(n).cast("bigint").alias("violations")) for n in measures])
    return agg.select(F.explode(pairs).alias("p")).select("p.*")


def silver_quality_suite_of(silver: dict[str, DataFrame], raw_sales: DataFrame, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """One row per silver check C1-C16: check_id, name and the rows it returns.

    Checks share scans: each table is read by one aggregate that counts all
    of its row-level checks (``count_if``) and profiles (distinct values,
    NULL included); only the key-uniqueness checks need their own group-by.
    Every count equals the row count of the check's own query.
    """
    c, p = silver["crm_cust_info"], silver["crm_prd_info"]
    s, d = silver["crm_sales_details"], silver["erp_cust_az12"]
    loc, cat = silver["erp_loc_a101"], silver["erp_px_cat_g1v2"]
    spark = c.sparkSession
    sq, qq, pq = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad_triple = (
        sq.isNull() | qq.isNull() | pq.isNull() | (sq <= 0) | (qq <= 0) | (pq <= 0)
        | (sq.cast("bigint") != qq.cast("bigint") * pq.cast("bigint"))
    )
    b = F.col("bdate")
    parts = [
        check_customer_pk_of(c).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("check_customer_pk").alias("name"), "violations"
        ),
        _counts_row(c, {
            "check_customer_padding": F.count_if(is_padded("cst_key")),
            "profile_marital_status": _distinct_with_null("cst_marital_status"),
        }),
        check_product_pk_of(p).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("check_product_pk").alias("name"), "violations"
        ),
        _counts_row(p, {
            "check_product_padding": F.count_if(is_padded("prd_nm")),
            "check_product_cost": F.count_if((F.col("prd_cost") < 0) | F.col("prd_cost").isNull()),
            "profile_product_line": _distinct_with_null("prd_line"),
            "check_validity_order": F.count_if(F.col("prd_end_dt") < F.col("prd_start_dt")),
        }),
        check_raw_due_date_of(raw_sales).agg(F.count(F.lit(1)).alias("violations")).select(
            F.lit("check_raw_due_date").alias("name"), "violations"
        ),
        _counts_row(s, {
            "check_sales_date_order": F.count_if(
                (F.col("sls_order_dt") > F.col("sls_ship_dt")) | (F.col("sls_order_dt") > F.col("sls_due_dt"))
            ),
            "check_sales_consistency": F.countDistinct(F.when(bad_triple, F.struct(sq, qq, pq))),
        }),
        _counts_row(d, {
            "check_birthdate_range": F.countDistinct(F.when((b < F.lit(EARLIEST_BIRTHDATE)) | (b > F.lit(as_of)), b)),
            "profile_gender": _distinct_with_null("gen"),
        }),
        _counts_row(loc, {"profile_country": _distinct_with_null("cntry")}),
        _counts_row(cat, {
            "check_category_padding": F.count_if(
                F.coalesce(is_padded("cat"), F.lit(False))
                | F.coalesce(is_padded("subcat"), F.lit(False))
                | F.coalesce(is_padded("maintenance"), F.lit(False))
            ),
            "profile_maintenance": _distinct_with_null("maintenance"),
        }),
    ]
    ids = spark.createDataFrame(SILVER_CHECKS, "check_id string, name string")
    return union_all(parts).join(F.broadcast(ids), "name").select("check_id", "name", "violations")


def gold_quality_suite_of(star: gold.Star) -> DataFrame:
    """One row per gold check C17-C19: check_id, name and the rows it returns."""
    results = {
        "check_customer_key_unique": check_customer_key_unique_of(star.dim_customers),
        "check_product_key_unique": check_product_key_unique_of(star.dim_products),
        "check_fact_orphans": check_fact_orphans_of(star.fact_sales, star.dim_customers, star.dim_products),
    }
    return union_all([violation_count(name, results[name], check_id=cid) for cid, name in GOLD_CHECKS]).select(
        "check_id", "name", "violations"
    )


# --------------------------------------------------------------------------- jobs over raw extracts


def _silver(spark, root, name, as_of=DEFAULT_AS_OF):
    return silver_table(spark, root, name, as_of)


def check_customer_pk(spark: SparkSession, root: str) -> DataFrame:
    """C1 on the raw customer extract typed by its declared schema."""
    return check_customer_pk_of(conform(read_extract(spark, root, "crm_cust_info"), CUSTOMER_SCHEMA))


def check_customer_padding(spark: SparkSession, root: str) -> DataFrame:
    """Customer keys with outer spaces (silver never trims keys), from the raw extracts under ``root``."""
    return check_customer_padding_of(_silver(spark, root, "crm_cust_info"))


def profile_marital_status(spark: SparkSession, root: str) -> DataFrame:
    """Distinct marital statuses, from the raw extracts under ``root``."""
    return profile_marital_status_of(_silver(spark, root, "crm_cust_info"))


def check_product_pk(spark: SparkSession, root: str) -> DataFrame:
    """C4: product version ids that repeat or are NULL, from the raw extracts under ``root``."""
    return check_product_pk_of(_silver(spark, root, "crm_prd_info"))


def check_product_padding(spark: SparkSession, root: str) -> DataFrame:
    """C5 on the raw product extract (silver trims names, so it would return nothing)."""
    return check_product_padding_of(read_extract(spark, root, "crm_prd_info"))


def check_product_cost(spark: SparkSession, root: str) -> DataFrame:
    """Negative or NULL costs; zero passes, from the raw extracts under ``root``."""
    return check_product_cost_of(_silver(spark, root, "crm_prd_info"))


def profile_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Distinct product lines, from the raw extracts under ``root``."""
    return profile_product_line_of(_silver(spark, root, "crm_prd_info"))


def check_validity_order(spark: SparkSession, root: str) -> DataFrame:
    """Versions whose end date falls before their start date, from the raw extracts under ``root``."""
    return check_validity_order_of(_silver(spark, root, "crm_prd_info"))


def check_raw_due_date(spark: SparkSession, root: str) -> DataFrame:
    """Raw compact due dates that cannot be valid (calendar validity not checked), from the raw extracts under ``root``."""
    return check_raw_due_date_of(read_extract(spark, root, "crm_sales_details"))


def check_sales_date_order(spark: SparkSession, root: str) -> DataFrame:
    """Order lines dated after their ship or due date, from the raw extracts under ``root``."""
    return check_sales_date_order_of(_silver(spark, root, "crm_sales_details"))


def check_sales_consistency(spark: SparkSession, root: str) -> DataFrame:
    """C11: distinct (sales, quantity, price) breaking sales = quantity * price, sorted, from the raw extracts under ``root``."""
    return check_sales_consistency_of(_silver(spark, root, "crm_sales_details"))


def check_birthdate_range(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Distinct birth dates before 1924-01-01 or after the load date, from the raw extracts under ``root``."""
    return check_birthdate_range_of(_silver(spark, root, "erp_cust_az12", as_of), as_of)


def profile_gender(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ERP genders, from the raw extracts under ``root``."""
    return profile_gender_of(_silver(spark, root, "erp_cust_az12"))


def profile_country(spark: SparkSession, root: str) -> DataFrame:
    """C14: distinct countries as stored, sorted by code point, NULLs last, from the raw extracts under ``root``."""
    return profile_country_of(_silver(spark, root, "erp_loc_a101"))


def check_category_padding(spark: SparkSession, root: str) -> DataFrame:
    """Category rows with outer spaces in category, subcategory or maintenance, from the raw extracts under ``root``."""
    return check_category_padding_of(_silver(spark, root, "erp_px_cat_g1v2"))


def profile_maintenance(spark: SparkSession, root: str) -> DataFrame:
    """Distinct maintenance flags as stored, from the raw extracts under ``root``."""
    return profile_maintenance_of(_silver(spark, root, "erp_px_cat_g1v2"))


def check_customer_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """C17: repeated customer surrogate keys, from the raw extracts under ``root``."""
    return check_customer_key_unique_of(gold.dim_customers(spark, root))


def check_product_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """Repeated product surrogate keys, from the raw extracts under ``root``."""
    return check_product_key_unique_of(gold.dim_products(spark, root))


def check_fact_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Facts missing from either dimension, with the columns of all three, from the raw extracts under ``root``."""
    star = gold.star_from_raw(spark, root)
    return check_fact_orphans_of(star.fact_sales, star.dim_customers, star.dim_products)


def check_erp_key_unique(spark: SparkSession, root: str) -> DataFrame:
    """ERP lookup keys held by more than one silver row, per table, from the raw extracts under ``root``."""
    return check_erp_key_unique_of(
        _silver(spark, root, "erp_cust_az12"), _silver(spark, root, "erp_loc_a101"), _silver(spark, root, "erp_px_cat_g1v2")
    )


def check_gender_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose known CRM and ERP genders disagree (one row per matched pair), from the raw extracts under ``root``."""
    return check_gender_conflicts_of(_silver(spark, root, "crm_cust_info"), _silver(spark, root, "erp_cust_az12"))


def check_sales_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Order lines whose product number or customer id is unknown to silver, from the raw extracts under ``root``."""
    return check_sales_orphans_of(
        _silver(spark, root, "crm_sales_details"), _silver(spark, root, "crm_prd_info"), _silver(spark, root, "crm_cust_info")
    )


def check_unmatched_categories(spark: SparkSession, root: str) -> DataFrame:
    """Category ids of products (NULL included) with no row in the category lookup, from the raw extracts under ``root``."""
    return check_unmatched_categories_of(_silver(spark, root, "crm_prd_info"), _silver(spark, root, "erp_px_cat_g1v2"))


def check_redelivered_sales(spark: SparkSession, root: str) -> DataFrame:
    """Raw order lines delivered more than once, with copies, files and receipt times, from the raw extracts under ``root``."""
    return check_redelivered_sales_of(read_extract(spark, root, "crm_sales_details"))


def silver_quality_suite(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """C1-C16 counts on the silver tables computed from the raw extracts under ``root``."""
    silver = gold.silver_from_raw(spark, root, as_of)
    return silver_quality_suite_of(silver, read_extract(spark, root, "crm_sales_details"), as_of)


def gold_quality_suite(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """C17-C19 counts on the star schema computed from the raw extracts under ``root``."""
    return gold_quality_suite_of(gold.star_from_raw(spark, root, as_of))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the checks, over the silver and gold reference SQL.

CHECK_CUSTOMER_PK_SQL = f"""
SELECT cst_id, count(*) AS row_count FROM (SELECT {_sql_int('cst_id')} AS cst_id FROM crm_cust_info)
GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL
"""
CHECK_CUSTOMER_PADDING_SQL = with_silver_sql("SELECT cst_key FROM silver_crm_cust_info WHERE cst_key <> trim(cst_key, ' ')")
PROFILE_MARITAL_STATUS_SQL = with_silver_sql("SELECT DISTINCT cst_marital_status FROM silver_crm_cust_info")
CHECK_PRODUCT_PK_SQL = with_silver_sql(
    "SELECT prd_id, count(*) AS row_count FROM silver_crm_prd_info GROUP BY prd_id HAVING count(*) > 1 OR prd_id IS NULL"
)
CHECK_PRODUCT_PADDING_SQL = "SELECT prd_nm FROM crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"
CHECK_PRODUCT_COST_SQL = with_silver_sql("SELECT prd_cost FROM silver_crm_prd_info WHERE prd_cost < 0 OR prd_cost IS NULL")
PROFILE_PRODUCT_LINE_SQL = with_silver_sql("SELECT DISTINCT prd_line FROM silver_crm_prd_info")
CHECK_VALIDITY_ORDER_SQL = with_silver_sql("SELECT * FROM silver_crm_prd_info WHERE prd_end_dt < prd_start_dt")
CHECK_RAW_DUE_DATE_SQL = """
SELECT nullif(v, 0) AS sls_due_dt FROM (
  SELECT CASE WHEN regexp_full_match(sls_due_dt, '-?[0-9]+') THEN TRY_CAST(sls_due_dt AS INTEGER) END AS v
  FROM crm_sales_details)
WHERE v <= 0 OR length(CAST(v AS VARCHAR)) <> 8 OR v > 20500101 OR v < 19000101
"""
CHECK_SALES_DATE_ORDER_SQL = with_silver_sql(
    "SELECT * FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt"
)
CHECK_SALES_CONSISTENCY_SQL = with_silver_sql("""
SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
   OR sls_price <= 0 OR CAST(sls_sales AS BIGINT) <> CAST(sls_quantity AS BIGINT) * sls_price
ORDER BY sls_sales NULLS LAST, sls_quantity NULLS LAST, sls_price NULLS LAST
""")
CHECK_BIRTHDATE_RANGE_SQL = with_silver_sql(
    "SELECT DISTINCT bdate FROM silver_erp_cust_az12 WHERE bdate < DATE '1924-01-01' OR bdate > DATE '2025-01-01'"
)
PROFILE_GENDER_SQL = with_silver_sql("SELECT DISTINCT gen FROM silver_erp_cust_az12")
PROFILE_COUNTRY_SQL = with_silver_sql("SELECT DISTINCT cntry FROM silver_erp_loc_a101 ORDER BY cntry NULLS LAST")
CHECK_CATEGORY_PADDING_SQL = with_silver_sql("""
SELECT * FROM silver_erp_px_cat_g1v2
WHERE cat <> trim(cat, ' ') OR subcat <> trim(subcat, ' ') OR maintenance <> trim(maintenance, ' ')
""")
PROFILE_MAINTENANCE_SQL = with_silver_sql("SELECT DISTINCT maintenance FROM silver_erp_px_cat_g1v2")
CHECK_ERP_KEY_UNIQUE_SQL = with_silver_sql("""
SELECT 'erp_cust_az12' AS table_name, cid AS key_value, count(*) AS row_count FROM silver_erp_cust_az12
GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101', cid, count(*) FROM silver_erp_loc_a101 GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_px_cat_g1v2', id, count(*) FROM silver_erp_px_cat_g1v2 GROUP BY id HAVING count(*) > 1
""")
CHECK_GENDER_CONFLICTS_SQL = with_silver_sql("""
SELECT c.cst_id, c.cst_key, c.cst_gndr AS crm_gender, d.gen AS erp_gender
FROM silver_crm_cust_info c JOIN silver_erp_cust_az12 d ON c.cst_key = d.cid
WHERE c.cst_gndr <> 'n/a' AND d.gen <> 'n/a' AND c.cst_gndr <> d.gen
""")
CHECK_SALES_ORPHANS_SQL = with_silver_sql("""
SELECT * FROM (
  SELECT s.sls_ord_num, s.sls_prd_key, s.sls_cust_id,
         NOT EXISTS (SELECT 1 FROM silver_crm_prd_info p WHERE p.prd_key = s.sls_prd_key) AS missing_product,
         s.sls_cust_id IS NULL OR NOT EXISTS (SELECT 1 FROM silver_crm_cust_info c WHERE c.cst_id = s.sls_cust_id)
           AS missing_customer
  FROM silver_crm_sales_details s
) WHERE missing_product OR missing_customer
""")
CHECK_UNMATCHED_CATEGORIES_SQL = with_silver_sql("""
SELECT cat_id, count(DISTINCT prd_key) AS products, count(*) AS versions FROM silver_crm_prd_info p
WHERE NOT EXISTS (SELECT 1 FROM silver_erp_px_cat_g1v2 c WHERE c.id = p.cat_id)
GROUP BY cat_id
""")
CHECK_REDELIVERED_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       count(*) AS copies, count(DISTINCT dwh_source_file) AS files, min(dwh_received_ts) AS first_received_ts,
       max(dwh_received_ts) AS last_received_ts
FROM crm_sales_details
GROUP BY ALL HAVING count(*) > 1
"""

# Check name -> reference SQL returning its rows.
CHECK_SQL = {
    "check_customer_pk": CHECK_CUSTOMER_PK_SQL,
    "check_customer_padding": CHECK_CUSTOMER_PADDING_SQL,
    "profile_marital_status": PROFILE_MARITAL_STATUS_SQL,
    "check_product_pk": CHECK_PRODUCT_PK_SQL,
    "check_product_padding": CHECK_PRODUCT_PADDING_SQL,
    "check_product_cost": CHECK_PRODUCT_COST_SQL,
    "profile_product_line": PROFILE_PRODUCT_LINE_SQL,
    "check_validity_order": CHECK_VALIDITY_ORDER_SQL,
    "check_raw_due_date": CHECK_RAW_DUE_DATE_SQL,
    "check_sales_date_order": CHECK_SALES_DATE_ORDER_SQL,
    "check_sales_consistency": CHECK_SALES_CONSISTENCY_SQL,
    "check_birthdate_range": CHECK_BIRTHDATE_RANGE_SQL,
    "profile_gender": PROFILE_GENDER_SQL,
    "profile_country": PROFILE_COUNTRY_SQL,
    "check_category_padding": CHECK_CATEGORY_PADDING_SQL,
    "profile_maintenance": PROFILE_MAINTENANCE_SQL,
    "check_erp_key_unique": CHECK_ERP_KEY_UNIQUE_SQL,
    "check_gender_conflicts": CHECK_GENDER_CONFLICTS_SQL,
    "check_sales_orphans": CHECK_SALES_ORPHANS_SQL,
    "check_unmatched_categories": CHECK_UNMATCHED_CATEGORIES_SQL,
    "check_redelivered_sales": CHECK_REDELIVERED_SALES_SQL,
}


# In the suite, C1 and C5 run on silver like every check but C9.
SUITE_CHECK_SQL = {
    **CHECK_SQL,
    "check_customer_pk": with_silver_sql(
        "SELECT cst_id, count(*) AS row_count FROM silver_crm_cust_info GROUP BY cst_id HAVING count(*) > 1 OR cst_id IS NULL"
    ),
    "check_product_padding": with_silver_sql("SELECT prd_nm FROM silver_crm_prd_info WHERE prd_nm <> trim(prd_nm, ' ')"),
}


def _suite_sql(checks: list[tuple[str, str]]) -> str:
    parts = []
    for cid, name in checks:
        body = SUITE_CHECK_SQL[name]
        parts.append(f"SELECT '{cid}' AS check_id, '{name}' AS name, (SELECT count(*) FROM ({body})) AS violations")
    return "\nUNION ALL\n".join(parts)


SILVER_QUALITY_SUITE_SQL = _suite_sql(SILVER_CHECKS)


# Reads the star's dimensions as gold_dim_products and gold_dim_customers.
CHECK_FACT_MULTIPLICATION_SQL = with_silver_sql("""
SELECT 'dim_products' AS dimension, d.key_value, d.matches, l.lines
FROM (SELECT product_number AS key_value, count(*) AS matches FROM gold_dim_products
      WHERE product_number IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT sls_prd_key AS key_value, count(*) AS lines FROM silver_crm_sales_details GROUP BY 1) l USING (key_value)
UNION ALL
SELECT 'dim_customers', d.key_value, d.matches, l.lines
FROM (SELECT CAST(customer_id AS VARCHAR) AS key_value, count(*) AS matches FROM gold_dim_customers
      WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1) d
JOIN (SELECT CAST(sls_cust_id AS VARCHAR) AS key_value, count(*) AS lines FROM silver_crm_sales_details
      WHERE sls_cust_id IS NOT NULL GROUP BY 1) l USING (key_value)
""")
CHECK_SQL["check_fact_multiplication"] = CHECK_FACT_MULTIPLICATION_SQL
