"""Reports and analyses over the star schema and silver sales.

Every report aggregates first and joins dimensions afterwards where it can,
so the large fact side is reduced by map-side partial aggregation before any
shuffle.  Where a report needs the dimension's attributes per fact row
(country, category, product line), the lookup goes through ``left_lookup``
(counted broadcast or hot-key split).  Global rankings use range-partitioned
ranks (``rank_of_values``) or Spark's distributed top-k
(``orderBy().limit()``), never a window over all rows.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.operators.keys import rank_of_values
from strata.operators.lookup import left_lookup
from strata.operators.ordering import asc, desc
from strata.plans import gold
from strata.plans.gold import Star, star_from_raw
from strata.plans.silver import silver_table, with_silver_sql
from strata.session import checkpoint_dir


def _month(c: str) -> F.Column:
    return F.trunc(F.col(c), "month")


def _sum_or_zero(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def whole_years(birth: str, as_of: date) -> F.Column:
    """Whole years from ``birth`` to ``as_of``; a birthday on ``as_of`` counts."""
    b, a = F.col(birth), F.lit(as_of)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


# --------------------------------------------------------------------------- star reports


def sales_by_customer_of(star: Star) -> DataFrame:
    """Total sales, lines and orders per customer with at least one fact."""
    per_key = (
        star.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.count(F.lit(1)).alias("order_lines"),
            F.countDistinct("order_number").alias("orders"),
        )
    )
    names = star.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_id", "first_name", "last_name")
    # Both sides hold each customer key at most once, so a plain join cannot
    # skew, and looking for frequent keys would add up the facts twice.
    return per_key.join(names, F.col("customer_key") == F.col("_ck"), "left").select(
        "customer_key", "customer_id", "first_name", "last_name", "total_sales", "order_lines", "orders"
    )


def report_customers_of(star: Star, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every dimension customer with age, orders, totals, first/last order and average order value."""
    per_key = star.fact_sales.groupBy("customer_key").agg(
        F.countDistinct("order_number").alias("orders"),
        _sum_or_zero("sales_amount").alias("total_sales"),
        _sum_or_zero("quantity").alias("total_quantity"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ).withColumnRenamed("customer_key", "_ck")
    dims = star.dim_customers.select("customer_key", "customer_number", "country", "birthdate")
    # Both sides hold each customer key at most once, so a plain join cannot
    # skew, and sizing the aggregate for a broadcast would compute it twice.
    joined = dims.join(per_key, dims["customer_key"] == per_key["_ck"], "left")
    orders = F.coalesce(F.col("orders"), F.lit(0)).cast("bigint")
    total_sales = F.coalesce(F.col("total_sales"), F.lit(0)).cast("bigint")
    return joined.select(
        "customer_key",
        "customer_number",
        "country",
        whole_years("birthdate", as_of).alias("age"),
        orders.alias("orders"),
        total_sales.alias("total_sales"),
        F.coalesce(F.col("total_quantity"), F.lit(0)).cast("bigint").alias("total_quantity"),
        "first_order_date",
        "last_order_date",
        F.when(orders > 0, total_sales / orders).alias("avg_order_value"),
    )


def report_sales_monthly_of(star: Star) -> DataFrame:
    """Sales, quantity, orders, lines and active customers per order month."""
    return (
        star.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("month"))
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.countDistinct("order_number").alias("orders"),
            F.count(F.lit(1)).alias("lines"),
            F.countDistinct("customer_key").alias("customers"),
        )
    )


def sales_kpis_of(star: Star) -> DataFrame:
    """One row of headline figures over every fact row."""
    f = star.fact_sales
    totals = f.agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
        F.countDistinct("product_key").alias("products"),
        F.avg("price").alias("avg_price"),
    )
    return totals.select(
        "total_sales", "total_quantity", "lines", "orders", "customers", "products",
        F.when(F.col("orders") > 0, F.col("total_sales") / F.col("orders")).alias("avg_order_value"),
        "avg_price",
    )


def _top_by_sales(fact: DataFrame, key: str, k: int) -> DataFrame:
    """The ``k`` keys with the highest non-NULL total sales, ranked 1..k (ties by key).

    ``orderBy().limit(k)`` is Spark's distributed top-k (each task keeps its
    own k best).  The k survivors are then gathered into one sorted array by
    a global aggregate and numbered by position, so no window ever runs over
    the totals.
    """
    totals = (
        fact.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("sales_amount").cast("bigint").alias("total_sales"))
        .where(F.col("total_sales").isNotNull())
    )
    top = totals.orderBy(F.col("total_sales").desc(), F.col(key).asc()).limit(k)
    # Descending on (total, -key) is total descending, then key ascending.
    ranked = top.agg(F.sort_array(F.collect_list(F.struct("total_sales", (-F.col(key)).alias("_neg_key"))), asc=False).alias("top"))
    return ranked.select(F.posexplode("top").alias("pos", "t")).select(
        (F.col("pos") + 1).cast("int").alias("rank"),
        (-F.col("t._neg_key")).alias(key),
        F.col("t.total_sales").alias("total_sales"),
    )


def top_customers_of(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` customers with the highest total sales.

    The top-k is a distributed ``orderBy().limit()``; its k rows are then
    broadcast against the dimension, which is scanned once without a shuffle.
    """
    top = _top_by_sales(star.fact_sales, "customer_key", k)
    names = star.dim_customers.select(F.col("customer_key").alias("_ck"), "customer_number", "first_name", "last_name")
    return names.join(F.broadcast(top), F.col("_ck") == F.col("customer_key")).select(
        "rank", "customer_key", "customer_number", "first_name", "last_name", "total_sales"
    )


def top_products_of(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` products with the highest total sales."""
    top = _top_by_sales(star.fact_sales, "product_key", k)
    names = star.dim_products.select(F.col("product_key").alias("_pk"), "product_number", "product_name", "category")
    return names.join(F.broadcast(top), F.col("_pk") == F.col("product_key")).select(
        "rank", "product_key", "product_number", "product_name", "category", "total_sales"
    )


def top_products_per_category_of(star: Star, k: int = 3) -> DataFrame:
    """The ``k`` best-selling products of each category.

    The ``row_number() <= k`` filter lets Spark limit each window group on
    the map side (WindowGroupLimit), so a large category never reaches the
    shuffle whole.
    """
    totals = star.fact_sales.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales")
    )
    names = star.dim_products.select(F.col("product_key").alias("_pk"), "product_name", "category")
    rows = left_lookup(totals.where(F.col("total_sales").isNotNull()), names, "product_key", "_pk").where(
        F.col("category").isNotNull()
    )
    w = Window.partitionBy("category").orderBy(F.col("total_sales").desc(), F.col("product_key").asc())
    return (
        rows.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("category", F.col("rank").cast("int").alias("rank"), "product_key", "product_name", "total_sales")
    )


def _facts_with_customer(star: Star, *columns: str) -> DataFrame:
    if star.described is not None:
        return star.described
    dims = star.dim_customers.select(F.col("customer_key").alias("_ck"), *columns)
    return left_lookup(star.fact_sales, dims, "customer_key", "_ck")


def _facts_with_product(star: Star, *columns: str) -> DataFrame:
    if star.described is not None:
        return star.described
    dims = star.dim_products.select(F.col("product_key").alias("_pk"), *columns)
    return left_lookup(star.fact_sales, dims, "product_key", "_pk")


def sales_by_country_of(star: Star) -> DataFrame:
    """Sales, orders and customers per customer country (NULL is its own group)."""
    return _facts_with_customer(star, "country").groupBy("country").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.countDistinct("order_number").alias("orders"),
        F.countDistinct("customer_key").alias("customers"),
    )


def sales_by_category_of(star: Star) -> DataFrame:
    """Sales, quantity and lines per product category and subcategory."""
    return _facts_with_product(star, "category", "subcategory").groupBy("category", "subcategory").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
    )


def sales_by_product_line_of(star: Star) -> DataFrame:
    """Sales, quantity, lines and average unit price per product line."""
    return _facts_with_product(star, "product_line").groupBy("product_line").agg(
        F.sum("sales_amount").cast("bigint").alias("total_sales"),
        F.sum("quantity").cast("bigint").alias("total_quantity"),
        F.count(F.lit(1)).alias("lines"),
        F.avg("price").alias("avg_price"),
    )


def running_sales_by_country_of(star: Star) -> DataFrame:
    """Monthly sales per country with the running total to date.

    Facts are summed up by customer and month before they get their country.
    Each customer then has a row a month at most, so a plain join cannot skew
    and the facts are not read again to look for frequent customers.  The window
    runs over the (country, month) aggregate, a few hundred rows per country.
    """
    per_customer = (
        star.fact_sales.where(F.col("order_date").isNotNull())
        .groupBy("customer_key", _month("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("customer_sales"))
    )
    countries = star.dim_customers.select(F.col("customer_key").alias("_ck"), "country")
    monthly = (
        per_customer.join(countries, F.col("customer_key") == F.col("_ck"), "left")
        .groupBy("country", "month")
        .agg(_sum_or_zero("customer_sales").alias("month_sales"))
    )
    w = Window.partitionBy("country").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_sales", F.sum("month_sales").over(w).cast("bigint"))


def yoy_sales_growth_of(star: Star) -> DataFrame:
    """Yearly sales per category with the previous year's sales and the growth."""
    yearly = (
        _facts_with_product(star, "category")
        .where(F.col("order_date").isNotNull())
        .groupBy("category", F.year("order_date").alias("year"))
        .agg(_sum_or_zero("sales_amount").alias("year_sales"))
    )
    prev = yearly.select(
        F.col("category").alias("_pc"), (F.col("year") + 1).alias("_py"), F.col("year_sales").alias("prev_year_sales")
    )
    joined = yearly.join(prev, F.col("category").eqNullSafe(F.col("_pc")) & (F.col("year") == F.col("_py")), "left")
    growth = F.when(F.col("prev_year_sales") != 0, F.col("year_sales") / F.col("prev_year_sales") - 1)
    return joined.select(
        "category", F.col("year").cast("int").alias("year"), "year_sales", "prev_year_sales", growth.alias("growth")
    )


def customer_order_frequency_of(star: Star) -> DataFrame:
    """How many customers placed each number of orders."""
    per_key = (
        star.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.countDistinct("order_number").alias("orders_per_customer"))
    )
    return per_key.groupBy("orders_per_customer").agg(F.count(F.lit(1)).alias("customers"))


def _month_index(c: F.Column) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def customer_cohort_retention_of(star: Star) -> DataFrame:
    """Per first-order cohort and months since: active members and cohort size."""
    facts = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    active = facts.select("customer_key", _month("order_date").alias("month")).distinct()
    cohorts = active.groupBy("customer_key").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_key").select(
        "cohort_month",
        (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int").alias("month_offset"),
        "customer_key",
    )
    counts = offsets.groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(F.broadcast(sizes), "cohort_month").select(
        "cohort_month", "month_offset", "active_customers", "cohort_size"
    )


def _score(per_customer: DataFrame, measure: str, worst_first_descending: bool, n: int, name: str) -> DataFrame:
    """Attach ``name`` = 1 + floor(5 (r - 1) / n), r the rank from worst to best."""
    values = per_customer.groupBy(measure).agg(F.count(F.lit(1)).alias("_w"))
    order = [desc(measure)] if worst_first_descending else [asc(measure)]
    ranks = rank_of_values(values, measure, order, "_r", "_w").withColumnRenamed(measure, f"_{measure}")
    scored = left_lookup(per_customer, ranks, measure, f"_{measure}")
    return scored.withColumn(name, (F.floor(F.lit(5) * (F.col("_r") - 1) / F.lit(n)) + 1).cast("int")).drop(
        "_r", f"_{measure}"
    )


def customer_rfm_segments_of(star: Star, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5.

    Ranks are taken over the distinct values of each measure (ties share the
    lowest rank) with range partitions, not a window over all customers.
    """
    facts = star.fact_sales.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
    per_customer = facts.groupBy("customer_key").agg(
        F.datediff(F.lit(as_of), F.max("order_date")).cast("int").alias("recency_days"),
        F.countDistinct("order_number").alias("frequency"),
        _sum_or_zero("sales_amount").alias("monetary"),
    )
    checkpoint_dir(per_customer.sparkSession)
    per_customer = per_customer.checkpoint(eager=True)
    n = per_customer.count()
    if n == 0:
        return per_customer.select(
            "customer_key", "recency_days", "frequency", "monetary",
            *[F.lit(None).cast("int").alias(c) for c in ("r_score", "f_score", "m_score")],
        )
    scored = _score(per_customer, "recency_days", True, n, "r_score")
    scored = _score(scored, "frequency", False, n, "f_score")
    scored = _score(scored, "monetary", False, n, "m_score")
    return scored.select("customer_key", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


AGE_BANDS = [(None, 24, "under 25"), (25, 34, "25-34"), (35, 44, "35-44"), (45, 54, "45-54"), (55, 64, "55-64"), (65, None, "65+")]


def age_band(age: F.Column) -> F.Column:
    """Age bands with inclusive bounds; NULL age is ``unknown``."""
    out = F.when(age.isNull(), F.lit("unknown"))
    for lo, hi, label in AGE_BANDS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (age >= lo)
        if hi is not None:
            cond = cond & (age <= hi)
        out = out.when(cond, F.lit(label))
    return out


def customer_age_gender_mix_of(star: Star, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Dimension customers counted by age band and gender."""
    return (
        star.dim_customers.select(age_band(whole_years("birthdate", as_of)).alias("age_band"), "gender")
        .groupBy("age_band", "gender")
        .agg(F.count(F.lit(1)).alias("customers"))
    )


def approx_monthly_active_customers_of(star: Star, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++)."""
    return (
        star.fact_sales.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy(_month("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_key", rsd).alias("active_customers"))
    )


def sales_by_month_and_category_of(star: Star) -> DataFrame:
    """Sales, quantity and lines per order month and product category (NULL category its own group)."""
    return (
        _facts_with_product(star, "category")
        .where(F.col("order_date").isNotNull())
        .groupBy(_month("order_date").alias("month"), "category")
        .agg(
            F.sum("sales_amount").cast("bigint").alias("total_sales"),
            F.sum("quantity").cast("bigint").alias("total_quantity"),
            F.count(F.lit(1)).alias("lines"),
        )
    )


# --------------------------------------------------------------------------- silver sales analyses


def order_summary_of(sales: DataFrame) -> DataFrame:
    """One row per order: lines, quantity, value, distinct products, order date."""
    return sales.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("sls_quantity").cast("bigint").alias("total_quantity"),
        F.sum("sls_sales").cast("bigint").alias("order_value"),
        F.countDistinct("sls_prd_key").alias("products"),
        F.min("sls_order_dt").alias("order_date"),
    )


def fulfilment_lead_times_of(sales: DataFrame) -> DataFrame:
    """Per order month: lines, shipped lines, ship-day statistics and late lines."""
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return (
        sales.where(F.col("sls_order_dt").isNotNull())
        .groupBy(_month("sls_order_dt").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("sls_ship_dt").alias("shipped_lines"),
            F.avg(days).alias("avg_ship_days"),
            F.min(days).cast("int").alias("min_ship_days"),
            F.max(days).cast("int").alias("max_ship_days"),
            F.count_if(F.col("sls_ship_dt") > F.col("sls_due_dt")).alias("late_lines"),
        )
    )


def late_shipments_of(sales: DataFrame) -> DataFrame:
    """Orders with lines shipped after their due date, how many and how late."""
    late = sales.where(F.col("sls_ship_dt") > F.col("sls_due_dt"))
    return late.groupBy(F.col("sls_ord_num").alias("order_number")).agg(
        F.count(F.lit(1)).alias("late_lines"),
        F.max(F.datediff("sls_ship_dt", "sls_due_dt")).cast("int").alias("max_days_late"),
    )


def approx_order_value_quantiles_of(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value.

    ``percentile_approx`` returns actual values with rank error about
    1/accuracy.
    """
    quantiles = [0.5, 0.9, 0.99]
    values = sales.groupBy("sls_ord_num").agg(F.sum("sls_sales").cast("bigint").alias("v")).where(F.col("v").isNotNull())
    q = values.agg(F.percentile_approx("v", quantiles, accuracy).alias("qs"))
    pairs = F.arrays_zip(F.array(*[F.lit(x) for x in quantiles]).alias("quantile"), F.col("qs").alias("order_value"))
    return q.select(F.inline(pairs)).select(F.col("quantile").cast("double"), F.col("order_value").cast("bigint"))


# --------------------------------------------------------------------------- jobs over raw extracts


def sales_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Total sales, lines and orders per customer with at least one fact, from the raw extracts under ``root``."""
    return sales_by_customer_of(star_from_raw(spark, root))


def report_customers(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Every dimension customer with age, orders, totals, first/last order and average order value, from the raw extracts under ``root``."""
    return report_customers_of(star_from_raw(spark, root, as_of), as_of)


def report_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity, orders, lines and active customers per order month, from the raw extracts under ``root``."""
    return report_sales_monthly_of(star_from_raw(spark, root))


def sales_kpis(spark: SparkSession, root: str) -> DataFrame:
    """One row of headline figures over every fact row, from the raw extracts under ``root``."""
    return sales_kpis_of(star_from_raw(spark, root))


def top_customers(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` customers with the highest total sales, from the raw extracts under ``root``."""
    return top_customers_of(star_from_raw(spark, root))


def top_products(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` products with the highest total sales, from the raw extracts under ``root``."""
    return top_products_of(star_from_raw(spark, root))


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    """The ``k`` best-selling products of each category, from the raw extracts under ``root``."""
    return top_products_per_category_of(star_from_raw(spark, root))


def sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Sales, orders and customers per customer country (NULL is its own group), from the raw extracts under ``root``."""
    return sales_by_country_of(star_from_raw(spark, root))


def sales_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and lines per product category and subcategory, from the raw extracts under ``root``."""
    return sales_by_category_of(star_from_raw(spark, root))


def sales_by_product_line(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity, lines and average unit price per product line, from the raw extracts under ``root``."""
    return sales_by_product_line_of(star_from_raw(spark, root))


def running_sales_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Monthly sales per country with the running total to date, from the raw extracts under ``root``."""
    return running_sales_by_country_of(star_from_raw(spark, root))


def yoy_sales_growth(spark: SparkSession, root: str) -> DataFrame:
    """Yearly sales per category with the previous year's sales and the growth, from the raw extracts under ``root``."""
    return yoy_sales_growth_of(star_from_raw(spark, root))


def customer_order_frequency(spark: SparkSession, root: str) -> DataFrame:
    """How many customers placed each number of orders, from the raw extracts under ``root``."""
    return customer_order_frequency_of(star_from_raw(spark, root))


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Per first-order cohort and months since: active members and cohort size, from the raw extracts under ``root``."""
    return customer_cohort_retention_of(star_from_raw(spark, root))


def customer_rfm_segments(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Recency, frequency and monetary value per customer, each scored 1..5, from the raw extracts under ``root``."""
    return customer_rfm_segments_of(star_from_raw(spark, root, as_of), as_of)


def customer_age_gender_mix(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Dimension customers counted by age band and gender, from the raw extracts under ``root``."""
    s = gold.silver_from_raw(spark, root, as_of)
    dims = gold.build_dim_customers(s["crm_cust_info"], s["erp_cust_az12"], s["erp_loc_a101"])
    return customer_age_gender_mix_of(Star(dims, None, None), as_of)


def approx_monthly_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buying customers per order month (HyperLogLog++), from the raw extracts under ``root``."""
    return approx_monthly_active_customers_of(star_from_raw(spark, root))


def sales_by_month_and_category(spark: SparkSession, root: str) -> DataFrame:
    """Sales, quantity and lines per order month and product category (NULL category its own group), from the raw extracts under ``root``."""
    return sales_by_month_and_category_of(star_from_raw(spark, root))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: lines, quantity, value, distinct products, order date, from the raw extracts under ``root``."""
    return order_summary_of(silver_table(spark, root, "crm_sales_details"))


def fulfilment_lead_times(spark: SparkSession, root: str) -> DataFrame:
    """Per order month: lines, shipped lines, ship-day statistics and late lines, from the raw extracts under ``root``."""
    return fulfilment_lead_times_of(silver_table(spark, root, "crm_sales_details"))


def late_shipments(spark: SparkSession, root: str) -> DataFrame:
    """Orders with lines shipped after their due date, how many and how late, from the raw extracts under ``root``."""
    return late_shipments_of(silver_table(spark, root, "crm_sales_details"))


def approx_order_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value, from the raw extracts under ``root``."""
    return approx_order_value_quantiles_of(silver_table(spark, root, "crm_sales_details"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the reports, over the star's tables as gold_dim_customers,
# gold_dim_products and gold_fact_sales.


SALES_BY_CUSTOMER_SQL = """
SELECT f.customer_key, c.customer_id, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       count(*) AS order_lines, count(DISTINCT f.order_number) AS orders
FROM gold_fact_sales f JOIN gold_dim_customers c ON f.customer_key = c.customer_key
WHERE f.customer_key IS NOT NULL
GROUP BY f.customer_key, c.customer_id, c.first_name, c.last_name
"""

REPORT_CUSTOMERS_SQL = """
SELECT c.customer_key, c.customer_number, c.country,
       CAST(year(DATE '2025-01-01') - year(c.birthdate)
            - CASE WHEN 101 < 100 * month(c.birthdate) + day(c.birthdate) THEN 1 ELSE 0 END AS INTEGER) AS age,
       count(DISTINCT f.order_number) AS orders,
       CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS total_sales,
       CAST(coalesce(sum(f.quantity), 0) AS BIGINT) AS total_quantity,
       min(f.order_date) AS first_order_date, max(f.order_date) AS last_order_date,
       CASE WHEN count(DISTINCT f.order_number) > 0
            THEN coalesce(sum(f.sales_amount), 0) / count(DISTINCT f.order_number) END AS avg_order_value
FROM gold_dim_customers c LEFT JOIN gold_fact_sales f ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_number, c.country, c.birthdate
"""

REPORT_SALES_MONTHLY_SQL = """
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS orders, count(*) AS lines,
       count(DISTINCT customer_key) AS customers
FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1
"""

SALES_KPIS_SQL = """
SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       count(*) AS lines, count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers,
       count(DISTINCT product_key) AS products,
       CASE WHEN count(DISTINCT order_number) > 0 THEN sum(sales_amount) / count(DISTINCT order_number) END
         AS avg_order_value,
       avg(price) AS avg_price
FROM gold_fact_sales
"""

TOP_CUSTOMERS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.customer_key) AS INTEGER) AS rank, t.customer_key,
       c.customer_number, c.first_name, c.last_name, t.total_sales
FROM (SELECT customer_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM gold_fact_sales
      WHERE customer_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL) t
JOIN gold_dim_customers c ON c.customer_key = t.customer_key
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY t.total_sales DESC, t.product_key) AS INTEGER) AS rank, t.product_key,
       p.product_number, p.product_name, p.category, t.total_sales
FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM gold_fact_sales
      WHERE product_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL) t
JOIN gold_dim_products p ON p.product_key = t.product_key
ORDER BY rank LIMIT 10
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = """
SELECT category, CAST(rank AS INTEGER) AS rank, product_key, product_name, total_sales FROM (
  SELECT p.category, row_number() OVER (PARTITION BY p.category ORDER BY t.total_sales DESC, t.product_key) AS rank,
         t.product_key, p.product_name, t.total_sales
  FROM (SELECT product_key, CAST(sum(sales_amount) AS BIGINT) AS total_sales FROM gold_fact_sales
        WHERE product_key IS NOT NULL GROUP BY 1 HAVING sum(sales_amount) IS NOT NULL) t
  JOIN gold_dim_products p ON p.product_key = t.product_key
  WHERE p.category IS NOT NULL
) WHERE rank <= 3
"""

SALES_BY_COUNTRY_SQL = """
SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales, count(DISTINCT f.order_number) AS orders,
       count(DISTINCT f.customer_key) AS customers
FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.country
"""

SALES_BY_CATEGORY_SQL = """
SELECT p.category, p.subcategory, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
GROUP BY p.category, p.subcategory
"""

SALES_BY_PRODUCT_LINE_SQL = """
SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS lines, avg(f.price) AS avg_price
FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
GROUP BY p.product_line
"""

RUNNING_SALES_BY_COUNTRY_SQL = """
SELECT country, month, month_sales,
       CAST(sum(month_sales) OVER (PARTITION BY country ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS BIGINT) AS running_sales
FROM (
  SELECT c.country, CAST(date_trunc('month', f.order_date) AS DATE) AS month,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS month_sales
  FROM gold_fact_sales f LEFT JOIN gold_dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
"""

YOY_SALES_GROWTH_SQL = """
WITH yearly AS (
  SELECT p.category, CAST(year(f.order_date) AS INTEGER) AS year,
         CAST(coalesce(sum(f.sales_amount), 0) AS BIGINT) AS year_sales
  FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
)
SELECT y.category, y.year, y.year_sales, p.year_sales AS prev_year_sales,
       CASE WHEN p.year_sales <> 0 THEN y.year_sales / p.year_sales - 1 END AS growth
FROM yearly y LEFT JOIN yearly p ON y.category IS NOT DISTINCT FROM p.category AND p.year = y.year - 1
"""

CUSTOMER_ORDER_FREQUENCY_SQL = """
SELECT orders_per_customer, count(*) AS customers FROM (
  SELECT customer_key, count(DISTINCT order_number) AS orders_per_customer FROM gold_fact_sales
  WHERE customer_key IS NOT NULL GROUP BY 1
) GROUP BY 1
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT customer_key, CAST(date_trunc('month', order_date) AS DATE) AS month FROM gold_fact_sales
  WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
), cohorts AS (SELECT customer_key, min(month) AS cohort_month FROM active GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT c.cohort_month,
       CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER)
         AS month_offset,
       count(*) AS active_customers, s.cohort_size
FROM active a JOIN cohorts c USING (customer_key) JOIN sizes s USING (cohort_month)
GROUP BY 1, 2, s.cohort_size
"""

CUSTOMER_RFM_SEGMENTS_SQL = """
WITH m AS (
  SELECT customer_key, CAST(DATE '2025-01-01' - max(order_date) AS INTEGER) AS recency_days,
         count(DISTINCT order_number) AS frequency, CAST(coalesce(sum(sales_amount), 0) AS BIGINT) AS monetary
  FROM gold_fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
), n AS (SELECT count(*) AS n FROM m)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / n) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / n) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / n) AS INTEGER) AS m_score
FROM m, n
"""

CUSTOMER_AGE_GENDER_MIX_SQL = """
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age <= 24 THEN 'under 25' WHEN age <= 34 THEN '25-34'
            WHEN age <= 44 THEN '35-44' WHEN age <= 54 THEN '45-54' WHEN age <= 64 THEN '55-64' ELSE '65+' END
         AS age_band, gender, count(*) AS customers
FROM (SELECT gender, year(DATE '2025-01-01') - year(birthdate)
             - CASE WHEN 101 < 100 * month(birthdate) + day(birthdate) THEN 1 ELSE 0 END AS age
      FROM gold_dim_customers)
GROUP BY 1, 2
"""

ORDER_SUMMARY_SQL = with_silver_sql("""
SELECT sls_ord_num AS order_number, count(*) AS lines, CAST(sum(sls_quantity) AS BIGINT) AS total_quantity,
       CAST(sum(sls_sales) AS BIGINT) AS order_value, count(DISTINCT sls_prd_key) AS products,
       min(sls_order_dt) AS order_date
FROM silver_crm_sales_details GROUP BY 1
""")

FULFILMENT_LEAD_TIMES_SQL = with_silver_sql("""
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS month, count(*) AS lines, count(sls_ship_dt) AS shipped_lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_ship_days, CAST(min(sls_ship_dt - sls_order_dt) AS INTEGER) AS min_ship_days,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_ship_days,
       count(*) FILTER (WHERE sls_ship_dt > sls_due_dt) AS late_lines
FROM silver_crm_sales_details WHERE sls_order_dt IS NOT NULL GROUP BY 1
""")

LATE_SHIPMENTS_SQL = with_silver_sql("""
SELECT sls_ord_num AS order_number, count(*) AS late_lines, CAST(max(sls_ship_dt - sls_due_dt) AS INTEGER) AS max_days_late
FROM silver_crm_sales_details WHERE sls_ship_dt > sls_due_dt GROUP BY 1
""")

SALES_BY_MONTH_AND_CATEGORY_SQL = """
SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS month, p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
       CAST(sum(f.quantity) AS BIGINT) AS total_quantity, count(*) AS lines
FROM gold_fact_sales f LEFT JOIN gold_dim_products p ON f.product_key = p.product_key
WHERE f.order_date IS NOT NULL GROUP BY 1, 2
"""
