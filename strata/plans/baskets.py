"""Market baskets: which products are ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.lookup import Lookup, left_lookups
from strata.session import checkpoint_dir
from strata.sources.extracts import read_extract

#: Products of an order whose pairs one task forms together; larger orders are dealt over several.
BASKET_BLOCK = 500


def baskets_of(lines: DataFrame) -> DataFrame:
    """The distinct ``products`` of each order, one row per order, from rows of ``order_id`` and ``product``."""
    return lines.groupBy("order_id").agg(F.collect_set("product").alias("products"))


def basket_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every two products of one order, ``product_a`` before ``product_b``.

    Pairs are formed within the row of their order, so no order is joined with
    itself.  The products of a large order are split into blocks, and each pair
    of blocks is dealt out by itself.
    """
    known = baskets.where("order_id IS NOT NULL")
    whole = known.where(F.size("products") <= block).select(F.col("products").alias("_first"), F.col("products").alias("_second"))
    blocks = F.sequence(F.lit(0), F.floor((F.size("products") - 1) / block).cast("int"))
    large = (known.where(F.size("products") > block)
             .withColumn("_i", F.explode(blocks)).withColumn("_j", F.explode(blocks))
             .select("order_id", "_i", "_j", *[F.slice("products", F.col(i) * block + 1, F.lit(block)).alias(name)
                                               for i, name in (("_i", "_first"), ("_j", "_second"))])
             .repartition("order_id", "_i", "_j").select("_first", "_second"))
    one = whole.union(large).select(F.explode("_first").alias("product_a"), "_second")
    return one.select("product_a", F.explode("_second").alias("product_b")).where("product_a < product_b")


def product_pairs(orders: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every two products of one order, from rows of ``order_id`` and ``product``; see ``basket_pairs``."""
    return basket_pairs(baskets_of(orders), block)


def products_bought_together_of(sales: DataFrame) -> DataFrame:
    """Pairs of products in the same order: how often, and how much more often than chance (lift).

    Orders and products are compared as delivered; repeated lines count once.
    """
    checkpoint_dir(sales.sparkSession)
    baskets = baskets_of(sales.select(F.col("sls_ord_num").alias("order_id"), F.col("sls_prd_key").alias("product"))).checkpoint()
    n_orders = baskets.count()
    sold = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    together = basket_pairs(baskets).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    a = sold.select(F.col("product").alias("_a"), F.col("n").alias("orders_a"))
    b = sold.select(F.col("product").alias("_b"), F.col("n").alias("orders_b"))
    counted = left_lookups(together, [Lookup(a, "product_a", "_a"), Lookup(b, "product_b", "_b")])
    lift = F.col("orders_together").cast("double") * n_orders / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, root: str) -> DataFrame:
    """Which products are bought in the same order, from the raw sales extract under ``root``."""
    return products_bought_together_of(read_extract(spark, root, "crm_sales_details"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT sls_ord_num AS o, sls_prd_key AS p FROM crm_sales_details),
     s AS (SELECT p, count(*) AS n FROM b GROUP BY p),
     t AS (SELECT x.p AS product_a, y.p AS product_b, count(*) AS k FROM b x JOIN b y ON x.o = y.o AND x.p < y.p GROUP BY ALL)
SELECT product_a, product_b, k AS orders_together, sa.n AS orders_a, sb.n AS orders_b,
       k::DOUBLE * (SELECT count(DISTINCT o) FROM b) / (sa.n::DOUBLE * sb.n) AS lift
FROM t JOIN s sa ON sa.p = product_a JOIN s sb ON sb.p = product_b
"""
