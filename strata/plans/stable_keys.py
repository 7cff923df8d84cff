"""Customer keys that stay the same from load to load, and a stored sales fact that uses them.

The dimension's keys are numbered anew with every rebuild.  Facts that are kept
need keys that never change.  A *registry* of keys only grows: each load adds the
customers it has not seen, numbered on from the highest key.  The stored fact
grows with each load as well; lines whose customer is not known yet wait in a
part of their own, the only one that later loads read and write again.

Both are folders of slices, one for each load, named by the load log of
``strata.sources.store``: a slice that a stopped load left behind is never read.
One load runs at a time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.keys import with_dense_key
from strata.operators.lookup import left_lookup
from strata.operators.ordering import asc
from strata.sources import store

KEYS, FACT = "customer_keys", "stored_fact_sales"
KEY_SCHEMA = "customer_key bigint, customer_id int, load int"
FACT_SCHEMA = ("order_number string, product_number string, customer_key bigint, order_date date, shipping_date date, due_date date, "
               "sales_amount int, quantity int, price int, load int, key_added_later boolean")
FACT_COLUMNS = [column.split()[0] for column in FACT_SCHEMA.split(", ")]


def slices(spark: SparkSession, root: str, table: str) -> dict[int, str]:
    """Where each finished load of a table put its slice, by load number."""
    log = store.read_log(spark, root)
    rows = [] if log is None else log.where(F.col("table_name") == table).select("load_id", "location").collect()
    return {int(r.load_id): r.location for r in rows}


def read_keys(spark: SparkSession, root: str) -> DataFrame:
    """The key registry under ``root``: ``customer_key``, ``customer_id`` and the ``load`` that added them."""
    found = slices(spark, root, KEYS)
    return spark.read.schema(KEY_SCHEMA).parquet(*found.values()) if found else spark.createDataFrame([], KEY_SCHEMA)


def extend_keys(customers: DataFrame, root: str, load: int) -> DataFrame:
    """Give customers (``cst_id``) without a key the next numbers, by ascending id; returns the registry.

    ``load`` numbers the load.  Repeating one, or loading known customers only, changes nothing.
    """
    spark = customers.sparkSession
    known = read_keys(spark, root)
    if load not in slices(spark, root, KEYS):
        last = known.agg(F.max("customer_key")).first()[0] or 0
        ids = customers.where(F.col("cst_id").isNotNull()).select(F.col("cst_id").alias("customer_id")).distinct()
        fresh = with_dense_key(ids.join(known.select("customer_id"), "customer_id", "left_anti"), "_place", [asc("customer_id")])
        added = fresh.select((F.col("_place") + last).alias("customer_key"), "customer_id", F.lit(load).alias("load"))
        store.write_committed(added, root, KEYS, str(load))
    return read_keys(spark, root)


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    """The stored fact: the lines that each load settled and those that still wait after the last one."""
    found = slices(spark, root, FACT)
    paths = [f"{path}/waiting=false" for path in found.values()] + ([f"{found[max(found)]}/waiting=true"] if found else [])
    out = spark.createDataFrame([], FACT_SCHEMA)
    for path in paths:
        if (part := store.read_written(spark, path)) is not None:
            out = out.union(part.select(*FACT_COLUMNS))
    return out


def extend_fact(sales: DataFrame, keys: DataFrame, root: str, load: int) -> DataFrame:
    """Add a load's silver sales lines to the stored fact, with the keys of their customers; returns the fact.

    Lines of earlier loads that waited for their customer get its key now if
    ``keys`` has it.  Keys once set stay, and repeating a load changes nothing.
    A load reads and writes its own lines and the waiting ones only.
    """
    spark = sales.sparkSession
    found = slices(spark, root, FACT)
    if load not in found:
        lines = sales.select(
            F.col("sls_ord_num").alias("order_number"), F.col("sls_prd_key").alias("product_number"), F.col("sls_cust_id").alias("customer_id"),
            F.col("sls_order_dt").alias("order_date"), F.col("sls_ship_dt").alias("shipping_date"), F.col("sls_due_dt").alias("due_date"),
            F.col("sls_sales").alias("sales_amount"), F.col("sls_quantity").alias("quantity"), F.col("sls_price").alias("price"), F.lit(load).alias("load"))
        before = store.read_written(spark, f"{found[max(found)]}/waiting=true") if found else None
        if before is not None:
            lines = lines.unionByName(before.select(*lines.columns))
        keyed = left_lookup(lines, keys.select("customer_key", F.col("customer_id").alias("_id")), "customer_id", "_id")
        late = F.col("customer_key").isNotNull() & (F.col("load") < load)
        waiting = F.col("customer_key").isNull() & F.col("customer_id").isNotNull()
        out = keyed.withColumn("key_added_later", late).withColumn("waiting", waiting).select(*FACT_COLUMNS, "customer_id", "waiting")
        store.write_committed(out, root, FACT, str(load), partition_by=["waiting"])
    return read_fact(spark, root)
