"""Erase customers who ask for it from the extracts and from all tables built from them."""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.functions.parse import int_text
from strata.operators.lookup import Lookup, left_lookup, left_lookups
from strata.operators.quality import union_all
from strata.plans import loads
from strata.plans.customers import common_key
from strata.sources import store

CUSTOMERS, SALES, DEMOGRAPHICS, LOCATIONS = "crm_cust_info", "crm_sales_details", "erp_cust_az12", "erp_loc_a101"
#: What the proof counts for each person, and the extract that held it.
COUNTS = {"crm_rows": CUSTOMERS, "demographics_rows": DEMOGRAPHICS, "location_rows": LOCATIONS, "sales_lines": SALES}


@dataclass(frozen=True)
class Erasure:
    """The rows removed for each person, and the extracts without them."""

    proof: DataFrame
    extracts: dict[str, DataFrame]


def plan_erasure(raw: dict[str, DataFrame], requests: DataFrame) -> Erasure:
    """Take the customers of ``requests`` (``customer_id``) out of the extracts.

    A person's CRM and ERP rows are deleted, however their key is written and
    even if another customer shares it.  Sales lines stay without the customer,
    so that totals do not change.  Rows shared by several persons count for each.
    """
    ids = requests.select(F.col("customer_id").cast("int").alias("_asked")).where("_asked IS NOT NULL").distinct()
    people = raw[CUSTOMERS].select("*", int_text("cst_id").alias("_id"), common_key("cst_key").alias("_key"))
    sales = raw[SALES].select("*", int_text("sls_cust_id").alias("_id"))
    erp = {name: raw[name].select("*", common_key("cid").alias("_key")) for name in (DEMOGRAPHICS, LOCATIONS)}
    owners = people.join(ids, F.col("_id") == F.col("_asked")).where("_key IS NOT NULL").select("_asked", F.col("_key").alias("_owned")).distinct()
    keys = owners.select("_owned").distinct()
    nameless = people.where("_id IS NULL")

    def by_id(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.groupBy("_id").agg(F.count(F.lit(1)).alias("n"))
        return ids.join(counts, F.col("_asked") == F.col("_id")).select("_asked", F.lit(name).alias("what"), "n")

    def by_key(rows: DataFrame, name: str) -> DataFrame:
        counts = rows.where("_key IS NOT NULL").groupBy("_key").agg(F.count(F.lit(1)).alias("n"))
        return left_lookup(owners, counts, "_owned", "_key").where("n IS NOT NULL").select("_asked", F.lit(name).alias("what"), "n")

    found = union_all([by_id(people, "crm_rows"), by_key(nameless, "crm_rows"), by_id(sales, "sales_lines"),
                       by_key(erp[DEMOGRAPHICS], "demographics_rows"), by_key(erp[LOCATIONS], "location_rows")])
    none = ids.select("_asked", F.lit(None).cast("string").alias("what"), F.lit(0).cast("bigint").alias("n"))
    proof = union_all([found, none]).groupBy(F.col("_asked").alias("customer_id")).agg(
        *[F.coalesce(F.sum(F.when(F.col("what") == c, F.col("n"))), F.lit(0)).alias(c) for c in COUNTS])

    marked = left_lookups(people, [Lookup(ids, "_id", "_asked"), Lookup(keys, "_key", "_owned")])
    left = {CUSTOMERS: marked.where("_asked IS NULL AND (_id IS NOT NULL OR _owned IS NULL)")}
    left |= {name: left_lookup(df, keys, "_key", "_owned").where("_owned IS NULL") for name, df in erp.items()}
    left[SALES] = left_lookup(sales, ids, "_id", "_asked").withColumn("sls_cust_id", F.when(F.col("_asked").isNull(), F.col("sls_cust_id")))
    return Erasure(proof, {name: df.select(*raw[name].columns) for name, df in left.items()})


def erase_customers(
    spark: SparkSession, raw: dict[str, DataFrame], requests: DataFrame, warehouse: str, as_of: date = DEFAULT_AS_OF
) -> Erasure:
    """Write the extracts anew without the customers of ``requests`` and rebuild silver and gold from them.

    ``raw`` holds all six extracts.  The proof is written first; after a stop,
    run it again over the same extracts.  From then on read the returned
    extracts: a second run over them finds nothing.  Files of the former
    extracts and of earlier loads are not deleted; that is for the storage's
    own retention rules.
    """
    root, load_id = loads.db_root(warehouse, "extracts"), uuid.uuid4().hex[:16]
    plan = plan_erasure(raw, requests)

    def written(df: DataFrame, name: str) -> DataFrame:
        return spark.read.schema(df.schema).parquet(store.write_committed(df, root, name, load_id).location)

    proof = written(plan.proof, "erasures")
    extracts = raw | {name: written(df, name) for name, df in plan.extracts.items()}
    loads.load_silver_tables(spark, extracts, warehouse, as_of)
    loads.load_gold_tables(spark, warehouse)
    return Erasure(proof, extracts)
