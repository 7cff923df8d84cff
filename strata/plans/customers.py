"""Customers across systems and loads: finding those whose keys are written differently, and what a reload changed."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import DEFAULT_AS_OF
from strata.operators.lookup import left_lookup
from strata.operators.quality import union_all
from strata.plans.silver import CUSTOMER_COLUMNS, silver_table

SMALL, LARGE = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def common_key(key: str) -> Column:
    """A customer key without spaces, hyphens and leading NAS, a-z in upper case; NULL if nothing is left."""
    return F.nullif(F.regexp_replace(F.translate(key, SMALL + " -", LARGE), "^(NAS)+", ""), F.lit(""))


def recover_erp_links_of(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """ERP rows that match no customer key exactly, with the customers whose key only differs in how it is written."""
    known = customers.select(F.col("cst_key").alias("cid")).distinct()
    lost = union_all([df.join(known, "cid", "left_anti").select(F.lit(name).alias("table_name"), "cid", common_key("cid").alias("_common"))
                      for name, df in (("erp_cust_az12", demographics), ("erp_loc_a101", locations))])
    found = left_lookup(lost, customers.select("cst_id", "cst_key", common_key("cst_key").alias("_key")), "_common", "_key")
    return found.select("table_name", "cid", "cst_id", "cst_key")


def compare_customers(old: DataFrame, new: DataFrame) -> DataFrame:
    """What changed between two loads of the cleansed customer table, which have each ``cst_id`` once.

    One row per added or removed customer and per changed column, with the old and the new value as text.
    """
    columns = [c for c in CUSTOMER_COLUMNS if c != "cst_id"]
    side = lambda df, name: df.select(F.col("cst_id").alias("customer_id"), F.struct(*columns).alias(name))
    both = side(old, "old").join(side(new, "new"), "customer_id", "full")
    row = lambda change, column=None, before=None, after=None: F.struct(
        F.lit(change).alias("change"), F.lit(column).cast("string").alias("column_name"),
        F.lit(before).cast("string").alias("old_value"), F.lit(after).cast("string").alias("new_value"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row("changed", c, F.col(f"old.{c}"), F.col(f"new.{c}"))) for c in columns]
    changes = F.when(F.col("old").isNull(), F.array(row("added"))).when(F.col("new").isNull(), F.array(row("removed"))).otherwise(F.array_compact(F.array(*differs)))
    return both.select("customer_id", F.explode(changes).alias("c")).select("customer_id", "c.*")


def recover_erp_links(spark: SparkSession, root: str, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Customers of ERP rows whose key is written differently, from the raw extracts under ``root``."""
    return recover_erp_links_of(*[silver_table(spark, root, name, as_of) for name in ("crm_cust_info", "erp_cust_az12", "erp_loc_a101")])
