"""Dense keys, skewed lookups and how fact rows follow the dimensions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.operators.keys import with_dense_key
from strata.operators import lookup
from strata.operators.lookup import Lookup, left_lookup, left_lookups
from strata.operators.ordering import asc
from strata.plans import gold
from tests.conftest import data_dir


def test_dense_key_is_1_to_n_for_any_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("a"), (F.col("id") % 11).alias("b"))
    for parts in (1, 3, 17):
        keyed = with_dense_key(df.repartition(parts), "k", [asc("a"), asc("b")])
        keys = sorted(r.k for r in keyed.collect())
        assert keys == list(range(1, 5001))
        # keys follow the order: no row with a smaller (a, b) has a larger key
        rows = sorted((r.a, r.b, r.k) for r in keyed.collect())
        assert [k for _, _, k in rows] == sorted(k for _, _, k in rows)


def test_dense_key_small_example(spark):
    df = spark.createDataFrame([(10,), (2,), (9,)], "id int")
    got = {r.id: r.k for r in with_dense_key(df, "k", [asc("id")]).collect()}
    assert got == {2: 1, 9: 2, 10: 3}


def test_left_lookup_hot_key_split_equals_plain_join(spark):
    # one key holds most left rows; NULL keys and repeated right keys included
    left = spark.createDataFrame(
        [(1, i) for i in range(300)] + [(2, 1), (3, 2), (None, 3), (4, 4)], "k int, v int"
    )
    right = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (5, "d"), (None, "e")], "rk int, name string")
    plain = left.join(right, left.k == right.rk, "left")
    split = left_lookup(left, right, "k", "rk", broadcast_rows=0, hot_share=4)
    by_bytes = left_lookup(left, right, "k", "rk", broadcast_bytes=10, hot_share=4)
    broadcast = left_lookup(left, right, "k", "rk")
    want = sorted(map(tuple, plain.collect()), key=repr)
    assert sorted(map(tuple, split.collect()), key=repr) == want
    assert sorted(map(tuple, broadcast.collect()), key=repr) == want
    assert sorted(map(tuple, by_bytes.collect()), key=repr) == want


def test_several_large_lookups_equal_plain_joins(spark):
    """Two salted lookups with different hot keys, an extra predicate, NULL keys and repeated rows."""
    rows = [(1, f"n{i % 5}", i) for i in range(200)] + [(i, "hot", i) for i in range(150)] + [(None, None, 7)] * 90
    left = spark.createDataFrame(rows, "k int, name string, v int")
    a = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (None, "e")], "ak int, a string")
    b = spark.createDataFrame([("hot", 10), ("hot", 90), ("n1", 5), ("zz", 1)], "bk string, low int")
    plain = left.join(a, left.k == a.ak, "left").join(b, (F.col("name") == F.col("bk")) & (F.col("v") >= F.col("low")), "left")
    got = left_lookups(left, [Lookup(a, "k", "ak"), Lookup(b, "name", "bk", F.col("v") >= F.col("low"))], broadcast_rows=0, hot_share=4)
    assert got.columns == plain.columns
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)


def test_hot_keys_of_several_columns(spark):
    df = spark.createDataFrame([(1, "x"), (1, "y"), (1, "x"), (2, None), (3, None), (4, None)], "a int, b string")
    one, x = df.where("b = 'x'").select(F.xxhash64("a"), F.xxhash64("b")).first()
    assert lookup.hot_keys(df, ["a", "b"], 4) == {"a": [one], "b": [x]}
    assert lookup.hot_keys(df.limit(0), ["a", "b"], 4) == {"a": [], "b": []}


def test_hot_keys_are_counted_without_moving_the_keys(spark):
    """However many keys there are, a task passes on one row; the frequent ones are still found."""
    from tests.test_plans import plan_of

    every_third = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id"))
    df = spark.range(0, 300_000, 1, 4).select(every_third.alias("k"))
    seen, read = [], type(df).first
    with pytest.MonkeyPatch.context() as m:
        m.setattr(type(df), "first", lambda self: seen.append(plan_of(self, "simple")) or read(self))
        found = lookup.hot_keys(df, ["k"], 64)
    assert found == {"k": [spark.sql("SELECT xxhash64(-1L)").first()[0]]}
    assert len(seen) == 1 and "hashpartitioning" not in seen[0]


def test_fact_reads_sales_twice_when_dimensions_are_large(spark, monkeypatch):
    """Without broadcasts: one pass for the hot keys of both dimensions and one for the joins."""
    from tests.test_plans import plan_of

    s = gold.silver_from_raw(spark, data_dir("sf0.001"))
    dims = gold.build_star(s)
    monkeypatch.setattr(lookup, "DEFAULT_BROADCAST_ROWS", -1)
    real, passes = lookup.hot_keys, []

    def counted(df, columns, share):
        passes.append(plan_of(df, "simple").count("crm_sales_details"))
        return real(df, columns, share)

    monkeypatch.setattr(lookup, "hot_keys", counted)
    fact = gold.build_fact_sales(s["crm_sales_details"], dims.dim_products, dims.dim_customers)
    assert passes == [1]
    assert plan_of(fact, "simple").count("crm_sales_details") == 1
    assert sorted(map(tuple, fact.collect()), key=repr) == sorted(map(tuple, dims.fact_sales.collect()), key=repr)


def test_neighbour_over_partitions_matches_window(spark):
    """Range-partitioned lead/lag equals a plain window, with a key spanning many partitions."""
    from pyspark.sql import Window

    from strata.operators.validity import with_neighbour

    df = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(None)).otherwise(F.when(F.col("id") < 2000, F.lit(1)).otherwise(F.col("id") % 7)).alias("k"),
        (F.col("id") * 7919 % 1000).alias("o"),
        F.col("id").alias("v"),
    ).repartition(13)
    order = [asc("o"), asc("v")]
    w = Window.partitionBy("k").orderBy("o", "v")
    want = sorted(map(tuple, df.select("k", "o", "v", F.lead("v").over(w).alias("n"), F.lag("v").over(w).alias("p")).collect()), key=repr)
    nxt = with_neighbour(df, ["k"], order, "v", "n")
    both = with_neighbour(nxt, ["k"], order, "v", "p", following=False)
    got = sorted(map(tuple, both.select("k", "o", "v", "n", "p").collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fact_rows_follow_dimension_matches(spark, folder):
    """Each sales line appears max(1, product matches) * max(1, customer matches) times in the fact."""
    from strata.plans.checks import check_fact_multiplication_of

    s = gold.silver_from_raw(spark, data_dir(folder))
    star = gold.build_star(s)
    multi = check_fact_multiplication_of(s["crm_sales_details"], star.dim_products, star.dim_customers)
    m = {(r.dimension, r.key_value): r.matches for r in multi.collect()}
    lines = s["crm_sales_details"].groupBy("sls_prd_key", "sls_cust_id").count().collect()
    expected = sum(
        r["count"] * m.get(("dim_products", r.sls_prd_key), 1)
        * (m.get(("dim_customers", str(r.sls_cust_id)), 1) if r.sls_cust_id is not None else 1)
        for r in lines
    )
    assert star.fact_sales.count() == expected
