"""Property tests: parsers and classifiers against plain-Python definitions,
and operators against brute-force versions, on generated odd input."""

from __future__ import annotations

import re
from datetime import date

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.functions.parse import compact_date, int_text, iso_date, value_type
from strata.operators.latest import first_per_key
from strata.operators.ordering import asc, desc
from tests.test_landing import py_type

SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))

# Text that looks like the raw extracts: digits, signs, spaces, separators, odd letters.
raw_text = st.one_of(
    st.none(),
    st.text(alphabet=" 0123456789-+./eE:naAT\t", max_size=12),
    st.integers(min_value=-(2**40), max_value=2**40).map(str),
    st.dates(min_value=date(1, 1, 1), max_value=date(9999, 12, 31)).map(lambda d: d.strftime("%Y%m%d")),
    st.dates().map(lambda d: d.isoformat()),
)


def py_int(v):
    if v is None or not re.fullmatch(r" *-?[0-9]+ *", v):
        return None
    n = int(v.strip(" "))
    return n if -(2**31) <= n < 2**31 else None


def py_compact(v):
    if v is None or not re.fullmatch(r"[0-9]{8}", v):
        return None
    try:
        d = date(int(v[:4]), int(v[4:6]), int(v[6:]))
    except ValueError:
        return None
    return d


def py_iso(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return date(int(v[:4]), int(v[5:7]), int(v[8:]))
    except ValueError:
        return None


@SETTINGS
@given(values=st.lists(raw_text, min_size=1, max_size=60))
def test_parsers_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(int_text("v"), compact_date("v"), iso_date("v"), value_type("v")).collect()
    for v, (i, c, d, t) in zip(values, got):
        assert i == py_int(v), v
        assert c == py_compact(v), v
        assert d == py_iso(v), v
        assert t == py_type(v), v


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.dates(min_value=date(2020, 1, 1), max_value=date(2020, 1, 5))),
        st.one_of(st.none(), st.sampled_from(["a", "b", " a", "B"])),
    ),
    min_size=1,
    max_size=40,
)


@SETTINGS
@given(data=rows)
def test_first_per_key_matches_window(spark, data):
    df = spark.createDataFrame(data, "k int, d date, s string").repartition(3)
    got = sorted(map(tuple, first_per_key(df, ["k"], [desc("d"), asc("s")]).collect()), key=repr)
    w = Window.partitionBy("k").orderBy(F.col("d").desc_nulls_last(), F.col("s").asc_nulls_last())
    want = df.withColumn("rn", F.row_number().over(w)).where("rn = 1").drop("rn")
    assert got == sorted(map(tuple, want.collect()), key=repr)


def test_shuffle_settings_scale_with_input():
    from strata.session import shuffle_settings

    small = shuffle_settings(10 * 1024 * 1024, 8)
    big = shuffle_settings(100 * 1024**4, 8000)
    assert small["spark.sql.shuffle.partitions"] == "16"
    assert int(big["spark.sql.shuffle.partitions"]) == 100 * 1024**4 // (128 * 1024 * 1024)
