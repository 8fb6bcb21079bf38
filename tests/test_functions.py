from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from martlet.functions.keys import hash_key
from martlet.functions.numeric import format_fixed, safe_corr, scaled_round_half_even
from martlet.functions.parsing import parse_decimal_number, parse_integer, parse_timestamp, strip_ws


def test_parse_integer_accepts_signs_zeros_and_spaces(spark):
    rows = spark.createDataFrame([("01",), (" 2 ",), ("+3",), ("-4",), ("x",), ("1.0",), ("",), (None,),
                                  ("99999999999",)], "s string")
    got = [r[0] for r in rows.select(parse_integer(F.col("s"))).collect()]
    assert got == [1, 2, 3, -4, None, None, None, None, None]


def test_parse_decimal_rejects_nan_and_exponents(spark):
    rows = spark.createDataFrame([("2.675",), ("-1",), (".5",), ("nan",), ("1e5",), ("inf",), ("",)], "s string")
    got = [r[0] for r in rows.select(parse_decimal_number(F.col("s"))).collect()]
    assert got == [2.675, -1.0, 0.5, None, None, None, None]


def test_parse_timestamp_unpadded_and_invalid(spark):
    import datetime as dt

    rows = spark.createDataFrame([("2020-3-7 9:5:1",), ("2020-02-30 01:00:00",), ("2020-01-01 00:00:00.5",),
                                  ("2020-01-01 24:00:00",), ("x",)], "s string")
    out = rows.select(parse_timestamp(F.col("s")).alias("t"))
    assert out.schema["t"].dataType.typeName() == "timestamp_ntz"
    assert [r[0] for r in out.collect()] == [dt.datetime(2020, 3, 7, 9, 5, 1), None, None, None, None]


def test_parse_timestamp_ignores_session_time_zone(spark):
    import datetime as dt

    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        # 02:30 on 8 March 2020 does not exist in New York; as a zone-less time it is valid.
        row = spark.createDataFrame([("2020-3-8 2:30:0",)], "s string").select(parse_timestamp(F.col("s"))).first()
        assert row[0] == dt.datetime(2020, 3, 8, 2, 30, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_strip_ws_removes_tabs_and_newlines(spark):
    row = spark.createDataFrame([("\t a b \r\n",)], "s string").select(strip_ws(F.col("s"))).first()
    assert row[0] == "a b"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=1, max_size=40))
def test_rounding_matches_python_on_binary_value(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(scaled_round_half_even(F.col("x"), 2)).collect()]
    assert got == [round(round(v, 2) * 100) for v in values]


def test_rounding_known_halves(spark):
    df = spark.createDataFrame([(2.675,), (0.125,), (0.375,), (1.005,), (-2.675,)], "x double")
    assert [r[0] for r in df.select(scaled_round_half_even(F.col("x"), 2)).collect()] == [267, 12, 38, 100, -267]


@settings(max_examples=40, deadline=None)
@given(st.lists(st.floats(min_value=-1e4, max_value=1e4, allow_nan=False), min_size=1, max_size=40))
def test_format_fixed_matches_printf(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(format_fixed(F.col("x"), 3)).collect()]
    assert got == ["%.3f" % v for v in values]


def test_safe_corr_is_null_for_constant_or_single_pair(spark):
    df = spark.createDataFrame(
        [("const", 1.0, 5.0), ("const", 2.0, 5.0), ("one", 1.0, 2.0), ("ok", 1.0, 1.0), ("ok", 2.0, 2.0),
         ("ok", 3.0, None)], "g string, x double, y double")
    got = {r[0]: r[1] for r in df.groupBy("g").agg(safe_corr(F.col("y"), F.col("x"))).collect()}
    assert got["const"] is None and got["one"] is None
    assert math.isclose(got["ok"], 1.0)


def test_hash_key_separates_parts_and_nulls(spark):
    df = spark.createDataFrame([("a|b", "c"), ("a", "b|c"), (None, "x"), ("~", "x")], "a string, b string")
    keys = [r[0] for r in df.select(hash_key("a", "b")).collect()]
    assert len(set(keys)) == 4
    assert all(len(k) == 64 for k in keys)
