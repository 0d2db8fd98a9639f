"""Scalar functions on small rows built here, odd cases included."""

import pytest
from pyspark.sql import functions as F

from reelpulse.functions import (
    composite_key, day_of_millis, distinct_concat, lenient_bigint, lenient_boolean, path_segments,
    register_sql_functions, surrogate_id)


def _one(spark, column, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(column).collect()]


@pytest.mark.parametrize("a,b,expected", [
    ("b,a", ",a,c", "a,b,c"),
    ("b,a,a", ",", "a,b"),
    ("10,9", "2", "10,2,9"),
    ("a, a", "A", " a,A,a"),
    ("a", None, None),
    (None, "a", None),
    ("a", "", None),
    (",", ",", None),
])
def test_distinct_concat(spark, a, b, expected):
    got = _one(spark, distinct_concat(F.col("a"), F.col("b")), [(a, b)], "a string, b string")
    assert got == [expected]
    swapped = _one(spark, distinct_concat(F.col("b"), F.col("a")), [(a, b)], "a string, b string")
    assert swapped == [expected]


def test_distinct_concat_from_sql(spark):
    register_sql_functions(spark)
    assert spark.sql("SELECT distinct_concat('b,a', ',a,c') AS m").first()["m"] == "a,b,c"
    assert spark.sql("SELECT distinct_concat('a', NULL) AS m").first()["m"] is None


@pytest.mark.parametrize("path,expected", [
    ("a|&b|&|&", ["a", "b"]),
    ("|&a", ["", "a"]),
    ("|&", []),
    ("", []),
    (None, []),
    ("精选|&a|&", ["精选", "a"]),
    (" 精选|&a", [" 精选", "a"]),
])
def test_path_segments(spark, path, expected):
    assert _one(spark, path_segments(F.col("p")), [(path,)], "p string") == [expected]


def test_surrogate_id_and_composite_key(spark):
    got = _one(spark, surrogate_id(composite_key("d", "c")), [("20191021", "1")], "d string, c string")
    assert got == ["ce63a62c986b6dec8a5be9bb1e254c5f"]
    with_null = _one(spark, composite_key("d", "c"), [("20191021", None)], "d string, c string")
    assert with_null == ["20191021[@!@]null"]


def test_day_of_millis(spark):
    rows = [(1571673600000,), (1700000000000,), (-1,), (None,), (10**18,)]
    assert _one(spark, day_of_millis(F.col("t")), rows, "t bigint") == [
        "20191021", "20231114", "19691231", None, None]
    assert _one(spark, day_of_millis(F.col("t"), "Asia/Shanghai"), [(1571673600000,)], "t bigint") == ["20191022"]


@pytest.mark.parametrize("text,expected", [
    ("123", 123), ("-5", -5), ("1.5", None), ("n/a", None), ("", None), (None, None),
    ("99999999999999999999", None), ("1e3", None)])
def test_lenient_bigint(spark, text, expected):
    assert _one(spark, lenient_bigint(F.col("t")), [(text,)], "t string") == [expected]


@pytest.mark.parametrize("text,expected", [
    ("true", True), ("1", True), ("false", False), ("0", False), ("tru", None), ("x", None), (None, None)])
def test_lenient_boolean(spark, text, expected):
    assert _one(spark, lenient_boolean(F.col("t")), [(text,)], "t string") == [expected]


def test_utc_helpers_ignore_session_zone(spark):
    from reelpulse.functions import utc_day, utc_day_text, utc_hour, utc_hour_of_day

    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        row = spark.sql("SELECT timestamp_millis(1571673599000L) AS ts").select(
            utc_day("ts").cast("string").alias("d"), utc_day_text("ts").alias("t"),
            F.unix_millis(utc_hour("ts")).alias("h"), utc_hour_of_day("ts").alias("hd")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["d"], row["t"], row["h"], row["hd"]) == ("2019-10-21", "20191021", 1571670000000, 15)
