"""Column expressions: surrogate keys, typed parsing, dates."""

import datetime as dt

from pyspark.sql import functions as F

from farebox.functions import (cast_to_integer, month_label, parse_integer, parse_timestamp,
                               surrogate_key)
from farebox.functions.values import null_if_token, unquote

# Digests of January rows 1, 4 and 7 of the hand-written batch, then an all-null key.
KEY_VECTORS = [
    ((1, "2021-01-01 08:00:00", "2021-01-01 08:10:00", 10, 20), "8381d248fc165b2ca7dc2a356bc17906"),
    ((None, "2021-01-01 23:59:59", "2021-01-02 00:15:00", 11, 21), "2e3b20f3bc46775ab34cf11c73f33aea"),
    ((2, None, "2021-01-02 08:00:00", 12, 22), "88b45673b5133c1a2e780810a629d0d4"),
    ((None, None, None, None, None), "ab057f6585ea61165e5007522789b3e7"),
]


def key_frame(spark, values):
    return spark.createDataFrame(
        [(v, p, d, pu, do) for (v, p, d, pu, do) in values],
        "v int, p string, d string, pu int, do int",
    ).select("v", F.col("p").cast("timestamp_ntz").alias("p"),
             F.col("d").cast("timestamp_ntz").alias("d"), "pu", "do")


def test_surrogate_key_vectors(spark):
    df = key_frame(spark, [k for k, _ in KEY_VECTORS])
    got = [r[0] for r in df.select(surrogate_key("v", "p", "d", "pu", "do")).collect()]
    assert got == [h for _, h in KEY_VECTORS]


def test_surrogate_key_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = key_frame(spark, [(1, "2021-03-14 02:30:00", "2021-03-14 02:40:00", 1, 2)])
        ny = df.select(surrogate_key("v", "p", "d", "pu", "do")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    utc = df.select(surrogate_key("v", "p", "d", "pu", "do")).first()[0]
    text = df.select(F.col("p").cast("string")).first()[0]
    assert ny == utc and text == "2021-03-14 02:30:00"


def test_integer_parsing(spark):
    df = spark.createDataFrame([("2",), ("2.0",), ("2.5",), ("x",), ("99999999999",), (None,)], "t string")
    assert [r[0] for r in df.select(parse_integer(F.col("t"))).collect()] == [2, 2, None, None, None, None]


def test_cast_to_integer_rounds(spark):
    df = spark.createDataFrame([(1.6,), (2.4,), (-1.5,)], "x double")
    assert [r[0] for r in df.select(cast_to_integer("x")).collect()] == [2, 2, -2]


def test_timestamp_parsing_is_strict(spark):
    df = spark.createDataFrame([("2021-01-01 08:00:00",), ("2021-02-30 25:61:00",), ("2021-01-01",),
                                ("2021-02-29 00:00:00",)], "t string")
    got = [r[0] for r in df.select(parse_timestamp(F.col("t"))).collect()]
    assert got == [dt.datetime(2021, 1, 1, 8), None, None, None]


def test_null_tokens_and_quotes(spark):
    values = ["", "NA", "N/A", "NaN", "nan", "NULL", "null", "None", '"N"', '"a""b"', " N", "n"]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(null_if_token(unquote(F.col("t")))).collect()]
    assert got == [None] * 8 + ["N", 'a"b', " N", "n"]


def test_month_label(spark):
    df = spark.createDataFrame([(dt.date(2021, 3, 31),)], "d date")
    assert df.select(month_label("d")).first()[0] == "2021-03"
