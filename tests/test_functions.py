"""Column functions: parsing text numbers, half-up rounding and labels."""

from __future__ import annotations

from pyspark.sql import functions as F

from reelscope.functions import parse_double, parse_int, period_label, round_half_up, span_label


def test_parse_int_and_double(spark):
    # Made-up raw values in the shapes the dumps deliver.
    raw = ["1994", " 1994", "1994 ", "1994.0", "19x5", "", "unknown", "-5", "+7", "99999999999", None]
    df = spark.createDataFrame([(v,) for v in raw], "v string")
    got = [tuple(r) for r in df.select(parse_int("v"), parse_double("v")).collect()]
    assert got == [(1994, 1994.0), (1994, 1994.0), (1994, 1994.0), (None, 1994.0), (None, None),
                   (None, None), (None, None), (-5, -5.0), (7, 7.0), (None, 99999999999.0), (None, None)]
    ratings = ["7,5", "1,204", "n/a", "-", " 88", "12.7", ".5", "7."]
    df = spark.createDataFrame([(v,) for v in ratings], "v string")
    assert [r[0] for r in df.select(parse_double("v")).collect()] == [None, None, None, None, 88.0, 12.7, 0.5, 7.0]


def test_round_half_up_on_decimal_value(spark):
    df = spark.createDataFrame([(8.075,), (7.925,), (2.675,), (-1.005,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_up("x")).collect()] == [8.08, 7.93, 2.68, -1.01, None]


def test_labels(spark):
    df = spark.createDataFrame([(1915, 1992, False), (1970, None, True)], "s int, e int, open boolean")
    got = [tuple(r) for r in df.select(period_label("s"), span_label("s", "e", F.col("open"), "alive")).collect()]
    assert got == [("1915-1924", "1915-1992"), ("1970-1979", "1970-alive")]
