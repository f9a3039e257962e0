"""Parser, trimming and rule vectors."""

import math

import pytest
from pyspark.sql import functions as F

from civicflow import contract as C
from civicflow.functions import (
    normalize_category,
    normalize_or_null,
    parse_coordinate,
    parse_key,
    parse_timestamp,
    trim_text,
    trim_white_space,
)
from civicflow.operators import rules as R


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_keys(spark):
    ok = ["+5", "007", "-3", "9223372036854775807", " 42\t", "0047"]
    bad = ["1.0", "1e3", "5L", "9223372036854775808", "", None, "SR-1", "4 2", "x5"]
    assert _one_col(spark, ok, parse_key) == [5, 7, -3, 9223372036854775807, 42, 47]
    assert _one_col(spark, bad, parse_key) == [None] * len(bad)


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-05 10:00:00", "2024-03-05 10:00:00"),
        ("2024-03-05T10:00:00", "2024-03-05 10:00:00"),
        ("2024-3-5 1:2:3", "2024-03-05 01:02:03"),
        ("03/05/2024 09:30:00 am", "2024-03-05 09:30:00"),
        ("03/05/2024 12:30:00 PM", "2024-03-05 12:30:00"),
        ("03/05/2024 13:30:00 PM", "2024-03-05 13:30:00"),
        ("03/05/2024 00:30:00 AM", "2024-03-05 00:30:00"),
        ("03/05/2024 01:30:00 PM", "2024-03-05 13:30:00"),
        ("03/05/2024 12:30:00 AM", "2024-03-05 00:30:00"),
        ("2024-03-05", "2024-03-05 00:00:00"),
        ("  2024-03-05 10:00:00\u3000", "2024-03-05 10:00:00"),
        ("2024-02-30 10:00:00", None),
        ("2024-03-05 24:00:00", None),
        ("2024-03-05 10:00:60", None),
        ("2024-03-05 10:00:00.5", None),
        ("2024-03-05T10:00:00Z", None),
        ("2024", None),
        ("05/03/2024", None),
        ("", None),
        (None, None),
    ],
)
def test_timestamps(spark, text, expected):
    out = _one_col(spark, [text], lambda c: F.date_format(parse_timestamp(c), "yyyy-MM-dd HH:mm:ss"))
    assert out == [expected]


def test_strict_formats_reject_twelve_hour_and_date_only(spark):
    values = ["03/05/2024 01:30:00 PM", "03/05/2024 12:30:00 AM", "2024-03-05", "03/05/2024 13:30:00 PM"]
    out = _one_col(spark, values, lambda c: parse_timestamp(c, C.STRICT_TIMESTAMP_FORMATS).isNotNull())
    assert out == [False, False, False, True]


def test_coordinates(spark):
    vals = [".5", "5.", "4.07e1", "NaN", "inf", "-Infinity", " 40.1 ", "-nan"]
    out = _one_col(spark, vals, parse_coordinate)
    assert out[:3] == [0.5, 5.0, 40.7]
    assert math.isnan(out[3]) and out[4] == math.inf and out[5] == -math.inf
    assert out[6] == 40.1 and math.isnan(out[7])
    junk = ["abc", "40.7d", "40.7f", "0x1p3", "", "   ", None, "1,5"]
    assert _one_col(spark, junk, parse_coordinate) == [None] * len(junk)


def test_trim_text(spark):
    # Unicode White_Space is stripped; U+200B and U+001F are not white space.
    vals = ["\ttest\u0085", "\u00a0x\u3000", "\u200bx\u200b", "\u001fy", "   ", "", None, " a b "]
    assert _one_col(spark, vals, trim_text) == ["test", "x", "\u200bx\u200b", "\u001fy", "", None, None, "a b"]
    assert _one_col(spark, [None, "  "], lambda c: trim_text(c, null_as_empty=True)) == ["", ""]
    # Stripping is idempotent; the NULL rule for '' is applied to the raw text only.
    twice = _one_col(spark, vals, lambda c: trim_white_space(trim_white_space(c)))
    assert twice == _one_col(spark, vals, trim_white_space)


def test_borough_normalisation(spark):
    vals = ["MANHATTAN", "manhattan", "  BROOKLYN  ", "INVALID", "Unspecified", "  ", "", None, "staten island"]
    assert _one_col(spark, vals, normalize_category) == [
        "MANHATTAN", "MANHATTAN", "BROOKLYN", "INVALID", "UNSPECIFIED", "", None, None, "STATEN ISLAND"]
    assert _one_col(spark, vals, normalize_or_null) == [
        "MANHATTAN", "MANHATTAN", "BROOKLYN", None, None, None, None, None, "STATEN ISLAND"]


def test_rules(spark):
    rows = [
        (1, "MANHATTAN", 40.7580, -73.9855, "2024-01-01 00:00:00", None, "Noise"),
        (0, "INVALID", 42.0, -73.0, "2024-01-01 00:00:00", "2023-12-31 23:59:59", ""),
        (-4, None, None, -10.0, "2024-01-01 00:00:00", "2024-01-01 00:00:00", "\u200b"),
        (5, "", float("nan"), -73.9, "2024-01-01 00:00:00", None, "x"),
        (6, "QUEENS", 40.4, -74.3, "2024-01-01 00:00:00", None, "x"),
        (7, "QUEENS", 41.2, -73.4, "2024-01-01 00:00:00", None, "x"),
    ]
    df = spark.createDataFrame(
        rows, "unique_key long, borough string, latitude double, longitude double, c string, d string, complaint_type string"
    ).select("*", F.col("c").cast("timestamp").alias("created_at"), F.col("d").cast("timestamp").alias("closed_at"))
    out = df.select(
        R.positive_key().alias("k"), R.borough_allowed().alias("b"), R.in_bounding_box().alias("box"),
        R.time_ordered().alias("t"), R.non_blank().alias("nb"),
    ).collect()
    assert [tuple(r) for r in out] == [
        (True, True, True, True, True),
        (False, False, False, False, False),
        (False, True, True, True, True),
        (True, False, False, True, True),
        (True, True, True, True, True),
        (True, True, True, True, True),
    ]
