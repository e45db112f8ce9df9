"""Scalar functions on hand-made values, including the awkward ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from epistar.functions.text import (
    ascii_trim,
    case_when_status,
    lenient_decimal,
    lenient_int,
    prefix_code,
    text_to_date,
)
from epistar.plans.reports import age_band

COUNT_CASES = [
    (" 7 ", 7),
    ("\t7", 7),
    ("+4", 4),
    ("2.9", 2),
    ("-2.9", -2),
    ("-1", -1),
    ("10.00", 10),
    ("007", 7),
    ("2147483647", 2147483647),
    ("-2147483648", -2147483648),
    (".5", None),
    ("1e2", None),
    ("n/a", None),
    ("three", None),
    ("", None),
    (None, None),
    ("٣", None),
    ("2147483648", None),
    ("1 2", None),
    ("7\u0085", None),
    ("7\u2028", None),
    ("7\u2029", None),
]


def test_lenient_int(spark):
    df = spark.createDataFrame([(t,) for t, _ in COUNT_CASES], "t string")
    got = [r["c"] for r in df.select(lenient_int("t").alias("c")).collect()]
    assert got == [want for _, want in COUNT_CASES]


def test_ascii_trim_keeps_inner_blanks(spark):
    df = spark.createDataFrame([(" a b \t\n",), ("\x0bx",), (None,)], "t string")
    assert [r[0] for r in df.select(ascii_trim("t")).collect()] == ["a b", "x", None]


def test_text_to_date_formats_and_invalid_dates(spark):
    rows = [(" 2020-03-04 ",), ("04/03/2020",), ("31/02/2020",), ("03-Mar-2020",), ("TBD",), ("",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    iso = [r[0] for r in df.select(text_to_date("t")).collect()]
    assert iso == [dt.date(2020, 3, 4), None, None, None, None, None, None]
    many = [r[0] for r in df.select(text_to_date("t", ("yyyy-MM-dd", "dd/MM/yyyy", "dd-MMM-yyyy"))).collect()]
    assert many == [dt.date(2020, 3, 4), dt.date(2020, 3, 4), None, dt.date(2020, 3, 3), None, None, None]


def test_lenient_decimal_rounds_half_up(spark):
    rows = [("21.6254",), ("12.97165",), (" 14.0001 ",), ("-12.0005",), ("N/A",), ("",), (None,), ("NaN",)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(lenient_decimal("t")).collect()]
    assert got == [Decimal("21.625"), Decimal("12.972"), Decimal("14.000"), Decimal("-12.001"), None, None, None, None]


def test_prefix_code_keeps_text_and_null(spark):
    df = spark.createDataFrame([("KA",), ("ka ",), ("",), (None,)], "c string")
    assert [r[0] for r in df.select(prefix_code("c")).collect()] == ["IN.KA", "IN.ka ", "IN.", None]


def test_case_when_status_is_exact(spark):
    rows = [("Hospitalized", 5), ("hospitalized", 5), ("Hospitalized ", 5), (None, 5), ("Hospitalized", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    got = [r[0] for r in df.select(case_when_status("s", "n", "Hospitalized")).collect()]
    assert got == [5, 0, 0, 0, None]


def test_sum_is_null_only_when_every_row_has_status_and_no_count(spark):
    rows = [("a", "Hospitalized", None), ("b", "Hospitalized", None), ("b", "Recovered", 3)]
    df = spark.createDataFrame(rows, "g string, s string, n int")
    out = dict(df.groupBy("g").agg(F.sum(case_when_status("s", "n", "Hospitalized")).alias("t")).collect())
    assert out == {"a": None, "b": 0}


def test_age_bands_round_down(spark):
    ages = [("39.999999", 30), ("40", 40), (" 7 ", 0), (".5", 0), ("39.9999999999", 30), ("20-25", None), ("40\u2028", None), (None, None)]
    df = spark.createDataFrame([(a,) for a, _ in ages], "a string")
    assert [r[0] for r in df.select(age_band(F.col("a"))).collect()] == [band for _, band in ages]
