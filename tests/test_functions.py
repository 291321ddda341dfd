"""Column expressions on small hand-built rows, odd values included."""

import datetime

from pyspark.sql import functions as F

from orderlens.functions import (
    fill_blank,
    is_valid_email,
    month_label_day,
    normalize_status,
    parse_iso_day,
    parse_loose_number,
    parse_order_day,
    parse_strict_number,
    round_half_even,
    strip_space,
    year_month,
)
from orderlens.functions.text import tokens_to_null


def one_column(spark, values, expr):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_order_day_layouts_in_order(spark):
    values = ["2024-03-05", "5/3/2024", "03-05-2024", "2024-2-30", "31/12/2023", "12-31-2023",
              " 2024-03-05", "2024/03/05", None, "", "5-3-24"]
    got = one_column(spark, values, parse_order_day)
    d = datetime.date
    assert got == [d(2024, 3, 5), d(2024, 3, 5), d(2024, 3, 5), None, d(2023, 12, 31), d(2023, 12, 31),
                   None, None, None, None, None]


def test_iso_day_only_accepts_dashes(spark):
    got = one_column(spark, ["2024-1-9", "9/1/2024", "01-09-2024", "2023-02-29"], parse_iso_day)
    assert got == [datetime.date(2024, 1, 9), None, None, None]


def test_year_month(spark):
    df = spark.createDataFrame([(datetime.date(2024, 1, 9),), (None,)], "d date")
    assert [r[0] for r in df.select(year_month("d")).collect()] == ["2024-01", None]


def test_strict_number(spark):
    values = ["12.5", " -3 ", "1e3", ".5", "5.", "abc", "NaN", "inf", "1,000", "", None, "+7"]
    got = one_column(spark, values, parse_strict_number)
    assert got == [12.5, -3.0, 1000.0, 0.5, 5.0, None, None, None, None, None, None, 7.0]


def test_loose_number(spark):
    values = ["$12,345.67", "(5)", "1.2.3", "1e3", None, "abc", "-4.5"]
    assert one_column(spark, values, parse_loose_number) == [12345.67, 5.0, 0.0, 13.0, 0.0, 0.0, -4.5]


def test_status_synonyms_and_tokens(spark):
    values = ["Done", "COMPLETE", "canceled", "refund", " completed", "pending", "N/A", None]
    got = one_column(spark, values, normalize_status)
    assert got == ["completed", "completed", "cancelled", "refunded", " completed", "pending", None, None]


def test_strip_unicode_space_and_blank_fill(spark):
    values = ["  Ann \t", "　", None, "Bo b"]
    assert one_column(spark, values, strip_space) == ["Ann", "", None, "Bo b"]
    assert one_column(spark, values, lambda c: fill_blank(strip_space(c))) == ["Ann", "Unknown", "Unknown", "Bo b"]


def test_email_flag(spark):
    values = ["a@b.c", "a.b", "@.", None, "ab@c"]
    assert one_column(spark, values, is_valid_email) == [True, False, True, False, False]


def test_tokens_to_null_only_exact_tokens(spark):
    df = spark.createDataFrame([("NA", "na", 1), ("None", " NULL", 2), ("#N/A", "x", 3)], "a string, b string, n int")
    rows = [tuple(r) for r in tokens_to_null(df).orderBy("n").collect()]
    assert rows == [(None, "na", 1), (None, " NULL", 2), (None, "x", 3)]


def test_month_label_day(spark):
    values = ["2024-02", "2024-13", "2024-02-29", "2023-02-29", " 2024-02", "2024-2", "Feb 2024"]
    d = datetime.date
    assert one_column(spark, values, month_label_day) == [d(2024, 2, 1), None, d(2024, 2, 29), None, None, None, None]


def test_round_half_even(spark):
    df = spark.createDataFrame([(0.125,), (0.135,), (2.5,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x")).collect()] == [0.12, 0.14, 2.5]
    assert [r[0] for r in df.select(round_half_even("x", 0)).collect()] == [0.0, 0.0, 2.0]
