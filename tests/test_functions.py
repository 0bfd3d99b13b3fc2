"""Column expressions: parsers, money text, calendar arithmetic and key globs."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from creditlens.functions import columns as C


def evaluate(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_parse_decimal(spark):
    got = evaluate(spark, ["3.1416", "0", "-1.5", "+2", ".5", "1.12345678901", "NaN", "1e5", "", "NA", "12345678901", " 1"], C.parse_decimal)
    assert got == [D("3.1416"), D(0), D("-1.5"), D(2), D("0.5"), None, None, None, None, None, None, None]


def test_parse_int_date_timestamp(spark):
    assert evaluate(spark, ["12", "-3", "1.0", "x", "99999999999", ""], C.parse_int) == [12, -3, None, None, None, None]
    assert evaluate(spark, ["2020-02-29", "2021-02-29", "2020-2-3", "2020/02/03", ""], C.parse_date) == [
        dt.date(2020, 2, 29),
        None,
        None,
        None,
        None,
    ]
    assert evaluate(spark, ["2023-03-12 02:30:00", "2023-02-30 10:00:00", "2023-03-01 24:00:00", "2023-03-01"], C.parse_timestamp_ntz) == [
        dt.datetime(2023, 3, 12, 2, 30),
        None,
        None,
        None,
    ]


def test_trim_and_split(spark):
    got = evaluate(spark, [" a ,\tb\r", "a,,", "", None], C.trimmed_fields)
    assert got == [["a", "b"], ["a", "", ""], [""], None]


def test_money_text(spark):
    assert evaluate(spark, [D("2.675"), D("-2.675"), D("0"), D("1234567.005"), None], C.format_amount, "decimal(20,10)") == [
        "2.68",
        "-2.68",
        "0.00",
        "1234567.01",
        None,
    ]
    assert evaluate(spark, [D("3.9950093311"), D("0"), D("0.0000000001")], C.plain_decimal_text, "decimal(20,10)") == [
        "3.9950093311",
        "0.0000000000",
        "0.0000000001",
    ]


def test_month_arithmetic(spark):
    dates = [dt.date(2020, 1, 31), dt.date(2020, 2, 29), dt.date(2020, 4, 30), dt.date(2020, 3, 10)]
    assert evaluate(spark, dates, lambda c: C.months_after(c, 1), "date") == [
        dt.date(2020, 2, 29),
        dt.date(2020, 3, 29),
        dt.date(2020, 5, 30),
        dt.date(2020, 4, 10),
    ]
    assert evaluate(spark, dates, lambda c: C.months_after(c, 1, snap_month_end=True), "date") == [
        dt.date(2020, 2, 29),
        dt.date(2020, 3, 31),
        dt.date(2020, 5, 31),
        dt.date(2020, 4, 10),
    ]


def test_period_start(spark):
    times = [dt.datetime(2020, 3, 1, 23, 59), dt.datetime(2020, 3, 2, 0, 0), dt.datetime(2020, 2, 9, 12)]
    assert evaluate(spark, times, lambda c: C.period_start(c, "week"), "timestamp_ntz") == [
        dt.date(2020, 2, 24),
        dt.date(2020, 3, 2),
        dt.date(2020, 2, 3),
    ]
    assert evaluate(spark, times, lambda c: C.period_start(c, "month"), "timestamp_ntz")[0] == dt.date(2020, 3, 1)
    with pytest.raises(ValueError):
        C.period_start(F.col("x"), "quarter")


def test_glob(spark):
    keys = ["click1", "click10", "click", "clickpid", "xclick1", "click1x"]
    got = evaluate(spark, keys, lambda c: C.matches_glob(c, "click[0-9]*"))
    assert got == [True, True, False, False, False, True]


def test_truncate_toward_zero(spark):
    assert evaluate(spark, [D("3.99"), D("-1.5"), D("0")], C.truncate_amount, "decimal(30,10)") == [3, -1, 0]
