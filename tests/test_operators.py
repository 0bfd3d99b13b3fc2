"""Ordered limits and aligned lists."""

from decimal import Decimal as D


from creditlens.operators import relational as R
from creditlens.operators.reshape import aligned_arrays, arrays_in_order


def test_earliest_rows_orders_nulls_last(spark):
    df = spark.createDataFrame([(None, "a"), (2, "b"), (1, "c"), (1, "a")], "t int, s string")
    assert [tuple(r) for r in R.earliest_rows(df, ["t", "s"], 3).collect()] == [(1, "a"), (1, "c"), (2, "b")]
    assert R.earliest_rows(df, ["t", "s"], None).count() == 4


def test_aligned_lists(spark):
    df = spark.createDataFrame([("click2", 5), ("click10", 1), ("click1", 7)], "key string, value bigint")
    row = aligned_arrays(df, "key", "value").collect()[0]
    assert (row["keys"], row["values"]) == (["click1", "click10", "click2"], [7, 1, 5])
    h = spark.createDataFrame([("7day", 3), ("3day", 2)], "loan_start string, count_value bigint")
    row = arrays_in_order(h, "loan_start", "count_value", ["3day", "7day", "1month"], "labels", "counts").collect()[0]
    assert (row["labels"], row["counts"]) == (["3day", "7day", "1month"], [2, 3, None])
    money = spark.createDataFrame([("buy20", D("1.5"))], "key string, value decimal(38,10)")
    assert aligned_arrays(money, "key", "value").collect()[0]["values"] == [D("1.5")]
