"""Accounts: merging exports, segments, and the forecast of loans. Rows built here are made up for the tests."""

import datetime as dt
import re
from decimal import Decimal as D

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.plans import customers, forecast, repayment, visits
from creditlens.sources import accounts, catalog
from creditlens.sources.tables import load

USERS = "uid string, age int, sex string, active_date date, limit_amt decimal(20,10)"


def test_the_last_line_of_an_account_replaces_all_its_rows(spark):
    users = spark.createDataFrame([("1", 20, "01", None, D(5)), ("1", 25, "02", None, None), ("2", 30, "01", None, D(1)), ("2", 30, "01", None, D(1))], USERS)
    lines = spark.createDataFrame(
        [("t_user/a", 9, "1", 40, "01", None, D(2)), ("t_user/b", 1, "1", None, None, None, None), ("t_user/a", 2, "3", 50, "02", None, None)],
        "path string, line_no long, " + USERS,
    )
    merged = accounts.merge_users(users, accounts.newest_records(lines))
    rows = sorted(merged.collect(), key=str)
    assert sorted((r.uid, r.age, r.limit_amt, r.origin) for r in rows if r.uid != "1") == [("2", 30, D(1), "kept")] * 2 + [("3", 50, None, "added")]
    assert [(r.age, r.sex, r.limit_amt, r.origin) for r in rows if r.uid == "1"] == [(None, None, None, "updated")]
    again = accounts.merge_users(merged.drop("origin"), accounts.newest_records(lines))
    assert sorted(map(str, again.drop("origin").collect())) == sorted(map(str, merged.drop("origin").collect()))


def test_a_warehouse_table_changes_over_at_once(spark, tmp_path):
    for i in (1, 2):
        spark.range(i).write.parquet(f"{tmp_path}/{i}")
        table = catalog.swap_catalog_table(spark, f"{tmp_path}/{i}", spark.range(1).schema, "t_swapped", "creditlens")
        assert spark.table(table).count() == i
    with pytest.raises(ValueError, match="other columns"):
        catalog.swap_catalog_table(spark, f"{tmp_path}/3", spark.sql("SELECT 'x' AS name").schema, "t_swapped", "creditlens")
    assert spark.table(table).count() == 2


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_segments_are_near_the_best_split(spark, data_root, folder):
    rows = jobs.customer_segments(spark, f"{data_root}/{folder}").toPandas()
    points = np.log1p(rows[["spend", "loan_amount", "clicks"]].astype(float).clip(lower=0)).to_numpy()
    assert rows["uid"].is_unique and set(rows["segment"]) == {1, 2, 3, 4, 5}
    centres = np.stack([points[rows["segment"] == k].mean(axis=0) for k in range(1, 6)])
    distances = ((points[:, None] - centres) ** 2).sum(axis=2)
    own = distances[np.arange(len(rows)), rows["segment"] - 1]
    assert (own <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert (np.diff(centres[:, 1]) <= 0).all()
    best = customers._seeded_centres(points, 5, 30)
    assert own.sum() <= 1.05 * customers._distances(points, best).min(axis=1).sum()


def test_few_different_accounts_are_their_own_segments(spark):
    users = spark.createDataFrame([("1",), ("1",), ("2",), ("3",)], "uid string")
    purchases = spark.createDataFrame([("1", D(2), 3), ("2", D(6), 1), ("3", D(1), -5)], "uid string, price decimal(20,10), qty int")
    loans = spark.createDataFrame([("3", D(5))], "uid string, loan_amount decimal(20,10)")
    clicks = spark.createDataFrame([], "uid string")
    rows = customers.customer_segments(users, purchases, loans, clicks).collect()
    assert {(r.uid, int(r.spend), r.segment) for r in rows} == {("1", 6, 2), ("2", 6, 2), ("3", 0, 1)}
    assert customers.customer_segments(users.limit(0), purchases, loans, clicks).count() == 0


def test_the_forecast_beats_the_average_and_sees_no_later_rows(spark, data_root):
    tables = [load(spark, f"{data_root}/sf0.1", n) for n in ("users", "loans", "purchases", "page_clicks")]
    month, first = dt.date(2023, 9, 1), dt.date(2023, 3, 1)
    history = forecast.History.of(*tables)
    result = forecast.credit_demand_forecast(history, month, first)
    assert result.where("backtest < 0 OR forecast < 0 OR isnan(backtest) OR isnan(forecast) OR backtest IS NULL OR forecast IS NULL").count() == 0
    assert result.count() == tables[0].select("uid").distinct().count()
    errors = forecast.backtest_errors(result, history.features(dt.date(2023, 8, 1), first))
    assert errors[0] < errors[1]
    cut = [t if time is None else t.where(F.col(time) < "2023-08-01") for t, time in zip(tables, (None, "loan_time", "buy_time", "click_time"))]
    early = forecast.credit_demand_forecast(forecast.History.of(*cut), month, first)
    changed = result.select("uid", "backtest").join(early.select("uid", F.col("backtest").alias("early")), "uid").where("abs(backtest - early) > 1e-6")
    assert changed.count() == 0


def test_instalments_take_the_remainder_last(spark):
    loans = spark.createDataFrame(
        [("a", dt.datetime(2023, 3, 31), D(10), 3), ("a", dt.datetime(2023, 4, 1), D("0.0000000002"), 3), ("a", None, D(1), 1), ("b", dt.datetime(2023, 12, 1), D(5), 0)],
        "uid string, loan_time timestamp_ntz, loan_amount decimal(20,10), plannum int",
    )
    rows = sorted(tuple(r) for r in repayment.repayment_schedule(loans).collect())
    assert rows == [
        ("a", dt.date(2023, 4, 1), 1, D("3.3333333333"), D("6.6666666669")),
        ("a", dt.date(2023, 5, 1), 2, D("3.3333333333"), D("3.3333333336")),
        ("a", dt.date(2023, 6, 1), 2, D("3.3333333334"), D("0.0000000002")),
        ("a", dt.date(2023, 7, 1), 1, D("0.0000000002"), D(0)),
    ]


def test_a_visit_ends_after_more_than_half_an_hour(spark):
    at = lambda minutes, seconds=0: dt.datetime(2023, 3, 1, 23, 0) + dt.timedelta(minutes=minutes, seconds=seconds)
    clicks = [("a", at(0), None), ("a", at(0), "2"), ("a", at(0), "10"), ("a", at(30), "3"), ("a", at(59), None), ("a", at(89), "3"), ("a", at(119, 1), "1"), ("b", at(0), None), (None, at(0), "1"), ("b", None, "1")]
    rows = visits.page_visits(spark.createDataFrame(clicks, "uid string, click_time timestamp_ntz, pid string")).collect()
    assert sorted(tuple(r) for r in rows) == [
        ("a", at(0), at(89), 6, 3, "10", "3"),
        ("a", at(119, 1), at(119, 1), 1, 1, "1", "1"),
        ("b", at(0), at(0), 1, 0, None, None),
    ]


def test_clicks_are_moved_once_and_a_busy_user_is_spread_by_hour(spark, monkeypatch):
    start = dt.datetime(2023, 3, 1, 22, 10)
    clicks = [(u, start + dt.timedelta(minutes=i * i % 997), str(i % 7) if i % 5 else None) for u in ("a", "b", "c") for i in range(len(u) + ord(u) % 50)]
    clicks = spark.createDataFrame(clicks, "uid string, click_time timestamp_ntz, pid string").repartition(3)
    visited = visits.page_visits(clicks)
    rows = sorted(visited.collect(), key=lambda r: r[:2])
    plan = visited._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert plan.count("Exchange hashpartitioning(uid") == 1
    monkeypatch.setattr(visits, "_BUSY", 48)
    assert sorted(visits.page_visits(clicks).collect(), key=lambda r: r[:2]) == rows
    monkeypatch.setattr(visits, "_BUSY", 1)
    assert sorted(visits.page_visits(clicks).collect(), key=lambda r: r[:2]) == rows and len(rows) > 9


def test_tasks_hold_few_clicks_however_many_there_are(spark, monkeypatch):
    monkeypatch.setattr(visits, "_PER_TASK", 10)
    at = dt.datetime(2023, 3, 1)
    clicks = spark.createDataFrame([(str(i % 150), at, p) for i in range(300) for p in ("1", None)], "uid string, click_time timestamp_ntz, pid string")
    visited = visits.page_visits(clicks)
    assert {tuple(r) for r in visited.collect()} == {(str(i), at, at, 4, 1, "1", "1") for i in range(150)}
    plan = visited._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    assert re.search(r"Exchange hashpartitioning\(uid#\d+, 60\)", plan)
    # A set of pages for each visit would make Spark hold and sort all clicks once more.
    assert "collect_set" not in plan and plan.count(" Sort [") == 2
    assert visits.page_visits(clicks.limit(0)).count() == 0
