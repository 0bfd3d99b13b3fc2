"""Hand-worked results on the small edge-case data set."""

import datetime as dt
from decimal import Decimal as D

import pytest

from creditlens.plans import activation, dashboard, per_user, segments, timeseries
from tests.fixtures import frames


@pytest.fixture(scope="module")
def data(spark):
    return frames(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((x is None, str(x)) for x in r))


def d(m, day):
    return dt.date(2020, m, day)


def test_borrowers_outspending_loans(data):
    users, purchases, loans = data
    assert rows(per_user.borrowers_outspending_loans(purchases, loans)) == [("u1", D(28), D(25)), ("u9", D(27), D(25))]
    assert rows(per_user.borrowers_outspending_loans(purchases, loans, min_loan=2000)) == []


def test_zero_discount_zero_loan_users(data):
    users, purchases, loans = data
    assert rows(per_user.zero_discount_zero_loan_users(purchases, loans)) == [("u3", D(0), D(0))]


def test_loan_stats_by_age_sex(data):
    users, _, loans = data
    got = rows(segments.loan_stats_by_age_sex(users, loans))
    assert got == [
        (20, "01", 12.5, D(15), D(10)),
        (20, "02", 20.0, D(20), D(20)),
        (30, "01", 15.0, D(30), D(0)),
        (40, None, 21.0, D(21), D(21)),
    ]


def test_borrowers_after_activation(data):
    users, _, loans = data
    plain = [tuple(r) for r in activation.borrowers_after_activation(users, loans).collect()]
    assert plain == [("3day", 2), ("7day", 3), ("1month", 3), ("2month", 4), ("3month", 4)]
    snapped = [tuple(r) for r in activation.borrowers_after_activation(users, loans, snap_month_end=True).collect()]
    assert snapped == [("3day", 2), ("7day", 3), ("1month", 4), ("2month", 4), ("3month", 4)]
    empty = [tuple(r) for r in activation.borrowers_after_activation(users, loans.limit(0)).collect()]
    assert empty == [("3day", 0), ("7day", 0), ("1month", 0), ("2month", 0), ("3month", 0)]


def test_no_discount_no_loan_by_age_sex(data):
    users, purchases, loans = data
    assert rows(segments.no_discount_no_loan_by_age_sex(users, purchases, loans)) == [(30, "01", 1), (30, "02", 1)]


def test_daily_spend(data):
    users, purchases, _ = data
    assert rows(timeseries.daily_spend_by_age(users, purchases)) == [(20, d(4, 1), D(80)), (30, d(4, 2), D("32.675"))]
    assert rows(timeseries.daily_spend_by_age_category(users, purchases)) == [
        (20, d(4, 1), "a", D(80)),
        (30, d(4, 2), "a", D("2.675")),
        (30, d(4, 2), "b", D(30)),
    ]


def test_loans_by_sex(data):
    users, _, loans = data
    assert [tuple(r) for r in timeseries.daily_loans_by_sex(users, loans).collect()] == [
        ("01", d(2, 3), D(15)),
        ("01", d(2, 9), D(10)),
        ("01", d(3, 1), D(0)),
        (None, d(3, 17), D(21)),
        ("02", d(3, 31), D(20)),
    ]
    assert [tuple(r) for r in timeseries.weekly_loans_by_sex(users, loans).collect()] == [
        ("01", d(2, 3), D(25)),
        ("01", d(2, 24), D(0)),
        (None, d(3, 16), D(21)),
        ("02", d(3, 30), D(20)),
    ]
    assert [tuple(r) for r in timeseries.monthly_loans_by_sex(users, loans).collect()] == [
        ("01", d(2, 1), D(25)),
        ("01", d(3, 1), D(0)),
        ("02", d(3, 1), D(20)),
        (None, d(3, 1), D(21)),
    ]
    assert [tuple(r) for r in timeseries.daily_loans_by_sex(users, loans, limit=2).collect()] == [
        ("01", d(2, 3), D(15)),
        ("01", d(2, 9), D(10)),
    ]


def test_loans_by_sex_day_label(data):
    users, _, loans = data
    assert rows(timeseries.loans_by_sex_day_label(users, loans)) == [
        ("01", "2020-02-03", D(15)),
        ("01", "2020-02-09", D(10)),
        ("01", "2020-03-01", D(0)),
        ("01", None, D(30)),
        ("02", "2020-03-31", D(20)),
        (None, "2020-03-17", D(21)),
    ]


def test_spend_series_gaps_and_rounding(data):
    users, purchases, _ = data
    series = dashboard.spend_series_by_age(timeseries.daily_spend_by_age(users, purchases))
    assert rows(series) == [
        (20, "2020-04-01", 1, "80.00"),
        (20, "2020-04-02", 2, "-"),
        (30, "2020-04-01", 1, "-"),
        (30, "2020-04-02", 2, "32.68"),
    ]


def test_charts(data):
    users, purchases, loans = data
    stats = segments.loan_stats_by_age_sex(users, loans, exact_mean=True)
    chart = rows(dashboard.loan_stat_chart(stats, ["avg"]))
    assert chart == [
        ("avg", 20, "01", "12.50"),
        ("avg", 20, "02", "20.00"),
        ("avg", 30, "01", "15.00"),
        ("avg", 30, "02", "-"),
        ("avg", 40, "01", "-"),
        ("avg", 40, "02", "-"),
    ]
    with pytest.raises(ValueError):
        dashboard.loan_stat_chart(stats, ["median"])
    counts = segments.no_discount_no_loan_by_age_sex(users, purchases, loans)
    assert rows(dashboard.no_loan_chart(counts)) == [(30, "01", "1"), (30, "02", "1")]


def test_user_totals(data):
    users, purchases, loans = data
    assert dict((r[0], r[1]) for r in per_user.user_discount_totals(purchases).collect())["u5"] is None
    spend = dict((r[0], r[1]) for r in per_user.user_spend_totals(purchases).collect())
    assert spend["u1"] == D(28) and spend["u6"] == D(0)
    assert [tuple(r) for r in per_user.borrower_count(loans).collect()] == [(6,)]
    assert [tuple(r) for r in per_user.borrower_count(loans.limit(0)).collect()] == [(0,)]
    days = rows(activation.days_to_first_loan(users, loans))
    assert days == [
        ("u1", d(1, 31), d(2, 3), 3),
        ("u2", d(2, 29), d(3, 31), 31),
        ("u3", d(3, 10), d(3, 1), -9),
        ("u6", d(3, 10), d(3, 17), 7),
    ]


def test_per_user_lists_is_the_union_of_both_lists(data):
    _, purchases, loans = data
    assert rows(per_user.per_user_lists(purchases, loans)) == [
        ("u1", D(28), D(25)),
        ("u3", D(0), D(0)),
        ("u9", D(27), D(25)),
    ]
