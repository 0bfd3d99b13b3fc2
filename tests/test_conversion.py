"""Click-to-loan conversion against a brute-force pairing of every click with every loan."""

import datetime as dt
import random
from decimal import Decimal

from creditlens import schemas
from creditlens.plans.conversion import click_to_loan_conversion


def brute_force(clicks, loans, days=7):
    visitors, converted = {}, {}
    for uid, t, pid, _ in clicks:
        if uid is None or pid is None or t is None:
            continue
        visitors.setdefault(pid, set()).add(uid)
        for luid, lt, _, _ in loans:
            if luid == uid and lt is not None and t <= lt <= t + dt.timedelta(days=days):
                converted.setdefault(pid, set()).add(uid)
    return {
        pid: (len(v), len(converted.get(pid, ())), len(converted.get(pid, ())) / len(v)) for pid, v in visitors.items()
    }


def test_boundaries_and_random_rows(spark):
    base = dt.datetime(2023, 3, 10, 12, 0, 0)
    week = dt.timedelta(days=7)
    second = dt.timedelta(seconds=1)
    # Made-up rows: loans exactly 7 days after, 7 days and a second after, at the click, and before it.
    clicks = [
        ("a", base, "1", None),
        ("b", base, "1", None),
        ("c", base, "2", None),
        ("d", base, "2", None),
        ("e", None, "2", None),
        ("f", base, None, None),
        ("a", base, "1", None),
    ]
    loans = [
        ("a", base + week, None, None),
        ("b", base + week + second, None, None),
        ("c", base, None, None),
        ("d", base - second, None, None),
        ("e", base, None, None),
    ]
    rng = random.Random(7)
    for i in range(300):
        uid = f"r{rng.randrange(15)}"
        clicks.append((uid, base + dt.timedelta(minutes=rng.randrange(60 * 24 * 20)), str(rng.randrange(1, 4)), None))
    for i in range(60):
        uid = f"r{rng.randrange(15)}"
        loans.append((uid, base + dt.timedelta(minutes=rng.randrange(60 * 24 * 30)), None, None))
    click_df = spark.createDataFrame(clicks, schemas.CLICKS)
    loan_df = spark.createDataFrame([(u, t, Decimal(1), 1) for u, t, _, _ in loans], schemas.LOANS)
    got = {r.pid: (r.n_clickers, r.n_converted, r.conversion) for r in click_to_loan_conversion(click_df, loan_df).collect()}
    assert got == brute_force(clicks, loans)
    assert got["1"][1] >= 1 and "None" not in got
