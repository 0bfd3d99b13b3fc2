"""Customer segments of similar spending, borrowing and browsing."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.session import stored

POINT = ("spend_log", "loan_log", "click_log")


def customer_totals(users: DataFrame, purchases: DataFrame, loans: DataFrame, clicks: DataFrame) -> DataFrame:
    """All-time spend, loans and clicks of every account, 0 where there are none, and their logarithms."""
    spend = purchases.where("qty > 0").groupBy("uid").agg(F.sum(F.col("price") * F.col("qty")).alias("spend"))
    borrowed = loans.groupBy("uid").agg(F.sum("loan_amount").alias("loan_amount"))
    visits = clicks.groupBy("uid").agg(F.count("*").alias("clicks"))
    totals = users.select("uid").distinct()
    for df in (spend, borrowed, visits):
        totals = totals.join(df, "uid", "left")
    amounts = {"spend": "decimal(38,10)", "loan_amount": "decimal(30,10)", "clicks": "long"}
    totals = totals.select("uid", *(F.coalesce(n, F.lit(0)).cast(t).alias(n) for n, t in amounts.items()))
    log = lambda c: F.log1p(F.greatest(F.col(c).cast("double"), F.lit(0.0)))
    return totals.select("*", *(log(c).alias(p) for c, p in zip(amounts, POINT)))


def _distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _seeded_centres(points: np.ndarray, k: int, starts: int, rounds: int = 100) -> np.ndarray:
    """The best centres of several seeded starts over points in memory."""
    random = np.random.default_rng(7)
    best, least = points[:k], np.inf
    for _ in range(starts):
        centres = points[random.integers(len(points))][None]
        while len(centres) < k:  # Far points are likelier to become the next centre.
            far = _distances(points, centres).min(axis=1)
            centres = np.vstack([centres, points[random.choice(len(points), p=far / far.sum())]])
        for _ in range(rounds):
            own = _distances(points, centres).argmin(axis=1)
            sizes = np.bincount(own, minlength=k)
            moved = np.stack([np.bincount(own, p, k) for p in points.T], axis=1) / np.maximum(sizes, 1)[:, None]
            moved = np.where(sizes[:, None] > 0, moved, centres)
            if np.allclose(moved, centres, atol=1e-9):
                break
            centres = moved
        error = _distances(points, centres).min(axis=1).sum()
        if error < least:
            best, least = centres, error
    return best


def _nearest(centres: np.ndarray) -> Column:
    """Number of the nearest centre, from 0; the lower one of two equally near."""
    distance = lambda centre: sum(((F.col(p) - float(x)) ** 2 for p, x in zip(POINT, centre)), F.lit(0.0))
    near = [F.struct(distance(c).alias("distance"), F.lit(i).alias("centre")) for i, c in enumerate(centres)]
    return (F.least(*near) if len(near) > 1 else near[0])["centre"]


def customer_segments(
    users: DataFrame, purchases: DataFrame, loans: DataFrame, clicks: DataFrame, k: int = 5, sample: int = 20_000, starts: int = 40
) -> DataFrame:
    """Split the accounts into ``k`` segments around centres in logarithms of spend, loans and clicks.

    Good centres come from many starts over a sample of at most ``sample``
    accounts; all accounts then refine them until they rest. Segments are
    numbered from 1 by falling mean logarithm of the loans. With fewer than
    ``k`` different points, each is a segment of its own.
    """
    totals = stored(customer_totals(users, purchases, loans, clicks), "customer-totals")
    chosen = totals.orderBy(F.xxhash64("uid")).select(*POINT).limit(sample)
    points = np.array(chosen.collect(), float).reshape(-1, len(POINT))
    if len(np.unique(points, axis=0)) <= k:  # Few different points, at least in the sample.
        points = np.array(totals.select(*POINT).distinct().limit(k).collect(), float).reshape(-1, len(POINT))
    if not len(points):
        return totals.select("uid", "spend", "loan_amount", "clicks", F.lit(None).cast("int").alias("segment"))
    centres = _seeded_centres(points, k, starts) if len(points) > k else points
    for _ in range(50):
        found = totals.groupBy(_nearest(centres).alias("centre")).agg(*map(F.avg, POINT)).collect()
        moved = centres.copy()
        for row in found:
            moved[row.centre] = row[1:]
        rest = np.abs(moved - centres).max() < 1e-6
        centres = moved
        if rest:
            break
    centres = centres[np.argsort(-centres[:, 1], kind="stable")]
    return totals.select("uid", "spend", "loan_amount", "clicks", (_nearest(centres) + 1).alias("segment"))
