"""How soon activated accounts borrow.

Only the earliest loan day of each account matters: a loan on or before a
deadline exists exactly when the first loan day is on or before it. So loans
shrink to one row per uid (partial aggregation absorbs hot accounts), join the
users once, and every horizon is evaluated in the same pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import days_between, months_after, to_day

# Horizon labels in report order, with (unit, amount).
HORIZONS = (
    ("3day", "day", 3),
    ("7day", "day", 7),
    ("1month", "month", 1),
    ("2month", "month", 2),
    ("3month", "month", 3),
)


def first_loan_days(loans: DataFrame) -> DataFrame:
    """Earliest calendar day of a timed loan per uid."""
    return (
        loans.where(F.col("loan_time").isNotNull())
        .groupBy("uid")
        .agg(F.min(to_day("loan_time")).alias("first_loan_day"))
    )


def _deadline(unit: str, amount: int, snap_month_end: bool):
    if unit == "day":
        return F.date_add(F.col("active_date"), amount)
    return months_after("active_date", amount, snap_month_end)


def borrowers_after_activation(users: DataFrame, loans: DataFrame, snap_month_end: bool = False) -> DataFrame:
    """Distinct users with a loan on or before each horizon after activation.

    Five rows in horizon order, zeros included. No lower bound: loans before
    activation count. A uid with several users rows counts once when any of its
    rows qualifies.
    """
    activated = users.where(F.col("active_date").isNotNull() & F.col("uid").isNotNull()).select("uid", "active_date")
    pairs = activated.join(first_loan_days(loans), "uid")
    flags = [
        F.max((F.col("first_loan_day") <= _deadline(unit, n, snap_month_end)).cast("int")).alias(f"h{i}")
        for i, (_, unit, n) in enumerate(HORIZONS)
    ]
    per_user = pairs.groupBy("uid").agg(*flags)
    totals = per_user.agg(*[F.coalesce(F.sum(f"h{i}"), F.lit(0)).cast("bigint").alias(f"h{i}") for i in range(len(HORIZONS))])
    stack = ", ".join(f"'{label}', h{i}" for i, (label, _, _) in enumerate(HORIZONS))
    return totals.select(F.expr(f"stack({len(HORIZONS)}, {stack}) as (after, n_user)"))


def days_to_first_loan(users: DataFrame, loans: DataFrame) -> DataFrame:
    """Days from activation to the first loan, per distinct (uid, active_date)."""
    activated = users.where(F.col("active_date").isNotNull()).select("uid", "active_date").distinct()
    return (
        activated.join(first_loan_days(loans), "uid")
        .select("uid", "active_date", "first_loan_day", days_between("first_loan_day", "active_date").alias("days"))
    )
