"""Spend and loan totals by segment and calendar bucket, for the dashboard.

Facts are first summed per (uid, bucket[, category]); that pre-aggregate meets
the users table, and a second aggregate rolls it up by segment. The capped
forms order by bucket, then segment, nulls last, and keep the first rows; Spark
runs this as a distributed top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditlens.functions.columns import day_label, line_amount, period_start
from creditlens.operators.relational import earliest_rows, join_users

# A sum of loan amounts keeps the type of a single sum of decimal(20,10); the
# second, per-segment sum would otherwise widen it to decimal(38,10).
LOAN_TOTAL = DecimalType(30, 10)


def _spend_by(users: DataFrame, purchases: DataFrame, keys: list[str]) -> DataFrame:
    per_user = (
        purchases.where(F.col("qty") > 0)
        .groupBy("uid", *keys)
        .agg(F.sum(line_amount()).alias("amount"))
    )
    return join_users(per_user, users, ["age"]).groupBy("age", *keys).agg(F.sum("amount").alias("total_price"))


def daily_spend_by_age(users: DataFrame, purchases: DataFrame, limit: int | None = 200) -> DataFrame:
    """Gross spend per (age, purchase day), earliest ``limit`` groups first."""
    out = _spend_by(users, purchases, ["buy_time"]).select("age", "buy_time", "total_price")
    return earliest_rows(out, ["buy_time", "age"], limit)


def daily_spend_by_age_category(users: DataFrame, purchases: DataFrame, limit: int | None = None) -> DataFrame:
    """Gross spend per (age, purchase day, category); every group unless ``limit`` is set."""
    out = _spend_by(users, purchases, ["buy_time", "cate_id"]).select("age", "buy_time", "cate_id", "total_price")
    return out if limit is None else earliest_rows(out, ["buy_time", "age", "cate_id"], limit)


def loans_by_sex(users: DataFrame, loans: DataFrame, grain: str = "day", limit: int | None = 100) -> DataFrame:
    """Loan total per (sex, bucket start) for timed loans; ``grain`` is day, week or month.

    Weeks start on Monday. The bucket column keeps the name ``loan_time`` and
    holds the bucket's first day as a date.
    """
    bucket = period_start("loan_time", grain)
    per_user = (
        loans.where(F.col("loan_time").isNotNull())
        .groupBy("uid", bucket.alias("bucket"))
        .agg(F.sum("loan_amount").alias("amount"))
    )
    out = (
        join_users(per_user, users, ["sex"])
        .groupBy("sex", "bucket")
        .agg(F.sum("amount").cast(LOAN_TOTAL).alias("loan_amount"))
        .select("sex", F.col("bucket").alias("loan_time"), "loan_amount")
    )
    return earliest_rows(out, ["loan_time", "sex"], limit)


def daily_loans_by_sex(users: DataFrame, loans: DataFrame, limit: int | None = 100) -> DataFrame:
    return loans_by_sex(users, loans, "day", limit)


def weekly_loans_by_sex(users: DataFrame, loans: DataFrame, limit: int | None = 100) -> DataFrame:
    return loans_by_sex(users, loans, "week", limit)


def monthly_loans_by_sex(users: DataFrame, loans: DataFrame, limit: int | None = 100) -> DataFrame:
    return loans_by_sex(users, loans, "month", limit)


def loans_by_sex_day_label(users: DataFrame, loans: DataFrame, limit: int | None = None) -> DataFrame:
    """Loan total per (sex, ``yyyy-MM-dd`` day label); untimed loans form a null-label group."""
    per_user = loans.groupBy("uid", day_label("loan_time").alias("loan_day")).agg(
        F.sum("loan_amount").alias("amount")
    )
    out = join_users(per_user, users, ["sex"]).groupBy("sex", "loan_day").agg(
        F.sum("amount").cast(LOAN_TOTAL).alias("loan_amount")
    )
    return out if limit is None else earliest_rows(out, ["loan_day", "sex"], limit)
