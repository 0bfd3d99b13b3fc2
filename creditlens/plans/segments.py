"""Analyses by user segment: age band, sex and product category.

Facts are aggregated per uid (and per bucket) before they meet the users
table, so the join sees at most one row per account and bucket however active
an account is; the pre-aggregated sums distribute over every matching users
row exactly as joining the raw rows would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from creditlens.functions.columns import line_amount
from creditlens.operators.relational import exclude_users, join_users


def _positive_spend(purchases: DataFrame) -> DataFrame:
    return purchases.where(F.col("qty") > 0)


def spend_by_category(purchases: DataFrame) -> DataFrame:
    """Row count and gross spend per category over lines with a positive quantity."""
    return (
        _positive_spend(purchases)
        .groupBy("cate_id")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(line_amount()).alias("total_price"))
    )


def spend_by_age(users: DataFrame, purchases: DataFrame) -> DataFrame:
    """Gross spend per age band over lines with a positive quantity."""
    per_user = _positive_spend(purchases).groupBy("uid").agg(F.sum(line_amount()).alias("amount"))
    return join_users(per_user, users, ["age"]).groupBy("age").agg(F.sum("amount").alias("total_price"))


def _loan_parts(loans: DataFrame) -> DataFrame:
    return loans.groupBy("uid").agg(
        F.sum("loan_amount").alias("s"),
        F.count(F.lit(1)).alias("n"),
        F.max("loan_amount").alias("hi"),
        F.min("loan_amount").alias("lo"),
    )


def loan_stats_by_age_sex(users: DataFrame, loans: DataFrame, exact_mean: bool = False) -> DataFrame:
    """Average, largest and smallest loan per (age, sex), counted per loan.

    The mean is ``sum / count`` over the loan-user pairs. By default it is a
    double; ``exact_mean=True`` returns the decimal mean rounded half up to ten
    decimals, as the tagged result table stores it.
    """
    grouped = join_users(_loan_parts(loans), users, ["age", "sex"]).groupBy("age", "sex").agg(
        F.sum("s").alias("s"),
        F.sum("n").alias("n"),
        F.max("hi").alias("max_value"),
        F.min("lo").alias("min_value"),
    )
    if exact_mean:
        mean = (F.col("s") / F.col("n").cast(DecimalType(20, 0))).cast(DecimalType(20, 10))
    else:
        mean = F.col("s").cast("double") / F.col("n")
    return grouped.select("age", "sex", mean.alias("avg_value"), "max_value", "min_value")


def no_discount_no_loan_by_age_sex(users: DataFrame, purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Users rows per (age, sex) with no discounted purchase and no positive loan.

    Users without any activity qualify. Each repeated users row counts.
    """
    discounted = purchases.where(F.col("discount") > 0)
    borrowed = loans.where(F.col("loan_amount") > 0)
    qualifying = exclude_users(users.where(F.col("uid").isNotNull()), discounted, borrowed)
    return qualifying.groupBy("age", "sex").agg(F.count(F.lit(1)).alias("count_value"))


def plannum_mix_by_age(users: DataFrame, loans: DataFrame) -> DataFrame:
    """Loans and loan total per (age band, instalment count), over loan-user pairs.

    Shows how repayment plans (1, 3, 6, 12, 24 instalments) spread across age
    bands. A null age or plannum forms its own group.
    """
    per_user = loans.groupBy("uid", "plannum").agg(
        F.count(F.lit(1)).alias("n"), F.sum("loan_amount").alias("s")
    )
    return (
        join_users(per_user, users, ["age"])
        .groupBy("age", "plannum")
        .agg(F.sum("n").alias("n_loans"), F.sum("s").cast(DecimalType(30, 10)).alias("loan_amount_sum"))
    )
