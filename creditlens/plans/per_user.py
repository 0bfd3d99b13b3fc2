"""Per-user totals and the two per-user lists.

All work here is ``groupBy('uid')`` aggregation. Spark aggregates partially
inside each map task before the shuffle, so an account holding a large share
of the rows contributes one partial row per task, not a skewed partition.
Both lists aggregate each table first and join the totals afterwards: joining
raw rows first would multiply one side's sums by the other side's row count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import day_label, line_amount


def user_loan_totals(loans: DataFrame) -> DataFrame:
    """Number of loans and total loan amount per uid of the loans table."""
    return loans.groupBy("uid").agg(
        F.count(F.lit(1)).alias("n_loans"),
        F.sum("loan_amount").alias("loan_amount_sum"),
    ).select("uid", "n_loans", "loan_amount_sum")


def user_discount_totals(purchases: DataFrame) -> DataFrame:
    """Total discount per uid; null when every discount of the uid is null."""
    return purchases.groupBy("uid").agg(F.sum("discount").alias("discount_sum"))


def user_spend_totals(purchases: DataFrame) -> DataFrame:
    """Gross spend ``sum(price * qty)`` per uid, every quantity included."""
    return purchases.groupBy("uid").agg(F.sum(line_amount()).alias("price_sum"))


def borrower_count(loans: DataFrame) -> DataFrame:
    """Exact number of distinct borrowers; one row, 0 on an empty table."""
    return loans.agg(F.count_distinct("uid").alias("n_user"))


def monthly_loan_totals(loans: DataFrame) -> DataFrame:
    """Loan total per uid and calendar month ``yyyy-MM`` of timed loans."""
    return (
        loans.where(F.col("loan_time").isNotNull())
        .withColumn("month", F.substring(day_label("loan_time"), 1, 7))
        .groupBy("uid", "month")
        .agg(F.sum("loan_amount").alias("loan_sum"))
    )


def borrowers_outspending_loans(purchases: DataFrame, loans: DataFrame, min_loan=20) -> DataFrame:
    """Users whose loans total more than ``min_loan`` and whose gross spend exceeds that total.

    No quantity filter and no join to users; both tests are strict.
    """
    loan_totals = loans.groupBy("uid").agg(F.sum("loan_amount").alias("loan_amount_sum"))
    big = loan_totals.where(F.col("loan_amount_sum") > F.lit(min_loan))
    return (
        user_spend_totals(purchases)
        .join(big, "uid")
        .where(F.col("price_sum") > F.col("loan_amount_sum"))
        .select("uid", "price_sum", "loan_amount_sum")
    )


def zero_discount_zero_loan_users(purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Users present in both tables whose discounts total 0 and whose loans total 0.

    A user with no loans row is not listed (the by-segment count of users who
    never borrow is :func:`creditlens.plans.segments.no_discount_no_loan_by_age_sex`).
    """
    discounts = user_discount_totals(purchases).where(F.col("discount_sum") == 0)
    loan_totals = (
        loans.groupBy("uid").agg(F.sum("loan_amount").alias("loan_amount_sum")).where(F.col("loan_amount_sum") == 0)
    )
    return discounts.join(loan_totals, "uid").select("uid", "discount_sum", "loan_amount_sum")


# Ledger month text: four-digit year, an optional '-' or '/', two-digit month.
LEDGER_MONTH = r"^([0-9]{4})[-/]?([0-9]{2})$"


def ledger_month(text) -> Column:
    """Ledger month text ('2023-09', '2023/09', '202309', padded) as 'yyyy-MM'; null otherwise."""
    t = F.btrim(F.col(text) if isinstance(text, str) else text, F.lit(" \t\r\n"))
    ok = t.rlike(LEDGER_MONTH) & F.regexp_extract(t, LEDGER_MONTH, 2).cast("int").between(1, 12)
    return F.when(ok, F.concat(F.regexp_extract(t, LEDGER_MONTH, 1), F.lit("-"), F.regexp_extract(t, LEDGER_MONTH, 2)))


def ledger_month_totals(loan_sums: DataFrame) -> DataFrame:
    """Ledger rows and their total per uid and normalised month.

    Every ledger row counts (repeated rows too); a month text that is not a
    month gives a null month, its own group; null amounts add nothing.
    """
    return (
        loan_sums.withColumn("month", ledger_month("month"))
        .groupBy("uid", "month")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.sum("loan_sum").alias("loan_sum"))
    )


def per_user_lists(purchases: DataFrame, loans: DataFrame, min_loan=20) -> DataFrame:
    """Both per-user lists in the per-user table layout, from one pass over each table.

    ``uid, price_sum, loan_amount_sum``: users whose loans exceed ``min_loan``
    and whose spend exceeds their loans (``price_sum`` is the spend), and users
    whose discounts and loans both total zero (``price_sum`` holds the discount
    total). One aggregate per table feeds both lists; a uid cannot be in both.
    """
    spend = purchases.groupBy("uid").agg(
        F.sum(line_amount()).alias("spend"), F.sum("discount").alias("discount_sum")
    )
    loan_totals = loans.groupBy("uid").agg(F.sum("loan_amount").alias("loan_amount_sum"))
    both = spend.join(loan_totals, "uid")
    outspending = (F.col("loan_amount_sum") > F.lit(min_loan)) & (F.col("spend") > F.col("loan_amount_sum"))
    zero = (F.col("discount_sum") == 0) & (F.col("loan_amount_sum") == 0)
    return both.where(outspending | zero).select(
        "uid",
        F.when(outspending, F.col("spend")).otherwise(F.col("discount_sum")).cast("decimal(38,10)").alias("price_sum"),
        "loan_amount_sum",
    )
