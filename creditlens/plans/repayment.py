"""Repayment of loans in equal monthly instalments, without interest.

A loan is repaid in ``plannum`` instalments from the month after it was taken.
Each is the amount divided by their number, cut to ten decimals; the last one
also takes the remainder. Instalments aren't listed loan by loan: a loan changes
what its user owes each month when it starts and when it ends, and running sums
of the changes give every month between.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_INSTALMENTS = 360
_AMOUNT = "decimal(30,10)"  # Sums are cast back to it at once: with 38 digits, adding would cost decimals.


def is_repayable(loans: DataFrame) -> Column:
    """Whether a loan has a time, an amount and a plan to be repaid by."""
    plan = F.col("plannum").between(1, MAX_INSTALMENTS)
    return F.coalesce(F.col("loan_time").isNotNull() & (F.col("loan_amount") > 0) & plan, F.lit(False))


def _month(time: Column) -> Column:
    """Months since year 0."""
    return F.year(time) * 12 + F.month(time) - 1


def _first_day(month: Column) -> Column:
    return F.make_date(F.floor(month / 12).cast("int"), (F.pmod(month, F.lit(12)) + 1).cast("int"), F.lit(1))


def debt_spans(loans: DataFrame) -> DataFrame:
    """Spans of months in which nothing changes for a user but the debt, which falls by ``due`` each month.

    ``month`` is a span's first month (since year 0) and ``months`` its length.
    ``extra`` is due in the first month only, ``n_due`` instalments in each.
    ``debt`` is what is owed after the first month. Users' spans have no gaps.
    """
    month, n = _month(F.col("loan_time")), F.col("plannum")
    amount = F.col("loan_amount")
    remainder = amount % (n.cast("decimal(3,0)") * F.lit("0.0000000001").cast("decimal(10,10)"))
    each = ((amount - remainder) / n).cast("decimal(20,10)")
    zero = F.lit(0).cast("decimal(20,10)")

    def change(at: Column, taken: Column = zero, due: Column = zero, extra: Column = zero, count: int = 0) -> Column:
        return F.struct(at.alias("month"), taken.alias("taken"), due.alias("due"), extra.alias("extra"), F.lit(count).alias("n_due"))

    changes = loans.where(is_repayable(loans)).select(
        "uid",
        F.inline(
            F.array(
                change(month, taken=amount),
                change(month + 1, due=each, count=1),
                change(month + n, extra=remainder.cast("decimal(20,10)")),
                change(month + n + 1, due=-each, count=-1),
            )
        ),
    )
    sums = changes.groupBy("uid", "month").agg(*(F.sum(c).cast(_AMOUNT).alias(c) for c in ("taken", "due", "extra")), F.sum("n_due").alias("n_due"))
    by_month = Window.partitionBy("uid").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    running = sums.select(
        "uid",
        "month",
        (F.coalesce(F.lead("month").over(by_month), F.col("month") + 1) - F.col("month")).alias("months"),
        F.sum("taken").over(so_far).cast(_AMOUNT).alias("taken"),
        F.sum("due").over(so_far).cast(_AMOUNT).alias("due"),
        F.sum("extra").over(so_far).cast(_AMOUNT).alias("extra_so_far"),
        "extra",
        F.sum("n_due").over(so_far).alias("n_due"),
    )
    # Instalments of earlier spans, and of this span's first month.
    in_span = (F.col("due") * F.col("months").cast("decimal(5,0)")).cast(_AMOUNT)
    paid = F.sum(in_span).over(so_far).cast(_AMOUNT) - in_span + F.col("due") + F.col("extra_so_far")
    return running.select("uid", "month", "months", "n_due", "due", "extra", (F.col("taken") - paid).cast(_AMOUNT).alias("debt"))


def repayment_schedule(loans: DataFrame) -> DataFrame:
    """Per user and month with an instalment: how many are due, their sum, and what is owed afterwards."""
    spans = debt_spans(loans).where("n_due > 0")
    months = spans.select("*", F.explode(F.sequence(F.lit(0), F.col("months") - 1)).alias("later"))
    first = F.col("later") == 0
    return months.select(
        "uid",
        _first_day(F.col("month") + F.col("later")).alias("due_month"),
        "n_due",
        (F.col("due") + F.when(first, F.col("extra")).otherwise(F.lit(0))).cast(_AMOUNT).alias("due_amount"),
        (F.col("debt") - F.col("due") * F.col("later").cast("decimal(5,0)")).cast(_AMOUNT).alias("outstanding"),
    )


def credit_limit_review(users: DataFrame, loans: DataFrame) -> DataFrame:
    """Per account: its highest debt, when it is first reached, and the months in which the debt exceeds the limit.

    The limit is the largest of the account's rows. Without loans the debt is 0.
    Inside a span the debt only falls, so its peak is in the first month, and
    the months above a limit are the first ones.
    """
    limits = users.groupBy("uid").agg(F.max("limit_amt").alias("limit_amt"))
    debts = debt_spans(loans).join(limits, "uid")
    bound = F.greatest(F.col("limit_amt"), F.lit(0).cast("decimal(20,10)"))
    above = F.col("debt") - bound
    falling = F.when(F.col("due") > 0, F.ceil(above / F.col("due"))).otherwise(F.col("months"))
    over = F.when(above > 0, F.least(F.col("months").cast("long"), falling.cast("long"))).otherwise(F.lit(0))
    peaks = debts.groupBy("uid").agg(
        F.max("debt").alias("peak_debt"),
        F.max(F.struct("debt", (-F.col("month")).alias("before"))).alias("peak"),
        F.sum(over).alias("months_over"),
    )
    return limits.join(peaks, "uid", "left").select(
        "uid",
        "limit_amt",
        F.coalesce("peak_debt", F.lit(0)).cast(_AMOUNT).alias("peak_debt"),
        _first_day(-F.col("peak.before")).alias("peak_month"),
        F.when(F.col("limit_amt").isNotNull(), F.coalesce("months_over", F.lit(0))).cast("long").alias("months_over"),
    )
