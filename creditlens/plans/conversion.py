"""Click-to-loan conversion: which page visitors borrow soon after a visit.

A visitor of a page converts when one of their loans falls within ``days``
after one of their clicks on that page (click time <= loan time <= click time
+ ``days``). Matching every click with every loan of the same account would
emit all pairs of an account -- quadratic for a very active one. Instead the
clicks shrink to one row per (account, page, day) with the day's first and
last click, and each loan looks at the ``days + 1`` calendar days that can hold
a qualifying click: an equi-join on (account, day). Every click on the days
strictly between the loan's day and ``days`` days before qualifies; on the
loan's own day the first click must not be later than the loan, and on the
earliest day the last click must not be earlier than the loan minus ``days``.
The left join from the per-day clicks emits one row per visitor-page-day plus
at most ``(days + 1) x pages`` rows per loan, and scans each table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def click_to_loan_conversion(clicks: DataFrame, loans: DataFrame, days: int = 7) -> DataFrame:
    """Per page: visitors, visitors with a loan within ``days`` after a click, and their share."""
    visits = clicks.where(F.col("uid").isNotNull() & F.col("pid").isNotNull() & F.col("click_time").isNotNull())
    per_day = visits.groupBy("uid", "pid", F.to_date("click_time").alias("day")).agg(
        F.min("click_time").alias("first_click"), F.max("click_time").alias("last_click")
    )
    borrowed = (
        loans.where(F.col("uid").isNotNull() & F.col("loan_time").isNotNull())
        .groupBy("uid", F.to_date("loan_time").alias("loan_day"))
        .agg(F.min("loan_time").alias("first_loan"), F.max("loan_time").alias("last_loan"))
        .withColumn("back", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .withColumn("day", F.date_sub("loan_day", F.col("back")))
    )
    window_start = F.col("first_loan") - F.expr(f"INTERVAL {days} DAYS")
    qualifies = (
        F.when(F.col("back") == 0, F.col("first_click") <= F.col("last_loan"))
        .when(F.col("back") == days, F.col("last_click") >= window_start)
        .otherwise(F.lit(True))
    )
    # Each visitor-page-day meets the loans that can reach back to it; a
    # left join keeps visitors without loans, so one pass over the per-day
    # clicks gives both counts.
    hits = per_day.join(borrowed, ["uid", "day"], "left").select(
        "uid", "pid", (F.col("last_loan").isNotNull() & qualifies).cast("int").alias("hit")
    )
    per_visitor = hits.groupBy("uid", "pid").agg(F.max("hit").alias("hit"))
    return (
        per_visitor.groupBy("pid")
        .agg(F.count(F.lit(1)).alias("n_clickers"), F.sum("hit").cast("bigint").alias("n_converted"))
        .withColumn("conversion", F.col("n_converted").cast("double") / F.col("n_clickers"))
    )
