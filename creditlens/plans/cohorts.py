"""Who comes back: borrowers by month of their first loan, active users, and buyers who start with a discount."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def borrower_cohorts(loans: DataFrame) -> DataFrame:
    """Per month of first loan and later month: how many of those borrowers took a loan, and how much.

    Loans are summed per user and month before anything else, so a user is at
    most one row for each month.
    """
    month = F.trunc("loan_time", "month")
    monthly = loans.where(F.col("loan_time").isNotNull()).groupBy("uid", month.alias("month")).agg(F.sum("loan_amount").alias("amount"))
    first = F.min("month").over(Window.partitionBy("uid")).alias("cohort_month")
    months = monthly.select(first, "month", "amount").groupBy("cohort_month", "month").agg(
        F.count("*").alias("n_borrowers"), F.sum("amount").cast("decimal(30,10)").alias("loan_amount")
    )
    # All of a cohort borrow in its first month; only the grown totals of few months are left here.
    size = F.max("n_borrowers").over(Window.partitionBy("cohort_month"))
    return months.select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        size.alias("cohort_size"),
        "n_borrowers",
        (F.col("n_borrowers") / size).alias("share"),
        "loan_amount",
    )


def _distinct_in_window(activity: DataFrame, days: int) -> DataFrame:
    """``(day, change)``: how the number of users active in the last ``days`` days changes from day to day.

    A user counts from an active day until ``days`` days later, unless active again before.
    """
    following = F.lead("day").over(Window.partitionBy("uid").orderBy("day"))
    until = F.date_add("day", days)
    spans = activity.select("day", F.least(until, F.coalesce(following, until)).alias("until"))
    changes = spans.select(F.inline(F.array(F.struct("day", F.lit(1).alias("change")), F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))))
    return changes.groupBy("day").agg(F.sum("change").alias("change"))


def active_accounts(clicks: DataFrame, purchases: DataFrame, loans: DataFrame) -> DataFrame:
    """Per calendar date: exact numbers of users active on it and in the 7 and 30 days that end with it.

    Activity is a click, a purchase or a loan. Days without any are listed, too.
    """
    days = [
        df.select("uid", F.to_date(time).alias("day"))
        for df, time in ((clicks, "click_time"), (purchases, "buy_time"), (loans, "loan_time"))
    ]
    activity = days[0].unionAll(days[1]).unionAll(days[2]).where("uid IS NOT NULL AND day IS NOT NULL").distinct()
    names = {"active_day": 1, "active_week": 7, "active_month": 30}
    changes = None
    for name, length in names.items():
        one = _distinct_in_window(activity, length).withColumnRenamed("change", name)
        changes = one if changes is None else changes.unionByName(one, allowMissingColumns=True)
    # From here on there is one row for each date.
    span = activity.agg(F.min("day").alias("low"), F.max("day").alias("high")).where("low IS NOT NULL")
    calendar = span.select(F.explode(F.sequence("low", "high")).alias("day"))
    totals = changes.groupBy("day").agg(*(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names))
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    filled = calendar.join(totals, "day", "left")
    return filled.select("day", *(F.coalesce(F.sum(n).over(so_far), F.lit(0)).alias(n) for n in names))


def discount_repeat_buyers(purchases: DataFrame, days: int = 30) -> DataFrame:
    """Per category and kind of start: buyers, and how many of them buy there again within ``days`` days.

    A buyer starts in a category on the first day with a purchase there, at a
    discount if any line of that day has one. Starts too close to the end of
    the data to be followed are left out.
    """
    counted = purchases.where("qty > 0 AND buy_time IS NOT NULL AND cate_id IS NOT NULL")
    daily = counted.groupBy("uid", "cate_id", "buy_time").agg(F.max(F.coalesce(F.col("discount") > 0, F.lit(False))).alias("discounted"))
    in_category = Window.partitionBy("uid", "cate_id").orderBy("buy_time")
    starts = daily.select(
        "cate_id",
        "discounted",
        "buy_time",
        F.lead("buy_time").over(in_category).alias("next"),
        F.row_number().over(in_category).alias("nth"),
    ).where("nth = 1")
    returned = F.coalesce(F.col("next") <= F.date_add("buy_time", days), F.lit(False))
    followed = starts.where(F.col("buy_time") <= F.date_sub(counted.agg(F.max("buy_time")).scalar(), days))
    out = followed.groupBy("cate_id", "discounted").agg(F.count("*").alias("n_buyers"), F.count_if(returned).alias("n_returned"))
    return out.withColumn("return_rate", F.col("n_returned") / F.col("n_buyers"))


def spend_around_first_loan(purchases: DataFrame, loans: DataFrame, days: int = 30) -> DataFrame:
    """What borrowers spend on each of the ``days`` days before and after their first loan.

    Only days inside the span of the purchases can be observed, so the number
    of borrowers differs from day to day.
    """
    first = loans.where("loan_time IS NOT NULL AND loan_amount > 0").groupBy("uid").agg(F.to_date(F.min("loan_time")).alias("start"))
    counted = purchases.where("qty > 0 AND buy_time IS NOT NULL")
    daily = counted.groupBy("uid", "buy_time").agg(F.sum(F.col("price") * F.col("qty")).alias("spend"))
    bought = (
        daily.join(first, "uid")
        .groupBy(F.date_diff("buy_time", "start").alias("days_after"))
        .agg(F.count("*").alias("n_buyers"), F.sum("spend").alias("spend"))
    )
    # Borrowers by day of their first loan: one row for each date.
    starts = first.groupBy("start").agg(F.count("*").alias("n"))
    axis = F.explode(F.sequence(F.lit(-days), F.lit(days))).alias("days_after")
    low, high = (counted.agg(edge("buy_time")).scalar() for edge in (F.min, F.max))
    observed = (
        starts.select("n", "start", axis)
        .where(F.date_add("start", F.col("days_after")).between(low, high))
        .groupBy("days_after")
        .agg(F.sum("n").alias("n_borrowers"))
    )
    every_day = purchases.sparkSession.range(-days, days + 1).select(F.col("id").cast("int").alias("days_after"))
    rows = every_day.join(observed, "days_after", "left").join(bought, "days_after", "left").na.fill(0, ["n_borrowers", "n_buyers"])
    spend = F.coalesce("spend", F.lit(0)).cast("decimal(38,10)")
    rate = F.when(F.col("n_borrowers") > 0, spend.cast("double") / F.col("n_borrowers"))
    return rows.select("days_after", "n_borrowers", "n_buyers", spend.alias("spend"), rate.alias("avg_spend"))
