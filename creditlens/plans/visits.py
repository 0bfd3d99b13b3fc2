"""Visits: runs of a user's page clicks without a long pause."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from creditlens.session import stored

_BUSY = 10_000  # Clicks from which a user's clicks are spread over several tasks.
_PER_TASK = 300_000  # Clicks that a task sorts at once; they take much more room in memory than in a shuffle file.


def _dealt(clicks: DataFrame, n: int, *key: str) -> DataFrame:
    """Bring clicks of the same ``key`` together, in as many tasks as ``n`` clicks need."""
    return clicks.repartition(max(clicks.sparkSession.sparkContext.defaultParallelism, n // _PER_TASK), *key)


def _number(late: Column, window) -> Column:
    """Number of the visit that a row belongs to, in the window's order; ``late`` rows begin a new one."""
    return F.sum(F.when(late, 1).otherwise(0)).over(window.rowsBetween(Window.unboundedPreceding, 0))


def _runs(clicks: DataFrame, pause: str, pages: Column, *key: str) -> DataFrame:
    """Put clicks of the same ``key`` together as long as each comes at most ``pause`` after the one before.

    ``pages`` says what to keep of the pages of each run.
    """
    in_order = Window.partitionBy(*key).orderBy("click_time", F.col("pid").asc_nulls_last())
    late = F.col("click_time") > F.col("before") + F.expr(f"INTERVAL {pause}")
    # The first row of a moment has its smallest page id; the others have no say in entry and exit.
    moment = F.when(F.col("before").isNull() | (F.col("click_time") > F.col("before")), F.col("click_time"))
    return (
        clicks.withColumn("before", F.lag("click_time").over(in_order))
        .select(*key, "click_time", "pid", moment.alias("moment"), _number(late, in_order).alias("run"))
        .groupBy(*key, "run")
        .agg(
            F.min("click_time").alias("visit_start"),
            F.max("click_time").alias("visit_end"),
            F.count("*").alias("n_clicks"),
            pages,
            F.min_by("pid", "moment").alias("entry_page"),
            F.max_by("pid", "moment").alias("exit_page"),
        )
        .drop("run")
    )


def _joined(runs: DataFrame, pause: str) -> DataFrame:
    """Join a user's runs that no long pause separates."""
    in_order = Window.partitionBy("uid").orderBy("visit_start")
    late = F.col("visit_start") > F.lag("visit_end").over(in_order) + F.expr(f"INTERVAL {pause}")
    return (
        runs.withColumn("late", late)
        .withColumn("visit", _number(F.col("late"), in_order))
        .groupBy("uid", "visit")
        .agg(
            F.min("visit_start").alias("start"),
            F.max("visit_end").alias("end"),
            F.sum("n_clicks").alias("n_clicks"),
            F.array_distinct(F.flatten(F.collect_list("pids"))).alias("pids"),
            F.min_by("entry_page", "visit_start").alias("entry_page"),
            F.max_by("exit_page", "visit_end").alias("exit_page"),
        )
        .withColumnsRenamed({"start": "visit_start", "end": "visit_end"})
    )


def page_visits(clicks: DataFrame, pause: str = "30 MINUTES") -> DataFrame:
    """One row per visit, with its clicks, distinct pages, entry page and exit page.

    A click belongs to the visit of the one before it if it comes at most
    ``pause`` later. Of several clicks at a visit's first or last moment, the
    smallest page id counts. Clicks without a user or time are left out.

    A user's clicks are moved once, to one task. Those of very active users are
    put together hour by hour first, and what remains is joined across the hours.
    """
    clicks = clicks.where(F.col("uid").isNotNull() & F.col("click_time").isNotNull()).select("uid", "click_time", "pid")
    counts = stored(clicks.groupBy("uid").count(), "clicks-per-user")
    is_busy = F.col("count") >= _BUSY
    totals = [F.coalesce(F.sum(F.when(part, F.col("count"))), F.lit(0)) for part in (~is_busy, is_busy)]
    n_others, n_busy = counts.agg(*totals).first()
    busy = F.broadcast(counts.where(is_busy).select("uid"))
    others = _dealt(clicks.join(busy, "uid", "left_anti"), n_others, "uid")
    hourly = _dealt(clicks.join(busy, "uid", "left_semi").withColumn("hour", F.date_trunc("hour", "click_time")), n_busy, "uid", "hour")
    # Counting needs no set of pages for each visit; only runs that are joined later do.
    visits = _runs(others, pause, F.count_distinct("pid").alias("n_pages"), "uid")
    joined = _joined(_runs(hourly, pause, F.collect_set("pid").alias("pids"), "uid", "hour"), pause)
    columns = ["uid", "visit_start", "visit_end", "n_clicks", "n_pages", "entry_page", "exit_page"]
    return visits.select(columns).unionByName(joined.withColumn("n_pages", F.size("pids").cast("long")).select(columns))
