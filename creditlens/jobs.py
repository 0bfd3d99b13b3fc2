"""Job entry points: each reads the tables it needs from a folder and runs one analysis.

Every function takes ``(spark, data_dir)``, where ``data_dir`` holds the input
tables as ``<name>.parquet``, and returns the result DataFrame. Jobs that store
results (Parquet files, catalog tables, counters, stream checkpoints) write
them under a fresh folder below the session's ``spark.checkpoint.dir`` and
return what they stored, read back.

Run one from the command line with ``python -m creditlens.jobs NAME DATA_DIR [OUT]``.
"""

from __future__ import annotations

import datetime as dt
import logging
import sys

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from creditlens.functions.columns import truncate_amount
from creditlens.plans import (
    activation,
    affinity,
    cohorts,
    conversion,
    customers,
    dashboard,
    forecast,
    per_user,
    quality,
    repayment,
    segments,
    timeseries,
    visits,
)
from creditlens.session import new_work_dir
from creditlens.sinks import results
from creditlens.sinks.database import ResultDatabase
from creditlens.sources import accounts, catalog, jdbc, text
from creditlens.sources.tables import load, table_path
from creditlens.streaming import codec, consumers, counters, running
from creditlens.streaming import dashboard as live

log = logging.getLogger("creditlens.jobs")


def _load(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [load(spark, data_dir, n) for n in names]


# ---- per-user totals and lists -------------------------------------------------


def user_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (loans,) = _load(spark, data_dir, "loans")
    return per_user.user_loan_totals(loans)


def user_discount_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (purchases,) = _load(spark, data_dir, "purchases")
    return per_user.user_discount_totals(purchases)


def user_spend_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (purchases,) = _load(spark, data_dir, "purchases")
    return per_user.user_spend_totals(purchases)


def borrower_count(spark: SparkSession, data_dir: str) -> DataFrame:
    (loans,) = _load(spark, data_dir, "loans")
    return per_user.borrower_count(loans)


def monthly_loan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (loans,) = _load(spark, data_dir, "loans")
    return per_user.monthly_loan_totals(loans)


def borrowers_outspending_loans(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """With a ``target``, the list is also appended to the per-user result table there."""
    purchases, loans = _load(spark, data_dir, "purchases", "loans")
    users = per_user.borrowers_outspending_loans(purchases, loans)
    if target:
        results.append_user_results(users, target)
    return users


def zero_discount_zero_loan_users(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """With a ``target``, the list is also appended to the per-user result table there."""
    purchases, loans = _load(spark, data_dir, "purchases", "loans")
    users = per_user.zero_discount_zero_loan_users(purchases, loans)
    if target:
        results.append_user_results(users, target, "discount_sum")
    return users


# ---- segments --------------------------------------------------------------------


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    (purchases,) = _load(spark, data_dir, "purchases")
    return segments.spend_by_category(purchases)


def spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    users, purchases = _load(spark, data_dir, "users", "purchases")
    return segments.spend_by_age(users, purchases)


def loan_stats_by_age_sex(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """With a ``target``, the statistics also replace those in the tagged result table there."""
    users, loans = _load(spark, data_dir, "users", "loans")
    if target:
        stats = segments.loan_stats_by_age_sex(users, loans, exact_mean=True)
        results.write_tagged_results(results.loan_stats_rows(stats), results.TAGS["loan_stats"], target)
    return segments.loan_stats_by_age_sex(users, loans)


def no_discount_no_loan_by_age_sex(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """With a ``target``, the counts also replace those in the tagged result table there."""
    users, purchases, loans = _load(spark, data_dir, "users", "purchases", "loans")
    counts = segments.no_discount_no_loan_by_age_sex(users, purchases, loans)
    if target:
        results.write_tagged_results(results.no_discount_no_loan_rows(counts), results.TAGS["no_discount_no_loan"], target)
    return counts


def plannum_mix_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return segments.plannum_mix_by_age(users, loans)


def ledger_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    (loan_sums,) = _load(spark, data_dir, "loan_sums")
    return per_user.ledger_month_totals(loan_sums)


# ---- activation --------------------------------------------------------------------


def borrowers_after_activation(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """With a ``target``, the counts also replace those in the tagged result table there."""
    users, loans = _load(spark, data_dir, "users", "loans")
    counts = activation.borrowers_after_activation(users, loans)
    if target:
        results.write_tagged_results(results.activation_rows(counts), results.TAGS["activation"], target)
    return counts


def borrowers_after_activation_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return activation.borrowers_after_activation(users, loans, snap_month_end=True)


def days_to_first_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return activation.days_to_first_loan(users, loans)


def click_to_loan_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    clicks, loans = _load(spark, data_dir, "page_clicks", "loans")
    return conversion.click_to_loan_conversion(clicks, loans)


# ---- customers ---------------------------------------------------------------------


def repayment_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loans with an amount but no usable time or plan are set aside and counted in the log."""
    (loans,) = _load(spark, data_dir, "loans")
    aside = loans.where((F.col("loan_amount") > 0) & ~repayment.is_repayable(loans))
    target = f"{new_work_dir(spark, 'repayment')}/set_aside"
    seen = Observation("set-aside")
    aside.observe(seen, F.count(F.lit(1)).alias("loans")).write.parquet(target)
    log.info("%d loans without a usable time or plan set aside in %s", seen.get["loans"], target)
    return repayment.repayment_schedule(loans)


def credit_limit_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return repayment.credit_limit_review(*_load(spark, data_dir, "users", "loans"))


def borrower_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.borrower_cohorts(*_load(spark, data_dir, "loans"))


def active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.active_accounts(*_load(spark, data_dir, "page_clicks", "purchases", "loans"))


def discount_repeat_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.discount_repeat_buyers(*_load(spark, data_dir, "purchases"))


def spend_around_first_loan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.spend_around_first_loan(*_load(spark, data_dir, "purchases", "loans"))


def page_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits.page_visits(*_load(spark, data_dir, "page_clicks"))


def category_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    return affinity.category_affinity(*_load(spark, data_dir, "purchases"))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return customers.customer_segments(*_load(spark, data_dir, "users", "purchases", "loans", "page_clicks"))


def credit_demand_forecast(
    spark: SparkSession, data_dir: str, month: dt.date = dt.date(2023, 9, 1), first: dt.date = dt.date(2023, 3, 1)
) -> DataFrame:
    """Forecast for ``month``, from data that begin in ``first``; the fitted model is stored beside the result."""
    history = forecast.History.of(*_load(spark, data_dir, "users", "loans", "purchases", "page_clicks"))
    return forecast.credit_demand_forecast(history, month, first, f"{new_work_dir(spark, 'credit-demand')}/model")


# ---- dashboard time series ---------------------------------------------------------


def daily_spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    users, purchases = _load(spark, data_dir, "users", "purchases")
    return timeseries.daily_spend_by_age(users, purchases)


def daily_spend_by_age_category(spark: SparkSession, data_dir: str) -> DataFrame:
    users, purchases = _load(spark, data_dir, "users", "purchases")
    return timeseries.daily_spend_by_age_category(users, purchases)


def daily_loans_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return timeseries.daily_loans_by_sex(users, loans)


def weekly_loans_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return timeseries.weekly_loans_by_sex(users, loans)


def monthly_loans_by_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return timeseries.monthly_loans_by_sex(users, loans)


def loans_by_sex_day_label(spark: SparkSession, data_dir: str) -> DataFrame:
    users, loans = _load(spark, data_dir, "users", "loans")
    return timeseries.loans_by_sex_day_label(users, loans)


# ---- file ingest -------------------------------------------------------------------


def _ingest(spark: SparkSession, data_dir: str, entity: str) -> DataFrame:
    (lines,) = _load(spark, data_dir, "csv_lines")
    work = new_work_dir(spark, f"ingest-{entity}")
    report = text.ingest_export(text.export_lines(lines, entity), entity, f"{work}/{entity}", f"{work}/{entity}_rejected")
    log.info("ingested %s: %d rows stored, %d lines rejected", entity, report.rows, report.rejected)
    return spark.read.parquet(report.target)


def ingest_user_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "users")


def ingest_order_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "purchases")


def ingest_loan_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, "loans")


def _text_inputs(spark: SparkSession, data_dir: str, needed: tuple[str, ...]):
    (lines,) = _load(spark, data_dir, "csv_lines")
    orders = text.order_lines(text.export_lines(lines, "purchases"), needed)
    loans = text.loan_lines(text.export_lines(lines, "loans"))
    return orders, loans


def _per_user_text(spark: SparkSession, data_dir: str, needed, analysis, amount: str, purpose: str) -> DataFrame:
    orders, loans = _text_inputs(spark, data_dir, needed)
    seen_orders, seen_loans = Observation(f"{purpose}-orders"), Observation(f"{purpose}-loans")
    orders = orders.observe(seen_orders, F.count_if(~F.col("_ok")).alias("rejected"))
    loans = loans.observe(seen_loans, F.count_if(~F.col("_ok")).alias("rejected"))
    result = analysis(orders.where(F.col("_ok")), loans.where(F.col("_ok")))
    target = f"{new_work_dir(spark, purpose)}/user_results"
    results.append_user_results(result, target, amount)
    log.info(
        "%s: %d order lines and %d loan lines rejected",
        purpose,
        seen_orders.get["rejected"],
        seen_loans.get["rejected"],
    )
    return results.read_user_results(spark, target).withColumnRenamed("price_sum", amount)


def borrowers_outspending_loans_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user_text(
        spark,
        data_dir,
        ("price", "qty", "discount"),
        per_user.borrowers_outspending_loans,
        "price_sum",
        "outspending-text",
    )


def zero_discount_zero_loan_users_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return _per_user_text(
        spark, data_dir, ("discount",), per_user.zero_discount_zero_loan_users, "discount_sum", "zero-discount-text"
    ).select(
        "uid",
        F.col("discount_sum").cast(DecimalType(30, 10)).alias("discount_sum"),
        "loan_amount_sum",
    )


# ---- catalog and database ------------------------------------------------------------


def load_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["users", "purchases", "loans", "page_clicks", "loan_sums"]
    inputs = {n: spark.read.parquet(table_path(data_dir, n)) for n in names}
    return catalog.load_warehouse(spark, inputs, new_work_dir(spark, "warehouse"), database="creditlens")


def merge_user_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the account export into the accounts and put the result in the warehouse's account table.

    Returns the new table with the ``origin`` of each row. Rejected lines are
    stored with path, line number and text.
    """
    users, lines = _load(spark, data_dir, "users", "csv_lines")
    work = new_work_dir(spark, "merge-users")
    report = text.ingest_export(text.export_lines(lines, "users"), "users", f"{work}/export", f"{work}/rejected")
    merged = accounts.merge_users(users, accounts.newest_records(spark.read.parquet(report.target)))
    merged.write.parquet(f"{work}/accounts")
    table = catalog.swap_catalog_table(spark, f"{work}/accounts", users.schema, "t_account", "creditlens")
    log.info("%s updated; %d lines rejected, see %s", table, report.rejected, report.quarantine)
    return spark.read.schema(merged.schema).parquet(f"{work}/accounts")


def warehouse_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    names = ["users", "purchases", "loans", "page_clicks", "loan_sums"]
    return quality.warehouse_quality_report(dict(zip(names, _load(spark, data_dir, *names))))


def _embedded_database(spark: SparkSession, purpose: str) -> str:
    """URL of a new in-memory embedded database, visible only inside this Spark process."""
    name = new_work_dir(spark, purpose).rsplit("/", 1)[-1].replace("-", "_")
    return f"jdbc:derby:memory:{name};create=true"


def export_users_to_database(spark: SparkSession, data_dir: str) -> DataFrame:
    (users,) = _load(spark, data_dir, "users")
    url = _embedded_database(spark, "users-db")
    jdbc.export_users(users, url, "T_USER")
    return jdbc.read_users(spark, url, "T_USER")


def store_results_in_database(spark: SparkSession, data_dir: str, url: str | None = None, properties: dict | None = None) -> DataFrame:
    """Run the five credit analyses, store them in the database's two result tables, and read both back.

    Without a ``url``, an embedded database is used that ends with the session.
    """
    users, purchases, loans = _load(spark, data_dir, "users", "purchases", "loans")
    database = ResultDatabase(spark, url or _embedded_database(spark, "results-db"), properties)
    database.append_users(per_user.borrowers_outspending_loans(purchases, loans))
    database.append_users(per_user.zero_discount_zero_loan_users(purchases, loans), "discount_sum")
    for tag, rows in _tagged_analyses(users, purchases, loans).items():
        database.replace_tagged(rows, tag)
    return database.read()


# ---- result tables ------------------------------------------------------------------


def per_user_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    purchases, loans = _load(spark, data_dir, "purchases", "loans")
    target = f"{new_work_dir(spark, 'user-results')}/user_results"
    results.append_user_results(per_user.per_user_lists(purchases, loans), target)
    return results.read_user_results(spark, target)


def _tagged_analyses(users: DataFrame, purchases: DataFrame, loans: DataFrame) -> dict[str, DataFrame]:
    """The three analyses of the tagged table, by tag; each is computed only when it is written."""
    return {
        "1": results.loan_stats_rows(segments.loan_stats_by_age_sex(users, loans, exact_mean=True)),
        "2": results.activation_rows(activation.borrowers_after_activation(users, loans)),
        "3": results.no_discount_no_loan_rows(segments.no_discount_no_loan_by_age_sex(users, purchases, loans)),
    }


def _write_tagged(spark: SparkSession, data_dir: str, tags: tuple[str, ...]) -> str:
    analyses = _tagged_analyses(*_load(spark, data_dir, "users", "purchases", "loans"))
    target = f"{new_work_dir(spark, 'tagged-results')}/tagged_results"
    results.write_tagged_results_together({tag: analyses[tag] for tag in tags}, target)
    return target


def tagged_results_table(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _write_tagged(spark, data_dir, ("1", "2", "3"))
    return results.read_tagged_results(spark, target)


# ---- dashboard ------------------------------------------------------------------------


def spend_series_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.spend_series_by_age(daily_spend_by_age(spark, data_dir))


def loan_series_by_sex_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.loan_series_by_sex(daily_loans_by_sex(spark, data_dir))


def loan_series_by_sex_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.loan_series_by_sex(weekly_loans_by_sex(spark, data_dir))


def loan_series_by_sex_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.loan_series_by_sex(monthly_loans_by_sex(spark, data_dir))


def loan_stat_chart_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _write_tagged(spark, data_dir, ("1",))
    return dashboard.loan_stat_chart(results.read_tagged_results(spark, target, "1"))


def no_loan_chart_by_age_sex(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _write_tagged(spark, data_dir, ("3",))
    return dashboard.no_loan_chart(results.read_tagged_results(spark, target, "3"))


def activation_horizon_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    target = _write_tagged(spark, data_dir, ("2",))
    return dashboard.activation_arrays(results.read_tagged_results(spark, target, "2"))


# ---- messages -------------------------------------------------------------------------


def publish_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    (clicks,) = _load(spark, data_dir, "page_clicks")
    topic = f"{new_work_dir(spark, 'topic-click')}/t_click"
    codec.write_topic(codec.click_messages(clicks), topic)
    return spark.read.parquet(topic)


def publish_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    (purchases,) = _load(spark, data_dir, "purchases")
    topic = f"{new_work_dir(spark, 'topic-order')}/t_order"
    codec.write_topic(codec.order_messages(purchases), topic)
    return spark.read.parquet(topic)


def _decode(spark: SparkSession, data_dir: str, table: str, decoder, columns, purpose: str) -> DataFrame:
    """Decode a topic in one pass: every message is written once, decoded or set aside.

    The events land in one table partitioned by ``decoded``; the undecodable
    ones (partition, offset, raw value) are the ``decoded=false`` part, and
    their count is observed during the same write.
    """
    (messages,) = _load(spark, data_dir, table)
    events = decoder(codec.unique_messages(messages))
    seen = Observation(f"{purpose}-undecodable")
    target = f"{new_work_dir(spark, purpose)}/events"
    events = events.withColumnRenamed("_ok", "decoded")
    (
        events.observe(seen, F.count_if(~F.col("decoded")).alias("undecodable"))
        .write.mode("errorifexists")
        .partitionBy("decoded")
        .parquet(target)
    )
    log.info("%s: %d undecodable messages set aside in %s/decoded=false", table, seen.get["undecodable"], target)
    return spark.read.schema(events.schema).parquet(target).where("decoded").select(*columns)


def decode_click_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode(spark, data_dir, "click_messages", codec.decode_clicks, codec.CLICK_COLUMNS, "decode-click")


def decode_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _decode(spark, data_dir, "order_messages", codec.decode_orders, codec.ORDER_COLUMNS, "decode-order")


def page_click_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    (clicks,) = _load(spark, data_dir, "page_clicks")
    return (
        clicks.where(F.col("pid").isNotNull())
        .groupBy(F.concat(F.lit("click"), F.col("pid")).alias("key"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def _finish(query, purpose: str) -> None:
    """Wait for a draining stream, raise its failure, and log what its decoding set aside."""
    batches = {}
    ended = False
    while not ended:
        # Spark keeps the latest updates only, so they are gathered on the way.
        ended = query.awaitTermination(2)
        batches.update((progress.batchId, progress) for progress in query.recentProgress)
    if query.exception() is not None:
        raise query.exception()
    undecodable = messages = 0
    for progress in batches.values():
        for metrics in (progress.observedMetrics or {}).values():
            undecodable += int(metrics["undecodable"] or 0)
            messages += int(metrics["messages"] or 0)
    if messages:
        log.info("%s: %d of %d messages did not decode and were skipped", purpose, undecodable, messages)


def _topic_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """The message table as a stream: a folder of part files, or one file picked out of its folder."""
    path = table_path(data_dir, table)
    if counters.is_directory(spark, path):
        return consumers.read_topic(spark, path)
    return consumers.read_topic(spark, data_dir, file_glob=f"{table}.parquet")


def _drain_counters(spark, totals: DataFrame, key: str, value: str, purpose: str, transform=None) -> str:
    work = new_work_dir(spark, purpose)
    store = f"{work}/counters"
    query = consumers.start_counter_stream(
        totals, key, value, store, f"{work}/checkpoint", trigger={"availableNow": True}, transform=transform
    )
    _finish(query, purpose)
    return store


def stream_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = consumers.page_click_totals(_topic_stream(spark, data_dir, "click_messages"))
    store = _drain_counters(spark, totals, "key", "clicks", "stream-page-clicks")
    return counters.read_counters(spark, store).select("key", F.col("value").cast(LongType()).alias("clicks"))


def stream_user_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = consumers.user_discount_totals(_topic_stream(spark, data_dir, "order_messages"))
    store = _drain_counters(spark, totals, "uid", "total_discount", "stream-user-discount")
    return counters.read_counters(spark, store).select(
        F.col("key").alias("uid"), F.col("value").cast(DecimalType(30, 10)).alias("total_discount")
    )


def truncated_discount_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = consumers.user_discount_totals(_topic_stream(spark, data_dir, "order_messages"))
    store = _drain_counters(spark, totals, "uid", "total_discount", "truncated-discount", transform=truncate_amount)
    return counters.read_counters(spark, store).select(
        F.col("key").alias("uid"), F.col("value").cast(LongType()).alias("total")
    )


def _drain_spend_by_age(spark: SparkSession, data_dir: str, purpose: str) -> str:
    (users,) = _load(spark, data_dir, "users")
    work = new_work_dir(spark, purpose)
    store = f"{work}/counters"
    query = consumers.start_spend_by_age_stream(
        _topic_stream(spark, data_dir, "order_messages"),
        users,
        store,
        f"{work}/checkpoint",
        trigger={"availableNow": True},
    )
    _finish(query, purpose)
    return store


def stream_spend_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _drain_spend_by_age(spark, data_dir, "stream-spend-by-age")
    return counters.read_counters(spark, store).select(
        "key", F.col("value").cast(DecimalType(38, 10)).alias("total")
    )


def live_dashboard_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Let the dashboard service take in both topics and return its counters."""
    work = new_work_dir(spark, "live-dashboard")
    clicks, orders = (_topic_stream(spark, data_dir, t) for t in ("click_messages", "order_messages"))
    (users,) = _load(spark, data_dir, "users")
    service = live.start_dashboard(clicks, orders, users, f"{work}/counters", f"{work}/checkpoint", {"availableNow": True})
    service.await_termination()
    return live.read_dashboard(spark, f"{work}/counters")


def page_click_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = consumers.page_click_totals(_topic_stream(spark, data_dir, "click_messages"))
    store = _drain_counters(spark, totals, "key", "clicks", "page-click-arrays")
    current = counters.read_counters(spark, store, "click[0-9]*").withColumn("value", F.col("value").cast(LongType()))
    return dashboard.counter_arrays(current.select("key", F.col("value").cast(LongType()).alias("value")))


def spend_by_age_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    store = _drain_spend_by_age(spark, data_dir, "spend-by-age-arrays")
    current = counters.read_counters(spark, store, "buy[0-9]*")
    return dashboard.counter_arrays(current.select("key", F.col("value").cast(DecimalType(38, 10)).alias("value")))


_EVENT_ORDER = ["msg_time", "partition", "offset"]
_EVENT_ID = ["partition", "offset"]


def _drain_running(spark: SparkSession, events: DataFrame, key: str, value, total_type, purpose: str) -> DataFrame:
    """Per-event running totals over a whole topic, micro-batch by micro-batch, read back."""
    work = new_work_dir(spark, purpose)
    out, store = f"{work}/totals", f"{work}/counters"
    process = running.running_totals_writer(
        spark,
        key,
        value,
        _EVENT_ORDER,
        _EVENT_ID,
        F.date_trunc("hour", F.col("msg_time")),
        total_type,
        out,
        store,
    )
    query = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", f"{work}/checkpoint")
        .foreachBatch(process)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    schema = f"partition int, offset bigint, {key} string, total {total_type.simpleString()}"
    if not counters.path_exists(spark, out):
        return spark.createDataFrame([], schema)
    return running.read_running_totals(spark, out, _EVENT_ID, key, schema).select(
        "partition", "offset", key, F.col("total").cast(total_type).alias("total")
    )


def stream_running_page_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    events = codec.decode_clicks(codec.unique_messages(_topic_stream(spark, data_dir, "click_messages")))
    clicks = events.where(F.col("_ok")).withColumn("key", F.concat(F.lit("click"), F.col("pid")))
    return _drain_running(spark, clicks, "key", F.lit(1), LongType(), "running-page-clicks")


def stream_running_user_discount(spark: SparkSession, data_dir: str) -> DataFrame:
    events = codec.decode_orders(codec.unique_messages(_topic_stream(spark, data_dir, "order_messages")))
    orders = events.where(F.col("_ok"))
    return _drain_running(spark, orders, "uid", F.col("discount"), DecimalType(30, 10), "running-user-discount")


def main(argv: list[str] | None = None) -> int:
    """``python -m creditlens.jobs NAME DATA_DIR [OUT]``: run a job, show or save its result."""
    from creditlens.session import build_session

    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) < 2:
        print(__doc__)
        return 2
    name, data_dir = args[0], args[1]
    job = globals().get(name)
    if job is None or name.startswith("_") or name == "main":
        print(f"unknown job {name!r}")
        return 2
    spark = build_session(f"creditlens-{name}")
    result = job(spark, data_dir)
    if len(args) > 2:
        result.write.mode("errorifexists").parquet(args[2])
    else:
        result.show(50, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
