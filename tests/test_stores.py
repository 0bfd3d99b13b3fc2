"""Stores and topics without rows, replays after a snapshot, and reruns without results."""

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from creditlens import jobs
from creditlens.functions.columns import fixed_decimals_text, parse_timestamp_ntz
from creditlens.sinks import results
from creditlens.sources.catalog import load_catalog_table
from creditlens.streaming import counters

MESSAGE = "key string, value string, partition int, offset bigint, msg_time timestamp_ntz"


def values(df):
    return {r["key"]: r["value"] for r in df.collect()}


def test_an_empty_first_batch_leaves_a_readable_store(spark, tmp_path):
    store = str(tmp_path / "store")
    empty = spark.createDataFrame([], "key string, clicks bigint")
    counters.write_counters(empty, 0, store, "key", "clicks")
    assert values(counters.read_counters(spark, store)) == {}
    assert values(counters.read_counters_before(spark, store, 1)) == {}
    counters.write_counters(spark.createDataFrame([("click1", 3)], empty.schema), 1, store, "key", "clicks")
    assert values(counters.read_counters(spark, store)) == {"click1": 3}


def test_a_replay_uses_the_newest_snapshot_before_it(spark, tmp_path):
    store = str(tmp_path / "store")
    for batch, clicks in enumerate([1, 2, 3, 4]):
        row = spark.createDataFrame([("click1", clicks)], "key string, clicks bigint")
        counters.write_counters(row, batch, store, "key", "clicks")
        if batch in (1, 3):
            counters.compact_counters(spark, store, batch)
    assert counters._latest_snapshot(spark, store, before=3)[0] == 1
    assert values(counters.read_counters_before(spark, store, 3)) == {"click1": 3}


@pytest.mark.parametrize("job", [jobs.decode_click_messages, jobs.stream_page_clicks, jobs.stream_running_page_clicks])
def test_a_topic_that_holds_only_its_header_gives_no_rows(spark, tmp_path, job):
    header = spark.sql("SELECT 'uid', 'click_time,pid', 0, 0L, TIMESTAMP_NTZ'2023-03-01 00:00:00'").toDF(
        "key", "value", "partition", "offset", "msg_time"
    )
    header.to(spark.createDataFrame([], MESSAGE).schema).write.parquet(str(tmp_path / "click_messages.parquet"))
    assert job(spark, str(tmp_path)).collect() == []


def test_a_rerun_without_rows_replaces_the_earlier_ones(spark, tmp_path):
    target = str(tmp_path / "tagged")
    rows = spark.createDataFrame([(20, "01", 5)], "age int, sex string, count_value bigint")
    results.write_tagged_results(results.no_discount_no_loan_rows(rows), "3", target)
    assert results.read_tagged_results(spark, target, "3").count() == 1
    results.write_tagged_results(results.no_discount_no_loan_rows(rows.where("age > 90")), "3", target)
    assert results.read_tagged_results(spark, target, "3").count() == 0


def test_analyses_are_stored_where_the_caller_says(spark, sf0001, tmp_path):
    lists, tagged = str(tmp_path / "lists"), str(tmp_path / "tagged")
    stored = sum(job(spark, sf0001, lists).count() for job in (jobs.borrowers_outspending_loans, jobs.zero_discount_zero_loan_users))
    assert results.read_user_results(spark, lists).count() == stored > 0
    analyses = {"1": jobs.loan_stats_by_age_sex, "2": jobs.borrowers_after_activation, "3": jobs.no_discount_no_loan_by_age_sex}
    for tag, job in analyses.items():
        for _ in range(2):  # The second run replaces the first.
            rows = job(spark, sf0001, tagged).count()
        assert results.read_tagged_results(spark, tagged, tag).count() == rows > 0
    together = jobs.tagged_results_table(spark, sf0001)
    assert sorted(map(str, results.read_tagged_results(spark, tagged).collect())) == sorted(map(str, together.collect()))


def test_micro_batches_are_planned_adaptively(spark, tmp_path):
    name, seen = "spark.sql.adaptive.enabled", []
    source = str(tmp_path / "numbers")
    spark.range(20).repartition(2).write.parquet(source)

    def process(batch, batch_id):
        plan = batch.groupBy((F.col("id") % 3).alias("k")).count()._jdf.queryExecution().executedPlan().toString()
        seen.append("AdaptiveSparkPlan" in plan)

    numbers = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(source)
    query = numbers.writeStream.foreachBatch(counters.with_adaptive_plans(process)).option("checkpointLocation", str(tmp_path / "at"))
    query.trigger(availableNow=True).start().awaitTermination()
    assert seen == [True, True] and spark.conf.get(name) == "true"


def test_a_load_that_fails_leaves_the_old_table(spark, tmp_path):
    name = load_catalog_table(spark, spark.range(3), "reloaded", str(tmp_path))
    broken = spark.range(2).select(F.raise_error(F.lit("unreadable")).cast("bigint").alias("id"))
    with pytest.raises(Exception, match="unreadable"):
        load_catalog_table(spark, broken, "reloaded", str(tmp_path))
    assert spark.table(name).count() == 3


def test_large_totals_and_leap_seconds(spark):
    row = spark.createDataFrame([(D("1234567890123456789012.345"), "2023-03-01 10:00:60")], "a decimal(38,10), t string")
    out = row.select(fixed_decimals_text("a", 2).alias("a"), parse_timestamp_ntz("t").alias("t")).first()
    assert out == ("1234567890123456789012.35", None)
