"""Restartable all-time totals over message topics.

Each total is a pure DataFrame function that works the same on a batch
DataFrame and on a streaming one, so the batch form is the test of the stream.
The streaming run adds only the source, the checkpoint and the sink:

* the source is a topic dump (a folder of Parquet message files) or Kafka;
* copies of a message are dropped by ``(partition, offset)`` with Spark's
  streaming deduplication, before anything is counted;
* the aggregate runs in update mode with partial aggregation before the
  shuffle, and its state lives in the state store under the checkpoint;
* after each micro-batch the changed totals go to a counter store
  (:mod:`creditlens.streaming.counters`) as absolute values.

Spend per age band needs the users table beside the stream. Rather than a
stream-static join of every message, each micro-batch is summed per buyer
first and joined as an ordinary batch query, where adaptive execution sees the
real batch size; the few per-age totals are carried in the counter store.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from creditlens import schemas
from creditlens.streaming.codec import decode_clicks, decode_orders, unique_messages
from creditlens.streaming.counters import (
    compact_every,
    counter_writer,
    read_counters_before,
    with_adaptive_plans,
    write_counters,
)

DEFAULT_TRIGGER = {"processingTime": "10 seconds"}


def read_topic(
    spark: SparkSession,
    path: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A topic dump folder as a streaming DataFrame of messages."""
    reader = spark.readStream.schema(schemas.MESSAGES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def read_kafka_topic(spark: SparkSession, bootstrap_servers: str, topic: str, **options) -> DataFrame:
    """A Kafka topic as a streaming DataFrame in the message layout (needs the Kafka connector)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("partition").cast("int").alias("partition"),
        F.col("offset").cast("bigint").alias("offset"),
        F.col("timestamp").cast("timestamp_ntz").alias("msg_time"),
    )


def _observed(events: DataFrame, name: str) -> DataFrame:
    return events.observe(name, F.count_if(~F.col("_ok")).alias("undecodable"), F.count(F.lit(1)).alias("messages"))


def page_click_totals(messages: DataFrame) -> DataFrame:
    """All-time decodable clicks per page, keyed ``click<pid>``."""
    events = _observed(decode_clicks(unique_messages(messages)), "click_decoding")
    return (
        events.where(F.col("_ok"))
        .groupBy(F.concat(F.lit("click"), F.col("pid")).alias("key"))
        .agg(F.count(F.lit(1)).alias("clicks"))
    )


def user_discount_totals(messages: DataFrame) -> DataFrame:
    """All-time sum of the discount field per message key."""
    events = _observed(decode_orders(unique_messages(messages)), "order_decoding")
    return events.where(F.col("_ok")).groupBy("uid").agg(F.sum("discount").alias("total_discount"))


def spend_by_age_totals(messages: DataFrame, users: DataFrame) -> DataFrame:
    """All-time spend ``price * qty`` per age band, keyed ``buy<age>``.

    A message without a quantity counts one unit; quantities of zero or less
    are dropped. Each message meets every users row of its key (a stream-static
    join; users without an age add nothing).
    """
    events = _observed(decode_orders(unique_messages(messages)), "order_decoding")
    orders = _positive_orders(events)
    ages = users.where(F.col("age").isNotNull() & F.col("uid").isNotNull()).select("uid", "age")
    return (
        orders.join(ages, "uid")
        .groupBy(F.concat(F.lit("buy"), F.col("age").cast("string")).alias("key"))
        .agg(F.sum(F.col("price") * F.col("qty")).alias("total"))
    )


def _positive_orders(events: DataFrame) -> DataFrame:
    return events.where(F.col("_ok")).select(
        "uid", "price", F.coalesce(F.col("qty"), F.lit(1)).alias("qty")
    ).where(F.col("qty") > 0)


def spend_by_age_batch(batch: DataFrame, users: DataFrame) -> DataFrame:
    """One micro-batch's spend per age band, ``(key, delta)``, from decoded order events.

    The batch is summed per uid before it meets the users table, so a hot
    account is one row and the join input is the batch's distinct buyers;
    adaptive execution can then broadcast that small side instead of
    shuffling the users table for every micro-batch.
    """
    per_uid = _positive_orders(batch).groupBy("uid").agg(F.sum(F.col("price") * F.col("qty")).alias("amount"))
    ages = users.where(F.col("age").isNotNull() & F.col("uid").isNotNull()).select("uid", "age")
    return (
        per_uid.join(ages, "uid")
        .groupBy(F.concat(F.lit("buy"), F.col("age").cast("string")).alias("key"))
        .agg(F.sum("amount").alias("delta"))
    )


def spend_by_age_writer(spark: SparkSession, users: DataFrame, store: str, compact: int | None = 100):
    """A ``foreachBatch`` function adding a micro-batch's spend per age band to the stored totals.

    The store is snapshotted every ``compact`` batches, so reading the earlier
    totals stays a small read.
    """

    @with_adaptive_plans
    def process(batch: DataFrame, batch_id: int) -> None:
        delta = spend_by_age_batch(batch, users)
        previous = read_counters_before(spark, store, batch_id).withColumnRenamed("value", "before")
        totals = delta.join(previous, "key", "left").select(
            "key",
            # Adding numbers of 38 digits would cost decimals.
            (F.coalesce(F.col("before").cast("decimal(36,10)"), F.lit(0)) + F.col("delta").cast("decimal(36,10)"))
            .cast("decimal(38,10)")
            .alias("total"),
        )
        write_counters(totals, batch_id, store, "key", "total")
        compact_every(spark, store, batch_id, compact)

    return process


def start_spend_by_age_stream(
    messages: DataFrame,
    users: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """All-time spend per age band as counters, updated by each micro-batch.

    Copies of a message are dropped by the stream's deduplication state. Each
    micro-batch adds its spend per age band to the totals of the batches before
    it, read from the counter store, and appends the new absolute totals under
    its own batch id. A replayed batch reads the same earlier totals and writes
    the same values again, so restarts neither lose nor double anything.
    """
    events = _observed(decode_orders(unique_messages(messages)), "order_decoding")
    process = spend_by_age_writer(messages.sparkSession, users, store)
    writer = (
        events.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(process)
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()


def start_counter_stream(
    totals: DataFrame,
    key: str,
    value: str,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    transform: Callable[[Column], Column] | None = None,
    query_name: str | None = None,
    compact: int | None = 100,
) -> StreamingQuery:
    """Run a streaming total in update mode, publishing changed totals after each batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (10 s micro-batches by
    default; ``{"availableNow": True}`` drains what is there and stops).
    """
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(counter_writer(store, key, value, transform, compact))
        .trigger(**(trigger or DEFAULT_TRIGGER))
    )
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start()
