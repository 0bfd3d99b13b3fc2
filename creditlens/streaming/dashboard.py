"""The live dashboard: counters kept current from both topics by one running service.

Two streams feed one counter table: clicks per page from the click topic, and
discount per user and spend per age band from the order topic. Each micro-batch
adds one row for every counter it changes, the *change*, so it never reads what
earlier batches wrote, and a counter's value is the sum of its changes. A batch
that is replayed after a failure writes the same changes under the same batch
number again, and readers count them once.

Overlapping dumps of a topic hold copies of messages. They are told apart by
``(partition, offset)`` with one bit of state for each message, in the streams'
own checkpointed state; Kafka delivers no copies and needs none of it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DecimalType

from creditlens.streaming.codec import decode_clicks, decode_orders
from creditlens.streaming.consumers import DEFAULT_TRIGGER, spend_by_age_batch
from creditlens.streaming.counters import path_exists, with_adaptive_plans

log = logging.getLogger("creditlens.dashboard")

PAGE_CLICKS = "app::users::click"
USER_DISCOUNTS = "app::users::order"
SPEND_BY_AGE = "app::users::spend"

CHANGES = "namespace string, key string, change decimal(38,10), batch_id long"
_CHUNK = 1 << 16  # Offsets that share a bitmap of 8 KB.


def new_messages(messages: DataFrame) -> DataFrame:
    """The messages of a stream that it hasn't seen before, as ``partition, offset, key, value, msg_time``."""

    def unseen(key: tuple, rows: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        seen = np.frombuffer(state.get[0], np.uint8).copy() if state.exists else np.zeros(_CHUNK // 8, np.uint8)
        for frame in rows:
            frame = frame.drop_duplicates("offset")
            at = frame["offset"].to_numpy() % _CHUNK
            byte, bit = at >> 3, (1 << (at & 7)).astype(np.uint8)
            new = seen[byte] & bit == 0
            np.bitwise_or.at(seen, byte, bit)
            if new.any():
                yield frame[new].drop(columns="chunk")
        state.update((seen.tobytes(),))

    columns = "partition int, offset long, key string, value string, msg_time timestamp_ntz"
    return (
        messages.select("partition", "offset", "key", "value", "msg_time", F.floor(F.col("offset") / _CHUNK).alias("chunk"))
        .groupBy("partition", "chunk")
        .applyInPandasWithState(unseen, columns, "seen binary", "append", "NoTimeout")
    )


def _changes(namespace: str, rows: DataFrame, key: str, change: str) -> DataFrame:
    return rows.where(F.col(key).isNotNull()).select(
        F.lit(namespace).alias("namespace"), F.col(key).alias("key"), F.col(change).cast(DecimalType(38, 10)).alias("change")
    )


def click_changes(events: DataFrame) -> DataFrame:
    """Clicks per page of a batch of decoded click messages."""
    pages = events.where("_ok").groupBy(F.concat(F.lit("click"), F.col("pid")).alias("key")).agg(F.count("*").alias("clicks"))
    return _changes(PAGE_CLICKS, pages, "key", "clicks")


def order_changes(events: DataFrame, users: DataFrame) -> DataFrame:
    """Discount per user and spend per age band of a batch of decoded order messages."""
    discounts = events.where("_ok").groupBy("uid").agg(F.sum("discount").alias("discount"))
    return _changes(USER_DISCOUNTS, discounts, "uid", "discount").unionByName(
        _changes(SPEND_BY_AGE, spend_by_age_batch(events, users), "key", "delta")
    )


@dataclass
class DashboardService:
    """The running streams of the dashboard."""

    queries: list[StreamingQuery]

    def stop(self) -> None:
        """End after the batches under way; a new start with the same folders resumes."""
        for query in self.queries:
            query.stop()

    def await_termination(self) -> None:
        """Wait until all streams have ended, and raise the failure of one that broke."""
        for query in self.queries:
            query.awaitTermination()


def start_dashboard(
    clicks: DataFrame,
    orders: DataFrame,
    users: DataFrame,
    store: str,
    checkpoint: str,
    trigger: dict | None = None,
    with_copies: bool = True,
) -> DashboardService:
    """Start the service; it runs until stopped, also while the topics are silent.

    ``clicks`` and ``orders`` are streams of messages, ``users`` the user table,
    read anew for each batch. ``store`` is the folder of the counter table and
    ``checkpoint`` that of the streams' progress; keep both together. Batches
    follow every 10 seconds unless ``trigger`` says otherwise. Set
    ``with_copies=False`` for a source that delivers each message once.

    Messages that don't decode are skipped; their number is logged and part of
    the streams' progress as ``undecodable``.
    """

    def start(name: str, messages: DataFrame, decode, changes) -> StreamingQuery:
        @with_adaptive_plans
        def add(batch: DataFrame, batch_id: int) -> None:
            batch.persist()  # Decoded once, though several counters read it.
            try:
                undecodable = batch.where("NOT _ok").count()
                if undecodable:
                    log.warning("%s: %d messages of batch %d did not decode", name, undecodable, batch_id)
                numbered = changes(batch).withColumn("batch_id", F.lit(batch_id).cast("long"))
                # A folder for each stream: two writers of one folder would clear away each other's unfinished files.
                numbered.write.mode("append").parquet(f"{store.rstrip('/')}/stream={name}")
            finally:
                batch.unpersist()

        events = decode(new_messages(messages) if with_copies else messages)
        events = events.observe(f"{name}_messages", F.count("*").alias("messages"), F.count_if(~F.col("_ok")).alias("undecodable"))
        return (
            events.writeStream.foreachBatch(add)
            .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}")
            .trigger(**(trigger or DEFAULT_TRIGGER))
            .start()
        )

    return DashboardService(
        [
            start("clicks", clicks, decode_clicks, click_changes),
            start("orders", orders, decode_orders, lambda batch: order_changes(batch, users)),
        ]
    )


def read_dashboard(spark: SparkSession, store: str) -> DataFrame:
    """Current value of every counter, as ``namespace, key, value``; works while the service runs."""
    changes = spark.read.schema(CHANGES).parquet(store) if path_exists(spark, store) else spark.createDataFrame([], CHANGES)
    once = changes.groupBy("namespace", "key", "batch_id").agg(F.max("change").alias("change"))
    return once.groupBy("namespace", "key").agg(F.sum("change").cast(DecimalType(38, 10)).alias("value"))
