"""Encoding tables as keyed messages and decoding messages back into typed events.

Messages are ``(key, value)`` text pairs. A topic dump also carries
``partition``, ``offset`` and ``msg_time``; ``(partition, offset)`` identifies a
message, so copies from overlapping dumps are dropped by that pair while a
message re-sent under a new offset counts again.

Decoding never fails a job: a message that does not decode is flagged
(``_ok = false``) and kept with its raw value for a side output, and counts of
both kinds can be observed while the main result is written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from creditlens.functions.columns import (
    concat_fields,
    nonempty,
    parse_decimal,
    parse_int,
    parse_timestamp_ntz,
    plain_decimal_text,
    trimmed_fields,
)

MESSAGE_ID = ["partition", "offset"]
_DIGITS = r"^[0-9]+$"


def unique_messages(messages: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``; copies of a message are identical rows.

    A batch drops equal rows, which Spark aggregates by hash and collapses
    before the shuffle even for a message copied millions of times. On a stream
    the seen ids are kept in the state store for all time.
    """
    return messages.dropDuplicates(MESSAGE_ID) if messages.isStreaming else messages.distinct()


def time_text(c: Column) -> Column:
    """A zone-less time as ``yyyy-MM-dd HH:mm:ss``, fraction dropped, no zone involved."""
    return F.substring(c.cast(TimestampNTZType()).cast("string"), 1, 19)


def click_messages(clicks: DataFrame) -> DataFrame:
    """Clicks as messages: key uid, value ``click_time,pid`` (nulls as empty text)."""
    return clicks.select(
        F.col("uid").alias("key"),
        concat_fields(time_text(F.col("click_time")), F.col("pid")).alias("value"),
    )


def order_messages(purchases: DataFrame, with_qty: bool = False) -> DataFrame:
    """Purchases as messages: key uid, value ``uid,price,discount[,qty]``.

    Money is written with exactly ten decimals and never with an exponent.
    """
    fields = [F.col("uid"), plain_decimal_text("price"), plain_decimal_text("discount")]
    if with_qty:
        fields.append(F.col("qty").cast("string"))
    return purchases.select(F.col("uid").alias("key"), concat_fields(*fields).alias("value"))


def decode_clicks(messages: DataFrame) -> DataFrame:
    """Typed click events with ``_ok`` and the raw ``value``.

    A message decodes when its key is set and its trimmed value has exactly two
    fields: a valid ``yyyy-MM-dd HH:mm:ss`` time and a page id of digits.
    """
    f = trimmed_fields(F.col("value"))
    click_time = parse_timestamp_ntz(F.get(f, 0))
    pid = F.get(f, 1)
    ok = (
        F.col("key").isNotNull()
        & F.col("value").isNotNull()
        & (F.size(f) == 2)
        & click_time.isNotNull()
        & pid.rlike(_DIGITS)
    )
    return messages.select(
        "partition",
        "offset",
        F.col("key").alias("uid"),
        click_time.alias("click_time"),
        pid.alias("pid"),
        "msg_time",
        F.col("value").alias("raw"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )


def decode_orders(messages: DataFrame) -> DataFrame:
    """Typed order events with ``_ok`` and the raw ``value``.

    A message decodes when its key is set and its trimmed value has three
    fields ``uid,price,discount`` or four with an integer ``qty``; the first is
    non-empty and both amounts are plain decimals. ``qty`` is null for three
    fields. ``uid`` is the key as sent.
    """
    f = trimmed_fields(F.col("value"))
    n = F.size(f)
    price = parse_decimal(F.get(f, 1))
    discount = parse_decimal(F.get(f, 2))
    qty = F.when(n == 4, parse_int(F.get(f, 3)))
    ok = (
        F.col("key").isNotNull()
        & F.col("value").isNotNull()
        & ((n == 3) | (n == 4))
        & nonempty(F.get(f, 0))
        & price.isNotNull()
        & discount.isNotNull()
        & ((n == 3) | qty.isNotNull())
    )
    return messages.select(
        "partition",
        "offset",
        F.col("key").alias("uid"),
        price.alias("price"),
        discount.alias("discount"),
        qty.alias("qty"),
        "msg_time",
        F.col("value").alias("raw"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )


def decoded(events: DataFrame, columns: list[str]) -> DataFrame:
    return events.where(F.col("_ok")).select(*columns)


def undecodable(events: DataFrame) -> DataFrame:
    """Side output: messages that did not decode, with their identity and raw value."""
    return events.where(~F.col("_ok")).select("partition", "offset", F.col("raw").alias("value"))


CLICK_COLUMNS = ["partition", "offset", "uid", "click_time", "pid", "msg_time"]
ORDER_COLUMNS = ["partition", "offset", "uid", "price", "discount", "qty", "msg_time"]


def write_topic(messages: DataFrame, path: str | None = None, bootstrap_servers: str | None = None, topic: str | None = None) -> None:
    """Write ``(key, value)`` messages as a bulk export: a Parquet folder, or a Kafka topic.

    The folder must not exist yet. Kafka needs the Spark Kafka connector.
    """
    if bootstrap_servers:
        (
            messages.select("key", "value")
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .save()
        )
    elif path:
        messages.select("key", "value").write.mode("errorifexists").parquet(path)
    else:
        raise ValueError("give a folder path or Kafka servers and a topic")
