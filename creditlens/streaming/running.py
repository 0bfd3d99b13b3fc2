"""Per-record running totals: every event gets its key's new all-time total.

Streaming form (:func:`running_totals_stream`): ``applyInPandasWithState``
keeps one running total per key in the state store. Within a micro-batch a
key's events are sorted by the event order and summed cumulatively on top of
the stored total; a key's group holds only that micro-batch's events, which the
trigger bounds. An optional table of initial totals is attached with a
stream-static left join and used when a key has no state yet.

Batch form (:func:`running_totals`): window functions, split so that a hot
key is not one task. Events are cut into coarse buckets that follow the order
(for example the hour of the event time); running sums are taken within each
(key, bucket), and each bucket is shifted by the total of the key's earlier
buckets, computed on the small table of per-bucket totals.

Micro-batch form (:func:`running_totals_writer`): the batch form run on each
micro-batch of a stream, with the totals each key has reached carried in a
counter store. It suits large batches and backfills (all work stays in the
JVM and hot keys are split); the state-store form suits small, frequent
batches over many keys, since it reads only the keys a batch touches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from decimal import Decimal
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DataType, DecimalType, StringType, StructField, StructType
from pyspark.sql.window import Window


def running_totals(
    events: DataFrame,
    key: str,
    value: Column,
    order: Sequence[str],
    bucket: Column,
    total_type: DataType,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Add ``total``: the sum of ``value`` over the key's events up to this one in ``order``.

    ``bucket`` must never decrease along ``order`` (it is a coarsening of it).
    ``initial`` is an optional ``(key, total)`` table added to every running
    total of its key.
    """
    df = events.withColumn("_v", value).withColumn("_b", bucket)
    within = Window.partitionBy(key, "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = df.withColumn("_local", F.sum("_v").over(within))
    per_bucket = df.groupBy(key, "_b").agg(F.sum("_v").alias("_bt"))
    earlier = Window.partitionBy(key).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    shifts = per_bucket.select(key, "_b", F.coalesce(F.sum("_bt").over(earlier), F.lit(0)).alias("_shift"))
    # Each part is cast to the total's type first: adding wide decimals would
    # otherwise cost scale (38 digits of precision are all Spark keeps).
    shift = F.col("_shift").cast(total_type)
    if initial is not None:
        # Starting totals meet one row per key and bucket, never the events.
        seeds = initial.select(F.col(initial.columns[0]).alias(key), F.col(initial.columns[1]).alias("_seed"))
        shifts = shifts.join(seeds, key, "left")
        shift = shift + F.coalesce(F.col("_seed").cast(total_type), F.lit(0).cast(total_type))
    shifts = shifts.select(key, "_b", shift.cast(total_type).alias("_shift"))
    total = F.col("_local").cast(total_type) + F.col("_shift")
    return local.join(shifts, [key, "_b"]).withColumn("total", total.cast(total_type)).drop("_v", "_b", "_local", "_shift")


def _cumulate(kind: str):
    def update(key, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        chunks = list(pdfs)
        pdf = chunks[0] if len(chunks) == 1 else pd.concat(chunks, ignore_index=True)
        if pdf.empty:
            return
        pdf = pdf.sort_values(["_o1", "_o2", "_o3"], kind="stable")
        if state.exists:
            base = state.get[0]
        else:
            seed = pdf["_seed"].iloc[0]
            base = None if seed is None or (isinstance(seed, float) and pd.isna(seed)) else str(seed)
        if kind == "count":
            totals = pdf["_v"].astype("int64").cumsum() + (int(base) if base is not None else 0)
            last = str(int(totals.iloc[-1]))
            values = totals.to_numpy()
        else:
            start = Decimal(base) if base is not None else Decimal(0)
            values = list(accumulate((Decimal(0) if v is None else v for v in pdf["_v"]), initial=start))[1:]
            last = str(values[-1])
        state.update((last,))
        yield pd.DataFrame({"_id1": pdf["_id1"].to_numpy(), "_id2": pdf["_id2"].to_numpy(), "_key": key[0], "total": values})

    return update


def running_totals_stream(
    events: DataFrame,
    key: str,
    value: Column,
    order: Sequence[str],
    ids: Sequence[str],
    total_type: DataType,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Streaming per-event running totals: ``(ids..., key, total)`` rows, one per event.

    ``order`` names three columns that order a key's events; ``ids`` two columns
    that identify an event. ``total_type`` is ``LongType`` for counts or a
    decimal type for sums. ``initial`` is an optional static ``(key, total)``
    table of starting totals.
    """
    if len(order) != 3 or len(ids) != 2:
        raise ValueError("order needs three columns and ids two")
    kind = "sum" if isinstance(total_type, DecimalType) else "count"
    value_type = total_type
    df = events.select(
        F.col(key).alias("_k"),
        value.cast(value_type).alias("_v"),
        *[F.col(c).alias(f"_o{i + 1}") for i, c in enumerate(order)],
        *[F.col(c).alias(f"_id{i + 1}") for i, c in enumerate(ids)],
    )
    if initial is not None:
        seeds = initial.select(
            F.col(initial.columns[0]).alias("_k"), F.col(initial.columns[1]).cast("string").alias("_seed")
        )
        df = df.join(seeds, "_k", "left")
    else:
        df = df.withColumn("_seed", F.lit(None).cast("string"))
    id_fields = [StructField(f"_id{i + 1}", events.schema[c].dataType) for i, c in enumerate(ids)]
    out_schema = StructType(id_fields + [StructField("_key", StringType()), StructField("total", total_type)])
    state_schema = StructType([StructField("total", StringType())])
    result = df.groupBy("_k").applyInPandasWithState(
        _cumulate(kind), out_schema, state_schema, "append", GroupStateTimeout.NoTimeout
    )
    return result.select(
        *[F.col(f"_id{i + 1}").alias(c) for i, c in enumerate(ids)],
        F.col("_key").alias(key),
        "total",
    )


def running_totals_writer(
    spark,
    key: str,
    value: Column,
    order: Sequence[str],
    ids: Sequence[str],
    bucket: Column,
    total_type: DataType,
    out_path: str,
    store: str,
    initial: DataFrame | None = None,
    compact: int | None = 100,
):
    """A ``foreachBatch`` function computing per-event running totals with window functions.

    For micro-batch ``n``: the totals each key reached in the batches before it
    come from the counter store (or ``initial`` for keys not seen yet); the
    batch's events get their running totals from :func:`running_totals` (hot
    keys split by ``bucket``); the rows go to ``out_path`` under
    ``batch_id=n`` and each key's last total to the store under batch ``n``.
    A replayed batch reads the same earlier totals and writes the same rows
    and totals again; :func:`read_running_totals` drops the repeats.
    """
    from creditlens.streaming.counters import compact_every, read_counters_before, with_adaptive_plans, write_counters

    @with_adaptive_plans
    def process(batch: DataFrame, batch_id: int) -> None:
        before = read_counters_before(spark, store, batch_id).select(
            F.col("key").alias(key), F.col("value").cast(total_type).alias("_before")
        )
        if initial is not None:
            seeds = initial.select(
                F.col(initial.columns[0]).alias(key), F.col(initial.columns[1]).cast(total_type).alias("_seed")
            )
            start = seeds.join(before, key, "full").select(
                key, F.coalesce(F.col("_before"), F.col("_seed")).alias("_start")
            )
        else:
            start = before.withColumnRenamed("_before", "_start")
        # The batch feeds two branches of one plan (per-bucket runs and bucket
        # totals): keep it so the stream's own operators run once per batch.
        batch = batch.persist()
        rows = running_totals(batch, key, value, order, bucket, total_type, initial=start).persist()
        try:
            (
                rows.select(*ids, key, "total")
                .withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                .write.mode("append")
                .partitionBy("batch_id")
                .parquet(out_path)
            )
            last = rows.groupBy(key).agg(F.max_by("total", F.struct(*order)).alias("total"))
            write_counters(last, batch_id, store, key, "total")
            compact_every(spark, store, batch_id, compact)
        finally:
            rows.unpersist()
            batch.unpersist()

    return process


def read_running_totals(spark, out_path: str, ids: Sequence[str], key: str, schema: str | None = None) -> DataFrame:
    """Rows written by :func:`running_totals_writer`, one per event.

    With a ``schema`` the folder may hold no rows at all.
    """
    return (spark.read.schema(schema) if schema else spark.read).parquet(out_path).dropDuplicates(list(ids)).select(*ids, key, "total")
