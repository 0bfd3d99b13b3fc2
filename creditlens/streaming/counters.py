"""A counter store written after every micro-batch and read as latest values.

Layout: Parquet rows ``(key, value)`` under ``batch_id=<n>`` folders. After each
micro-batch the totals that changed are appended under that batch's id as
**absolute** values, never as increments, so:

* the current value of a key is its value in the highest batch holding it;
* a batch replayed after a failure writes the same absolute values again under
  the same id, which leaves every current value unchanged;
* a restart from the stream's checkpoint resumes the totals from Spark's state
  store, so nothing is lost or counted twice.

Keep one store per stream checkpoint: batch ids restart with a new checkpoint.

Compaction (:func:`compact_counters`) never deletes: it writes the current
values up to some batch as a snapshot beside the store
(``<store>_snapshots/upto=<n>.<attempt>``), and readers then combine the newest snapshot
with only the batch folders after it, which partition pruning skips to.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType, StructField, StructType

from creditlens.functions.columns import matches_glob


# Counts and amounts are stored alike, so every reader knows the type beforehand.
STORED = StructType(
    [StructField("key", StringType()), StructField("value", DecimalType(38, 10)), StructField("batch_id", LongType())]
)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def with_adaptive_plans(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Run a ``foreachBatch`` function with adaptive execution, which Spark turns off in a stream's session."""
    name = "spark.sql.adaptive.enabled"

    def run(batch: DataFrame, batch_id: int) -> None:
        conf = batch.sparkSession.conf
        before = conf.get(name)
        conf.set(name, "true")
        try:
            process(batch, batch_id)
        finally:
            conf.set(name, before)

    return run


def write_counters(batch: DataFrame, batch_id: int, store: str, key: str, value: str, transform: Callable[[Column], Column] | None = None) -> None:
    """Append one micro-batch's changed totals as absolute values."""
    v = F.col(value) if transform is None else transform(F.col(value))
    (
        batch.select(F.col(key).alias("key"), v.cast(DecimalType(38, 10)).alias("value"))
        .withColumn("batch_id", F.lit(batch_id).cast(LongType()))
        .write.mode("append")
        .partitionBy("batch_id")
        .parquet(store)
    )


def counter_writer(
    store: str,
    key: str,
    value: str,
    transform: Callable[[Column], Column] | None = None,
    compact: int | None = None,
):
    """A ``foreachBatch`` function writing to ``store``, snapshotting it every ``compact`` batches."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_counters(batch, batch_id, store, key, value, transform)
        compact_every(batch.sparkSession, store, batch_id, compact)

    return write


def _latest_snapshot(spark: SparkSession, store: str, before: int | None = None) -> tuple[int, str] | None:
    """The newest complete snapshot, of those that hold only batches before ``before``."""
    root = f"{store.rstrip('/')}_snapshots"
    if not path_exists(spark, root):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(root)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    for status in fs.listStatus(hpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("upto="):
            upto = int(name[len("upto="):].split(".")[0])
            if before is None or upto < before:
                found.append((upto, f"{root}/{name}"))
    return next((s for s in sorted(found, reverse=True) if path_exists(spark, f"{s[1]}/_SUCCESS")), None)


def _stored(spark: SparkSession, store: str, before: int | None = None) -> DataFrame:
    """Stored ``(key, value, batch_id)`` rows: the newest snapshot plus the batches after it.

    The schema is declared: a store whose batches were all empty has no file to infer it from.
    """
    rows = spark.createDataFrame([], STORED)
    snapshot = _latest_snapshot(spark, store, before)
    if snapshot is not None:
        rows = spark.read.schema(STORED).parquet(snapshot[1])
    if path_exists(spark, store):
        later = spark.read.schema(STORED).parquet(store)
        if snapshot is not None:
            later = later.where(F.col("batch_id") > snapshot[0])
        if before is not None:
            later = later.where(F.col("batch_id") < before)
        rows = rows.unionByName(later) if snapshot is not None else later
    return rows


def read_counters(spark: SparkSession, store: str, glob: str | None = None) -> DataFrame:
    """Current ``(key, value)`` of every counter, optionally of keys matching a glob.

    A key's current value is the one written by the highest batch id.
    """
    stored = _stored(spark, store)
    if glob is not None:
        stored = stored.where(matches_glob(F.col("key"), glob))
    return stored.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def compact_every(spark: SparkSession, store: str, batch_id: int, every: int | None) -> None:
    """After batch ``batch_id`` is stored, snapshot the store every ``every`` batches."""
    if every and batch_id > 0 and batch_id % every == 0:
        compact_counters(spark, store, batch_id)


def compact_counters(spark: SparkSession, store: str, upto: int) -> str:
    """Snapshot the values as of batch ``upto`` (inclusive) beside the store; returns its path.

    Only batches that the stream has finished should be included. Nothing is
    deleted; readers use the newest complete snapshot.
    """
    stored = _stored(spark, store, before=upto + 1)
    target = f"{store.rstrip('/')}_snapshots/upto={upto}.{uuid.uuid4().hex[:12]}"
    latest = stored.groupBy("key").agg(
        F.max_by("value", "batch_id").alias("value"), F.max("batch_id").alias("batch_id")
    )
    latest.write.mode("errorifexists").parquet(target)
    return target


def read_counters_before(spark: SparkSession, store: str, batch_id: int) -> DataFrame:
    """Values of every counter as they stood after the batches before ``batch_id``."""
    stored = _stored(spark, store, before=batch_id)
    return stored.groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))


def key_value_writer(client_factory: Callable[[], object], namespace: str, key: str, value: str):
    """A ``foreachBatch`` function publishing absolute totals to a key-value store.

    ``client_factory`` is called once per partition on the executors and must
    return an object with ``hset(namespace, field, value)`` (a Redis client, for
    example). Values are set, never incremented, so a replayed batch changes
    nothing. Errors propagate and fail the batch.
    """

    def publish(rows) -> None:
        client = client_factory()
        for row in rows:
            client.hset(namespace, row[0], str(row[1]))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(F.col(key).cast("string"), F.col(value)).foreachPartition(publish)

    return write
