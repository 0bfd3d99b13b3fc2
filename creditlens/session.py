"""Session settings and the shared working folder.

Every job reads ``spark.checkpoint.dir`` from the session: on a cluster it names a
shared, fault-tolerant folder (HDFS, S3, ...). Result tables that a job writes
and reads back, stream checkpoints and lineage cuts live under it. A local
session without that setting gets a fresh folder of its own; a cluster session
without it is refused, since a machine-local folder would not survive the loss
of an executor.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on. Times carry no zone in the data, and the
# analyses never convert them; UTC keeps any implicit conversion an identity.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(app_name: str = "creditlens", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create (or return) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A folder of its own is made only when the setting is unset and Spark runs
    in local mode. The Spark context remembers it for the next caller.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not root and not context.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; a cluster job needs a shared folder for its "
                "checkpoints and result tables"
            )
        context.setCheckpointDir(root or tempfile.mkdtemp(prefix="creditlens-"))
    return (root or context.getCheckpointDir()).rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder path under the shared root, for one run of one job."""
    return f"{checkpoint_root(spark)}/creditlens/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back, so that later steps don't compute it again."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
