"""The two result tables the dashboard reads.

* The **per-user table** ``(uid, price_sum, loan_amount_sum)`` receives both
  per-user lists by appending, with no tag.
* The **tagged table** holds the three offline analyses in one wide layout;
  columns an analysis does not fill are null, and ``type`` tells them apart.

The tagged table on files is append-only: each write of a tag lands in a new
``type=<tag>/run=<id>`` folder, and readers take the latest run of each tag. A
rerun therefore replaces its own tag's rows for every reader, a failed write
never leaves a half-replaced tag, and nothing written earlier is deleted.
Partition pruning on ``type`` keeps a one-tag read from touching the others.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.window import Window

from creditlens import schemas

TAGS = {"loan_stats": "1", "activation": "2", "no_discount_no_loan": "3"}

_TAGGED_ON_DISK = StructType(
    [f for f in schemas.TAGGED_RESULTS.fields] + [StructField("run", StringType())]
)


_RUNS = "type string, run string"


def _run_id() -> str:
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:12]}"


def to_user_results(df: DataFrame, amount: str = "price_sum") -> DataFrame:
    """Lay a per-user list out as the per-user table; ``amount`` is stored as ``price_sum``."""
    return df.select(
        F.col("uid").cast("string").alias("uid"),
        F.col(amount).cast(schemas.USER_RESULTS["price_sum"].dataType).alias("price_sum"),
        F.col("loan_amount_sum").cast(schemas.USER_RESULTS["loan_amount_sum"].dataType).alias("loan_amount_sum"),
    )


def append_user_results(df: DataFrame, target: str, amount: str = "price_sum") -> None:
    """Append a per-user list to the per-user table stored as Parquet at ``target``."""
    to_user_results(df, amount).write.mode("append").parquet(target)


def read_user_results(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.schema(schemas.USER_RESULTS).parquet(target)


def to_tagged(df: DataFrame, tag: str) -> DataFrame:
    """Lay one analysis out in the tagged layout; missing columns become null."""
    cols = []
    for f in schemas.TAGGED_RESULTS.fields:
        if f.name == "type":
            cols.append(F.lit(tag).alias("type"))
        elif f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(cols)


def loan_stats_rows(stats: DataFrame) -> DataFrame:
    """Tag-1 rows from the per-(age, sex) loan statistics."""
    return to_tagged(stats.select("age", "sex", "avg_value", "max_value", "min_value"), TAGS["loan_stats"])


def activation_rows(horizons: DataFrame) -> DataFrame:
    """Tag-2 rows from the activation horizon counts."""
    return to_tagged(
        horizons.select(F.col("after").alias("loan_start"), F.col("n_user").alias("count_value")),
        TAGS["activation"],
    )


def no_discount_no_loan_rows(counts: DataFrame) -> DataFrame:
    """Tag-3 rows from the per-(age, sex) counts of never-discounted, never-borrowing users."""
    return to_tagged(counts.select("age", "sex", "count_value"), TAGS["no_discount_no_loan"])


def _runs_path(target: str) -> str:
    return f"{target.rstrip('/')}_runs"


def _record_run(spark: SparkSession, tags: list[str], run: str, target: str) -> None:
    """Note beside the table that a run is complete: one without rows replaces earlier rows, too."""
    spark.createDataFrame([(tag, run) for tag in tags], _RUNS).coalesce(1).write.mode("append").parquet(_runs_path(target))


def write_tagged_results(df: DataFrame, tag: str, target: str) -> str:
    """Store one analysis under ``tag``; returns the run id. Write errors propagate."""
    run = _run_id()
    rows = to_tagged(df, tag).drop("type")
    rows.write.mode("errorifexists").parquet(f"{target.rstrip('/')}/type={tag}/run={run}")
    _record_run(df.sparkSession, [tag], run, target)
    return run


def write_tagged_results_together(frames: dict[str, DataFrame], target: str) -> str:
    """Store several analyses, each under its tag, in one job with one run id; returns the run id."""
    run = _run_id()
    tagged = [to_tagged(df, tag) for tag, df in frames.items()]
    rows = tagged[0]
    for t in tagged[1:]:
        rows = rows.unionByName(t)
    rows.withColumn("run", F.lit(run)).write.mode("append").partitionBy("type", "run").parquet(target)
    _record_run(rows.sparkSession, list(frames), run, target)
    return run


def read_tagged_results(spark: SparkSession, target: str, tag: str | None = None) -> DataFrame:
    """The latest run of each tag (or of one tag) from the tagged table."""
    stored = spark.read.schema(_TAGGED_ON_DISK).parquet(target)
    if tag is not None:
        stored = stored.where(F.col("type") == F.lit(tag))
    latest = spark.read.schema(_RUNS).parquet(_runs_path(target)).groupBy("type").agg(F.max("run").alias("run"))
    return stored.join(latest, ["type", "run"], "left_semi").select(*[f.name for f in schemas.TAGGED_RESULTS.fields])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None, batchsize: int = 1000) -> None:
    """Append rows to a database table; errors are raised, never swallowed."""
    df.write.mode("append").option("batchsize", batchsize).jdbc(url, table, properties=properties or {})
