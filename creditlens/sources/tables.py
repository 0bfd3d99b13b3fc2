"""Typed table readers.

Tables are read with the declared schema of their entity. Columns are selected
by name and cast to the declared type, so a missing column fails the job at
analysis time instead of silently reading as nulls, while Catalyst still prunes
columns and pushes filters into the Parquet scan (a cast to the type a column
already has is removed by the optimizer).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df`` to ``schema``; older column spellings are accepted.

    Raises ``ValueError`` naming the missing columns.
    """
    available = {c.lower(): c for c in df.columns}
    for alias, canonical in schemas.COLUMN_ALIASES.items():
        if canonical not in available and alias in available:
            df = df.withColumnRenamed(available[alias], canonical)
            available[canonical] = canonical
    missing = [f.name for f in schema.fields if f.name.lower() not in available]
    if missing:
        raise ValueError(f"input lacks column(s) {missing}; has {df.columns}")
    return df.select(
        [F.col(available.get(f.name.lower(), f.name)).cast(f.dataType).alias(f.name) for f in schema.fields]
    )


def scan_parquet(spark: SparkSession, path: str, entity: str) -> DataFrame:
    """Read a Parquet table of an entity with its declared schema."""
    return conform(spark.read.parquet(path), schemas.ENTITIES[entity])


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of ``<name>.parquet`` tables."""
    return scan_parquet(spark, table_path(data_dir, name), name)


def scan_csv(spark: SparkSession, path: str, entity: str, header: bool = True) -> DataFrame:
    """Read comma-separated files of an entity with its declared schema.

    Fields bind by position; the header line is skipped when ``header`` is set.
    Malformed values read as null (Spark's permissive mode); use
    :mod:`creditlens.sources.text` for validated ingest with a quarantine.
    """
    schema = schemas.ENTITIES[entity]
    return (
        spark.read.option("header", str(header).lower())
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "true")
        .option("ignoreTrailingWhiteSpace", "true")
        .option("dateFormat", "yyyy-MM-dd")
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss")
        .schema(schema)
        .csv(path)
    )


def sql_over_views(spark: SparkSession, tables: dict[str, DataFrame], sql: str) -> DataFrame:
    """Name DataFrames as temporary views and run one SQL statement over them."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def csv_to_parquet(spark: SparkSession, src: str, dst: str, entity: str, header: bool = True) -> None:
    """Convert CSV files of an entity to Parquet with the declared schema; fails if ``dst`` exists.

    For validated conversion with a quarantine of bad lines use
    :func:`creditlens.sources.text.ingest_files`.
    """
    scan_csv(spark, src, entity, header).write.mode("errorifexists").parquet(dst)
