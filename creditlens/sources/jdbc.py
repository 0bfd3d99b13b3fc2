"""Relational databases over JDBC: bulk export of a table and a parallel, split import.

The database URL, table names and connection properties are arguments. The
export declares column types (``createTableColumnTypes``) and raises any write
error. The import asks the database for the bounds of a split column and reads
the table as ``num_partitions`` range queries in parallel; Spark's range split
leaves the lowest range open below (and takes nulls) and the highest open
above, so every row is read exactly once whatever the bounds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from creditlens import schemas
from creditlens.sources.tables import conform

# Declared database types of the user table's columns. The nullable text
# column ``sex`` keeps the connector's default text type: some databases
# reject a typed null bound to a VARCHAR column of another text type.
USER_COLUMN_TYPES = "uid VARCHAR(64), age INT, active_date DATE, limit_amt DECIMAL(20,10)"


def export_table(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict | None = None,
    column_types: str | None = None,
    batchsize: int = 1000,
    num_connections: int | None = None,
) -> None:
    """Create ``table`` and bulk-insert every row of ``df``; fails if it exists."""
    writer = df.write.mode("errorifexists").option("batchsize", batchsize)
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    if num_connections:
        writer = writer.option("numPartitions", num_connections)
    writer.jdbc(url, table, properties=properties or {})


def read_table(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def _bound_text(v) -> str:
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat(sep=" ") if isinstance(v, dt.datetime) else v.isoformat()
    return str(v)


def split_read(
    spark: SparkSession,
    url: str,
    table: str,
    split_column: str,
    num_partitions: int,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` in ``num_partitions`` parallel range queries on ``split_column``.

    The column must be numeric, a date or a timestamp. Its bounds come from one
    ``MIN``/``MAX`` query run in the database.
    """
    props = properties or {}
    column = f'"{split_column}"'  # quoted, as Spark created the column
    bounds = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
        .options(**props)
        .load()
        .collect()[0]
    )
    bounds = {k.lower(): v for k, v in bounds.asDict().items()}
    if bounds["lo"] is None or num_partitions <= 1 or bounds["lo"] == bounds["hi"]:
        return spark.read.jdbc(url, table, properties=props)
    return (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", split_column)
        .option("lowerBound", _bound_text(bounds["lo"]))
        .option("upperBound", _bound_text(bounds["hi"]))
        .option("numPartitions", num_partitions)
        .options(**props)
        .load()
    )


def export_users(users: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Bulk-load users into a new database table with declared column types."""
    export_table(conform(users, schemas.USERS), url, table, properties, USER_COLUMN_TYPES)


def read_users(spark: SparkSession, url: str, table: str, properties: dict | None = None) -> DataFrame:
    return conform(read_table(spark, url, table, properties), schemas.USERS)


def import_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    target_table: str,
    location_root: str,
    entity: str,
    split_column: str,
    num_partitions: int = 8,
    properties: dict | None = None,
    database: str = "default",
) -> DataFrame:
    """Copy a database table of an entity into a warehouse table with a split read; returns the warehouse table."""
    from creditlens.sources.catalog import load_catalog_table

    rows = conform(split_read(spark, url, table, split_column, num_partitions, properties), schemas.ENTITIES[entity])
    qualified = load_catalog_table(spark, rows, target_table, location_root, database)
    return spark.table(qualified)


def import_users(
    spark: SparkSession,
    url: str,
    table: str,
    target_table: str,
    location_root: str,
    split_column: str = "active_date",
    num_partitions: int = 8,
    properties: dict | None = None,
    database: str = "default",
) -> DataFrame:
    """Copy the database's user table into a warehouse table, split by activation date."""
    return import_jdbc_table(
        spark, url, table, target_table, location_root, "users", split_column, num_partitions, properties, database
    )


def csv_to_jdbc(spark: SparkSession, path: str, url: str, table: str, properties: dict | None = None) -> None:
    """Bulk-load a user CSV export (header line skipped) into a new database table."""
    from creditlens.sources.tables import scan_csv

    export_users(scan_csv(spark, path, "users", header=True), url, table, properties)
