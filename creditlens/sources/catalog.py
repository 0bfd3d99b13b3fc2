"""Warehouse tables in the session catalog.

A load replaces a table in full: the old table is dropped and a new one is
created and filled from the input. Each load writes its files to a fresh
location under the warehouse root and registers the table there, so dropping
the previous definition never deletes files this run did not make, and a
failed load leaves no half-written table behind.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from creditlens import schemas
from creditlens.sources.tables import conform

# Warehouse table names, as the interactive queries know them.
WAREHOUSE_TABLES = {
    "users": "t_user",
    "purchases": "t_order",
    "loans": "t_loan",
    "page_clicks": "t_click",
    "loan_sums": "t_loan_sum",
}


def load_catalog_table(spark: SparkSession, df: DataFrame, table: str, location_root: str, database: str = "default") -> str:
    """Drop, create and load ``database.table`` from ``df``; returns the qualified name."""
    qualified = f"{database}.{table}"
    if not spark.catalog.databaseExists(database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location_root.rstrip('/')}/{database}.db'")
    location = f"{location_root.rstrip('/')}/{table}-{uuid.uuid4().hex}"
    # The old table stays readable until the new files are complete.
    df.write.mode("errorifexists").parquet(location)
    spark.sql(f"DROP TABLE IF EXISTS {qualified}")
    spark.catalog.createTable(qualified, path=location, source="parquet", schema=df.schema)
    return qualified


def swap_catalog_table(spark: SparkSession, location: str, schema: StructType, table: str, database: str = "default") -> str:
    """Point ``database.table`` to complete files at ``location``; returns the qualified name.

    An existing table changes over in a single catalog operation, so readers see
    the old rows or the new ones. Its old files stay where they are.
    """
    qualified = f"{database}.{table}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if not spark.catalog.tableExists(qualified):
        spark.catalog.createTable(qualified, path=location, source="parquet", schema=schema)
    elif [(f.name, f.dataType) for f in spark.table(qualified).schema] == [(f.name, f.dataType) for f in schema]:
        spark.sql(f"ALTER TABLE {qualified} SET LOCATION '{location}'")
        spark.catalog.refreshTable(qualified)
    else:
        raise ValueError(f"{qualified} has other columns than the new rows: {spark.table(qualified).columns}")
    return qualified


def scan_catalog_table(spark: SparkSession, table: str) -> DataFrame:
    return spark.table(table)


def load_warehouse(spark: SparkSession, inputs: dict[str, DataFrame], location_root: str, database: str = "default") -> DataFrame:
    """Replace the warehouse tables with ``inputs`` (entity name -> DataFrame).

    Each input is conformed to its entity's schema (older spellings such as
    ``load_time`` and ``limit`` are renamed). Returns ``(table_name, row_count)``
    with the row count of every table as stored after the load.
    """
    loaded = {}
    for entity, df in inputs.items():
        table = WAREHOUSE_TABLES.get(entity, entity)
        loaded[entity] = load_catalog_table(
            spark, conform(df, schemas.ENTITIES[entity]), table, location_root, database
        )
    counts = [
        spark.table(qualified).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(entity).alias("table_name"), "row_count"
        )
        for entity, qualified in loaded.items()
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
