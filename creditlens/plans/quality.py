"""Faults of the warehouse tables that distort the analyses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_quality(name: str, rows: DataFrame, known: DataFrame, is_users: bool = False) -> DataFrame:
    """One row with the number of rows, repeated rows, rows with a null, and rows of users that ``known`` lacks.

    Equal rows are counted first and users next, so neither a row repeated
    millions of times nor a very active user weighs on one task.
    """
    with_null = reduce(lambda a, b: a | b, (F.col(c).isNull() for c in rows.columns))
    distinct = rows.groupBy(*rows.columns).agg(F.count("*").alias("_n"))
    per_user = distinct.groupBy("uid").agg(
        F.sum("_n").alias("n"), F.count("*").alias("n_distinct"), F.sum(F.when(with_null, F.col("_n"))).alias("n_with_null")
    )
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    unknown, conflicting = F.lit(0).cast("long"), F.lit(0).cast("long")
    if is_users:
        conflicting = F.count_if(F.col("uid").isNotNull() & (F.col("n_distinct") > 1))
    else:
        per_user = per_user.join(known.withColumn("is_known", F.lit(True)), "uid", "left")
        unknown = total(F.when(F.col("uid").isNotNull() & F.col("is_known").isNull(), F.col("n")))
    return per_user.agg(
        total("n").alias("n_rows"),
        (total("n") - total("n_distinct")).alias("n_repeated"),
        total("n_with_null").alias("n_with_null"),
        unknown.alias("n_unknown_user"),
        conflicting.alias("n_conflicting_uid"),
    ).select(F.lit(name).alias("table_name"), "*")


def warehouse_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """A row per table, by name; ``users`` is the table that the others' users are looked up in."""
    known = tables["users"].select("uid").distinct()
    return reduce(DataFrame.unionAll, (table_quality(n, df, known, n == "users") for n, df in tables.items()))
