"""Bring the account table up to date with a newer export of the accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens import schemas

_VALUES = [f.name for f in schemas.USERS if f.name != "uid"]


def newest_records(typed: DataFrame) -> DataFrame:
    """Each account's last line of an export: the greatest path, then the greatest line number."""
    last = F.max_by(F.struct(*_VALUES), F.struct("path", "line_no"))
    return typed.groupBy("uid").agg(last.alias("last")).select("uid", "last.*")


def merge_users(users: DataFrame, newest: DataFrame) -> DataFrame:
    """The account table after the export, with ``origin`` 'kept', 'updated' or 'added'.

    A record of ``newest`` replaces all rows of its ``uid`` as a whole, empty
    fields included. Rows of other accounts stay as they are, repeated ones too.
    """
    known = users.select("uid").distinct().withColumn("known", F.lit(True))
    incoming = newest.join(known, "uid", "left").select(
        *schemas.USERS.names, F.when(F.col("known"), "updated").otherwise("added").alias("origin")
    )
    kept = users.join(newest.select("uid"), "uid", "left_anti")
    return kept.select(*schemas.USERS.names, F.lit("kept").alias("origin")).unionAll(incoming)
