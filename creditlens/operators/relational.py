"""Filters, joins, aggregates, ordering and set operations used by the analyses.

Where an operation is a single Spark call the analyses call Spark directly; the
helpers here carry a rule worth naming once (null handling, tie-breaking,
aggregating before a join).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_users(facts: DataFrame, users: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Inner equi-join on uid with the named user columns.

    Every matching pair counts: repeated user rows multiply their facts, and
    facts without a user row drop out. ``facts`` should already be aggregated
    per uid (and bucket) so that a hot account is one row per bucket here, not
    a skewed join key.
    """
    return facts.join(users.select("uid", *columns), "uid", "inner")


def exclude_users(users: DataFrame, *facts: DataFrame) -> DataFrame:
    """Users with no row in any of ``facts`` (each a frame with a uid column).

    A ``left_anti`` join on non-null uids: unlike ``NOT IN``, it needs no
    null-aware broadcast of the subquery and can shuffle at any size.
    """
    out = users
    for f in facts:
        out = out.join(f.select("uid").where(F.col("uid").isNotNull()).distinct(), "uid", "left_anti")
    return out


def order_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def earliest_rows(df: DataFrame, order: Sequence[str], n: int | None) -> DataFrame:
    """The first ``n`` rows by ascending ``order`` columns, nulls last.

    ``order`` should end with enough columns to make the order total, so the
    cut never falls through a tie. ``n=None`` keeps every row. Spark plans the
    order and limit as a distributed top-k (``TakeOrderedAndProject``).
    """
    ordered = df.orderBy(*order_nulls_last(order))
    return ordered if n is None else ordered.limit(n)
