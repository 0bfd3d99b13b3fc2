"""Reshaping results into the dashboard's series and aligned lists.

A chart's grid is ``series x axis`` cells, and its input is already small: a
capped top-k result or one row per (age band, sex). The grid is therefore built
from one aggregate of that input with array functions -- axis and series as
sorted distinct arrays, cells as a map -- and exploded back into long rows, so
there is no join at all and no driver-side loop.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from creditlens.functions.columns import format_amount

GAP = "-"


def series_grid(
    df: DataFrame,
    series: str,
    axis: str,
    cell: Column,
    series_name: str | None = None,
    axis_name: str | None = None,
    axis_label: Column | None = None,
    with_pos: bool = False,
    series_needs_axis: bool = True,
) -> DataFrame:
    """One row per (series value, axis value) over the values present, gaps as ``-``.

    The axis holds every non-null axis value of ``df``. The series are the
    non-null series values -- of rows that also have an axis value when
    ``series_needs_axis``. Only rows with both values give a cell. ``cell`` is
    a string column; when several rows fall on one cell the largest text wins.
    ``axis_label`` formats the axis value (column ``a``) for output.
    """
    series_name = series_name or series
    axis_name = axis_name or axis
    cells = df.groupBy(F.col(series).alias("s"), F.col(axis).alias("a")).agg(F.max(cell).alias("c"))
    both = F.col("s").isNotNull() & F.col("a").isNotNull()
    series_rows = both if series_needs_axis else F.col("s").isNotNull()
    one = cells.agg(
        F.array_sort(F.collect_set("a")).alias("axis"),
        F.array_sort(F.collect_set(F.when(series_rows, F.col("s")))).alias("series"),
        F.map_from_entries(F.collect_list(F.when(both, F.struct(F.struct("s", "a"), F.col("c"))))).alias("cells"),
    )
    grid = one.select("cells", "axis", F.explode("series").alias("s")).select(
        "cells", "s", F.posexplode("axis").alias("i", "a")
    )
    label = axis_label if axis_label is not None else F.col("a")
    out = [
        F.col("s").alias(series_name),
        label.alias(axis_name),
    ]
    if with_pos:
        out.append((F.col("i") + 1).cast("int").alias("pos"))
    out.append(F.coalesce(F.try_element_at(F.col("cells"), F.struct("s", "a")), F.lit(GAP)).alias("cell"))
    return grid.select(out)


def time_series(df: DataFrame, series: str, time: str, value: str) -> DataFrame:
    """Series per ``series`` over the sorted dates present: ``day`` text, 1-based ``pos``, two-decimal cells."""
    return series_grid(
        df,
        series,
        time,
        format_amount(value),
        axis_name="day",
        axis_label=F.col("a").cast("date").cast("string"),
        with_pos=True,
    )


def category_matrix(df: DataFrame, axis: str, series: str, value: str, kind: str = "amount") -> DataFrame:
    """One series per ``series`` value over sorted ``axis`` values.

    ``kind='amount'`` writes two decimals rounded half up; ``kind='count'``
    writes integers as they are.
    """
    if kind == "amount":
        cell = format_amount(value)
    elif kind == "count":
        cell = F.col(value).cast("bigint").cast("string")
    else:
        raise ValueError(f"unknown cell kind {kind!r}")
    return series_grid(df, series, axis, cell, series_needs_axis=False).select(axis, series, "cell")


def aligned_arrays(df: DataFrame, key: str, value: str, key_name: str = "keys", value_name: str = "values") -> DataFrame:
    """Pairs as two aligned lists sorted by key; one row. For aggregated input only."""
    pairs = F.array_sort(F.collect_list(F.struct(F.col(key).alias("k"), F.col(value).alias("v"))))
    return df.agg(pairs.alias("p")).select(
        F.transform("p", lambda x: x["k"]).alias(key_name),
        F.transform("p", lambda x: x["v"]).alias(value_name),
    )


def arrays_in_order(df: DataFrame, key: str, value: str, order: Sequence[str], key_name: str, value_name: str) -> DataFrame:
    """Values of ``df`` looked up for a fixed list of keys, as two aligned lists; one row."""
    lookup = F.map_from_entries(F.collect_list(F.struct(F.col(key), F.col(value))))
    labels = F.array(*[F.lit(k) for k in order])
    return df.agg(lookup.alias("m")).select(
        labels.alias(key_name),
        F.transform(labels, lambda k: F.try_element_at(F.col("m"), k)).alias(value_name),
    )
