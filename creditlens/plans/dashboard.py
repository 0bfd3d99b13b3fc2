"""Dashboard data sets: gap-filled series, matrices and aligned lists.

Inputs are results that are small by construction (capped top-k rows, one row
per age band and sex, five horizons, a handful of counters), reshaped with
:mod:`creditlens.operators.reshape`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from creditlens.operators.reshape import aligned_arrays, arrays_in_order, category_matrix, time_series
from creditlens.plans.activation import HORIZONS

# Chart measures of the loan statistics and the columns holding them.
MEASURES = {"avg": "avg_value", "max": "max_value", "min": "min_value"}


def spend_series_by_age(daily_spend: DataFrame) -> DataFrame:
    """One series per age band over the purchase days present: ``age, day, pos, cell``."""
    return time_series(daily_spend, "age", "buy_time", "total_price").select("age", "day", "pos", "cell")


def loan_series_by_sex(loans_by_bucket: DataFrame) -> DataFrame:
    """One series per sex over the bucket dates present: ``sex, day, pos, cell``."""
    return time_series(loans_by_bucket, "sex", "loan_time", "loan_amount").select("sex", "day", "pos", "cell")


def loan_stat_chart(stats: DataFrame, measures=("avg", "max", "min")) -> DataFrame:
    """Per measure, one series per sex over sorted age bands, two-decimal cells."""
    parts = []
    for m in measures:
        if m not in MEASURES:
            raise ValueError(f"unknown measure {m!r}; expected one of {sorted(MEASURES)}")
        parts.append(
            category_matrix(stats, "age", "sex", MEASURES[m]).select(F.lit(m).alias("measure"), "age", "sex", "cell")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def no_loan_chart(counts: DataFrame) -> DataFrame:
    """One series per sex over sorted age bands, integer cells."""
    return category_matrix(counts, "age", "sex", "count_value", kind="count")


def activation_arrays(horizons: DataFrame) -> DataFrame:
    """Horizon labels in report order and their user counts, as two aligned lists."""
    return arrays_in_order(
        horizons, "loan_start", "count_value", [label for label, _, _ in HORIZONS], "labels", "counts"
    )


def counter_arrays(counters: DataFrame) -> DataFrame:
    """Counters ``(key, value)`` as keys sorted as text and their values, aligned."""
    return aligned_arrays(counters, "key", "value", "keys", "values")
