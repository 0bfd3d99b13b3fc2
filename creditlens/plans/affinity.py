"""Product categories that the same users buy."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_CELLS = 1 << 22  # Users times categories counted at a time.


def _common_buyers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of categories, with how many of the users have both.

    A matrix of users and categories times itself counts all pairs at once, so
    users with many categories cost no row for each of their pairs.
    """
    for batch in batches:
        lists = batch.column(0)
        coded = lists.flatten().dictionary_encode()
        names, codes = coded.dictionary, coded.indices.to_numpy()
        ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
        total = np.zeros((len(names), len(names)), np.float32)
        step = max(1, _CELLS // max(len(names), 1))
        for begin in range(0, len(lists), step):
            part = ends[begin : begin + step]
            low = ends[begin - 1] if begin else 0
            users = np.zeros((len(part), len(names)), np.float32)
            users[np.searchsorted(part, np.arange(low, part[-1]), "right"), codes[low : part[-1]]] = 1
            total += users.T @ users
        a, b = np.nonzero(np.triu(total, 1))
        if len(a):
            counts = pa.array(total[a, b].astype(np.int64))
            yield pa.RecordBatch.from_arrays([names.take(pa.array(a)), names.take(pa.array(b)), counts], ["a", "b", "n"])


def category_affinity(purchases: DataFrame) -> DataFrame:
    """Pairs of categories with a common buyer: buyers of both and of each, and ``lift``, their number over that expected by chance.

    A buyer of a category has at least one purchase there with a positive quantity.
    """
    bought = purchases.where("qty > 0 AND cate_id IS NOT NULL").groupBy("uid").agg(F.collect_set("cate_id").alias("categories"))
    pairs = bought.select("categories").mapInArrow(_common_buyers, "a string, b string, n long")
    both = pairs.groupBy(F.least("a", "b").alias("category_a"), F.greatest("a", "b").alias("category_b")).agg(F.sum("n").alias("n_both"))
    buyers = bought.select(F.explode("categories").alias("category")).groupBy("category").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        both = both.join(buyers.select(F.col("category").alias(f"category_{side}"), F.col("n").alias(f"n_{side}")), f"category_{side}")
    n = bought.agg(F.count("*")).scalar()
    lift = F.col("n_both").cast("double") * n / (F.col("n_a").cast("double") * F.col("n_b"))
    return both.select("category_a", "category_b", "n_both", "n_a", "n_b", lift.alias("lift"))
