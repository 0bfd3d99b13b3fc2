"""Mix sources by temperature: flatten their token shares, then fill a token budget with permuted blocks.

A source that holds share ``p`` of all tokens gets a weight in proportion to
``p ** a``. The exponent ``a`` is bisected to the largest value that gives the
weights the wanted entropy, and raised again where a small source would then be
repeated more often than allowed. Each source is realised as whole passes over
its documents plus a part of one more pass: its documents lie in blocks of
bounded size, the blocks are permuted, and the part takes them in that order up
to the source's budget.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, stored, unused, whole_text

_LEVELS = 5  # Bisection steps that one aggregation evaluates together.


def _weight_figures(shares: DataFrame, exponents: list[float]) -> dict[float, tuple[float, float, float]]:
    """Per exponent: the weights' sum before normalising, their entropy, and largest over smallest repetition."""
    rows = (
        shares.withColumn("a", F.explode(F.array(*map(F.lit, exponents))))
        .groupBy("a")
        .agg(
            F.sum(F.exp(F.col("a") * F.log("share"))).alias("z"),
            F.sum(F.exp(F.col("a") * F.log("share")) * F.col("a") * F.log("share")).alias("zl"),
            F.max(F.exp((F.col("a") - 1) * F.log("share"))).alias("most"),
            F.min(F.exp((F.col("a") - 1) * F.log("share"))).alias("least"),
        )
        .collect()
    )
    return {r["a"]: (r["z"], math.log(r["z"]) - r["zl"] / r["z"], r["most"] / r["least"]) for r in rows}


def _bisect(shares: DataFrame, holds, low: float = 0.0, high: float = 1.0, rounds: int = 6) -> tuple[float, float]:
    """Neighbouring exponents in [low, high]: the last for which ``holds`` is true, and the first for which it isn't.

    Both are the same end of the range where ``holds`` never changes. All midpoints that the next few halvings can reach are evaluated in one job.
    """
    for _ in range(rounds):
        cells = 2**_LEVELS
        grid = [low + (high - low) * i / cells for i in range(cells + 1)]
        figures = _weight_figures(shares, grid)
        left, right = 0, cells
        if holds(figures[high]) or not holds(figures[low]):
            return (high, high) if holds(figures[high]) else (low, low)
        while right - left > 1:
            middle = (left + right) // 2
            left, right = (middle, right) if holds(figures[grid[middle]]) else (left, middle)
        low, high = grid[left], grid[right]
    return low, high


def temperature_exponent(shares: DataFrame, entropy_share: float, max_spread: float) -> float:
    """Exponent for ``shares`` (a positive ``share`` per source).

    The weights' entropy reaches ``entropy_share`` of the largest possible one,
    unless the most repeated source would then be taken more than ``max_spread``
    times as often as the least repeated one.
    """
    n = shares.count()
    if n < 2:
        return 1.0
    wanted = entropy_share * math.log(n) - 1e-12
    by_entropy, _ = _bisect(shares, lambda f: f[1] >= wanted)
    _, by_spread = _bisect(shares, lambda f: f[2] > max_spread)
    return max(by_entropy, by_spread)


def mix_sources(
    docs: DataFrame,
    entropy_share: float = 0.97,
    max_repeats: float = 4.0,
    budget_tokens: int | None = None,
    block_docs: int = 1000,
    seed: int = 0,
) -> DataFrame:
    """One row for every time a document is taken: ``doc_id, source, tokens, pass, mix_at``.

    ``pass`` counts a source's passes from 0. ``mix_at``, from 0 to 1, orders the
    mixture: sorted by it, every source is spread evenly. Without a budget the
    mixture is as small as it can be with every document taken at least once, and
    no source is then taken more than ``max_repeats`` times. A null source counts
    as a source of its own. Documents without words have no tokens; they are
    taken with their block.
    """
    spark = docs.sparkSession
    words = F.size(F.filter(F.split(whole_text(), r"[ \t-\r]+"), lambda w: w != ""))
    sized = stored(docs.select("doc_id", F.struct("source").alias("of"), words.cast("long").alias("tokens")), "doc-tokens")
    sources = sized.groupBy("of").agg(F.sum("tokens").alias("size"), F.count("*").alias("docs"))
    sources = stored(sources, "source-tokens")
    total = sources.agg(F.sum("size")).first()[0] or 0
    shares = sources.where("size > 0").select("of", "size", (F.col("size") / max(total, 1)).alias("share"))
    exponent = temperature_exponent(shares, entropy_share, max_repeats)
    z, _, _ = _weight_figures(shares, [exponent]).get(exponent, (1.0, 0.0, 1.0)) if total else (1.0, 0.0, 1.0)
    weight = F.exp(F.col("exponent") * F.log(F.col("size") / total)) / z if total else F.lit(0.0)
    plan = sources.withColumn("exponent", F.lit(exponent)).withColumn("weight", F.when(F.col("size") > 0, weight))
    if budget_tokens is None:
        budget = plan.agg(F.max(F.col("size") / F.col("weight"))).first()[0] or 0.0
    else:
        budget = float(budget_tokens)
    # A source without tokens is taken once. Rounding keeps whole passes whole.
    passes = F.coalesce(F.round(F.col("weight") * budget / F.col("size"), 9), F.lit(1.0))
    plan = stored(
        plan.select(
            "of", "size", passes.alias("passes"), F.ceil(F.col("docs") / block_docs).cast("long").alias("blocks")
        ),
        "source-plan",
    )

    placed = sized.join(plan, "of").withColumn("block", F.expr(f"pmod(xxhash64(doc_id, {seed}), blocks)"))
    blocks = placed.groupBy("of", "block").agg(F.sum("tokens").alias("block_tokens"), F.first("passes").alias("passes"), F.first("size").alias("size"))
    blocks = blocks.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)))
    permuted = Window.partitionBy("of", "pass").orderBy(F.xxhash64("block", "pass", F.lit(seed)), "block")
    before = F.coalesce(F.sum("block_tokens").over(permuted.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    left = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("passes") - F.col("pass"))) * F.col("size")
    blocks = blocks.withColumn("before", before).withColumn("room", F.round(left - F.col("before"), 3))
    # The first pass also takes the blocks without tokens, wherever they lie: they need no room.
    empty = (F.col("block_tokens") == 0) & (F.col("pass") == 0)
    blocks = blocks.withColumn("room", F.when(empty, F.greatest("room", F.lit(0.0))).otherwise(F.col("room")))
    blocks = stored(blocks.where((F.col("room") > 0) | empty).drop("passes", "size"), "mixture-blocks")

    taken = placed.join(blocks, ["of", "block"])
    whole = taken.where("room >= block_tokens")
    # At most one block for each source is cut; its documents are taken in a random order.
    inside = Window.partitionBy("of", "pass", "block").orderBy(F.xxhash64("doc_id", "pass", F.lit(seed)), "doc_id")
    cut = taken.where("room < block_tokens").withColumn("upto", F.sum("tokens").over(inside)).where("upto <= room").drop("upto")
    within = F.expr(f"pmod(xxhash64(doc_id, pass, {seed}), 1000000) / 1000000") * F.col("block_tokens")
    at = (F.col("pass") * F.col("size") + F.col("before") + within) / (F.col("passes") * F.col("size"))
    return whole.unionByName(cut).select(
        "doc_id", F.col("of.source").alias("source"), "tokens", "pass", F.least(F.lit(1.0), F.coalesce(F.when(F.col("size") > 0, at), F.lit(0.0))).alias("mix_at")
    )


def with_mixture(docs: DataFrame, entropy_share: float = 0.97, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """``docs`` as often as the mixture takes each document; all columns pass through.

    Rows that share a ``doc_id`` are each taken as often as the one of them that
    the mixture takes most.
    """
    mixed = mix_sources(docs, entropy_share, max_repeats, seed=seed)
    key, times, copy = (unused(docs, name) for name in ("_id", "_times", "_copy"))
    # The first pass takes every row once, so it tells how many rows share the id.
    often = F.ceil(F.count("*") / F.count_if(F.col("pass") == 0)).cast("int")
    taken = mixed.groupBy(F.col("doc_id").alias(key)).agg(often.alias(times))
    taken = docs.join(taken, F.col("doc_id").eqNullSafe(F.col(key)))
    return taken.withColumn(copy, F.explode(F.array_repeat(F.lit(0), F.col(times)))).select(*(f"`{c}`" for c in docs.columns))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of all documents by source."""
    return mix_sources(read_table(spark, data_dir, "documents").select("doc_id", "source", "text"))
