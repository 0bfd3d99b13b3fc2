"""Document fingerprints from closed syncmers: anchors that depend on their own words alone.

A k-mer is ``k`` consecutive words. It is a closed syncmer when the smallest
hash among its inner runs of ``s`` words lies at its first or last inner run.
Whether a k-mer is chosen never depends on what surrounds it, so a passage
yields the same anchors wherever it stands, and two texts can be matched by the
anchors they share. About ``2 / (k - s + 1)`` of all k-mers are chosen, and any
stretch of ``2k`` words holds at least one.

Everything is built from array functions: one pass over the words for the
hashes, and sliding minima by doubling the window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, stored, whole_text

_BLOCK = 4096  # Consecutive ids that share a group; unique ids bound its rows.


def _pairwise(values: Column, step: int, combine) -> Column:
    """``combine(values[i], values[i + step])`` for every i that has both."""
    return F.transform(
        F.slice(values, 1, F.greatest(F.size(values) - step, F.lit(0))),
        lambda x, i: combine(x, F.get(values, i + step)),
    )


def _doubled(df: DataFrame, name: str, width: int, combine) -> DataFrame:
    """Replace array ``name`` by ``combine`` over every window of ``width`` values.

    Each step is a projection of its own: an array that a lambda refers to has
    to be a column, or it would be computed anew for every element.
    """
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        df = df.withColumn(name, _pairwise(F.col(name), step, combine))
        covered += step
    return df


def with_anchors(df: DataFrame, text: str, out: str, k: int = 5, s: int = 1) -> DataFrame:
    """Add array column ``out``: 24-bit hashes of the text's closed syncmers in text order.

    Case is ignored. A text of fewer than ``k`` words, or one where no k-mer is
    chosen, gives one anchor, the hash of all its words; one without words gives none.
    """
    words, inner, low = f"_{out}_words", f"_{out}_inner", f"_{out}_low"
    split = F.filter(F.split(F.lower(whole_text(text)), r"[ \t-\r]+"), lambda w: w != "")
    df = df.withColumn(words, F.transform(split, lambda w: F.xxhash64(w)))
    df = _doubled(df.withColumn(inner, F.col(words)), inner, s, lambda a, b: F.xxhash64(a, b))
    df = _doubled(df.withColumn(low, F.col(inner)), low, k - s + 1, F.least)
    at_edge = F.transform(
        low, lambda m, i: F.when((F.get(inner, i) == m) | (F.get(inner, i + (k - s)) == m), i + 1)
    )
    short = lambda h: F.hex(F.shiftrightunsigned(h, 40))
    chosen = F.transform(F.array_compact(at_edge), lambda i: short(F.xxhash64(F.slice(words, i, k))))
    whole = F.when(F.size(words) > 0, F.array(short(F.xxhash64(words)))).otherwise(F.array().cast("array<string>"))
    df = df.withColumn(out, chosen)
    return df.withColumn(out, F.when(F.size(out) > 0, F.col(out)).otherwise(whole)).drop(words, inner, low)


def likeness(a: str, b: str) -> Column:
    """Dice coefficient of two arrays' distinct anchors: 1 for equal sets (two empty ones included), 0 for disjoint."""
    both = F.size(F.array_distinct(a)) + F.size(F.array_distinct(b))
    return F.when(both == 0, 1.0).otherwise(2 * F.size(F.array_intersect(a, b)) / both)


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id, text, next_text``: the text of the next smaller ``doc_id``; the smallest is followed by the largest.

    Ids are grouped in ranges of fixed width. Since no id occurs twice, a group
    is bounded whatever the table's size, and its texts meet in one shuffle. The
    last document of a group needs the first one of the next group below; those
    few texts are copied into the group beforehand.
    """
    docs = docs.select("doc_id", "text")
    group = F.floor(F.col("doc_id") / _BLOCK)
    ends = docs.groupBy(group.alias("group")).agg(F.max("doc_id").alias("head"))
    ends = stored(ends, "id-groups")
    order = Window.orderBy(F.desc("group"))  # One row for each range of ids.
    heads = ends.select("group", F.coalesce(F.lead("head").over(order), F.first("head").over(order)).alias("head"))
    heads = stored(heads, "next-heads")
    copies = docs.join(heads, docs["doc_id"] == heads["head"]).select(
        "group", F.lit(None).cast("long").alias("doc_id"), whole_text().alias("text")
    )
    rows = docs.select(group.alias("group"), "doc_id", whole_text().alias("text")).unionByName(copies)
    below = Window.partitionBy("group").orderBy(F.desc_nulls_last("doc_id"))
    return rows.withColumn("next_text", F.lead("text").over(below)).where("doc_id IS NOT NULL").drop("group")


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and an edited form of it whose last third comes from the next document.

    The likeness of both fingerprints, and that to the next document's, show how
    well the anchors hold a text together and keep different texts apart.
    """
    docs = with_next_text(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    docs = docs.withColumn("n_chars", F.length("text").cast("long"))
    third = F.floor(F.col("n_chars") / 3).cast("int")
    docs = docs.withColumn(
        "edited", F.concat(F.expr("left(text, int(n_chars - floor(n_chars / 3)))"), F.left("next_text", third))
    )
    for text, out in (("text", "own"), ("edited", "changed"), ("next_text", "following")):
        docs = with_anchors(docs, text, out)
    return docs.select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        F.array_join("own", "-").alias("fingerprint"),
        F.array_join("changed", "-").alias("edited_fingerprint"),
        likeness("own", "changed").cast("double").alias("near_edited"),
        likeness("own", "following").cast("double").alias("near_next"),
    )
