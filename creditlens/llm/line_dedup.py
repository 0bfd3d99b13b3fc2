"""Drop lines that an earlier document already holds, with levelled sorted runs of line hashes.

Documents arrive in batches of ascending ``doc_id``. The hashes of all lines
seen so far lie in *runs*: tables bucketed and sorted by hash. A new batch is
merge-joined with the runs: a line found there is a repeat, the rest are new
and become a run of their own. When a level holds ``fanout`` runs they are
compacted into one run of the next level, so a batch meets a number of runs
that grows with the logarithm of the number of batches.

Only hashes and positions are shuffled by line; the text itself moves once, to
meet the positions that its document loses.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, stored, unused, whole_text
from creditlens.session import new_work_dir

HASH = ["h1", "h2"]
_SPACE = " \t\n\x0b\x0c\r"


class HashRuns:
    """Line hashes seen so far, in levelled sorted runs under the session's shared folder."""

    def __init__(self, spark: SparkSession, fanout: int = 2, buckets: int | None = None):
        self.spark = spark
        self.fanout = fanout
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[DataFrame]] = []
        self.tables: list[str] = []

    def _write(self, hashes: DataFrame) -> DataFrame:
        path = new_work_dir(self.spark, "line-run")
        name = "line_run_" + path.rsplit("-", 1)[-1]
        self.tables.append(name)
        (
            hashes.select(*HASH)
            .repartition(self.buckets, *HASH)
            .write.bucketBy(self.buckets, *HASH)
            .sortBy(*HASH)
            .option("path", path)
            .saveAsTable(name)
        )
        return self.spark.table(name)

    def close(self) -> None:
        """Take the runs out of the session's catalog. Their files stay in the shared folder."""
        for name in self.tables:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        self.tables, self.levels = [], []

    def add(self, hashes: DataFrame) -> None:
        """Store distinct new hashes as a run and compact every level that is full."""
        run, level = self._write(hashes), 0
        while True:
            if len(self.levels) == level:
                self.levels.append([])
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run = self._write(reduce(DataFrame.unionAll, self.levels[level]))
            self.levels[level] = []
            level += 1

    def marked(self, hashes: DataFrame) -> DataFrame:
        """``hashes`` with ``seen``: whether any run holds the hash."""
        seen = F.lit(False)
        for i, run in enumerate(r for level in self.levels for r in level):
            flag = f"in_run_{i}"
            hashes = hashes.join(run.withColumn(flag, F.lit(True)), HASH, "left")
            seen = seen | F.coalesce(F.col(flag), F.lit(False))
        return hashes.withColumn("seen", seen)


def line_keys(text: Column) -> Column:
    """Array of the text's lines, stripped of ASCII white space and with A-Z lower-cased."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    lines = F.split(F.translate(text, upper, lower), "\n", -1)
    return F.transform(lines, lambda x: F.btrim(x, F.lit(_SPACE)))


def repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """``(doc_id, dropped array<int>)``: positions, from 0 and ascending, of lines an earlier document holds.

    ``docs`` needs ``doc_id`` and ``text``. Lines of fewer than ``min_chars``
    code points are never dropped. A line repeated within the smallest document
    that holds it stays there every time. Documents that lose nothing give no row.
    Rows that share a ``doc_id`` count as one document.
    """
    spark = docs.sparkSession
    cuts = docs.stat.approxQuantile("doc_id", [i / batches for i in range(1, batches)], 0.01) if batches > 1 else []
    batch = sum((F.when(F.col("doc_id") > int(c), 1).otherwise(0) for c in sorted(set(cuts))), F.lit(0))
    lines = (
        docs.select("doc_id", batch.alias("batch"), F.posexplode(line_keys(whole_text())).alias("pos", "key"))
        .where(F.length("key") >= min_chars)
        .select("doc_id", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit("line"), "key").alias("h2"), "batch")
    )
    lines = stored(lines, "lines", "batch")
    runs = HashRuns(spark, fanout)
    dropped = []
    try:
        for i in range(len(set(cuts)) + 1):
            batch_lines = lines.where(F.col("batch") == i).drop("batch")
            holders = batch_lines.groupBy(*HASH).agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
            holders = stored(runs.marked(holders), "line-holders")
            repeats = holders.where(F.col("seen") | (F.col("first") != F.col("last")))
            dropped.append(
                batch_lines.join(repeats, HASH).where(F.col("seen") | (F.col("doc_id") != F.col("first"))).select("doc_id", "pos")
            )
            if i < len(set(cuts)):
                runs.add(holders.where(~F.col("seen")))
    finally:
        runs.close()
    positions = reduce(DataFrame.unionAll, dropped)
    return positions.groupBy("doc_id").agg(F.array_sort(F.collect_list("pos")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10, batches: int = 4, fanout: int = 2) -> DataFrame:
    """``docs`` with repeated lines removed from ``text``, plus ``n_lines`` and ``n_dropped``.

    A null text becomes an empty one, with one empty line. Lines that stay keep
    their order and are joined by line feeds. Other columns pass through.
    """
    key, dropped, lines, cuts = (unused(docs, name) for name in ("_id", "_dropped", "_lines", "_cuts"))
    gone = repeated_lines(docs, min_chars, batches, fanout).toDF(key, dropped)
    joined = (
        docs.join(gone, F.col("doc_id") == F.col(key), "left")
        .withColumn(lines, F.split(whole_text(), "\n", -1))
        .withColumn(cuts, F.concat(F.array(F.lit(-1)), F.coalesce(dropped, F.array().cast("array<int>")), F.array(F.size(lines))))
    )
    # The kept lines are the stretches between neighbouring cuts.
    kept = F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(cuts) - 1),
            lambda i: F.slice(lines, F.get(cuts, i - 1) + 2, F.get(cuts, i) - F.get(cuts, i - 1) - 1),
        )
    )
    text = F.when(F.col(dropped).isNull(), whole_text()).otherwise(F.array_join(kept, "\n"))
    return (
        joined.withColumn("n_lines", F.size(lines).cast("long"))
        .withColumn("n_dropped", F.coalesce(F.size(dropped), F.lit(0)).cast("long"))
        .withColumn("text", text)
        .drop(key, lines, cuts, dropped)
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: lines before, lines dropped, and the SHA-256 of the text that stays."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text"), 256).alias("kept_sha256"))
