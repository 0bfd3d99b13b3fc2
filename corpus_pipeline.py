"""Turn a table of documents into token files for training a language model.

Each stage takes ``(spark, docs, data_dir)`` and works on the documents that the
stage before it kept. Between stages the documents are written as Parquet and
read again, so that a lost executor costs at most the stage it was working on.
All stages but the last return the columns of their input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from creditlens.llm import decontamination, jaccard, language_id, mixing, token_files
from creditlens.llm.common import read_table, stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters and those whose language the classifier isn't sure of."""
    return language_id.with_known_language(docs, language_id.train_language_model(docs))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the smallest id of each group of documents that share three quarters of their five-word runs."""
    return jaccard.without_near_copies(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold at least half of a benchmark item."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Flatten the sources' token shares; a document of a small source then comes several times, none is lost."""
    return mixing.with_mixture(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write the token files and return what they hold for each document."""
    return token_files.encode_and_read(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", mix),
    ("token files", write_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.lower().replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
