"""Reading tables and splitting text, shared by the text operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.session import new_work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table of the folder, read with Spark so that any store it can reach will do."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared root and read it back.

    Cuts the lineage in a way that survives lost executors, and gives later
    plans the table's true size.
    """
    path = new_work_dir(df.sparkSession, purpose)
    schema = df.schema
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores in front as it takes to clash with no column of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def whole_text(column: str | Column = "text") -> Column:
    """The text, or an empty one for null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def text_bytes(column: str | Column = "text") -> Column:
    """UTF-8 bytes of the text; Arrow hands them to Python without decoding."""
    return whole_text(column).cast("binary")


def stretches(texts: pa.Array, size: int) -> list[tuple[int, int]]:
    """Cut an array of texts into ranges of about ``size`` bytes; a longer text is in a range of its own or ends one."""
    filled = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64) // size
    cuts = [0, *(np.flatnonzero(np.diff(filled)) + 1).tolist(), len(texts)]
    return list(zip(cuts, cuts[1:])) if len(texts) else []


def words_of(data: bytes) -> list[bytes]:
    """Lower-case A-Z and split at ASCII white space.

    ``bytes.lower`` and ``bytes.split`` touch ASCII only, so accented letters
    and other kinds of space stay as they are.
    """
    return data.lower().split()


def in_fold(doc_id: str | Column, folds: int, remainder: int) -> Column:
    """True for documents whose crc32 of the id's text leaves ``remainder`` by ``folds``."""
    column = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(column.cast("string").cast("binary")) % folds == remainder, F.lit(False))


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """A record batch of the named columns, in the schema's order and types."""
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)
