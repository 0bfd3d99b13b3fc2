"""Ingest of comma-separated export lines.

Input is a DataFrame of raw lines ``(path, line_no, line)`` -- what
``spark.read.text`` gives, numbered per file -- so parsing is a projection
over the lines with Spark's own string functions: no per-row Python, no
driver round trip, and it scales with the number of input files.

Two parsing rules exist:

* **strict** (:func:`parse_export_lines`): a line must have exactly the
  entity's fields, each empty or valid; placeholders such as ``NA`` reject it.
  Rejected lines go to a quarantine with their path, number and raw text.
* **lenient** (:func:`order_lines`, :func:`loan_lines`): extra fields are
  ignored and empty amounts count as zero, as the per-user comparisons read
  their text files.

In both, fields are trimmed of spaces, tabs, CR and LF, and blank lines and
every repetition of the file's header are skipped wherever they occur.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, IntegerType, LongType
from pyspark.sql.window import Window

from creditlens import schemas
from creditlens.functions.columns import (
    WHITESPACE,
    empty_or_valid,
    nonempty,
    null_if_empty,
    parse_date,
    parse_decimal,
    parse_int,
    parse_timestamp_ntz,
    trimmed_fields,
)

# Folder prefixes of the three exports inside the lines table.
EXPORT_PREFIXES = {"users": "t_user/", "purchases": "t_order/", "loans": "t_loan/"}

# Placeholders for a missing value; a strict parse rejects a line holding one.
MISSING_MARKERS = ("NA", "-", "null", "n/a", "?")

# Field layout of each export: (column, kind, required).
FIELDS = {
    "users": [
        ("uid", "text", True),
        ("age", "int", False),
        ("sex", "text", False),
        ("active_date", "date", False),
        ("limit_amt", "decimal", False),
    ],
    "purchases": [
        ("uid", "text", True),
        ("buy_time", "date", False),
        ("price", "decimal", True),
        ("qty", "int", False),
        ("cate_id", "text", False),
        ("discount", "decimal", False),
    ],
    "loans": [
        ("uid", "text", True),
        ("loan_time", "timestamp", False),
        ("loan_amount", "decimal", True),
        ("plannum", "int", False),
    ],
}

_PARSERS = {
    "text": null_if_empty,
    "int": parse_int,
    "date": parse_date,
    "timestamp": parse_timestamp_ntz,
    "decimal": parse_decimal,
}


@dataclass
class IngestReport:
    """What an ingest run stored: typed rows and rejected lines."""

    target: str
    quarantine: str
    rows: int
    rejected: int


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of text files as ``(path, line_no, line)``, numbered from 1 per file.

    Files are read as ordinary splittable text. Lines are numbered within each
    split (a split lies in one task, in file order), and each split is shifted
    by the line count of the splits before it in the same file. That offset
    table has one row per split, a size Spark already tracks on the driver, so
    it is broadcast.
    """
    raw = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("seq"),
        F.col("value").alias("line"),
    )
    numbered = raw.withColumn("i", F.row_number().over(Window.partitionBy("path", "block").orderBy("seq")))
    sizes = numbered.groupBy("path", "block").agg(F.max("i").alias("n"))
    offsets = sizes.select(
        "path",
        "block",
        (F.sum("n").over(Window.partitionBy("path").orderBy("block")) - F.col("n")).alias("offset"),
    )
    return numbered.join(F.broadcast(offsets), ["path", "block"]).select(
        "path", (F.col("offset") + F.col("i")).cast(LongType()).alias("line_no"), "line"
    )


def _frame(lines: DataFrame, header: str) -> DataFrame:
    fields = trimmed_fields("line")
    return lines.select(
        "path",
        "line_no",
        "line",
        fields.alias("_f"),
        (F.btrim(F.col("line"), F.lit(WHITESPACE)) == "").alias("_blank"),
        (F.concat_ws(",", fields) == F.lit(header)).alias("_header"),
    )


def _strict(frame: DataFrame, entity: str) -> DataFrame:
    spec = FIELDS[entity]
    fields = F.col("_f")
    ok: Column = F.size(fields) == len(spec)
    typed = []
    for i, (name, kind, required) in enumerate(spec):
        text = F.get(fields, i)
        parsed = _PARSERS[kind](text)
        ok = ok & ~text.isin(*MISSING_MARKERS) & empty_or_valid(text, parsed)
        if required:
            ok = ok & nonempty(text)
        typed.append(parsed.cast(schemas.ENTITIES[entity][name].dataType).alias(name))
    return frame.select("path", "line_no", "line", "_blank", "_header", F.coalesce(ok, F.lit(False)).alias("_ok"), *typed)


def parse_export_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Strictly parse export lines of one entity.

    Returns every non-blank, non-header line with ``_ok`` telling whether it
    parsed, the raw ``line`` and the typed columns (null where it did not parse).
    """
    frame = _frame(lines, schemas.CSV_HEADERS[entity])
    return _strict(frame, entity).where(~F.col("_blank") & ~F.col("_header"))


def typed_rows(parsed: DataFrame, entity: str) -> DataFrame:
    names = [name for name, _, _ in FIELDS[entity]]
    return parsed.where(F.col("_ok")).select("path", "line_no", *names)


def rejected_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("_ok")).select("path", "line_no", F.col("line").alias("raw"))


def ingest_export(lines: DataFrame, entity: str, target: str, quarantine: str) -> IngestReport:
    """Parse export lines strictly, store typed rows and the quarantine as Parquet.

    Both writes fail when their target already exists. The counts come from
    metrics observed while writing, not from extra passes.
    """
    parsed = parse_export_lines(lines, entity)
    seen = Observation(f"ingest_{entity}")
    observed = parsed.observe(
        seen,
        F.count_if(F.col("_ok")).alias("rows"),
        F.count_if(~F.col("_ok")).alias("rejected"),
    )
    typed_rows(observed, entity).write.mode("errorifexists").parquet(target)
    rejected_rows(parsed).write.mode("errorifexists").parquet(quarantine)
    metrics = seen.get
    return IngestReport(target, quarantine, int(metrics["rows"]), int(metrics["rejected"]))


def scan_text(spark: SparkSession, path: str, entity: str, typed: bool = True) -> DataFrame:
    """Export files as rows of an entity: typed (strict parse, bad lines left out) or as trimmed text fields.

    Header lines and blank lines are dropped either way; no quoting.
    """
    lines = read_lines(spark, path)
    if typed:
        return typed_rows(parse_export_lines(lines, entity), entity)
    frame = _frame(lines, schemas.CSV_HEADERS[entity]).where(~F.col("_blank") & ~F.col("_header"))
    names = [name for name, _, _ in FIELDS[entity]]
    return frame.select("path", "line_no", *[F.get(F.col("_f"), i).alias(n) for i, n in enumerate(names)])


def ingest_files(spark: SparkSession, path: str, entity: str, target: str, quarantine: str) -> IngestReport:
    """Read export files under ``path`` as numbered lines and ingest them strictly."""
    return ingest_export(read_lines(spark, path), entity, target, quarantine)


def _lenient_amount(text: Column, kind: str) -> Column:
    """An empty field counts as 0; otherwise it must parse (null marks a reject)."""
    parsed = parse_int(text) if kind == "int" else parse_decimal(text)
    zero = F.lit(0).cast(IntegerType() if kind == "int" else DecimalType(20, 10))
    return F.when(text == "", zero).otherwise(parsed)


def order_lines(lines: DataFrame, needed: tuple[str, ...] = ("price", "qty", "discount")) -> DataFrame:
    """Leniently parse order export lines into ``uid, price, qty, discount`` plus ``_ok``.

    A line needs at least six fields and a non-empty uid; each ``needed``
    amount must be empty (read as 0) or parse. Amounts not needed are read the
    same way but do not reject the line (null when they do not parse).
    """
    frame = _frame(lines, schemas.CSV_HEADERS["purchases"]).where(~F.col("_blank") & ~F.col("_header"))
    f = F.col("_f")
    cols = {"price": (2, "decimal"), "qty": (3, "int"), "discount": (5, "decimal")}
    ok = (F.size(f) >= 6) & nonempty(F.get(f, 0))
    values = {}
    for name, (i, kind) in cols.items():
        v = _lenient_amount(F.get(f, i), kind)
        if name in needed:
            ok = ok & v.isNotNull()
        values[name] = v
    return frame.select(
        "path",
        "line_no",
        F.get(f, 0).alias("uid"),
        values["price"].cast(DecimalType(20, 10)).alias("price"),
        values["qty"].cast(IntegerType()).alias("qty"),
        values["discount"].cast(DecimalType(20, 10)).alias("discount"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )


def loan_lines(lines: DataFrame) -> DataFrame:
    """Leniently parse loan export lines into ``uid, loan_amount`` plus ``_ok``.

    A line needs at least four fields, a non-empty uid and a non-empty
    ``loan_amount`` that parses as a decimal.
    """
    frame = _frame(lines, schemas.CSV_HEADERS["loans"]).where(~F.col("_blank") & ~F.col("_header"))
    f = F.col("_f")
    amount = parse_decimal(F.get(f, 2))
    ok = (F.size(f) >= 4) & nonempty(F.get(f, 0)) & amount.isNotNull()
    return frame.select(
        "path",
        "line_no",
        F.get(f, 0).alias("uid"),
        amount.alias("loan_amount"),
        F.coalesce(ok, F.lit(False)).alias("_ok"),
    )


def export_lines(lines: DataFrame, entity: str) -> DataFrame:
    """Lines of one export, selected by its folder prefix."""
    return lines.where(F.col("path").startswith(EXPORT_PREFIXES[entity]))
