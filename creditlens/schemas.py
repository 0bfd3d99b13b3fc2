"""Declared schemas of the entities, result tables and message layouts.

Schemas are always declared, never inferred: inference would turn the sex code
``01`` into the number 1 and would type money as double.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Money: up to ten decimals, up to ten integer digits.
MONEY = DecimalType(20, 10)

USERS = StructType(
    [
        StructField("uid", StringType(), False),
        StructField("age", IntegerType()),
        StructField("sex", StringType()),
        StructField("active_date", DateType()),
        StructField("limit_amt", MONEY),
    ]
)

PURCHASES = StructType(
    [
        StructField("uid", StringType(), False),
        StructField("buy_time", DateType()),
        StructField("price", MONEY, False),
        StructField("qty", IntegerType()),
        StructField("cate_id", StringType()),
        StructField("discount", MONEY),
    ]
)

LOANS = StructType(
    [
        StructField("uid", StringType(), False),
        StructField("loan_time", TimestampNTZType()),
        StructField("loan_amount", MONEY, False),
        StructField("plannum", IntegerType()),
    ]
)

CLICKS = StructType(
    [
        StructField("uid", StringType()),
        StructField("click_time", TimestampNTZType()),
        StructField("pid", StringType()),
        StructField("param", StringType()),
    ]
)

LOAN_SUMS = StructType(
    [
        StructField("uid", StringType()),
        StructField("month", StringType()),
        StructField("loan_sum", MONEY),
    ]
)

# A message as a topic dump holds it: (partition, offset) identifies it.
MESSAGES = StructType(
    [
        StructField("key", StringType()),
        StructField("value", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("msg_time", TimestampNTZType()),
    ]
)

# Raw lines of exported CSV files.
CSV_LINES = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
    ]
)

# The per-user result table shared by the two per-user analyses.
USER_RESULTS = StructType(
    [
        StructField("uid", StringType()),
        StructField("price_sum", DecimalType(38, 10)),
        StructField("loan_amount_sum", DecimalType(30, 10)),
    ]
)

# The wide result table of the three offline analyses, tagged by ``type``.
TAGGED_RESULTS = StructType(
    [
        StructField("age", IntegerType()),
        StructField("sex", StringType()),
        StructField("loan_start", StringType()),
        StructField("count_value", LongType()),
        StructField("avg_value", MONEY),
        StructField("max_value", MONEY),
        StructField("min_value", MONEY),
        StructField("type", StringType()),
    ]
)

# Entity name -> schema, as the table loaders know them.
ENTITIES = {
    "users": USERS,
    "purchases": PURCHASES,
    "loans": LOANS,
    "page_clicks": CLICKS,
    "loan_sums": LOAN_SUMS,
    "click_messages": MESSAGES,
    "order_messages": MESSAGES,
    "csv_lines": CSV_LINES,
}

# Older spellings of columns accepted on read, mapped to the canonical names.
COLUMN_ALIASES = {"limit": "limit_amt", "load_time": "loan_time"}

# Header line of each CSV export, as the export files write it.
CSV_HEADERS = {
    "users": "uid,age,sex,active_date,limit",
    "purchases": "uid,buy_time,price,qty,cate_id,discount",
    "loans": "uid,loan_time,loan_amount,plannum",
}

STRING_ARRAY = ArrayType(StringType())
