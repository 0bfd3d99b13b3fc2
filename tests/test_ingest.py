"""Export-line ingest: strict parsing, quarantine, numbering and failure on existing targets."""

import datetime as dt
import os
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from creditlens.sources import text

# Made-up export lines covering headers, padding, placeholders, short and long lines.
USER_LINES = [
    "uid,age,sex,active_date,limit",
    "u1,20,01,2020-01-31,5.5",
    " u2 ,\t30, 02 ,2020-02-29,0.0000000001\r",
    "",
    "uid,age,sex,active_date,limit",
    "u3,NA,01,2020-03-10,1",
    "u4,30,01,2020-03-10",
    "u5,30,01,2020-03-10,1,extra",
    "u6,,,,",
    ",30,01,2020-03-10,1",
    "u7,x,01,2020-03-10,1",
    "u8,30,01,2020-02-30,1",
    "u9,30,-,2020-03-10,1",
    "u1,20,01,2020-01-31,5.5",
]


def lines_frame(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, l) for i, l in enumerate(lines)], "path string, line_no bigint, line string")


def test_strict_user_lines(spark):
    parsed = text.parse_export_lines(lines_frame(spark, "t_user/a.csv", USER_LINES), "users")
    good = sorted(tuple(r) for r in text.typed_rows(parsed, "users").collect())
    assert sorted(r[2] for r in good) == ["u1", "u1", "u2", "u6"]
    u2 = [r for r in good if r[2] == "u2"][0]
    assert u2[3:6] == (30, "02", dt.date(2020, 2, 29))
    assert u2[6] == Decimal("0.0000000001")
    bad = sorted(r.line_no for r in text.rejected_rows(parsed).collect())
    assert bad == [6, 7, 8, 10, 11, 12, 13]


def test_ingest_writes_once_and_reports(spark, tmp_path):
    lines = lines_frame(spark, "t_user/a.csv", USER_LINES)
    target, quarantine = str(tmp_path / "users"), str(tmp_path / "rejected")
    report = text.ingest_export(lines, "users", target, quarantine)
    assert (report.rows, report.rejected) == (4, 7)
    assert spark.read.parquet(target).count() == 4
    assert spark.read.parquet(quarantine).count() == 7
    with pytest.raises(Exception):
        text.ingest_export(lines, "users", target, str(tmp_path / "rejected2"))


def test_read_lines_numbers_each_file(spark, tmp_path):
    folder = tmp_path / uuid.uuid4().hex
    os.makedirs(folder)
    for name, n in [("a.csv", 5), ("b.csv", 3)]:
        with open(folder / name, "w") as f:
            f.write("".join(f"{name}-{i}\n" for i in range(1, n + 1)))
    got = text.read_lines(spark, str(folder)).select(F.regexp_extract("path", "([ab]\\.csv)$", 1).alias("f"), "line_no", "line")
    rows = sorted(tuple(r) for r in got.collect())
    assert rows == sorted([("a.csv", i, f"a.csv-{i}") for i in range(1, 6)] + [("b.csv", i, f"b.csv-{i}") for i in range(1, 4)])


def test_lenient_order_and_loan_lines(spark):
    orders = lines_frame(
        spark,
        "t_order/a.csv",
        [
            "uid,buy_time,price,qty,cate_id,discount",
            "u1,2020-04-01,3,10,a,",
            "u1,2020-04-01,,2,a,0.5,extra",
            "u2,2020-04-01,x,1,a,0",
            "u3,2020-04-01,2",
        ],
    )
    parsed = text.order_lines(orders, ("price", "qty"))
    got = sorted((r.uid, r.price, r.qty) for r in parsed.where("_ok").collect())
    assert got == [("u1", Decimal(0), 2), ("u1", Decimal(3), 10)]
    assert sorted(r.uid for r in parsed.where("not _ok").collect()) == ["u2", "u3"]
    loans = text.loan_lines(lines_frame(spark, "t_loan/a.csv", ["u1,2020-02-03 00:00:00,15,1", "u2,,,1", "u3,x"]))
    assert sorted((r.uid, r._ok) for r in loans.collect()) == [("u1", True), ("u2", False), ("u3", False)]


def test_scan_text_typed_and_raw(spark, tmp_path):
    folder = tmp_path / uuid.uuid4().hex
    os.makedirs(folder)
    # A made-up loan export with a repeated header, padding and a bad amount.
    (folder / "part-0.csv").write_text(
        "uid,loan_time,loan_amount,plannum\n u1 ,2020-02-03 23:59:59,15,1\nuid,loan_time,loan_amount,plannum\nu2,,x,3\n\n"
    )
    typed = [tuple(r)[2:] for r in text.scan_text(spark, str(folder), "loans").collect()]
    assert typed == [("u1", dt.datetime(2020, 2, 3, 23, 59, 59), Decimal("15"), 1)]
    raw = sorted(tuple(r)[1:] for r in text.scan_text(spark, str(folder), "loans", typed=False).collect())
    assert raw == [(2, "u1", "2020-02-03 23:59:59", "15", "1"), (4, "u2", "", "x", "3")]
