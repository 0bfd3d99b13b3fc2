"""Readers and result tables: declared schemas, missing columns, catalog reloads and tagged reruns."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from creditlens.sinks import results
from creditlens.sources import catalog
from creditlens.sources.tables import conform, scan_csv, scan_parquet, sql_over_views
from creditlens import schemas
from tests.fixtures import LOANS, USERS, frames


def test_scan_csv_keeps_codes_and_types(spark, tmp_path):
    path = tmp_path / "users.csv"
    # A made-up user export with one complete and one sparse row.
    path.write_text("uid,age,sex,active_date,limit\nu1,20,01,2020-01-31,5.5\nu2,,02,,\n")
    got = sorted(tuple(r) for r in scan_csv(spark, str(path), "users").collect())
    assert got == [("u1", 20, "01", dt.date(2020, 1, 31), D("5.5")), ("u2", None, "02", None, None)]


def test_missing_column_fails(spark, tmp_path):
    # Loans stored where purchases are expected: the discount column is missing.
    path = str(tmp_path / "purchases.parquet")
    spark.createDataFrame(LOANS, schemas.LOANS).write.parquet(path)
    with pytest.raises(ValueError, match="discount"):
        scan_parquet(spark, path, "purchases")


def test_old_column_names_are_accepted(spark):
    df = spark.createDataFrame(USERS, schemas.USERS).withColumnRenamed("limit_amt", "limit")
    assert conform(df, schemas.USERS).columns == ["uid", "age", "sex", "active_date", "limit_amt"]


def test_sql_over_views(spark):
    users, purchases, loans = frames(spark)
    out = sql_over_views(spark, {"u": users, "l": loans}, "SELECT count(*) FROM l JOIN u USING (uid)")
    assert out.collect()[0][0] == 6


def test_catalog_reload_replaces(spark, tmp_path):
    users, _, _ = frames(spark)
    root = str(tmp_path / "warehouse")
    for _ in range(2):
        report = catalog.load_warehouse(spark, {"users": users}, root, database="reload_check")
    assert [tuple(r) for r in report.collect()] == [("users", 6)]
    assert spark.table("reload_check.t_user").count() == 6


def test_tagged_rerun_replaces_its_own_tag(spark, tmp_path):
    target = str(tmp_path / "tagged")
    first = spark.createDataFrame([(20, "01", 3)], "age int, sex string, count_value bigint")
    second = spark.createDataFrame([(30, "02", 5)], "age int, sex string, count_value bigint")
    horizons = spark.createDataFrame([("3day", 2)], "after string, n_user bigint")
    results.write_tagged_results(results.no_discount_no_loan_rows(first), "3", target)
    results.write_tagged_results(results.activation_rows(horizons), "2", target)
    results.write_tagged_results(results.no_discount_no_loan_rows(second), "3", target)
    rows = sorted((r.type, r.age, r.loan_start, r.count_value) for r in results.read_tagged_results(spark, target).collect())
    assert rows == [("2", None, "3day", 2), ("3", 30, None, 5)]
    only = results.read_tagged_results(spark, target, "2")
    assert only.schema["type"].dataType.simpleString() == "string"
    assert only.where(F.col("type") == "2").count() == 1


def test_csv_to_parquet_and_database(spark, tmp_path):
    import uuid

    from creditlens.sources import jdbc
    from creditlens.sources.tables import csv_to_parquet

    path = tmp_path / "users.csv"
    # A made-up user export with one complete and one sparse row.
    path.write_text("uid,age,sex,active_date,limit\nu1,20,01,2020-01-31,5.5\nu2,,02,,\n")
    dst = str(tmp_path / "users.parquet")
    csv_to_parquet(spark, str(path), dst, "users")
    assert spark.read.parquet(dst).count() == 2
    with pytest.raises(Exception):
        csv_to_parquet(spark, str(path), dst, "users")
    # An in-memory embedded database that lives only inside this test's JVM.
    url = f"jdbc:derby:memory:csv_{uuid.uuid4().hex};create=true"
    jdbc.csv_to_jdbc(spark, str(path), url, "T_USER")
    back = sorted(tuple(r) for r in jdbc.read_users(spark, url, "T_USER").collect())
    assert back == [("u1", 20, "01", dt.date(2020, 1, 31), D("5.5")), ("u2", None, "02", None, None)]


def test_tags_written_together_read_like_separate_writes(spark, tmp_path):
    target = str(tmp_path / "tagged")
    counts = spark.createDataFrame([(20, "01", 3)], "age int, sex string, count_value bigint")
    horizons = spark.createDataFrame([("3day", 2)], "after string, n_user bigint")
    results.write_tagged_results_together(
        {"3": results.no_discount_no_loan_rows(counts), "2": results.activation_rows(horizons)}, target
    )
    results.write_tagged_results(results.no_discount_no_loan_rows(counts.withColumn("count_value", F.lit(9))), "3", target)
    rows = sorted((r.type, r.age, r.loan_start, r.count_value) for r in results.read_tagged_results(spark, target).collect())
    assert rows == [("2", None, "3day", 2), ("3", 20, None, 9)]
