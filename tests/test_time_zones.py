"""Zone-less times give the same results whatever the session time zone."""

import pytest

from creditlens import jobs

TIME_JOBS = [
    "daily_loans_by_sex",
    "weekly_loans_by_sex",
    "monthly_loans_by_sex",
    "loans_by_sex_day_label",
    "monthly_loan_totals",
    "publish_click_messages",
    "decode_click_messages",
    "days_to_first_loan",
    "click_to_loan_conversion",
    "ingest_loan_file",
]


@pytest.mark.parametrize("name", TIME_JOBS)
def test_same_rows_in_another_zone(spark, sf001, name):
    utc = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        other = sorted(map(tuple, getattr(jobs, name)(spark, sf001).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert other == utc
