"""Physical plans: no Python in batch analyses, no cartesian or nested-loop joins, pruned and pushed-down scans."""

import contextlib
import re
import io

import pytest

from creditlens import jobs

BATCH = [
    "user_loan_totals",
    "user_discount_totals",
    "user_spend_totals",
    "spend_by_category",
    "spend_by_age",
    "borrower_count",
    "monthly_loan_totals",
    "days_to_first_loan",
    "borrowers_outspending_loans",
    "zero_discount_zero_loan_users",
    "loan_stats_by_age_sex",
    "borrowers_after_activation",
    "borrowers_after_activation_month_end",
    "no_discount_no_loan_by_age_sex",
    "daily_spend_by_age",
    "daily_spend_by_age_category",
    "daily_loans_by_sex",
    "weekly_loans_by_sex",
    "monthly_loans_by_sex",
    "loans_by_sex_day_label",
    "spend_series_by_age",
    "loan_series_by_sex_daily",
    "page_click_counts",
]

FORBIDDEN = ["PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", BATCH)
def test_plan_stays_in_the_jvm(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    for word in FORBIDDEN:
        assert word not in text, f"{name} plan contains {word}"


def test_scans_are_pruned_and_filtered(spark, sf001):
    text = plan_text(jobs.daily_spend_by_age(spark, sf001))
    assert "ReadSchema: struct<uid:string,buy_time:date,price:decimal(20,10),qty:int>" in text
    assert "GreaterThan(qty,0)" in text
    assert "TakeOrderedAndProject" in text


def test_facts_are_aggregated_before_the_users_join(spark, sf001):
    df = jobs.loan_stats_by_age_sex(spark, sf001)
    text = plan_text(df)
    assert "ReadSchema: struct<uid:string,age:int,sex:string>" in text
    # Loans are summed per uid (sum, count, max, min) below the join.
    simple = io.StringIO()
    with contextlib.redirect_stdout(simple):
        df.explain()
    lines = simple.getvalue().splitlines()
    join = next(i for i, line in enumerate(lines) if "Join" in line)
    below = "\n".join(lines[join:])
    assert "keys=[uid" in below and "partial_max(loan_amount" in below


@pytest.mark.parametrize("name", BATCH + ["plannum_mix_by_age", "ledger_month_totals", "click_to_loan_conversion"])
def test_each_table_is_scanned_once(spark, sf001, name):
    simple = io.StringIO()
    with contextlib.redirect_stdout(simple):
        getattr(jobs, name)(spark, sf001).explain()
    scans = re.findall(r"/(\w+)\.parquet\]", simple.getvalue())
    assert scans and len(scans) == len(set(scans)), f"{name} scans {scans}"
