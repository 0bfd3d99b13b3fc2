"""The result tables of a database. The rows are made up for the tests."""

import uuid
from decimal import Decimal as D

import pytest

from creditlens import jobs
from creditlens.sinks import results
from creditlens.sinks.database import ResultDatabase


@pytest.fixture
def url():
    return f"jdbc:derby:memory:results_{uuid.uuid4().hex};create=true"


def tagged(spark, tag, *rows):
    return results.to_tagged(spark.createDataFrame(list(rows), "age int, sex string, avg_value decimal(20,10)"), tag)


def stored(database):
    return sorted((r.type, r.age or 0, r.sex, r.avg_value) for r in database.read().where("result_table = 'tagged'").collect())


def test_a_type_is_replaced_whole_or_not_at_all(spark, url):
    database = ResultDatabase(spark, url)
    database.replace_tagged(tagged(spark, "1", (20, "01", D("1.0000000001")), (None, "02", None)), "1")
    database.replace_tagged(tagged(spark, "3", (30, "01", D(3))), "3")
    old = [("1", 0, "02", None), ("1", 20, "01", D("1.0000000001")), ("3", 30, "01", D(3))]
    assert stored(database) == old
    with pytest.raises(Exception, match="truncation"):
        database.replace_tagged(tagged(spark, "1", (20, "0" * 50, D(1))), "1")
    failing = tagged(spark, "1", (20, "01", D(1))).selectExpr("assert_true(age > 20) IS NULL AS ok", "*").where("ok").drop("ok")
    with pytest.raises(Exception, match="is not true"):
        database.replace_tagged(failing, "1")
    assert stored(database) == old
    database.replace_tagged(tagged(spark, "1"), "1")
    assert stored(ResultDatabase(spark, url)) == old[2:]


def test_a_second_run_appends_users_and_replaces_analyses(spark, sf0001, url):
    once = jobs.store_results_in_database(spark, sf0001, url).collect()
    users = [r for r in once if r.result_table == "per_user"]
    assert users and {r.type for r in once} == {None, "1", "2", "3"}
    expected = {(r.uid, r.price_sum, r.loan_amount_sum) for r in jobs.per_user_results_table(spark, sf0001).collect()}
    assert {(r.uid, r.price_sum, r.loan_amount_sum) for r in users} == expected
    analyses = {tuple(r)[4:] for r in once if r.result_table == "tagged"}
    assert analyses == {tuple(r) for r in jobs.tagged_results_table(spark, sf0001).collect()}
    twice = jobs.store_results_in_database(spark, sf0001, url)
    assert twice.where("result_table = 'per_user'").count() == 2 * len(users)
    assert twice.count() == len(once) + len(users)
