"""The dashboard service over small topics. All messages are made up for the tests."""

import datetime as dt
import time
from decimal import Decimal as D

import pytest

from creditlens.streaming import dashboard
from creditlens.streaming.consumers import read_topic

MESSAGES = "key string, value string, partition int, offset bigint, msg_time timestamp_ntz"
AT = dt.datetime(2023, 3, 1)


class Topics:
    """Two topics that grow by part files, and the service over them."""

    def __init__(self, spark, folder):
        self.spark, self.folder = spark, str(folder)
        self.users = spark.createDataFrame([("u1", 20), ("u1", 20), ("u2", 30), ("u3", None)], "uid string, age int")
        for topic in ("clicks", "orders"):
            self.publish(topic, [])

    def publish(self, topic, rows):
        df = self.spark.createDataFrame([(k, v, p, o, AT) for k, v, p, o in rows], MESSAGES)
        df.coalesce(1).write.mode("append").parquet(f"{self.folder}/{topic}")

    def start(self, trigger):
        clicks, orders = (read_topic(self.spark, f"{self.folder}/{t}", max_files_per_trigger=1) for t in ("clicks", "orders"))
        return dashboard.start_dashboard(clicks, orders, self.users, f"{self.folder}/store", f"{self.folder}/checkpoint", trigger)

    def drain(self):
        self.start({"availableNow": True}).await_termination()
        return self.counters()

    def counters(self):
        return {(r.namespace.split("::")[-1], r.key): r.value for r in dashboard.read_dashboard(self.spark, f"{self.folder}/store").collect()}


def click(offset, page="3", partition=0):
    return ("u1", f"2023-03-01 10:00:00,{page}", partition, offset)


@pytest.fixture
def topics(spark, tmp_path):
    return Topics(spark, tmp_path)


def test_totals_survive_restarts_copies_and_quiet_times(topics):
    assert topics.drain() == {}
    topics.publish("clicks", [click(1), click(1), click(2), click(65536), click(1, partition=1), ("uid", "click_time,pid", 0, 0)])
    assert topics.drain() == {("click", "click3"): 4}
    topics.publish("clicks", [click(2), ("u1", "broken", 0, 3), (None, "2023-03-01 10:00:00,3", 0, 4)])  # Nothing new decodes.
    assert topics.drain() == {("click", "click3"): 4}
    topics.publish("orders", [("u1", "u1,2.5,0.1", 0, 1), ("u2", "u2,4,0.25,3", 0, 2), ("u2", "u2,4,1,0", 0, 3), ("u3", "u3,9,0", 0, 4)])
    topics.publish("clicks", [click(5, "7"), click(6), click(65536)])
    expected = {
        ("click", "click3"): 5,
        ("click", "click7"): 1,
        ("order", "u1"): D("0.1"),
        ("order", "u2"): D("1.25"),
        ("order", "u3"): 0,
        ("spend", "buy20"): 5,
        ("spend", "buy30"): 12,
    }
    assert topics.drain() == expected
    assert topics.drain() == expected


def test_the_service_runs_until_stopped(topics):
    service = topics.start({"processingTime": "1 second"})
    try:
        for n in (1, 2):
            topics.publish("clicks", [click(n)])
            deadline = time.time() + 60
            while topics.counters() != {("click", "click3"): n} and time.time() < deadline:
                time.sleep(0.5)
            assert topics.counters() == {("click", "click3"): n}
            assert all(q.isActive for q in service.queries)
    finally:
        service.stop()
    assert not any(q.isActive for q in service.queries)


def test_a_replayed_batch_counts_once(spark, tmp_path):
    store = str(tmp_path / "store")
    first = spark.createDataFrame([("n", "k", D(2), 0), ("n", "other", D(1), 0)], dashboard.CHANGES)
    for batch in (first, first.where("key = 'k'"), spark.createDataFrame([("n", "k", D(2), 1)], dashboard.CHANGES)):
        batch.write.mode("append").parquet(f"{store}/stream=clicks")
    assert {r.key: r.value for r in dashboard.read_dashboard(spark, store).collect()} == {"k": 4, "other": 1}
