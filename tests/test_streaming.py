"""Streams equal their batch form across micro-batches, restarts and replays."""

import datetime as dt
import os
import uuid
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType

from creditlens import schemas
from creditlens.functions.columns import truncate_amount
from creditlens.streaming import codec, consumers, counters, running


def _msg(key, value, partition, offset, minute):
    return (key, value, partition, offset, dt.datetime(2023, 3, 1, 12, minute, 0))


# Made-up click messages: good ones, a copy from an overlapping dump, a re-sent
# message under a new offset, a header message, padded and undecodable values.
CLICK_BATCHES = [
    [
        _msg("u1", "2023-03-01 12:00:00,1", 0, 0, 0),
        _msg("u2", " 2023-03-01 12:01:00,1\r", 0, 1, 1),
        _msg("u3", "2023-03-01 12:02:00,6", 1, 0, 2),
        _msg("uid", "click_time,pid", 1, 1, 3),
    ],
    [
        _msg("u2", " 2023-03-01 12:01:00,1\r", 0, 1, 1),
        _msg("u1", "2023-03-01 12:03:00,p9", 0, 2, 4),
        _msg(None, "2023-03-01 12:04:00,2", 2, 0, 5),
        _msg("u4", "2023-03-01 12:05:00,10", 2, 1, 6),
    ],
    [
        _msg("u1", "2023-03-01 12:00:00,1", 0, 3, 7),
        _msg("u5", "", 2, 2, 8),
        _msg("u6", "2023-02-30 10:00:00,3", 2, 3, 9),
    ],
]

# Made-up order messages, some with a quantity, one with an empty discount.
ORDER_BATCHES = [
    [
        _msg("u1", "u1,3.0,0.6", 0, 0, 0),
        _msg("u2", "u2,5,0,10", 0, 1, 1),
        _msg("u3", "u3,2.675,0,1", 1, 0, 2),
    ],
    [
        _msg("u1", "u1,3.0,0.6", 0, 0, 0),
        _msg("u5", "u5,3,,2", 1, 1, 3),
        _msg("uid", "uid,price,discount", 1, 2, 4),
        _msg("u1", "u1,2,0.6,-1", 0, 2, 5),
    ],
    [
        _msg("u9", "u9,9,0,3", 2, 0, 6),
        _msg("u1", " u1,1.5,-0.25 ", 2, 1, 7),
    ],
]


def write_topic(spark, folder, batches, first=0):
    os.makedirs(folder, exist_ok=True)
    for i, rows in enumerate(batches, start=first):
        spark.createDataFrame(rows, schemas.MESSAGES).coalesce(1).write.parquet(f"{folder}/part{i}")


def topic_files(spark, folder):
    return spark.readStream.schema(schemas.MESSAGES).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true"
    ).parquet(folder)


def all_messages(spark, batches):
    return spark.createDataFrame([r for b in batches for r in b], schemas.MESSAGES)


def drain(totals, key, value, store, checkpoint, transform=None):
    q = consumers.start_counter_stream(
        totals, key, value, store, checkpoint, trigger={"availableNow": True}, transform=transform
    )
    q.awaitTermination()
    assert q.exception() is None
    return q


def as_dict(df):
    return {r[0]: r[1] for r in df.collect()}


@pytest.fixture()
def work(tmp_path):
    return str(tmp_path / uuid.uuid4().hex)


def test_page_clicks_survive_restart_and_match_batch(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, CLICK_BATCHES[:2])
    store, checkpoint = f"{work}/store", f"{work}/checkpoint"
    drain(consumers.page_click_totals(topic_files(spark, topic)), "key", "clicks", store, checkpoint)
    first = as_dict(counters.read_counters(spark, store))
    assert first == {"click1": 2, "click6": 1, "click10": 1}
    # More messages arrive; the stream restarts from its checkpoint.
    write_topic(spark, topic, [CLICK_BATCHES[2]], first=2)
    drain(consumers.page_click_totals(topic_files(spark, topic)), "key", "clicks", store, checkpoint)
    after = as_dict(counters.read_counters(spark, store))
    batch = as_dict(consumers.page_click_totals(all_messages(spark, CLICK_BATCHES)))
    assert after == batch == {"click1": 3, "click6": 1, "click10": 1}
    assert as_dict(counters.read_counters(spark, store, "click[0-9]*")) == after


def test_replayed_batch_leaves_counters_unchanged(spark, work):
    store = f"{work}/store"
    first = spark.createDataFrame([("click1", 2), ("click6", 1)], "key string, clicks bigint")
    second = spark.createDataFrame([("click1", 3)], "key string, clicks bigint")
    counters.write_counters(first, 0, store, "key", "clicks")
    counters.write_counters(second, 1, store, "key", "clicks")
    before = as_dict(counters.read_counters(spark, store))
    counters.write_counters(second, 1, store, "key", "clicks")
    assert as_dict(counters.read_counters(spark, store)) == before == {"click1": 3, "click6": 1}


def test_user_discount_and_truncation(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, ORDER_BATCHES)
    store = f"{work}/store"
    drain(consumers.user_discount_totals(topic_files(spark, topic)), "uid", "total_discount", store, f"{work}/c1")
    got = {k: D(v) for k, v in as_dict(counters.read_counters(spark, store)).items()}
    assert got == {"u1": D("0.95"), "u2": D(0), "u3": D(0), "u9": D(0)}
    store2 = f"{work}/store2"
    drain(
        consumers.user_discount_totals(topic_files(spark, topic)),
        "uid",
        "total_discount",
        store2,
        f"{work}/c2",
        transform=truncate_amount,
    )
    assert as_dict(counters.read_counters(spark, store2)) == {"u1": 0, "u2": 0, "u3": 0, "u9": 0}


def test_spend_by_age_stream(spark, work):
    from tests.fixtures import frames

    users, _, _ = frames(spark)
    topic = f"{work}/topic"
    write_topic(spark, topic, ORDER_BATCHES[:2])
    store, checkpoint = f"{work}/store", f"{work}/c"

    def run():
        q = consumers.start_spend_by_age_stream(topic_files(spark, topic), users, store, checkpoint, {"availableNow": True})
        q.awaitTermination()
        assert q.exception() is None

    run()
    # More messages arrive; the stream restarts from its checkpoint.
    write_topic(spark, topic, [ORDER_BATCHES[2]], first=2)
    run()
    got = {k: D(v) for k, v in as_dict(counters.read_counters(spark, store)).items()}
    # u1: 3.0 (no qty, one unit) + 1.5, its qty -1 message dropped; u2: 5 x 10; u3: 2.675; u5 does not decode.
    assert got == {"buy20": D("54.5"), "buy30": D("2.675")}
    batch = {k: D(v) for k, v in as_dict(consumers.spend_by_age_totals(all_messages(spark, ORDER_BATCHES), users)).items()}
    assert batch == got


def brute_force_running(events, key, value):
    """Plain Python running totals over events sorted by (msg_time, partition, offset)."""
    totals, out = {}, {}
    for e in sorted(events, key=lambda e: (e["msg_time"], e["partition"], e["offset"])):
        totals[e[key]] = totals.get(e[key], 0) + e[value]
        out[(e["partition"], e["offset"])] = (e[key], totals[e[key]])
    return out


def test_running_page_clicks_stream_batch_and_brute_force(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, CLICK_BATCHES)
    events = codec.decode_clicks(codec.unique_messages(topic_files(spark, topic)))
    clicks = events.where(F.col("_ok")).withColumn("key", F.concat(F.lit("click"), F.col("pid")))
    rows = running.running_totals_stream(
        clicks, "key", F.lit(1), ["msg_time", "partition", "offset"], ["partition", "offset"], LongType()
    )
    q = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/c")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert q.exception() is None
    streamed = {(r.partition, r.offset): (r.key, r.total) for r in spark.read.parquet(f"{work}/out").collect()}

    decoded = codec.decode_clicks(codec.unique_messages(all_messages(spark, CLICK_BATCHES)))
    plain = [
        {**r.asDict(), "key": "click" + r.pid, "one": 1}
        for r in decoded.where(F.col("_ok")).collect()
    ]
    expected = brute_force_running(plain, "key", "one")
    assert streamed == expected
    batch_df = running.running_totals(
        decoded.where(F.col("_ok")).withColumn("key", F.concat(F.lit("click"), F.col("pid"))),
        "key",
        F.lit(1),
        ["msg_time", "partition", "offset"],
        F.date_trunc("hour", F.col("msg_time")),
        LongType(),
    )
    batch = {(r.partition, r.offset): (r.key, r.total) for r in batch_df.collect()}
    assert batch == expected


def test_running_totals_batch_with_seed_and_hot_key(spark):
    # One key spread over many buckets, one small key, and a seed for the first.
    base = dt.datetime(2023, 3, 1)
    rows = [("hot", base + dt.timedelta(minutes=7 * i), i) for i in range(500)] + [
        ("cold", base + dt.timedelta(hours=3), 1000)
    ]
    df = spark.createDataFrame(rows, "k string, t timestamp_ntz, i int").withColumn("v", F.col("i").cast("decimal(20,10)"))
    seeds = spark.createDataFrame([("hot", D("100"))], "k string, total decimal(20,10)")
    got = running.running_totals(
        df, "k", F.col("v"), ["t", "i"], F.date_trunc("hour", F.col("t")), DecimalType(30, 10), initial=seeds
    )
    result = {r.i: r.total for r in got.collect()}
    acc = D(100)
    for i in range(500):
        acc += i
        assert result[i] == acc
    assert result[1000] == D(1000)


def test_spend_by_age_replayed_batches_change_nothing(spark, work):
    from tests.fixtures import frames

    users, _, _ = frames(spark)
    store = f"{work}/store"
    process = consumers.spend_by_age_writer(spark, users, store)
    # The second batch's first message is a copy of one in the first batch; the stream's dedup drops it.
    parts = [ORDER_BATCHES[0], ORDER_BATCHES[1][1:], ORDER_BATCHES[2]]
    batches = [codec.decode_orders(all_messages(spark, [b])) for b in parts]
    for i, b in enumerate(batches):
        process(b, i)
    settled = as_dict(counters.read_counters(spark, store))
    process(batches[1], 1)
    process(batches[2], 2)
    assert as_dict(counters.read_counters(spark, store)) == settled
    assert {k: D(v) for k, v in settled.items()} == {"buy20": D("54.5"), "buy30": D("2.675")}


def test_stream_job_reads_a_table_folder(spark, work):
    from creditlens import jobs

    data_dir = f"{work}/tables"
    all_messages(spark, CLICK_BATCHES).repartition(3).write.parquet(f"{data_dir}/click_messages.parquet")
    got = as_dict(jobs.stream_page_clicks(spark, data_dir))
    assert got == as_dict(consumers.page_click_totals(all_messages(spark, CLICK_BATCHES)))
    assert got == {"click1": 3, "click6": 1, "click10": 1}


def test_running_totals_stream_with_initial_totals(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, CLICK_BATCHES)
    events = codec.decode_clicks(codec.unique_messages(topic_files(spark, topic)))
    clicks = events.where(F.col("_ok")).withColumn("key", F.concat(F.lit("click"), F.col("pid")))
    seeds = spark.createDataFrame([("click1", 100)], "key string, total bigint")
    rows = running.running_totals_stream(
        clicks, "key", F.lit(1), ["msg_time", "partition", "offset"], ["partition", "offset"], LongType(), initial=seeds
    )
    q = (
        rows.writeStream.outputMode("append")
        .format("parquet")
        .option("path", f"{work}/out")
        .option("checkpointLocation", f"{work}/c")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    assert q.exception() is None
    got = sorted((r.key, r.total) for r in spark.read.parquet(f"{work}/out").collect())
    assert got == [("click1", 101), ("click1", 102), ("click1", 103), ("click10", 1), ("click6", 1)]


def test_running_totals_in_micro_batches_survive_restart_and_replay(spark, work):
    topic = f"{work}/topic"
    write_topic(spark, topic, ORDER_BATCHES[:2])
    out, store, checkpoint = f"{work}/out", f"{work}/store", f"{work}/c"
    seeds = spark.createDataFrame([("u2", D("1.5"))], "uid string, total decimal(30,10)")
    process = running.running_totals_writer(
        spark,
        "uid",
        F.col("discount"),
        ["msg_time", "partition", "offset"],
        ["partition", "offset"],
        F.date_trunc("hour", F.col("msg_time")),
        DecimalType(30, 10),
        out,
        store,
        initial=seeds,
    )

    def run():
        events = codec.decode_orders(codec.unique_messages(topic_files(spark, topic))).where(F.col("_ok"))
        q = events.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint).trigger(
            availableNow=True
        ).start()
        q.awaitTermination()
        assert q.exception() is None

    run()
    write_topic(spark, topic, [ORDER_BATCHES[2]], first=2)
    run()
    got = {(r.partition, r.offset): (r.uid, r.total) for r in running.read_running_totals(spark, out, ["partition", "offset"], "uid").collect()}
    decoded = codec.decode_orders(codec.unique_messages(all_messages(spark, ORDER_BATCHES))).where(F.col("_ok"))
    expected = brute_force_running([r.asDict() for r in decoded.collect()], "uid", "discount")
    expected = {k: (u, t + (D("1.5") if u == "u2" else 0)) for k, (u, t) in expected.items()}
    assert got == expected
    # Replaying the last micro-batch writes the same rows and totals again.
    last = codec.decode_orders(all_messages(spark, [ORDER_BATCHES[2]])).where(F.col("_ok"))
    before = as_dict(counters.read_counters(spark, store))
    process(last, 2)
    assert as_dict(counters.read_counters(spark, store)) == before
    again = {(r.partition, r.offset): (r.uid, r.total) for r in running.read_running_totals(spark, out, ["partition", "offset"], "uid").collect()}
    assert again == got


def test_compacted_store_reads_the_same(spark, work):
    store = f"{work}/store"
    frames = [
        [("click1", 2), ("click6", 1)],
        [("click1", 3)],
        [("click6", 4), ("click2", 1)],
        [("click1", 5)],
    ]
    for i, rows in enumerate(frames):
        counters.write_counters(spark.createDataFrame(rows, "key string, clicks bigint"), i, store, "key", "clicks")
    before = as_dict(counters.read_counters(spark, store))
    before_2 = as_dict(counters.read_counters_before(spark, store, 2))
    counters.compact_counters(spark, store, 2)
    assert as_dict(counters.read_counters(spark, store)) == before == {"click1": 5, "click6": 4, "click2": 1}
    assert as_dict(counters.read_counters_before(spark, store, 2)) == before_2 == {"click1": 3, "click6": 1}
    assert as_dict(counters.read_counters_before(spark, store, 4)) == before
    assert as_dict(counters.read_counters(spark, store, "click[0-9]*")) == before


def test_writer_snapshots_every_few_batches(spark, work):
    store = f"{work}/store"
    write = counters.counter_writer(store, "key", "clicks", compact=2)
    values = [("click1", 1), ("click1", 2), ("click6", 7), ("click1", 4), ("click2", 3)]
    for i, (k, v) in enumerate(values):
        write(spark.createDataFrame([(k, v)], "key string, clicks bigint"), i)
    # Batch 2 is replayed after a snapshot of it exists; the values stay the same.
    write(spark.createDataFrame([("click6", 7)], "key string, clicks bigint"), 2)
    snapshots = os.listdir(f"{store}_snapshots")
    assert sorted(s.split(".")[0] for s in snapshots) == ["upto=2", "upto=2", "upto=4"]
    assert as_dict(counters.read_counters(spark, store)) == {"click1": 4, "click6": 7, "click2": 3}
    assert as_dict(counters.read_counters_before(spark, store, 3)) == {"click1": 2, "click6": 7}
