"""Publishing totals to a key-value store sets absolute values, so a replay changes nothing."""

import json
import os

from creditlens.streaming.counters import key_value_writer


class FileHashClient:
    """A stand-in key-value client made up for the test: appends each ``hset`` as a JSON line."""

    def __init__(self, path):
        self.path = path

    def hset(self, namespace, field, value):
        with open(self.path, "a") as f:
            f.write(json.dumps([namespace, field, value]) + "\n")


def current_values(path):
    values = {}
    with open(path) as f:
        for line in f:
            namespace, field, value = json.loads(line)
            values[(namespace, field)] = value
    return values


def test_replay_sets_the_same_values(spark, tmp_path):
    path = str(tmp_path / "store.jsonl")
    write = key_value_writer(lambda: FileHashClient(path), "app::users::click", "key", "clicks")
    batch = spark.createDataFrame([("click1", 2), ("click6", 1)], "key string, clicks bigint")
    write(batch, 0)
    first = current_values(path)
    write(batch, 0)
    assert current_values(path) == first == {
        ("app::users::click", "click1"): "2",
        ("app::users::click", "click6"): "1",
    }
    assert os.path.getsize(path) > 0
