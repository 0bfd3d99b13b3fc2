"""Removal of repeated passages against a dictionary of all windows. All texts are made up for the tests."""

import random

import numpy as np
import pytest

from creditlens.llm import substring_dedup

SCHEMA = "doc_id long, text string, n_words string, extra string"


def prose(n, seed, words=4000):
    source = random.Random(seed)
    return [f"w{source.randrange(words)}" for _ in range(n)]


def table():
    passage, long, short = prose(60, 1), prose(900, 2), prose(13, 3)
    rows = [(i, prose(40, 100 + i) + passage + prose(30, 200 + i)) for i in range(10, 25)]
    rows += [(i, long) for i in (7, 30, 31, 32)]
    rows += [(40, long[:400] + ["changed"] + long[401:]), (41, prose(5, 4) + long[100:300] + long[500:700]), (42, long[::-1])]
    rows += [(50, short), (51, prose(20, 5) + short), (52, short[:12]), (53, short + short)]
    rows += [(60, ["a"] * 40), (61, ["a"] * 13), (62, ["b"] + ["a"] * 500 + ["c"]), (63, ["a", "b"] * 60), (64, ["b", "a"] * 30)]
    rows += [(70 + i, prose(300, 70 + i, words=2)) for i in range(6)]
    rows += [(90, prose(30000, 9)), (91, prose(30000, 9)[5000:9000])]
    texts = [(i, " ".join(w)) for i, w in rows]
    texts += [(100, None), (101, ""), (102, " \t\n "), (103, "\x0b" + "\n \t".join(passage) + "\r\n"), (104, "one")]
    texts += [(105, " ".join(passage).upper()), (106, "Straße\xa0é " * 20), (107, "Straße\xa0é " * 15)]
    texts += [(12, " ".join(long)), (12, " ".join(long)), (None, " ".join(long)), (None, None)]
    return texts


def expected(rows, window):
    owner = {}
    split = [(i, (text or "").encode().split()) for i, text in rows]
    for i, words in split:
        for k in range(len(words) - window + 1) if i is not None else ():
            key = tuple(words[k : k + window])
            owner[key] = min(owner.get(key, i), i)
    out = []
    for i, words in split:
        gone = set()
        for k in range(len(words) - window + 1) if i is not None else ():
            if owner[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        kept = b" ".join(w for k, w in enumerate(words) if k not in gone).decode()
        out.append((-1 if i is None else i, kept, len(words), len(gone), "x"))
    return sorted(out)


@pytest.mark.parametrize("window, stretch_bytes", [(13, 8_000_000), (13, 2_000), (4, 8_000_000), (6, 3_000)])
def test_repeated_windows_go(spark, monkeypatch, window, stretch_bytes):
    monkeypatch.setattr(substring_dedup, "_STRETCH_BYTES", stretch_bytes)
    rows = table()
    docs = spark.createDataFrame([(i, t, "old", "x") for i, t in rows], SCHEMA).repartition(4)
    out = substring_dedup.without_repeated_passages(docs, window)
    assert out.columns == ["doc_id", "text", "extra", "n_words", "n_removed"]
    got = sorted((-1 if r.doc_id is None else r.doc_id, r.text, r.n_words, r.n_removed, r.extra) for r in out.collect())
    assert got == expected(rows, window)


def test_tables_without_windows(spark):
    assert substring_dedup.without_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
    short = spark.createDataFrame([(1, "one two", None, None), (2, None, None, None)], SCHEMA)
    assert {(r.doc_id, r.text, r.n_removed) for r in substring_dedup.without_repeated_passages(short).collect()} == {(1, "one two", 0), (2, "", 0)}


def test_equal_passages_share_their_inner_symbols():
    """Most of a long passage gets the same late symbols, whatever stands around it."""
    hashes = np.random.default_rng(1).integers(0, 2**63, 3000).astype(np.uint64)
    passage = hashes[:2000]
    parsed = [substring_dedup.parse(np.r_[x, passage, y], np.array([len(x) + 2000 + len(y)]), 13) for x, y in ((hashes[2000:2100], hashes[2100:2300]), (hashes[2300:2777], hashes[:0]))]
    names = [dict(zip(p.long_names.tolist(), p.long_count.tolist())) for p in parsed]
    shared = names[0].keys() & names[1].keys()
    assert sum(names[0][n] for n in shared) > 1500
