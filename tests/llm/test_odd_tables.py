"""Repeated rows, clashing column names and very repetitive texts in the text operators.

All texts, addresses and numbers are made up for the tests.
"""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import decontamination, language_id, language_model, line_dedup, mixing, personal_data, syncmers

CLASHING = ["group", "score", "_id", "dropped", "_dropped", "_times", "lang_pred", "column_0", "head", "two words", "a.b"]


@pytest.fixture(scope="module")
def clashing(spark):
    texts = ["a plain line of words\nand one more", "A plain line of words\nshort", None, "the third text has words as well"]
    rows = [(i, t, "en" if i % 2 else "de", f"s{i % 2}", *CLASHING) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, ["doc_id", "text", "lang", "source", *CLASHING])


def test_columns_with_clashing_names_pass_through(clashing):
    model = language_id.train_language_model(clashing)
    for out, n in [
        (language_id.with_known_language(clashing, model, 0.0), 3),
        (mixing.with_mixture(clashing, entropy_share=0.0), 4),
        (line_dedup.drop_repeated_lines(clashing, batches=1).drop("n_lines", "n_dropped"), 4),
    ]:
        assert out.columns == clashing.columns
        rows = out.collect()
        assert len(rows) == n and all(list(r)[4:] == CLASHING for r in rows)
    assert syncmers.with_next_text(clashing).count() == 4


def test_line_runs_leave_no_table_in_the_catalog(spark, clashing):
    before = {t.name for t in spark.catalog.listTables()}
    out = line_dedup.drop_repeated_lines(clashing, batches=3)
    assert {t.name for t in spark.catalog.listTables()} == before
    assert out.agg(F.sum("n_dropped")).first()[0] == 1


def test_repeated_rows_are_scored_and_counted_each(spark):
    docs = spark.createDataFrame([(i % 5, f"some words {i % 5} of a text") for i in range(10)], "doc_id long, text string").coalesce(1)
    for table in (docs, docs.union(docs)):
        out = language_model.score_texts(table, F.lit(True)).collect()
        assert len(out) == table.count() and {r.train_tokens for r in out} == {7 * len(out)}
        assert len({(r.doc_id, round(r.score, 9)) for r in out}) == 5


def test_mixture_does_not_multiply_repeated_rows(spark):
    docs = spark.createDataFrame([(i % 50, "a b c", "s") for i in range(100)], "doc_id long, text string, source string")
    assert mixing.with_mixture(docs).count() == 100


def test_no_source_repeats_more_often_than_allowed(spark):
    rows = [(i, "a b", "big" if i < 3000 else "small") for i in range(3010)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, entropy_share=1.0, max_repeats=4.0)
    assert out.where("source = 'small'").agg(F.max("pass")).first()[0] == 3


def test_forms_equal_the_plain_patterns():
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    random.seed(3)
    for _ in range(30000):
        text = "".join(random.choices("ab1@. 2", [2, 1, 4, 3, 6, 1, 3], k=random.randrange(4, 24)))
        expected = {(*m.span(), "email") for m in email.finditer(text)}
        expected |= {(*m.span(), "ip") for m in ip.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))}
        assert {s for s in personal_data.spans_by_form(text) if s[2] in ("email", "ip")} == expected, text


def test_cards_equal_the_plain_pattern():
    card = re.compile(r"[0-9]([ -]?[0-9])+")
    random.seed(4)
    cards = 0
    for _ in range(30000):
        text = "".join(random.choices("10 -.x", [9, 9, 2, 2, 0.5, 0.5], k=random.randrange(10, 40)))
        digits = {m.span(): re.sub("[ -]", "", m[0]) for m in card.finditer(text)}
        expected = {(*span, "card") for span, d in digits.items() if 12 <= len(d) <= 19 and personal_data._luhn(d)}
        assert {s for s in personal_data.spans_by_form(text) if s[2] == "card"} == expected, text
        cards += len(expected)
    assert cards > 100


def test_long_runs_of_letters_and_digits_take_linear_time():
    began = time.monotonic()
    digits, letters, joined = "7" * 1_000_000, "x" * 1_000_000, "a@b.example;" * 50_000
    assert personal_data.spans_by_form(digits) == []
    assert personal_data.spans_by_form(letters + " a@b.example") == [(1_000_001, 1_000_012, "email")]
    assert personal_data.spans_by_form(letters + "@b.example") == [(0, 1_000_010, "email")]
    spans = personal_data.spans_by_form("see also " + joined + " or this")
    assert len(spans) == 50_000 and set(personal_data._contexts("see also " + joined + " or this", spans)) == {("see also ", " or this")}
    assert time.monotonic() - began < 20


def tiles_by_search(doc, item, smallest):
    """Greedy string tiling that compares every pair of places."""
    doc, item, tiles = list(doc), list(item), []
    for size in range(min(len(doc), len(item)), smallest - 1, -1):
        for i in range(len(doc) - size + 1):
            for j in range(len(item) - size + 1):
                if None not in doc[i : i + size] and doc[i : i + size] == item[j : j + size]:
                    doc[i : i + size], item[j : j + size] = [None] * size, [-1] * size
                    tiles.append((i, j, size))
    return tiles


def test_tiles_equal_a_search_of_all_places():
    random.seed(5)
    for symbols in (1, 2, 3, 6):
        for _ in range(60):
            doc, item = ([random.randint(1, symbols) for _ in range(random.randrange(1, 30))] for _ in range(2))
            assert decontamination.tile(np.array(doc), np.array(item), 2) == tiles_by_search(doc, item, 2)


def test_repetitive_texts_are_tiled_in_linear_time():
    began = time.monotonic()
    same = np.ones(100_000, np.int64)
    assert decontamination.tile(same, same[:200], 5) == [(0, 0, 200)]
    assert sum(n for *_, n in decontamination.tile(same, np.tile([1, 1, 1, 1, 1, 2], 5000), 5)) == 25_000
    assert time.monotonic() - began < 20
