"""The text operators against plain Python on small tables with odd rows.

All texts, addresses and numbers are made up for the tests.
"""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm import decontamination, jaccard, language_id, language_model, line_dedup, mixing, personal_data, quality, syncmers, token_files

DOC = "doc_id long, text string, lang string, source string, n_chars long, extra string"
WORDS = {
    "en": "the house stands near an old river where quiet people walk every morning with their small dogs".split(),
    "de": "das alte Haus steht nahe am Fluß wo ruhige Leute jeden Morgen mit ihren kleinen Hunden gehen".split(),
}


def text_of(lang, n, seed):
    random.seed(seed)
    return " ".join(random.choice(WORDS[lang]) + random.choice(["", "", "s", "n", "er"]) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    base = text_of("en", 120, 1)
    near = base.replace("river", "lake", 1)
    out = [(i * 3, text_of("de" if i % 3 == 0 else "en", 20 + 5 * i, i), "de" if i % 3 == 0 else "en", f"s{i % 4}") for i in range(1, 40)]
    out += [(200, base, "en", "s1"), (201, base, "en", None), (202, near, "en", "s1"), (5000, near.upper(), None, "s2")]
    out += [(300, None, "en", "s1"), (301, "", None, None), (302, "\n \t\n", "en", "s9"), (303, "one", "en", "s1"), (304, "12 34", "en", "s1")]
    out += [(9000, " ".join(f"w{i}" for i in range(30000)), "en", "s3")]
    out += [(400 + i, f"Shared first line\nown line number {i}\n shared FIRST line \nshort\nshort", "en", "s0") for i in range(6)]
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([(i, t, lang, s, len(t or ""), "x") for i, t, lang, s in rows], DOC).coalesce(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOC)


def words(text):
    return (text or "").encode().lower().split()


def test_repeated_lines_stay_in_the_smallest_document_only(docs, rows, empty):
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").encode().lower().decode()
    owner = {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        for line in (text or "").split("\n"):
            owner.setdefault(key(line), i)
    expected = {}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or owner[key(x)] == i]
        expected[i] = ("\n".join(kept), len(lines), len(lines) - len(kept), "x")
    for batches in (1, 3):
        out = line_dedup.drop_repeated_lines(docs, batches=batches)
        assert {r.doc_id: (r.text, r.n_lines, r.n_dropped, r.extra) for r in out.collect()} == expected
    assert line_dedup.drop_repeated_lines(empty, batches=1).count() == 0


def test_similar_groups_match_all_pairs(docs, rows, empty):
    sets = {}
    for i, text, *_ in rows:
        w = words(text)
        sets[i] = {tuple(w[j : j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    out = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_groups(docs).collect()}
    assert out == {i: (len(s), group[i]) for i, s in sets.items()}
    assert {i for i, (_, c) in out.items() if c == 200} == {200, 201, 202, 5000}
    assert jaccard.similar_groups(empty).count() == 0


def test_chains_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 20)] + [(50, 40), (40, 50)], "a long, b long")
    out = {r["id"]: r.component for r in jaccard.components(links).collect()}
    assert out == {i: 1 for i in range(1, 21)} | {40: 40, 50: 40}


def test_fingerprints(spark, docs, rows):
    texts = {i: t or "" for i, t, *_ in rows}
    ids = sorted(texts, reverse=True)
    out = syncmers.with_next_text(docs.select("doc_id", "text"))
    assert {r.doc_id: r.next_text for r in out.collect()} == {a: texts[b] for a, b in zip(ids, ids[1:] + ids[:1])}
    prints = {r.doc_id: r.own for r in syncmers.with_anchors(docs.select("doc_id", "text"), "text", "own").collect()}
    assert prints[200] == prints[201] and prints[300] == prints[301] == prints[302] == [] and len(prints[303]) == 1
    # Anchors of a passage are the same wherever it stands.
    passage = text_of("en", 60, 7)
    moved = spark.createDataFrame([(passage,), ("other words go before " + passage,)], "text string")
    alone, inside = (set(r.own) for r in syncmers.with_anchors(moved, "text", "own").collect())
    assert alone <= inside


def test_token_files_round_trip(spark, docs, rows, empty, tmp_path):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, start = Tokenizer.from_file(file), 0
    token_files.write_token_files(docs, str(tmp_path / "ids"), file, end_id=1)
    out = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "ids"), with_ids=True).collect()}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        crc = zlib.crc32(np.array(ids, "<u4").tobytes())
        assert (out[i].start, out[i].n_tokens, out[i].ids_crc32, out[i].ids) == (start, len(ids), crc, ids)
        start += len(ids)
    assert token_files.encode_and_read(empty).count() == 0
    values = np.array([0, 255, 256, 65535, 65536, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert token_files.unpack(*token_files.pack(values[:n]), n).tolist() == values[:n].tolist()


def test_mixture_keeps_every_document_and_flattens_sources(spark, empty):
    rows = [(i, "a b c d e", "big" if i < 900 else ("small" if i < 990 else None)) for i in range(1000)] + [(5000, None, "void")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, entropy_share=0.9, max_repeats=4.0, block_docs=50)
    by = {r.source: (r.n, r.d) for r in out.groupBy("source").agg(F.count("*").alias("n"), F.countDistinct("doc_id").alias("d")).collect()}
    assert {s: d for s, (_, d) in by.items()} == {"big": 900, "small": 90, None: 10, "void": 1}
    assert by["big"][0] == 900 and by["small"][0] > 90 and by[None][0] == pytest.approx(40, abs=1)
    fixed = mixing.mix_sources(docs, budget_tokens=1000, block_docs=50)
    assert 950 <= fixed.agg(F.sum("tokens")).first()[0] <= 1000
    assert mixing.mix_sources(empty).count() == 0


def test_mixture_keeps_blocks_without_words(spark):
    docs = spark.createDataFrame([(i, "a b c" if i == 7 else None, "void") for i in range(200)], "doc_id long, text string, source string")
    out = mixing.mix_sources(docs, block_docs=10)
    assert sorted(r.doc_id for r in out.collect()) == list(range(200))
    assert out.where("mix_at BETWEEN 0 AND 1").count() == 200


def test_benchmark_passages_are_found_in_any_order(spark, empty):
    item = text_of("en", 40, 5).split()
    swapped = " ".join(["before", *item[20:], "between", *item[:20], "after"])
    docs = spark.createDataFrame([(1, swapped), (2, " ".join(item[:12])), (3, None), (4, text_of("de", 50, 3))], "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "")], "item_id long, text string")
    out = decontamination.benchmark_overlaps(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.coverage, r.tiles) for r in out] == [(1, 7, 1.0, 2)]
    assert decontamination.benchmark_overlaps(empty, benchmark).count() == 0
    assert decontamination.benchmark_overlaps(docs, benchmark.limit(0)).count() == 0
    assert [r.doc_id for r in decontamination.without_benchmark(docs, benchmark).orderBy("doc_id").collect()] == [2, 3, 4]


def test_benchmark_items_may_share_an_id_or_have_none(spark):
    texts = [text_of("en", 30, seed) for seed in range(4)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(4, " ".join(texts))], "doc_id long, text string")
    benchmark = spark.createDataFrame(list(zip([0, 0, None, None], texts)), "item_id long, text string")
    out = decontamination.benchmark_overlaps(docs, benchmark, min_coverage=1.0).collect()
    pairs = sorted((r.doc_id, -1 if r.item_id is None else r.item_id) for r in out)
    assert pairs == [(0, 0), (1, 0), (2, -1), (3, -1), (4, -1), (4, -1), (4, 0), (4, 0)]


def test_personal_data_by_form_and_by_context(spark, empty):
    form = "write a.b@mail.example.com or +1 (555) 010-0000, host 10.0.0.255 not 10.0.0.256, card 4111 1111 1111 1111"
    assert [(form[a:b], k) for a, b, k in personal_data.spans_by_form(form)] == [
        ("a.b@mail.example.com", "email"), ("+1 (555) 010-0000", "phone"), ("10.0.0.255", "ip"), ("4111 1111 1111 1111", "card"),
    ]
    # Twelve card numbers follow the same words; so does one with a wrong check digit.
    luhn = [n for n in range(4111111111110000, 4111111111111000) if personal_data._luhn(str(n))][:12]
    texts = [f"the customer card {n} was used" for n in luhn] + ["ä customer card 4111111111119998 was used", "room 12345 is free", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {(r.doc_id, r.kind, r.value, r.start) for r in personal_data.find_personal_data(docs).collect()}
    assert {f for f in found if f[1] == "other"} == {(12, "other", "4111111111119998", 16)}
    assert len(found) == 13
    assert personal_data.find_personal_data(empty).count() == 0


def test_contexts_of_seeds_lead_to_identifiers_of_any_form(spark):
    # All people, ids and addresses are made up for the test.
    texts = [f"please write to user{i}@mail.example.com about the matter {i}" for i in range(12)]
    names = ["Anna Example", "Jon Sample", "Mia Test", "Leo Model", "Eva Muster"]
    others = ["(555) 010 9999", "KX-7Q", *names]
    texts += [f"please write to {v} about the matter" for v in others]
    # The names lead on to a context without any seed, and that to one more name.
    texts += [f"yesterday our client {v} came in" for v in [*names, "Ida Beispiel"]]
    # A word that mostly stands elsewhere is none, even in a reliable context.
    texts += ["please write to them about the matter", "we saw them and " * 60, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = personal_data.find_personal_data(docs).where("kind = 'other'").collect()
    assert sorted(r.value for r in found) == sorted([*others, *names, "Ida Beispiel"])
    assert all(texts[r.doc_id][r.start : r.end] == r.value for r in found)


def test_a_scan_gives_up_what_is_too_frequent_and_keeps_the_rest(spark, monkeypatch):
    # All people are made up for the test.
    finders, scan = [], personal_data._scan
    monkeypatch.setattr(personal_data, "_scan", lambda docs, find, schema: finders.append(find) or scan(docs, find, schema))
    texts = [f"client number {i} was here" for i in range(9)] + ["Ida client number", "Anna\u2003CLIENT\n Number", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    # The same two words are given up before a value and still sought after one.
    found = personal_data.values_of_contexts(docs, {"client number ": 3, " client number": 5, "was here ": 5}).collect()
    assert {tuple(r) for r in found} == {(" client number", "Ida", 0.0, 1), (" client number", "Anna", 0.0, 1)}
    texts = ["we met Anna Example, here today"] * 9 + ["we met Ida here today", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = personal_data.contexts_of_values(docs, {"Anna": 2, "Anna Example": 9, "Ida": 1}).collect()
    assert {tuple(r) for r in found} == {(c, v) for c in ("we met ", " here today", None) for v in ("Anna Example", "Ida")}
    times = {value: n for context, value, _, n in next(finders[1](enumerate(map(str, texts)))) if context is None}
    assert times == {"Anna": 3, "Anna Example": 9, "Ida": 1}


def test_values_stand_in_contexts_whatever_case_and_space(spark):
    text = "ΟΔΟΣ\u2003İX\x1f77 end"
    context = personal_data._before(text.split()[:2])
    assert personal_data.values_in(text, {context}, {personal_data._pair(context)}) == (text.split(), [(context, 2, 3)])
    assert personal_data.values_in("nothing of this here", {context}, {personal_data._pair(context)}) == ([], [])


def test_language_is_recognised_on_held_out_texts(docs, spark, empty):
    train = spark.createDataFrame([(i, text_of(lang, 40, i), lang) for i in range(60) for lang in ("en", "de")], "doc_id long, text string, lang string")
    model = language_id.train_language_model(train)
    out = {r.doc_id: r for r in model.predict(docs, "doc_id", "lang").collect()}
    assert all(out[i].lang_pred == "und" and out[i].score == 0 for i in (300, 301, 302, 304))
    assert all(out[i].lang_pred == out[i].lang for i in range(3, 118, 3))
    kept = language_id.with_known_language(docs, model)
    assert kept.columns == docs.columns and kept.where("doc_id IN (300, 304)").count() == 0
    assert language_id.train_language_model(empty).predict(docs, "doc_id").where("lang_pred != 'und'").count() == 0


def test_quality_on_held_out_texts(spark, docs):
    texts = lambda seeds: [(2 * i + good, text_of("en", 40, i) if good else text_of("en", 40, i).replace(" ", "$$$ "), good) for i in seeds for good in (0, 1)]
    schema = "doc_id long, text string, label int"
    known = spark.createDataFrame(texts(range(80)), schema)
    model = quality.train_quality_model(known, known)
    held_out = spark.createDataFrame(texts(range(100, 130)), schema)
    scores = model.score(held_out).join(held_out, "doc_id").groupBy("label").agg(F.min("score"), F.max("score")).collect()
    low, high = sorted(scores, key=lambda r: r.label)
    assert low[2] < 0.5 < high[1]
    assert model.score(docs).where("score BETWEEN 0 AND 1").count() == docs.count()


@pytest.mark.parametrize("order", [1, 2, 3])
def test_automaton_scores_like_the_counts(spark, docs, rows, order):
    learn = {i: i % 5 != 0 for i, *_ in rows}
    tokens = {i: [*words(t), None] for i, t, *_ in rows}
    counts = [{} for _ in range(order + 1)]
    for i, own in tokens.items():
        if learn[i]:
            for n in range(order + 1):
                for j in range(len(own)):
                    gram = tuple(([0] * order + own)[order + j + 1 - n : order + j + 1])
                    counts[n][gram] = counts[n].get(gram, 0) + 1
            for n in range(1, order):
                counts[n][(0,) * n] = counts[n].get((0,) * n, 0) + 1
    total, one = counts[0][()], counts[1]
    known = {g: c for g, c in one.items() if g != (0,)}
    unknown = (sum(c == 1 for c in known.values()) + 1) / (total + 2)

    def p(gram):
        if len(gram) == 1:
            return (1 - unknown) * known[gram] / total if gram in known else unknown
        # Only the start mark stands before the first word; counted once for each text.
        return (counts[len(gram)].get(gram, 0) + 10 * p(gram[1:])) / (counts[len(gram) - 1].get(gram[:-1], 0) + 10)

    out = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 != 0, order, 10.0).collect()}
    assert len(out) == len(rows)
    for i, own in tokens.items():
        padded = [0] * (order - 1) + own
        expected = sum(np.log10(p(tuple(padded[j : j + order]))) for j in range(len(own)))
        assert out[i].score == pytest.approx(expected, rel=1e-9)
        assert (out[i].n_tokens, out[i].train_tokens) == (len(own), total)


def test_word_encoder_with_a_full_cache_gives_the_ids_of_whole_texts(monkeypatch, rows):
    monkeypatch.setattr(token_files, "_CACHED_WORDS", 20)
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read())
    monkeypatch.setattr(token_files, "_STRETCH_BYTES", 1000)
    odd = ["It's <|endoftext|>here 12\u00a034 e\u0301t\u00e9", "\u0130, I'LL (Don't) \u00c9t\u00e9!? x\u2014, e\u0301,", "a\x0bb\x1cc\x85d", " ,, "]
    odd += ["x\u0130, (\u0130b) \u0958. (H\u0331) <|ENDOFTEXT|> a<|endoftext|>,b", "\u039f\u03a3, \u00e9t\u00e9-\u00c9T\u00c9 ('s) $'S"]
    texts = [t or "" for _, t, *_ in rows] + odd
    for text, ids in zip(texts, encoder.encode(pa.array([t.encode() for t in texts])), strict=True):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids
    assert len(encoder) <= 10 and len(encoder.older) <= 10


def test_word_encoder_looks_up_each_word_once_whatever_marks_are_around_it():
    missed = []

    class Recording(token_files.WordEncoder):
        def __missing__(self, word):
            missed.append(word.decode())
            return super().__missing__(word)

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encoder = Recording(file.read())
    for _ in range(2):
        list(encoder.encode(pa.array([b"House, house. (House) HOUSE!", "old-house \u00e9t\u00e9, \u00e9t\u00e9".encode()])))
    assert sorted(missed) == sorted(["house", "old", "\u00e9t\u00e9", ",", ".", "(", ")", "!", "-"])


def test_quality_features_of_a_word_do_not_depend_on_its_neighbours():
    found = lambda text: sorted(b for buckets, _ in quality._features(text) for b in buckets.tolist())
    assert found(b"one  two\n") == sorted(found(b"one") + found(b"two")) and found(b" \n") == found(b"") == []
    assert [n for _, n in quality._features(b"a b b b c")] == [2]


def test_the_pipeline_turns_clean_documents_into_token_files(spark, tmp_path):
    """Each stage takes effect: copies, benchmark passages and texts without letters go, all others are in the files."""
    import corpus_pipeline

    item = text_of("en", 40, 900)
    rows = [(i, text_of("de" if i % 2 else "en", 60 + i % 9, i), "de" if i % 2 else "en", f"s{i % 3}") for i in range(240)]
    rows += [(1000, rows[6][1], "en", "s1"), (1001, text_of("en", 30, 901) + " " + item, "en", "s1"), (1002, "12 34 --", None, "s1"), (1003, None, None, None)]
    docs = spark.createDataFrame([(i, t, lang, s, len(t or "")) for i, t, lang, s in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = [r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert {1000, 1001, 1002, 1003}.isdisjoint(kept)
    assert len({i for i in kept if i < 240}) >= 235
