"""Find personal data: fixed patterns first, then identifiers that stand in the same contexts.

Email addresses, network addresses, card and phone numbers are found by their
form. They are the seeds. A context is the two words before a value or the two
words after it, whatever the value looks like. Spark scores contexts and the
values found in them against each other: a context is as good as the values it
holds, a value as good as its best context. Values of reliable contexts are then
looked up in the whole text: ordinary words are told by standing mostly
elsewhere, the others lead to further contexts, round by round. What stands in a
reliable context and has no known form, such as a name, a customer id or a
national phone number, becomes a span of kind ``other``.

Each step reads the text once and returns only what belongs to the contexts or
values it looks for.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Container, Iterator, Set

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from creditlens.llm.common import read_table, record_batch, stored, whole_text

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "other"]

# An email address is sought from its @: the host to the right, then the name to the left.
_HOST = re.compile(r"@[A-Za-z0-9-]++(\.[A-Za-z0-9-]++)+")
_NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# Network addresses and card numbers stand in such stretches. The shortest address has seven characters.
_NUMBERS = re.compile(r"[0-9][0-9\x20.-]{6,}+")
# Only the first of several digits can start an address, so long numbers are read once.
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(\.[0-9]++){3}")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\S+")
_EDGES = "\"'`,;:!?.()[]{}<>*|#%&$="

_VALUE_WORDS = 6  # A value of several words is at most this long.

_SPANS = pa.schema(
    [("doc_id", pa.int64()), ("start", pa.int64()), ("end", pa.int64())]
    + [(n, pa.string()) for n in ("kind", "value", "before", "after")]
)
_SIGHTINGS = pa.schema([("context", pa.string()), ("value", pa.string()), ("seed", pa.float64()), ("times", pa.int64())])


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > last and text[start - 1] in _NAME:
            start -= 1
        if start < host.start():
            yield start, host.end()
            last = host.end()


def spans_by_form(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of everything in the text whose form alone tells what it is."""
    found = []
    if "@" in text:
        found += [(*span, "email") for span in _emails(text)]
    for numbers in _NUMBERS.finditer(text):
        for m in _IP.finditer(text, *numbers.span()):
            if all(len(p.lstrip("0")) < 4 and int(p[-3:]) <= 255 for p in m[0].split(".")):
                found.append((*m.span(), "ip"))
        for m in _CARD.finditer(text, *numbers.span()):
            if m.end() - m.start() >= 12 and 12 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
                found.append((*m.span(), "card"))
    if "+" in text:
        found += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


# A context's text has a space on the side of the value.
def _before(words: list[str]) -> str | None:
    return " ".join([*words[-2:], ""]).lower() if len(words) > 1 else None


def _after(words: list[str]) -> str | None:
    return " ".join(["", *words[:2]]).lower() if len(words) > 1 else None


def _contexts(text: str, spans: list[tuple[int, int, str]]) -> Iterator[tuple[str | None, str | None]]:
    """The two words before and the two after the words that each span touches; None where there are fewer."""
    words = [m.span() for m in _WORD.finditer(text)] if spans else []
    starts = [start for start, _ in words]
    for start, end, _ in spans:
        first, last = bisect_right(starts, start) - 1, bisect_left(starts, end)
        yield tuple(side([text[a:b] for a, b in near]) for side, near in ((_before, words[max(0, first - 2) : first]), (_after, words[last : last + 2])))


def _goes_on(left: str, right: str) -> bool:
    """Whether two neighbouring words belong to one value: groups of digits, a code and its number, or capitalised names."""
    first, second = left.lstrip("+" + _EDGES)[:1], right.lstrip("+" + _EDGES)[:1]
    if left[-1] in ",;:.!?" or not (first.isupper() or first.isdigit()):
        return False
    return second.isdigit() or (second.isupper() and not any(map(str.isdigit, left)))


def _bare(value: str) -> tuple[int, int]:
    """Where a value starts and ends without the marks around it; the brackets of an area code stay."""
    start, end = len(value) - len(value.lstrip(_EDGES)), len(value.rstrip(_EDGES))
    inner = value[start:end]
    return start - (value[start - 1 : start] == "(" and ")" in inner and "(" not in inner.split(")")[0]), end


def values_in(text: str, contexts: Container[str], pairs: Set[tuple[str, ...]]) -> tuple[list[str], list[tuple[str, int, int]]]:
    """The text's words, and ``(context, first word, end word)`` of every value in one of the contexts, whose word pairs are ``pairs``.

    Both are empty for a text without any of the pairs.
    """
    lower, found = text.lower().split(), []
    if pairs.isdisjoint(zip(lower, lower[1:])):
        return [], found
    words = text.split()
    for i in [i for i, pair in enumerate(zip(lower, lower[1:])) if pair in pairs]:
        context = _before(lower[i : i + 2])
        if context in contexts and i + 2 < len(words):
            end = i + 3
            while end < min(len(words), i + 2 + _VALUE_WORDS) and _goes_on(words[end - 1], words[end]):
                end += 1
            found.append((context, i + 2, end))
        context = _after(lower[i : i + 2])
        if context in contexts and i:
            start = i - 1
            while start > max(0, i - _VALUE_WORDS) and _goes_on(words[start - 1], words[start]):
                start -= 1
            found.append((context, start, i))
    return words, found


def _pair(context: str) -> tuple[str, ...]:
    return tuple(context.strip(" ").split(" "))


def _scan(docs: DataFrame, find: Callable[[Iterator[tuple[int, str]]], Iterator[list[tuple]]], schema: pa.Schema) -> DataFrame:
    """Run ``find`` over the ``(doc_id, text)`` of each partition; it yields lists of rows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = ((i, t.as_py()) for batch in batches for i, t in zip(batch.column(0).to_pylist(), batch.column(1)))
        for rows in find(texts):
            if rows:
                yield record_batch(schema, **dict(zip(schema.names, zip(*rows))))

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(run, from_arrow_schema(schema))


def find_by_form(docs: DataFrame) -> DataFrame:
    """Spans found by form, with their contexts: ``doc_id, start, end, kind, value, before, after``."""

    def find(texts: Iterator[tuple[int, str]]) -> Iterator[list[tuple]]:
        for doc_id, text in texts:
            spans = spans_by_form(text)
            yield [(doc_id, s, e, kind, text[s:e], *near) for (s, e, kind), near in zip(spans, _contexts(text, spans))]

    return _scan(docs, find, _SPANS)


def values_of_contexts(docs: DataFrame, most: dict[str, int]) -> DataFrame:
    """The distinct values in each context: ``context, value, seed, times``.

    A context with more than ``most`` values is left out: too few of them are known.
    """

    def find(texts: Iterator[tuple[int, str]]) -> Iterator[list[tuple]]:
        held: dict[str, Counter | None] = {}
        sought, pairs = set(most), set(map(_pair, most))
        for _, text in texts:
            words, found = values_in(text, sought, pairs)
            for context, start, end in found:
                values = held.setdefault(context, Counter())
                if values is None:
                    continue
                value = " ".join(words[start:end])
                a, b = _bare(value)
                if a < b:
                    values[value[a:b]] += 1
                if len(values) > most[context]:
                    held[context] = None
                    sought.remove(context)
                    if sought.isdisjoint((_before(_pair(context)), _after(_pair(context)))):
                        pairs.remove(_pair(context))
        for context, values in held.items():
            yield [(context, None, 0.0, 0)] if values is None else [(context, v, float(bool(spans_by_form(v))), n) for v, n in values.items()]

    found = _scan(docs, find, _SIGHTINGS).groupBy("context", "value").agg(F.max("seed").alias("seed"), F.sum("times").alias("times"))
    found = stored(found, "context-values")
    limits = docs.sparkSession.createDataFrame(list(most.items()), "context string, most long")
    sizes = found.groupBy("context").agg(F.count("*").alias("n"), F.max(F.col("value").isNull()).alias("over"))
    return found.join(sizes.join(limits, "context").where("NOT over AND n <= most").select("context"), "context", "left_semi")


def contexts_of_values(docs: DataFrame, most: dict[str, int]) -> DataFrame:
    """All contexts of each value that occurs at most ``most`` times, and a null one: ``context, value``."""

    def find(texts: Iterator[tuple[int, str]]) -> Iterator[list[tuple]]:
        by_first: dict[str, dict[str, list[str]]] = {}
        for value in most:
            words = [w.strip(_EDGES) for w in value.split(" ")]
            by_first.setdefault(words[0], {})[value] = words
        times: Counter = Counter()
        held: dict[str, set[str | None]] = {}
        for _, text in texts:
            words = text.split()
            for i, first in [(i, first) for i, w in enumerate(words) if (first := w.strip(_EDGES)) in by_first]:
                for value, parts in list(by_first.get(first, {}).items()):
                    end = i + len(parts)
                    if [w.strip(_EDGES) for w in words[i:end]] != parts:
                        continue
                    times[value] += 1
                    if times[value] <= most[value]:
                        held.setdefault(value, set()).update((_before(words[max(0, i - 2) : i]), _after(words[end : end + 2])))
                    else:  # Too frequent already, however often it comes from here on.
                        held.pop(value, None)
                        del by_first[first][value]
                        if not by_first[first]:
                            del by_first[first]
        yield [(None, value, 0.0, n) for value, n in times.items()]
        for value, contexts in held.items():
            yield [(c, value, 0.0, 0) for c in contexts if c]

    seen = stored(_scan(docs, find, _SIGHTINGS), "value-contexts")
    limits = docs.sparkSession.createDataFrame(list(most.items()), "value string, most long")
    rare = seen.groupBy("value").agg(F.sum("times").alias("n")).join(limits, "value").where("n <= most")
    return seen.join(F.broadcast(rare), "value", "left_semi").select("context", "value").distinct()


def reliable_contexts(edges: DataFrame, rounds: int = 3, min_values: int = 5, min_score: float = 0.6) -> DataFrame:
    """Contexts (``context, score``) that reliably hold personal data.

    ``edges`` joins each context with its distinct values (``context, value,
    seed``). Seeds score 1, other values start at 0, and those with a null seed
    stay there. In each round a context's score is the mean of its values', a
    value's the best of its contexts'. A context counts only with ``min_values``
    distinct values.
    """
    sizes = edges.groupBy("context").count().where(F.col("count") >= min_values)
    edges = stored(edges.join(sizes, "context", "left_semi"), "context-graph")
    score = lambda values: edges.join(values, "value").groupBy("context").agg(F.avg("score").alias("score"))
    values = edges.groupBy("value").agg(F.coalesce(F.max("seed"), F.lit(0.0)).alias("score"))
    for _ in range(rounds):
        best = F.max(F.when(F.col("seed").isNotNull() & (F.col("score") >= min_score / 2), F.col("score")).otherwise(0.0))
        values = stored(
            edges.join(score(values), "context").groupBy("value").agg(F.greatest(F.max("seed"), best).alias("score")), "value-scores"
        )
    return score(values).where(F.col("score") >= min_score)


def spans_in_contexts(docs: DataFrame, contexts: set[str], ordinary: set[str]) -> DataFrame:
    """Spans of kind ``other``: values in the contexts that no form describes and that are no ordinary words."""
    pairs = set(map(_pair, contexts))

    def find(texts: Iterator[tuple[int, str]]) -> Iterator[list[tuple]]:
        for doc_id, text in texts:
            # Where both sides find a value, the words before tell better where it starts.
            found = sorted(values_in(text, contexts, pairs)[1], key=lambda f: (f[0].startswith(" "), f[1]))
            if not found:
                continue
            at, rows = [m.span() for m in _WORD.finditer(text)], []
            taken = bytearray(len(text))
            for start, end, _ in spans_by_form(text):
                taken[start:end] = b"\1" * (end - start)
            for _, first, last in found:
                start, end = at[first][0], at[last - 1][1]
                a, b = _bare(text[start:end])
                start, end = start + a, start + b
                value = text[start:end]
                if start < end and " ".join(value.split()) not in ordinary and not any(taken[start:end]):
                    taken[start:end] = b"\1" * (end - start)
                    rows.append((doc_id, start, end, "other", value, None, None))
            yield rows

    return _scan(docs, find, _SPANS)


def find_personal_data(
    docs: DataFrame, rounds: int = 3, min_values: int = 5, min_score: float = 0.6, min_share: float = 0.02
) -> DataFrame:
    """One row for each span: ``doc_id, start, end, kind, value``, positions in code points, the end exclusive.

    A value of which less than ``min_share`` of all occurrences stand in reliable
    contexts is an ordinary word.
    """
    spans = stored(find_by_form(docs), "spans-by-form")
    seeds = spans.select(F.explode(F.array("before", "after")).alias("context"), "value").where("context IS NOT NULL").distinct()
    known, edges, sightings, reliable = seeds, None, None, None
    tried, looked_up, ordinary = {}, set(), set()

    def score() -> DataFrame:
        dull = docs.sparkSession.createDataFrame([(v,) for v in ordinary], "value string").withColumn("dull", F.lit(True))
        graph = edges.join(F.broadcast(dull), "value", "left").withColumn("seed", F.when(F.col("dull").isNull(), F.col("seed"))).drop("dull")
        return stored(reliable_contexts(graph, rounds, min_values, min_score), "reliable-contexts")

    for _ in range(rounds):
        # With fewer known values than this, a context can't reach half the score.
        counts = known.groupBy("context").count().where(F.col("count") >= min_values * min_score / 2)
        counts = counts if edges is None else counts.join(edges.select("context").distinct(), "context", "left_anti")
        most = {r["context"]: max(min_values, int(2 * r["count"] / min_score)) for r in counts.toLocalIterator()}
        most = {c: n for c, n in most.items() if n > tried.get(c, 0)}
        if not most:
            break
        tried |= most
        found = values_of_contexts(docs, most)
        edges = stored(found if edges is None else edges.unionByName(found), "context-edges")
        reliable = score()
        # An occurrence can stand in a context on either side; it counts once.
        on_side = lambda after: F.sum(F.when(F.startswith("context", F.lit(" ")) == after, F.col("times")).otherwise(0))
        others = edges.where("seed = 0").join(reliable, "context", "left_semi").groupBy("value")
        others = others.agg(F.greatest(on_side(True), on_side(False)).alias("times"))
        times = {r["value"]: int(r["times"] / min_share) for r in others.toLocalIterator() if r["value"] not in looked_up}
        if not times:
            break
        looked_up |= times.keys()
        seen = stored(contexts_of_values(docs, times), "sightings")
        sightings = seen if sightings is None else sightings.unionByName(seen)
        ordinary |= times.keys() - {r["value"] for r in seen.select("value").distinct().toLocalIterator()}
        # Ordinary words don't speak for the contexts that hold them.
        reliable = score()
        held = F.broadcast(edges.join(reliable, "context", "left_semi").select("value").distinct())
        known = seeds.unionByName(sightings.where("context IS NOT NULL").join(held, "value", "left_semi")).distinct()
    contexts = {r["context"] for r in reliable.toLocalIterator()} if reliable is not None else set()
    if contexts:
        spans = spans.unionByName(stored(spans_in_contexts(docs, contexts, ordinary), "spans-in-contexts"))
    return spans.select("doc_id", "start", "end", "kind", "value")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: number of spans of each form, a digest of these, and the list of all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    spans = find_personal_data(docs).groupBy("doc_id").agg(F.array_sort(F.collect_list(F.struct("start", rank.alias("rank"), "end", "kind"))).alias("spans"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    spans = docs.select("doc_id").join(spans, "doc_id", "left").withColumn("spans", F.coalesce("spans", F.array()))
    by_form = F.filter("spans", lambda s: s["kind"] != "other")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return spans.select("doc_id", *counts[:-1], F.sha2(listed(by_form), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[-1])
