"""Score texts with an n-gram language model, run as a weighted backoff automaton.

Counts are smoothed by a Dirichlet prior: with history ``h`` and its shorter
form ``h'``, ``p(w | h) = (c(h w) + K p(w | h')) / (c(h) + K)``. As an automaton,
every history seen in training is a state. A word seen after it has an arc that
weighs ``log p(w | h)``; for all others a failure arc weighing
``log(K / (c(h) + K))`` leads to the shorter history. A text is scored in one
traversal from left to right, which carries the state and adds up the weights.

Neither the counts nor the automaton ever lie in one place. Documents are read
in blocks of bounded size. A block asks for the counts of its own distinct
n-grams; hash ranges of n-grams add up what all blocks have and answer; the
block then builds the part of the automaton that its texts can reach.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditlens.llm.common import in_fold, read_table, record_batch, stored, text_bytes, words_of

_BLOCK_BYTES = 4_000_000  # Text after which a block ends; a longer document has a block of its own.
_START, _END = np.uint64(1), np.uint64(2)  # Stand for the edges of a text; no word is given these hashes.


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[int], list[bytes], list[bool]]]:
    """Consecutive documents until a block is full, each block with a number of its own.

    Equal input gives equal blocks. Numbers come from the partition, as ids may repeat.
    """
    number = TaskContext.get().partitionId() << 32
    doc_ids, texts, train, size = [], [], [], 0
    for batch in batches:
        for doc_id, text, learn in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            doc_ids.append(doc_id)
            texts.append(text.as_py())
            train.append(learn)
            size += len(texts[-1])
            if size >= _BLOCK_BYTES:
                yield number, doc_ids, texts, train
                number += 1
                doc_ids, texts, train, size = [], [], [], 0
    if doc_ids:
        yield number, doc_ids, texts, train


@dataclass
class _Grams:
    """The n-grams of a block. A start mark stands before each document's words and an end mark after them."""

    lengths: np.ndarray  # Marks and words of each document.
    hashes: list[np.ndarray]  # Per order: distinct n-grams, sorted.
    at: list[np.ndarray]  # Per order: which of them ends at each position.


def _grams(texts: list[bytes], order: int) -> _Grams:
    words, lengths = [], np.zeros(len(texts), np.int64)
    for i, text in enumerate(texts):
        found = words_of(text)
        lengths[i] = len(found) + 2
        words.append(b"")
        words += found
        words.append(b"")
    one = np.maximum(np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words)), np.uint64(3))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    one[starts], one[ends - 1] = _START, _END
    grams, hashes, at = one, [], []
    for n in range(order):
        if n:
            longer = np.empty_like(grams)
            longer[1:] = (grams[:-1] ^ (grams[:-1] >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + one[1:]
            longer = (longer ^ (longer >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            longer[starts] = _START
            grams = longer
        distinct, inverse = np.unique(grams, return_inverse=True)
        hashes.append(distinct)
        at.append(inverse)
    return _Grams(lengths, hashes, at)


_ASK = "n int, part int, block long, hashes binary, counts binary"
_ASK_ARROW = pa.schema([("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary()), ("counts", pa.binary())])
_TOLD = "n int, part int, block long, counts binary, tokens long, distinct long, once long"
_TOLD_ARROW = pa.schema(
    [("n", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("counts", pa.binary())]
    + [(c, pa.int64()) for c in ("tokens", "distinct", "once")]
)


def _ask(order: int, parts: int):
    """The distinct n-grams of each block by hash range, with their counts in its training documents."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, texts, train in _blocks(batches):
            grams = _grams(texts, order)
            learn = np.repeat(np.array(train), grams.lengths)
            for n, (hashes, at) in enumerate(zip(grams.hashes, grams.at)):
                counts = np.bincount(at[learn], minlength=len(hashes)).astype(np.uint32)
                target = (hashes >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)
                cuts = np.searchsorted(target, np.arange(parts + 1, dtype=np.uint64))
                rows = [(p, hashes[a:b].tobytes(), counts[a:b].tobytes()) for p, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                part, asked, counted = zip(*rows)
                yield record_batch(_ASK_ARROW, n=[n] * len(rows), part=part, block=[block] * len(rows), hashes=asked, counts=counted)

    return ask


def _tell(table: pa.Table) -> pa.Table:
    """Add up the counts of a hash range over all blocks and answer each block in the order it asked."""
    hashes = [np.frombuffer(x.as_py(), np.uint64) for x in table["hashes"]]
    counts = np.concatenate([np.frombuffer(x.as_py(), np.uint32) for x in table["counts"]])
    distinct, inverse = np.unique(np.concatenate(hashes), return_inverse=True)
    totals = np.bincount(inverse, counts, len(distinct)).astype(np.int64)
    answers = np.split(totals[inverse], np.cumsum([len(h) for h in hashes])[:-1])
    tokens = totals[distinct != _START]
    figures = np.zeros((len(answers), 3), np.int64)
    figures[0] = tokens.sum(), (tokens > 0).sum(), (tokens == 1).sum()
    columns = [table["n"], table["part"], table["block"], pa.array([a.tobytes() for a in answers]), *map(pa.array, figures.T.copy())]
    return pa.Table.from_arrays([c.combine_chunks() if isinstance(c, pa.ChunkedArray) else c for c in columns], schema=_TOLD_ARROW)


class _Automaton:
    """The states and arcs that the texts of a block can reach. State 0 has no history."""

    def __init__(self, grams: _Grams, counts: list[np.ndarray], words: np.ndarray, prior: float):
        """``counts``: of the block's n-grams in all training documents; ``words``: probability of each word without history."""
        self.n_words, self.start, states = len(words), 0, len(counts) - 1
        offsets = np.cumsum([1, *map(len, counts)])
        fail_weight, fail_to = [np.zeros(1)], [np.zeros(1, np.int64)]
        sources, weights, targets = [], [], []
        p, state = words, np.zeros(self.n_words, np.int64)
        for n, (count, at) in enumerate(zip(counts, grams.at)):
            last = np.zeros(len(count), np.int64)
            last[at] = np.arange(len(at))  # A position where each n-gram ends.
            shorter = grams.at[n - 1][last] if n else np.arange(self.n_words)
            if n:
                history = grams.at[n - 1][last - 1]
                p = (count + prior * p[shorter]) / (counts[n - 1][history] + prior)
            source = offsets[n - 1] + history if n else np.zeros(self.n_words, np.int64)
            below = state[shorter]
            if n < states:
                # An unseen history has no state of its own: the text goes on from its shorter form.
                state = np.where(count > 0, offsets[n] + np.arange(len(count)), below)
                fail_weight.append(np.log10(prior / (count + prior)))
                fail_to.append(below)
            else:
                state = below
            seen = (count > 0) & (grams.hashes[n] != _START) if n else np.ones(self.n_words, bool)
            sources.append((source * self.n_words + grams.at[0][last])[seen])
            weights.append(np.log10(p[seen]))
            targets.append(state[seen])
            if n == states - 1:
                self.start = int(state[np.searchsorted(grams.hashes[n], _START)])
        self.arcs = {arc: i for i, arc in enumerate(np.concatenate(sources).tolist())}
        join = lambda kind, parts: array(kind, np.concatenate(parts).tobytes())
        self.weight, self.target = join("d", weights), join("q", targets)
        self.fail_weight, self.fail_to = join("d", fail_weight), join("q", fail_to)

    def score(self, words: list[int]) -> float:
        """Log10 probability of a sequence of words, from left to right."""
        find, n_words, weight, target = self.arcs.get, self.n_words, self.weight, self.target
        fail_weight, fail_to = self.fail_weight, self.fail_to
        state, total = self.start, 0.0
        for word in words:
            arc = find(state * n_words + word)
            while arc is None:
                total += fail_weight[state]
                state = fail_to[state]
                arc = find(state * n_words + word)
            total += weight[arc]
            state = target[arc]
        return total


_SCORED = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"
_SCORED_ARROW = pa.schema(
    [(c, pa.int64()) for c in ("doc_id", "n_tokens", "n_known", "train_tokens")] + [("base_score", pa.float64()), ("score", pa.float64())]
)


def score_texts(docs: DataFrame, train: Column, order: int = 2, prior: float = 100.0) -> DataFrame:
    """Score every text with a model learnt from the documents for which ``train`` is true.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``. A text's
    tokens are its words, A-Z lower-cased, and one end mark; a null text has the
    end mark only. ``n_known`` of them occur in training, which has
    ``train_tokens`` in all. ``base_score`` adds 0.1 to each word's count and looks
    at no history; ``score`` is the automaton's. Both are log10 probabilities over
    the known words and one more outcome for all unknown ones. The model gives
    that outcome the share of training tokens that occur once. Repeated rows are
    documents of their own: each is scored, and each in training is counted.

    ``docs`` is read twice and has to give the same rows in the same order both
    times, as tables in files do. ``order`` is the longest n-gram.
    """
    source = docs.select("doc_id", text_bytes().alias("text"), F.coalesce(train, F.lit(False)).alias("train"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    asked = source.mapInArrow(_ask(order, parts), _ASK)
    told = stored(asked.groupBy("n", "part").applyInArrow(_tell, _TOLD), "ngram-counts")
    n_tokens, distinct, once = told.where("n = 0").agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("tokens", "distinct", "once"))).first()
    unknown = (once + 1) / (n_tokens + 2)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, doc_ids, texts, _ in _blocks(batches):
            yield record_batch(packed, block=[block], doc_ids=[doc_ids], texts=[texts])

    def score(block: pa.Table, answers: pa.Table) -> pa.Table:
        doc_ids, texts = block["doc_ids"][0].as_py(), block["texts"][0].as_py()
        grams = _grams(texts, order)
        rows = sorted(zip(answers["n"].to_pylist(), answers["part"].to_pylist(), answers["counts"].to_pylist()))
        counts = [np.frombuffer(b"".join(c for m, _, c in rows if m == n), np.int64) for n in range(order)]
        words = np.where(counts[0] > 0, (1 - unknown) * counts[0] / max(n_tokens, 1), unknown)
        automaton = _Automaton(grams, counts, words, prior)
        base = np.log10((counts[0] + 0.1) / (n_tokens + 0.1 * (distinct + 1)))
        out, end = [], 0
        for doc_id, length in zip(doc_ids, grams.lengths.tolist()):
            own = grams.at[0][end + 1 : end + length]
            end += length
            out.append((doc_id, length - 1, int((counts[0][own] > 0).sum()), n_tokens, float(base[own].sum()), automaton.score(own.tolist())))
        return pa.Table.from_batches([record_batch(_SCORED_ARROW, **dict(zip(_SCORED_ARROW.names, zip(*out))))])

    packed = pa.schema([("block", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("texts", pa.list_(pa.binary()))])
    blocks = source.mapInArrow(pack, "block long, doc_ids array<long>, texts array<binary>")
    answers = told.select("block", "n", "part", "counts")
    return blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(score, _SCORED)


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a model that learns from nine tenths of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 10, 0)
    scores = score_texts(docs, ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])
