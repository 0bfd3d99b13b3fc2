"""Find documents that hold benchmark passages, whole, in part or with their pieces reordered.

Greedy string tiling: the longest run of words that a document and a benchmark
item share is marked in both as a tile, then the longest run among the unmarked
words, and so on down to a smallest length. Runs are found by Karp-Rabin
hashes of word windows. Tiles never overlap and may come in any order, so the
share of an item's words under tiles, its coverage, does not depend on how a
passage was cut up or moved around.

Only documents that share a run of ``min_tile`` words with an item are tiled.
The benchmark is the small side: it is handled in blocks of bounded size, each
of them compared with all documents in one pass over the text.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterator
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, record_batch, text_bytes, words_of

_BLOCK_BYTES = 8_000_000  # Text of benchmark items that one pass over the documents compares.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))

_SCHEMA = "doc_id long, item_id long, item_words long, matched_words long, tiles long"
_ARROW = pa.schema([(n, pa.int64()) for n in ("doc_id", "item_id", "item_words", "matched_words", "tiles")])


def window_hashes(ids: np.ndarray, width: int) -> np.ndarray:
    """Karp-Rabin hashes of every window of ``width`` word ids, in time that doesn't depend on the width.

    Hashes are differences of a running sum whose terms weigh ``1 / base ** i``, brought to the same power.
    """
    count = len(ids) - width + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    power = lambda base, n: np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(n - 1, base)]))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(ids.astype(np.uint64) * power(_INVERSE, len(ids)))])
    return (sums[width:] - sums[:count]) * power(_BASE, count)


def _longest_run(doc: np.ndarray, item: np.ndarray, width: int, below: int) -> int:
    """Length of the longest run that both share, from ``width`` to less than ``below``, or 0.

    Marked words are negative and differ on both sides, so no run holds one. The
    window width doubles as long as windows agree and is then closed in on.
    """
    shared = lambda size: bool(np.isin(window_hashes(doc, size), window_hashes(item, size)).any())
    if width >= below or not shared(width):
        return 0
    length = width
    while length + 1 < below:
        size = min(2 * length, (length + below) // 2)
        if shared(size):
            length = size
        else:
            below = size
    return length


def tile(doc: np.ndarray, item: np.ndarray, min_tile: int) -> list[tuple[int, int, int]]:
    """Tiles ``(start in doc, start in item, length)`` of two arrays of word ids, longest first."""
    doc, item, tiles = doc.astype(np.int64), item.astype(np.int64), []
    below = min(len(doc), len(item)) + 1
    while length := _longest_run(doc, item, min_tile, below):
        places = defaultdict(deque)
        for j, h in enumerate(window_hashes(item, length).tolist()):
            places[h].append(j)
        hashes = window_hashes(doc, length)
        free = 0  # Tiles of this length are found from left to right; the last one ends here.
        for i in np.flatnonzero(np.isin(hashes, np.fromiter(places, np.uint64, len(places)))).tolist():
            if i < free:
                continue
            # Equal windows are as good as each other, and a place that is marked once stays so.
            own = places[int(hashes[i])]
            while own and item[own[0] : own[0] + length].min() < 0:
                own.popleft()
            if own and np.array_equal(doc[i : i + length], item[own[0] : own[0] + length]):
                j, free = own.popleft(), i + length
                doc[i:free], item[j : j + length] = -1, -2
                tiles.append((i, j, length))
        below = length
    return tiles


def _matches(docs: DataFrame, items: list[tuple[int, bytes]], min_tile: int) -> DataFrame:
    """Tiling figures of every document that shares a run of ``min_tile`` words with one of the items."""
    vocabulary: dict[bytes, int] = {}
    coded = {}
    # Ids can be null or shared, so an item is known by its place in the block.
    for at, (_, text) in enumerate(items):
        words = words_of(text)
        if words:
            coded[at] = np.array([vocabulary.setdefault(w, len(vocabulary) + 1) for w in words])
    holders = defaultdict(set)
    item_ids = [item_id for item_id, _ in items]
    for at, ids in coded.items():
        # An item shorter than a tile is sought as a whole.
        for h in window_hashes(ids, min(min_tile, len(ids))).tolist():
            holders[h].add(at)
    seeds = np.sort(np.fromiter(holders, np.uint64, len(holders)))
    widths = sorted({min(min_tile, len(ids)) for ids in coded.values()})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = words_of(text.as_py())
                ids = np.fromiter(map(vocabulary.get, words, repeat(0)), np.int64, len(words))
                candidates: set[int] = set()
                for width in widths:
                    hashes = window_hashes(ids, width)
                    at = np.minimum(np.searchsorted(seeds, hashes), len(seeds) - 1)
                    for h in np.unique(hashes[seeds[at] == hashes]).tolist():
                        candidates |= holders[h]
                for place in sorted(candidates):
                    item = coded[place]
                    tiles = tile(ids, item, min(min_tile, len(item)))
                    if tiles:
                        rows.append((doc_id, item_ids[place], len(item), sum(t[2] for t in tiles), len(tiles)))
            yield record_batch(_ARROW, **dict(zip(_ARROW.names, zip(*rows) if rows else repeat([]))))

    if not coded:
        return docs.sparkSession.createDataFrame([], _SCHEMA)
    return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(compare, _SCHEMA)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """Pairs of a document and a benchmark item of which it covers at least ``min_coverage``.

    Returns ``doc_id, item_id, item_words, matched_words, tiles, coverage``. Case
    of A-Z is ignored. Items or documents without words match nothing. An item of
    fewer than ``min_tile`` words has to occur whole. Equal items match each on
    their own.
    """
    sized = benchmark.select("item_id", text_bytes().alias("text"))
    total = sized.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // _BLOCK_BYTES) or 1
    found = []
    for i in range(blocks):
        block = sized.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == i)
        found.append(_matches(docs, [(r["item_id"], bytes(r["text"])) for r in block.toLocalIterator()], min_tile))
    pairs = reduce(DataFrame.unionAll, found)
    return pairs.withColumn("coverage", F.col("matched_words") / F.col("item_words")).where(F.col("coverage") >= min_coverage)


def without_benchmark(docs: DataFrame, benchmark: DataFrame, min_tile: int = 5, min_coverage: float = 0.5) -> DataFrame:
    """``docs`` without the documents that cover a benchmark item; all columns pass through."""
    return docs.join(benchmark_overlaps(docs, benchmark, min_tile, min_coverage).select("doc_id").distinct(), "doc_id", "left_anti")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the item and how much of it is covered."""
    return benchmark_overlaps(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
