"""Remove passages that an earlier document already holds, found by recompression.

A document is a sequence of *terminals*, the overlapping runs of seven words.
Rounds of recompression shorten it: neighbours whose names fall on different
sides of a coin toss become a pair, equal neighbours become a run, and the new
symbol is named after its parts. Names are hashes, so all tasks give equal
parts the same name without asking each other, and equal passages get the same
symbols inside, whatever surrounds them.

1. *Reveal.* A window of 13 words fully determines some symbols of the first
   round. The one with the smallest name stands for the window; Spark finds
   those that several documents have. Other windows are not repeated.
2. *Verify at once.* Symbols of late rounds cover long passages. One that a
   smaller document has, too, settles all windows inside.
3. *Verify the rest.* Windows across the ends of such symbols, and those in
   short passages, are compared by the names of their two halves.

A task sends every name once for each stretch of text it reads, so a passage that
a third of all documents hold isn't that many rows where names are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from xxhash import xxh64_intdigest

from creditlens.llm.common import read_table, stored, stretches, text_bytes, unused, whole_text

_STRETCH_BYTES = 8_000_000  # Text that is parsed at a time, or one longer document.
_LONG_ROUNDS = (9, 15)  # Rounds whose symbols are looked up to settle long passages; each shortens by about a quarter.

_ANCHOR_BITS = np.uint64(0xFFFFFFFFFFFF0000)  # Enough to tell most apart; a chance match is seen when windows are compared.
_PLACE = {"doc_id": pa.int64(), "text": pa.int32(), "start": pa.int32(), "windows": pa.int32()}
_PLACE_FIELDS = "doc_id long, text int, start int, windows int"


def _mixed(a: np.ndarray, b: np.ndarray | int) -> np.ndarray:
    """A 64-bit name for each pair of names."""
    x = a * np.uint64(0x9E3779B97F4A7C15) + np.asarray(b, np.uint64)
    x = (x ^ x >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ x >> np.uint64(32)


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i], starts[i] + 1, ...``, ``counts[i]`` of them, one range after another."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


@dataclass
class Symbols:
    """Symbols of a row of documents: names, first terminal of each, and whether a document begins there."""

    names: np.ndarray
    starts: np.ndarray
    opens: np.ndarray

    def side(self, round_: int) -> np.ndarray:
        """The coin tossed for each name in this round: False for left, True for right."""
        return (_mixed(self.names, round_) & np.uint64(1)).astype(bool)

    def _merged(self, with_last: np.ndarray, names: np.ndarray) -> Symbols:
        kept = ~with_last
        return Symbols(names[kept], self.starts[kept], self.opens[kept])

    def pairs(self, round_: int) -> Symbols:
        """Join every left symbol with a right one that follows it in the same document."""
        side = self.side(round_)
        second = np.r_[False, ~side[:-1] & side[1:]] & ~self.opens if len(side) else side
        names = self.names.copy()
        at = np.flatnonzero(second)
        names[at - 1] = _mixed(self.names[at - 1], self.names[at])
        return self._merged(second, names)

    def runs(self) -> Symbols:
        """Join equal symbols that follow one another in the same document."""
        if not len(self.names):
            return self
        again = np.r_[False, self.names[1:] == self.names[:-1]] & ~self.opens
        if not again.any():
            return self
        first = np.flatnonzero(~again)
        length = np.diff(np.r_[first, len(again)])
        names = self.names.copy()
        names[first] = np.where(length > 1, _mixed(~self.names[first], length.astype(np.uint64)), self.names[first])
        return self._merged(again, names)


@dataclass
class Parsed:
    """A block of documents, cut into windows and recompressed."""

    doc: np.ndarray  # Each window's document, by its number in the block,
    start: np.ndarray  # first word in the document,
    first: np.ndarray  # name of the first half,
    second: np.ndarray  # name of the second half, which shares a word with the first,
    anchor: np.ndarray  # and the smallest name among the symbols it determines.
    long_names: np.ndarray  # Symbols that cover at least a window,
    long_first: np.ndarray  # number of their first window
    long_count: np.ndarray  # and how many windows lie inside.


def parse(words: np.ndarray, sizes: np.ndarray, window: int) -> Parsed:
    """Windows and symbols of documents given as the hashes of their words, one document after another."""
    half = (window + 1) // 2
    inside = window - half + 1  # Terminals in a window.
    names = np.zeros(max(len(words) - half + 1, 0), np.uint64)
    for i in range(half):
        names = _mixed(names, words[i : i + len(names)])
    begins = np.cumsum(sizes) - sizes
    counts = np.maximum(sizes - half + 1, 0)
    names = names[_ranges(begins, counts)]
    opens = np.zeros(len(names) + 1, bool)
    first_terminal = np.cumsum(counts) - counts
    opens[first_terminal] = True

    windows = np.maximum(sizes - window + 1, 0)
    doc = np.repeat(np.arange(len(sizes)), windows)
    left = _ranges(first_terminal, windows)
    right = left + inside - 1
    terminals = Symbols(names, np.arange(len(names)), opens[:-1])
    symbols = terminals.pairs(0)

    # A right terminal at the window's start could end a pair from before it, a left one at its end begin one.
    side = terminals.side(0)
    number = np.searchsorted(symbols.starts, np.arange(len(names)), "right") - 1
    low = number[left + side[left]] if len(left) else left
    high = number[right] + side[right] if len(left) else left
    anchor = np.full(len(left), np.iinfo(np.uint64).max)
    for i in range(inside):
        at = np.minimum(low + i, high - 1)
        np.minimum(anchor, symbols.names[at], out=anchor)
    anchor &= _ANCHOR_BITS

    window_of = np.full(len(names) + 1, -1)
    window_of[left] = np.arange(len(left))
    found = []
    for round_ in range(1, max(_LONG_ROUNDS) + 1):
        symbols = symbols.runs().pairs(round_)
        if round_ in _LONG_ROUNDS:
            count = np.diff(np.r_[symbols.starts, len(names)]) - inside + 1
            long = count > 0
            found.append((symbols.names[long], window_of[symbols.starts[long]], count[long]))
    long_names, long_first, long_count = (np.concatenate(x) for x in zip(*found))
    start = left - first_terminal[doc]
    return Parsed(doc, start, names[left], names[right], anchor, long_names, long_first, long_count)


def _word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of some texts, one text after another, and the number of words of each."""
    split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
    coded = split.flatten().dictionary_encode()
    distinct = coded.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxh64_intdigest, distinct), np.uint64, len(distinct))
    codes = coded.indices.to_numpy()
    # White space at a text's ends leaves empty words.
    filled = codes != distinct.index(b"") if b"" in distinct else np.ones(len(codes), bool)
    ends = np.r_[0, np.cumsum(filled)][split.offsets.to_numpy() - split.offsets[0].as_py()]
    return hashes[codes[filled]], np.diff(ends)


def _gathered(keys: dict[str, np.ndarray], places: dict[str, np.ndarray]) -> pa.RecordBatch:
    """One row for each distinct key with its place of the smallest ``doc_id``, and a list of its other places in ``more``."""
    order = np.lexsort((places["doc_id"], *keys.values()))
    new = np.zeros(len(order), bool)
    new[:1] = True
    for key in keys.values():
        new[1:] |= key[order][1:] != key[order][:-1]
    first, rest = order[new], order[~new]
    ends = np.cumsum(~new)[np.flatnonzero(np.r_[new[1:], len(new) > 0])] if len(new) else order
    offsets = np.r_[0, ends].astype(np.int32)
    fields = [pa.field(n, _PLACE[n]) for n in places]
    others = pa.StructArray.from_arrays([pa.array(v[rest], _PLACE[n]) for n, v in places.items()], fields=fields)
    columns = {n: pa.array(k[first].view(k.dtype.str.replace("u", "i"))) for n, k in keys.items()}
    columns |= {n: pa.array(v[first], _PLACE[n]) for n, v in places.items()}
    columns["more"] = pa.ListArray.from_arrays(pa.array(offsets), others, mask=pa.array(np.diff(offsets) == 0))
    # In the order of the texts, neighbours share most of their bytes, which then compress when rows are shuffled.
    return pa.RecordBatch.from_pydict(columns).take(pa.array(np.argsort(first)))


def _all_places(*fields: str) -> Column:
    """Every place of a row that ``_gathered`` made."""
    return F.explode(F.concat(F.array(F.struct(*fields)), F.coalesce("more", F.array().cast(f"array<{_struct(*fields)}>"))))


def _struct(*fields: str) -> str:
    kinds = dict(f.split() for f in _PLACE_FIELDS.split(", "))
    return f"struct<{', '.join(f'{n}: {kinds[n]}' for n in fields)}>"


def _names(window: int):
    """The distinct names that stand for windows or cover long passages, with the documents that have them."""

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end in stretches(batch.column(1), _STRETCH_BYTES):
                part = batch.slice(begin, end - begin)
                parsed = parse(*_word_hashes(part.column(1)), window)
                new = np.ones(len(parsed.doc), bool)
                new[1:] = (parsed.anchor[1:] != parsed.anchor[:-1]) | (parsed.doc[1:] != parsed.doc[:-1])
                doc = np.r_[parsed.doc[new], parsed.doc[parsed.long_first]]
                yield _gathered({"name": np.r_[parsed.anchor[new], parsed.long_names]}, {"doc_id": part.column(0).to_numpy()[doc]})

    return names


def _open_windows(window: int):
    """Places of the windows still to be compared, by the names of their halves, and of passages already settled.

    ``owner`` is the smallest document that has a settled passage, and null for windows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = (b.filter(b.column(3).is_valid()) for b in batches)
        for batch in (b.slice(i, j - i) for b in asked for i, j in stretches(b.column(1), _STRETCH_BYTES)):
            parsed = parse(*_word_hashes(batch.column(1)), window)
            doc_ids, texts, answers = batch.column(0).to_numpy(), batch.column(2).to_numpy(), batch.column(3)
            shared, owners = (answers.flatten().field(i).to_numpy() for i in (0, 1))
            order = np.argsort(shared, kind="stable")
            shared, owners = shared[order], owners[order]

            def found(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
                at = np.minimum(np.searchsorted(shared, names.view(np.int64)), len(shared) - 1)
                return shared[at] == names.view(np.int64), owners[at]

            known, owner = found(parsed.long_names)
            settled = np.flatnonzero(known & (owner < doc_ids[parsed.doc[parsed.long_first]]))
            begin, count = parsed.long_first[settled], parsed.long_count[settled]
            depth = np.zeros(len(parsed.doc) + 1, int)
            np.add.at(depth, begin, 1)
            np.add.at(depth, begin + count, -1)
            left = np.flatnonzero(found(parsed.anchor)[0] & (np.cumsum(depth[:-1]) == 0))

            at = np.r_[begin, left]
            doc, start = parsed.doc[at], parsed.start[at]
            # Of the second half 32 bits will do; it is 0 for settled passages.
            second = np.r_[np.zeros(len(settled), np.uint32), (parsed.second[left] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)]
            keys = {"first": np.r_[parsed.long_names[settled], parsed.first[left]], "second": second}
            windows = np.r_[count, np.ones(len(left), int)]
            rows = _gathered(keys, {"doc_id": doc_ids[doc], "text": texts[doc], "start": start, "windows": windows})
            # The owner of a settled passage may lie outside this stretch.
            owners_of = dict(zip(parsed.long_names[settled].view(np.int64).tolist(), owner[settled].tolist()))
            known_owner: list[int | None] = [None] * rows.num_rows
            for i in np.flatnonzero(rows.column("second").to_numpy() == 0).tolist():
                known_owner[i] = owners_of[rows.column("first")[i].as_py()]
            yield rows.append_column("owner", pa.array(known_owner, pa.int64()))

    return compare


def repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """One row for each ``doc_id`` that has repeated windows: ``doc_id, places array<struct<text, start, end>>``.

    A window is ``window`` (4 or more) consecutive words; it counts as repeated
    if it also starts in a document with a smaller ``doc_id``. Places are word
    numbers, the end exclusive; they may overlap and are in no order. ``text`` is
    Spark's ``hash`` of the text they lie in and tells rows with the same id
    apart. Rows without an id are left out.
    """
    if window < 4:
        raise ValueError("a window needs at least 4 words")
    docs = docs.select("doc_id", "text")
    names = (
        docs.where(F.col("doc_id").isNotNull())
        .select(F.col("doc_id").cast("long"), text_bytes().alias("bytes"))
        .mapInArrow(_names(window), f"name long, doc_id long, more array<{_struct('doc_id')}>")
    )
    everywhere = Window.partitionBy("name")
    last = F.coalesce(F.element_at("more", -1)["doc_id"], F.col("doc_id"))
    shared = (
        names.select("*", F.min("doc_id").over(everywhere).alias("owner"), F.max(last).over(everywhere).alias("last"))
        .where("owner < last")
        .select("name", "owner", _all_places("doc_id").alias("p"))
        .groupBy(F.col("p.doc_id").alias("_id"))
        .agg(F.collect_list(F.struct("name", "owner")).alias("shared"))
    )
    shared = stored(shared, "shared-names")  # Frees the disk that comparing all names took.
    fields = [f.split()[0] for f in _PLACE_FIELDS.split(", ")]
    # A left join of the plain columns, as when the places are joined later: Spark then moves the texts once for both.
    windows = (
        docs.join(shared, F.col("doc_id") == F.col("_id"), "left")
        .select(F.col("doc_id").cast("long"), text_bytes().alias("bytes"), F.hash(whole_text()).alias("text"), "shared")
        .mapInArrow(_open_windows(window), f"first long, second int, {_PLACE_FIELDS}, more array<{_struct(*fields)}>, owner long")
    )
    end = F.col("p.start") + F.col("p.windows") + (window - 1)
    return (
        windows.withColumn("owner", F.min(F.coalesce("owner", "doc_id")).over(Window.partitionBy("first", "second")))
        .select("owner", _all_places(*fields).alias("p"))
        .where("p.doc_id > owner")
        .groupBy("p.doc_id")
        .agg(F.collect_list(F.struct("p.text", "p.start", end.alias("end"))).alias("places"))
    )


def without_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without the words of repeated passages, plus ``n_words`` and ``n_removed``.

    The words that stay are joined by single spaces. A null text has no words
    and becomes an empty one. Of documents with the same passage the one with
    the smallest id keeps it; rows with the same id, or none, don't lose words
    to each other. Other columns pass through, but for earlier ``n_words`` and
    ``n_removed``.
    """
    docs = docs.drop("n_words", "n_removed")
    names = docs.columns
    key, found_at = unused(docs, "_id"), unused(docs, "_places")
    joined = docs.join(repeated_passages(docs, window).toDF(key, found_at), F.col("doc_id") == F.col(key), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            own, hashes, places = batch.columns[-3:]
            for text, hash_, found in zip(own, hashes.to_pylist(), places):
                words = text.as_py().split()
                n_words.append(len(words))
                if found.is_valid:
                    of, start, end = (found.values.field(i).to_numpy() for i in range(3))
                    start, end = start[of == hash_], end[of == hash_]
                    change = np.zeros(len(words) + 1, int)
                    np.add.at(change, start, 1)
                    np.add.at(change, end, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                n_removed.append(n_words[-1] - len(words))
                texts.append(b" ".join(words))
            kept = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_words": pa.array(n_words), "n_removed": pa.array(n_removed)}
            yield pa.RecordBatch.from_pydict({n: kept[n] if n in kept else batch.column(n) for n in [*names, "n_words", "n_removed"]})

    schema = StructType([*docs.schema, StructField("n_words", LongType()), StructField("n_removed", LongType())])
    others = [F.col(f"`{n}`") for n in names if n != "text"]
    return joined.select(*others, text_bytes().alias(unused(docs, "_text")), F.hash(whole_text()).alias(unused(docs, "_hash")), found_at).mapInArrow(cut, schema)


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its words, how many of them an earlier document's passages cost it, and the digest of the rest."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return without_repeated_passages(docs).select("doc_id", "n_words", "n_removed", F.sha2(F.col("text"), 256).alias("kept_sha256"))
