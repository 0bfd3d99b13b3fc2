"""Exact similarity join of documents on word n-grams by vertical partitioning.

The global order of all n-gram hashes is cut into fragments. A fragment holds
the piece of every document that falls into its range, and is counted on its
own; sums over the fragments give what whole documents share.

1. Each fragment finds the n-grams that more than one document has. Summed per
   document this bounds every overlap it can have: most documents share too
   little to be similar to any other and leave here.
2. Documents with equal n-grams become one representative.
3. Representatives are compared by overlap, fragment by fragment; a pair leaves
   as soon as the rest can no longer make up for what is missing.

Large groups of near copies are not compared pair by pair. Each document is
first compared with one *centre*, the document with the fewest n-grams of its
own among those that share a rare n-gram with it. That joins most groups. Only
pairs that lie in different groups afterwards, and that the known overlaps with
their centres allow to be similar, are compared as well. So no link between two
groups is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from creditlens.llm.common import read_table, stored, stretches, text_bytes, words_of

_BATCH_BYTES = 6_000_000  # Text whose n-grams are cut at a time, or one longer document.
_PIECES = 3  # Fragments in which the overlap of a pair is counted.


def ngram_hashes(text: bytes, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words; of the whole text if it has fewer."""
    words = words_of(text)
    hashes = np.fromiter(map(xxh64_intdigest, words), np.uint64, len(words))
    width = min(size, len(words))
    count = len(words) - width + 1 if words else 0
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i : i + count]
        total ^= total >> np.uint64(29)
    return np.unique(total * np.uint64(0xBF58476D1CE4E5B9))


_PIECE = "fragment int, doc_ids binary, sizes binary, counts binary, hashes binary"
_PIECE_ARROW = pa.schema([("fragment", pa.int32())] + [(n, pa.binary()) for n in ("doc_ids", "sizes", "counts", "hashes")])
_FOUND = _PIECE.replace("fragment", "part")
_FOUND_ARROW = pa.schema([_PIECE_ARROW.field(0).with_name("part"), *list(_PIECE_ARROW)[1:]])
_SHARED = "doc_id long, size long, shared array<long>"
_SHARED_ARROW = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("shared", pa.list_(pa.int64()))])
_NOBODY = np.iinfo(np.int64).min  # Stands for documents that already know that an n-gram is shared.


def _piece(fragment: int, doc_ids: np.ndarray, hashes: np.ndarray, sizes: np.ndarray | None = None, counts=None) -> tuple:
    """A row with the hashes of several documents; equal neighbours in ``doc_ids`` are run-length coded."""
    if counts is None:
        starts = np.flatnonzero(np.r_[True, doc_ids[1:] != doc_ids[:-1]])
        counts, doc_ids = np.diff(np.r_[starts, len(doc_ids)]), doc_ids[starts]
    sizes = None if sizes is None else sizes.astype(np.int64).tobytes()
    return fragment, doc_ids.tobytes(), sizes, counts.astype(np.int32).tobytes(), hashes.tobytes()


def _cut(size: int, fragments: int):
    """Cut the n-grams of each batch of documents into fragments.

    What two documents of a batch share is settled at once: it goes past the
    fragments, which get a single note of it. So even an n-gram that a third of
    all documents hold reaches its fragment once for each batch.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(i, j - i) for b in batches for i, j in stretches(b.column(1), _BATCH_BYTES)):
            doc_ids = batch.column(0).to_numpy().astype(np.int64)
            sets = [ngram_hashes(text.as_py(), size) for text in batch.column(1)]
            sizes = np.array([len(s) for s in sets])
            hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(hashes, kind="stable")
            equal = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
            settled = np.zeros(len(hashes), bool)
            settled[order] = equal[1:] | equal[:-1]
            notes = np.unique(hashes[settled])
            known = np.bincount(owner[settled], minlength=len(sets))
            rows = [_piece(-1 - int(doc_ids[0]) % (1 << 30), doc_ids, hashes[settled], sizes, known)]
            hashes = np.concatenate([hashes[~settled], notes])
            owners = np.concatenate([doc_ids[owner[~settled]], np.full(len(notes), _NOBODY)])
            target = ((hashes >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(target, kind="stable")
            hashes, owners, target = hashes[order], owners[order], target[order]
            bounds = np.searchsorted(target, np.arange(fragments + 1))
            rows += [_piece(f, owners[a:b], hashes[a:b]) for f, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECE_ARROW)], schema=_PIECE_ARROW)

    return cut


def _joined(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_py(), kind) for x in table[name]])


def _shared_in_fragment(parts: int):
    """The n-grams of a fragment that several documents have, one row for each of ``parts`` parts of the documents."""

    def shared_in_fragment(table: pa.Table) -> pa.Table:
        doc_ids, counts, hashes = (_joined(table, *c) for c in (("doc_ids", np.int64), ("counts", np.int32), ("hashes", np.int64)))
        if table["fragment"][0].as_py() < 0:
            sizes = _joined(table, "sizes", np.int64)
        else:
            owners = np.repeat(doc_ids, counts)
            order = np.argsort(hashes, kind="stable")
            equal = np.r_[False, hashes[order][1:] == hashes[order][:-1], False]
            # A note stands for several documents: it may be alone with one of them.
            shared = np.zeros(len(hashes), bool)
            shared[order] = equal[1:] | equal[:-1]
            shared &= owners != _NOBODY
            hashes, owners = hashes[shared], owners[shared]
            order = np.argsort(owners, kind="stable")
            hashes = hashes[order]
            doc_ids, counts = np.unique(owners, return_counts=True)
            sizes = np.full(len(doc_ids), -1)
        # Multiplying first spreads ids that have a common divisor.
        part = ((doc_ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
        hashes = hashes[np.argsort(np.repeat(part, counts), kind="stable")]
        order = np.argsort(part, kind="stable")
        doc_ids, sizes, counts = doc_ids[order], sizes[order], counts[order]
        bounds = np.searchsorted(part[order], np.arange(parts + 1))
        ends = np.r_[0, np.cumsum(counts)]
        rows = [
            _piece(p, doc_ids[a:b], hashes[ends[a] : ends[b]], sizes[a:b], counts[a:b])
            for p, (a, b) in enumerate(zip(bounds, bounds[1:]))
            if a < b
        ]
        columns = zip(*rows) if rows else [[]] * len(_FOUND_ARROW)
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND_ARROW)], schema=_FOUND_ARROW)

    return shared_in_fragment


def _shared_per_document(table: pa.Table) -> pa.Table:
    """Put together what all fragments found for a part of the documents."""
    found, sizes, counts = (_joined(table, *c) for c in (("doc_ids", np.int64), ("sizes", np.int64), ("counts", np.int32)))
    doc_ids, at = np.unique(found, return_inverse=True)
    size = np.full(len(doc_ids), -1)
    np.maximum.at(size, at, sizes)
    hashes = _joined(table, "hashes", np.int64)[np.argsort(np.repeat(at, counts), kind="stable")]
    offsets = np.r_[0, np.cumsum(np.bincount(at, counts, len(doc_ids)).astype(np.int64))].astype(np.int32)
    shared = pa.ListArray.from_arrays(pa.array(offsets), pa.array(hashes))
    return pa.Table.from_arrays([pa.array(doc_ids), pa.array(size), shared], schema=_SHARED_ARROW)


def shared_ngrams(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the number of its distinct n-grams, and those that other documents have too (``size, shared``).

    There are as many fragments, and parts of the documents to gather them in, as the session has shuffle partitions.
    """
    fragments = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pieces = docs.select("doc_id", text_bytes().alias("text")).mapInArrow(_cut(size, fragments), _PIECE)
    found = pieces.groupBy("fragment").applyInArrow(_shared_in_fragment(fragments), _FOUND)
    return found.groupBy("part").applyInArrow(_shared_per_document, _SHARED)


def _similar(overlap: Column, a: Column, b: Column, percent: int) -> Column:
    """Whether sets of sizes ``a`` and ``b`` are similar enough with this overlap (or could be, given a bound of it)."""
    return (100 + percent) * overlap >= percent * (a + b)


def _compared(pairs: DataFrame, sets: DataFrame, percent: int, all_pairs: bool = False) -> DataFrame:
    """Exact ``overlap`` of pairs ``(a, b)``, counted fragment by fragment.

    A pair leaves as soon as it can't be similar any more, unless ``all_pairs`` is set.
    """
    sizes = sets.select("id", "size", F.size("grams").alias("left"))
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col("id").alias(side), F.col("size").alias(f"size_{side}"), F.col("left").alias(f"left_{side}")), side)
    pairs = pairs.withColumn("overlap", F.lit(0))
    for i in range(_PIECES):
        piece = F.filter("grams", lambda g: F.pmod(g, F.lit(_PIECES)) == i)
        for side in ("a", "b"):
            pairs = pairs.join(sets.select(F.col("id").alias(side), piece.alias(f"piece_{side}")), side)
        pairs = pairs.select(
            "a", "b", "size_a", "size_b",
            *(((F.col(f"left_{s}")) - F.size(f"piece_{s}")).alias(f"left_{s}") for s in ("a", "b")),
            (F.col("overlap") + F.size(F.array_intersect("piece_a", "piece_b"))).alias("overlap"),
        )
        if i < _PIECES - 1 and not all_pairs:
            pairs = pairs.where(_similar(F.col("overlap") + F.least("left_a", "left_b"), F.col("size_a"), F.col("size_b"), percent))
    return pairs.withColumn("linked", _similar(F.col("overlap"), F.col("size_a"), F.col("size_b"), percent))


def components(links: DataFrame) -> DataFrame:
    """``id, component``: the smallest id that each id of ``links`` (``a, b``) is connected with.

    Every round an id takes the smallest component among its own, its neighbours'
    and that of its component's id, which shortens long chains by half.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), "labels")
    while True:
        by_id = lambda name: labels.select(F.col("id").alias(name), F.col("component").alias("next"))
        near = edges.join(by_id("b"), "b").select(F.col("a").alias("id"), "next")
        far = labels.join(by_id("component"), "component").select("id", "next")
        best = near.union(far).groupBy("id").agg(F.min("next").alias("next"))
        moved = labels.join(best, "id").select("id", F.least("component", "next").alias("component"), (F.col("next") < F.col("component")).alias("moved"))
        moved = stored(moved, "labels")
        labels = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return labels


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """Enough links ``(a, b)`` between similar sets to connect all that belong together.

    ``sets`` has ``id``, ``size`` (all n-grams) and ``grams`` (shared ones, rarest first).
    """
    # Two similar sets share one of the rarest n-grams of either; those that nobody shares come first.
    reach = F.floor(F.col("size") * (100 - percent) / 100).cast("int") + 1 - (F.col("size") - F.size("grams")).cast("int")
    rare = sets.select("id", "size", F.size("grams").alias("shared"), F.explode(F.slice("grams", 1, F.greatest(reach, F.lit(0)))).alias("gram"))
    rare = stored(rare, "rare-ngrams")
    able = lambda n, m: _similar(F.least("shared", n), F.col("size"), F.col(m), percent)

    own = (F.col("size") - F.col("shared")) / F.col("size")
    centres = rare.groupBy("gram").agg(F.min(F.struct(own.alias("own"), "id", "size", "shared")).alias("centre"))
    nearest = (
        rare.join(centres, "gram")
        .where((F.col("centre.id") != F.col("id")) & able("centre.shared", "centre.size"))
        .groupBy(F.col("id").alias("a"))
        .agg(F.min("centre").getField("id").alias("b"))
    )
    first = stored(_compared(nearest, sets, percent, all_pairs=True), "centre-links")
    linked = first.where("linked").select("a", "b")

    groups = components(linked)
    members = (
        sets.select("id", "size", F.size("grams").alias("shared"))
        .join(groups, "id", "left")
        .withColumn("component", F.coalesce("component", "id"))
        .join(first.select(F.col("a").alias("id"), F.col("b").alias("centre"), "overlap"), "id", "left")
        .withColumn("overlap", F.coalesce("overlap", "shared"))
        .withColumn("centre", F.coalesce("centre", "id"))
    )
    sizes = members.groupBy("component").agg(F.count("*").alias("members"))
    members = stored(members.join(sizes, "component"), "members")

    # A document against other groups that have one of its rare n-grams, from the smaller group to the larger.
    placed = rare.join(members.select("id", "component", "members"), "id")
    present = placed.groupBy("gram", F.col("component").alias("other")).agg(
        F.min("size").alias("least"), F.max("shared").alias("most"), F.first("members").alias("others")
    )
    smaller = (F.col("members") < F.col("others")) | ((F.col("members") == F.col("others")) & (F.col("component") < F.col("other")))
    towards = placed.join(present, "gram").where(smaller & able("most", "least")).select("id", "other").distinct()
    x = members.select("id", *(F.col(c).alias(f"{c}_x") for c in ("size", "shared", "centre", "overlap")))
    # What both share lies inside their common centre or outside it.
    through = F.least("overlap", "overlap_x") + F.least(F.col("shared") - F.col("overlap"), F.col("shared_x") - F.col("overlap_x"))
    bound = F.when(F.col("centre") == F.col("centre_x"), through).otherwise(F.least("shared", "shared_x"))
    pairs = (
        towards.join(x, "id")
        .withColumnRenamed("id", "a")
        .join(members.withColumnRenamed("id", "b"), (F.col("other") == F.col("component")) & _similar(bound, F.col("size"), F.col("size_x"), percent))
        .select("a", "b")
    )
    return linked.union(_compared(pairs, sets, percent).where("linked").select("a", "b"))


def similar_groups(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """Per document: ``doc_id, n_shingles, component_id``.

    Documents link when their distinct runs of ``size`` words have a Jaccard
    similarity of at least ``percent``. ``component_id`` is the smallest id that
    links lead to. A shorter text counts as one run; one without words, or null,
    has none and is linked with nothing. Case of A-Z is ignored.
    """
    found = shared_ngrams(docs, size).withColumn("n_shared", F.size("shared"))
    enough = (F.col("size") > 0) & (100 * F.col("n_shared") >= percent * F.col("size"))
    found = stored(found.withColumn("shared", F.when(enough, F.array_sort("shared"))), "shared-ngrams")
    able = found.where("shared IS NOT NULL")

    # Only a document all of whose n-grams are shared can have an equal.
    equal = able.where("n_shared = size").select("doc_id", "size", F.xxhash64("shared").alias("h1"), F.xxhash64(F.lit(1), "shared").alias("h2"))
    firsts = equal.groupBy("size", "h1", "h2").agg(F.min("doc_id").alias("id"))
    copies = stored(equal.join(firsts, ["size", "h1", "h2"]).select("doc_id", "id"), "copies")
    single = able.join(copies.where("doc_id != id").select("doc_id"), "doc_id", "left_anti")

    grams = single.select(F.col("doc_id").alias("id"), "size", F.explode("shared").alias("gram"))
    holders = grams.groupBy("gram").agg(F.count("*").alias("holders")).where("holders > 1")
    sets = (
        grams.join(holders, "gram")
        .groupBy("id", "size")
        .agg(F.array_sort(F.collect_list(F.struct("holders", "gram"))).alias("grams"))
        .where(100 * F.size("grams") >= percent * F.col("size"))
        .select("id", "size", F.col("grams.gram").alias("grams"))
    )
    groups = components(_links(stored(sets, "similar-sets"), percent))
    return (
        found.select("doc_id", F.col("size").alias("n_shingles"))
        .join(copies, "doc_id", "left")
        .withColumn("id", F.coalesce("id", "doc_id"))
        .join(groups, "id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component", "id").alias("component_id"))
    )


def without_near_copies(docs: DataFrame, size: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` with the smallest ``doc_id`` of every group of similar documents; all columns pass through."""
    groups = similar_groups(docs, size, percent)
    return docs.join(groups.where("doc_id != component_id").select("doc_id"), "doc_id", "left_anti")


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of all documents whose runs of five words are similar."""
    return similar_groups(read_table(spark, data_dir, "documents").select("doc_id", "text"))
