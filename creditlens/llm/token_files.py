"""Token ids of a corpus as compact binary blocks, written in document order and read back.

A block holds the ids of consecutive documents. The ids it uses are ranked by
how often they occur in it, and the ranks are stored in a byte-aligned
variable-length code whose lengths lie apart from the data: two bits for each
value in the control bytes, then one to four data bytes. Frequent tokens so take
one byte, and decoding needs no loop: a table gives the four lengths of every
control byte, and their running sum the place of each value.

Blocks are rows of a Parquet table, whose files follow one another in ascending
``doc_id`` order:

=============  ==============================================================
part           number of the file's range of ids, from 0
part_start     ids in this part before the block
n_ids          ids in the block
doc_ids        ids of the block's documents (int64, little-endian)
lengths        token ids of each document (int64)
vocabulary     the block's token ids by falling frequency (uint32)
control, data  the coded ranks
=============  ==============================================================
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from struct import pack as pack_ids
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from creditlens.llm.common import read_table, record_batch, stretches, text_bytes
from creditlens.session import new_work_dir

_BLOCK_IDS = 1 << 20  # Ids after which a block ends; a longer document has a block of its own.
_STRETCH_BYTES = 2_000_000  # Text that is cut into words at a time, or one longer document.
_CACHED_WORDS = 500_000  # About 80 MB, given back when the task ends.
_SCHEMA = (
    "part int, part_start long, n_ids long, doc_ids binary, lengths binary, vocabulary binary, control binary, data binary"
)
_ARROW = pa.schema(
    [("part", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64())]
    + [(n, pa.binary()) for n in ("doc_ids", "lengths", "vocabulary", "control", "data")]
)

# Lengths of the four values that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3).astype(np.uint8) + 1


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit values."""
    values = np.ascontiguousarray(values, "<u4")
    extra = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    padded[: len(values)] = extra
    quads = padded.reshape(-1, 4)
    control = quads[:, 0] | quads[:, 1] << 2 | quads[:, 2] << 4 | quads[:, 3] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` values that ``pack`` coded."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:count]
    starts = np.cumsum(lengths, dtype=np.int64) - lengths
    raw = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = raw[starts].astype(np.uint32)
    for byte in (1, 2, 3):
        longer = np.flatnonzero(lengths > byte)
        if not len(longer):
            break
        values[longer] |= raw[starts[longer] + byte].astype(np.uint32) << np.uint32(8 * byte)
    return values


class _Spelling(dict):
    """How the tokenizer writes a letter for its model, by code point; filled when a letter is first looked up."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenizer = tokenizer

    def __missing__(self, letter: int) -> str:
        normal = self.tokenizer.normalizer.normalize_str(chr(letter))
        self[letter] = "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))
        return self[letter]


def _parts_letters_from_marks(tokenizer: Tokenizer) -> bool:
    """Whether the tokenizer lower-cases words, spells them letter by letter and parts them from the marks around them.

    No added token may begin with a letter, as it could be part of a word.
    """
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str(tokenizer.normalizer.normalize_str("-Wörd,."))
    added = tokenizer.get_added_tokens_decoder().values()
    parted = [piece for piece, _ in pieces] == ["-", "wörd".translate(_Spelling(tokenizer)), ",."]
    return parted and not any(t.content[:1].isalpha() for t in added)


class WordEncoder(dict):
    """Token ids of words as bytes, encoded when a word is first looked up.

    Works for tokenizers that drop white space, where the ids of a text are those
    of its words in turn. When the words fill half of the cache, they become its
    older half: words still in use move over from there, the others make room.

    If the tokenizer parts letters from marks, so does ``encode`` before it looks
    for distinct words: ``Word,`` and ``(word)`` then need only ``word`` and the
    marks. Words of letters alone go straight to the tokenizer's model, which
    takes half of the time.
    """

    def __init__(self, tokenizer_json: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.parts = _parts_letters_from_marks(self.tokenizer)
        self.spelling = _Spelling(self.tokenizer)
        # An apostrophe can belong to the letters after it, and an added token must stay whole.
        kept = {"'"}.union(*(t.content for t in self.tokenizer.get_added_tokens_decoder().values()))
        self.marks = "".join(re.escape(c) for c in string.punctuation if c not in kept)
        self.older: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            text = word.decode()
            # Lower-casing may turn a letter into a letter and an accent, which the tokenizer parts.
            if self.parts and text.lower().isalpha() and is_normalized("NFC", text):
                found = [t.id for t in self.model.tokenize(text.translate(self.spelling))]
            else:
                found = self.tokenizer.encode(text, add_special_tokens=False).ids
            ids = pack_ids(f"<{len(found)}I", *found)
        if len(self) >= _CACHED_WORDS // 2:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Words of each text, parted from the marks around them if the tokenizer does the same."""
        if self.parts:
            # Other letters can become a letter and an accent, which stays with the marks that follow.
            texts = pc.replace_substring_regex(texts, rf"([A-Z\p{{Ll}}])([{self.marks}])", r"\1 \2")
            texts = pc.replace_substring_regex(texts, rf"([{self.marks}])(\pL)", r"\1 \2")
        return pc.ascii_split_whitespace(texts)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Token ids of each text. Every distinct word of a stretch of texts is looked up once."""
        for first, last in stretches(texts, _STRETCH_BYTES):
            words = self._words(texts[first:last].cast(pa.string()))
            coded = words.flatten().dictionary_encode()
            distinct = coded.dictionary
            if self.parts:
                distinct = pc.if_else(pc.ascii_is_alpha(distinct), pc.ascii_lower(distinct), distinct)
            known = [self[word] for word in distinct.cast(pa.binary()).to_numpy(zero_copy_only=False)]
            lengths = np.fromiter(map(len, known), np.int64, len(known)) // 4
            starts = np.cumsum(lengths) - lengths
            order = coded.indices.to_numpy()
            ends = np.r_[0, np.cumsum(lengths[order])]
            shift = np.repeat(starts[order] - ends[:-1], lengths[order])
            ids = np.frombuffer(b"".join(known), "<u4")[shift + np.arange(len(shift))]
            offsets = words.offsets.to_numpy()
            bounds = ends[offsets - offsets[0]].tolist()
            yield from (ids[a:b] for a, b in zip(bounds, bounds[1:]))


def _block(part: int, start: int, doc_ids: list[int], ids: list[np.ndarray]) -> pa.RecordBatch:
    flat = np.concatenate(ids)
    counts = np.bincount(flat)
    used = np.flatnonzero(counts)
    vocabulary = used[np.argsort(-counts[used], kind="stable")].astype("<u4")
    rank = np.zeros(len(counts), np.uint32)
    rank[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)
    control, data = pack(rank[flat])
    return record_batch(
        _ARROW,
        part=[part],
        part_start=[start],
        n_ids=[len(flat)],
        doc_ids=[np.array(doc_ids, "<i8").tobytes()],
        lengths=[np.array([len(x) for x in ids], "<i8").tobytes()],
        vocabulary=[vocabulary.tobytes()],
        control=[control],
        data=[data],
    )


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode ``text`` of every document and write the ids to ``path``, ``end_id`` after each document.

    A null text has no ids but the end. Files and blocks follow ascending ``doc_id``.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer_json = file.read()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = WordEncoder(tokenizer_json), TaskContext.get().partitionId()
        end = np.array([end_id], "<u4")
        start = size = 0
        doc_ids: list[int] = []
        ids: list[np.ndarray] = []
        for batch in batches:
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
                doc_ids.append(doc_id)
                ids.append(np.concatenate([found, end]))
                size += len(ids[-1])
                if size >= _BLOCK_IDS:
                    yield _block(part, start, doc_ids, ids)
                    start, size, doc_ids, ids = start + size, 0, [], []
        if ids:
            yield _block(part, start, doc_ids, ids)

    ordered = docs.select("doc_id", text_bytes().alias("text")).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # The data bytes hardly shrink further.
    ordered.mapInArrow(encode, _SCHEMA).write.option("compression", "none").parquet(path)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """Per document of the files: ``doc_id, start, n_tokens, ids_crc32`` and, if asked for, ``ids array<long>``.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """
    out = [("part", pa.int32()), ("at", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_crc32", pa.int64())]
    schema = "part int, at long, doc_id long, n_tokens long, ids_crc32 long"
    if with_ids:
        out, schema = [*out, ("ids", pa.list_(pa.int64()))], schema + ", ids array<long>"
    arrow = pa.schema(out)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                doc_ids, lengths = (np.frombuffer(row[k], "<i8") for k in ("doc_ids", "lengths"))
                ranks = unpack(row["control"], row["data"], int(lengths.sum()))
                ids = np.frombuffer(row["vocabulary"], "<u4")[ranks]
                ends = np.cumsum(lengths)
                columns = {
                    "part": np.full(len(doc_ids), row["part"], np.int32),
                    "at": row["part_start"] + ends - lengths,
                    "doc_id": doc_ids,
                    "n_tokens": lengths,
                    "ids_crc32": [zlib.crc32(ids[e - n : e]) for e, n in zip(ends.tolist(), lengths.tolist())],
                }
                if with_ids:
                    columns["ids"] = np.split(ids.astype(np.int64), ends[:-1])
                yield record_batch(arrow, **columns)

    blocks = spark.read.schema(_SCHEMA).parquet(path)
    docs = blocks.mapInArrow(decode, schema)
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("size"))  # One row for each file.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("before"))
    rest = ["n_tokens", "ids_crc32", *(["ids"] if with_ids else [])]
    return docs.join(parts, "part").select("doc_id", (F.col("before") + F.col("at")).alias("start"), *rest)


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the token ids of all documents and report what the files hold."""
    return encode_and_read(read_table(spark, data_dir, "documents"), tokenizer_file, end_id)


def encode_and_read(docs: DataFrame, tokenizer_file: str | None = None, end_id: int = 1) -> DataFrame:
    """Write the documents' token ids to a fresh shared folder and read the files back.

    Without a file, the tokenizer is ``word_bpe_49k.json`` in the folder that
    the environment variable TOKENIZER_DIR names.
    """
    path = new_work_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id)
    return read_token_files(docs.sparkSession, path)
