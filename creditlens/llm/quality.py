"""Score document quality with supervised subword embeddings.

Every word gives features: the word itself and its character n-grams, hashed to
a table of vectors, plus a shared mark when it repeats the word before it. A
document is the mean of its feature vectors; a softmax layer on it gives the
probability of either label. Vectors and layer are trained together by
stochastic gradient descent on a bounded, labelled sample.

Scoring needs no vectors: the layer applied to a mean is the mean of the layer
applied to each feature, so every feature has one number that is added up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import in_fold, read_table, record_batch, text_bytes

_BITS = 16
_REPEAT = 1 << _BITS  # The feature of a word that repeats the one before it.
_REPEAT_WEIGHT = 10
_BIAS = _REPEAT + 1  # A feature that every document has once.
_FEATURES = _BIAS + 1
_STEP = 1 << 20  # Bytes of a long text that are taken at a time; a word across the edge counts as two.


def _features(text: bytes) -> Iterator[tuple[np.ndarray, int]]:
    """Buckets of the words and of their n-grams of two to four bytes, and the number of repeated words.

    Case counts. The spaces around a word belong to its n-grams and mark its edges.
    """
    for start in range(0, len(text), _STEP):
        words = text[start : start + _STEP].split()
        if not words:
            continue
        whole = np.fromiter(map(crc32, words), np.uint32, len(words))
        codes = np.frombuffer(b" %b " % b" ".join(words), np.uint8).astype(np.uint32)
        inside = codes != 32
        two = codes[:-1] << 8 | codes[1:]
        three = two[:-1] << 8 | codes[2:]
        four = three[:-1] << 8 | codes[3:]
        # N-grams with a space in the middle belong to two words.
        hashes = np.concatenate([whole, two, three[inside[1:-1]], four[inside[1:-2] & inside[2:-1]]])
        yield hashes * np.uint32(0x9E3779B1) >> np.uint32(32 - _BITS), int((whole[1:] == whole[:-1]).sum())


def _counts(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Features of a text and the share of each."""
    total = np.zeros(_FEATURES)
    for buckets, repeats in _features(text):
        total += np.bincount(buckets, minlength=_FEATURES)
        total[_REPEAT] += repeats * _REPEAT_WEIGHT
    total[_BIAS] = 1
    used = np.flatnonzero(total)
    return used, total[used] / total.sum()


def _sampled(docs: DataFrame, labels: DataFrame, sizes: dict[int, int], per_label: int) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Label, features and shares of about ``per_label`` documents of each label.

    The sample is drawn from the labels, so no text is shuffled to find it.
    """
    share = F.when(F.col("label") == 1, per_label / sizes[1]).otherwise(per_label / sizes[0])
    drawn = labels.where(F.expr("pmod(xxhash64(doc_id, 'sample'), 1000000007) / 1000000007") < share)
    chosen = docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    schema = pa.schema([("label", pa.int32()), ("at", pa.binary()), ("shares", pa.binary())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                at, shares = _counts(text.as_py())
                yield record_batch(
                    schema, label=[label], at=[at.astype(np.int32).tobytes()], shares=[shares.astype(np.float32).tobytes()]
                )

    table = chosen.select("label", text_bytes().alias("text")).mapInArrow(extract, "label int, at binary, shares binary")
    rows = sorted(((r["label"], r["at"], r["shares"]) for r in table.toArrow().to_pylist()), key=lambda r: r[1:] + r[:1])
    return [(label, np.frombuffer(at, np.int32), np.frombuffer(s, np.float32)) for label, at, s in rows]


@dataclass
class QualityModel:
    features: np.ndarray  # Per feature: log-odds that it adds to label 1.
    prior: float  # Log-odds added to every document.

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id, score``: the probability of label 1 for every document; a null text counts as empty."""
        features, prior = self.features, self.prior
        schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

        def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                scores = []
                for text in batch.column(1):
                    total, count = features[_BIAS], 1
                    for buckets, repeats in _features(text.as_py()):
                        total += features[buckets].sum() + repeats * _REPEAT_WEIGHT * features[_REPEAT]
                        count += len(buckets) + repeats * _REPEAT_WEIGHT
                    scores.append(float(1 / (1 + np.exp(-(total / count + prior)))))
                yield record_batch(schema, doc_id=batch.column(0), score=scores)

        return docs.select("doc_id", text_bytes().alias("text")).mapInArrow(rate, "doc_id long, score double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, per_label: int = 1500, dimensions: int = 16, rate: float = 2.0, epochs: int = 6, seed: int = 0
) -> QualityModel:
    """Learn from ``doc_id, text`` and the labels ``doc_id, label`` (0 or 1; other rows are left out).

    ``per_label`` bounds the sampled documents of each label. The scores are
    corrected for the labels' true shares. With fewer than two labels every
    document gets the share of label 1.
    """
    labels = labels.where("label IN (0, 1)").select("doc_id", "label").distinct()
    sizes = {r["label"]: r["count"] for r in labels.groupBy("label").count().collect()}
    prior = float(np.log((sizes.get(1, 0) + 1) / (sizes.get(0, 0) + 1)))
    if len(sizes) < 2:
        return QualityModel(np.zeros(_FEATURES), prior)
    rows = _sampled(docs, labels, sizes, per_label)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1, 1, (_FEATURES, dimensions)) / dimensions
    layer = np.zeros((dimensions, 2))
    steps = epochs * len(rows)
    for step, i in enumerate(np.concatenate([random.permutation(len(rows)) for _ in range(epochs)])):
        label, at, shares = rows[i]
        mean = shares @ vectors[at]
        scores = mean @ layer
        error = np.exp(scores - scores.max())
        error /= error.sum()
        error[label] -= 1
        speed = rate * (1 - step / steps)
        back = layer @ error
        layer -= speed * np.outer(mean, error)
        vectors[at] -= speed * shares[:, None] * back
    sampled = [sum(r[0] == label for r in rows) + 1 for label in (0, 1)]
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), prior - float(np.log(sampled[1] / sampled[0])))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model trained on the labels of three quarters of them."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    held_out = in_fold("doc_id", 4, 2)
    scores = train_quality_model(docs, labels.where(~held_out)).score(docs)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
