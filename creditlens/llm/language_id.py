"""Identify the language of texts with sparse multinomial logistic regression on character n-grams.

Features are hashed n-grams of one to three characters, weighted by term
frequency times inverse document frequency. The frequencies count every
training document. The weights are fitted on a bounded sample of labelled
documents with follow-the-regularised-leader, whose elastic-net penalties leave
most of them at zero. A temperature, fitted on sampled documents kept apart,
turns the scores into probabilities that can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import in_fold, read_table, record_batch, whole_text

UNDETERMINED = "und"
_BITS = 16
_STEP = 1 << 16  # Characters of a long text that are hashed at a time.


def ngram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hash buckets of all n-grams of one to three characters, a stretch of text at a time.

    The text is lower-cased and its digits are dropped; they tell nothing about the language.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = codes[(codes < 48) | (codes > 57)]
    for start in range(0, len(codes), _STEP):
        part = codes[start : start + _STEP + 2]
        one = part * np.uint32(0x9E3779B1)
        two = (one[:-1] ^ np.uint32(0x5BD1E995)) * np.uint32(0x85EBCA6B) + one[1:]
        three = (two[:-1] ^ np.uint32(0x27D4EB2F)) * np.uint32(0xC2B2AE35) + one[2:]
        hashes = np.concatenate([one[:_STEP], two[:_STEP], three[:_STEP]])
        yield (hashes ^ (hashes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(32 - _BITS)


def _counts(text: str) -> np.ndarray:
    return sum((np.bincount(b, minlength=1 << _BITS) for b in ngram_buckets(text)), np.zeros(1 << _BITS, np.int64))


def _document_frequencies(docs: DataFrame) -> tuple[int, np.ndarray]:
    """Number of texts, and in how many of them each bucket occurs. One row for each bucket reaches the caller."""
    schema = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((1 << _BITS) + 1, np.int64)
        for batch in batches:
            for text in batch.column(0):
                seen = np.zeros((1 << _BITS) + 1, bool)
                for buckets in ngram_buckets(text.as_py()):
                    seen[buckets] = True
                seen[-1] = True
                total += seen
        used = np.flatnonzero(total)
        yield record_batch(schema, bucket=used.astype(np.int32), n=total[used])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros((1 << _BITS) + 1, np.int64)
    out[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return int(out[-1]), out[:-1]


def _sampled(docs: DataFrame, per_language: int) -> list[tuple[str, np.ndarray, np.ndarray]]:
    """Language, buckets and term frequencies of about ``per_language`` documents of each language."""
    sizes = docs.groupBy("lang").count()
    # One row for each language, as in the model itself.
    chosen = docs.join(F.broadcast(sizes), "lang").where(
        F.expr("pmod(xxhash64(doc_id, 'sample'), 1000000007) / 1000000007") < per_language / F.col("count")
    )
    schema = pa.schema([("lang", pa.string()), ("buckets", pa.binary()), ("shares", pa.binary())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts = _counts(text.as_py())
                used = np.flatnonzero(counts)
                shares = (counts[used] / max(counts.sum(), 1)).astype(np.float32)
                yield record_batch(schema, lang=[lang], buckets=[used.astype(np.uint16).tobytes()], shares=[shares.tobytes()])

    rows = chosen.select("lang", "text").mapInArrow(extract, "lang string, buckets binary, shares binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["buckets"], r["shares"], r["lang"]))  # Independent of how the rows were read.
    return [(r["lang"], np.frombuffer(r["buckets"], np.uint16), np.frombuffer(r["shares"], np.float32)) for r in rows]


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def fit_ftrl(
    rows: list[tuple[int, np.ndarray, np.ndarray]], n_classes: int, n_features: int,
    alpha: float, beta: float, l1: float, l2: float, epochs: int, seed: int = 0,
) -> np.ndarray:
    """Weights ``(feature, class)`` of multinomial logistic regression; rows are ``(class, features, values)``."""
    z, n = np.zeros((n_features, n_classes)), np.zeros((n_features, n_classes))

    def weights(at) -> np.ndarray:
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            label, at, values = rows[i]
            w = weights(at)
            error = _softmax(values @ w)
            error[label] -= 1
            gradient = values[:, None] * error
            grown = n[at] + gradient**2
            z[at] += gradient - (np.sqrt(grown) - np.sqrt(n[at])) / alpha * w
            n[at] = grown
    return weights(slice(None))


def fit_temperature(scores: np.ndarray, labels: np.ndarray) -> float:
    """The temperature that gives held-out labels the largest likelihood."""
    grid = np.exp(np.linspace(np.log(0.05), np.log(20), 200))
    loss = [-np.log(np.maximum(_softmax(scores / t)[np.arange(len(labels)), labels], 1e-12)).mean() for t in grid]
    return float(grid[int(np.argmin(loss))])


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # Per bucket and language: weight times inverse document frequency.
    temperature: float

    def predict(self, docs: DataFrame, *keep: str) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the probability of that language, to the columns ``keep``.

        A text that is null or has no letter gets ``und`` and score 0.
        """
        languages, weights, temperature = self.languages, self.weights.astype(np.float32), self.temperature
        out = docs.select(*keep).schema

        def guess(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found, scores = [], []
                for text in batch.column(batch.num_columns - 1):
                    text, total, count = text.as_py(), 0.0, 0
                    if not languages or not any(map(str.isalpha, text)):
                        found.append(UNDETERMINED)
                        scores.append(0.0)
                        continue
                    for buckets in ngram_buckets(text):
                        total = total + weights[buckets].sum(0, dtype=np.float64)
                        count += len(buckets)
                    p = _softmax(total / count / temperature)
                    found.append(languages[int(p.argmax())])
                    scores.append(float(p.max()))
                kept = [batch.column(i) for i in range(batch.num_columns - 1)]
                names = [*batch.schema.names[:-1], "lang_pred", "score"]
                yield pa.RecordBatch.from_arrays([*kept, pa.array(found, pa.string()), pa.array(scores, pa.float64())], names)

        columns = [F.col(c) for c in keep]
        return docs.select(*columns, whole_text().alias("_text")).mapInArrow(guess, out.add("lang_pred", "string").add("score", "double"))


def train_language_model(
    docs: DataFrame, per_language: int = 500, alpha: float = 1.0, beta: float = 1.0, l1: float = 1e-3, l2: float = 1e-3, epochs: int = 5
) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; rows where either is null are left out.

    ``per_language`` bounds the documents of each language that the weights are
    fitted on. Document frequencies cover all rows.
    """
    docs = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    total, frequencies = _document_frequencies(docs)
    idf = np.log((1 + total) / (1 + frequencies)) + 1
    sample = _sampled(docs, per_language)
    languages = sorted({lang for lang, _, _ in sample})
    # Shares of n-grams are small; scaled up, one learning rate suits texts of any length.
    rows = [(languages.index(lang), at, v * idf[at] * 100) for lang, at, v in sample if len(at)]
    fitted, apart = [r for i, r in enumerate(rows) if i % 5], rows[::5]
    weights = fit_ftrl(fitted, len(languages), 1 << _BITS, alpha, beta, l1, l2, epochs)
    scores = np.array([v @ weights[at] for _, at, v in apart]).reshape(len(apart), len(languages))
    temperature = fit_temperature(scores, np.array([r[0] for r in apart])) if apart else 1.0
    return LanguageModel(languages, weights * idf[:, None] * 100, temperature)


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a model trained on three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold("doc_id", 4, 2)
    model = train_language_model(docs.where(~held_out))
    found = model.predict(docs, "doc_id")
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def with_known_language(docs: DataFrame, model: LanguageModel, min_score: float = 0.5) -> DataFrame:
    """``docs`` whose language the model recognises with at least ``min_score``; all columns pass through."""
    # Numbered names can't clash with those of the prediction.
    names = {f"column_{i}": c for i, c in enumerate(docs.columns)}
    numbered = docs.select(F.col("text").alias("text"), *(F.col(f"`{c}`").alias(n) for n, c in names.items()))
    known = model.predict(numbered, *names).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score))
    return known.select(*(F.col(n).alias(c) for n, c in names.items()))
