"""Whiten embeddings with an incremental eigendecomposition.

The covariance of a table of vectors is never built from all rows at once.
Every task keeps the *spectrum* of the vectors it has seen: their number, mean,
and the eigenvalues and eigenvectors of their scatter matrix (the sum of
centred outer products). A vector changes that matrix by a centred outer
product, a rank-one update: the new eigenvalues are the roots of a secular
equation, and directions that the update doesn't touch, or that share an
eigenvalue, are set aside first (deflation). Thousands of vectors at a time are
first condensed to as many as they have dimensions, with the same scatter.

Tasks' spectra are combined in the same way, one eigenvector after another, in
two steps, so that no task holds more than a share of them. A last distributed
pass (Rayleigh-Ritz) measures the covariance in the basis found and rotates it
to the eigenvectors in double precision.

Entries are fixed-point numbers: ``floor(scale * entry)``. Means and deviations
are so exact sums of whole numbers.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditlens.llm.common import read_table, stored

_MERGERS = 64  # Tasks of the first merging step; the second step merges their results.
_EPS = np.finfo(float).eps


@dataclass
class Spectrum:
    """Number, mean and eigendecomposition of the scatter matrix of some vectors."""

    count: float
    mean: np.ndarray
    values: np.ndarray
    vectors: np.ndarray  # One eigenvector a column.

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0.0, np.zeros(size), np.zeros(size), np.eye(size))

    def join(self, count: float, mean: np.ndarray, factors: np.ndarray) -> None:
        """Take in ``count`` vectors of this mean whose scatter is the sum of the factors' outer products."""
        if not count:
            return
        total = self.count + count
        shift = (mean - self.mean) * np.sqrt(self.count * count / total)
        for factor in (*factors, shift):
            self.values, self.vectors = rank_one_update(self.values, self.vectors, factor)
        self.mean = self.mean + (mean - self.mean) * (count / total)
        self.count = total

    def add(self, rows: np.ndarray) -> None:
        """Take in vectors, one a row, condensed to at most as many as they have dimensions."""
        mean = rows.mean(axis=0)
        self.join(len(rows), mean, np.linalg.qr(rows - mean, mode="r"))

    def merge(self, other: Spectrum) -> None:
        self.join(other.count, other.mean, (other.vectors * np.sqrt(np.maximum(other.values, 0))).T)


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (values - x)) = 0``, each as the number of the nearest value and the distance from it.

    ``values`` ascend strictly and all weights are positive, so each root lies
    between a value and the next one, the last within the sum of the weights.
    Bisecting the logarithm of the distance finds it to full precision, however
    close to a value it is.
    """
    order = np.arange(len(values))
    gaps = np.append(np.diff(values), weights.sum())
    halfway = 1 + (weights / (values - (values + gaps / 2)[:, None])).sum(axis=1)
    near_next = (halfway < 0) & (order < len(values) - 1)
    near, sign = order + near_next, np.where(near_next, -1.0, 1.0)
    shifted = values - values[near][:, None]
    high = np.log(np.where((halfway < 0) & ~near_next, gaps, gaps / 2))
    low = high - 90  # A factor of 1e-39.
    for _ in range(60):
        middle = (low + high) / 2
        positive = 1 + (weights / (shifted - (sign * np.exp(middle))[:, None])).sum(axis=1) > 0
        farther = positive == near_next
        low, high = np.where(farther, middle, low), np.where(farther, high, middle)
    return near, sign * np.exp((low + high) / 2)


def rank_one_update(values: np.ndarray, vectors: np.ndarray, factor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues, ascending, and eigenvectors after adding ``outer(factor, factor)`` to their matrix."""
    inner = vectors.T @ factor
    tolerance = 8 * _EPS * max(abs(values[-1]), inner @ inner)
    if not tolerance:
        return values, vectors
    values, vectors = values.copy(), vectors.copy()
    # Of eigenvectors with almost equal eigenvalues, only one needs to meet the update.
    last = -1
    for i in np.flatnonzero(np.abs(inner) * np.linalg.norm(inner) > tolerance).tolist():
        if last >= 0:
            length = np.hypot(inner[i], inner[last])
            cos, sin = inner[i] / length, inner[last] / length
            if (values[i] - values[last]) * abs(cos * sin) <= tolerance:
                vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[cos, sin], [-sin, cos]])
                values[last], values[i] = (
                    values[last] * cos**2 + values[i] * sin**2,
                    values[last] * sin**2 + values[i] * cos**2,
                )
                inner[last], inner[i] = 0.0, length
        last = i
    active = np.flatnonzero(np.abs(inner) * np.linalg.norm(inner) > tolerance)
    if not len(active):
        return values, vectors
    old = values[active]
    near, offset = secular_roots(old, inner[active] ** 2)
    moved = (old[near] - old[:, None]) + offset  # Root j less old value i.
    # The update whose exact roots these are: its eigenvectors are orthogonal even where roots lie close together.
    between = old - old[:, None]
    np.fill_diagonal(between, 1.0)
    exact = np.exp((np.log(np.abs(moved)) - np.log(np.abs(between))).sum(axis=1) / 2) * np.sign(inner[active])
    rotation = exact[:, None] / moved
    rotation /= np.linalg.norm(rotation, axis=0)
    vectors[:, active] = vectors[:, active] @ rotation
    values[active] = old[near] + offset
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


def _folded(vectors: DataFrame, start: Callable[[], list[np.ndarray]], take: Callable, merge: Callable) -> list[np.ndarray]:
    """Fold a column of vectors into a few arrays of fixed size: in each task, then over tasks in two steps.

    ``take`` adds a matrix of vectors to a state, ``merge`` another state.
    """

    def states(batches: Iterator[pa.RecordBatch], add: Callable[[list[np.ndarray], pa.RecordBatch], list[np.ndarray]]):
        state, seen = start(), False
        for batch in batches:
            if batch.num_rows:
                state, seen = add(state, batch), True
        if seen:
            yield pa.RecordBatch.from_arrays([pa.array([[pickle.dumps(x) for x in state]])], ["state"])

    def of_vectors(batches):
        return states(batches, lambda state, batch: take(state, _matrix(batch.column(0))))

    def of_states(batches):
        def add(state, batch):
            for other in batch.column(0).to_pylist():
                state = merge(state, [pickle.loads(x) for x in other])
            return state

        return states(batches, add)

    schema = "state array<binary>"
    parts = vectors.mapInArrow(of_vectors, schema)
    for tasks in (_MERGERS, 1):
        parts = parts.repartition(tasks).mapInArrow(of_states, schema)
    found = parts.collect()  # One row of a size that only depends on the vectors' length.
    return [pickle.loads(x) for x in found[0].state] if found else start()


def _matrix(vectors: pa.Array) -> np.ndarray:
    """A list column, whose lists are equally long, as a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


@dataclass
class Whitening:
    """A fitted whitening of whole-number vectors."""

    count: int  # Distinct vectors it was fitted on.
    sums: np.ndarray  # Their sum, exact.
    components: np.ndarray  # Unit eigenvectors of the covariance, one a column, by falling eigenvalue.
    variances: np.ndarray  # Eigenvalues; 0 for directions without variance.
    explained: np.ndarray  # Share of the total variance.
    identity_error: float = 0.0

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return rows - self.sums / max(self.count, 1)

    def apply(self, rows: np.ndarray) -> np.ndarray:
        """Whitened coordinates; 0 along directions without variance."""
        scales = np.where(self.variances > 0, self.variances, np.inf)
        return self.centred(rows) @ self.components / np.sqrt(scales)


def fixed_point(vectors: DataFrame, column: str = "embedding", scale: int = 256) -> DataFrame:
    """``vectors`` with ``x``, their entries as ``floor(scale * entry)``.

    Rows whose vector is null, empty, or holds a null or non-finite entry are
    dropped, and so are those of another length than most (of equally common
    lengths, the greatest stays). Entries are limited to 2**40 in size.
    """
    entry = lambda c: F.floor(F.least(F.greatest(c.cast("double") * scale, F.lit(-(2.0**40))), F.lit(2.0**40)))
    whole = F.forall(column, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    kept = vectors.where(whole & (F.size(column) > 0))
    length = kept.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return kept.where(F.size(column) == (length.length if length else 0)).withColumn("x", F.transform(column, entry))


def fit_whitening(vectors: DataFrame, components: int = 4) -> Whitening:
    """Fit on each distinct vector of the whole-number column ``x`` once."""
    distinct = stored(vectors.select("x").distinct(), "distinct-vectors")
    first = distinct.select(F.size("x").alias("n")).first()
    size = first.n if first else 0

    def to_state(s: Spectrum, sums: np.ndarray) -> list[np.ndarray]:
        return [np.array(s.count), s.mean, s.values, s.vectors, sums]

    def take(state, rows):
        spectrum = Spectrum(*state[:4])
        spectrum.add(rows.astype(float))
        return to_state(spectrum, state[4] + rows.sum(axis=0))

    def merge(state, other):
        spectrum = Spectrum(*state[:4])
        spectrum.merge(Spectrum(*other[:4]))
        return to_state(spectrum, state[4] + other[4])

    start = lambda: to_state(Spectrum.empty(size), np.zeros(size, np.int64))
    count, _, _, basis, sums = _folded(distinct, start, take, merge)
    model = Whitening(int(count), sums, np.linalg.qr(basis)[0], np.ones(size), np.zeros(size))

    def covariance(model: Whitening) -> np.ndarray:
        """Covariance of the distinct vectors in the model's coordinates."""
        width = model.components.shape[1]

        def products(state, rows):
            rows = model.apply(rows)
            return [state[0] + rows.T @ rows]

        (total,) = _folded(distinct, lambda: [np.zeros((width, width))], products, lambda a, b: [a[0] + b[0]])
        return total / max(model.count, 1)

    measured = covariance(model)
    values, rotation = np.linalg.eigh((measured + measured.T) / 2)
    total = values.sum()
    largest = np.argsort(-values)[:components]
    variances = np.where(values[largest] > 8 * size * _EPS * total, values[largest], 0.0)
    model = Whitening(model.count, sums, model.components @ rotation[:, largest], variances, variances / (total or 1.0))
    used = variances > 0
    if used.any():
        model.identity_error = float(np.abs(covariance(model) - np.diag(used.astype(float))).max())
    return model


def whitened(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened array<double>`` of vectors with a whole-number column ``x``.

    ``deviation`` is the squared distance of ``count * x`` from the sum of the
    fitted vectors, an exact whole number; null where a long can't hold it.
    """

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            rough = ((rows.astype(float) * model.count - model.sums) ** 2).sum(axis=1)
            exact = ((rows * model.count - model.sums) ** 2).sum(axis=1)
            coordinates = model.apply(rows)
            lists = pa.FixedSizeListArray.from_arrays(coordinates.reshape(-1), coordinates.shape[1]).cast(pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(exact, mask=rough > 9e18), lists], ["vec_id", "deviation", "whitened"]
            )

    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "x")
    return rows.mapInArrow(apply, "vec_id long, deviation long, whitened array<double>")


def whiten_embeddings(spark: SparkSession, data_dir: str, components: int = 4) -> DataFrame:
    """Whitened coordinates of all embeddings along the first components, one row for each vector and component.

    Also the number of distinct vectors ``n``, the share of the variance that a
    component explains, and the largest departure of the whitened vectors'
    covariance from the identity.
    """
    vectors = fixed_point(read_table(spark, data_dir, "embeddings").select("vec_id", "embedding"))
    model = fit_whitening(vectors, components)
    explained = F.array(*[F.lit(float(x)) for x in model.explained])
    return whitened(vectors, model).select(
        "vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")
    ).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(model.count).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(model.identity_error).alias("identity_error"),
    )
