"""Whitening against numpy's eigendecomposition of the whole covariance. All vectors are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from creditlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, x string"


def run(spark, rows, components=4):
    docs = spark.createDataFrame([(i, v, "other") for i, v in rows], SCHEMA).repartition(5)
    vectors = whitening.fixed_point(docs.select("vec_id", "embedding"))
    model = whitening.fit_whitening(vectors, components)
    return model, {r.vec_id: (r.deviation, r.whitened) for r in whitening.whitened(vectors, model).collect()}


@pytest.mark.parametrize("size, count", [(8, 700), (3, 50), (1, 20)])
def test_whitened_vectors_have_unit_covariance(spark, size, count):
    random = np.random.default_rng(size)
    data = (random.normal(size=(count, size)) * np.linspace(0.2, 2, size) @ random.normal(size=(size, size)) + 3).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(1000 + i, data[0].tolist()) for i in range(300)]
    odd = [(2000, None), (2001, [None] * size), (2002, [math.nan] * size), (2003, [math.inf] * size), (2004, []), (2005, [1.0] * (size + 1))]
    model, got = run(spark, rows + odd)
    whole = {i: np.floor(256 * np.array(v, np.float32).astype(float)).astype(int) for i, v in rows}
    fit = np.unique(np.array(list(whole.values())), axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True).reshape(size, size))
    assert model.count == len(fit) and model.sums.tolist() == fit.sum(axis=0).tolist() and got.keys() == whole.keys()
    assert model.identity_error < 1e-9
    assert np.allclose(model.explained, values[::-1][:4] / values.sum(), rtol=1e-9)
    for k in range(min(4, size)):
        component = vectors[:, ::-1][:, k]
        assert abs(component @ model.components[:, k]) == pytest.approx(1, abs=1e-12)
        expected = {i: (x - fit.mean(axis=0)) @ component / np.sqrt(values[::-1][k]) for i, x in whole.items()}
        sign = np.sign(component @ model.components[:, k])
        assert all(abs(got[i][1][k] - sign * e) < 1e-8 for i, e in expected.items())
    assert all(got[i][0] == sum((len(fit) * x - fit.sum(axis=0)) ** 2) for i, x in whole.items())


def test_tables_without_variance(spark):
    assert run(spark, [])[1] == {}
    model, got = run(spark, [(1, [0.5, 1.0]), (1, [0.5, 1.0]), (2, None)])
    assert got == {1: (0, [0.0, 0.0])} and model.explained.tolist() == [0.0, 0.0]
    model, got = run(spark, [(1, [0.0, 1.0, 1.0]), (2, [1.0, 1.0, 1.0])])
    assert model.explained.tolist() == [1.0, 0.0, 0.0] and model.identity_error < 1e-9
    assert sorted(round(v[0]) for _, v in got.values()) == [-1, 1] and all(v[1:] == [0.0, 0.0] for _, v in got.values())


@pytest.mark.parametrize("values", [[0.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0 + 1e-15, 2.0], [0.0, 1e-12, 1.0, 1e9], [-1.0, 0.0, 3.0, 3.0]])
@pytest.mark.parametrize("factor", [[1.0, 2.0, 3.0, 4.0], [0.0, 0.0, 5.0, 0.0], [1e-9, 1.0, 0.0, 1e-5], [0.0] * 4])
def test_rank_one_update(values, factor):
    values, factor = np.array(values), np.array(factor)
    vectors = np.linalg.qr(np.arange(16.0).reshape(4, 4) ** 2 + np.eye(4))[0]
    matrix = vectors * values @ vectors.T + np.outer(factor, factor)
    new, rotated = whitening.rank_one_update(values, vectors, factor)
    scale = max(1.0, np.abs(matrix).max())
    assert np.allclose(rotated * new @ rotated.T, matrix, atol=1e-13 * scale, rtol=0)
    assert np.allclose(rotated.T @ rotated, np.eye(4), atol=1e-13) and (np.diff(new) >= 0).all()


def test_a_spectrum_that_grows_by_parts_equals_that_of_all_rows():
    rows = np.random.default_rng(5).integers(-300, 300, (500, 6)).astype(float)
    spectrum, other = whitening.Spectrum.empty(6), whitening.Spectrum.empty(6)
    for part in np.array_split(rows[:300], 7):
        spectrum.add(part)
    other.add(rows[300:301])
    other.add(rows[301:])
    spectrum.merge(other)
    centred = rows - rows.mean(axis=0)
    assert np.allclose(spectrum.vectors * spectrum.values @ spectrum.vectors.T, centred.T @ centred, rtol=1e-10)
    assert np.allclose(spectrum.mean, rows.mean(axis=0)) and spectrum.count == 500
