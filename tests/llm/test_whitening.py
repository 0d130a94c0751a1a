"""Spectral divide and conquer and whitened embeddings against NumPy."""

import numpy as np
import pytest

from tablewright.llm.spectral import leading_components, polar_factor
from tablewright.llm.whitening import SHIFT, whiten

SCHEMA = "vec_id long, embedding array<float>, x int"


@pytest.mark.parametrize("spectrum", ["flat", "steep", "twins", "deficient"])
def test_components_equal_numpy(spectrum):
    rng = np.random.default_rng(4)
    basis = np.linalg.qr(rng.normal(size=(48, 48)))[0]
    values = {"flat": np.linspace(5, 6, 48), "steep": 10.0 ** np.linspace(6, -6, 48), "twins": np.repeat([9.0, 4.0, 4.0, 1.0], 12),
              "deficient": np.append(np.arange(1.0, 21.0), np.zeros(28))}[spectrum]
    a = (basis * values) @ basis.T
    a = (a + a.T) / 2
    found, vectors = leading_components(a, 16)
    want, other = np.linalg.eigh(a)
    assert np.allclose(found, want[::-1][:16], rtol=0, atol=1e-13 * values.max())
    assert np.abs(vectors.T @ vectors - np.eye(16)).max() < 1e-13
    assert np.abs(a @ vectors - vectors * found).max() < 1e-13 * values.max()
    if spectrum == "flat":
        assert np.allclose(np.abs(np.sum(vectors * other[:, ::-1][:, :16], axis=0)), 1)
    sign = polar_factor(a - 5.4321 * np.eye(48)) if spectrum != "twins" else np.eye(48)
    assert np.abs(sign @ sign - np.eye(48)).max() < 1e-12


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(800, 20)) @ rng.normal(size=(20, 20)) + 3).astype(np.float32)
    vectors[300:600] = vectors[7]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)] + [(5, vectors[5].tolist(), 1)]
    odd = [(900, None, 0), (901, [], 0), (902, [float("nan")] * 20, 0), (903, [None] * 20, 0), (904, [1.0, 2.0], 0), (905, [float("inf")] * 20, 0), (None, vectors[1].tolist(), 0)]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA), components=6).toPandas()
    x = np.floor(vectors.astype(np.float64) * 64).astype(np.int64) + SHIFT
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    assert len(got) == 6 * (len(rows) + 1) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9 and got["identity_error"].nunique() == 1
    for component, part in got.dropna(subset="vec_id").groupby("component"):
        e, v = values[-component], directions[:, -component]
        part = part.drop_duplicates("vec_id").sort_values("vec_id")
        want = (x - total / n) @ v / np.sqrt(e)
        assert np.allclose(part["whitened"], want * np.sign(want @ part["whitened"]), atol=1e-8)
        assert np.allclose(part["explained"], e / values.sum(), rtol=1e-9)
        assert list(part["deviation"]) == [sum(int(d) ** 2 for d in n * row - total) for row in x]


def test_tables_without_variance(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], 0), (2, [1.0, 2.0], 0)], SCHEMA)
    assert whiten(same).count() == whiten(same.limit(0)).count() == 0
    line = spark.createDataFrame([(i, [float(i), float(-i)], 0) for i in range(5)], SCHEMA)
    assert {r.component for r in whiten(line).collect()} == {1}
