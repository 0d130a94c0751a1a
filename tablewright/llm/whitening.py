"""Embedding whitening: leading principal components, each scaled to unit variance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.arrays import matrix, summed
from tablewright.llm.spectral import leading_components
from tablewright.storage import stored

SHIFT = 1_000_000
LARGEST = float(2**40)
LEAST_SHARE = 1e-11  # of the whole variance; what is below is rounding


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and x, the vector in whole numbers, of the rows that take part."""
    wide = F.transform("embedding", lambda c: F.floor(c.cast("double") * scale))
    sound = (F.size("embedding") > 0) & F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) * scale < LARGEST))
    return vectors.where(sound).select("vec_id", F.transform(wide, lambda c: c + SHIFT).alias("x"))


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64) -> DataFrame:
    """Project embeddings on the leading eigenvectors of their covariance, each to variance 1.

    A component c counts as x = floor(scale * c) + 1,000,000. Mean and covariance are taken over
    the distinct vectors, centred before multiplying. Returns for every row and component: vec_id,
    component (from 1, by falling eigenvalue), n (distinct vectors), deviation (the exact sum over dimensions of
    (n * x - S)^2 with S the sums over distinct vectors; null beyond 64 bits), whitened, explained (the
    component's share of all variance) and identity_error (the largest entry by which the covariance
    of the whitened distinct vectors departs from the identity).

    Vectors that are null or empty, or hold a null or non-finite entry or one beyond 2^40 after
    scaling, take no part, nor do those whose length isn't the most common one. Components without variance
    are left out, so a table with fewer than two distinct vectors gives no rows. Repeated rows are each
    returned; only vec_id and embedding are read.
    """
    rows = whole_vectors(vectors, scale)
    usual = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), "d").first()
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, component int, n long, deviation long, "
              "whitened double, explained double, identity_error double")
    if usual is None:
        return vectors.sparkSession.createDataFrame([], schema)
    rows = rows.where(F.size("x") == usual["d"])
    fit = stored(rows.select("x").distinct(), "whitening_fit")

    n, *sums = (int(v) for v in summed(fit, lambda x: np.concatenate([[len(x)], x.sum(axis=0)]), "long"))
    total = np.array(sums)
    whole, rest = total // n, (total % n) / n  # the mean, without rounding its whole part

    def centred(x: np.ndarray) -> np.ndarray:
        return (x - whole) - rest

    def products(x: np.ndarray) -> np.ndarray:
        y = centred(x)
        return (y.T @ y).ravel()

    covariance = summed(fit, products).reshape(len(total), -1) / n
    variance = float(np.trace(covariance))
    values, directions = leading_components(covariance, components) if variance > 0 else (np.zeros(0), np.zeros((len(total), 0)))
    kept = values > LEAST_SHARE * variance
    values, weights = values[kept], directions[:, kept] / np.sqrt(values[kept])
    if not len(values):
        return vectors.sparkSession.createDataFrame([], schema)

    def spread(x: np.ndarray) -> np.ndarray:
        y = centred(x) @ weights
        return np.concatenate([y.sum(axis=0), (y.T @ y).ravel()])

    found = summed(fit, spread) / n
    mean, square = found[:len(values)], found[len(values):].reshape(len(values), -1)
    error = float(np.abs(square - np.outer(mean, mean) - np.eye(len(values))).max())
    k = len(values)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = matrix(batch["x"])
            rough = np.square(centred(x) * n).sum(axis=1)
            exact = np.square((x - whole) * n - total % n).sum(axis=1)
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(len(x)), k))),
                "component": pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                "n": pa.array(np.full(len(x) * k, n)),
                "deviation": pa.array(np.repeat(exact, k), mask=np.repeat(rough > 9.2e18, k)),
                "whitened": pa.array((centred(x) @ weights).ravel()),
                "explained": pa.array(np.tile(values / variance, len(x))),
                "identity_error": pa.array(np.full(len(x) * k, error))})

    return rows.mapInArrow(run, schema)
