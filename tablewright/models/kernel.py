"""RBF-kernel support-vector-style regression on Spark with random Fourier features.

An exact kernel machine needs the n x n kernel matrix. Instead, each row is
mapped to D random Fourier features z(x) = sqrt(2/D) cos(W x + b) with
W ~ N(0, 2 gamma I) and b ~ U(0, 2 pi), whose inner products approximate the
Gaussian kernel exp(-gamma |x - y|^2) (Rahimi and Recht, 2007). A linear model
on z is then fitted to the epsilon-insensitive loss

    0.5 |w|^2 + C sum_i max(0, |y_i - w.z_i - w0| - epsilon).

Every pass over the data happens on the executors: each task turns its
rows into features and returns one array of partial sums (Gram matrix, gradient, loss),
and those are added up as a tree; the driver gets a few.
The fit starts from the ridge solution. Subgradient steps, scaled by the Gram
matrix, lower the loss until three in a row gain less than ``tolerance`` of it.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.functions.arrays import summed


@dataclass
class FourierSVR:
    """A fitted model: random features, weights and bias, in standardised units."""

    w_proj: np.ndarray  # (d, D)
    b_proj: np.ndarray  # (D,)
    weights: np.ndarray  # (D,)
    bias: float
    features: list[str]
    loss: float = 0.0  # the value of the expression above

    def predict(self, x: np.ndarray) -> np.ndarray:
        return _features(x, self.w_proj, self.b_proj) @ self.weights + self.bias


def _features(x: np.ndarray, w_proj: np.ndarray, b_proj: np.ndarray) -> np.ndarray:
    return np.sqrt(2.0 / w_proj.shape[1]) * np.cos(x @ w_proj + b_proj)


def fit_fourier_svr(df: DataFrame, features: Sequence[str], label: str, gamma: float,
                    c: float = 1.0, epsilon: float = 0.1, components: int = 200,
                    tolerance: float = 1e-3, seed: int = 42) -> FourierSVR:
    feats = list(features)
    d = len(feats)
    rng = np.random.default_rng(seed)
    w_proj = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(d, components))
    b_proj = rng.uniform(0.0, 2.0 * np.pi, size=components)
    data = df.select(F.array(*[F.col(f).cast("double") for f in [*feats, label]]).alias("x"))
    k = components + 1  # weights and bias

    def expanded(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.hstack([_features(x[:, :d], w_proj, b_proj), np.ones((len(x), 1))]), x[:, d]

    def gram(x: np.ndarray) -> np.ndarray:
        z, y = expanded(x)
        return np.concatenate([(z.T @ z).ravel(), z.T @ y, [len(z)]])

    sums = summed(data, gram)
    a, v, n = sums[: k * k].reshape(k, k), sums[k * k: k * k + k], sums[-1]
    reg = np.eye(k) / c
    reg[-1, -1] = 0.0
    theta = np.linalg.solve(a + reg, v)

    def step(theta_now: np.ndarray):
        def partial(x: np.ndarray) -> np.ndarray:
            z, y = expanded(x)
            r = y - z @ theta_now
            over = np.abs(r) > epsilon
            return np.concatenate([-z.T @ (np.sign(r) * over), [np.sum((np.abs(r) - epsilon) * over)]])

        out = summed(data, partial)
        w = theta_now[:-1]
        grad = c * out[:k]
        grad[:-1] += w
        objective = 0.5 * float(w @ w) + c * out[k]
        return grad, objective

    slope, loss = step(theta)
    rate, small = 1.0 / max(n, 1.0), 0
    while small < 3 and rate > 1e-12:
        trial = theta - rate * np.linalg.solve((a + reg) / max(n, 1.0), slope)
        new_slope, new_loss = step(trial)
        if new_loss < loss:
            small = small + 1 if loss - new_loss < tolerance * loss else 0
            theta, slope, loss, rate = trial, new_slope, new_loss, rate * 1.5
        else:
            rate /= 4
    return FourierSVR(w_proj, b_proj, theta[:-1], float(theta[-1]), feats, loss)


def predict_fourier_svr(df: DataFrame, model: FourierSVR, out: str = "prediction") -> DataFrame:
    """Add the model's prediction (standardised units) on Arrow batches."""

    @F.pandas_udf(T.DoubleType())
    def predict(parts: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for cols in parts:
            x = np.column_stack([c.to_numpy(dtype=float) for c in cols])
            yield pd.Series(model.predict(x))

    return df.withColumn(out, predict(*[F.col(f).cast("double") for f in model.features]))
