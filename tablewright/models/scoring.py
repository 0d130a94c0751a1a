"""Batch (or stream) scoring with saved Spark pipelines or caller-supplied model objects."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class LinearFormula:
    """A plain model object: intercept plus weighted features, with a ``predict`` method.

    Stands for any object a caller may bring (a fitted regressor from another
    library, for example); ``score_external_model`` only needs ``predict``.
    """

    def __init__(self, intercept: float, weights: Sequence[float]):
        self.intercept = float(intercept)
        self.weights = np.asarray(weights, dtype=float)

    def predict(self, x: np.ndarray) -> np.ndarray:
        return self.intercept + x @ self.weights


def score_external_model(df: DataFrame, model, cols: Sequence[str], out: str = "prediction",
                         truncate: bool = False) -> DataFrame:
    """Score every row with ``model.predict`` on Arrow batches.

    The model is broadcast once and unpickled once per Python worker; columns are
    passed in the given order as one matrix per batch. The output is a double;
    ``truncate=True`` casts it to an integer (toward zero).
    """
    spark = SparkSession.active()
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf(T.DoubleType())
    def predict(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        m = shared.value
        for parts in batches:
            x = np.column_stack([p.to_numpy(dtype=float) for p in parts])
            yield pd.Series(np.asarray(m.predict(x), dtype=float))

    score: Column = predict(*[F.col(c).cast("double") for c in cols])
    if truncate:
        score = score.cast("long")
    return df.withColumn(out, score)


def save_model(model: PipelineModel, path: str) -> str:
    """Save the whole fitted pipeline (encoders included), replacing what was there."""
    model.write().overwrite().save(path)
    return path


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def score_with_saved_model(df: DataFrame, model_path: str, out: str = "prediction") -> DataFrame:
    """Load a saved pipeline once and apply it; works on batch and streaming frames alike."""
    model = load_model(model_path)
    scored = model.transform(df)
    return scored.withColumnRenamed("prediction", out) if out != "prediction" else scored
