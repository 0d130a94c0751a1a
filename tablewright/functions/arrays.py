"""Sums of numeric arrays over all rows, added up on the executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def matrix(vectors: pa.Array) -> np.ndarray:
    """Arrow lists of equal length as the rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def summed(vectors: DataFrame, measure: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray | None:
    """The sum over all rows of a measure of batches of the array column ``x``; None without rows.

    The measure turns a matrix into a flat array of fixed length. Every task sends one
    array; they are added up in two steps, so the driver gets a few, however many tasks there are.
    """
    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = measure(matrix(batch["x"]))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"x": pa.array([total])})

    def more(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = matrix(batch["x"]).sum(axis=0)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"x": pa.array([total])})

    schema = f"x array<{kind}>"
    parts = vectors.select("x").mapInArrow(first, schema)
    parts = parts.repartition(F.spark_partition_id()).mapInArrow(more, schema)
    rows = parts.repartition(4).mapInArrow(more, schema).collect()
    return np.sum([row["x"] for row in rows], axis=0) if rows else None
