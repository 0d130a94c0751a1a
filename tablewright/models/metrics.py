"""Evaluation of predictions as aggregates over the scored table.

Each metric is one grouped or global aggregate, so it scales with the rows
and returns a small result; MLlib evaluators are used where they give the same
number with less code.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator, ClusteringEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def classification_accuracy(df: DataFrame, label: str = "label", pred: str = "prediction") -> float:
    """Share of rows whose prediction equals the label."""
    return float(df.agg(F.avg((F.col(label) == F.col(pred)).cast("double"))).first()[0])


def regression_metrics(df: DataFrame, label: str = "label", pred: str = "prediction") -> DataFrame:
    """rows, RMSE and R² (1 - residual / total sum of squares about the label mean), one pass."""
    y, p = F.col(label).cast("double"), F.col(pred).cast("double")
    agg = df.where(y.isNotNull() & p.isNotNull()).agg(
        F.count(F.lit(1)).alias("rows"), F.sum((y - p) * (y - p)).alias("sse"),
        F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("rows")
    return agg.select("rows", F.sqrt(F.col("sse") / F.col("rows")).alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), sst)).alias("r2"))


def roc_auc(df: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """Exact area under the ROC curve; ties count one half; None when a class is absent."""
    counts = df.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("long")).alias("pos")).first()
    if not counts.n or not counts.pos or counts.pos == counts.n:
        return None
    return float(BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label,
                                               metricName="areaUnderROC", numBins=0).evaluate(
        df.select(F.col(score).cast("double").alias(score), F.col(label).cast("double").alias(label))))


def cluster_quality(df: DataFrame, features: str, cluster: str, distance: str | None = None) -> dict:
    """Silhouette on squared Euclidean distance and, given a distance column, its sum (SSE)."""
    out = {"silhouette": float(ClusteringEvaluator(featuresCol=features, predictionCol=cluster,
                                                   distanceMeasure="squaredEuclidean").evaluate(df))}
    if distance:
        out["sse"] = float(df.agg(F.sum(distance)).first()[0])
    return out


def probability_score(col: str | Column, scale: float = 1000.0, positive: int = 1) -> Column:
    """The positive-class probability of an MLlib probability vector, times ``scale``, unrounded."""
    c = F.col(col) if isinstance(col, str) else col
    return F.get(vector_to_array(c), positive) * F.lit(scale)
