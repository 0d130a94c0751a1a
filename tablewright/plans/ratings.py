"""Film-rating recommendation over ``film_ratings``: non-negative matrix factorisation (ALS).

Ratings skew heavily toward a few users; ALS partitions users and items into
blocks and exchanges factor blocks, so a heavy user costs its own block work,
not a single task for the whole table. Lineage is cut with checkpoints in the
session's checkpoint folder.
"""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.recommendation import ALS
from pyspark.ml.tuning import ParamGridBuilder, TrainValidationSplit
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.recommend import recommend_unseen
from tablewright.storage import checkpoint_root, read_table


def als(rank: int = 14, iterations: int = 20, reg: float = 0.19, seed: int = 142, blocks: int = 10) -> ALS:
    return ALS(numUserBlocks=blocks, numItemBlocks=blocks, rank=rank, maxIter=iterations, regParam=reg, nonnegative=True, coldStartStrategy="drop",
               userCol="user_id", itemCol="movie_id", ratingCol="rating", seed=seed,
               checkpointInterval=5)


def rating_blocks(spark: SparkSession) -> int:
    """Blocks of users and of films: as many as the cluster runs tasks at a time, 10 at least."""
    return max(10, spark.sparkContext.defaultParallelism)


def _ratings(spark: SparkSession, tables: str) -> DataFrame:
    checkpoint_root(spark)
    return read_table(spark, tables, "film_ratings").select("user_id", "movie_id", "rating")


def rating_als_predictions(spark: SparkSession, tables: str) -> DataFrame:
    """Predictions for the 20% held-out ratings whose user and film occur in training."""
    train, test = _ratings(spark, tables).randomSplit([0.8, 0.2], seed=142)
    model = als(blocks=rating_blocks(spark)).fit(train)
    return model.transform(test).select("user_id", "movie_id", "rating",
                                        F.col("prediction").cast("double"))


def rating_als_holdout_tuning(spark: SparkSession, tables: str, grid=((14, 0.19),)) -> DataFrame:
    """Pick (rank, regularisation) on a 75/25 validation split of the training part;
    report the chosen model's RMSE on the test part (cold-start rows dropped)."""
    train, test = _ratings(spark, tables).randomSplit([0.8, 0.2], seed=142)
    est = als(blocks=rating_blocks(spark))
    builder = ParamGridBuilder()
    maps = [{est.rank: r, est.regParam: g} for r, g in grid]
    evaluator = RegressionEvaluator(metricName="rmse", labelCol="rating", predictionCol="prediction")
    tvs = TrainValidationSplit(estimator=est, estimatorParamMaps=maps or builder.build(),
                               evaluator=evaluator, trainRatio=0.75, seed=142)
    fitted = tvs.fit(train)
    scores = [float(m) for m in fitted.validationMetrics]
    best = min(range(len(maps)), key=lambda i: scores[i])
    test_rmse = evaluator.evaluate(fitted.bestModel.transform(test))
    rows = [(int(r), float(g), scores[i], i == best, float(test_rmse) if i == best else None)
            for i, (r, g) in enumerate(grid)]
    return spark.createDataFrame(rows, "rank int, reg_param double, validation_rmse double, "
                                       "chosen boolean, test_rmse double")


def film_recommendations(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """For every user, the ``k`` films never rated that a factorisation of all ratings predicts to be liked most."""
    ratings = _ratings(spark, tables)
    model = als(blocks=rating_blocks(spark)).fit(ratings)
    seen = ratings.select(F.col("user_id").alias("user"), F.col("movie_id").alias("item"))
    best = recommend_unseen(model.userFactors, model.itemFactors, seen, k)
    return best.select(F.col("user").alias("user_id"), "rank", F.col("item").alias("movie_id"), "prediction")
