"""Advertising jobs over ``ad_requests``: request validation, standardisation,
sales regressors, model save/load and request scoring.

A request is valid when its JSON body holds numeric ``TV``, ``Radio`` and
``Newspaper`` budgets; labelled requests also carry the observed ``units_sold``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.features import Standardizer
from tablewright.models.kernel import fit_fourier_svr, predict_fourier_svr
from tablewright.models.metrics import regression_metrics
from tablewright.models.scoring import (LinearFormula, load_model, save_model,
                                        score_external_model, score_with_saved_model)
from tablewright.operators.parse import validate_requests
from tablewright.storage import read_table, run_dir

BUDGETS = ["tv", "radio", "newspaper"]

# The fixed linear model used as the caller-supplied example:
# prediction = 4.0 + 0.045 tv + 0.18 radio + 0.002 newspaper.
EXAMPLE_LINEAR_MODEL = LinearFormula(4.0, [0.045, 0.18, 0.002])


def checked_requests(spark: SparkSession, tables: str) -> DataFrame:
    return validate_requests(read_table(spark, tables, "ad_requests"))


def valid_requests(spark: SparkSession, tables: str) -> DataFrame:
    return checked_requests(spark, tables).where(F.col("status") == "valid")


def labelled_requests(spark: SparkSession, tables: str) -> DataFrame:
    return valid_requests(spark, tables).where(F.col("units_sold").isNotNull())


def forest_pipeline(trees: int = 200, seed: int = 42, max_depth: int = 5) -> Pipeline:
    """Budgets to a random forest of ``trees`` trees, each tree using all three features."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=BUDGETS, outputCol="features"),
        RandomForestRegressor(featuresCol="features", labelCol="units_sold", numTrees=trees,
                              featureSubsetStrategy="all", maxDepth=max_depth, seed=seed,
                              cacheNodeIds=True, maxMemoryInMB=1024)])


def fit_forest(spark: SparkSession, tables: str, trees: int = 200) -> tuple[PipelineModel, DataFrame, DataFrame]:
    """The forest fitted on 67% of the labelled valid requests (seed 42), and both parts of the split."""
    labelled = labelled_requests(spark, tables).select("request_id", *BUDGETS, "units_sold")
    train, test = (part.persist() for part in labelled.randomSplit([0.67, 0.33], seed=42))
    return forest_pipeline(trees).fit(train), train, test


# --------------------------------------------------------------- table jobs

def ad_request_validation(spark: SparkSession, tables: str, rejects: str | None = None) -> DataFrame:
    """Every request with its status and typed budgets; rejected requests are also
    written to a reject folder (a new one under the checkpoint root unless given)."""
    checked = checked_requests(spark, tables)
    target = rejects or f"{run_dir(spark, 'ad_request_validation')}/rejects"
    checked.where(F.col("status") == "rejected").select("request_id", "received_at", "body") \
        .write.mode("errorifexists").parquet(target)
    return checked.select("request_id", "status", *BUDGETS)


def ad_standardize(spark: SparkSession, tables: str, fitted: str | None = None) -> DataFrame:
    """z-scores of budgets and sales over the labelled valid requests (population form).

    The means and deviations are written to ``fitted`` (a new folder unless given), from
    where ``Standardizer.load`` reads them to map predictions back.
    """
    rows = labelled_requests(spark, tables)
    scaler = Standardizer.fit(rows, BUDGETS + ["units_sold"])
    scaler.save(spark, fitted or f"{run_dir(spark, 'ad_standardize')}/fitted")
    return scaler.transform(rows, names={"tv": "z_tv", "radio": "z_radio",
                                         "newspaper": "z_newspaper", "units_sold": "z_units"}).select(
        "request_id", "z_tv", "z_radio", "z_newspaper", "z_units")


def ad_forest_regression(spark: SparkSession, tables: str, trees: int = 200) -> DataFrame:
    """Held-out RMSE and R² of the forest on a 67/33 split (seed 42)."""
    model, train, test = fit_forest(spark, tables, trees)
    scores = regression_metrics(model.transform(test), "units_sold").withColumnRenamed("rows", "test_rows")
    return scores.select(F.lit(train.count()).alias("train_rows"), "test_rows", "rmse", "r2")


def ad_model_roundtrip(spark: SparkSession, tables: str, path: str | None = None,
                       trees: int = 200) -> DataFrame:
    """Predictions of the fitted forest and of its saved-and-reloaded copy on every valid request."""
    model = fit_forest(spark, tables, trees)[0]
    target = save_model(model, path or f"{run_dir(spark, 'ad_model')}/model")
    loaded = load_model(target)
    valid = valid_requests(spark, tables).select("request_id", *BUDGETS)
    before = model.transform(valid).withColumnRenamed("prediction", "prediction_before").drop("features")
    both = loaded.transform(before).withColumnRenamed("prediction", "prediction_after")
    return both.select("request_id", "prediction_before", "prediction_after")


def ad_request_scoring(spark: SparkSession, tables: str, model_path: str | None = None,
                       rejects: str | None = None, trees: int = 200) -> DataFrame:
    """Score every valid request (labelled or not) with a saved pipeline, loaded once.

    Without ``model_path`` the forest is fitted and saved first. Rejected requests go to
    the reject folder.
    """
    if model_path is None:
        model_path = save_model(fit_forest(spark, tables, trees)[0], f"{run_dir(spark, 'ad_model')}/model")
    checked = checked_requests(spark, tables)
    target = rejects or f"{run_dir(spark, 'ad_request_scoring')}/rejects"
    checked.where(F.col("status") == "rejected").select("request_id", "received_at", "body") \
        .write.mode("errorifexists").parquet(target)
    valid = checked.where(F.col("status") == "valid").select("request_id", *BUDGETS)
    return score_with_saved_model(valid, model_path).select("request_id", "prediction")


def ad_external_model_scoring(spark: SparkSession, tables: str, model=EXAMPLE_LINEAR_MODEL,
                              truncate: bool = False) -> DataFrame:
    """Score valid requests with a caller's model object; features in the order tv, radio, newspaper."""
    valid = valid_requests(spark, tables).select("request_id", *BUDGETS)
    out = score_external_model(valid, model, BUDGETS, truncate=truncate)
    return out.select("request_id", F.col("prediction").cast("double"))


def ad_kernel_regression(spark: SparkSession, tables: str, components: int = 200) -> DataFrame:
    """RBF epsilon-insensitive regression (C = 1, epsilon = 0.1, gamma = 1/3) on standardised
    budgets and sales; the scalers are fitted on the training rows once and the test
    predictions are mapped back to units sold."""
    train, test = labelled_requests(spark, tables).randomSplit([0.8, 0.2], seed=42)
    cols = BUDGETS + ["units_sold"]
    scaler = Standardizer.fit(train, cols)
    z_train = scaler.transform(train, prefix="z_").persist()
    model = fit_fourier_svr(z_train, [f"z_{c}" for c in BUDGETS], "z_units_sold", gamma=1.0 / 3,
                            c=1.0, epsilon=0.1, components=components)
    z_train.unpersist()
    scored = predict_fourier_svr(scaler.transform(test, prefix="z_"), model, out="z_prediction")
    return scored.select("request_id", "units_sold",
                         scaler.inverse("z_prediction", "units_sold").alias("prediction"))


# ------------------------------------------------ the same results in DuckDB SQL, for tests

_BODY = r"""
WITH b AS (
  SELECT request_id, units_sold, TRY_CAST(body AS JSON) AS j,
         json_valid(body) AND json_type(TRY_CAST(body AS JSON)) = 'OBJECT' AS obj
  FROM ad_requests
), f AS (
  SELECT request_id, units_sold, obj,
    CASE WHEN obj AND json_type(j, '$.TV') IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR','HUGEINT')
         THEN json_extract_string(j, '$.TV') END AS tv_s,
    CASE WHEN obj AND json_type(j, '$.Radio') IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR','HUGEINT')
         THEN json_extract_string(j, '$.Radio') END AS radio_s,
    CASE WHEN obj AND json_type(j, '$.Newspaper') IN ('DOUBLE','BIGINT','UBIGINT','VARCHAR','HUGEINT')
         THEN json_extract_string(j, '$.Newspaper') END AS news_s
  FROM b
), v AS (
  SELECT request_id, units_sold,
    coalesce(regexp_full_match(tv_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
    AND coalesce(regexp_full_match(radio_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
    AND coalesce(regexp_full_match(news_s, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)
      AS ok,
    tv_s, radio_s, news_s
  FROM f
)
"""

AD_REQUEST_VALIDATION_SQL = _BODY + """
SELECT request_id, CASE WHEN ok THEN 'valid' ELSE 'rejected' END AS status,
       CASE WHEN ok THEN CAST(tv_s AS DOUBLE) END AS tv,
       CASE WHEN ok THEN CAST(radio_s AS DOUBLE) END AS radio,
       CASE WHEN ok THEN CAST(news_s AS DOUBLE) END AS newspaper
FROM v
"""

AD_EXTERNAL_MODEL_SCORING_SQL = _BODY + """
SELECT request_id,
       4.0 + 0.045 * CAST(tv_s AS DOUBLE) + 0.18 * CAST(radio_s AS DOUBLE)
           + 0.002 * CAST(news_s AS DOUBLE) AS prediction
FROM v WHERE ok
"""

AD_STANDARDIZE_SQL = _BODY + """
, l AS (
  SELECT request_id, CAST(tv_s AS DOUBLE) AS tv, CAST(radio_s AS DOUBLE) AS radio,
         CAST(news_s AS DOUBLE) AS newspaper, units_sold
  FROM v WHERE ok AND units_sold IS NOT NULL
)
SELECT request_id,
  (tv - AVG(tv) OVER ()) / STDDEV_POP(tv) OVER () AS z_tv,
  (radio - AVG(radio) OVER ()) / STDDEV_POP(radio) OVER () AS z_radio,
  (newspaper - AVG(newspaper) OVER ()) / STDDEV_POP(newspaper) OVER () AS z_newspaper,
  (units_sold - AVG(units_sold) OVER ()) / STDDEV_POP(units_sold) OVER () AS z_units
FROM l
"""
