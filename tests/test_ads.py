import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.models.features import Standardizer
from tablewright.models.kernel import fit_fourier_svr
from tablewright.models.scoring import LinearFormula, score_external_model
from tablewright.operators.parse import validate_requests
from tablewright.plans import ads
from compare import assert_same, duck


@pytest.mark.parametrize("job,sql", [
    (ads.ad_request_validation, ads.AD_REQUEST_VALIDATION_SQL),
    (ads.ad_external_model_scoring, ads.AD_EXTERNAL_MODEL_SCORING_SQL),
    (ads.ad_standardize, ads.AD_STANDARDIZE_SQL),
])
def test_ads_reports_match_sql(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_rejects_written(spark, sf001, scratch):
    out = ads.ad_request_validation(spark, sf001, rejects=f"{scratch}/rej")
    rej = spark.read.parquet(f"{scratch}/rej")
    assert rej.count() == out.where("status = 'rejected'").count() > 0


def test_validation_odd_bodies(spark):
    # made-up request bodies, one per rule
    rows = [(1, '{"TV": 61.5, "Radio": 8, "Newspaper": 0.25}'),
            (2, '{"TV": "12.5", "Radio": 1, "Newspaper": 2}'),
            (3, '{"TV": 1.0, "Radio": 2.0, "Newspaper": 3.0'), (4, None),
            (5, '{"TV": null, "Radio": 1, "Newspaper": 2}'), (6, '{"TV": "abc", "Radio": 1, "Newspaper": 2}'),
            (7, '{"tv": 1, "Radio": 1, "Newspaper": 2}'), (8, '{"Radio": 1, "Newspaper": 2}'),
            (9, '{"TV": 1, "Radio": 1, "Newspaper": 2, "Extra": "x"}'), (10, '{"TV": true, "Radio": 1, "Newspaper": 2}'),
            (11, '{"TV": 1, "Radio": 1, "Newspaper": 2} more'), (12, '{"TV": 1, "Radio": 1, "Newspaper": 2}{}'),
            (13, "{'TV': 1, 'Radio': 1, 'Newspaper': 2}"), (14, '\n{"TV": 1, "Radio": 1,\n "Newspaper": 2}\n')]
    df = spark.createDataFrame(rows, "request_id long, body string")
    got = {r.request_id: (r.status, r.tv) for r in validate_requests(df).collect()}
    assert {k for k, v in got.items() if v[0] == "valid"} == {1, 2, 9, 14}
    assert got[2][1] == 12.5 and got[3] == ("rejected", None)


def test_external_model_truncation_is_opt_in(spark):
    df = spark.createDataFrame([(1, 1.0, 2.0, 3.0)], "id long, tv double, radio double, newspaper double")
    m = LinearFormula(0.5, [1.0, 0.0, 0.0])
    assert score_external_model(df, m, ["tv", "radio", "newspaper"]).first().prediction == 1.5
    assert score_external_model(df, m, ["tv", "radio", "newspaper"], truncate=True).first().prediction == 1


def test_forest_laws(spark, sf001):
    r = ads.ad_forest_regression(spark, sf001, trees=50).first()
    labelled = ads.labelled_requests(spark, sf001).count()
    assert r.train_rows + r.test_rows == labelled
    assert r.r2 > 0.8


def test_roundtrip_and_saved_model_scoring(spark, sf001, scratch):
    rt = ads.ad_model_roundtrip(spark, sf001, path=f"{scratch}/m", trees=20)
    assert rt.where("prediction_before <> prediction_after").count() == 0
    assert rt.count() == ads.valid_requests(spark, sf001).count()
    scored = ads.ad_request_scoring(spark, sf001, model_path=f"{scratch}/m", rejects=f"{scratch}/r")
    joined = scored.join(rt, "request_id")
    assert joined.count() == rt.count()
    assert joined.where("prediction <> prediction_after").count() == 0


def test_kernel_regression_beats_tv_line(spark, sf001):
    pred = ads.ad_kernel_regression(spark, sf001).toPandas()
    train, test = ads.labelled_requests(spark, sf001).randomSplit([0.8, 0.2], seed=42)
    tr = train.select("tv", "units_sold").toPandas()
    slope, intercept = np.polyfit(tr.tv, tr.units_sold, 1)
    te = test.select("request_id", "tv").toPandas().merge(pred, on="request_id")
    line_rmse = np.sqrt(np.mean((te.units_sold - (slope * te.tv + intercept)) ** 2))
    rmse = np.sqrt(np.mean((pred.units_sold - pred.prediction) ** 2))
    assert len(pred) == len(te)
    assert rmse < line_rmse


def test_saved_scaler_restores_the_values(spark, sf001, scratch):
    z = ads.ad_standardize(spark, sf001, fitted=f"{scratch}/fitted")
    scaler = Standardizer.load(spark, f"{scratch}/fitted")
    back = z.select("request_id", scaler.inverse("z_tv", "tv").alias("b")).join(ads.valid_requests(spark, sf001), "request_id")
    assert back.where("abs(b - tv) > 1e-9 * (1 + abs(tv))").count() == 0 < back.count()


def test_constant_column_is_centred(spark):
    rows = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    assert [r.z_x for r in Standardizer.fit(rows, ["x"]).transform(rows).collect()] == [0.0, 0.0]


def test_kernel_fit_lowers_the_loss(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 2))
    y = np.sin(2 * x[:, 0]) + rng.standard_t(1.5, size=400) * 0.2
    rows = spark.createDataFrame([(*map(float, a), float(b)) for a, b in zip(x, y)], "a double, b double, y double")
    ridge = fit_fourier_svr(rows, ["a", "b"], "y", gamma=0.5, components=40, tolerance=1.0)
    fitted = fit_fourier_svr(rows, ["a", "b"], "y", gamma=0.5, components=40)
    assert fitted.loss < ridge.loss
