import numpy as np
import pytest

from tablewright.plans import ratings, tables
from compare import assert_same


def test_catalog_overwrite_twice(spark, sf001, scratch):
    tables.churn_catalog_overwrite(spark, sf001, table="crm_case.churn", location=f"{scratch}/a")
    again = tables.churn_catalog_overwrite(spark, sf001, table="crm_case.churn", location=f"{scratch}/b")
    assert_same(again, tables.CHURN_ACCOUNTS_SQL, sf001)


def test_sorted_table_load(spark, sf001, scratch):
    out = tables.retail_sorted_table_load(spark, sf001, table="retail_case.lines", location=f"{scratch}/t")
    assert_same(out, tables.RETAIL_LINES_SQL, sf001)
    import pyarrow.parquet as pq, glob
    for f in glob.glob(f"{scratch}/t/*.parquet"):
        t = pq.read_table(f).to_pandas()
        keys = list(zip(t.stock_code, t.invoice_date))
        assert keys == sorted(keys)


def test_delimited_export_roundtrip(spark, sf001, scratch):
    out = tables.retail_delimited_export(spark, sf001, target=f"{scratch}/x")
    assert_same(out, tables.RETAIL_DELIMITED_EXPORT_SQL, sf001)
    lines = spark.read.text(f"{scratch}/x").count()
    files = len(spark.read.text(f"{scratch}/x").inputFiles())
    assert lines == out.count() + files


def test_als_predictions_laws(spark, sf001):
    pred = ratings.rating_als_predictions(spark, sf001).toPandas()
    assert (pred.prediction >= 0).all()
    train, test = ratings._ratings(spark, sf001).randomSplit([0.8, 0.2], seed=142)
    mean = train.agg({"rating": "avg"}).first()[0]
    rmse = np.sqrt(np.mean((pred.rating - pred.prediction) ** 2))
    base = np.sqrt(np.mean((pred.rating - mean) ** 2))
    assert rmse < base


def test_als_tuning_shape(spark, sf001):
    rows = ratings.rating_als_holdout_tuning(spark, sf001, grid=((14, 0.19), (4, 0.5))).collect()
    assert len(rows) == 2 and sum(r.chosen for r in rows) == 1
    chosen = [r for r in rows if r.chosen][0]
    assert chosen.validation_rmse == min(r.validation_rmse for r in rows) and chosen.test_rmse > 0


def test_factor_blocks_follow_the_cluster(spark):
    from tablewright.plans import ratings
    assert ratings.rating_blocks(spark) == max(10, spark.sparkContext.defaultParallelism)
    assert ratings.als(blocks=64).getNumUserBlocks() == ratings.als(blocks=64).getNumItemBlocks() == 64
