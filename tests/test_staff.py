import os

import pytest
from pyspark.sql import functions as F

from tablewright.operators.buckets import bucket_folders, change_bucketed, create_bucketed


def test_only_altered_buckets_are_written(spark, scratch):
    rows = spark.range(500).select("id", (F.col("id") * 2).alias("v"))
    create_bucketed(spark, rows, "id", "bucket_case", f"{scratch}/b", 16)
    change = lambda *given: spark.createDataFrame(given, "id long, change string, v long")
    before = bucket_folders(spark, "bucket_case")[1]
    change_bucketed(spark, "bucket_case", change((7, "update", 14), (900, "delete", None)), "id", ["v"])
    assert bucket_folders(spark, "bucket_case")[1] == before and len(before) == 16
    change_bucketed(spark, "bucket_case", change((7, "update", None), (8, "update", 16)), "id", ["v"])
    after = bucket_folders(spark, "bucket_case")[1]
    assert sum(before[b] != after[b] for b in before) == 1
    with pytest.raises(Exception, match="boom"):
        bad = change((9, "update", 1)).withColumn("v", F.expr("CAST(raise_error('boom') AS BIGINT)"))
        change_bucketed(spark, "bucket_case", bad, "id", ["v"])
    assert bucket_folders(spark, "bucket_case")[1] == after
    change_bucketed(spark, "bucket_case", change((1, "delete", None), (1000, "insert", 5)), "id", ["v"])
    assert {tuple(r) for r in spark.table("bucket_case").collect()} == {(i, 2 * i) for i in range(500) if i not in (1, 7)} | {(7, None), (1000, 5)}
    everyone = spark.table("bucket_case").select("id", F.lit("delete").alias("change"), "v")
    assert change_bucketed(spark, "bucket_case", everyone, "id", ["v"]).count() == 0
