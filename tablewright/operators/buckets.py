"""Tables kept in buckets of their key, of which a change rewrites only those it touches.

A table is a catalog view over one folder per bucket. A new version writes the touched buckets to new
folders; replacing the view, in one catalog statement, is what publishes them. Readers see the old version or the new one,
and a run that fails before that statement leaves the table as it was.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.storage import stored

BUCKET = "_bucket"


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _write(rows: DataFrame, key: str, root: str, buckets: int) -> dict[int, str]:
    """Write rows to a new version below ``root``; the folder of each bucket that has any."""
    version = f"v-{uuid.uuid4().hex}"
    dealt = rows.withColumn(BUCKET, bucket_of(key, buckets))
    dealt.repartition(BUCKET).write.partitionBy(BUCKET).parquet(f"{root}/{version}")
    filled = rows.sparkSession.read.parquet(f"{root}/{version}").select(BUCKET).distinct().collect() if rows.take(1) else []
    return {r[BUCKET]: f"{version}/{BUCKET}={r[BUCKET]}" for r in filled}


def _publish(spark: SparkSession, table: str, schema: DataFrame, root: str, folders: dict[int, str], buckets: int) -> DataFrame:
    """Point the view at one folder per bucket. Its properties say where they are."""
    columns = ", ".join(f"`{c}`" for c in schema.columns)
    if folders:
        source = f"parquet.`{root}/{{{','.join(folders[b] for b in sorted(folders))}}}`"
    else:
        nothing = ", ".join(f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.schema.fields)
        source = f"(SELECT {nothing}) WHERE false"
    places = ",".join(f"{b}:{folders[b]}" for b in sorted(folders))
    spark.sql(f"CREATE OR REPLACE VIEW {table} TBLPROPERTIES ('buckets'='{buckets}', 'root'='{root}', 'places'='{places}') "
              f"AS SELECT {columns} FROM {source}")
    return spark.table(table)


def create_bucketed(spark: SparkSession, rows: DataFrame, key: str, table: str, root: str, buckets: int = 64) -> DataFrame:
    """Create ``table`` with the given rows, in ``buckets`` buckets of ``key`` below ``root``."""
    return _publish(spark, table, rows, root, _write(rows, key, root, buckets), buckets)


def bucket_folders(spark: SparkSession, table: str) -> tuple[str, dict[int, str], int]:
    """Where a table's buckets are: the root, the folder of each filled bucket and the number of buckets."""
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
    places = dict(re.findall(r"(\d+):([^,]+)", found["places"]))
    return found["root"], {int(b): folder for b, folder in places.items()}, int(found["buckets"])


def change_bucketed(spark: SparkSession, table: str, changes: DataFrame, key: str, values: Sequence[str]) -> DataFrame:
    """Apply ``changes`` (key, change, values) to a table with one row per key; rewrite only the buckets they alter.

    ``change`` is insert, update or delete. An update that alters nothing counts as no change, so
    a repeated run rewrites nothing.
    """
    root, folders, buckets = bucket_folders(spark, table)
    target = spark.table(table)
    old = target.select(key, F.struct(*values).alias("_old"))
    gone = F.col("change") == "delete"
    altered = stored(changes.join(old, key, "left").where(
        F.when(gone, F.col("_old").isNotNull()).otherwise(F.col("_old").isNull() | ~F.struct(*values).eqNullSafe(F.col("_old"))))
        .select(key, "change", *values), "bucket_changes")
    touched = {r[0] for r in altered.select(bucket_of(key, buckets)).distinct().collect()}  # at most one row per bucket
    if not touched:
        return target
    own = [f"{root}/{folders[b]}" for b in sorted(touched) if b in folders]
    kept = spark.read.schema(target.schema).parquet(*own).join(altered.select(key), key, "left_anti") if own else target.limit(0)
    rows = kept.select(key, *values).unionByName(altered.where(~gone).select(key, *values))
    new = _write(rows, key, root, buckets)
    return _publish(spark, table, target, root, {b: f for b, f in folders.items() if b not in touched} | new, buckets)
