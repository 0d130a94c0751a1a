"""Document and search-index exports: staff documents and crash reports with geo points."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import geo_point
from tablewright.operators.relational import drop_nulls
from tablewright.sources.documents import document_scan, document_sink, to_documents
from tablewright.sources.search_index import index_scan, index_sink
from tablewright.storage import read_table, run_dir

log = logging.getLogger(__name__)

STAFF_SCHEMA = "staff_id bigint, snapshot string, name_surname string, section string"
CRASH_INDEX_SCHEMA = ("collision_id bigint, crash_time timestamp, borough string, zip_code string, "
                      "location struct<lat:double,lon:double>, on_street_name string, "
                      "cross_street_name string, persons_injured int, persons_killed int")


def current_staff(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "staff_snapshots").where(F.col("snapshot") == "current") \
        .select("staff_id", "snapshot", "name_surname", "section")


def staff_document_export(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Append one JSON document per current staff row to the collection ``target``."""
    rows = current_staff(spark, tables)
    document_sink(rows, target or f"{run_dir(spark, 'staff_documents')}/collection")
    return to_documents(rows, "staff_id").select("staff_id", "doc")


def staff_document_readback(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Export the current staff rows as documents, then read them back with the declared schema."""
    target = target or f"{run_dir(spark, 'staff_documents')}/collection"
    document_sink(current_staff(spark, tables), target)
    return document_scan(spark, target, STAFF_SCHEMA)


def crash_geo_index_load(spark: SparkSession, tables: str, target: str | None = None,
                         fmt: str = "json") -> DataFrame:
    """Drop reports with any NULL, pack coordinates into ``location``, overwrite the index.

    The counts before and after dropping are observed during the index write
    (no extra pass) and written as a one-line report beside the index.
    """
    base = run_dir(spark, "crash_geo_index")
    target = target or f"{base}/index"
    kept, before, after = drop_nulls(read_table(spark, tables, "crash_reports"), name="crash_reports")
    docs = geo_point(kept)
    index_sink(docs, target, "collision_id", fmt=fmt)
    counts = {"rows_before": before.get["rows"], "rows_after": after.get["rows"]}
    log.info("crash reports indexed: %s", counts)
    spark.createDataFrame([(json.dumps(counts),)], "value string").write.text(f"{base}/report")
    return docs


def search_index_read(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Load the crash index (as ``crash_geo_index_load`` does), then read it back as a table."""
    target = target or f"{run_dir(spark, 'crash_geo_index')}/index"
    crash_geo_index_load(spark, tables, target)
    return index_scan(spark, target, CRASH_INDEX_SCHEMA)


STAFF_DOCUMENT_READBACK_SQL = """
SELECT staff_id, snapshot, name_surname, section FROM staff_snapshots WHERE snapshot = 'current'
"""

CRASH_GEO_INDEX_LOAD_SQL = """
SELECT collision_id, crash_time, borough, zip_code,
       struct_pack(lat := latitude, lon := longitude) AS location,
       on_street_name, cross_street_name, persons_injured, persons_killed
FROM crash_reports
WHERE collision_id IS NOT NULL AND crash_time IS NOT NULL AND borough IS NOT NULL
  AND zip_code IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL
  AND on_street_name IS NOT NULL AND cross_street_name IS NOT NULL
  AND persons_injured IS NOT NULL AND persons_killed IS NOT NULL
"""
