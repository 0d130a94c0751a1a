"""Search indexes as tables: bulk load files, index sinks and index scans.

Offline an index is a folder of JSON Lines documents ``{"_id", "_source"}``.
With the search store's Spark connector on the classpath pass its format name
and options; the document id column is then handed to it as the mapping id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewright.sources.documents import JSON_TIMESTAMPS


def index_sink(df: DataFrame, target: str, id_col: str, fmt: str = "json", mode: str = "overwrite",
               options: dict[str, str] | None = None) -> None:
    """Write every row as a document with id ``id_col``, replacing the index by default."""
    if fmt == "json":
        docs = df.select(F.col(id_col).cast("string").alias("_id"), F.struct(*df.columns).alias("_source"))
        docs.write.options(**JSON_TIMESTAMPS, **(options or {})).mode(mode).json(target)
    else:
        df.write.format(fmt).options(**{"es.mapping.id": id_col, **(options or {})}).mode(mode).save(target)


def index_scan(spark: SparkSession, target: str, schema: T.StructType | str, fmt: str = "json",
               options: dict[str, str] | None = None) -> DataFrame:
    """Read an index back as a table with the declared columns (missing fields are NULL)."""
    if fmt == "json":
        source = schema if isinstance(schema, T.StructType) else spark.createDataFrame([], schema).schema
        wrapped = T.StructType([T.StructField("_id", T.StringType()), T.StructField("_source", source)])
        docs = spark.read.schema(wrapped).options(**JSON_TIMESTAMPS, **(options or {})).json(target)
        return docs.select("_source.*")
    return spark.read.format(fmt).schema(schema).options(**(options or {})).load(target)


def write_bulk_file(lines: DataFrame, target: str, mode: str = "overwrite") -> None:
    """Write a one-column ``value`` frame as newline-delimited text."""
    lines.select("value").write.mode(mode).text(target)
