"""Document collections: one JSON document per row.

Offline the collection is a folder of JSON Lines files; with a connector on
the classpath (for example ``fmt="mongodb"``) the same calls write to and read
from the store, with the connection options supplied by the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablewright.functions.columns import rows_to_json

JSON_TIMESTAMPS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def to_documents(df: DataFrame, id_col: str | None = None) -> DataFrame:
    """``(id_col, doc)`` rows: each row as one JSON object, NULLs written as null."""
    cols = [id_col] if id_col else []
    return df.select(*cols, rows_to_json(df.columns).alias("doc"))


def document_sink(df: DataFrame, target: str, fmt: str = "json", mode: str = "append",
                  options: dict[str, str] | None = None) -> None:
    """Append (or write with ``mode``) one document per row to a collection."""
    opts = {**JSON_TIMESTAMPS, "ignoreNullFields": "false", **(options or {})} if fmt == "json" else dict(options or {})
    df.write.format(fmt).options(**opts).mode(mode).save(target)


def document_scan(spark: SparkSession, target: str, schema: T.StructType | str, fmt: str = "json",
                  options: dict[str, str] | None = None, limit: int | None = None) -> DataFrame:
    """Read documents back with a declared schema (fields missing in a document are NULL)."""
    opts = {**JSON_TIMESTAMPS, **(options or {})} if fmt == "json" else dict(options or {})
    df = spark.read.format(fmt).schema(schema).options(**opts).load(target)
    return df.limit(limit) if limit is not None else df
