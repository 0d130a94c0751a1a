"""Catalog tables: create, overwrite and read named tables.

Tables created here are external (their files live at a location the caller
or the job chooses), so dropping one never deletes data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def schema_ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def catalog_create(spark: SparkSession, table: str, schema: T.StructType, location: str,
                   fmt: str = "parquet") -> None:
    """Create the namespace if missing, drop the table if present, create it empty.

    A new namespace is placed beside the table's location, so nothing is written
    to the session's default warehouse folder.
    """
    if "." in table:
        parent = location.rstrip("/").rsplit("/", 1)[0]
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {table.rsplit('.', 1)[0]} LOCATION '{parent}/namespace'")
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({schema_ddl(schema)}) USING {fmt} LOCATION '{location}'")


def catalog_overwrite(df: DataFrame, table: str) -> DataFrame:
    """Replace the table's contents with ``df`` (columns by name) and read it by name."""
    spark = df.sparkSession
    columns = spark.table(table).columns
    df.select(*columns).write.insertInto(table, overwrite=True)
    return spark.table(table)


def table_load(spark: SparkSession, df: DataFrame, table: str, schema: T.StructType,
               sort_by: Sequence[str], location: str, fmt: str = "parquet") -> DataFrame:
    """Create (or replace) a typed table and fill it with every row of ``df``, each file
    sorted by ``sort_by``; no row is merged or removed.

    Sorting within partitions needs no shuffle, so a key holding a large share
    of the rows does not land in one task.
    """
    catalog_create(spark, table, schema, location, fmt)
    typed = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.sortWithinPartitions(*sort_by).write.insertInto(table, overwrite=True)
    return spark.table(table)
