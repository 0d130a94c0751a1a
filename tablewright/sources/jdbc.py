"""Database tables over JDBC: parallel range reads, truncate-and-reload, staged synchronisation.

Connection settings (URL, user, password, driver) are always the caller's.
A Spark JDBC write commits per partition, so changes that must appear
together are first staged in the database by parallel writes and then
published by one transaction.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_scan(spark: SparkSession, url: str, table: str | None = None, query: str | None = None,
              properties: Mapping[str, str] | None = None, partition_column: str | None = None,
              lower: int | None = None, upper: int | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a table or query result; with ``partition_column`` it is read as
    ``partitions`` parallel slices of that column's range [lower, upper].

    Every row is read exactly once whatever the slicing: the first and last
    slices are open-ended. Filters applied to the result are pushed into the
    database's WHERE clause.
    """
    reader = spark.read.format("jdbc").option("url", url).options(**(properties or {}))
    reader = reader.option("query", query) if query else reader.option("dbtable", table)
    if partition_column:
        if lower is None or upper is None:
            lower, upper = jdbc_bounds(spark, url, table, partition_column, properties)
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower)).option("upperBound", str(upper))
                  .option("numPartitions", str(partitions or spark.sparkContext.defaultParallelism)))
    return reader.load()


def jdbc_bounds(spark: SparkSession, url: str, table: str, column: str,
                properties: Mapping[str, str] | None = None) -> tuple[int, int]:
    """Smallest and largest value of ``column``, computed by the database."""
    row = (spark.read.format("jdbc").option("url", url).options(**(properties or {}))
           .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}").load().first())
    return int(row[0] or 0), int(row[1] or 0)


def jdbc_sink(df: DataFrame, url: str, table: str, mode: str = "overwrite", truncate: bool = True,
              column_types: str | None = None, properties: Mapping[str, str] | None = None) -> None:
    """Append to or replace a table; ``truncate`` keeps the table definition on overwrite,
    ``column_types`` sets the column types when the table is created."""
    w = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**(properties or {}))
    if mode == "overwrite":
        w = w.option("truncate", str(truncate).lower())
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.mode(mode).save()


def year_filter(col: str, year: int):
    """``col`` within one UTC calendar year, as a range the database can use an index for."""
    start = F.to_timestamp(F.lit(f"{year}-01-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    end = F.to_timestamp(F.lit(f"{year + 1}-01-01 00:00:00+00:00"), "yyyy-MM-dd HH:mm:ssXXX")
    return (F.col(col) >= start) & (F.col(col) < end)


def jdbc_staged_sync(spark: SparkSession, changes: DataFrame, url: str, target: str, key: str,
                     values: Sequence[str], properties: Mapping[str, str] | None = None,
                     stage_prefix: str | None = None) -> None:
    """Apply a change set (``snapshot_changes`` output) to a database table in one transaction.

    The insert, update and delete sets are written to staging tables by
    parallel Spark writes; one database transaction then deletes the changed
    keys and inserts the new rows, and rolls back if any statement fails, so
    the target shows either its old rows or the synchronised ones.
    """
    props = dict(properties or {})
    prefix = stage_prefix or f"{target}_stage"
    cols = [key, *values]
    staged = {}
    for change in ("insert", "update", "delete"):
        name = f"{prefix}_{change}"
        jdbc_sink(changes.where(F.col("change") == change).select(*cols), url, name, "overwrite",
                  truncate=True, properties=props)
        staged[change] = name
    column_list = ", ".join(cols)
    statements = [
        f"DELETE FROM {target} WHERE {key} IN (SELECT {key} FROM {staged['delete']})",
        f"DELETE FROM {target} WHERE {key} IN (SELECT {key} FROM {staged['update']})",
        f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staged['update']}",
        f"INSERT INTO {target} ({column_list}) SELECT {column_list} FROM {staged['insert']}",
    ]
    jvm = spark.sparkContext._jvm
    info = jvm.java.util.Properties()
    for k, v in props.items():
        if k in ("user", "password"):
            info.setProperty(k, v)
    if "driver" in props:
        jvm.java.lang.Class.forName(props["driver"])
    conn = jvm.java.sql.DriverManager.getConnection(url, info)
    try:
        conn.setAutoCommit(False)
        stmt = conn.createStatement()
        for sql in statements:
            stmt.executeUpdate(sql)
        conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()
