"""Structured Streaming jobs: typed feeds, windowed counts, routing and file sinks.

Every job runs with a checkpoint, so a stopped query restarts after its last
committed micro-batch; file sinks keep a commit log, so a restart neither
loses nor repeats a record. The same transforms serve batch DataFrames.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.parse import feed_records


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within the block, folders and files are listed by one task a core.

    Spark otherwise starts a task for every path, and each reports to the driver, which adds up
    when many small files arrive.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    previous = spark.conf.get(name)
    spark.conf.set(name, str(spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(name, previous)


# ------------------------------------------------------------------ sources

def stream_table(spark: SparkSession, folder: str, name: str, schema: T.StructType | None = None,
                 fmt: str = "parquet", max_files_per_trigger: int = 1000) -> DataFrame:
    """Read the table ``<folder>/<name>.<fmt>``, one file or a folder of part files, as a stream.

    Files are taken in the order in which they were written, at most
    ``max_files_per_trigger`` in one micro-batch, so a backlog of any size is worked
    off in bounded steps. Without ``schema`` the schema is taken from the table (streams
    need a fixed one).
    """
    path = f"{folder.rstrip('/')}/{name}.{fmt}"
    schema = schema or spark.read.format(fmt).load(path).schema
    # As a pattern the path may name a file as well as a folder.
    pattern = f"{path[:-1]}[{path[-1]}]"
    return (spark.readStream.format(fmt).schema(schema)
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(pattern))


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New text files of a folder as a stream of ``value`` lines."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def stream_topic_source(spark: SparkSession, options: Mapping[str, str], topic: str) -> DataFrame:
    """Subscribe to a message topic (Kafka connector) and decode key and value as text."""
    raw = spark.readStream.format("kafka").options(**options).option("subscribe", topic).load()
    return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
                      "topic", "partition", "offset", "timestamp")


# --------------------------------------------------------------- transforms

def parsed_feed(lines: DataFrame) -> DataFrame:
    """Valid typed feed records of a batch or streaming frame of ``(line_id, value)``."""
    good, _ = feed_records(lines)
    return good


def windowed_counts(df: DataFrame, time_col: str | Column, key: str, size: str,
                    watermark: str, out: str = "count") -> DataFrame:
    """Counts per key in tumbling windows of ``size`` starting at multiples of ``size``
    from the epoch; windows close when the watermark (largest time minus
    ``watermark``) passes their end."""
    if isinstance(time_col, str):
        timed, tcol = df, time_col
    else:
        timed, tcol = df.withColumn("_arrival", time_col), "_arrival"
    agg = (timed.withWatermark(tcol, watermark)
           .groupBy(F.window(tcol, size), key).agg(F.count(F.lit(1)).alias(out)))
    return agg.select(F.col("window.start").alias("window_start"),
                      F.col("window.end").alias("window_end"), key, out)


def window_count_parts(df: DataFrame, time_col: str, key: str, size: str, out: str = "count",
                       kept: str = "1 hour") -> DataFrame:
    """Counts per key and tumbling event-time window of what arrived in one micro-batch.

    Files of a backlog may come in any order, so a watermark on event time would drop the
    rows of a file that is read late. Here only the arrival time is watermarked: a part is written
    once ``kept`` has passed since its micro-batch, and no row is ever too late. ``added_windows``
    adds the parts up.
    """
    arrived = df.withColumn("_arrival", F.current_timestamp()).withWatermark("_arrival", kept)
    parts = arrived.groupBy("_arrival", F.window(time_col, size), key).agg(
        F.count(F.lit(1)).alias(out), F.max(time_col).alias("latest"))
    return parts.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), key, out, "latest")


def route_messages(df: DataFrame, routes: Mapping[str, str] | None = None,
                   dead_letter: str | None = None) -> DataFrame:
    """Send ``payload,label`` messages to a topic chosen by the exact label.

    The value is decoded as UTF-8 and split on commas: the first field is the
    payload and the second the label; later fields and the key are dropped.
    NULL values, values without a comma and unknown labels are not sent,
    unless ``dead_letter`` names a topic for them.
    """
    routes = dict(routes or {"outlier": "outlier", "normal": "normal"})
    text = F.col("value").cast("string")
    parts = F.split(text, ",", -1)
    payload, label = F.get(parts, 0), F.get(parts, 1)
    topic = None
    for lab, target in routes.items():
        topic = (F.when(label == F.lit(lab), F.lit(target)) if topic is None
                 else topic.when(label == F.lit(lab), F.lit(target)))
    if dead_letter:
        topic = topic.otherwise(F.lit(dead_letter))
    routed = df.withColumn("topic", F.when(text.isNotNull() & (F.size(parts) >= 2), topic)
                           .otherwise(F.lit(dead_letter) if dead_letter else F.lit(None)))
    value = F.when(F.size(parts) >= 2, F.concat(payload, F.lit(","), label)).otherwise(text)
    return routed.where(F.col("topic").isNotNull()).select(
        "topic", value.alias("value"), "partition", "offset", "timestamp")


# -------------------------------------------------------------------- sinks

def run_to_files(df: DataFrame, target: str, checkpoint: str, fmt: str = "parquet",
                 mode: str = "append", partition_by: list[str] | None = None,
                 available_now: bool = True, processing_time: str | None = None,
                 state_partitions: int | None = None) -> StreamingQuery:
    """Write a stream to files with a checkpoint.

    With ``available_now`` the query consumes what is there and stops; otherwise
    it runs with the given processing-time trigger until stopped. Stateful
    operators get ``state_partitions`` state stores (default: the cluster's
    parallelism); the number is fixed in the checkpoint when the query first
    starts, and a restart keeps it.
    """
    spark = df.sparkSession
    w = df.writeStream.format(fmt).option("checkpointLocation", checkpoint).outputMode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=processing_time or "1 second")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions",
                   str(state_partitions or spark.sparkContext.defaultParallelism))
    with few_listing_tasks(spark):
        try:
            q = w.start(target)
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)
        if available_now:
            q.awaitTermination()
    return q


def topic_sink(df: DataFrame, options: Mapping[str, str], checkpoint: str) -> StreamingQuery:
    """Publish ``topic``/``value`` rows to the message log; one write per micro-batch
    serves every topic, because each row names its own."""
    return (df.select("topic", F.col("value").cast("string").alias("value"))
            .writeStream.format("kafka").options(**options)
            .option("checkpointLocation", checkpoint).start())


def added_windows(spark: SparkSession, target: str, checkpoint: str, key: str, out: str,
                  watermark: str | None = None) -> DataFrame:
    """Whole window counts from the parts a stream has written and those still in its state store.

    With ``watermark``, only the windows that have closed: those that end at least that long before the
    latest event seen. Without it the input has ended, and all windows are closed. Nothing is written, so a
    restart that reads more input changes the counts only by what it read.
    """
    written = spark.read.parquet(target)
    state = spark.read.format("statestore").load(checkpoint)
    count, latest = (f.name for f in state.schema["value"].dataType.fields)
    waiting = state.select(F.col("key.window.start").alias("window_start"), F.col("key.window.end").alias("window_end"),
                           F.col(f"key.{key}").alias(key), F.col("value").getField(count).alias(out),
                           F.col("value").getField(latest).alias("latest"))
    parts = written.unionByName(waiting)
    if watermark:
        seen = parts.agg(F.max("latest").alias("seen"))  # one row
        parts = parts.join(F.broadcast(seen), F.col("window_end") <= F.col("seen") - F.expr(f"INTERVAL {watermark}"))
    return parts.groupBy("window_start", "window_end", key).agg(F.sum(out).alias(out))


def closed_and_open_windows(spark: SparkSession, target: str, checkpoint: str,
                            key: str, out: str, fmt: str = "parquet") -> DataFrame:
    """All windows once the input has ended: the closed windows the stream wrote, plus
    the windows still open in the checkpoint's state store.

    Nothing is written for the open windows, so a later restart that feeds more
    input still closes them itself, without double counts.
    """
    closed = spark.read.format(fmt).load(target)
    state = spark.read.format("statestore").load(checkpoint)
    buffer = state.schema["value"].dataType.fields[0].name
    still_open = state.select(F.col("key.window.start").alias("window_start"),
                              F.col("key.window.end").alias("window_end"),
                              F.col(f"key.{key}").alias(key), F.col("value").getField(buffer).alias(out))
    return closed.unionByName(still_open)
