"""Stream jobs over ``feed_lines`` and ``topic_messages``, read as streams of their files.

Each job consumes what the folder holds (``availableNow``) with a checkpoint
under the session's checkpoint root, then returns a batch view of its sink.
Pointing ``checkpoint`` and ``target`` at an earlier run resumes that run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.models.outliers import ClusterOutliers, fit_cluster_outliers
from tablewright.operators.parse import MEASURES, parse_feed
from tablewright.plans.flowers import FEED_LINE_PARSE_SQL
from tablewright.storage import read_table, run_dir
from tablewright.streaming.jobs import (added_windows, closed_and_open_windows, few_listing_tasks, parsed_feed,
                                        route_messages, run_to_files, stream_table, window_count_parts, windowed_counts)


def _dirs(spark: SparkSession, job: str, target: str | None, checkpoint: str | None):
    base = run_dir(spark, job)
    return target or f"{base}/out", checkpoint or f"{base}/checkpoint"


def feed_species_window_counts(spark: SparkSession, tables: str, target: str | None = None,
                               checkpoint: str | None = None, files_per_batch: int = 1000, size: str = "7 seconds",
                               watermark: str | None = None) -> DataFrame:
    """Valid feed lines per species in tumbling event-time windows, whatever the order in which files are read.

    The input is taken to have ended, so all windows are closed. While it goes on, ``watermark`` ('15
    minutes') leaves out the windows that may still get lines.
    """
    target, checkpoint = _dirs(spark, "feed_species_window_counts", target, checkpoint)
    feed = parsed_feed(stream_table(spark, tables, "feed_lines", max_files_per_trigger=files_per_batch))
    run_to_files(window_count_parts(feed, "event_time", "species", size), target, checkpoint)
    return added_windows(spark, target, checkpoint, "species", "count", watermark)


def feed_processing_time_counts(spark: SparkSession, tables: str, target: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int = 1000, size: str = "7 seconds") -> DataFrame:
    """Feed lines per species in windows of arrival time (the micro-batch clock),
    ignoring the record's own timestamp."""
    target, checkpoint = _dirs(spark, "feed_processing_time_counts", target, checkpoint)
    feed = parsed_feed(stream_table(spark, tables, "feed_lines", max_files_per_trigger=files_per_batch))
    run_to_files(windowed_counts(feed, F.current_timestamp(), "species", size, "0 seconds"),
                 target, checkpoint)
    return closed_and_open_windows(spark, target, checkpoint, "species", "count")


def feed_stream_file_sink(spark: SparkSession, tables: str, target: str | None = None,
                          checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Parsed feed records written continuously to a file folder; returns its contents."""
    target, checkpoint = _dirs(spark, "feed_stream_file_sink", target, checkpoint)
    run_to_files(parsed_feed(stream_table(spark, tables, "feed_lines", max_files_per_trigger=files_per_batch)), target, checkpoint)
    return spark.read.parquet(target)


def message_routing(spark: SparkSession, tables: str, target: str | None = None,
                    checkpoint: str | None = None, files_per_batch: int = 1000) -> DataFrame:
    """Messages routed to the outlier and normal topics, one write per micro-batch for
    both (the sink is partitioned by topic); returns what was delivered."""
    target, checkpoint = _dirs(spark, "message_routing", target, checkpoint)
    routed = route_messages(stream_table(spark, tables, "topic_messages", max_files_per_trigger=files_per_batch))
    run_to_files(routed.drop("timestamp"), target, checkpoint, partition_by=["topic"])
    return spark.read.parquet(target).select("topic", "value", "partition", "offset")


def message_label_window_counts(spark: SparkSession, tables: str, target: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int = 1000, size: str = "1 minute",
                                watermark: str | None = None) -> DataFrame:
    """Routed messages per target topic in one-minute event-time windows, read in any order.

    The input is taken to have ended; ``watermark`` ('5 minutes') leaves out windows that may still get messages.
    """
    target, checkpoint = _dirs(spark, "message_label_window_counts", target, checkpoint)
    routed = route_messages(stream_table(spark, tables, "topic_messages", max_files_per_trigger=files_per_batch))
    run_to_files(window_count_parts(routed, "timestamp", "topic", size, "messages"), target, checkpoint)
    return added_windows(spark, target, checkpoint, "topic", "messages", watermark)


def fit_feed_outliers(spark: SparkSession, tables: str, path: str, k: int = 3) -> str:
    """Fit the cluster model of the feed's valid readings in a batch and save it to ``path``."""
    readings = parsed_feed(read_table(spark, tables, "feed_lines"))
    fit_cluster_outliers(readings, MEASURES, k).write().save(path)
    return path


def feed_stream_outlier_routing(spark: SparkSession, tables: str, model: str | None = None, target: str | None = None,
                                checkpoint: str | None = None, files_per_batch: int = 1000, threshold: float = 3.0) -> DataFrame:
    """Score arriving readings with a saved cluster model and send each to the outlier or the normal topic.

    ``model`` is the path of a model that ``fit_feed_outliers`` saved; without one, it is fitted and saved first. The
    stream loads it and never fits again, so a restart scores as before. A reading is an outlier if its z is above
    ``threshold``. The sink is partitioned by topic; what was delivered is returned.
    """
    target, checkpoint = _dirs(spark, "feed_stream_outlier_routing", target, checkpoint)
    saved = ClusterOutliers.load(model or fit_feed_outliers(spark, tables, f"{run_dir(spark, 'feed_outlier_model')}/model"))
    scored = saved.transform(parsed_feed(stream_table(spark, tables, "feed_lines", max_files_per_trigger=files_per_batch)))
    topic = F.when(F.col("z") > threshold, "outlier").otherwise("normal").alias("topic")
    run_to_files(scored.select("line_id", "cluster", "distance", "z", topic), target, checkpoint, partition_by=["topic"])
    return spark.read.parquet(target).select("line_id", "cluster", "distance", "z", "topic")


def feed_lines_stream_parse(spark: SparkSession, folder: str, target: str | None = None, checkpoint: str | None = None,
                            files_per_batch: int = 1000) -> DataFrame:
    """Typed readings from text files that arrive in ``folder`` under ``file_name=<name>/``.

    Every micro-batch writes both kinds of lines in one commit, readings under
    ``kind=reading`` and lines that don't parse, unchanged, under ``kind=refused`` of ``target``
    (the quarantine), so a restart neither loses nor repeats a line in either. Returns the readings.
    """
    target, checkpoint = _dirs(spark, "feed_lines_stream_parse", target, checkpoint)
    with few_listing_tasks(spark):
        lines = (spark.readStream.schema("value string, file_name string")
                 .option("maxFilesPerTrigger", str(files_per_batch)).text(folder))
    parsed = parse_feed(lines).withColumn("kind", F.when(F.col("_valid"), "reading").otherwise("refused")).drop("_valid")
    run_to_files(parsed, target, checkpoint, partition_by=["kind"])
    return spark.read.parquet(target).where("kind = 'reading'").select("file_name", *MEASURES, "species", "event_time")


# ------------------------------------------------ the same results in DuckDB SQL, for tests

_ROUTED = """
WITH m AS (
  SELECT string_split(decode(value), ',') AS p, partition, "offset", "timestamp"
  FROM topic_messages WHERE value IS NOT NULL
), r AS (
  SELECT CASE WHEN p[2] = 'outlier' THEN 'outlier' WHEN p[2] = 'normal' THEN 'normal' END AS topic,
         p[1] || ',' || p[2] AS value, partition, "offset", "timestamp"
  FROM m WHERE len(p) >= 2
)
"""

MESSAGE_ROUTING_SQL = _ROUTED + """
SELECT topic, value, partition, "offset" AS offset FROM r WHERE topic IS NOT NULL
"""

MESSAGE_LABEL_WINDOW_COUNTS_SQL = _ROUTED + """
SELECT time_bucket(INTERVAL 1 MINUTE, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 MINUTE, "timestamp") + INTERVAL 1 MINUTE AS window_end,
       topic, COUNT(*) AS messages
FROM r WHERE topic IS NOT NULL
GROUP BY 1, 2, 3
"""

FEED_SPECIES_WINDOW_COUNTS_SQL = FEED_LINE_PARSE_SQL.replace("SELECT * FROM valid\n", """
SELECT to_timestamp(floor(epoch(event_time) / 7) * 7) AS window_start,
       to_timestamp(floor(epoch(event_time) / 7) * 7 + 7) AS window_end,
       species, COUNT(*) AS count
FROM valid GROUP BY 1, 2, 3
""")

FEED_STREAM_FILE_SINK_SQL = FEED_LINE_PARSE_SQL
