import os

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tablewright.models.outliers import ClusterOutliers
from tablewright.plans import streams
from tablewright.streaming.jobs import (closed_and_open_windows, parsed_feed, route_messages,
                                        run_to_files, stream_table, windowed_counts)
from compare import assert_same


@pytest.mark.parametrize("job,sql", [
    (streams.feed_species_window_counts, streams.FEED_SPECIES_WINDOW_COUNTS_SQL),
    (streams.feed_stream_file_sink, streams.FEED_STREAM_FILE_SINK_SQL),
    (streams.message_routing, streams.MESSAGE_ROUTING_SQL),
    (streams.message_label_window_counts, streams.MESSAGE_LABEL_WINDOW_COUNTS_SQL),
])
def test_stream_equals_batch(spark, sf001, job, sql):
    assert_same(job(spark, sf001), sql, sf001)


def test_processing_time_counts_cover_every_valid_line(spark, sf001):
    out = streams.feed_processing_time_counts(spark, sf001)
    valid = parsed_feed(spark.read.parquet(f"{sf001}/feed_lines.parquet")).count()
    assert out.agg(F.sum("count")).first()[0] == valid


def _split_feed(spark, sf001, folder, parts):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet")
    bounds = lines.approxQuantile("line_id", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    for i in range(parts):
        part = lines
        if edges[i] is not None:
            part = part.where(F.col("line_id") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("line_id") <= edges[i + 1])
        yield i, part


def test_restart_neither_loses_nor_repeats(spark, sf001, scratch):
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    chunks = list(_split_feed(spark, sf001, src, 3))
    for i, part in chunks[:2]:
        part.coalesce(1).write.parquet(f"{src}/batch={i}")
    schema = spark.read.parquet(f"{sf001}/feed_lines.parquet").schema

    def run():
        feed = parsed_feed(spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                           .option("maxFilesPerTrigger", "1").parquet(src))
        run_to_files(windowed_counts(feed, "event_time", "species", "7 seconds", "15 minutes"),
                     out, ckpt)
        sink = f"{scratch}/records"
        run_to_files(parsed_feed(spark.readStream.schema(schema).option("recursiveFileLookup", "true")
                                 .parquet(src)), sink, f"{scratch}/ckpt2")

    run()
    for i, part in chunks[2:]:
        part.coalesce(1).write.parquet(f"{src}/batch={i}")
    run()
    got = closed_and_open_windows(spark, out, ckpt, "species", "count")
    batch = windowed_counts(parsed_feed(spark.read.parquet(f"{sf001}/feed_lines.parquet")),
                            "event_time", "species", "7 seconds", "15 minutes")
    key = ["window_start", "species"]
    assert got.count() == batch.count()
    assert got.join(batch, key).where(got["count"] != batch["count"]).count() == 0
    records = spark.read.parquet(f"{scratch}/records")
    valid = parsed_feed(spark.read.parquet(f"{sf001}/feed_lines.parquet"))
    assert records.count() == valid.count() == records.select("line_id").distinct().count()


def test_routing_rules(spark):
    # made-up messages covering each routing rule
    rows = [(b"a,outlier",), (b"b,normal",), (b"c, normal",), (b"d,Outlier",), (b"no comma",),
            (None,), (b"e,normal,extra",), (b"f,suspect",), ("gı,normal".encode(),)]
    df = spark.createDataFrame([(r[0], i, 0, None) for i, r in enumerate(rows)],
                               "value binary, offset long, partition int, timestamp timestamp")
    got = sorted((r.topic, r.value) for r in route_messages(df).collect())
    assert got == [("normal", "b,normal"), ("normal", "e,normal"), ("normal", "gı,normal"),
                   ("outlier", "a,outlier")]
    dead = {r.value for r in route_messages(df, dead_letter="dead").where("topic = 'dead'").collect()}
    assert "no comma" in dead and "d,Outlier" in dead


@pytest.mark.parametrize("job,sql", [
    (streams.feed_species_window_counts, streams.FEED_SPECIES_WINDOW_COUNTS_SQL),
    (streams.feed_stream_file_sink, streams.FEED_STREAM_FILE_SINK_SQL),
    (streams.message_routing, streams.MESSAGE_ROUTING_SQL),
    (streams.message_label_window_counts, streams.MESSAGE_LABEL_WINDOW_COUNTS_SQL),
])
def test_part_files_and_restart_equal_batch(spark, sf001, scratch, job, sql):
    name, order = ("topic_messages", "timestamp") if "message" in job.__name__ else ("feed_lines", "line_id")
    table = spark.read.parquet(f"{sf001}/{name}.parquet").withColumn("part", F.ntile(6).over(Window.orderBy(order))).persist()
    for part in (5, 1, 6, 3, 2, 4):  # the latest rows come first, and each part is a micro-batch
        table.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/{name}.parquet")
        if part in (3, 4):  # the stream stops after four parts and goes on with the rest
            out = job(spark, scratch, target=f"{scratch}/out", checkpoint=f"{scratch}/ckpt", files_per_batch=1)
    assert_same(out, sql, sf001)


def test_a_watermark_leaves_out_open_windows(spark, sf001, scratch):
    done = streams.feed_species_window_counts(spark, sf001, f"{scratch}/out", f"{scratch}/ckpt")
    closed = streams.feed_species_window_counts(spark, sf001, f"{scratch}/out", f"{scratch}/ckpt", watermark="15 minutes")
    last = parsed_feed(spark.read.parquet(f"{sf001}/feed_lines.parquet")).agg(F.max("event_time")).first()[0]
    want = done.where(F.col("window_end") <= F.lit(last) - F.expr("INTERVAL 15 minutes"))
    assert 0 < want.count() < done.count() and want.exceptAll(closed).count() == closed.exceptAll(want).count() == 0


def test_readings_are_routed_by_the_saved_model(spark, sf001, scratch):
    lines = spark.read.parquet(f"{sf001}/feed_lines.parquet").repartition(4, "line_id").persist()
    model = streams.fit_feed_outliers(spark, sf001, f"{scratch}/model")
    for part in range(4):  # the stream stops after three files; refitting on them would give another model
        lines.where(F.pmod("line_id", F.lit(4)) == part).coalesce(1).write.mode("append").parquet(f"{scratch}/feed_lines.parquet")
        if part >= 2:
            got = streams.feed_stream_outlier_routing(spark, scratch, model, f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    batch = ClusterOutliers.load(model).transform(parsed_feed(lines))
    want = batch.select("line_id", "cluster", "distance", "z", F.when(F.col("z") > 3, "outlier").otherwise("normal").alias("topic"))
    assert got.count() == want.count() and want.exceptAll(got).count() == 0
    rows = got.toPandas()
    assert set(rows["topic"]) == {"outlier", "normal"}
    for _, own in rows.groupby("cluster"):
        assert np.allclose(own["z"], (own["distance"] - own["distance"].mean()).abs() / own["distance"].std())


def test_arriving_text_files_are_parsed_or_quarantined_once(spark, scratch):
    # Feed lines made up for the test; the second lot arrives after the stream has stopped.
    good = "5.5,2.5,4.0,1.5,versicolor,2024-03-01 10:00:00"
    lots = [[(good, "a b"), ("not a reading", "a b"), ("", "c")], [(good, "a b"), (good + ",more", "c"), ("1,2", "c")]]
    for lot in lots:
        spark.createDataFrame(lot, "value string, file_name string").write.mode("append").partitionBy("file_name").text(f"{scratch}/in")
        got = streams.feed_lines_stream_parse(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt", files_per_batch=1)
    assert sorted(r.file_name for r in got.collect()) == ["a b", "a b", "c"]
    refused = spark.read.parquet(f"{scratch}/out").where("kind = 'refused'").select("value", "file_name").collect()
    assert sorted(map(tuple, refused)) == [("", "c"), ("1,2", "c"), ("not a reading", "a b")]


def test_many_arriving_folders_are_listed_by_few_tasks(spark, scratch):
    # Feed lines made up for the test, one folder for each of forty files.
    names = [("5.5,2.5,4.0,1.5,versicolor,2024-03-01 10:00:00", f"file{i}") for i in range(40)]
    spark.createDataFrame(names, "value string, file_name string").coalesce(1).write.partitionBy("file_name").text(f"{scratch}/in")
    sc = spark.sparkContext
    sc.setJobGroup(scratch, "arriving folders")
    try:
        assert streams.feed_lines_stream_parse(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ckpt").count() == 40
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jobs = [sc.statusTracker().getJobInfo(j) for j in sc.statusTracker().getJobIdsForGroup(scratch)]
    tasks = [sc.statusTracker().getStageInfo(s).numTasks for j in jobs for s in j.stageIds if sc.statusTracker().getStageInfo(s)]
    assert tasks and max(tasks) <= sc.defaultParallelism
