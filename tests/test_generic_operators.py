import pytest
from pyspark.sql import functions as F


def test_text_stream_of_lines_parses(spark, scratch):
    from tablewright.operators.parse import parse_feed
    from tablewright.streaming.jobs import run_to_files, stream_lines
    import os
    os.makedirs(f"{scratch}/in")
    # made-up feed lines written as a text file
    with open(f"{scratch}/in/part1.txt", "w") as fh:
        fh.write("6.6,2.1,3.3,0.9,Flora-alba,2024-03-01 00:00:07\nheader,line\n")
    parsed = parse_feed(stream_lines(spark, f"{scratch}/in")).where("_valid").drop("_valid")
    run_to_files(parsed, f"{scratch}/out", f"{scratch}/ckpt")
    rows = spark.read.parquet(f"{scratch}/out").collect()
    assert len(rows) == 1 and rows[0].species == "Flora-alba"


def test_keyed_split_on_text_keys(spark):
    from tablewright.models.features import keyed_split
    df = spark.range(5000).select(F.concat(F.lit("acct-"), F.col("id").cast("string")).alias("k"))
    a = {r.k: r.split for r in keyed_split(df, "k").collect()}
    b = {r.k: r.split for r in keyed_split(df.repartition(3), "k").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.2) < 0.03
