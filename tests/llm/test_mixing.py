"""The mix of sources against a plain water-filling, and its training positions against the schedule."""

import random

import pytest
from pyspark.sql import functions as F

from tablewright.llm.mixing import mix_sources, ranked_sources, training_order

KNOTS = "source string, knots array<struct<at:double,weight:double>>"


def plain_targets(sizes, weights, budget, repeats):
    """Share the budget by weight; what is above a source's limit goes to the others, until nothing is."""
    total, full = budget * sum(sizes.values()), {}
    while True:
        free = [s for s in sizes if s not in full]
        left = total - sum(full.values())
        target = {s: left * weights[s] / sum(weights[f] for f in free) for s in free}
        over = {s: repeats * sizes[s] for s in free if target[s] > repeats * sizes[s]}
        if not over:
            return full | target
        full |= over


def made_up(spark, n=900):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.randrange(1, 5) for _ in range(rng.randrange(0, 90))), rng.choice(["hot"] * 5 + ["b", "c", "É", None]), "x", 1)
            for i in range(n)]
    rows += [(5000, None, "b", "x", 1), (5001, " \t\n", "hot", "x", 1), (5002, "big " * 20_000, "c", "x", 1), (6000, "again", "b", "x", 1), (6000, "again", "b", "x", 1)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string, source string, key string, start int")


def test_mix_equals_plain_shares(spark):
    rows, docs = made_up(spark)
    weights = {"b": 3.0, "c": 1.0, "hot": 2.0, "É": 3.0, None: 1.0}
    schedules = spark.createDataFrame([(s, [(0.0, w * 1.5), (1.0, w * 0.5)]) for s, w in weights.items()], KNOTS)
    mixed = mix_sources(docs, schedules, budget=1.5, repeats=2)
    got = mixed.join(docs.select("doc_id", "source").distinct(), "doc_id").collect()
    sizes = {s: sum(len((r[1] or "").split()) for r in rows if r[2] == s) for s in weights}
    want = plain_targets(sizes, weights, 1.5, 2)
    assert len(got) == len(rows) and {r.source: r.source_size for r in got} == sizes
    for source in weights:
        own = [r for r in got if r.source == source]
        assert own[0].target == pytest.approx(want[source])
        assert sum(r.taken for r in own) == pytest.approx(want[source], abs=1)
        assert all(0 <= r.taken <= 2 * r.size and len(r.positions) <= 2 for r in own)
    first = sorted(map(tuple, mixed.collect()), key=str)
    assert first == sorted(map(tuple, mix_sources(docs.repartition(5), schedules, 1.5, 2).collect()), key=str)


def test_positions_follow_the_schedule(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("one two three").alias("text"),
                                    F.when(F.col("id") % 2 == 0, "early").otherwise("late").alias("source"))
    schedules = spark.createDataFrame([("early", [(0.0, 2.0), (0.5, 0.0), (1.0, 0.0)]), ("late", [(0.0, 0.0), (1.0, 1.0)])], KNOTS)
    mixed = mix_sources(docs, schedules, budget=0.5)
    order = [(r.position, r.doc_id % 2) for r in training_order(mixed).collect()]
    assert [p for p, _ in order] == sorted(p for p, _ in order) and 0 < order[0][0] and order[-1][0] < 1
    early, late = ([p for p, odd in order if odd == side] for side in (0, 1))
    assert len(early) == len(late) == 1000 and max(early) < 0.5
    # A falling weight has called for 3/4 of its words at half of its way; a rising one for 1/4.
    assert sum(p < 0.25 for p in early) == pytest.approx(750, abs=2)
    assert sum(p < 0.5 for p in late) == pytest.approx(250, abs=2)


def test_sources_without_words_or_schedule(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (2, None, "y"), (3, "c", "z")], "doc_id long, text string, source string")
    schedules = spark.createDataFrame([("x", [(0.0, 1.0), (1.0, 1.0)]), ("y", [(0.0, 1.0), (1.0, 1.0)])], KNOTS)
    assert {r.doc_id: r.taken for r in mix_sources(docs, schedules, 1.0, 1).collect()} == {1: 2, 2: 0, 3: 0}
    assert mix_sources(docs.limit(0), schedules).count() == 0


def test_sources_are_ranked_by_code_point(spark):
    names = ["b", "a", "É", None, "B", "", "ab"]
    docs = spark.createDataFrame([(n,) for n in names * 3], "source string")
    got = sorted((r.place, r.source) for r in ranked_sources(docs).collect())
    assert got == list(enumerate(["", "B", "a", "ab", "b", "É", None]))
