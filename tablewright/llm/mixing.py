"""Mixing sources to target weights along a curriculum that changes over training time.

Every source has a schedule: its weight from the beginning of training (0) to the end (1).
The integral of the schedule is the source's share of the mix. A document's place in its
source is a cumulative demand for words; the moment at which the schedule has called for
that many words is the document's training position.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def source_key(source: Column) -> Column:
    """A text that is never null and sorts by code point, a null source last."""
    return F.coalesce(F.concat(F.lit("0"), source.cast("string")), F.lit("1"))


def ranked_sources(docs: DataFrame) -> DataFrame:
    """(source, place): every distinct source with its place from 0, by code point, null last.

    The sources are range-partitioned and numbered part by part, so many of them never meet in one task.
    """
    parts = stored(docs.select("source").distinct().repartitionByRange(source_key(F.col("source")))
                   .withColumn("part", F.spark_partition_id()), "ranked_sources")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy("part").agg(F.count("*").alias("n")).select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    within = Window.partitionBy("part").orderBy(source_key(F.col("source")))
    return parts.withColumn("n", F.row_number().over(within)).join(starts, "part").select(
        "source", (F.col("start") + F.col("n") - 1).alias("place"))


def integrated(knots: Column) -> Column:
    """The pieces of a schedule of (at, weight) points joined by lines: where each begins and ends,
    the weight there, and the area before it."""
    pieces = F.transform(F.sequence(F.lit(1), F.size(knots) - 1), lambda i: F.struct(
        F.element_at(knots, i)["at"].alias("begin"), F.element_at(knots, i + 1)["at"].alias("end"),
        F.element_at(knots, i)["weight"].alias("first"), F.element_at(knots, i + 1)["weight"].alias("last")))
    area = lambda p: (p["end"] - p["begin"]) * (p["first"] + p["last"]) / 2
    return F.transform(pieces, lambda p, i: F.struct(
        p["begin"], p["end"], p["first"], p["last"], area(p).alias("area"),
        F.aggregate(F.slice(pieces, 1, i), F.lit(0.0), lambda s, q: s + area(q)).alias("before")))


def moment(pieces: Column, share: Column) -> Column:
    """When a schedule has called for ``share`` (0 to 1) of all its words: the inverse of its integral."""
    last = F.element_at(pieces, -1)
    wanted = share * (last["before"] + last["area"])
    piece = F.element_at(F.filter(pieces, lambda p: (p["area"] > 0) & (p["before"] <= wanted)), -1)
    inside = F.least(wanted - piece["before"], piece["area"])
    slope = (piece["last"] - piece["first"]) / (piece["end"] - piece["begin"])
    root = F.sqrt(F.greatest(piece["first"] * piece["first"] + 2 * slope * inside, F.lit(0.0)))
    return piece["begin"] + F.try_divide(2 * inside, piece["first"] + root)


def words_per_weight(sources: DataFrame, budget: float, repeats: int) -> float:
    """How many words a weight of 1 stands for, if no source gives more than ``repeats`` times its size.

    What a full source can't give is shared among the others by weight, until none is above its limit.
    """
    limit = F.col("source_size") * repeats
    weights, words = sources.agg(F.sum("weight"), F.sum("source_size")).first()
    if not weights or not words:
        return 0.0
    level, before = budget * words / weights, -1.0
    while level > before:
        full = limit <= F.col("weight") * level
        given, left = sources.agg(F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        before, level = level, max(level, (budget * words - (given or 0)) / left) if left else level
    return level


def mix_sources(docs: DataFrame, schedules: DataFrame, budget: float = 1.0, repeats: int = 2) -> DataFrame:
    """Choose words from every source by the integral of its schedule, and place them in training time.

    ``schedules`` has one row per source: source and knots, an array of (at, weight) doubles with at
    rising from 0 to 1. The mix holds ``budget`` times the words of ``docs``; a source gives at most
    ``repeats`` times its own size. Its documents come in an order fixed by a hash of doc_id and text, again
    from the first one when all are used, and the last one is cut where the source's target is reached.

    Returns doc_id, size (words), source_size, target (of the source), taken (words of the document
    in the mix, repeats counted) and positions, the moments (0 to 1) at which it is read, sorted by the first one.
    Documents that the mix leaves out have taken 0 and no positions. A null or blank text has
    size 0; a null source is a source; a source without a schedule has weight 0. Repeated rows count each; an
    empty table gives none. Other columns are not read.

    A source's running sum is taken within blocks of about the root of the number of rows and over
    the blocks, so no source has to fit in one task.
    """
    sized = stored(docs.select(
        "doc_id", source_key(F.col("source")).alias("key"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", "text").alias("h")), "mix_sizes")
    planned = schedules.select(source_key(F.col("source")).alias("key"), integrated(F.col("knots")).alias("pieces"))
    last = F.element_at("pieces", -1)
    sources = stored(sized.groupBy("key").agg(F.sum("size").alias("source_size")).join(planned, "key", "left").withColumn(
        "weight", F.coalesce(last["before"] + last["area"], F.lit(0.0))), "mix_sources")
    level = words_per_weight(sources, budget, repeats)
    targets = sources.withColumn("target", F.least(F.col("weight") * level, (F.col("source_size") * repeats).cast("double")))

    blocks = math.isqrt(sized.count()) + 1
    dealt = sized.withColumn("block", F.pmod(F.col("h"), F.lit(blocks)))
    over = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(dealt.groupBy("key", "block").agg(F.sum("size").alias("words"))
                    .withColumn("start", F.coalesce(F.sum("words").over(over), F.lit(0))).drop("words")
                    .join(targets.drop("weight"), "key"), "mix_blocks")
    within = Window.partitionBy("key", "block").orderBy("h", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0))).join(starts, ["key", "block"])

    quota = F.round("target").cast("long")
    turns = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda n: F.struct(
        (n * F.col("source_size") + F.col("start") + F.col("earlier")).alias("begin")))
    turns = F.transform(turns, lambda t: F.struct(t["begin"], F.greatest(F.lit(0), F.least(F.col("size"), quota - t["begin"])).alias("words")))
    used = placed.withColumn("turns", F.filter(turns, lambda t: t["words"] > 0))
    middle = lambda t: (t["begin"] + t["words"] / 2) / quota
    return used.select(
        "doc_id", "size", "source_size", "target", F.aggregate("turns", F.lit(0).cast("long"), lambda s, t: s + t["words"]).alias("taken"),
        F.transform("turns", lambda t: moment(F.col("pieces"), middle(t))).alias("positions"),
    ).orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id", "size")


def training_order(mixed: DataFrame) -> DataFrame:
    """doc_id and position of every reading of a document, range-sorted by position."""
    return mixed.select("doc_id", F.explode("positions").alias("position")).orderBy("position", "doc_id")
