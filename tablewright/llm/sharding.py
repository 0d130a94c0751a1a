"""Rendezvous hashing of record keys over weighted shards, in Spark column functions."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose weighted score for ``key`` is highest.

    Shard i scores -weight / ln(u) with u in (0, 1) drawn from a hash of the key
    and i alone, so a new shard only takes records over, and none moves between
    the old ones. Shares follow the weights; a shard of weight 0 gets nothing.
    A null key is one key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must not be negative, and one must be above 0")
    text = F.coalesce(key.cast("string"), F.lit("\u0000null"))
    scores = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            unit = (F.shiftrightunsigned(F.xxhash64(text, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
            scores.append(F.struct((F.lit(-float(weight)) / F.ln(unit)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_slots(rows: DataFrame, shard: str, key: str, slot: str = "slot", per_block: int = 100_000) -> DataFrame:
    """Number the rows of every shard from 0 without gaps.

    A shard's rows are dealt by a hash of all their values into blocks of about
    ``per_block`` rows; each block is numbered by itself and starts where the
    blocks before it end, so no shard meets in one task. Rows equal in every
    column may swap their numbers.
    """
    shards = max(1, rows.select(shard).distinct().count())
    blocks = max(64, math.ceil(rows.count() / shards / per_block))
    dealt = rows.withColumn("_block", F.pmod(F.xxhash64(F.col(key), F.lit("slot")), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy(shard, "_block").agg(F.count("*").alias("_rows"))
              .withColumn("_start", F.coalesce(F.sum("_rows").over(before), F.lit(0))).drop("_rows"))
    within = Window.partitionBy(shard, "_block").orderBy(*[c for c in rows.columns if c != shard])
    return (dealt.withColumn("_place", F.row_number().over(within)).join(starts, [shard, "_block"])
            .withColumn(slot, F.col("_start") + F.col("_place") - 1).select(*rows.columns, slot))


def shard_documents(docs: DataFrame, shards: int = 24, weights: Sequence[float] | None = None) -> DataFrame:
    """Place every document by its doc_id alone; weights default to equal shares.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot
    (gapless within the shard) and grown_shard, the place with one more shard of
    mean weight. A null text has size 8 and no checksum; an empty table gives no
    rows; repeated rows get slots of their own; other columns are not read.
    """
    weights = list(weights or [1.0] * shards)
    data = F.col("text").cast("binary")
    placed = docs.select(
        "doc_id", (F.coalesce(F.octet_length(data), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(data).alias("text_crc32"), rendezvous_shard(F.col("doc_id"), weights).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [*weights, sum(weights) / len(weights)]).alias("grown_shard"))
    return assign_slots(placed, "shard", "doc_id")
