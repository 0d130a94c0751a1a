"""Quotation linking: conversations rebuilt from what messages quote, in Spark column functions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.storage import stored

QUOTE_MARKS = r"^(?:[ \t]*>)*"
_BREAK = "\u0001"


def passages(text: Column) -> Column:
    """The passages of a message as an array of (level, body).

    A passage is a run of filled lines with the same number of ``>`` marks in front, its
    quote level; the body has no marks.
    """
    lines = F.split(F.translate(text, _BREAK + "\r", " "), "\n")
    marks = lambda line: F.regexp_extract(line, QUOTE_MARKS, 0)
    leveled = F.transform(lines, lambda x: F.struct(
        F.length(F.regexp_replace(marks(x), r"[ \t]", "")).alias("level"),
        F.rtrim(F.regexp_replace(x, QUOTE_MARKS + r"[ \t]?", "")).alias("body")))
    before = F.concat(F.array(F.lit(-1)), F.transform(leveled, lambda x: F.when(x["body"] == "", -1).otherwise(x["level"])))
    joined = F.array_join(F.zip_with(leveled, F.slice(before, 1, F.size(leveled)), lambda x, last: F.when(
        x["body"] == "", F.lit("")).when(x["level"] == last, F.concat(F.lit("\n"), x["body"])).otherwise(
        F.concat(F.lit(_BREAK), x["level"].cast("string"), F.lit(":"), x["body"]))), "")
    return F.transform(F.filter(F.split(joined, _BREAK), lambda p: p != ""), lambda p: F.struct(
        F.substring_index(p, ":", 1).cast("int").alias("level"),
        F.regexp_replace(p, r"^\d+:", "").alias("body")))


def passage_hash(body: Column) -> Column:
    """Hash of a passage without case, punctuation and the way its lines are broken."""
    plain = F.trim(F.regexp_replace(F.lower(body), r"[^\p{L}\p{N}]+", " "))
    return F.when(plain != "", F.xxhash64(plain, F.length(plain)))


def link_quotes(messages: DataFrame, archive: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """Rebuild who answers whom in each archive, and drop the quotes.

    A message answers the first one in its archive that says, as its own words and earlier
    (by ``order``), a passage it quotes; the least nested quote decides, then the latest
    message. Returns archive, order, the message it answers (parent), the first message of
    its conversation (root), depth below that, and reply, the text without quotes. Sorting
    by archive, root, depth and order gives each conversation with answers after what they
    answer. A message that quotes nothing known begins a conversation; so does one without
    archive or order. A null text has a null reply. Rows that repeat a key share its place.
    """
    read = stored(messages.select(F.col(archive).alias("box"), F.col(order).alias("at"), F.col(text).alias("text"))
                  .withColumn("said", passages(F.col("text"))), "messages")
    parts = read.where("box IS NOT NULL AND at IS NOT NULL").select("box", "at", F.inline("said")).withColumn(
        "hash", passage_hash(F.col("body"))).where("hash IS NOT NULL")
    first = parts.where("level = 0").groupBy("box", "hash").agg(F.min("at").alias("origin"))
    answers = (parts.where("level > 0").select("box", "at", "level", "hash").distinct().join(first, ["box", "hash"])
               .where("origin < at").groupBy("box", "at").agg(F.max_by("origin", F.struct(-F.col("level"), "origin")).alias("parent")))
    keys = read.where("box IS NOT NULL AND at IS NOT NULL").select("box", "at").distinct()
    up = stored(keys.join(answers, ["box", "at"], "left").select(
        "box", "at", "parent", F.coalesce("parent", "at").alias("root"), F.col("parent").isNotNull().cast("int").alias("depth")), "threads")
    done, climbing = [up.where("depth = 0")], up.where("depth > 0")
    while climbing.limit(1).count():  # every pass doubles how far up a message looks; those at the top are done
        known = climbing.select("box", "at", "root", "depth")
        for rows in done:
            known = known.unionByName(rows.select("box", "at", "root", "depth"))
        above = known.select("box", F.col("at").alias("root"), F.col("root").alias("top"), F.col("depth").alias("more"))
        moved = stored(climbing.join(above, ["box", "root"]).select(
            "box", "at", "parent", F.col("top").alias("root"), (F.col("depth") + F.col("more")).alias("depth"),
            (F.col("more") == 0).alias("top")), "threads")
        done.append(moved.where("top").drop("top"))
        climbing = moved.where("NOT top").drop("top")
    up = done[0]
    for rows in done[1:]:
        up = up.unionByName(rows)
    own = F.array_join(F.transform(F.filter("said", lambda p: p["level"] == 0), lambda p: p["body"]), "\n\n")
    placed = read.select("box", "at", F.when(F.col("text").isNotNull(), own).alias("reply")).join(up, ["box", "at"], "left")
    return placed.select(F.col("box").alias(archive), F.col("at").alias(order), "parent",
                         F.coalesce("root", "at").alias("root"), F.coalesce("depth", F.lit(0)).alias("depth"), "reply")
