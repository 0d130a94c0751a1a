"""From raw documents to token ids: the stages that make a training corpus.

Each stage reads what the one before it kept, as a Parquet table on shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.bpe import encode_documents, read_ranks
from tablewright.llm.contamination import without_benchmark_copies
from tablewright.llm.lines import dedup_lines
from tablewright.llm.quality import score_quality
from tablewright.llm.similar import similar_documents
from tablewright.storage import read_table, stored


# What is left of a document that nearly repeats another one, with a few edited lines, is a scrap.
LEAST_LEFT = 0.3


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are neither poor nor toxic."""
    return score_quality(docs, read_table(spark, sf_dir, "labels")).where(~F.col("rejected")).select(*docs.columns)


def delete_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without runs of lines seen before. One that keeps less than ``LEAST_LEFT`` of its text is a copy and goes."""
    edited = dedup_lines(docs.withColumn("whole", F.length("text"))).where(
        (F.col("removed_lines") == 0) | (F.length("text") >= LEAST_LEFT * F.col("whole")) & F.col("text").rlike(r"\S"))
    return edited.withColumn("n_chars", F.when(F.col("removed_lines") == 0, F.col("n_chars"))
                             .otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group that shares 80 % of its 5-word shingles."""
    copies = similar_documents(docs, words=5, percent=80).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    return without_benchmark_copies(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document left."""
    return encode_documents(docs, read_ranks())


STAGES = [
    ("quality", keep_good_documents),
    ("lines", delete_repeated_lines),
    ("similar", keep_one_of_each_group),
    ("benchmark", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` in the folder ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus_{name}")
    return docs
