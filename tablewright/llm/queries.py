"""The corpus operators bound to a folder of Parquet tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm.alignment import align_tokenizers
from tablewright.llm.bpe import encode_documents, read_ranks
from tablewright.llm.contamination import contaminated_documents
from tablewright.llm.language import UNDETERMINED, identify_language, language_dictionaries
from tablewright.llm.lines import dedup_lines
from tablewright.llm.mixing import mix_sources, ranked_sources
from tablewright.llm.quality import score_quality
from tablewright.llm.search import top_inner_products
from tablewright.llm.sharding import shard_documents
from tablewright.llm.similar import similar_documents
from tablewright.llm.suffixes import repeated_passages
from tablewright.llm.whitening import whiten
from tablewright.storage import read_table


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Every document with its group of near copies: 90 % of the distinct 3-word shingles in common."""
    return similar_documents(read_table(spark, tables, "documents"), words=3, percent=90)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that hold a copy, exact or edited, of a benchmark item."""
    return contaminated_documents(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def nearest_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 embeddings of highest inner product for every twentieth one."""
    return top_inner_products(read_table(spark, tables, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Chances that each document is poor or toxic, and whether it is rejected."""
    scored = score_quality(read_table(spark, tables, "documents"), read_table(spark, tables, "labels"))
    return scored.select("doc_id", "source", "poor", "toxic", "rejected")


def shared_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Passages of 50 words or more that occur in several documents."""
    return repeated_passages(read_table(spark, tables, "documents"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Documents without the runs of lines that an earlier document, or earlier text, has."""
    return dedup_lines(read_table(spark, tables, "documents"))


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document; a third of them, by a hash of the id, is held out of learning."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    found = identify_language(docs, language_dictionaries(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("best_lang").alias("lang_pred"), "score",
                        (F.col("lang") != UNDETERMINED).alias("sure"))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's place among 24 shards, which its id alone decides."""
    return shard_documents(read_table(spark, tables, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to."""
    return encode_documents(read_table(spark, tables, "documents"), read_ranks(), ids=False)


def training_mix(spark: SparkSession, tables: str) -> DataFrame:
    """One and a half times the words of all documents, mixed by source along a curriculum.

    Sources weigh 3, 1 and 2 in turn. Those of weight 3 fade out during training, those of weight 2
    come in, and the others stay as they are.
    """
    docs = read_table(spark, tables, "documents")
    shapes = F.array(*[F.array(*[F.struct(F.lit(float(at)).alias("at"), F.lit(float(weight)).alias("weight")) for at, weight in ends])
                       for ends in (((0, 4.5), (1, 1.5)), ((0, 1), (1, 1)), ((0, 1), (1, 3)))])
    schedules = ranked_sources(docs).select("source", F.get(shapes, (F.col("place") % 3).cast("int")).alias("knots"))
    return mix_sources(docs, schedules, budget=1.5, repeats=2)


def whitened_embeddings(spark: SparkSession, tables: str) -> DataFrame:
    """Every embedding on the 16 leading principal components, each scaled to unit variance."""
    return whiten(read_table(spark, tables, "embeddings"), components=16)


def tokenizer_agreement(spark: SparkSession, tables: str, tokenizers: str | None = None) -> DataFrame:
    """How a byte-level and a piece tokenizer in the folder ``tokenizers`` (default: TOKENIZER_DIR) cut every document."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return align_tokenizers(read_table(spark, tables, "documents"), f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")
