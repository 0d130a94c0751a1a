"""Ranked text search and search-index load files, as table work on Spark."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import rows_to_json
from tablewright.functions.text import edge_ngrams, tokens
from tablewright.storage import run_dir, stored


def prefix_terms(df: DataFrame, id_col: str, text_col: str, min_gram: int = 2,
                 max_gram: int = 10) -> DataFrame:
    """One row per (id, term) of type-ahead prefixes; rows are distinct for unique ids."""
    return df.select(id_col, F.explode(edge_ngrams(text_col, min_gram, max_gram)).alias("term"))


def query_terms(spark: SparkSession, query: str) -> list[str]:
    """The distinct tokens of a query, by the same Spark expression as the documents."""
    row = spark.createDataFrame([(query,)], "q string").select(
        F.array_distinct(tokens("q")).alias("t")).first()
    return list(row.t or [])


def build_word_index(docs: DataFrame, id_col: str, text: Column, path: str) -> str:
    """Write the index of a text collection to ``path``, for any number of queries.

    ``postings`` has a row per document and word: how often it occurs and how long the text is. It is
    range-sorted by word and id, so a word that every document has is spread over many files, and a query
    skips the files and row groups of other words. ``words`` has each word's number of documents, ``corpus`` the
    number of documents and their mean length.
    """
    spark = docs.sparkSession
    read = stored(docs.select(F.col(id_col).cast("bigint").alias("id"), tokens(text).alias("t")).select(
        "id", F.coalesce(F.size("t"), F.lit(0)).alias("length"), "t"), "search_tokens")
    counts = read.select("id", "length", F.explode("t").alias("word")).groupBy("id", "length", "word").agg(F.count(F.lit(1)).alias("times"))
    counts.repartitionByRange("word", "id").sortWithinPartitions("word", "id").write.parquet(f"{path}/postings")
    words = spark.read.parquet(f"{path}/postings").groupBy("word").agg(F.count(F.lit(1)).alias("docs"))
    words.repartitionByRange("word").sortWithinPartitions("word").write.parquet(f"{path}/words")
    read.agg(F.count(F.lit(1)).alias("docs"), F.avg("length").alias("mean_length")).write.parquet(f"{path}/corpus")
    return path


def search_words(spark: SparkSession, path: str, query: str, k: int = 10, id_col: str = "id", k1: float = 1.2,
                 b: float = 0.75) -> DataFrame:
    """The ``k`` best documents for ``query`` by BM25, with rank and the number of hits, from a stored index.

    Only the lists of the query's own words are read. Their document counts, one row per word of the query, are broadcast.
    """
    schema = f"rank int, {id_col} bigint, score double, hits bigint"
    terms = query_terms(spark, query)
    if not terms:
        return spark.createDataFrame([], schema)
    n_docs, mean_length = spark.read.parquet(f"{path}/corpus").first()
    asked = F.col("word").isin(terms)
    found = spark.read.parquet(f"{path}/postings").where(asked)
    known = spark.read.parquet(f"{path}/words").where(asked)
    idf = F.log(F.lit(1.0) + (F.lit(float(n_docs)) - F.col("docs") + 0.5) / (F.col("docs") + 0.5))
    norm = F.lit(k1) * (F.lit(1.0 - b) + F.lit(b) * F.col("length") / F.lit(float(mean_length or 1.0)))
    part = idf * F.col("times") * F.lit(k1 + 1.0) / (F.col("times") + norm)
    scores = found.join(F.broadcast(known), "word").groupBy("id").agg(F.sum(part).alias("score")).where(F.col("score") > 0)
    order = [F.col("score").desc(), F.col("id").asc()]
    ranked = scores.orderBy(*order).limit(k).withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), F.col("id").alias(id_col), "score", F.lit(scores.count()).cast("bigint").alias("hits"))


def bm25(docs: DataFrame, id_col: str, text: Column, query: str, k: int = 10, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """The best documents for a single query over texts that have no index yet."""
    spark = docs.sparkSession
    return search_words(spark, build_word_index(docs, id_col, text, f"{run_dir(spark, 'word_index')}/index"), query, k, id_col, k1, b)


def bulk_actions(df: DataFrame, id_col: str, source_cols: Sequence[str],
                 index_name: str) -> tuple[DataFrame, DataFrame]:
    """(actions, rejects): one index action per row with an id, the rest rejected with a reason.

    ``source`` is a JSON object of ``source_cols`` with NULLs written as JSON null.
    """
    ok = F.col(id_col).isNotNull()
    actions = df.where(ok).select(F.lit(index_name).alias("index_name"),
                                  F.col(id_col).cast("string").alias("doc_id"),
                                  rows_to_json(source_cols).alias("source"))
    rejects = df.where(~ok).withColumn("reason", F.lit(f"no {id_col}: a document needs an id"))
    return actions, rejects


def action_lines(actions: DataFrame) -> DataFrame:
    """Newline-delimited ``{"_index", "_id", "_source"}`` objects, one per action."""
    meta = F.to_json(F.struct(F.col("index_name").alias("_index"), F.col("doc_id").alias("_id")))
    return actions.select(F.concat(F.regexp_replace(meta, r"\}$", ""), F.lit(',"_source":'),
                                   F.col("source"), F.lit("}")).alias("value"))
