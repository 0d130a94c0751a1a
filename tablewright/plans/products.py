"""Product search over ``products``: type-ahead prefixes, BM25 ranking and bulk index files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.search import action_lines, build_word_index, bulk_actions, prefix_terms, search_words
from tablewright.sources.search_index import write_bulk_file
from tablewright.storage import read_table, run_dir

SOURCE_FIELDS = ["product_name", "product_description", "product_price", "product_category_id"]


def product_edge_ngrams(spark: SparkSession, tables: str, min_gram: int = 2,
                        max_gram: int = 10) -> DataFrame:
    """Folded word prefixes of product names for type-ahead search."""
    return prefix_terms(read_table(spark, tables, "products"), "product_id", "product_name",
                        min_gram, max_gram)


def index_products(spark: SparkSession, tables: str, path: str) -> str:
    """Build the word index of product names and descriptions (a missing description is empty)."""
    text = F.concat(F.col("product_name"), F.lit(" "), F.coalesce(F.col("product_description"), F.lit("")))
    return build_word_index(read_table(spark, tables, "products"), "product_id", text, path)


def product_match_search(spark: SparkSession, tables: str, query: str = "red mug", k: int = 10, index: str | None = None) -> DataFrame:
    """Ten best products for ``query`` over name and description, from the word index at ``index`` or a new one."""
    index = index or index_products(spark, tables, f"{run_dir(spark, 'product_index')}/index")
    return search_words(spark, index, query, k, "product_id")


def product_bulk_actions(spark: SparkSession, tables: str, index_name: str = "products",
                         target: str | None = None, rejects: str | None = None) -> DataFrame:
    """Index actions of all products, written as newline-delimited JSON (overwriting);
    rows without an id go to the reject folder with a reason."""
    actions, refused = bulk_actions(read_table(spark, tables, "products"), "product_id",
                                    SOURCE_FIELDS, index_name)
    base = run_dir(spark, "product_bulk_actions")
    write_bulk_file(action_lines(actions), target or f"{base}/actions")
    refused.write.mode("errorifexists").parquet(rejects or f"{base}/rejects")
    return actions


