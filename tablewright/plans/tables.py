"""Catalog and file exports of the project tables: a churn catalog table, a sorted
invoice-line table and a pipe-delimited invoice export."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.sources.catalog import catalog_create, catalog_overwrite, table_load
from tablewright.sources.files import delimited_roundtrip
from tablewright.storage import read_table, run_dir


def churn_catalog_overwrite(spark: SparkSession, tables: str, table: str = "crm.churn_accounts",
                            location: str | None = None) -> DataFrame:
    """Create the namespace and an empty typed table, overwrite it with the churn accounts,
    and read it by name."""
    accounts = read_table(spark, tables, "churn_accounts")
    catalog_create(spark, table, accounts.schema, location or f"{run_dir(spark, 'catalog')}/churn")
    return catalog_overwrite(accounts, table)


def retail_sorted_table_load(spark: SparkSession, tables: str, table: str = "retail.invoice_lines",
                             location: str | None = None) -> DataFrame:
    """Invoice lines in a typed named table, files sorted by (stock_code, invoice_date)."""
    lines = read_table(spark, tables, "retail_lines")
    return table_load(spark, lines, table, lines.schema, ["stock_code", "invoice_date"],
                      location or f"{run_dir(spark, 'catalog')}/invoice_lines")


def retail_delimited_export(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Invoice lines written as '|'-separated text with a header per file, read back typed."""
    lines = read_table(spark, tables, "retail_lines")
    return delimited_roundtrip(spark, lines, target or f"{run_dir(spark, 'retail_export')}/text", sep="|")


RETAIL_LINES_SQL = "SELECT * FROM retail_lines"
CHURN_ACCOUNTS_SQL = "SELECT * FROM churn_accounts"

# The text round trip may bring an empty string back as NULL.
RETAIL_DELIMITED_EXPORT_SQL = """
SELECT invoice_no, stock_code, NULLIF(description, '') AS description, quantity, invoice_date,
       unit_price, customer_id, country
FROM retail_lines
"""
