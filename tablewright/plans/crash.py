"""Traffic-crash reports over ``crash_reports``.

About 30% of reports have no borough, so the NULL-borough group is the
hottest key; the grouped aggregates below are partially aggregated on every
partition, which turns that group into one row per partition before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.relational import group_count_distinct, join_aggregates
from tablewright.storage import read_table


def borough_zip_counts(crashes: DataFrame) -> DataFrame:
    """Per borough as stored (NULL included): exact count of distinct non-NULL zip codes."""
    return group_count_distinct(crashes, "borough", "zip_code", out="zip_codes")


def casualty_totals(crashes: DataFrame) -> DataFrame:
    """Per non-NULL borough: persons injured and killed (NULLs ignored)."""
    return join_aggregates(crashes, "borough", "persons_injured", "persons_killed",
                           a_name="injured", b_name="killed")


def crash_borough_zip_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Per borough (NULL included), the exact number of distinct zip codes."""
    return borough_zip_counts(read_table(spark, tables, "crash_reports"))


def crash_casualty_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per non-NULL borough, persons injured and killed."""
    return casualty_totals(read_table(spark, tables, "crash_reports"))


CRASH_BOROUGH_ZIP_COUNTS_SQL = """
SELECT borough, COUNT(DISTINCT zip_code) AS zip_codes FROM crash_reports GROUP BY borough
"""

CRASH_CASUALTY_TOTALS_SQL = """
SELECT i.borough, i.injured, k.killed
FROM (SELECT borough, CAST(SUM(persons_injured) AS BIGINT) AS injured FROM crash_reports
      GROUP BY borough) i
JOIN (SELECT borough, CAST(SUM(persons_killed) AS BIGINT) AS killed FROM crash_reports
      GROUP BY borough) k ON i.borough = k.borough
"""
