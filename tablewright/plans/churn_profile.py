"""Profiles of the telecom churn table ``churn_accounts``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.profile import (cardinality_profile, column_covariance, column_moments,
                                           null_profile, ordered_value_counts)
from tablewright.storage import read_table

# Numeric usage columns profiled by the moments and covariance reports.
USAGE_COLUMNS = ["monthly_revenue", "monthly_minutes", "total_recurring_charge",
                 "overage_minutes", "roaming_calls", "dropped_calls"]

# Category columns and the label, profiled by the value-count report.
CATEGORY_COLUMNS = ["children_in_hh", "handset_web_capable", "homeownership", "credit_rating",
                    "occupation", "marital_status", "prizm_code"]


def churn_null_profile(spark: SparkSession, tables: str, empty_is_null: bool = True) -> DataFrame:
    """Missing values of every churn column (empty strings count on text columns)."""
    return null_profile(read_table(spark, tables, "churn_accounts"), empty_is_null).select(
        "position", "column_name", "missing", "has_missing")


def churn_cardinality_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct values of every churn column, NULL counting as one."""
    return cardinality_profile(read_table(spark, tables, "churn_accounts")).select(
        "column_name", "distinct_values")


def churn_value_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Frequencies of every category value and of the label, largest first."""
    return ordered_value_counts(read_table(spark, tables, "churn_accounts"),
                                CATEGORY_COLUMNS + ["churn"])


def churn_column_moments(spark: SparkSession, tables: str) -> DataFrame:
    """Mean, population variance and deviation of each usage column."""
    return column_moments(read_table(spark, tables, "churn_accounts"), USAGE_COLUMNS)


def churn_column_covariance(spark: SparkSession, tables: str) -> DataFrame:
    """Population covariance of every pair of usage columns."""
    return column_covariance(read_table(spark, tables, "churn_accounts"), USAGE_COLUMNS)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts) + "\n"


CHURN_ALL_COLUMNS = [
    ("customer_id", False), ("service_area", True), ("churn", True), ("monthly_revenue", False),
    ("monthly_minutes", False), ("total_recurring_charge", False), ("overage_minutes", False),
    ("roaming_calls", False), ("dropped_calls", False), ("months_in_service", False),
    ("current_equipment_days", False), ("handsets", False), ("age_hh1", False),
    ("children_in_hh", True), ("handset_web_capable", True), ("homeownership", True),
    ("credit_rating", True), ("occupation", True), ("marital_status", True), ("prizm_code", True),
]

CHURN_NULL_PROFILE_SQL = _union([
    f"SELECT {i + 1} AS position, '{c}' AS column_name, "
    f"COUNT_IF({c} IS NULL{f' OR {c} = ' + chr(39) * 2 if s else ''}) AS missing, "
    f"COUNT_IF({c} IS NULL{f' OR {c} = ' + chr(39) * 2 if s else ''}) > 0 AS has_missing "
    f"FROM churn_accounts"
    for i, (c, s) in enumerate(CHURN_ALL_COLUMNS)])

CHURN_CARDINALITY_PROFILE_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT(DISTINCT {c}) + MAX(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END)"
    f" AS distinct_values FROM churn_accounts"
    for c, _ in CHURN_ALL_COLUMNS])

CHURN_VALUE_COUNTS_SQL = "SELECT * FROM (\n" + _union([
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, COUNT(*) AS rows "
    f"FROM churn_accounts GROUP BY {c}" for c in CATEGORY_COLUMNS + ["churn"]]) + \
    ") ORDER BY rows DESC, column_name, value ASC NULLS FIRST\n"

CHURN_COLUMN_MOMENTS_SQL = _union([
    f"SELECT '{c}' AS column_name, COUNT({c}) AS non_null, AVG({c}) AS mean, VAR_POP({c}) AS variance,"
    f" STDDEV_POP({c}) AS stddev FROM churn_accounts" for c in USAGE_COLUMNS])

CHURN_COLUMN_COVARIANCE_SQL = _union([
    f"SELECT '{a}' AS column_a, '{b}' AS column_b, "
    f"COUNT_IF({a} IS NOT NULL AND {b} IS NOT NULL) AS pairs, "
    f"COVAR_POP({a}, {b}) AS covariance FROM churn_accounts"
    for i, a in enumerate(USAGE_COLUMNS) for b in USAGE_COLUMNS[i + 1:]])
