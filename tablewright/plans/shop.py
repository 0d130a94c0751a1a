"""Web-shop reports over ``shop_orders``, ``order_lines`` and ``products``.

Each job reads the tables from a folder of Parquet files and returns a lazy
DataFrame. Filters sit before the joins in the written plan only for the
reader; Catalyst pushes them into the Parquet scans either way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import exact_sum
from tablewright.functions.dates import date_parts, holiday_flag, utc_date
from tablewright.models.stages import DateFeatures
from tablewright.operators.relational import compare_keys, group_sum, top_k
from tablewright.storage import read_table


def enrich_order_lines(orders: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every order line with its order and its product (inner joins; repeated lines stay)."""
    return (lines.select("line_id", "order_id", "product_id", "quantity", "subtotal")
            .join(orders.select("order_id", "order_date", "order_status"), "order_id")
            .join(products.select("product_id", "product_name"), "product_id")
            .select("line_id", "order_id", "order_date", "order_status", "product_id",
                    "product_name", "quantity", "subtotal"))


def top_products(orders: DataFrame, lines: DataFrame, products: DataFrame,
                 status: str = "CANCELED", k: int = 10) -> DataFrame:
    """The ``k`` product names with the largest exact subtotal sum among orders whose
    status contains ``status`` (case-sensitive, untrimmed).

    Products sharing a name merge. A name whose subtotals are all NULL has a NULL
    total and ranks last; ties go to the smaller name. The final ranking is a
    per-partition top-k, so only ``k`` rows per partition reach the last task.
    """
    picked = orders.where(F.col("order_status").contains(status)).select("order_id")
    joined = (lines.select("order_id", "product_id", "subtotal")
              .join(picked, "order_id")
              .join(products.select("product_id", "product_name"), "product_id"))
    totals = joined.groupBy("product_name").agg(exact_sum("subtotal").alias("total"))
    return top_k(totals, [F.col("total").desc_nulls_last(), F.col("product_name").asc()], k)


def status_totals(orders: DataFrame) -> DataFrame:
    """Per status as stored (NULL is a status): order count and 64-bit sum of order ids."""
    return group_sum(orders, "order_status", "order_id", out="id_sum", count_as="orders")


def order_date_features(orders: DataFrame, calendar_path: str, country: str = "TR",
                        calendar_format: str = "parquet") -> DataFrame:
    """Calendar features of each order's UTC date through the savable ``DateFeatures`` stage."""
    stage = DateFeatures(inputCol="order_date", country=country, calendarPath=calendar_path,
                         calendarFormat=calendar_format, dateCol="order_day")
    return stage.transform(orders.select("order_id", "order_date")).select(
        "order_id", "order_day", "year", "month", "day_of_week", "is_holiday")


def daily_sales(orders: DataFrame, lines: DataFrame, calendar: DataFrame,
                country: str = "TR") -> DataFrame:
    """Per UTC sales day: distinct orders, units, exact revenue, and calendar features.

    Lines without an order drop out. The daily aggregate is pre-combined per
    partition, and the per-day distinct order count is an exact two-step
    distinct aggregate, so a busy day is spread over many tasks before it is merged.
    """
    joined = (lines.select("order_id", "quantity", "subtotal")
              .join(orders.select("order_id", utc_date("order_date").alias("sales_day")), "order_id"))
    days = joined.groupBy("sales_day").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("quantity").cast("long")).alias("units"),
        exact_sum("subtotal").alias("revenue"))
    days = date_parts(days, "sales_day")
    return holiday_flag(days, "sales_day", calendar, country).select(
        "sales_day", "orders", "units", "revenue", "year", "month", "day_of_week", "is_holiday")


# ------------------------------------------------------------- table jobs

def cancelled_top_products(spark: SparkSession, tables: str, status: str = "CANCELED",
                           k: int = 10) -> DataFrame:
    """Ten product names with the largest exact subtotal among orders whose status contains ``status``."""
    return top_products(read_table(spark, tables, "shop_orders"),
                        read_table(spark, tables, "order_lines"),
                        read_table(spark, tables, "products"), status, k)


def order_status_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Per order status as stored: number of orders and 64-bit sum of their ids."""
    return status_totals(read_table(spark, tables, "shop_orders"))


def order_line_enrichment(spark: SparkSession, tables: str) -> DataFrame:
    """Every order line with its order and its product (the shop reports' input)."""
    return enrich_order_lines(read_table(spark, tables, "shop_orders"),
                              read_table(spark, tables, "order_lines"),
                              read_table(spark, tables, "products"))


def order_date_features_job(spark: SparkSession, tables: str, country: str = "TR") -> DataFrame:
    """Year, month, day of week and holiday flag of each order's UTC date."""
    return order_date_features(read_table(spark, tables, "shop_orders"),
                               f"{tables.rstrip('/')}/public_holidays.parquet", country)


def daily_sales_features(spark: SparkSession, tables: str, country: str = "TR") -> DataFrame:
    """Daily orders, units and revenue with calendar features (forecasting input)."""
    return daily_sales(read_table(spark, tables, "shop_orders"),
                       read_table(spark, tables, "order_lines"),
                       read_table(spark, tables, "public_holidays"), country)


def shop_key_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    """Order and product ids that the order lines and their parent tables have or lack, with the lines at stake.

    Lines whose id is in 'lines only' are those that an inner join would drop.
    """
    lines = read_table(spark, tables, "order_lines")
    found = F.when(F.col("b_rows") == 0, "lines only").when(F.col("a_rows") == 0, "parent only").otherwise("both")
    compared = [compare_keys(lines, read_table(spark, tables, parent), key).select(
        F.lit(key).alias("id_column"), F.col(key).alias("id"), found.alias("found_in"), F.col("a_rows").alias("lines"))
        for key, parent in (("order_id", "shop_orders"), ("product_id", "products"))]
    return compared[0].unionByName(compared[1])


# ------------------------------------------------ the same results in DuckDB SQL, for tests

_RECONCILED = """
SELECT '{key}' AS id_column, coalesce(l.{key}, p.{key}) AS id,
       CASE WHEN p.{key} IS NULL THEN 'lines only' WHEN l.{key} IS NULL THEN 'parent only' ELSE 'both' END AS found_in,
       coalesce(n, 0) AS lines
FROM (SELECT {key}, COUNT(*) AS n FROM order_lines GROUP BY 1) l FULL JOIN (SELECT DISTINCT {key} FROM {parent}) p ON l.{key} = p.{key}
"""

SHOP_KEY_RECONCILIATION_SQL = (_RECONCILED.format(key="order_id", parent="shop_orders") + "UNION ALL"
                               + _RECONCILED.format(key="product_id", parent="products"))

CANCELLED_TOP_PRODUCTS_SQL = """
SELECT p.product_name,
       CAST(ROUND(SUM(CAST(l.subtotal AS DECIMAL(38,10))), 2) AS DOUBLE) AS total
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
WHERE o.order_status LIKE '%CANCELED%'
GROUP BY p.product_name
ORDER BY total DESC NULLS LAST, p.product_name
LIMIT 10
"""

ORDER_STATUS_TOTALS_SQL = """
SELECT order_status, COUNT(*) AS orders, CAST(SUM(order_id) AS BIGINT) AS id_sum
FROM shop_orders GROUP BY order_status
"""

ORDER_LINE_ENRICHMENT_SQL = """
SELECT l.line_id, l.order_id, o.order_date, o.order_status, l.product_id, p.product_name,
       l.quantity, l.subtotal
FROM order_lines l
JOIN shop_orders o ON l.order_id = o.order_id
JOIN products p ON l.product_id = p.product_id
"""

ORDER_DATE_FEATURES_SQL = """
WITH days AS (
  SELECT DISTINCT holiday_date FROM public_holidays WHERE upper(trim(country_code)) = 'TR'
), o AS (
  SELECT order_id, CAST(timezone('UTC', order_date) AS DATE) AS order_day FROM shop_orders
)
SELECT o.order_id, o.order_day,
       CAST(year(o.order_day) AS INTEGER) AS year,
       CAST(month(o.order_day) AS INTEGER) AS month,
       CAST(dayofweek(o.order_day) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN o.order_day IS NULL THEN NULL
            WHEN d.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
FROM o LEFT JOIN days d ON o.order_day = d.holiday_date
"""

DAILY_SALES_FEATURES_SQL = """
WITH j AS (
  SELECT l.order_id, l.quantity, l.subtotal,
         CAST(timezone('UTC', o.order_date) AS DATE) AS sales_day
  FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
), days AS (
  SELECT DISTINCT holiday_date FROM public_holidays WHERE upper(trim(country_code)) = 'TR'
), agg AS (
  SELECT sales_day, COUNT(DISTINCT order_id) AS orders, CAST(SUM(quantity) AS BIGINT) AS units,
         CAST(ROUND(SUM(CAST(subtotal AS DECIMAL(38,10))), 2) AS DOUBLE) AS revenue
  FROM j GROUP BY sales_day
)
SELECT a.sales_day, a.orders, a.units, a.revenue,
       CAST(year(a.sales_day) AS INTEGER) AS year,
       CAST(month(a.sales_day) AS INTEGER) AS month,
       CAST(dayofweek(a.sales_day) + 1 AS INTEGER) AS day_of_week,
       CASE WHEN d.holiday_date IS NOT NULL THEN 1 ELSE 0 END AS is_holiday
FROM agg a LEFT JOIN days d ON a.sales_day = d.holiday_date
"""


def part_top_names(spark: SparkSession, tables: str, status: str = "F", k: int = 10) -> DataFrame:
    """The same report on the order/line-item/part star schema: the ``k`` part names with
    the largest exact extended-price sum among orders whose status contains ``status``."""
    orders = read_table(spark, tables, "orders").select(
        F.col("o_orderkey").alias("order_id"), F.col("o_orderstatus").alias("order_status"))
    lines = read_table(spark, tables, "lineitem").select(
        F.col("l_orderkey").alias("order_id"), F.col("l_partkey").alias("product_id"),
        F.col("l_extendedprice").alias("subtotal"))
    parts = read_table(spark, tables, "part").select(
        F.col("p_partkey").alias("product_id"), F.col("p_name").alias("product_name"))
    return top_products(orders, lines, parts, status, k).withColumnsRenamed({"product_name": "p_name"})


PART_TOP_NAMES_SQL = """
SELECT p_name, CAST(ROUND(SUM(CAST(l_extendedprice AS DECIMAL(38,10))), 2) AS DOUBLE) AS total
FROM orders JOIN lineitem ON o_orderkey = l_orderkey JOIN part ON l_partkey = p_partkey
WHERE o_orderstatus LIKE '%F%'
GROUP BY p_name ORDER BY total DESC NULLS LAST, p_name LIMIT 10
"""
