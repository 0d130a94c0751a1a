"""Online-retail invoice-line reports over ``retail_lines``.

One stock code holds about a tenth of all lines and one country dominates, so
every grouping here is a partially aggregated one: each partition combines
its rows per key before the shuffle and a hot key costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import MONEY
from tablewright.functions.dates import utc_date
from tablewright.models.clustering import kmeans
from tablewright.models.features import scale_by_deviation, with_vector
from tablewright.operators.profile import column_summary
from tablewright.operators.relational import top_k
from tablewright.storage import read_table, stored


def top_stock_revenue(lines: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stock codes with the highest net revenue (quantity x unit price).

    Cancellation lines have negative quantities and subtract. The float price is
    widened exactly to double and each line's revenue summed as a decimal.
    """
    revenue = (F.col("quantity").cast("double") * F.col("unit_price").cast("double")).cast(MONEY)
    per_code = lines.groupBy("stock_code").agg(
        F.round(F.sum(revenue), 2).cast("double").alias("revenue"),
        F.count(F.lit(1)).alias("lines"))
    return top_k(per_code, [F.col("revenue").desc_nulls_last(), F.col("stock_code").asc()], k)


def cancellation_by_country(lines: DataFrame) -> DataFrame:
    """Per country: distinct invoices, distinct cancelled invoices (``C`` prefix) and their share.

    Distinct (country, invoice) pairs are formed first, so the later per-country
    count only sees one row per invoice and the pair shuffle spreads a dominant
    country over all tasks.
    """
    invoices = lines.select("country", "invoice_no").distinct()
    return (invoices.groupBy("country")
            .agg(F.count(F.col("invoice_no")).alias("invoices"),
                 F.count_if(F.col("invoice_no").startswith("C")).alias("cancelled"))
            .withColumn("cancel_share", F.try_divide(F.col("cancelled").cast("double"),
                                                      F.col("invoices"))))


def country_customers_approx(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per country, a HyperLogLog++ estimate of distinct non-NULL customers.

    The sketch is a fixed few kilobytes per country whatever the row count; with
    ``rsd=0.01`` the estimate's standard error is one percent.
    """
    return lines.groupBy("country").agg(
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers_approx"))


# ------------------------------------------------------------- table jobs

def retail_top_stock_revenue(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """Twenty stock codes with the highest net revenue, cancellations netted out."""
    return top_stock_revenue(read_table(spark, tables, "retail_lines"), k)


def retail_cancellation_by_country(spark: SparkSession, tables: str) -> DataFrame:
    """Per country: invoices, cancelled invoices and their share."""
    return cancellation_by_country(read_table(spark, tables, "retail_lines"))


def retail_column_summary(spark: SparkSession, tables: str) -> DataFrame:
    """Name, type and non-NULL count of every invoice-line column."""
    return column_summary(read_table(spark, tables, "retail_lines"))


def retail_country_customers_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Per country, an approximate distinct count of customers."""
    return country_customers_approx(read_table(spark, tables, "retail_lines"))


# ------------------------------------------------ the same results in DuckDB SQL, for tests

RETAIL_TOP_STOCK_REVENUE_SQL = """
SELECT stock_code,
       CAST(ROUND(SUM(CAST(quantity * CAST(unit_price AS DOUBLE) AS DECIMAL(38,10))), 2) AS DOUBLE)
         AS revenue,
       COUNT(*) AS lines
FROM retail_lines GROUP BY stock_code
ORDER BY revenue DESC NULLS LAST, stock_code LIMIT 20
"""

RETAIL_CANCELLATION_BY_COUNTRY_SQL = """
SELECT country, COUNT(DISTINCT invoice_no) AS invoices,
       COUNT(DISTINCT CASE WHEN invoice_no LIKE 'C%' THEN invoice_no END) AS cancelled,
       COUNT(DISTINCT CASE WHEN invoice_no LIKE 'C%' THEN invoice_no END)::DOUBLE
         / COUNT(DISTINCT invoice_no) AS cancel_share
FROM retail_lines GROUP BY country
"""

RETAIL_COLUMN_SUMMARY_SQL = """
SELECT 1 AS position, 'invoice_no' AS column_name, 'string' AS data_type, COUNT(invoice_no) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 2 AS position, 'stock_code' AS column_name, 'string' AS data_type, COUNT(stock_code) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 3 AS position, 'description' AS column_name, 'string' AS data_type, COUNT(description) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 4 AS position, 'quantity' AS column_name, 'int' AS data_type, COUNT(quantity) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 5 AS position, 'invoice_date' AS column_name, 'timestamp' AS data_type, COUNT(invoice_date) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 6 AS position, 'unit_price' AS column_name, 'float' AS data_type, COUNT(unit_price) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 7 AS position, 'customer_id' AS column_name, 'string' AS data_type, COUNT(customer_id) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
UNION ALL
SELECT 8 AS position, 'country' AS column_name, 'string' AS data_type, COUNT(country) AS non_null,
       COUNT(*) AS total_rows FROM retail_lines
"""

RETAIL_COUNTRY_CUSTOMERS_EXACT_SQL = """
SELECT country, COUNT(DISTINCT customer_id)::DOUBLE AS customers_exact
FROM retail_lines GROUP BY country
"""


def retail_basket_pairs(spark: SparkSession, tables: str, least_support: float = 0.01) -> DataFrame:
    """Ordered pairs of stock codes bought together in at least ``least_support`` of all baskets.

    A basket is the distinct codes of one invoice that isn't cancelled. Only codes that
    reach the support alone can reach it in a pair, so at most ``1 / least_support`` times the
    mean basket size of them take part, and each basket pairs its own few with each other.
    """
    lines = read_table(spark, tables, "retail_lines").where(~F.col("invoice_no").startswith("C"))
    items = lines.select("invoice_no", "stock_code").distinct()
    total = items.select("invoice_no").distinct().count()
    common = items.groupBy("stock_code").agg(F.count("*").alias("n")).where(F.col("n") >= least_support * total)
    baskets = (items.join(common.select("stock_code"), "stock_code").groupBy("invoice_no")
               .agg(F.collect_list("stock_code").alias("codes")).where(F.size("codes") > 1))
    pairs = (baskets.select("codes", F.explode("codes").alias("stock_code"))
             .select("stock_code", F.explode("codes").alias("other_code")).where("stock_code <> other_code")
             .groupBy("stock_code", "other_code").agg(F.count("*").alias("baskets"))
             .where(F.col("baskets") >= least_support * total))
    other = common.select(F.col("stock_code").alias("other_code"), F.col("n").alias("m"))
    return pairs.join(common, "stock_code").join(other, "other_code").select(
        "stock_code", "other_code", "baskets", (F.col("baskets") / total).alias("support"),
        (F.col("baskets") / F.col("n")).alias("confidence"),
        (F.col("baskets") / F.col("n") / (F.col("m") / total)).alias("lift"))


RETAIL_BASKET_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT invoice_no, stock_code FROM retail_lines WHERE NOT starts_with(invoice_no, 'C')),
t AS (SELECT COUNT(DISTINCT invoice_no) AS total FROM i),
c AS (SELECT stock_code, COUNT(*) AS n FROM i GROUP BY 1),
p AS (
  SELECT a.stock_code, b.stock_code AS other_code, COUNT(*) AS baskets
  FROM i a JOIN i b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code GROUP BY 1, 2
)
SELECT p.stock_code, other_code, baskets, baskets / total AS support, baskets / c.n AS confidence,
       baskets / c.n / (d.n / total) AS lift
FROM p JOIN c ON c.stock_code = p.stock_code JOIN c d ON d.stock_code = other_code, t
WHERE baskets >= 0.01 * total
"""


def customer_habits(lines: DataFrame) -> DataFrame:
    """Per customer: days since the last purchase, invoices that aren't cancelled, and money spent.

    Days count to the latest line of any customer; cancelled lines subtract. Lines without a
    customer are left out. Lines are summed per invoice first, so a customer with very many
    lines is spread over tasks.
    """
    spent = F.col("quantity").cast("double") * F.col("unit_price").cast("double")
    invoices = lines.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "invoice_no").agg(
        F.max("invoice_date").alias("last"), F.sum(spent).alias("spend"))
    people = stored(invoices.groupBy("customer_id").agg(
        utc_date(F.max("last")).alias("last"), F.count_if(~F.col("invoice_no").startswith("C")).alias("invoices"),
        F.sum("spend").alias("spend")), "customer_habits")
    latest = people.agg(F.max("last")).first()[0]
    return people.select("customer_id", F.date_diff(F.lit(latest).cast("date"), "last").alias("recency_days"), "invoices", "spend")


def retail_customer_segments(spark: SparkSession, tables: str, k: int = 3) -> DataFrame:
    """Customers in ``k`` segments by how recently, how often and for how much they bought."""
    habits = customer_habits(read_table(spark, tables, "retail_lines"))
    values = ["recency_days", "invoices", "spend"]
    scaled = with_vector(scale_by_deviation(habits, values, suffix="_scaled"), [f"{c}_scaled" for c in values]).persist()
    if scaled.isEmpty():
        return habits.withColumn("segment", F.lit(0))
    model = kmeans(k, prediction="segment").fit(scaled)
    return model.transform(scaled).select("customer_id", *values, "segment")


CUSTOMER_HABITS_SQL = """
SELECT customer_id, date_diff('day', max(invoice_date AT TIME ZONE 'UTC')::DATE,
         (SELECT max(invoice_date AT TIME ZONE 'UTC')::DATE FROM retail_lines WHERE customer_id IS NOT NULL)) AS recency_days,
       COUNT(DISTINCT invoice_no) FILTER (NOT starts_with(invoice_no, 'C')) AS invoices,
       SUM(quantity * unit_price::DOUBLE) AS spend
FROM retail_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""
