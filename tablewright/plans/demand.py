"""Daily demand per product, forecast from the calendar."""

from __future__ import annotations

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import date_parts, holiday_flag, parse_dates, utc_date
from tablewright.operators.relational import filter_in
from tablewright.sources.files import csv_scan_typed
from tablewright.storage import stored

SOLD = ("COMPLETE", "CLOSED")


def daily_product_sales(orders: DataFrame, lines: DataFrame, statuses: tuple[str, ...] = SOLD) -> DataFrame:
    """(sales_day, product_id, units): units sold per UTC day and product in orders of the given statuses, the day as text."""
    sold = filter_in(orders, "order_status", statuses).select("order_id", utc_date("order_date").cast("string").alias("sales_day"))
    return (lines.select("order_id", "product_id", "quantity").join(sold, "order_id")
            .groupBy("sales_day", "product_id").agg(F.sum(F.col("quantity").cast("long")).alias("units")))


def product_days(sales: DataFrame, first: datetime.date, last: datetime.date, products: DataFrame) -> DataFrame:
    """Every product of ``products`` on every day from ``first`` to ``last``, with 0 units where nothing was sold."""
    days = F.explode(F.sequence(F.lit(first), F.lit(last))).alias("sales_day")
    return products.select("product_id", days).join(sales, ["product_id", "sales_day"], "left").na.fill(0, ["units"])


def with_calendar(days: DataFrame, habits: DataFrame, holidays: DataFrame, country: str) -> DataFrame:
    """Product-days with year, month, day of week and holiday, and how well the product sells."""
    dated = holiday_flag(date_parts(days, "sales_day"), "sales_day", holidays, country)
    known = dated.join(habits, "product_id")
    return known.withColumn("on_holiday", F.col("usual") * F.col("is_holiday"))


def forecast_demand(spark: SparkSession, sales_file: str, holidays: DataFrame, cutoff: str = "2024-10-01",
                    country: str = "TR") -> DataFrame:
    """Units per product and day from the cutoff on, as sold and as forecast.

    ``sales_file`` is CSV with a header: sales_day as 'yyyy-MM-dd' text, product_id and units, one line per day and
    product with sales. A product's usual units a day, the calendar and holidays of ``country`` explain the
    units of a linear regression, fitted on all product-days before the cutoff, those without sales included. Sales from the cutoff on
    are only reported. Products first sold from then on have no forecast; lines whose day is no date are left out.
    """
    read = csv_scan_typed(spark, sales_file, "sales_day string, product_id bigint, units bigint")
    sales = stored(read.withColumn("sales_day", parse_dates("sales_day")).where("sales_day IS NOT NULL"), "product_sales")
    start = datetime.date.fromisoformat(cutoff)
    first, last = sales.agg(F.min("sales_day"), F.max("sales_day")).first()
    schema = "sales_day date, product_id bigint, units bigint, prediction double"
    if first is None or first >= start or last < start:
        return spark.createDataFrame([], schema)
    before = F.col("sales_day") < F.lit(start)
    training_days = (start - first).days
    habits = stored(sales.where(before).groupBy("product_id").agg((F.sum("units") / training_days).alias("usual")), "product_habits")
    known = product_days(sales.where(before), first, start - datetime.timedelta(days=1), habits)
    train = with_calendar(known, habits, holidays, country)
    model = Pipeline(stages=[
        OneHotEncoder(inputCols=["month", "day_of_week"], outputCols=["months", "weekdays"], handleInvalid="keep"),
        VectorAssembler(inputCols=["usual", "on_holiday", "is_holiday", "year", "months", "weekdays"], outputCol="features"),
        LinearRegression(labelCol="units", regParam=1e-4),
    ]).fit(train)
    asked = product_days(sales.where(~before), start, last, habits)
    return model.transform(with_calendar(asked, habits, holidays, country)).select("sales_day", "product_id", "units", "prediction")
