"""Calendar features: parsing dates, date parts and a public-holiday flag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def parse_dates(col: Column | str, fmt: str = "yyyy-MM-dd") -> Column:
    """Text to date with a pattern; text that does not fit gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))


def date_parts(df: DataFrame, col: str, prefix: str = "") -> DataFrame:
    """Add year, month and day of week (Sunday = 1 ... Saturday = 7) of a date column."""
    d = F.col(col)
    return df.withColumns({
        f"{prefix}year": F.year(d),
        f"{prefix}month": F.month(d),
        f"{prefix}day_of_week": F.dayofweek(d),
    })


def holiday_dates(calendar: DataFrame, country: str, country_col: str = "country_code",
                  date_col: str = "holiday_date") -> DataFrame:
    """Distinct holiday dates of one country; codes compare trimmed and upper-cased.

    The result holds at most one row per calendar day, so it stays small
    (a few hundred rows per year of calendar) whatever the size of the fact table.
    """
    return (calendar
            .where(F.upper(F.trim(F.col(country_col))) == F.lit(country.strip().upper()))
            .select(F.col(date_col).cast("date").alias("_holiday_date"))
            .distinct())


def holiday_flag(df: DataFrame, date_col: str, calendar: DataFrame, country: str,
                 out: str = "is_holiday", country_col: str = "country_code",
                 holiday_col: str = "holiday_date") -> DataFrame:
    """Add ``out``: 1 on a holiday of ``country``, 0 otherwise, NULL for a NULL date.

    The calendar side is one row per day (see ``holiday_dates``), bounded by the
    days the calendar covers, so it is broadcast and the fact table is not shuffled.
    """
    days = holiday_dates(calendar, country, country_col, holiday_col)
    joined = df.join(F.broadcast(days), F.col(date_col) == F.col("_holiday_date"), "left")
    flag = (F.when(F.col(date_col).isNull(), F.lit(None).cast("int"))
            .when(F.col("_holiday_date").isNotNull(), F.lit(1)).otherwise(F.lit(0)))
    return joined.withColumn(out, flag).drop("_holiday_date")


def utc_date(col: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_from_unix_date(F.floor(F.unix_micros(c.cast("timestamp")) / F.lit(86_400_000_000)).cast("int"))


def parse_utc_timestamp(col: Column | str, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text in ``fmt`` read as a UTC wall-clock time; text that does not fit gives NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit(fmt + "X"))
