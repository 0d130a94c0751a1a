"""A pipeline stage that adds calendar features, savable with the rest of a model."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import date_parts, holiday_flag, utc_date


class DateFeatures(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Date, year, month, day of week (Sunday = 1) and a holiday flag of one country.

    The holiday calendar is a table (``country_code``, ``holiday_date``) read from
    ``calendarPath``, so the saved stage names its calendar instead of embedding
    it and a reloaded pipeline gives the same output. A NULL input gives NULL in
    every derived column.
    """

    country = Param(Params._dummy(), "country", "country code of the holiday calendar",
                    typeConverter=TypeConverters.toString)
    calendarPath = Param(Params._dummy(), "calendarPath", "path of the holiday table",
                         typeConverter=TypeConverters.toString)
    calendarFormat = Param(Params._dummy(), "calendarFormat", "file format of the holiday table",
                           typeConverter=TypeConverters.toString)
    dateCol = Param(Params._dummy(), "dateCol", "output date column",
                    typeConverter=TypeConverters.toString)
    prefix = Param(Params._dummy(), "prefix", "prefix of the year/month/day_of_week columns",
                   typeConverter=TypeConverters.toString)
    holidayCol = Param(Params._dummy(), "holidayCol", "output holiday flag column",
                       typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "date", country: str = "TR", calendarPath: str = "",
                 calendarFormat: str = "parquet", dateCol: str = "day", prefix: str = "",
                 holidayCol: str = "is_holiday"):
        super().__init__()
        self._setDefault(country="TR", calendarFormat="parquet", dateCol="day", prefix="",
                         holidayCol="is_holiday", calendarPath="")
        self._set(inputCol=inputCol, country=country, calendarPath=calendarPath,
                  calendarFormat=calendarFormat, dateCol=dateCol, prefix=prefix,
                  holidayCol=holidayCol)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        spark = SparkSession.active()
        calendar = spark.read.format(self.getOrDefault(self.calendarFormat)).load(
            self.getOrDefault(self.calendarPath))
        day = self.getOrDefault(self.dateCol)
        out = dataset.withColumn(day, utc_date(self.getInputCol()))
        out = date_parts(out, day, self.getOrDefault(self.prefix))
        return holiday_flag(out, day, calendar, self.getOrDefault(self.country),
                            self.getOrDefault(self.holidayCol))
