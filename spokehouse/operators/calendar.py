"""The date dimension shared by all fact tables."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokehouse.functions.dates import date_key

CALENDAR_START_DATE = datetime.date(2010, 1, 1)
CALENDAR_END_DATE = datetime.date(2025, 12, 31)

_DAYS_PER_TASK = 500_000


def build_calendar(
    spark: SparkSession,
    start_date: datetime.date = CALENDAR_START_DATE,
    end_date: datetime.date = CALENDAR_END_DATE,
) -> DataFrame:
    """Return one row per day from ``start_date`` to ``end_date``, inclusive."""
    num_days = max((end_date - start_date).days + 1, 0)
    full_date = F.date_add(
        F.lit(start_date.isoformat()).cast("date"), F.col("id").cast("int")
    )
    return spark.range(num_days, numPartitions=num_days // _DAYS_PER_TASK + 1).select(
        date_key(full_date).alias("datekey"),
        full_date.alias("fulldate"),
        F.dayofmonth(full_date).alias("day"),
        F.month(full_date).alias("month"),
        F.year(full_date).alias("year"),
    )
