"""The calendar dimension: validation of a delivered calendar, or generation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardscope.sources.schemas import CALENDAR_SCHEMA


class CalendarError(ValueError):
    """Raised when a calendar violates the dimension's rules."""


def validate_calendar(calendar: DataFrame) -> DataFrame:
    """Check the calendar and return it unchanged.

    Dates must be unique and gap-free, ``weekend`` must be true exactly on
    Saturdays and Sundays, and the month bounds must be the first and last
    date of each date's month.  All rules are checked in one aggregation.
    """
    d = F.col("date")
    stats = calendar.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(d).alias("distinct_dates"),
        F.count_if(d.isNull()).alias("null_dates"),
        F.min(d).alias("first"),
        F.max(d).alias("last"),
        F.count_if(~F.coalesce(F.col("weekend") == (F.weekday(d) >= 5), F.lit(False)))
        .alias("bad_weekend"),
        F.count_if(~F.coalesce((F.col("first_date_of_month") == F.trunc(d, "month"))
                               & (F.col("last_date_of_month") == F.last_day(d)), F.lit(False)))
        .alias("bad_month_bounds"),
    ).first()
    problems = []
    if stats["null_dates"]:
        problems.append(f"{stats['null_dates']} NULL dates")
    if stats["rows"] != stats["distinct_dates"] + stats["null_dates"]:
        problems.append("repeated dates")
    if stats["rows"] and stats["distinct_dates"] != (stats["last"] - stats["first"]).days + 1:
        problems.append("gaps between dates")
    if stats["bad_weekend"]:
        problems.append(f"{stats['bad_weekend']} rows with a wrong weekend flag")
    if stats["bad_month_bounds"]:
        problems.append(f"{stats['bad_month_bounds']} rows with wrong month bounds")
    if problems:
        raise CalendarError("invalid calendar: " + ", ".join(problems))
    return calendar


def generate_calendar(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per date from ``start`` to ``end`` inclusive, with the 13 dimension columns."""
    days = (end - start).days + 1
    d = F.col("date")
    cal = spark.range(days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("date"))
    cal = cal.select(
        d,
        F.date_format(d, "EEEE").alias("day_of_week"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.month(d).alias("month_number"),
        F.weekofyear(d).alias("week_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter_number"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string")).alias("quarter_name"),
        (F.weekday(d) >= 5).alias("weekend"),
        F.trunc(d, "month").alias("first_date_of_month"),
        F.last_day(d).alias("last_date_of_month"),
    )
    return cal.select([F.col(f.name).cast(f.dataType) for f in CALENDAR_SCHEMA.fields])
