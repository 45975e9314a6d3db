"""Calendar columns of the time dimension, from a ``date`` column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column, first_date: Column) -> list[Column]:
    """The 17 columns of a calendar row, in dimension order.

    ``week_of_year`` is the ISO-8601 week while ``year`` stays the calendar
    year (2021-01-01 is week 53 of year 2021); ``day_of_week`` counts from
    Monday = 0. Names are English.
    """
    return [
        (F.datediff(date, first_date) + 1).cast("bigint").alias("sk_time"),
        date.alias("date"),
        F.year(date).alias("year"),
        F.quarter(date).alias("quarter"),
        F.month(date).alias("month"),
        F.dayofmonth(date).alias("day_of_month"),
        F.weekofyear(date).alias("week_of_year"),
        F.weekday(date).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day_name"),
        F.date_format(date, "EEE").alias("day_abbr"),
        F.date_format(date, "MMMM").alias("month_name"),
        F.date_format(date, "MMM").alias("month_abbr"),
        F.date_format(date, "yyyy-MM-dd").alias("date_text"),
        F.date_format(date, "yyyy").alias("year_text"),
        F.concat(F.lit("Q"), F.quarter(date).cast("string")).alias("quarter_name"),
        F.lpad(F.dayofmonth(date).cast("string"), 2, "0").alias("day_of_month_text"),
        F.lpad(F.weekofyear(date).cast("string"), 2, "0").alias("week_of_year_text"),
    ]
