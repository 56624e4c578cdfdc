"""Expand stays to daily or monthly grain.

A stay is any row with ``check_in_date`` and ``check_out_date``. Its nights form the half-open
interval ``[check_in_date, check_out_date)``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    add_months,
    col,
    date_add,
    date_sub,
    explode,
    greatest,
    least,
    lit,
    sequence,
    trunc,
)

from stayspark.functions.bookings import has_nights, stay_nights
from stayspark.functions.dates import calendar_months_between
from stayspark.model.calendar import Calendar


def within(stays: DataFrame, calendar: Calendar) -> DataFrame:
    """Clip stays to the calendar's date range, dropping those with no nights in it."""
    first_day = lit(calendar.first_day)
    end = lit(calendar.end)
    overlaps_calendar = (col("check_in_date") < end) & (
        col("check_out_date") > first_day
    )
    return stays.filter(overlaps_calendar & has_nights()).withColumns(
        {
            "check_in_date": greatest("check_in_date", first_day),
            "check_out_date": least("check_out_date", end),
        }
    )


def with_calendar_span(df: DataFrame, calendar: Calendar) -> DataFrame:
    """Set stay dates to span the whole calendar, so rows can be exploded into a date spine."""
    return df.withColumns(
        {"check_in_date": lit(calendar.first_day), "check_out_date": lit(calendar.end)}
    )


def explode_nights(stays: DataFrame) -> DataFrame:
    """Explode stays into one row per night, replacing the stay dates with ``date_day``."""
    return (
        stays.filter(has_nights())
        .withColumn("_night", explode(sequence(lit(0), stay_nights() - 1)))
        .withColumn("date_day", date_add("check_in_date", "_night"))
        .drop("_night", "check_in_date", "check_out_date")
    )


def split_by_month(stays: DataFrame) -> DataFrame:
    """Split stays at month boundaries into one segment per ``month_start``."""
    max_month_offset = calendar_months_between(
        "check_in_date", date_sub("check_out_date", 1)
    )
    return (
        stays.filter(has_nights())
        .withColumn("_month", explode(sequence(lit(0), max_month_offset)))
        .withColumn(
            "month_start", add_months(trunc("check_in_date", "month"), "_month")
        )
        .withColumns(
            {
                "check_in_date": greatest("check_in_date", "month_start"),
                "check_out_date": least("check_out_date", add_months("month_start", 1)),
            }
        )
        .drop("_month")
    )
