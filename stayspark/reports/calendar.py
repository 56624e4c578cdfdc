"""The date dimension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_format,
    lit,
    month,
    quarter,
    weekday,
    weekofyear,
    year,
)

from stayspark.model.analytics import DATE_DIMENSION
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.operators.conform import conform

SATURDAY = 6


def date_dimension(
    spark: SparkSession, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Build one row per day with its calendar attributes. Weeks and weekdays follow ISO 8601."""
    day = date_add(lit(calendar.first_day), col("id").cast("int"))
    day_of_week = weekday(day) + 1
    days = spark.range(calendar.days, numPartitions=1).withColumns(
        {
            "date_day": day,
            "calendar_year": year(day),
            "calendar_quarter": quarter(day),
            "calendar_month": month(day),
            "month_name": date_format(day, "MMMM"),
            "week_of_year": weekofyear(day),
            "day_of_week": day_of_week,
            "is_weekend": day_of_week >= SATURDAY,
        }
    )
    return conform(days, DATE_DIMENSION)
