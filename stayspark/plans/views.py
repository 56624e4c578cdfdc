"""Expose the tables and the daily model as SQL views for analysts."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from stayspark.model import core
from stayspark.model.analytics import DAILY_PERFORMANCE, DATE_DIMENSION
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.model.table import Table
from stayspark.operators.conform import conform
from stayspark.reports import grids
from stayspark.reports.calendar import date_dimension

WEEKDAY_TOTALS_SQL = """
    SELECT property_id,
           day_of_week,
           is_weekend,
           CAST(sum(gross_room_revenue) AS DECIMAL(18, 2)) AS total_room_revenue,
           sum(occupied_room_nights) AS occupied_room_nights,
           sum(available_room_nights) AS available_room_nights
    FROM daily_property_performance JOIN date_dimension USING (date_day)
    GROUP BY ALL
"""


def register_views(
    spark: SparkSession,
    read: Callable[[Table], DataFrame],
    calendar: Calendar = REPORTING_CALENDAR,
) -> None:
    """Create temporary views of the core tables, the date dimension and the daily model.

    ``read`` loads a core table, e.g. ``Warehouse.read``. The views are not materialized, so
    predicate pushdown and column pruning apply to the underlying files.
    """
    views = {table: conform(read(table), table) for table in core.TABLES}
    daily_grid = grids.build_hotel_day_grid(
        views[core.BOOKINGS], views[core.ROOMS], views[core.HOTELS], calendar
    )
    views[DATE_DIMENSION] = date_dimension(spark, calendar)
    views[DAILY_PERFORMANCE] = grids.daily_property_performance(daily_grid)
    for table, df in views.items():
        df.createOrReplaceTempView(table.name)


def weekday_performance(spark: SparkSession) -> DataFrame:
    """Query the registered views for each hotel's performance by day of week."""
    return spark.sql(WEEKDAY_TOTALS_SQL).withColumns(grids.rates("total_room_revenue"))
