"""Materialization of the daily performance model as a warehouse table."""

from stayspark.model.analytics import DAILY_PERFORMANCE, DAILY_SOURCES
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.reports import grids
from stayspark.sources.warehouse import Replace, Warehouse


def rebuild_daily_model(
    warehouse: Warehouse, calendar: Calendar = REPORTING_CALENDAR
) -> Replace:
    """Return a ``Replace`` that fully refreshes the daily model from the warehouse's tables."""
    hotel_days = grids.build_hotel_day_grid(
        *map(warehouse.read, DAILY_SOURCES), calendar
    )
    return Replace(
        DAILY_PERFORMANCE,
        grids.daily_property_performance(hotel_days),
        follows=DAILY_SOURCES,
    )
