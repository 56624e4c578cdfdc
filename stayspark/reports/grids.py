"""Dense grids of available room nights, occupied room nights and revenue per hotel and period.

These three measures are additive, so every occupancy report is a rollup of one of these grids.
Bookings are aggregated before any join, and periods without sales are filled in by expanding each
hotel's inventory across the calendar.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from stayspark.functions.bookings import is_completed, stay_nights, stay_revenue
from stayspark.functions.money import percentage, ratio, total
from stayspark.model.analytics import DAILY_PERFORMANCE
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.model.table import DAILY_MONEY
from stayspark.operators import nights
from stayspark.operators.conform import conform

SALES_MEASURES = ("occupied_room_nights", "gross_room_revenue")


def rates(
    revenue_col: str = "gross_room_revenue",
    occupied_col: str = "occupied_room_nights",
    available_col: str = "available_room_nights",
) -> dict[str, Column]:
    """Build occupancy, average daily rate (ADR) and revenue per available room (RevPAR) columns."""
    return {
        "occupancy_rate_pct": percentage(occupied_col, available_col),
        "adr": ratio(revenue_col, occupied_col),
        "revpar": ratio(revenue_col, available_col),
    }


def room_inventory(rooms: DataFrame, key: str = "property_id") -> DataFrame:
    """Count rooms per hotel or room type. Active rooms count as available every night."""
    return rooms.groupBy(key).agg(
        count("*").alias("total_rooms"),
        count_if("is_active").alias("available_room_nights"),
    )


def nightly_totals(stays: DataFrame, sign: Column) -> DataFrame:
    """Sum nights and revenue per hotel and day. A ``sign`` of 1 adds a stay and -1 retracts it."""
    rate = col("agreed_nightly_rate")
    signed_rate = when(sign < 0, -rate).otherwise(rate)
    return (
        nights.explode_nights(stays)
        .groupBy("property_id", "date_day")
        .agg(
            F.sum(sign).alias("occupied_room_nights"),
            F.sum(signed_rate).cast(DAILY_MONEY).alias("gross_room_revenue"),
        )
    )


def stay_room_nights(bookings: DataFrame) -> DataFrame:
    """Sum completed-stay nights and revenue per hotel and day, omitting days without sales."""
    return nightly_totals(bookings.filter(is_completed()), lit(1))


def monthly_sales(
    bookings: DataFrame, group_keys: Sequence[str], calendar: Calendar
) -> DataFrame:
    """Sum completed-stay nights and revenue per group and month, without exploding by night."""
    return (
        nights.split_by_month(nights.within(bookings.filter(is_completed()), calendar))
        .groupBy(*group_keys, "month_start")
        .agg(
            F.sum(stay_nights()).alias("occupied_room_nights"),
            total(stay_revenue()).alias("gross_room_revenue"),
        )
    )


def build_hotel_day_grid(
    bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Build the daily capacity and sales grid, with hotel attributes, for hotels that have rooms.

    Stays in inactive rooms are included, so occupied room nights can exceed available room nights.
    """
    inventory = hotels.join(room_inventory(rooms), "property_id")
    capacity = nights.explode_nights(nights.with_calendar_span(inventory, calendar))
    sales = stay_room_nights(nights.within(bookings, calendar))
    return _join_sales_to_capacity(capacity, sales, ["property_id", "date_day"])


def daily_property_performance(daily_grid: DataFrame) -> DataFrame:
    """Add occupancy, ADR and RevPAR to the hotel-day grid and conform it to the daily schema."""
    return conform(daily_grid.withColumns(rates()), DAILY_PERFORMANCE)


def build_hotel_month_grid(
    bookings: DataFrame,
    rooms: DataFrame,
    hotels: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Build the monthly rollup of ``build_hotel_day_grid`` directly, on about 1/30 of the rows."""
    inventory = hotels.join(room_inventory(rooms), "property_id")
    sales = monthly_sales(bookings, ["property_id"], calendar)
    return _join_sales_to_capacity(
        _monthly_capacity(inventory, calendar), sales, ["property_id", "month_start"]
    )


def build_room_type_month_grid(
    bookings: DataFrame,
    rooms: DataFrame,
    room_types: DataFrame,
    calendar: Calendar = REPORTING_CALENDAR,
) -> DataFrame:
    """Build the monthly capacity and sales grid for room types that have rooms."""
    inventory = room_types.join(room_inventory(rooms, "room_type_id"), "room_type_id")
    sales = (
        monthly_sales(bookings, ["room_id"], calendar)
        .join(rooms, "room_id")
        .groupBy("room_type_id", "month_start")
        .agg(
            F.sum("occupied_room_nights").alias("occupied_room_nights"),
            total("gross_room_revenue").alias("gross_room_revenue"),
        )
    )
    return _join_sales_to_capacity(
        _monthly_capacity(inventory, calendar), sales, ["room_type_id", "month_start"]
    )


def _monthly_capacity(inventory: DataFrame, calendar: Calendar) -> DataFrame:
    return (
        nights.split_by_month(nights.with_calendar_span(inventory, calendar))
        .withColumn(
            "available_room_nights", col("available_room_nights") * stay_nights()
        )
        .drop("check_in_date", "check_out_date")
    )


def _join_sales_to_capacity(
    capacity: DataFrame, sales: DataFrame, join_keys: list[str]
) -> DataFrame:
    return capacity.join(sales, join_keys, "left").fillna(
        0, subset=list(SALES_MEASURES)
    )
