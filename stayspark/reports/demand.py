"""Booking demand reports: lead times, channels, cancellations, pace and room availability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc_nulls_last,
    explode,
    expr,
    greatest,
    least,
    lit,
    rank,
    when,
)

from stayspark.functions.bands import Bands
from stayspark.functions.bookings import (
    has_nights,
    is_active,
    is_cancelled,
    is_completed,
    lead_time_days,
    stay_nights,
    stay_revenue,
)
from stayspark.functions.dates import local_date
from stayspark.functions.money import percentage, ratio, total
from stayspark.model.calendar import REPORTING_CALENDAR, SALES_CALENDAR, Calendar
from stayspark.model.table import TOTAL_MONEY
from stayspark.model.vocabulary import DEFAULT_TIMEZONE
from stayspark.operators import nights
from stayspark.operators.joins import lookup, union_all
from stayspark.reports.grids import monthly_sales, room_inventory

LEAD_TIME_COHORTS = Bands((0, 8, 31, 61), " days")
STAY_LENGTHS = Bands((1, 2, 3, 5, 8, 29))
PERCENTILES = (10, 25, 50, 75, 90, 99)
PACE_DAYS = (0, 7, 30, 60)


def booking_lead_time(
    bookings: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
    cohorts: Bands = LEAD_TIME_COHORTS,
) -> DataFrame:
    """Return each booking's lead time and cohort. Negative lead times fall in the first cohort."""
    return bookings.select(
        "booking_id",
        local_date("booked_at", zone).alias("booked_date"),
        lead_time_days(zone).alias("lead_time_days"),
    ).withColumn("lead_time_cohort", cohorts.label(col("lead_time_days")))


def cancellation_by_lead_time(
    bookings: DataFrame,
    zone: str = DEFAULT_TIMEZONE,
    cohorts: Bands = LEAD_TIME_COHORTS,
) -> DataFrame:
    """Compute the cancellation rate and average lead time per channel and lead-time cohort."""
    return (
        bookings.withColumn("days", lead_time_days(zone))
        .groupBy("booking_channel", cohorts.index(col("days")).alias("cohort"))
        .agg(
            count("*").alias("total_bookings"),
            count_if(is_cancelled()).alias("cancelled_bookings"),
            F.sum("days").alias("days"),
        )
        .orderBy("booking_channel", "cohort")
        .select(
            "booking_channel",
            cohorts.label_at(col("cohort")).alias("lead_time_cohort"),
            "total_bookings",
            "cancelled_bookings",
            percentage("cancelled_bookings", "total_bookings").alias(
                "cancellation_rate_pct"
            ),
            ratio("days", "total_bookings", places=1).alias("avg_lead_time_days"),
        )
    )


def lead_time_quantiles(
    bookings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute lead-time percentiles per channel and status.

    Lead times are whole days, so a histogram by day is as compact and mergeable as a quantile
    sketch, and yields exact nearest-rank percentiles.
    """
    group_keys = ("booking_channel", "booking_status")
    group_window = Window.partitionBy(*group_keys)
    return (
        bookings.groupBy(*group_keys, lead_time_days(zone).alias("lead_time_days"))
        .agg(count("*").alias("on_day"))
        .withColumns(
            {
                "up_to_day": F.sum("on_day").over(
                    group_window.orderBy("lead_time_days")
                ),
                "bookings": F.sum("on_day").over(group_window),
            }
        )
        .withColumn("percentile", explode(lit(list(percentiles))))
        .withColumn("rank", expr("greatest((percentile * bookings + 99) div 100, 1)"))
        .filter("rank > up_to_day - on_day AND rank <= up_to_day")
        .select(*group_keys, "percentile", "bookings", "lead_time_days")
    )


def room_type_channel_performance(
    bookings: DataFrame, hotels: DataFrame, rooms: DataFrame, room_types: DataFrame
) -> DataFrame:
    """Compute volume, revenue, cancellation rate and average rate per hotel, room type and channel.

    Hotels are grouped by code and room types by name. The rate is averaged over completed bookings,
    not nights. Bookings are pre-aggregated by room, so the joins process only a few rows per room.
    """
    aggregations = {
        "total_bookings": count("*"),
        "completed_bookings": count_if(is_completed()),
        "cancelled_bookings": count_if(is_cancelled()),
        "revenue": F.sum(when(is_completed(), stay_revenue())),
        "rates": F.sum(when(is_completed(), col("agreed_nightly_rate"))),
    }
    room_totals = bookings.groupBy("property_id", "room_id", "booking_channel").agg(
        *(agg_expr.alias(name) for name, agg_expr in aggregations.items())
    )
    room_type_names = rooms.join(room_types, "room_type_id").select(
        "room_id", "room_type_name"
    )
    group_keys = ("property_code", "room_type_name", "booking_channel")
    return (
        room_totals.join(room_type_names, "room_id")
        .join(hotels.select("property_id", "property_code"), "property_id")
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregations))
        .select(
            *group_keys,
            "total_bookings",
            "completed_bookings",
            col("revenue").cast(TOTAL_MONEY).alias("completed_room_revenue"),
            percentage("cancelled_bookings", "total_bookings").alias(
                "cancellation_rate_pct"
            ),
            ratio("rates", "completed_bookings").alias("avg_nightly_rate"),
        )
        .orderBy(desc_nulls_last("completed_room_revenue"), *group_keys)
    )


def monthly_channel_mix(
    bookings: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Compute each channel's revenue, revenue share and rank per hotel and month."""
    hotel_month_window = Window.partitionBy("property_id", "month_start")
    revenue = col("gross_room_revenue")
    return monthly_sales(bookings, ["property_id", "booking_channel"], calendar).select(
        "property_id",
        "month_start",
        "booking_channel",
        col("occupied_room_nights").alias("room_nights"),
        revenue.alias("room_revenue"),
        ratio(revenue, "occupied_room_nights").alias("adr"),
        percentage(revenue, F.sum(revenue).over(hotel_month_window)).alias(
            "revenue_share_pct"
        ),
        rank().over(hotel_month_window.orderBy(revenue.desc())).alias("revenue_rank"),
    )


def length_of_stay_profile(
    bookings: DataFrame, length_bands: Bands = STAY_LENGTHS
) -> DataFrame:
    """Aggregate completed stays by hotel, channel and length, with their share of hotel revenue."""
    stay_length = length_bands.label(stay_nights()).alias("stay_length")
    hotel_revenue = F.sum("room_revenue").over(Window.partitionBy("property_id"))
    return (
        bookings.filter(is_completed() & has_nights())
        .groupBy("property_id", "booking_channel", stay_length)
        .agg(
            count("*").alias("completed_stays"),
            F.sum(stay_nights()).alias("room_nights"),
            total(stay_revenue()).alias("room_revenue"),
        )
        .withColumn("adr", ratio("room_revenue", "room_nights"))
        .withColumn("revenue_share_pct", percentage("room_revenue", hotel_revenue))
    )


def booking_pace(
    bookings: DataFrame,
    days_before: Sequence[int] = PACE_DAYS,
    calendar: Calendar = REPORTING_CALENDAR,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Compute on-the-books room nights and revenue per hotel, month and ``days_before`` offset.

    At an offset of d days, a booking contributes its nights from d days after it was made until d
    days after it was cancelled. This range is contiguous, so stays need not be exploded by night.
    """
    effective_from = date_add(local_date("booked_at", zone), "days_before")
    effective_until = date_add(local_date("cancelled_at", zone), "days_before")
    on_books = bookings.withColumn(
        "days_before", explode(lit(list(days_before)))
    ).withColumns(
        {
            "check_in_date": greatest("check_in_date", effective_from),
            "check_out_date": least("check_out_date", effective_until),
        }
    )
    return (
        nights.split_by_month(nights.within(on_books, calendar))
        .groupBy("property_id", "month_start", "days_before")
        .agg(
            F.sum(stay_nights()).alias("room_nights"),
            total(stay_revenue()).alias("room_revenue"),
        )
    )


def room_availability(
    rooms: DataFrame, bookings: DataFrame, calendar: Calendar = SALES_CALENDAR
) -> DataFrame:
    """Return the maximal date ranges during which each active room is available.

    A room is available from the latest preceding check-out until the next check-in. A sentinel
    check-in at the end of the calendar closes the last range. Bookings are pre-aggregated, so the
    window sorts only one row per room and check-in date.
    """
    active_rooms = rooms.filter("is_active").select("room_id", "property_id")
    sentinel_rows = active_rooms.select(
        "room_id", lit(calendar.end).alias("check_in_date")
    )
    active_bookings = nights.within(bookings.filter(is_active()), calendar)
    preceding_window = (
        Window.partitionBy("room_id")
        .orderBy("free_until")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    free_from = coalesce(
        F.max("held_until").over(preceding_window), lit(calendar.first_day)
    )
    return (
        union_all([active_bookings, sentinel_rows])
        .groupBy("room_id", col("check_in_date").alias("free_until"))
        .agg(F.max("check_out_date").alias("held_until"))
        .select("room_id", free_from.alias("free_from"), "free_until")
        .withColumn("free_nights", datediff("free_until", "free_from"))
        .filter("free_nights > 0")
        .join(active_rooms, "room_id")
    )


def overbooked_nights(rooms: DataFrame, bookings: DataFrame) -> DataFrame:
    """Return the dates on which a hotel has more active bookings than active rooms.

    Reassigning rooms cannot resolve these shortfalls. No date filter is applied, and a hotel that
    is unknown or has no rooms is treated as having zero capacity.
    """
    return (
        nights.explode_nights(bookings.filter(is_active()))
        .groupBy("property_id", "date_day")
        .agg(count("*").alias("booked_room_nights"))
        .join(room_inventory(rooms), "property_id", "left")
        .select(
            "property_id", "date_day", "available_room_nights", "booked_room_nights"
        )
        .fillna(0)
        .withColumn("rooms_short", expr("booked_room_nights - available_room_nights"))
        .filter("rooms_short > 0")
    )


def cancelled_night_resale(
    bookings: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Count cancelled nights resold as completed stays, and sum the revenue lost on the rest.

    Each stay's nights within a month are encoded as a bitmask. A room's sold nights are the bitwise
    OR of its completed stays' masks. ANDing that with a cancellation's mask gives the resold nights.
    """
    stays = nights.within(bookings, calendar).withColumn(
        "first_night", col("check_in_date")
    )
    night_bitmask = expr(
        "shiftleft(shiftleft(1L, datediff(check_out_date, check_in_date)) - 1, day(check_in_date))"
    )
    monthly_stays = nights.split_by_month(stays).withColumn("night_bits", night_bitmask)
    sold_bitmasks = (
        monthly_stays.filter(is_completed())
        .groupBy("room_id", "month_start")
        .agg(bit_or("night_bits").alias("sold_bits"))
    )
    resold_nights = expr("bit_count(night_bits & coalesce(sold_bits, 0))")
    return (
        lookup(
            monthly_stays.filter(is_cancelled()),
            sold_bitmasks,
            ["room_id", "month_start"],
        )
        .groupBy("property_id", "booking_channel")
        .agg(
            count_if(col("check_in_date") == col("first_night")).alias(
                "cancelled_bookings"
            ),
            F.sum(stay_nights()).alias("cancelled_nights"),
            F.sum(resold_nights).alias("resold_nights"),
            total(stay_revenue()).alias("cancelled_revenue"),
            total((stay_nights() - resold_nights) * col("agreed_nightly_rate")).alias(
                "lost_revenue"
            ),
        )
    )
