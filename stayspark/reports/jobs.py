"""Job entry points that run the reports against a data directory or a warehouse.

Jobs that publish tables take a warehouse ``root``, whose tables take precedence over those in the
data directory. If no root is given, they create a new warehouse.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stayspark.model.analytics import DAILY_PERFORMANCE, DAILY_SOURCES
from stayspark.model.calendar import SNAPSHOT_DAY
from stayspark.model.core import (
    BOOKINGS,
    GUESTS,
    HOTELS,
    PAYMENTS,
    ROOM_TYPES,
    ROOMS,
    TABLES,
)
from stayspark.model.raw import STATUS_LOG
from stayspark.reports import cash, demand, grids, guests, occupancy, star
from stayspark.reports.daily_model import rebuild_daily_model
from stayspark.shared_folder import checkpoint
from stayspark.sources.inputs import Places, read_input, read_inputs
from stayspark.sources.warehouse import Warehouse


def _load_hotel_day_grid(spark: SparkSession, data_dir: Places) -> DataFrame:
    return grids.build_hotel_day_grid(
        *read_inputs(spark, data_dir, BOOKINGS, ROOMS, HOTELS)
    )


def _load_hotel_month_grid(spark: SparkSession, data_dir: Places) -> DataFrame:
    return grids.build_hotel_month_grid(
        *read_inputs(spark, data_dir, BOOKINGS, ROOMS, HOTELS)
    )


def property_inventory(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Count each hotel's total rooms and rooms available per night."""
    return grids.room_inventory(read_input(spark, data_dir, ROOMS))


def stay_room_nights(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Sum the room nights and revenue of completed stays per hotel and day."""
    return grids.stay_room_nights(read_input(spark, data_dir, BOOKINGS))


def daily_property_performance(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish occupancy, ADR and RevPAR per hotel and calendar day, including days with no sales."""
    warehouse = Warehouse(spark, root).attach(data_dir, *DAILY_SOURCES)
    warehouse.commit(rebuild_daily_model(warehouse))
    return warehouse.read(DAILY_PERFORMANCE)


def monthly_revenue_occupancy(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report monthly revenue, occupancy, ADR and RevPAR across all hotels."""
    return occupancy.monthly_revenue_occupancy(_load_hotel_month_grid(spark, data_dir))


def portfolio_kpis(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report revenue, occupancy, ADR and RevPAR for all hotels and the full calendar in one row."""
    return occupancy.portfolio_kpis(_load_hotel_month_grid(spark, data_dir))


def property_performance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Rank hotels by revenue, with their occupancy, ADR and RevPAR."""
    return occupancy.property_performance(_load_hotel_month_grid(spark, data_dir))


def monthly_seasonality(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report revenue, occupancy, ADR and RevPAR by month of year."""
    return occupancy.monthly_seasonality(_load_hotel_month_grid(spark, data_dir))


def kpi_rollup(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the KPI rollup used for dashboard drill-down by location and period."""
    rollup = occupancy.kpi_rollup(_load_hotel_month_grid(spark, [root, data_dir]))
    return Warehouse(spark, root).publish("analytics.kpi_rollup", rollup)


def year_over_year_performance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Compare each hotel's monthly results year over year to separate growth from seasonality."""
    return occupancy.year_over_year_performance(_load_hotel_month_grid(spark, data_dir))


def rolling_property_performance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report each hotel's occupancy, ADR and RevPAR over trailing 7-day and 28-day windows."""
    return occupancy.rolling_property_performance(_load_hotel_day_grid(spark, data_dir))


def room_type_monthly_performance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report revenue, occupancy, ADR and RevPAR per room type and month."""
    room_type_grid = grids.build_room_type_month_grid(
        *read_inputs(spark, data_dir, BOOKINGS, ROOMS, ROOM_TYPES)
    )
    return occupancy.room_type_monthly_performance(room_type_grid)


def booking_lead_time(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report each booking's lead time in days."""
    return demand.booking_lead_time(read_input(spark, data_dir, BOOKINGS))


def cancellation_by_lead_time(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report cancellation rates by channel and lead-time cohort."""
    return demand.cancellation_by_lead_time(read_input(spark, data_dir, BOOKINGS))


def approx_lead_time_quantiles(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report lead-time percentiles per channel and status to show the spread that a mean hides."""
    return demand.lead_time_quantiles(read_input(spark, data_dir, BOOKINGS))


def room_type_channel_performance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Rank combinations of hotel, room type and channel by revenue."""
    return demand.room_type_channel_performance(
        *read_inputs(spark, data_dir, BOOKINGS, HOTELS, ROOMS, ROOM_TYPES)
    )


def monthly_channel_mix(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Break down each hotel's monthly revenue by channel."""
    return demand.monthly_channel_mix(read_input(spark, data_dir, BOOKINGS))


def length_of_stay_profile(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report revenue by length of stay to inform minimum-stay rules and discounts."""
    return demand.length_of_stay_profile(read_input(spark, data_dir, BOOKINGS))


def booking_pace(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report on-the-books nights and revenue per hotel and month at 60, 30, 7 and 0 days ahead."""
    return demand.booking_pace(read_input(spark, data_dir, BOOKINGS))


def room_availability(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List the date ranges during which each active room is available."""
    return demand.room_availability(*read_inputs(spark, data_dir, ROOMS, BOOKINGS))


def overbooked_nights(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List the nights on which a hotel's active bookings exceed its capacity."""
    return demand.overbooked_nights(*read_inputs(spark, data_dir, ROOMS, BOOKINGS))


def cancelled_night_resale(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report how many cancelled nights were resold and the revenue lost on the rest."""
    return demand.cancelled_night_resale(read_input(spark, data_dir, BOOKINGS))


def guest_lifetime_metrics(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report each guest's completed stay count and lifetime revenue."""
    return guests.guest_lifetime_metrics(
        *read_inputs(spark, data_dir, GUESTS, BOOKINGS)
    )


def guest_segments(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Segment guests by completed stay count and report each segment's lifetime value."""
    return guests.guest_segments(guest_lifetime_metrics(spark, data_dir))


def guest_cohort_retention(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report monthly retention for guest cohorts defined by month of first stay."""
    return guests.guest_cohort_retention(
        *read_inputs(spark, data_dir, BOOKINGS, GUESTS)
    )


def guest_return_gaps(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Number each guest's stays and compute the days between consecutive stays."""
    return guests.guest_return_gaps(*read_inputs(spark, data_dir, BOOKINGS, GUESTS))


def top_guests_by_property(spark: SparkSession, data_dir: Places) -> DataFrame:
    """List each hotel's top ten guests by revenue."""
    return guests.top_guests_by_property(
        *read_inputs(spark, data_dir, BOOKINGS, GUESTS)
    )


def guest_revenue_deciles(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report revenue share by decile for guests with completed stays."""
    bookings, guest_profiles = read_inputs(spark, data_dir, BOOKINGS, GUESTS)
    guest_totals = guests.of_known_guests(guests.stay_totals(bookings), guest_profiles)
    return guests.guest_revenue_deciles(
        checkpoint(guest_totals.select("guest_id", "lifetime_room_revenue"))
    )


def approx_active_guests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish HyperLogLog sketches per hotel and month, and estimate distinct guests from them."""
    sketches = guests.guest_sketches(read_input(spark, [root, data_dir], BOOKINGS))
    published_sketches = Warehouse(spark, root).publish(
        "analytics.guest_sketches", sketches
    )
    return guests.approx_active_guests(published_sketches)


def executive_snapshot(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Summarize booking, revenue, cash and guest KPIs in one row."""
    return cash.executive_snapshot(*read_inputs(spark, data_dir, BOOKINGS, PAYMENTS))


def monthly_cash_flow(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Sum cash inflows and outflows per hotel, month, currency and payment method."""
    return cash.monthly_cash_flow(*read_inputs(spark, data_dir, PAYMENTS, BOOKINGS))


def booking_running_balance(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Build an account statement with a running balance for each booking."""
    return cash.booking_running_balance(
        *read_inputs(spark, data_dir, PAYMENTS, BOOKINGS)
    )


def receivables_aging(
    spark: SparkSession, data_dir: Places, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Group the outstanding balances of checked-out guests into aging buckets."""
    return cash.receivables_aging(
        *read_inputs(spark, data_dir, BOOKINGS, PAYMENTS), today
    )


def payment_retry_recovery(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Report charge failure and retry success rates per provider and payment method."""
    return cash.payment_retry_recovery(read_input(spark, data_dir, PAYMENTS))


def publish_booking_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish the bookings star schema for dashboards and return facts with dimension labels."""
    warehouse = Warehouse(spark, root).attach(data_dir, *TABLES)
    star.publish_star_schema(warehouse, read_input(spark, data_dir, STATUS_LOG))
    return star.read_labelled_facts(warehouse)
