"""Dashboard star schema: one fact row per booking, with hotel, room, guest and date dimensions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from stayspark.functions.bookings import lead_time_days, stay_nights, stay_revenue
from stayspark.model import core
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.model.table import TOTAL_MONEY
from stayspark.operators.joins import lookup, union_all
from stayspark.reports.calendar import date_dimension
from stayspark.reports.cash import cash_totals
from stayspark.sources.warehouse import Replace, Warehouse

FACT_TABLE = "analytics.booking_facts"
ARRIVAL_DATES_TABLE = "analytics.arrival_dates"
# Maps each foreign key in the fact table to its dimension table.
DIMENSION_TABLES = {
    "property_id": "analytics.hotel_dimension",
    "room_id": "analytics.room_dimension",
    "guest_id": "analytics.guest_dimension",
}
# Key and label of each dimension's unknown member. Orphaned facts map to it so joins keep them.
UNKNOWN = "unknown"

MILESTONE_COLUMNS = ("confirmed_at", "checked_in_at", "checked_out_at")
CASH_COLUMNS = ("captured_amount", "refunded_amount")


def publish_star_schema(warehouse: Warehouse, status_log: DataFrame) -> None:
    """Rebuild the fact table and its four dimensions from the core tables in a single commit."""
    hotels, room_types, rooms, guests, bookings, payments = map(
        warehouse.read, core.TABLES
    )
    room_type_names = room_types.select("room_type_id", "room_type_name")
    rooms_with_type = lookup(rooms, room_type_names, ["room_type_id"]).fillna(
        UNKNOWN, "room_type_name"
    )
    dimensions = {
        "property_id": hotels.select(
            "property_id", "property_code", "property_name", "city"
        ),
        "room_id": rooms_with_type.select(
            "room_id", "room_number", "room_type_name", "is_active"
        ),
        "guest_id": guests.select(
            "guest_id", "guest_reference", "city", "country_code"
        ),
    }
    facts = booking_facts(bookings, payments, status_log)
    for key, dimension in dimensions.items():
        joined = lookup(facts, dimension.selectExpr(key, f"{key} AS _known"), [key])
        facts = joined.withColumn(key, coalesce("_known", lit(UNKNOWN))).drop("_known")
    warehouse.commit(
        Replace(FACT_TABLE, facts),
        Replace(
            ARRIVAL_DATES_TABLE,
            date_dimension(warehouse.spark, _arrival_calendar(bookings)),
        ),
        *(
            Replace(DIMENSION_TABLES[key], _with_unknown_member(dimension))
            for key, dimension in dimensions.items()
        ),
    )


def booking_facts(
    bookings: DataFrame, payments: DataFrame, status_log: DataFrame
) -> DataFrame:
    """Build one fact row per booking with stay measures, milestone timestamps and cash totals.

    Payments and the status log are aggregated per booking before the joins.
    """

    def status_changed_at(status: str) -> Column:
        return when(col("booking_status") == status, col("changed_at"))

    milestones = status_log.groupBy("booking_id").agg(
        F.min(status_changed_at("confirmed")),
        F.min(status_changed_at("checked_in")),
        F.max(status_changed_at("checked_out")),
    )
    return (
        bookings.join(
            milestones.toDF("booking_id", *MILESTONE_COLUMNS), "booking_id", "left"
        )
        .join(payments.groupBy("booking_id").agg(*cash_totals()), "booking_id", "left")
        .select(
            *("booking_id", *DIMENSION_TABLES, "check_in_date", "booking_status"),
            *("booking_channel", "currency_code"),
            lead_time_days().alias("lead_time_days"),
            stay_nights().alias("stay_nights"),
            stay_revenue().cast(TOTAL_MONEY).alias("room_revenue_amount"),
            *MILESTONE_COLUMNS,
            *CASH_COLUMNS,
        )
        .fillna(0, list(CASH_COLUMNS))
    )


def read_labelled_facts(warehouse: Warehouse) -> DataFrame:
    """Read the published fact table and join in the main label of each dimension."""
    label_cols = ("property_code", "room_type_name", "guest_reference")
    weeks = warehouse.read(ARRIVAL_DATES_TABLE).select("date_day", "week_of_year")
    facts = warehouse.read(FACT_TABLE)
    facts = lookup(
        facts, weeks.toDF("check_in_date", "arrival_week"), ["check_in_date"], "inner"
    )
    for (key, table_name), label_col in zip(DIMENSION_TABLES.items(), label_cols):
        facts = lookup(
            facts, warehouse.read(table_name).select(key, label_col), [key], "inner"
        )
    return facts.select(
        *("booking_id", *label_cols, "booking_status", "check_in_date", "arrival_week"),
        *(
            "lead_time_days",
            "stay_nights",
            "room_revenue_amount",
            *MILESTONE_COLUMNS,
            *CASH_COLUMNS,
        ),
    )


def _with_unknown_member(dimension: DataFrame) -> DataFrame:
    unknown_cols = (
        lit(UNKNOWN).alias(name)
        for name, dtype in dimension.dtypes
        if dtype == "string"
    )
    return union_all(
        [
            dimension,
            dimension.sparkSession.range(1, numPartitions=1).select(*unknown_cols),
        ]
    )


def _arrival_calendar(bookings: DataFrame) -> Calendar:
    """Return the reporting calendar, extended to cover every check-in date."""
    check_in_bounds = bookings.agg(
        F.min("check_in_date"), F.max("check_in_date")
    ).first()
    dates = [
        REPORTING_CALENDAR.first_day,
        REPORTING_CALENDAR.last_day,
        *filter(None, check_in_bounds),
    ]
    return Calendar(min(dates), max(dates))
