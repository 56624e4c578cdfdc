"""Booking status history reports. Status log rows without a known status are ignored."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lead,
    lit,
    struct,
    trunc,
)

from stayspark.functions.bookings import stay_revenue
from stayspark.functions.dates import MICROS_PER_HOUR, local_date, micros_between
from stayspark.functions.money import percentage, total
from stayspark.functions.payments import is_room_charge
from stayspark.history.changes import WRITE_ORDER, has_known_status
from stayspark.model.calendar import REPORTING_CALENDAR, Calendar
from stayspark.operators import nights, ordered
from stayspark.operators.joins import union_all


def last_write() -> Column:
    """Return an aggregate of the latest log row's timestamp, sequence number and status."""
    return F.max(struct(*WRITE_ORDER, "booking_status"))


def status_transition_summary(changes: DataFrame, bookings: DataFrame) -> DataFrame:
    """Summarize status transition counts and durations per channel from ``get_logged_changes``."""
    timed_changes = ordered.with_running_measures(
        changes,
        ["booking_id"],
        WRITE_ORDER,
        parents=bookings.select("booking_id", "booking_channel"),
        entered_at=ordered.running_lag("changed_at"),
    )
    hours_in_status = micros_between("entered_at", "changed_at") / MICROS_PER_HOUR
    total_outgoing = F.sum("transitions").over(
        Window.partitionBy("booking_channel", "previous_status")
    )
    group_keys = ("booking_channel", "previous_status", "new_status")
    return (
        timed_changes.filter("previous_status IS NOT NULL")
        .groupBy(*group_keys)
        .agg(
            count("*").alias("transitions"),
            count_distinct("booking_id").alias("bookings"),
            avg(hours_in_status).alias("avg_hours"),
            F.max(hours_in_status).alias("max_hours"),
        )
        .select(
            *group_keys,
            "transitions",
            "bookings",
            percentage("transitions", total_outgoing).alias("share_pct"),
            "avg_hours",
            "max_hours",
        )
    )


def month_end_status_counts(
    status_log: DataFrame, bookings: DataFrame, calendar: Calendar = REPORTING_CALENDAR
) -> DataFrame:
    """Return booking counts and value per hotel and status at each month end (UTC).

    The log is reduced to the latest row per booking and month, each valid until the next. These
    validity periods are aggregated per hotel before being exploded into months.
    """
    first_month = trunc(lit(calendar.first_day), "month")
    month = greatest(trunc(local_date("changed_at", "UTC"), "month"), first_month)
    next_change_month = lead("since").over(
        Window.partitionBy("booking_id").orderBy("since")
    )
    periods = (
        status_log.filter(has_known_status())
        .groupBy("booking_id", month.alias("since"))
        .agg(last_write()["booking_status"].alias("booking_status"))
        .filter(col("since") < lit(calendar.end))
        .withColumn("until", coalesce(next_change_month, lit(calendar.end)))
        .join(bookings.drop("booking_status"), "booking_id")
        .groupBy("property_id", "booking_status", "since", "until")
        .agg(count("*").alias("bookings"), F.sum(stay_revenue()).alias("booked_value"))
        .withColumnsRenamed({"since": "check_in_date", "until": "check_out_date"})
    )
    return (
        nights.split_by_month(periods)
        .groupBy("month_start", "property_id", "booking_status")
        .agg(
            F.sum("bookings").alias("bookings"),
            total("booked_value").alias("booked_value"),
        )
    )


def status_log_drift(status_log: DataFrame, bookings: DataFrame) -> DataFrame:
    """Reconcile stored booking statuses against the latest log rows and return the mismatches."""
    latest_statuses = (
        status_log.filter(has_known_status())
        .groupBy("booking_id")
        .agg(last_write().alias("last"))
        .selectExpr(
            "booking_id",
            "last.booking_status AS logged_status",
            "last.changed_at AS last_changed_at",
        )
    )
    problem_expr = """CASE WHEN logged_status IS NULL THEN 'no_log'
                      WHEN stored_status IS NULL THEN 'unknown_booking'
                      ELSE 'status_differs' END AS problem"""
    return (
        bookings.selectExpr("booking_id", "booking_status AS stored_status")
        .join(latest_statuses, "booking_id", "full")
        .filter("stored_status IS DISTINCT FROM logged_status")
        .selectExpr(
            "booking_id",
            problem_expr,
            "stored_status",
            "logged_status",
            "last_changed_at",
        )
    )


def booking_status_at_payment(payments: DataFrame, status_log: DataFrame) -> DataFrame:
    """Return the booking status as of each payment's processing time.

    This as-of join unions both tables into one timeline per booking and forward-fills the latest
    status. Status events sort before payments with the same timestamp.
    """
    status_events = status_log.filter(has_known_status()).selectExpr(
        "booking_id",
        "changed_at AS instant",
        "change_seq",
        "struct(booking_status, change_seq) AS write",
    )
    payment_events = payments.select(
        "booking_id",
        col("processed_at").alias("instant"),
        "payment_id",
        is_room_charge().alias("is_charge"),
    )
    timeline = ordered.with_running_measures(
        union_all([status_events, payment_events]),
        ["booking_id"],
        ["instant", "payment_id", "change_seq"],
        in_force=ordered.latest("write"),
    )
    return timeline.filter("payment_id IS NOT NULL").selectExpr(
        "payment_id",
        "booking_id",
        "in_force.booking_status AS status_at_payment",
        "in_force.change_seq",
        "is_charge AND in_force.booking_status <=> 'cancelled' AS charged_while_cancelled",
    )
