"""Predicates and measures over booking columns.

Metrics use three status groups, which are not complements of each other: completed bookings earn
revenue, cancelled bookings count as cancellations (no-shows do not), and active bookings hold
a room.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, datediff, expr

from stayspark.functions.dates import local_date
from stayspark.model.core import STAY_NIGHTS, STAY_REVENUE
from stayspark.model.vocabulary import DEFAULT_TIMEZONE, RELEASED_STATUSES


def is_completed() -> Column:
    """Return whether the guest has checked out."""
    return col("booking_status") == "checked_out"


def is_cancelled() -> Column:
    """Return whether the booking was cancelled."""
    return col("booking_status") == "cancelled"


def is_active() -> Column:
    """The booking has not given its room back, which includes unknown statuses."""
    return ~col("booking_status").isin(*RELEASED_STATUSES)


def has_nights() -> Column:
    """Return whether the stay covers at least one night. The check-out date is exclusive."""
    return col("check_out_date") > col("check_in_date")


def holds_room() -> Column:
    """Return whether the booking is active and reserves its room for at least one night."""
    return is_active() & has_nights()


def stays_overlap(left: Column, right: Column) -> Column:
    """Return whether two stay structs overlap. Both must cover at least one night."""
    return (left["check_in_date"] < right["check_out_date"]) & (
        right["check_in_date"] < left["check_out_date"]
    )


def stay_nights() -> Column:
    """Return the length of stay in nights; zero or negative if check-out is not after check-in."""
    return expr(STAY_NIGHTS)


def stay_revenue() -> Column:
    """Return nights multiplied by the agreed nightly rate, in a type that cannot overflow."""
    return expr(STAY_REVENUE)


def lead_time_days(zone: str = DEFAULT_TIMEZONE) -> Column:
    """Return the days from booking to check-in; negative if booked after the check-in date."""
    return datediff("check_in_date", local_date("booked_at", zone))
