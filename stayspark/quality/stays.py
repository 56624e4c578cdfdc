"""Detect double bookings before a write and resolve those already stored."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from stayspark.functions.bookings import holds_room
from stayspark.operators import overlaps
from stayspark.operators.joins import lookup


def check_stay_exclusion(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return incoming stays that overlap other bookings, with stored and incoming conflict counts.

    Rows with the same ``booking_reference`` are redeliveries of one booking and do not conflict.
    Overlaps are therefore counted both per room and per room and reference, and the second count
    is subtracted from the first.
    """
    incoming = incoming.filter(holds_room())
    columns = (*overlaps.ROOM_SPAN_COLUMNS, "booking_reference")
    stays = (
        overlaps.filter_overlap_candidates(stored.filter(holds_room()), incoming)
        .selectExpr(*columns, "false AS is_incoming")
        .unionByName(incoming.selectExpr(*columns, "true AS is_incoming"))
    )
    is_incoming = col("is_incoming")

    with_counts = incoming
    for scope, group_keys in {
        "room": ["room_id"],
        "own": ["room_id", "booking_reference"],
    }.items():
        counts = overlaps.count_overlaps(
            stays, group_keys, stored=~is_incoming, incoming=is_incoming
        )
        join_keys = [*group_keys, *overlaps.SPAN_COLUMNS]
        with_counts = lookup(
            with_counts,
            counts.select(*join_keys, struct("stored", "incoming").alias(scope)),
            join_keys,
        )
    return with_counts.selectExpr(
        *incoming.columns,
        "room.stored - own.stored AS stored_conflicts",
        "room.incoming - own.incoming AS incoming_conflicts",
    ).filter("stored_conflicts + incoming_conflicts > 0")


def first_come_stay_admission(bookings: DataFrame) -> DataFrame:
    """Determine which active bookings keep their room on a first-come, first-served basis."""
    admissions = overlaps.admit_non_overlapping(
        bookings.filter(holds_room()), ["booked_at", "booking_id"]
    )
    blocked_by = col("blocker.booking_id").alias("blocked_by")
    return admissions.select("booking_id", "room_id", "admitted", blocked_by)
