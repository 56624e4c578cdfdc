"""Allocate available rooms to stays iteratively, until no remaining stay fits any room.

Comparing every stay with every room in its hotel is quadratic, and a sweep over a hotel's calendar
would run in a single task. Instead, stays with the same hotel, dates and party size are grouped
into one *request*, so the calendar bounds the number of requests. In each iteration, a request's
available rooms are hashed into one bucket per stay, each stay claims a room from its bucket, and
``admit_non_overlapping`` resolves conflicts. Each iteration allocates a large share of the stays,
so few iterations are needed.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    min_by,
    pmod,
    struct,
    trunc,
    xxhash64,
)

from stayspark.operators import ordered
from stayspark.operators.joins import lookup, union_all
from stayspark.operators.nights import split_by_month
from stayspark.operators.overlaps import (
    ROOM_SPAN_COLUMNS,
    SPAN_COLUMNS,
    admit_non_overlapping,
)
from stayspark.shared_folder import checkpoint

_REQUEST_COLUMNS = ("property_id", *SPAN_COLUMNS, "party")


def allocate_rooms(
    stays: DataFrame, rooms: DataFrame, occupied: DataFrame
) -> DataFrame:
    """Return the ``booking_id``, new ``room_id`` and dates of each stay that is allocated a room.

    ``stays`` needs ``booking_id``, ``property_id``, the stay dates and the ``party`` size.
    ``rooms`` needs ``property_id`` and ``max_occupancy``; ``occupied`` lists their booked intervals.
    """
    pending = checkpoint(stays.select("booking_id", *_REQUEST_COLUMNS))
    date_bounds = pending.groupBy("property_id").agg(
        F.min(SPAN_COLUMNS[0]), F.max(SPAN_COLUMNS[1])
    )
    rooms = lookup(
        rooms,
        date_bounds.toDF("property_id", "first_day", "end"),
        ["property_id"],
        "inner",
    )
    rooms = checkpoint(rooms)
    occupied = lookup(
        occupied, rooms.select("room_id", "first_day", "end"), ["room_id"], "inner"
    )
    occupied = occupied.filter(
        "check_in_date < end AND check_out_date > first_day"
    ).select(*ROOM_SPAN_COLUMNS)
    allocations = [
        checkpoint(
            occupied.distinct().withColumn("booking_id", lit(None).cast("string"))
        )
    ]
    for iteration in count():
        claims = checkpoint(
            _claims(
                pending, _find_free_intervals(rooms, union_all(allocations)), iteration
            )
        )
        if claims.isEmpty():
            return union_all(allocations).filter("booking_id IS NOT NULL")
        resolved = admit_non_overlapping(
            claims.filter("room_id IS NOT NULL"), ["booking_id"]
        )
        allocations.append(
            checkpoint(
                resolved.filter("admitted").select("booking_id", *ROOM_SPAN_COLUMNS)
            )
        )
        pending = checkpoint(
            claims.drop("room_id").join(allocations[-1], "booking_id", "left_anti")
        )


def _find_free_intervals(rooms: DataFrame, occupied: DataFrame) -> DataFrame:
    """Return each room's free intervals, from the latest prior check-out to the next check-in."""
    end_sentinels = rooms.selectExpr("room_id", "end AS check_in_date")
    room_window = Window.partitionBy("room_id").orderBy("check_in_date")
    held_until = F.max("check_out_date").over(
        room_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_all([occupied, end_sentinels])
        .select(
            "room_id",
            held_until.alias("held_until"),
            col(SPAN_COLUMNS[0]).alias("free_until"),
        )
        .join(rooms, "room_id")
        .withColumn("free_from", greatest("held_until", "first_day"))
        .filter("free_from < free_until")
    )


def _claims(pending: DataFrame, free_intervals: DataFrame, iteration: int) -> DataFrame:
    """Propose a ``room_id`` for each pending stay that fits at least one available room.

    ``room_id`` is null if no room hashes to the stay's bucket (``lot``).
    """
    requests = pending.groupBy(*_REQUEST_COLUMNS).count()
    availability = free_intervals.selectExpr(
        "*", "free_from AS check_in_date", "free_until AS check_out_date"
    )
    room_hash = xxhash64("room_id", *SPAN_COLUMNS, "party", lit(iteration))
    candidate_rooms = checkpoint(
        requests.withColumn("month_start", trunc("check_in_date", "month"))
        .join(
            split_by_month(availability).drop(*SPAN_COLUMNS),
            ["property_id", "month_start"],
        )
        .filter("free_from <= check_in_date AND check_out_date <= free_until")
        .filter("party <= max_occupancy")
        .groupBy(*_REQUEST_COLUMNS, (pmod(room_hash, col("count")) + 1).alias("lot"))
        .agg(min_by("room_id", struct(room_hash, "room_id")).alias("room_id"))
    )
    eligible = lookup(
        pending,
        candidate_rooms.select(*_REQUEST_COLUMNS).distinct(),
        _REQUEST_COLUMNS,
        "left_semi",
    )
    eligible = ordered.with_running_measures(
        eligible, _REQUEST_COLUMNS, ["booking_id"], lot=ordered.running_row_number()
    )
    return eligible.join(candidate_rooms, [*_REQUEST_COLUMNS, "lot"], "left").drop(
        "lot"
    )
