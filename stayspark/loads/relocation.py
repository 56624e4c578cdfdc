"""Relocate upcoming bookings from inactive or double-booked rooms."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from stayspark.functions.bookings import holds_room
from stayspark.loads import update_checks
from stayspark.loads.insert import ConstraintViolation
from stayspark.model.audit import RELOCATIONS
from stayspark.model.core import BOOKINGS, BUSINESS_COLUMNS, ROOM_TYPES, ROOMS
from stayspark.operators import screening
from stayspark.operators.housing import allocate_rooms
from stayspark.operators.joins import lookup
from stayspark.operators.overlaps import admit_non_overlapping
from stayspark.shared_folder import stage
from stayspark.sources.warehouse import Merge, Warehouse

SOURCE_TABLES = (BOOKINGS, ROOMS, ROOM_TYPES)


def find_displaced_stays(bookings_df: DataFrame, rooms_df: DataFrame) -> DataFrame:
    """Return pending and confirmed bookings that need a different room, with the ``reason``."""
    checked_df = admit_non_overlapping(
        bookings_df.filter(holds_room()), ["booked_at", "booking_id"]
    )
    upcoming_df = checked_df.filter("booking_status IN ('pending', 'confirmed')")
    active_rooms_df = rooms_df.filter("is_active").selectExpr(
        "room_id", "property_id", "true AS is_usable"
    )
    reason = when(isnull("is_usable"), "room_unavailable").when(
        ~col("admitted"), "double_booked"
    )
    joined_df = lookup(upcoming_df, active_rooms_df, ["room_id", "property_id"])
    return joined_df.select(*bookings_df.columns, reason.alias("reason")).dropna(
        subset="reason"
    )


def relocate(warehouse: Warehouse, now: Column | None = None) -> None:
    """Move displaced bookings to available rooms with enough capacity in the same hotel, if any.

    Dates and rates are preserved. Relocations and unassigned bookings are recorded in the same
    commit. Retries are no-ops until a source table changes.
    """
    if warehouse.is_current(RELOCATIONS, *SOURCE_TABLES):
        return
    bookings_df, rooms_df, room_types_df = map(warehouse.read, SOURCE_TABLES)
    displaced_df = stage(find_displaced_stays(bookings_df, rooms_df))
    capacities_df = room_types_df.select("room_type_id", "max_occupancy")
    active_rooms_df = lookup(
        rooms_df.filter("is_active"), capacities_df, ["room_type_id"], "inner"
    )
    allocations_df = allocate_rooms(
        displaced_df.withColumn("party", expr("int(adults_count) + children_count")),
        active_rooms_df.select("room_id", "property_id", "max_occupancy"),
        bookings_df.filter(holds_room()),
    )
    new_rooms_df = allocations_df.selectExpr("booking_id", "room_id AS new_room_id")
    outcomes_df = stage(displaced_df.join(new_rooms_df, "booking_id", "left"))
    relocated_df = outcomes_df.dropna(subset="new_room_id").withColumns(
        {
            "before": struct(*BUSINESS_COLUMNS[BOOKINGS]),
            "room_id": col("new_room_id"),
            "updated_at": lit(datetime.now(UTC)) if now is None else now,
        }
    )
    _validate_relocations(
        warehouse, screening.init_outcomes(relocated_df.drop("reason"))
    )
    audit_df = outcomes_df.withColumnRenamed("room_id", "old_room_id")
    warehouse.commit(
        Merge(BOOKINGS, relocated_df),
        Merge(RELOCATIONS, audit_df, follows=SOURCE_TABLES),
    )


def _validate_relocations(warehouse: Warehouse, relocated_df: DataFrame) -> None:
    """Run the standard ``room_id`` update checks and raise if any relocation fails them."""
    for check in update_checks.get_update_checks(BOOKINGS, ["room_id"]):
        if (
            rejected_row := check(warehouse, BOOKINGS, relocated_df)
            .filter("outcome IS NOT NULL")
            .first()
        ):
            raise ConstraintViolation(
                f"Cannot move {rejected_row.booking_id}: {rejected_row.reason}"
            )
