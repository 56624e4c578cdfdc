"""Load hotels and room types, and generate their room inventory."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnull, lit, when

from stayspark.derived.rooms import expand_room_inventory
from stayspark.loads.keys import lookup_id
from stayspark.loads.landing import validation_errors, read_feed
from stayspark.loads.records import build_audit_changes, build_insert_rows
from stayspark.model.core import HOTELS, ROOM_TYPES, ROOMS
from stayspark.model.raw import CATALOG, HOTEL_FEED, ROOM_TYPE_FEED, Feed
from stayspark.model.table import Table
from stayspark.operators import screening
from stayspark.operators.conform import apply_defaults, assign_keys
from stayspark.operators.joins import union_all
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import Append, JobStep, Warehouse


def load_master_data(
    warehouse: Warehouse, catalog: DataFrame, step: JobStep | None = None
) -> DataFrame:
    """Insert a catalog's new hotels, then its new room types, then the missing rooms of any type.

    Each stage sees the previous stage's inserts. Returns one row per new hotel, room type and room.
    """
    stored_hotels_df = warehouse.read(HOTELS)
    stored_types_df = warehouse.read(ROOM_TYPES)

    hotel_outcomes_df = _classify_rows(
        _validate_feed(catalog, HOTEL_FEED), stored_hotels_df, HOTELS
    )
    new_hotels_df = build_insert_rows(hotel_outcomes_df, HOTELS)
    hotels_df = union_all([stored_hotels_df, new_hotels_df]).select(
        "property_id", "property_code"
    )

    unresolved_reason = when(isnull("property_id"), "no single match for property_code")
    incoming_types_df = lookup_id(
        _validate_feed(catalog, ROOM_TYPE_FEED), hotels_df, HOTELS
    )
    incoming_types_df = screening.reject(
        incoming_types_df, "unresolved", unresolved_reason
    )
    type_outcomes_df = _classify_rows(incoming_types_df, stored_types_df, ROOM_TYPES)
    new_types_df = build_insert_rows(type_outcomes_df, ROOM_TYPES)

    room_types_df = union_all(
        [stored_types_df.join(hotels_df, "property_id"), new_types_df]
    )
    new_rooms_df = checkpoint(
        _generate_missing_rooms(room_types_df, warehouse.read(ROOMS))
    )

    outcomes_df = union_all(
        [hotel_outcomes_df, type_outcomes_df, _reject_unknown_kinds(catalog)]
    )
    warehouse.commit(
        Append(HOTELS, new_hotels_df),
        Append(ROOM_TYPES, new_types_df),
        Append(ROOMS, new_rooms_df),
        *build_audit_changes(warehouse, CATALOG, catalog, outcomes_df),
        step=step,
    )
    inserts_by_table = {
        HOTELS: new_hotels_df,
        ROOM_TYPES: new_types_df,
        ROOMS: new_rooms_df,
    }
    labelled_dfs = (
        df.withColumn("table_name", lit(table.name))
        for table, df in inserts_by_table.items()
    )
    return union_all(labelled_dfs).select(
        "table_name",
        "property_code",
        "room_type_code",
        "room_number",
        "base_nightly_rate",
        "landing_id",
    )


def _validate_feed(catalog: DataFrame, feed: Feed) -> DataFrame:
    parsed_df = read_feed(catalog.filter(col("record_kind") == feed.record_kind), feed)
    return screening.reject(
        screening.init_outcomes(parsed_df), "invalid", validation_errors(feed)
    )


def _classify_rows(df: DataFrame, stored: DataFrame, table: Table) -> DataFrame:
    """Assign outcomes without prefiltering stored keys, since a catalog repeats most of them."""
    return screening.finalize_outcomes(
        screening.skip_known(df, stored, table, narrow=False)
    )


def _reject_unknown_kinds(catalog: DataFrame) -> DataFrame:
    is_known = col("record_kind").isin(
        HOTEL_FEED.record_kind, ROOM_TYPE_FEED.record_kind
    )
    return catalog.filter(~is_known | isnull("record_kind")).selectExpr(
        "landing_id", "'invalid' AS outcome", "'unknown record_kind' AS reason"
    )


def _generate_missing_rooms(
    room_types_df: DataFrame, stored_rooms_df: DataFrame
) -> DataFrame:
    missing_df = expand_room_inventory(room_types_df).join(
        stored_rooms_df, list(ROOMS.business_key), "left_anti"
    )
    enriched_df = missing_df.join(
        room_types_df.select("room_type_id", "property_code", "room_type_code"),
        "room_type_id",
    )
    return apply_defaults(assign_keys(enriched_df, ROOMS), ROOMS, current_timestamp())
