"""SCD Type 2 history of hotel and room active flags and room type list prices."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, lit, max_by, struct, unix_micros

from stayspark.functions.landing import last_assignment, parse_value
from stayspark.model.core import HOTELS, ROOM_TYPES, ROOMS
from stayspark.model.table import Table
from stayspark.operators import ordered
from stayspark.operators.joins import lookup, union_all
from stayspark.shared_folder import checkpoint

TRACKED_COLUMNS = {
    HOTELS: "is_active",
    ROOMS: "is_active",
    ROOM_TYPES: "base_nightly_rate",
}

_ROW_KEY = ("table_name", "row_id")


def master_data_versions(
    stored: Mapping[Table, DataFrame], updates: DataFrame
) -> DataFrame:
    """Return one row per stored record and validity period of its ``TRACKED_COLUMNS`` value.

    A stored value is effective from the record's creation, and an update from its issue time, even
    if it arrives late. Ties on the effective time go to the latest issued update, and consecutive
    equal values are merged into one period. ``valid_to`` is null for the current version.
    """
    events = union_all(
        _build_change_events(table, stored[table], updates) for table in TRACKED_COLUMNS
    )
    tracked_values = struct(*dict.fromkeys(TRACKED_COLUMNS.values()))
    deduplicated = events.groupBy(*_ROW_KEY, "valid_from").agg(
        max_by(tracked_values, struct("issued_at", "update_id")).alias("value")
    )
    with_previous = ordered.with_running_measures(
        checkpoint(deduplicated),
        _ROW_KEY,
        ["valid_from"],
        previous=ordered.running_lag("value"),
    )
    changes = with_previous.filter("value IS DISTINCT FROM previous")
    changes = checkpoint(changes.withColumn("newest_first", -unix_micros("valid_from")))
    versions = ordered.with_running_measures(
        changes, _ROW_KEY, ["newest_first"], valid_to=ordered.running_lag("valid_from")
    )
    return versions.select(*_ROW_KEY, "valid_from", "valid_to", "value.*")


def _build_change_events(
    table: Table, stored: DataFrame, updates: DataFrame
) -> DataFrame:
    """Union the stored values with the updates that set the tracked column to a valid value."""
    column = TRACKED_COLUMNS[table]
    base_rows = stored.selectExpr(
        f"{table.id_column} AS row_id", "created_at AS valid_from", column
    )
    valid_updates = (
        updates.filter(col("table_name") == table.name)
        .withColumn("text", last_assignment(column)["new_value"])
        .withColumn(column, parse_value("text", table[column], col("issued_at")))
        .filter(table.rules.get(column, f"{column} IS NOT NULL"))
        .select("row_id", "issued_at", "update_id", column)
    )
    update_events = lookup(valid_updates, base_rows.drop(column), ["row_id"], "inner")
    update_events = update_events.withColumn(
        "valid_from", greatest("issued_at", "valid_from")
    )
    return union_all([base_rows, update_events]).withColumn(
        "table_name", lit(table.name)
    )
