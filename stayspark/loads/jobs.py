"""Job entry points that run the loads against a data directory.

Jobs that write take a warehouse ``root`` and create a new warehouse if it is omitted. Core tables
missing from the warehouse are initialized from the tables in the data directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stayspark.loads import (
    bookings,
    guest_merges,
    guests,
    keys,
    master_data,
    payments,
    relocation,
    updates,
)
from stayspark.loads.landing import read_feed
from stayspark.loads.records import quarantine_rejected_rows
from stayspark.loads.staging import stage_new_keys, staging_table
from stayspark.model import core, raw
from stayspark.model.audit import RELOCATIONS, STATUS_HISTORY
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOM_TYPES, ROOMS
from stayspark.model.table import Table
from stayspark.operators import screening
from stayspark.operators.conform import with_generated_columns
from stayspark.operators.joins import union_all
from stayspark.quality.identity import cluster_members
from stayspark.reports.cash import cash_totals
from stayspark.shared_folder import checkpoint
from stayspark.sources.files import read_table
from stayspark.sources.inputs import Places, read_input, read_inputs
from stayspark.sources.warehouse import Warehouse

_FEEDS_BY_REFERENCE = (raw.GUEST_FEED, raw.BOOKING_FEED, raw.PAYMENT_FEED)


def _build_load_outcomes(outcomes_df: DataFrame, *columns: str) -> DataFrame:
    """Return each landing row's outcome and the given columns, which are null unless inserted."""
    value_exprs = (
        f"IF(outcome = '{screening.INSERTED}', {name}, NULL) AS {name}"
        for name in columns
    )
    return outcomes_df.selectExpr("landing_id", "outcome", *value_exprs)


def _read_updated_tables(
    spark: SparkSession, data_dir: str, root: str | None, *tables: Table
) -> list[DataFrame]:
    warehouse = Warehouse(spark, root).attach(data_dir, *tables)
    updates.apply_updates(
        warehouse, read_table(spark, data_dir, raw.ROW_UPDATES), *tables
    )
    return [updates.with_update_outcome(warehouse, table) for table in tables]


def apply_defaults(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Return landing bookings with types and defaults applied, flagging unparseable values."""
    return read_feed(
        read_input(spark, data_dir, raw.BOOKINGS), raw.BOOKING_FEED
    ).select(
        "landing_id",
        "booking_reference",
        "booked_at",
        "check_in_date",
        "check_out_date",
        "adults_count",
        "children_count",
        "currency_code",
        "agreed_nightly_rate",
        "cancelled_at",
        "unreadable_columns",
    )


def resolve_keys(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Resolve hotel, room and guest IDs for landing bookings and quarantine unresolved rows."""
    warehouse = Warehouse(spark, root)
    landing_df, *parent_dfs = read_inputs(
        spark, [root, data_dir], raw.BOOKINGS, *bookings.PARENT_TABLES
    )
    columns = ["landing_id", "booking_reference", "property_id", "room_id", "guest_id"]
    df = screening.init_outcomes(
        keys.lookup_booking_foreign_keys(landing_df, *parent_dfs).select(*columns)
    )
    df = checkpoint(screening.reject(df, "unresolved", keys.unresolved_booking_keys()))
    warehouse.commit(quarantine_rejected_rows(warehouse, raw.BOOKINGS, landing_df, df))
    return screening.filter_pending(df).select(*columns)


def assign_keys(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Return the existing or new surrogate key for each landing guest, booking and payment."""
    return union_all(
        keys.resolve_surrogate_keys(
            *read_inputs(spark, data_dir, feed.source, feed.target), feed.target
        )
        for feed in _FEEDS_BY_REFERENCE
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Stage the first landing row of each new guest, booking and payment; list all staged keys."""
    feeds = _FEEDS_BY_REFERENCE
    warehouse = Warehouse(spark, root).attach(
        data_dir, *(feed.target for feed in feeds)
    )
    landing_by_feed = {feed: read_table(spark, data_dir, feed.source) for feed in feeds}
    warehouse.commit(
        *(stage_new_keys(warehouse, feed, df) for feed, df in landing_by_feed.items())
    )
    return union_all(
        warehouse.read(staging_table(feed)).select(
            lit(feed.target.name).alias("table_name"),
            col(*feed.target.business_key).alias("business_key"),
            "landing_id",
            "batch_id",
            "skipped_copies",
        )
        for feed in feeds
    )


def load_master_data(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert and return the catalog's new hotels and room types, plus any missing rooms."""
    warehouse = Warehouse(spark, root).attach(data_dir, HOTELS, ROOM_TYPES, ROOMS)
    return master_data.load_master_data(
        warehouse, read_table(spark, data_dir, raw.CATALOG)
    )


def load_guests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new, valid landing guests that have a unique email address."""
    warehouse = Warehouse(spark, root).attach(data_dir, GUESTS)
    outcomes_df = guests.load_guests(warehouse, read_table(spark, data_dir, raw.GUESTS))
    renamed_df = outcomes_df.withColumnRenamed("landed_at", "created_at")
    return _build_load_outcomes(
        renamed_df, "guest_reference", "email", "marketing_consent", "created_at"
    )


def load_bookings(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new, valid landing bookings that do not overlap another stay in the same room."""
    warehouse = Warehouse(spark, root).attach(
        data_dir, *bookings.PARENT_TABLES, BOOKINGS
    )
    outcomes_df = bookings.load_bookings(
        warehouse, read_table(spark, data_dir, raw.BOOKINGS)
    )
    return _build_load_outcomes(
        with_generated_columns(outcomes_df, BOOKINGS),
        "booking_reference",
        "guest_id",
        "room_id",
        "booked_at",
        "stay_nights",
        "room_revenue_amount",
    )


def load_payments(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Insert new, valid landing payments whose referenced rows will exist after the load."""
    warehouse = Warehouse(spark, root).attach(data_dir, BOOKINGS, PAYMENTS)
    outcomes_df = payments.load_payments(
        warehouse, read_table(spark, data_dir, raw.PAYMENTS)
    )
    return _build_load_outcomes(
        outcomes_df,
        "payment_reference",
        "booking_id",
        "amount",
        "currency_code",
        "processed_at",
    )


def append_batches_strict(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append each payment batch atomically and return a summary per batch."""
    warehouse = Warehouse(spark, root).attach(data_dir, BOOKINGS, PAYMENTS)
    batch_summary_df = payments.append_batches_strict(
        warehouse, read_table(spark, data_dir, raw.PAYMENTS)
    )
    return batch_summary_df.select(
        "batch_id", "outcome", "total_rows", "bad_rows", "inserted_rows", "skipped_rows"
    )


def refresh_facts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild bookings, payments and history from landing bookings and summarize each booking."""
    warehouse = Warehouse(spark, root).attach(
        data_dir, *bookings.PARENT_TABLES, BOOKINGS, PAYMENTS
    )
    bookings.refresh_facts(warehouse, read_table(spark, data_dir, raw.BOOKINGS))
    history_by_booking = warehouse.read(STATUS_HISTORY).groupBy("booking_id")
    payments_by_booking = warehouse.read(PAYMENTS).groupBy("booking_id")
    metric_columns = [
        "history_rows",
        "payment_rows",
        "captured_amount",
        "refunded_amount",
    ]
    return (
        warehouse.read(BOOKINGS)
        .join(
            history_by_booking.agg(count("*").alias("history_rows")),
            "booking_id",
            "left",
        )
        .join(
            payments_by_booking.agg(count("*").alias("payment_rows"), *cash_totals()),
            "booking_id",
            "left",
        )
        .select(
            "booking_reference",
            "booking_status",
            "room_revenue_amount",
            *metric_columns,
        )
        .fillna(0, subset=metric_columns)
    )


def apply_booking_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply valid booking updates that do not double-book a room and return all bookings."""
    (updated_df,) = _read_updated_tables(spark, data_dir, root, BOOKINGS)
    return updated_df.select(
        "booking_id",
        "outcome",
        "booking_status",
        "check_in_date",
        "check_out_date",
        "agreed_nightly_rate",
        "cancelled_at",
        "stay_nights",
        "updated_at",
    )


def apply_guest_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply valid guest updates that keep emails unique and return all guests."""
    (updated_df,) = _read_updated_tables(spark, data_dir, root, GUESTS)
    return updated_df.select(
        "guest_id", "outcome", *updates.UPDATABLE_COLUMNS[GUESTS], "updated_at"
    )


def apply_master_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update hotel and room active flags and room type rates; return all rows of these tables."""
    tables = (HOTELS, ROOMS, ROOM_TYPES)
    return union_all(
        updated_df.withColumns(
            {"table_name": lit(table.name), "row_id": col(table.id_column)}
        )
        for table, updated_df in zip(
            tables, _read_updated_tables(spark, data_dir, root, *tables)
        )
    ).select(
        "table_name",
        "row_id",
        "outcome",
        "is_active",
        "base_nightly_rate",
        "created_at",
        "updated_at",
    )


def apply_any_column_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Apply corrections to any business column and return their outcomes and final values."""
    warehouse = Warehouse(spark, root).attach(data_dir, *core.TABLES)
    updates_df = read_table(spark, data_dir, raw.ROW_UPDATES)
    updates.apply_updates(warehouse, updates_df, permissions=updates.CORRECTION_POLICY)
    return union_all(
        updates.get_current_values(warehouse, updates_df, table)
        for table in core.TABLES
    )


def merge_duplicate_guests(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge profiles that share contact details, reassign their bookings and return all guests."""
    warehouse = Warehouse(spark, root).attach(data_dir, GUESTS, BOOKINGS)
    guest_merges.merge_guests(warehouse, cluster_members(warehouse.read(GUESTS)))
    return guest_merges.summarize_guests(warehouse)


def relocate_displaced_stays(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Relocate upcoming stays from inactive or double-booked rooms and return the assignments."""
    warehouse = Warehouse(spark, root).attach(data_dir, *relocation.SOURCE_TABLES)
    relocation.relocate(warehouse)
    return warehouse.read(RELOCATIONS)
