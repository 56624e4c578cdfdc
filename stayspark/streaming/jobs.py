"""Batch entry points that backfill a streaming query from a data directory and return its output.

Each job takes a warehouse ``root`` and creates a new warehouse if it is omitted. A query that runs
live after the backfill reads from the same input directory, ``<root>/inbox/<job name>``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stayspark.history.changes import get_logged_changes
from stayspark.model import raw
from stayspark.model.analytics import DAILY_CASH, DAILY_OCCUPANCY
from stayspark.model.audit import OVERDUE_REFUNDS, SETTLEMENTS, STATUS_HISTORY
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, PAYMENTS, ROOMS
from stayspark.model.raw import ROW_UPDATES, STATUS_LOG
from stayspark.model.table import Table
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse
from stayspark.streaming import (
    cash,
    history,
    ingest,
    occupancy,
    payment_updates,
    reconciliation,
    refund_alerts,
)
from stayspark.streaming.backfill import backfill
from stayspark.streaming.runtime import Streams


def _backfill(
    warehouse: Warehouse,
    data_dir: str,
    start: Callable[[Streams], StreamingQuery],
    arrival_columns: Mapping[Table, str],
) -> None:
    input_dir = f"{warehouse.root}/inbox/{start.__name__}"
    backfill(Streams(warehouse, input_dir), data_dir, start, arrival_columns)


def stream_status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write status changes in log arrival order, skipping stale rows."""
    warehouse = Warehouse(spark, root)
    _backfill(
        warehouse, data_dir, history.stream_status_history, {STATUS_LOG: "received_at"}
    )
    return get_logged_changes(warehouse.read(STATUS_HISTORY))


def stream_validated_ingest(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Ingest landing bookings, resolving room conflicts in favor of the earliest arrival."""
    warehouse = Warehouse(spark, root).attach(data_dir, HOTELS, ROOMS, GUESTS, BOOKINGS)
    _backfill(
        warehouse,
        data_dir,
        ingest.stream_validated_ingest,
        {raw.BOOKINGS: "landing_id"},
    )
    return ingest.trace_outcomes(warehouse, read_table(spark, data_dir, raw.BOOKINGS))


def stream_payment_updates(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Merge payment updates as they arrive, whether late, repeated or malformed."""
    warehouse = Warehouse(spark, root).attach(data_dir, PAYMENTS)
    arrival_columns = {ROW_UPDATES: "update_id"}
    _backfill(
        warehouse, data_dir, payment_updates.stream_payment_updates, arrival_columns
    )
    return payment_updates.with_update_counts(warehouse).select(
        "payment_id",
        "payment_status",
        "processed_at",
        "updated_at",
        "accepted_updates",
        "rejected_updates",
    )


def stream_daily_cash(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Incrementally sum landing payments by day and currency, deduplicating by reference."""
    warehouse = Warehouse(spark, root)
    _backfill(warehouse, data_dir, cash.stream_daily_cash, {raw.PAYMENTS: "landing_id"})
    return warehouse.read(DAILY_CASH)


def stream_daily_occupancy(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Update daily room nights and revenue per hotel as check-outs are logged or reversed."""
    warehouse = Warehouse(spark, root).attach(data_dir, BOOKINGS)
    _backfill(
        warehouse,
        data_dir,
        occupancy.stream_daily_occupancy,
        {STATUS_LOG: "received_at"},
    )
    return warehouse.read(DAILY_OCCUPANCY)


def stream_payment_reconciliation(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Reconcile completed bookings against their payments as both streams arrive."""
    warehouse = Warehouse(spark, root)
    arrival_columns = {BOOKINGS: "updated_at", PAYMENTS: "created_at"}
    _backfill(
        warehouse,
        data_dir,
        reconciliation.stream_payment_reconciliation,
        arrival_columns,
    )
    return warehouse.read(SETTLEMENTS)


def stream_overdue_refunds(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Maintain an alert for each cancellation not refunded or reinstated within a week."""
    warehouse = Warehouse(spark, root)
    arrival_columns = {STATUS_LOG: "received_at", PAYMENTS: "created_at"}
    _backfill(
        warehouse, data_dir, refund_alerts.stream_overdue_refunds, arrival_columns
    )
    return warehouse.read(OVERDUE_REFUNDS)
