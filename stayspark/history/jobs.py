"""Jobs that build and report on the status history from a data directory.

Jobs that write take a warehouse ``root`` and create a new warehouse if it is omitted.
"""

from pyspark.sql import DataFrame, SparkSession

from stayspark.history import changes, reports, versions
from stayspark.model import raw
from stayspark.model.audit import STATUS_HISTORY
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.model.raw import ROW_UPDATES, STATUS_LOG
from stayspark.shared_folder import checkpoint
from stayspark.sources.inputs import Places, read_input, read_inputs
from stayspark.sources.quarantine import build_quarantine_append
from stayspark.sources.warehouse import Warehouse


def status_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild the log-derived status history and quarantine invalid log rows."""
    warehouse = Warehouse(spark, root)
    status_log = read_input(spark, [root, data_dir], STATUS_LOG)
    warehouse.commit(
        *changes.rebuild_from_log(warehouse, status_log),
        build_quarantine_append(
            warehouse, changes.quarantine_invalid_log_rows(status_log)
        ),
    )
    return changes.get_logged_changes(warehouse.read(STATUS_HISTORY))


def capture_status_changes(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Append status changes from landing bookings and row updates to the history."""
    warehouse = Warehouse(spark, root)
    entries = checkpoint(
        changes.capture_status_changes(
            *read_inputs(spark, [root, data_dir], BOOKINGS, raw.BOOKINGS, ROW_UPDATES)
        )
    )
    warehouse.commit(warehouse.append_unseen(STATUS_HISTORY, entries))
    return entries.select(
        "operation",
        "source_id",
        "booking_reference",
        "previous_status",
        "new_status",
        "changed_at",
        "change_source",
    )


def status_transition_summary(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Summarize each channel's funnel by the frequency and timing of its status transitions."""
    status_log, bookings = read_inputs(spark, data_dir, STATUS_LOG, BOOKINGS)
    transitions = changes.get_logged_changes(changes.status_history(status_log)).drop(
        "change_source"
    )
    return reports.status_transition_summary(checkpoint(transitions), bookings)


def month_end_status_counts(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Count each hotel's bookings by status as of each month end."""
    return reports.month_end_status_counts(
        *read_inputs(spark, data_dir, STATUS_LOG, BOOKINGS)
    )


def status_log_drift(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Reconcile the bookings table against the status log and list the mismatches."""
    return reports.status_log_drift(*read_inputs(spark, data_dir, STATUS_LOG, BOOKINGS))


def booking_status_at_payment(spark: SparkSession, data_dir: Places) -> DataFrame:
    """Look up the booking status as of each payment and flag charges after cancellation."""
    return reports.booking_status_at_payment(
        *read_inputs(spark, data_dir, PAYMENTS, STATUS_LOG)
    )


def master_data_versions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Publish validity periods (SCD type 2) for hotel and room availability and list prices.

    Initial versions come from the data directory, since warehouse rows already include the updates.
    """
    snapshots = {
        table: read_input(spark, data_dir, table) for table in versions.TRACKED_COLUMNS
    }
    periods = versions.master_data_versions(
        snapshots, read_input(spark, data_dir, ROW_UPDATES)
    )
    return Warehouse(spark, root).publish("analytics.master_data_versions", periods)
