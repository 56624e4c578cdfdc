"""Change data capture for booking statuses: one entry per new booking and one per status change.

Any status transition is allowed. An exact duplicate of an event sorts directly after it and is
filtered out as an unchanged status, so deduplication needs no extra shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct

from stayspark.functions.landing import last_assignment
from stayspark.functions.text import stable_id
from stayspark.model.audit import HISTORY_WATERMARK, STATUS_HISTORY
from stayspark.model.core import BOOKINGS
from stayspark.model.raw import STATUS_LOG
from stayspark.model.vocabulary import BOOKING_STATUSES
from stayspark.operators import ordered
from stayspark.operators.conform import apply_defaults, assign_keys
from stayspark.operators.joins import insert_if_absent, union_all
from stayspark.sources.quarantine import build_quarantine_entries
from stayspark.sources.warehouse import Replace, Warehouse

# Event-time order of the status log, independent of arrival order.
WRITE_ORDER = ("changed_at", "change_seq")
ARRIVAL_ORDER = ("received_at", "change_seq")


def has_known_status() -> Column:
    """Return whether the status is in ``BOOKING_STATUSES``. A null status gives false, not null."""
    return isnotnull("booking_status") & col("booking_status").isin(*BOOKING_STATUSES)


def quarantine_invalid_log_rows(status_log: DataFrame) -> DataFrame:
    """Build quarantine entries for log rows with a null or unknown status."""
    invalid_rows = status_log.filter(~has_known_status()).distinct()
    return build_quarantine_entries(
        invalid_rows.selectExpr(
            "*", "'invalid' AS outcome", "'unknown status' AS reason"
        ),
        STATUS_LOG,
    )


def build_history_entries(
    changes: DataFrame, operation: str, source_id_column: str
) -> DataFrame:
    """Build status history rows with deterministic IDs derived from their source events.

    ``changes`` must have ``booking_id``, ``previous_status``, ``booking_status`` and ``changed_at``.
    Rows with an unchanged status are dropped.
    """
    entries = changes.filter(
        "previous_status IS DISTINCT FROM booking_status"
    ).withColumns(
        {
            STATUS_HISTORY.id_column: stable_id(
                STATUS_HISTORY.name, lit(operation), source_id_column
            ),
            "new_status": col("booking_status"),
            "operation": lit(operation),
            "source_id": col(source_id_column),
        }
    )
    return apply_defaults(entries, STATUS_HISTORY, col("changed_at"))


def build_initial_entries(bookings: DataFrame) -> DataFrame:
    """Build each new booking's first history row, with an ID that depends only on ``booking_id``."""
    source_id = col("landing_id") if "landing_id" in bookings.columns else lit(None)
    entries = bookings.withColumns(
        {
            STATUS_HISTORY.id_column: stable_id(
                STATUS_HISTORY.name, lit("insert"), "booking_id"
            ),
            "new_status": col("booking_status"),
            "operation": lit("insert"),
            "source_id": source_id.cast("bigint"),
        }
    )
    return apply_defaults(entries, STATUS_HISTORY, col("created_at"))


def status_history(status_log: DataFrame) -> DataFrame:
    """Derive the status history from a complete status log."""
    events = ordered.with_running_measures(
        status_log.filter(has_known_status()).drop("received_at"),
        ["booking_id"],
        WRITE_ORDER,
        previous_status=ordered.running_lag("booking_status"),
    )
    return build_history_entries(events, "log", "change_seq")


def rebuild_from_log(warehouse: Warehouse, status_log: DataFrame) -> list[Replace]:
    """Return writes that fully rebuild the log-derived history, since late rows can change it.

    The writes also record the log's watermark, so a stream can resume from it.
    """
    non_log_entries = warehouse.read(STATUS_HISTORY).filter(
        "operation IS DISTINCT FROM 'log'"
    )
    watermark = status_log.agg(F.max(struct(*ARRIVAL_ORDER)).alias("last")).select(
        "last.*"
    )
    return [
        Replace(
            STATUS_HISTORY, union_all([non_log_entries, status_history(status_log)])
        ),
        Replace(HISTORY_WATERMARK, watermark),
    ]


def get_logged_changes(history: DataFrame) -> DataFrame:
    """Return the history entries derived from the status log, with their original ``change_seq``."""
    return history.filter("operation = 'log'").selectExpr(
        "source_id AS change_seq",
        "booking_id",
        "previous_status",
        "new_status",
        "changed_at",
        "change_source",
    )


def capture_status_changes(
    stored: DataFrame, landing: DataFrame, updates: DataFrame
) -> DataFrame:
    """Build history entries for landing bookings and row updates applied to a bookings snapshot.

    Updates are replayed in ``issued_at`` order, starting from the stored status.
    Only the status is validated here, not the rest of the row.
    """
    incoming = landing.filter(
        has_known_status() & (col("booking_reference") != "")
    ).selectExpr(
        "booking_reference", "booking_status", "landing_id", "landed_at AS created_at"
    )
    new_bookings = insert_if_absent(
        stored, incoming, BOOKINGS.business_key, ["landing_id"]
    )

    status_updates = (
        updates.filter(col("table_name") == BOOKINGS.name)
        .select(
            col("row_id").alias("booking_id"),
            col("issued_at").alias("changed_at"),
            "update_id",
            last_assignment("booking_status")["new_value"].alias("booking_status"),
        )
        .filter(has_known_status())
    )
    snapshot = stored.withColumnRenamed("booking_status", "stored_status")
    transitions = ordered.with_running_measures(
        status_updates,
        ["booking_id"],
        ["changed_at", "update_id"],
        parents=snapshot.select("booking_id", "booking_reference", "stored_status"),
        previous_status=ordered.running_lag("booking_status"),
    ).withColumn("previous_status", coalesce("previous_status", "stored_status"))

    columns = [*STATUS_HISTORY.columns, "booking_reference"]
    inserts = build_initial_entries(assign_keys(new_bookings, BOOKINGS)).select(
        *columns
    )
    return inserts.union(
        build_history_entries(transitions, "update", "update_id").select(*columns)
    )
