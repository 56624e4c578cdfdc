"""Streaming updates to the booking status history from the status log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import StreamingQuery

from stayspark.history import changes
from stayspark.model.audit import HISTORY_WATERMARK, STATUS_HISTORY
from stayspark.model.raw import STATUS_LOG
from stayspark.model.table import Table
from stayspark.operators import ordered
from stayspark.operators.joins import union_all
from stayspark.shared_folder import checkpoint
from stayspark.sources.quarantine import (
    build_quarantine_append,
    build_quarantine_entries,
)
from stayspark.sources.warehouse import Append, TableChange, Merge, Replace, Warehouse
from stayspark.streaming.runtime import Streams

_WRITE_COLUMNS = (*changes.WRITE_ORDER, "booking_status")

# State table with the latest write per booking. No status is terminal, so state never expires.
LATEST_WRITES = Table(
    "audit",
    "latest_status_writes",
    tuple(STATUS_LOG[name] for name in ("booking_id", *_WRITE_COLUMNS)),
)


def stream_status_history(streams: Streams) -> StreamingQuery:
    """Stream status changes into the history. It is append-only, so stale rows are quarantined."""
    return streams.start("status_history", streams.read(STATUS_LOG), history_changes)


def history_changes(warehouse: Warehouse, log: DataFrame) -> list[TableChange]:
    """Build the table changes for a micro-batch of the status log.

    Each row is compared with the booking's latest write that arrived before it: an older row is
    stale, and a newer one takes its previous status from that write. State is stored in a table
    because per-key operator state would send all new rows for a hot key to a single task.
    """
    if warehouse.has(HISTORY_WATERMARK):
        log = _sync_with_rebuild(warehouse, log)
    state = warehouse.matching(LATEST_WRITES, log)
    # State rows have a null arrival time, so they sort before all new rows.
    writes = union_all([log.filter(changes.has_known_status()), checkpoint(state)])
    with_prior_write = checkpoint(
        ordered.with_running_measures(
            writes.withColumn("write", struct(*_WRITE_COLUMNS)),
            ["booking_id"],
            changes.ARRIVAL_ORDER,
            newest=ordered.preceding_max("write"),
        ).filter("received_at IS NOT NULL")
    )

    newer = with_prior_write.filter("newest IS NULL OR write > newest")
    with_previous_status = newer.withColumn(
        "previous_status", col("newest.booking_status")
    )
    stale = with_prior_write.filter("write < newest").selectExpr(
        *STATUS_LOG.columns,
        "'stale' AS outcome",
        "'a later write arrived first' AS reason"
    )
    return [
        Append(
            STATUS_HISTORY,
            changes.build_history_entries(with_previous_status, "log", "change_seq"),
        ),
        Merge(LATEST_WRITES, _get_latest_writes(newer), follows=(HISTORY_WATERMARK,)),
        build_quarantine_append(
            warehouse,
            changes.quarantine_invalid_log_rows(log),
            build_quarantine_entries(stale.distinct(), STATUS_LOG),
        ),
    ]


def _sync_with_rebuild(warehouse: Warehouse, log: DataFrame) -> DataFrame:
    """Resync state after a history rebuild and return the log rows past its high-water mark."""
    if not warehouse.is_current(LATEST_WRITES, HISTORY_WATERMARK):
        rebuilt = changes.get_logged_changes(warehouse.read(STATUS_HISTORY))
        latest = _get_latest_writes(
            rebuilt.withColumnRenamed("new_status", "booking_status")
        )
        warehouse.commit(Replace(LATEST_WRITES, latest, follows=(HISTORY_WATERMARK,)))
    arrival_key = struct(*changes.ARRIVAL_ORDER)
    return checkpoint(
        log.filter(
            arrival_key > warehouse.read(HISTORY_WATERMARK).select(arrival_key).scalar()
        )
    )


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    latest = writes.groupBy("booking_id").agg(
        F.max(struct(*_WRITE_COLUMNS)).alias("latest")
    )
    return latest.select("booking_id", "latest.*")
