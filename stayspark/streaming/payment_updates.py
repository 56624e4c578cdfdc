"""Apply a stream of row updates to the payments table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, isnull, when
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.landing import is_unparseable, parse_value
from stayspark.loads import updates
from stayspark.model.audit import UPDATE_LOG
from stayspark.model.core import PAYMENTS
from stayspark.model.raw import ROW_UPDATES
from stayspark.operators import screening
from stayspark.operators.constraints import describe_violations
from stayspark.operators.joins import lookup
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import TableChange, Warehouse
from stayspark.streaming.runtime import Streams

_ASSIGNABLE_COLUMNS = updates.UPDATABLE_COLUMNS[PAYMENTS]


def stream_payment_updates(streams: Streams) -> StreamingQuery:
    """Merge payment updates as they arrive; per column, the one that was issued last wins."""
    return streams.start("payment_updates", streams.read(ROW_UPDATES), payment_changes)


def payment_changes(warehouse: Warehouse, batch: DataFrame) -> list[TableChange]:
    """Build table changes for a micro-batch of updates.

    Each update is validated independently and accepted or rejected in full.
    """
    pending = updates.get_pending_updates(warehouse, batch, PAYMENTS)
    pending = checkpoint(pending.withColumn("payment_id", col("row_id")))
    outcomes = _validate_updates(pending, warehouse.matching(PAYMENTS, pending))
    accepted = updates.filter_accepted(outcomes).select(*ROW_UPDATES.columns)
    proposed = checkpoint(
        updates.build_proposed_rows(warehouse, accepted, PAYMENTS, _ASSIGNABLE_COLUMNS)
    )
    return [
        *updates.build_row_changes(PAYMENTS, proposed),
        *updates.log_updates(warehouse, outcomes),
    ]


def with_update_counts(warehouse: Warehouse) -> DataFrame:
    """Return all payments with their accepted and rejected update counts."""
    is_accepted = col("outcome") == updates.UPDATED
    counts = (
        warehouse.read(UPDATE_LOG)
        .filter(col("table_name") == PAYMENTS.name)
        .groupBy(col("row_id").alias("payment_id"))
        .agg(
            count_if(is_accepted).alias("accepted_updates"),
            count_if(~is_accepted).alias("rejected_updates"),
        )
    )
    payments_with_counts = warehouse.read(PAYMENTS).join(counts, "payment_id", "left")
    return payments_with_counts.fillna(
        0, subset=["accepted_updates", "rejected_updates"]
    )


def _parse_assigned_value(column: str) -> Column:
    return parse_value(f"set_{column}.text", PAYMENTS[column], col("issued_at"))


def _validate_updates(pending: DataFrame, targets: DataFrame) -> DataFrame:
    df = (
        lookup(
            pending,
            targets.selectExpr("payment_id", "true AS is_stored"),
            ["payment_id"],
        )
        .withColumns(
            {
                f"set_{name}": updates.versioned_assignment(name)
                for name in _ASSIGNABLE_COLUMNS
            }
        )
        .withColumns(
            {name: _parse_assigned_value(name) for name in _ASSIGNABLE_COLUMNS}
        )
    )
    violations = {
        "unreadable processed_at": is_unparseable(
            "set_processed_at.text", "processed_at"
        ),
        "breaks payment_status": (
            f"set_payment_status IS NOT NULL AND ({PAYMENTS.rules['payment_status']}) IS NOT TRUE"
        ),
    }
    unmatched_reason = when(isnull("is_stored"), "no such row")
    df = screening.reject(screening.init_outcomes(df), "unresolved", unmatched_reason)
    return screening.finalize_outcomes(
        screening.reject(df, "invalid", describe_violations(violations)),
        updates.UPDATED,
    )
