"""Raise alerts for overdue refunds and retract them when late-arriving data resolves them.

A cancellation is resolved if, by its deadline, the booking is refunded or returns to an active
status. Either event can arrive long before the cancellation, so both are stored as aggregated state
whose size does not depend on the booking's event volume. Time is bucketed into tumbling windows the
length of the grace period, and only the last reinstatement in the cancellation's window or the
first in the next window can affect the result.
"""

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.bookings import is_cancelled
from stayspark.functions.dates import MICROS_PER_HOUR, add_hours
from stayspark.functions.payments import is_completed_refund
from stayspark.model.audit import OVERDUE_REFUNDS
from stayspark.model.core import PAYMENTS
from stayspark.model.raw import STATUS_LOG
from stayspark.model.table import BIGINT, TIMESTAMP, Field, Table, schema_of
from stayspark.model.vocabulary import ACTIVE_STATUSES
from stayspark.operators.joins import lookup, union_all
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import Append, TableChange, Merge, Replace, Warehouse
from stayspark.streaming.runtime import Streams

GRACE_HOURS = 168

# Unresolved cancellations that are not yet due, so this table only holds recent rows.
OPEN_CANCELLATIONS = replace(OVERDUE_REFUNDS, name="open_cancellations")

# Each micro-batch appends its earliest refund per booking and its reinstatements aggregated by
# booking and window.
REFUNDS = Table(
    "audit",
    "first_refunds",
    (Field("refunded_at", TIMESTAMP), Field("booking_id")),
    key_width=2,
)
REINSTATEMENTS = Table(
    "audit",
    "reinstatements",
    fields=(
        Field("booking_id"),
        Field(
            "last_write",
            schema_of([STATUS_LOG["changed_at"], STATUS_LOG["change_seq"]]),
        ),
        Field("period", BIGINT),
        Field("first_at", TIMESTAMP),
    ),
    key_width=2,
    bucket_by="booking_id",
)

# Maximum event time in the status log. Deadlines are compared with this watermark so that
# backfills raise the correct alerts.
LOG_WATERMARK = Table(
    "audit", "status_log_clock", (Field("changed_at", TIMESTAMP, nullable=True),)
)


def stream_overdue_refunds(
    streams: Streams, grace_hours: int = GRACE_HOURS
) -> StreamingQuery:
    """Maintain a table of cancellations not refunded or reinstated within the grace period.

    ``grace_hours`` must not change during the lifetime of a warehouse.
    """
    refunds = streams.read(PAYMENTS).filter(is_completed_refund())
    events = union_all(
        [
            streams.read(STATUS_LOG),
            refunds.selectExpr("booking_id", "processed_at AS refunded_at"),
        ]
    )
    return streams.start(
        "overdue_refunds", events, partial(alert_changes, grace_hours=grace_hours)
    )


def alert_changes(
    warehouse: Warehouse, events: DataFrame, grace_hours: int = GRACE_HOURS
) -> list[TableChange]:
    """Build table changes for a micro-batch of status log rows and refunds.

    Only evaluates cancellations that belong to bookings in the batch or have become due.
    Resolved cancellations are never reopened.
    """
    refunds = _get_first_refunds(events.dropna(subset="refunded_at"))
    reinstatements = (
        events.filter(col("booking_status").isin(*ACTIVE_STATUSES))
        .groupBy("booking_id", _period_index("changed_at", grace_hours).alias("period"))
        .agg(
            F.max(struct("changed_at", "change_seq")).alias("last_write"),
            F.min("changed_at").alias("first_at"),
        )
    )
    cancellations = events.filter(is_cancelled()).select(
        "change_seq",
        "booking_id",
        col("changed_at").alias("cancelled_at"),
        add_hours("changed_at", grace_hours).alias("due_at"),
    )
    event_times = events.select("changed_at").union(warehouse.read(LOG_WATERMARK))
    watermark = checkpoint(event_times.agg(F.max("changed_at").alias("changed_at")))
    is_due = col("due_at") <= watermark.scalar()
    existing = (
        warehouse.matching(table, events)
        for table in (OPEN_CANCELLATIONS, OVERDUE_REFUNDS)
    )
    newly_due = warehouse.read(OPEN_CANCELLATIONS).filter(is_due)
    candidates = checkpoint(union_all([cancellations, *existing, newly_due]).distinct())

    def union_with_state(new_df: DataFrame, table: Table) -> DataFrame:
        return new_df.unionByName(warehouse.matching(table, candidates))

    flagged = _with_refund_flag(candidates, union_with_state(refunds, REFUNDS))
    flagged = _with_reinstatement_flag(
        flagged, union_with_state(reinstatements, REINSTATEMENTS), grace_hours
    )
    flagged = checkpoint(flagged.withColumn("is_due", is_due))
    is_resolved = col("is_refunded") | col("is_reinstated")
    return [
        Append(REFUNDS, refunds),
        Append(REINSTATEMENTS, reinstatements),
        Replace(LOG_WATERMARK, watermark),
        Merge(OPEN_CANCELLATIONS, flagged, drop_when=is_resolved | col("is_due")),
        Merge(OVERDUE_REFUNDS, flagged.filter("is_due"), drop_when=is_resolved),
    ]


def _period_index(timestamp_col: str, window_hours: int) -> Column:
    """Return the index of the tumbling window of ``window_hours`` that contains the timestamp."""
    window_us = window_hours * MICROS_PER_HOUR
    return expr(
        f"(unix_micros({timestamp_col}) - pmod(unix_micros({timestamp_col}), {window_us})) div {window_us}"
    )


def _get_first_refunds(refunds: DataFrame) -> DataFrame:
    return refunds.groupBy("booking_id").agg(F.min("refunded_at").alias("refunded_at"))


def _with_refund_flag(cancellations: DataFrame, refunds: DataFrame) -> DataFrame:
    joined = lookup(cancellations, _get_first_refunds(refunds), ["booking_id"])
    return joined.selectExpr(
        *cancellations.columns, "refunded_at <= due_at AS is_refunded"
    )


def _with_reinstatement_flag(
    cancellations: DataFrame, reinstatements: DataFrame, grace_hours: int
) -> DataFrame:
    period_summaries = (
        reinstatements.selectExpr("*", "explode(array(0, 1)) AS ahead")
        .groupBy("booking_id", expr("period - ahead").alias("period"))
        .agg(
            expr("max(last_write) FILTER (WHERE ahead = 0)").alias("last_own"),
            expr("min(first_at) FILTER (WHERE ahead = 1)").alias("first_next"),
        )
    )
    with_period = cancellations.withColumn(
        "period", _period_index("cancelled_at", grace_hours)
    )
    reinstated_sql = "last_own > struct(cancelled_at AS changed_at, change_seq) OR first_next <= due_at"
    return lookup(with_period, period_summaries, ["booking_id", "period"]).selectExpr(
        *cancellations.columns, f"{reinstated_sql} AS is_reinstated"
    )
