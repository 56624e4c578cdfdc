"""Audit layer tables: booking, load and update history, and rejected rows."""

from stayspark.model.core import BUSINESS_COLUMNS, GUESTS
from stayspark.model.table import (
    BIGINT,
    TIMESTAMP,
    INT,
    NOW,
    TOTAL_MONEY,
    Field,
    ForeignKey,
    Table,
    one_of,
    schema_of,
)
from stayspark.model.vocabulary import BOOKING_STATUSES

# ``operation`` and ``source_id`` trace each entry to its source landing row, update or log row.
STATUS_HISTORY = Table(
    "audit",
    "booking_status_history",
    fields=(
        Field("booking_status_history_id"),
        Field("booking_id"),
        Field("previous_status", nullable=True),
        Field("new_status"),
        Field("changed_at", TIMESTAMP, default=NOW),
        Field("change_source", default="system"),
        Field("change_reason", nullable=True),
        Field("operation", nullable=True),
        Field("source_id", BIGINT, nullable=True),
    ),
    rules={
        "status_history_values": " AND ".join(
            one_of(column, BOOKING_STATUSES)
            for column in ("previous_status", "new_status")
        ),
        "status_history_change": "previous_status <> new_status",
    },
    foreign_keys=(ForeignKey("booking_id", "bookings"),),
)

# Quarantine table. ``sent_row`` holds the row as JSON so it can be corrected and resubmitted.
REJECTED_ROWS = Table(
    "audit",
    "rejected_rows",
    fields=(
        Field("source_table"),
        Field("row_key"),
        Field("outcome"),
        Field("reason"),
        Field("sent_row"),
    ),
    key_width=2,
)

# One record per load, or per batch when batches are loaded atomically.
LOAD_RECORDS = Table(
    "audit",
    "load_records",
    fields=(
        Field("load_id"),
        Field("batch_id", BIGINT, nullable=True),
        Field("source_table"),
        Field("loaded_at", TIMESTAMP),
        Field("outcome"),
        Field("total_rows", BIGINT),
        Field("bad_rows", BIGINT),
        Field("inserted_rows", BIGINT),
        Field("skipped_rows", BIGINT),
        Field("first_violation", nullable=True),
    ),
    key_width=2,
    bucket_by="load_id",
)

# Records every processed update so that none is applied twice.
UPDATE_LOG = Table(
    "audit",
    "update_log",
    fields=(
        Field("update_id", BIGINT),
        Field("table_name"),
        Field("row_id"),
        Field("outcome"),
    ),
)

_ASSIGNMENT = schema_of(
    [Field("issued_at", TIMESTAMP), Field("update_id", BIGINT), Field("text")]
)

# Last-write-wins state: the latest accepted assignment per row and column, by issue time.
# Late-arriving updates are compared against it because rows have no per-column timestamps.
WINNING_ASSIGNMENTS = {
    table: Table(
        "audit",
        f"winning_{table.name}_assignments",
        fields=(
            table.fields[0],
            Field("issued_at", TIMESTAMP),
            Field("winning", schema_of(Field(name, _ASSIGNMENT) for name in columns)),
        ),
    )
    for table, columns in BUSINESS_COLUMNS.items()
}

# High-water mark: the last status log row, in arrival order, processed by a history rebuild.
HISTORY_WATERMARK = Table(
    "audit",
    "history_rebuilt_until",
    (Field("received_at", TIMESTAMP), Field("change_seq", BIGINT)),
)

SETTLEMENTS = Table(
    "audit",
    "settlements",
    fields=(
        Field("booking_id"),
        Field("room_revenue_amount", TOTAL_MONEY),
        Field("captured_payments", BIGINT),
        Field("captured_amount", TOTAL_MONEY),
        Field("settlement"),
    ),
)

OVERDUE_REFUNDS = Table(
    "audit",
    "overdue_refunds",
    fields=(
        Field("change_seq", BIGINT),
        Field("booking_id"),
        Field("cancelled_at", TIMESTAMP),
        Field("due_at", TIMESTAMP),
    ),
    bucket_by="booking_id",
)

# Pre-merge snapshots of guest profiles that were merged into a surviving profile.
MERGED_GUESTS = Table(
    "audit",
    "merged_guests",
    fields=(*GUESTS.fields, Field("survivor_id"), Field("moved_bookings", BIGINT)),
)

# The latest relocation of each booking. A null ``new_room_id`` means it still needs a room.
RELOCATIONS = Table(
    "audit",
    "relocations",
    fields=(
        Field("booking_id"),
        Field("reason"),
        Field("old_room_id"),
        Field("new_room_id", nullable=True),
    ),
)

# Report and data quality metrics captured after each stage of a sequence of loads and updates.
STAGE_METRICS = Table(
    "audit",
    "stage_figures",
    fields=(
        Field("stage", INT),
        Field("total_bookings", BIGINT),
        Field("gross_room_revenue", TOTAL_MONEY, nullable=True),
        Field("net_cash_collected", TOTAL_MONEY, nullable=True),
        Field("active_guests", BIGINT),
        Field("total_room_revenue", TOTAL_MONEY),
        Field("occupied_room_nights", BIGINT),
        Field("available_room_nights", BIGINT),
        Field("unreconciled", BIGINT),
        Field("unrefunded", BIGINT),
        Field("overlapping_pairs", BIGINT),
    ),
)
