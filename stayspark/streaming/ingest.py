"""Streaming ingestion of landing bookings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.bookings import holds_room
from stayspark.loads import bookings
from stayspark.loads.keys import lookup_room_ids
from stayspark.model import raw
from stayspark.model.audit import REJECTED_ROWS, STATUS_HISTORY
from stayspark.model.core import BOOKINGS, HOTELS, ROOMS
from stayspark.model.table import BIGINT, Field, Table
from stayspark.operators import screening
from stayspark.operators.joins import bloom_prefilter, union_all
from stayspark.operators.overlaps import ROOM_SPAN_COLUMNS
from stayspark.sources.warehouse import Append, TableChange, Replace, Warehouse
from stayspark.streaming.runtime import Streams

# State tables for existing bookings, each bucketed by the lookup key used for landing rows.
# A reference has a ``landing_id`` only if it was claimed by this stream.
USED_REFERENCES = Table(
    "audit",
    "used_booking_references",
    (BOOKINGS["booking_reference"], Field("landing_id", BIGINT, nullable=True)),
)
HELD_ROOMS = Table(
    "audit",
    "held_rooms",
    tuple(
        BOOKINGS[name]
        for name in ("booking_reference", "booking_status", *ROOM_SPAN_COLUMNS)
    ),
    bucket_by="room_id",
)


def stream_validated_ingest(streams: Streams) -> StreamingQuery:
    """Ingest landing bookings, writing history, quarantine and an audit record per micro-batch."""
    return streams.start("validated_ingest", streams.read(raw.BOOKINGS), ingest_changes)


def ingest_changes(warehouse: Warehouse, landing: DataFrame) -> list[TableChange]:
    """Build the table changes for a micro-batch of landing bookings.

    Two rules differ from the batch load so that results are independent of micro-batch boundaries:
    rooms are allocated in arrival order, and a booking reference stays claimed even if its first
    valid row was rejected for an overlap.
    """
    if not warehouse.is_current(HELD_ROOMS, BOOKINGS):
        _sync_booking_state(warehouse)
    room_ids = lookup_room_ids(landing, warehouse.read(HOTELS), warehouse.read(ROOMS))
    validated = bookings.validate_rows(
        warehouse, landing, warehouse.read_for(USED_REFERENCES, landing)
    )
    held_rooms = warehouse.read_for(HELD_ROOMS, room_ids)
    outcomes = screening.finalize_outcomes(
        screening.reject_later_overlaps(validated, held_rooms)
    )
    uses_reference = col("outcome").isin(screening.INSERTED, "overlap")
    return [
        *bookings.build_insert_changes(warehouse, landing, outcomes),
        Append(USED_REFERENCES, outcomes.filter(uses_reference)),
        Append(
            HELD_ROOMS,
            screening.inserted(outcomes).filter(holds_room()),
            follows=(BOOKINGS,),
        ),
    ]


def _sync_booking_state(warehouse: Warehouse) -> None:
    """Resync state with other jobs' changes. This is the stream's only full scan of bookings."""
    existing_bookings = warehouse.read(BOOKINGS)
    streamed_refs = warehouse.read(USED_REFERENCES).dropna()
    by_reference = union_all(
        [existing_bookings.select("booking_reference"), streamed_refs]
    ).groupBy("booking_reference")
    warehouse.commit(
        Replace(
            USED_REFERENCES, by_reference.agg(F.max("landing_id").alias("landing_id"))
        ),
        Replace(
            HELD_ROOMS, existing_bookings.filter(holds_room()), follows=(BOOKINGS,)
        ),
    )
    warehouse.maintain(USED_REFERENCES, HELD_ROOMS)


def trace_outcomes(warehouse: Warehouse, landing: DataFrame) -> DataFrame:
    """Reconstruct the outcome of each processed landing booking from the output tables.

    A row with an insert entry in the history was inserted. A row found in no table was skipped.
    """
    insert_events = warehouse.read(STATUS_HISTORY).filter("operation = 'insert'")
    candidate_bookings = bloom_prefilter(
        warehouse.read(BOOKINGS), insert_events, ["booking_id"]
    )
    inserted = insert_events.join(candidate_bookings, "booking_id").selectExpr(
        "source_id AS landing_id", "booking_reference", "room_id", "room_revenue_amount"
    )
    quarantined = warehouse.read(REJECTED_ROWS).filter(
        col("source_table") == raw.BOOKINGS.name
    )
    rejected = quarantined.selectExpr(
        "CAST(row_key AS BIGINT) AS landing_id", "outcome"
    )
    outcome = when(isnotnull("booking_reference"), screening.INSERTED).otherwise(
        coalesce("outcome", lit(screening.SKIPPED))
    )
    return (
        landing.select("landing_id")
        .join(rejected, "landing_id", "left")
        .join(inserted, "landing_id", "left")
        .withColumn("outcome", outcome)
    )
