"""Raw layer tables: unvalidated records and change events from source systems."""

from dataclasses import dataclass

from pyspark.sql.types import ArrayType

from stayspark.model import core
from stayspark.model.table import (
    BIGINT,
    TIMESTAMP,
    Field,
    ForeignKey,
    Table,
    one_of,
    schema_of,
)
from stayspark.model.vocabulary import BOOKING_STATUSES


def _landing_table(name: str, *string_columns: str) -> Table:
    """Define a landing table with ingestion metadata: arrival sequence, batch and arrival time."""
    metadata = (
        Field("landing_id", BIGINT),
        Field("batch_id", BIGINT),
        Field("landed_at", TIMESTAMP),
    )
    return Table(
        "raw",
        name,
        (*metadata, *(Field(column, nullable=True) for column in string_columns)),
    )


_HOTEL_COLUMNS = (
    "property_name",
    "city",
    "country_code",
    "timezone_name",
    "currency_code",
)
_ROOM_TYPE_COLUMNS = (
    "room_type_code",
    "room_type_name",
    "base_nightly_rate",
    "max_occupancy",
)

CATALOG = _landing_table(
    "raw_catalog", "record_kind", "property_code", *_HOTEL_COLUMNS, *_ROOM_TYPE_COLUMNS
)

GUESTS = _landing_table(
    "raw_guests",
    "guest_reference",
    "first_name",
    "last_name",
    "email",
    "phone_number",
    "city",
    "country_code",
    "marketing_consent",
)

BOOKINGS = _landing_table(
    "raw_bookings",
    "booking_reference",
    "property_code",
    "room_number",
    "guest_reference",
    "booked_at",
    "check_in_date",
    "check_out_date",
    "booking_status",
    "booking_channel",
    "adults_count",
    "children_count",
    "currency_code",
    "agreed_nightly_rate",
    "cancelled_at",
    "cancellation_reason",
)

PAYMENTS = _landing_table(
    "raw_payments",
    "payment_reference",
    "booking_reference",
    "payment_type",
    "payment_method",
    "payment_status",
    "amount",
    "currency_code",
    "processed_at",
    "provider_name",
    "related_payment_reference",
)

# Change log of booking status after each write. Rows may arrive late or as exact duplicates.
STATUS_LOG = Table(
    "raw",
    "booking_status_log",
    fields=(
        Field("change_seq", BIGINT),
        Field("booking_id"),
        Field("booking_status", nullable=True),
        Field("changed_at", TIMESTAMP),
        Field("received_at", TIMESTAMP),
    ),
    rules={"status_history_values": one_of("booking_status", BOOKING_STATUSES)},
    foreign_keys=(ForeignKey("booking_id", "bookings"),),
)

# Update requests, each targeting one core row. These may also arrive late or be duplicated.
ROW_UPDATES = Table(
    "raw",
    "row_updates",
    fields=(
        Field("update_id", BIGINT),
        Field("table_name"),
        Field("row_id"),
        Field("issued_at", TIMESTAMP),
        Field(
            "assignments",
            ArrayType(schema_of([Field("column_name"), Field("new_value")])),
            nullable=True,
        ),
    ),
)

LANDING_TABLES = (CATALOG, GUESTS, BOOKINGS, PAYMENTS)
TABLES = (*LANDING_TABLES, STATUS_LOG, ROW_UPDATES)


@dataclass(frozen=True)
class Feed:
    """A source-to-target mapping from a landing table to a core table.

    Source systems do not know surrogate keys, so they reference parents by the business keys in
    ``parent_keys``. When a landing table feeds several core tables, ``record_kind`` selects the
    rows for this target.
    """

    source: Table
    target: Table
    parent_keys: tuple[Field, ...] = ()
    record_kind: str | None = None

    @property
    def fields(self) -> tuple[Field, ...]:
        """The landing columns to read, with the types and defaults of their core columns."""
        target_fields = (
            field for field in self.target.fields if field.name in self.source.columns
        )
        return (*target_fields, *self.parent_keys)


HOTEL_FEED = Feed(CATALOG, core.HOTELS, record_kind="property")
ROOM_TYPE_FEED = Feed(
    CATALOG, core.ROOM_TYPES, (Field("property_code"),), record_kind="room_type"
)
GUEST_FEED = Feed(GUESTS, core.GUESTS)
BOOKING_FEED = Feed(
    BOOKINGS,
    core.BOOKINGS,
    (Field("property_code"), Field("room_number"), Field("guest_reference")),
)
PAYMENT_FEED = Feed(
    PAYMENTS,
    core.PAYMENTS,
    (Field("booking_reference"), Field("related_payment_reference", nullable=True)),
)

FEEDS = (HOTEL_FEED, ROOM_TYPE_FEED, GUEST_FEED, BOOKING_FEED, PAYMENT_FEED)
