"""Core layer tables: the six entities of the hotel domain."""

from stayspark.model import vocabulary as words
from stayspark.model.table import (
    BOOLEAN,
    DATE,
    TIMESTAMP,
    INT,
    MONEY,
    NOW,
    SMALLINT,
    Field,
    ForeignKey,
    Table,
    matches,
    one_of,
)

STAY_NIGHTS = "datediff(check_out_date, check_in_date)"
STAY_REVENUE = f"{STAY_NIGHTS} * agreed_nightly_rate"

_CURRENCY = Field("currency_code", default=words.DEFAULT_CURRENCY)
_AUDIT_TIMESTAMPS = (
    Field("created_at", TIMESTAMP, default=NOW),
    Field("updated_at", TIMESTAMP, default=NOW),
)
_HOTEL_FK = ForeignKey("property_id", "hotel_properties")

HOTELS = Table(
    "core",
    "hotel_properties",
    fields=(
        Field("property_id"),
        Field("property_code"),
        Field("property_name"),
        Field("city"),
        Field("country_code"),
        Field("timezone_name", default=words.DEFAULT_TIMEZONE),
        _CURRENCY,
        Field("is_active", BOOLEAN, default=True),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("property_code",),
    rules={
        "property_code_format": matches("property_code", words.PROPERTY_CODE_PATTERN),
        "country_code_format": matches("country_code", words.COUNTRY_CODE_PATTERN),
        "currency_code_format": matches("currency_code", words.CURRENCY_CODE_PATTERN),
    },
)

ROOM_TYPES = Table(
    "core",
    "room_types",
    fields=(
        Field("room_type_id"),
        Field("property_id"),
        Field("room_type_code"),
        Field("room_type_name"),
        Field("base_nightly_rate", MONEY),
        Field("max_occupancy", SMALLINT),
        Field("is_sellable", BOOLEAN, default=True),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("property_id", "room_type_code"),
    rules={
        "base_nightly_rate": "base_nightly_rate >= 0",
        "max_occupancy": "max_occupancy BETWEEN 1 AND 20",
    },
    foreign_keys=(_HOTEL_FK,),
)

ROOMS = Table(
    "core",
    "rooms",
    fields=(
        Field("room_id"),
        Field("property_id"),
        Field("room_type_id"),
        Field("room_number"),
        Field("floor_number", SMALLINT, nullable=True),
        Field("is_active", BOOLEAN, default=True),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("property_id", "room_number"),
    foreign_keys=(_HOTEL_FK, ForeignKey("room_type_id", "room_types", same_hotel=True)),
)

GUESTS = Table(
    "core",
    "guests",
    fields=(
        Field("guest_id"),
        Field("guest_reference"),
        Field("first_name"),
        Field("last_name"),
        Field("email", nullable=True),
        Field("phone_number", nullable=True),
        Field("city", nullable=True),
        Field("country_code", nullable=True),
        Field("marketing_consent", BOOLEAN, default=False),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("guest_reference",),
    rules={
        "guest_reference_format": matches(
            "guest_reference", words.GUEST_REFERENCE_PATTERN
        ),
        "guest_country_code_format": matches(
            "country_code", words.COUNTRY_CODE_PATTERN
        ),
        "guest_email_format": matches("email", words.EMAIL_PATTERN),
    },
)

BOOKINGS = Table(
    "core",
    "bookings",
    fields=(
        Field("booking_id"),
        Field("booking_reference"),
        Field("property_id"),
        Field("guest_id"),
        Field("room_id"),
        Field("booked_at", TIMESTAMP, default=NOW),
        Field("check_in_date", DATE),
        Field("check_out_date", DATE),
        Field("booking_status"),
        Field("booking_channel"),
        Field("adults_count", SMALLINT, default=1),
        Field("children_count", SMALLINT, default=0),
        _CURRENCY,
        Field("agreed_nightly_rate", MONEY),
        Field("stay_nights", INT, generated=STAY_NIGHTS),
        Field("room_revenue_amount", MONEY, generated=STAY_REVENUE),
        Field("cancelled_at", TIMESTAMP, nullable=True),
        Field("cancellation_reason", nullable=True),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("booking_reference",),
    rules={
        "booking_reference_format": matches(
            "booking_reference", words.BOOKING_REFERENCE_PATTERN
        ),
        "booking_status": one_of("booking_status", words.BOOKING_STATUSES),
        "booking_channel": one_of("booking_channel", words.BOOKING_CHANNELS),
        "booking_dates": "check_out_date > check_in_date",
        "guest_counts": "adults_count BETWEEN 1 AND 10 AND children_count BETWEEN 0 AND 10",
        "currency_code_format": matches("currency_code", words.CURRENCY_CODE_PATTERN),
        "agreed_nightly_rate": "agreed_nightly_rate >= 0",
        "cancellation_details": (
            f"({one_of('booking_status', words.RELEASED_STATUSES)}) = (cancelled_at IS NOT NULL)"
        ),
    },
    foreign_keys=(
        _HOTEL_FK,
        ForeignKey("guest_id", "guests"),
        ForeignKey("room_id", "rooms", same_hotel=True),
    ),
    sort_by=("booking_status", "check_in_date"),
)

# Self-reference from a refund to its charge, or from a retry to the preceding failed attempt.
RELATED_PAYMENT_FK = ForeignKey("related_payment_id", "payments")

PAYMENTS = Table(
    "core",
    "payments",
    fields=(
        Field("payment_id"),
        Field("booking_id"),
        Field("payment_reference"),
        Field("payment_type"),
        Field("payment_method"),
        Field("payment_status"),
        Field("amount", MONEY),
        _CURRENCY,
        Field("processed_at", TIMESTAMP, nullable=True),
        Field("provider_name", nullable=True),
        Field("related_payment_id", nullable=True),
        *_AUDIT_TIMESTAMPS,
    ),
    business_key=("payment_reference",),
    rules={
        "payment_reference_format": matches(
            "payment_reference", words.PAYMENT_REFERENCE_PATTERN
        ),
        "payment_type": one_of("payment_type", words.PAYMENT_TYPES),
        "payment_method": one_of("payment_method", words.PAYMENT_METHODS),
        "payment_status": one_of("payment_status", words.PAYMENT_STATUSES),
        "payment_amount": "amount > 0",
        "payment_currency_code": matches("currency_code", words.CURRENCY_CODE_PATTERN),
    },
    foreign_keys=(ForeignKey("booking_id", "bookings"), RELATED_PAYMENT_FK),
    sort_by=("payment_status", "processed_at"),
)

# In dependency order: parent tables before child tables.
TABLES = (HOTELS, ROOM_TYPES, ROOMS, GUESTS, BOOKINGS, PAYMENTS)
TABLES_BY_NAME = {table.name: table for table in TABLES}

# Mutable columns per table, excluding audit timestamps. Only bookings can change ``property_id``.
BUSINESS_COLUMNS = {
    table: tuple(
        field.name
        for field in table.given_fields[1 : -len(_AUDIT_TIMESTAMPS)]
        if field.name != "property_id" or table is BOOKINGS
    )
    for table in TABLES
}
