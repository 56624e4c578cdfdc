"""Allowed values, format patterns and defaults for the hotel domain."""

# Allowed values of the enumerated columns.
BOOKING_STATUSES = (
    "pending",
    "confirmed",
    "checked_in",
    "checked_out",
    "cancelled",
    "no_show",
)
BOOKING_CHANNELS = ("direct", "website", "ota", "corporate", "walk_in", "travel_agent")
PAYMENT_TYPES = ("deposit", "balance", "refund", "fee")
PAYMENT_METHODS = (
    "credit_card",
    "debit_card",
    "bank_transfer",
    "cash",
    "online_wallet",
    "voucher",
)
PAYMENT_STATUSES = ("pending", "authorized", "captured", "failed", "refunded", "voided")

# A booking in a released status no longer reserves its room.
RELEASED_STATUSES = ("cancelled", "no_show")
ACTIVE_STATUSES = tuple(
    status for status in BOOKING_STATUSES if status not in RELEASED_STATUSES
)

# Regex patterns that must match the entire value.
PROPERTY_CODE_PATTERN = r"[A-Z0-9_-]+"
COUNTRY_CODE_PATTERN = r"[A-Z]{2}"
CURRENCY_CODE_PATTERN = r"[A-Z]{3}"
GUEST_REFERENCE_PATTERN = r"GST-[A-Z0-9-]+"
BOOKING_REFERENCE_PATTERN = r"BKG-[A-Z0-9-]+"
PAYMENT_REFERENCE_PATTERN = r"PAY-[A-Z0-9-]+"
EMAIL_PATTERN = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}"

BOOKING_PREFIX = "BKG-"

# Time zone for business day boundaries, and the currency for rows that do not specify one.
DEFAULT_TIMEZONE = "Europe/Amsterdam"
DEFAULT_CURRENCY = "EUR"
