"""Expressions over payment columns. Amounts are positive; the status gives the cash flow direction."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col


def is_captured() -> Column:
    """Return whether the payment was captured (an inflow), regardless of payment type."""
    return col("payment_status") == "captured"


def is_refunded() -> Column:
    """Return whether the payment was refunded (an outflow), regardless of payment type."""
    return col("payment_status") == "refunded"


def is_failed() -> Column:
    """Return whether the payment attempt failed."""
    return col("payment_status") == "failed"


def is_completed_refund() -> Column:
    """Return whether the payment is a refund that has been paid out."""
    return (col("payment_type") == "refund") & is_refunded()


def is_room_charge() -> Column:
    """Return whether the payment is a captured deposit or balance. Fees are excluded."""
    return col("payment_type").isin("deposit", "balance") & is_captured()


def effective_at() -> Column:
    """Return the payment's ``processed_at``, falling back to ``created_at``."""
    return coalesce("processed_at", "created_at")
