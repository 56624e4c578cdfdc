"""Reconcile completed bookings against their payments, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.bookings import is_completed, stay_revenue
from stayspark.functions.money import total
from stayspark.functions.payments import is_captured
from stayspark.model.audit import SETTLEMENTS
from stayspark.model.core import BOOKINGS, PAYMENTS
from stayspark.operators.joins import union_all
from stayspark.sources.warehouse import Merge
from stayspark.streaming.runtime import Streams


def settlements(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Classify each completed booking as ``settled``, ``underpaid`` or ``overpaid``.

    Aggregating the union of both inputs stores only three state values per booking, whereas a
    stream-stream join would have to retain every payment. Also works on static DataFrames.
    """
    owed = bookings.filter(is_completed()).select(
        "booking_id", stay_revenue().alias("revenue")
    )
    paid = payments.filter(is_captured()).select("booking_id", "amount")
    settlement_sql = """CASE WHEN captured_amount = room_revenue_amount THEN 'settled'
                         WHEN captured_amount < room_revenue_amount THEN 'underpaid'
                         ELSE 'overpaid' END"""
    return (
        union_all([owed, paid])
        .groupBy("booking_id")
        .agg(
            F.max("revenue").alias("room_revenue_amount"),
            count("amount").alias("captured_payments"),
            total("amount").alias("captured_amount"),
        )
        .filter("room_revenue_amount IS NOT NULL")
        .withColumn("settlement", expr(settlement_sql))
    )


def stream_payment_reconciliation(streams: Streams) -> StreamingQuery:
    """Maintain the settlements table, upserting only the bookings affected by each micro-batch."""
    reconciled = settlements(streams.read(BOOKINGS), streams.read(PAYMENTS))
    return streams.start(
        "settlements", reconciled, lambda _, batch: [Merge(SETTLEMENTS, batch)]
    )
