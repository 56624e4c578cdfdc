"""Daily cash, totalled as payments land."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from stayspark.functions.dates import local_date
from stayspark.functions.payments import is_captured, is_refunded
from stayspark.loads.landing import read_feed
from stayspark.model.analytics import DAILY_CASH
from stayspark.model.core import PAYMENTS
from stayspark.model.raw import PAYMENT_FEED
from stayspark.model.table import Field, Table
from stayspark.model.vocabulary import DEFAULT_TIMEZONE
from stayspark.operators.joins import insert_if_absent
from stayspark.reports.cash import cash_totals
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import Append, TableChange, Warehouse
from stayspark.streaming.runtime import Streams, build_totals_merge

# Streaming deduplication keeps any one row of a key in a micro-batch, but here the first counts.
COUNTED_PAYMENTS = Table("audit", "counted_payments", (Field("payment_reference"),))


def stream_daily_cash(streams: Streams, zone: str = DEFAULT_TIMEZONE) -> StreamingQuery:
    """Add each payment once to the day on which it was processed, however late it lands."""
    landing = streams.read(PAYMENT_FEED.source)
    return streams.start("daily_cash", landing, partial(cash_changes, zone=zone))


def cash_changes(
    warehouse: Warehouse, landing: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> list[TableChange]:
    """The changes for the next landing payments. A row counts if it says enough to be booked."""
    movements = (
        read_feed(landing.filter(is_captured() | is_refunded()), PAYMENT_FEED)
        .select(
            "payment_reference",
            "landing_id",
            "payment_status",
            "amount",
            "currency_code",
            local_date("processed_at", zone).alias("cash_date"),
        )
        .filter(PAYMENTS.rules["payment_amount"])
        .filter(PAYMENTS.rules["payment_currency_code"])
        .dropna(subset=["payment_reference", "cash_date"])
    )
    counted = warehouse.read_for(COUNTED_PAYMENTS, movements)
    new = checkpoint(
        insert_if_absent(counted, movements, ["payment_reference"], ["landing_id"])
    )
    days = new.groupBy(*DAILY_CASH.primary_key)
    shifts = days.agg(count("*").alias("payments"), *cash_totals())
    return [
        Append(COUNTED_PAYMENTS, new),
        build_totals_merge(warehouse, DAILY_CASH, shifts),
    ]
