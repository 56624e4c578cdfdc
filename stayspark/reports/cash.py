"""Cash reports: executive KPIs, cash flow, running balances, receivables and payment retries."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    trunc,
    when,
    zeroifnull,
)

from stayspark.functions.bands import Bands
from stayspark.functions.bookings import (
    is_active,
    is_cancelled,
    is_completed,
    stay_revenue,
)
from stayspark.functions.dates import local_date
from stayspark.functions.money import coalesce_zero, percentage, ratio, total
from stayspark.functions.payments import (
    effective_at,
    is_captured,
    is_failed,
    is_refunded,
)
from stayspark.model.table import TOTAL_MONEY
from stayspark.model.vocabulary import DEFAULT_TIMEZONE
from stayspark.operators import ordered
from stayspark.operators.graphs import find_roots
from stayspark.operators.hot_keys import salted_lookup
from stayspark.shared_folder import stage

AGING_BANDS = Bands((0, 31, 61, 91, 366))


def cash_totals() -> list[Column]:
    """Return aggregate expressions for captured amount, refunded amount and net cash."""
    captured = total("amount", is_captured())
    refunded = total("amount", is_refunded())
    return [
        captured.alias("captured_amount"),
        refunded.alias("refunded_amount"),
        (captured - refunded).cast(TOTAL_MONEY).alias("net_cash"),
    ]


def executive_snapshot(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Return all-time booking, revenue, cash and guest KPIs in exactly one row.

    Net cash is null unless there are both captured and refunded payments.
    """
    amount = col("amount")
    net_cash = payments.filter(is_captured() | is_refunded()).agg(
        F.sum(when(is_captured(), amount)) - F.sum(when(is_refunded(), amount))
    )
    return bookings.agg(
        count("*").alias("total_bookings"),
        count_if(is_completed()).alias("completed_bookings"),
        count_if(is_cancelled()).alias("cancelled_bookings"),
        F.sum(when(is_completed(), stay_revenue()))
        .cast(TOTAL_MONEY)
        .alias("gross_room_revenue"),
        count_distinct(when(is_completed(), col("guest_id"))).alias("active_guests"),
    ).select(
        "total_bookings",
        "completed_bookings",
        "cancelled_bookings",
        percentage("cancelled_bookings", "total_bookings").alias(
            "cancellation_rate_pct"
        ),
        "gross_room_revenue",
        net_cash.scalar().cast(TOTAL_MONEY).alias("net_cash_collected"),
        "active_guests",
        ratio("gross_room_revenue", "active_guests").alias("revenue_per_active_guest"),
    )


def monthly_cash_flow(
    payments: DataFrame, bookings: DataFrame, zone: str = DEFAULT_TIMEZONE
) -> DataFrame:
    """Aggregate captures, refunds and failed attempts by hotel, month, currency and method."""
    month_start = trunc(local_date(effective_at(), zone), "month").alias("month_start")
    booking_hotels = bookings.select("booking_id", "property_id")
    return (
        salted_lookup(payments, booking_hotels, ["booking_id"], "payment_id", "inner")
        .groupBy("property_id", month_start, "currency_code", "payment_method")
        .agg(
            count("*").alias("payments"),
            count_if(is_failed()).alias("failed_payments"),
            *cash_totals(),
        )
    )


def booking_running_balance(payments: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compute each booking's running net paid and outstanding balance after every transaction.

    The amount due is zero for inactive bookings, which have released their room.
    """
    amount = col("amount")
    transactions = payments.filter(is_captured() | is_refunded()).select(
        "payment_id",
        "booking_id",
        effective_at().alias("moved_at"),
        when(is_captured(), amount).otherwise(-amount).alias("signed_amount"),
    )
    amount_due = when(is_active(), stay_revenue()).otherwise(0).alias("owed")
    statement = ordered.with_running_measures(
        transactions,
        ["booking_id"],
        ["moved_at", "payment_id"],
        parents=bookings.select("booking_id", amount_due),
        line_number=ordered.running_row_number(),
        net_paid=ordered.total("signed_amount"),
    )
    return statement.select(
        "payment_id",
        "booking_id",
        "line_number",
        "signed_amount",
        col("net_paid").cast(TOTAL_MONEY),
        (col("owed") - col("net_paid")).cast(TOTAL_MONEY).alias("open_amount"),
    )


def receivables_aging(
    bookings: DataFrame,
    payments: DataFrame,
    as_of_date: date,
    aging_bands: Bands = AGING_BANDS,
    zone: str = DEFAULT_TIMEZONE,
) -> DataFrame:
    """Aggregate receivables for completed stays by hotel, currency and aging band.

    Balances are taken at the end of ``as_of_date``. Only payments in the booking's currency reduce
    its balance. Others cannot be offset without exchange rates, so ``other_currency_payments``
    counts those that need manual review before a reminder is sent.
    """
    is_effective = local_date(effective_at(), zone) <= lit(as_of_date)
    payment_totals = (
        payments.filter((is_captured() | is_refunded()) & is_effective)
        .groupBy("booking_id", col("currency_code").alias("paid_in"))
        .agg(count("*").alias("payments"), *cash_totals())
    )
    is_booking_currency = col("paid_in") == col("currency_code")
    settled_amount = coalesce_zero(F.sum(when(is_booking_currency, col("net_cash"))))
    days_overdue = aging_bands.label(datediff(lit(as_of_date), "check_out_date")).alias(
        "days_overdue"
    )
    balances = (
        bookings.filter(is_completed() & (col("check_out_date") <= lit(as_of_date)))
        .join(payment_totals, "booking_id", "left")
        .groupBy("booking_id", "property_id", "currency_code", days_overdue)
        .agg(
            (F.max(stay_revenue()) - settled_amount).cast(TOTAL_MONEY).alias("owed"),
            F.sum(when(~is_booking_currency, col("payments")).otherwise(0)).alias(
                "others"
            ),
        )
    )
    return (
        balances.filter("owed > 0")
        .groupBy("property_id", "currency_code", "days_overdue")
        .agg(
            count("*").alias("open_bookings"),
            total("owed").alias("open_amount"),
            F.max("owed").alias("largest_amount"),
            F.sum("others").alias("other_currency_payments"),
        )
    )


def payment_retry_recovery(payments: DataFrame) -> DataFrame:
    """Compute the first-attempt failure rate and retry recovery rate of charges.

    A retry is a charge that references another charge on the same booking. Refunds are excluded,
    and a charge that references anything else is a first attempt. Each retry chain is attributed
    to the provider, method and currency of its first attempt.
    """
    charges = payments.filter("payment_type <> 'refund'")
    edges = charges.selectExpr(
        "payment_id AS node", "related_payment_id AS parent", "booking_id"
    )
    parents = charges.selectExpr("payment_id AS parent", "booking_id")
    retries = salted_lookup(
        edges.dropna(), parents, parents.columns, "node", "left_semi"
    )
    retry_edges = stage(retries.drop("booking_id"))
    is_retry = col("node") == col("payment_id")
    chains = (
        charges.join(find_roots(retry_edges), is_retry)
        .groupBy(col("end").alias("payment_id"))
        .agg(
            count_if(is_failed()).alias("failures"),
            bool_or(is_captured()).alias("is_paid"),
        )
    )
    is_paid = col("is_paid").eqNullSafe(True)
    return (
        charges.join(retry_edges, is_retry, "left_anti")
        .join(chains, "payment_id", "left")
        .groupBy("provider_name", "payment_method", "currency_code")
        .agg(
            count("*").alias("first_attempts"),
            count_if(is_failed()).alias("failed_first_attempts"),
            count_if(is_failed() & is_paid).alias("recovered"),
            zeroifnull(F.sum(when(is_failed(), col("failures")))).alias(
                "failed_retries"
            ),
            total("amount", is_failed() & ~is_paid).alias("unrecovered_amount"),
        )
        .withColumn(
            "failure_rate_pct", percentage("failed_first_attempts", "first_attempts")
        )
        .withColumn(
            "recovery_rate_pct", percentage("recovered", "failed_first_attempts")
        )
    )
