"""Derive payments from bookings: deposit and balance, or deposit and refund."""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    current_timestamp,
    expr,
    get,
    inline,
    lit,
    regexp_replace,
    struct,
    upper,
    when,
)

from stayspark.functions.bookings import is_cancelled, is_completed, stay_revenue
from stayspark.functions.dates import add_hours, local_midnight
from stayspark.functions.money import share_of
from stayspark.functions.payments import is_captured
from stayspark.functions.text import hash_bucket
from stayspark.model.core import PAYMENTS
from stayspark.model.table import MONEY
from stayspark.model.vocabulary import BOOKING_PREFIX, DEFAULT_TIMEZONE
from stayspark.operators import screening
from stayspark.operators.conform import apply_defaults, assign_keys
from stayspark.operators.joins import first_per_key, insert_if_absent, union_all
from stayspark.shared_folder import checkpoint

_REFERENCE_FORMAT_RULE = PAYMENTS.rules["payment_reference_format"]


@dataclass(frozen=True)
class PaymentTerms:
    """Configuration for generating a booking's payments.

    Unless ``balance_is_remainder`` is set, deposit and balance are rounded separately and their sum
    can exceed the revenue by a cent. With several ``methods``, a hash of the booking reference
    selects one. ``strip`` is the regex removed from a booking reference to extract its number.
    """

    deposit_share: Decimal = Decimal("0.25")
    balance_is_remainder: bool = False
    methods: tuple[str, ...] = ("credit_card",)
    provider_name: str | None = None
    zone: str = DEFAULT_TIMEZONE
    strip: str = BOOKING_PREFIX


DEFAULT_PAYMENT_TERMS = PaymentTerms()


def _entry(
    payment_type: str, status: str, amount: Column, processed_at: Column
) -> Column:
    return struct(
        lit(payment_type).alias("payment_type"),
        lit(status).alias("payment_status"),
        amount.alias("amount"),
        processed_at.alias("processed_at"),
    )


def _deposit_entry(terms: PaymentTerms) -> Column:
    amount = share_of(stay_revenue(), terms.deposit_share)
    return _entry("deposit", "captured", amount, add_hours("booked_at", 1))


def _balance_entry(terms: PaymentTerms) -> Column:
    if terms.balance_is_remainder:
        amount = (
            stay_revenue() - share_of(stay_revenue(), terms.deposit_share)
        ).try_cast(MONEY)
    else:
        amount = share_of(stay_revenue(), 1 - terms.deposit_share)
    return _entry(
        "balance", "captured", amount, local_midnight("check_in_date", terms.zone)
    )


def _build_payments(
    bookings: DataFrame, terms: PaymentTerms, *entries: Column
) -> DataFrame:
    """Build one payment per booking and entry, dropping null and non-positive amounts."""
    booking_number = regexp_replace("booking_reference", terms.strip, "")
    reference = concat_ws("-", lit("PAY"), upper("payment_type"), booking_number)
    method = lit(terms.methods[0])
    if len(terms.methods) > 1:
        method_index = hash_bucket("booking_reference") % len(terms.methods)
        method = get(lit(list(terms.methods)), method_index)
    payments = (
        bookings.drop("created_at", "updated_at")
        .select("*", inline(array(*entries)))
        .filter("amount > 0")
        .withColumns(
            {
                "payment_reference": reference,
                "payment_method": method,
                "provider_name": lit(terms.provider_name).cast("string"),
            }
        )
    )
    conformed = apply_defaults(
        assign_keys(payments, PAYMENTS), PAYMENTS, current_timestamp()
    )
    return conformed.select(*PAYMENTS.columns)


def build_instalments(
    bookings: DataFrame, terms: PaymentTerms = DEFAULT_PAYMENT_TERMS
) -> DataFrame:
    """Build each completed stay's deposit (an hour after booking) and balance (on check-in day)."""
    return _build_payments(
        bookings.filter(is_completed()),
        terms,
        _deposit_entry(terms),
        _balance_entry(terms),
    )


def build_cancelled_deposits(
    bookings: DataFrame, terms: PaymentTerms = DEFAULT_PAYMENT_TERMS
) -> DataFrame:
    """Build each cancelled booking's deposit, captured an hour after booking."""
    return _build_payments(
        bookings.filter(is_cancelled()), terms, _deposit_entry(terms)
    )


def refunds(
    bookings: DataFrame,
    deposits: DataFrame,
    terms: PaymentTerms = DEFAULT_PAYMENT_TERMS,
) -> DataFrame:
    """Build each cancelled booking's deposit refund, processed an hour after cancellation.

    ``deposits`` must have at most one row per booking.
    """
    paid_deposits = deposits.selectExpr(
        "booking_id", "amount AS paid", "payment_id AS related_payment_id"
    )
    refund = _entry("refund", "refunded", col("paid"), add_hours("cancelled_at", 1))
    return _build_payments(
        bookings.filter(is_cancelled()).join(paid_deposits, "booking_id"), terms, refund
    )


def build_full_ledger(
    bookings: DataFrame, terms: PaymentTerms = DEFAULT_PAYMENT_TERMS
) -> DataFrame:
    """Build all payments for the bookings, assuming none exist yet."""
    deposits = build_cancelled_deposits(bookings, terms)
    return union_all(
        [
            build_instalments(bookings, terms),
            deposits,
            refunds(bookings, deposits, terms),
        ]
    )


def build_payment_schedule(
    bookings: DataFrame,
    payments: DataFrame,
    terms: PaymentTerms = DEFAULT_PAYMENT_TERMS,
) -> DataFrame:
    """Return the ``build_instalments`` rows without payment IDs, each with its insert ``outcome``."""
    candidates = screening.init_outcomes(
        build_instalments(bookings, terms).drop("payment_id")
    )
    rejection_reason = when(
        ~expr(_REFERENCE_FORMAT_RULE), "breaks payment_reference_format"
    )
    validated = screening.reject(candidates, "invalid", rejection_reason)
    screened = screening.skip_known(
        validated, payments, PAYMENTS, "booking_id", narrow=False
    )
    return screening.finalize_outcomes(screened)


def build_cancellation_ledger(
    bookings: DataFrame,
    payments: DataFrame,
    terms: PaymentTerms = DEFAULT_PAYMENT_TERMS,
) -> DataFrame:
    """Build deposits and refunds for cancelled bookings, skipping existing payment references.

    Each refund repays the booking's first captured deposit (existing or new) in reference order,
    and links to it through ``related_payment_reference``.
    """

    def filter_insertable(candidates: DataFrame) -> DataFrame:
        valid_payments = candidates.filter(_REFERENCE_FORMAT_RULE)
        return insert_if_absent(
            payments, valid_payments, PAYMENTS.business_key, ["booking_id"]
        )

    new_deposits = checkpoint(
        filter_insertable(build_cancelled_deposits(bookings, terms))
    )
    existing_deposits = payments.filter(
        (col("payment_type") == "deposit") & is_captured()
    ).join(bookings.filter(is_cancelled()), "booking_id", "left_semi")
    deposit_order = ["payment_reference", "payment_id"]
    deposits = union_all([existing_deposits, new_deposits]).select(
        "booking_id", "amount", *deposit_order
    )
    refundable = checkpoint(first_per_key(deposits, ["booking_id"], deposit_order))
    new_refunds = filter_insertable(refunds(bookings, refundable, terms)).join(
        refundable.selectExpr(
            "booking_id", "payment_reference AS related_payment_reference"
        ),
        "booking_id",
    )
    return union_all([new_deposits, checkpoint(new_refunds)])
