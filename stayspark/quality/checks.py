"""Data quality checks for payment reconciliation, missing refunds and overlapping stays."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
)

from stayspark.functions.bookings import (
    holds_room,
    is_cancelled,
    is_completed,
    stay_revenue,
)
from stayspark.functions.money import coalesce_zero, percentage, total
from stayspark.functions.payments import is_captured, is_completed_refund
from stayspark.model.table import TOTAL_MONEY
from stayspark.operators import overlaps
from stayspark.operators.joins import lookup
from stayspark.shared_folder import stage
from stayspark.sources.warehouse import Warehouse

QUALITY_REPORT = "audit.quality_report"


def _with_payment_totals(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Add ``captured_amount`` and ``is_refunded``. Payments are aggregated before the join."""
    totals = (
        payments.filter(is_captured() | is_completed_refund())
        .groupBy("booking_id")
        .agg(
            total("amount", is_captured()).alias("captured_amount"),
            bool_or(is_completed_refund()).alias("is_refunded"),
        )
    )
    return bookings.join(totals, "booking_id", "left").withColumns(
        {
            "captured_amount": coalesce_zero("captured_amount"),
            "is_refunded": coalesce("is_refunded", lit(False)),
        }
    )


def _overpayment() -> Column:
    return col("captured_amount") - stay_revenue()


def _is_unreconciled() -> Column:
    return is_completed() & (_overpayment() != 0)


def _is_unrefunded() -> Column:
    return is_cancelled() & ~col("is_refunded")


def payment_reconciliation(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Return completed bookings whose captured payments (any type) do not exactly match revenue."""
    return (
        _with_payment_totals(bookings, payments.filter(is_captured()))
        .filter(_is_unreconciled())
        .select(
            "booking_id",
            "booking_reference",
            stay_revenue().cast(TOTAL_MONEY).alias("room_revenue_amount"),
            "captured_amount",
            _overpayment().cast(TOTAL_MONEY).alias("difference"),
        )
    )


def missing_refunds(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Return cancelled bookings that have no completed refund, with their captured amount."""
    return (
        _with_payment_totals(bookings, payments)
        .filter(_is_unrefunded())
        .select("booking_id", "booking_reference", "cancelled_at", "captured_amount")
    )


def overlapping_stays(bookings: DataFrame) -> DataFrame:
    """Return pairs of active bookings that hold the same room on the same night."""
    return overlaps.overlapping_pairs(bookings.filter(holds_room()))


def quality_report(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Count failures per check. Overlapping pairs are counted without materializing them."""
    payment_checks = (
        _with_payment_totals(bookings.filter(is_completed() | is_cancelled()), payments)
        .agg(
            count_if(_is_unreconciled()).alias(
                "completed_booking_payment_reconciliation"
            ),
            count_if(_is_unrefunded()).alias("cancelled_booking_refund_exists"),
        )
        .unpivot([], None, "test_name", "failed_rows")
    )
    overlap_check = overlaps.find_overlapping_spans(
        bookings.filter(holds_room()), "booking_id"
    ).selectExpr(
        "'active_room_stay_overlap' AS test_name",
        "coalesce(sum(copies * rivals) div 2, 0) AS failed_rows",
    )
    return payment_checks.unionByName(overlap_check)


def run_checks(warehouse: Warehouse, bookings: DataFrame, payments: DataFrame) -> bool:
    """Publish the ``quality_report`` and return whether all checks passed."""
    report = warehouse.publish(QUALITY_REPORT, quality_report(bookings, payments))
    return report.filter("failed_rows > 0").isEmpty()


def quality_hotspots(bookings: DataFrame, payments: DataFrame) -> DataFrame:
    """Count the bookings that fail each check, and at least one check, per hotel and channel."""
    overlapping_spans = stage(
        overlaps.find_overlapping_spans(bookings.filter(holds_room()))
    )
    is_overlapping = holds_room() & isnotnull("rivals")
    is_affected = _is_unreconciled() | _is_unrefunded() | is_overlapping
    return (
        lookup(
            _with_payment_totals(bookings, payments),
            overlapping_spans,
            overlaps.ROOM_SPAN_COLUMNS,
        )
        .groupBy("property_id", "booking_channel")
        .agg(
            count("*").alias("total_bookings"),
            count_if(_is_unreconciled()).alias("unreconciled"),
            total(F.abs(_overpayment()), is_completed()).alias("unreconciled_amount"),
            count_if(_is_unrefunded()).alias("unrefunded"),
            count_if(is_overlapping).alias("overlapping"),
            count_if(is_affected).alias("affected_bookings"),
        )
        .withColumn("affected_pct", percentage("affected_bookings", "total_bookings"))
    )
