"""Tests for the main reports and quality checks, using hand-computed results for seven bookings."""

from decimal import Decimal
from hashlib import md5
from types import SimpleNamespace

import pytest

from stayspark.derived import ledger
from stayspark.model import core
from stayspark.model.calendar import Calendar
from stayspark.quality import checks
from stayspark.reports import cash, demand, grids, guests, occupancy
from tests.rows import at, collect_as_dict, day, make_table_df, lines

# From 30 January to 2 February.
CALENDAR = Calendar(day(0), day(3))

# Guest, room, arrival, departure, rate, status, channel, lead days, captured and refunded amounts.
BOOKINGS = {
    "B1": (
        "G1",
        "R1",
        0,
        3,
        "100.00",
        "checked_out",
        "direct",
        7,
        ["75.00", "225.00"],
        [],
    ),
    "B2": ("G1", "R2", 1, 2, "133.30", "checked_out", "ota", 8, ["33.33", "99.98"], []),
    "B3": ("G2", "R1", 3, 5, "90.00", "checked_out", "direct", 30, ["45.00"], []),
    "B4": ("G3", "R1", 1, 2, "80.00", "cancelled", "ota", 31, ["20.00"], ["20.00"]),
    "B5": ("G3", "R2", 2, 3, "120.00", "no_show", "ota", 60, [], []),
    "B6": ("G3", "R1", 2, 3, "95.00", "confirmed", "direct", 61, [], []),
    "B7": ("G2", "R2", 3, 4, "200.00", "cancelled", "direct", -1, ["50.00"], []),
}


@pytest.fixture(scope="module")
def data(spark) -> SimpleNamespace:
    bookings, payments = [], []
    for booking_id, (
        guest_id,
        room_id,
        arrival,
        departure,
        rate,
        *rest,
    ) in BOOKINGS.items():
        status, channel, lead_days, captured, refunded = rest
        bookings.append(
            {
                "booking_id": booking_id,
                "booking_reference": f"BKG-{booking_id}",
                "guest_id": guest_id,
                "room_id": room_id,
                "booked_at": at(days=29 + arrival - lead_days, hours=-1),
                "check_in_date": day(arrival),
                "check_out_date": day(departure),
                "agreed_nightly_rate": Decimal(rate),
                "booking_status": status,
                "booking_channel": channel,
            }
        )
        refund = {"payment_type": "refund", "payment_status": "refunded"}
        payments += [
            {"booking_id": booking_id, "amount": Decimal(amount)} for amount in captured
        ]
        payments += [
            {"booking_id": booking_id, "amount": Decimal(amount), **refund}
            for amount in refunded
        ]
    rows = {
        core.HOTELS: [{"property_id": f"P{n}"} for n in (1, 2, 3)],
        core.ROOM_TYPES: [{}, {"room_type_id": "T2", "room_type_name": "Suite"}],
        core.ROOMS: [
            {"room_id": "R1"},
            {"room_id": "R2", "room_type_id": "T2"},
            {"room_id": "R3", "is_active": False},
            {"room_id": "R4", "is_active": False, "property_id": "P2"},
        ],
        core.GUESTS: [{"guest_id": f"G{n}"} for n in (1, 2, 3, 4)],
        core.BOOKINGS: bookings,
        core.PAYMENTS: payments,
    }
    return SimpleNamespace(
        **{table.name: make_table_df(spark, table, rows[table]) for table in rows}
    )


def test_daily_property_performance(data):
    grid_df = grids.build_hotel_day_grid(
        data.bookings, data.rooms, data.hotel_properties, CALENDAR
    )
    report_df = grids.daily_property_performance(grid_df).orderBy(
        "property_id", "date_day"
    )
    assert lines(report_df.select(report_df.columns[5:])) == [
        "2, 1, 100.00, 50.00, 100.00, 50.00",
        "2, 2, 233.30, 100.00, 116.65, 116.65",
        "2, 1, 100.00, 50.00, 100.00, 50.00",
        "2, 1, 90.00, 50.00, 90.00, 45.00",
        *["0, 0, 0.00, None, None, None"] * 4,
    ]


def test_monthly_report_splits_stays_and_counts_partial_months(data):
    grid_df = grids.build_hotel_month_grid(
        data.bookings, data.rooms, data.hotel_properties, CALENDAR
    )
    assert lines(occupancy.monthly_revenue_occupancy(grid_df)) == [
        "2024-01-01, 333.30, 3, 4, 75.00, 111.10, 83.33",
        "2024-02-01, 190.00, 2, 4, 50.00, 95.00, 47.50",
    ]


def test_cancellation_cohorts_are_sorted_by_channel_and_lead_time(data):
    assert lines(demand.cancellation_by_lead_time(data.bookings)) == [
        "direct, 0-7 days, 2, 1, 50.00, 3.0",
        "direct, 8-30 days, 1, 0, 0.00, 30.0",
        "direct, 61+ days, 1, 0, 0.00, 61.0",
        "ota, 8-30 days, 1, 0, 0.00, 8.0",
        "ota, 31-60 days, 2, 1, 50.00, 45.5",
    ]


def test_guest_segments_are_sorted(data):
    metrics_df = guests.guest_lifetime_metrics(data.guests, data.bookings)
    assert lines(guests.guest_segments(metrics_df)) == [
        "No completed stay, 2, 50.00, 0.00, 0.00",
        "One-time guest, 1, 25.00, 180.00, 180.00",
        "Repeat guest, 1, 25.00, 433.30, 433.30",
    ]


def test_room_type_channel_report_sorts_by_revenue_with_nulls_last(data):
    report_df = demand.room_type_channel_performance(
        data.bookings, data.hotel_properties, data.rooms, data.room_types
    )
    assert lines(report_df.drop("property_code")) == [
        "Standard, direct, 3, 2, 480.00, 0.00, 95.00",
        "Suite, ota, 2, 1, 133.30, 0.00, 133.30",
        "Standard, ota, 1, 0, None, 100.00, None",
        "Suite, direct, 1, 0, None, 100.00, None",
    ]


def test_executive_snapshot(data):
    snapshot_df = cash.executive_snapshot(data.bookings, data.payments)
    assert lines(snapshot_df) == ["7, 3, 2, 28.57, 613.30, 528.31, 2, 306.65"]


def test_net_cash_is_null_without_refunds(data):
    captured_df = data.payments.filter("payment_status = 'captured'")
    assert (
        cash.executive_snapshot(data.bookings, captured_df).first().net_cash_collected
        is None
    )


def test_quality_checks_detect_violations(data):
    unreconciled_df = checks.payment_reconciliation(data.bookings, data.payments)
    assert collect_as_dict(unreconciled_df, "booking_id", "difference") == {
        "B2": Decimal("0.01"),
        "B3": -135,
    }
    unrefunded_df = checks.missing_refunds(data.bookings, data.payments)
    assert collect_as_dict(unrefunded_df, "booking_id", "captured_amount") == {"B7": 50}
    assert lines(checks.overlapping_stays(data.bookings)) == [
        "B1, B6, R1, 2024-02-01, 1"
    ]


def test_summaries_return_rows_for_empty_inputs(data):
    bookings = data.bookings.limit(0)
    payments = data.payments.limit(0)
    rooms = data.rooms.limit(0)
    snapshot_df = cash.executive_snapshot(bookings, payments)
    assert lines(snapshot_df) == ["0, 0, 0, None, None, None, 0, None"]
    assert (
        lines(checks.quality_report(bookings, payments).select("failed_rows"))
        == ["0"] * 3
    )
    grid_df = grids.build_hotel_month_grid(bookings, rooms, data.hotel_properties)
    assert occupancy.portfolio_kpis(grid_df).collect() == [(None,) * 6]


@pytest.mark.parametrize(
    ("remainder", "expected"), [(False, {"B2": Decimal("0.01")}), (True, {})]
)
def test_derived_payments_reconcile_when_balance_is_remainder(
    data, remainder, expected
):
    payments = ledger.build_full_ledger(
        data.bookings, ledger.PaymentTerms(balance_is_remainder=remainder)
    )
    unreconciled_df = checks.payment_reconciliation(data.bookings, payments)
    assert collect_as_dict(unreconciled_df, "booking_id", "difference") == expected
    assert checks.missing_refunds(data.bookings, payments).isEmpty()


def test_booking_reference_hash_determines_payment_method(spark):
    terms = ledger.PaymentTerms(methods=("credit_card", "debit_card", "bank_transfer"))
    references = [f"BKG-{number}" for number in range(30)]
    bookings = [{"booking_id": ref, "booking_reference": ref} for ref in references]
    payments = ledger.build_instalments(
        make_table_df(spark, core.BOOKINGS, bookings), terms
    )
    actual_methods = dict(payments.select("booking_id", "payment_method").collect())
    hash_buckets = {
        ref: int(md5(ref.encode()).hexdigest()[:8], 16) % 100 for ref in references
    }
    assert actual_methods == {
        ref: terms.methods[bucket % 3] for ref, bucket in hash_buckets.items()
    }
    assert set(actual_methods.values()) == set(terms.methods)
