"""Test receivables, payment retries, overbooking and length of stay against hand-computed values."""

from datetime import date
from decimal import Decimal

from stayspark.model.core import BOOKINGS, PAYMENTS, ROOMS
from stayspark.reports import cash, demand
from tests.rows import at, day, make_table_df, lines


def test_receivables_aging_uses_as_of_date_and_booking_currency(spark):
    bookings = [
        {"booking_id": name} for name in ("paid", "late", "foreign", "refunded")
    ]
    bookings += [
        {"booking_id": "future", "check_in_date": day(50), "check_out_date": day(52)}
    ]
    full_payment = {"amount": Decimal(100)}
    payments = [
        {"booking_id": "paid", **full_payment},
        {"booking_id": "late", "processed_at": at(days=75), **full_payment},
        {"booking_id": "foreign", "currency_code": "JPY", **full_payment},
        {"booking_id": "refunded", **full_payment},
        {"booking_id": "refunded", "payment_status": "refunded", "amount": Decimal(30)},
    ]

    def get_aging_rows(as_of_date: date) -> list[str]:
        tables = make_table_df(spark, BOOKINGS, bookings), make_table_df(
            spark, PAYMENTS, payments
        )
        return sorted(lines(cash.receivables_aging(*tables, as_of_date)))

    assert get_aging_rows(day(0)) == []
    assert get_aging_rows(day(32)) == ["P1, EUR, 31-60, 3, 230.00, 100.00, 1"]
    assert get_aging_rows(day(62)) == [
        "P1, EUR, 0-30, 1, 200.00, 200.00, 0",
        "P1, EUR, 61-90, 2, 130.00, 100.00, 1",
    ]


def test_retry_recovery_counts_only_charges_for_same_booking(spark):
    def make_payment(
        payment_id: str, status: str, related_id: str | None = None, **values
    ) -> dict:
        base = {
            "payment_id": payment_id,
            "related_payment_id": related_id,
            "provider_name": payment_id[0],
        }
        return {**base, "payment_status": status, **values}

    payments = [
        *(
            make_payment("a1", "failed"),
            make_payment("a2", "failed", "a1"),
            make_payment("a3", "captured", "a2"),
        ),
        make_payment("a4", "failed", "a3", payment_type="refund"),
        make_payment("b1", "failed"),
        make_payment("c1", "captured", "b1", booking_id="another"),
    ]
    assert sorted(
        lines(cash.payment_retry_recovery(make_table_df(spark, PAYMENTS, payments)))
    ) == [
        "a, cash, EUR, 1, 1, 1, 1, 0.00, 100.00, 100.00",
        "b, cash, EUR, 1, 1, 0, 0, 25.00, 100.00, 0.00",
        "c, cash, EUR, 1, 0, 0, 0, 0.00, 0.00, None",
    ]


def test_overbooked_nights_includes_all_dates_and_properties_without_rooms(spark):
    past_booking = {
        "check_in_date": date(2022, 3, 1),
        "check_out_date": date(2022, 3, 2),
    }
    bookings = [
        past_booking,
        past_booking,
        {},
        {"booking_status": "cancelled"},
        {"property_id": "P2"},
    ]
    rooms_df = make_table_df(spark, ROOMS, [{}, {"is_active": False}])
    overbooked_df = demand.overbooked_nights(
        rooms_df, make_table_df(spark, BOOKINGS, bookings)
    )
    assert sorted(lines(overbooked_df)) == [
        "P1, 2022-03-01, 1, 2, 1",
        "P2, 2024-01-30, 0, 1, 1",
    ]


def test_length_of_stay_profile_buckets_bookings_by_nights(spark):
    bookings = [{"check_out_date": day(nights)} for nights in (1, 3, 4)]
    bookings += [{"booking_status": "confirmed"}]
    assert sorted(
        lines(demand.length_of_stay_profile(make_table_df(spark, BOOKINGS, bookings)))
    ) == [
        "P1, direct, 1, 1, 1, 100.00, 100.00, 12.50",
        "P1, direct, 3-4, 2, 7, 700.00, 100.00, 87.50",
    ]
