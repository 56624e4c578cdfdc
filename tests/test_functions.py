"""Test rounding, time zone handling, ID generation and landing value parsing."""

import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext
from uuid import UUID

import pytest
from pyspark.sql.functions import col, date_add, lit, timestamp_micros, unix_micros

from stayspark.functions import dates, money, text
from stayspark.functions.landing import parse_value
from stayspark.model.calendar import Calendar
from stayspark.model.core import BOOKINGS, GUESTS
from tests.rows import START, make_df


def evaluate(spark, expression, **columns) -> list:
    return make_df(spark, **columns).select(expression).toArrow().column(0).to_pylist()


def utc(*parts: int) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark):
    rng = random.Random(3)
    pairs = [("333.30", "4"), ("-333.30", "4"), ("333.30", "-4"), ("100.00", "20001")]
    pairs += [("49999999999999.99", "9999999999999999.99")]
    pairs += [(rng.randint(-(10**9), 10**9), rng.randint(1, 400)) for _ in range(300)]
    numerators, denominators = (
        [Decimal(value) for value in operands] for operands in zip(*pairs)
    )
    with localcontext(prec=60):
        expected = [
            (a / b).quantize(Decimal("0.01"), ROUND_HALF_UP)
            for a, b in zip(numerators, denominators)
        ]
    assert (
        evaluate(spark, money.ratio("a", "b"), a=numerators, b=denominators) == expected
    )


def test_percentage_is_null_for_zero_denominator_or_null_numerator(spark):
    result = evaluate(spark, money.percentage("a", "b"), a=[1, 1, None], b=[0, 3, 3])
    assert result == [None, Decimal("33.33"), None]


def test_local_dates_respect_daylight_saving_time(spark):
    days = [date(2024, 3, 31), date(2024, 4, 1), date(2024, 10, 27), date(2024, 10, 28)]
    midnights = [utc(2024, 3, 30, 23), utc(2024, 3, 31, 22), utc(2024, 10, 26, 22)]
    midnights += [utc(2024, 10, 27, 23)]
    assert evaluate(spark, dates.local_midnight("day"), day=days) == midnights
    assert evaluate(spark, dates.local_date("instant"), instant=midnights) == days
    rollover_date = date_add(
        dates.local_date(timestamp_micros(unix_micros("instant") - 1)), 1
    )
    assert evaluate(spark, rollover_date, instant=midnights) == days


def test_add_hours_ignores_session_time_zone(spark):
    result = evaluate(
        spark, dates.add_hours("instant", 168), instant=[utc(2023, 9, 28)]
    )
    assert result == [utc(2023, 10, 5)]


def test_stable_ids_are_uuids_unique_per_key_and_table(spark):
    keys = {"a": ["x", "x:1:", "x", None], "b": ["1:y", "y", "1:y", "y"]}
    first_id, second_id, repeated_id, null_id = evaluate(
        spark, text.stable_id("rooms", "a", "b"), **keys
    )
    assert str(UUID(first_id)) == first_id and UUID(first_id).version == 8
    assert first_id == repeated_id != second_id and null_id is None
    assert (
        first_id != evaluate(spark, text.stable_id("room_types", "a", "b"), **keys)[0]
    )


def test_references_are_zero_padded_without_truncation(spark):
    reference = text.numbered_reference("BKG-", col("n"), 7)
    assert evaluate(spark, reference, n=[1, 123_456_789]) == [
        "BKG-0000001",
        "BKG-123456789",
    ]


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            BOOKINGS["check_in_date"],
            {
                "2024-02-29": date(2024, 2, 29),
                "2023-02-29": None,
                "2024-2-9": None,
                "": None,
            },
        ),
        (
            BOOKINGS["booked_at"],
            {
                "2024-06-01T00:30:00+01:00": utc(2024, 5, 31, 23, 30),
                "2024-06-01": None,
                "": START,
            },
        ),
        (
            BOOKINGS["adults_count"],
            {"007": 7, "32768": None, "2\n": None, "": 1, None: None},
        ),
        (
            BOOKINGS["agreed_nightly_rate"],
            {
                "-0.005": Decimal("-0.01"),
                "9999999999.995": None,
                "1e2": None,
                "1,5": None,
            },
        ),
        (BOOKINGS["currency_code"], {" usd": " usd", "": "EUR", None: None}),
        (
            GUESTS["marketing_consent"],
            {"true": True, "True": None, "1": None, "": False},
        ),
    ],
    ids=["date", "instant", "count", "money", "text", "boolean"],
)
def test_landing_values_are_parsed_strictly(spark, field, readings):
    parsed = parse_value("text", field, lit(START))
    assert evaluate(spark, parsed, text=list(readings)) == list(readings.values())


def test_calendar_cannot_end_before_it_starts():
    assert Calendar.of_years(2023, 2025).days == 1096
    with pytest.raises(ValueError):
        Calendar.of_years(2025, 2023)
