"""Test sketches, fuzzy matching and anomaly scores against exact counts and injected errors."""

import random
from decimal import Decimal
from string import ascii_lowercase

import pytest

from stayspark.definitions import load_sql_definition
from stayspark.model.core import BOOKINGS, GUESTS, PAYMENTS
from stayspark.quality.anomalies import payment_anomaly_scores
from stayspark.quality.lookalikes import fuzzy_guest_matching
from stayspark.reports.jobs import approx_active_guests
from tests.comparison import connect, sample_data_dir
from tests.rows import collect_as_dict, make_table_df


@pytest.mark.parametrize("data", ["odd", "sf0.1"])
def test_approx_guest_counts_are_within_tolerance_at_every_level(spark, odd_data, data):
    data_dir = odd_data if data == "odd" else sample_data_dir(data)
    exact = sorted(
        connect(data_dir).execute(load_sql_definition("exact_active_guests")).fetchall()
    )
    estimated = sorted(approx_active_guests(spark, data_dir).collect())
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    for (*_, estimated_count), (*_, exact_count) in zip(estimated, exact):
        assert abs(estimated_count - exact_count) <= max(0.05 * exact_count, 2)


def guest(
    guest_id: str, name: str, city: str | None = "Testville", **overrides
) -> dict:
    """Build a synthetic guest profile."""
    first, _, last = name.partition(" ")
    return {
        "guest_id": guest_id,
        "first_name": first,
        "last_name": last,
        "city": city,
        **overrides,
    }


def test_fuzzy_matching_finds_all_injected_typos_without_false_positives(spark):
    rng = random.Random(4)
    profiles, expected = [], {}
    for i in range(400):
        surname = "".join(rng.choices(ascii_lowercase, k=9))
        pos = rng.randrange(8)
        prefix = surname[:pos]
        char = surname[pos]
        next_char = surname[pos + 1]
        suffix = surname[pos + 2 :]
        typo = rng.choice(
            [next_char, "x" + char + next_char, "x" + next_char, next_char + char]
        )
        profiles.append(guest(f"A{i}", f"Samefirst {surname}"))
        if i % 2:
            profiles.append(guest(f"B{i}", f"Samefirst {prefix}{typo}{suffix}"))
            expected[f"B{i}"] = f"A{i}"
    matches_df = fuzzy_guest_matching(make_table_df(spark, GUESTS, profiles))
    assert collect_as_dict(matches_df, "guest_id", "matched_guest_id") == expected


def test_fuzzy_matching_ignores_formatting_and_respects_location(spark):
    long_name = "Testa " + "abcdefghij" * 60
    profiles = [
        guest("1", "Zoe Vantestum", email="z@test.example"),
        guest("2", "ZOË van-Testum ", "testville ", email="Z@test.example"),
        guest("3", "Zoe Vantstum", None),
        guest("4", "Zoe Vantestum", "Elsewhere", country_code="BE"),
        guest("5", "Al Tes"),
        guest("6", "Al Tez"),
        guest("7", long_name + "x"),
        guest("8", long_name + "y"),
        guest("9", long_name + "zzzz"),
        guest("10", ""),
        guest("11", "- ?"),
    ]
    matches_df = fuzzy_guest_matching(make_table_df(spark, GUESTS, profiles))
    expected = {"2": "1", "3": "1", "6": "5", "8": "7"}
    assert collect_as_dict(matches_df, "guest_id", "matched_guest_id") == expected
    assert collect_as_dict(matches_df, "guest_id", "shares_contact") == {
        key: key == "2" for key in expected
    }


def test_short_names_and_missing_fields_match_with_lower_scores(spark):
    no_location = {"city": None, "country_code": None}
    pairs = {
        "long": (("Thomas Testsmit", {}), ("Thomas Testsmti", {})),
        "short": (("Tom Smit", {}), ("Tom Smti", {})),
        "placed": (("Alba Madeupia", {}), ("Alba Madeupia", {})),
        "placeless": (
            ("Quirin Inventus", no_location),
            ("Quirin Inventus", no_location),
        ),
        "half placed": (("Oda Fictivia", {}), ("Oda Fictivia", no_location)),
        "one name": (("Mononymus", {}), ("Mononimus", {})),
    }
    profiles = [guest(f"crowd{i}", "Walkin Customer") for i in range(200)]
    for case, pair in pairs.items():
        profiles += [
            guest(f"{case}{n}", name, **location)
            for n, (name, location) in enumerate(pair)
        ]
    matches_df = fuzzy_guest_matching(make_table_df(spark, GUESTS, profiles)).filter(
        "guest_id NOT LIKE 'c%'"
    )
    assert collect_as_dict(matches_df, "guest_id", "matched_guest_id") == {
        f"{c}1": f"{c}0" for c in pairs
    }
    scores = collect_as_dict(matches_df, "guest_id", "match_score")
    assert (
        scores["short1"] < scores["long1"] and scores["placeless1"] < scores["placed1"]
    )


def test_common_name_yields_bounded_match_count_and_low_scores(spark):
    common = [guest(f"C{i:03d}", "Walkin Customer") for i in range(300)]
    rare = [guest("R1", "Testa Uncommon"), guest("R2", "Testa Uncomon")]
    matches_df = fuzzy_guest_matching(make_table_df(spark, GUESTS, common + rare))
    scores = collect_as_dict(matches_df, "guest_id", "match_score")
    assert scores.pop("R2") > 0.9
    assert len(scores) == 299 and max(scores.values()) < 0.01


def test_injected_payment_anomalies_rank_first(spark):
    def make_payment(
        booking_id: str, amount: int, payment_type: str = "balance", **overrides
    ) -> dict:
        return {
            "booking_id": booking_id,
            "amount": Decimal(amount),
            "payment_type": payment_type,
            **overrides,
        }

    completed_ids = [f"S{n}" for n in range(200)]
    cancelled_ids = [f"C{n}" for n in range(40)]
    bookings = [{"booking_id": key} for key in completed_ids]
    bookings += [
        {"booking_id": key, "booking_status": "cancelled"} for key in cancelled_ids
    ]
    bookings += [
        {"booking_id": "free", "agreed_nightly_rate": Decimal(0), "booking_status": ""}
    ]
    bookings += [{"booking_id": "unpaid"}]
    payments = [
        make_payment(key, 25, "deposit")
        for key in [*completed_ids, *cancelled_ids, "free", "unknown"]
    ]
    payments += [make_payment(key, 75) for key in completed_ids]
    payments += [
        make_payment(key, 25, "refund", payment_status="refunded")
        for key in cancelled_ids
    ]
    payments += [
        make_payment(key, 75, payment_status="failed") for key in completed_ids[100:150]
    ]

    payments += [make_payment("S1", 75, payment_status="failed")] * 9
    payments += [
        make_payment("S2", 75),
        make_payment("S3", 5, "fee", currency_code="USD"),
    ]
    payments += [make_payment("C1", 60, "refund", payment_status="refunded")]

    scores_df = payment_anomaly_scores(
        make_table_df(spark, PAYMENTS, payments),
        make_table_df(spark, BOOKINGS, bookings),
    )
    booking_by_rank = collect_as_dict(scores_df, "anomaly_rank", "booking_id")
    assert sorted(booking_by_rank) == list(range(1, len(bookings) + 1))
    assert {booking_by_rank[rank] for rank in range(1, 6)} == {
        "S1",
        "S2",
        "S3",
        "C1",
        "unpaid",
    }
    assert collect_as_dict(scores_df, "booking_id", "main_signal")["C2"] is None
