"""Test that the models recover known patterns from small synthetic tables with edge-case rows."""

import math
from datetime import date, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from stayspark.learning import behaviour, cancellation, guest_value, occupancy, pricing
from stayspark.learning.common import TEST_YEAR
from stayspark.model.calendar import Calendar
from stayspark.model.core import BOOKINGS, GUESTS
from stayspark.reports.guests import stay_totals
from tests.rows import at, collect_as_dict, day, make_table_df, make_df

EDGE_CASE_BOOKINGS = [
    {"check_out_date": day(-3)},
    {"booked_at": at(days=400)},
    {"agreed_nightly_rate": Decimal(-5), "adults_count": -1},
    {"booking_status": "", "booking_channel": ""},
]


def make_bookings_with_channels(spark, *channels: str):
    return make_table_df(
        spark, BOOKINGS, [{"booking_channel": channel} for channel in channels]
    )


def stay(guest_id: str, arrival: date, rate: int = 100) -> dict:
    dates = {"check_in_date": arrival, "check_out_date": arrival + timedelta(days=1)}
    return {"guest_id": guest_id, "agreed_nightly_rate": Decimal(rate), **dates}


def test_cancellation_model_learns_risk_per_channel(spark):
    training_rows = [
        {
            "booking_channel": channel,
            "booking_status": "cancelled" if n < cancelled_count else "no_show",
        }
        for channel, cancelled_count in {"ota": 160, "direct": 20}.items()
        for n in range(200)
    ]
    model = cancellation.train(
        make_table_df(spark, BOOKINGS, training_rows + EDGE_CASE_BOOKINGS)
    )
    scored_df = cancellation.score(
        model, make_bookings_with_channels(spark, "ota", "direct", "unseen")
    )
    risk = collect_as_dict(scored_df, "booking_channel", "cancel_probability")
    assert risk["direct"] < risk.pop("unseen") < risk["ota"]
    assert risk == pytest.approx({"ota": 0.8, "direct": 0.1}, abs=0.03)


def test_pricing_model_applies_channel_multiplier_to_unseen_list_price(spark):
    training_rows = [
        {"booking_channel": channel, "agreed_nightly_rate": Decimal(rate)}
        for channel, rate in {"walk_in": 120, "corporate": 85}.items()
    ] * 100
    train_df = make_table_df(
        spark, BOOKINGS, training_rows + EDGE_CASE_BOOKINGS
    ).withColumn("base_nightly_rate", lit(100))
    higher_price_df = make_bookings_with_channels(
        spark, "walk_in", "corporate"
    ).withColumn("base_nightly_rate", lit(200))
    scored_df = pricing.score(pricing.train(train_df), higher_price_df)
    rates = collect_as_dict(scored_df, "booking_channel", "predicted_rate")
    assert rates == pytest.approx({"walk_in": 240, "corporate": 170}, rel=0.01)


def test_occupancy_forecast_captures_yearly_and_weekly_seasonality(spark):
    def simulate_demand(night: date) -> int:
        seasonal_factor = 1 - 0.5 * math.cos(
            math.tau * night.timetuple().tm_yday / 365.25
        )
        return round(100 * seasonal_factor * (1.3 if night.weekday() == 5 else 1))

    def make_occupancy_df(calendar: Calendar, property_id: str):
        dates = [calendar.first_day + timedelta(days=n) for n in range(calendar.days)]
        occupancy_df = make_df(
            spark,
            date_day=dates,
            occupied_room_nights=list(map(simulate_demand, dates)),
        )
        return occupancy_df.withColumn("property_id", lit(property_id))

    train_period = Calendar.of_years(2023, 2024)
    test_period = Calendar.of_years(2025, 2025)
    parameters = occupancy.train(make_occupancy_df(train_period, "old"), train_period)
    test_df = make_occupancy_df(test_period, "old").union(
        make_occupancy_df(test_period, "new")
    )
    for row in occupancy.forecast(parameters, test_df).collect():
        expected = row.actual_room_nights if row.property_id == "old" else 0
        assert row.forecast_room_nights == pytest.approx(expected, rel=0.03)


def test_guest_value_forecast_predicts_revenue_for_repeat_guests(spark):
    repeat_ids = [f"R{n}" for n in range(30)]
    one_time_ids = [f"P{n}" for n in range(30)]
    stays = [stay(guest_id, date(2023, 6, 1), rate=0) for guest_id in one_time_ids]
    stays += [
        stay(guest_id, date(year, month, 1))
        for guest_id in [*repeat_ids, "no profile"]
        for year in (2023, 2024)
        for month in (3, 9)
    ]
    guests = make_table_df(
        spark,
        GUESTS,
        [{"guest_id": guest_id} for guest_id in [*repeat_ids, *one_time_ids, "idle"]],
    )
    scores = guest_value.forecast(
        make_table_df(spark, BOOKINGS, stays), guests, TEST_YEAR
    )
    expected = dict.fromkeys(repeat_ids, 200) | dict.fromkeys(one_time_ids, 0)
    assert collect_as_dict(scores, "guest_id", "expected_revenue") == pytest.approx(
        expected, abs=10
    )


@pytest.mark.parametrize("kinds", [1, 4])
def test_guest_segments_map_to_clusters_in_revenue_order(spark, kinds):
    segments = [(900, 1, -20), (10, 1, 100), (600, 3, 300), (20, 9, 500)][:kinds]
    stays = [
        stay(f"{segment_id}-{n}", day(-days_ago), rate)
        for segment_id, (days_ago, visits, rate) in enumerate(segments, start=1)
        for n in range(20)
        for _ in range(visits)
    ]
    features = behaviour.build_guest_features(
        stay_totals(make_table_df(spark, BOOKINGS, stays)), today=day(0)
    )
    clusters = collect_as_dict(
        behaviour.assign_clusters(features), "guest_id", "cluster_id"
    )
    assert clusters == {row["guest_id"]: int(row["guest_id"][0]) for row in stays}
