"""Test model accuracy on held-out data, absence of target leakage, and edge-case handling."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import lit

from stayspark.catalog import get_jobs
from stayspark.definitions import load_sql_definition
from stayspark.learning import cancellation, jobs, occupancy
from stayspark.model.calendar import Calendar
from stayspark.model.core import BOOKINGS
from stayspark.sources.files import read_table
from stayspark.sources.warehouse import Warehouse
from tests.comparison import connect, sample_data_dir
from tests.odd_data import generate_edge_case_tables
from tests.rows import collect_as_dict, write_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return sample_data_dir("sf0.1")


def roc_auc(labels, scores) -> float:
    labels = labels.astype(bool)
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def published(spark, root: str, table_name: str):
    return Warehouse(spark, root).read(table_name)


def test_cancellation_model_is_accurate_and_reloadable(spark, data_dir, root):
    scores = jobs.cancellation_risk_model(spark, data_dir, root)
    bookings = read_table(spark, data_dir, BOOKINGS).where("year(check_in_date) = 2025")
    holdout = scores.join(bookings, "booking_id", "left_semi").dropna().toPandas()
    auc = roc_auc(holdout.was_cancelled, holdout.cancel_probability)
    assert auc >= 0.70
    assert holdout.cancel_probability.mean() == pytest.approx(
        holdout.was_cancelled.mean(), abs=0.06
    )

    metrics = published(spark, root, "audit.cancellation_risk_quality").first()
    assert (metrics.examples, metrics.roc_auc) == (
        len(holdout),
        pytest.approx(auc, abs=0.001),
    )
    model = PipelineModel.load(metrics.model_path)
    rescored = collect_as_dict(
        cancellation.score(model, bookings), "booking_id", "cancel_probability"
    )
    assert holdout.booking_id.map(rescored).tolist() == pytest.approx(
        holdout.cancel_probability.tolist()
    )

    unseen_df = bookings.withColumns(
        {"booking_channel": lit("pigeon"), "property_id": lit("new")}
    )
    assert (
        cancellation.score(model, unseen_df)
        .toPandas()
        .cancel_probability.between(0, 1)
        .all()
    )


def test_nightly_rate_model_beats_list_price_baseline(spark, data_dir, root):
    predictions = jobs.nightly_rate_model(spark, data_dir, root)
    rates = predictions.drop("booking_id").toPandas().astype(float)
    mae = (rates.predicted_rate - rates.agreed_nightly_rate).abs().mean()
    assert (
        mae <= 0.7 * (rates.base_nightly_rate - rates.agreed_nightly_rate).abs().mean()
    )
    metrics = published(spark, root, "audit.nightly_rate_quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)


def test_occupancy_forecast_halves_constant_baseline_error(spark, data_dir, root):
    forecast = jobs.occupancy_forecast(spark, data_dir, root).toPandas()
    daily = forecast.groupby("date_day")[
        ["actual_room_nights", "forecast_room_nights"]
    ].sum()
    mae = (daily.forecast_room_nights - daily.actual_room_nights).abs().mean()
    best_constant_mae = (
        (daily.actual_room_nights - daily.actual_room_nights.median()).abs().mean()
    )
    assert len(daily) == 365 and mae <= 0.5 * best_constant_mae
    metrics = published(spark, root, "audit.occupancy_forecast_quality").first()
    assert metrics.mean_absolute_error == pytest.approx(mae)
    assert metrics.baseline_error >= best_constant_mae


def test_guest_value_forecast_identifies_returning_and_high_value_guests(
    spark, data_dir, root
):
    scores = jobs.guest_value_forecast(spark, data_dir, root).toPandas()
    assert roc_auc(scores.returned, scores.return_probability) >= 0.68

    revenue_sql = f"""SELECT guest_id, sum(revenue)::DOUBLE FROM ({load_sql_definition("guest_stays")})
                   WHERE year(check_in_date) = 2025 GROUP BY ALL"""
    revenue = scores.guest_id.map(
        dict(connect(data_dir).execute(revenue_sql).fetchall())
    )
    assert (revenue.notna() == scores.returned).all()
    top_share = (
        revenue[scores.expected_revenue.nlargest(len(scores) // 5).index].sum()
        / revenue.sum()
    )
    assert top_share >= 0.55
    metrics = published(spark, root, "audit.guest_value_quality").first()
    assert metrics.top_fifth_revenue_share == pytest.approx(top_share, abs=0.01)


def test_guest_clusters_are_compact_and_numbered_by_revenue(spark, data_dir, root):
    guests = (
        jobs.guest_behaviour_clusters(spark, data_dir, root).drop("guest_id").toPandas()
    )
    labels = guests.pop("cluster_id")
    log_features = np.log1p(guests.astype(float).clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(labels).mean()
    squared_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)

    assert centroids.index.tolist() == [1, 2, 3, 4]
    assert (
        guests.lifetime_room_revenue.astype(float)
        .groupby(labels)
        .mean()
        .is_monotonic_increasing
    )
    assert (squared_distances.argmin(axis=1) + 1 == labels).mean() >= 0.95
    squared_errors = squared_distances[np.arange(len(labels)), labels - 1]
    assert squared_errors.sum() <= 0.48 * (scaled_features**2).to_numpy().sum()
    published_centroids = published(spark, root, "analytics.guest_cluster_centres")
    assert (
        collect_as_dict(published_centroids, "cluster_id", "guests")
        == labels.value_counts().to_dict()
    )


@pytest.mark.parametrize(
    ("job", "change"),
    [
        (jobs.cancellation_risk_model, {"booking_status": "cancelled"}),
        (jobs.nightly_rate_model, {"agreed_nightly_rate": 7}),
        (jobs.occupancy_forecast, {"booking_status": "checked_out"}),
        (jobs.guest_value_forecast, {"booking_status": "checked_out"}),
    ],
    ids=["cancellation", "rate", "occupancy", "guest value"],
)
def test_future_outcomes_do_not_leak_into_predictions(
    spark, odd_data, tmp_path, job, change
):
    tables = generate_edge_case_tables(seed=1)
    for booking in tables[BOOKINGS]:
        if booking["check_in_date"].year >= 2025 and booking["agreed_nightly_rate"] > 0:
            booking.update(change)

    def collect_predictions(input_dir: str) -> list[float]:
        result = job(spark, input_dir)
        key_cols = [
            name for name, dtype in result.dtypes if dtype in ("string", "date")
        ]
        prediction_cols = [name for name, dtype in result.dtypes if dtype == "double"]
        return [
            value
            for row in result.orderBy(key_cols).select(prediction_cols).collect()
            for value in row
        ]

    original = collect_predictions(odd_data)
    assert original and all(math.isfinite(value) and value >= 0 for value in original)
    assert collect_predictions(write_data_dir(tmp_path, tables)) == pytest.approx(
        original
    )


@pytest.mark.parametrize("name", get_jobs("learning"))
def test_empty_tables_give_empty_results(spark, tmp_path, name):
    assert (
        get_jobs("learning")[name](spark, write_data_dir(tmp_path, {})).collect() == []
    )


@pytest.mark.parametrize(
    ("before", "last", "expected"), [(200, 300, 450), (200, 100, 50), (0, 9, 9)]
)
def test_occupancy_growth_is_extrapolated_without_clamping(
    spark, before, last, expected
):
    occupancy_df = spark.range(731).selectExpr(
        "'P1' AS property_id",
        "date_add(DATE '2023-01-01', int(id)) AS date_day",
        f"IF(id < 365, {before}, {last}) AS occupied_room_nights",
    )
    (parameters,) = occupancy.train(
        occupancy_df, Calendar.of_years(2023, 2024)
    ).collect()
    assert parameters.level == pytest.approx(expected, rel=0.03)
