"""ML jobs over a data directory. Each trains on data before ``year`` and evaluates on that year.

Each job takes a warehouse ``root`` and creates a new warehouse if it is omitted.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stayspark.derived.seasons import with_list_price
from stayspark.functions.bookings import is_completed
from stayspark.learning import (
    behaviour,
    cancellation,
    common,
    guest_value,
    occupancy,
    pricing,
)
from stayspark.learning.common import TEST_YEAR
from stayspark.model.calendar import SNAPSHOT_DAY, Calendar
from stayspark.model.core import BOOKINGS, GUESTS, HOTELS, ROOM_TYPES, ROOMS
from stayspark.operators.nights import within
from stayspark.reports import grids
from stayspark.reports.guests import of_known_guests, stay_totals
from stayspark.shared_folder import checkpoint
from stayspark.sources.inputs import read_input, read_inputs
from stayspark.sources.warehouse import Replace, Warehouse


def cancellation_risk_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: Calendar = TEST_YEAR,
) -> DataFrame:
    """Predict the cancellation probability of each booking from the test year onwards."""
    warehouse = Warehouse(spark, root)
    bookings = read_input(spark, [root, data_dir], BOOKINGS)
    is_before_cutoff = col("check_in_date") < lit(year.first_day)
    model = cancellation.train(bookings.filter(is_before_cutoff))
    scored = cancellation.score(model, bookings.filter(~is_before_cutoff)).withColumn(
        "was_cancelled", cancellation.was_cancelled()
    )

    test_set = scored.filter(common.is_in_calendar("check_in_date", year)).dropna(
        subset="was_cancelled"
    )
    metrics = common.evaluate_classifier(
        test_set, "was_cancelled", "cancel_probability"
    )
    path = common.save_model(warehouse, "cancellation_risk", model)
    warehouse.publish(
        "audit.cancellation_risk_quality", metrics.withColumn("model_path", path)
    )
    return scored.select("booking_id", "was_cancelled", "cancel_probability")


def nightly_rate_model(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: Calendar = TEST_YEAR,
) -> DataFrame:
    """Predict the agreed rate of the test year's bookings from list price, season and channel."""
    warehouse = Warehouse(spark, root)
    bookings = with_list_price(
        *read_inputs(spark, [root, data_dir], BOOKINGS, ROOMS, ROOM_TYPES)
    )
    model = pricing.train(bookings.filter(col("check_in_date") < lit(year.first_day)))
    test_set = pricing.filter_positive_rates(bookings).filter(
        common.is_in_calendar("check_in_date", year)
    )
    scored = pricing.score(model, test_set).select(
        "booking_id", "base_nightly_rate", "agreed_nightly_rate", "predicted_rate"
    )

    metrics = common.evaluate_against_baseline(
        scored, "agreed_nightly_rate", "predicted_rate", baseline="base_nightly_rate"
    )
    path = common.save_model(warehouse, "nightly_rate", model)
    warehouse.publish(
        "audit.nightly_rate_quality", metrics.withColumn("model_path", path)
    )
    return scored


def occupancy_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: Calendar = TEST_YEAR,
) -> DataFrame:
    """Publish a daily occupancy forecast per hotel, trained on the previous two years."""
    warehouse = Warehouse(spark, root)
    bookings, rooms, hotels = read_inputs(
        spark, [root, data_dir], BOOKINGS, ROOMS, HOTELS
    )
    history = Calendar.of_years(year.first_day.year - 2, year.first_day.year - 1)
    parameters = occupancy.train(
        grids.stay_room_nights(within(bookings, history)), history
    )
    hotel_days = grids.build_hotel_day_grid(bookings, rooms, hotels, year)
    forecasts = checkpoint(occupancy.forecast(parameters, hotel_days))
    warehouse.commit(
        Replace("analytics.occupancy_forecast", forecasts.drop("flat_room_nights")),
        Replace(
            "audit.occupancy_forecast_quality",
            occupancy.evaluate_portfolio_forecast(forecasts),
        ),
    )
    return warehouse.read("analytics.occupancy_forecast")


def guest_value_forecast(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    year: Calendar = TEST_YEAR,
) -> DataFrame:
    """Publish each past guest's return probability and expected revenue for the test year."""
    warehouse = Warehouse(spark, root)
    bookings, guests = read_inputs(spark, [root, data_dir], BOOKINGS, GUESTS)
    scored = checkpoint(
        guest_value.forecast(bookings.filter(is_completed()), guests, year)
    )
    warehouse.commit(
        Replace("analytics.guest_value_forecast", scored.drop("actual_revenue")),
        Replace("audit.guest_value_quality", guest_value.quality(scored)),
    )
    return warehouse.read("analytics.guest_value_forecast")


def guest_behaviour_clusters(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    today: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Cluster past guests into four segments and publish a summary of each cluster."""
    bookings, guests = read_inputs(spark, [root, data_dir], BOOKINGS, GUESTS)
    features = behaviour.build_guest_features(
        of_known_guests(stay_totals(bookings), guests), today
    )
    clustered = behaviour.assign_clusters(features)
    Warehouse(spark, root).publish(
        "analytics.guest_cluster_centres", behaviour.summarize_clusters(clustered)
    )
    return clustered.drop("point")
