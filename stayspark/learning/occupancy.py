"""Forecast daily occupied rooms per hotel, one year ahead.

The forecast multiplies a level by yearly and weekly seasonality, both modelled as Fourier series.
Over whole years the Fourier terms are nearly orthogonal, so each coefficient is a weighted mean and
a single aggregation fits all hotels.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    floor,
    greatest,
    lit,
    struct,
    when,
    zeroifnull,
)

from stayspark.learning import common
from stayspark.model.calendar import Calendar
from stayspark.shared_folder import checkpoint

# Prior strength: at this many nights sold, hotel and portfolio seasonality have equal weight.
POOLING_NIGHTS = 5_000

# Additive smoothing applied to both years' nights sold. It shrinks the growth of a small or new
# portfolio towards zero and has little effect on a large one.
STEADY_NIGHTS = 1_000


def _seasonal_features() -> list[dict[str, Column]]:
    return [
        common.fourier_features("date_day", "year", common.DAYS_PER_YEAR, harmonics=2),
        common.fourier_features("date_day", "week", 7, harmonics=3),
    ]


def train(daily_occupancy: DataFrame, history: Calendar) -> DataFrame:
    """Fit one row of parameters per hotel. ``history`` must span whole years."""
    nights = col("occupied_room_nights")
    terms = {
        name: term
        for component in _seasonal_features()
        for name, term in component.items()
    }
    years_back = floor(
        datediff(lit(history.last_day), "date_day") / common.DAYS_PER_YEAR
    )
    sum_exprs = {
        "nights": nights,
        "last_year": when(years_back == 0, nights).otherwise(0),
        "year_before": when(years_back == 1, nights).otherwise(0),
        **{name: 2 * nights * term for name, term in terms.items()},
    }
    hotel_totals = checkpoint(
        daily_occupancy.filter(common.is_in_calendar("date_day", history))
        .groupBy("property_id")
        .agg(*(F.sum(expr).alias(name) for name, expr in sum_exprs.items()))
    )
    portfolio_totals = hotel_totals.agg(
        struct(*(F.sum(name).alias(name) for name in sum_exprs))
    )

    def shrink_coefficient(name: str) -> Column:
        prior = POOLING_NIGHTS * col(f"pool.{name}") / col("pool.nights")
        return ((col(name) + prior) / (col("nights") + POOLING_NIGHTS)).alias(name)

    growth = (col("pool.last_year") + STEADY_NIGHTS) / (
        col("pool.year_before") + STEADY_NIGHTS
    )
    has_trend = col("pool.year_before") > 0
    level = (
        col("last_year") / common.DAYS_PER_YEAR * when(has_trend, growth).otherwise(1.0)
    )
    return hotel_totals.withColumn("pool", portfolio_totals.scalar()).select(
        "property_id",
        level.alias("level"),
        (col("nights") / history.days).alias("flat_room_nights"),
        *map(shrink_coefficient, terms),
    )


def forecast(parameters: DataFrame, hotel_days: DataFrame) -> DataFrame:
    """Return forecast, actual and historical mean room nights for each hotel and day."""
    prediction = col("level")
    for component in _seasonal_features():
        seasonal_effect = sum(col(name) * term for name, term in component.items())
        prediction *= greatest(1 + seasonal_effect, lit(0.0))
    return hotel_days.join(parameters, "property_id", "left").select(
        "property_id",
        "date_day",
        col("occupied_room_nights").alias("actual_room_nights"),
        zeroifnull(prediction).alias("forecast_room_nights"),
        zeroifnull("flat_room_nights").alias("flat_room_nights"),
    )


def evaluate_portfolio_forecast(forecasts: DataFrame) -> DataFrame:
    """Compare the portfolio-wide daily forecast error with a historical mean baseline."""
    columns = ("actual_room_nights", "forecast_room_nights", "flat_room_nights")
    daily_totals = forecasts.groupBy("date_day").agg(
        *(F.sum(name).alias(name) for name in columns)
    )
    return common.evaluate_against_baseline(daily_totals, *columns)
