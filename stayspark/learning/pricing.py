"""Predict a booking's agreed nightly rate as a learned multiplier of its list price."""

from pyspark.ml import PipelineModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, log, unix_date

from stayspark.learning import common


def _features() -> dict[str, Column]:
    years_since_epoch = unix_date("check_in_date") / common.DAYS_PER_YEAR
    return {**common.booking_features(), "trend": years_since_epoch}


def filter_positive_rates(bookings: DataFrame) -> DataFrame:
    """Keep bookings where both rates are positive, so their log ratio is defined."""
    return bookings.filter("agreed_nightly_rate > 0 AND base_nightly_rate > 0")


def train(bookings: DataFrame) -> PipelineModel | None:
    """Fit the log ratio of agreed to list price, which makes multiplicative effects additive."""
    features = _features()
    label = log("agreed_nightly_rate") - log("base_nightly_rate")
    examples = filter_positive_rates(bookings).withColumns({**features, "label": label})
    estimator = LinearRegression(regParam=1e-4, maxIter=30, tol=1e-4)
    return common.fit(examples, list(features), estimator)


def score(model: PipelineModel | None, bookings: DataFrame) -> DataFrame:
    """Add ``predicted_rate`` to bookings that have a ``base_nightly_rate``."""
    featurized = bookings.withColumns(_features())
    scored = common.predict(
        model, featurized, "factor", exp("prediction"), without_model=1.0
    )
    return scored.selectExpr(
        *bookings.columns, "base_nightly_rate * factor AS predicted_rate"
    )
