"""Logistic regression model for booking cancellation probability."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from stayspark.functions.bookings import is_active, is_cancelled, is_completed
from stayspark.learning import common


def _features() -> dict[str, Column]:
    return {
        **common.booking_features(),
        "rate": common.clipped_log1p(col("agreed_nightly_rate")),
    }


def was_cancelled() -> Column:
    """Return whether a booking was cancelled, or null if it is still open."""
    return when(is_completed() | ~is_active(), is_cancelled())


def train(bookings: DataFrame) -> PipelineModel | None:
    """Train on bookings with a final outcome, using only features known at booking time."""
    features = _features()
    examples = bookings.withColumns(
        {**features, "label": was_cancelled().cast("double")}
    )
    estimator = LogisticRegression(
        family="binomial", regParam=0.01, maxIter=30, tol=1e-4
    )
    return common.fit(examples.dropna(subset="label"), list(features), estimator)


def score(model: PipelineModel | None, bookings: DataFrame) -> DataFrame:
    """Add ``cancel_probability`` to bookings."""
    probability = vector_to_array(col("probability"))[1]
    featurized = bookings.withColumns(_features())
    scored = common.predict(
        model, featurized, "cancel_probability", probability, without_model=0.5
    )
    return scored.select(*bookings.columns, "cancel_probability")
