"""Shared helpers for feature engineering, model training and evaluation."""

import math
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    cos,
    count_if,
    greatest,
    lit,
    log1p,
    sin,
    unix_date,
    weekday,
)

from stayspark.functions.bookings import lead_time_days, stay_nights
from stayspark.model.calendar import Calendar
from stayspark.shared_folder import checkpoint
from stayspark.sources.warehouse import Warehouse

TEST_YEAR = Calendar.of_years(2025, 2025)
DAYS_PER_YEAR = 365.25

# Feature hashing keeps the model size fixed for any number of hotels and handles unseen categories.
NUM_HASHED_FEATURES = 2**14


def is_in_calendar(date_col: str, calendar: Calendar) -> Column:
    """Return whether a date falls within the calendar's date range."""
    return col(date_col).between(calendar.first_day, calendar.last_day)


def clipped_log1p(value: Column) -> Column:
    """Return ``log(1 + value)``, clipping negative values to 0."""
    return log1p(greatest(value.cast("double"), lit(0.0)))


def fourier_features(
    date_col: str, prefix: str, period: float, harmonics: int
) -> dict[str, Column]:
    """Return sine and cosine features encoding a date's position within a seasonal period."""
    angle = unix_date(date_col) * (math.tau / period)
    return {
        f"{prefix}_{trig_fn.__name__}_{harmonic}": trig_fn(harmonic * angle)
        for harmonic in range(1, harmonics + 1)
        for trig_fn in (sin, cos)
    }


def booking_features() -> dict[str, Column]:
    """Return the booking features available before the price is agreed."""
    return {
        "hotel": col("property_id"),
        "channel": col("booking_channel"),
        "arrival_weekday": weekday("check_in_date").cast("string"),
        "lead_time": clipped_log1p(lead_time_days()),
        "nights": clipped_log1p(stay_nights()),
        "adults": clipped_log1p(col("adults_count")),
        "children": clipped_log1p(col("children_count")),
        **fourier_features("check_in_date", "season", DAYS_PER_YEAR, harmonics=2),
    }


def fit(
    examples: DataFrame, feature_cols: list[str], estimator: Estimator
) -> PipelineModel | None:
    """Fit an estimator to ``label`` on hashed features, or return None if there are no examples."""
    examples = checkpoint(examples.select(*feature_cols, "label"))
    if examples.isEmpty():
        return None
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    return Pipeline(stages=[hasher, estimator]).fit(examples)


def predict(
    model: PipelineModel | None,
    df: DataFrame,
    output_col: str,
    output_expr: Column,
    without_model: float,
) -> DataFrame:
    """Add the model's ``output_expr`` as ``output_col``, or a constant if there is no model."""
    if model is None:
        return df.withColumn(output_col, lit(without_model))
    return model.transform(df).select(*df.columns, output_expr.alias(output_col))


def save_model(warehouse: Warehouse, name: str, model: PipelineModel | None) -> Column:
    """Save a new model version and return its path for ``PipelineModel.load``."""
    if model is None:
        return lit(None).cast("string")
    path = f"{warehouse.root}/models/{name}/{uuid4().hex}"
    model.save(path)
    return lit(path)


def evaluate_classifier(
    scored: DataFrame, label_col: str, probability_col: str
) -> DataFrame:
    """Return one row with the ROC AUC, mean predicted probability and actual positive rate.

    Probabilities are binned to four decimals, so the global sort covers at most 10,001 rows.
    """
    bins = scored.groupBy(F.round(probability_col, 4).alias("pool")).agg(
        count_if(col(label_col)).alias("positives"),
        count_if(~col(label_col)).alias("negatives"),
        F.sum(probability_col).alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("pool")) - col("negatives") / 2
    )
    return bins.withColumn("outranked", negatives_below).selectExpr(
        "coalesce(sum(positives + negatives), 0) AS examples",
        "try_divide(sum(positives * outranked), 1D * sum(positives) * sum(negatives)) AS roc_auc",
        "try_divide(sum(expected), sum(positives + negatives)) AS mean_probability",
        "try_divide(sum(positives), sum(positives + negatives)) AS actual_share",
    )


def evaluate_against_baseline(
    scored: DataFrame, label_col: str, prediction_col: str, baseline: str
) -> DataFrame:
    """Return one row with the mean absolute error of the prediction and of the baseline."""
    return scored.selectExpr(
        "count(*) AS examples",
        f"avg(abs({prediction_col} - double({label_col}))) AS mean_absolute_error",
        f"avg(abs({baseline} - double({label_col}))) AS baseline_error",
    )
