"""Forecast each guest's return probability and spend for the next year.

The models are trained on point-in-time features from one year earlier, labelled with the outcomes
since then. One predicts whether a guest returns; the other predicts spend conditional on returning.
"""

import math
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count_if,
    datediff,
    exp,
    lit,
    log,
    percentile_approx,
    try_divide,
    when,
)

from stayspark.functions.bookings import stay_revenue
from stayspark.functions.money import total
from stayspark.learning import common
from stayspark.model.calendar import Calendar
from stayspark.reports.guests import of_known_guests
from stayspark.shared_folder import checkpoint


def _features(cutoff_date: date) -> dict[str, Column]:
    """Return per-guest feature aggregates over the stays that ended before ``cutoff_date``."""
    is_past = col("check_out_date") < lit(cutoff_date)
    days_ago = when(is_past, datediff(lit(cutoff_date), "check_out_date"))
    stay_count = count_if(is_past)
    return {
        "frequency": common.clipped_log1p(stay_count),
        "recent_frequency": common.clipped_log1p(
            count_if(days_ago <= common.DAYS_PER_YEAR)
        ),
        "came_back": (stay_count > 1).cast("double"),
        "recency": common.clipped_log1p(F.min(days_ago)),
        "spend_per_stay": common.clipped_log1p(avg(when(is_past, stay_revenue()))),
    }


def build_guest_snapshot(
    stays: DataFrame, guests: DataFrame, year: Calendar
) -> DataFrame:
    """Return features as of the start of ``year`` and outcomes during it for each past guest."""
    in_year = common.is_in_calendar("check_in_date", year)
    return (
        stays.groupBy("guest_id")
        .agg(
            count_if(col("check_out_date") < lit(year.first_day)).alias("past_stays"),
            bool_or(in_year).alias("returned"),
            total(stay_revenue(), in_year).alias("actual_revenue"),
            *(
                feature.alias(name)
                for name, feature in _features(year.first_day).items()
            ),
        )
        .filter("past_stays > 0")
        .transform(of_known_guests, guests)
    )


def forecast(stays: DataFrame, guests: DataFrame, year: Calendar) -> DataFrame:
    """Score guests for ``year`` using the completed ``stays`` that ended before it."""
    cutoff_date = year.first_day
    feature_cols = list(_features(cutoff_date))
    prior_year = Calendar(
        cutoff_date - timedelta(days=year.days), cutoff_date - timedelta(days=1)
    )
    history = stays.filter(col("check_out_date") < lit(cutoff_date))
    examples = checkpoint(build_guest_snapshot(history, guests, prior_year))

    return_model = common.fit(
        examples.withColumn("label", col("returned").cast("double")),
        feature_cols,
        LogisticRegression(family="binomial", regParam=0.01, maxIter=30, tol=1e-4),
    )
    spend_model = common.fit(
        examples.filter("actual_revenue > 0").withColumn(
            "label", log("actual_revenue")
        ),
        feature_cols,
        LinearRegression(regParam=0.01, maxIter=30, tol=1e-4),
    )
    # Correct for retransformation bias: a log-normal mean exceeds the exponential of the mean log.
    correction = (
        math.exp(spend_model.stages[-1].summary.meanSquaredError / 2)
        if spend_model
        else 1.0
    )

    probability = vector_to_array(col("probability"))[1]
    scored = build_guest_snapshot(stays, guests, year)
    scored = common.predict(
        return_model, scored, "return_probability", probability, 0.5
    )
    scored = common.predict(
        spend_model, scored, "spend", exp("prediction") * correction, 0.0
    )
    return scored.selectExpr(
        "guest_id",
        "past_stays",
        "returned",
        "return_probability",
        "return_probability * spend AS expected_revenue",
        "actual_revenue",
    )


def quality(scored: DataFrame) -> DataFrame:
    """Compute return classifier metrics and the revenue share of the top predicted quintile."""
    threshold = scored.agg(percentile_approx("expected_revenue", 0.8)).scalar()
    share = try_divide(total("actual_revenue", col("is_top")), total("actual_revenue"))
    top_quintile_share = scored.withColumn(
        "is_top", col("expected_revenue") > threshold
    ).agg(share.cast("double"))
    metrics = common.evaluate_classifier(scored, "returned", "return_probability")
    return metrics.withColumn("top_fifth_revenue_share", top_quintile_share.scalar())
