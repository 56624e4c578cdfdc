"""Guest segmentation using k-means on recency, frequency and monetary (RFM) features."""

from datetime import date
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    collect_list,
    count,
    datediff,
    lit,
    sort_array,
    stddev_pop,
    struct,
)

from stayspark.concurrency import run_concurrently
from stayspark.learning.common import clipped_log1p
from stayspark.shared_folder import checkpoint

MEASURES = ("recency_days", "completed_stays", "lifetime_room_revenue")

# K-means can converge to a poor local optimum, so keep the best of several initializations.
NUM_INITIALIZATIONS = 3


def build_guest_features(guest_totals: DataFrame, today: date) -> DataFrame:
    """Return RFM measures per guest in ``stay_totals``, with standardized logs in ``point``."""
    rfm = checkpoint(
        guest_totals.withColumn(
            "recency_days", datediff(lit(today), "most_recent_stay_date")
        ).select("guest_id", *MEASURES)
    )
    log_cols = [clipped_log1p(F.col(name)) for name in MEASURES]
    log_stats = rfm.agg(
        *(struct(avg(col), stddev_pop(col)) for col in log_cols)
    ).first()

    def standardize(col: Column, mean: float, stddev: float) -> Column:
        return (col - mean) / stddev if stddev else lit(0.0)

    features = array(
        *(standardize(col, *stats) for col, stats in zip(log_cols, log_stats))
    )
    return rfm.withColumn("point", features)


def assign_clusters(features: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Add ``cluster_id``, numbered from 1 in ascending order of mean lifetime revenue."""
    if features.isEmpty():
        return features.withColumn("cluster_id", lit(1))
    examples = features.withColumn("features", array_to_vector("point"))
    estimators = (
        KMeans(k=num_clusters, seed=seed, maxIter=40, tol=0.01)
        for seed in range(NUM_INITIALIZATIONS)
    )
    models = run_concurrently(
        features.sparkSession, (partial(kmeans.fit, examples) for kmeans in estimators)
    )
    predictions = min(models, key=lambda model: model.summary.trainingCost).transform(
        examples
    )

    means = predictions.groupBy("prediction").agg(
        avg("lifetime_room_revenue").alias("revenue")
    )
    ranking = sort_array(collect_list(struct("revenue", "prediction")))
    clusters_by_revenue = means.agg(ranking["prediction"])
    cluster_id = array_position(clusters_by_revenue.scalar(), F.col("prediction")).cast(
        "int"
    )
    return predictions.select(*features.columns, cluster_id.alias("cluster_id"))


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return the size, centroid and mean RFM measures of each cluster."""
    centroid = array(*(avg(F.col("point")[axis]) for axis in range(len(MEASURES))))
    return clustered.groupBy("cluster_id").agg(
        count("*").alias("guests"),
        centroid.alias("centre"),
        *(avg(name).cast("double").alias(f"mean_{name}") for name in MEASURES),
    )
