"""Buyer segmentation using k-means on recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from tillflow.analytics.buyers import compute_rfm_metrics
from tillflow.session import materialize

RFM_FEATURES = ("recency_days", "order_count", "amount")


def segment_buyers(
    orders: DataFrame, num_segments: int = 5, num_runs: int = 2
) -> DataFrame:
    """Return each buyer's RFM metrics and ``segment``, using the lowest-cost of ``num_runs`` differently seeded runs.

    Features are log-transformed and standardized, so neither their units nor a few large buyers dominate.
    """
    buyers = materialize(compute_rfm_metrics(orders).select("user_id", *RFM_FEATURES))
    if buyers.isEmpty():
        return buyers.withColumn("segment", lit(0))

    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_FEATURES
    ]
    feature_stats = buyers.agg(
        *(struct(avg(value), stddev_pop(value)) for value in log_features)
    ).first()
    standardized = (
        (value - mean) / (stddev or 1.0)
        for value, (mean, stddev) in zip(log_features, feature_stats)
    )
    features_df = buyers.withColumn("features", array_to_vector(array(*standardized)))
    k_means = KMeans(k=num_segments, maxIter=100, tol=0.01, predictionCol="segment")
    models = (k_means.setSeed(seed).fit(features_df) for seed in range(num_runs))
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
