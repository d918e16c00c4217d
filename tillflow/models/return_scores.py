"""Predict the probability that a known device launches the app again within a given horizon."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    when,
)

from tillflow.models import classifier
from tillflow.records.app_logs import EVENT, STARTUP
from tillflow.session import materialize


def _build_return_features(daily_activity: DataFrame, as_of: date) -> DataFrame:
    """Build features for devices that launched before ``as_of``, using rates so they suit any history length."""
    days_ago = datediff(lit(as_of), "log_date")
    has_launch = col("launches") > 0
    tenure_days = F.max(days_ago)

    def compute_ewma(value: Column, half_life_days: int) -> Column:
        decay = 0.5 ** (1 / half_life_days)
        return (
            F.sum(value * F.pow(decay, days_ago - 1))
            * (1 - decay)
            / (1 - F.pow(decay, tenure_days + 1))
        )

    return (
        daily_activity.filter(days_ago > 0)
        .groupBy("mid")
        .agg(
            F.max(when(has_launch, col("log_date"))).alias("last_date"),
            log(F.min(when(has_launch, days_ago))).alias("silence"),
            (F.min(days_ago) * count_if(has_launch) / (tenure_days + 1)).alias(
                "missed_visits"
            ),
            (1 / tenure_days).alias("newness"),
            log(count_if(has_launch) / (tenure_days + 1)).alias("active_share"),
            compute_ewma(has_launch.cast("int"), 3).alias("active_lately"),
            log1p(compute_ewma(col("launches"), 7)).alias("launch_rate"),
            log1p(compute_ewma(col("events"), 7)).alias("event_rate"),
        )
        .filter(col("last_date").isNotNull())
    )


def predict_return_probability(
    activity: DataFrame, as_of: date, horizon_days: int = 7
) -> DataFrame:
    """For each device that launched before ``as_of``, predict the probability of a launch in the next ``horizon_days``.

    The model is trained with the cutoff moved back by one horizon, where the outcomes are already known.
    """
    daily_activity = materialize(
        activity.filter(col("log_date") < as_of)
        .groupBy("mid", "log_date")
        .agg(
            count_if(col("kind") == STARTUP).alias("launches"),
            count_if(col("kind") == EVENT).alias("events"),
        )
    )
    training_cutoff = as_of - timedelta(days=horizon_days)
    labels = daily_activity.groupBy("mid").agg(
        bool_or((col("log_date") >= training_cutoff) & (col("launches") > 0)).alias(
            "returned"
        )
    )
    training_features = _build_return_features(daily_activity, training_cutoff).drop(
        "last_date"
    )
    model = classifier.fit(
        training_features.join(labels, "mid"),
        training_features.drop("mid").columns,
        "returned",
    )
    return classifier.with_score(
        _build_return_features(daily_activity, as_of), model
    ).select("mid", "last_date", "score")
