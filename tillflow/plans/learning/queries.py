"""Model queries. Those with a cutoff train only on earlier data, holding out later data for evaluation."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis

from tillflow.abuse.cases import get_latest_verdicts
from tillflow.functions.clock import epoch_ms_to_date
from tillflow.models import (
    abuse_scores,
    recommendations,
    return_scores,
    seasonality,
    segments,
)
from tillflow.plans.inputs import Inputs
from tillflow.session import materialize
from tillflow.storage.warehouse import Warehouse

DEFAULT_CUTOFF = date(2024, 3, 4)


def abuse_device_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Train and save an abuse model on pre-cutoff verdicts, score all devices, and flag those in the training set."""
    inputs = Inputs(spark, data_dir)
    model_path = Warehouse.scratch(spark).model("abuse")
    review_date = epoch_ms_to_date(unix_millis("reviewed_ts"))
    verdicts = get_latest_verdicts(
        inputs.table("device_reviews").filter(review_date < cutoff)
    )
    features = materialize(abuse_scores.build_device_features(inputs.activity))
    abuse_scores.train(features, verdicts, model_path)
    scores = abuse_scores.score(features, model_path).join(verdicts, "mid", "left")
    return scores.select("mid", col("is_abuse").isNotNull().alias("trained"), "score")


def device_return_scores(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Predict each known device's probability of launching the app in the week starting at the cutoff."""
    return return_scores.predict_return_probability(
        Inputs(spark, data_dir).activity, cutoff
    )


def hourly_actives_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Forecast hourly active devices for the week starting at the cutoff, with actual and prior-week counts."""
    return seasonality.forecast_week(Inputs(spark, data_dir).launches, cutoff)


def metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag anomalies in hourly active devices per channel and order amount per province against seasonal baselines."""
    inputs = Inputs(spark, data_dir)
    return seasonality.flag_anomalies(
        seasonality.build_hourly_series(inputs.launches, inputs.orders)
    )


def buyer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group buyers into five segments by recency, order count and spend (RFM)."""
    return segments.segment_buyers(Inputs(spark, data_dir).orders)


def item_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_CUTOFF
) -> DataFrame:
    """Recommend ten new items per buyer, training on sales before the cutoff."""
    return recommendations.recommend(
        Inputs(spark, data_dir).sales.filter(col("dt") < cutoff)
    )
