"""Score devices for coupon abuse with a model trained on past verdicts.

Features cover a device's full history, so the model can detect coupon farms that evade the windowed rule
by claiming slowly or viewing items to appear legitimate.
"""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, log1p

from tillflow.abuse.rule import is_claim
from tillflow.models import classifier
from tillflow.operators.keyed import skew_aware_join
from tillflow.records.app_logs import EVENT, ITEM_VIEW, STARTUP
from tillflow.storage.folders import exists


def build_device_features(activity: DataFrame) -> DataFrame:
    """Build one feature row per device, covering account usage, account sharing and coupon claim activity."""
    account_activity = activity.groupBy("mid", "uid").agg(
        count_if(col("kind") == STARTUP).alias("launches"),
        count_if(col("kind") == EVENT).alias("events"),
        count_if(is_claim()).alias("claims"),
        count_if(col("evid") == ITEM_VIEW).alias("views"),
    )
    devices_per_account = (
        account_activity.filter(col("uid").isNotNull())
        .groupBy("uid")
        .agg(count("*").alias("devices"))
    )
    has_claims = col("uid").isNotNull() & (col("claims") > 0)
    total_events = F.sum("events")
    return (
        skew_aware_join(account_activity, devices_per_account, ["uid"], "left")
        .groupBy("mid")
        .agg(
            log1p(count("uid")).alias("accounts"),
            log1p(count_if(has_claims)).alias("claiming_accounts"),
            log1p(count_if(has_claims & (col("views") == 0))).alias(
                "accounts_without_views"
            ),
            log1p(count_if(has_claims & (col("devices") > 1))).alias(
                "shared_claiming_accounts"
            ),
            log1p(F.sum("launches")).alias("launches"),
            log1p(total_events).alias("events"),
            (F.sum("claims") / (total_events + 1)).alias("claim_share"),
            (F.sum("views") / (total_events + 1)).alias("view_share"),
        )
    )


def train(features: DataFrame, labels: DataFrame, model_path: str) -> None:
    """Fit a model on the labeled devices and save it to a new directory. Skipped unless both classes are present."""
    model = classifier.fit(
        features.join(labels, "mid"), features.drop("mid").columns, "is_abuse"
    )
    if model is not None:
        model.save(model_path)


def score(features: DataFrame, model_path: str) -> DataFrame:
    """Score each device with the saved model, falling back to a constant ``score`` if no model was saved."""
    model = (
        PipelineModel.load(model_path)
        if exists(features.sparkSession, model_path)
        else None
    )
    return classifier.with_score(features, model).select("mid", "score")
