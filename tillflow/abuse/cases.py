"""Group alerts into cases for review, compute financial exposure and backtest the alert rule."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    explode,
    inline,
    lit,
    sequence,
    struct,
)

from tillflow.abuse.rule import (
    STANDARD_RULE,
    CouponRule,
    find_alert_runs,
    is_claim,
    filter_candidate_events,
)
from tillflow.analytics.revenue import aggregate_revenue
from tillflow.functions.clock import period_index
from tillflow.functions.numbers import to_money_total
from tillflow.operators.keyed import skew_aware_join, latest_per_key, union_by_name
from tillflow.operators.temporal import with_session_start
from tillflow.session import materialize


def get_latest_verdicts(device_reviews: DataFrame) -> DataFrame:
    """Return the latest non-null ``is_abuse`` verdict for each device."""
    labeled_reviews = device_reviews.filter(col("is_abuse").isNotNull())
    return latest_per_key(
        labeled_reviews, ["mid"], ["reviewed_ts", "review_id"]
    ).select("mid", "is_abuse")


def build_alert_episodes(
    events: DataFrame, rule: CouponRule = STANDARD_RULE
) -> DataFrame:
    """Merge each device's overlapping or adjacent alert windows into episodes with claim and account counts."""
    length_ms = rule.windows.length_ms
    slide_ms = rule.windows.slide_ms
    events = filter_candidate_events(events, rule.min_accounts)
    bucketed_alerts = (
        find_alert_runs(events, rule)
        .groupBy("mid", period_index(col("first_end"), length_ms))
        .agg(
            (F.min("first_end") - length_ms).alias("start_ms"),
            F.max("last_end").alias("end_ms"),
            F.sum(period_index(col("last_end") - col("first_end"), slide_ms) + 1).alias(
                "windows"
            ),
        )
    )
    time_buckets = sequence(
        period_index(col("start_ms"), length_ms), period_index(col("end_ms"), length_ms)
    )
    episodes = (
        with_session_start(bucketed_alerts, "mid")
        .groupBy("mid", col("chain_start").alias("start_ms"))
        .agg(F.max("end_ms").alias("end_ms"), F.sum("windows").alias("windows"))
        .withColumn("block", explode(time_buckets))
    )
    claims = events.filter(is_claim()).withColumn(
        "block", period_index(col("ts"), length_ms)
    )
    return (
        skew_aware_join(claims, episodes, ["mid", "block"])
        .filter((col("ts") >= col("start_ms")) & (col("ts") < col("end_ms")))
        .groupBy("mid", "start_ms", "end_ms", "windows")
        .agg(count("*").alias("claims"), countDistinct("uid").alias("accounts"))
    )


def compute_account_exposure(
    events: DataFrame, orders: DataFrame, rule: CouponRule = STANDARD_RULE
) -> DataFrame:
    """Return the count and amount of orders each flagged account placed at or after its first alert."""
    events = filter_candidate_events(events, rule.min_accounts)
    claims = events.filter(is_claim() & col("uid").isNotNull())
    flagged_accounts = materialize(
        rule.windows.with_first_window(claims, "mid", find_alert_runs(events, rule))
        .groupBy("uid")
        .agg(
            F.min("window_end").alias("first_alert_ms"),
            countDistinct("mid").alias("devices"),
        )
    )
    account_orders = skew_aware_join(
        orders.withColumnRenamed("user_id", "uid"), flagged_accounts, ["uid"]
    )
    revenue = aggregate_revenue(
        account_orders.filter(col("create_ms") >= col("first_alert_ms")), "uid"
    )
    return flagged_accounts.join(revenue, "uid", "left").withColumns(
        {
            "order_count": coalesce("order_count", lit(0)),
            "amount": to_money_total("amount"),
        }
    )


def backtest_rule(
    events: DataFrame,
    verdicts: DataFrame,
    window_lengths: Sequence[int],
    thresholds: Sequence[int],
) -> DataFrame:
    """Evaluate the rule against the verdicts for each window length (in seconds) and account threshold.

    One pass per window length covers all thresholds: it finds each device's maximum account count
    across windows with no view events.
    """
    min_threshold = min(thresholds)
    events = filter_candidate_events(events, min_threshold)
    runs = (
        find_alert_runs(events, CouponRule(seconds, min_accounts=min_threshold)).select(
            "mid", col("accounts").alias(f"peak_{seconds}")
        )
        for seconds in window_lengths
    )
    devices = (
        union_by_name(verdicts, *runs)
        .groupBy("mid")
        .agg(
            *(
                F.max(name).alias(name)
                for name in [
                    "is_abuse",
                    *(f"peak_{seconds}" for seconds in window_lengths),
                ]
            )
        )
    )

    def build_metrics(seconds: int, threshold: int) -> Column:
        is_flagged = coalesce(f"peak_{seconds}", lit(0)) >= threshold
        is_abuse = col("is_abuse")
        return struct(
            lit(seconds).alias("window_seconds"),
            lit(threshold).alias("min_accounts"),
            count_if(is_flagged).alias("flagged"),
            count_if(is_flagged & is_abuse).alias("confirmed"),
            count_if(is_flagged & ~is_abuse).alias("cleared"),
            count_if(~is_flagged & is_abuse).alias("missed"),
        )

    metrics = array(
        *(
            build_metrics(seconds, threshold)
            for seconds in window_lengths
            for threshold in thresholds
        )
    )
    return devices.agg(metrics.alias("outcomes")).select(inline("outcomes"))
