"""Coupon claim and abuse queries: alerts, cases and device-account graph analysis."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_date

from tillflow.abuse import cases, networks
from tillflow.abuse.rule import (
    BURST_RULE,
    STANDARD_RULE,
    CouponRule,
    find_alert_windows,
    build_window_profiles,
)
from tillflow.analytics.estimates import find_claim_heavy_hitters
from tillflow.functions.clock import arrival_date
from tillflow.plans.inputs import Inputs, run_stream_to_completion
from tillflow.sources.replay import HistoryReplay
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import bounded, coupons, paths


def _run_alert_stream(
    spark: SparkSession, data_dir: str, rule: CouponRule
) -> DataFrame:
    warehouse = run_stream_to_completion(
        coupons.start_coupon_alerts,
        Inputs(spark, data_dir).stream("event_logs"),
        rule=rule,
    )
    return warehouse.alerts(rule.label).read().drop("dt")


def coupon_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored alerts, one per device and minute, for three accounts claiming in five minutes without a view."""
    return _run_alert_stream(spark, data_dir, STANDARD_RULE)


def coupon_burst_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored alerts for the coupon rule on five-second tumbling windows, which only scripts can trigger."""
    return _run_alert_stream(spark, data_dir, BURST_RULE)


def raw_logs_to_coupon_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert pipeline end to end from raw log lines and return the stored five-minute alerts."""
    warehouse = Warehouse.scratch(spark)
    paths.run_alerts_path(
        Inputs(spark, data_dir).stream("collector_lines"),
        warehouse,
        brief=True,
        drain=True,
    )
    return warehouse.brief_alerts(STANDARD_RULE.label).read().drop("dt")


def bounded_coupon_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for windows closed by a ten-minute watermark, replaying one batch per UTC arrival date."""
    warehouse = Warehouse.scratch(spark)
    replay = HistoryReplay(
        unix_date(arrival_date()), Inputs(spark, data_dir).table("event_logs")
    )
    replay.run(
        partial(
            bounded.start_bounded_coupon_alerts,
            *replay.streams(spark),
            warehouse,
            drain=True
        )
    )
    return warehouse.alerts(STANDARD_RULE.label).read().drop("dt")


def coupon_item_trend_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five items per hour by number of accounts claiming their coupons."""
    warehouse = run_stream_to_completion(
        coupons.start_coupon_trends, Inputs(spark, data_dir).stream("event_logs")
    )
    return warehouse.coupon_trends.read()


def coupon_to_order_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to the coupon claimed by the same account in the preceding ten minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = run_stream_to_completion(
        coupons.start_coupon_orders,
        inputs.stream("event_logs"),
        inputs.stream("order_info"),
    )
    return warehouse.coupon_orders.read().drop("create_date", "seq", "pos", "claim_seq")


def device_window_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each device's coupon accounts, coupon items and all its actions per five-minute window."""
    return build_window_profiles(Inputs(spark, data_dir).events)


def coupon_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every sliding window that triggers the coupon rule, before alerts are deduplicated to one per minute."""
    return find_alert_windows(Inputs(spark, data_dir).events)


def coupon_abuse_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge contiguous alert windows into episodes, each one a case for review."""
    return cases.build_alert_episodes(Inputs(spark, data_dir).events)


def coupon_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine variants of the coupon rule against device review verdicts."""
    inputs = Inputs(spark, data_dir)
    verdicts = cases.get_latest_verdicts(inputs.table("device_reviews"))
    return cases.backtest_rule(
        inputs.events, verdicts, window_lengths=(60, 300, 900), thresholds=(2, 3, 5)
    )


def alerted_account_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each alerted account's orders since its first alert."""
    inputs = Inputs(spark, data_dir)
    return cases.compute_account_exposure(inputs.events, inputs.orders)


def device_account_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each device to a ring: its connected component in the device-account graph."""
    return networks.find_fraud_rings(Inputs(spark, data_dir).activity)


def abuse_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's distance, in shared-account hops, to a confirmed abusive device."""
    inputs = Inputs(spark, data_dir)
    return networks.compute_distance_to_abuse(
        inputs.activity, cases.get_latest_verdicts(inputs.table("device_reviews"))
    )


def dense_abuse_core(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dense subgraph of devices and accounts linked by repeated coupon claims."""
    return networks.find_dense_claim_subgraph(Inputs(spark, data_dir).events)


def similar_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of devices that have at least half of their accounts in common."""
    return networks.find_similar_devices(Inputs(spark, data_dir).activity)


def approx_heavy_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices with at least one percent of a day's coupon claims, using a fixed-size sketch."""
    return find_claim_heavy_hitters(Inputs(spark, data_dir).events)
