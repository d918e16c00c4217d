"""Sessionization: group each device's launches and events into sessions separated by an inactivity gap.

A time slot as long as the gap cannot span two sessions. Rows are therefore pre-aggregated per slot,
and only slots are merged into sessions, regardless of how many rows a device has.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, countDistinct, count_if, when

from tillflow.functions.clock import MINUTE_MS, period_index
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.temporal import with_session_start
from tillflow.records.app_logs import COUPON_CLAIM, EVENT, STARTUP

SESSION_GAP_MS = 30 * MINUTE_MS


def slot_totals(activity: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Aggregate counts and the time range (``ts`` to ``last_ts``) per device, slot and account.

    These partial aggregates are additive; the minimum ``seq`` from each log distinguishes them.
    """
    is_launch = col("kind") == STARTUP
    is_event = col("kind") == EVENT
    return activity.groupBy(
        "mid", period_index(col("ts"), gap_ms).alias("slot"), "uid"
    ).agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        count_if(is_launch).alias("launches"),
        count_if(is_event).alias("event_count"),
        count_if(col("evid") == COUPON_CLAIM).alias("claims"),
        F.min(when(is_launch, col("seq"))).alias("launch_seq"),
        F.min(when(is_event, col("seq"))).alias("event_seq"),
    )


def sessions(totals: DataFrame, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Roll up slot totals to one row per device and session. Inactivity longer than ``gap_ms`` starts a new session."""
    time_range_aggs = (F.min("ts").alias("start_ms"), F.max("last_ts").alias("end_ms"))
    count_aggs = (
        F.sum(name).alias(name) for name in ("launches", "event_count", "claims")
    )
    slots = with_session_start(
        totals.groupBy("mid", "slot").agg(*time_range_aggs), "mid", gap_ms
    )
    return (
        skew_aware_join(
            totals, slots.select("mid", "slot", "chain_start"), ["mid", "slot"]
        )
        .groupBy("mid", "chain_start")
        .agg(*time_range_aggs, *count_aggs, countDistinct("uid").alias("accounts"))
        .drop("chain_start")
    )
