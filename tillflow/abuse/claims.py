"""Coupon claim analytics: most-claimed items and order attribution."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, countDistinct, desc, struct

from tillflow.operators.keyed import top_n_per_key
from tillflow.operators.temporal import range_join_max
from tillflow.records.messages import WRITE_ORDER

_HOUR_KEYS = ("log_date", "log_hour")


def count_hourly_item_claims(claims: DataFrame) -> DataFrame:
    """Count distinct accounts and total coupon claims per hour and item."""
    return claims.groupBy(*_HOUR_KEYS, "itemid").agg(
        countDistinct("uid").alias("accounts"), count("*").alias("claims")
    )


def get_hourly_top_items(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` items per hour by account count, then claim count.

    The input may also contain stale counts for an item, so the maximum of each count is used.
    """
    latest_counts = counts.groupBy(*_HOUR_KEYS, "itemid").agg(
        *(F.max(name).alias(name) for name in ("accounts", "claims"))
    )
    return top_n_per_key(
        latest_counts, _HOUR_KEYS, [desc("accounts"), desc("claims"), "itemid"], limit
    )


def attribute_orders_to_claims(
    order_versions: DataFrame, claims: DataFrame, lookback_ms: int
) -> DataFrame:
    """Attribute each order version to its user's latest coupon claim at most ``lookback_ms`` before its ``ts``.

    Order versions without a matching claim are dropped.
    """
    history = claims.select(
        "user_id",
        col("ts").alias("at"),
        struct("ts", "seq", "mid", "itemid").alias("value"),
    )
    joined = range_join_max(
        order_versions, history, "user_id", col("ts"), back=lookback_ms, ahead=0
    )
    return joined.filter(col("best").isNotNull()).select(
        col("id").alias("order_id"),
        "user_id",
        "total_amount",
        "best.mid",
        "best.itemid",
        col("best.ts").alias("claim_ms"),
        (col("ts") - col("best.ts")).alias("wait_ms"),
        "create_date",
        *WRITE_ORDER,
        col("best.seq").alias("claim_seq"),
    )
