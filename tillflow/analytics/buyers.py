"""Buyer analytics: sales shares by gender and age, buyer value and profile history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    datediff,
    inline,
    lit,
    struct,
)

from tillflow.functions.numbers import money_sum, percent
from tillflow.operators import ordered
from tillflow.records.messages import WRITE_ORDER, filter_valid_messages, with_position
from tillflow.session import materialize


def get_buyer_segments() -> dict[str, dict[str, Column]]:
    """Return the gender and age segment predicates used in reports. Null or unlisted values match no segment."""
    gender = col("user_gender")
    age = col("user_age")
    return {
        "gender": {"M": gender == "M", "F": gender == "F"},
        "age": {
            "under_20": age < 20,
            "20_29": (age >= 20) & (age < 30),
            "30_plus": age >= 30,
        },
    }


def compute_daily_segment_shares(sales: DataFrame) -> DataFrame:
    """Count sale lines per day and buyer segment, with each segment's percentage of the daily total."""
    segment_counts = (
        struct(
            lit(stat).alias("stat"),
            lit(segment).alias("segment"),
            count_if(predicate).alias("sale_count"),
        )
        for stat, segments in get_buyer_segments().items()
        for segment, predicate in segments.items()
    )
    return (
        sales.groupBy("dt")
        .agg(array(*segment_counts).alias("groups"), count("*").alias("total"))
        .select("dt", inline("groups"), "total")
        .withColumn("pct", percent(col("sale_count"), col("total")))
    )


def compute_rfm_metrics(orders: DataFrame) -> DataFrame:
    """Compute recency, frequency and monetary value per buyer. Recency is relative to the latest order in the data."""
    per_buyer = materialize(
        orders.groupBy("user_id").agg(
            F.min("create_date").alias("first_date"),
            F.max("create_date").alias("last_date"),
            count("*").alias("order_count"),
            money_sum("total_amount").alias("amount"),
        )
    )
    recency = datediff(per_buyer.agg(F.max("last_date")).scalar(), "last_date")
    return per_buyer.filter(col("user_id").isNotNull()).select(
        "user_id",
        "first_date",
        "last_date",
        recency.alias("recency_days"),
        "order_count",
        "amount",
    )


def build_buyer_value_profiles(orders: DataFrame, users: DataFrame) -> DataFrame:
    """Return each buyer's RFM metrics with their spend rank and current user level."""
    levels = users.select(col("id").alias("user_id"), "user_level")
    return ordered.with_descending_rank(
        compute_rfm_metrics(orders), "amount", "spend_rank"
    ).join(levels, "user_id", "left")


def build_profile_history(user_info: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each user's level, gender and raw birthday string."""
    tracked_cols = ["user_level", "gender", "birthday"]
    order_by = ["arrival_ts", *WRITE_ORDER]
    updates = (
        with_position(filter_valid_messages(user_info, "user_info"))
        .select("id", *order_by, *tracked_cols)
        .distinct()
    )
    bucketed = ordered.with_range_bucket(updates, ["id", *order_by])
    range_bucket = col("_range")

    profile = struct(*tracked_cols)
    previous = ordered.max_before(struct(*order_by, profile.alias("profile")))
    with_previous = ordered.with_running_aggregates(
        bucketed, ["id"], order_by, range_bucket, previous=previous
    )
    changes = materialize(
        with_previous.filter(~col("previous.profile").eqNullSafe(profile)).drop(
            "previous"
        )
    )

    running_aggs = {
        "earlier": ordered.sum_before(lit(1)),
        "valid_to": ordered.min_after(col("arrival_ts")),
    }
    return ordered.with_running_aggregates(
        changes, ["id"], order_by, range_bucket, **running_aggs
    ).select(
        "id",
        (col("earlier") + 1).cast("int").alias("version"),
        *tracked_cols,
        col("arrival_ts").alias("valid_from"),
        "valid_to",
    )
