"""Sales: order lines joined to their order and enriched with the buyer's profile."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    greatest,
    inline,
    least,
    lit,
    struct,
    unix_micros,
    when,
)

from tillflow.functions.clock import age_years, arrival_ms
from tillflow.operators.keyed import skew_aware_join, latest_per_key
from tillflow.operators.temporal import range_join_max, as_of_join, range_anti_join

# Maximum difference in arrival time for an order and its lines to be joined.
JOIN_WAIT_SECONDS = 600

ORDER, LINE = "order", "line"

SALE_COLUMNS = (
    "order_detail_id",
    "order_id",
    "order_status",
    "create_time",
    "user_id",
    "sku_id",
    "user_gender",
    "user_age",
    "user_level",
    "sku_price",
    "sku_name",
    "dt",
)
# Ordering used to deduplicate sales per line: latest line version first, then latest order version.
PAIR_VERSION_COLUMNS = ("line_seq", "line_pos", "order_seq", "order_pos")

_SECOND_US = 1_000_000
_MINUTE_US = 60 * _SECOND_US


def select_order_columns(orders: DataFrame) -> DataFrame:
    """Select and rename the order columns used in a sale."""
    return orders.select(
        col("id").alias("order_id"),
        col("seq").alias("order_seq"),
        col("pos").alias("order_pos"),
        col("arrival_ts").alias("order_arrival"),
        "order_status",
        "create_time",
        "user_id",
        col("create_date").alias("dt"),
    )


def select_line_columns(lines: DataFrame) -> DataFrame:
    """Select and rename the order line columns used in a sale."""
    return lines.select(
        col("id").alias("order_detail_id"),
        col("seq").alias("line_seq"),
        col("pos").alias("line_pos"),
        col("arrival_ts").alias("line_arrival"),
        "order_id",
        "sku_id",
        "sku_name",
        col("order_price").alias("sku_price"),
        "sku_num",
    )


def join_lines_to_orders(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Join current lines to their current order, regardless of arrival time."""
    return skew_aware_join(
        select_line_columns(lines), select_order_columns(orders), ["order_id"]
    )


def interval_join_messages(
    order_versions: DataFrame,
    line_versions: DataFrame,
    wait_seconds: int = JOIN_WAIT_SECONDS,
) -> DataFrame:
    """Inner join each line message to the latest version of its order that arrived within ``wait_seconds`` of it."""
    orders = select_order_columns(order_versions)
    wait_us = wait_seconds * _SECOND_US
    # The struct starts with the version columns, so its maximum is the latest order version.
    order_struct = struct(*orders.drop("order_id").columns)
    history = orders.select(
        "order_id",
        unix_micros("order_arrival").alias("at"),
        order_struct.alias("value"),
    )
    lines = select_line_columns(line_versions)
    joined = range_join_max(
        lines, history, "order_id", unix_micros("line_arrival"), wait_us, wait_us
    )
    return joined.filter(col("best").isNotNull()).select("*", "best.*").drop("best")


def get_latest_interval_matches(
    order_versions: DataFrame,
    line_versions: DataFrame,
    wait_seconds: int = JOIN_WAIT_SECONDS,
) -> DataFrame:
    """Return one sale per line id, from its latest message that matched an order message within ``wait_seconds``."""
    return latest_per_key(
        interval_join_messages(order_versions, line_versions, wait_seconds),
        ["order_detail_id"],
        PAIR_VERSION_COLUMNS,
    )


def find_unmatched_messages(
    messages: DataFrame, wait_seconds: int = JOIN_WAIT_SECONDS
) -> DataFrame:
    """Return messages with no matching ``order_id`` on the opposite ``side`` within ``wait_seconds``."""
    arrival_us = unix_micros("arrival_ts")
    other_side = when(col("side") == ORDER, LINE).otherwise(ORDER)
    candidates = messages.select(
        concat("order_id", "side").alias("partner"), arrival_us.alias("at")
    )
    keyed_messages = messages.withColumn("partner", concat("order_id", other_side))
    unmatched = range_anti_join(
        keyed_messages, candidates, "partner", arrival_us, wait_seconds * _SECOND_US
    )
    return unmatched.select(
        "side", "seq", "pos", col("id").alias("row_id"), "order_id", "arrival_ts"
    ).distinct()


def count_join_outcomes_by_wait(
    order_versions: DataFrame, line_versions: DataFrame, wait_times: Sequence[int]
) -> DataFrame:
    """For each wait time in seconds, count the line ids that would join, would time out, or have no order."""
    order_arrivals = order_versions.select(
        col("id").alias("order_id"),
        unix_micros("arrival_ts").alias("at"),
        lit(1).alias("value"),
    )
    lines = line_versions.select(
        "id", "order_id", unix_micros("arrival_ts").alias("arrived")
    )
    nearest_gap_us = least(
        col("arrived") - col("previous.at"), col("following.at") - col("arrived")
    )
    gaps = (
        as_of_join(lines, order_arrivals, "order_id", col("arrived"), _MINUTE_US)
        .groupBy("id")
        .agg(F.min(nearest_gap_us).alias("gap"))
    )

    def count_outcomes(seconds: int) -> Column:
        gap_us = col("gap")
        wait_us = seconds * _SECOND_US
        return struct(
            lit(seconds).alias("wait_seconds"),
            count_if(gap_us <= wait_us).alias("joined"),
            count_if(gap_us > wait_us).alias("timed_out"),
            count_if(gap_us.isNull()).alias("orphaned"),
        )

    return gaps.agg(array(*map(count_outcomes, wait_times)).alias("outcomes")).select(
        inline("outcomes")
    )


def full_join_with_match_status(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Full outer join current orders and lines, labelling each row with its ``match_state``.

    Spark cannot split skewed partitions in a full outer join, so this unions a left join with an anti join.
    """
    order_side = orders.select(
        col("id").alias("order_id"),
        col("create_date").alias("dt"),
        "user_id",
        arrival_ms().alias("order_ms"),
    )
    line_side = lines.select(
        "order_id",
        col("id").alias("order_detail_id"),
        "sku_id",
        arrival_ms().alias("line_ms"),
    )
    joined_lines = skew_aware_join(line_side, order_side, ["order_id"], "left")
    unmatched_orders = order_side.join(
        line_side.select("order_id").distinct(), "order_id", "left_anti"
    )
    match_state = when(col("order_ms").isNull(), "line_only").when(
        col("line_ms").isNull(), "order_only"
    )
    return joined_lines.unionByName(unmatched_orders, allowMissingColumns=True).select(
        "order_id",
        "order_detail_id",
        match_state.otherwise("matched").alias("match_state"),
        "dt",
        "user_id",
        "sku_id",
        (col("line_ms") - col("order_ms")).alias("gap_ms"),
    )


def _profile_struct() -> Column:
    return struct("seq", "pos", "gender", "user_level", "birthday")


def _with_buyer_attributes(sales: DataFrame, profile: Column) -> DataFrame:
    """Add the buyer's attributes, all null for an unknown buyer. Age is calculated as of the order date."""
    return sales.withColumns(
        {
            "user_gender": profile["gender"],
            "user_age": age_years(profile["birthday"], col("dt")),
            "user_level": profile["user_level"],
            "profile_seq": profile["seq"],
            "profile_pos": profile["pos"],
        }
    )


def with_current_profile(sales: DataFrame, users: DataFrame) -> DataFrame:
    """Enrich sales with the buyer's current profile. ``users`` must have one row per id."""
    profiles = users.select(
        col("id").alias("user_id"), _profile_struct().alias("profile")
    )
    return _with_buyer_attributes(
        skew_aware_join(sales, profiles, ["user_id"], "left"), col("profile")
    ).drop("profile")


def _with_adjacent_profiles(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Add the profile versions before and after each sale's arrival, the later of its order and line arrivals."""
    history = user_versions.select(
        col("id").alias("user_id"),
        unix_micros("arrival_ts").alias("at"),
        _profile_struct().alias("value"),
    )
    arrival_us = unix_micros(greatest("order_arrival", "line_arrival"))
    return as_of_join(sales, history, "user_id", arrival_us, _MINUTE_US)


def with_profile_as_of_arrival(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Enrich sales with the latest profile received as of their arrival, as a streaming job would see it."""
    return _with_buyer_attributes(
        _with_adjacent_profiles(sales, user_versions), col("previous.value")
    ).drop("previous", "following")


def with_backfilled_profile(sales: DataFrame, user_versions: DataFrame) -> DataFrame:
    """Like ``with_profile_as_of_arrival``, but fall back to the first later profile if none had arrived yet."""
    has_previous = col("previous").isNotNull()
    has_following = col("following").isNotNull()
    return (
        _with_buyer_attributes(
            _with_adjacent_profiles(sales, user_versions),
            coalesce("previous.value", "following.value"),
        )
        .withColumn(
            "profile_state",
            when(has_previous, "on_time")
            .when(has_following, "repaired")
            .otherwise("unknown"),
        )
        .drop("previous", "following")
    )
