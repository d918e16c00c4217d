"""Revenue metrics. Unless stated otherwise, revenue is the gross amount of orders in any status, by creation time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    unix_millis,
    when,
)

from tillflow.functions.clock import (
    DAY_MS,
    MINUTE_MS,
    epoch_ms_to_date,
    parse_strict_timestamp,
)
from tillflow.functions.numbers import (
    MONEY_TOTAL_TYPE,
    to_money_total,
    money,
    money_sum,
)
from tillflow.operators.graph import find_roots
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.ordered import with_descending_rank
from tillflow.operators.temporal import as_of_join
from tillflow.records.changes import DELETE, INSERT
from tillflow.records.messages import WRITE_ORDER


def aggregate_revenue(orders: DataFrame, *keys) -> DataFrame:
    """Compute the order count and total amount, grouped by ``keys``."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_count"), money_sum("total_amount").alias("amount")
    )


def hourly_revenue(orders: DataFrame) -> DataFrame:
    """Compute the order count and total amount for each hour that has orders."""
    return aggregate_revenue(orders, "create_date", "create_hour")


def compute_net_revenue(order_changes: DataFrame) -> DataFrame:
    """Compute daily placed, lost and net revenue. An order is lost if its latest version is cancelled or deleted."""
    version = struct(*WRITE_ORDER)
    create_date = epoch_ms_to_date(
        unix_millis(parse_strict_timestamp(col("create_time")))
    )
    is_valid_insert = (col("change_type") == INSERT) & create_date.isNotNull()
    is_lost = (col("change_type") == DELETE) | col("order_status").eqNullSafe(
        "cancelled"
    )
    return (
        order_changes.groupBy("id")
        .agg(
            max_by(create_date, when(is_valid_insert, version)).alias("create_date"),
            max_by(money(col("total_amount")), when(is_valid_insert, version)).alias(
                "total_amount"
            ),
            max_by(is_lost, version).alias("lost"),
        )
        .filter(col("create_date").isNotNull())
        .groupBy("create_date")
        .agg(
            count("*").alias("placed_orders"),
            money_sum("total_amount").alias("placed_amount"),
            count_if("lost").alias("lost_orders"),
            money_sum(when(col("lost"), col("total_amount"))).alias("lost_amount"),
        )
        .withColumn(
            "net_amount", to_money_total(col("placed_amount") - col("lost_amount"))
        )
    )


def _aggregate_line_totals(order_lines: DataFrame) -> DataFrame:
    line_amount = col("order_price") * col("sku_num")
    return order_lines.groupBy(col("order_id").alias("id")).agg(
        count("*").alias("line_count"),
        F.sum("sku_num").alias("units"),
        when(count(line_amount) == count("*"), F.sum(line_amount))
        .cast(MONEY_TOTAL_TYPE)
        .alias("line_amount"),
    )


def reconcile_amounts(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Compare each order's total with the sum of its lines, and report the reconciliation status in ``verdict``."""
    difference = (col("total_amount") - col("line_amount")).cast(MONEY_TOTAL_TYPE)
    status = (
        when(col("line_count").isNull(), "no_lines")
        .when(difference.isNull(), "unreadable")
        .when(difference == 0, "equal")
        .otherwise("differs")
    )
    return orders.join(_aggregate_line_totals(order_lines), "id", "left").select(
        col("id").alias("order_id"),
        coalesce("line_count", lit(0)).alias("line_count"),
        "total_amount",
        "line_amount",
        difference.alias("difference"),
        status.alias("verdict"),
    )


def rank_provinces(
    orders: DataFrame, order_lines: DataFrame, provinces: DataFrame
) -> DataFrame:
    """Rank every province in ``provinces`` or ``orders`` by units sold, with its order count and amount."""
    totals = (
        orders.join(_aggregate_line_totals(order_lines), "id", "left")
        .groupBy("province_id")
        .agg(
            count("*").alias("order_count"),
            F.sum("units").alias("units"),
            F.sum("total_amount").alias("amount"),
        )
    )
    province_totals = provinces.join(totals, "province_id", "full").select(
        "province_id",
        "province_name",
        coalesce("order_count", lit(0)).alias("order_count"),
        coalesce("units", lit(0)).alias("units"),
        to_money_total("amount").alias("amount"),
    )
    return with_descending_rank(province_totals, "units", "place").withColumn(
        "place", col("place").cast("int")
    )


def attribute_revenue_to_channels(
    orders: DataFrame, startup_logs: DataFrame, look_back_ms: int = DAY_MS
) -> DataFrame:
    """Attribute daily revenue to the channel of the buyer's latest launch within ``look_back_ms`` before each order."""
    launches = startup_logs.select(
        col("uid").alias("user_id"),
        col("ts").alias("at"),
        struct("seq", "ch").alias("value"),
    )
    order_amounts = orders.select("user_id", "create_ms", "create_date", "total_amount")
    joined = as_of_join(order_amounts, launches, "user_id", col("create_ms"), MINUTE_MS)
    is_attributed = coalesce(
        col("previous.at") >= col("create_ms") - look_back_ms, lit(False)
    )
    channel = when(is_attributed, col("previous.value.ch"))
    return aggregate_revenue(
        joined,
        col("create_date").alias("dt"),
        is_attributed.alias("attributed"),
        channel.alias("ch"),
    )


def resolve_root_orders(orders: DataFrame) -> DataFrame:
    """Resolve each order to the root order it was split from, with the total amount of all orders sharing that root."""
    with_roots = find_roots(
        orders.select("id", col("parent_order_id").alias("parent"), "total_amount")
    )
    root_totals = (
        with_roots.filter(col("root").isNotNull())
        .groupBy("root")
        .agg(money_sum("total_amount").alias("family_amount"))
    )
    return skew_aware_join(with_roots, root_totals, ["root"], "left").select(
        col("id").alias("order_id"),
        col("root").alias("root_id"),
        "depth",
        "family_amount",
        col("root").isNull().alias("looped"),
    )


def split_by_arrival(
    messages: DataFrame, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split messages into those that arrived before ``cutoff`` and those that arrived at or after it."""
    is_before_cutoff = col("arrival_ts") < lit(cutoff)
    return messages.filter(is_before_cutoff), messages.filter(~is_before_cutoff)


def classify_merge_outcomes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each order's merge outcome by comparing snapshots of the order table before and after the merge."""
    previous = before.select(
        "id",
        struct(*WRITE_ORDER).alias("old_version"),
        col("create_date").alias("old_date"),
    )
    outcome = (
        when(col("old_version").isNull(), "inserted")
        .when(col("old_version") == struct(*WRITE_ORDER), "kept")
        .when(col("old_date") != col("create_date"), "moved")
        .otherwise("replaced")
    )
    joined = after.join(previous, "id", "left")
    return joined.select(
        "id", "seq", "create_date", "total_amount", outcome.alias("outcome")
    )
