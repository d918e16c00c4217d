"""Queries for the sales table, its join completeness, and buyer and item analytics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillflow import loads
from tillflow.analytics import buyers, items
from tillflow.analytics.sales import (
    SALE_COLUMNS,
    full_join_with_match_status,
    count_join_outcomes_by_wait,
)
from tillflow.plans.inputs import Inputs, run_stream_to_completion
from tillflow.records.orders import clean_lines, clean_orders
from tillflow.sources.replay import HistoryReplay
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import bounded, paths, sales
from tillflow.streaming.orders import start_user_store

_SALE_INPUTS = ("order_info", "order_detail", "user_info")


def sale_detail_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table by joining the order and line streams within ten minutes and adding buyer profiles."""
    warehouse = Warehouse.scratch(spark)
    paths.run_users_and_sales(
        *map(Inputs(spark, data_dir).stream, _SALE_INPUTS), warehouse, drain=True
    )
    return warehouse.sales.read().select(*SALE_COLUMNS)


def sale_live_lookup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table with the user and sales jobs running concurrently, so profile lookups may miss.

    ``profile_seq`` identifies the profile version joined to each sale.
    """
    warehouse = Warehouse.scratch(spark)
    orders, lines, users = map(Inputs(spark, data_dir).stream, _SALE_INPUTS)
    queries = [
        start_user_store(users, warehouse, drain=True),
        sales.start_sales(orders, lines, warehouse, drain=True),
    ]
    for query in queries:
        query.awaitTermination()
    profile_found = col("profile_seq").isNotNull().alias("profile_found")
    return warehouse.sales.read().select(*SALE_COLUMNS, profile_found, "profile_seq")


def bounded_sale_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table with a lagging consumer that drops records more than ten minutes behind both streams."""
    inputs = Inputs(spark, data_dir)
    warehouse = run_stream_to_completion(start_user_store, inputs.stream("user_info"))
    replay = HistoryReplay(
        col("load_no"),
        inputs.table("order_info_loads"),
        inputs.table("order_detail_loads"),
    )
    replay.run(
        partial(
            bounded.start_bounded_sales, *replay.streams(spark), warehouse, drain=True
        )
    )
    return warehouse.sales.read().select(*SALE_COLUMNS)


def raw_changes_to_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the sales table using only the stored change feed."""
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_sales_from_feed(
        Inputs(spark, data_dir).table("change_feed"), warehouse
    )
    return warehouse.sales.read().select(*SALE_COLUMNS)


def raw_changes_to_sale_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales table by streaming the raw change feed through CDC, topics, the user table and the join."""
    warehouse = Warehouse.scratch(spark)
    paths.run_sales_path(
        Inputs(spark, data_dir).stream("change_feed"), warehouse, drain=True
    )
    return warehouse.sales.read().select(*SALE_COLUMNS)


def sale_detail_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the sales table from history, using the buyer profile as of each sale's arrival time."""
    warehouse = Warehouse.scratch(spark)
    loads.replay_sales(*map(Inputs(spark, data_dir).table, _SALE_INPUTS), warehouse)
    return warehouse.sales.read().select(*SALE_COLUMNS)


def sale_user_repair_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale's buyer profile and its state: available on time, backfilled later, or still unknown."""
    warehouse = run_stream_to_completion(
        sales.start_buyer_repair, *map(Inputs(spark, data_dir).stream, _SALE_INPUTS)
    )
    sale_buyers = warehouse.sale_buyers.read()
    return sale_buyers.select(
        "order_detail_id", "user_id", "user_gender", "user_level", "profile_state"
    )


def join_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order and line messages that were still unmatched after ten minutes and so produced no sale."""
    inputs = Inputs(spark, data_dir)
    warehouse = run_stream_to_completion(
        sales.start_join_timeouts,
        inputs.stream("order_info"),
        inputs.stream("order_detail"),
    )
    return warehouse.unpaired_messages.read().drop("pos", "arrival_date")


def join_wait_sweep(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = (5, 60, 600, 3600, 86400)
) -> DataFrame:
    """Count the order lines the stream join would match and drop for each timeout in ``waits`` (seconds)."""
    inputs = Inputs(spark, data_dir)
    return count_join_outcomes_by_wait(
        clean_orders(inputs.table("order_info")),
        clean_lines(inputs.table("order_detail")),
        waits,
    )


def order_line_match_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join orders and lines, labelling each row as matched, missing its order, or missing lines."""
    inputs = Inputs(spark, data_dir)
    return full_join_with_match_status(inputs.orders, inputs.lines)


def daily_buyer_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales shares by buyer gender and age band."""
    return buyers.compute_daily_segment_shares(
        Inputs(spark, data_dir).sales_with_buyers
    )


def top_items_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten items per day by sales amount."""
    return items.get_best_sellers(Inputs(spark, data_dir).sales)


def item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report views, cart additions, coupon claims, sales and view-to-purchase conversions per item."""
    inputs = Inputs(spark, data_dir)
    return items.compute_item_conversion(inputs.table("event_logs"), inputs.sales)


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return item pairs that co-occur in at least three orders, with their lift."""
    return items.find_frequent_item_pairs(Inputs(spark, data_dir).lines)
