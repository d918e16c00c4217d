"""Order, revenue and user profile queries."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillflow import loads, upkeep
from tillflow.analytics import buyers, estimates, revenue
from tillflow.operators.keyed import skew_aware_join
from tillflow.plans.inputs import Inputs, run_stream_to_completion
from tillflow.records.changes import extract_order_changes, parse_entries
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import orders, paths


def order_store_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order streaming job and return one row per order, with the phone masked and date and hour added."""
    warehouse = run_stream_to_completion(
        orders.start_order_store, Inputs(spark, data_dir).stream("order_info")
    )
    return warehouse.orders.read().drop("seq", "pos")


def user_dimension_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the user streaming job and return the latest profile for each account."""
    warehouse = run_stream_to_completion(
        orders.start_user_store, Inputs(spark, data_dir).stream("user_info")
    )
    return warehouse.users.read().drop("pos")


def raw_changes_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order counts and revenue end to end from the raw change feed."""
    warehouse = Warehouse.scratch(spark)
    paths.run_revenue_path(
        Inputs(spark, data_dir).stream("change_feed"), warehouse, drain=True
    )
    return revenue.hourly_revenue(warehouse.orders.read())


def live_revenue_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly totals maintained by the streaming job, accounting for duplicate and corrected orders."""
    warehouse = run_stream_to_completion(
        orders.start_live_revenue, Inputs(spark, data_dir).stream("order_info")
    )
    return warehouse.hourly_revenue.read()


def order_mirror_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate the source order table by applying all inserts, updates and deletes from the change feed."""
    warehouse = run_stream_to_completion(
        orders.start_order_mirror, Inputs(spark, data_dir).stream("change_feed")
    )
    replica = orders.read_current_orders(warehouse)
    return replica.select(
        "id",
        "user_id",
        "order_status",
        "total_amount",
        "create_time",
        "operate_time",
        "seq",
    )


def order_table_merge(
    spark: SparkSession,
    data_dir: str,
    load_start: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Load orders received before ``load_start``, upsert the rest, and return each order's merge outcome."""
    warehouse = Warehouse.scratch(spark)
    initial_load, incremental_load = revenue.split_by_arrival(
        Inputs(spark, data_dir).table("order_info"), load_start
    )
    loads.load_orders(initial_load, warehouse)
    # A read pins its file listing and a merge only adds files, so this remains a pre-merge snapshot.
    snapshot = warehouse.orders.read()
    loads.load_orders(incremental_load, warehouse)
    return revenue.classify_merge_outcomes(snapshot, warehouse.orders.read())


def deleted_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase accounts deleted in the source database, then return the stored orders with buyer login names."""
    feed = Inputs(spark, data_dir).table("change_feed")
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_sales_from_feed(feed, warehouse, with_orders=True)
    upkeep.erase_deleted_accounts(feed, warehouse)
    erasure_flags = (
        warehouse.erased_orders.read()
        .drop("create_date")
        .withColumn("erased", lit(True))
    )
    flagged_orders = (
        warehouse.orders.read()
        .join(erasure_flags, ["id", "seq", "pos"], "left")
        .fillna({"erased": False})
    )
    logins = warehouse.users.read().select(col("id").alias("user_id"), "login_name")
    pii_columns = [
        "user_id",
        "login_name",
        "consignee",
        "consignee_tel",
        "delivery_address",
        "order_comment",
    ]
    orders_with_logins = skew_aware_join(flagged_orders, logins, ["user_id"], "left")
    return orders_with_logins.select(
        "id", "create_date", "total_amount", "erased", *pii_columns
    )


def net_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue net of orders that were later cancelled or deleted."""
    return revenue.compute_net_revenue(
        extract_order_changes(
            parse_entries(Inputs(spark, data_dir).table("change_feed"))
        )
    )


def sales_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate orders, units and amount per province for the sales map, ranked by units."""
    inputs = Inputs(spark, data_dir)
    return revenue.rank_provinces(
        inputs.orders, inputs.lines, inputs.table("provinces")
    )


def order_amount_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each order's total against the sum of its lines."""
    inputs = Inputs(spark, data_dir)
    return revenue.reconcile_amounts(inputs.orders, inputs.lines)


def channel_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute daily revenue to the channel of each buyer's last launch in the 24 hours before ordering."""
    inputs = Inputs(spark, data_dir)
    return revenue.attribute_revenue_to_channels(
        inputs.orders, inputs.table("startup_logs")
    )


def order_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve split orders to their root order, with the total amount per root."""
    return revenue.resolve_root_orders(Inputs(spark, data_dir).orders)


def approx_order_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily median, 90th and 99th percentiles of order amounts."""
    return estimates.estimate_amount_quantiles(
        Inputs(spark, data_dir).orders, {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )


def buyer_value_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's recency, order count, spend, rank by spend and current level."""
    inputs = Inputs(spark, data_dir)
    return buyers.build_buyer_value_profiles(inputs.orders, inputs.users)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every user profile version with its validity interval (SCD Type 2)."""
    return buyers.build_profile_history(Inputs(spark, data_dir).table("user_info"))
