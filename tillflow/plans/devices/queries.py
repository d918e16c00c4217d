"""Device queries: activity, retention and in-app navigation."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow import loads
from tillflow.analytics import activity, estimates, navigation
from tillflow.plans.inputs import Inputs, run_stream_to_completion
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import devices, paths


def daily_active_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first-launch table written by the streaming job: one launch per device and day."""
    warehouse = run_stream_to_completion(
        devices.start_daily_actives, Inputs(spark, data_dir).stream("startup_logs")
    )
    return warehouse.first_launches.read().drop("seq")


def raw_logs_to_hourly_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active devices by hour of first launch, end to end from raw log lines."""
    warehouse = Warehouse.scratch(spark)
    paths.run_actives_path(
        Inputs(spark, data_dir).stream("collector_lines"), warehouse, drain=True
    )
    return activity.count_hourly_active_devices(warehouse.first_launches.read())


def incremental_first_launches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return first launches from insert-only daily loads, which never overwrite previously loaded rows."""
    warehouse = Warehouse.scratch(spark)
    loads.apply_launch_loads(
        Inputs(spark, data_dir).table("startup_logs"), warehouse, through=date.max
    )
    return warehouse.loaded_launches.read()


def device_registry_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every device ever seen, with its first and last launch and its number of active days."""
    warehouse = run_stream_to_completion(
        devices.start_device_register, Inputs(spark, data_dir).stream("startup_logs")
    )
    return devices.read_device_registry(warehouse)


def device_session_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, separated by more than thirty minutes of inactivity."""
    inputs = Inputs(spark, data_dir)
    warehouse = run_stream_to_completion(
        devices.start_sessions,
        inputs.stream("startup_logs"),
        inputs.stream("event_logs"),
    )
    return warehouse.sessions.read().drop("end_date")


def local_zone_actives(
    spark: SparkSession,
    data_dir: str,
    zones: Sequence[str] = ("Asia/Shanghai", "America/New_York"),
) -> DataFrame:
    """Count active devices by hour of first launch, using each time zone's local date and hour."""
    return activity.count_hourly_active_devices_by_timezone(
        Inputs(spark, data_dir).launches, zones
    )


def activity_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count launches, distinct launching devices and the day's cumulative devices for every hour."""
    return activity.compute_hourly_traffic(Inputs(spark, data_dir).launches)


def actives_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active devices by every combination of area, operating system, channel and app version."""
    return activity.build_segment_cube(
        activity.first_launches(Inputs(spark, data_dir).launches)
    )


def new_devices_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each day's new devices by install channel, along with their next-day retention."""
    return activity.compute_acquisition_by_channel(
        activity.first_launches(Inputs(spark, data_dir).launches)
    )


def device_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate of each daily cohort of new devices on each of the next thirty days."""
    return activity.compute_cohort_retention(Inputs(spark, data_dir).launches)


def rolling_actives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active device counts for every day, with their ratio."""
    return activity.count_rolling_active_devices(Inputs(spark, data_dir).launches)


def approx_active_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active devices per day, week and month by merging only the stored daily sketches."""
    warehouse = Warehouse.scratch(spark)
    loads.summarize_devices(Inputs(spark, data_dir).table("startup_logs"), warehouse)
    return estimates.roll_up_sketches(warehouse.device_sketches.read())


def approx_live_actives_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return message counts and approximate device counts over a one-hour window sliding every ten minutes."""
    inputs = Inputs(spark, data_dir)
    warehouse = run_stream_to_completion(
        devices.start_live_actives,
        inputs.stream("startup_logs"),
        inputs.stream("event_logs"),
    )
    return warehouse.live_actives.read()


def approx_seen_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's devices, flagged if they match the previous day's stored Bloom filter."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.build_seen_filters(inputs.table("startup_logs"), warehouse)
    return estimates.flag_seen_yesterday(
        activity.get_device_active_days(inputs.launches), warehouse.seen_filters.read()
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank page transitions and compute each one's share of all transitions from its source page."""
    return navigation.rank_page_transitions(Inputs(spark, data_dir).table("event_logs"))


def page_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank over the app's page transition graph."""
    return navigation.compute_page_rank(Inputs(spark, data_dir).table("event_logs"))


def launch_to_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts reaching each funnel step within a day: launch, item view, cart and order."""
    inputs = Inputs(spark, data_dir)
    return navigation.compute_daily_funnel(
        inputs.table("startup_logs"), inputs.table("event_logs"), inputs.orders
    )
