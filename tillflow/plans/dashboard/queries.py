"""Dashboard card and chart queries for all dates. ``tillflow.serving`` serves the same metrics for a single date."""

from pyspark.sql import DataFrame, SparkSession

from tillflow import loads
from tillflow.analytics import dashboard
from tillflow.analytics.activity import first_launches
from tillflow.plans.inputs import Inputs
from tillflow.records.orders import clean_orders
from tillflow.session import run_concurrently
from tillflow.storage.warehouse import Warehouse


def _load_fact_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    run_concurrently(
        spark,
        lambda: loads.load_first_launches(inputs.table("startup_logs"), warehouse),
        lambda: loads.load_orders(inputs.table("order_info"), warehouse),
    )
    return warehouse.first_launches.read(), warehouse.orders.read()


def dashboard_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cards for active devices, new devices and order amount from the stored tables."""
    return dashboard.build_daily_cards(*_load_fact_tables(spark, data_dir))


def dashboard_hour_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build sparse hourly maps of active devices and order amount for today and yesterday from the stored tables."""
    return dashboard.build_hourly_maps(
        dashboard.compute_hourly_metrics(*_load_fact_tables(spark, data_dir))
    )


def dashboard_hour_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chart's dense 24-hour series of active devices and order amount for today and yesterday."""
    inputs = Inputs(spark, data_dir)
    return dashboard.build_hourly_series(
        dashboard.compute_hourly_metrics(first_launches(inputs.launches), inputs.orders)
    )


def day_over_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each day's launches, active devices, new devices and order amount with the previous day."""
    inputs = Inputs(spark, data_dir)
    return dashboard.compute_day_over_day_changes(inputs.launches, inputs.orders)


def late_data_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how late and corrected messages changed each day's metrics after the day closed."""
    inputs = Inputs(spark, data_dir)
    return dashboard.compute_restatements(
        inputs.launches, clean_orders(inputs.table("order_info"))
    )
