"""Shared helpers for the predefined queries: read a data directory's inputs and run streaming jobs over them."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.sales import join_lines_to_orders, with_current_profile
from tillflow.records.app_logs import (
    clean_events,
    clean_launches,
    build_device_activity,
)
from tillflow.records.orders import latest_order_lines, latest_orders, latest_users
from tillflow.sources.files import read_input, read_file_stream
from tillflow.storage.warehouse import Warehouse


@dataclass(frozen=True)
class Inputs:
    """Input readers: ``table`` and ``stream`` return raw data; the properties return cleaned, current records."""

    spark: SparkSession
    folder: str

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.folder, name)

    def stream(self, name: str) -> DataFrame:
        return read_file_stream(self.spark, self.folder, name)

    @property
    def launches(self) -> DataFrame:
        return clean_launches(self.table("startup_logs"))

    @property
    def events(self) -> DataFrame:
        return clean_events(self.table("event_logs"))

    @property
    def activity(self) -> DataFrame:
        return build_device_activity(self.launches, self.events)

    @property
    def orders(self) -> DataFrame:
        return latest_orders(self.table("order_info"))

    @property
    def lines(self) -> DataFrame:
        return latest_order_lines(self.table("order_detail"))

    @property
    def users(self) -> DataFrame:
        return latest_users(self.table("user_info"))

    @property
    def sales(self) -> DataFrame:
        return join_lines_to_orders(self.orders, self.lines)

    @property
    def sales_with_buyers(self) -> DataFrame:
        return with_current_profile(self.sales, self.users)


def run_stream_to_completion(
    start_query: Callable[..., StreamingQuery], *streams: DataFrame, **options
) -> Warehouse:
    """Run a streaming job in a new warehouse until all available input is processed, and return the warehouse."""
    warehouse = Warehouse.scratch(streams[0].sparkSession)
    start_query(*streams, warehouse, drain=True, **options).awaitTermination()
    return warehouse
