"""End-to-end pipelines: a routing job followed by the jobs that consume its topics.

Stages normally run concurrently. When draining, each stage finishes before the next starts.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.coupons import start_coupon_alerts
from tillflow.streaming.devices import start_daily_actives
from tillflow.streaming.ingest import (
    read_routed_stream,
    start_change_capture,
    start_log_collection,
)
from tillflow.streaming.orders import start_order_store, start_user_store
from tillflow.streaming.relay import start_relay_consumer, start_relay_publisher
from tillflow.streaming.sales import start_sales


def _run_stages(
    warehouse: Warehouse, drain: bool, *stages: Callable[..., StreamingQuery]
) -> list[StreamingQuery]:
    queries = []
    for start_stage in stages:
        queries.append(start_stage(warehouse, drain=drain))
        if drain:
            queries[-1].awaitTermination()
    return queries


def run_actives_path(
    collector_lines: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> list[StreamingQuery]:
    """Run the pipeline from raw log lines to the first-launch table."""
    start_consumer = partial(
        start_daily_actives, read_routed_stream(warehouse, "startup_logs")
    )
    return _run_stages(
        warehouse, drain, partial(start_log_collection, collector_lines), start_consumer
    )


def run_alerts_path(
    collector_lines: DataFrame,
    warehouse: Warehouse,
    *,
    brief: bool = False,
    drain: bool = False
) -> list[StreamingQuery]:
    """Run the pipeline from raw log lines to the coupon alerts table."""
    start_consumer = partial(
        start_coupon_alerts, read_routed_stream(warehouse, "event_logs"), brief=brief
    )
    return _run_stages(
        warehouse, drain, partial(start_log_collection, collector_lines), start_consumer
    )


def run_revenue_path(
    change_feed: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> list[StreamingQuery]:
    """Run the pipeline from the change feed to the masked order table."""
    start_consumer = partial(
        start_order_store, read_routed_stream(warehouse, "order_info")
    )
    return _run_stages(
        warehouse, drain, partial(start_change_capture, change_feed), start_consumer
    )


def run_users_and_sales(
    order_info: DataFrame,
    order_detail: DataFrame,
    user_info: DataFrame,
    warehouse: Warehouse,
    *,
    drain: bool = False
) -> list[StreamingQuery]:
    """Load the user table and then the sales table from the three routed database streams."""
    users_stage = partial(start_user_store, user_info)
    sales_stage = partial(start_sales, order_info, order_detail)
    return _run_stages(warehouse, drain, users_stage, sales_stage)


def run_sales_path(
    change_feed: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> list[StreamingQuery]:
    """Run the pipeline from the change feed to the sales table."""
    cdc_queries = _run_stages(
        warehouse, drain, partial(start_change_capture, change_feed)
    )
    streams = (
        read_routed_stream(warehouse, source)
        for source in ("order_info", "order_detail", "user_info")
    )
    return cdc_queries + run_users_and_sales(*streams, warehouse, drain=drain)


def run_relay_path(
    change_feed: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> list[StreamingQuery]:
    """Publish the change feed as keyless records, then rebuild the latest version of each captured row."""
    return _run_stages(
        warehouse,
        drain,
        partial(start_relay_publisher, change_feed),
        start_relay_consumer,
    )
