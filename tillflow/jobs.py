"""Registry of runnable jobs, keyed by name.

Inputs are injected by parameter name, and every job takes a ``warehouse``. All other parameters are options.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillflow import loads
from tillflow.sources.schemas import INPUT_SCHEMAS
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import (
    bounded,
    coupons,
    devices,
    ingest,
    orders,
    paths,
    relay,
    sales,
)

STREAM_JOBS = {
    "log_collection": ingest.start_log_collection,
    "change_capture": ingest.start_change_capture,
    "event_topic": ingest.start_event_topic,
    "relay_publisher": relay.start_relay_publisher,
    "relay_consumer": relay.start_relay_consumer,
    "daily_actives": devices.start_daily_actives,
    "device_register": devices.start_device_register,
    "sessions": devices.start_sessions,
    "live_actives": devices.start_live_actives,
    "event_deduplication": devices.start_event_deduplication,
    "order_store": orders.start_order_store,
    "order_mirror": orders.start_order_mirror,
    "live_revenue": orders.start_live_revenue,
    "user_store": orders.start_user_store,
    "sales": sales.start_sales,
    "join_timeouts": sales.start_join_timeouts,
    "buyer_repair": sales.start_buyer_repair,
    "coupon_alerts": coupons.start_coupon_alerts,
    "burst_alerts": coupons.start_burst_alerts,
    "coupon_trends": coupons.start_coupon_trends,
    "coupon_orders": coupons.start_coupon_orders,
    "bounded_daily_actives": bounded.start_bounded_daily_actives,
    "bounded_event_deduplication": bounded.start_bounded_event_deduplication,
    "bounded_coupon_alerts": bounded.start_bounded_coupon_alerts,
    "bounded_sales": bounded.start_bounded_sales,
}

PIPELINES = {
    "actives": paths.run_actives_path,
    "alerts": paths.run_alerts_path,
    "revenue": paths.run_revenue_path,
    "sales": paths.run_sales_path,
    "relay": paths.run_relay_path,
}

BATCH_JOBS = {
    "log_archive": loads.archive_logs,
    "first_launches": loads.load_first_launches,
    "launch_loads": loads.apply_launch_loads,
    "device_sketches": loads.summarize_devices,
    "seen_filters": loads.build_seen_filters,
    "orders": loads.load_orders,
    "coupon_alerts": loads.rebuild_alerts,
    "sales": loads.rebuild_sales,
    "sales_replay": loads.replay_sales,
    "sales_from_feed": loads.rebuild_sales_from_feed,
    "token_index": loads.rebuild_token_index,
    "saved_searches": loads.answer_saved_searches,
}


def accepts_parameter(job: Callable, parameter: str) -> bool:
    """Check whether a job accepts an input or option with this name."""
    return parameter in inspect.signature(job).parameters


def call_job(
    job: Callable,
    open_input: Callable[[str], DataFrame],
    warehouse: Warehouse,
    **options
):
    """Call a job with only the inputs and options declared in its signature."""
    inputs = {
        name: open_input(name) for name in INPUT_SCHEMAS if accepts_parameter(job, name)
    }
    return job(
        **inputs,
        warehouse=warehouse,
        **{
            name: value
            for name, value in options.items()
            if accepts_parameter(job, name)
        }
    )
