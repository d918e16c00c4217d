"""Batch jobs that load the warehouse from stored inputs. Each is safe to rerun, including after a failure."""

from collections.abc import Mapping
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillflow.abuse.rule import STANDARD_RULE, CouponRule, alerts
from tillflow.analytics import estimates, sales
from tillflow.analytics.activity import LAUNCH_ORDER, get_device_active_days
from tillflow.functions.clock import arrival_date, arrived_outside
from tillflow.operators.keyed import first_per_key
from tillflow.records import app_logs, changes
from tillflow.records.orders import (
    clean_lines,
    clean_orders,
    clean_users,
    latest_order_lines,
    latest_orders,
    latest_users,
)
from tillflow.records.rejects import extract_reject_records, build_reject_records
from tillflow.search import answers, index
from tillflow.session import materialize, run_concurrently
from tillflow.storage.scopes import collect_distinct_dates
from tillflow.storage.warehouse import Warehouse


def archive_logs(collector_lines: DataFrame, warehouse: Warehouse) -> None:
    """Append raw log lines to the archive, partitioned by UTC arrival date."""
    warehouse.log_archive.append(app_logs.to_archive_records(collector_lines))


def decode_logs(collector_lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Decode raw log lines into typed records, quarantining those that are malformed or have no device ID."""
    routed_lines = materialize(app_logs.route_lines(collector_lines.distinct()))
    warehouse.quarantine("decode_logs").append(
        extract_reject_records(
            app_logs.validate_log_lines(routed_lines, require_device=True)
        )
    )
    return app_logs.decode_lines(routed_lines)


def _read_feed(
    change_feed: DataFrame, tables: list[str], warehouse: Warehouse, job_name: str
) -> list[DataFrame]:
    """Parse the change feed once, quarantine invalid records, and return the changed rows for each table."""
    entries = materialize(changes.parse_entries(change_feed.distinct()))
    changes_by_table = {
        table: changes.extract_changed_rows(entries, table) for table in tables
    }
    rejected_entries = extract_reject_records(changes.validate_entries(entries))
    warehouse.quarantine(job_name).append(
        rejected_entries.unionByName(build_reject_records(**changes_by_table))
    )
    return list(changes_by_table.values())


def decode_feed_lines(change_feed: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return the typed order lines inserted by the feed, quarantining malformed entries and lines without an ID."""
    (order_lines,) = _read_feed(
        change_feed, ["order_detail"], warehouse, "decode_feed_lines"
    )
    return clean_lines(order_lines)


def quarantine_invalid_messages(
    streams: Mapping[str, DataFrame], warehouse: Warehouse
) -> None:
    """Record the source, position and rejection reasons of every message that fails validation."""
    warehouse.quarantine("validation").append(build_reject_records(**streams))


def load_first_launches(
    startup_logs: DataFrame, warehouse: Warehouse, zone: str | None = None
) -> None:
    """Upsert launches into ``first_launches`` and ``debuts``, with dates and hours in ``zone`` (UTC by default)."""
    launches = app_logs.clean_launches(startup_logs, zone)
    tables = (warehouse.first_launches, warehouse.debuts)
    run_concurrently(
        warehouse.spark, *(partial(table.upsert, launches) for table in tables)
    )


def load_orders(order_info: DataFrame, warehouse: Warehouse) -> None:
    """Upsert order messages into the order table, writing only to date partitions that gain or lose an order."""
    warehouse.orders.upsert(clean_orders(order_info))


def apply_launch_loads(
    startup_logs: DataFrame, warehouse: Warehouse, through: date | None = None
) -> None:
    """Apply pending daily loads, appending the first launch of each device not yet seen on that date.

    A load covers one UTC arrival date, and ``through`` is the last complete one. By default, the latest date is
    assumed to be incomplete and is left for a later run. Pending loads are applied in one pass, with the earliest
    taking precedence. Launches are written before devices are marked as seen, and loads are marked as finished
    last, so a failure at any point loses no data.
    """
    launches = app_logs.clean_launches(startup_logs).withColumn(
        "load_date", arrival_date()
    )
    if through is None:
        (latest_arrival_date,) = startup_logs.agg(F.max(arrival_date())).first()
        through = (
            latest_arrival_date - timedelta(days=1) if latest_arrival_date else date.min
        )
    eligible_launches = launches.filter(col("load_date") <= through)
    pending_launches = eligible_launches.filter(
        arrived_outside(
            collect_distinct_dates(warehouse.finished_loads.read(), "load_date")
        )
    )
    first_launches = first_per_key(
        pending_launches, ["mid", "log_date"], ["load_date", *LAUNCH_ORDER]
    )
    new_launches = materialize(
        warehouse.seen_devices.unseen(first_launches).select(
            *warehouse.loaded_launches.columns
        )
    )
    warehouse.loaded_launches.append(new_launches, merge_copies=False)
    warehouse.seen_devices.append(new_launches, merge_copies=False)
    warehouse.finished_loads.append(pending_launches)


def summarize_devices(startup_logs: DataFrame, warehouse: Warehouse) -> None:
    """Store one sketch of the active devices per day and operating system."""
    warehouse.device_sketches.replace_days(
        estimates.build_daily_sketches(app_logs.clean_launches(startup_logs))
    )


def build_seen_filters(startup_logs: DataFrame, warehouse: Warehouse) -> None:
    """Store each day's active devices as a Bloom filter."""
    warehouse.seen_filters.replace_days(
        estimates.seen_filters(
            get_device_active_days(app_logs.clean_launches(startup_logs))
        )
    )


def rebuild_alerts(
    event_logs: DataFrame, warehouse: Warehouse, rule: CouponRule = STANDARD_RULE
) -> None:
    """Fully rebuild a rule's alert table from the stored events."""
    warehouse.alerts(rule.label).rebuild(
        alerts(app_logs.clean_events(event_logs), rule)
    )


def rebuild_sales(
    order_info: DataFrame,
    order_detail: DataFrame,
    user_info: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Rebuild the sales table by joining the latest order lines, orders and buyer profiles."""
    sales_df = sales.join_lines_to_orders(
        latest_orders(order_info), latest_order_lines(order_detail)
    )
    warehouse.sales.rebuild(
        sales.with_current_profile(sales_df, latest_users(user_info))
    )


def replay_sales(
    order_info: DataFrame,
    order_detail: DataFrame,
    user_info: DataFrame,
    warehouse: Warehouse,
) -> None:
    """Like ``rebuild_sales``, but use each buyer's profile as of the sale's arrival time."""
    sales_df = sales.join_lines_to_orders(
        latest_orders(order_info), latest_order_lines(order_detail)
    )
    warehouse.sales.rebuild(
        sales.with_profile_as_of_arrival(sales_df, clean_users(user_info))
    )


def rebuild_sales_from_feed(
    change_feed: DataFrame, warehouse: Warehouse, with_orders: bool = False
) -> None:
    """Decode a stored change feed and upsert its users, enriched sales and, optionally, orders.

    Unlike the streaming job, this updates existing sales with the buyer's latest profile.
    """
    tables = ["order_info", "order_detail", "user_info"]
    orders, order_lines, users = _read_feed(
        change_feed, tables, warehouse, "sales_from_feed"
    )
    warehouse.users.upsert(clean_users(users))
    sales_df = sales.interval_join_messages(
        clean_orders(orders), clean_lines(order_lines)
    )
    profile_versioned_table = replace(
        warehouse.sales,
        version=[*sales.PAIR_VERSION_COLUMNS, "profile_seq", "profile_pos"],
    )
    profile_versioned_table.upsert(
        sales.with_current_profile(sales_df, warehouse.users.read())
    )
    if with_orders:
        load_orders(orders, warehouse)


def rebuild_token_index(
    order_info: DataFrame, order_detail: DataFrame, warehouse: Warehouse
) -> None:
    """Fully rebuild the inverted index from the current sales."""
    sales_df = sales.join_lines_to_orders(
        latest_orders(order_info), latest_order_lines(order_detail)
    )
    warehouse.token_index.rebuild(index.build_postings(sales_df))


def answer_saved_searches(search_requests: DataFrame, warehouse: Warehouse) -> None:
    """Search the stored sales and write JSON responses, recording requests with invalid pagination as rejected."""

    def write_rejected_requests() -> None:
        warehouse.refused_searches.append(
            answers.find_rejected_requests(search_requests)
        )

    def write_responses() -> None:
        sales_df = warehouse.sales.read(collect_distinct_dates(search_requests, "dt"))
        warehouse.search_answers.rebuild(
            answers.responses_to_json(
                answers.build_responses(sales_df, search_requests)
            )
        )

    run_concurrently(warehouse.spark, write_rejected_requests, write_responses)
