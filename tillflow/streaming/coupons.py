"""Coupon claim jobs: abuse alerts, hourly top items, and order attribution."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from tillflow.abuse.claims import (
    count_hourly_item_claims,
    get_hourly_top_items,
    attribute_orders_to_claims,
)
from tillflow.abuse.rule import (
    BURST_RULE,
    RULE_COLUMNS,
    STANDARD_RULE,
    CouponRule,
    alerts,
    brief_alerts,
    is_claim,
)
from tillflow.functions.clock import (
    HOUR_MS,
    MINUTE_MS,
    is_valid_epoch_ms,
    with_date_hour,
)
from tillflow.operators.keyed import union_by_name
from tillflow.records.messages import WRITE_ORDER, with_position
from tillflow.records.orders import clean_orders
from tillflow.records.rejects import REJECT_COLUMN, validate_messages
from tillflow.storage.scopes import TimeWindowScope
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.journal import Journal, DeferredLateDataSink, overwrite_scope
from tillflow.streaming.runner import start_job


def start_coupon_alerts(
    event_logs: DataFrame,
    warehouse: Warehouse,
    *,
    rule: CouponRule = STANDARD_RULE,
    brief: bool = False,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain one alert per device and minute.

    An alert is written as soon as its window violates the rule, and is updated or retracted when more of
    the window's events arrive, however late. ``brief`` alerts count those events instead of listing them.
    """
    job_name = f"{'brief' if brief else 'coupon'}_alerts_{rule.label}"
    get_table, detect_alerts = (
        (warehouse.brief_alerts, brief_alerts) if brief else (warehouse.alerts, alerts)
    )
    stream = validate_messages(event_logs, "event_logs").select(
        *RULE_COLUMNS, REJECT_COLUMN
    )
    journal = Journal(warehouse, job_name, stream, ["seq"])
    # Round up to whole minutes so that all windows sharing an alert ID end in the same period.
    period_ms = math.ceil(rule.windows.length_ms / MINUTE_MS) * MINUTE_MS

    def update_alerts(events: DataFrame) -> None:
        nearby_events = journal.recall(
            events, TimeWindowScope(events, ["mid"], period_ms, back=1, ahead=1)
        )
        overwrite_scope(
            get_table(rule.label),
            TimeWindowScope(events, ["mid"], period_ms, ahead=1),
            detect_alerts(nearby_events, rule),
        )

    return start_job(
        job_name,
        stream,
        warehouse,
        DeferredLateDataSink(warehouse, job_name, journal, update_alerts, drain),
        drain=drain,
    )


def start_burst_alerts(
    event_logs: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Maintain alerts over five-second tumbling windows to detect scripted bursts of claims."""
    return start_coupon_alerts(event_logs, warehouse, rule=BURST_RULE, drain=drain)


def _filter_valid_claims(event_logs: DataFrame) -> DataFrame:
    return event_logs.filter(is_claim() & is_valid_epoch_ms(col("ts")))


def start_coupon_trends(
    event_logs: DataFrame, warehouse: Warehouse, *, limit: int = 5, drain: bool = False
) -> StreamingQuery:
    """Maintain an hourly ranking of the most claimed items.

    Counts only increase, so each batch recounts just its own items and merges them into the existing ranking.
    """
    job_name = "coupon_trends"
    table = warehouse.coupon_trends
    stream = (
        _filter_valid_claims(event_logs)
        .filter(col("itemid").isNotNull())
        .select("seq", "uid", "itemid", "ts")
    )
    journal = Journal(warehouse, job_name, stream, ["seq"])
    hour_start_ms = (
        unix_date("log_date").cast("long") * 24 * HOUR_MS
        + col("log_hour").cast("long") * HOUR_MS
    )

    def update_rankings(claims: DataFrame) -> None:
        item_claims = journal.recall(
            claims, TimeWindowScope(claims, ["itemid"], HOUR_MS)
        )
        hour_scope = TimeWindowScope(claims, [], HOUR_MS, at_ms=hour_start_ms)
        candidates = union_by_name(
            count_hourly_item_claims(with_date_hour(item_claims)),
            table.history(hour_scope),
        )
        table.replace(hour_scope, get_hourly_top_items(candidates, limit))

    return start_job(
        job_name,
        stream,
        warehouse,
        DeferredLateDataSink(warehouse, job_name, journal, update_rankings, drain),
        drain=drain,
    )


def _union_claims_and_orders(event_logs: DataFrame, order_info: DataFrame) -> DataFrame:
    claims = with_position(_filter_valid_claims(event_logs)).withColumnRenamed(
        "uid", "user_id"
    )
    orders = clean_orders(order_info).withColumnRenamed("create_ms", "ts")
    common_columns = [*WRITE_ORDER, "user_id", "ts"]
    return union_by_name(
        claims.select(lit(False).alias("is_order"), *common_columns, "mid", "itemid"),
        orders.select(
            lit(True).alias("is_order"),
            *common_columns,
            "id",
            "total_amount",
            "create_date",
        ),
    ).filter(col("user_id").isNotNull())


def start_coupon_orders(
    event_logs: DataFrame,
    order_info: DataFrame,
    warehouse: Warehouse,
    *,
    look_back_ms: int = 10 * MINUTE_MS,
    drain: bool = False,
) -> StreamingQuery:
    """Attribute each order to the coupon its user claimed just before it, regardless of which arrives first."""
    job_name = "coupon_orders"
    stream = _union_claims_and_orders(event_logs, order_info)
    journal = Journal(warehouse, job_name, stream, ["ts", "is_order", *WRITE_ORDER])

    def update_attributions(messages: DataFrame) -> None:
        nearby_messages = journal.recall(
            messages,
            TimeWindowScope(messages, ["user_id"], look_back_ms, back=1, ahead=1),
        )
        orders = nearby_messages.filter("is_order")
        claims = nearby_messages.filter("NOT is_order")
        warehouse.coupon_orders.upsert(
            attribute_orders_to_claims(orders, claims, look_back_ms)
        )

    return start_job(
        job_name,
        stream,
        warehouse,
        DeferredLateDataSink(warehouse, job_name, journal, update_attributions, drain),
        drain=drain,
    )
