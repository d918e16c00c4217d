"""Ingestion queries: routing, archiving, decoding and data loss reporting."""

from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    countDistinct,
    from_json,
    inline,
    isnotnull,
    lit,
    when,
)

from tillflow import loads, upkeep
from tillflow.abuse.rule import STANDARD_RULE
from tillflow.functions.clock import DAY_MS, arrival_ms, period_index
from tillflow.operators.keyed import union_by_name
from tillflow.plans.inputs import Inputs, run_stream_to_completion
from tillflow.records import quality
from tillflow.records.app_logs import EVENT, REJECTED
from tillflow.records.changes import parse_entries
from tillflow.session import run_concurrently
from tillflow.sources.replay import HistoryReplay
from tillflow.sources.schemas import MESSAGE_BODY_SCHEMAS
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import bounded, ingest, monitor, paths
from tillflow.streaming.coupons import start_coupon_alerts
from tillflow.streaming.devices import start_event_deduplication
from tillflow.streaming.orders import start_order_store


def _read_topics(warehouse: Warehouse, topics: Iterable[str]) -> DataFrame:
    return union_by_name(
        *(
            warehouse.topic(topic).read().withColumn("topic", lit(topic))
            for topic in topics
        )
    )


def log_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines and return each line's route: a topic, with its timestamped payload, or quarantine."""
    warehouse = run_stream_to_completion(
        ingest.start_log_collection, Inputs(spark, data_dir).stream("collector_lines")
    )
    routed = _read_topics(warehouse, ingest.LOG_TOPICS.values()).select(
        "seq",
        col("topic").alias("route"),
        inline(array(from_json("value", "ts BIGINT, mid STRING"))),
        col("value").alias("payload"),
    )
    rejected = warehouse.quarantine(ingest.LOG_COLLECTION).read()
    return routed.unionByName(
        rejected.select("seq", lit(REJECTED).alias("route"), arrival_ms().alias("ts")),
        allowMissingColumns=True,
    )


def change_capture_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the change feed and return the messages published to the order, order-line and user topics."""
    warehouse = run_stream_to_completion(
        ingest.start_change_capture, Inputs(spark, data_dir).stream("change_feed")
    )
    return (
        _read_topics(warehouse, ingest.CHANGE_TOPICS.values())
        .withColumn("fields", from_json("value", "MAP<STRING, STRING>"))
        .select(
            "seq",
            "pos",
            "topic",
            "arrival_ts",
            col("fields")["id"].alias("row_id"),
            "fields",
        )
    )


def log_archive_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the raw log lines by day and read them back exactly as they were received."""
    warehouse = Warehouse.scratch(spark)
    loads.archive_logs(Inputs(spark, data_dir).table("collector_lines"), warehouse)
    return warehouse.log_archive.read()


def decode_app_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines into typed launch and event records with collector timestamps."""
    return loads.decode_logs(
        Inputs(spark, data_dir).table("collector_lines"), Warehouse.scratch(spark)
    )


def decode_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the change feed's order-line inserts into typed records with their feed position and arrival time."""
    lines = loads.decode_feed_lines(
        Inputs(spark, data_dir).table("change_feed"), Warehouse.scratch(spark)
    )
    fields = [
        "id",
        "order_id",
        "sku_id",
        "sku_name",
        "order_price",
        "img_url",
        "sku_num",
    ]
    return lines.select("seq", "pos", "arrival_ts", *fields)


def reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages that are rejected or have a field dropped, per stream and day; quarantine the rejected ones."""
    streams = {
        source: Inputs(spark, data_dir).table(source) for source in MESSAGE_BODY_SCHEMAS
    }
    loads.quarantine_invalid_messages(streams, Warehouse.scratch(spark))
    return quality.count_errors(streams)


def change_feed_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the change feed entries and rows that are forwarded, dropped or unparseable, by source."""
    return quality.audit_entries(
        parse_entries(Inputs(spark, data_dir).table("change_feed"))
    )


def lateness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the arrival delay of each day's launches and events, to help choose a watermark delay."""
    return quality.measure_lateness(
        {source: Inputs(spark, data_dir).table(source) for source in ingest.LOG_TOPICS}
    )


def watermark_loss_sweep(
    spark: SparkSession, data_dir: str, waits: Sequence[int] = (5, 60, 600, 3600, 86400)
) -> DataFrame:
    """Estimate how many launches and events could be dropped at each watermark delay in ``waits`` (seconds)."""
    logs = {
        source: Inputs(spark, data_dir).table(source) for source in ingest.LOG_TOPICS
    }
    return quality.estimate_watermark_drops(logs, waits)


def event_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event stream with redelivered duplicates removed."""
    warehouse = run_stream_to_completion(
        start_event_deduplication, Inputs(spark, data_dir).stream("event_logs")
    )
    return warehouse.unique_events.read().select(
        "seq", "mid", "uid", "evid", "itemid", "ts"
    )


def late_drop_monitor_stream(
    spark: SparkSession,
    data_dir: str,
    lateness: str = bounded.DEFAULT_LATENESS,
    span_ms: int = DAY_MS,
) -> DataFrame:
    """Replay the logs through the watermarked active-device and deduplication jobs and return per-batch metrics.

    The metrics cover rows dropped, held in state and released. A batch is one UTC day of arrivals, or ``span_ms``.
    An event is too late if it is behind the watermark, a launch once the watermark has reached the end of its day.
    """
    inputs = Inputs(spark, data_dir)
    day_end = (period_index(col("ts"), DAY_MS) + 1) * DAY_MS

    def replay_job(
        source: str,
        job: Callable[..., DataFrame],
        output_mode: str,
        closed_at_ms: Column,
    ) -> DataFrame:
        watermarked_job = partial(job, lateness=lateness)
        metrics = monitor.replay_with_metrics(
            inputs.table(source), watermarked_job, output_mode, closed_at_ms, span_ms
        )
        return metrics.select(lit(source).alias("source"), "*")

    launch_metrics, event_metrics = run_concurrently(
        spark,
        partial(
            replay_job,
            "startup_logs",
            bounded.first_launch_updates,
            "update",
            when(isnotnull("mid"), day_end),
        ),
        partial(replay_job, "event_logs", bounded.first_copies, "append", col("ts")),
    )
    return launch_metrics.unionByName(event_metrics)


def keyless_change_relay_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each captured row's latest version and arrival time from unkeyed, unordered records."""
    warehouse = Warehouse.scratch(spark)
    paths.run_relay_path(
        Inputs(spark, data_dir).stream("change_feed"), warehouse, drain=True
    )
    return warehouse.relayed_rows.read()


def store_upkeep(
    spark: SparkSession,
    data_dir: str,
    second_load: datetime = datetime(2024, 3, 1, 12, tzinfo=UTC),
) -> DataFrame:
    """Count daily rows and keys in the event topic, orders and alerts after two loads, each followed by maintenance."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    load_index = (col("arrival_ts") >= second_load).cast("int")
    replay = HistoryReplay(
        load_index, inputs.table("event_logs"), inputs.table("order_info")
    )
    event_logs, order_info = replay.streams(spark)

    def generate_alerts() -> None:
        ingest.start_event_topic(event_logs, warehouse, drain=True).awaitTermination()
        events = ingest.read_routed_stream(warehouse, "event_logs")
        start_coupon_alerts(
            events, warehouse, brief=True, drain=True
        ).awaitTermination()

    def store_orders() -> None:
        start_order_store(order_info, warehouse, drain=True).awaitTermination()

    for _ in replay:
        run_concurrently(spark, generate_alerts, store_orders)
        upkeep.compact_and_expire(warehouse.opened_tables())

    tables = {
        "events": warehouse.topic(EVENT)
        .read()
        .select("arrival_date", from_json("value", "mid STRING")["mid"]),
        "orders": warehouse.orders.read().select("create_date", "user_id"),
        "alerts": warehouse.brief_alerts(STANDARD_RULE.label)
        .read()
        .select("dt", "mid"),
    }
    combined = union_by_name(
        *(
            df.toDF("dt", "key").withColumn("store", lit(name))
            for name, df in tables.items()
        )
    )
    return combined.groupBy("store", "dt").agg(
        count("*").alias("row_count"), countDistinct("key").alias("key_count")
    )
