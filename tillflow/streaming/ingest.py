"""Ingestion jobs that route raw app logs and the database change feed to topics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillflow.functions.clock import arrival_date
from tillflow.records import app_logs, changes
from tillflow.records.messages import decode_messages, encode_messages
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.runner import Sink, start_job

LOG_COLLECTION = "log_collection"
CHANGE_CAPTURE = "change_capture"

# Map each routed stream to its topic.
LOG_TOPICS = {"startup_logs": app_logs.STARTUP, "event_logs": app_logs.EVENT}
CHANGE_TOPICS = {table: topic for table, (topic, _) in changes.CAPTURE_RULES.items()}
TOPICS = LOG_TOPICS | CHANGE_TOPICS


def _make_topic_sink(
    warehouse: Warehouse, topic: str, to_messages: Callable[[DataFrame], DataFrame]
) -> Sink:
    def sink(batch: DataFrame) -> None:
        messages = to_messages(batch).filter(col("topic") == topic)
        warehouse.topic(topic).append(
            messages.withColumn("arrival_date", arrival_date())
        )

    return sink


def start_log_collection(
    collector_lines: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Timestamp log lines and route them to the launch and event topics.

    All lines are archived, and malformed lines are quarantined.
    """
    return start_job(
        LOG_COLLECTION,
        app_logs.validate_log_lines(
            app_logs.route_lines(collector_lines, members=["type"])
        ),
        warehouse,
        *(
            _make_topic_sink(warehouse, topic, app_logs.stamped_messages)
            for topic in LOG_TOPICS.values()
        ),
        archive=lambda lines: warehouse.log_archive.append(
            app_logs.to_archive_records(lines)
        ),
        drain=drain,
    )


def start_change_capture(
    change_feed: DataFrame,
    warehouse: Warehouse,
    *,
    database: str = changes.SHOP_DATABASE,
    drain: bool = False
) -> StreamingQuery:
    """Publish new orders, new order lines and user profiles to their topics, one message per changed row."""
    return start_job(
        CHANGE_CAPTURE,
        changes.validate_entries(changes.parse_entries(change_feed, database)),
        warehouse,
        *(
            _make_topic_sink(warehouse, topic, changes.captured_messages)
            for topic in CHANGE_TOPICS.values()
        ),
        drain=drain,
    )


def start_event_topic(
    event_logs: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Publish already routed events to the event topic without filtering or modifying them."""
    messages = encode_messages(event_logs, "event_logs").withColumn(
        "arrival_date", arrival_date()
    )
    return start_job(
        "event_topic",
        messages,
        warehouse,
        warehouse.topic(app_logs.EVENT).append,
        drain=drain,
    )


def read_routed_stream(warehouse: Warehouse, source: str) -> DataFrame:
    """Read and decode one of the five routed streams from the topic written by the ingestion jobs."""
    return decode_messages(warehouse.topic(TOPICS[source]).stream(), source)
