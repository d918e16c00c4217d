"""Publish captured changes as keyless records across partitions, and rebuild the rows from those records alone.

The outbox stores records exactly as a broker receives them. Results do not depend on partitioning or delivery order,
since each record includes its feed position and arrival time.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, count, from_json, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from tillflow.operators.keyed import latest_per_key, union_by_name
from tillflow.records import changes
from tillflow.records.messages import NO_KEY, WRITE_ORDER
from tillflow.records.rejects import with_reject_record
from tillflow.sources import kafka
from tillflow.storage.scopes import KeyScope
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.ingest import CHANGE_TOPICS
from tillflow.streaming.runner import start_job

NUM_PARTITIONS = 4


def start_relay_publisher(
    change_feed: DataFrame,
    warehouse: Warehouse,
    *,
    database: str = changes.SHOP_DATABASE,
    partitions: int = NUM_PARTITIONS,
    drain: bool = False,
) -> StreamingQuery:
    """Publish each captured row to its topic's outbox, hashed by record ID into one of ``partitions`` partitions."""

    def publish(topic: str, entries: DataFrame) -> None:
        records = kafka.messages_to_records(
            changes.captured_messages(entries).filter(col("topic") == topic)
        )
        record_id = array_join(col("headers.value").cast("array<string>"), ":")
        partition = pmod(F.hash(record_id), lit(partitions))
        warehouse.outbox(topic).append(
            records.withColumns({"record_id": record_id, "partition": partition})
        )

    stream = changes.validate_entries(changes.parse_entries(change_feed, database))
    sinks = (partial(publish, topic) for topic in CHANGE_TOPICS.values())
    return start_job("relay_publisher", stream, warehouse, *sinks, drain=drain)


def _read_validated_topic(warehouse: Warehouse, topic: str) -> DataFrame:
    broker_column_types = {
        "offset": "long",
        "partition": "int",
        "timestamp": "timestamp",
    }
    null_columns = {
        name: lit(None).cast(data_type)
        for name, data_type in broker_column_types.items()
    }
    messages = kafka.records_to_messages(
        warehouse.outbox(topic).stream().withColumns(null_columns)
    )
    rows = messages.withColumns(
        {"topic": lit(topic), "fields": from_json("value", "MAP<STRING, STRING>")}
    )
    keyed_rows = rows.withColumn("row_id", col("fields")["id"])
    return with_reject_record(
        keyed_rows, topic, {NO_KEY: col("row_id").isNull()}, col("value")
    ).drop("value")


def start_relay_consumer(
    warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Upsert the latest version of each row in the outbox with its version count, ignoring duplicate deliveries."""
    table = warehouse.relayed_rows

    def upsert_latest_rows(messages: DataFrame) -> None:
        warehouse.relayed_messages.append(messages)
        key_scope = KeyScope(messages.select(*table.key))
        counts = (
            warehouse.relayed_messages.within(key_scope)
            .groupBy(*table.key)
            .agg(count("*").alias("versions"))
        )
        latest = latest_per_key(
            messages.unionByName(table.history(key_scope).drop("versions")),
            table.key,
            WRITE_ORDER,
        )
        table.upsert(latest.join(counts, list(table.key)))

    stream = union_by_name(
        *(_read_validated_topic(warehouse, topic) for topic in CHANGE_TOPICS.values())
    )
    return start_job(
        "relay_consumer", stream, warehouse, upsert_latest_rows, drain=drain
    )
