"""Kafka sources and sinks. Requires Spark's ``spark-sql-kafka-0-10`` package.

A broker orders records only within a partition and assigns its own timestamps. Published records therefore carry
their feed position and arrival time in headers, which readers prefer over the broker's metadata.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    lit,
    shiftleft,
    struct,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.records.messages import decode_messages, with_position
from tillflow.sources.schemas import MESSAGE_BODY_SCHEMAS

# Micro-batch size limit, in records per shuffle partition.
RECORDS_PER_PARTITION = 500_000
_PARTITION_BITS = 16


def records_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages (``seq``, ``pos``, ``arrival_ts``, ``value``).

    Records from external producers lack the headers and are ordered by offset, so those producers must use the same
    key for all messages with the same ID.
    """

    def get_header(name: str) -> Column:
        if "headers" not in records.columns:
            return lit(None).cast("long")
        matching_headers = F.filter("headers", lambda header: header["key"] == name)
        return get(matching_headers, 0)["value"].cast("string").try_cast("long")

    return records.select(
        coalesce(
            get_header("seq"), shiftleft("offset", _PARTITION_BITS) + col("partition")
        ).alias("seq"),
        coalesce(get_header("pos").try_cast("int"), lit(0)).alias("pos"),
        coalesce(timestamp_micros(get_header("arrival_us")), "timestamp").alias(
            "arrival_ts"
        ),
        col("value").cast("string"),
    )


def records_to_input(records: DataFrame, name: str) -> DataFrame:
    """Convert Kafka records to the schema of the input ``name``."""
    messages = records_to_messages(records)
    return (
        decode_messages(messages, name)
        if name in MESSAGE_BODY_SCHEMAS
        else messages.drop("pos")
    )


def read_kafka_stream(
    spark: SparkSession,
    servers: str,
    topic: str,
    name: str,
    starting_offsets: str = "latest",
) -> DataFrame:
    """Stream a topic as the input ``name``. ``starting_offsets`` applies only if the job has no checkpoint."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": RECORDS_PER_PARTITION
        * int(spark.conf.get("spark.sql.shuffle.partitions")),
    }
    return records_to_input(
        spark.readStream.format("kafka").options(**options).load(), name
    )


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Keys are null, so even a hot device or ID spreads across all partitions."""
    header_values = {
        "seq": col("seq"),
        "pos": col("pos"),
        "arrival_us": unix_micros("arrival_ts"),
    }
    headers = (
        struct(
            lit(name).alias("key"), value.cast("string").cast("binary").alias("value")
        )
        for name, value in header_values.items()
    )
    return with_position(messages).select(
        lit(None).cast("binary").alias("key"),
        col("value").cast("binary"),
        array(*headers).alias("headers"),
    )


def start_publishing(
    messages: DataFrame, servers: str, topic: str, checkpoint_dir: str
) -> StreamingQuery:
    """Publish a stream of routed messages to a topic for external consumers, with at-least-once delivery."""
    options = {
        "kafka.bootstrap.servers": servers,
        "topic": topic,
        "checkpointLocation": checkpoint_dir,
    }
    return (
        messages_to_records(messages)
        .writeStream.format("kafka")
        .options(**options)
        .start()
    )
