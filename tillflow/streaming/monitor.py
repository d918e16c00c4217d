"""Per-batch metrics for watermarked jobs: late rows dropped and state size."""

from collections.abc import Callable, Iterable
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, timestamp_millis, unix_millis
from pyspark.sql.streaming.listener import StreamingQueryProgress

from tillflow.functions.clock import DAY_MS, arrival_ms, period_index
from tillflow.operators.keyed import skew_aware_join
from tillflow.session import new_work_dir, short_lived_work
from tillflow.sources.replay import HistoryReplay

# Run exactly one micro-batch per load, and drop late rows using the watermark reached by all preceding loads.
_REPLAY_CONF = {
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
    "spark.sql.streaming.statefulOperator.allowMultiple": "false",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_COUNT_COLUMNS = (
    "batch_id",
    "input_rows",
    "dropped_late",
    "state_rows_held",
    "state_rows_released",
)
_REPORT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("watermark", pa.timestamp("us", "UTC")),
    ]
)


def _extract_batch_metrics(batch: StreamingQueryProgress) -> dict:
    watermark = batch.eventTime.get("watermark")
    operators = batch.stateOperators
    return {
        "batch_id": batch.batchId,
        "input_rows": batch.numInputRows,
        "dropped_late": sum(
            operator.numRowsDroppedByWatermark for operator in operators
        ),
        "state_rows_held": sum(operator.numRowsTotal for operator in operators),
        "state_rows_released": sum(operator.numRowsRemoved for operator in operators),
        "watermark": watermark and datetime.fromisoformat(watermark),
    }


def _filter_executed_batches(
    progress: Iterable[StreamingQueryProgress],
) -> list[StreamingQueryProgress]:
    return [batch for batch in progress if "addBatch" in batch.durationMs]


def build_batch_report(
    spark: SparkSession, progress: Iterable[StreamingQueryProgress]
) -> DataFrame:
    """Return one row of metrics per executed batch in a query's progress updates, such as ``recentProgress``."""
    return spark.createDataFrame(
        pa.Table.from_pylist(
            list(map(_extract_batch_metrics, _filter_executed_batches(progress))),
            _REPORT_SCHEMA,
        )
    )


def replay_with_metrics(
    history: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    output_mode: str,
    closed_at_ms: Column,
    span_ms: int = DAY_MS,
) -> DataFrame:
    """Replay stored messages through ``transform``, one batch per ``span_ms`` of arrival time, and report on each.

    The watermark advances only between batches, so a shorter span better approximates what the live job drops. Spark
    counts dropped rows after partial aggregation, which depends on partitioning. This function counts individual input
    rows instead: a row is dropped if its batch's watermark has reached its ``closed_at_ms``.
    """
    spark = history.sparkSession
    arrival_period = period_index(arrival_ms(), span_ms)
    replay_session = spark.newSession()
    for key, value in {
        **_REPLAY_CONF,
        _SHUFFLE_PARTITIONS_KEY: spark.conf.get(_SHUFFLE_PARTITIONS_KEY),
    }.items():
        replay_session.conf.set(key, value)

    load_ids, progress = [], {}
    with short_lived_work(spark):
        replay = HistoryReplay(arrival_period, history)
        writer = (
            transform(*replay.streams(replay_session))
            .writeStream.format("noop")
            .outputMode(output_mode)
        )
        query = writer.start(checkpointLocation=new_work_dir(spark))
        try:
            for batch_id, load_id in enumerate(replay):
                load_ids.append(load_id)
                while batch_id not in progress:
                    query.processAllAvailable()
                    progress |= {
                        batch.batchId: batch
                        for batch in _filter_executed_batches(query.recentProgress)
                    }
        finally:
            query.stop()

    batches = build_batch_report(spark, progress.values()).drop("dropped_late")
    batches = batches.withColumn(
        "load", lit(load_ids).cast("array<bigint>")[col("batch_id")]
    )
    rows_with_watermark = skew_aware_join(
        history.select(arrival_period.alias("load"), closed_at_ms.alias("closed_at")),
        batches,
        ["load"],
    )
    dropped_count = count_if(col("closed_at") <= unix_millis("watermark")).alias(
        "dropped_late"
    )
    return batches.join(
        rows_with_watermark.groupBy("load").agg(dropped_count), "load"
    ).select(
        *_COUNT_COLUMNS,
        "watermark",
        timestamp_millis(col("load") * span_ms).alias("arrivals_from")
    )
