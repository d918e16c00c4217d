"""Shared query startup and micro-batch processing for all streaming jobs."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.records.rejects import REJECT_COLUMN, extract_reject_records
from tillflow.session import materialize, short_lived_work, run_concurrently
from tillflow.storage.warehouse import Warehouse

logger = logging.getLogger(__name__)

Sink = Callable[[DataFrame], None]

BATCH_INTERVAL = "5 seconds"

# Spark disables adaptive query execution for stateful streams, but the batch jobs in their sinks need it to handle
# skew. Columnar compression is disabled because batches are cached too briefly to justify the encoding cost.
_SINK_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
}


def start_job(
    name: str,
    stream: DataFrame,
    warehouse: Warehouse,
    *sinks: Sink,
    drain: bool,
    archive: Sink | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    output_mode: str = "append",
    numbered: bool = False,
) -> StreamingQuery:
    """Start a query that applies ``prepare`` to each micro-batch and writes non-empty results to ``sinks``.

    Sinks run concurrently and must not depend on each other. Rows with a non-null ``REJECT_COLUMN`` go to the job's
    quarantine table instead. ``archive`` receives both accepted and rejected rows.
    ``numbered`` adds a ``batch_id`` column, which is stable across batch retries.
    """
    is_reject = (
        col(REJECT_COLUMN).isNotNull()
        if REJECT_COLUMN in stream.columns
        else lit(False)
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if numbered:
            batch = batch.withColumn("batch_id", lit(batch_id).cast("long"))
        with _override_conf(spark, _SINK_CONF), short_lived_work(spark), _persisted(
            prepare(batch)
        ) as rows:
            accepted_count, rejected_count = rows.agg(
                count_if(~is_reject), count_if(is_reject)
            ).first()
            writes = [
                partial(sink, rows.filter(~is_reject).drop(REJECT_COLUMN))
                for sink in sinks
                if accepted_count
            ]
            if rejected_count:
                writes.append(
                    lambda: warehouse.quarantine(name).append(
                        materialize(extract_reject_records(rows))
                    )
                )
            if archive and (accepted_count or rejected_count):
                writes.append(partial(archive, rows))
            if writes:
                run_concurrently(spark, *writes)
        logger.info(
            "%s: batch %d done, %d rows taken, %d refused",
            name,
            batch_id,
            accepted_count,
            rejected_count,
        )

    trigger = {"availableNow": True} if drain else {"processingTime": BATCH_INTERVAL}
    return (
        stream.writeStream.queryName(f"{name} ({warehouse.root})")
        .option("checkpointLocation", warehouse.checkpoint(name))
        .outputMode(output_mode)
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )


@contextmanager
def _override_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def _persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` in serialized form for the duration of the context.

    Block-level compression (``spark.rdd.compress``, enabled by default in PySpark) is fast and works well on text.
    """
    try:
        yield rows.persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        rows.unpersist()
