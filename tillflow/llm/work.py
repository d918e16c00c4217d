"""Checkpoint intermediate results of corpus-scale jobs to shared storage and clean them up as early as possible."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillflow.session import new_work_dir, short_lived_work

MAX_BROADCAST_ROWS = 100_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(path)
    finally:
        if previous_setting != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint_to_parquet(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to Parquet so it survives executor loss, and clean up its upstream shuffle files.

    A multi-step job then only needs enough disk space for its largest step, rather than for all steps combined.
    """
    return _write_and_reload(df, new_work_dir(df.sparkSession))


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's checkpoints on exit. Yields a checkpoint function for results that must outlive the block."""
    output_dir = new_work_dir(spark)
    checkpoint_ids = count()
    with short_lived_work(spark):
        yield lambda df: _write_and_reload(df, f"{output_dir}/{next(checkpoint_ids)}")


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` and delete its intermediate checkpoints."""
    with scratch_space(spark) as checkpoint:
        return checkpoint(compute())


def broadcast_if_small(
    checkpointed_df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a narrow, checkpointed DataFrame of at most ``max_rows``; larger ones use a shuffle join."""
    return (
        broadcast(checkpointed_df)
        if checkpointed_df.count() <= max_rows
        else checkpointed_df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
