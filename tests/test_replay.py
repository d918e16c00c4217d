"""Test that each replayed load arrives as one micro-batch that can be read in parallel."""

from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    input_file_name,
    lit,
    sort_array,
    spark_partition_id,
)

from tillflow.sources.replay import HistoryReplay
from tillflow.streaming.runner import start_job


def test_large_load_is_one_batch_with_multiple_partitions(spark, warehouse):
    replay = HistoryReplay(lit(0), spark.range(0, 300_000, 1, 1))
    batches = []

    def record_batch(batch) -> None:
        batches.append(
            [
                count
                for _, count in batch.groupBy(spark_partition_id()).count().collect()
            ]
        )

    replay.run(
        lambda: start_job(
            "job", *replay.streams(spark), warehouse, record_batch, drain=True
        )
    )
    (partition_sizes,) = batches
    assert sum(partition_sizes) == 300_000 and len(partition_sizes) > 1


def test_history_is_split_into_loads_without_shuffle(spark, warehouse):
    history = spark.range(0, 40, 1, 4).withColumn("task", spark_partition_id())
    replay = HistoryReplay(col("id") % 2, history)
    batches = []
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"

    def record_batch(batch) -> None:
        files = batch.groupBy("file").agg(
            collect_set("task"), sort_array(collect_list("id"))
        )
        batches.append(sorted((tasks, ids) for _, tasks, ids in files.collect()))

    stream = replay.streams(spark)[0].withColumn("file", input_file_name())
    replay.run(lambda: start_job("job", stream, warehouse, record_batch, drain=True))
    assert batches == [
        [
            ([task], list(range(10 * task + load, 10 * task + 10, 2)))
            for task in range(4)
        ]
        for load in (0, 1)
    ]
