"""Test how a streaming job caches a micro-batch while its sinks process it."""

from tests.rows import make_event, write_inputs
from tillflow.sources.files import read_file_stream
from tillflow.streaming.runner import start_job


def test_cached_batch_is_compressed(spark, warehouse, tmp_path):
    def get_cached_bytes() -> dict[int, int]:
        return {
            rdd.id(): rdd.memSize() + rdd.diskSize()
            for rdd in spark.sparkContext._jsc.sc().getRDDStorageInfo()
        }

    def record_batch(batch) -> None:
        batch_stats.append(
            (
                batch.count(),
                sum(
                    size
                    for rdd_id, size in get_cached_bytes().items()
                    if rdd_id not in baseline
                ),
            )
        )

    events = [
        make_event(seq, "d", seq, "coupon", ch=f"{seq:0200}") for seq in range(5_000)
    ]
    stream = read_file_stream(
        spark, write_inputs(tmp_path, event_logs=events), "event_logs"
    )
    baseline, batch_stats = get_cached_bytes(), []
    start_job("job", stream, warehouse, record_batch, drain=True).awaitTermination()
    ((row_count, size),) = batch_stats
    assert row_count == 5_000 and 0 < size < 100 * row_count
