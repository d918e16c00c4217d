"""Replay stored messages as streams, one load at a time."""

from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillflow.session import new_work_dir, with_isolated_conf
from tillflow.storage.folders import make_dirs, move_dir, list_dir

# One task reads each small Parquet file, so split loads into many. File size grows only to cap the file count.
_ROWS_PER_FILE = 65_536
_MAX_FULL_FILES = 100_000
# Each task keeps one writer open per load, so the history is written without a shuffle or sort.
_WRITE_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


class HistoryReplay:
    """Replay ``histories`` by integer ``load_col``. Each iteration lands the next load of all and yields its number.

    A job that drains the streams after each iteration processes exactly one micro-batch per load, whatever its size.
    """

    def __init__(self, load_col: Column, *histories: DataFrame):
        self._spark = histories[0].sparkSession
        self._schemas = {
            new_work_dir(self._spark): history.schema for history in histories
        }
        for work_dir, history in zip(self._schemas, histories):
            loads = with_isolated_conf(
                history.withColumn("load", load_col), _WRITE_CONF
            )
            rows_per_file = max(_ROWS_PER_FILE, history.count() // _MAX_FULL_FILES)
            loads.write.option("maxRecordsPerFile", rows_per_file).partitionBy(
                "load"
            ).parquet(f"{work_dir}/waiting")
            make_dirs(self._spark, f"{work_dir}/landed")

    def streams(self, spark: SparkSession) -> list[DataFrame]:
        """Return one streaming DataFrame per history."""
        return [
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", "true")
            .parquet(f"{work_dir}/landed")
            for work_dir, schema in self._schemas.items()
        ]

    def run(self, drain: Callable[[], StreamingQuery]) -> None:
        """Land each load in order, running the query started by ``drain`` to completion after each one."""
        for _ in self:
            drain().awaitTermination()

    def __iter__(self) -> Iterator[int]:
        pending = {
            work_dir: list_dir(self._spark, f"{work_dir}/waiting")
            for work_dir in self._schemas
        }
        partition_names = {
            name
            for entries in pending.values()
            for name in entries
            if name.startswith("load=")
        }
        for load in sorted(int(name.removeprefix("load=")) for name in partition_names):
            for work_dir in (
                work_dir
                for work_dir, entries in pending.items()
                if f"load={load}" in entries
            ):
                move_dir(
                    self._spark,
                    f"{work_dir}/waiting/load={load}",
                    f"{work_dir}/landed/{load}",
                )
            yield load
