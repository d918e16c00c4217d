"""File sources: ``<folder>/<name>.<format>`` is either a single file or a directory that receives new files.

The default format is Parquet; ``json`` (one message per line) and ``orc`` are also supported.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tillflow.sources.schemas import INPUT_SCHEMAS
from tillflow.storage.folders import exists


def read_input(
    spark: SparkSession, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Batch-read all files landed so far for one input."""
    return spark.read.load(
        f"{folder}/{name}.{file_format}", file_format, INPUT_SCHEMAS[name]
    )


def build_rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a file stream reader that caps micro-batch size, limiting how much of a backlog is cached or reprocessed.

    Unless ``files_per_batch`` is given, the cap is one full input partition per shuffle partition.
    """
    reader = spark.readStream.option("recursiveFileLookup", "true")
    if files_per_batch is not None:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    sql_conf = spark._jsparkSession.sessionState().conf()
    return reader.option(
        "maxBytesPerTrigger",
        sql_conf.filesMaxPartitionBytes() * sql_conf.numShufflePartitions(),
    )


def read_file_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one input as a stream, using ``build_rate_limited_reader`` to cap micro-batch size."""
    if not exists(spark, f"{folder}/{name}.{file_format}"):
        raise FileNotFoundError(f"{folder}/{name}.{file_format}")
    reader = build_rate_limited_reader(spark, files_per_batch)
    # The streaming file source rejects a path to a single file but accepts a glob that matches one.
    return reader.load(
        f"{folder}/{{{name}.{file_format}}}", file_format, INPUT_SCHEMAS[name]
    )
