"""Split an ordered corpus into contiguous shards of nearly equal size, using prefix sums over range partitions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    spark_partition_id,
    struct,
)

from tillflow.llm.documents import unique_column_name
from tillflow.llm.work import (
    checkpoint_to_parquet,
    checkpoint_result,
    get_shuffle_partitions,
)
from tillflow.session import short_lived_work

RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of ``text`` (0 for null) plus a fixed per-record overhead."""
    return coalesce(octet_length("text"), lit(0)).cast("long") + RECORD_OVERHEAD


def _partition_prefix_sums(docs: DataFrame, size: Column) -> DataFrame:
    """Return each ``row`` with its range partition ``part`` and the preceding ``bytes`` and ``rows`` in it."""
    sized_df = docs.select(
        struct("*").alias("row"),
        "doc_id",
        greatest(size.cast("long"), lit(1)).alias("size"),
        monotonically_increasing_id().alias("serial"),
    )
    # Checkpointed serial numbers are stable across retries and let range partitioning split heavily skewed ids.
    sort_keys = [asc_nulls_last("doc_id"), "size", "serial"]
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    partitioned_df = (
        checkpoint_to_parquet(sized_df)
        .repartitionByRange(num_partitions, *sort_keys)
        .withColumn("part", spark_partition_id())
    )
    running_window = (
        Window.partitionBy("part")
        .orderBy(*sort_keys)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return partitioned_df.repartitionById(num_partitions, "part").select(
        "row",
        "size",
        "part",
        (F.sum("size").over(running_window) - col("size")).alias("bytes"),
        (count("*").over(running_window) - 1).alias("rows"),
    )


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add each row's zero-based ``shard`` and consecutive ``slot`` within that shard, both in ``doc_id`` order.

    Per-partition totals convert the running sums within range partitions into global byte offsets. Each shard covers
    an equal byte range and gets the rows whose midpoints fall in it, so no shard deviates from the target size by more
    than the largest row. ``size`` defaults to ``record_size``; sizes that are null or below 1 count as one byte.

    Null ids sort last, and rows with equal ids are ordered by size. Duplicate rows each get a slot. A very long text
    is never split, so adjacent shards may be empty. Empty shards also occur when there are fewer rows than shards.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    spark = docs.sparkSession
    prefix_sums_df = checkpoint_result(
        spark,
        lambda: _partition_prefix_sums(docs, record_size() if size is None else size),
    )

    offsets, total_bytes, total_rows = [], 0, 0
    for partition_id, partition_bytes, partition_rows in sorted(
        prefix_sums_df.groupBy("part").agg(F.sum("size"), count("*")).collect()
    ):
        offsets.append((partition_id, total_bytes, total_rows))
        total_bytes = total_bytes + partition_bytes
        total_rows = total_rows + partition_rows
    # Both broadcasts are bounded by configuration: one row per partition here and one per shard below.
    offsets_df = broadcast(
        spark.createDataFrame(
            offsets, "part INT, bytes_before BIGINT, rows_before BIGINT"
        )
    )
    doubled_midpoint = "CAST(2 * (bytes_before + bytes) + size AS DECIMAL(20))"
    sharded_df = prefix_sums_df.join(offsets_df, "part").select(
        "row",
        expr(f"{doubled_midpoint} * {num_shards} DIV {2 * max(total_bytes, 1)}")
        .cast("int")
        .alias("shard"),
        (col("rows_before") + col("rows")).alias("position"),
    )
    shard_starts_df = broadcast(
        sharded_df.groupBy("shard").agg(F.min("position").alias("first"))
    )
    temp_col = unique_column_name(docs, "placed")
    assignment = struct("shard", (col("position") - col("first")).alias("slot")).alias(
        temp_col
    )
    unpacked_df = sharded_df.join(shard_starts_df, "shard").select("row.*", assignment)
    return unpacked_df.withColumns(
        {field: col(temp_col)[field] for field in ("shard", "slot")}
    ).drop(temp_col)


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new directory partitioned by shard. Within a shard, file name order follows ``slot``."""
    with short_lived_work(docs.sparkSession):
        assign_shards(docs, num_shards).orderBy("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(path)
