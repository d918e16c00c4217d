"""Running aggregates, row numbers and ranks over groups too large for one task.

A plain window sorts a whole group in one task. Here each group is split into buckets that follow its sort order.
Every bucket is scanned independently, and only one partial aggregate per bucket passes through the group's window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_first,
    coalesce,
    col,
    count,
    desc,
    lit,
    spark_partition_id,
)

from tillflow.operators.keyed import (
    MAP_SIDE_LIMIT,
    Order,
    skew_aware_join,
    top_n_per_key,
)
from tillflow.session import materialize


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate over each row's preceding or following rows. It must be able to merge its own partial results."""

    value: Column
    aggregate: Callable[[str], Column]
    looks_ahead: bool = False
    when_empty: int | None = None

    def over(
        self,
        column: str,
        keys: Sequence[str],
        order: Sequence[str],
        order_prefix: Order = (),
    ) -> Column:
        direction = desc if self.looks_ahead else asc
        window = Window.partitionBy(*keys).orderBy(
            *order_prefix, *map(direction, order)
        )
        running_value = self.aggregate(column).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce(running_value, lit(self.when_empty))


def sum_before(value: Column) -> RunningAggregate:
    """Build a running sum of an integer ``value`` over the preceding rows, 0 for the first row."""
    return RunningAggregate(value.cast("long"), F.sum, when_empty=0)


def max_before(value: Column) -> RunningAggregate:
    """Build a running maximum of ``value`` over the preceding rows, ignoring nulls."""
    return RunningAggregate(value, F.max)


def min_after(value: Column) -> RunningAggregate:
    """Build a running minimum of ``value`` over the following rows, ignoring nulls."""
    return RunningAggregate(value, F.min, looks_ahead=True)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    bucket_expr: Column,
    **columns: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key, with rows sorted in ascending ``order``.

    ``bucket_expr`` must be non-decreasing in that order. It bounds both the rows per task (one bucket) and
    the partial aggregates per key (one per bucket); use the minute of a timestamp, or ``with_range_bucket``.
    """
    bucket_keys = [*keys, "_slice"]
    bucketed = rows.withColumns(
        {"_slice": bucket_expr} | {name: agg.value for name, agg in columns.items()}
    )
    partials = bucketed.groupBy(*bucket_keys).agg(
        *(agg.aggregate(name).alias(name) for name, agg in columns.items())
    )
    seeds = partials.withColumns(
        {name: agg.over(name, keys, ["_slice"]) for name, agg in columns.items()}
    )

    seeded = bucketed.withColumn("_is_row", lit(True)).unionByName(
        seeds, allowMissingColumns=True
    )
    seed_first = [asc_nulls_first("_is_row")]
    result = seeded.withColumns(
        {
            name: agg.over(name, bucket_keys, order, seed_first)
            for name, agg in columns.items()
        }
    )
    return result.filter("_is_row").drop("_slice", "_is_row")


def with_range_bucket(rows: DataFrame, order: Order) -> DataFrame:
    """Add ``_range``, the ID of evenly sized range partitions. Bounds are sampled, so the result is materialized."""
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str = "place",
) -> DataFrame:
    """Add a 1-based row number per key in ascending ``order``, which must have no ties."""
    bucketed = with_range_bucket(rows, [*keys, *order])
    counted = with_running_aggregates(
        bucketed, keys, order, col("_range"), **{output_col: sum_before(lit(1))}
    )
    return counted.withColumn(output_col, col(output_col) + 1).drop("_range")


def first_n_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their row number in ``place``. Supports limits of any size."""
    if limit <= MAP_SIDE_LIMIT:
        return top_n_per_key(rows, keys, order, limit)
    return with_row_number(rows, keys, order).filter(col("place") <= limit)


def with_descending_rank(rows: DataFrame, value_col: str, rank_col: str) -> DataFrame:
    """Add a rank equal to 1 plus the number of rows with a greater ``value_col``, so ties share a rank."""
    rows = materialize(rows)
    value_counts = (
        rows.groupBy(value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_level", -col(value_col))
    )
    bucketed = with_range_bucket(value_counts, ["_level"])
    counted = with_running_aggregates(
        bucketed, [], ["_level"], col("_range"), _greater=sum_before(col("_rows"))
    )
    return skew_aware_join(
        rows,
        counted.select(value_col, (col("_greater") + 1).alias(rank_col)),
        [value_col],
    )
