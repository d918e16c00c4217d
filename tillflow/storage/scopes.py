"""Scopes restrict a read or write to a subset of a table, so that a small batch never shuffles a large table.

A scope prunes data in three steps. Partition pruning avoids listing other days' directories. A pushed-down range
filter lets Parquet skip row groups by their statistics. The rest is semi-joined with the batch's keys during the scan.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property, reduce
from itertools import accumulate
from operator import or_
from os.path import commonprefix
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    explode,
    left,
    length,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.functions.clock import DAY_MS, HOUR_MS, period_index
from tillflow.operators.keyed import semi_join

# None selects all day partitions.
DayPartitions = Collection[date] | None
# The lower and upper bound of a range.
ValueRange = tuple[Any, Any]

# Maximum number of range predicates per scan. Above this, the closest ranges are merged and their gaps are read too.
_MAX_RANGES = 24
_CLUSTER_DIGITS = 3
_MAX_CLUSTERS = 1_024


def collect_distinct_dates(df: DataFrame, date_col: Column | str) -> list[date]:
    """Collect the sorted, distinct non-null dates. The result grows with the date range, not the row count."""
    return sorted(
        day for (day,) in df.select(date_col).distinct().collect() if day is not None
    )


def _merge_ranges(
    ranges: Iterable[ValueRange], closeness: Callable[[ValueRange], int]
) -> list[ValueRange]:
    """Merge ``ranges`` into at most ``_MAX_RANGES`` sorted ranges, keeping the gaps with the lowest ``closeness``."""
    if not (ranges := sorted(ranges)):
        return []
    running_max = list(accumulate((end for _, end in ranges), max))
    gaps = [
        (end, start) for end, (start, _) in zip(running_max, ranges[1:]) if start > end
    ]
    widest_gaps = sorted(sorted(gaps, key=closeness)[: _MAX_RANGES - 1])
    bounds = [
        ranges[0][0],
        *(bound for gap in widest_gaps for bound in gap),
        running_max[-1],
    ]
    return list(zip(bounds[::2], bounds[1::2]))


def _in_any_range(column: Column, ranges: Iterable[ValueRange]) -> Column:
    return reduce(or_, (column.between(*bounds) for bounds in ranges), lit(False))


class TableScope(ABC):
    """A subset of a table: ``days`` selects the partitions and ``narrow`` filters their rows."""

    days: DayPartitions

    @abstractmethod
    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the rows in this scope."""


@dataclass(frozen=True)
class PartitionScope(TableScope):
    """Selects all rows in the given day partitions, or the whole table by default."""

    days: DayPartitions = None

    def narrow(self, df: DataFrame) -> DataFrame:
        return df


@dataclass(frozen=True)
class KeyScope(TableScope):
    """Selects the rows that match a row of ``keys`` on all of its columns.

    The range filter uses the first column, with one range per cluster of nearby values, so that an old id resent
    among new ones does not force a scan of everything in between. ``day`` names the table's partition column if
    ``keys`` includes it.
    """

    keys: DataFrame
    day: str | None = None

    @cached_property
    def _clusters(self) -> list[Row]:
        """The min and max of the leading key, bucketed by prefix hash; at most ``_MAX_CLUSTERS`` rows."""
        leading_key = col(self.keys.columns[0])
        days = collect_set(self.day) if self.day else lit(None)
        key_str = leading_key.cast("string")
        cluster_id = pmod(
            xxhash64(left(key_str, length(key_str) - _CLUSTER_DIGITS)),
            lit(_MAX_CLUSTERS),
        )
        agg_exprs = (
            F.min(leading_key).alias("low"),
            F.max(leading_key).alias("high"),
            days.alias("days"),
        )
        return self.keys.groupBy(cluster_id).agg(*agg_exprs).collect()

    @cached_property
    def _in_range(self) -> Column:
        def common_prefix_len(gap: ValueRange) -> int:
            return len(commonprefix([str(bound) for bound in gap]))

        leading_key = col(self.keys.columns[0])
        ranges = _merge_ranges(
            ((row.low, row.high) for row in self._clusters if row.low is not None),
            common_prefix_len,
        )
        return _in_any_range(leading_key, ranges) | leading_key.isNull()

    @property
    def days(self) -> DayPartitions:
        return {day for row in self._clusters for day in row.days} if self.day else None

    def narrow(self, df: DataFrame) -> DataFrame:
        return semi_join(df.filter(self._in_range), self.keys)


@dataclass(frozen=True)
class TimeWindowScope(TableScope):
    """Selects the rows that match a ``batch`` row on ``keys`` and fall within a time window around its ``ts``.

    Time is bucketed into periods. The window runs from ``back`` periods before the batch row's period to ``ahead``
    periods after it. ``at_ms`` is the timestamp of the rows being filtered; their table must be partitioned by its date.
    """

    batch: DataFrame
    keys: Sequence[str]
    period_ms: int
    back: int = 0
    ahead: int = 0
    at_ms: Column | str = "ts"

    @cached_property
    def _spans(self) -> list[ValueRange]:
        """Sorted, disjoint millisecond ranges that cover the window of every batch row."""
        period = period_index(col("ts"), self.period_ms)
        start = (F.min(period) - self.back) * self.period_ms
        end = (F.max(period) + self.ahead + 1) * self.period_ms
        hourly_bounds = (
            self.batch.groupBy(period_index(col("ts"), HOUR_MS))
            .agg(start, end)
            .collect()
        )
        merged_ranges = _merge_ranges(
            (row[1:] for row in hourly_bounds), lambda gap: gap[0] - gap[1]
        )
        return [
            (start_ms, exclusive_end_ms - 1)
            for start_ms, exclusive_end_ms in merged_ranges
        ]

    @property
    def days(self) -> set[date]:
        return {
            date(1970, 1, 1) + timedelta(epoch_day)
            for start_ms, end_ms in self._spans
            for epoch_day in range(start_ms // DAY_MS, end_ms // DAY_MS + 1)
        }

    def narrow(self, df: DataFrame) -> DataFrame:
        timestamp_ms = col(self.at_ms) if isinstance(self.at_ms, str) else self.at_ms
        in_range_df = df.filter(_in_any_range(timestamp_ms, self._spans))
        period = period_index(col("ts"), self.period_ms)
        window_periods = explode(
            sequence(period - self.back, period + self.ahead)
        ).alias("_period")
        bucketed_df = in_range_df.withColumn(
            "_period", period_index(timestamp_ms, self.period_ms)
        )
        return semi_join(
            bucketed_df, self.batch.select(*self.keys, window_periods)
        ).drop("_period")
