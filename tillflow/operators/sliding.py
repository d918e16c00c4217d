"""Exact counts and distinct counts over sliding windows, without copying a row into each of its windows.

Time is split into blocks one window long. The windows that start in a block are its steps, and each covers
the end of that block and the start of the next. A row is thus assigned to two blocks, regardless of the slide:
in its own block it belongs to every step up to ``_until``, and in the previous block to every step from ``_since``.
Counts are represented as deltas at the steps where they change.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lead,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    when,
)

from tillflow.functions.clock import period_index
from tillflow.operators.keyed import skew_aware_join, union_by_name


@dataclass(frozen=True)
class SlidingWindows:
    """End-exclusive windows of ``length_ms`` on the column ``ts`` that start every ``slide_ms``."""

    length_ms: int
    slide_ms: int

    def __post_init__(self):
        if not 0 < self.slide_ms <= self.length_ms or self.length_ms % self.slide_ms:
            raise ValueError(
                "the window length must be a positive multiple of the slide"
            )

    @property
    def steps(self) -> int:
        """The number of windows that contain any given timestamp."""
        return self.length_ms // self.slide_ms

    def count_runs(
        self,
        df: DataFrame,
        key: str,
        distinct: dict[str, Column],
        counts: dict[str, Column] | None = None,
    ) -> DataFrame:
        """Return each key's runs of consecutive non-empty windows over which no measure changes.

        ``distinct`` counts distinct non-null values and ``counts`` counts rows matching a condition. A run
        has the end times of its first and last window (``first_end``, ``last_end``) and one column per measure.
        """
        measures = [*distinct, *(counts or {})]
        presence = self._distinct_presence(df, key, distinct)
        if counts:
            presence = union_by_name(presence, self._row_presence(df, key, counts))

        deltas = (
            presence.select(key, "_block", *measures, inline(self._edges()))
            .filter(col("_step") < self.steps)
            .groupBy(key, "_block", "_step")
            .agg(
                *(
                    F.sum(col("_sign") * coalesce(name, lit(0))).alias(name)
                    for name in measures
                )
            )
        )
        step_window = Window.partitionBy(key, "_block").orderBy("_step")
        runs = deltas.select(
            key,
            self._end_of(col("_step")).alias("first_end"),
            self._end_of(lead("_step", default=self.steps).over(step_window) - 1).alias(
                "last_end"
            ),
            *(F.sum(name).over(step_window).alias(name) for name in measures),
        )
        return runs.filter(sum(col(name) for name in measures) > 0)

    def each_window(self, runs: DataFrame) -> DataFrame:
        """Explode each run into one row per window, with its ``window_end``."""
        window_ends = explode(sequence("first_end", "last_end", lit(self.slide_ms)))
        return runs.withColumn("window_end", window_ends).drop("first_end", "last_end")

    def rows_within(self, df: DataFrame, key: str, windows: DataFrame) -> DataFrame:
        """Join rows to the ``windows`` (``key``, ``window_end``) that contain them."""
        start = col("window_end") - self.length_ms
        blocks = sequence(
            period_index(start, self.length_ms),
            period_index(col("window_end") - 1, self.length_ms),
        )
        bucketed = df.withColumn("_block", period_index(col("ts"), self.length_ms))
        joined = skew_aware_join(
            bucketed, windows.withColumn("_block", explode(blocks)), [key, "_block"]
        )
        return joined.filter(
            (col("ts") >= start) & (col("ts") < col("window_end"))
        ).drop("_block")

    def with_first_window(self, df: DataFrame, key: str, runs: DataFrame) -> DataFrame:
        """Return each row covered by ``runs`` once, with the ``window_end`` of its earliest matching window."""
        first, last = (
            period_index(col(end), self.slide_ms) for end in ("first_end", "last_end")
        )
        slides = (
            runs.withColumn("_slide", explode(sequence(first - self.steps, last - 1)))
            .groupBy(key, "_slide")
            .agg(
                F.min(greatest("first_end", (col("_slide") + 1) * self.slide_ms)).alias(
                    "window_end"
                )
            )
        )
        bucketed = df.withColumn("_slide", period_index(col("ts"), self.slide_ms))
        return skew_aware_join(bucketed, slides, [key, "_slide"]).drop("_slide")

    def _placements(self) -> Column:
        """Return a row's two block assignments, each with the range of steps that contain the row."""
        block = period_index(col("ts"), self.length_ms)
        step = period_index(pmod("ts", lit(self.length_ms)), self.slide_ms).cast("int")

        def assign_block(block_index: Column, until: Column, since: Column) -> Column:
            return struct(
                block_index.alias("_block"),
                until.alias("_until"),
                since.alias("_since"),
            )

        return array(
            assign_block(block, step, lit(self.steps)),
            assign_block(block - 1, lit(-1), step + 1),
        )

    def _distinct_presence(
        self, df: DataFrame, key: str, distinct: dict[str, Column]
    ) -> DataFrame:
        """Deduplicate values per key and block; only the maximum ``_until`` and minimum ``_since`` affect the count."""
        values = df.select(
            key, "ts", posexplode(array(*distinct.values())).alias("_measure", "_value")
        )
        return (
            values.filter(col("_value").isNotNull())
            .select(key, "_measure", "_value", inline(self._placements()))
            .groupBy(key, "_block", "_measure", "_value")
            .agg(F.max("_until").alias("_until"), F.min("_since").alias("_since"))
            .withColumns(
                {
                    name: (col("_measure") == index).cast("long")
                    for index, name in enumerate(distinct)
                }
            )
            .drop("_measure", "_value")
        )

    def _row_presence(
        self, df: DataFrame, key: str, counts: dict[str, Column]
    ) -> DataFrame:
        indicators = (
            condition.cast("long").alias(name) for name, condition in counts.items()
        )
        return df.select(key, *indicators, inline(self._placements()))

    def _edges(self) -> Column:
        """Return +1/-1 deltas where a row or value enters or leaves a block's windows; unused ones have a null step."""
        until, since = col("_until"), col("_since")
        at_start, has_gap = until >= 0, since > until + 1

        def make_delta(condition: Column, step: Column, sign: int) -> Column:
            return struct(
                when(condition, step).alias("_step"), lit(sign).alias("_sign")
            )

        return array(
            make_delta(at_start, lit(0), 1),
            make_delta(at_start & has_gap, until + 1, -1),
            make_delta(has_gap, since, 1),
        )

    def _end_of(self, step: Column) -> Column:
        return (col("_block") + 1) * self.length_ms + step.cast("long") * self.slide_ms
