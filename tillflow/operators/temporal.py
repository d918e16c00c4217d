"""Temporal joins that avoid a per-key Cartesian product.

The joins take a ``history`` with the key column, an integer timestamp ``at`` and an orderable, non-null
``value``; a null key matches nothing. Most keys have a short history, which is joined to their rows as one
array. The few hot keys use an ordered scan instead: their distinct timestamps are scanned in short time buckets,
and the results are joined back.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from tillflow.functions.clock import period_index
from tillflow.operators.keyed import skew_aware_join, union_by_name
from tillflow.operators.ordered import max_before, min_after, with_running_aggregates
from tillflow.session import materialize

# A key with more history entries than this is treated as a hot key.
MAX_LIST_SIZE = 100


def as_of_join(
    df: DataFrame,
    history: DataFrame,
    key: str,
    ts: Column,
    slice_length: int,
    list_limit: int = MAX_LIST_SIZE,
) -> DataFrame:
    """As-of join: add the key's last history entry at or before each row, and its first entry after it.

    They are added as ``previous`` and ``following``, structs of ``at`` and ``value``; timestamp ties are
    broken by value. For a hot key, a task sorts a time range of at most ``slice_length``.
    """
    array_lookups = {
        "previous": array_max(
            F.filter("_entries", lambda entry: entry["at"] <= col("_at"))
        ),
        "following": array_min(
            F.filter("_entries", lambda entry: entry["at"] > col("_at"))
        ),
    }

    def scan_hot_keys(probes: DataFrame, entries: DataFrame) -> DataFrame:
        entry = when(col("value").isNotNull(), struct("at", "value"))
        timeline = (
            union_by_name(probes, entries)
            .groupBy(key, "at")
            .agg(F.min(entry).alias("first"), F.max(entry).alias("last"))
        )
        neighbours = {
            "earlier": max_before(col("last")),
            "following": min_after(col("first")),
        }
        scanned = with_running_aggregates(
            timeline, [key], ["at"], period_index(col("at"), slice_length), **neighbours
        )
        return scanned.select(
            key, "at", coalesce("last", "earlier").alias("previous"), "following"
        )

    return _lookup_history(
        df.withColumn("_at", ts), history, key, array_lookups, scan_hot_keys, list_limit
    ).drop("_at")


def range_join_max(
    df: DataFrame,
    history: DataFrame,
    key: str,
    ts: Column,
    back: int,
    ahead: int,
    list_limit: int = MAX_LIST_SIZE,
) -> DataFrame:
    """Range join: add ``best``, the key's maximum history value from ``ts - back`` to ``ts + ahead``.

    For a hot key, time is split into blocks as long as the range, so a range is the end of one block plus
    the start of the next. One running maximum in each direction covers all ranges that start in a block.
    """
    length = back + ahead
    in_range = F.filter(
        "_entries", lambda entry: (entry["at"] - col("_at")).between(0, length)
    )

    def running_max(blocks_ahead: int, sort_order: Column) -> Column:
        window = (
            Window.partitionBy(key, "block")
            .orderBy(sort_order, "asks")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.max(when(col("blocks_on") == blocks_ahead, col("value"))).over(window)

    def scan_hot_keys(probes: DataFrame, entries: DataFrame) -> DataFrame:
        timeline = (
            union_by_name(probes, entries)
            .groupBy(key, "at", col("value").isNull().alias("asks"))
            .agg(F.max("value").alias("value"))
            .withColumn(
                "blocks_on", explode(when(col("asks"), lit([0])).otherwise(lit([0, 1])))
            )
            .withColumn("block", period_index(col("at"), length) - col("blocks_on"))
            .withColumn("offset", pmod("at", lit(length)))
        )
        range_max = greatest(
            running_max(0, desc("offset")), running_max(1, asc("offset"))
        )
        return (
            timeline.withColumn("best", range_max)
            .filter("asks")
            .select(key, "at", "best")
        )

    array_lookups = {"best": array_max(in_range["value"])}
    return _lookup_history(
        df.withColumn("_at", ts - back),
        history,
        key,
        array_lookups,
        scan_hot_keys,
        list_limit,
    ).drop("_at")


def _lookup_history(
    df: DataFrame,
    history: DataFrame,
    key: str,
    array_lookups: Mapping[str, Column],
    scan_hot_keys: Callable[[DataFrame, DataFrame], DataFrame],
    list_limit: int,
) -> DataFrame:
    """Look up each row's history at ``_at``, using its key's ``_entries`` array or, for hot keys, ``scan_hot_keys``."""
    history = history.filter(col(key).isNotNull())
    hot_keys = materialize(
        history.groupBy(key).count().filter(col("count") > list_limit).select(key)
    )

    def lookup_in_arrays(probes: DataFrame, entries: DataFrame) -> DataFrame:
        arrays = entries.groupBy(key).agg(
            collect_list(struct("at", "value")).alias("_entries")
        )
        return (
            skew_aware_join(probes, arrays, [key], "left")
            .withColumns(dict(array_lookups))
            .drop("_entries")
        )

    if hot_keys.isEmpty():
        return lookup_in_arrays(df, history)

    df = materialize(df)
    cold_rows, cold_history = (
        skew_aware_join(side, hot_keys, [key], "left_anti") for side in (df, history)
    )
    hot_rows, hot_history = (
        skew_aware_join(side, hot_keys, [key], "left_semi") for side in (df, history)
    )
    matches = scan_hot_keys(hot_rows.select(key, col("_at").alias("at")), hot_history)
    hot_result = skew_aware_join(
        hot_rows, matches.withColumnRenamed("at", "_at"), [key, "_at"], "left"
    )
    return lookup_in_arrays(cold_rows, cold_history).unionByName(hot_result)


def range_anti_join(
    df: DataFrame, history: DataFrame, key: str, ts: Column, tolerance: int
) -> DataFrame:
    """Range anti join: return rows whose key has no history entry (``key``, ``at``) within ``tolerance`` of ``ts``.

    The entries of a block twice as long as the tolerance cover one contiguous interval, so only each
    block's first and last entry are kept, and a row is compared with at most three intervals.
    """
    length = 2 * tolerance
    blocks_covered = sequence(
        period_index(col("_from"), length), period_index(col("_to"), length)
    )
    intervals = (
        history.groupBy(col(key).alias("_key"), period_index(col("at"), length))
        .agg(
            (F.min("at") - tolerance).alias("_from"),
            (F.max("at") + tolerance).alias("_to"),
        )
        .select("_key", "_from", "_to", explode(blocks_covered).alias("_block"))
    )
    equi_conditions = [
        col(key) == col("_key"),
        period_index(ts, length) == col("_block"),
    ]
    return df.join(
        intervals, [*equi_conditions, ts.between(col("_from"), col("_to"))], "left_anti"
    )


def with_session_start(intervals: DataFrame, key: str, gap: int = 0) -> DataFrame:
    """Sessionize each key's intervals (``start_ms``, ``end_ms``) and add the session's start as ``chain_start``.

    Intervals at most ``gap`` apart belong to the same session.
    One task sorts all intervals of a key, so callers first reduce them to one per time block.
    """
    window = Window.partitionBy(key).orderBy("start_ms")
    max_previous_end = F.max("end_ms").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = coalesce(col("start_ms") > max_previous_end + gap, lit(True))
    marked = intervals.withColumn(
        "chain_start", when(is_session_start, col("start_ms"))
    )
    return marked.withColumn("chain_start", F.max("chain_start").over(window))
