"""Per-key top-N selection, deduplication and skew-aware joins."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

Order = Sequence[Column | str]

# Largest per-key limit that Spark also applies map-side, before the shuffle.
MAP_SIDE_LIMIT = 1_000


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "place",
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in ``rank_col``.

    With a limit of at most ``MAP_SIDE_LIMIT``, each task shuffles only a few rows, even for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version (last write wins)."""
    return first_per_key(df, keys, [desc(column) for column in version_cols])


def skew_aware_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that adaptive query execution (AQE) can optimize for skew.

    Spark splits a skewed partition only if both sides come directly from a shuffle and no downstream operator
    relies on the join's partitioning. A plain join to a side that was just grouped by the same key does not
    qualify. Null-safe equality hashes differently from a grouping, so both conditions hold here.
    Null keys match each other; filter them out of one side if they should not match.
    """
    aliases = {key: f"_right_{key}" for key in join_keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with a null-safe match in ``keys_df``, using all of its columns as join keys."""
    return skew_aware_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no null-safe match in ``keys_df``, using all of its columns as join keys."""
    return skew_aware_join(df, keys_df.distinct(), keys_df.columns, "left_anti")


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
