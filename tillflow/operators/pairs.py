"""Exact set overlap join that uses prefix filtering to avoid generating all owner pairs of hot elements."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillflow.operators.keyed import MAP_SIDE_LIMIT, skew_aware_join, top_n_per_key
from tillflow.session import materialize

# An element with more owners than this is treated as hot.
HOT_ELEMENT_THRESHOLD = 32
_OWNERS_PER_BLOCK = 1_000
_PAIR_KEYS = ["owner_a", "owner_b"]


def find_overlapping_pairs(
    members: DataFrame, min_overlap: Column, hot_threshold: int = HOT_ELEMENT_THRESHOLD
) -> DataFrame:
    """Return all owner pairs whose number of shared elements meets both owners' ``min_overlap``.

    ``members`` has distinct rows of ``owner`` and ``element``; ``min_overlap`` may reference the owner's ``size``.
    The result has ``owner_a`` < ``owner_b``, their ``size_a`` and ``size_b``, and the exact overlap ``shared``.

    If two owners share n elements, the least frequent of those is not among either's n - 1 most frequent
    (prefix filtering). Each owner's hottest elements are therefore deferred: they are excluded from candidate
    generation and only checked afterwards, for the pairs that co-occur in another element.
    """
    sizes = (
        members.groupBy("owner")
        .agg(count("*").alias("size"))
        .withColumn("needed", min_overlap)
    )
    eligible = skew_aware_join(
        members, sizes.filter(col("size") >= col("needed")), ["owner"]
    )
    frequencies = (
        eligible.groupBy("element")
        .agg(count("*").alias("crowd"))
        .filter(col("crowd") > 1)
    )
    shared = materialize(skew_aware_join(eligible, frequencies, ["element"]))

    hot_members = shared.filter(col("crowd") > hot_threshold)
    # Deferring fewer elements than allowed only adds candidates, so this limit never drops a valid pair.
    ranked = top_n_per_key(
        hot_members, ["owner"], [desc("crowd"), "element"], MAP_SIDE_LIMIT
    )
    deferred = ranked.filter(col("place") < col("needed")).select("owner", "element")
    candidates = materialize(
        _count_cooccurrences(
            skew_aware_join(shared, deferred, ["owner", "element"], "left_anti")
        )
    )

    return (
        candidates.join(
            _count_deferred_overlap(candidates, deferred, hot_members),
            _PAIR_KEYS,
            "left",
        )
        .withColumn("shared", col("met") + coalesce("count", lit(0)))
        .filter(col("shared") >= col("needed"))
        .select(*_PAIR_KEYS, "size_a", "size_b", "shared")
    )


def _count_cooccurrences(members: DataFrame) -> DataFrame:
    """Count shared elements per owner pair. Frequent elements are salted to spread the self-join across tasks."""
    num_blocks = ceil(col("crowd") / _OWNERS_PER_BLOCK)

    def build_join_side(suffix: str, block: Column) -> DataFrame:
        suffixed_cols = (
            col(name).alias(f"{name}_{suffix}") for name in ("owner", "size", "needed")
        )
        return members.select("element", block.alias("block"), *suffixed_cols)

    min_overlap = greatest("needed_a", "needed_b")
    return (
        build_join_side("a", pmod(xxhash64("owner"), num_blocks))
        .join(
            build_join_side("b", explode(sequence(lit(0), num_blocks - 1))),
            ["element", "block"],
        )
        .filter(
            (col("owner_a") < col("owner_b"))
            & (least("size_a", "size_b") >= min_overlap)
        )
        .groupBy(*_PAIR_KEYS, "size_a", "size_b", min_overlap.alias("needed"))
        .agg(count("*").alias("met"))
    )


def _count_deferred_overlap(
    candidates: DataFrame, deferred: DataFrame, hot_members: DataFrame
) -> DataFrame:
    """Count each candidate pair's shared elements that were skipped because either owner deferred them."""

    def find_matches(owner_col: str, other_col: str) -> DataFrame:
        probes = skew_aware_join(
            candidates.select(*_PAIR_KEYS),
            deferred.toDF(owner_col, "element"),
            [owner_col],
        )
        return skew_aware_join(
            probes,
            hot_members.withColumnRenamed("owner", other_col),
            [other_col, "element"],
            "left_semi",
        )

    return (
        find_matches("owner_a", "owner_b")
        .unionByName(find_matches("owner_b", "owner_a"))
        .distinct()
        .groupBy(*_PAIR_KEYS)
        .count()
    )
