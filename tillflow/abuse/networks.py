"""Graph analysis of coupon abuse, where devices are linked by shared accounts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    countDistinct,
    create_map,
    explode,
    greatest,
    lit,
    when,
)

from tillflow.abuse.rule import is_claim
from tillflow.operators.graph import k_core, seed_distances, with_component
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.pairs import find_overlapping_pairs
from tillflow.session import materialize


def _build_device_account_edges(logs: DataFrame) -> DataFrame:
    """Return distinct edges from device (``owner``) to account (``element``), including null accounts."""
    return logs.select(
        col("mid").alias("owner"), col("uid").alias("element")
    ).distinct()


def find_fraud_rings(activity: DataFrame) -> DataFrame:
    """Return each device's ring (connected component) and its size, using the smallest device ID as the ring ID."""
    edges = materialize(
        with_component(materialize(_build_device_account_edges(activity)))
    )
    ring_stats = edges.groupBy("component").agg(
        F.min("owner").alias("ring_id"),
        countDistinct("owner").alias("ring_devices"),
        countDistinct("element").alias("ring_accounts"),
    )
    devices = edges.select(col("owner").alias("mid"), "component").distinct()
    return skew_aware_join(devices, ring_stats, ["component"]).drop("component")


def compute_distance_to_abuse(activity: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute the number of shared-account hops from each device to the nearest confirmed abusive device."""
    abusive_devices = verdicts.filter("is_abuse").select(col("mid").alias("owner"))
    distances = seed_distances(
        _build_device_account_edges(activity).dropna(), abusive_devices
    )
    return distances.select(
        col("owner").alias("mid"), "hops", col("nearest").alias("nearest_mid")
    )


def find_dense_claim_subgraph(
    events: DataFrame, min_accounts: int = 3, min_devices: int = 2
) -> DataFrame:
    """Find the claim graph's k-core, with minimum degree ``min_accounts`` per device, ``min_devices`` per account."""
    edges = _build_device_account_edges(events.filter(is_claim())).dropna()
    core = k_core(edges, {"owner": min_accounts, "element": min_devices})
    endpoints = create_map(lit("device"), "owner", lit("account"), "element")
    members = core.select(explode(endpoints).alias("kind", "member_id"))
    return members.groupBy("kind", "member_id").agg(count("*").alias("links"))


def find_similar_devices(
    activity: DataFrame, min_similarity: float = 0.5, min_accounts: int = 3
) -> DataFrame:
    """Find device pairs whose account sets have a Jaccard similarity of at least ``min_similarity``.

    Only devices with at least ``min_accounts`` accounts are compared.
    """
    size = col("size")
    min_other_size = greatest(size * min_similarity, lit(min_accounts))
    overlap_lower_bound = (
        (size + min_other_size) * min_similarity / (1 + min_similarity)
    )
    min_overlap = when(size >= min_accounts, ceil(overlap_lower_bound - 1e-6))
    similarity = col("shared") / (col("size_a") + col("size_b") - col("shared"))
    return (
        find_overlapping_pairs(
            materialize(_build_device_account_edges(activity).dropna()), min_overlap
        )
        .filter(similarity >= min_similarity)
        .select(
            col("owner_a").alias("mid_a"),
            col("owner_b").alias("mid_b"),
            col("shared").alias("shared_accounts"),
            similarity.alias("similarity"),
        )
    )
