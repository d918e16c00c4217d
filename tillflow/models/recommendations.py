"""Recommend items based on each buyer's category affinity.

The catalogue has no categories, so they are inferred: an item's category is the token in its name with the
highest repeat-purchase affinity. An item's score is the buyer's affinity for its category times its popularity
within that category. This avoids computing item pairs or scoring every buyer-item combination.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    sequence,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillflow.functions.text import tokens
from tillflow.operators.keyed import skew_aware_join, first_per_key, top_n_per_key
from tillflow.operators.ordered import with_row_number
from tillflow.session import materialize

# Standard deviations by which repeat purchases must exceed chance for a token to qualify as a category.
MIN_AFFINITY = 3.0
# Prior weight: the number of purchases at which a buyer's own history starts to outweigh the global average.
PRIOR_PURCHASES = 4.0

_NO_CATEGORY = ""


def _build_item_catalogue(purchases: DataFrame, user_items: DataFrame) -> DataFrame:
    """Return each item's buyer count and the distinct tokens of its most frequent name."""
    item_names = first_per_key(
        purchases.groupBy("sku_id", "sku_name").count(),
        ["sku_id"],
        [desc("count"), "sku_name"],
    )
    popularity = user_items.groupBy("sku_id").agg(count("*").alias("buyers"))
    return popularity.join(item_names, "sku_id").select(
        "sku_id", "buyers", array_distinct(tokens(col("sku_name"))).alias("tokens")
    )


def _compute_token_affinity(
    user_items: DataFrame, catalogue: DataFrame, total_purchases: int
) -> DataFrame:
    """Score each token by how much more often it recurs in a buyer's purchases than expected by chance."""
    user_item_counts = user_items.groupBy("user_id").agg(count("*").alias("size"))
    user_token_counts = (
        skew_aware_join(user_items, catalogue, ["sku_id"])
        .withColumn("token", explode("tokens"))
        .groupBy("user_id", "token")
        .agg(count("*").alias("held"))
    )
    token_count = col("held")
    other_item_count = col("size") - 1
    observed = F.sum(try_divide(token_count * (token_count - 1), other_item_count))
    expected = F.sum(when(other_item_count > 0, token_count)) * (
        F.sum(token_count) / total_purchases
    )
    affinity = (observed - expected) / sqrt(expected + 1)
    return (
        skew_aware_join(user_token_counts, user_item_counts, ["user_id"])
        .groupBy("token")
        .agg(affinity.alias("loyalty"))
    )


def _with_category(catalogue: DataFrame, token_affinity: DataFrame) -> DataFrame:
    item_tokens = catalogue.withColumn("token", explode_outer("tokens"))
    scored_tokens = skew_aware_join(
        item_tokens,
        token_affinity.filter(col("loyalty") >= MIN_AFFINITY),
        ["token"],
        "left",
    )
    top_token = F.max(
        when(col("loyalty").isNotNull(), struct(F.round("loyalty", 6), "token"))
    )["token"]
    return scored_tokens.groupBy("sku_id", "buyers").agg(
        coalesce(top_token, lit(_NO_CATEGORY)).alias("kind")
    )


def _generate_candidates(
    items: DataFrame, user_category_counts: DataFrame, limit: int
) -> DataFrame:
    """Return the candidate items that could rank in each buyer's top ``limit``.

    Scores follow popularity within a category, and also across all categories the buyer has never bought from.
    Each ranking therefore only needs to be read to a depth of ``limit`` plus the buyer's purchases in it.
    """
    ranking_key = explode(array("kind", lit(None))).alias("ranking")
    ranking_entries = items.select("*", ranking_key, (-col("buyers")).alias("rarity"))
    ranked_items = with_row_number(
        ranking_entries, ["ranking"], ["rarity", "sku_id"], "position"
    )
    purchase_counts = (
        user_category_counts.select("user_id", "held", ranking_key)
        .groupBy("user_id", "ranking")
        .agg(F.sum("held").alias("held"))
    )
    candidate_positions = purchase_counts.withColumn(
        "position", explode(sequence(lit(1), col("held") + limit))
    )
    return (
        skew_aware_join(candidate_positions, ranked_items, ["ranking", "position"])
        .select("user_id", *items.columns)
        .distinct()
    )


def recommend(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return each buyer's top ``limit`` items among those that only other buyers have purchased."""
    purchases = materialize(
        sales.select("user_id", "sku_id", "sku_name").dropna(
            subset=["user_id", "sku_id"]
        )
    )
    user_items = materialize(purchases.select("user_id", "sku_id").distinct())
    total_purchases = max(user_items.count(), 1)
    catalogue = materialize(_build_item_catalogue(purchases, user_items))
    items = materialize(
        _with_category(
            catalogue, _compute_token_affinity(user_items, catalogue, total_purchases)
        )
    )

    user_category_counts = (
        skew_aware_join(user_items, items, ["sku_id"])
        .groupBy("user_id", "kind")
        .agg(count("*").alias("held"))
    )
    category_totals = items.groupBy("kind").agg(F.sum("buyers").alias("kind_buyers"))
    candidates = _generate_candidates(items, user_category_counts, limit).join(
        user_items, ["user_id", "sku_id"], "left_anti"
    )
    enriched_candidates = skew_aware_join(
        candidates,
        skew_aware_join(user_category_counts, category_totals, ["kind"]),
        ["user_id", "kind"],
        "left",
    )
    affinity = (
        coalesce(col("held") / col("kind_buyers"), lit(0.0))
        + PRIOR_PURCHASES / total_purchases
    )
    scored_candidates = enriched_candidates.withColumn(
        "score", col("buyers") * affinity
    )
    recommendations = top_n_per_key(
        scored_candidates, ["user_id"], [desc("score"), "sku_id"], limit
    )
    return recommendations.select("user_id", "place", "sku_id", "score")
