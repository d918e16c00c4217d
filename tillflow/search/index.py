"""Inverted index from tokens to sales. It is stored sorted by token, so lookups skip most of a daily partition."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_remove,
    col,
    collect_list,
    count,
    countDistinct,
    count_if,
    explode,
    get,
    lit,
    size,
    when,
)

from tillflow.functions.text import tokens
from tillflow.operators.keyed import skew_aware_join, semi_join

# Maximum number of distinct tokens to push down to the index scan. A larger filter would skip little data.
_MAX_FILTER_TOKENS = 1_000


def build_postings(sales: DataFrame) -> DataFrame:
    """Build one posting per sale and distinct token in its item name, with the term frequency."""
    term_freq = size("tokens") - size(array_remove("tokens", col("token")))
    return (
        sales.withColumn("tokens", tokens(col("sku_name")))
        .withColumn("token", explode(array_distinct("tokens")))
        .select(
            "dt", "token", "order_detail_id", "sku_id", term_freq.alias("occurrences")
        )
    )


def compute_vocabulary_stats(index: DataFrame) -> DataFrame:
    """Count sales, total occurrences and distinct items per day and token."""
    return index.groupBy("dt", "token").agg(
        count("*").alias("sale_count"),
        F.sum("occurrences").alias("occurrences"),
        countDistinct("sku_id").alias("item_count"),
    )


def look_up(index: DataFrame, keyword: str) -> DataFrame:
    """Return the sales (``dt``, ``order_detail_id``) that contain every token of the keyword."""
    (terms,) = (
        index.sparkSession.range(1).select(array_distinct(tokens(lit(keyword)))).first()
    )
    match_counts = (
        index.filter(col("token").isin(terms)).groupBy("dt", "order_detail_id").count()
    )
    return match_counts.filter(col("count") == len(terms)).drop("count")


def count_hits(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's matching sales, distinct matching items and sales missing exactly one keyword token.

    Many ``near_misses`` with few ``hits`` suggest that item names spell the keyword differently. A near miss must
    match at least one token, so single-token keywords have none; otherwise every non-matching sale would count.
    """
    terms = array_distinct(tokens(col("keyword")))
    request_tokens = requests.select(
        "request_id", "dt", terms.alias("terms"), explode(terms).alias("token")
    )
    filter_tokens = [
        token
        for (token,) in request_tokens.select("token")
        .distinct()
        .limit(_MAX_FILTER_TOKENS + 1)
        .collect()
    ]
    if len(filter_tokens) <= _MAX_FILTER_TOKENS:
        index = index.filter(col("token").isin(filter_tokens))
    # A high-volume day is stored in few files, so repartition its postings before aggregating them per sale.
    sales = (
        semi_join(index, request_tokens.select("dt", "token"))
        .repartition("dt", "order_detail_id")
        .groupBy("dt", "order_detail_id", "sku_id")
        .agg(collect_list("token").alias("held"))
    )
    # The join emits a sale-request pair once per shared token. Keep the first to deduplicate without tracking pairs.
    shared_tokens = array_intersect("held", "terms")
    missing_count = col("lacking")
    counts = (
        skew_aware_join(
            sales.withColumn("token", explode("held")), request_tokens, ["dt", "token"]
        )
        .filter(col("token") == get(shared_tokens, 0))
        .withColumn("lacking", size("terms") - size(shared_tokens))
        .groupBy("request_id")
        .agg(
            count_if(missing_count == 0).alias("hits"),
            countDistinct(when(missing_count == 0, col("sku_id"))).alias("item_count"),
            count_if(missing_count == 1).alias("near_misses"),
        )
    )
    return requests.select("request_id").join(counts, "request_id", "left").fillna(0)
