"""Rank hits by Okapi BM25, treating each sale line as one document."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    explode,
    lit,
    log,
    size,
)

from tillflow.functions.text import tokens
from tillflow.operators.keyed import skew_aware_join, top_n_per_key
from tillflow.search.matching import match_requests, count_sales_by_name
from tillflow.session import materialize


def top_hits_by_bm25(
    sales: DataFrame,
    requests: DataFrame,
    limit: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Return the top ``limit`` hits per request. Corpus statistics are computed over all days.

    Sales with the same item name score equally, so names are scored and only their first lines are candidates.
    """
    sales = materialize(sales.select("dt", "sku_name", "order_detail_id"))
    tokenized_names = (
        sales.groupBy("sku_name")
        .count()
        .select(tokens(col("sku_name")).alias("tokens"), "count")
    )
    corpus = materialize(tokenized_names).filter(size("tokens") > 0)
    doc_count, total_length = corpus.agg(
        F.sum("count"), F.sum(size("tokens") * col("count"))
    ).first()
    doc_count, avg_doc_length = lit(doc_count), lit(total_length) / doc_count
    doc_freq = F.sum("count")
    idf = (
        corpus.select(explode(array_distinct("tokens")).alias("term"), "count")
        .groupBy("term")
        .agg(log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5)).alias("rarity"))
    )

    term_freq = col("token_count") - size(array_remove("tokens", col("term")))
    tf_weight = (
        (k1 + 1)
        * term_freq
        / (term_freq + k1 * (1 - b + b * col("token_count") / avg_doc_length))
    )
    name_keys = ["dt", "sku_name"]
    term_weights = (
        match_requests(count_sales_by_name(sales), requests)
        .withColumn("term", explode("terms"))
        .select("request_id", *name_keys, "term", tf_weight.alias("weight"))
    )
    scored = (
        skew_aware_join(term_weights, idf, ["term"])
        .groupBy("request_id", *name_keys)
        .agg(F.sum(col("rarity") * col("weight")).alias("score"))
    )
    candidates = skew_aware_join(
        scored,
        top_n_per_key(sales, name_keys, ["order_detail_id"], limit).drop("place"),
        name_keys,
    )
    top_hits = top_n_per_key(
        candidates,
        ["request_id"],
        [F.round("score", 6).desc(), "order_detail_id"],
        limit,
    )
    return top_hits.select("request_id", "place", "order_detail_id", "score")
