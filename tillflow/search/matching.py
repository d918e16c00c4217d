"""Keyword matching: a sale matches if its item name contains every token of the keyword, in any order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    col,
    count,
    count_if,
    explode,
    forall,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
)

from tillflow.functions.text import contains_all_tokens, tokens
from tillflow.operators.keyed import skew_aware_join
from tillflow.operators.ordered import with_row_number

# Shorter names match a keyword more closely, so they rank first.
HIT_ORDER = ("token_count", "order_detail_id")


def match_keyword(sales: DataFrame, keyword: str) -> DataFrame:
    """Return the sales matching a keyword, with the ``token_count`` of each item name."""
    terms = array_distinct(tokens(lit(keyword)))
    name_tokens = tokens(col("sku_name"))
    # A cheap substring check filters out most names before tokenization.
    prefilter = forall(terms, lambda term: lower("sku_name").contains(term))
    return sales.filter(prefilter & contains_all_tokens(name_tokens, terms)).withColumn(
        "token_count", size(name_tokens)
    )


def rank_keyword_hits(sales: DataFrame, keyword: str) -> DataFrame:
    """Return all sales matching a keyword, numbered in rank order."""
    return with_row_number(match_keyword(sales, keyword), [], HIT_ORDER)


def count_sales_by_name(
    sales: DataFrame, *group_cols: str, **conditions: Column
) -> DataFrame:
    """Count sales per day, item name and ``group_cols``, with an extra count for each named condition.

    Item names repeat, so pre-aggregating leaves far fewer rows to tokenize.
    """
    counts = (count_if(condition).alias(name) for name, condition in conditions.items())
    return sales.groupBy("dt", "sku_name", *group_cols).agg(
        count("*").alias("sale_count"), *counts
    )


def match_requests(item_names: DataFrame, requests: DataFrame) -> DataFrame:
    """Join item names (``dt``, ``sku_name``) to the requests (``dt``, ``keyword``) they match.

    The request's longest token is used as a join key to limit candidates. The result adds the request's distinct
    ``terms`` and the name's ``tokens`` and ``token_count``.
    """
    terms_with_length = transform(
        "terms", lambda term: struct(length(term), term.alias("term"))
    )
    queries = (
        requests.withColumn("terms", array_distinct(tokens(col("keyword"))))
        .filter(size("terms") > 0)
        .withColumn("anchor", array_max(terms_with_length)["term"])
    )
    postings = item_names.withColumn("tokens", tokens(col("sku_name"))).withColumn(
        "anchor", explode(array_distinct("tokens"))
    )
    return (
        skew_aware_join(postings, queries, ["dt", "anchor"])
        .filter(contains_all_tokens(col("tokens"), col("terms")))
        .withColumn("token_count", size("tokens"))
        .drop("anchor")
    )
