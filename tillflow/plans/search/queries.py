"""Keyword search queries over sales: hits, pagination, facets, ranking and the dictionary."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillflow import loads
from tillflow.analytics.sales import SALE_COLUMNS, with_current_profile
from tillflow.operators.keyed import semi_join
from tillflow.plans.inputs import Inputs
from tillflow.search import answers, dictionary, discovery, index, matching, relevance
from tillflow.session import materialize
from tillflow.storage.scopes import collect_distinct_dates
from tillflow.storage.warehouse import Warehouse


def sale_search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each saved search against stored sales and return its hit count, buyer shares and page of order line ids."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_sales(
        inputs.table("order_info"),
        inputs.table("order_detail"),
        inputs.table("user_info"),
        warehouse,
    )
    loads.answer_saved_searches(inputs.table("search_requests"), warehouse)
    return answers.flatten_responses(warehouse.search_answers.read())


def sale_keyword_hits(
    spark: SparkSession,
    data_dir: str,
    day: date = date(2024, 3, 1),
    keyword: str = "耳机无线",
) -> DataFrame:
    """Return all sales on ``day`` that match ``keyword``, in rank order. Only that day's partition is read."""
    warehouse = Warehouse.scratch(spark)
    # The output has no buyer profile columns, so the user table is left empty.
    warehouse.sales.rebuild(
        with_current_profile(Inputs(spark, data_dir).sales, warehouse.users.read())
    )
    hits = matching.rank_keyword_hits(warehouse.sales.read([day]), keyword)
    sale_columns = [
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_id",
        "sku_name",
        "sku_price",
    ]
    return hits.select(*sale_columns, "token_count", "place")


def search_result_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested page of sales for each saved search, quarantining requests that cannot be paginated."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.table("search_requests")
    Warehouse.scratch(spark).refused_searches.append(
        answers.find_rejected_requests(requests)
    )
    candidate_sales = materialize(
        semi_join(inputs.sales_with_buyers.select(*SALE_COLUMNS), requests.select("dt"))
    )
    sale_columns = [
        "order_detail_id",
        "order_id",
        "user_id",
        "sku_name",
        "sku_price",
        "user_gender",
        "user_age",
        "user_level",
    ]
    return answers.get_result_pages(candidate_sales, requests).select(
        "request_id", "place", *sale_columns
    )


def search_facets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facet each saved search's hits by the most frequent buyer genders and ages."""
    inputs = Inputs(spark, data_dir)
    return answers.compute_facets(
        inputs.sales_with_buyers, inputs.table("search_requests")
    )


def sale_token_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales token index and return its daily vocabulary statistics."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_token_index(
        inputs.table("order_info"), inputs.table("order_detail"), warehouse
    )
    return index.compute_vocabulary_stats(warehouse.token_index.read())


def indexed_search_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits, items and near misses for each saved search using only the stored token index."""
    inputs = Inputs(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    loads.rebuild_token_index(
        inputs.table("order_info"), inputs.table("order_detail"), warehouse
    )
    requests = inputs.table("search_requests")
    return index.count_hits(
        warehouse.token_index.read(collect_distinct_dates(requests, "dt")), requests
    )


def search_relevance_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hits by BM25 score for each saved search."""
    inputs = Inputs(spark, data_dir)
    return relevance.top_hits_by_bm25(inputs.sales, inputs.table("search_requests"))


def search_dictionary_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each saved search's hits under single-character and whole-word dictionary matching."""
    inputs = Inputs(spark, data_dir)
    return dictionary.compare_match_modes(
        inputs.sales, inputs.table("search_requests"), inputs.table("search_words")
    )


def search_word_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return candidate words for the search dictionary, with supporting statistics."""
    inputs = Inputs(spark, data_dir)
    return discovery.discover_words(
        *map(inputs.table, ("order_detail", "search_requests", "search_words"))
    )
