"""Build search responses: paginated hits, total hit counts and buyer demographics."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    desc,
    explode,
    flatten,
    from_json,
    inline,
    least,
    lit,
    map_from_entries,
    sort_array,
    struct,
    when,
)

from tillflow.analytics.buyers import get_buyer_segments
from tillflow.analytics.sales import SALE_COLUMNS
from tillflow.functions.json_text import to_json_object
from tillflow.functions.numbers import percent
from tillflow.operators.keyed import (
    MAP_SIDE_LIMIT,
    skew_aware_join,
    union_by_name,
    top_n_per_key,
)
from tillflow.operators.ordered import first_n_per_key, with_row_number
from tillflow.records.messages import ErrorChecks, has_any_error, error_names
from tillflow.search.matching import (
    HIT_ORDER,
    match_keyword,
    match_requests,
    count_sales_by_name,
)
from tillflow.session import materialize

# Maximum number of values returned per facet, most frequent first.
FACET_SIZES = {"gender": 2, "age": 120}

# Up to this rank, a per-task top-N is the cheapest way to fetch a page.
_SHALLOW_PAGING_LIMIT = 10_000

_PAGE_COLUMNS = ["request_id", "skipped", "last"]
_LENGTH_KEYS = ["request_id", "token_count"]


def _paging_error_checks() -> ErrorChecks:
    return {
        "bad_page": coalesce("startpage", lit(0)) < 1,
        "bad_page_size": coalesce("page_size", lit(0)) < 1,
    }


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose page and page size are both at least 1."""
    return requests.filter(~has_any_error(_paging_error_checks()))


def find_rejected_requests(requests: DataFrame) -> DataFrame:
    """Return requests whose page or page size is null or below 1, with the rejection ``reasons``."""
    return requests.filter(has_any_error(_paging_error_checks())).withColumn(
        "reasons", error_names(_paging_error_checks())
    )


def _find_matching_names(
    sales: DataFrame, requests: DataFrame, **conditions: Column
) -> DataFrame:
    """Return the item names matching each valid request, with their sale counts and the request's page bounds."""
    page_end = col("startpage").cast("long") * col("page_size")
    paged = filter_valid_requests(requests).withColumns(
        {"skipped": page_end - col("page_size"), "last": page_end}
    )
    matched = match_requests(count_sales_by_name(sales, **conditions), paged)
    return materialize(
        matched.select(
            *_PAGE_COLUMNS, "dt", "sku_name", "token_count", "sale_count", *conditions
        )
    )


def _fetch_page_rows(sales: DataFrame, matched_names: DataFrame) -> DataFrame:
    """Fetch each page's sales. Hits sort by token count first, so running totals prune name lengths off the page."""
    cumulative_hits = F.sum("hits").over(
        Window.partitionBy("request_id").orderBy("token_count")
    )
    length_buckets = (
        matched_names.groupBy(*_PAGE_COLUMNS, "token_count")
        .agg(F.sum("sale_count").alias("hits"))
        .withColumn("ahead", cumulative_hits - col("hits"))
        .filter(
            (col("ahead") < col("last")) & (col("ahead") + col("hits") > col("skipped"))
        )
    )
    candidates = materialize(
        skew_aware_join(
            matched_names.select(*_LENGTH_KEYS, "dt", "sku_name"),
            length_buckets,
            _LENGTH_KEYS,
        )
    )
    depth = least("hits", col("last") - col("ahead"))
    is_deep = depth > MAP_SIDE_LIMIT

    def rank_hits(deep: bool, limit: int) -> DataFrame:
        hits = skew_aware_join(
            sales.select(*SALE_COLUMNS),
            candidates.filter(is_deep == deep),
            ["dt", "sku_name"],
        )
        return first_n_per_key(hits, _LENGTH_KEYS, ["order_detail_id"], limit)

    # Rank deep and shallow pages separately so that only deep pagination pays for a full sort.
    depth_groups = candidates.groupBy(is_deep).agg(F.max(depth)).collect() or [
        (False, 0)
    ]
    return (
        union_by_name(*(rank_hits(*group) for group in depth_groups))
        .withColumn("place", col("ahead") + col("place"))
        .filter((col("place") > col("skipped")) & (col("place") <= col("last")))
        .select("request_id", "place", *SALE_COLUMNS)
    )


def get_result_pages(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the requested page of sales for each request, with each hit's overall rank in ``place``."""
    return _fetch_page_rows(sales, _find_matching_names(sales, requests))


def compute_facets(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Count each request's hits by buyer gender and exact age, keeping the most frequent values per facet."""
    terms = create_map(
        lit("gender"), "user_gender", lit("age"), col("user_age").cast("string")
    )
    facet_counts = (
        match_requests(count_sales_by_name(sales, "user_gender", "user_age"), requests)
        .select("request_id", "sale_count", explode(terms).alias("facet", "term"))
        .filter(col("term").isNotNull())
        .groupBy("request_id", "facet", "term")
        .agg(F.sum("sale_count").alias("hits"))
    )
    order_by = [
        desc("hits"),
        when(col("facet") == "age", col("term").try_cast("int")),
        "term",
    ]
    ranked = top_n_per_key(
        facet_counts, ["request_id", "facet"], order_by, max(FACET_SIZES.values())
    )
    facet_size = coalesce(
        *(when(col("facet") == facet, limit) for facet, limit in FACET_SIZES.items())
    )
    return ranked.filter(col("place") <= facet_size).select(
        "request_id", "facet", "place", "term", "hits"
    )


def _buyer_group_conditions() -> dict[str, Column]:
    return {
        name: condition
        for segments in get_buyer_segments().values()
        for name, condition in segments.items()
    }


def _buyer_stats() -> Column:
    """Build the dashboard's pie chart data from one count column per buyer group."""

    def build_chart(title: str, groups: Iterable[str]) -> Column:
        shares = (
            struct(lit(g).alias("name"), percent(col(g), col("total")).alias("value"))
            for g in groups
        )
        return struct(lit(title).alias("title"), array(*shares).alias("options"))

    return array(
        *(build_chart(title, groups) for title, groups in get_buyer_segments().items())
    )


def build_responses(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Build one response per valid request: ``total``, ``stat`` (gender, then age percentages) and ``detail``."""
    groups = _buyer_group_conditions()
    matched_names = _find_matching_names(sales, requests, **groups)
    page_rows = _fetch_page_rows(sales, matched_names).select(
        "request_id", "place", struct(*SALE_COLUMNS).alias("sale")
    )
    counts = matched_names.select(
        "request_id", col("sale_count").alias("total"), *groups
    )
    ranked_sale = when(col("place").isNotNull(), struct("place", "sale"))
    return (
        union_by_name(
            filter_valid_requests(requests).select("request_id"), counts, page_rows
        )
        .groupBy("request_id")
        .agg(
            sort_array(collect_list(ranked_sale))["sale"].alias("detail"),
            *(coalesce(F.sum(name), lit(0)).alias(name) for name in ["total", *groups]),
        )
        .select("request_id", "total", _buyer_stats().alias("stat"), "detail")
    )


def build_single_response(
    sales: DataFrame, keyword: str, page: int, size: int
) -> DataFrame:
    """Search all given sales for one keyword and return a single row with ``total``, ``stat`` and ``detail``."""
    if page < 1 or size < 1:
        raise ValueError("page and size start at 1")
    hits = match_keyword(sales.select(*SALE_COLUMNS), keyword)
    offset = (page - 1) * size
    if offset + size <= _SHALLOW_PAGING_LIMIT:
        page_rows = hits.orderBy(*HIT_ORDER).offset(offset).limit(size)
    else:
        page_rows = with_row_number(hits, [], HIT_ORDER).filter(
            col("place").between(offset + 1, offset + size)
        )
    ranked_sale = struct(*HIT_ORDER, struct(*SALE_COLUMNS).alias("sale"))
    detail = page_rows.agg(sort_array(collect_list(ranked_sale))["sale"]).scalar()
    counts = (
        count_if(condition).alias(name)
        for name, condition in _buyer_group_conditions().items()
    )
    totals = hits.agg(count("*").alias("total"), *counts)
    return totals.select("total", _buyer_stats().alias("stat"), detail.alias("detail"))


def responses_to_json(responses: DataFrame) -> DataFrame:
    """Serialize responses to the JSON format used by the dashboard."""
    return responses.select(
        "request_id", to_json_object("total", "stat", "detail").alias("answer")
    )


def flatten_responses(json_responses: DataFrame) -> DataFrame:
    """Flatten JSON responses into the total, one percentage column per buyer group and the page's order line IDs."""
    schema = (
        "total BIGINT, stat ARRAY<STRUCT<options ARRAY<STRUCT<name STRING, value DOUBLE>>>>, "
        "detail ARRAY<STRUCT<order_detail_id STRING>>"
    )
    segment_columns = {
        "M": "male_pct",
        "F": "female_pct",
        "under_20": "under_20_pct",
        "20_29": "age_20_29_pct",
        "30_plus": "age_30_plus_pct",
    }
    shares = map_from_entries(flatten("stat.options"))
    return json_responses.select(
        "request_id", inline(array(from_json("answer", schema)))
    ).select(
        "request_id",
        "total",
        *(shares[segment].alias(name) for segment, name in segment_columns.items()),
        col("detail.order_detail_id").alias("detail"),
    )
