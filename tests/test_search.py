"""Test search edge cases: very long names and deep pagination over large result sets."""

import re

from pyspark.sql.functions import col, format_string, input_file_name, lit, when

from tests.rows import make_df, collect_tuples
from tillflow.analytics.sales import SALE_COLUMNS
from tillflow.search.answers import build_single_response, get_result_pages
from tillflow.search.dictionary import segment_runs
from tillflow.search.index import count_hits, build_postings


def _make_lamp_sales(spark):
    """Build 50,000 sales of one item. The first ten have a longer name, so they rank last."""
    columns = dict.fromkeys(SALE_COLUMNS, lit("")) | {
        "order_detail_id": format_string("%06d", "id"),
        "sku_name": when(col("id") < 10, "long lamp name").otherwise("lamp"),
        "user_age": lit(25),
    }
    return spark.range(50_000).withColumns(columns)


def test_deep_pagination_for_hot_item(spark):
    schema = "request_id INT, dt STRING, keyword STRING, startpage INT, page_size INT"
    page = get_result_pages(
        _make_lamp_sales(spark), make_df(spark, schema, [(1, "", "lamp", 16_664, 3)])
    )
    assert collect_tuples(page, "place", "order_detail_id") == [
        (49_990, "049999"),
        (49_991, "000000"),
        (49_992, "000001"),
    ]


def test_deep_pagination_for_single_search(spark):
    response = build_single_response(
        _make_lamp_sales(spark), "LAMP", page=16_664, size=3
    ).first()
    assert response.total == 50_000
    assert [sale.order_detail_id for sale in response.detail] == [
        "049999",
        "000000",
        "000001",
    ]
    assert [option.value for option in response.stat[1].options] == [0, 100, 0]


def test_long_text_is_fully_segmented(spark):
    tokens = ["保温水杯", "𠮷", "保温", "水", "𠮷芒", "水杯"] * 500 + ["保"]
    words = make_df(
        spark,
        "word STRING",
        [("保温",), ("保温水杯",), ("水杯",), ("𠮷芒",), ("杯保",)],
    )
    runs = make_df(spark, "run STRING", [("".join(tokens),), ("水",)])
    assert dict(collect_tuples(segment_runs(runs, words))) == {
        "".join(tokens): tokens,
        "水": ["水"],
    }


def test_count_hits_avoids_grouping_by_request_and_sale(spark, capsys):
    rows = [
        ("mon", "1", "a", "red lamp red"),
        ("mon", "2", None, "lamp oil red"),
        ("mon", "3", "a", "lamp"),
    ]
    sales = make_df(
        spark, "dt STRING, order_detail_id STRING, sku_id STRING, sku_name STRING", rows
    )
    searches = [
        (1, "mon", "Lamp red"),
        (2, "mon", "red oil lamp"),
        (3, "mon", "lamp"),
        (4, "tue", "lamp"),
    ]
    counts = count_hits(
        build_postings(sales),
        make_df(spark, "request_id INT, dt STRING, keyword STRING", searches),
    )
    assert collect_tuples(counts) == [
        (1, 2, 1, 1),
        (2, 1, 0, 1),
        (3, 3, 1, 0),
        (4, 0, 0, 0),
    ]
    counts.explain()
    groupings = re.findall(r"Aggregate\(keys?=\[(.*?)\]", capsys.readouterr().out)
    assert groupings and not any(
        "request_id" in keys and "order_detail_id" in keys for keys in groupings
    )


def test_large_index_partition_is_sorted_by_multiple_tasks(spark, warehouse, configure):
    configure({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m"})
    columns = (
        "DATE'2024-03-01' AS dt",
        "STRING(id) AS order_detail_id",
        "'1' AS sku_id",
        "'a red oil lamp' AS sku_name",
    )
    warehouse.token_index.rebuild(
        build_postings(spark.range(0, 64_000, 1, 16).selectExpr(*columns))
    )
    rows_per_file = [
        count
        for _, count in warehouse.token_index.read()
        .groupBy(input_file_name())
        .count()
        .collect()
    ]
    assert sum(rows_per_file) == 256_000 and max(rows_per_file) <= 160_000
