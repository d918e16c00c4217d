"""Tests for exact deduplication and the Bloom filters that select duplicate candidates."""

import hashlib
import random

import pytest
from pyspark.sql.functions import col, count, count_if, when, xxhash64

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tillflow.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from tillflow.llm.exact_dedup import find_exact_duplicate_groups, drop_exact_duplicates


def _make_corpus() -> list[tuple]:
    rng = random.Random(1)
    bodies = [str(0 if index % 3 == 0 else rng.randrange(400)) for index in range(600)]
    separators = ["", " ", "\n", "\t\r", "\u00a0"]
    rows = [
        (doc_id, rng.choice(separators).join(f"é{body}"))
        for doc_id, body in enumerate(bodies)
    ]
    return [
        *rows,
        *EDGE_CASE_ROWS,
        (700, "long " * 500_000),
        (701, "long" * 500_000),
        (702, "long " * 500_000 + "!"),
    ]


def _group_duplicates(rows: list[tuple]) -> dict[str, list[tuple]]:
    groups = {}
    for doc_id, text in sorted(
        rows, key=lambda row: (-len(row[1] or ""), row[0] is None, row[0] or 0)
    ):
        groups.setdefault(
            hashlib.sha256("".join(split_words(text)).encode()).hexdigest(), []
        ).append((doc_id, text))
    return groups


@pytest.mark.parametrize("filter_bytes", [MAX_FILTER_BYTES, 8])
def test_groups_are_exact_even_with_saturated_bloom_filter(spark, filter_bytes):
    rows = _make_corpus()
    expected = [
        (doc_id, members[0][0], len(members), rank == 0, digest)
        for digest, members in _group_duplicates(rows).items()
        for rank, (doc_id, _) in enumerate(members)
    ]
    groups_df = find_exact_duplicate_groups(
        with_conflicting_columns(documents(spark, rows)), filter_bytes
    )
    assert to_sorted_tuples(groups_df.collect()) == to_sorted_tuples(expected)


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = _make_corpus()
    deduped_rows = drop_exact_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(row[:2] for row in deduped_rows) == to_sorted_tuples(
        members[0] for members in _group_duplicates(rows).values()
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_handles_empty_input(spark):
    assert (
        find_exact_duplicate_groups(documents(spark, [])).collect()
        == drop_exact_duplicates(documents(spark, [])).collect()
        == []
    )


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    keys_df = spark.range(0, 301_000, 1, 5).select(
        "id", xxhash64(col("id") % 300_000).alias("key")
    )
    candidates_df = keys_df.filter(
        build_bloom_filter(keys_df, 301_000, repeated_only=True).may_contain(col("key"))
    )
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") % 300_000 < 1_000), count("*") - 2_000
    ).first()
    assert true_positives == 2_000 and false_positives < 600


def test_bloom_filter_stays_selective_at_half_a_bit_per_row(spark):
    raw_key = when(col("id") < 301_000, col("id") % 300_000).otherwise(0)
    keys_df = spark.range(0, 450_000, 1, 5).select(
        raw_key.alias("number"), xxhash64(raw_key).alias("key")
    )
    bloom_filter = build_bloom_filter(
        keys_df, 450_000, repeated_only=True, max_bytes=450_000 // 16
    )
    candidates_df = keys_df.filter(bloom_filter.may_contain(col("key")))
    true_positives, false_positives = candidates_df.agg(
        count_if(col("number") < 1_000), count_if(col("number") >= 1_000)
    ).first()
    assert (
        true_positives == 151_000
        and false_positives < 600
        and bloom_filter.words.value.nbytes <= 450_000 // 16
    )
