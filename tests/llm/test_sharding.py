"""Tests that shards are contiguous, gapless and balanced regardless of partitioning."""

import random
from itertools import groupby

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tillflow.llm.sharding import assign_shards, write_shards


def _estimate_row_bytes(text: str | None) -> int:
    return len((text or "").encode()) + 16


def _brute_force(rows: list[tuple], num_shards: int) -> list[tuple]:
    total_bytes = sum(_estimate_row_bytes(text) for _, text in rows)
    offset = 0
    assignments = []
    for doc_id, text in sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, _estimate_row_bytes(row[1]))
    ):
        assignments.append(
            (
                doc_id,
                text,
                (2 * offset + _estimate_row_bytes(text))
                * num_shards
                // (2 * total_bytes),
            )
        )
        offset += _estimate_row_bytes(text)
    by_shard = groupby(assignments, lambda row: row[2])
    return to_sorted_tuples(
        (*row, slot)
        for _, shard_rows in by_shard
        for slot, row in enumerate(shard_rows)
    )


@pytest.mark.parametrize("partitions", ["1", "13"])
def test_shard_boundaries_follow_global_byte_offsets(spark, configure, partitions):
    configure({"spark.sql.shuffle.partitions": partitions})
    rng = random.Random(1)
    rows = [
        (doc_id, "é" * rng.randrange(200))
        for doc_id in rng.sample(range(10**15), 2_000)
    ]
    sharded_rows = assign_shards(documents(spark, rows), 7).collect()
    assert to_sorted_tuples(sharded_rows) == _brute_force(rows, 7)
    shard_sizes = [
        sum(_estimate_row_bytes(row.text) for row in sharded_rows if row.shard == shard)
        for shard in range(7)
    ]
    assert all(abs(size - sum(shard_sizes) / 7) <= 416 for size in shard_sizes)


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark):
    rows = [*EDGE_CASE_ROWS, (1, "x" * 2_000_000), *[(2, "tie" * 1_000)] * 300]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumn(
        "shard", lit("old")
    )
    sharded_rows = assign_shards(docs_df, 40).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.shard, row.slot) for row in sharded_rows
    ) == _brute_force(rows, 40)
    assert_conflicting_columns_preserved(sharded_rows)


def test_petabyte_offsets_do_not_overflow(spark):
    sharded_df = assign_shards(
        documents(spark, [(1, ""), (2, "")]), 1_000_000, size=lit(10**15)
    )
    assert collect_tuples(sharded_df, "shard") == [(250_000,), (750_000,)]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(documents(spark, []), 3).collect() == []


def test_written_shards_contain_each_document_exactly_once(spark, tmp_path):
    rows = [(doc_id, "text " * (doc_id % 9)) for doc_id in range(200)]
    write_shards(documents(spark, rows), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards")).select(
        "doc_id", "text", "shard", "slot"
    )
    assert to_sorted_tuples(written_df.collect()) == _brute_force(rows, 4)
