"""Tests for line-window deduplication against a brute-force reference."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_tuples
from tillflow.llm.line_dedup import remove_repeated_lines


def _brute_force(rows: list[tuple], window_lines: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        lines, duplicate_indices = [] if text is None else text.split("\n"), set()
        for start in range(len(lines) - window_lines + 1):
            window = "\n".join(lines[start : start + window_lines])
            if window in seen and split_words(window):
                duplicate_indices.update(range(start, start + window_lines))
            seen.add(window)
        deduped_text = text and "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
        results[doc_id, text] = deduped_text, len(lines), len(duplicate_indices)
    return to_sorted_tuples((row[0], *results[row]) for row in rows)


@pytest.mark.parametrize("window_lines", [1, 3, 5])
def test_removes_duplicate_windows_after_first_occurrence(spark, window_lines):
    rng = random.Random(window_lines)
    lines = ["", "", " ", "menu", "menu", "Menu", "menu\r", "é"]
    rows = [
        (doc_id, "\n".join(rng.choices(lines, k=rng.randrange(25))))
        for doc_id in rng.sample(range(999), 120)
    ]
    deduped_df = remove_repeated_lines(documents(spark, rows), window_lines)
    assert to_sorted_tuples(deduped_df.collect()) == _brute_force(rows, window_lines)


def test_removes_overlapping_windows_and_keeps_shorter_repeats(spark):
    docs_df = documents(
        spark, [(2, "top\na\nb\nc\nd\nmiddle\na\nb\nend"), (1, "a\nb\nc\nd")]
    )
    assert collect_tuples(remove_repeated_lines(docs_df)) == [
        (1, "a\nb\nc\nd", 4, 0),
        (2, "top\nmiddle\na\nb\nend", 9, 4),
    ]


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark):
    long_text = "\n".join(f"line {i % 70_000}" for i in range(120_000))
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (None, "line 1\nline 2\nline 3"),
        *[(2, "x\ny\nz\nx\ny\nz")] * 2,
    ]
    deduped_rows = remove_repeated_lines(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in deduped_rows
    ) == _brute_force(rows, 3)
    assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_lines(documents(spark, [])).collect() == []
