"""Tests for substring deduplication against a brute-force reference."""

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.rows import collect_tuples
from tillflow.llm.substring_dedup import (
    FAN_OUT,
    bundle_sizes,
    remove_repeated_substrings,
    find_repeated_spans,
)
from tillflow.llm.suffix_trees import Subtree, WindowShape, anchored_windows
from tillflow.llm.words import Words


def _brute_force(rows: list[tuple], min_words: int) -> list[tuple]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, duplicate_indices = split_words(text), set()
        for start in range(len(words) - min_words + 1):
            window = tuple(words[start : start + min_words])
            if window in seen:
                duplicate_indices.update(range(start, start + min_words))
            seen.add(window)
        results[doc_id, text] = (
            len(words),
            len(duplicate_indices),
            [word for i, word in enumerate(words) if i not in duplicate_indices],
        )
    return to_sorted_tuples((row[0], *results[row]) for row in rows)


def _normalize_results(deduped_rows: list) -> list[tuple]:
    return to_sorted_tuples(
        (row.doc_id, row.n_words, row.n_removed, split_words(row.text))
        for row in deduped_rows
    )


def _make_corpus(seed: int) -> list[tuple]:
    """Generate documents with shared passages, exact and near duplicates, and periodic text.

    Passage lengths vary around the window size, and one passage appears in at least a third of the base documents.
    """
    rng = random.Random(seed)
    passages = [
        generate_words(rng, length) for length in (60, 6, 12, 19, 20, 21, 39, 40)
    ]
    texts = [
        ["la"] * 300,
        ["tic", "tac", "toe"] * 90,
        generate_words(rng, 900, vocabulary=3),
    ]
    for i in range(150):
        passage = passages[0] if i % 3 == 0 else rng.choice(passages)
        texts.append(
            generate_words(rng, rng.randrange(30))
            + passage
            + generate_words(rng, rng.randrange(30))
        )
    texts += [
        apply_random_edits(rng, rng.choice(texts), rng.randrange(4)) for _ in range(40)
    ]
    doc_ids = rng.sample(range(10**12), len(texts))
    return [
        (doc_id, rng.choice([" ", " ", "\n", " \t"]).join(words))
        for doc_id, words in zip(doc_ids, texts)
    ]


@pytest.mark.parametrize(
    "min_words, group_leaves",
    [(20, 150_000), (20, 40), (7, 1_000), (1, 1_000), (50, 1_000)],
)
def test_removes_duplicate_windows_regardless_of_suffix_grouping(
    spark, min_words, group_leaves
):
    rows = _make_corpus(min_words + group_leaves)
    deduped_rows = remove_repeated_substrings(
        documents(spark, rows), min_words, group_leaves
    ).collect()
    assert _normalize_results(deduped_rows) == _brute_force(rows, min_words)


@pytest.mark.parametrize("fan_out", [3, 12])
def test_multi_stage_shuffle_matches_brute_force(spark, fan_out):
    rows = _make_corpus(fan_out)
    deduped_rows = remove_repeated_substrings(
        documents(spark, rows), group_leaves=40, fan_out=fan_out
    ).collect()
    assert _normalize_results(deduped_rows) == _brute_force(rows, 20)


def test_two_shuffle_stages_support_millions_of_groups():
    sizes = [
        bundle_sizes(num_groups, FAN_OUT)
        for num_groups in (1, FAN_OUT, 10_000, 16_000_000, 10**9)
    ]
    assert sizes == [[1], [1], [100, 1], [4_000, 1], [10**6, 1_000, 1]]


def test_handles_edge_case_rows_long_text_and_conflicting_columns(spark):
    passage = generate_words(random.Random(1), 200_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(passage * 2)),
        (2, "y" * 3_000_000),
        (None, " ".join(passage[:25])),
    ]
    rows += [(3, " ".join(passage[50:80] + ["own"]))] * 2
    deduped_rows = remove_repeated_substrings(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert _normalize_results(deduped_rows) == _brute_force(rows, 20)
    assert {(row.doc_id, row.text) for row in deduped_rows} >= set(EDGE_CASE_ROWS)
    assert_conflicting_columns_preserved(deduped_rows)


def test_preserves_remaining_whitespace_and_finds_maximal_spans(spark):
    docs_df = documents(
        spark,
        [(1, "a b c d e"), (2, " Title\n\na  b\tc d e\nEnd\n c d e"), (3, "A b c x")],
    )
    assert collect_tuples(remove_repeated_substrings(docs_df, 3), "text") == [
        (" Title\n\nEnd\n ",),
        ("A b c x",),
        ("a b c d e",),
    ]
    assert collect_tuples(find_repeated_spans(docs_df, 3)) == [(2, 1, 6), (2, 7, 10)]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(documents(spark, [])).collect() == []


def test_subtree_nodes_group_leaves_by_common_prefix():
    tree = Subtree(np.array([[1, 2, 3], [2, 2, 3], [1, 2, 4], [1, 5, 3]]))
    assert [tree.nodes(depth).tolist() for depth in (1, 2, 3)] == [
        [0, 1, 0, 0],
        [0, 2, 0, 1],
        [0, 3, 1, 2],
    ]


def test_anchor_density_is_about_one_in_eight():
    words = Words(pa.array([" ".join(generate_words(random.Random(1), 20_000))]))
    starts, anchors = anchored_windows(words, words.hashes(), WindowShape(20))
    assert ((starts <= anchors) & (anchors <= starts + 14)).all()
    assert len(set(anchors)) == pytest.approx(20_000 / 8, rel=0.1)
