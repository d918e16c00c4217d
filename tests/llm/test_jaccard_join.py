"""Tests for near-duplicate detection against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    apply_random_edits,
    to_sorted_tuples,
    generate_words,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tillflow.llm.arrays import hash_uint64
from tillflow.llm.jaccard_join import (
    JoinSettings,
    drop_near_duplicates,
    count_near_duplicates,
    find_near_duplicate_groups,
    find_near_duplicate_edges,
    find_similar_text_pairs,
)
from tillflow.llm.shingles import prefix_signatures

SETTINGS = {
    "production": JoinSettings(),
    "everything frequent, small blocks": JoinSettings(
        pair_frequency=2, triple_frequency=20, block_tokens=600
    ),
    "loose": JoinSettings(
        shingle_words=2, percent=40, pair_frequency=4, triple_frequency=50
    ),
}


def _extract_shingles(text: str | None, settings: JoinSettings) -> set[tuple]:
    words = (text or "").encode().lower().split()
    shingle_size = settings.shingle_words
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, 1))
    } - {()}


def _brute_force(rows: list[tuple], settings: JoinSettings) -> list[tuple]:
    shingle_sets = [_extract_shingles(text, settings) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        if (
            b not in groups[a]
            and shingle_sets[a]
            and 100 * len(shingle_sets[a] & shingle_sets[b])
            >= settings.percent * len(shingle_sets[a] | shingle_sets[b])
        ):
            groups[a].update(groups[b])
            for member in groups[a]:
                groups[member] = groups[a]
    component_ids = [
        min({rows[member][0] for member in group} - {None}, default=None)
        for group in groups
    ]
    return to_sorted_tuples(
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def _make_corpus() -> list[tuple]:
    """Build a large cluster near the similarity threshold, small clusters of varied text length, and an edit chain."""
    rng = random.Random(1)
    base_words = generate_words(rng, 70)
    edit_chain = [generate_words(rng, 100)]
    word_lists = [
        apply_random_edits(rng, base_words, rng.randrange(7)) for _ in range(130)
    ]
    for original in (
        generate_words(rng, length)
        for length in (*range(1, 24), 35, 36, 37, 67, 68, 69, 140)
    ):
        word_lists += [
            original,
            original + ["tail"],
            apply_random_edits(rng, original, 1),
            original + base_words[:9],
            original[1:],
        ]
    for _ in range(40):
        edit_chain.append(apply_random_edits(rng, edit_chain[-1], 2))
    texts = [
        " ".join(words).replace("w", rng.choice("wW"))
        for words in word_lists + edit_chain
    ]
    return list(zip(rng.sample(range(10**12), len(texts)), texts))


@pytest.mark.parametrize("name", SETTINGS)
def test_groups_match_brute_force(spark, together, name):
    def check(case: str) -> None:
        rows = _make_corpus()
        groups_df = find_near_duplicate_groups(documents(spark, rows), SETTINGS[case])
        assert to_sorted_tuples(groups_df.collect()) == _brute_force(
            rows, SETTINGS[case]
        )

    together(check)


@pytest.mark.parametrize("name", SETTINGS)
def test_join_returns_each_similar_pair_of_distinct_texts_once(spark, together, name):
    def check(case: str) -> None:
        rows, settings = _make_corpus(), SETTINGS[case]
        text_ids = {text: doc_id for doc_id, text in sorted(rows, reverse=True) if text}
        shingle_sets = sorted(
            (doc_id, _extract_shingles(text, settings))
            for text, doc_id in text_ids.items()
        )
        expected = [
            (
                left_id,
                right_id,
                len(left & right),
                len(left & right) / len(left | right),
            )
            for (left_id, left), (right_id, right) in combinations(shingle_sets, 2)
            if 100 * len(left & right) >= settings.percent * len(left | right)
        ]
        pairs_df, members_df = find_similar_text_pairs(
            with_conflicting_columns(documents(spark, rows)), settings
        )
        assert to_sorted_tuples(pairs_df.collect()) == to_sorted_tuples(expected) != []
        assert to_sorted_tuples(members_df.collect()) == to_sorted_tuples(
            (doc_id, text_ids.get(text)) for doc_id, text in rows
        )

    together(check)


def test_counts_include_identical_texts_and_duplicate_rows(spark):
    rows = [
        (1, "a b c d e f g"),
        (2, "a b c d e f g h"),
        (3, "a b c d e f g h"),
        (4, "a b c d e f g h i"),
    ]
    counts = count_near_duplicates(
        with_conflicting_columns(documents(spark, [*rows, *EDGE_CASE_ROWS]))
    ).collect()
    edge_case_counts = [(doc_id, int(doc_id == -4)) for doc_id, _ in EDGE_CASE_ROWS]
    assert to_sorted_tuples(counts) == to_sorted_tuples(
        [(1, 2), (2, 3), (3, 3), (4, 2), *edge_case_counts]
    )


def test_handles_edge_cases_long_texts_and_threshold_boundary(spark):
    rng = random.Random(2)
    long_text = generate_words(rng, 150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, " ".join(long_text)),
        (2, " ".join(apply_random_edits(rng, long_text, 500))),
    ]
    rows += [
        (3, "a b c d e f g"),
        (4, "A b c d e f g h"),
        (5, "k l m n o p"),
        (6, "k l m n o p q"),
        (7, "É"),
        (8, "é"),
    ]
    rows += [(None, "k l m n o p")]
    actual = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(actual) == _brute_force(rows, JoinSettings())
    assert {(2, 1), (4, 3), (6, 6), (8, 8), (None, 5)} <= {
        (row.doc_id, row.component_id) for row in actual
    }


def test_keeps_one_row_per_group_with_all_columns(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (2, "a b c d e f g"),
        (1, "a b c d e f g h"),
        (3, "a b c d e f g"),
    ]
    deduped_rows = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows))
    ).collect()
    assert to_sorted_tuples(row[:2] for row in deduped_rows) == to_sorted_tuples(
        {*EDGE_CASE_ROWS, (1, "a b c d e f g h")}
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_edges_connect_transitive_near_duplicates(spark):
    texts = [
        "a b c d e f g",
        "a b c d e f g h",
        "a b c d e f g h i",
        "a b c d e f g h",
        "something else",
    ]
    assert collect_tuples(
        find_near_duplicate_edges(documents(spark, list(enumerate(texts))))
    ) == [(0, 1), (1, 2)]


def test_handles_empty_input(spark):
    assert collect_tuples(find_near_duplicate_groups(documents(spark, []))) == []
    assert [
        collect_tuples(result_df)
        for result_df in find_similar_text_pairs(documents(spark, []))
    ] == [[], []]


@pytest.mark.parametrize("percent", [30, 75, 90, 100])
@pytest.mark.parametrize(
    "kinds", [[1], [2], [3], [1, 2, 3], [1, 2, 2, 2, 3, 3, 3, 3, 3, 3, 3]]
)
def test_sets_with_minimum_overlap_share_a_prefix_signature(percent, kinds):
    rng = np.random.default_rng(percent)
    for size in [*range(1, 70), 127, 128, 129, 170, 171, 600]:
        tokens = np.sort(hash_uint64(rng.integers(0, 2**63, size).astype(np.uint64)))
        classes = rng.choice(kinds, size)
        min_overlap = -(-percent * size // 100)
        for drop_order in (np.argsort(classes, kind="stable"), rng.permutation(size)):
            token_indices = np.concatenate(
                [np.arange(size), np.sort(drop_order[size - min_overlap :])]
            )
            sizes = np.array([size, min_overlap])
            eligible_signatures = [set(), set()]
            for signatures, set_ids, max_match_sizes in prefix_signatures(
                tokens[token_indices], sizes, classes[token_indices], percent
            ):
                for set_id in (0, 1):
                    eligible_signatures[set_id].update(
                        signatures[
                            (set_ids == set_id) & (max_match_sizes >= sizes[1 - set_id])
                        ]
                    )
            assert eligible_signatures[0] & eligible_signatures[1], size
