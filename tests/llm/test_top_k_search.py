"""Tests for top-k inner product search against a brute-force reference."""

from operator import mul

import numpy as np
import pytest

from tests.llm.corpora import with_conflicting_columns
from tests.rows import make_df, collect_tuples
from tillflow.llm.ball_tree import NO_SCORE, TopKSearch, build_tree
from tillflow.llm.top_k_search import quantize, top_k_inner_products

SCHEMA = "vec_id BIGINT, vector ARRAY<BIGINT>"


def _brute_force(queries: list[tuple], candidates: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scores = [
            (-sum(map(mul, query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -score)
            for rank, (score, candidate_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "layout", [{}, {"shard_rows": 50, "block_rows": 2, "leaf_rows": 4}]
)
def test_matches_brute_force_with_ties_and_duplicate_vectors(spark, layout):
    rng = np.random.default_rng(1)
    vectors = rng.integers(-3, 4, (600, 4))
    vectors[::3] = [3, 3, -1, 0]
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist()))
    top_k_df = top_k_inner_products(
        make_df(spark, SCHEMA, rows[:70]), make_df(spark, SCHEMA, rows), 5, **layout
    )
    assert collect_tuples(top_k_df) == _brute_force(rows[:70], rows, 5)


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [-5]),
        (3, []),
        (4, [0, 1, 7] + [1] * 5_000),
        (5, [2**31 + 1, 1]),
        (-6, [2**31 + 1, 2]),
    ]
    ignored_rows = [
        (1, [1, 2]),
        (2, [9]),
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (9, [2**40, 0]),
    ]
    df = with_conflicting_columns(make_df(spark, SCHEMA, valid_rows + ignored_rows))
    assert collect_tuples(
        top_k_inner_products(df, df, 9, shard_rows=3)
    ) == _brute_force(valid_rows, valid_rows, 9)


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_df(spark, SCHEMA, [(1, [1])])
    empty_df = make_df(spark, SCHEMA, [])
    assert (
        top_k_inner_products(non_empty_df, empty_df, 3).collect()
        == top_k_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_quantize_rounds_down_and_maps_non_finite_values_to_null(spark):
    embedding = [0.5, -0.001, 0.999, None, float("nan"), float("-inf")]
    df = make_df(spark, "embedding ARRAY<FLOAT>", [(embedding,), (None,)])
    assert collect_tuples(df.select(quantize("embedding"))) == [
        (None,),
        ([128, -1, 255, None, None, None],),
    ]


def test_bounds_prune_most_clustered_vectors_and_high_threshold_prunes_all():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.integers(-200, 200, (40, 8)), 100, axis=0) + rng.integers(
        -5, 6, (4_000, 8)
    )
    ids, queries = np.arange(4_000), vectors[::100]
    tree = build_tree(ids, vectors, leaf_rows=32)
    search = TopKSearch(tree, -1 - ids[:40], queries, np.full(40, NO_SCORE), 5)
    assert (search.scores == -np.sort(-(queries @ vectors.T))[:, :5]).all()
    assert search.compared < 0.25 * 40 * 4_000
    assert TopKSearch(tree, -1 - ids[:40], queries, np.full(40, 10**6), 5).compared == 0
