"""Test the generic operators against brute-force results on random data with a hot key."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import array, col, concat, countDistinct, explode, floor, lit

from tests import brute_force
from tests.rows import make_df, collect_tuples
from tillflow.operators import graph
from tillflow.operators.ordered import with_row_number, with_descending_rank
from tillflow.operators.pairs import find_overlapping_pairs
from tillflow.operators.sliding import SlidingWindows
from tillflow.operators.temporal import range_join_max, as_of_join, range_anti_join

KEYS = ["hot", "hot", "a", "b", "", None]
# These limits treat all keys, only the hot key, or no keys as skewed, respectively.
LIST_LIMITS = [0, 24, 100]
EDGE_SCHEMA = "owner STRING, element STRING"


@pytest.fixture(autouse=True)
def keep_rows_spread_over_tasks(configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def _make_timestamped_rows(seed: int, count: int) -> list[tuple]:
    rng = random.Random(seed)
    return [
        (rng.choice(KEYS), rng.randint(-90, 90), row_id)
        for row_id in rng.sample(range(count), count)
    ]


def _make_chain_graph(length: int, prefix: str = "") -> set[tuple]:
    """Build a bipartite chain in which each owner shares two elements with each adjacent owner."""
    return {
        (f"{prefix}d{i}", f"{prefix}u{i + offset}{suffix}")
        for i in range(length)
        for offset in (0, 1)
        for suffix in "ab"
    }


def _make_random_graph(seed: int, num_nodes: int, num_edges: int) -> set[tuple]:
    rng = random.Random(seed)
    return {
        (f"n{rng.randrange(num_nodes)}", f"n{rng.randrange(num_nodes)}")
        for _ in range(num_edges)
    }


def test_row_numbers_continue_across_range_partitions(spark):
    rows = _make_timestamped_rows(1, 300)
    numbered = with_row_number(
        make_df(spark, "key STRING, at INT, id INT", rows), ["key"], ["at", "id"]
    )
    expected = [
        (row[2], sum(other[0] == row[0] and other[1:] <= row[1:] for other in rows))
        for row in rows
    ]
    assert collect_tuples(numbered, "id", "place") == sorted(expected)


def test_ties_share_a_rank(spark):
    rows = _make_timestamped_rows(2, 300)
    ranked = with_descending_rank(
        make_df(spark, "key STRING, at INT, id INT", rows), "at", "rank"
    )
    assert collect_tuples(ranked, "id", "rank") == sorted(
        (i, 1 + sum(other[1] > ts for other in rows)) for _, ts, i in rows
    )


@pytest.mark.parametrize("list_limit", LIST_LIMITS)
def test_as_of_join_finds_previous_and_following_records(spark, list_limit):
    rows = _make_timestamped_rows(3, 150)
    history = _make_timestamped_rows(4, 80)
    result = as_of_join(
        make_df(spark, "key STRING, t BIGINT, id INT", rows),
        make_df(spark, "key STRING, at BIGINT, value INT", history),
        "key",
        col("t"),
        slice_length=7,
        list_limit=list_limit,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        key_history = [
            entry[1:]
            for entry in history
            if row.key is not None and entry[0] == row.key
        ]
        assert row.previous == max(
            (entry for entry in key_history if entry[0] <= row.t), default=None
        )
        assert row.following == min(
            (entry for entry in key_history if entry[0] > row.t), default=None
        )


@pytest.mark.parametrize("back, ahead", [(5, 5), (9, 0), (0, 1)])
@pytest.mark.parametrize("list_limit", LIST_LIMITS)
def test_range_join_max_bounds_are_inclusive(spark, back, ahead, list_limit):
    rows = _make_timestamped_rows(5, 200)
    history = _make_timestamped_rows(6, 120)
    result = range_join_max(
        make_df(spark, "key STRING, t BIGINT, id INT", rows),
        make_df(spark, "key STRING, at BIGINT, value INT", history),
        "key",
        col("t"),
        back,
        ahead,
        list_limit,
    ).collect()
    assert len(result) == len(rows)
    for row in result:
        in_range = [
            v
            for key, ts, v in history
            if key is not None and key == row.key and -back <= ts - row.t <= ahead
        ]
        assert row.best == max(in_range, default=None)


@pytest.mark.parametrize("reach", [1, 4, 15])
def test_range_anti_join_returns_unmatched_rows(spark, reach):
    rows = _make_timestamped_rows(11, 300)
    history = _make_timestamped_rows(12, 40)
    unmatched = range_anti_join(
        make_df(spark, "key STRING, t BIGINT, id INT", rows),
        make_df(spark, "key STRING, at BIGINT, value INT", history),
        "key",
        col("t"),
        reach,
    )
    covered = {
        (key, ts + offset)
        for key, ts, _ in history
        if key is not None
        for offset in range(-reach, reach + 1)
    }
    assert collect_tuples(unmatched, "id") == sorted(
        (row_id,) for key, t, row_id in rows if (key, t) not in covered
    )


@pytest.mark.parametrize("length, slide", [(30, 5), (6, 6), (8, 1)])
def test_sliding_window_counts(spark, length, slide):
    rows = [
        (key or "none", ts, str(row_id % 7) if row_id % 9 else None)
        for key, ts, row_id in _make_timestamped_rows(7, 150)
    ]
    windows = SlidingWindows(length, slide)
    runs = windows.count_runs(
        make_df(spark, "key STRING, ts BIGINT, v STRING", rows),
        "key",
        {"different": col("v")},
        {"rows": lit(True)},
    )
    values_by_window = {}
    for key, ts, value in rows:
        for step in range(1, length // slide + 1):
            values_by_window.setdefault((key, (ts // slide + step) * slide), []).append(
                value
            )
    expected = [
        (*window, len(set(values) - {None}), len(values))
        for window, values in values_by_window.items()
    ]
    assert collect_tuples(
        windows.each_window(runs), "key", "window_end", "different", "rows"
    ) == sorted(expected)


def test_window_length_must_be_multiple_of_slide():
    with pytest.raises(ValueError):
        SlidingWindows(25, 10)


@pytest.mark.parametrize("crowd_size", [1, 6, 100])
def test_overlapping_pairs_are_exact_for_any_frequency_threshold(spark, crowd_size):
    edges = _make_random_graph(8, 30, 200) | {
        (f"n{i}", hot_element) for i in range(25) for hot_element in ("all", "also all")
    }
    sets = {owner: {e for o, e in edges if o == owner} for owner, _ in edges}
    expected = [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sorted(sets), 2)
        if len(sets[a] & sets[b]) >= max(len(sets[a]), len(sets[b])) // 2
    ]
    min_overlap = floor(col("size") / 2)
    assert (
        collect_tuples(
            find_overlapping_pairs(
                make_df(spark, EDGE_SCHEMA, list(edges)), min_overlap, crowd_size
            )
        )
        == expected
        != []
    )


def test_single_hot_element_produces_no_pairs(spark):
    owners = spark.range(100_000).select(col("id").cast("string").alias("owner"))
    edges = owners.withColumn(
        "element", explode(array(lit("giant"), "owner", concat("owner", lit("b"))))
    )
    assert find_overlapping_pairs(edges, lit(2)).count() == 0


def test_connected_components_of_long_chains(spark):
    edges = (
        _make_chain_graph(400)
        | _make_chain_graph(3, "x")
        | {("alone", None), ("apart", None), ("u0a", "d0")}
    )
    component_sizes = (
        graph.with_component(make_df(spark, EDGE_SCHEMA, list(edges)))
        .groupBy("component")
        .agg(countDistinct("owner"))
    )
    assert sorted(size for _, size in component_sizes.collect()) == [1, 1, 1, 3, 400]


@pytest.mark.parametrize(
    "chain, links_per_task", [(300, graph.EDGES_PER_TASK), (7, 20)]
)
def test_k_core_with_task_local_and_join_strategies(spark, chain, links_per_task):
    edges = (
        _make_chain_graph(chain)
        | _make_random_graph(9, 40, 130)
        | {(owner, element) for owner in "ab" for element in "xyz"}
    )
    core = graph.k_core(
        make_df(spark, EDGE_SCHEMA, list(edges)),
        {"owner": 3, "element": 2},
        links_per_task,
    )
    assert collect_tuples(core) == sorted(brute_force.bipartite_core(edges, 3, 2))


@pytest.mark.parametrize(
    "chain, links_per_task", [(300, graph.EDGES_PER_TASK), (12, 14)]
)
def test_seed_distances_with_task_local_and_join_strategies(
    spark, chain, links_per_task
):
    edges = (
        _make_chain_graph(chain)
        | _make_chain_graph(15, "x")
        | _make_random_graph(10, 40, 50)
    )
    seeds = {"d0", "xd0", "xd14", "n1", "n2", "without links"}
    result = graph.seed_distances(
        make_df(spark, EDGE_SCHEMA, list(edges)),
        make_df(spark, "owner STRING", [(seed,) for seed in seeds]),
        links_per_task,
    )
    assert collect_tuples(
        result, "owner", "hops", "nearest"
    ) == brute_force.seed_distances(edges, seeds)


def test_large_component_edges_are_not_materialized_on_every_hop(spark, monkeypatch):
    materialized_columns = []
    materialize = graph.materialize
    monkeypatch.setattr(
        graph,
        "materialize",
        lambda df: materialized_columns.append(df.columns) or materialize(df),
    )
    edges = _make_chain_graph(24)
    result = graph.seed_distances(
        make_df(spark, EDGE_SCHEMA, list(edges)),
        make_df(spark, "owner STRING", [("d0",)]),
        1,
    )
    assert collect_tuples(
        result, "owner", "hops", "nearest"
    ) == brute_force.seed_distances(edges, {"d0"})
    assert materialized_columns.count(["owner", "element"]) <= 6


def test_find_roots_handles_deep_chains_and_cycles(spark):
    chain = [(str(i), str(i - 1)) for i in range(130)]
    cycles = [("self", "self"), ("a", "b"), ("b", "c"), ("c", "a"), ("tail", "a")]
    roots = graph.find_roots(
        make_df(spark, "id STRING, parent STRING", [*chain, *cycles, ("single", None)])
    )
    expected = (
        [(i, "0", int(i)) for i, _ in chain]
        + [(i, None, None) for i, _ in cycles]
        + [("single", "single", 0)]
    )
    assert collect_tuples(roots, "id", "root", "depth") == sorted(expected)
