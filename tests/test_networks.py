"""Test graph queries that cannot be expressed in SQL against brute-force implementations."""

from collections import Counter

import pytest

from tests import brute_force
from tests.comparison import run_reference_sql
from tests.rows import collect_tuples
from tillflow.plans.coupons.queries import abuse_link_distance, dense_abuse_core
from tillflow.plans.devices.queries import page_importance


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, sample_data, awkward_data) -> str:
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.01")


def test_distance_to_confirmed_abuse_matches_brute_force(spark, data_dir):
    seed_devices = {
        mid
        for mid, is_abuse in run_reference_sql("FROM verdicts", data_dir)
        if is_abuse
    }
    expected = brute_force.seed_distances(
        set(run_reference_sql("FROM device_links", data_dir)), seed_devices
    )
    assert collect_tuples(abuse_link_distance(spark, data_dir)) == expected


def test_coupon_claim_bipartite_core_matches_brute_force(spark, data_dir):
    edges = run_reference_sql(
        "SELECT mid, uid FROM device_events WHERE evid = 'coupon' AND uid IS NOT NULL",
        data_dir,
    )
    core_edges = brute_force.bipartite_core(set(edges), 3, 2)
    degrees = Counter(
        node for edge in core_edges for node in zip(("device", "account"), edge)
    )
    assert collect_tuples(dense_abuse_core(spark, data_dir)) == sorted(
        (*node, degree) for node, degree in degrees.items()
    )


def test_pagerank_matches_brute_force(spark, data_dir):
    transitions = run_reference_sql(
        "SELECT pgid, npgid FROM event_logs WHERE pgid IS NOT NULL AND npgid IS NOT NULL",
        data_dir,
    )
    pages = page_importance(spark, data_dir).collect()
    assert {page.page_id: page.score for page in pages} == pytest.approx(
        brute_force.page_rank(transitions), rel=1e-7
    )
    assert Counter({page.page_id: page.moves_in for page in pages}) == Counter(
        target for _, target in transitions
    )
