"""Tests for raked sampling probabilities against a dense reference fit, and for the resulting samples."""

import numpy as np
import pytest

from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_tuples
from tillflow.llm.mixing import Margin, key_term_topic, mix_to_targets, token_count

SCHEMA = "doc_id BIGINT, source STRING, lang STRING, topic INT, n_tokens BIGINT"
TARGETS = {
    "source": {"web": 5, "books": 3, "code": 2},
    "lang": {"en": 0.6, "de": 0.4},
    "topic": {0: 1, 1: 1, 2: 1},
}


def _make_corpus() -> list[tuple]:
    """Generate rows with correlated source, language and topic, so the margins must be fitted jointly."""
    rng, rows = np.random.default_rng(1), []
    for doc_id in range(20_000):
        source = str(rng.choice(["web", "books", "code"], p=[0.7, 0.2, 0.1]))
        lang = "en" if rng.random() < (0.85 if source == "web" else 0.5) else "de"
        topic = int(
            rng.choice(3, p=[0.5, 0.3, 0.2] if lang == "en" else [0.2, 0.3, 0.5])
        )
        rows.append((doc_id, source, lang, topic, int(rng.integers(1, 200))))
    return rows


@pytest.mark.parametrize("small_table", [100, 0])
def test_mix_matches_all_target_margins(spark, small_table):
    margins = [Margin(column, weights) for column, weights in TARGETS.items()]
    mixed_pdf = mix_to_targets(
        make_df(spark, SCHEMA, _make_corpus()), margins, 0.2, small_table=small_table
    ).toPandas()

    token_budget = 0.2 * mixed_pdf.n_tokens.sum()
    expected_probs = np.ones(len(mixed_pdf))
    for _ in range(50):
        for column, weights in TARGETS.items():
            target = (
                mixed_pdf[column].map(weights) / sum(weights.values()) * token_budget
            )
            expected_probs = (
                expected_probs
                * target
                / (expected_probs * mixed_pdf.n_tokens)
                .groupby(mixed_pdf[column])
                .transform("sum")
            )
    assert np.allclose(mixed_pdf.probability, expected_probs, rtol=1e-3)
    for column, weights in TARGETS.items():
        sampled_weights = (
            mixed_pdf[mixed_pdf.selected].groupby(column).n_tokens.sum()
            / token_budget
            * sum(weights.values())
        )
        assert sampled_weights.to_dict() == pytest.approx(weights, rel=0.1)


def test_exponent_downweights_large_groups_and_probability_is_capped_at_one(spark):
    df = make_df(
        spark, SCHEMA, [(1, "large", "en", 0, 900), (2, "small", "en", 0, 100)]
    )
    assert collect_tuples(
        mix_to_targets(df, [Margin("source", exponent=0.5)], 0.3), "probability"
    ) == [(0.25,), (0.75,)]
    assert collect_tuples(
        mix_to_targets(df, [Margin("source", exponent=0)], 0.9), "probability"
    ) == [(0.5,), (1.0,)]


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [(1, None, None, None, 10**12)] * 2 + [(None, "web", "en", 0, 2 * 10**12)]
    rows += [(2, "unwanted", "en", 0, 4 * 10**12)]
    rows += [
        (3, "web", "en", 0, 0),
        (4, "web", "en", 0, None),
        (5, "empty", "en", 0, 0),
    ]
    margins = [Margin("source", {None: 3, "web": 1, "absent": 9})]
    mixed_rows = mix_to_targets(
        with_conflicting_columns(make_df(spark, SCHEMA, rows)), margins, 0.25
    ).collect()
    assert len(mixed_rows) == len(rows)
    assert {row.doc_id: row.probability for row in mixed_rows} == {
        1: 0.75,
        None: 0.25,
        2: 0,
        3: 0,
        4: 0,
        5: 0,
    }
    assert not any(row.selected for row in mixed_rows if row.probability == 0)
    assert len({row.selected for row in mixed_rows if row.doc_id == 1}) == 1
    assert_conflicting_columns_preserved(mixed_rows)


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = make_df(spark, SCHEMA, _make_corpus()[:300])
    margins = [Margin("source")]
    settings = (1, 0), (5, 0), (1, 1)
    mixed_dfs = [
        mix_to_targets(df.repartition(num_partitions), margins, 0.5, seed=seed)
        for num_partitions, seed in settings
    ]
    baseline, repartitioned, reseeded = (
        collect_tuples(mixed_df.where("selected"), "doc_id") for mixed_df in mixed_dfs
    )
    assert baseline == repartitioned != reseeded


def test_empty_input_returns_no_rows(spark):
    assert (
        mix_to_targets(make_df(spark, SCHEMA, []), [Margin("source")], 0.5).collect()
        == []
    )


def test_computes_token_counts_and_topics(spark):
    texts = [
        "Harbour ships, harbour cranes and containers",
        "the\tharbour\n",
        "harbour " * 200_000,
    ]
    texts += ["so short", "", None]
    features_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", token_count(), key_term_topic(topics=1_000)
    )
    _, token_counts, topics = zip(*collect_tuples(features_df))
    assert token_counts == (6, 2, 200_000, 2, 0, 0)
    assert (
        topics[0] == topics[1] == topics[2]
        and topics[0] is not None
        and topics[3:] == (None, None, None)
    )
