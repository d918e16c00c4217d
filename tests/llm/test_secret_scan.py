"""Tests for secret detection against a brute-force scan with every rule. All keys, tokens and passwords are fake."""

import random
import re

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.rows import collect_tuples
from tillflow.llm.secret_scan import RULES, Rule, find_secrets, redact_secrets
from tillflow.llm.trigram_index import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    candidate_bitmaps,
    trigram_query,
)

SAMPLES = {
    "assign": "API_Key': \"" + "Zz+/" * 3,
    "access": "AKIA" + "Z" * 14,
    "hex": "0a" * 8,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----",
    "github_token": "ghp_" + "Z" * 36,
    "slack_token": "xoxb-" + "Z" * 10,
    "google_key": "AIza" + "Z" * 35,
    "stripe_key": "sk_live_" + "Z" * 16,
    "web_token": ".".join(["eyJ" + "Z" * 8] * 3),
    "url_password": "://someone:made-up@",
}


def _brute_force(rows: list[tuple]) -> list[tuple]:
    def find_spans(text: str) -> list[tuple]:
        matches = [
            (match.start(), rule_index, match.end())
            for rule_index, rule in enumerate(RULES)
            for match in re.finditer(rule.pattern, text, re.ASCII)
            if len(match[rule.group]) >= rule.min_length
        ]
        return [
            (RULES[rule_index].kind, start, end)
            for start, rule_index, end in sorted(matches)
        ]

    return to_sorted_tuples((doc_id, find_spans(text or "")) for doc_id, text in rows)


def _collect_secrets(docs_df, **options) -> list[tuple]:
    return to_sorted_tuples(
        (row.doc_id, list(map(tuple, row.secrets)))
        for row in find_secrets(docs_df, **options).collect()
    )


def _matches_query(text: str, query: TrigramQuery) -> bool:
    term_matches = (
        term in text.lower() if isinstance(term, str) else _matches_query(text, term)
        for term in query.terms
    )
    return all(term_matches) if query.needs_all else any(term_matches)


def test_indexed_scan_matches_brute_force(spark):
    rng = random.Random(1)
    fragments = [*SAMPLES.values(), *(sample[:-1] for sample in SAMPLES.values())]
    fragments += [
        "token",
        "SECRET",
        "paſſword",
        "=",
        ": ",
        "🎧",
        "İ",
        "\n",
        *[" "] * 12,
    ]
    rows = [
        (rng.randrange(-500, 500), "".join(rng.choices(fragments, k=rng.randrange(9))))
        for _ in range(800)
    ]
    expected = _brute_force(rows)
    assert {kind for _, spans in expected for kind, _, _ in spans} == {
        rule.kind for rule in RULES
    }
    assert _collect_secrets(documents(spark, rows)) == expected


def test_match_below_min_length_still_consumes_input(spark):
    docs_df = documents(
        spark, [(1, "token: secret: ZZZZZZZZZZZZ"), (2, "🎧 secret: ZZZZZZZZZZZZ")]
    )
    assert _collect_secrets(docs_df) == [(1, []), (2, [("assign", 2, 22)])]


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    page_boundary_rows = [
        (10 + offset, "." * (4_090 + offset) + SAMPLES["access"]) for offset in range(8)
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *page_boundary_rows,
        (1, "é" * 500_000 + SAMPLES["assign"]),
        (2, f"{SAMPLES['hex']} " * 20_000),
    ]
    rows += [
        (None, SAMPLES["access"]),
        *[(3, SAMPLES["access"])] * 2,
        (3, f"moved {SAMPLES['access']}"),
    ]
    assert _collect_secrets(
        with_conflicting_columns(documents(spark, rows))
    ) == _brute_force(rows)


def test_empty_input_returns_no_rows(spark):
    assert _collect_secrets(documents(spark, [])) == []


def test_redaction_merges_overlapping_secrets(spark):
    rows = [
        (1, f"é token={SAMPLES['hex']}Z and {SAMPLES['access']}."),
        (2, "clean"),
        (3, None),
    ]
    redacted_rows = (
        redact_secrets(with_conflicting_columns(documents(spark, rows)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in redacted_rows] == [
        "é [SECRET] and [SECRET].",
        "clean",
        None,
    ]
    assert_conflicting_columns_preserved(redacted_rows)


def test_persisted_index_prunes_candidates_for_new_rule(spark, tmp_path):
    docs_df = documents(
        spark, [(1, "pin 1234"), (2, "PIN code"), (3, "a spin"), (64, "in nothing")]
    )
    build_index(docs_df).write.parquet(str(tmp_path / "index"))
    index_df = spark.read.parquet(str(tmp_path / "index"))
    rule = Rule("pin", r"pin \d+")
    assert collect_tuples(
        candidate_bitmaps(index_df, [trigram_query(rule.pattern)])
    ) == [(0, [0b110])]
    assert _collect_secrets(docs_df, rules=[rule], index=index_df) == [
        (1, [("pin", 0, 8)]),
        (2, []),
        (3, []),
        (64, []),
    ]


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "abc|x", "(abc)?d", "(abc)*", "a.b.c", r"\p{L}abc", "[a[b]]cd"],
)
def test_pattern_without_required_trigrams_falls_back_to_full_scan(pattern):
    assert trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert [
        rule.kind for rule in RULES if trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng = random.Random(2)

    def generate_pattern(depth: int) -> str:
        atoms = ["a", "b", "C", "ab", "bca", "[ab]", "[^a]", ".", "(?=a)a"]
        atoms += (
            [
                f"({generate_pattern(depth - 1)}|{generate_pattern(depth - 1)})",
                f"(?:{generate_pattern(depth - 1)})",
            ]
            * 2
            if depth
            else []
        )
        quantifiers = [""] * 8 + ["?", "*", "+", "{2}", "{4,}"]
        return "".join(
            rng.choice(atoms) + rng.choice(quantifiers)
            for _ in range(rng.randint(1, 4))
        )

    texts = ["".join(rng.choices("abcC", k=9)) for _ in range(300)]
    num_selective_queries = 0
    for regex in (generate_pattern(1) for _ in range(500)):
        query = trigram_query(regex)
        num_selective_queries += query != MATCH_ALL
        assert all(
            _matches_query(text, query)
            for text in filter(re.compile(regex).search, texts)
        ), regex
    assert num_selective_queries > 100
