"""Tests for language identification on unseen mixed-language texts, using three synthetic languages."""

import random

import pytest

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df, collect_tuples
from tillflow.llm.language_id import (
    MAX_LANGUAGES,
    identify_languages,
    filter_by_language_score,
    train_language_model,
)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING"
SYLLABLES = {
    "aa": "ta ki mo na su re".split(),
    "bb": "sch ung ter ach na lü".split(),
    "cc": "да но ри ве ку".split(),
}


def _generate_text(rng: random.Random, **word_counts: int) -> str:
    word_languages = (
        language for language, count in word_counts.items() for _ in range(count)
    )
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for language in word_languages
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (0, _generate_text(rng, **{language: 100}), language)
        for language in SYLLABLES
        for _ in range(20)
    ]
    invalid_rows = [
        (1, None, "aa"),
        (2, "", "aa"),
        (3, "12 34", "bb"),
        (None, "unlabelled words", None),
    ]
    return train_language_model(make_df(spark, SCHEMA, rows + invalid_rows))


def _predict_languages(spark, model, texts: list[str]) -> list:
    return (
        identify_languages(documents(spark, list(enumerate(texts))), model)
        .orderBy("doc_id")
        .collect()
    )


def test_estimates_language_proportions_in_mixed_texts(spark, model):
    rng = random.Random(2)
    mixtures = [
        {"aa": 200},
        {"aa": 150, "bb": 50},
        {"bb": 20, "cc": 180},
        {"aa": 50, "bb": 100, "cc": 50},
    ]
    doc_segments = [
        {
            language: _generate_text(rng, **{language: count})
            for language, count in mixture.items()
        }
        for mixture in mixtures
    ]
    for segments, row in zip(
        doc_segments,
        _predict_languages(
            spark, model, [" ".join(doc.values()) for doc in doc_segments]
        ),
    ):
        total_bytes = sum(len(text.encode()) for text in segments.values())
        proportions = {
            language: len(text.encode()) / total_bytes
            for language, text in segments.items()
        }
        assert dict(row.lang_mix) == pytest.approx(proportions, abs=0.02)
        assert (row.lang_pred, row.score) == tuple(
            row.lang_mix[0]
        ) and row.lang_pred == max(proportions, key=proportions.get)


def test_penalty_excludes_marginal_language(spark, model):
    docs_df = documents(spark, [(1, _generate_text(random.Random(3), aa=100, bb=2))])
    assert dict(identify_languages(docs_df, model).first().lang_mix) == {"aa": 1.0}
    assert set(
        dict(identify_languages(docs_df, model, penalty=0).first().lang_mix)
    ) == {"aa", "bb"}


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    pages = [_generate_text(rng, aa=1_000)] * 150 + [
        _generate_text(rng, bb=1_000).upper()
    ] * 250
    (row,) = _predict_languages(spark, model, [" ".join(pages)])
    assert [component.lang for component in row.lang_mix] == ["bb", "aa"]


def test_handles_edge_case_rows_and_conflicting_columns(spark, model):
    rows = identify_languages(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, (1, "4² + 🎧")])),
        model,
    ).collect()
    assert len(rows) == len(EDGE_CASE_ROWS) + 1
    for row in rows:
        if any(map(str.isalpha, row.text or "")):
            assert row.lang_pred in SYLLABLES and 0 <= row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.lang_mix) == ("und", 0, [])
    assert_conflicting_columns_preserved(rows)


def test_breaks_language_ties_alphabetically(spark):
    tied_model = train_language_model(
        make_df(
            spark,
            SCHEMA,
            [(1, "same words " * 50, language) for language in ("yy", "xx")],
        )
    )
    (row,) = _predict_languages(spark, tied_model, ["same words"])
    assert (row.lang_pred, row.score) == ("xx", 0.5)


def test_filter_keeps_only_texts_with_known_dominant_language(spark, model):
    rng = random.Random(5)
    texts = [
        _generate_text(rng, aa=30),
        _generate_text(rng, aa=60, bb=45, cc=35),
        "γειά σου κόσμε",
        "123",
        None,
    ]
    docs_df = make_df(
        spark, SCHEMA, [(doc_id, text, None) for doc_id, text in enumerate(texts)]
    )
    assert collect_tuples(
        filter_by_language_score(docs_df, model), "doc_id", "lang"
    ) == [(0, "aa")]


def test_handles_empty_training_set_and_empty_input(spark, model):
    empty_model = train_language_model(make_df(spark, SCHEMA, []))
    assert [
        row.lang_pred for row in _predict_languages(spark, empty_model, ["words", None])
    ] == ["und", "und"]
    assert collect_tuples(
        filter_by_language_score(
            documents(spark, [(1, "words"), (2, "42")]), empty_model
        ),
        "doc_id",
    ) == [(1,)]
    assert _predict_languages(spark, model, []) == []


def test_training_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="different values"):
        train_language_model(
            make_df(
                spark, SCHEMA, [(1, "text", str(i)) for i in range(MAX_LANGUAGES + 1)]
            )
        )
