"""Tests that BPE encoding and decoding exactly match the ``tokenizers`` library."""

import os
import random
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)
from tests.rows import make_df
from tillflow.llm import bpe
from tillflow.llm.queries import TOKENIZER_FILE, load_default_vocabulary, read_documents


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)))


@pytest.fixture(scope="module")
def vocabulary() -> bpe.Vocabulary:
    return load_default_vocabulary()


def _assert_matches_reference_tokenizer(
    docs, vocabulary: bpe.Vocabulary, reference_tokenizer: Tokenizer
) -> list:
    rows = bpe.encode(docs, vocabulary, and_decode=True).collect()
    expected = reference_tokenizer.encode_batch(
        [row.text or "" for row in rows], add_special_tokens=False
    )
    assert len(rows) == docs.count()
    assert [
        row.text[:200]
        for row, encoding in zip(rows, expected)
        if row.token_ids != encoding.ids
    ] == []
    assert all(row.decoded == (row.text or "") for row in rows)
    return rows


def test_encode_matches_reference_on_sample_documents(
    spark, sample_data, vocabulary, library
):
    _assert_matches_reference_tokenizer(
        read_documents(spark, str(sample_data / "sf0.001")), vocabulary, library
    )


def test_encode_matches_reference_on_fuzzed_text(spark, vocabulary, library):
    rng = random.Random(1)
    whitespace = [
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x1c",
        "\x85",
        "\u00a0",
        "\u1680",
        "\u2003",
        "\u3000",
    ]
    fragments = [
        "the",
        "aaa",
        "'s",
        "'S",
        "'",
        "ll",
        "12",
        "²",
        "!!",
        "é",
        "中文",
        "🎧",
        "\x00",
    ]
    fragments += ["<", "<|endoftext|>", "<|end"]
    texts = [
        "".join(rng.choices(whitespace + fragments, k=rng.randrange(12)))
        for _ in range(5_000)
    ]
    _assert_matches_reference_tokenizer(
        documents(spark, list(enumerate(texts))), vocabulary, library
    )


def test_unicode_letter_and_number_classes_match_reference(spark, vocabulary, library):
    code_points = [code for code in range(0, 0x34000, 3) if not 0xD800 <= code < 0xE000]
    texts = [
        "".join(f"{chr(code)}'s " for code in code_points[start : start + 50])
        for start in range(0, len(code_points), 50)
    ]
    _assert_matches_reference_tokenizer(
        documents(spark, list(enumerate(texts))), vocabulary, library
    )


def test_handles_edge_cases_long_words_and_conflicting_columns(
    spark, vocabulary, library
):
    rng = random.Random(2)
    lengths = [
        bpe.SHORT_WORD_BYTES - 1,
        bpe.SHORT_WORD_BYTES,
        bpe.SHORT_WORD_BYTES + 1,
        20_000,
    ]
    words = [
        "".join(rng.choices(alphabet, k=length))
        for alphabet in ("a", "=", "\n", "etaoin")
        for length in lengths
    ]
    docs = documents(
        spark, [*EDGE_CASE_ROWS, *enumerate(words), (99, "many short words, " * 60_000)]
    )
    assert_conflicting_columns_preserved(
        _assert_matches_reference_tokenizer(
            with_conflicting_columns(docs), vocabulary, library
        )
    )


def test_decode_matches_reference_on_arbitrary_token_ids(spark, vocabulary, library):
    rng = random.Random(3)
    sequences = [
        [rng.choice([rng.randrange(256), rng.randrange(50_300)]) for _ in range(9)]
        for _ in range(500)
    ]
    sequences += [None, [], [50_256, None, -1, 64]]
    for row in bpe.decode(
        make_df(spark, "token_ids ARRAY<INT>", [(ids,) for ids in sequences]),
        vocabulary,
    ).collect():
        ids = [
            token_id
            for token_id in row.token_ids or []
            if token_id is not None and token_id >= 0
        ]
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_handles_empty_input_and_null_text(spark, vocabulary):
    for rows, expected in (([], []), ([(1, None)], [(1, None, [], "")])):
        assert (
            bpe.decode(
                bpe.encode(documents(spark, rows), vocabulary), vocabulary
            ).collect()
            == expected
        )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_vocabulary(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
