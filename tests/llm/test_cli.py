"""End-to-end tests for each CLI command, with Parquet input and output."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tillflow.llm.cli import main, parse_margin
from tillflow.llm.mixing import Margin
from tillflow.llm.queries import TOKENIZER_FILE

# The password is a dummy test value.
TEXTS = [
    "one two\nthree",
    "one two three",
    "ONE two\nthree",
    "password = madeUpForTheTest",
    "12345",
]
DOCS = {
    "doc_id": [1, 2, 3, 4, 5],
    "text": TEXTS,
    "source": ["web", "web", "web", "code", "code"],
}


@pytest.fixture
def run(spark, tmp_path):
    """Run a command on ``DOCS`` or a given table and return the output rows sorted by the first column."""

    def run_command(command: str, *options: object, table: dict = DOCS) -> list[dict]:
        input_path = tmp_path / f"{command}.parquet"
        output_path = tmp_path / command
        pq.write_table(pa.table(table), input_path)
        main([command, str(input_path), str(output_path), *map(str, options)])
        output_table = pq.read_table(output_path)
        return output_table.sort_by(output_table.column_names[0]).to_pylist()

    return run_command


@pytest.mark.parametrize(
    "command, column, expected",
    [
        ("drop-copies", "doc_id", [1, 3, 4, 5]),
        ("drop-near-copies --shingle-words 2", "doc_id", [1, 4, 5]),
        ("strip-lines --window-lines 1", "text", [*TEXTS[:2], "ONE two", *TEXTS[3:]]),
        ("strip-passages --min-words 2", "n_removed", [0, 3, 2, 0, 0]),
        ("secrets --redact", "text", [*TEXTS[:3], "[SECRET]", TEXTS[4]]),
        ("mix --fraction 1 --balance source:web=1", "doc_id", [1, 2, 3]),
        ("shard --shards 2", "shard", [0, 0, 0, 1, 1]),
    ],
)
def test_command_writes_expected_output(run, command, column, expected):
    assert [row[column] for row in run(*command.split())] == expected


def test_predicts_language_of_unlabelled_documents(run, tmp_path):
    pq.write_table(
        pa.table({"text": ["one two three " * 20], "lang": ["en"]}),
        tmp_path / "labelled",
    )
    output_rows = run("keep-languages", "--labelled", tmp_path / "labelled")
    assert [(row["doc_id"], row["lang"]) for row in output_rows] == [
        (1, "en"),
        (2, "en"),
        (3, "en"),
    ]


def test_encode_decode_round_trip(run):
    tokenizer_args = "--tokenizer", Path(os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    encoded = pa.Table.from_pylist(run("encode", *tokenizer_args)).to_pydict()
    assert [
        row["decoded"] for row in run("decode", *tokenizer_args, table=encoded)
    ] == TEXTS


def test_nearest_returns_top_k_neighbors(run, tmp_path):
    pq.write_table(
        pa.table({"vec_id": [9], "embedding": [[0.0, 1.0]]}), tmp_path / "queries"
    )
    embeddings = {"vec_id": [1, 2], "embedding": [[1.0, 0.0], [0.5, 0.5]]}
    neighbors = run(
        "nearest", "--queries", tmp_path / "queries", "-k", 1, table=embeddings
    )
    assert neighbors == [{"query_id": 9, "rank": 1, "vec_id": 2, "score": 256 * 128}]


def test_fails_fast_when_output_exists(spark, tmp_path):
    with pytest.raises(SystemExit, match="exists already"):
        main(["drop-copies", str(tmp_path / "missing"), str(tmp_path)])


def test_parse_margin_accepts_exponent_or_weights():
    assert parse_margin("source:0.5") == Margin("source", exponent=0.5)
    assert parse_margin("lang:en=3,de=1") == Margin("lang", {"en": 3, "de": 1})
