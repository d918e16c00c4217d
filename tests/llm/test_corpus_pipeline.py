"""End-to-end tests for the corpus pipeline and edge-case tests for each stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_conflicting_columns_preserved,
    to_sorted_tuples,
    with_conflicting_columns,
    split_words,
)
from tests.rows import make_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
STAGES = dict(corpus_pipeline.STAGES)


def test_pipeline_applies_every_stage(spark, sample_data, tmp_path, monkeypatch):
    sample = pq.read_table(sample_data / "sf0.001" / "documents.parquet")
    original = next(doc for doc in sample.to_pylist() if doc["text"].count("\n") > 8)
    injected_texts = {
        1_001: "12345 67890",
        1_002: original["text"],
        1_003: original["text"].replace("\n", " ") + " more",
        1_004: original["text"]
        + "\n"
        + " ".join(reversed(split_words(original["text"]))),
    }
    injected_docs = [
        original | {"doc_id": doc_id, "text": text}
        for doc_id, text in injected_texts.items()
    ]
    pq.write_table(
        pa.Table.from_pylist(sample.to_pylist() + injected_docs, sample.schema),
        tmp_path / "documents.parquet",
    )

    stage_inputs = {}

    def make_spy_stage(name: str):
        def stage(session, docs, sf_dir):
            assert docs.columns == sample.column_names
            stage_inputs[name] = {row.doc_id: row for row in docs.collect()}
            return STAGES[name](session, docs, sf_dir)

        return name, stage

    monkeypatch.setattr(corpus_pipeline, "STAGES", list(map(make_spy_stage, STAGES)))
    tokenized = corpus_pipeline.run(spark, str(tmp_path)).collect()

    _, language_filtered, line_deduped, near_deduped, sampled = stage_inputs.values()
    assert set(stage_inputs["language_id"]) - set(language_filtered) == {1_001}
    assert (
        1_002 not in line_deduped and line_deduped[1_003].text == injected_texts[1_003]
    )
    assert line_deduped[1_004].text == injected_texts[1_004].split("\n")[-1]
    assert all(row.n_chars == len(row.text) for row in line_deduped.values())
    assert 1_003 not in near_deduped and {original["doc_id"], 1_004} <= set(
        near_deduped
    )
    assert 0.3 < len(sampled) / len(near_deduped) < 0.7 and all(
        near_deduped[doc_id] == row for doc_id, row in sampled.items()
    )
    assert sorted(row.doc_id for row in tokenized) == sorted(sampled)
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in tokenized
    )


def test_interrupted_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    pq.write_table(pa.table({"doc_id": [1, 2, 3]}), tmp_path / "documents.parquet")
    calls = []

    def make_drop_stage(doc_id: int):
        def stage(session, docs, sf_dir):
            calls.append(doc_id)
            if calls == [1, 2]:
                raise OSError("power cut")
            return docs.filter(docs.doc_id != doc_id)

        return f"without_{doc_id}", stage

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [make_drop_stage(1), make_drop_stage(2)]
    )
    paths = str(tmp_path), str(tmp_path / "stages")
    with pytest.raises(OSError, match="power cut"):
        corpus_pipeline.run_with_checkpoints(spark, *paths)
    assert corpus_pipeline.run_with_checkpoints(spark, *paths) == {
        "documents": 3,
        "without_1": 2,
        "without_2": 1,
    }
    assert calls == [1, 2, 2]

    (tmp_path / "torn" / "1_without_1").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="unfinished"):
        corpus_pipeline.run_with_checkpoints(
            spark, str(tmp_path), str(tmp_path / "torn")
        )


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_cases_and_conflicting_columns(spark, together, name):
    texts = [
        *EDGE_CASE_ROWS,
        (1, "a very long text " * 100_000),
        *((doc_id, f"a text {doc_id}") for doc_id in range(2, 30)),
    ]
    rows = [
        (*row, "en" if index % 9 else None, None if index % 2 else "web", None)
        for index, row in enumerate(texts)
    ]
    non_blank_rows = [row for row in texts if split_words(row[1])]
    expected_by_stage = {
        "line_dedup": non_blank_rows,
        "jaccard_join": set(texts),
        "bpe": texts,
    }

    def check(stage: str) -> None:
        docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
        result_df = STAGES[stage](spark, docs, "")
        output_rows = result_df.collect()
        assert_conflicting_columns_preserved(output_rows)
        if stage == "bpe":
            assert len(output_rows) == len(texts) and all(
                row.round_trip for row in output_rows
            )
            return
        assert result_df.dtypes == docs.dtypes
        if stage in expected_by_stage:
            assert to_sorted_tuples(row[:2] for row in output_rows) == to_sorted_tuples(
                expected_by_stage[stage]
            )
        else:
            assert {row[:2] for row in output_rows} <= set(non_blank_rows)
            assert sum(row.doc_id == -4 for row in output_rows) in (0, 2)

    together(check)


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_empty_input(spark, together, name):
    def check(stage: str) -> None:
        assert STAGES[stage](spark, make_df(spark, SCHEMA, []), "").collect() == []

    together(check)
