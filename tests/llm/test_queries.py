"""Tests for the predefined corpus queries on the sample tables."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tests.comparison import assert_rows_equal
from tests.rows import collect_tuples
from tillflow.llm import queries, statements

REFERENCE_SQL = {
    "substring_dedup": statements.SUBSTRING_DEDUP_SQL,
    "line_dedup": statements.LINE_DEDUP_SQL,
    "exact_dedup": statements.EXACT_DEDUP_SQL,
    "nearest_vectors": statements.TOP_K_INNER_PRODUCT_SQL,
    "jaccard_groups": statements.NEAR_DEDUP_SQL,
}


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


@pytest.fixture(scope="module")
def docs(data_dir) -> list[dict]:
    return pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, data_dir, together, name):
    def check(query: str) -> None:
        connection = duckdb.connect()
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        assert_rows_equal(
            getattr(queries, query)(spark, data_dir),
            connection.sql(REFERENCE_SQL[query]).to_arrow_table(),
        )

    together(check)


def test_shard_manifest_covers_every_document(spark, data_dir, docs):
    manifest = queries.balanced_shards(spark, data_dir).orderBy("doc_id").collect()
    encoded_texts = [doc["text"].encode() for doc in docs]
    assert [(row.size, row.text_crc32) for row in manifest] == [
        (len(text) + 16, zlib.crc32(text)) for text in encoded_texts
    ]
    assert {(row.law, row.shard, row.grown_shard) for row in manifest} == {
        ("bytes", n, None) for n in range(40)
    }


def test_predicts_held_out_languages_without_label_leakage(
    spark, data_dir, docs, tmp_path
):
    held_out = [zlib.crc32(str(doc["doc_id"]).encode()) % 3 == 1 for doc in docs]
    predictions = queries.language_mixtures(spark, data_dir).orderBy("doc_id").collect()
    assert [row.held_out for row in predictions] == held_out
    assert sum(
        row.lang_pred == doc["lang"]
        for row, doc in zip(predictions, docs)
        if row.held_out
    ) > 0.98 * sum(held_out)

    relabelled_docs = [
        doc | {"lang": "xx", "source": "xx"} if is_held_out else doc
        for doc, is_held_out in zip(docs, held_out)
    ]
    pq.write_table(
        pa.Table.from_pylist(relabelled_docs), tmp_path / "documents.parquet"
    )
    assert (
        queries.language_mixtures(spark, str(tmp_path)).orderBy("doc_id").collect()
        == predictions
    )


def test_production_mix_matches_target_margins(spark, data_dir):
    mixed_pdf = (
        queries.source_mixing(spark, data_dir)
        .toPandas()
        .eval("expected = probability * n_tokens")
    )
    for margin in queries.MIX_MARGINS:
        totals = mixed_pdf.groupby(margin.column, dropna=False)[
            ["n_tokens", "expected"]
        ].sum()
        weights = totals.n_tokens**margin.exponent
        capped_targets = (0.5 * totals.n_tokens.sum() * weights / weights.sum()).clip(
            upper=totals.n_tokens
        )
        assert (
            totals.expected - capped_targets
        ).abs().max() < 0.001 * totals.n_tokens.sum()


def test_token_digests_match_tokenizers_library(spark, data_dir, docs):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE))
    )
    encodings = tokenizer.encode_batch(
        [doc["text"] for doc in docs], add_special_tokens=False
    )
    assert collect_tuples(queries.bpe_round_trip(spark, data_dir)) == [
        (
            doc["doc_id"],
            len(encoding.ids),
            _sha256(",".join(map(str, encoding.ids))),
            _sha256(doc["text"]),
        )
        for doc, encoding in zip(docs, encodings)
    ]


def test_generic_secrets_match_brute_force_scan(spark, data_dir, docs):
    assignment_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = {
        "assign": (assignment_pattern, 2, 12),
        "access": ("AKIA[A-Z0-9]+", 0, 18),
        "hex": ("[0-9a-f]+", 0, 16),
    }
    results = queries.secret_scan(spark, data_dir).orderBy("doc_id").collect()
    for row, doc in zip(results, docs, strict=True):
        spans = [
            (kind, *match.span())
            for kind, (pattern, group, min_length) in rules.items()
            for match in re.finditer(pattern, doc["text"], re.ASCII)
            if len(match[group]) >= min_length
        ]
        serialized_spans = ",".join(
            "{}:{}:{}".format(*span) for span in sorted(spans, key=lambda span: span[1])
        )
        assert row[1:5] == (
            *(sum(span[0] == kind for span in spans) for kind in rules),
            _sha256(serialized_spans),
        )
        assert set(row.spans.split(",")) >= set(serialized_spans.split(",")) - {""}
    assert any(row.n_assign for row in results)
