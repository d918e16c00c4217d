"""Exact deduplication of texts, ignoring whitespace, in two passes with a Bloom filter.

The first pass builds a filter of the hashes that may occur more than once. In the second, rows not in the filter are
guaranteed unique and pass straight through; only the rest are shuffled and compared by SHA-256. The filter never
exceeds ``max_filter_bytes``. It needs about one byte per duplicated text, plus one per fifty rows. A smaller filter
lets more rows into the shuffle but does not change the result.

Within a duplicate group, the row with the most code points is kept, with ties broken by smallest ``doc_id``, nulls
last. Null, empty and blank texts are duplicates of each other. Texts are hashed in full regardless of length. Identical
rows are treated like any other duplicates, so exactly one row per group is kept.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    xxhash64,
)

from tillflow.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from tillflow.llm.documents import (
    WHITESPACE,
    key_columns,
    deduplicate_by_key,
    to_doc_id,
    unique_column_name,
)
from tillflow.llm.work import checkpoint_to_parquet
from tillflow.operators.keyed import skew_aware_join


def _text_digest() -> Column:
    return sha2(regexp_replace(coalesce("text", lit("")), f"[{WHITESPACE}]+", ""), 256)


def _precedence() -> list[Column]:
    return [(-coalesce(length("text"), lit(0))).alias("brevity"), *key_columns()]


def _build_duplicate_prefilter(
    df: DataFrame, digest_col: str, max_filter_bytes: int
) -> Column:
    """Run the first pass and return a predicate matching every row with a repeated digest, with few false positives."""
    key = xxhash64(digest_col)
    bloom_filter = build_bloom_filter(
        df.select(key.alias("key")),
        df.count(),
        repeated_only=True,
        max_bytes=max_filter_bytes,
    )
    return bloom_filter.may_contain(key)


def find_exact_duplicate_groups(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return each row's ``doc_id``, ``keep_id`` (the retained row's id), ``group_size``, ``kept`` and ``text_sha256``."""
    rank = struct(*_precedence(), monotonically_increasing_id().alias("serial"))
    hashed = checkpoint_to_parquet(
        docs.select("doc_id", _text_digest().alias("text_sha256"), rank.alias("rank"))
    )
    is_candidate = _build_duplicate_prefilter(hashed, "text_sha256", max_filter_bytes)

    singletons = hashed.filter(~is_candidate).withColumns(
        {"best": col("rank"), "group_size": lit(1).cast("long")}
    )
    candidates = checkpoint_to_parquet(hashed.filter(is_candidate))
    groups = candidates.groupBy("text_sha256").agg(
        F.min("rank").alias("best"), count("*").alias("group_size")
    )
    return singletons.unionByName(
        skew_aware_join(candidates, groups, ["text_sha256"])
    ).select(
        "doc_id",
        to_doc_id("best.id").alias("keep_id"),
        "group_size",
        (col("rank") == col("best")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Keep one full row per duplicate group. The text of a unique document is almost never shuffled."""
    digest_col = unique_column_name(docs, "digest")
    hashed = docs.withColumn(digest_col, _text_digest())
    is_candidate = _build_duplicate_prefilter(hashed, digest_col, max_filter_bytes)
    return (
        hashed.filter(~is_candidate)
        .union(
            deduplicate_by_key(
                hashed.filter(is_candidate), [col(digest_col)], _precedence()
            )
        )
        .drop(digest_col)
    )
