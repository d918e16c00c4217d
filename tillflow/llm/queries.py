"""Queries that run each corpus operator with its production settings on the full tables in a data directory."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    transform,
    trim,
)

from tillflow.llm import bpe
from tillflow.llm.documents import DOC_KEY, WHITESPACE, key_columns
from tillflow.llm.exact_dedup import find_exact_duplicate_groups
from tillflow.llm.jaccard_join import find_near_duplicate_groups
from tillflow.llm.language_id import identify_languages, train_language_model
from tillflow.llm.line_dedup import remove_repeated_lines
from tillflow.llm.mixing import Margin, key_term_topic, mix_to_targets, token_count
from tillflow.llm.secret_scan import GENERIC_RULES, find_secrets
from tillflow.llm.sharding import assign_shards, record_size
from tillflow.llm.substring_dedup import remove_repeated_substrings
from tillflow.llm.top_k_search import quantize, top_k_inner_products
from tillflow.llm.work import checkpoint_to_parquet

NUM_SHARDS = 40
NUM_NEIGHBOURS = 5
QUERY_SPACING = 50
# Sample half of all tokens, downweighting large sources and topics by the square root and large languages a bit less.
MIX_FRACTION = 0.5
MIX_MARGINS = (
    Margin("topic", exponent=0.5),
    Margin("lang", exponent=0.7),
    Margin("source", exponent=0.5),
)
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def load_default_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to the TOKENIZER_DIR environment variable."""
    return bpe.load_vocabulary(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER_FILE
    )


def sample_mixture(docs: DataFrame) -> DataFrame:
    """Return each document's key, margins, token count, and production mix ``probability`` and ``selected`` flag."""
    feature_cols = key_term_topic().alias("topic"), token_count().alias("n_tokens")
    features_df = checkpoint_to_parquet(
        docs.select(*key_columns(), "doc_id", "source", "lang", *feature_cols)
    )
    return mix_to_targets(features_df, MIX_MARGINS, MIX_FRACTION, identity=DOC_KEY)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages; return each document's total and removed word counts and a hash of the rest."""
    deduped_df = remove_repeated_substrings(read_documents(spark, data_dir))
    normalized_text = trim(
        regexp_replace("text", rf"[{WHITESPACE}]{{2,}}|[\x09-\x0D]", " ")
    )
    digest = sha2(coalesce(normalized_text, lit("")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 contiguous shards of nearly equal byte size, with a checksum of each text."""
    checksum = crc32(coalesce("text", lit(""))).alias("text_crc32")
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id", record_size().alias("size"), checksum
    )
    sharded_df = assign_shards(
        manifest_df.withColumn("law", lit("bytes")), NUM_SHARDS, col("size")
    )
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def language_mixtures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's languages with a model trained without the ``held_out`` third of the documents."""
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    docs = read_documents(spark, data_dir).withColumn("held_out", held_out)
    predictions_df = identify_languages(
        docs, train_language_model(docs.filter(~col("held_out")))
    )
    return predictions_df.select("doc_id", "held_out", "lang_pred", "score", "lang_mix")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated probability and selection flag for a balanced sample of half of all tokens."""
    return sample_mixture(read_documents(spark, data_dir)).drop(*DOC_KEY)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the three-line windows that occur earlier in the corpus."""
    return remove_repeated_lines(read_documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose texts are identical apart from whitespace, and identify the one to keep in each group."""
    return find_exact_duplicate_groups(read_documents(spark, data_dir))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of the token ids and of the decoded text."""
    return bpe.encode(
        read_documents(spark, data_dir), load_default_vocabulary(), and_decode=True
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a hash of the generic rule matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    generic_kinds = [rule.kind for rule in GENERIC_RULES]
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in generic_kinds
        ),
        sha2(format_spans(filter_by_kind(*generic_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the five other embeddings with the highest inner product after quantization."""
    embeddings_df = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    vectors_df = embeddings_df.select("vec_id", quantize("embedding").alias("vector"))
    return top_k_inner_products(
        vectors_df.filter(col("vec_id") % QUERY_SPACING == 0),
        vectors_df,
        NUM_NEIGHBOURS,
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking pairs with at least 75% Jaccard similarity on five-word shingles."""
    return find_near_duplicate_groups(read_documents(spark, data_dir))
