"""Document keys, and helpers for joining results computed from a few columns back to the full rows.

A document's key is its ``doc_id`` plus a hash of its text. Rows that match on both are the same document and get the
same result; rows that share an id but differ in text are different documents. Null ids sort last.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, xxhash64

from tillflow.operators.keyed import top_n_per_key

DOC_KEY = ("id", "variant")
WHITESPACE = r"\x20\x09-\x0D"
_NULL_ID_SENTINEL = 2**63 - 1


def key_columns() -> tuple[Column, Column]:
    """Return the non-null key columns ``id`` and ``variant``, which also define the document sort order."""
    return coalesce(col("doc_id").cast("long"), lit(_NULL_ID_SENTINEL)).alias(
        "id"
    ), xxhash64("text").alias("variant")


def to_doc_id(key_id: Column | str = "id") -> Column:
    """Convert a key's ``id`` back to the original, nullable ``doc_id``."""
    return nullif(key_id, lit(_NULL_ID_SENTINEL))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and ``text`` of every row."""
    return docs.select(*key_columns(), "text")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column, *fields: str) -> DataFrame:
    """Evaluate a struct once and add its ``fields`` as columns."""
    temp_col = unique_column_name(df, "result")
    return (
        df.withColumn(temp_col, struct_expr)
        .withColumns({field: col(temp_col)[field] for field in fields})
        .drop(temp_col)
    )


def _join_by_key(
    docs: DataFrame, results: DataFrame, result_col: str, how: str
) -> DataFrame:
    """Join ``results`` on the document key as the struct column ``result_col``.

    Results grow with the corpus and may hold long lists, so they are never broadcast. A shuffle hash join also
    avoids sorting the texts.
    """
    join_condition = [
        key == col(result_col)[field] for key, field in zip(key_columns(), DOC_KEY)
    ]
    return docs.join(
        results.select(struct("*").alias(result_col)).hint("shuffle_hash"),
        join_condition,
        how,
    )


def apply_results(
    docs: DataFrame,
    results: DataFrame,
    transform: Callable[[Column], Column],
    *fields: str,
) -> DataFrame:
    """Left join ``results`` and add the ``fields`` of the struct ``transform(result)``; ``result`` is null if unmatched."""
    result_col = unique_column_name(docs, "found")
    return with_struct_fields(
        _join_by_key(docs, results, result_col, "left"),
        transform(col(result_col)),
        *fields,
    ).drop(result_col)


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose document key appears in ``keys``."""
    return _join_by_key(
        docs, keys.select(*DOC_KEY), unique_column_name(docs, "listed"), "left_semi"
    )


def deduplicate_by_key(
    df: DataFrame, keys: list[Column], order_by: list[Column]
) -> DataFrame:
    """Keep the first row per key, using a temporary rank column that cannot collide with existing columns."""
    rank_col = unique_column_name(df, "place")
    return top_n_per_key(df, keys, order_by, 1, rank_col).drop(rank_col)
