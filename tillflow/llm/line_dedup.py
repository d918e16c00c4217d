"""Deduplicate blocks of lines across a corpus, such as menus and licence blocks, using only Spark SQL."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    flatten,
    get,
    inline,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillflow.llm.documents import DOC_KEY, WHITESPACE, apply_results, key_columns
from tillflow.llm.work import checkpoint_to_parquet, checkpoint_result
from tillflow.operators.keyed import skew_aware_join

WINDOW_LINES = 3
_HASH_COLUMNS = ("high", "low")


def _hash_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``start`` and 128-bit hash of every window with a non-blank line. Each line is hashed once."""

    def hash_line(line: Column) -> Column:
        hashes = [xxhash64(lit(name), line).alias(name) for name in _HASH_COLUMNS]
        return struct(*hashes, line.rlike(f"[^{WHITESPACE}]").alias("filled"))

    def hash_window(_: Column, start: Column) -> Column:
        lines = [get("lines", start + offset) for offset in range(window_lines)]
        hashes = [
            xxhash64(*(line[name] for line in lines)).alias(name)
            for name in _HASH_COLUMNS
        ]
        is_valid = lines[-1].isNotNull() & array_contains(
            array(*(line["filled"] for line in lines)), True
        )
        return struct(start.alias("start"), *hashes, is_valid.alias("counts"))

    hashed_df = docs.select(
        *key_columns(), transform(split("text", "\n"), hash_line).alias("lines")
    )
    return (
        hashed_df.select(*DOC_KEY, inline(transform("lines", hash_window)))
        .filter("counts")
        .drop("counts")
    )


def _find_duplicate_windows(docs: DataFrame, window_lines: int) -> DataFrame:
    """Return the ``starts`` of windows that also occur earlier in the corpus, with one row per affected document."""
    windows_df = checkpoint_to_parquet(_hash_windows(docs, window_lines))
    position = struct(*DOC_KEY, "start")
    stats_df = windows_df.groupBy(*_HASH_COLUMNS).agg(
        F.min(position).alias("first"), count("*").alias("copies")
    )
    duplicates_df = skew_aware_join(
        windows_df, stats_df.filter(col("copies") > 1), _HASH_COLUMNS
    ).filter(position > col("first"))
    return duplicates_df.groupBy(*DOC_KEY).agg(collect_set("start").alias("starts"))


def remove_repeated_lines(
    docs: DataFrame, window_lines: int = WINDOW_LINES, with_counts: bool = True
) -> DataFrame:
    """Remove from ``text`` every line in a window of ``window_lines`` lines that also starts earlier in the corpus.

    Lines are split on line feeds and compared exactly. "Earlier" means in a document with a smaller ``doc_id``, or at
    a lower line number in the same document. Windows overlap, so a duplicate block is removed in full, while a line
    that recurs in a different context is kept. ``with_counts`` adds ``n_lines`` (before removal) and ``n_removed``.

    All rows are returned. A null text has no lines and stays null. A text with fewer lines than a window is unchanged,
    regardless of length. All-blank windows do not count as duplicates. Duplicate rows are treated as one document and
    get the same result, different texts with the same id are ordered by hash, and null ids sort last.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")

    def remove_lines(duplicates: Column) -> Column:
        spans = transform(
            duplicates["starts"],
            lambda start: sequence(start, start + (window_lines - 1)),
        )
        removed_idx = array_distinct(flatten(spans))

        def rebuild_text(lines: Column) -> Column:
            kept_lines = transform(
                array_except(sequence(lit(0), size(lines) - 1), removed_idx),
                lambda i: lines[i],
            )
            return struct(
                when(duplicates.isNull(), col("text"))
                .otherwise(array_join(kept_lines, "\n"))
                .alias("text"),
                coalesce(array_size(lines), lit(0)).cast("long").alias("n_lines"),
                coalesce(array_size(removed_idx), lit(0))
                .cast("long")
                .alias("n_removed"),
            )

        # Bind the lines to a lambda argument so the text is split once rather than on every line lookup.
        return transform(array(split("text", "\n")), rebuild_text)[0]

    duplicates_df = checkpoint_result(
        docs.sparkSession, lambda: _find_duplicate_windows(docs, window_lines)
    )
    return apply_results(
        docs,
        duplicates_df,
        remove_lines,
        "text",
        *(["n_lines", "n_removed"] if with_counts else []),
    )
