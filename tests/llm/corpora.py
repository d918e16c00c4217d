"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.rows import make_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = (
    "id variant key result found Listed place row part serial bytes rows first placed digest rank node cell lines "
    "spans tokens factor value_0 verdict block bitmaps group a.b"
).split()

# Nulls, blank texts, a duplicate row, different texts sharing an ID, and unusual characters.
EDGE_CASE_ROWS = [
    (-7, None),
    (-6, ""),
    (-5, " \t\n\x0b\x0c\r"),
    (-4, "one row that is there twice"),
    (-4, "one row that is there twice"),
    (-3, "first text of a shared id"),
    (-3, "second text under that same number"),
    (-2, "nul\x00byte no\u00a0break 𠮷野家 🎧 é İstanbul"),
    (None, "a text that has no id at all"),
    (None, None),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame of (doc_id, text) rows with up to three partitions."""
    return make_df(spark, "doc_id BIGINT, text STRING", rows).coalesce(3)


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(
        {name: lit(f"my {name}") for name in CONFLICTING_COLUMN_NAMES}
    )


def assert_conflicting_columns_preserved(rows: list) -> None:
    assert rows and all(
        row[name] == f"my {name}" for row in rows for name in CONFLICTING_COLUMN_NAMES
    )


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_words(
    rng: random.Random, num_words: int, vocabulary: int = 5_000
) -> list[str]:
    """Generate words of varying length with a skewed frequency distribution."""
    word_ids = (int(vocabulary ** rng.random()) for _ in range(num_words))
    return [f"w{word_id}" + "é" * (word_id % 7) for word_id in word_ids]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Create a near duplicate by randomly replacing, inserting or deleting words."""
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randrange(2)] = [
            f"x{rng.randrange(10**6)}"
        ] * rng.randrange(2)
    return words


def to_sorted_tuples(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
