"""Sample a corpus to match target token shares by source, language and topic, using only Spark SQL.

Token counts are aggregated into cells, one per combination of margin values. Iterative proportional fitting (raking)
then scales the cells' sampling rates to match each margin in turn until they converge. Each document is sampled at
the rate of its cell.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    greatest,
    least,
    lit,
    lower,
    pmod,
    regexp_count,
    regexp_extract_all,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillflow.llm.documents import WHITESPACE, unique_column_name
from tillflow.llm.work import (
    MAX_BROADCAST_ROWS,
    broadcast_if_small,
    checkpoint_to_parquet,
    checkpoint_result,
)
from tillflow.operators.keyed import skew_aware_join

TOPICS = 16
_MAX_ITERATIONS = 60
_ITERATIONS_PER_SMALL_JOB = 6
_TOLERANCE = 1e-3
_MAX_SCALE_FACTOR = 1e6


@dataclass(frozen=True)
class Margin:
    """The target distribution over one column's values, including null.

    ``weights`` gives relative weights in any scale; omitted values get weight 0. Without it, a value's share is
    proportional to its token count raised to ``exponent``: 1 preserves the corpus distribution, 0 makes it uniform.
    """

    column: str
    weights: Mapping[object, float] | None = None
    exponent: float = 1.0

    def weight(self, value: Column, tokens: Column) -> Column:
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        cases = (
            when(value.eqNullSafe(key), float(weight))
            for key, weight in self.weights.items()
        )
        return coalesce(*cases, lit(0.0))


def token_count(text: Column | str = "text") -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return coalesce(regexp_count(text, lit(f"[^{WHITESPACE}]+")), lit(0)).cast("long")


def key_term_topic(text: Column | str = "text", topics: int = TOPICS) -> Column:
    """Derive a topic id by hashing the text's most frequent long word, for corpora without topic labels.

    Ties are broken by the smallest hash. The result is null if the text has no word of at least seven letters.
    """

    def make_state(
        last_term: Column, run_length: Column, best_term: Column, longest_run: Column
    ) -> Column:
        return struct(
            last_term.alias("last"),
            run_length.alias("run"),
            best_term.alias("best"),
            longest_run.alias("longest"),
        )

    def update_state(acc: Column, term: Column) -> Column:
        run_length = when(term == acc["last"], acc["run"] + 1).otherwise(1)
        best_term = when(run_length > acc["longest"], term).otherwise(acc["best"])
        return make_state(
            term, run_length, best_term, greatest(run_length, acc["longest"])
        )

    long_words = regexp_extract_all(text, lit(r"\p{L}{7,}"), 0)
    terms = sort_array(transform(long_words, lambda word: xxhash64(lower(word))))
    null_term = lit(None).cast("long")
    key_term = aggregate(
        terms,
        make_state(null_term, lit(0), null_term, lit(0)),
        update_state,
        lambda acc: acc["best"],
    )
    return pmod(key_term, lit(topics)).cast("int")


def _with_margin_total(
    cells_df: DataFrame, value_col: str, amount: Column, is_small: bool
) -> DataFrame:
    """Set ``total`` to the sum of ``amount`` over the cells with the same value in ``value_col``.

    A small table is summed in a single partition to avoid a shuffle. A large table uses a skew-aware join because one
    value may account for most of the cells.
    """
    if is_small:
        return cells_df.coalesce(1).withColumn(
            "total", F.sum(amount).over(Window.partitionBy(value_col))
        )
    cells_df = checkpoint_to_parquet(cells_df.drop("total"))
    return skew_aware_join(
        cells_df,
        cells_df.groupBy(value_col).agg(F.sum(amount).alias("total")),
        [value_col],
    )


def _rake(
    cells_df: DataFrame, margins: Sequence[Margin], fraction: float, small_table: int
) -> DataFrame:
    """Fit the sampling ``probability`` of each cell (``value_0``, ``value_1``, ..., ``tokens``)."""
    cells_df = checkpoint_to_parquet(cells_df)
    value_cols = [f"value_{i}" for i in range(len(margins))]
    is_small = cells_df.count() <= small_table
    tokens = col("tokens")
    total = col("total")
    probability = least(col("factor"), lit(1.0))

    for value_col, margin in zip(value_cols, margins):
        weight = margin.weight(col(value_col), total)
        # Also prorate each value's weight across its cells so it is counted once when they are summed.
        weight_cols = {
            f"weight_of_{value_col}": weight,
            f"part_of_{value_col}": weight * tokens / total,
        }
        cells_df = _with_margin_total(
            cells_df, value_col, tokens, is_small
        ).withColumns(weight_cols)
    total_tokens, *total_weights = cells_df.agg(
        F.sum(tokens), *(F.sum(f"part_of_{value_col}") for value_col in value_cols)
    ).first()

    cells_df = cells_df.withColumn("factor", lit(float(fraction)))
    iterations_per_job = _ITERATIONS_PER_SMALL_JOB if is_small else 1
    for iteration in range(1, _MAX_ITERATIONS + 1):
        cells_df = cells_df.withColumn("before", probability)
        for value_col, total_weight in zip(value_cols, total_weights):
            target = col(f"weight_of_{value_col}") * (
                fraction * total_tokens / total_weight if total_weight else 0.0
            )
            factor = least(
                col("factor") * zeroifnull(try_divide(target, total)),
                lit(_MAX_SCALE_FACTOR),
            )
            cells_df = _with_margin_total(
                cells_df, value_col, probability * tokens, is_small
            ).withColumn("factor", factor)
        if iteration % iterations_per_job == 0:
            cells_df = checkpoint_to_parquet(cells_df)
            if cells_df.filter(
                F.abs(probability - col("before")) > _TOLERANCE * probability
            ).isEmpty():
                break
    return cells_df.select(*value_cols, F.round(probability, 12).alias("probability"))


def mix_to_targets(
    df: DataFrame,
    margins: Sequence[Margin],
    fraction: float,
    tokens_col: str = "n_tokens",
    identity: Sequence[str] = ("doc_id",),
    seed: int = 0,
    small_table: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Add a sampling ``probability`` and a ``selected`` flag to each row so the sample matches all ``margins``.

    The sample is expected to contain ``fraction`` of all tokens. Sampling is without replacement: a value with too few
    tokens for its target is included in full. If targets conflict, the last margin takes precedence.

    Sampling uses a hash of ``seed`` and the ``identity`` columns, so it is deterministic across retries. Duplicate
    rows each count towards the totals and are selected together. Null is treated as a regular value in margin and
    identity columns. Rows without tokens have probability 0, and very long rows are sampled at their cell's rate.
    """
    if not margins or not 0 < fraction <= 1:
        raise ValueError(
            "give at least one margin, and a fraction above 0 and at most 1"
        )
    value_cols = [
        col(margin.column).alias(f"value_{i}") for i, margin in enumerate(margins)
    ]
    cells_df = (
        df.groupBy(*value_cols)
        .agg(F.sum(greatest(tokens_col, lit(0))).alias("tokens"))
        .filter(col("tokens") > 0)
    )
    rates_df = checkpoint_result(
        df.sparkSession, lambda: _rake(cells_df, margins, fraction, small_table)
    )

    cell_col = unique_column_name(df, "cell")
    join_conditions = [
        value_col.eqNullSafe(col(cell_col)[f"value_{i}"])
        for i, value_col in enumerate(value_cols)
    ]
    joined_df = df.join(
        broadcast_if_small(rates_df.select(struct("*").alias(cell_col)), small_table),
        join_conditions,
        "left",
    )
    probability = when(col(tokens_col) > 0, col(cell_col)["probability"]).otherwise(0.0)
    uniform_draw = shiftrightunsigned(xxhash64(lit(seed), *identity), 11) / float(
        1 << 53
    )
    return joined_df.withColumns(
        {"probability": probability, "selected": uniform_draw < probability}
    ).drop(cell_col)
