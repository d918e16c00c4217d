"""Discover words that are missing from the search dictionary.

A character n-gram is treated as a word when its parts rarely occur separately (cohesion) and its neighbouring
characters vary widely (branching entropy).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    least,
    left,
    lit,
    log,
    log1p,
    posexplode,
    sequence,
    size,
    substr,
    when,
)

from tillflow.functions.text import extract_han_runs
from tillflow.operators.keyed import skew_aware_join, union_by_name, semi_join
from tillflow.search.dictionary import segment_runs, filter_dictionary_words
from tillflow.session import materialize

_INITIAL_MAX_LENGTH = 4


def _positions(texts: DataFrame) -> DataFrame:
    """Return one row per ``start`` position in each distinct ``run`` of Han characters, with the run's frequency."""
    return (
        texts.distinct()
        .select(explode(extract_han_runs(col("text"))).alias("run"), "is_keyword")
        .groupBy("run")
        .agg(count("*").alias("times"), count_if("is_keyword").alias("searched"))
        .transform(materialize)
        .withColumn("start", explode(sequence(lit(1), F.length("run"))))
    )


def _ngram_at_start(length: Column | int) -> Column:
    return substr("run", col("start"), lit(length))


def _ngram_occurrences(
    positions: DataFrame, min_length: int, max_length: int
) -> DataFrame:
    """Count n-grams in the length range by their neighbouring characters, which are empty at a run boundary."""
    start = col("start")
    length = col("length")
    remaining = F.length("run") - col("start") + 1
    return (
        positions.filter(remaining >= min_length)
        .withColumn(
            "length",
            explode(sequence(lit(min_length), least(lit(max_length), remaining))),
        )
        .groupBy(
            _ngram_at_start(length).alias("word"),
            when(start > 1, substr("run", start - 1, lit(1)))
            .otherwise("")
            .alias("before"),
            substr("run", start + length, lit(1)).alias("after"),
        )
        .agg(F.sum("times").alias("times"), F.sum("searched").alias("searched"))
    )


def _expand_frequent_ngrams(positions: DataFrame, min_occurrences: int) -> DataFrame:
    """Count all candidate n-grams, doubling the maximum length until no viable prefix remains.

    The prefix of a longer word must also be frequent and must not always follow the same character.
    """
    results = []
    min_length = 1
    max_length = _INITIAL_MAX_LENGTH
    left_context_varies = (F.min("before") == "") | (F.min("before") < F.max("before"))
    is_viable_prefix = (F.sum("times") >= min_occurrences) & left_context_varies
    while True:
        results.append(
            materialize(_ngram_occurrences(positions, min_length, max_length))
        )
        prefixes = (
            results[-1]
            .filter(F.length("word") == max_length)
            .groupBy("word")
            .agg(is_viable_prefix.alias("grows"))
        )
        viable_prefixes = materialize(prefixes.filter("grows").select("word"))
        if viable_prefixes.isEmpty():
            return union_by_name(*results)
        positions = semi_join(
            positions.withColumn("word", _ngram_at_start(max_length)), viable_prefixes
        ).drop("word")
        min_length = max_length + 1
        max_length = 2 * max_length


def _branching_entropy(occurrences: DataFrame) -> DataFrame:
    """Compute the lower of each n-gram's left and right entropy. Each run boundary counts as a unique neighbour."""
    freq = col("times")
    weighted_log_sum = F.sum(
        when(col("neighbour") != "", freq * log(freq)).otherwise(0.0)
    )
    return (
        occurrences.select(
            "word",
            "times",
            posexplode(array("before", "after")).alias("side", "neighbour"),
        )
        .groupBy("word", "side", "neighbour")
        .agg(F.sum(freq).alias("times"))
        .groupBy("word", "side")
        .agg((log(F.sum(freq)) - weighted_log_sum / F.sum(freq)).alias("entropy"))
        .groupBy("word")
        .agg(F.min("entropy").alias("freedom"))
    )


def _cohesion(
    candidates: DataFrame, counts: DataFrame, positions: DataFrame
) -> DataFrame:
    """Compute each n-gram's frequency divided by that of its rarer part, taking the minimum over all split points."""
    split_parts = array(left("word", col("seam")), substr("word", col("seam") + 1))
    parts = candidates.withColumn(
        "seam", explode(sequence(lit(1), F.length("word") - 1))
    ).withColumn("part", explode(split_parts))
    # All short n-grams are already counted. Count longer parts by joining to positions on their prefix.
    long_parts = (
        parts.filter(F.length("part") > _INITIAL_MAX_LENGTH).select("part").distinct()
    )
    part_prefixes = long_parts.withColumn(
        "opening", left("part", lit(_INITIAL_MAX_LENGTH))
    )
    prefix_matches = skew_aware_join(
        positions.withColumn("opening", _ngram_at_start(_INITIAL_MAX_LENGTH)),
        part_prefixes,
        ["opening"],
    )
    long_counts = (
        prefix_matches.filter(_ngram_at_start(F.length("part")) == col("part"))
        .groupBy("part")
        .agg(F.sum("times"))
    )
    short_counts = counts.filter(F.length("word") <= _INITIAL_MAX_LENGTH).select(
        "word", "occurrences"
    )
    part_counts = short_counts.union(long_counts).toDF("part", "part_occurrences")
    return (
        skew_aware_join(parts, part_counts, ["part"])
        .groupBy("word", "seam")
        .agg(F.max(col("occurrences") / col("part_occurrences")).alias("bond"))
        .groupBy("word")
        .agg(F.min("bond").alias("cohesion"))
    )


def discover_words(
    order_lines: DataFrame,
    requests: DataFrame,
    search_words: DataFrame,
    min_occurrences: int = 3,
    min_cohesion: float = 0.5,
    min_entropy: float = 0.6,
) -> DataFrame:
    """Score word-like n-grams of any length in item names and keywords, excluding any containing a dictionary word.

    Names and keywords are deduplicated first, so sales volume alone cannot make an item name qualify as a word.
    """

    def select_texts(df: DataFrame, column: str, is_keyword: bool) -> DataFrame:
        return df.select(col(column).alias("text"), lit(is_keyword).alias("is_keyword"))

    texts = select_texts(order_lines, "sku_name", False).unionByName(
        select_texts(requests, "keyword", True)
    )
    positions = _positions(texts)
    occurrences = _expand_frequent_ngrams(positions, min_occurrences)
    counts = occurrences.groupBy("word").agg(
        F.sum("times").alias("occurrences"), F.sum("searched").alias("in_keywords")
    )
    frequent = counts.filter(
        (F.length("word") > 1) & (col("occurrences") >= min_occurrences)
    )
    high_entropy = materialize(
        frequent.join(_branching_entropy(occurrences), "word").filter(
            col("freedom") >= min_entropy
        )
    )

    segmented = segment_runs(
        high_entropy.select(col("word").alias("run")),
        filter_dictionary_words(search_words),
    )
    out_of_vocabulary = segmented.filter(size("pieces") == F.length("run")).select(
        col("run").alias("word")
    )
    candidates = materialize(high_entropy.join(out_of_vocabulary, "word"))
    score = col("cohesion") * col("freedom") * log1p("occurrences")
    return (
        candidates.join(_cohesion(candidates, counts, positions), "word")
        .filter(col("cohesion") >= min_cohesion)
        .select(
            "word",
            "occurrences",
            "in_keywords",
            "cohesion",
            "freedom",
            score.alias("score"),
        )
    )
