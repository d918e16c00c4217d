"""Dictionary-based word segmentation. Chinese has no spaces, so search needs it to match words, not characters."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    length,
    lit,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    startswith,
    struct,
    substring,
    when,
)

from tillflow.functions.text import HAN_CHARACTER_PATTERN, extract_han_runs
from tillflow.operators.keyed import skew_aware_join
from tillflow.search.matching import match_requests, count_sales_by_name
from tillflow.session import materialize


def filter_dictionary_words(search_words: DataFrame) -> DataFrame:
    """Return the distinct entries that can affect segmentation: two or more characters, all Han."""
    return (
        search_words.filter(col("word").rlike(rf"\A{HAN_CHARACTER_PATTERN}{{2,}}\z"))
        .select("word")
        .distinct()
    )


def segment_runs(runs: DataFrame, words: DataFrame) -> DataFrame:
    """Segment each distinct ``run`` into ``pieces`` by forward maximum matching, falling back to single characters.

    The dictionary is joined on each word's first two characters, so it can be arbitrarily large.
    """
    (max_word_length,) = words.agg(coalesce(F.max(length("word")), lit(1))).first()
    # To limit shuffle size, each position carries only a word-length lookahead; only the first carries the full run.
    lookahead = array_join(F.slice("characters", col("start"), max_word_length), "")
    positions = (
        runs.select(
            "run",
            sha2("run", 256).alias("run_id"),
            split("run", "").alias("characters"),
        )
        .withColumn("start", explode(sequence(lit(1), size("characters"))))
        .select(
            "run_id",
            when(col("start") == 1, col("run")).alias("run"),
            "start",
            lookahead.alias("ahead"),
        )
        .withColumn("head", substring("ahead", 1, 2))
    )
    candidates = skew_aware_join(
        positions, words.withColumn("head", substring("word", 1, 2)), ["head"], "left"
    )
    segment = when(startswith("ahead", "word"), col("word")).otherwise(
        substring("ahead", 1, 1)
    )
    longest_matches = candidates.groupBy("run_id", "start").agg(
        F.max("run").alias("run"), F.max(segment).alias("piece")
    )

    def append_segment(acc: Column, candidate: Column) -> Column:
        updated = struct(
            (candidate["start"] + length(candidate["piece"])).alias("next"),
            array_append(acc["pieces"], candidate["piece"]).alias("pieces"),
        )
        return when(candidate["start"] == acc["next"], updated).otherwise(acc)

    sorted_matches = sort_array(collect_list(struct("start", "piece")))
    initial_state = struct(
        lit(1).alias("next"), array().cast("array<string>").alias("pieces")
    )
    segments = aggregate(sorted_matches, initial_state, append_segment)["pieces"]
    return (
        longest_matches.groupBy("run_id")
        .agg(F.max("run").alias("run"), segments.alias("pieces"))
        .drop("run_id")
    )


def segment_han_text(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Segment the Han runs of each distinct ``text`` into ``pieces``. Texts without Han characters are dropped."""
    runs = texts.select(
        "text", explode(array_distinct(extract_han_runs(col("text")))).alias("run")
    )
    segmented = skew_aware_join(
        runs, segment_runs(runs.select("run").distinct(), words), ["run"]
    )
    return segmented.groupBy("text").agg(
        flatten(collect_list("pieces")).alias("pieces")
    )


def compare_match_modes(
    sales: DataFrame, requests: DataFrame, search_words: DataFrame
) -> DataFrame:
    """Count each request's character-level hits and how many of them also match at word level."""
    matched = match_requests(count_sales_by_name(sales), requests)
    hits = materialize(
        matched.select("request_id", "keyword", "sku_name", "sale_count")
    )
    texts = hits.select(explode(array("keyword", "sku_name")).alias("text")).distinct()
    segmented = materialize(
        segment_han_text(texts, filter_dictionary_words(search_words))
    )
    hits = skew_aware_join(
        hits, segmented.toDF("keyword", "wanted"), ["keyword"], "left"
    )
    hits = skew_aware_join(
        hits, segmented.toDF("sku_name", "found"), ["sku_name"], "left"
    )

    has_all_words = col("wanted").isNull() | (
        size(array_except("wanted", "found")) == 0
    )
    counts = hits.groupBy("request_id").agg(
        F.sum("sale_count").alias("char_hits"),
        F.sum(when(has_all_words, col("sale_count"))).alias("word_hits"),
    )
    return requests.select("request_id").join(counts, "request_id", "left").fillna(0)
