"""Detect credentials in text using only Spark SQL.

Each rule runs only on the candidate documents returned by the trigram index. A rule without a required trigram, such
as "a long run of hex digits", runs on all documents.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    greatest,
    inline,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from tillflow.llm.documents import (
    DOC_KEY,
    apply_results,
    key_columns,
    select_keyed_texts,
)
from tillflow.llm.trigram_index import (
    MATCH_ALL,
    bit_of,
    block_of,
    build_index,
    candidate_bitmaps,
    trigram_query,
)
from tillflow.llm.work import (
    broadcast_if_small,
    checkpoint_to_parquet,
    checkpoint_result,
)
from tillflow.operators.keyed import union_by_name


@dataclass(frozen=True)
class Rule:
    """A detection rule that reports the leftmost non-overlapping matches of ``pattern``.

    Matches whose capture ``group`` is shorter than ``min_length`` are ignored. The pattern must not match the empty
    string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Service-agnostic secrets: a value assigned to a credential-like name, an access key id, a long hex string.
GENERIC_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
)
# Published formats of common keys and tokens.
FORMAT_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY(?: BLOCK)?-----"),
    Rule("github_token", r"(?<!\w)gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"(?<!\w)xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google_key", r"(?<!\w)AIza[A-Za-z0-9_-]{35}"),
    Rule("stripe_key", r"(?<!\w)[rs]k_live_[A-Za-z0-9]{16,}"),
    Rule(
        "web_token",
        r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}",
    ),
    Rule("url_password", r"://[^\s/:@]+:[^\s/:@]{6,}@"),
)
RULES = GENERIC_RULES + FORMAT_RULES


def _measure_matches(rule: Rule, rule_id: int, is_candidate: Column) -> Column:
    """Return the lengths of each match, its preceding gap and its secret, or null if the rule has no matches."""
    pattern = lit(rule.pattern)
    segments = {
        "gap": split("text", pattern),
        "length": regexp_extract_all("text", pattern, 0),
        "secret": regexp_extract_all("text", pattern, rule.group),
    }
    lengths = [
        transform(texts, lambda text: length(text)).alias(name)
        for name, texts in segments.items()
    ]
    rule_matches = struct(
        lit(rule_id).alias("rule"), arrays_zip(*lengths).alias("matches")
    )
    return when(is_candidate & col("text").rlike(rule.pattern), rule_matches)


def _verify_matches(texts_df: DataFrame, match_cols: list[Column]) -> DataFrame:
    rule_matches_df = texts_df.select(
        *DOC_KEY, inline(array_compact(array(*match_cols)))
    )
    return rule_matches_df.select(
        *DOC_KEY, "rule", posexplode("matches").alias("place", "match")
    )


def _secrets_per_document(
    docs: DataFrame, rules: Sequence[Rule], index: DataFrame | None
) -> DataFrame:
    if not rules:
        raise ValueError("give at least one rule")
    texts_df = select_keyed_texts(docs)
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexed_ids = [
        rule_id for rule_id, query in enumerate(queries) if query != MATCH_ALL
    ]
    match_dfs = []
    if unindexed_ids := sorted(set(range(len(rules))) - set(indexed_ids)):
        match_dfs.append(
            _verify_matches(
                texts_df,
                [
                    _measure_matches(rules[rule_id], rule_id, lit(True))
                    for rule_id in unindexed_ids
                ],
            )
        )
    if indexed_ids:
        index = checkpoint_to_parquet(build_index(docs)) if index is None else index
        bitmaps_df = broadcast_if_small(
            checkpoint_to_parquet(
                candidate_bitmaps(index, [queries[rule_id] for rule_id in indexed_ids])
            )
        )
        candidate_flags = [
            col("bitmaps")[i].bitwiseAND(bit_of(col("id"))) != 0
            for i in range(len(indexed_ids))
        ]
        candidates_df = texts_df.join(bitmaps_df, block_of(col("id")) == col("block"))
        match_dfs.append(
            _verify_matches(
                candidates_df,
                [
                    _measure_matches(rules[rule_id], rule_id, flag)
                    for rule_id, flag in zip(indexed_ids, candidate_flags)
                ],
            )
        )

    matches_df = (
        union_by_name(*match_dfs)
        .repartition(*DOC_KEY)
        .select(*DOC_KEY, "rule", "place", "match.*")
        .distinct()
    )
    end = F.sum(col("gap") + col("length")).over(
        Window.partitionBy(*DOC_KEY, "rule").orderBy("place")
    )
    spans_df = matches_df.withColumn("end", end).withColumn(
        "start", col("end") - col("length")
    )
    secrets_df = spans_df.filter(
        col("secret") >= lit([rule.min_length for rule in rules])[col("rule")]
    )
    kinds = lit([rule.kind for rule in rules])
    labelled_spans = transform(
        sort_array(collect_list(struct("start", "rule", "end"))),
        lambda span: struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        ),
    )
    return secrets_df.groupBy(*DOC_KEY).agg(labelled_spans.alias("secrets"))


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, index: DataFrame | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``secrets``: the ``kind``, ``start`` and ``end`` of each full match.

    Offsets are zero-based code point positions and ``end`` is exclusive. Spans are sorted by start, then by the order
    of ``rules``; spans of different kinds may overlap. ``index`` is a persisted ``build_index`` result for the same
    documents, which lets new rules run without rescanning every text.

    Null and empty texts have no secrets, long texts are scanned in full, and duplicate rows get the same spans.
    """
    secrets_df = checkpoint_result(
        docs.sparkSession, lambda: _secrets_per_document(docs, rules, index)
    )
    joined_df = docs.select("doc_id", *key_columns()).join(
        secrets_df, list(DOC_KEY), "left"
    )
    return joined_df.select("doc_id", coalesce("secrets", array()).alias("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mark: str = "[SECRET]"
) -> DataFrame:
    """Replace each ``find_secrets`` span in ``text`` with ``mark``, merging overlapping spans. All rows are kept."""

    def make_state(text: Column, offset: Column) -> Column:
        return struct(text.alias("text"), offset.cast("int").alias("reached"))

    def redact_span(acc: Column, span: Column) -> Column:
        gap_text = substring(
            "text", acc.reached + 1, (span.start - acc.reached).cast("int")
        )
        updated_text = when(span.start < acc.reached, acc.text).otherwise(
            concat(acc.text, gap_text, lit(mark))
        )
        return make_state(updated_text, greatest(acc.reached, span.end))

    def append_remainder(acc: Column) -> Column:
        return concat(acc.text, substr("text", acc.reached + 1))

    def redact(scan_result: Column) -> Column:
        redacted = aggregate(
            scan_result.secrets,
            make_state(lit(""), lit(0)),
            redact_span,
            append_remainder,
        )
        return struct(coalesce(redacted, "text").alias("text"))

    secrets_df = checkpoint_result(
        docs.sparkSession, lambda: _secrets_per_document(docs, rules, None)
    )
    return apply_results(docs, secrets_df, redact, "text")
