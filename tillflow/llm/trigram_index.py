"""An inverted index from trigrams to documents, and translation of regular expressions into Boolean trigram queries.

Trigrams are three bytes of lowercased UTF-8. A posting list is stored as bitmaps, each covering a ``block`` of 64
consecutive ids, so intersections and unions run as bitwise operations per block, which avoids hot keys.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    exists,
    explode,
    greatest,
    length,
    lit,
    lower,
    sequence,
    shiftright,
    substring,
    when,
)

from tillflow.llm.documents import key_columns

_MAX_EXACT_STRINGS = 16
_PAGE_BYTES = 4096
# Python and Spark interpret nested and intersected character classes, \v, octal escapes and comment mode differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\[v0]|\(\?[a-z]*x")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND (if ``needs_all``) or OR of ``terms``, each a trigram or a subquery. An empty AND matches every text."""

    needs_all: bool
    terms: frozenset["TrigramQuery | str"]

    def trigrams(self) -> set[str]:
        return set().union(
            *(
                {term} if isinstance(term, str) else term.trigrams()
                for term in self.terms
            )
        )

    def evaluate(self, postings: Mapping[str, Column]) -> Column:
        """Return the bitmap of documents that satisfy the query, given the bitmap for each trigram."""
        bitmaps = [
            postings[term] if isinstance(term, str) else term.evaluate(postings)
            for term in self.terms
        ]
        return reduce(
            lambda a, b: a.bitwiseAND(b) if self.needs_all else a.bitwiseOR(b), bitmaps
        )


MATCH_ALL = TrigramQuery(True, frozenset())


def _all_of(terms: Iterable[TrigramQuery | str]) -> TrigramQuery:
    return TrigramQuery(True, frozenset(terms) - {MATCH_ALL})


def _any_of(terms: Iterable[TrigramQuery]) -> TrigramQuery:
    terms = frozenset(terms)
    return MATCH_ALL if MATCH_ALL in terms else TrigramQuery(False, terms)


def _query_for_strings(exact_strings: set[str]) -> TrigramQuery:
    return _any_of(
        _all_of(text[i : i + 3] for i in range(len(text) - 2)) for text in exact_strings
    )


def _expand_char_class(members: list) -> set[str] | None:
    """Expand a character class to its lowercased characters, or return None unless it is a small, explicit ASCII set."""
    if any(opcode not in (syntax.LITERAL, syntax.RANGE) for opcode, _ in members):
        return None
    ranges = [
        (value, value) if opcode is syntax.LITERAL else value
        for opcode, value in members
    ]
    if any(last > 0x7F for _, last in ranges):
        return None
    characters = {
        chr(code).lower() for first, last in ranges for code in range(first, last + 1)
    }
    return characters if len(characters) < _MAX_EXACT_STRINGS // 2 else None


def _analyze_item(opcode, value) -> tuple[set[str] | None, TrigramQuery]:
    """Return the exact strings a regex node can match (None if too many), and a query that any match must satisfy."""
    if opcode in (syntax.LITERAL, syntax.IN):
        return (
            _expand_char_class(value if opcode is syntax.IN else [(opcode, value)]),
            MATCH_ALL,
        )
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}, MATCH_ALL
    if opcode is syntax.SUBPATTERN:
        return _analyze_sequence(value[-1])
    if opcode is syntax.BRANCH:
        branches = [_analyze_sequence(branch) for branch in value[1]]
        if all(exact_strings for exact_strings, _ in branches):
            return (
                set().union(*(exact_strings for exact_strings, _ in branches)),
                MATCH_ALL,
            )
        return None, _any_of(
            _query_for_strings(exact_strings) if exact_strings else query
            for exact_strings, query in branches
        )
    if opcode in (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT):
        min_repeats, max_repeats, body = value
        if (min_repeats, max_repeats) == (0, 1):
            return _analyze_item(syntax.BRANCH, (None, [[], body]))
        wildcard_suffix = (
            [] if min_repeats == max_repeats <= 3 else [(syntax.ANY, None)]
        )
        return _analyze_sequence(list(body) * min(min_repeats, 3) + wildcard_suffix)
    return None, MATCH_ALL


def _analyze_sequence(items: Iterable) -> tuple[set[str] | None, TrigramQuery]:
    prefixes, clauses = {""}, []
    for item in items:
        exact_strings, query = _analyze_item(*item)
        if exact_strings is None:
            prefixes, clauses = {""}, [*clauses, _query_for_strings(prefixes), query]
            continue
        if len(prefixes) * len(exact_strings) > _MAX_EXACT_STRINGS:
            prefixes, clauses = {text[-2:] for text in prefixes}, [
                *clauses,
                _query_for_strings(prefixes),
            ]
        prefixes = {prefix + suffix for prefix in prefixes for suffix in exact_strings}
    return (
        (None, _all_of([*clauses, _query_for_strings(prefixes)]))
        if clauses
        else (prefixes, MATCH_ALL)
    )


def trigram_query(pattern: str) -> TrigramQuery:
    """Build a trigram query that every text matching ``pattern`` satisfies.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern cannot be analyzed safely.
    """
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        exact_strings, query = _analyze_sequence(_parser.parse(pattern))
    except re.error:
        return MATCH_ALL
    return _query_for_strings(exact_strings) if exact_strings else query


def block_of(key_id: Column) -> Column:
    """Return the block whose bitmaps cover an id."""
    return shiftright(key_id, 6)


def bit_of(key_id: Column) -> Column:
    """Return the bitmask for an id within its block's bitmaps."""
    return call_function(
        "shiftleft", lit(1).cast("long"), key_id.bitwiseAND(63).cast("int")
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build the postings (``trigram``, ``block``, ``members``) for all texts, sorted for fast lookups once written."""
    key_id, _ = key_columns()
    texts_df = docs.select(
        block_of(key_id).alias("block"),
        bit_of(key_id).alias("bit"),
        lower("text").cast("binary").alias("bytes"),
    )

    def explode_slices(df: DataFrame, step: int) -> DataFrame:
        starts = sequence(lit(1), greatest(length("bytes") - 2, lit(1)), lit(step))
        byte_slice = substring("bytes", col("start"), lit(step + 2))
        return df.withColumn("start", explode(starts)).select(
            "block", "bit", byte_slice.alias("bytes")
        )

    # Split into overlapping pages first to keep the position arrays small, even for very long texts.
    trigrams_df = explode_slices(
        explode_slices(texts_df, _PAGE_BYTES), 1
    ).withColumnRenamed("bytes", "trigram")
    postings_df = trigrams_df.groupBy("trigram", "block").agg(
        bit_or("bit").alias("members")
    )
    return postings_df.sortWithinPartitions("trigram", "block")


def candidate_bitmaps(index: DataFrame, queries: list[TrigramQuery]) -> DataFrame:
    """Return each ``block`` that satisfies at least one query, with the ``bitmaps`` of all queries in input order."""
    col_names = {
        trigram: f"has_{trigram.encode().hex()}"
        for query in queries
        for trigram in sorted(query.trigrams())
    }
    agg_exprs = [
        bit_or(
            when(col("trigram") == trigram.encode(), col("members")).otherwise(0)
        ).alias(name)
        for trigram, name in col_names.items()
    ]
    blocks_df = (
        index.filter(col("trigram").isin([trigram.encode() for trigram in col_names]))
        .groupBy("block")
        .agg(*agg_exprs)
    )
    postings = {trigram: col(name) for trigram, name in col_names.items()}
    bitmaps_df = blocks_df.select(
        "block",
        array(*(query.evaluate(postings) for query in queries)).alias("bitmaps"),
    )
    return bitmaps_df.filter(exists("bitmaps", lambda bitmap: bitmap != 0))
