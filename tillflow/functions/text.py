"""PII masking and keyword search tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    concat,
    forall,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    substr,
    substring,
)

HAN_CHARACTER_PATTERN = r"\p{IsHan}"
NON_HAN_WORD_PATTERN = r"[\p{L}\p{N}&&[^\p{IsHan}]]+"


def mask_phone(phone: Column) -> Column:
    """Mask characters 4 to 7: 10012345678 becomes 100****5678. Nulls are preserved."""
    return concat(substring(phone, 1, 3), lit("****"), substr(phone, lit(8)))


def mask_long_numbers(text: Column) -> Column:
    """Apply phone number masking to every sequence of seven or more digits in unstructured text."""
    return regexp_replace(text, r"(?<!\d)(\d{3})(?:[ -]?\d){4}", "$1****")


def _extract_all_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(pattern), 0)


def tokens(text: Column) -> Column:
    """Lowercase and tokenize text into single Han characters and runs of other letters and digits."""
    return _extract_all_matches(
        lower(text), f"{HAN_CHARACTER_PATTERN}|{NON_HAN_WORD_PATTERN}"
    )


def extract_han_runs(text: Column) -> Column:
    """Extract all runs of consecutive Han characters."""
    return _extract_all_matches(text, f"{HAN_CHARACTER_PATTERN}+")


def contains_all_tokens(text_tokens: Column, query_tokens: Column) -> Column:
    """Check that ``text_tokens`` contains every query token. An empty query matches nothing."""
    return (size(query_tokens) > 0) & forall(
        query_tokens, lambda token: array_contains(text_tokens, token)
    )
