"""Quarantine records for rejected messages, with the rejection reasons and enough of the payload to repair them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillflow.functions.clock import arrival_date, is_valid_epoch_ms
from tillflow.functions.json_text import to_json_object
from tillflow.functions.text import mask_long_numbers, mask_phone
from tillflow.operators.keyed import union_by_name
from tillflow.records.messages import (
    LOG_SOURCES,
    MALFORMED,
    UNPARSED_COLUMN,
    ErrorChecks,
    fatal_error_checks,
    has_any_error,
    error_names,
    with_position,
)

# Column holding a rejected message's quarantine record; null for valid messages.
REJECT_COLUMN = "reject"

_ENVELOPE_COLUMNS = ("seq", "pos", "arrival_ts")


def with_reject_record(
    messages: DataFrame, source: str, checks: ErrorChecks, payload: Column
) -> DataFrame:
    """Set ``REJECT_COLUMN`` on messages that fail any check, so one pass feeds both a job and its quarantine."""
    record = struct(
        lit(source).alias("source"),
        *_ENVELOPE_COLUMNS,
        error_names(checks).alias("reasons"),
        payload.alias("message"),
        arrival_date().alias("arrival_date"),
    )
    return with_position(messages).withColumn(
        REJECT_COLUMN, when(has_any_error(checks), record)
    )


def validate_messages(
    messages: DataFrame, source: str, checks: ErrorChecks | None = None
) -> DataFrame:
    """Return all messages of a routed stream, setting ``REJECT_COLUMN`` (phone numbers masked) on invalid ones.

    ``checks`` overrides the stream's default checks. A message that failed to decode is reported only as ``MALFORMED``.
    """
    checks, body_columns = (
        checks or fatal_error_checks(source),
        messages.drop(UNPARSED_COLUMN, *_ENVELOPE_COLUMNS).columns,
    )
    body = to_json_object(
        *(
            mask_phone(col(name)).alias(name) if name == "consignee_tel" else name
            for name in body_columns
        )
    )
    if UNPARSED_COLUMN in messages.columns:
        unparsed = col(UNPARSED_COLUMN)
        checks = {MALFORMED: unparsed.isNotNull()} | {
            name: unparsed.isNull() & condition for name, condition in checks.items()
        }
        body = coalesce(
            mask_long_numbers(unparsed) if source == "order_info" else unparsed, body
        )
    validated = with_reject_record(messages, source, checks, body).drop(UNPARSED_COLUMN)
    if source in LOG_SOURCES:
        # Rejected rows flow downstream with the valid ones, so null out-of-range timestamps to prevent overflow.
        return validated.withColumn("ts", when(is_valid_epoch_ms(col("ts")), col("ts")))
    return validated


def extract_reject_records(messages: DataFrame) -> DataFrame:
    """Extract the non-null quarantine records from ``REJECT_COLUMN``."""
    return messages.filter(col(REJECT_COLUMN).isNotNull()).select(f"{REJECT_COLUMN}.*")


def build_reject_records(**streams: DataFrame) -> DataFrame:
    """Build quarantine records for the given routed streams, passed by source name."""
    invalid_by_source = {
        source: messages.filter(has_any_error(fatal_error_checks(source)))
        for source, messages in streams.items()
    }
    return union_by_name(
        *(
            extract_reject_records(validate_messages(messages, source))
            for source, messages in invalid_by_source.items()
        )
    )


def union_with_rejects(results: DataFrame, **streams: DataFrame) -> DataFrame:
    """Union results that cannot propagate ``REJECT_COLUMN`` (e.g. aggregates) with their inputs' quarantine records."""
    return union_by_name(
        results,
        build_reject_records(**streams).select(struct("*").alias(REJECT_COLUMN)),
    )
