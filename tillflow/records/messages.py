"""Write ordering, JSON serialization and validation shared by all message streams."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, lit, when
from pyspark.sql.types import StructType

from tillflow.functions.clock import is_valid_epoch_ms, parse_strict_timestamp
from tillflow.functions.json_text import to_json_object, with_parsed_object
from tillflow.sources.schemas import MESSAGE_BODY_SCHEMAS

# A change feed entry can contain several rows; ``pos`` orders those that share a ``seq``.
WRITE_ORDER = ("seq", "pos")

LOG_SOURCES = ("startup_logs", "event_logs")
UNPARSED_COLUMN = "unread_text"

MALFORMED = "malformed"
NO_KEY = "no_key"
BAD_TIME = "bad_time"

ErrorChecks = dict[str, Column]


def with_position(messages: DataFrame) -> DataFrame:
    """Add ``pos`` as 0 if the column is missing, as it is for sources that send one row per ``seq``."""
    return messages if "pos" in messages.columns else messages.withColumn("pos", lit(0))


def decode_messages(messages: DataFrame, source: str) -> DataFrame:
    """Parse the JSON ``value`` of routed messages into the columns of their stream's schema.

    If a value is not a single JSON object, those columns are null and the raw text is kept in ``UNPARSED_COLUMN``.
    """
    parsed = with_parsed_object(
        with_position(messages), "body", col("value"), MESSAGE_BODY_SCHEMAS[source]
    )
    fields = (
        col("body")[name].alias(name)
        for name in StructType.fromDDL(MESSAGE_BODY_SCHEMAS[source]).names
    )
    unparsed = when(col("body").isNull(), coalesce("value", lit("")))
    return parsed.select(
        "seq", "pos", "arrival_ts", *fields, unparsed.alias(UNPARSED_COLUMN)
    )


def encode_messages(df: DataFrame, source: str) -> DataFrame:
    """Serialize rows into messages with a JSON ``value``. Inverse of ``decode_messages``."""
    value = to_json_object(*StructType.fromDDL(MESSAGE_BODY_SCHEMAS[source]).names)
    return with_position(df).select("seq", "pos", "arrival_ts", value.alias("value"))


def fatal_error_checks(source: str) -> ErrorChecks:
    """Return the checks that reject a message from a routed stream. Other invalid fields are just parsed as null."""
    if source in LOG_SOURCES:
        return {NO_KEY: col("mid").isNull(), BAD_TIME: ~is_valid_epoch_ms(col("ts"))}
    checks = {NO_KEY: col("id").isNull()}
    if source == "order_info":
        checks[BAD_TIME] = parse_strict_timestamp(col("create_time")).isNull()
    return checks


def has_any_error(checks: ErrorChecks) -> Column:
    """Return a predicate that is true when a row fails at least one check."""
    return reduce(operator.or_, checks.values())


def error_names(checks: ErrorChecks) -> Column:
    """Return an array column with the names of the checks that a row fails."""
    return array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )


def filter_valid_messages(messages: DataFrame, source: str) -> DataFrame:
    """Filter out messages with a fatal error."""
    return messages.filter(~has_any_error(fatal_error_checks(source)))
