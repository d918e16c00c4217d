"""Timestamp, route and decode raw app log lines into typed records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from tillflow.functions.clock import arrival_date, arrival_ms, with_date_hour
from tillflow.functions.json_text import set_number_member, with_parsed_object
from tillflow.records.messages import MALFORMED, NO_KEY, filter_valid_messages
from tillflow.records.rejects import with_reject_record
from tillflow.sources.schemas import EVENT_FIELDS, LAUNCH_FIELDS, string_columns_ddl

STARTUP = "startup"
EVENT = "event"
REJECTED = "rejected"

# Event types (``evid``) used by reports and rules.
COUPON_CLAIM = "coupon"
ITEM_VIEW = "clickItem"
ADD_TO_CART = "addCart"

_LOG_FIELDS = tuple(dict.fromkeys(LAUNCH_FIELDS + EVENT_FIELDS))


def route_lines(lines: DataFrame, members: Sequence[str] = _LOG_FIELDS) -> DataFrame:
    """Parse the JSON fields in ``members``, which must include ``type``, and add each line's ``route`` and ``ts``.

    Device clocks are unreliable, so ``ts`` is the collector's receive time. Any JSON object whose type is
    not exactly ``startup`` is routed as an event, even if the type is missing.
    """
    parsed = with_parsed_object(
        lines, "members", col("value"), string_columns_ddl(members)
    )
    route = when(col("members").isNull(), REJECTED).when(
        col("members.type") == STARTUP, STARTUP
    )
    return parsed.withColumns({"route": route.otherwise(EVENT), "ts": arrival_ms()})


def stamped_messages(routed: DataFrame) -> DataFrame:
    """Convert well-formed lines to topic messages, setting the server's ``ts`` in the JSON payload."""
    return routed.filter(col("route") != REJECTED).select(
        col("route").alias("topic"),
        "seq",
        lit(0).alias("pos"),
        "arrival_ts",
        set_number_member(col("value"), "ts", col("ts")).alias("value"),
    )


def to_archive_records(lines: DataFrame) -> DataFrame:
    """Return the raw lines unchanged, with the UTC arrival date under which they are archived."""
    return lines.select("seq", arrival_date().alias("log_date"), "arrival_ts", "value")


def validate_log_lines(routed: DataFrame, require_device: bool = False) -> DataFrame:
    """Attach a quarantine record to malformed lines and, if ``require_device`` is set, to lines with no device id."""
    is_malformed = col("route") == REJECTED
    checks = {MALFORMED: is_malformed}
    if require_device:
        checks[NO_KEY] = ~is_malformed & col("members.mid").isNull()
    return with_reject_record(routed, "collector_lines", checks, col("value"))


def decode_lines(routed: DataFrame) -> DataFrame:
    """Decode lines with a device id into typed records. Fields that do not apply to a line's ``kind`` are null."""
    fields_by_kind = {STARTUP: LAUNCH_FIELDS, EVENT: EVENT_FIELDS}

    def extract_field(name: str) -> Column:
        kinds = [kind for kind, fields in fields_by_kind.items() if name in fields]
        return when(col("route").isin(kinds), col("members")[name]).alias(name)

    valid_lines = routed.filter(col("members.mid").isNotNull())
    return with_date_hour(
        valid_lines.select(
            "seq", col("route").alias("kind"), *map(extract_field, _LOG_FIELDS), "ts"
        )
    )


def clean_launches(startup_logs: DataFrame, timezone: str | None = None) -> DataFrame:
    """Keep launches with a device id and valid timestamp, adding date and hour in ``timezone`` (default UTC)."""
    return with_date_hour(filter_valid_messages(startup_logs, "startup_logs"), timezone)


def clean_events(event_logs: DataFrame, timezone: str | None = None) -> DataFrame:
    """Keep events with a device id and valid timestamp, adding date and hour in ``timezone`` (default UTC)."""
    return with_date_hour(filter_valid_messages(event_logs, "event_logs"), timezone)


def build_device_activity(launches: DataFrame, events: DataFrame) -> DataFrame:
    """Union launches and events into one activity log, with ``kind`` identifying the record type."""
    common_columns = ["seq", "mid", "uid", "ts", "log_date"]
    return launches.select(lit(STARTUP).alias("kind"), *common_columns).unionByName(
        events.select(lit(EVENT).alias("kind"), *common_columns, "evid"),
        allowMissingColumns=True,
    )
