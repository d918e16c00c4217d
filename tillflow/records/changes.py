"""Parse and route change data capture (CDC) feed entries, and explode them into rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, posexplode, to_json, when

from tillflow.functions.json_text import with_parsed_object
from tillflow.operators.keyed import latest_per_key
from tillflow.records.messages import MALFORMED, WRITE_ORDER
from tillflow.records.rejects import with_reject_record
from tillflow.sources.schemas import ORDER_LINE_FIELDS, ORDER_FIELDS, USER_FIELDS

SHOP_DATABASE = "shop"
INSERT = "INSERT"
UPDATE = "UPDATE"
DELETE = "DELETE"

# CDC routing rules: source table -> (target topic, change types to forward).
CAPTURE_RULES = {
    "order_info": ("order", [INSERT]),
    "order_detail": ("order_detail", [INSERT]),
    "user_info": ("user", [INSERT, UPDATE]),
}

_TABLE_FIELDS = {
    "order_info": ORDER_FIELDS,
    "order_detail": ORDER_LINE_FIELDS,
    "user_info": USER_FIELDS,
}
_ENTRY_SCHEMA = "database STRING, `table` STRING, entry_type STRING, type STRING, data ARRAY<MAP<STRING, STRING>>"


def parse_entries(feed: DataFrame, database: str = SHOP_DATABASE) -> DataFrame:
    """Parse each change feed entry into a typed row.

    ``has_rows`` flags row changes in ``database``, as opposed to transaction markers, heartbeats and entries
    from other databases. ``topic`` is the entry's target topic, or null if it is not forwarded.
    """
    entry = col("entry")
    has_rows = (entry["database"] == database) & (entry["entry_type"] == "ROWDATA")
    topics = (
        when(
            has_rows & (entry["table"] == table) & entry["type"].isin(change_types),
            topic,
        )
        for table, (topic, change_types) in CAPTURE_RULES.items()
    )
    return with_parsed_object(feed, "entry", col("value"), _ENTRY_SCHEMA).select(
        "seq",
        "arrival_ts",
        entry.isNull().alias("malformed"),
        when(entry.isNull(), col("value")).alias("unread_text"),
        entry["database"].alias("database_name"),
        entry["table"].alias("table_name"),
        entry["entry_type"].alias("entry_type"),
        entry["type"].alias("change_type"),
        entry["data"].alias("data"),
        has_rows.alias("has_rows"),
        coalesce(*topics).alias("topic"),
    )


def validate_entries(entries: DataFrame) -> DataFrame:
    """Return all entries, attaching a quarantine record to those that failed to parse."""
    return with_reject_record(
        entries, "change_feed", {MALFORMED: col("malformed")}, col("unread_text")
    )


def _explode_rows(entries: DataFrame) -> DataFrame:
    return entries.select(
        "seq",
        "arrival_ts",
        "topic",
        "change_type",
        posexplode("data").alias("pos", "fields"),
    )


def captured_messages(entries: DataFrame) -> DataFrame:
    """Build one topic message per changed row in the forwarded entries."""
    rows = _explode_rows(entries.filter(col("topic").isNotNull()))
    return rows.select(
        "topic", "seq", "pos", "arrival_ts", to_json("fields").alias("value")
    )


def extract_changed_rows(
    entries: DataFrame, table: str, change_types: Sequence[str] | None = None
) -> DataFrame:
    """Extract a table's changed rows in its routed stream's schema. Defaults to the change types CDC forwards."""
    change_types = list(change_types or CAPTURE_RULES[table][1])
    table_entries = entries.filter(
        col("has_rows")
        & (col("table_name") == table)
        & col("change_type").isin(change_types)
    )
    fields = (col("fields")[name].alias(name) for name in _TABLE_FIELDS[table])
    return _explode_rows(table_entries).select(
        "seq", "pos", "arrival_ts", "change_type", *fields
    )


def extract_order_changes(entries: DataFrame) -> DataFrame:
    """Extract all order inserts, updates and deletes with a non-null id."""
    return extract_changed_rows(entries, "order_info", [INSERT, UPDATE, DELETE]).filter(
        col("id").isNotNull()
    )


def find_deleted_accounts(entries: DataFrame) -> DataFrame:
    """Return the ``id`` of every account whose latest change is a delete."""
    user_changes = extract_changed_rows(
        entries, "user_info", [INSERT, UPDATE, DELETE]
    ).filter(col("id").isNotNull())
    return (
        latest_per_key(user_changes, ["id"], WRITE_ORDER)
        .filter(col("change_type") == DELETE)
        .select("id")
    )
