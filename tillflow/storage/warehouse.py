"""The layout of all tables, checkpoints and models under the warehouse root directory."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from tillflow.session import new_work_dir
from tillflow.sources.schemas import (
    ENVELOPE_SCHEMA,
    EVENT_FIELDS,
    LAUNCH_FIELDS,
    ORDER_FIELDS,
    string_columns_ddl,
)
from tillflow.storage.tables import AppendOnlyTable, UpsertTable, ParquetTable
from tillflow.storage.topics import Topic

_WRITE_ORDER_SCHEMA = "seq BIGINT, pos INT"
_ORDER_ROW_SCHEMA = ", ".join(
    f"{name} {'DECIMAL(18,2)' if name == 'total_amount' else 'STRING'}"
    for name in ORDER_FIELDS
)
_PAIR_VERSION_SCHEMA = "line_seq BIGINT, line_pos INT, order_seq BIGINT, order_pos INT"


@dataclass(frozen=True)
class Warehouse:
    """A catalog that defines each table's schema, key, partition column and version ordering.

    If ``keep_days`` is set, jobs that write to topics also expire consumed messages after that retention period.
    """

    spark: SparkSession
    root: str
    keep_days: int | None = None
    _opened: dict[str, ParquetTable] = field(
        default_factory=dict, compare=False, repr=False
    )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared directory."""
        return cls(spark, new_work_dir(spark))

    @classmethod
    def table_names(cls) -> list[str]:
        """Return the property names of the tables that exist once per warehouse."""
        return [
            name for name, member in vars(cls).items() if isinstance(member, property)
        ]

    def append_table(
        self,
        name: str,
        schema: str,
        key: Sequence[str],
        partition_col: str | None = None,
        **options,
    ) -> AppendOnlyTable:
        """Return an append-only table under the root; ``options`` are passed to its constructor."""
        return self._open(
            AppendOnlyTable(
                self.spark, f"{self.root}/{name}", schema, key, partition_col, **options
            )
        )

    def keyed_table(
        self, name: str, schema: str, key: Sequence[str], **options
    ) -> UpsertTable:
        """Return an upsert table under the root; ``options`` are passed to its constructor."""
        return self._open(
            UpsertTable(self.spark, f"{self.root}/{name}", schema, key, **options)
        )

    def _topic_table(
        self, name: str, schema: str, key: Sequence[str], partition_col: str, **options
    ) -> Topic:
        checkpoint_root = f"{self.root}/checkpoints"
        return self._open(
            Topic(
                self.spark,
                f"{self.root}/{name}",
                schema,
                key,
                partition_col,
                checkpoints=checkpoint_root,
                **options,
            )
        )

    def _open(self, table):
        self._opened[table.path] = table
        return table

    def opened_tables(self) -> list[ParquetTable]:
        """Return the tables accessed through this instance, including its jobs' journal and quarantine tables."""
        return list(self._opened.values())

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return f"{self.root}/checkpoints/{job_name}"

    def model(self, name: str) -> str:
        """Return the path where a fitted model is saved."""
        return f"{self.root}/models/{name}"

    # Messages

    def topic(self, name: str) -> Topic:
        """The JSON messages routed to one stream, with their position in the raw feed."""
        schema = f"{_WRITE_ORDER_SCHEMA}, arrival_ts TIMESTAMP, value STRING, arrival_date DATE"
        return self._topic_table(
            f"topics/{name}",
            schema,
            ["seq", "pos"],
            "arrival_date",
            keep_days=self.keep_days,
        )

    def outbox(self, topic: str) -> Topic:
        """One topic's records in broker format, by partition. ``record_id`` prevents duplicates on retry."""
        schema = "record_id STRING, key BINARY, value BINARY, headers ARRAY<STRUCT<key STRING, value BINARY>>"
        return self._topic_table(
            f"outbox/{topic}", f"{schema}, partition INT", ["record_id"], "partition"
        )

    @property
    def relayed_messages(self) -> AppendOnlyTable:
        """The position of every message relayed through the outbox."""
        schema = f"topic STRING, row_id STRING, {_WRITE_ORDER_SCHEMA}"
        return self.append_table(
            "relayed_messages", schema, ["row_id", "topic", "seq", "pos"], "topic"
        )

    @property
    def relayed_rows(self) -> UpsertTable:
        """The latest version and version count of each database row relayed through the outbox."""
        schema = (
            f"topic STRING, row_id STRING, {_WRITE_ORDER_SCHEMA}, arrival_ts TIMESTAMP, fields MAP<STRING, STRING>, "
            "versions BIGINT"
        )
        return self.keyed_table(
            "relayed_rows",
            schema,
            ["row_id", "topic"],
            version=["versions", "seq", "pos"],
        )

    def quarantine(self, job_name: str) -> AppendOnlyTable:
        """The messages rejected by a job, with their rejection reasons."""
        schema = (
            f"source STRING, {_WRITE_ORDER_SCHEMA}, arrival_ts TIMESTAMP, reasons ARRAY<STRING>, message STRING, "
            "arrival_date DATE"
        )
        return self.append_table(
            f"quarantine/{job_name}", schema, ["seq", "pos", "source"], "arrival_date"
        )

    @property
    def log_archive(self) -> AppendOnlyTable:
        """Every raw log line exactly as it was received."""
        schema = "seq BIGINT, log_date DATE, arrival_ts TIMESTAMP, value STRING"
        return self.append_table("log_archive", schema, ["seq"], "log_date")

    @property
    def unique_events(self) -> UpsertTable:
        """Deduplicated events, keeping the occurrence with the lowest ``seq``."""
        schema = f"{ENVELOPE_SCHEMA}, {string_columns_ddl(EVENT_FIELDS)}, ts BIGINT, log_date DATE"
        key = ["ts", *EVENT_FIELDS, "log_date"]
        return self.keyed_table(
            "unique_events",
            schema,
            key,
            day="log_date",
            version=["seq"],
            earliest_wins=True,
        )

    # Devices

    @property
    def first_launches(self) -> UpsertTable:
        """Each device's earliest launch of each day: one row per daily active device."""
        schema = f"log_date DATE, {string_columns_ddl(LAUNCH_FIELDS)}, log_hour STRING, ts BIGINT, seq BIGINT"
        return self.keyed_table(
            "first_launches",
            schema,
            ["mid", "log_date"],
            day="log_date",
            version=["ts", "seq"],
            earliest_wins=True,
        )

    @property
    def debuts(self) -> UpsertTable:
        """Each device's first-seen date in ``first_launches``."""
        options = {"day": "log_date", "version": ["log_date"], "earliest_wins": True}
        return self.keyed_table(
            "debuts", "mid STRING, log_date DATE", ["mid"], **options
        )

    @property
    def loaded_launches(self) -> AppendOnlyTable:
        """First launches as recorded by daily loads; a later load never corrects an earlier one."""
        schema = "log_date DATE, mid STRING, load_date DATE, seq BIGINT, ts BIGINT, uid STRING, log_hour STRING"
        return self.append_table(
            "loaded_launches", schema, ["mid", "log_date"], "log_date"
        )

    @property
    def seen_devices(self) -> AppendOnlyTable:
        """The devices that daily loads have already stored for each day."""
        return self.append_table(
            "seen_devices", "log_date DATE, mid STRING", ["mid", "log_date"], "log_date"
        )

    @property
    def finished_loads(self) -> AppendOnlyTable:
        """The arrival dates whose daily load has completed."""
        return self.append_table("finished_loads", "load_date DATE", ["load_date"])

    @property
    def devices(self) -> UpsertTable:
        """The registry of all known devices."""
        schema = (
            "mid STRING, first_launch STRUCT<ts BIGINT, seq BIGINT, ch STRING>, "
            "last_launch STRUCT<ts BIGINT, seq BIGINT, vs STRING>, active_dates ARRAY<DATE>"
        )
        return self.keyed_table("devices", schema, ["mid"])

    @property
    def sessions(self) -> UpsertTable:
        """Device sessions, partitioned by the date of their latest message."""
        schema = (
            "mid STRING, start_ms BIGINT, end_ms BIGINT, launches BIGINT, event_count BIGINT, claims BIGINT, "
            "accounts BIGINT, end_date DATE"
        )
        return self.keyed_table("sessions", schema, ["mid", "start_ms"], day="end_date")

    @property
    def live_actives(self) -> UpsertTable:
        """Message count and approximate distinct device count per one-hour sliding window."""
        schema = "window_end BIGINT, messages BIGINT, devices BIGINT"
        return self.keyed_table(
            "live_actives", schema, ["window_end"], version=["messages"]
        )

    @property
    def device_sketches(self) -> UpsertTable:
        """One mergeable sketch of the active devices per day and operating system."""
        schema = "log_date DATE, os STRING, sketch BINARY"
        return self.keyed_table(
            "device_sketches", schema, ["log_date", "os"], day="log_date"
        )

    @property
    def seen_filters(self) -> UpsertTable:
        """Each day's devices as a Bloom filter, one row per 64-bit word."""
        schema = "log_date DATE, word_count BIGINT, word BIGINT, bits BIGINT"
        return self.keyed_table(
            "seen_filters", schema, ["log_date", "word"], day="log_date"
        )

    # Orders, users and sales

    @property
    def orders(self) -> UpsertTable:
        """The latest inserted version of each order, with the phone number masked."""
        schema = f"{_ORDER_ROW_SCHEMA}, create_date DATE, create_hour STRING, {_WRITE_ORDER_SCHEMA}"
        return self.keyed_table(
            "orders", schema, ["id"], day="create_date", version=["seq", "pos"]
        )

    @property
    def erased_orders(self) -> AppendOnlyTable:
        """The order versions from which the buyer's personal data has been erased."""
        schema = f"id STRING, {_WRITE_ORDER_SCHEMA}, create_date DATE"
        return self.append_table(
            "erased_orders", schema, ["id", "seq", "pos"], "create_date"
        )

    @property
    def order_mirror(self) -> UpsertTable:
        """The latest CDC record for each order, including deletes."""
        schema = f"{_ORDER_ROW_SCHEMA}, {_WRITE_ORDER_SCHEMA}, deleted BOOLEAN"
        return self.keyed_table("order_mirror", schema, ["id"], version=["seq", "pos"])

    @property
    def hourly_revenue(self) -> UpsertTable:
        """Order count and revenue for each hour that has orders."""
        schema = "create_date DATE, create_hour STRING, order_count BIGINT, amount DECIMAL(28,2)"
        return self.keyed_table(
            "hourly_revenue", schema, ["create_date", "create_hour"]
        )

    @property
    def users(self) -> UpsertTable:
        """Each account's latest profile."""
        schema = f"id STRING, login_name STRING, user_level STRING, birthday DATE, gender STRING, {_WRITE_ORDER_SCHEMA}"
        return self.keyed_table("users", schema, ["id"], version=["seq", "pos"])

    @property
    def sales(self) -> UpsertTable:
        """One row per order line, enriched with its order, its buyer and the positions of its source messages.

        A sale is replaced only by one built from later messages, so it retains the profile it was enriched with.
        """
        schema = (
            "order_detail_id STRING, order_id STRING, order_status STRING, create_time STRING, user_id STRING, "
            "sku_id STRING, user_gender STRING, user_age INT, user_level STRING, sku_price DECIMAL(18,2), "
            f"sku_name STRING, dt DATE, {_PAIR_VERSION_SCHEMA}, profile_seq BIGINT, profile_pos INT"
        )
        version_cols = ["line_seq", "line_pos", "order_seq", "order_pos"]
        return self.keyed_table(
            "sales", schema, ["order_detail_id"], day="dt", version=version_cols
        )

    @property
    def sale_buyers(self) -> UpsertTable:
        """The buyer profile joined to each sale, and whether it arrived on time."""
        schema = (
            "order_detail_id STRING, user_id STRING, user_gender STRING, user_level STRING, profile_state STRING, "
            f"dt DATE, order_arrival TIMESTAMP, line_arrival TIMESTAMP, {_PAIR_VERSION_SCHEMA}"
        )
        return self.keyed_table("sale_buyers", schema, ["order_detail_id"], day="dt")

    @property
    def unpaired_messages(self) -> UpsertTable:
        """The order and order line messages that are still unmatched."""
        schema = f"side STRING, {_WRITE_ORDER_SCHEMA}, row_id STRING, order_id STRING, arrival_ts TIMESTAMP, arrival_date DATE"
        return self.keyed_table(
            "unpaired_messages", schema, ["seq", "pos", "side"], day="arrival_date"
        )

    # Search

    @property
    def token_index(self) -> UpsertTable:
        """An inverted index from item name tokens to sales."""
        schema = "dt DATE, token STRING, order_detail_id STRING, sku_id STRING, occurrences INT"
        key = ["order_detail_id", "token", "dt"]
        return self.keyed_table(
            "token_index", schema, key, day="dt", sorted_by=["token"], density=4
        )

    @property
    def search_answers(self) -> UpsertTable:
        """The JSON response for each saved search."""
        return self.keyed_table(
            "search_answers", "request_id BIGINT, answer STRING", ["request_id"]
        )

    @property
    def refused_searches(self) -> AppendOnlyTable:
        """The saved searches that cannot be paginated, with their rejection reasons."""
        schema = "request_id BIGINT, dt DATE, keyword STRING, startpage INT, page_size INT, reasons ARRAY<STRING>"
        return self.append_table("refused_searches", schema, ["request_id"])

    # Coupons

    def alerts(self, rule_label: str) -> UpsertTable:
        """The alerts for one coupon rule, at most one per device per minute."""
        schema = (
            "alert_id STRING, mid STRING, uids ARRAY<STRING>, item_ids ARRAY<STRING>, events ARRAY<STRING>, "
            "ts BIGINT, dt DATE"
        )
        return self.keyed_table(
            f"alerts/{rule_label}", schema, ["alert_id", "dt"], day="dt", version=["ts"]
        )

    def brief_alerts(self, rule_label: str) -> UpsertTable:
        """A summary form of ``alerts``, with an event count instead of the event list."""
        schema = "alert_id STRING, mid STRING, uids ARRAY<STRING>, event_count BIGINT, ts BIGINT, dt DATE"
        return self.keyed_table(
            f"brief_alerts/{rule_label}",
            schema,
            ["alert_id", "dt"],
            day="dt",
            version=["ts"],
        )

    @property
    def coupon_trends(self) -> UpsertTable:
        """Each hour's most claimed items."""
        schema = "log_date DATE, log_hour STRING, place INT, itemid STRING, accounts BIGINT, claims BIGINT"
        return self.keyed_table(
            "coupon_trends", schema, ["log_date", "log_hour", "place"], day="log_date"
        )

    @property
    def coupon_orders(self) -> UpsertTable:
        """The orders attributed to a preceding coupon claim, with that claim's details."""
        schema = (
            "order_id STRING, user_id STRING, total_amount DECIMAL(18,2), mid STRING, itemid STRING, "
            f"claim_ms BIGINT, wait_ms BIGINT, create_date DATE, {_WRITE_ORDER_SCHEMA}, claim_seq BIGINT"
        )
        version_cols = ["seq", "pos", "claim_ms", "claim_seq"]
        return self.keyed_table(
            "coupon_orders",
            schema,
            ["order_id"],
            day="create_date",
            version=version_cols,
        )
