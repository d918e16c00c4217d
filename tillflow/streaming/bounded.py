"""Watermarked variants of the main jobs, which keep bounded state and drop rows that arrive behind the watermark.

Daily actives and deduplication use Spark's state store. Alerts and sales use a journal table that expires as the
watermark advances, so a hot device or order key is not confined to one state row or task. Each job writes the same
tables as its exact counterpart; run only one of the two per warehouse.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    struct,
    timestamp_diff,
    timestamp_millis,
    to_timestamp_ntz,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.abuse.rule import RULE_COLUMNS, STANDARD_RULE, CouponRule, alerts
from tillflow.analytics.activity import LAUNCH_ORDER
from tillflow.analytics.sales import JOIN_WAIT_SECONDS, LINE, ORDER
from tillflow.functions.clock import is_valid_epoch_ms, with_date_hour
from tillflow.operators.keyed import skew_aware_join
from tillflow.records.app_logs import EVENT, clean_launches
from tillflow.records.messages import NO_KEY
from tillflow.records.rejects import (
    REJECT_COLUMN,
    union_with_rejects,
    validate_messages,
)
from tillflow.session import materialize, run_concurrently
from tillflow.sources.schemas import EVENT_FIELDS, LAUNCH_FIELDS
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.journal import Journal
from tillflow.streaming.runner import start_job
from tillflow.streaming.sales import (
    MESSAGE_KEY_COLUMNS,
    union_orders_and_lines,
    store_sales,
)

DEFAULT_LATENESS = "10 minutes"
NO_ORDER = "no_order"

_NO_WATERMARK = -(2**62)
_MILLISECOND_US, _SECOND_US = 1_000, 1_000_000


def _with_watermark(logs: DataFrame, lateness: str) -> DataFrame:
    timestamped = logs.filter(is_valid_epoch_ms(col("ts"))).withColumn(
        "time", timestamp_millis("ts")
    )
    return timestamped.withWatermark("time", lateness)


def first_copies(event_logs: DataFrame, lateness: str = DEFAULT_LATENESS) -> DataFrame:
    """Deduplicate events, keeping the first occurrence (append mode). State is evicted once the watermark passes."""
    return with_date_hour(
        _with_watermark(event_logs, lateness)
        .dropDuplicates([*EVENT_FIELDS, "time"])
        .drop("time")
    )


def first_launch_updates(
    startup_logs: DataFrame, lateness: str = DEFAULT_LATENESS
) -> DataFrame:
    """Return the first launch per device and UTC day (update mode).

    Each group keeps one state row until the watermark passes the end of the day.
    """
    first_launches = (
        _with_watermark(clean_launches(startup_logs), lateness)
        .groupBy(window("time", "1 day"), "mid")
        .agg(F.min(struct(*LAUNCH_ORDER, *LAUNCH_FIELDS)).alias("first"))
    )
    return with_date_hour(first_launches.select("first.*"))


def start_bounded_daily_actives(
    startup_logs: DataFrame,
    warehouse: Warehouse,
    *,
    lateness: str = DEFAULT_LATENESS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the first-launch table, accepting launches until ``lateness`` after the end of their day."""
    updates = union_with_rejects(
        first_launch_updates(startup_logs, lateness), startup_logs=startup_logs
    )
    sinks = warehouse.first_launches.upsert, warehouse.debuts.upsert
    return start_job(
        "bounded_daily_actives",
        updates,
        warehouse,
        *sinks,
        drain=drain,
        output_mode="update",
    )


def start_bounded_event_deduplication(
    event_logs: DataFrame,
    warehouse: Warehouse,
    *,
    lateness: str = DEFAULT_LATENESS,
    drain: bool = False,
) -> StreamingQuery:
    """Deduplicate and store events, dropping those that are late by more than ``lateness``."""
    events = first_copies(event_logs, lateness)
    sink = warehouse.unique_events.upsert
    return start_job(
        "bounded_event_deduplication", events, warehouse, sink, drain=drain
    )


class _WatermarkedBuffer:
    """Buffer a job's messages in a journal and track its watermark.

    The watermark is the latest ``at`` timestamp (in microseconds) of the slowest ``side``, minus the allowed lateness.
    Each side's latest message is always retained with its batch ID, so the same watermark is recovered after a restart
    or a batch retry.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        job_name: str,
        stream: DataFrame,
        identity: Sequence[str],
        sides: set[str],
        lateness: str,
    ):
        self.journal = Journal(
            warehouse,
            job_name,
            stream.withColumn("batch_id", lit(0).cast("long")),
            identity,
        )
        epoch_plus_lateness = to_timestamp_ntz(lit("1970-01-01")) + lit(lateness).cast(
            "interval"
        )
        lateness_us = timestamp_diff(
            "MICROSECOND", to_timestamp_ntz(lit("1970-01-01")), epoch_plus_lateness
        )
        (self._lateness,) = warehouse.spark.range(1).select(lateness_us).first()
        self._sides = sides
        self._reached = None
        self._released = _NO_WATERMARK

    def _watermark(self) -> int:
        return (
            min(self._reached.values()) - self._lateness
            if self._reached.keys() == self._sides
            else _NO_WATERMARK
        )

    def advance(self, batch: DataFrame) -> tuple[int, int]:
        """Advance the watermark and return its values before and after the batch."""
        max_times = batch.groupBy("side", "batch_id").agg(F.max("at")).collect()
        if self._reached is None:
            previous_batches = self.journal.table.read().filter(
                col("batch_id") < max_times[0].batch_id
            )
            self._reached = dict(
                previous_batches.groupBy("side").agg(F.max("at")).collect()
            )
        previous_watermark = self._watermark()
        for side, _, max_time_us in max_times:
            self._reached[side] = max(max_time_us, self._reached.get(side, max_time_us))
        return previous_watermark, self._watermark()

    def release(self, watermark: int, retention_us: int) -> None:
        """Expire messages more than ``retention_us`` behind the watermark.

        Does nothing until the watermark has advanced by more than ``retention_us`` since the last expiry.
        """
        if watermark > self._released + retention_us:
            self.journal.table.expire(col("at") < watermark - retention_us)
            self._released = watermark


def start_bounded_coupon_alerts(
    event_logs: DataFrame,
    warehouse: Warehouse,
    *,
    rule: CouponRule = STANDARD_RULE,
    lateness: str = DEFAULT_LATENESS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain one alert per device and minute, evaluating each window once, when the watermark reaches its end.

    A late event counts only toward windows that are still open, so alerts are never retracted.
    """
    job_name = f"bounded_coupon_alerts_{rule.label}"
    length_ms = rule.windows.length_ms
    slide_ms = rule.windows.slide_ms
    watermark_columns = {"side": lit(EVENT), "at": col("ts") * _MILLISECOND_US}
    stream = (
        validate_messages(event_logs, "event_logs")
        .select(*RULE_COLUMNS, REJECT_COLUMN)
        .withColumns(watermark_columns)
    )
    buffer = _WatermarkedBuffer(warehouse, job_name, stream, ["seq"], {EVENT}, lateness)

    def close_windows(events: DataFrame) -> None:
        previous_watermark, watermark = buffer.advance(events)
        window_end_range = range(
            previous_watermark // _MILLISECOND_US + 1, watermark // _MILLISECOND_US + 1
        )
        in_open_window = col("ts") >= window_end_range.start - length_ms
        # Duplicates share a timestamp, so deduplicating against the few messages in open windows is enough.
        buffered_events = materialize(
            buffer.journal.table.read().filter(in_open_window).drop("journal_date")
        )
        new_events = skew_aware_join(
            events.filter(in_open_window),
            buffered_events.select("seq"),
            ["seq"],
            "left_anti",
        )

        def update_buffer() -> None:
            buffer.release(previous_watermark, length_ms * _MILLISECOND_US)
            buffer.journal.record_unseen(new_events)

        def evaluate_windows() -> None:
            if (window_end_range.start - 1) // slide_ms < (
                window_end_range.stop - 1
            ) // slide_ms:
                window_events = buffered_events.unionByName(new_events).filter(
                    col("ts") < window_end_range.stop
                )
                warehouse.alerts(rule.label).upsert(
                    alerts(window_events, rule, window_end_range)
                )

        run_concurrently(events.sparkSession, update_buffer, evaluate_windows)

    return start_job(
        job_name, stream, warehouse, close_windows, drain=drain, numbered=True
    )


def start_bounded_sales(
    order_info: DataFrame,
    order_detail: DataFrame,
    warehouse: Warehouse,
    *,
    wait_seconds: int = JOIN_WAIT_SECONDS,
    lateness: str = DEFAULT_LATENESS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the sales table from messages that are ahead of the arrival-time watermark.

    An order and its lines may arrive up to ``wait_seconds`` apart. Each side is buffered until the watermark rules
    out a match.
    """
    job_name = "bounded_sales"
    null_key_checks = {NO_KEY: col("id").isNull(), NO_ORDER: col("order_id").isNull()}
    stream = union_orders_and_lines(
        order_info, order_detail, null_key_checks
    ).withColumn("at", unix_micros("arrival_ts"))
    buffer = _WatermarkedBuffer(
        warehouse, job_name, stream, MESSAGE_KEY_COLUMNS, {ORDER, LINE}, lateness
    )

    def join_orders_and_lines(messages: DataFrame) -> None:
        watermark, _ = buffer.advance(messages)
        on_time_messages = messages.filter(col("at") > watermark)
        buffer.release(watermark, wait_seconds * _SECOND_US)
        run_concurrently(
            warehouse.spark,
            lambda: buffer.journal.record(on_time_messages),
            lambda: store_sales(
                on_time_messages, buffer.journal, warehouse, wait_seconds
            ),
        )

    return start_job(
        job_name, stream, warehouse, join_orders_and_lines, drain=drain, numbered=True
    )
