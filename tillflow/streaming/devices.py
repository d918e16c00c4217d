"""Device jobs: daily actives, the device registry, sessionization, and live active-device estimates."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    hll_sketch_estimate,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    timestamp_millis,
    unix_millis,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.activity import LAUNCH_ORDER
from tillflow.analytics.estimates import device_hll_sketch
from tillflow.analytics.sessions import SESSION_GAP_MS, sessions, slot_totals
from tillflow.functions.clock import (
    epoch_ms_to_date,
    is_valid_epoch_ms,
    period_index,
    with_date_hour,
)
from tillflow.records.app_logs import (
    clean_events,
    clean_launches,
    build_device_activity,
)
from tillflow.records.messages import BAD_TIME
from tillflow.records.rejects import validate_messages
from tillflow.session import materialize
from tillflow.storage.scopes import KeyScope, TimeWindowScope
from tillflow.storage.tables import UpsertTable
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.journal import Journal, DeferredLateDataSink
from tillflow.streaming.runner import start_job

# 2^13 HyperLogLog registers use 4 KB per window and give a standard error of 1.2%.
LIVE_SKETCH_BITS = 13


def start_daily_actives(
    startup_logs: DataFrame,
    warehouse: Warehouse,
    *,
    zone: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Upsert each device's first launch per day and first-seen date. The earliest launch wins, even if it is late."""
    launches = with_date_hour(validate_messages(startup_logs, "startup_logs"), zone)
    sinks = warehouse.first_launches.upsert, warehouse.debuts.upsert
    return start_job("daily_actives", launches, warehouse, *sinks, drain=drain)


def start_device_register(
    startup_logs: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Maintain each device's first launch, last launch and active dates.

    The merge is idempotent because duplicates do not affect min, max or set union.
    """
    table = warehouse.devices
    launch_aggs = [
        F.min("first_launch").alias("first_launch"),
        F.max("last_launch").alias("last_launch"),
    ]

    def update_registry(launches: DataFrame) -> None:
        device_scope = KeyScope(launches.select("mid"))
        existing = table.history(device_scope).select(
            "mid",
            "first_launch",
            "last_launch",
            explode("active_dates").alias("log_date"),
        )
        incoming = launches.select(
            "mid",
            struct(*LAUNCH_ORDER, "ch").alias("first_launch"),
            struct(*LAUNCH_ORDER, "vs").alias("last_launch"),
            "log_date",
        )
        active_dates = sort_array(collect_set("log_date")).alias("active_dates")
        merged = (
            incoming.unionByName(existing)
            .groupBy("mid")
            .agg(*launch_aggs, active_dates)
        )
        table.replace(device_scope, merged)

    return start_job(
        "device_register",
        clean_launches(startup_logs),
        warehouse,
        update_registry,
        drain=drain,
    )


def read_device_registry(warehouse: Warehouse) -> DataFrame:
    """Return each device's first launch date and channel, last launch date and version, and active day count."""
    return warehouse.devices.read().select(
        "mid",
        epoch_ms_to_date(col("first_launch.ts")).alias("first_date"),
        col("first_launch.ch").alias("first_ch"),
        epoch_ms_to_date(col("last_launch.ts")).alias("last_date"),
        col("last_launch.vs").alias("last_vs"),
        size("active_dates").cast("long").alias("active_days"),
    )


def _get_adjacent_visit_slots(
    table: UpsertTable, affected_slots: DataFrame, gap_ms: int
) -> DataFrame:
    """Return all slots (``mid``, ``ts``) of stored sessions that new rows could extend, to recompute them in full."""
    slot_start_ms = explode(
        sequence(period_index(col("start_ms"), gap_ms) * gap_ms, "end_ms", lit(gap_ms))
    )
    adjacent_scope = TimeWindowScope(affected_slots, ["mid"], gap_ms, back=1, ahead=1)
    recent_sessions = table.history(KeyScope(affected_slots.select("mid"))).filter(
        col("end_date") >= min(adjacent_scope.days)
    )
    session_bounds = recent_sessions.groupBy("mid", "start_ms").agg(
        F.max("end_ms").alias("end_ms")
    )
    adjacent_sessions = (
        adjacent_scope.narrow(session_bounds.withColumn("ts", slot_start_ms))
        .drop("ts")
        .distinct()
    )
    return adjacent_sessions.select("mid", slot_start_ms.alias("ts"))


def start_sessions(
    startup_logs: DataFrame,
    event_logs: DataFrame,
    warehouse: Warehouse,
    *,
    gap_ms: int = SESSION_GAP_MS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the sessions table, including open sessions. Late rows extend or merge adjacent sessions."""
    job_name, table = "sessions", warehouse.sessions
    stream = build_device_activity(
        clean_launches(startup_logs), clean_events(event_logs)
    ).drop("log_date")
    aggregate_slots = partial(slot_totals, gap_ms=gap_ms)
    journal = Journal(
        warehouse, job_name, aggregate_slots(stream), ["launch_seq", "event_seq"]
    )

    def update_sessions(totals: DataFrame) -> None:
        affected_slots = totals.select("mid", "ts")
        if table.exists():
            affected_slots = affected_slots.unionByName(
                materialize(_get_adjacent_visit_slots(table, affected_slots, gap_ms))
            )
        updated_sessions = sessions(
            journal.recall(totals, TimeWindowScope(affected_slots, ["mid"], gap_ms)),
            gap_ms,
        )
        session_end_scope = TimeWindowScope(
            affected_slots, ["mid"], gap_ms, at_ms="end_ms"
        )
        table.replace(
            session_end_scope,
            updated_sessions.withColumn("end_date", epoch_ms_to_date(col("end_ms"))),
        )

    sink = DeferredLateDataSink(warehouse, job_name, journal, update_sessions, drain)
    return start_job(
        job_name, stream, warehouse, sink, prepare=aggregate_slots, drain=drain
    )


def start_live_actives(
    startup_logs: DataFrame,
    event_logs: DataFrame,
    warehouse: Warehouse,
    *,
    wait: str | None = None,
    drain: bool = False,
) -> StreamingQuery:
    """Estimate distinct devices over one-hour windows sliding every ten minutes, using one HLL sketch per window.

    State grows by about 600 KB per day unless ``wait`` sets a watermark delay after which windows can be evicted.
    """
    activity = build_device_activity(
        clean_launches(startup_logs), clean_events(event_logs)
    )
    timestamped = activity.select("mid", timestamp_millis("ts").alias("time"))
    estimates = (
        (timestamped.withWatermark("time", wait) if wait else timestamped)
        .groupBy(window("time", "1 hour", "10 minutes"))
        .agg(
            count("*").alias("messages"),
            hll_sketch_estimate(device_hll_sketch(LIVE_SKETCH_BITS)).alias("devices"),
        )
        .select(unix_millis("window.end").alias("window_end"), "messages", "devices")
    )
    sink = warehouse.live_actives.upsert
    return start_job(
        "live_actives", estimates, warehouse, sink, drain=drain, output_mode="update"
    )


def start_event_deduplication(
    event_logs: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Deduplicate events that differ only in ``seq`` and arrival time, storing the one with the lowest ``seq``."""
    validated = validate_messages(
        event_logs, "event_logs", {BAD_TIME: ~is_valid_epoch_ms(col("ts"))}
    )
    events = validated.withColumn("log_date", epoch_ms_to_date(col("ts")))
    return start_job(
        "event_deduplication",
        events,
        warehouse,
        warehouse.unique_events.upsert,
        drain=drain,
    )
