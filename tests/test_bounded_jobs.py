"""Tests that watermarked jobs match the exact jobs for on-time rows, drop late rows and evict expired state."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.awkward_inputs import generate_edge_case_inputs
from tests.comparison import assert_rows_equal, run_reference_query
from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_event,
    make_launch,
    make_order_line,
    epoch_ms_at,
    make_order,
    collect_tuples,
    write_inputs,
)
from tillflow.abuse.rule import BURST_RULE, STANDARD_RULE
from tillflow.analytics.sales import SALE_COLUMNS
from tillflow.plans.ingest.queries import late_drop_monitor_stream
from tillflow.sources.files import read_file_stream
from tillflow.streaming import bounded
from tillflow.streaming.orders import start_user_store


def test_out_of_order_launch_counts_only_until_watermark_passes_end_of_day(
    spark, warehouse, tmp_path
):
    watermark_launch = make_launch(3, "d", 25 * HOUR)
    batches = [
        [make_launch(1, "d", 10 * HOUR)],
        [make_launch(2, "d", 9.5 * HOUR), watermark_launch],
        [make_launch(4, "d", 0)],
    ]
    for batch in batches:
        launches_df = read_file_stream(
            spark, write_inputs(tmp_path, startup_logs=batch), "startup_logs"
        )
        bounded.start_bounded_daily_actives(
            launches_df, warehouse, lateness="1 hour", drain=True
        ).awaitTermination()
    assert collect_tuples(warehouse.first_launches.read(), "seq", "log_hour") == [
        (2, "09"),
        (3, "01"),
    ]


@pytest.mark.parametrize(
    "rule, query",
    [(STANDARD_RULE, "coupon_alert_stream"), (BURST_RULE, "coupon_burst_alert_stream")],
)
def test_closed_window_alerts_match_reference_query(
    spark, warehouse, tmp_path, rule, query
):
    watermark_event = make_event(0, "later", 99 * DAY, "addCart")
    data_dir = write_inputs(
        tmp_path,
        event_logs=[*generate_edge_case_inputs()["event_logs"], watermark_event],
    )
    events_df = read_file_stream(spark, data_dir, "event_logs")
    bounded.start_bounded_coupon_alerts(
        events_df, warehouse, rule=rule, drain=True
    ).awaitTermination()
    assert_rows_equal(
        warehouse.alerts(rule.label).read().drop("dt"),
        run_reference_query(query, data_dir),
    )


def test_deduplicates_resent_events_and_drops_late_events(spark, warehouse, tmp_path):
    first_batch = [
        make_event(1, None, HOUR, "coupon"),
        make_event(2, "d", HOUR, "coupon"),
    ]
    second_batch = [
        make_event(3, None, HOUR, "coupon"),
        make_event(4, "d", HOUR, "coupon", pgid="7"),
        make_event(5, "d", 0, "coupon"),
    ]
    for batch in (first_batch, second_batch):
        events_df = read_file_stream(
            spark, write_inputs(tmp_path, event_logs=batch), "event_logs"
        )
        bounded.start_bounded_event_deduplication(
            events_df, warehouse, drain=True
        ).awaitTermination()
    assert collect_tuples(warehouse.unique_events.read(), "seq") == [(1,), (2,), (4,)]


def _read_journal_seqs(warehouse, job_name: str) -> list[int]:
    (journal,) = {
        table.path: table
        for table in warehouse.opened_tables()
        if f"journals/{job_name}" in table.path
    }.values()
    return sorted(row.seq for row in journal.read().collect())


def test_late_event_counts_only_in_open_windows(spark, warehouse, tmp_path):
    def run_and_get_window_ends(*events: dict) -> list[float]:
        events_df = read_file_stream(
            spark, write_inputs(tmp_path, event_logs=list(events)), "event_logs"
        )
        bounded.start_bounded_coupon_alerts(
            events_df, warehouse, drain=True
        ).awaitTermination()
        return [
            (end_ms - epoch_ms_at(0)) / 1000
            for (end_ms,) in collect_tuples(
                warehouse.alerts(STANDARD_RULE.label).read(), "ts"
            )
        ]

    coupon_events = [make_event(seq, "d", seq, "coupon", str(seq)) for seq in (1, 2, 3)]
    assert run_and_get_window_ends(
        *coupon_events,
        make_event(4, "clock", 670, None),
        make_event(5, None, DAY, None),
    ) == [50, 70]
    assert run_and_get_window_ends(
        make_event(6, "d", 95, "clickItem"), make_event(7, "clock", HOUR, None)
    ) == [50, 90]
    assert run_and_get_window_ends(make_event(8, "d", 0, "clickItem")) == [50, 90]
    # The journal retains only the batch with the latest event time.
    assert _read_journal_seqs(warehouse, "bounded_coupon_alerts") == [6, 7]


def test_batch_retry_and_event_redelivery_are_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_job(*events: dict) -> None:
        data_dir = (
            write_inputs(tmp_path, event_logs=list(events)) if events else str(tmp_path)
        )
        events_df = read_file_stream(spark, data_dir, "event_logs")
        bounded.start_bounded_coupon_alerts(
            events_df, warehouse, drain=True
        ).awaitTermination()

    def simulate_failure(*_) -> None:
        raise OSError("power cut")

    coupon_events = [make_event(seq, "d", seq, "coupon", str(seq)) for seq in (1, 2, 3)]
    run_job(*coupon_events[:2])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(bounded, "alerts", simulate_failure)
        run_job(*coupon_events[1:], make_event(4, "clock", 650, None))
    run_job()
    assert collect_tuples(
        warehouse.alerts(STANDARD_RULE.label).read(), "ts", "events"
    ) == [(epoch_ms_at(50), ["coupon"] * 3)]
    assert _read_journal_seqs(warehouse, "bounded_coupon_alerts") == [1, 2, 3, 4]


def test_bounded_sales_join_matches_reference_and_evicts_expired_state(
    spark, warehouse, tmp_path
):
    def run_job(data_dir: str) -> None:
        streams = (
            read_file_stream(spark, data_dir, name)
            for name in ("order_info", "order_detail")
        )
        bounded.start_bounded_sales(*streams, warehouse, drain=True).awaitTermination()

    data_dir = write_inputs(tmp_path, **generate_edge_case_inputs())
    start_user_store(
        read_file_stream(spark, data_dir, "user_info"), warehouse, drain=True
    ).awaitTermination()
    run_job(
        write_inputs(
            tmp_path,
            order_detail=[make_order_line(-1, "waits", "last", 99 * DAY + 0.000_5)],
        )
    )
    run_job(
        write_inputs(tmp_path, order_info=[make_order(-2, "last", 99 * DAY + 0.000_5)])
    )
    expected = run_reference_query("sale_detail_stream", data_dir)
    run_job(
        write_inputs(
            tmp_path,
            order_detail=[
                make_order_line(
                    -3, "at the watermark", "last", 99 * DAY - 600 + 0.000_5
                )
            ],
        )
    )
    assert_rows_equal(warehouse.sales.read().select(*SALE_COLUMNS), expected)
    assert _read_journal_seqs(warehouse, "bounded_sales") == [-2, -1]


@pytest.mark.parametrize("partitions", ["1", "3"])
def test_monitor_reports_late_drops_and_state_rows_per_arrival_day(
    spark, tmp_path, configure, partitions
):
    configure({"spark.sql.shuffle.partitions": partitions})
    late_arrival = {"arrival_ts": timestamp_at(4 * DAY)}
    launches = [
        make_launch(1, "a", HOUR),
        make_launch(2, "a", 2 * HOUR),
        make_launch(3, "a", DAY + HOUR),
    ]
    launches += [
        make_launch(seq, "b", offset_seconds, **late_arrival)
        for seq, offset_seconds in ((4, 0), (5, 1), (6, DAY))
    ]
    events = [
        make_event(1, "a", HOUR, None),
        *(make_event(ts, "a", ts, None, **late_arrival) for ts in (3_000, 3_001)),
    ]
    report_df = late_drop_monitor_stream(
        spark, write_inputs(tmp_path, startup_logs=launches, event_logs=events)
    )
    metric_columns = (
        "input_rows",
        "dropped_late",
        "state_rows_held",
        "state_rows_released",
    )
    assert collect_tuples(report_df, "source", "batch_id", *metric_columns) == [
        ("event_logs", 0, 1, 0, 1, 0),
        ("event_logs", 1, 2, 1, 2, 0),
        ("startup_logs", 0, 2, 0, 1, 0),
        ("startup_logs", 1, 1, 0, 2, 0),
        ("startup_logs", 2, 3, 2, 2, 1),
    ]
