"""Test that streaming jobs with deferred late-data repair produce the same results as with on-time data."""

import time

import pytest

from tests.rows import DAY, make_event, epoch_ms_at, collect_tuples, write_inputs
from tillflow.abuse.rule import BURST_RULE
from tillflow.sources.files import read_file_stream
from tillflow.streaming import journal, runner
from tillflow.streaming.coupons import start_burst_alerts
from tillflow.streaming.devices import start_sessions


@pytest.fixture
def run_live(spark, tmp_path, monkeypatch):
    """Feed event batches to a running query one at a time. A single late row exceeds the deferral threshold."""
    monkeypatch.setattr(journal, "FEW_LATE_ROWS", 0)
    monkeypatch.setattr(runner, "BATCH_INTERVAL", "200 milliseconds")

    def run_batches(start_query, sources: list[str], *batches: list[dict]) -> None:
        landing_dir = write_inputs(tmp_path / "landing")
        query = start_query(
            *(read_file_stream(spark, landing_dir, source) for source in sources)
        )
        try:
            for batch_index, events in enumerate(batches):
                write_inputs(tmp_path / str(batch_index), event_logs=events)
                (staged_file,) = (
                    tmp_path / str(batch_index) / "event_logs.parquet"
                ).iterdir()
                staged_file.rename(
                    f"{landing_dir}/event_logs.parquet/{staged_file.name}"
                )
                query.processAllAvailable()
        finally:
            query.stop()

    return run_batches


def _make_next_day_events() -> list[dict]:
    return [make_event(100 + i, f"other {i}", DAY, None) for i in range(5)]


def test_repair_includes_preceding_batch_when_journal_write_is_slow(
    warehouse, run_live, monkeypatch
):
    original_record = journal.Journal.record
    original_repair = journal.DeferredLateDataSink._repair
    completed_repairs = []

    def record_with_delay(self, batch_df) -> None:
        deadline = time.monotonic() + (12 if batch_df.count() == 1 else 0)
        while not completed_repairs and time.monotonic() < deadline:
            time.sleep(0.1)
        original_record(self, batch_df)

    monkeypatch.setattr(journal.Journal, "record", record_with_delay)
    monkeypatch.setattr(
        journal.DeferredLateDataSink,
        "_repair",
        lambda self: completed_repairs.append(original_repair(self)),
    )
    first_claim, second_claim, late_claim = (
        make_event(i, "d", i, "coupon", f"account {i}") for i in (1, 2, 3)
    )
    batches = [*_make_next_day_events(), first_claim, second_claim], [late_claim]
    run_live(
        lambda events_df: start_burst_alerts(events_df, warehouse),
        ["event_logs"],
        *batches,
    )
    assert completed_repairs and collect_tuples(
        warehouse.alerts(BURST_RULE.label).read(), "mid"
    ) == [("d",)]


def test_deferred_late_event_merges_adjacent_sessions(warehouse, run_live):
    initial_events = [
        make_event(1, "d", 0, None),
        make_event(2, "d", 3_000, None),
        make_event(3, "early", 0, None),
    ]
    batches = (
        initial_events,
        [*_make_next_day_events(), make_event(4, "d", 1_500, None)],
        [make_event(5, "d", 4_000, None)],
    )
    run_live(
        lambda *log_dfs: start_sessions(*log_dfs, warehouse),
        ["startup_logs", "event_logs"],
        *batches,
    )
    sessions_df = warehouse.sessions.read().filter("mid = 'd'")
    assert collect_tuples(sessions_df, "start_ms", "end_ms", "event_count") == [
        (epoch_ms_at(0), epoch_ms_at(4_000), 4)
    ]
