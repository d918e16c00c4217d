"""Test file compaction, retention, erasure and deferred processing of late data. All personal data is synthetic."""

from datetime import date, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_cdc_message,
    make_event,
    make_df,
    make_input_df,
    make_order_line,
    epoch_ms_at,
    make_order,
    make_profile,
    collect_tuples,
)
from tillflow import loads, upkeep
from tillflow.storage import tables
from tillflow.storage.scopes import KeyScope, TimeWindowScope
from tillflow.streaming import journal
from tillflow.streaming.runner import start_job

SCHEMA = "id STRING, version INT, day DATE"
MON, TUE = date(2024, 3, 4), date(2024, 3, 5)


def _list_parquet_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def _get_scan_metric(df, metric: str) -> int:
    """Run the query and return the sum of ``metric`` across its file scans."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(i) for i in range(leaves.size()))
    return sum(
        scan.metrics().apply(metric).value()
        for scan in scans
        if scan.metrics().contains("numFiles")
    )


def test_messages_are_compacted_and_expired_only_after_all_consumers_read_them(
    spark, warehouse
):
    topic = warehouse.topic("event")
    received = {"fast": [], "slow": [], "new": []}

    def publish(*seqs: int) -> None:
        topic.append(
            make_df(
                spark,
                topic.schema,
                [(n, 0, timestamp_at(0), "{}", MON + timedelta(n // 10)) for n in seqs],
            )
        )

    def consume(job: str) -> list[int]:
        def record_batch(batch) -> None:
            received[job].extend(row.seq for row in batch.collect())

        start_job(
            job, topic.stream(), warehouse, record_batch, drain=True
        ).awaitTermination()
        return sorted(received[job])

    def run_maintenance() -> tuple[list[int], int]:
        assert upkeep.compact_and_expire([topic]) == []
        return sorted(row.seq for row in topic.read().collect()), len(
            _list_parquet_files(topic)
        )

    publish(0, 90)
    assert run_maintenance() == ([0, 90], 2)
    assert consume("fast") == consume("slow") == [0, 90]
    publish(1, 91)
    assert consume("fast") == [0, 1, 90, 91]
    assert run_maintenance() == ([1, 90, 91], 3)
    assert consume("slow") == [0, 1, 90, 91]
    assert run_maintenance() == ([90, 91], 1)
    publish(92)
    assert consume("fast") == [0, 1, 90, 91, 92] and consume("new") == [90, 91, 92]


def test_very_late_row_does_not_scan_intervening_hours(spark, warehouse, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    history = spark.range(480_000).selectExpr(
        "id AS seq", "'d' AS mid", f"{epoch_ms_at(0)} + 360 * id AS ts"
    )
    event_journal = journal.Journal(warehouse, "job", history, ["seq"])
    event_journal.record(history)
    batch = make_df(
        spark,
        "mid STRING, ts BIGINT",
        [
            ("other", epoch_ms_at(4 * HOUR + 900)),
            ("other", epoch_ms_at(44 * HOUR + 900)),
        ],
    )
    assert (
        _get_scan_metric(
            event_journal.table.within(TimeWindowScope(batch, ["mid"], 300_000, 1, 1)),
            "numOutputRows",
        )
        <= 40_000
    )


def test_outlier_key_does_not_scan_intervening_keys(spark, warehouse, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    table = warehouse.append_table("ids", "id STRING", ["id"])
    table.append(
        spark.range(1_000_000, 1_480_000).selectExpr("CAST(id AS STRING) AS id"),
        merge_copies=False,
    )
    batch = make_df(
        spark,
        "id STRING",
        [("1000007",), *((str(new_id),) for new_id in range(1_479_000, 1_483_000))],
    )
    assert _get_scan_metric(table.within(KeyScope(batch)), "numOutputRows") <= 40_000


@pytest.mark.parametrize("kind, spell", [("STRING", str), ("BIGINT", int)])
@pytest.mark.parametrize("step", [701, 90_001])
def test_key_scope_finds_all_keys_when_ranges_exceed_pushdown_limit(
    spark, kind, spell, step
):
    lookup_keys = [
        (None,),
        *((spell(number),) for number in range(-1_000_000, 3_000_000, step)),
    ]
    stored = make_df(
        spark, f"id {kind}", [*lookup_keys, (spell(-999_999),), (spell(10**9),)]
    )
    batch = make_df(spark, f"id {kind}", lookup_keys)
    assert collect_tuples(KeyScope(batch).narrow(stored)) == collect_tuples(batch)
    assert KeyScope(batch.limit(0)).narrow(stored).isEmpty()


def test_late_rows_above_threshold_are_deferred_until_repair(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(journal, "FEW_LATE_ROWS", 1)
    monkeypatch.setattr(journal, "BATCHES_PER_REPAIR", 2)
    event_journal = journal.Journal(
        warehouse, "job", make_input_df(spark, "event_logs", []), ["seq"]
    )
    updates = []

    def record_update(df) -> None:
        updates.append({row.seq for row in df.collect()})

    def start_sink() -> journal.DeferredLateDataSink:
        return journal.DeferredLateDataSink(
            warehouse, "job", event_journal, record_update, drain=False
        )

    def make_batch(*late_seqs: int):
        on_time_events = [make_event(0, "d", DAY, None)] * 5
        return make_input_df(
            spark,
            "event_logs",
            on_time_events + [make_event(seq, "d", 0, None) for seq in late_seqs],
        )

    sink = start_sink()
    for late_seqs in [(1, 2), (3, 4), (5, 6), (7,), (8, 9)]:
        sink(make_batch(*late_seqs))
    assert updates == [{0}, {0}, {1, 2, 3, 4}, {0}, {0, 7}, {5, 6}, {0}]
    start_sink()
    start_sink()
    assert updates[7:] == [{8, 9}]


def _make_feed_with_deleted_account(spark):
    deleted_user = {"user_id": "gone-id", "consignee": "gone-name"}
    return make_input_df(
        spark,
        "change_feed",
        [
            make_cdc_message(
                1,
                "user_info",
                "INSERT",
                make_profile(0, "gone-id", gender="gone-gender"),
                make_profile(0, "kept-id"),
            ),
            make_cdc_message(
                2,
                "order_info",
                "INSERT",
                make_order(0, "1", DAY, consignee="gone-name"),
                make_order(0, "3", 5 * DAY),
            ),
            make_cdc_message(
                3,
                "order_info",
                "INSERT",
                make_order(0, "1", 0, "7", **deleted_user),
                make_order(0, "2", 0, user_id="kept-id"),
            ),
            make_cdc_message(
                4,
                "order_detail",
                "INSERT",
                make_order_line(0, "a", "1"),
                make_order_line(0, "b", "2"),
            ),
            make_cdc_message(
                5,
                "user_info",
                "UPDATE",
                make_profile(0, "gone-id", user_level="gone-level"),
                make_profile(0, "kept-id"),
            ),
            make_cdc_message(6, "user_info", "DELETE", make_profile(0, "gone-id")),
        ],
    )


@pytest.fixture
def filled(spark, warehouse):
    feed = _make_feed_with_deleted_account(spark)
    for changes in (feed.filter("seq <= 2"), feed):
        loads.rebuild_sales_from_feed(changes, warehouse, with_orders=True)
    return feed


def _find_files_with_deleted_account(warehouse) -> set[Path]:
    files = Path(warehouse.root).rglob("*.parquet")
    return {
        path
        for path in files
        if "gone-" in str(pq.ParquetFile(path).read().to_pylist())
    }


def _assert_account_erased(warehouse) -> None:
    assert collect_tuples(warehouse.users.read(), "id") == [("kept-id",)]
    orders = collect_tuples(
        warehouse.orders.read(), "id", "user_id", "consignee", "total_amount"
    )
    assert orders == [
        ("1", None, None, 7),
        ("2", "kept-id", None, 10),
        ("3", None, None, 10),
    ]
    sales = collect_tuples(
        warehouse.sales.read(), "order_detail_id", "user_id", "user_level"
    )
    assert sales == [("a", None, None), ("b", "kept-id", None)]


def test_interrupted_erasure_completes_on_retry_and_leaves_no_copies(
    warehouse, filled, monkeypatch
):
    unaffected_files = {
        path
        for path in _list_parquet_files(warehouse.orders)
        if "2024-03-06" in str(path)
    }

    def simulate_crash(*_) -> None:
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(tables, "remove_own_file", simulate_crash)
        upkeep.erase_deleted_accounts(filled, warehouse)
    assert upkeep.erase_deleted_accounts(filled, warehouse) == []
    _assert_account_erased(warehouse)
    assert _find_files_with_deleted_account(warehouse) == set()
    assert (
        {
            path
            for path in _list_parquet_files(warehouse.orders)
            if "2024-03-06" in str(path)
        }
        == unaffected_files
        != set()
    )

    files_after_erasure = set(Path(warehouse.root).rglob("*.parquet"))
    upkeep.erase_deleted_accounts(filled, warehouse)
    assert set(Path(warehouse.root).rglob("*.parquet")) == files_after_erasure
