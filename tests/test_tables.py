"""Test that table writes are idempotent and touch only the affected rows and partitions."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from tests.rows import DAY, make_df, epoch_ms_at, collect_tuples
from tillflow.storage.scopes import KeyScope, TimeWindowScope, PartitionScope

SCHEMA = "id STRING, version INT, day DATE"
MON, TUE, WED = (date(2024, 3, day) for day in (4, 5, 6))


@pytest.fixture
def table(warehouse):
    return warehouse.keyed_table(
        "things", SCHEMA, ["id"], day="day", version=["version"]
    )


def _list_parquet_files(table) -> set[Path]:
    return set(Path(table.path).rglob("*.parquet"))


def test_unwritten_table_is_empty(table):
    assert table.read().dtypes == [
        ("id", "string"),
        ("version", "int"),
        ("day", "date"),
    ]
    assert collect_tuples(table.read()) == collect_tuples(table.read([MON])) == []


def test_upsert_moves_row_and_writes_only_affected_partitions(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 1, MON), ("b", 1, WED)]))
    files_before = _list_parquet_files(table)
    table.upsert(make_df(spark, SCHEMA, [("a", 2, TUE)]))
    assert collect_tuples(table.read([MON])) == []
    assert collect_tuples(table.read()) == [("a", 2, TUE), ("b", 1, WED)]
    assert files_before < _list_parquet_files(table)
    assert {path.parent.name for path in _list_parquet_files(table) - files_before} == {
        f"day={MON}",
        f"day={TUE}",
    }


def test_duplicate_stale_and_empty_upserts_write_nothing(spark, table):
    table.upsert(make_df(spark, SCHEMA, [("a", 2, TUE), ("a", 2, TUE), ("a", 1, MON)]))
    files_before = _list_parquet_files(table)
    for batch in ([("a", 2, TUE)], [("a", 1, MON)], []):
        table.upsert(make_df(spark, SCHEMA, batch))
    assert _list_parquet_files(table) == files_before
    assert collect_tuples(table.read()) == [("a", 2, TUE)]


def test_uncommitted_files_from_failed_write_stay_invisible(spark, table):
    df = make_df(spark, SCHEMA, [("a", 1, MON)])
    # Completed task output is staged under this path until the job commits.
    replace(
        table, path=f"{table.path}/_temporary/0/task_202403040000_0001_m_000000"
    ).upsert(df)
    table.upsert(df)
    assert collect_tuples(table.read()) == [("a", 1, MON)]


@pytest.mark.parametrize("pending, version", [("added", 1), ("retired", 2)])
def test_lookup_returns_one_row_per_key_during_partial_commit(
    spark, table, pending, version
):
    table.upsert(make_df(spark, SCHEMA, [("a", 1, MON)]))
    files_before = _list_parquet_files(table)
    table.upsert(make_df(spark, SCHEMA, [("a", 2, MON)]))
    (pending_file,) = (
        path
        for path in _list_parquet_files(table) - files_before
        if f"ledger={pending}" in path.parts
    )
    pending_file.unlink()
    assert collect_tuples(
        table.look_up(make_df(spark, "id STRING", [("a",), ("b",)]))
    ) == [("a", version, MON)]


def test_deleted_row_can_be_reinserted(spark, table):
    rows = [("a", 1, MON), (None, 1, MON), ("b", 1, TUE)]
    table.rebuild(make_df(spark, SCHEMA, rows))
    table.replace(PartitionScope([MON]), make_df(spark, SCHEMA, []))
    assert collect_tuples(table.read()) == [("b", 1, TUE)]
    table.replace_days(make_df(spark, SCHEMA, rows[:2]))
    assert set(collect_tuples(table.read())) == set(rows)


def test_compaction_copies_current_rows_and_refuses_to_overwrite(
    spark, table, tmp_path
):
    for version in (1, 2):
        table.upsert(
            make_df(spark, SCHEMA, [("a", version, MON), (f"b{version}", 1, MON)])
        )
    compacted = table.compact(str(tmp_path / "copy"))
    assert collect_tuples(compacted.read()) == collect_tuples(table.read())
    assert len(_list_parquet_files(compacted)) == 1
    with pytest.raises(FileExistsError):
        table.compact(compacted.path)


def test_append_table_keeps_first_row_per_key(spark, warehouse):
    table = warehouse.append_table("log", SCHEMA, ["id"], "day")
    table.append(make_df(spark, SCHEMA, [("a", 1, MON), ("a", 1, MON)]))
    table.append(make_df(spark, SCHEMA, [("a", 2, MON), ("b", 1, TUE)]))
    assert collect_tuples(table.read()) == [("a", 1, MON), ("b", 1, TUE)]
    assert all(f"day={TUE}" in path for path in table.read([TUE, WED]).inputFiles())


def test_lookup_finds_current_rows_by_any_column_including_null_keys(spark, table):
    table.upsert(
        make_df(
            spark, SCHEMA, [("a", 1, MON), ("b", 1, MON), ("c", 1, MON), (None, 1, TUE)]
        )
    )
    table.upsert(make_df(spark, SCHEMA, [("a", 2, WED), (None, 2, TUE)]))
    id_scope = KeyScope(make_df(spark, "id STRING", [("a",), ("a",), ("c",), (None,)]))
    assert collect_tuples(table.within(id_scope)) == [
        (None, 2, TUE),
        ("a", 2, WED),
        ("c", 1, MON),
    ]
    assert collect_tuples(
        table.within(KeyScope(make_df(spark, "version INT", [(1,)]))), "id"
    ) == [("b",), ("c",)]
    assert collect_tuples(table.within(KeyScope(make_df(spark, "id STRING", [])))) == []


def test_lookup_pushes_key_range_down_to_scan(spark, table, configure, capsys):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    table.upsert(make_df(spark, SCHEMA, [("a", 1, MON), ("c", 1, TUE)]))
    result = table.within(
        KeyScope(make_df(spark, "id STRING, day DATE", [("b", TUE), ("d", TUE)]), "day")
    )
    result.explain()
    assert (
        "And(GreaterThanOrEqual(id,b),LessThanOrEqual(id,d))" in capsys.readouterr().out
    )
    assert [Path(path).parent.name for path in result.inputFiles()] == [f"day={TUE}"]


def test_time_window_scope_spans_midnight_and_prunes_intervening_partitions(
    spark, warehouse
):
    table = warehouse.append_table(
        "log", "id STRING, ts BIGINT, day DATE", ["ts", "id"], "day"
    )
    seconds = [DAY - 61, DAY - 60, DAY + 59, DAY + 60, 3 * DAY, 5 * DAY + 100]
    rows = [
        (key, epoch_ms_at(second), date(2024, 3, 1 + second // DAY))
        for second in seconds
        for key in "ab"
    ]
    table.append(make_df(spark, table.schema, rows))
    batch = make_df(
        spark,
        "id STRING, ts BIGINT",
        [("a", epoch_ms_at(DAY + 1)), ("b", epoch_ms_at(5 * DAY + 130))],
    )
    result = table.within(TimeWindowScope(batch, ["id"], 60_000, back=1))
    assert collect_tuples(result, "id", "ts") == [
        ("a", epoch_ms_at(DAY - 60)),
        ("a", epoch_ms_at(DAY + 59)),
        ("b", epoch_ms_at(5 * DAY + 100)),
    ]
    assert not any("2024-03-04" in path for path in result.inputFiles())


def test_append_shuffles_few_full_rows_before_write(spark, warehouse, monkeypatch):
    def make_messages(start: int, end: int):
        columns = (
            "id AS seq",
            "0 AS pos",
            "TIMESTAMP_SECONDS(0) AS arrival_ts",
            "STRING(id) AS value",
        )
        return spark.range(start, end).selectExpr(
            *columns, "DATE'1970-01-01' AS arrival_date"
        )

    def count_shuffled_payloads(plan) -> int:
        if "QueryStage" in plan.nodeName():
            return count_shuffled_payloads(plan.plan())
        shuffles_payload = plan.nodeName() == "Exchange" and plan.output().size() > 3
        row_count = (
            plan.metrics().apply("shuffleRecordsWritten").value()
            if shuffles_payload
            else 0
        )
        return row_count + sum(
            count_shuffled_payloads(plan.children().apply(i))
            for i in range(plan.children().size())
        )

    def append_spy(table, df) -> None:
        df.collect()
        shuffle_counts.append(
            count_shuffled_payloads(
                df._jdf.queryExecution().executedPlan().executedPlan()
            )
        )
        original_append(table, df)

    topic = warehouse.topic("event")
    shuffle_counts = []
    original_append = type(topic)._append
    monkeypatch.setattr(type(topic), "_append", append_spy)
    topic.append(make_messages(0, 1_000).union(make_messages(0, 5)))
    topic.append(make_messages(990, 2_000).union(make_messages(995, 1_005)))
    assert collect_tuples(topic.read(), "seq", "value") == [
        (seq, str(seq)) for seq in range(2_000)
    ]
    assert len(shuffle_counts) == 2 and max(shuffle_counts) <= 10
