"""Test single-day serving queries and the CLI against a warehouse loaded with edge-case data."""

import json
from datetime import date

import pytest

from tests.comparison import assert_rows_equal, run_reference_sql, run_reference_query
from tests.rows import (
    DAY,
    HOUR,
    make_event,
    make_launch,
    epoch_ms_at,
    collect_tuples,
    write_inputs,
)
from tillflow import serving
from tillflow.abuse.rule import STANDARD_RULE, CouponRule
from tillflow.analytics.revenue import hourly_revenue
from tillflow.cli import main
from tillflow.plans.catalog import QUERIES
from tillflow.search.index import look_up
from tillflow.sources.files import read_file_stream
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.devices import start_daily_actives

BUSY_DAY = date(2024, 3, 1)
QUIET_DAY = date(2020, 1, 1)


@pytest.fixture(scope="module")
def filled(spark, awkward_data, tmp_path_factory) -> Warehouse:
    root = str(tmp_path_factory.mktemp("filled"))
    jobs = ["first_launches", "orders", "sales", "token_index", "coupon_alerts"]
    main(["load", *jobs, "--data", awkward_data, "--warehouse", root])
    return Warehouse(spark, root)


def _expected_busy_day_rows(query: str, data_dir: str) -> list[dict]:
    return [
        row
        for row in run_reference_query(query, data_dir).to_pylist()
        if row["dt"] == BUSY_DAY
    ]


def test_daily_kpis_with_and_without_device_registry(filled, awkward_data):
    expected = sorted(
        (row["id"], row["value"])
        for row in _expected_busy_day_rows("dashboard_totals", awkward_data)
    )
    assert (
        collect_tuples(serving.get_daily_kpis(filled, BUSY_DAY), "id", "value")
        == expected
    )
    main(
        [
            "stream",
            "device_register",
            "--data",
            awkward_data,
            "--warehouse",
            filled.root,
            "--drain",
        ]
    )
    assert (
        collect_tuples(serving.get_daily_kpis(filled, BUSY_DAY), "id", "value")
        == expected
    )
    assert (
        collect_tuples(serving.get_daily_kpis(filled, QUIET_DAY), "value") == [(0,)] * 3
    )


def test_daily_kpis_respect_time_zone_ignore_stale_registry_and_prune_partitions(
    warehouse, tmp_path
):
    def run_job(job: str, *options: str, **tables) -> None:
        data_dir = write_inputs(tmp_path, **tables)
        main(
            [
                "stream",
                job,
                *options,
                "--data",
                data_dir,
                "--warehouse",
                warehouse.root,
                "--drain",
            ]
        )

    run_job(
        "device_register",
        startup_logs=[
            make_launch(1, "evening", -HOUR),
            make_launch(2, "returning", -DAY),
        ],
    )
    run_job(
        "daily_actives",
        "--zone",
        "Asia/Shanghai",
        startup_logs=[make_launch(3, "returning", 0), make_launch(4, "new", 0)],
    )
    kpis = serving.get_daily_kpis(warehouse, BUSY_DAY)
    assert collect_tuples(kpis, "id", "value") == [
        ("dau", 3),
        ("new_mid", 2),
        ("order_amount", 0),
    ]
    assert collect_tuples(
        serving.get_daily_kpis(warehouse, date(2024, 2, 29)), "value"
    ) == [(0,), (1,), (1,)]
    assert {
        path.split("/")[-2]
        for path in serving.get_new_devices(warehouse, BUSY_DAY).inputFiles()
    } == {f"log_date={BUSY_DAY}"}


def test_hourly_metric_matches_reference(filled, awkward_data):
    for expected in _expected_busy_day_rows("dashboard_hour_maps", awkward_data):
        response = serving.get_hourly_metric(
            filled, expected["metric"], BUSY_DAY
        ).first()
        assert response == (dict(expected["today"]), dict(expected["yesterday"]))
    assert serving.get_hourly_metric(filled, "dau", QUIET_DAY).first() == ({}, {})
    with pytest.raises(ValueError, match="unknown metric"):
        serving.get_hourly_metric(filled, "new_mid", BUSY_DAY)


def _expected_search_hits(data_dir: str) -> list[tuple]:
    statement = f"""
        SELECT order_detail_id FROM current_sales WHERE dt = '{BUSY_DAY}' AND list_has_all(tokens, ['耳', '机'])
        ORDER BY len(tokens), order_detail_id
    """
    return run_reference_sql(statement, data_dir)


def test_pagination_returns_each_hit_once(filled, awkward_data):
    hits = _expected_search_hits(awkward_data)
    pages = [
        serving.search_sales(filled, BUSY_DAY, "耳机", page, len(hits) - 2).first()
        for page in (1, 2, 3)
    ]
    assert [(sale.order_detail_id,) for page in pages for sale in page.detail] == hits
    assert [page.total for page in pages] == [len(hits)] * 3
    with pytest.raises(ValueError):
        serving.search_sales(filled, BUSY_DAY, "耳机", page=0)


def test_token_index_lookup_matches_reference(filled, awkward_data):
    index = filled.token_index.read([BUSY_DAY])
    assert collect_tuples(look_up(index, "机 耳机"), "order_detail_id") == sorted(
        _expected_search_hits(awkward_data)
    )
    assert collect_tuples(look_up(index, "+")) == []


def test_backfilled_alerts_match_streaming_alerts(filled, awkward_data):
    alerts = filled.alerts(STANDARD_RULE.label).read().drop("dt")
    assert_rows_equal(alerts, run_reference_query("coupon_alert_stream", awkward_data))


def test_search_without_hits_prints_complete_response(filled, capsys):
    main(["search", "耳机", "--date", str(QUIET_DAY), "--warehouse", filled.root])
    response = json.loads(capsys.readouterr().out)
    assert (response["total"], response["detail"]) == (0, [])
    assert response["stat"][0] == {
        "title": "gender",
        "options": [{"name": "M", "value": 0}, {"name": "F", "value": 0}],
    }


def test_pipeline_runs_all_stages_and_output_can_be_compacted(
    warehouse, awkward_data, tmp_path
):
    main(
        [
            "path",
            "revenue",
            "--drain",
            "--data",
            awkward_data,
            "--warehouse",
            warehouse.root,
        ]
    )
    compacted = Warehouse(warehouse.spark, str(tmp_path / "compacted"))
    main(
        [
            "compact",
            "orders",
            "--warehouse",
            warehouse.root,
            "--output",
            compacted.orders.path,
        ]
    )
    assert_rows_equal(
        hourly_revenue(compacted.orders.read()),
        run_reference_query("raw_changes_to_revenue", awkward_data),
    )


def test_maintenance_and_erasure_preserve_revenue(warehouse, awkward_data, capsys):
    main(
        [
            "path",
            "revenue",
            "--drain",
            "--keep-days",
            "9",
            "--data",
            awkward_data,
            "--warehouse",
            warehouse.root,
        ]
    )
    main(["erase", "--data", awkward_data, "--warehouse", warehouse.root])
    main(["upkeep", "--keep-days", "1", "--warehouse", warehouse.root])
    assert capsys.readouterr().out == ""
    assert (
        warehouse.topic("order").read().select("arrival_date").distinct().count() == 1
    )
    assert_rows_equal(
        hourly_revenue(warehouse.orders.read()),
        run_reference_query("raw_changes_to_revenue", awkward_data),
    )


def test_cli_options_are_passed_to_jobs_that_accept_them(warehouse, tmp_path):
    claims = [make_event(seq, "d", seq, "coupon", str(seq)) for seq in (1, 2)]
    data_dir = write_inputs(
        tmp_path, startup_logs=[make_launch(1, "d", 0)], event_logs=claims
    )
    path_args = ["--data", data_dir, "--warehouse", warehouse.root]
    main(
        [
            "load",
            "first_launches",
            "coupon_alerts",
            "--zone",
            "Asia/Shanghai",
            "--rule",
            "20,10,2",
            *path_args,
        ]
    )
    assert collect_tuples(warehouse.first_launches.read(), "log_hour") == [("08",)]
    assert collect_tuples(
        warehouse.alerts(CouponRule(20, 10, 2).label).read(), "uids", "ts"
    ) == [(["1", "2"], epoch_ms_at(20))]
    with pytest.raises(SystemExit, match="--zone"):
        main(["load", "orders", "--zone", "Asia/Shanghai", *path_args])


def test_continuous_job_picks_up_new_files(spark, warehouse, tmp_path):
    query = start_daily_actives(
        read_file_stream(spark, write_inputs(tmp_path), "startup_logs"), warehouse
    )
    try:
        write_inputs(tmp_path, startup_logs=[make_launch(1, "d", 0)])
        query.processAllAvailable()
        assert query.isActive
        assert collect_tuples(warehouse.first_launches.read(), "mid") == [("d",)]
    finally:
        query.stop()


def test_list_command_prints_every_query(capsys):
    main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(QUERIES)
