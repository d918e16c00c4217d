"""Test that sketch estimates stay within their error bounds relative to exact results."""

import pytest

from tests.comparison import run_reference_sql
from tests.rows import (
    HOUR,
    make_event,
    make_launch,
    epoch_ms_at,
    collect_tuples,
    write_inputs,
)
from tillflow.plans.coupons.queries import approx_heavy_devices
from tillflow.plans.devices.queries import (
    approx_active_rollups,
    approx_live_actives_stream,
    approx_seen_filter,
)
from tillflow.plans.orders.queries import approx_order_quantiles
from tillflow.storage.warehouse import Warehouse


@pytest.fixture(params=["largest sample", "awkward"])
def data_dir(request, sample_data, awkward_data) -> str:
    return awkward_data if request.param == "awkward" else str(sample_data / "sf0.1")


def test_active_device_rollups_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT period, date_trunc(period, log_date)::DATE AS period_start, grouping(os) = 1, os, count(DISTINCT mid)
        FROM launches, (VALUES ('day'), ('week'), ('month')) periods(period) GROUP BY period, period_start, ROLLUP (os)
    """
    exact = {row[:-1]: row[-1] for row in run_reference_sql(sql, data_dir)}
    estimated = {
        row[:-1]: row[-1]
        for row in collect_tuples(approx_active_rollups(spark, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05)


def test_streaming_active_device_counts_are_within_tolerance(spark, data_dir):
    sql = """
        SELECT (ts // 600000 + step) * 600000, count(*), count(DISTINCT mid)
        FROM (SELECT mid, ts FROM launches UNION ALL SELECT mid, ts FROM device_events), range(1, 7) steps(step)
        GROUP BY ALL ORDER BY 1
    """
    exact = run_reference_sql(sql, data_dir)
    estimated = collect_tuples(approx_live_actives_stream(spark, data_dir))
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05
    )


def test_active_device_stream_restores_sketches_on_restart(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    initial_launches = [make_launch(i, f"d{i}", 1) for i in range(20_000)] + [
        make_launch(-1, "", 90 * HOUR)
    ]
    approx_live_actives_stream(
        spark, write_inputs(tmp_path, startup_logs=initial_launches)
    )
    late_events = [make_event(i, f"d{i}", 2, "addCart") for i in range(10_000, 30_000)]
    resumed_df = approx_live_actives_stream(
        spark, write_inputs(tmp_path, event_logs=late_events)
    )
    windows = {row[0]: row[1:] for row in collect_tuples(resumed_df)}
    assert len(windows) == 12
    assert windows[epoch_ms_at(HOUR)] == (40_000, pytest.approx(30_000, rel=0.05))
    assert windows[epoch_ms_at(91 * HOUR)] == (1, 1)


def test_amount_quantiles_are_within_rank_error(spark, data_dir):
    sql = """
        SELECT create_date, list(total_amount ORDER BY total_amount)
        FROM current_orders WHERE total_amount IS NOT NULL GROUP BY ALL
    """
    exact = dict(run_reference_sql(sql, data_dir))
    daily_quantiles = approx_order_quantiles(spark, data_dir).collect()
    assert {row.create_date: row.order_count for row in daily_quantiles} == {
        day: len(amounts) for day, amounts in exact.items()
    }
    for row in daily_quantiles:
        count = row.order_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [
                rank
                for rank, amount in enumerate(exact[row.create_date], 1)
                if amount == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.005 * count + 1
            )


def _assert_heavy_hitter_estimates(spark, data_dir):
    sql = """
        SELECT epoch_ms(ts)::DATE AS log_date, mid, count(*), sum(count(*)) OVER (PARTITION BY log_date)
        FROM device_events WHERE evid = 'coupon' GROUP BY log_date, mid
    """
    exact = {row[:2]: row[2:] for row in run_reference_sql(sql, data_dir)}
    estimated = {
        row[:2]: row[2:]
        for row in collect_tuples(approx_heavy_devices(spark, data_dir))
    }
    assert (
        set()
        < {key for key, (claims, total) in exact.items() if claims >= 0.01 * total}
        <= set(estimated)
    )
    for key, (estimate, total) in estimated.items():
        assert exact[key] == (pytest.approx(estimate, abs=0.005 * total), total)
        assert exact[key][0] >= 0.005 * total


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    _assert_heavy_hitter_estimates(spark, data_dir)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    devices = (
        "heavy" if i % 100 == 0 else "light" if i % 210 == 1 else str(i)
        for i in range(50_000)
    )
    claims = [make_event(seq, mid, 1, "coupon") for seq, mid in enumerate(devices)]
    _assert_heavy_hitter_estimates(spark, write_inputs(tmp_path, event_logs=claims))


def test_seen_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, data_dir
):
    flags = {
        (day.toordinal(), mid): seen
        for day, mid, seen in approx_seen_filter(spark, data_dir).collect()
    }
    launches = run_reference_sql("SELECT log_date, mid FROM launches", data_dir)
    assert set(flags) == {(day.toordinal(), mid) for day, mid in launches}
    days = {day for day, _ in flags}
    assert all(
        seen is True for (day, mid), seen in flags.items() if (day - 1, mid) in flags
    )
    assert all(seen is False for (day, _), seen in flags.items() if day - 1 not in days)
    non_member_flags = [
        seen
        for (day, mid), seen in flags.items()
        if day - 1 in days and (day - 1, mid) not in flags
    ]
    assert sum(non_member_flags) <= max(5, 0.02 * len(non_member_flags))
