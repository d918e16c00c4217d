"""Test each business rule against a minimal input."""

import math
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest

from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_cdc_message,
    make_event,
    make_input_df,
    make_launch,
    make_order_line,
    epoch_ms_at,
    make_order,
    make_profile,
    collect_tuples,
    write_inputs,
)
from tillflow import loads
from tillflow.abuse import rule
from tillflow.analytics.sales import get_latest_interval_matches
from tillflow.plans.catalog import QUERIES
from tillflow.records.orders import clean_lines, clean_orders
from tillflow.storage.tables import AppendOnlyTable
from tillflow.storage.warehouse import Warehouse


@pytest.fixture
def deliver(spark, warehouse, tmp_path, monkeypatch):
    """Return a function that appends input rows and resumes a query on the same warehouse."""
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    return lambda name, **tables: QUERIES[name](
        spark, write_inputs(tmp_path / "landing", **tables)
    )


def _make_claim_events(mid: str, *accounts: str | None) -> list[dict]:
    return [
        make_event(second, mid, second, "coupon", uid)
        for second, uid in zip((1, 6, 9), accounts)
    ]


def test_alert_requires_three_claiming_accounts_and_no_item_view(spark):
    events = [
        *_make_claim_events("farm", "1", "2", "3"),
        *_make_claim_events("repeats", "1", "1", "2"),
        *_make_claim_events("logged out", "1", "2", None),
        *_make_claim_events("cart", "1", "2"),
        make_event(0, "cart", 9, "addCart", "3"),
        *_make_claim_events("browsing", "1", "2", "3"),
        make_event(0, "browsing", 5, "clickItem"),
    ]
    logs_df = make_input_df(spark, "event_logs", events)
    assert collect_tuples(rule.find_alert_windows(logs_df), "mid", "window_end") == [
        ("farm", epoch_ms_at(end)) for end in range(10, 301, 10)
    ]
    assert collect_tuples(rule.alerts(logs_df), "ts") == [
        (epoch_ms_at(end),) for end in (50, 110, 170, 230, 290, 300)
    ]
    assert collect_tuples(rule.alerts(logs_df, rule.BURST_RULE)) == []


def test_late_item_view_retracts_alerts_for_overlapping_windows(deliver):
    assert (
        deliver(
            "coupon_alert_stream", event_logs=_make_claim_events("d", "1", "2", "3")
        ).count()
        == 6
    )
    late_view = make_event(
        100, "d", 125, "clickItem", arrival_ts=timestamp_at(30 * DAY)
    )
    assert collect_tuples(
        deliver("coupon_alert_stream", event_logs=[late_view]), "ts"
    ) == [(epoch_ms_at(50),), (epoch_ms_at(110),), (epoch_ms_at(120),)]


def test_interval_join_ten_minute_bounds_are_inclusive(spark):
    gaps = [-600.000_001, -600, 0, 600, 600.000_001]
    lines_df = make_input_df(
        spark,
        "order_detail",
        [make_order_line(seq, str(gap), "1", gap) for seq, gap in enumerate(gaps)],
    )
    joined_df = get_latest_interval_matches(
        clean_orders(make_input_df(spark, "order_info", [make_order(1, "1", 0)])),
        clean_lines(lines_df),
    )
    assert collect_tuples(joined_df, "order_detail_id") == [("-600",), ("0",), ("600",)]


def test_late_event_merges_two_sessions(deliver):
    launches = [
        make_launch(1, "d", -1800, uid="1"),
        make_launch(2, "d", 1800, uid="1"),
        make_launch(3, "d", 3600.001),
    ]
    assert deliver("device_session_stream", startup_logs=launches).count() == 3
    sessions_df = deliver(
        "device_session_stream", event_logs=[make_event(1, "d", 0, "coupon", "2")]
    )
    assert collect_tuples(sessions_df) == [
        ("d", epoch_ms_at(-1800), epoch_ms_at(1800), 2, 1, 1, 2),
        ("d", epoch_ms_at(3600.001), epoch_ms_at(3600.001), 1, 0, 0, 0),
    ]


def test_corrected_order_is_removed_from_previous_hour(deliver):
    deliver("live_revenue_stream", order_info=[make_order(1, "1", HOUR, "5")])
    totals_df = deliver(
        "live_revenue_stream",
        order_info=[
            make_order(2, "1", DAY, "7"),
            make_order(3, "1", 0, create_time=""),
        ],
    )
    assert collect_tuples(totals_df) == [(date(2024, 3, 2), "00", 1, Decimal("7.00"))]


def test_sale_is_stored_immediately_and_backfilled_as_profiles_arrive(deliver):
    def ingest_and_get_profiles(**tables) -> list[tuple]:
        return collect_tuples(
            deliver("sale_user_repair_stream", **tables), "user_level", "profile_state"
        )

    assert ingest_and_get_profiles(
        order_info=[make_order(1, "1", 0, user_id="u")],
        order_detail=[make_order_line(1, "1", "1")],
    ) == [(None, "unknown")]
    assert ingest_and_get_profiles(
        user_info=[make_profile(2, "u", 9, user_level="2")]
    ) == [("2", "repaired")]
    assert ingest_and_get_profiles(
        user_info=[make_profile(1, "u", 0, user_level="1")]
    ) == [("1", "on_time")]


def test_live_lookup_preserves_profile_as_of_processing_time(deliver):
    def make_sale_inputs(order_id: str) -> dict:
        return {
            "order_info": [make_order(ord(order_id), order_id, 0, user_id="u")],
            "order_detail": [make_order_line(ord(order_id), order_id, order_id)],
        }

    deliver("sale_live_lookup_stream", **make_sale_inputs("a"))
    deliver("sale_live_lookup_stream", user_info=[make_profile(5, "u", gender="F")])
    sales_df = deliver("sale_live_lookup_stream", **make_sale_inputs("b"))
    assert collect_tuples(sales_df, "order_id", "user_gender", "profile_seq") == [
        ("a", None, None),
        ("b", "F", 5),
    ]


def test_stored_profile_is_unchanged_by_new_order_line_or_batch_replay(
    deliver, warehouse
):
    def ingest_and_get_user_levels(**tables) -> list[tuple]:
        return collect_tuples(
            deliver("sale_detail_stream", **tables), "order_detail_id", "user_level"
        )

    first_batch = {
        "order_info": [make_order(1, "1", 0, user_id="u")],
        "order_detail": [make_order_line(1, "a", "1")],
    }
    assert ingest_and_get_user_levels(
        user_info=[make_profile(1, "u", user_level="1")], **first_batch
    ) == [("a", "1")]
    for commit in Path(warehouse.checkpoint("sales"), "commits").iterdir():
        commit.unlink()
    assert ingest_and_get_user_levels(
        user_info=[make_profile(2, "u", user_level="9")]
    ) == [("a", "1")]
    assert ingest_and_get_user_levels(order_detail=[make_order_line(2, "b", "1")]) == [
        ("a", "1"),
        ("b", "9"),
    ]


def test_midday_load_does_not_drop_afternoon_devices(spark, warehouse):
    launches = [make_launch(1, "yesterday", -HOUR), make_launch(2, "morning", 9 * HOUR)]
    loads.apply_launch_loads(make_input_df(spark, "startup_logs", launches), warehouse)
    assert collect_tuples(warehouse.loaded_launches.read(), "mid") == [("yesterday",)]
    launches += [
        make_launch(3, "afternoon", 15 * HOUR),
        make_launch(4, "tomorrow", DAY),
    ]
    loads.apply_launch_loads(make_input_df(spark, "startup_logs", launches), warehouse)
    assert collect_tuples(warehouse.loaded_launches.read(), "mid") == [
        ("afternoon",),
        ("morning",),
        ("yesterday",),
    ]


def test_daily_loads_are_incremental_and_recover_from_failure(
    spark, warehouse, monkeypatch
):
    next_load = [
        make_launch(2, "a", HOUR, arrival_ts=timestamp_at(DAY)),
        make_launch(3, "b", HOUR, arrival_ts=timestamp_at(DAY)),
    ]
    launches = [make_launch(1, "a", 10 * HOUR), *next_load]
    loads.apply_launch_loads(
        make_input_df(spark, "startup_logs", launches),
        warehouse,
        through=date(2024, 3, 1),
    )
    assert collect_tuples(warehouse.loaded_launches.read(), "mid", "seq") == [("a", 1)]

    original_append = AppendOnlyTable.append

    def fail_on_seen_devices_append(table: AppendOnlyTable, df, **options) -> None:
        if table == warehouse.seen_devices:
            raise OSError("power cut")
        original_append(table, df, **options)

    with_late_row_df = make_input_df(
        spark, "startup_logs", [*launches, make_launch(4, "in a finished load", 0)]
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(AppendOnlyTable, "append", fail_on_seen_devices_append)
        loads.apply_launch_loads(with_late_row_df, warehouse, through=date(2024, 3, 2))
    loads.apply_launch_loads(with_late_row_df, warehouse, through=date(2024, 3, 2))
    assert collect_tuples(warehouse.loaded_launches.read(), "mid", "seq") == [
        ("a", 1),
        ("b", 3),
    ]
    assert collect_tuples(warehouse.seen_devices.read(), "mid") == [("a",), ("b",)]


def test_net_revenue_excludes_orders_whose_latest_state_is_cancelled_or_deleted(
    deliver,
):
    unchanged, cancelled, deleted, reinstated = (
        make_order(0, order_id, 0, amount) for order_id, amount in zip("abcd", "1248")
    )
    cdc_messages = [
        make_cdc_message(
            1, "order_info", "INSERT", unchanged, cancelled, deleted, reinstated
        ),
        make_cdc_message(
            2,
            "order_info",
            "UPDATE",
            *(row | {"order_status": "cancelled"} for row in (cancelled, reinstated)),
        ),
        make_cdc_message(
            3, "order_info", "DELETE", deleted, make_order(0, "never inserted", 0, "16")
        ),
        make_cdc_message(
            4,
            "order_info",
            "UPDATE",
            reinstated | {"order_status": "paid", "total_amount": "32"},
        ),
    ]
    assert collect_tuples(deliver("net_revenue", change_feed=cdc_messages)) == [
        (date(2024, 3, 1), 4, 15, 2, 6, 9)
    ]


def test_arrivals_at_or_after_midnight_cutoff_restate_daily_totals(deliver):
    launches = [
        make_launch(1, "a", HOUR),
        make_launch(2, "b", HOUR, arrival_ts=timestamp_at(DAY)),
        make_launch(3, "a", 2 * DAY),
    ]
    orders = [
        make_order(1, "1", HOUR, "5"),
        make_order(2, "1", DAY, "7"),
        make_order(3, "2", HOUR, "1", arrival_ts=timestamp_at(DAY - 1)),
    ]
    assert collect_tuples(
        deliver("late_data_restatement", startup_logs=launches, order_info=orders)
    ) == [
        (date(2024, 3, 1), 1, 2, 6, 1, True),
        (date(2024, 3, 2), 0, 0, 7, 7, False),
        (date(2024, 3, 3), 1, 1, 0, 0, False),
    ]


def test_funnel_counts_only_steps_completed_in_sequence(deliver):
    step_times = {
        "all": (1, 1, 2, 3),
        "early order": (1, 2, 4, 3),
        "early cart": (1, 3, 2, 4),
        "early view": (2, 1, 3, 4),
    }
    launches = [
        make_launch(seq, None, times[0], uid=uid)
        for seq, (uid, times) in enumerate(step_times.items())
    ]
    actions = (1, "clickItem"), (2, "addCart")
    events = [
        make_event(0, None, times[step], evid, uid)
        for uid, times in step_times.items()
        for step, evid in actions
    ]
    orders = [
        make_order(seq, uid, times[3], user_id=uid)
        for seq, (uid, times) in enumerate(step_times.items())
    ]
    funnel_df = deliver(
        "launch_to_order_funnel",
        startup_logs=launches,
        event_logs=events,
        order_info=orders,
    )
    assert collect_tuples(funnel_df) == [(date(2024, 3, 1), 4, 3, 2, 1)]


def _make_lamp_search_inputs(*keywords: str) -> dict:
    sku_names = ["red lamp", "lamp lamp oil can", "red cup", "***"]
    return {
        "order_info": [make_order(1, "1", 0)],
        "order_detail": [
            make_order_line(seq, str(seq), "1", sku_id="item", sku_name=name)
            for seq, name in enumerate(sku_names)
        ],
        "search_requests": [
            {"request_id": request_id, "dt": date(2024, 3, 1), "keyword": keyword}
            for request_id, keyword in enumerate(keywords)
        ],
    }


def test_bm25_normalizes_term_frequency_by_document_length(deliver):
    idf = math.log(1 + 1.5 / 2.5)
    ranked = collect_tuples(
        deliver("search_relevance_ranking", **_make_lamp_search_inputs("LAMP")),
        "place",
        "order_detail_id",
        "score",
    )
    assert ranked == [
        (1, "1", pytest.approx(idf * 4.4 / 3.65)),
        (2, "0", pytest.approx(idf * 2.2 / 1.975)),
    ]


def test_near_miss_requires_one_missing_token_and_at_least_one_match(
    deliver, configure, capsys
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    counts_df = deliver(
        "indexed_search_counts",
        **_make_lamp_search_inputs("lamp", "red lamp", "red oil lamp"),
    )
    assert collect_tuples(counts_df) == [(0, 2, 1, 0), (1, 1, 1, 2), (2, 0, 0, 2)]
    counts_df.explain()
    assert "PushedFilters: [In(token, [lamp,oil,red])" in capsys.readouterr().out


def test_watermark_drops_only_rows_late_relative_to_previous_batches(deliver):
    arrival_and_event_times = [(100, 100), (101, 0), (105, 95), (105, 96), (110, 40)]
    launches = [
        make_launch(seq, "d", ts, arrival_ts=timestamp_at(arrival))
        for seq, (arrival, ts) in enumerate(arrival_and_event_times)
    ]
    drop_counts = collect_tuples(
        deliver("watermark_loss_sweep", startup_logs=launches),
        "wait_seconds",
        "too_late",
        "messages",
    )
    assert drop_counts == [
        (5, 2, 5),
        (60, 1, 5),
        (600, 0, 5),
        (3600, 0, 5),
        (86400, 0, 5),
    ]


def test_quantiles_preserve_decimal_precision_for_large_amounts(deliver):
    amounts = ["1234567890123456.78", "9999999999999999.99"]
    orders = [
        make_order(day, str(day), day * DAY, amount)
        for day, amount in enumerate(amounts)
    ]
    assert collect_tuples(
        deliver("approx_order_quantiles", order_info=orders), "p50"
    ) == [(Decimal(a),) for a in amounts]
