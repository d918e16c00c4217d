"""Test routing, quarantine and input sources. All log lines and phone numbers are synthetic."""

import json
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id, now

from tests.awkward_inputs import generate_edge_case_inputs
from tests.comparison import assert_rows_equal, run_reference_query
from tests.rows import (
    DAY,
    timestamp_at,
    make_event,
    make_df,
    make_input_df,
    make_launch,
    make_order_line,
    make_message,
    epoch_ms_at,
    make_order,
    make_profile,
    collect_tuples,
    write_inputs,
)
from tillflow import loads, serving
from tillflow.abuse.rule import BURST_RULE
from tillflow.analytics.revenue import hourly_revenue
from tillflow.plans.ingest.queries import log_ingest_stream
from tillflow.sources import kafka
from tillflow.sources.files import read_input, read_file_stream
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming import bounded, coupons, devices, orders, paths
from tillflow.streaming.ingest import read_routed_stream


def _expected_routing(row: dict) -> tuple:
    ts = (
        int(row["arrival_ts"].timestamp()) * 1000
        + row["arrival_ts"].microsecond // 1000
    )
    try:
        body = json.loads(row["value"] or "")
    except json.JSONDecodeError:
        body = None
    if not isinstance(body, dict):
        return "rejected", ts, None, None
    return (
        "startup" if body.get("type") == "startup" else "event",
        ts,
        body.get("mid"),
        body | {"ts": ts},
    )


def test_logs_are_timestamped_routed_and_archived_exactly_once_across_restarts(
    spark, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(Warehouse, "scratch", lambda _: warehouse)
    lines = generate_edge_case_inputs()["collector_lines"]
    log_ingest_stream(spark, write_inputs(tmp_path, collector_lines=lines[::2]))
    routed = log_ingest_stream(
        spark, write_inputs(tmp_path, collector_lines=lines[1::2])
    ).collect()

    expected = {row["seq"]: _expected_routing(row) for row in lines}
    assert {
        r.seq: (r.route, r.ts, r.mid, r.payload and json.loads(r.payload))
        for r in routed
    } == expected
    assert len(routed) == len(expected)
    assert collect_tuples(warehouse.log_archive.read(), "seq", "value") == sorted(
        {(r["seq"], r["value"]) for r in lines}
    )


def test_archive_replay_reads_only_requested_date_partition(spark, warehouse):
    lines = [
        make_message(1, " a\n", -0.000_001),
        make_message(2, None, 0),
        make_message(3, "", DAY - 1),
    ]
    loads.archive_logs(make_input_df(spark, "collector_lines", lines), warehouse)
    replayed_df = serving.read_archive_for_replay(warehouse, date(2024, 3, 1))
    assert collect_tuples(replayed_df, "seq", "value") == [(2, None), (3, "")]
    assert all("log_date=2024-03-01" in path for path in replayed_df.inputFiles())


def test_decoding_quarantines_invalid_logs_with_reasons(spark, warehouse):
    lines = [
        make_message(1, '{"mid":"a"}'),
        make_message(2, "{bad"),
        make_message(2, "{bad"),
        make_message(3, '{"mid":null}'),
    ]
    assert collect_tuples(
        loads.decode_logs(make_input_df(spark, "collector_lines", lines), warehouse),
        "seq",
    ) == [(1,)]
    quarantined = collect_tuples(
        warehouse.quarantine("decode_logs").read(), "seq", "reasons", "message"
    )
    assert quarantined == [(2, ["malformed"], "{bad"), (3, ["no_key"], '{"mid":null}')]


def test_invalid_cdc_rows_are_quarantined_by_position(spark, warehouse):
    envelope = {
        "database": "shop",
        "table": "order_detail",
        "entry_type": "ROWDATA",
        "type": "INSERT",
    }
    cdc_messages = [
        make_message(
            1, json.dumps(envelope | {"data": [{"id": "7"}, {}, None, {"id": ""}]})
        ),
        make_message(2, None),
    ]
    decoded_df = loads.decode_feed_lines(
        make_input_df(spark, "change_feed", cdc_messages), warehouse
    )
    assert collect_tuples(decoded_df, "pos", "id") == [(0, "7"), (3, "")]
    quarantined = collect_tuples(
        warehouse.quarantine("decode_feed_lines").read(), "seq", "pos", "reasons"
    )
    assert quarantined == [
        (1, 1, ["no_key"]),
        (1, 2, ["no_key"]),
        (2, 0, ["malformed"]),
    ]


def test_streams_quarantine_invalid_messages_and_mask_phone_numbers(
    spark, warehouse, tmp_path
):
    phone = {"consignee_tel": "10012345678"}
    data_dir = write_inputs(
        tmp_path / "landing",
        startup_logs=[make_launch(1, None, 0)],
        event_logs=[make_event(2, None, 0, "coupon")],
        order_info=[
            make_order(3, "1", 0, **phone),
            make_order(4, None, 0, create_time="soon", **phone),
        ],
        order_detail=[make_order_line(5, None, "1"), make_order_line(6, "1", "1")],
        user_info=[make_profile(7, None)],
    )

    def read_stream(name: str):
        return read_file_stream(spark, data_dir, name)

    devices.start_daily_actives(
        read_stream("startup_logs"), warehouse, drain=True
    ).awaitTermination()
    coupons.start_burst_alerts(
        read_stream("event_logs"), warehouse, drain=True
    ).awaitTermination()
    orders.start_order_store(
        read_stream("order_info"), warehouse, drain=True
    ).awaitTermination()
    paths.run_users_and_sales(
        read_stream("order_info"),
        read_stream("order_detail"),
        read_stream("user_info"),
        warehouse,
        drain=True,
    )

    jobs = [job_dir.name for job_dir in Path(warehouse.root, "quarantine").iterdir()]
    assert {
        job: collect_tuples(warehouse.quarantine(job).read(), "seq", "reasons")
        for job in jobs
    } == {
        "daily_actives": [(1, ["no_key"])],
        "coupon_alerts_5s_every_5s_3_accounts": [(2, ["no_key"])],
        "order_store": [(4, ["no_key", "bad_time"])],
        "sales": [(4, ["no_key", "bad_time"]), (5, ["no_key"])],
        "user_store": [(7, ["no_key"])],
    }
    warehouse_dump = str(
        [
            pq.ParquetFile(path).read().to_pylist()
            for path in Path(warehouse.root).rglob("*.parquet")
        ]
    )
    assert "100****5678" in warehouse_dump and "10012345678" not in warehouse_dump


def test_json_files_are_read_with_declared_schema(spark, tmp_path):
    (tmp_path / "startup_logs.json").write_text(
        '{"seq":1,"arrival_ts":"2024-03-01T00:00:00Z","mid":7,"ts":5}\n'
    )
    assert collect_tuples(
        read_input(spark, str(tmp_path), "startup_logs", "json"), "seq", "mid", "uid"
    ) == [(1, "7", None)]


def test_missing_stream_input_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_file_stream(spark, str(tmp_path), "startup_logs")


def test_kafka_records_are_converted_to_input_schema(spark):
    rows = [
        (b'{"id":"9","gender":"F"}', 0, 1, timestamp_at(0)),
        (b"{bad", 1, 0, timestamp_at(0)),
    ]
    records_df = make_df(
        spark, "value BINARY, partition INT, offset BIGINT, timestamp TIMESTAMP", rows
    )
    assert collect_tuples(
        kafka.records_to_input(records_df, "user_info"), "seq", "id", "gender"
    ) == [(1, None, None), (65536, "9", "F")]


def test_published_records_preserve_order_and_arrival_time_across_partitions(spark):
    versions = [
        (7, 0, timestamp_at(0.000_001), '{"id":"9","gender":"F"}'),
        (7, 1, timestamp_at(0.000_001), '{"id":"9","gender":"M"}'),
    ]
    versions.append((8, 0, timestamp_at(DAY), '{"id":"9","gender":"U"}'))
    records_df = kafka.messages_to_records(
        make_df(
            spark, "seq BIGINT, pos INT, arrival_ts TIMESTAMP, value STRING", versions
        )
    )
    assert collect_tuples(records_df, "key") == [(None,)] * 3
    kafka_metadata = {
        "partition": F.hash("value") % 2,
        "offset": -monotonically_increasing_id() % 99,
        "timestamp": now(),
    }
    received_df = kafka.records_to_input(
        records_df.withColumns(kafka_metadata), "user_info"
    )
    rows = (
        received_df.select("seq", "pos", "arrival_ts", "gender")
        .orderBy("seq", "pos")
        .toArrow()
        .to_pylist()
    )
    assert [tuple(row.values()) for row in rows] == [
        (*metadata, json.loads(payload)["gender"]) for *metadata, payload in versions
    ]


def test_invalid_timestamps_and_malformed_messages_are_quarantined_without_failing_job(
    spark, warehouse
):
    claims = [
        json.dumps({"mid": "d", "uid": uid, "evid": "coupon", "ts": epoch_ms_at(1)})
        for uid in "123"
    ]
    invalid_payloads = [
        '{"mid":"d"}',
        '{"mid":"d","ts":"soon"}',
        f'{{"mid":"d","ts":{2**63 - 1}}}',
        '{"mid":"d","ts":1',
        None,
    ]
    payloads_by_topic = {
        "event": claims + invalid_payloads,
        "order": ['{"id":"1","consignee_tel":"10012345678"'],
    }
    for topic, payloads in payloads_by_topic.items():
        rows = [
            (seq, 0, timestamp_at(0), payload, date(2024, 3, 1))
            for seq, payload in enumerate(payloads)
        ]
        warehouse.topic(topic).append(
            make_df(spark, warehouse.topic(topic).schema, rows)
        )
    events_df = read_routed_stream(warehouse, "event_logs")
    other_jobs = (
        coupons.start_coupon_trends,
        devices.start_event_deduplication,
        bounded.start_bounded_coupon_alerts,
    )
    active_queries = [
        start_query(events_df, warehouse, drain=True)
        for start_query in (coupons.start_burst_alerts, *other_jobs)
    ]
    for query in [
        *active_queries,
        orders.start_order_store(
            read_routed_stream(warehouse, "order_info"), warehouse, drain=True
        ),
    ]:
        query.awaitTermination()

    assert collect_tuples(warehouse.alerts(BURST_RULE.label).read(), "ts") == [
        (epoch_ms_at(5),)
    ]
    quarantined = collect_tuples(
        warehouse.quarantine(f"coupon_alerts_{BURST_RULE.label}").read(),
        "seq",
        "reasons",
        "message",
    )
    assert [reasons for _, reasons, _ in quarantined] == [["bad_time"]] * 3 + [
        ["malformed"]
    ] * 2
    assert quarantined[3][2] == invalid_payloads[3]
    masked_payload = '{"id":"1","consignee_tel":"100****5678"'
    assert collect_tuples(
        warehouse.quarantine("order_store").read(), "reasons", "message"
    ) == [(["malformed"], masked_payload)]


def test_backlog_processed_in_multiple_batches_matches_reference(
    spark, warehouse, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": "8k", "spark.sql.shuffle.partitions": "2"}
    )
    for chunk_index in range(3):
        data_dir = write_inputs(
            tmp_path,
            change_feed=generate_edge_case_inputs()["change_feed"][chunk_index::3],
        )
    stages = paths.run_revenue_path(
        read_file_stream(spark, data_dir, "change_feed"), warehouse, drain=True
    )
    assert all(len(stage.recentProgress) > 1 for stage in stages)
    assert_rows_equal(
        hourly_revenue(warehouse.orders.read()),
        run_reference_query("raw_changes_to_revenue", data_dir),
    )
