"""Generate a small input dataset in which nearly every row is an edge case.

All data is synthetic, including the phone numbers and the corrupted JSON. Timestamps cluster around midnight
and window boundaries. Keys are low-cardinality and skewed, with about a third of the rows on one hot key.
"""

import json
import random
from datetime import date

from tests.rows import (
    DAY,
    HOUR,
    timestamp_at,
    make_event,
    make_launch,
    make_order_line,
    make_message,
    make_order,
    make_profile,
)

_BASE_TIME_OFFSETS = [-4 * DAY, 0, 12 * HOUR, DAY, 3 * DAY, 9 * DAY + 7 * HOUR]
_ARRIVAL_DELAYS = [0, 0, 0, -2, 0.000_5, 5, 5.001, 600, 600.000_001, HOUR + 1, 2 * DAY]
_AMOUNTS = [
    "10.00",
    "10.00",
    "20.00",
    "0.10",
    " 7.5 ",
    "-10.00",
    "0",
    None,
    "",
    "N/A",
    "1,299.00",
]
_INVALID_TIMESTAMPS = [
    None,
    "",
    "0000-00-00 00:00:00",
    "2024-02-30 10:00:00",
    "2024-03-01 24:00:00",
    "2024-03-01T10:00:00",
]
_AGE_BOUNDARY_BIRTHDAYS = ["2004-03-06", "2004-03-07", "1994-03-09", "1994-03-10"]
_BIRTHDAYS = [
    *_AGE_BOUNDARY_BIRTHDAYS,
    "1900-01-01",
    "2030-01-01",
    "2004/03/01",
    "",
    None,
]
_SKU_NAMES = [
    "无线耳机",
    "耳机 无线 PRO",
    "线无机耳 pro pro",
    "保温水杯",
    "水杯 保温 350ml",
    "𠮷 Café-ＰＲＯ🎧",
    "***",
    "",
    None,
]
_KEYWORDS = [
    "耳机无线",
    "无线",
    "水杯",
    "保温水杯",
    "PRO",
    "pro 耳机 耳机",
    "café",
    "cafe",
    "ｐｒｏ",
    "𠮷",
    "pr",
    "+",
    "",
    None,
]
_WORDS = [
    "无线",
    "耳机",
    "耳机",
    "保温",
    "保温水杯",
    "水杯",
    "线无机",
    " 机耳",
    "Pro",
    "杯",
    "",
    None,
]


class _RandomDataGenerator(random.Random):
    def key(self, cardinality: int, prefix: str = "") -> str | None:
        draw = self.random()
        return (
            None
            if draw < 0.05
            else f"{prefix}{0 if draw < 0.38 else self.randrange(cardinality)}"
        )

    def second(self, step: int = 60) -> float:
        return (
            self.choice(_BASE_TIME_OFFSETS)
            + step * self.randint(-45, 45)
            - self.choice([0, 0, 0, 0.001])
        )

    def numbered(self, rows: list[dict], redeliver: bool) -> list[dict]:
        """Assign ``seq`` values independent of time and file order, optionally redelivering 10% of the rows."""
        rows = [
            row | {"seq": seq}
            for row, seq in zip(rows, self.sample(range(1, 3 * len(rows)), len(rows)))
        ]
        rows += self.sample(rows, len(rows) // 10) if redeliver else []
        self.shuffle(rows)
        return rows


def _random_launch(rng: _RandomDataGenerator) -> dict:
    offset_seconds = rng.second()
    fields = {
        name: rng.choice(["a", "A", "b", "", None])
        for name in ("area", "os", "ch", "vs")
    }
    row = make_launch(0, rng.key(25, "d"), offset_seconds, uid=rng.key(40), **fields)
    return row | {
        "arrival_ts": timestamp_at(offset_seconds + rng.choice(_ARRIVAL_DELAYS))
    }


def _random_event(rng: _RandomDataGenerator) -> dict:
    offset_seconds = rng.second(step=rng.choice([0.25, 5, 10]))
    evid = rng.choices(
        ["coupon", "clickItem", "addCart", "COUPON", "clickItem ", None],
        [75, 2, 14, 3, 3, 3],
    )[0]
    fields = {"pgid": rng.key(5), "npgid": rng.key(12), "itemid": rng.key(12)}
    row = make_event(0, rng.key(14, "d"), offset_seconds, evid, rng.key(14), **fields)
    return row | {
        "arrival_ts": timestamp_at(offset_seconds + rng.choice(_ARRIVAL_DELAYS))
    }


def _random_order(rng: _RandomDataGenerator) -> dict:
    offset_seconds = rng.second(step=15)
    row = make_order(
        0,
        rng.key(90),
        offset_seconds,
        rng.choice(_AMOUNTS),
        arrival_ts=timestamp_at(offset_seconds + rng.choice(_ARRIVAL_DELAYS)),
        user_id=rng.key(20),
        province_id=rng.key(5),
        order_status=rng.choice(["paid", "cancelled", None]),
        consignee_tel=rng.choice(["10012345678", "12345", "", None]),
        parent_order_id=rng.choice([None, str(rng.randrange(100))]),
    )
    return (
        row | {"create_time": rng.choice(_INVALID_TIMESTAMPS)}
        if rng.random() < 0.1
        else row
    )


def _random_order_line(rng: _RandomDataGenerator, order: dict) -> dict:
    offset_seconds = (
        order["arrival_ts"] - timestamp_at(0)
    ).total_seconds() + rng.choice([-1, 1]) * rng.choice(_ARRIVAL_DELAYS)
    line_id = rng.choice([rng.key(400), str(rng.randrange(400))])
    numeric_fields = {
        "order_price": rng.choice(_AMOUNTS),
        "sku_num": rng.choice(["1", "1", " 2 ", "-1", "two", None]),
    }
    return make_order_line(
        0,
        line_id,
        order["id"],
        offset_seconds,
        sku_id=rng.key(12),
        sku_name=rng.choice(_SKU_NAMES),
        **numeric_fields,
    )


def _random_profile(rng: _RandomDataGenerator) -> dict:
    fields = {
        "user_level": rng.choice(["1", "2", None]),
        "gender": rng.choice(["M", "M", "F", "m", "", None]),
    }
    return make_profile(
        0, rng.key(17), rng.second(step=15), birthday=rng.choice(_BIRTHDAYS), **fields
    )


def _maybe_corrupt_json(rng: _RandomDataGenerator, payload: dict) -> str | None:
    text = json.dumps(
        payload, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, None, 1])
    )
    corrupt_variants = [
        None,
        "",
        "null",
        "204",
        text[:-1],
        text[:9],
        f"[{text}]",
        f"{text} x",
        f"{text},{text}",
        text + text,
    ]
    return (
        rng.choice(corrupt_variants)
        if rng.random() < 0.08
        else rng.choice([text, f" {text}\n"])
    )


def _make_log_message(rng: _RandomDataGenerator, row: dict) -> dict:
    payload = {
        name: value
        for name, value in row.items()
        if name not in ("seq", "arrival_ts") and rng.random() < 0.95
    }
    if payload.get("uid") and rng.random() < 0.5:
        payload["uid"] = int(payload["uid"])
    if rng.random() < 0.2:
        payload["ext"] = {
            "type": "startup",
            "mid": "inner",
            "ts": 1,
            "note": '无线 "}\n',
            "list": [1.5, None],
        }
    return make_message(0, _maybe_corrupt_json(rng, payload)) | {
        "arrival_ts": timestamp_at(0).fromtimestamp(
            row["ts"] / 1000, timestamp_at(0).tzinfo
        )
    }


def _make_cdc_message(rng: _RandomDataGenerator, table: str, rows: list[dict]) -> dict:
    def to_cdc_record(row: dict) -> dict:
        fields = {
            name: value
            for name, value in row.items()
            if name not in ("seq", "arrival_ts")
        }
        return {
            name: value or ""
            for name, value in fields.items()
            if value is not None or not name.endswith("id")
        }

    payload = {
        "database": rng.choices(["shop", "shop_test", None], [18, 1, 1])[0],
        "table": rng.choices([table, table.upper()], [19, 1])[0],
        "entry_type": rng.choices(["ROWDATA", "HEARTBEAT"], [19, 1])[0],
        "type": rng.choices(["INSERT", "UPDATE", "DELETE", "ALTER"], [14, 3, 2, 1])[0],
        "data": rng.choices([list(map(to_cdc_record, rows)), [], None], [18, 1, 1])[0],
    }
    return make_message(0, _maybe_corrupt_json(rng, payload)) | {
        "arrival_ts": rows[0]["arrival_ts"]
    }


def _split_into_batches(rng: _RandomDataGenerator, rows: list[dict]) -> list[dict]:
    """Split rows into three batches with cutoffs at midnight and noon, then delay some rows by one batch."""
    on_time_batches = (
        sum(row["arrival_ts"] >= timestamp_at(cutoff) for cutoff in (0, 12 * HOUR))
        for row in rows
    )
    return rng.numbered(
        [
            row | {"load_no": batch + (rng.random() < 0.3)}
            for row, batch in zip(rows, on_time_batches)
        ],
        True,
    )


def generate_edge_case_inputs(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    launches = [_random_launch(rng) for _ in range(250)]
    events = [_random_event(rng) for _ in range(700)]
    events += rng.sample(events, 40)
    orders = [_random_order(rng) for _ in range(160)]
    order_lines = [_random_order_line(rng, rng.choice(orders)) for _ in range(500)] + [
        make_order_line(0, "orphan", "no such order")
    ]
    profiles = [_random_profile(rng) for _ in range(60)]
    profiles += rng.sample(profiles, 15)
    cdc_tables = {
        "order_info": orders,
        "order_detail": order_lines,
        "user_info": profiles,
    }
    cdc_messages = [
        _make_cdc_message(rng, table, [row, *rng.sample(rows, rng.choice([0, 0, 2]))])
        for table, rows in cdc_tables.items()
        for row in rows
    ]
    return {
        "collector_lines": rng.numbered(
            [_make_log_message(rng, row) for row in launches + events], redeliver=True
        ),
        "change_feed": rng.numbered(cdc_messages, redeliver=True),
        "startup_logs": rng.numbered(launches, redeliver=False),
        "event_logs": rng.numbered(events, redeliver=False),
        **{
            table: rng.numbered(rows, redeliver=True)
            for table, rows in cdc_tables.items()
        },
        "device_reviews": [
            {
                "review_id": review_id,
                "mid": f"d{rng.randrange(30)}",
                "reviewed_ts": timestamp_at(rng.choice(_BASE_TIME_OFFSETS)),
                "is_abuse": rng.choice([True, False, False, None]),
            }
            for review_id in range(40)
        ],
        "search_requests": [
            {
                "request_id": request_id,
                "dt": rng.choice(
                    [
                        date(2024, 3, 1),
                        date(2024, 3, 1),
                        date(2024, 2, 29),
                        date(2020, 1, 1),
                        None,
                    ]
                ),
                "keyword": rng.choice(_KEYWORDS),
                "startpage": rng.choice([1, 1, 2, 3, 2**31 - 1, 0, None]),
                "page_size": rng.choice([1, 4, 4, 7, 2**31 - 1, -1, None]),
            }
            for request_id in range(120)
        ],
        "search_words": [{"word": word} for word in _WORDS],
        "provinces": [
            {"province_id": str(province_id), "province_name": f"P{province_id}"}
            for province_id in (0, 1, 2, 8, 9)
        ],
        "order_info_loads": _split_into_batches(rng, orders),
        "order_detail_loads": _split_into_batches(rng, order_lines),
    }
