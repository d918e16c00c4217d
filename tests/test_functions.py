"""Test column expressions on boundary values and malformed inputs."""

import json
from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, unix_millis

from tests.rows import DAY, timestamp_at, make_df, epoch_ms_at
from tillflow.functions import clock, json_text, numbers, text


def _evaluate_expression(spark, schema: str, expression, cases) -> list:
    df = make_df(
        spark, schema, [case if isinstance(case, tuple) else (case,) for case in cases]
    )
    return [
        result for (result,) in df.select(expression(*map(F.col, df.columns))).collect()
    ]


def _assert_expression_results(spark, schema: str, expression, expected: dict) -> None:
    assert (
        dict(zip(expected, _evaluate_expression(spark, schema, expression, expected)))
        == expected
    )


def test_timestamp_parsing_rejects_invalid_and_malformed_values(spark):
    out_of_range = [
        "2023-02-29 00:00:00",
        "2024-03-01 24:00:00",
        "2024-03-01 23:59:60",
        "0000-01-01 00:00:00",
    ]
    malformed = [
        "2024-3-1 00:00:00",
        "2024-03-01T00:00:00",
        " 2024-03-01 00:00:00",
        "2024-03-01 00:00:00\n",
        "",
        None,
    ]
    expected = {"2024-02-29 23:59:59": epoch_ms_at(-1)} | dict.fromkeys(
        out_of_range + malformed
    )
    _assert_expression_results(
        spark,
        "a STRING",
        lambda col: unix_millis(clock.parse_strict_timestamp(col)),
        expected,
    )


def test_detects_arrivals_outside_date_ranges(spark):
    days = [date(2024, 3, 1), date(2024, 3, 2), date(2024, 3, 4)]
    expected = {
        -0.000_001: True,
        0: False,
        2 * DAY - 0.000_001: False,
        2 * DAY: True,
        3 * DAY: False,
        4 * DAY: True,
    }
    expected_by_arrival = {
        timestamp_at(second): is_outside for second, is_outside in expected.items()
    }
    _assert_expression_results(
        spark,
        "arrival_ts TIMESTAMP",
        lambda _: clock.arrived_outside(days),
        expected_by_arrival,
    )


def test_date_parsing_rejects_invalid_and_malformed_values(spark):
    expected = {"1900-01-01": date(1900, 1, 1)} | dict.fromkeys(
        ["1900-02-29", "2004/03/01", "2004-03-01 ", "2004"]
    )
    _assert_expression_results(spark, "a STRING", clock.real_date, expected)


def test_date_and_hour_handle_pre_epoch_times_and_daylight_saving(spark):
    def format_date_hour(epoch_ms, timezone):
        return concat_ws(
            " ",
            clock.epoch_ms_to_date(epoch_ms, timezone),
            clock.epoch_ms_to_hour(epoch_ms, timezone),
        )

    dst_start_ms = 1_710_054_000_000
    expected = {
        (-1, "UTC"): "1969-12-31 23",
        (epoch_ms_at(-1), "Asia/Shanghai"): "2024-03-01 07",
        (dst_start_ms - 1, "America/New_York"): "2024-03-10 01",
        (dst_start_ms, "America/New_York"): "2024-03-10 03",
    }
    _assert_expression_results(spark, "a BIGINT, b STRING", format_date_hour, expected)


def test_age_uses_365_day_years_and_truncates_toward_zero(spark):
    expected = {
        date(2000, 7, 9): 20,
        date(2000, 7, 10): 19,
        date(2020, 12, 1): 0,
        date(2022, 1, 1): -1,
        None: None,
    }
    _assert_expression_results(
        spark,
        "a DATE",
        lambda birth_date: clock.age_years(birth_date, lit(date(2020, 7, 4))),
        expected,
    )


def test_unparseable_numbers_become_null(spark):
    unparseable = dict.fromkeys(["", "N/A", "1,299.00", "¥9.90", "two", "9" * 20, None])
    _assert_expression_results(
        spark,
        "a STRING",
        numbers.money,
        {" 12.5 ": Decimal("12.50"), "-0.01": Decimal("-0.01")} | unparseable,
    )
    _assert_expression_results(
        spark,
        "a STRING",
        numbers.whole_number,
        {" 2 ": 2, "-1": -1, "2147483648": None} | unparseable,
    )


def test_percentages_round_half_up(spark):
    _assert_expression_results(
        spark,
        "a INT, b INT",
        numbers.percent,
        {(23, 80): 28.8, (1, 16): 6.3, (1, 3): 33.3, (0, 0): 0.0},
    )


def test_masks_phone_numbers(spark):
    # These phone numbers are synthetic test data.
    expected = {
        "10012345678": "100****5678",
        "12345": "123****",
        "": "****",
        None: None,
    }
    _assert_expression_results(spark, "a STRING", text.mask_phone, expected)


def test_tokenizer_splits_han_characters_and_preserves_width_and_accents(spark):
    expected = {
        "无线Pro 5V/2A": ["无", "线", "pro", "5v", "2a"],
        "ＰＲＯ　Café🎧𠮷": ["ｐｒｏ", "café", "𠮷"],
        "***": [],
        None: [],
    }
    _assert_expression_results(spark, "a STRING", text.tokens, expected)


def test_parser_requires_exactly_one_json_object_per_line(spark):
    # The malformed lines are synthetic test data.
    valid = {
        '{"mid":"a"}': ("a", None),
        ' {"mid": 7}\n': ("7", None),
        "{}": (None, None),
        '{"list":1}': (None, None),
    }
    trailing_content = [
        '{"mid":"a"} x',
        '{"mid":"a"}{}',
        '{"mid":"a"},{}',
        '{"mid":"a"}]}',
        '{"mid":"a"},{"_seal":"1"}]}',
    ]
    nonstandard = [
        "{'mid':'a'}",
        '{"mid":NaN}',
        '{"mid":"a",}',
        '{"mid":"a\\q,"x":"y"}',
        '{"x":"a\nb"}',
    ]
    other_invalid = ['[{"mid":"a"}]', '{"mid":"a"', "null", "204", '"text"', "", None]
    expected = valid | dict.fromkeys(trailing_content + nonstandard + other_invalid)
    lines_df = make_df(spark, "a STRING", [(line,) for line in expected])
    parsed_df = json_text.with_parsed_object(
        lines_df, "body", F.col("a"), "mid STRING, list ARRAY<STRING>"
    )
    assert {
        line: body and (body.mid, body.list) for line, body in parsed_df.collect()
    } == expected


def test_setting_json_member_preserves_other_members(spark):
    objects = [
        "{}",
        " { } ",
        '{"ts":1}',
        '{"ts":null,"ts":2}',
        '{"a":{"ts":1},"b":[1.50,null,"}"],"c":null}\n',
    ]
    objects.append('{"big":' + "9" * 45 + ',"text":"$1 \\\\ \\"无线\\""}')
    updated = _evaluate_expression(
        spark,
        "a STRING",
        lambda col: json_text.set_number_member(col, "ts", lit(5)),
        objects,
    )
    assert list(map(json.loads, updated)) == [
        json.loads(original) | {"ts": 5} for original in objects
    ]
    assert all(
        [name for name, _ in json.loads(payload, object_pairs_hook=list)].count("ts")
        == 1
        for payload in updated
    )


def test_replacing_json_member_preserves_raw_text_of_other_members(spark):
    other_members = '"big":' + "1234567890" * 4 + '12,"huge":1e400,'
    other_members += '"twice":{"a":1,"a":[2,{"ts":3}]},"text":"\\\\\\",\\"ts\\":{"'
    ts_variants = [
        '"ts":1',
        ' "ts" : {"a":[1,2]} ',
        '"\\u0074s":"x"',
        '"t\\u0073":1,"ts":2',
    ]
    objects = [f"{{{member},{other_members}}}" for member in ts_variants] + [
        f"{{{other_members},{member}}}" for member in ts_variants
    ]
    updated = _evaluate_expression(
        spark,
        "a STRING",
        lambda col: json_text.set_number_member(col, "ts", lit(5)),
        objects,
    )
    assert (
        set(updated) == {f'{{{other_members},"ts":5}}'}
        and json.loads(updated[0])["ts"] == 5
    )
