"""Schema definitions for all inputs.

Each message schema starts with ``seq`` (position in the source) and ``arrival_ts`` (time received).
Rows with the same ``seq`` are duplicates; for a given ID, the higher ``seq`` is the later write. IDs,
amounts and database timestamps are strings, as sent by the sources.
"""

from collections.abc import Iterable

# Fields of the app's two log types.
LAUNCH_FIELDS = ("mid", "uid", "appid", "area", "os", "ch", "type", "vs")
EVENT_FIELDS = (
    "mid",
    "uid",
    "appid",
    "area",
    "os",
    "ch",
    "type",
    "evid",
    "pgid",
    "npgid",
    "itemid",
)

# Columns of the three shop database tables ingested through CDC.
ORDER_FIELDS = (
    "id",
    "province_id",
    "consignee",
    "order_comment",
    "consignee_tel",
    "order_status",
    "payment_way",
    "user_id",
    "img_url",
    "total_amount",
    "expire_time",
    "delivery_address",
    "create_time",
    "operate_time",
    "tracking_no",
    "parent_order_id",
    "out_trade_no",
    "trade_body",
)
ORDER_LINE_FIELDS = (
    "id",
    "order_id",
    "sku_name",
    "sku_id",
    "order_price",
    "img_url",
    "sku_num",
)
USER_FIELDS = ("id", "login_name", "user_level", "birthday", "gender")

ENVELOPE_SCHEMA = "seq BIGINT, arrival_ts TIMESTAMP"


def string_columns_ddl(names: Iterable[str]) -> str:
    """Return DDL declaring a STRING column for each name."""
    return ", ".join(f"`{name}` STRING" for name in names)


# Payload schema of each routed stream, excluding the envelope.
MESSAGE_BODY_SCHEMAS = {
    "startup_logs": f"{string_columns_ddl(LAUNCH_FIELDS)}, ts BIGINT",
    "event_logs": f"{string_columns_ddl(EVENT_FIELDS)}, ts BIGINT",
    "order_info": string_columns_ddl(ORDER_FIELDS),
    "order_detail": string_columns_ddl(ORDER_LINE_FIELDS),
    "user_info": string_columns_ddl(USER_FIELDS),
}

INPUT_SCHEMAS = {
    "collector_lines": f"{ENVELOPE_SCHEMA}, value STRING",
    "change_feed": f"{ENVELOPE_SCHEMA}, value STRING",
    **{
        name: f"{ENVELOPE_SCHEMA}, {body}"
        for name, body in MESSAGE_BODY_SCHEMAS.items()
    },
    # Order streams as received by a lagging consumer; load_no identifies the load in which each message was read.
    "order_info_loads": f"{ENVELOPE_SCHEMA}, {MESSAGE_BODY_SCHEMAS['order_info']}, load_no INT",
    "order_detail_loads": f"{ENVELOPE_SCHEMA}, {MESSAGE_BODY_SCHEMAS['order_detail']}, load_no INT",
    "device_reviews": "review_id BIGINT, mid STRING, reviewed_ts TIMESTAMP, is_abuse BOOLEAN",
    "search_requests": "request_id BIGINT, dt DATE, keyword STRING, startpage INT, page_size INT",
    "search_words": "word STRING",
    "provinces": "province_id STRING, province_name STRING",
}
