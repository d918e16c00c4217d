"""Parse (``parse_``), validate (``clean_``) and deduplicate (``latest_``) orders, order lines and user profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, substring, unix_millis

from tillflow.functions.clock import real_date, parse_strict_timestamp
from tillflow.functions.numbers import money, whole_number
from tillflow.functions.text import mask_phone
from tillflow.operators.keyed import latest_per_key
from tillflow.records.messages import WRITE_ORDER, filter_valid_messages, with_position


def parse_orders(order_info: DataFrame) -> DataFrame:
    """Parse order messages: mask the phone number, cast the amount, and derive the date, hour and epoch time."""
    return with_position(order_info).withColumns(
        {
            "consignee_tel": mask_phone(col("consignee_tel")),
            "total_amount": money(col("total_amount")),
            "create_date": substring("create_time", 1, 10).try_cast("date"),
            "create_hour": substring("create_time", 12, 2),
            "create_ms": unix_millis(parse_strict_timestamp(col("create_time"))),
        }
    )


def parse_order_lines(order_detail: DataFrame) -> DataFrame:
    """Parse order line messages, casting price and quantity to numeric types."""
    return with_position(order_detail).withColumns(
        {
            "order_price": money(col("order_price")),
            "sku_num": whole_number(col("sku_num")),
        }
    )


def parse_users(user_info: DataFrame) -> DataFrame:
    """Parse user profile messages, casting the birthday to a date."""
    return with_position(user_info).withColumn("birthday", real_date(col("birthday")))


def clean_orders(order_info: DataFrame) -> DataFrame:
    """Return parsed order messages that have an id and a valid ``create_time``."""
    return parse_orders(filter_valid_messages(order_info, "order_info"))


def clean_lines(order_detail: DataFrame) -> DataFrame:
    """Return parsed order line messages that have an id."""
    return parse_order_lines(filter_valid_messages(order_detail, "order_detail"))


def clean_users(user_info: DataFrame) -> DataFrame:
    """Return parsed user profile messages that have an id."""
    return parse_users(filter_valid_messages(user_info, "user_info"))


def latest_orders(order_info: DataFrame) -> DataFrame:
    """Return the latest version of each order by write order, ignoring resends with an invalid ``create_time``."""
    return latest_per_key(clean_orders(order_info), ["id"], WRITE_ORDER)


def latest_order_lines(order_detail: DataFrame) -> DataFrame:
    """Return the latest version of each order line by write order."""
    return latest_per_key(clean_lines(order_detail), ["id"], WRITE_ORDER)


def latest_users(user_info: DataFrame) -> DataFrame:
    """Return the latest version of each user profile by write order, regardless of arrival time."""
    return latest_per_key(clean_users(user_info), ["id"], WRITE_ORDER)
