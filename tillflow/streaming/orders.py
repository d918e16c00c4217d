"""Jobs that maintain the order and user tables and the live revenue totals."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics.revenue import hourly_revenue
from tillflow.records import changes
from tillflow.records.messages import WRITE_ORDER
from tillflow.records.orders import clean_orders, parse_orders, parse_users
from tillflow.records.rejects import validate_messages
from tillflow.session import materialize
from tillflow.storage.scopes import KeyScope
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.runner import start_job


def start_order_store(
    order_info: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Upsert the latest version of each order into its date partition. Phone numbers are masked in all outputs."""
    orders = parse_orders(validate_messages(order_info, "order_info"))
    return start_job(
        "order_store", orders, warehouse, warehouse.orders.upsert, drain=drain
    )


def start_user_store(
    user_info: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Upsert each user's latest full profile for lookup by the sales jobs."""
    users = parse_users(validate_messages(user_info, "user_info"))
    return start_job(
        "user_store", users, warehouse, warehouse.users.upsert, drain=drain
    )


def start_live_revenue(
    order_info: DataFrame, warehouse: Warehouse, *, drain: bool = False
) -> StreamingQuery:
    """Maintain hourly order counts and revenue.

    Each batch recomputes every hour that contains a current or previous version of its orders.
    """
    schema = "id STRING, seq BIGINT, pos INT, total_amount DECIMAL(18,2), create_date DATE, create_hour STRING"
    amounts = warehouse.keyed_table(
        "journals/live_revenue", schema, ["id"], day="create_date", version=WRITE_ORDER
    )
    totals = warehouse.hourly_revenue

    def update_revenue(orders: DataFrame) -> None:
        amounts.upsert(orders)
        versions = amounts.history(KeyScope(orders.select("id")))
        hours = materialize(versions.select("create_date", "create_hour").distinct())
        totals.replace(
            KeyScope(hours),
            hourly_revenue(amounts.within(KeyScope(hours, day="create_date"))),
        )

    return start_job(
        "live_revenue",
        clean_orders(order_info).select(*amounts.columns),
        warehouse,
        update_revenue,
        drain=drain,
    )


def start_order_mirror(
    change_feed: DataFrame,
    warehouse: Warehouse,
    *,
    database: str = changes.SHOP_DATABASE,
    drain: bool = False
) -> StreamingQuery:
    """Replicate order inserts, updates and deletes. Deletes are kept as tombstones so older changes can't undo them."""

    def apply_changes(entries: DataFrame) -> None:
        order_changes = parse_orders(changes.extract_order_changes(entries))
        warehouse.order_mirror.upsert(
            order_changes.withColumn("deleted", col("change_type") == changes.DELETE)
        )

    stream = changes.validate_entries(changes.parse_entries(change_feed, database))
    return start_job("order_mirror", stream, warehouse, apply_changes, drain=drain)


def read_current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the current snapshot of replicated orders, excluding deleted ones."""
    return warehouse.order_mirror.read().filter(~col("deleted")).drop("deleted")
