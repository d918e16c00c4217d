"""Warehouse maintenance between batches: small-file compaction, expiry of consumed messages and account erasure.

The library only deletes files it wrote in the same run. Each function returns the obsolete files from earlier runs
for the storage administrator to delete.
"""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillflow.operators.keyed import semi_join
from tillflow.records import changes
from tillflow.session import materialize, run_concurrently
from tillflow.storage.tables import ParquetTable
from tillflow.storage.topics import Topic
from tillflow.storage.warehouse import Warehouse

DEFAULT_RETENTION_DAYS = 7

# Order and sale columns that contain a buyer's personally identifiable information (PII).
ORDER_PII_COLUMNS = (
    "user_id",
    "consignee",
    "consignee_tel",
    "delivery_address",
    "order_comment",
)
SALE_PII_COLUMNS = ("user_id", "user_gender", "user_age", "user_level")


def compact_and_expire(
    tables: Iterable[ParquetTable], retention_days: int = DEFAULT_RETENTION_DAYS
) -> list[str]:
    """Compact topics, journals or tables, and expire consumed topic messages older than ``retention_days``.

    Job results are unaffected. Safe to interrupt and rerun, but must not run concurrently with writes to the tables.
    """
    obsolete_paths = set()
    for table in tables:
        if isinstance(table, Topic) and table.day == "arrival_date":
            obsolete_paths.update(table.expire_consumed(retention_days))
        obsolete_paths.update(table.tidy())
    return sorted(obsolete_paths)


def _nullify_columns(columns: Iterable[str]) -> Callable[[DataFrame], DataFrame]:
    return lambda df: df.withColumns(
        {name: lit(None).cast(df.schema[name].dataType) for name in columns}
    )


def erase_deleted_accounts(
    change_feed: DataFrame, warehouse: Warehouse, database: str = changes.SHOP_DATABASE
) -> list[str]:
    """Remove accounts deleted in the source database and null out the PII in their orders and sales.

    Amounts and dates are preserved, so revenue is unchanged. Date partitions with no matching rows are not rewritten.
    """
    deleted_accounts = materialize(
        changes.find_deleted_accounts(changes.parse_entries(change_feed, database))
    )
    buyer_ids = deleted_accounts.toDF("user_id")
    warehouse.erased_orders.append(semi_join(warehouse.orders.read(), buyer_ids))
    obsolete_paths_per_table = run_concurrently(
        warehouse.spark,
        lambda: warehouse.users.erase(deleted_accounts, lambda df: df.limit(0)),
        lambda: warehouse.orders.erase(buyer_ids, _nullify_columns(ORDER_PII_COLUMNS)),
        lambda: warehouse.sales.erase(buyer_ids, _nullify_columns(SALE_PII_COLUMNS)),
    )
    return [path for paths in obsolete_paths_per_table for path in paths]
