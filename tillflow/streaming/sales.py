"""Streaming jobs that join orders to order lines. Either side may arrive first, in any micro-batch."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from tillflow.analytics import sales
from tillflow.analytics.sales import (
    JOIN_WAIT_SECONDS,
    LINE,
    ORDER,
    PAIR_VERSION_COLUMNS,
)
from tillflow.functions.clock import SECOND_MS, arrival_date, arrival_ms
from tillflow.operators.keyed import latest_per_key, union_by_name
from tillflow.records.messages import WRITE_ORDER, ErrorChecks
from tillflow.records.orders import parse_order_lines, parse_orders, parse_users
from tillflow.records.rejects import REJECT_COLUMN, validate_messages
from tillflow.session import materialize
from tillflow.storage.scopes import KeyScope, TimeWindowScope
from tillflow.storage.warehouse import Warehouse
from tillflow.streaming.journal import Journal, overwrite_scope
from tillflow.streaming.runner import start_job

_PROFILE_SIDE = "profile"
MESSAGE_KEY_COLUMNS = ["ts", "side", *WRITE_ORDER]


def _tag_join_side(side: str, messages: DataFrame, *fields: str) -> DataFrame:
    tagged = messages.withColumns({"side": lit(side), "ts": arrival_ms()})
    return tagged.select(
        *MESSAGE_KEY_COLUMNS, "arrival_ts", "id", *fields, REJECT_COLUMN
    )


def _filter_join_side(side: str, messages: DataFrame) -> DataFrame:
    return messages.filter(col("side") == side)


def union_orders_and_lines(
    order_info: DataFrame,
    order_detail: DataFrame,
    line_error_checks: ErrorChecks | None = None,
) -> DataFrame:
    """Union order and line messages, keeping only the columns needed for sales and timestamping each by arrival."""
    orders = parse_orders(validate_messages(order_info, "order_info")).withColumn(
        "order_id", col("id")
    )
    lines = parse_order_lines(
        validate_messages(order_detail, "order_detail", line_error_checks)
    )
    return union_by_name(
        _tag_join_side(
            ORDER,
            orders,
            "order_id",
            "order_status",
            "create_time",
            "create_date",
            "user_id",
        ),
        _tag_join_side(
            LINE, lines, "order_id", "sku_id", "sku_name", "order_price", "sku_num"
        ),
    )


def _build_join_window_scope(
    batch: DataFrame, num_windows: int, wait_seconds: int, at_ms: Column | str = "ts"
) -> TimeWindowScope:
    return TimeWindowScope(
        batch,
        ["order_id"],
        wait_seconds * SECOND_MS,
        back=num_windows,
        ahead=num_windows,
        at_ms=at_ms,
    )


def _load_join_candidates(
    journal: Journal, batch: DataFrame, wait_seconds: int
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's orders and lines, including previously journaled ones within the join window."""
    candidates = journal.recall(batch, _build_join_window_scope(batch, 1, wait_seconds))
    return _filter_join_side(ORDER, candidates), _filter_join_side(LINE, candidates)


def _select_buyer_ids(pairs: DataFrame) -> DataFrame:
    return pairs.select(col("user_id").alias("id"))


def store_sales(
    batch: DataFrame, journal: Journal, warehouse: Warehouse, wait_seconds: int
) -> None:
    """Upsert the order/line pairs a batch completes into the sales table, enriched with current buyer profiles.

    Existing pairs are left unchanged, even if they match again alongside a new line or in a replayed batch.
    """
    # Materialize the join first so the lookup also sees profiles written while it was running.
    pairs = materialize(
        sales.interval_join_messages(
            *_load_join_candidates(journal, batch, wait_seconds), wait_seconds
        )
    )
    warehouse.sales.upsert(
        sales.with_current_profile(
            pairs, warehouse.users.look_up(_select_buyer_ids(pairs))
        )
    )


def start_sales(
    order_info: DataFrame,
    order_detail: DataFrame,
    warehouse: Warehouse,
    *,
    wait_seconds: int = JOIN_WAIT_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the sales table by joining each line to its order and the buyer's profile as of processing time."""
    job_name = "sales"
    stream = union_orders_and_lines(order_info, order_detail)
    journal = Journal(warehouse, job_name, stream, MESSAGE_KEY_COLUMNS)
    process_batch = partial(
        store_sales, journal=journal, warehouse=warehouse, wait_seconds=wait_seconds
    )
    return start_job(
        job_name, stream, warehouse, process_batch, journal.record, drain=drain
    )


def start_join_timeouts(
    order_info: DataFrame,
    order_detail: DataFrame,
    warehouse: Warehouse,
    *,
    wait_seconds: int = JOIN_WAIT_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Maintain the table of unmatched orders and lines. Each is added immediately and removed if a match arrives."""
    job_name = "join_timeouts"
    stream = union_orders_and_lines(order_info, order_detail).select(
        *MESSAGE_KEY_COLUMNS, "arrival_ts", "id", "order_id", REJECT_COLUMN
    )
    journal = Journal(warehouse, job_name, stream, MESSAGE_KEY_COLUMNS)

    def process_batch(batch: DataFrame) -> None:
        unmatched = sales.find_unmatched_messages(
            journal.recall(batch, _build_join_window_scope(batch, 2, wait_seconds)),
            wait_seconds,
        )
        affected_scope = _build_join_window_scope(
            batch, 1, wait_seconds, at_ms=arrival_ms()
        )
        overwrite_scope(
            warehouse.unpaired_messages,
            affected_scope,
            unmatched.withColumn("arrival_date", arrival_date()),
        )

    return start_job(
        job_name, stream, warehouse, process_batch, journal.record, drain=drain
    )


def start_buyer_repair(
    order_info: DataFrame,
    order_detail: DataFrame,
    user_info: DataFrame,
    warehouse: Warehouse,
    *,
    wait_seconds: int = JOIN_WAIT_SECONDS,
    drain: bool = False,
) -> StreamingQuery:
    """Write each sale immediately with any known buyer profile, and backfill a buyer's sales when a profile arrives."""
    job_name = "buyer_repair"
    table = warehouse.sale_buyers
    messages = union_orders_and_lines(order_info, order_detail)
    profiles = _tag_join_side(
        _PROFILE_SIDE,
        parse_users(validate_messages(user_info, "user_info")),
        "gender",
        "user_level",
        "birthday",
    )
    message_journal = Journal(warehouse, job_name, messages, MESSAGE_KEY_COLUMNS)
    profile_journal = Journal(
        warehouse, f"{job_name}_profiles", profiles, MESSAGE_KEY_COLUMNS
    )
    pair_columns = [
        "order_detail_id",
        "user_id",
        "dt",
        "order_arrival",
        "line_arrival",
        *PAIR_VERSION_COLUMNS,
    ]

    def select_messages(batch: DataFrame) -> DataFrame:
        return batch.filter(col("side") != _PROFILE_SIDE).select(
            *message_journal.columns
        )

    def select_profiles(batch: DataFrame) -> DataFrame:
        return _filter_join_side(_PROFILE_SIDE, batch).select(*profile_journal.columns)

    def include_sales_to_backfill(
        pairs: DataFrame, new_profiles: DataFrame
    ) -> DataFrame:
        sales_to_backfill = table.history(
            KeyScope(new_profiles.select(col("id").alias("user_id")))
        )
        affected_pairs = materialize(
            union_by_name(pairs, sales_to_backfill).select(*pair_columns)
        )
        versions = union_by_name(
            affected_pairs,
            table.history(KeyScope(affected_pairs.select("order_detail_id"))),
        ).select(*pair_columns)
        return materialize(
            latest_per_key(versions, ["order_detail_id"], PAIR_VERSION_COLUMNS)
        )

    def process_batch(batch: DataFrame) -> None:
        pairs = sales.get_latest_interval_matches(
            *_load_join_candidates(
                message_journal, select_messages(batch), wait_seconds
            ),
            wait_seconds,
        )
        known_profiles = select_profiles(batch)
        if table.exists():
            pairs = include_sales_to_backfill(pairs, known_profiles)
            known_profiles = profile_journal.recall(
                known_profiles, KeyScope(_select_buyer_ids(pairs))
            )
        table.replace(
            KeyScope(pairs.select("order_detail_id")),
            sales.with_backfilled_profile(pairs, known_profiles),
        )

    return start_job(
        job_name,
        union_by_name(messages, profiles),
        warehouse,
        process_batch,
        lambda batch: message_journal.record(select_messages(batch)),
        lambda batch: profile_journal.record(select_profiles(batch)),
        drain=drain,
    )
