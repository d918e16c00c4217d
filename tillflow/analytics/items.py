"""Item analytics: best sellers, view-to-purchase conversion and market basket analysis."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    countDistinct,
    count_if,
    desc,
    lit,
    unix_millis,
    when,
)

from tillflow.functions.clock import parse_strict_timestamp
from tillflow.functions.numbers import money_sum
from tillflow.operators.keyed import top_n_per_key
from tillflow.operators.pairs import find_overlapping_pairs
from tillflow.records.app_logs import ADD_TO_CART, COUPON_CLAIM, ITEM_VIEW
from tillflow.session import materialize


def get_best_sellers(sales: DataFrame, limit: int = 10) -> DataFrame:
    """Return each day's top ``limit`` items by sales amount, with units sold and distinct buyer counts."""
    totals = (
        sales.filter(col("sku_id").isNotNull())
        .groupBy("dt", "sku_id")
        .agg(
            money_sum(col("sku_price") * col("sku_num")).alias("amount"),
            coalesce(F.sum("sku_num"), lit(0)).alias("units"),
            countDistinct("user_id").alias("buyers"),
        )
    )
    top_items = top_n_per_key(totals, ["dt"], [desc("amount"), "sku_id"], limit)
    return top_items.select("dt", "place", "sku_id", "amount", "units", "buyers")


def compute_item_conversion(event_logs: DataFrame, sales: DataFrame) -> DataFrame:
    """Count events, sales and conversions per item. A viewer converts by buying at or after their first view."""
    actions = event_logs.select(col("itemid").alias("item_id"), "uid", "evid", "ts")
    purchases = sales.select(
        col("sku_id").alias("item_id"),
        col("user_id").alias("uid"),
        unix_millis(parse_strict_timestamp(col("create_time"))).alias("bought_ms"),
    )
    evid = col("evid")
    per_account = (
        actions.unionByName(purchases, allowMissingColumns=True)
        .filter(col("item_id").isNotNull())
        .groupBy("item_id", "uid")
        .agg(
            count_if(evid == ITEM_VIEW).alias("views"),
            count_if(evid == ADD_TO_CART).alias("carts"),
            count_if(evid == COUPON_CLAIM).alias("coupons"),
            count("bought_ms").alias("sale_count"),
            (F.max("bought_ms") >= F.min(when(evid == ITEM_VIEW, col("ts")))).alias(
                "converted"
            ),
        )
    )

    def count_accounts(condition: Column) -> Column:
        return count_if(col("uid").isNotNull() & condition)

    return per_account.groupBy("item_id").agg(
        *(
            F.sum(name).alias(name)
            for name in ("views", "carts", "coupons", "sale_count")
        ),
        count_accounts(col("sale_count") > 0).alias("buyers"),
        count_accounts(col("views") > 0).alias("viewers"),
        count_accounts(col("converted")).alias("converted"),
    )


def find_frequent_item_pairs(order_lines: DataFrame, min_baskets: int = 3) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_baskets`` orders, and compute their lift."""
    order_items = order_lines.select(
        col("sku_id").alias("owner"), col("order_id").alias("element")
    )
    basket_items = materialize(order_items.dropna().distinct())
    basket_count = basket_items.agg(countDistinct("element")).scalar()
    lift = (
        col("shared").cast("double")
        * basket_count
        / (col("size_a").cast("double") * col("size_b"))
    )
    return find_overlapping_pairs(basket_items, lit(min_baskets)).select(
        col("owner_a").alias("sku_a"),
        col("owner_b").alias("sku_b"),
        col("shared").alias("together"),
        col("size_a").alias("baskets_a"),
        col("size_b").alias("baskets_b"),
        lift.alias("lift"),
    )
