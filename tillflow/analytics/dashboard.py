"""The figures behind the dashboard: daily cards, hourly charts, and how they move from day to day."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    date_add,
    desc,
    explode,
    lit,
    map_from_arrays,
    map_from_entries,
    size,
    sort_array,
    struct,
    try_divide,
    unix_date,
    when,
)

from tillflow.analytics.activity import (
    daily_actives,
    count_hourly_active_devices,
    count_new_devices,
)
from tillflow.analytics.revenue import hourly_revenue, aggregate_revenue
from tillflow.functions.clock import HOURS_OF_DAY, arrival_date
from tillflow.functions.numbers import to_money_total
from tillflow.operators.keyed import latest_per_key, union_by_name
from tillflow.records.messages import WRITE_ORDER

CARD_LABELS = {
    "dau": "Active devices",
    "new_mid": "New devices",
    "order_amount": "Order amount",
}
HOURLY_METRICS = ("dau", "order_amount")


def _union_metrics(series: Mapping[str, DataFrame], *keys: str) -> DataFrame:
    """Rows of (metric, keys, value) from frames whose columns are the keys and then the value."""
    named = (
        rows.toDF(*keys, "value").select(
            lit(metric).alias("metric"), *keys, to_money_total("value").alias("value")
        )
        for metric, rows in series.items()
    )
    return union_by_name(*named)


def collect_value_map(key: Column, where: Column) -> Column:
    """Aggregate: a sorted map of a day's values, which has at most one entry per metric and hour."""
    return map_from_entries(sort_array(collect_list(when(where, struct(key, "value")))))


def _densify_daily_metrics(series: Mapping[str, DataFrame]) -> DataFrame:
    """Every metric on every day that any of them covers, 0 where it has nothing."""
    return (
        _union_metrics(series, "dt")
        .groupBy("dt")
        .agg(collect_value_map(col("metric"), lit(True)).alias("values"))
        .withColumn("metric", explode(lit(list(series))))
        .select(
            "dt", "metric", to_money_total(col("values")[col("metric")]).alias("value")
        )
    )


def _build_card_series(firsts: DataFrame, orders: DataFrame) -> dict[str, DataFrame]:
    return {
        "dau": daily_actives(firsts),
        "new_mid": count_new_devices(firsts),
        "order_amount": aggregate_revenue(orders, "create_date").drop("order_count"),
    }


def build_daily_cards(firsts: DataFrame, orders: DataFrame) -> DataFrame:
    """The three cards of every day with a launch or an order."""
    labels = map_from_arrays(lit(list(CARD_LABELS)), lit(list(CARD_LABELS.values())))
    cards = _densify_daily_metrics(_build_card_series(firsts, orders))
    return cards.select(
        "dt", col("metric").alias("id"), labels[col("metric")].alias("name"), "value"
    )


def compute_day_over_day_changes(launches: DataFrame, orders: DataFrame) -> DataFrame:
    """Launches and the three cards beside the previous day's, with the change in percent."""
    per_device = launches.groupBy("log_date", "mid").count()
    series = {
        "launches": per_device.groupBy("log_date").sum("count")
    } | _build_card_series(per_device, orders)
    day_before = (
        Window.partitionBy("metric").orderBy(unix_date("dt")).rangeBetween(-1, -1)
    )
    change = (col("value") - col("previous_value")).cast("double")
    return (
        _densify_daily_metrics(series)
        .withColumn("previous_value", F.max("value").over(day_before))
        .withColumn(
            "change_pct", try_divide(100 * change, col("previous_value").cast("double"))
        )
    )


def compute_hourly_metrics(firsts: DataFrame, orders: DataFrame) -> DataFrame:
    """Sparse rows of (metric, dt, hour, value) for the two charted metrics."""
    series = {
        "dau": count_hourly_active_devices(firsts).drop("day_devices"),
        "order_amount": hourly_revenue(orders).drop("order_count"),
    }
    return _union_metrics(series, "dt", "hour")


def _expand_to_next_day(hourly: DataFrame) -> DataFrame:
    """Each value as it is charted: on its own day, and again on the next as yesterday's."""
    shown = hourly.withColumn("is_today", explode(lit([True, False])))
    return shown.withColumn(
        "dt", when(col("is_today"), col("dt")).otherwise(date_add("dt", 1))
    )


def _build_today_yesterday_maps(
    hourly: DataFrame, keys: list[str], entry: Column
) -> DataFrame:
    is_today = col("is_today")
    return (
        _expand_to_next_day(hourly)
        .groupBy(*keys)
        .agg(
            collect_value_map(entry, is_today).alias("today"),
            collect_value_map(entry, ~is_today).alias("yesterday"),
        )
        .filter(size("today") > 0)
    )


def build_hourly_maps(hourly: DataFrame) -> DataFrame:
    """For each day on which a metric has a value, its sparse hour maps of that day and the one before."""
    return _build_today_yesterday_maps(hourly, ["metric", "dt"], col("hour"))


def build_hourly_series(hourly: DataFrame) -> DataFrame:
    """All 24 hours of both metrics, today beside yesterday, for every day on which either has a value."""
    cell = concat_ws(" ", "metric", "hour")
    return (
        _build_today_yesterday_maps(hourly, ["dt"], cell)
        .withColumn("metric", explode(lit(list(HOURLY_METRICS))))
        .withColumn("hour", explode(lit(HOURS_OF_DAY)))
        .select(
            "metric",
            "dt",
            col("hour").alias("hour_of_day"),
            to_money_total(col("today")[cell]).alias("today"),
            to_money_total(col("yesterday")[cell]).alias("yesterday"),
        )
    )


def compute_restatements(launches: DataFrame, order_versions: DataFrame) -> DataFrame:
    """Each day's actives and amount as they stood at its closing midnight, and as they stand now."""
    actives = (
        launches.groupBy(col("log_date").alias("dt"), "mid")
        .agg(F.min(arrival_date()).alias("known_on"))
        .groupBy("dt")
        .agg(
            count_if(col("known_on") <= col("dt")).alias("dau_at_close"),
            count("*").alias("dau_final"),
        )
    )

    # Of an order's versions that share both dates only the last can ever win, which bounds the windows below.
    dated = order_versions.withColumns(
        {"dt": col("create_date"), "known_on": arrival_date()}
    )
    contenders = latest_per_key(dated, ["id", "dt", "known_on"], WRITE_ORDER)
    newer = (
        Window.partitionBy("id")
        .orderBy(*map(desc, WRITE_ORDER))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_final = col("replaced_on").isNull()
    held_at_close = (col("known_on") <= col("dt")) & (
        is_final | (col("replaced_on") > col("dt"))
    )
    amounts = (
        contenders.withColumn("replaced_on", F.min("known_on").over(newer))
        .groupBy("dt")
        .agg(
            F.sum(when(held_at_close, col("total_amount"))).alias("amount_at_close"),
            F.sum(when(is_final, col("total_amount"))).alias("amount_final"),
        )
    )

    figures = actives.join(amounts, "dt", "full").select(
        "dt",
        *(coalesce(name, lit(0)).alias(name) for name in ("dau_at_close", "dau_final")),
        *(
            to_money_total(name).alias(name)
            for name in ("amount_at_close", "amount_final")
        ),
    )
    restated = (col("dau_at_close") != col("dau_final")) | (
        col("amount_at_close") != col("amount_final")
    )
    return figures.withColumn("restated", restated)
