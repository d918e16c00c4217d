"""Dashboard queries, each served for a given day from the warehouse tables."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct

from tillflow.analytics import dashboard
from tillflow.functions.numbers import to_money_total
from tillflow.operators.keyed import semi_join
from tillflow.search import answers
from tillflow.storage.warehouse import Warehouse


def get_new_devices(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the active devices first seen on ``day``. Only that day's partitions are read."""
    return semi_join(
        warehouse.first_launches.read([day]), warehouse.debuts.read([day]).select("mid")
    )


def get_daily_kpis(warehouse: Warehouse, day: date) -> DataFrame:
    """Return the day's three KPI cards as (id, name, value) rows. All values are 0 for a day without activity."""
    kpis = {
        "dau": warehouse.first_launches.read([day]).agg(count("*")),
        "new_mid": get_new_devices(warehouse, day).agg(count("*")),
        "order_amount": warehouse.orders.read([day]).agg(F.sum("total_amount")),
    }
    cards = (
        struct(
            lit(card_id).alias("id"),
            lit(label).alias("name"),
            to_money_total(kpis[card_id].scalar()).alias("value"),
        )
        for card_id, label in dashboard.CARD_LABELS.items()
    )
    return (
        warehouse.spark.range(1)
        .select(array(*cards).alias("cards"))
        .select(inline("cards"))
    )


def get_hourly_metric(warehouse: Warehouse, metric: str, day: date) -> DataFrame:
    """Return one row with a metric's sparse hour-to-value maps for ``today`` and ``yesterday``."""
    if metric not in dashboard.HOURLY_METRICS:
        raise ValueError(
            f"unknown metric {metric!r}; choose from {', '.join(dashboard.HOURLY_METRICS)}"
        )
    days = [day - timedelta(days=1), day]
    hourly = dashboard.compute_hourly_metrics(
        warehouse.first_launches.read(days), warehouse.orders.read(days)
    )
    return hourly.filter(col("metric") == metric).agg(
        dashboard.collect_value_map(col("hour"), col("dt") == day).alias("today"),
        dashboard.collect_value_map(col("hour"), col("dt") != day).alias("yesterday"),
    )


def search_sales(
    warehouse: Warehouse, day: date, keyword: str, page: int = 1, size: int = 10
) -> DataFrame:
    """Search a day's sales and return one row: hit count (``total``), demographics (``stat``) and page (``detail``)."""
    return answers.build_single_response(
        warehouse.sales.read([day]), keyword, page, size
    )


def read_archive_for_replay(warehouse: Warehouse, day: date) -> DataFrame:
    """Read one day of the log archive as raw collector lines, ready to be routed again."""
    return warehouse.log_archive.read([day]).drop("log_date")
