"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillflow.plans.coupons import queries as coupons
from tillflow.plans.dashboard import queries as dashboard
from tillflow.plans.devices import queries as devices
from tillflow.plans.ingest import queries as ingest
from tillflow.plans.learning import queries as learning
from tillflow.plans.orders import queries as orders
from tillflow.plans.sales import queries as sales
from tillflow.plans.search import queries as search

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ingest, devices, dashboard, orders, sales, search, coupons, learning)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
