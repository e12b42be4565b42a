"""Registry of built-in queries, keyed by name. Each is a function of `(spark, data_dir)`."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans.balances import queries as balances
from tapewright.plans.compliance import queries as compliance
from tapewright.plans.daily import queries as daily
from tapewright.plans.feeds import queries as feeds
from tapewright.plans.intraday import queries as intraday
from tapewright.plans.orders import queries as orders
from tapewright.plans.responses import queries as responses
from tapewright.plans.trades import queries as trades
from tapewright.plans.transactions import queries as transactions
from tapewright.streaming import queries as streams

_MODULES = (
    trades,
    compliance,
    intraday,
    responses,
    daily,
    feeds,
    orders,
    balances,
    transactions,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
