"""Spark SQL views over the raw and decoded input tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans.daily import history
from tapewright.plans.feeds.frames import normalise_feed
from tapewright.plans.intraday import stored
from tapewright.plans.orders.events import decoded_events
from tapewright.plans.trades.cleaning import clean_trades
from tapewright.sources.files import FileSystem
from tapewright.sources.tables import SCHEMAS, read_table, table_path

DECODED_VIEWS: dict[str, dict[str, Callable[[DataFrame], DataFrame]]] = {
    "trade_rows": {"trades": clean_trades},
    "daily_bars": {"clean_daily_bars": history.clean_bars},
    "stored_bars": {"clean_intraday_bars": stored.clean_bars},
    "order_messages": {"order_events": decoded_events},
    "feed_messages": {
        "crypto_trades": partial(normalise_feed, endpoint="crypto"),
        "forex_quotes": partial(normalise_feed, endpoint="forex"),
        "stock_trades": partial(normalise_feed, endpoint="us"),
        "stock_quotes": partial(normalise_feed, endpoint="us-quote"),
    },
}


def register_views(spark: SparkSession, data_dir: str) -> list[str]:
    """Register raw and decoded temporary views of the tables in `data_dir` and return their names.

    Views are lazy, so a query decodes only the tables that it reads.
    """
    views = {}
    for table in SCHEMAS:
        if FileSystem(spark, data_dir).exists(table_path(data_dir, table)):
            df = views[table] = read_table(spark, data_dir, table)
            views |= {
                name: decode(df)
                for name, decode in DECODED_VIEWS.get(table, {}).items()
            }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return list(views)
