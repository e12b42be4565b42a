"""Query and maintain the daily price history.

Repeated loads are first deduplicated to one bar per symbol and date. A symbol's row count is then
bounded by the number of dates, so windows in this package can safely partition by symbol alone.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    expr,
    inline,
    lag,
    lit,
    monotonically_increasing_id,
    struct,
    trunc,
    when,
)

from tapewright.functions.numbers import price_ticks
from tapewright.operators.latest import latest_per_key, top_per_key
from tapewright.operators.merge import upsert, filter_to_date_range
from tapewright.operators.ohlcv import OHLCV, PRICES, roll_up
from tapewright.sources.appends import append_idempotent, read_before_append

BAR_KEYS = ("symbol", "date")
PRICE_TYPE = "decimal(14,4)"

# Supported resampling periods, keyed by period code.
PERIODS = {"w": "week", "m": "month"}


def symbol_date_window() -> WindowSpec:
    """Return a window partitioned by symbol and ordered by date, regardless of date gaps."""
    return Window.partitionBy("symbol").orderBy("date")


def current_bars(history: DataFrame) -> DataFrame:
    """Deduplicate the history to the most recently loaded bar per symbol and date."""
    return latest_per_key(history, BAR_KEYS, ["bar_id"]).drop("bar_id")


def clean_bars(history: DataFrame) -> DataFrame:
    """Return the deduplicated bars that have a positive close."""
    return current_bars(history).where("close > 0")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add the close in `ticks`, its ratio to the previous close (`growth`) and `simple_return`."""
    return (
        bars.withColumn("ticks", price_ticks(col("close")))
        .withColumn("growth", col("ticks") / lag("ticks").over(symbol_date_window()))
        .withColumn("simple_return", expr("growth - 1"))
    )


def compute_daily_returns(bars: DataFrame) -> DataFrame:
    """Return (symbol, date, simple_return) for every bar except each symbol's first."""
    return (
        with_returns(bars)
        .where("growth IS NOT NULL")
        .select(*BAR_KEYS, "simple_return")
    )


def get_latest_bars(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the latest `count` bars per symbol as stored; `recency` is 1 for the latest."""
    latest = top_per_key(
        current_bars(history), ["symbol"], [desc("date")], count, "recency"
    )
    return latest.select(*BAR_KEYS, "recency", *OHLCV)


def resample(bars: DataFrame, periods: Sequence[str] = tuple(PERIODS)) -> DataFrame:
    """Aggregate bars by calendar period, including partial periods. Weeks start on Monday."""
    period_starts = (
        struct(
            lit(code).alias("period"),
            trunc("date", PERIODS[code]).alias("period_start"),
        )
        for code in periods
    )
    exploded = bars.select("*", inline(array(*period_starts)))
    return roll_up(exploded, ["symbol", "period", "period_start"], "date")


def upsert_fetched_bars(history: DataFrame, fetched: DataFrame) -> DataFrame:
    """Upsert the latest fetched bar for each symbol and date into the history.

    Fetched bars with a null close or a price that overflows `PRICE_TYPE` are ignored. The result
    has the history schema plus an `action` column. Inserted and updated bars get a higher `bar_id`.
    """
    return _merge_and_assign_ids(
        history, _get_latest_valid_bars(fetched), _get_max_bar_id(history)
    )


def append_revisions(fetched: DataFrame, table_path: str) -> DataFrame:
    """Append and return the bars that `upsert_fetched_bars` would insert or update in the history.

    Their ids supersede the stored bars, so no file is rewritten and reruns are idempotent.
    Outside the fetched date range, only `bar_id` is read.
    """
    history = read_before_append(fetched.sparkSession, table_path, "daily_bars")
    updates = _get_latest_valid_bars(fetched)
    merged = _merge_and_assign_ids(
        filter_to_date_range(history, updates, "date"),
        updates,
        _get_max_bar_id(history),
    )
    changes = merged.where("action != 'kept'").drop("action")
    return append_idempotent(changes, table_path, uuid.uuid4().hex)


def _get_latest_valid_bars(fetched: DataFrame) -> DataFrame:
    order_columns = ["fetched_at", "response_id", "position"]
    prices_in_range = " AND ".join(
        f"({name} IS NULL OR try_cast({name} AS {PRICE_TYPE}) IS NOT NULL)"
        for name in PRICES
    )
    valid_bars = fetched.where(f"close IS NOT NULL AND {prices_in_range}").select(
        *BAR_KEYS,
        *(col(name).cast(PRICE_TYPE) for name in PRICES),
        "volume",
        *order_columns,
    )
    return latest_per_key(valid_bars, BAR_KEYS, order_columns).drop(*order_columns)


def _get_max_bar_id(history: DataFrame) -> int:
    return history.agg(F.max("bar_id")).first()[0] or 0


def _merge_and_assign_ids(
    history: DataFrame, updates: DataFrame, max_bar_id: int
) -> DataFrame:
    merged = upsert(latest_per_key(history, BAR_KEYS, ["bar_id"]), updates, BAR_KEYS)
    new_id = monotonically_increasing_id() + max_bar_id + 1
    bar_id = when(col("action") == "kept", col("bar_id")).otherwise(new_id)
    return merged.select(bar_id.alias("bar_id"), *BAR_KEYS, *OHLCV, "action")
