"""Streaming prices for subscribed symbols: one sample per interval, and the latest price."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, window
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.numbers import to_decimal, to_double
from tapewright.functions.payloads import Field, FieldType
from tapewright.functions.times import (
    from_epoch_millis,
    from_instant,
    second_text,
    to_instant,
)
from tapewright.operators.latest import latest_per_key
from tapewright.plans.feeds.frames import EVENT_TIME, SYMBOL, decode_frames
from tapewright.streaming.live_table import LiveTable, by_key, by_period

ARRIVAL_ORDER = ("received_at", "msg_id")

_PRICE_SCHEMA = "symbol string, price double, timestamp_ms bigint, datetime string"


def extract_subscribed_prices(
    messages: DataFrame,
    symbols: Collection[str] | Column,
    endpoint: str = "crypto",
    price_key: str = "p",
) -> DataFrame:
    """Extract prices for `symbols`, given as a collection or a predicate on the `symbol` column.

    Status frames and malformed frames are skipped. Quote feeds have no 'p' field, so set
    `price_key` to the bid or ask key.
    """
    is_subscribed = (
        symbols if isinstance(symbols, Column) else col("symbol").isin(*symbols)
    )
    fields = [
        SYMBOL,
        Field(price_key, "price", FieldType("string", _round_to_cents)),
        EVENT_TIME,
    ]
    return (
        decode_frames(messages.where(col("endpoint") == endpoint), fields)
        .where(is_subscribed & isnotnull("price") & isnotnull("timestamp_ms"))
        .select("symbol", "price", "timestamp_ms", *ARRIVAL_ORDER)
    )


def get_last_prices(prices: DataFrame) -> DataFrame:
    """Return the latest price for each symbol, by arrival order rather than event time."""
    return latest_per_key(prices, ["symbol"], ARRIVAL_ORDER).select(*_output_columns())


def assign_sample_intervals(prices: DataFrame, interval: str = "1 second") -> DataFrame:
    """Assign each price to a tumbling window of length `interval`, based on its arrival time."""
    windowed = prices.select(window(to_instant(col("received_at")), interval), "*")
    sample_start = from_instant(col("window.start")).alias("sample_start")
    return windowed.select(sample_start, *_output_columns(), *ARRIVAL_ORDER)


def last_price_table(folder: str) -> LiveTable:
    return LiveTable(
        folder, "last_prices", ["symbol"], _PRICE_SCHEMA, by_key(["symbol"])
    )


def sample_table(folder: str) -> LiveTable:
    """Return the table of price samples.

    Rows store the `ARRIVAL_ORDER` columns, so the latest is kept even if files arrive out of order.
    """
    schema = f"""
        sample_start timestamp_ntz, {_PRICE_SCHEMA}, received_at timestamp_ntz, msg_id bigint"""
    keys = ["symbol", "sample_start"]
    partition_expr = by_period("sample_start", 30)
    return LiveTable(
        folder, "price_samples", keys, schema, partition_expr, order=ARRIVAL_ORDER
    )


def start_last_price_stream(
    prices: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Start a stream that updates `last_price_table` from `extract_subscribed_prices` output."""
    return last_price_table(folder).follow(get_last_prices(prices), every)


def start_price_sample_stream(
    prices: DataFrame, folder: str, interval: str = "1 second", every: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts each symbol's last price per `interval` into `sample_table`.

    Empty intervals are omitted and the open one is included. The table is the stream's only state.
    """
    return sample_table(folder).follow(assign_sample_intervals(prices, interval), every)


def _round_to_cents(text: Column) -> Column:
    """Round as a decimal, so that 2.675 gives 2.68 even though its double is slightly smaller."""
    return coalesce(to_decimal(text, "decimal(38,2)").cast("double"), to_double(text))


def _output_columns() -> list[Column | str]:
    event_time = second_text(from_epoch_millis(col("timestamp_ms")))
    return ["symbol", "price", "timestamp_ms", event_time.alias("datetime")]
