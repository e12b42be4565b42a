"""Streaming window aggregations over stock trades: minute bars and sliding-window features."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_millis, window
from pyspark.sql.streaming import StreamingQuery

from tapewright.functions.times import from_epoch_millis, from_instant
from tapewright.plans.feeds.frames import extract_stock_trades
from tapewright.streaming.copies import without_nearby_copies
from tapewright.streaming.live_table import LiveTable, by_period
from tapewright.streaming.running import start_append_stream

LATE_TRADES = "late_trades"
MAX_LATENESS = timedelta(minutes=10)

# An extreme value must not fail the stream: try_sum is null on overflow, and weights are doubles.
_VOLUME = "try_sum(volume)"
_TOTAL_WEIGHT = "sum(double(volume))"
_VWAP = f"sum(price * volume) / {_TOTAL_WEIGHT}"


def compute_minute_bars(
    messages: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Aggregate deduplicated, on-time trades into one-minute OHLCV bars.

    Lateness depends only on each trade's event time and receive time. Files can arrive at any
    time, so window state is never evicted and the bars do not depend on micro-batch boundaries.
    """
    return (
        _with_valid_event_time(extract_stock_trades(messages))
        .where(~_is_late(max_lateness))
        .select("symbol", "event_time", "price", "volume")
        .transform(without_nearby_copies)
        .dropDuplicates()
        .groupBy("symbol", window("event_time", "1 minute"))
        .agg(
            expr("min(struct(unix_micros(event_time), price)).price AS open"),
            expr("max(price) AS high"),
            expr("min(price) AS low"),
            expr("max(struct(unix_micros(event_time), price)).price AS close"),
            expr(f"{_VOLUME} AS volume"),
            expr("count(*) AS trade_count"),
            expr(f"{_VWAP} AS vwap"),
        )
        .transform(_replace_window_with_start, "minute_start")
    )


def get_late_trades(
    messages: DataFrame, max_lateness: timedelta = MAX_LATENESS
) -> DataFrame:
    """Return the trades that `compute_minute_bars` excludes as late."""
    return extract_stock_trades(messages).where(_is_late(max_lateness))


def compute_sliding_features(
    messages: DataFrame,
    window_duration: str = "5 minutes",
    slide_duration: str = "1 minute",
) -> DataFrame:
    """Compute activity, price range and dark-pool share per symbol over sliding event-time windows.

    Trades are included however late they arrive, so window state is never evicted.
    """
    return (
        _with_valid_event_time(extract_stock_trades(messages, "dark_pool"))
        .groupBy("symbol", window("event_time", window_duration, slide_duration))
        .agg(
            expr("count(*) AS trade_count"),
            expr(f"{_VOLUME} AS volume"),
            expr(f"{_VWAP} AS vwap"),
            expr(f"(max(price) - min(price)) / ({_VWAP}) AS price_range"),
            expr(f"sum(if(dark_pool, volume, 0D)) / {_TOTAL_WEIGHT} AS dark_share"),
            expr("max(volume) AS max_trade"),
        )
        .transform(_replace_window_with_start, "period_start")
    )


def get_minute_bar_table(output_dir: str) -> LiveTable:
    schema = """
        symbol string, minute_start timestamp_ntz, open double, high double, low double,
        close double, volume bigint, trade_count bigint, vwap double"""
    hourly_partition = by_period("minute_start", 60)
    return LiveTable(
        output_dir, "minute_bars", ["symbol", "minute_start"], schema, hourly_partition
    )


def get_feature_table(output_dir: str) -> LiveTable:
    schema = """
        symbol string, period_start timestamp_ntz, trade_count bigint, volume bigint, vwap double,
        price_range double, dark_share double, max_trade bigint"""
    hourly_partition = by_period("period_start", 60)
    return LiveTable(
        output_dir, "features", ["symbol", "period_start"], schema, hourly_partition
    )


def start_minute_bar_streams(
    messages: DataFrame,
    output_dir: str,
    trigger_interval: str | None = None,
    max_lateness: timedelta = MAX_LATENESS,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start streams that upsert minute bars and append late trades to the `LATE_TRADES` table."""
    return (
        get_minute_bar_table(output_dir).follow(
            compute_minute_bars(messages, max_lateness), trigger_interval
        ),
        start_append_stream(
            get_late_trades(messages, max_lateness),
            output_dir,
            LATE_TRADES,
            trigger_interval,
        ),
    )


def start_feature_stream(
    messages: DataFrame, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that upserts sliding-window features into the feature table."""
    return get_feature_table(output_dir).follow(
        compute_sliding_features(messages), trigger_interval
    )


def _with_valid_event_time(trades: DataFrame) -> DataFrame:
    """Drop trades with an invalid timestamp and add an `event_time` column."""
    valid_trades = trades.where(from_epoch_millis(col("timestamp_ms")).isNotNull())
    return valid_trades.withColumn("event_time", timestamp_millis("timestamp_ms"))


def _is_late(max_lateness: timedelta) -> Column:
    return col("received_at") > from_epoch_millis(col("timestamp_ms")) + lit(
        max_lateness
    )


def _replace_window_with_start(windows: DataFrame, start: str) -> DataFrame:
    with_window_start = windows.withColumn("window", from_instant(col("window.start")))
    return with_window_start.withColumnRenamed("window", start)
