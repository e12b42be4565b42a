"""CLI commands for streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tapewright.cli.arguments import Argument, CommandRegistry, argument
from tapewright.sources.database import Database
from tapewright.sources.tables import read_with_schema, stream_with_schema
from tapewright.sources.topics import KafkaTopic
from tapewright.sources.trade_files import stream_trade_files
from tapewright.streaming import (
    book_pnl,
    circuit_breaker,
    orders,
    prices,
    sessions,
    trade_windows,
)
from tapewright.streaming.running import run

commands = CommandRegistry()

_SYMBOLS = argument("--symbols", "the subscribed symbols", nargs="+", required=True)
_ENDPOINT = argument("--endpoint", "the feed of those symbols", default="crypto")
_KAFKA = argument("--kafka", "bootstrap servers; the source is then the topic's name")
_LOOKUP = (
    argument("lookup", "Parquet file or folder of the message types"),
    argument(
        "--from-database", "the lookup is a table of the database", action="store_true"
    ),
)


def _stream_arguments(table: str) -> tuple[Argument, ...]:
    return (
        argument(
            "source", f"folder in which Parquet files in the layout of {table} land"
        ),
        argument(
            "folder", "folder for the job's tables and checkpoint; reuse it to resume"
        ),
        argument(
            "--every",
            "time between batches, as '5 seconds' (default: catch up and end)",
        ),
        argument("--seconds", "stop after this long", type=float),
        argument("--files-per-batch", "most files that one batch takes", type=int),
    )


@commands.taking(
    *_stream_arguments("feed_messages"),
    _SYMBOLS,
    _ENDPOINT,
    argument("--interval", "time between samples", default="1 second"),
)
def sample_prices(spark: SparkSession, options: Namespace) -> None:
    """Append one price sample per subscribed symbol and interval to a table."""
    prices_df = _read_price_stream(spark, options)
    query = prices.start_price_sample_stream(
        prices_df, options.folder, options.interval, options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("feed_messages"), _SYMBOLS, _ENDPOINT)
def track_last_prices(spark: SparkSession, options: Namespace) -> None:
    """Maintain a table of the latest price for each subscribed symbol."""
    query = prices.start_last_price_stream(
        _read_price_stream(spark, options), options.folder, options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("feed_messages"))
def track_minute_bars(spark: SparkSession, options: Namespace) -> None:
    """Aggregate stock trades into one-minute bars and quarantine late trades."""
    queries = trade_windows.start_minute_bar_streams(
        _read_feed_stream(spark, options), options.folder, options.every
    )
    run(*queries, seconds=options.seconds)


@commands.taking(*_stream_arguments("feed_messages"))
def track_features(spark: SparkSession, options: Namespace) -> None:
    """Compute features for each stock over a sliding five-minute window."""
    query = trade_windows.start_feature_stream(
        _read_feed_stream(spark, options), options.folder, options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("feed_messages"))
def track_halts(spark: SparkSession, options: Namespace) -> None:
    """Write an alert whenever a stock's price move triggers the circuit breaker."""
    query = circuit_breaker.start_halt_stream(
        _read_feed_stream(spark, options), options.folder, every=options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("feed_messages"))
def track_sessions(spark: SparkSession, options: Namespace) -> None:
    """Sessionize each symbol's activity to reveal gaps in the feeds."""
    query = sessions.start_session_stream(
        _read_feed_stream(spark, options), options.folder, every=options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("order_messages"), *_LOOKUP, _KAFKA)
def ingest_orders(spark: SparkSession, options: Namespace) -> None:
    """Append deduplicated order events to a table, enriched with their order book effect."""
    lookup_df = _read_message_types(spark, options)
    query = orders.ingest_events(
        _read_order_stream(spark, options), lookup_df, options.folder, options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(*_stream_arguments("order_messages"), *_LOOKUP, _KAFKA)
def track_orders(spark: SparkSession, options: Namespace) -> None:
    """Track each order's lifecycle from placement through fills and cancellations."""
    messages_df = _read_order_stream(spark, options)
    lookup_df = _read_message_types(spark, options)
    queries = orders.keep_lifecycles(
        messages_df, lookup_df, options.folder, options.every
    )
    run(*queries, seconds=options.seconds)


@commands.taking(*_stream_arguments("order_messages"), _KAFKA)
def track_order_imbalance(spark: SparkSession, options: Namespace) -> None:
    """Track buy/sell order imbalance per stock and five-minute window."""
    query = orders.keep_imbalance(
        _read_order_stream(spark, options), options.folder, options.every
    )
    run(query, seconds=options.seconds)


@commands.taking(
    *_stream_arguments("trade_rows"),
    argument("--csv", "the files are trade CSV files", action="store_true"),
)
def track_book_pnl(spark: SparkSession, options: Namespace) -> None:
    """Track each book's daily profit and loss."""
    if options.csv:
        trades_df = stream_trade_files(spark, options.source, options.files_per_batch)
    else:
        trades_df = stream_with_schema(
            spark, options.source, "trade_rows", options.files_per_batch
        )
    run(
        book_pnl.start_book_pnl_stream(trades_df, options.folder, options.every),
        seconds=options.seconds,
    )


def _read_feed_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return stream_with_schema(
        spark, options.source, "feed_messages", options.files_per_batch
    )


def _read_price_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    return prices.extract_subscribed_prices(
        _read_feed_stream(spark, options), options.symbols, options.endpoint
    )


def _read_message_types(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.from_database:
        return Database.of_session(spark).read(spark, options.lookup)
    return read_with_schema(spark, options.lookup, "message_types")


def _read_order_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    if options.kafka:
        return KafkaTopic(options.kafka, options.source).stream(spark)
    return stream_with_schema(
        spark, options.source, "order_messages", options.files_per_batch
    )
