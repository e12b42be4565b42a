"""Predefined queries that run a streaming job over all available files and return its output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tapewright.scratch import create_run_folder
from tapewright.sources.tables import read_table, stream_raw_table, stream_table
from tapewright.streaming import (
    book_pnl,
    circuit_breaker,
    prices,
    sessions,
    trade_windows,
)
from tapewright.streaming.running import run


def stream_price_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one price per second for each USD-quoted cryptocurrency."""
    folder = create_run_folder(spark, "stream")
    run(prices.start_price_sample_stream(_stream_usd_prices(spark, data_dir), folder))
    return prices.sample_table(folder).read(spark).drop(*prices.ARRIVAL_ORDER)


def stream_last_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price for each USD-quoted cryptocurrency."""
    folder = create_run_folder(spark, "stream")
    run(prices.start_last_price_stream(_stream_usd_prices(spark, data_dir), folder))
    return prices.last_price_table(folder).read(spark)


def stream_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one-minute bars aggregated from stock trades."""
    folder = create_run_folder(spark, "stream")
    run(
        *trade_windows.start_minute_bar_streams(
            _stream_feed_messages(spark, data_dir), folder
        )
    )
    return trade_windows.get_minute_bar_table(folder).read(spark)


def stream_online_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five-minute sliding-window features for each stock."""
    folder = create_run_folder(spark, "stream")
    run(
        trade_windows.start_feature_stream(
            _stream_feed_messages(spark, data_dir), folder
        )
    )
    return trade_windows.get_feature_table(folder).read(spark)


def stream_circuit_breaker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five-minute trading halts triggered by 5% price moves."""
    folder = create_run_folder(spark, "stream")
    run(
        circuit_breaker.start_halt_stream(
            _stream_feed_messages(spark, data_dir), folder
        )
    )
    return circuit_breaker.halt_table(folder).read(spark)


def stream_feed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's activity sessions and the gaps between them."""
    folder = create_run_folder(spark, "stream")
    run(
        sessions.start_session_stream(
            stream_table(spark, data_dir, "feed_messages"), folder
        )
    )
    return sessions.session_table(folder).read(spark)


def stream_portfolio_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return profit and loss per book and business date."""
    folder = create_run_folder(spark, "stream")
    run(
        book_pnl.start_book_pnl_stream(
            stream_raw_table(spark, data_dir, "trade_rows"), folder
        )
    )
    return book_pnl.book_pnl_table(folder).read(spark)


def _stream_feed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_raw_table(spark, data_dir, "feed_messages")


def _stream_usd_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return prices.extract_subscribed_prices(
        _stream_feed_messages(spark, data_dir), col("symbol").endswith("-USD")
    )
