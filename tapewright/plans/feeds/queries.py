"""Predefined batch queries over `feed_messages`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.functions.times import NEW_YORK, UTC
from tapewright.plans.feeds import frames, latency, market_making, microstructure
from tapewright.scratch import create_run_folder
from tapewright.sources.tables import read_raw_table


def feed_crypto_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise crypto trades into a typed table, in UTC."""
    return _write_feed(spark, data_dir, "crypto", UTC)


def feed_forex_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise forex quotes into a typed table, in UTC."""
    return _write_feed(spark, data_dir, "forex", UTC)


def feed_us_trades_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise stock trades into a typed table, in New York time."""
    return _write_feed(spark, data_dir, "us", NEW_YORK)


def feed_us_quotes_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise stock quotes into a typed table, in New York time."""
    return _write_feed(spark, data_dir, "us-quote", NEW_YORK)


def feed_unified_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all feeds into one table, listing the fields that are not in any feed's schema."""
    path = f"{create_run_folder(spark, 'feeds')}/all"
    return frames.write_unified_feeds(_read_messages(spark, data_dir), path).drop(
        "other_values"
    )


def feed_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute latency quantiles per feed and ten-minute period."""
    return latency.compute_latency_profile(_read_messages(spark, data_dir))


def trade_quote_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stock trade to the prevailing quote and classify its aggressor side."""
    messages = _read_messages(spark, data_dir)
    trades = frames.extract_stock_trades(messages).drop("received_at", "volume")
    return microstructure.match_trades_to_quotes(
        trades, frames.extract_stock_quotes(messages)
    )


def trade_flow_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order flow imbalance and effective spread per stock and five-minute period."""
    messages = _read_messages(spark, data_dir)
    trades = frames.extract_stock_trades(messages).drop("msg_id", "received_at")
    matched_trades = microstructure.match_trades_to_quotes(
        trades, frames.extract_stock_quotes(messages)
    )
    return microstructure.compute_trade_flow(matched_trades)


def quote_spread_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted spread per stock and five-minute period."""
    return microstructure.compute_spread_profile(
        frames.extract_stock_quotes(_read_messages(spark, data_dir))
    )


def tick_replay_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the market-making strategy and return fills, inventory and profit per stock."""
    messages = _read_messages(spark, data_dir)
    config = market_making.MarketMakerConfig()
    trades = frames.extract_stock_trades(messages).drop("received_at")
    replayed_trades = market_making.replay_trades(
        trades, frames.extract_stock_quotes(messages), config
    )
    return market_making.summarise_replay(replayed_trades, config)


def _write_feed(
    spark: SparkSession, data_dir: str, endpoint: str, zone: str
) -> DataFrame:
    path = f"{create_run_folder(spark, 'feeds')}/{endpoint}"
    return frames.write_feed(_read_messages(spark, data_dir), endpoint, path, zone)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "feed_messages")
