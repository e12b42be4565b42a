"""Predefined queries over `market_responses`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans.responses import bars, health, quotes
from tapewright.scratch import create_run_folder
from tapewright.sources.tables import read_raw_table

# Inclusive date range of the daily bars loaded by the predefined queries.
DAILY_RANGE = (date(2025, 1, 1), date(2026, 1, 31))


def eod_bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the fetched daily bars with qualified symbols and return the written table."""
    daily_bars = bars.daily_bars(_read_responses(spark, data_dir), *DAILY_RANGE)
    return bars.write_sorted_bars(
        daily_bars, "date", f"{create_run_folder(spark, 'daily')}/bars"
    )


def intraday_bars_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five-minute bars from the week before each fetch and return the written table."""
    intraday_bars = bars.parse_intraday_bars(_read_responses(spark, data_dir))
    return bars.write_sorted_bars(
        intraday_bars, "datetime", f"{create_run_folder(spark, 'intraday')}/bars"
    )


def delayed_quotes_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all delayed quotes with timestamps in New York time."""
    return quotes.parse_delayed_quotes(_read_responses(spark, data_dir))


def quote_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise risers, fallers, volume and the top mover per exchange and day."""
    return quotes.summarise_exchange_days(delayed_quotes_load(spark, data_dir))


def landed_response_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed and empty responses per endpoint and fetch date."""
    payloads = read_raw_table(spark, data_dir, "series_payloads")
    return health.build_fetch_report(_read_responses(spark, data_dir), payloads)


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_table(spark, data_dir, "market_responses")
