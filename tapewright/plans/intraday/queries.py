"""Predefined queries over `series_payloads` and `stored_bars`."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tapewright.operators.merge import ACTIONS
from tapewright.plans import QUERY_RUN_TIME
from tapewright.plans.daily import history
from tapewright.plans.intraday import stored, strategies, studies, volume_models
from tapewright.plans.intraday.reconcile import STATUSES, reconcile_days
from tapewright.scratch import create_run_folder
from tapewright.sources.database import Database
from tapewright.sources.datasets import write_with_value_counts, write_dataset
from tapewright.sources.tables import read_raw_table, read_table


def bar_sources_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two providers' intraday and daily bars per ticker and date."""
    daily_bars = history.current_bars(read_table(spark, data_dir, "daily_bars"))
    reconciled = reconcile_days(_bars(spark, data_dir), daily_bars)
    return write_with_value_counts(
        reconciled, f"{create_run_folder(spark, 'reconcile')}/days", "status", STATUSES
    )[0]


def stored_dates_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report completeness for each stored ticker and date."""
    return stored.compute_day_completeness(_read_stored_bars(spark, data_dir))


def intraday_resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample 15-minute bars to hourly bars."""
    return studies.resample(_bars(spark, data_dir), minutes=60, start="hour_start")


def intraday_vwap_twap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running VWAP and TWAP for each trading day."""
    return studies.compute_running_vwap_twap(_bars(spark, data_dir))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume per price level, flagging each ticker's peak and value area."""
    return studies.compute_volume_profile(_bars(spark, data_dir))


def time_of_day_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility and volume by time of day."""
    return studies.compute_time_of_day_profile(_bars(spark, data_dir))


def accumulation_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the accumulation/distribution line and on-balance volume per ticker."""
    skewed_tickers = stored.busy_tickers(_read_stored_bars(spark, data_dir))
    return studies.compute_volume_indicators(_bars(spark, data_dir), skewed_tickers)


def opening_range_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each day's 30-minute opening range and the first close outside it."""
    return strategies.find_opening_range_breakouts(_bars(spark, data_dir))


def trailing_stop_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a breakout strategy with a 1% trailing stop and return its trades."""
    return strategies.backtest_trailing_stop(_bars(spark, data_dir))


def entry_exit_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's best entry and exit times before June 2025 and test them out of sample."""
    return strategies.find_best_holding_times(
        _bars(spark, data_dir), cut_off=date(2025, 6, 1)
    )


def intraday_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next-bar volume for each ticker's last three days."""
    return volume_models.forecast_volumes(
        _bars(spark, data_dir), create_run_folder(spark, "forecast")
    )


def volume_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each complete trading day to one of four volume curve clusters."""
    centroids_path = f"{create_run_folder(spark, 'volume_curves')}/means"
    return volume_models.cluster_volume_curves(_bars(spark, data_dir), centroids_path)


def _read_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stored_bars")


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored.clean_bars(_read_stored_bars(spark, data_dir))
