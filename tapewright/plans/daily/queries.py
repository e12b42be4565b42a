"""Predefined queries over `daily_bars`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tapewright.operators.merge import ACTIONS
from tapewright.plans.daily import (
    backtests,
    direction_model,
    dividends,
    event_study,
    garch,
    history,
    indicators,
    portfolios,
    splits,
)
from tapewright.plans.responses.bars import daily_bars
from tapewright.plans.responses.queries import DAILY_RANGE, delayed_quotes_load
from tapewright.scratch import create_run_folder
from tapewright.sources.datasets import write_and_read_back, write_with_value_counts
from tapewright.sources.tables import read_raw_table, read_table


def daily_bars_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest bars for each symbol."""
    return history.get_latest_bars(read_table(spark, data_dir, "daily_bars"))


def daily_bars_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the fetched daily bars into a working copy of the history."""
    fetched = daily_bars(
        read_raw_table(spark, data_dir, "market_responses"), *DAILY_RANGE
    )
    merged = history.upsert_fetched_bars(
        read_table(spark, data_dir, "daily_bars"), fetched
    )
    table, _ = write_with_value_counts(
        merged, f"{create_run_folder(spark, 'upsert')}/bars", "action", ACTIONS
    )
    return table.drop("bar_id")


def daily_bars_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to weekly and monthly bars."""
    return history.resample(_bars(spark, data_dir))


def daily_split_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust closes and volumes for splits inferred from prices."""
    return splits.adjust_for_splits(_bars(spark, data_dir))


def daily_trend_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages, support, resistance and breakouts."""
    return indicators.compute_trend_levels(_bars(spark, data_dir))


def daily_returns_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and their rolling annualised volatility."""
    return indicators.compute_returns_and_volatility(_bars(spark, data_dir))


def daily_max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown."""
    return indicators.compute_max_drawdown(_bars(spark, data_dir))


def daily_macd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the MACD indicator over each symbol's full history."""
    return indicators.compute_macd(_bars(spark, data_dir))


def crossover_backtest_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest nine moving-average crossover strategies on every symbol."""
    return backtests.run_crossover_sweep(_bars(spark, data_dir))


def walk_forward_optimisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best crossover over the past year and score it on the next quarter."""
    return backtests.run_walk_forward(_bars(spark, data_dir))


def portfolio_nav(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily NAV of a buy-and-hold portfolio per exchange."""
    return portfolios.compute_buy_and_hold_nav(_bars(spark, data_dir))


def portfolio_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value each buy-and-hold position at its latest delayed quote."""
    return portfolios.mark_to_market(
        _bars(spark, data_dir), delayed_quotes_load(spark, data_dir)
    )


def momentum_quintile_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns per momentum quintile."""
    return portfolios.compute_momentum_quintiles(_bars(spark, data_dir))


def daily_model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the feature table for daily models."""
    features = direction_model.build_model_features(_bars(spark, data_dir)).drop(
        "label_date"
    )
    return write_and_read_back(
        features, f"{create_run_folder(spark, 'daily')}/features"
    )


def next_day_direction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of a higher next close from April 2025, training on earlier data."""
    model_path = f"{create_run_folder(spark, 'direction')}/model"
    return direction_model.predict_direction(
        _bars(spark, data_dir), date(2025, 4, 1), model_path
    )


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's GARCH parameters and next-day volatility."""
    return garch.fit_garch(_bars(spark, data_dir))


def earnings_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean abnormal returns for five trading days either side of earnings and dividends."""
    events = read_table(spark, data_dir, "company_events")
    return event_study.run_event_study(
        _load_daily_returns(spark, data_dir), events, ["earnings", "dividend"]
    )


def dividend_total_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily returns and growth with dividends reinvested, and trailing dividend yield."""
    latest_dividends = dividends.get_latest_dividends(
        read_table(spark, data_dir, "company_events")
    )
    return dividends.compute_total_returns(_bars(spark, data_dir), latest_dividends)


def _bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.clean_bars(read_table(spark, data_dir, "daily_bars"))


def _load_daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.compute_daily_returns(_bars(spark, data_dir))
