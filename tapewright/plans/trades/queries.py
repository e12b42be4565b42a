"""Predefined queries over `trade_rows`."""

from pyspark.sql import DataFrame, SparkSession

from tapewright.plans import QUERY_RUN_TIME
from tapewright.plans.trades import cleaning, medallion, pnl, risk
from tapewright.sources.tables import read_raw_table
from tapewright.sources.warehouse import Warehouse


def trades_silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the bronze and silver tables in a temporary warehouse and return the silver table."""
    warehouse = Warehouse.temporary(spark, "trades")
    warehouse.replace(medallion.BRONZE_TABLE, _load_bronze(spark, data_dir))
    medallion.build_silver(warehouse, QUERY_RUN_TIME)
    return warehouse.read(medallion.SILVER_TABLE)


def trades_date_format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and ambiguous dates per date format."""
    return cleaning.build_date_format_report(_load_bronze(spark, data_dir))


def trades_daily_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute firm-wide PnL and its running total per business date."""
    return pnl.compute_daily_pnl(_load_clean_trades(spark, data_dir))


def trades_worst_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 trades with the lowest total PnL."""
    return pnl.find_worst_losses(_load_clean_trades(spark, data_dir))


def var_per_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-day VaR and expected shortfall per portfolio at 95% and 99% confidence."""
    return risk.compute_portfolio_var(_load_clean_trades(spark, data_dir))


def var_rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each portfolio's daily PnL against the VaR of its previous 100 business dates."""
    return risk.backtest_rolling_var(_load_clean_trades(spark, data_dir))


def var_tail_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each portfolio's contribution to firm-wide tail losses."""
    return risk.compute_tail_contributions(_load_clean_trades(spark, data_dir))


def var_approximate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-trade VaR at four confidence levels without sorting."""
    return risk.compute_approximate_var(_load_bronze(spark, data_dir))


def _load_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.to_bronze(read_raw_table(spark, data_dir, "trade_rows"))


def _load_clean_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_trades(read_raw_table(spark, data_dir, "trade_rows"))
