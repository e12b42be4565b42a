"""Profit and loss (PnL) aggregations over cleaned trades. Sums are exact and ignore nulls."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, isnull, when

from tapewright.operators.latest import top_rows

TOTAL_PNL_SQL = "coalesce(sum(pnl), 0) AS total_pnl"


def compute_daily_pnl(trades: DataFrame) -> DataFrame:
    """Compute firm-wide daily and cumulative PnL. Null business dates are grouped into one row."""
    # The window runs over one row per date, so its size is independent of trade volume.
    cumulative_window = Window.partitionBy(isnull("business_date")).orderBy(
        "business_date"
    )
    return (
        trades.groupBy("business_date")
        .agg(
            expr("count(*) AS row_count"),
            expr("count(DISTINCT trade_id) AS trade_count"),
            expr(TOTAL_PNL_SQL),
        )
        .withColumn(
            "cumulative_pnl",
            when(
                isnotnull("business_date"), F.sum("total_pnl").over(cumulative_window)
            ),
        )
    )


def compute_daily_book_pnl(trades: DataFrame) -> DataFrame:
    """Compute PnL per portfolio and business date. Null keys form their own groups.

    Supports both batch and streaming DataFrames.
    """
    return trades.groupBy("portfolio_id", "business_date").agg(
        expr("count(*) AS row_count"),
        expr(TOTAL_PNL_SQL),
        expr("CAST(min(pnl) AS decimal(38,2)) AS worst_pnl"),
    )


def find_worst_losses(trades: DataFrame, count: int = 100) -> DataFrame:
    """Return the `count` trades with the lowest total PnL, ranked worst first."""
    trade_totals = (
        trades.where("trade_id IS NOT NULL")
        .groupBy("trade_id")
        .agg(
            expr(TOTAL_PNL_SQL),
            expr("count(*) AS row_count"),
            expr("count(DISTINCT portfolio_id) AS portfolio_count"),
            expr("max(business_date) AS last_date"),
        )
    )
    return top_rows(trade_totals, ["total_pnl", "trade_id"], count, "loss_rank")
