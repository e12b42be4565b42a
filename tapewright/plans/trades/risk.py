"""Historical Value-at-Risk (VaR).

Given n PnL totals in ascending order, the VaR at confidence c is the total at 0-based index
floor((1 - c) * n). It keeps its sign and is never interpolated, so it is always an observed
value.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    grouping,
    inline,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    struct,
    when,
)

from tapewright.operators.latest import top_rows
from tapewright.operators.quantiles import exact_quantiles, restore_amounts
from tapewright.plans.trades.pnl import TOTAL_PNL_SQL, compute_daily_book_pnl
from tapewright.scratch import materialise


class VarMetric(NamedTuple):
    """A VaR metric computed over PnL totals grouped by the column `key`."""

    label: str
    key: str
    confidence: float


# Metrics reported in the gold table.
HEADLINE_METRICS = (
    VarMetric("VaR 95% per trade", "trade_id", 0.95),
    VarMetric("VaR 97.5% per trade", "trade_id", 0.975),
    VarMetric("VaR 95% across all trades", "business_date", 0.95),
    VarMetric("VaR 99% per book", "portfolio_id", 0.99),
)


def headline_var(
    trades: DataFrame, metrics: Sequence[VarMetric] = HEADLINE_METRICS
) -> DataFrame:
    """Compute exact VaR as one (var_type, value) row per metric. Values are null for empty input.

    PnL is aggregated by all keys in one pass, then a few counting passes find the quantiles.
    """
    keys = list(dict.fromkeys(metric.key for metric in metrics))
    grouping_key = coalesce(*(when(grouping(key) == 0, key) for key in keys))
    totals = (
        trades.groupingSets([[key] for key in keys], *keys)
        .agg(grouping_key.alias("key"), expr(TOTAL_PNL_SQL))
        .select("key", "total_pnl")
    )
    quantile_specs = [
        (col("key") == metric.key, 1 - metric.confidence) for metric in metrics
    ]
    metric_structs = (
        struct(
            lit(metric.label).alias("var_type"),
            lit(value).cast("double").alias("value"),
        )
        for metric, value in zip(
            metrics, exact_quantiles(materialise(totals), "total_pnl", quantile_specs)
        )
    )
    return trades.sparkSession.range(1, numPartitions=1).select(
        inline(array(*metric_structs))
    )


def compute_approximate_var(
    trades: DataFrame,
    confidences: Sequence[float] = (0.9, 0.95, 0.975, 0.99),
    rank_error: float = 0.0005,
) -> DataFrame:
    """Estimate per-trade VaR to within `rank_error` * n ranks, using a sketch to avoid a sort."""
    totals = trades.groupBy("trade_id").agg(expr(TOTAL_PNL_SQL))
    tail_probabilities = [1 - confidence for confidence in confidences]
    approx_quantiles = percentile_approx(
        expr("double(total_pnl)"), tail_probabilities, round(1 / rank_error)
    )
    estimates = (
        totals.agg(expr("count(*) AS trade_count"), approx_quantiles.alias("estimates"))
        .select("*", posexplode(lit(list(confidences))).alias("place", "confidence"))
        .selectExpr(
            "CAST(confidence AS decimal(4,3)) AS confidence",
            "trade_count",
            "estimates[place] AS var_estimate",
        )
    )
    return restore_amounts(estimates, "var_estimate", totals, "total_pnl")


def compute_portfolio_var(
    trades: DataFrame, percents: Sequence[int] = (95, 99)
) -> DataFrame:
    """Compute one-day VaR and expected shortfall (mean tail PnL, VaR day included) per portfolio."""
    rank_window = Window.partitionBy("portfolio_id").orderBy("day_pnl")
    portfolio_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked_pnl = _compute_dated_book_pnl(trades).withColumns(
        {
            "position": row_number().over(rank_window) - 1,
            "n": count("*").over(portfolio_window),
        }
    )
    tails = {
        percent: expr(f"if(position <= n * {100 - percent} div 100, day_pnl, NULL)")
        for percent in percents
    }
    return ranked_pnl.groupBy("portfolio_id").agg(
        expr("count(*) AS day_count"),
        expr("sum(day_pnl) AS total_pnl"),
        *(
            F.max(tail_pnl).alias(f"var_{percent}")
            for percent, tail_pnl in tails.items()
        ),
        *(
            _expected_shortfall(tail_pnl).alias(f"shortfall_{percent}")
            for percent, tail_pnl in tails.items()
        ),
    )


def backtest_rolling_var(
    trades: DataFrame, history: int = 100, percent: int = 95
) -> DataFrame:
    """Backtest each portfolio's daily PnL against the VaR of its previous `history` business dates.

    A well-calibrated model is breached on about (100 - percent)% of days.
    """
    portfolio_window = Window.partitionBy("portfolio_id")
    cumulative_window = portfolio_window.orderBy("business_date")
    # Sort each lookback period as integer ranks, which is many times faster than sorting decimals.
    lookback_ranks_sql = f"sort_array(slice(ranks, earlier - {history} + 1, {history}))"
    var_index = history * (100 - percent) // 100
    var_sql = (
        f"if(earlier >= {history}, ascending[{lookback_ranks_sql}[{var_index}]], NULL)"
    )
    var_column = f"var_{percent}"
    return (
        _compute_dated_book_pnl(trades)
        .withColumn("rank", row_number().over(portfolio_window.orderBy("day_pnl")) - 1)
        .groupBy("portfolio_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(business_date, day_pnl, rank))) AS days"
            )
        )
        .selectExpr("*", "days.rank AS ranks", "sort_array(days.day_pnl) AS ascending")
        .selectExpr("*", "posexplode(days) AS (earlier, day)")
        .selectExpr(
            "portfolio_id", "day.business_date", "day.day_pnl", f"{var_sql} AS var"
        )
        .withColumns(
            {
                "cumulative_pnl": F.sum("day_pnl").over(cumulative_window),
                var_column: col("var"),
            }
        )
        .drop("var")
        .withColumn("breach", col("day_pnl") < col(var_column))
        .withColumn("breaches_so_far", count_if("breach").over(cumulative_window))
    )


def compute_tail_contributions(trades: DataFrame, percent: int = 95) -> DataFrame:
    """Attribute firm-wide tail losses to portfolios.

    The tail consists of the worst dates, up to and including the one that sets the firm-wide VaR.
    `var_day_pnl` sums to that VaR, and `shortfall_part` sums to the firm-wide expected shortfall.
    """
    portfolio_daily_pnl = materialise(
        compute_daily_book_pnl(trades)
        .where("business_date IS NOT NULL")
        .selectExpr("portfolio_id", "business_date", "total_pnl AS pnl")
    )
    firm_daily_pnl = portfolio_daily_pnl.groupBy("business_date").agg(
        expr(TOTAL_PNL_SQL)
    )
    tail_size = firm_daily_pnl.count() * (100 - percent) // 100 + 1
    tail_dates = top_rows(
        firm_daily_pnl, ["total_pnl", "business_date"], tail_size, "place"
    )
    # The tail is safe to broadcast: its size depends on the number of dates, not on trade volume.
    return (
        portfolio_daily_pnl.join(broadcast(tail_dates), "business_date", "left")
        .groupBy("portfolio_id")
        .agg(
            expr("sum(if(place IS NOT NULL, pnl, 0)) AS tail_pnl"),
            expr(f"sum(if(place = {tail_size}, pnl, 0)) AS var_day_pnl"),
        )
        .withColumn("shortfall_part", expr(f"double(tail_pnl) / {tail_size}"))
    )


def _expected_shortfall(tail_pnl: Column) -> Column:
    """Return the mean tail PnL, capped at the tail maximum to guard against rounding error."""
    return least(
        F.sum(tail_pnl).cast("double") / count(tail_pnl), F.max(tail_pnl).cast("double")
    )


def _compute_dated_book_pnl(trades: DataFrame) -> DataFrame:
    """Sum PnL per non-null portfolio and date, limiting portfolio windows to one row per date."""
    valid_trades = trades.where(
        "portfolio_id IS NOT NULL AND business_date IS NOT NULL"
    )
    return compute_daily_book_pnl(valid_trades).selectExpr(
        "portfolio_id", "business_date", "total_pnl AS day_pnl"
    )
