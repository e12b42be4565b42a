"""Long-only moving-average crossover backtests on `clean_bars` output, ignoring trading costs."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import exp, expr, inline, lag, ln, trunc

from tapewright.plans.daily.history import symbol_date_window
from tapewright.plans.daily.indicators import with_trailing_sums

CrossoverParams = tuple[int, int]

# Parameter grid of (fast, slow) moving-average lengths.
DEFAULT_GRID: tuple[CrossoverParams, ...] = tuple(product((5, 10, 20), (50, 100, 200)))


def run_crossover_sweep(
    bars: DataFrame, grid: Sequence[CrossoverParams] = DEFAULT_GRID
) -> DataFrame:
    """Compute the growth factor per symbol and parameter pair, with a buy-and-hold benchmark."""
    window = symbol_date_window()
    prev_positions = {
        f"was_{position_col}": lag(position_col, 1, False).over(window)
        for position_col in map(_position_column_name, grid)
    }
    results_sql = ", ".join(
        f"""struct({fast} AS fast, {slow} AS slow,
                   exp({_log_growth_sql((fast, slow))}) AS growth,
                   count_if({position_col}) AS steps_held,
                   count_if({position_col} AND NOT was_{position_col}) AS entries)"""
        for (fast, slow), position_col in zip(grid, map(_position_column_name, grid))
    )
    return (
        _with_positions(bars, grid)
        .withColumns(prev_positions)
        .groupBy("symbol")
        .agg(
            expr(f"array({results_sql}) AS results"),
            expr("max_by(ticks, date) / min_by(ticks, date) AS buy_hold_growth"),
        )
        .select("symbol", inline("results"), "buy_hold_growth")
    )


def run_walk_forward(
    bars: DataFrame,
    grid: Sequence[CrossoverParams] = DEFAULT_GRID,
    training_quarters: int = 4,
) -> DataFrame:
    """Select the best parameters on prior quarters and test them on each symbol and quarter.

    Training growth is rounded to eight decimals, and ties go to the shorter moving averages.
    """
    results_sql = ", ".join(
        f"struct({fast} AS fast, {slow} AS slow, {_log_growth_sql((fast, slow))} AS log_growth)"
        for fast, slow in grid
    )
    training_window = (
        Window.partitionBy("symbol", "fast", "slow")
        .orderBy(expr("year(quarter) * 4 + quarter(quarter)"))
        .rangeBetween(-training_quarters, -1)
    )
    best_params_sql = "min(struct(-round(train_growth, 8), fast, slow, train_growth, log_growth)) AS best"
    return (
        _with_positions(bars, grid)
        .groupBy("symbol", trunc("date", "quarter").alias("quarter"))
        .agg(expr(f"array({results_sql}) AS results"))
        .select("symbol", "quarter", inline("results"))
        .withColumn("train_growth", exp(F.sum("log_growth").over(training_window)))
        .where("train_growth IS NOT NULL")
        .groupBy("symbol", "quarter")
        .agg(expr(best_params_sql))
        .selectExpr(
            "symbol",
            "quarter",
            "best.fast",
            "best.slow",
            "best.train_growth",
            "exp(best.log_growth) AS test_growth",
        )
    )


def _with_positions(bars: DataFrame, grid: Sequence[CrossoverParams]) -> DataFrame:
    """Add a long-position flag per parameter pair for the period ending at each bar.

    The flag is true if the fast average was above the slow average on the previous bar. Each pair
    gets its own column, so the grid is only exploded into rows after aggregation.
    """
    lengths = sorted({length for setting in grid for length in setting})
    window = symbol_date_window()
    positions = {
        _position_column_name((fast, slow)): expr(
            f"lag((sum_{fast} * {slow} > sum_{slow} * {fast}) IS TRUE, 1, false)"
        ).over(window)
        for fast, slow in grid
    }
    return with_trailing_sums(bars, lengths).withColumns(
        {**positions, "log_step": ln("growth")}
    )


def _position_column_name(setting: CrossoverParams) -> str:
    return "held_{}_{}".format(*setting)


def _log_growth_sql(setting: CrossoverParams) -> str:
    return f"sum(if({_position_column_name(setting)}, log_step, 0))"
