"""Per-symbol trend and risk indicators over `clean_bars` output. Prices are not split-adjusted."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    row_number,
    stddev_samp,
    when,
)

from tapewright.operators.series import rebatch_by_length, pack_series, to_padded_matrix
from tapewright.plans.daily.history import BAR_KEYS, symbol_date_window, with_returns

TRADING_DAYS_PER_YEAR = 252

_CLOSES_PER_BATCH = 250_000


def with_trailing_sums(bars: DataFrame, window_sizes: Sequence[int]) -> DataFrame:
    """Add `sum_N`, the rolling sum of closes in ticks, per window size N; null until the Nth bar.

    Each is the difference of two cumulative sums, so it is exact and its cost is independent of N.
    """
    window = symbol_date_window()
    with_totals = with_returns(bars).withColumns(
        {"bar_number": row_number().over(window), "total": F.sum("ticks").over(window)}
    )
    return with_totals.withColumns(
        {
            f"sum_{size}": when(
                col("bar_number") >= size,
                col("total") - lag("total", size, 0).over(window),
            )
            for size in window_sizes
        }
    )


def compute_trend_levels(
    bars: DataFrame, sma_windows: Sequence[int] = (20, 50, 200), level_bars: int = 20
) -> DataFrame:
    """Compute moving averages and flag breakouts from the range of the prior `level_bars` bars."""
    lookback_window = symbol_date_window().rowsBetween(-level_bars, -1)
    has_levels = col("bar_number") > level_bars
    support = F.min(coalesce("low", "close")).over(lookback_window)
    resistance = F.max(coalesce("high", "close")).over(lookback_window)
    return (
        with_trailing_sums(bars, sma_windows)
        .select(
            *BAR_KEYS,
            "close",
            *(
                expr(f"sum_{size} / {size * 10_000} AS sma_{size}")
                for size in sma_windows
            ),
            when(has_levels, support).alias("support"),
            when(has_levels, resistance).alias("resistance"),
        )
        .selectExpr(
            "*",
            """CASE WHEN close > resistance THEN 'up'
                    WHEN close < support THEN 'down'
                    WHEN support IS NOT NULL THEN 'none' END AS breakout""",
        )
    )


def compute_returns_and_volatility(bars: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute simple and log returns, and annualised volatility over `window_size` log returns."""
    window = symbol_date_window()
    rolling_stddev = stddev_samp("log_return").over(
        window.rowsBetween(1 - window_size, 0)
    )
    volatility = when(
        row_number().over(window) > window_size,
        rolling_stddev * math.sqrt(TRADING_DAYS_PER_YEAR),
    )
    return (
        with_returns(bars)
        .selectExpr(*BAR_KEYS, "simple_return", "ln(growth) AS log_return")
        .withColumn(f"volatility_{window_size}", volatility)
    )


def compute_max_drawdown(bars: DataFrame) -> DataFrame:
    """Compute each symbol's maximum drawdown, with its peak, trough and recovery dates.

    Every close at or above the running peak starts a new drawdown period, so a period's recovery
    date is the start date of the next one.
    """
    window = symbol_date_window()
    next_peak_date = lead("peak_date").over(
        Window.partitionBy("symbol").orderBy("peak_date")
    )
    return (
        with_returns(bars)
        .withColumn("peak", F.max("ticks").over(window))
        .withColumn("peak_date", expr("max(if(ticks = peak, date, NULL))").over(window))
        .withColumn("drawdown", expr("ticks / peak - 1"))
        .groupBy("symbol", "peak_date")
        .agg(
            expr("min(struct(drawdown, date)) AS trough"),
            expr("max_by(drawdown, date) AS last_drawdown"),
        )
        .withColumn("recovery_date", next_peak_date)
        .groupBy("symbol")
        .agg(
            expr(
                "min(struct(trough.drawdown, trough.date, peak_date, recovery_date)) AS worst"
            ),
            expr("max_by(last_drawdown, peak_date) AS current_drawdown"),
        )
        .withColumn("fall", expr("if(worst.drawdown < 0, worst, NULL)"))
        .selectExpr(
            "symbol",
            "worst.drawdown AS max_drawdown",
            "fall.peak_date",
            "fall.date AS trough_date",
            "fall.recovery_date",
            "current_drawdown",
        )
    )


def compute_macd(
    bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the fast and slow EMAs of the close, the MACD line and its signal line.

    An EMA is recursive, which a window function cannot express, so NumPy iterates over the dates,
    vectorised across a batch of symbols.
    """
    columns = [f"ema_{fast}", f"ema_{slow}", "macd", "signal"]

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_length(batches, _CLOSES_PER_BATCH):
            closes, mask = to_padded_matrix(batch["values"])
            fast_ema = _compute_ema(closes, fast)
            slow_ema = _compute_ema(closes, slow)
            lines = (
                fast_ema,
                slow_ema,
                fast_ema - slow_ema,
                _compute_ema(fast_ema - slow_ema, signal),
            )
            symbols = batch["name"].take(mask.nonzero()[0])
            dates = batch["days"].flatten().cast(pa.date32())
            yield pa.record_batch(
                [symbols, dates, *(line[mask] for line in lines)],
                names=[*BAR_KEYS, *columns],
            )

    schema = "symbol string, date date, " + ", ".join(
        f"{name} double" for name in columns
    )
    return pack_series(bars, *BAR_KEYS, "close").mapInArrow(process_batches, schema)


def _compute_ema(series: np.ndarray, span: int) -> np.ndarray:
    """Compute the exponential moving average of each row, seeded with the row's first value."""
    ema = series.T.copy()
    for step in range(1, len(ema)):
        ema[step] = ema[step - 1] + 2 / (span + 1) * (ema[step] - ema[step - 1])
    return ema.T
