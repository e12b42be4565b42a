"""Detect and adjust for stock splits in the unadjusted price history."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, product, when

from tapewright.plans.daily.history import BAR_KEYS, with_returns

# Common split ratios, in new shares per old share. Reverse splits use their reciprocals.
SPLIT_RATIOS = (2, 3, 4, 5, 10)


def adjust_for_splits(
    bars: DataFrame, ratios: Sequence[int] = SPLIT_RATIOS, tolerance: float = 0.1
) -> DataFrame:
    """Back-adjust each clean bar's close and volume to the share basis of the symbol's last bar.

    A bar gets a `split_ratio` if undoing that split puts its close within `tolerance` of the
    previous close. Prices alone cannot distinguish a split from a crash of the same size, so the
    ratios need confirmation. An undetected split counts as a loss in every return and backtest.
    """
    candidates = [*map(float, ratios), *(1 / ratio for ratio in ratios)]
    split_ratio = coalesce(
        *(
            when(F.abs(col("growth") * ratio - 1) <= tolerance, ratio)
            for ratio in candidates
        )
    )
    forward_window = (
        Window.partitionBy("symbol")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_returns(bars)
        .withColumn("split_ratio", split_ratio)
        .withColumn(
            "factor", coalesce(product("split_ratio").over(forward_window), lit(1.0))
        )
        .selectExpr(
            *BAR_KEYS,
            "close",
            "split_ratio",
            "double(close) / factor AS adjusted_close",
            "volume * factor AS adjusted_volume",
        )
    )
