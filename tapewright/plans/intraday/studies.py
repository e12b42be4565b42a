"""Intraday price and volume analytics. Unless noted, `bars` is the output of `clean_bars`."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    expr,
    lag,
    lead,
    lit,
    to_date,
    try_divide,
    when,
)

from tapewright.functions.times import (
    MARKET_CLOSE,
    MARKET_OPEN,
    time_of_day_literal,
    format_hour_minute,
    period_start,
    time_of_day,
)
from tapewright.operators.ohlcv import roll_up

_SIGNED_VOLUME = "coalesce(bigint(sign(close - before)) * volume, 0)"


def resample(bars: DataFrame, minutes: int, start: str = "period_start") -> DataFrame:
    """Resample bars to midnight-aligned periods of `minutes`; `start` names the time column."""
    period = period_start(col("datetime"), minutes).alias(start)
    return roll_up(bars, ["ticker", period], "datetime")


def compute_running_vwap_twap(bars: DataFrame) -> DataFrame:
    """Compute the running VWAP and TWAP of the typical price per ticker and day."""
    day_window = Window.partitionBy("ticker", "date").orderBy("datetime")
    typical_price = expr("double(high + low + close) / 3")
    running_volume = F.sum("volume").over(day_window)
    return bars.select(
        "ticker",
        "datetime",
        running_volume.alias("day_volume"),
        try_divide(
            F.sum(typical_price * col("volume")).over(day_window), running_volume
        ).alias("vwap"),
        avg(typical_price).over(day_window).alias("twap"),
    )


def compute_volume_profile(
    bars: DataFrame, level_size: Decimal = Decimal("0.25"), value_area_percent: int = 70
) -> DataFrame:
    """Aggregate each ticker's volume by price level, bucketing on the close.

    The value area is the smallest set of top-volume levels covering `value_area_percent` of volume.
    """
    price_level = expr(
        f"CAST(close - close % {level_size} AS decimal(10,4)) AS price_level"
    )
    volume_desc_window = Window.partitionBy("ticker").orderBy(
        desc("volume"), "price_level"
    )
    all_levels_window = volume_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        bars.groupBy("ticker", price_level)
        .agg(expr("sum(volume) AS volume"))
        .where("volume > 0")
        .withColumns(
            {
                "total": F.sum("volume").over(all_levels_window),
                "ahead": F.sum("volume").over(volume_desc_window) - col("volume"),
            }
        )
        .selectExpr(
            "ticker",
            "price_level",
            "volume",
            "volume / total AS volume_share",
            "ahead = 0 AS is_peak",
            f"ahead * 100BD < total * {value_area_percent}BD AS in_value_area",
        )
    )


def compute_time_of_day_profile(bars: DataFrame) -> DataFrame:
    """Compute volatility, range and volume per ticker and time of day, across all dates."""
    return bars.groupBy(
        "ticker", format_hour_minute(col("datetime")).alias("time_of_day")
    ).agg(
        expr("count(*) AS bar_count"),
        expr("stddev_samp(ln(double(close) / double(open))) AS volatility"),
        expr("avg(double(high - low) / double(open)) AS mean_range"),
        expr("avg(volume) AS mean_volume"),
    )


def summarise_sessions(bars: DataFrame) -> DataFrame:
    """Roll up bars, including extended hours, into pre-market, regular and post-market bars."""
    bar_time = time_of_day(col("datetime"))
    session = (
        when(bar_time < time_of_day_literal(MARKET_OPEN), "pre")
        .when(bar_time <= time_of_day_literal(MARKET_CLOSE), "regular")
        .otherwise("post")
    )
    group_keys = ["ticker", to_date("datetime").alias("date"), session.alias("session")]
    day_volume = F.sum("volume").over(Window.partitionBy("ticker", "date"))
    return roll_up(bars, group_keys, "datetime").withColumn(
        "volume_share", try_divide("volume", day_volume)
    )


def compute_volume_indicators(
    bars: DataFrame, skewed_tickers: Sequence[str] | None = None
) -> DataFrame:
    """Compute the accumulation/distribution line and on-balance volume over each ticker's history.

    `skewed_tickers` are partitioned by day, at the cost of a second pass and a join. If it is None,
    all tickers are treated as skewed. This only affects performance, not the result.
    """
    money_flow = "if(high > low, volume * double(2 * close - high - low) / double(high - low), 0)"
    flows = bars.where("ticker IS NOT NULL AND date IS NOT NULL").selectExpr(
        "ticker", "date", "datetime", "close", "volume", f"{money_flow} AS money_flow"
    )
    if skewed_tickers is None:
        return _compute_indicators_by_day(flows)
    is_skewed = col("ticker").isin(*skewed_tickers)
    skewed_indicators = _compute_indicators_by_day(flows.where(is_skewed))
    return _compute_indicators_by_ticker(flows.where(~is_skewed)).unionByName(
        skewed_indicators
    )


def _compute_indicators_by_ticker(flows: DataFrame) -> DataFrame:
    """Compute each ticker's indicators in a single task; all windows share one shuffle and sort.

    The A/D line sums each day first so that rounding exactly matches `_compute_indicators_by_day`.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date", "datetime")
    day_window = Window.partitionBy("ticker", "date").orderBy("datetime")
    prior_bars_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    is_end_of_day = lead("date").over(ticker_window) > col("date")
    prior_days_flow = F.sum(when(col("ends_day"), col("day_flow"))).over(
        prior_bars_window
    )
    return (
        flows.withColumns(
            {"before": lag("close").over(ticker_window), "ends_day": is_end_of_day}
        )
        .withColumn("day_flow", F.sum("money_flow").over(day_window))
        .select(
            "ticker",
            "datetime",
            "money_flow",
            (coalesce(prior_days_flow, lit(0)) + col("day_flow")).alias("ad_line"),
            F.sum(expr(_SIGNED_VOLUME)).over(ticker_window).alias("on_balance_volume"),
        )
    )


def _compute_indicators_by_day(flows: DataFrame) -> DataFrame:
    """Compute running sums within each day, then add opening offsets from daily aggregates.

    This avoids shuffling all of a ticker's bars to a single task.
    """
    day_window = Window.partitionBy("ticker", "date").orderBy("datetime")
    intraday_sums = (
        flows.withColumn("before", lag("close").over(day_window))
        .withColumn("signed_volume", expr(_SIGNED_VOLUME))
        .withColumns(
            {
                "day_flow": F.sum("money_flow").over(day_window),
                "day_balance": F.sum("signed_volume").over(day_window),
            }
        )
    )
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    prior_days_window = ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    daily_offsets = (
        intraday_sums.groupBy("ticker", "date")
        .agg(
            expr("sum(money_flow) AS flow"),
            expr("sum(signed_volume) AS balance"),
            expr("min_by(close, datetime) AS first_close"),
            expr("min_by(volume, datetime) AS first_volume"),
            expr("max_by(close, datetime) AS last_close"),
        )
        .withColumn("gap", col("first_close") - lag("last_close").over(ticker_window))
        .withColumn("overnight", expr("coalesce(bigint(sign(gap)) * first_volume, 0)"))
        .select(
            "ticker",
            "date",
            F.sum("flow").over(prior_days_window).alias("carried_flow"),
            (
                expr("sum(overnight + balance)").over(ticker_window) - col("balance")
            ).alias("opening"),
        )
    )
    return intraday_sums.join(daily_offsets, ["ticker", "date"]).selectExpr(
        "ticker",
        "datetime",
        "money_flow",
        "coalesce(carried_flow, 0) + day_flow AS ad_line",
        "opening + day_balance AS on_balance_volume",
    )
