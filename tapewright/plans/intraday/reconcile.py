"""Reconciliation of one provider's 15-minute bars against the other provider's daily bars."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, when

from tapewright.functions.symbols import qualify_symbol
from tapewright.functions.times import (
    MARKET_CLOSE,
    MARKET_OPEN,
    time_of_day_literal,
    time_of_day,
)
from tapewright.plans.intraday.stored import BAR_MINUTES

STATUSES = ("no_daily", "cut_short", "differs", "agrees")


def reconcile_days(
    bars: DataFrame, daily_bars: DataFrame, tolerance: Decimal = Decimal("0.001")
) -> DataFrame:
    """Compare each ticker's regular session in cleaned `bars` with that date's current daily bar.

    `status` is the first match in `STATUSES`: no positive daily close, intraday bars end before the
    market close, closes differ by more than `tolerance` relative to the daily close, or they agree.
    """
    bar_time = time_of_day(col("datetime"))
    sessions = (
        bars.where(
            (bar_time >= time_of_day_literal(MARKET_OPEN))
            & (bar_time < time_of_day_literal(MARKET_CLOSE))
        )
        .groupBy("ticker", "date")
        .agg(
            expr("max_by(close, datetime) AS intraday_close"),
            expr("sum(volume) AS intraday_volume"),
            expr(f"max(datetime) + INTERVAL {BAR_MINUTES} MINUTES AS last_end"),
        )
        .withColumn("symbol", qualify_symbol(col("ticker"), lit(None).cast("string")))
    )
    daily = daily_bars.withColumnsRenamed(
        {"close": "daily_close", "volume": "daily_volume"}
    )
    close_diff = F.abs(col("intraday_close") - col("daily_close"))
    status = (
        when(expr("daily_close IS NULL OR daily_close <= 0"), "no_daily")
        .when(
            time_of_day(col("last_end")) < time_of_day_literal(MARKET_CLOSE),
            "cut_short",
        )
        .when(close_diff > col("daily_close") * lit(tolerance), "differs")
        .otherwise("agrees")
    )
    return sessions.join(daily, ["symbol", "date"], "left").select(
        "ticker",
        "date",
        "symbol",
        "intraday_close",
        "daily_close",
        "intraday_volume",
        "daily_volume",
        expr(
            "if(daily_volume > 0, intraday_volume / daily_volume, NULL) AS volume_ratio"
        ),
        status.alias("status"),
    )
