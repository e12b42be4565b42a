"""Day-trading patterns and backtests on the output of `clean_bars`. Days are independent."""

from datetime import date, time
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    avg,
    col,
    collect_list,
    expr,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tapewright.functions.numbers import price_ticks
from tapewright.functions.times import (
    MARKET_OPEN,
    time_of_day_literal,
    format_hour_minute,
    time_of_day,
)
from tapewright.plans.intraday.stored import is_on_session_grid

_ROUND_TRIP_SCHEMA = """struct<entry_time: timestamp_ntz, entry_ticks: bigint, exit_time: timestamp_ntz,
                  exit_ticks: bigint, stopped: boolean>"""
_POSITION_SCHEMA = f"""struct<entry_time: timestamp_ntz, entry_ticks: bigint, peak: bigint,
                       high_before: bigint, trips: array<{_ROUND_TRIP_SCHEMA}>>"""


def find_opening_range_breakouts(
    bars: DataFrame, range_end: time = time(10, 0)
) -> DataFrame:
    """Find each day's opening range up to `range_end` and the first subsequent close outside it."""
    bar_time = time_of_day(col("datetime"))
    is_after_range = bar_time >= time_of_day_literal(range_end)
    is_opening_bar = (bar_time >= time_of_day_literal(MARKET_OPEN)) & ~is_after_range
    day_window = Window.partitionBy("ticker", "date")
    is_breakout = expr("close > range_high OR close < range_low")
    return (
        bars.withColumns(
            {
                "range_high": F.max(when(is_opening_bar, col("high"))).over(day_window),
                "range_low": F.min(when(is_opening_bar, col("low"))).over(day_window),
            }
        )
        .where("range_high IS NOT NULL")
        .withColumn("broke_at", when(is_after_range & is_breakout, col("datetime")))
        .groupBy("ticker", "date", "range_high", "range_low")
        .agg(
            expr("min(broke_at) AS breakout_time"),
            expr("min_by(close, broke_at) AS breakout_close"),
            expr("max_by(close, datetime) AS day_close"),
        )
        .selectExpr(
            "ticker",
            "date",
            "range_high",
            "range_low",
            """CASE WHEN breakout_close IS NULL THEN 'none'
                    WHEN breakout_close > range_high THEN 'up'
                    ELSE 'down' END AS direction""",
            "breakout_time",
            "breakout_close",
            "day_close",
        )
    )


def backtest_trailing_stop(
    bars: DataFrame, stop_ratio: Decimal = Decimal("0.99")
) -> DataFrame:
    """Return the round trips of a trailing-stop breakout strategy, ignoring transaction costs.

    Enters on a close above the previous bar's high. Exits on a close at or below `stop_ratio` times
    the peak close since entry, or on the day's last bar, so every day ends flat. Entries depend on
    earlier trades, so each day's sorted bars are processed sequentially with `F.aggregate`.
    """
    stop_numerator, stop_denominator = stop_ratio.as_integer_ratio()

    def build_state(*fields: Column | None) -> Column:
        return struct(*map(lit, fields)).cast(_POSITION_SCHEMA)

    def update_state(state: Column, bar: Column) -> Column:
        close = bar["close"]
        high = bar["high"]
        trades = state["trips"]
        entry = (state["entry_time"], state["entry_ticks"])
        is_flat = state["entry_time"].isNull()
        is_last_bar = bar["datetime"] == col("last_start")
        peak = greatest(state["peak"], close)
        stop_hit = close * stop_denominator <= peak * stop_numerator
        trade = struct(*entry, bar["datetime"], close, stop_hit).cast(
            _ROUND_TRIP_SCHEMA
        )
        should_enter = is_flat & (close > state["high_before"]) & ~is_last_bar
        return (
            when(should_enter, build_state(bar["datetime"], close, close, high, trades))
            .when(is_flat, build_state(None, None, None, high, trades))
            .when(
                stop_hit | is_last_bar,
                build_state(None, None, None, high, array_append(trades, trade)),
            )
            .otherwise(build_state(*entry, peak, high, trades))
        )

    tick_columns = (price_ticks(col(name)).alias(name) for name in ("close", "high"))
    final_state = aggregate(
        "bars", build_state(None, None, None, None, array()), update_state
    )
    return (
        bars.groupBy("ticker", "date")
        .agg(
            sort_array(collect_list(struct("datetime", *tick_columns))).alias("bars"),
            F.max("datetime").alias("last_start"),
        )
        .select("ticker", inline(final_state["trips"]))
        .selectExpr(
            "ticker",
            "entry_time",
            "exit_time",
            "CAST(entry_ticks * 0.0001 AS decimal(10,4)) AS entry_price",
            "CAST(exit_ticks * 0.0001 AS decimal(10,4)) AS exit_price",
            "CAST((exit_ticks - entry_ticks) * 0.0001 AS decimal(11,4)) AS pnl",
            "if(stopped, 'stop', 'day_end') AS exit_reason",
        )
    )


def find_best_holding_times(bars: DataFrame, cut_off: date) -> DataFrame:
    """Find each ticker's highest-return intraday holding interval on dates before `cut_off`.

    Returns are sums of mean log returns per 15-minute slot. `test_return` is the same interval's
    out-of-sample return from `cut_off` onwards. The best entry for a given exit is the preceding
    minimum of the cumulative return, which avoids comparing all pairs of bars.
    """
    is_training = col("date") < cut_off
    log_return = expr("ln(double(close) / double(open))")

    def scaled_mean_return(date_filter: Column) -> Column:
        """Scale the mean log return by 1e9 and round, so sums are exact and equal returns tie."""
        return F.round(avg(when(date_filter, log_return)) * 1e9)

    slot_window = Window.partitionBy("ticker").orderBy("slot")
    prior_slots_window = slot_window.rowsBetween(Window.unboundedPreceding, -1)
    splits = ("train", "test")
    return_sums = {split: expr(f"sum(coalesce({split}, 0))") for split in splits}
    best_interval = """min(struct(entry.train_before - train_after AS loss, slot, entry.slot AS entry_slot,
                        test_after - entry.test_before AS test_gain)) AS best"""
    return (
        bars.where(is_on_session_grid(col("datetime")))
        .groupBy("ticker", format_hour_minute(col("datetime")).alias("slot"))
        .agg(
            scaled_mean_return(is_training).alias("train"),
            scaled_mean_return(~is_training).alias("test"),
        )
        .withColumns(
            {f"{split}_after": return_sums[split].over(slot_window) for split in splits}
        )
        .withColumns(
            {
                f"{split}_before": zeroifnull(
                    return_sums[split].over(prior_slots_window)
                )
                for split in splits
            }
        )
        .withColumn(
            "entry",
            F.min(struct("train_before", "slot", "test_before")).over(slot_window),
        )
        .groupBy("ticker")
        .agg(
            expr(best_interval),
            *(expr(f"count({split}) > 0 AS has_{split}") for split in splits),
        )
        .where("has_train")
        .selectExpr(
            "ticker",
            "best.entry_slot AS entry_bar",
            "best.slot AS exit_bar",
            "-best.loss / 1e9 AS train_return",
            "if(has_test, best.test_gain / 1e9, NULL) AS test_return",
        )
    )
