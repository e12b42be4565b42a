"""Multi-symbol portfolio analytics over `clean_bars` output."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lag, max_by, trunc

from tapewright.functions.numbers import price_ticks
from tapewright.functions.symbols import exchange_of
from tapewright.operators.latest import latest_per_key
from tapewright.operators.ranking import with_group_row_index
from tapewright.plans.daily.history import symbol_date_window


def compute_buy_and_hold_nav(bars: DataFrame, notional: int = 1_000) -> DataFrame:
    """Compute daily NAV per exchange, investing `notional` in every symbol at its first close.

    Each bar contributes only the change in its holding's value. This implicitly forward-fills the
    price of a symbol with a missing bar and avoids a cross join of symbols and dates. The changes
    are decimals, so they cancel exactly.
    """
    symbol_window = symbol_date_window()
    ticks = price_ticks(col("close"))
    exchange_window = Window.partitionBy("exchange").orderBy("date")
    value = ticks / first(ticks).over(symbol_window) * notional
    return (
        bars.withColumn("value", value.cast("decimal(37,16)"))
        .withColumn("value_before", lag("value").over(symbol_window))
        .groupBy(exchange_of(col("symbol")).alias("exchange"), "date")
        .agg(
            expr("count(*) AS priced"),
            expr("count_if(value_before IS NULL) AS bought"),
            expr("sum(value - coalesce(value_before, 0)) AS change"),
        )
        .withColumn("holdings", F.sum("bought").over(exchange_window))
        .withColumn("nav", F.sum("change").over(exchange_window))
        .selectExpr(
            "exchange",
            "date",
            "holdings",
            "holdings - priced AS stale_holdings",
            "double(nav) AS nav",
            f"double(change) - bought * {notional} AS daily_pnl",
        )
    )


def mark_to_market(
    bars: DataFrame, quotes: DataFrame, notional: int = 1_000
) -> DataFrame:
    """Value each `compute_buy_and_hold_nav` holding at its latest quote between daily loads.

    `quotes` is the output of `parse_delayed_quotes`. If a symbol has no quote on or after the date
    of its last bar, `quoted_at` is null and `mark` falls back to the last close.
    """
    holdings = bars.groupBy("symbol").agg(
        expr(f"{notional} / double(min_by(close, date)) AS shares"),
        expr("double(max_by(close, date)) AS last_close"),
        expr("max(date) AS last_date"),
    )
    order_columns = ["timestamp", "response_id", "position"]
    valid_quotes = quotes.where("close > 0 AND datetime IS NOT NULL").selectExpr(
        "code", "close AS quoted", "datetime AS quoted_at", *order_columns
    )
    join_condition = expr("code = symbol AND date(quoted_at) >= last_date")
    return (
        holdings.join(
            latest_per_key(valid_quotes, ["code"], order_columns),
            join_condition,
            "left",
        )
        .selectExpr(
            "symbol",
            "shares",
            "last_close",
            "coalesce(quoted, last_close) AS mark",
            "quoted_at",
        )
        .withColumn("value", expr("shares * mark"))
        .withColumn("pnl_since_close", expr("shares * (mark - last_close)"))
    )


def compute_momentum_quintiles(bars: DataFrame, formation_months: int = 3) -> DataFrame:
    """Compute each month's mean return per momentum quintile, from lowest (1) to highest (5).

    Momentum is the return over the `formation_months` ending with the previous month.
    """
    month_window = Window.partitionBy("symbol").orderBy("month_number")

    def lag_close(months: int) -> Column:
        return F.max("close").over(month_window.rangeBetween(-months, -months))

    candidates = (
        bars.groupBy("symbol", trunc("date", "month").alias("month"))
        .agg(price_ticks(max_by("close", "date")).alias("close"))
        .withColumn("month_number", expr("year(month) * 12 + month(month)"))
        .withColumns({"formed": lag_close(1), "start": lag_close(1 + formation_months)})
        .where("formed IS NOT NULL AND start IS NOT NULL")
        .selectExpr(
            "month", "symbol", "formed / start AS past", "close / formed - 1 AS outcome"
        )
    )
    return (
        with_group_row_index(
            candidates, ["month"], ["past", "symbol"], "position", "symbols"
        )
        .withColumn("quintile", expr("int(5 * position div symbols) + 1"))
        .groupBy("month", "quintile")
        .agg(
            expr("count(*) AS symbol_count"),
            expr("avg(past - 1) AS mean_momentum"),
            expr("avg(outcome) AS mean_return"),
        )
    )
