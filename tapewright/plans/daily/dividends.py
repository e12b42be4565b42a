"""Total returns, including dividends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, first, lag, lit, log1p, unix_date

from tapewright.operators.latest import latest_per_key
from tapewright.plans.daily.history import BAR_KEYS, symbol_date_window

TRAILING_DAYS = 365


def get_latest_dividends(events: DataFrame) -> DataFrame:
    """Return the last loaded (symbol, date, amount) of each dividend, if the amount is positive."""
    dividends = events.where(
        "event_type = 'dividend' AND event_date IS NOT NULL"
    ).selectExpr("symbol", "event_date AS date", "event_id", "amount")
    return (
        latest_per_key(dividends, BAR_KEYS, ["event_id"])
        .where("amount > 0")
        .drop("event_id")
    )


def compute_total_returns(bars: DataFrame, dividends: DataFrame) -> DataFrame:
    """Compute `dividend`, `total_return`, reinvested `growth` and `trailing_yield` per clean bar.

    Each bar includes all dividends since the previous bar, so those on non-trading days roll
    forward. Dividends are unioned with the bars and summed over a window to avoid a range join.
    """
    combined_df = bars.select(*BAR_KEYS, "close").unionByName(
        dividends, allowMissingColumns=True
    )
    window = symbol_date_window()
    trailing_window = Window.partitionBy("symbol").orderBy(unix_date("date"))
    trailing_window = trailing_window.rangeBetween(1 - TRAILING_DAYS, 0)
    close = col("close").cast("double")
    dividend = col("dividend").cast("double")
    cumulative_dividends = coalesce(F.sum("amount").over(window), lit(0))
    period_dividends = coalesce(col("paid") - lag("paid").over(window), lit(0))
    shares = exp(F.sum(log1p(dividend / close)).over(window))
    return (
        combined_df.withColumn("paid", cumulative_dividends)
        .where("close IS NOT NULL")
        .withColumn("dividend", period_dividends.cast("decimal(24,4)"))
        .select(
            *BAR_KEYS,
            "dividend",
            ((close + dividend) / lag(close).over(window) - 1).alias("total_return"),
            (shares * close / first(close).over(window)).alias("growth"),
            (F.sum(dividend).over(trailing_window) / close).alias("trailing_yield"),
        )
    )
