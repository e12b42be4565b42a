"""Deduplication, cleaning and completeness checks for the stored 15-minute bars.

Duplicates and corrections are first resolved to one bar per ticker and timestamp. Downstream
studies then partition by trading day, so a skewed ticker can use as many tasks as it has days.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    greatest,
    lead,
    lit,
    to_date,
)

from tapewright.functions.times import in_market_hours, period_start
from tapewright.operators.latest import latest_per_key

BAR_MINUTES = 15
# Number of 15-minute bars from 09:30 to 16:00 inclusive.
BARS_PER_DAY = 27
# Spark keeps window partitions up to this size in an in-memory array, not a spillable buffer.
SMALL_WINDOW_ROWS = 4_096

# The table has no primary key. Keep the latest insert and break ties deterministically by value.
_DEDUP_ORDER = ("inserted_at", "volume", "close", "open", "high", "low")


def is_on_session_grid(timestamp: Column) -> Column:
    """Check whether a timestamp falls exactly on a 15-minute boundary of the regular session."""
    return in_market_hours(timestamp) & (
        timestamp == period_start(timestamp, BAR_MINUTES)
    )


def current_bars(stored: DataFrame) -> DataFrame:
    """Return the latest version of each (ticker, datetime) bar."""
    versions = stored.select("ticker", "datetime", *_DEDUP_ORDER)
    return latest_per_key(versions, ["ticker", "datetime"], _DEDUP_ORDER)


def clean_bars(stored: DataFrame) -> DataFrame:
    """Deduplicate bars, drop invalid rows and derive `date` from the timestamp."""
    return (
        current_bars(stored)
        .where("least(open, high, low, close) > 0 AND volume >= 0")
        .withColumn("date", to_date("datetime"))
        # A join would infer this null filter on one side only, preventing shuffle reuse.
        .where("ticker IS NOT NULL AND date IS NOT NULL")
        .drop("inserted_at")
    )


def busy_tickers(stored: DataFrame, min_rows: int = SMALL_WINDOW_ROWS) -> list[str]:
    """Return tickers with more rows than both `min_rows` and 10% of an average shuffle partition.

    This yields fewer than ten tickers per shuffle partition. Only the `ticker` column is read.
    """
    num_partitions = int(stored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = stored.where("ticker IS NOT NULL").groupBy("ticker").count()
    threshold = counts.select(
        greatest(F.sum("count") / (10 * num_partitions), lit(min_rows))
    ).scalar()
    return [row.ticker for row in counts.where(col("count") > threshold).collect()]


def get_stored_days(stored: DataFrame) -> DataFrame:
    """Return the distinct (ticker, date) pairs in the table."""
    return stored.select("ticker", to_date("datetime").alias("date")).distinct()


def compute_day_completeness(stored: DataFrame, ticker: str | None = None) -> DataFrame:
    """Count rows, distinct bars and missing bars for each stored ticker and date."""
    if ticker is not None:
        stored = stored.where(col("ticker") == lit(ticker))
    missing_count = BARS_PER_DAY - count_if(is_on_session_grid(col("datetime")))
    return (
        stored.groupBy("ticker", "datetime")
        .agg(expr("count(*) AS copies"))
        .groupBy("ticker", to_date("datetime").alias("date"))
        .agg(
            expr("sum(copies) AS row_count"),
            expr("count(*) AS bar_count"),
            missing_count.cast("int").alias("missing_bars"),
        )
    )


def find_missing_days(stored: DataFrame, payload_entries: DataFrame) -> DataFrame:
    """Find each ticker's missing dates: fetched but not stored, or weekday gaps in its history.

    `fetched` is true if the date can be backfilled from a landed payload. `market_open` is false if
    no ticker has data for the date, which indicates a market holiday rather than a data gap.
    """
    fetched = payload_entries.where(col("is_valid") & in_market_hours(col("datetime")))
    known_days = (
        stored.selectExpr("ticker", "date(datetime) AS date", "true AS is_stored")
        .unionByName(
            fetched.selectExpr("ticker", "date(datetime) AS date", "false AS is_stored")
        )
        .where("date IS NOT NULL")
        .groupBy("ticker", "date")
        .agg(expr("bool_or(is_stored) AS is_stored"))
    )
    trading_days = known_days.groupBy("date").agg(
        expr("count(is_stored) > 0 AS market_open")
    )
    next_known_date = lead("date").over(Window.partitionBy("ticker").orderBy("date"))
    missing_days = (
        known_days.select(
            "ticker",
            "is_stored",
            col("date").alias("known"),
            next_known_date.alias("next"),
        )
        .selectExpr("*", "explode(sequence(known, coalesce(next - 1, known))) AS date")
        .where("if(date = known, NOT is_stored, weekday(date) < 5)")
    )
    # Safe to broadcast: `trading_days` has at most one row per calendar date.
    return missing_days.join(broadcast(trading_days), "date", "left").selectExpr(
        "ticker",
        "date",
        "date = known AS fetched",
        "coalesce(market_open, false) AS market_open",
    )
