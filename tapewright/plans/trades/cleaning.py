"""Parse raw trade strings into typed columns. No rows are dropped; unparseable values become null."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull, trim, when

from tapewright.functions.business_dates import detect_date_format, parse_business_time
from tapewright.functions.numbers import to_decimal, to_integer
from tapewright.functions.payloads import evaluate_once
from tapewright.functions.times import second_text, time_literal

MISSING_DATE = -1
UNREADABLE_DATE = 0


def to_bronze(trade_rows: DataFrame) -> DataFrame:
    """Rename the raw columns and cast the numeric ones, leaving the date unparsed."""
    return trade_rows.select(
        expr("nullif(tradeid, '') AS trade_id"),
        to_integer(trim("portfolioid")).alias("portfolio_id"),
        expr("nullif(businessdate, '') AS business_date"),
        to_decimal(trim("pnl"), "decimal(35,2)").alias("pnl"),
    )


def to_silver(bronze: DataFrame, processed_at: datetime) -> DataFrame:
    """Normalise dates to ISO format. Consumers expect timestamps as strings and `pnl` as a double."""
    return _with_business_time(bronze).select(
        "trade_id",
        "portfolio_id",
        expr("string(business_time) AS business_ts"),
        expr("substring_index(string(business_time), ' ', 1) AS business_date"),
        expr("double(pnl) AS pnl"),
        second_text(time_literal(processed_at)).alias("processed_at"),
    )


def clean_trades(trade_rows: DataFrame) -> DataFrame:
    """Clean raw trades for analysis, with `business_date` as a date and `pnl` as an exact decimal."""
    return _with_business_time(to_bronze(trade_rows)).selectExpr(
        "trade_id", "portfolio_id", "date(business_time) AS business_date", "pnl"
    )


def build_date_format_report(bronze: DataFrame) -> DataFrame:
    """Report row counts, PnL and date range per date format, including missing and unparseable dates.

    A date is ambiguous if swapping its day and month gives a different valid date. These rows would
    be assigned to the wrong day if the source used the opposite day/month order.
    """
    raw_date = col("business_date")
    format_id = (
        when(raw_date.isNull(), MISSING_DATE)
        .when(isnull("business_time"), UNREADABLE_DATE)
        .otherwise(detect_date_format(raw_date))
    )
    return (
        _with_business_time(bronze)
        .select(format_id.alias("form"), expr("date(business_time) AS date"), "pnl")
        .groupBy("form")
        .agg(
            expr("count(*) AS row_count"),
            expr(
                "count_if(day(date) <= 12 AND day(date) != month(date)) AS ambiguous_count"
            ),
            expr("count_if(pnl IS NULL) AS null_pnl_count"),
            expr("coalesce(sum(pnl), 0) AS total_pnl"),
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
        )
    )


def _with_business_time(bronze: DataFrame) -> DataFrame:
    parsed_time = parse_business_time(col("business_date"))
    return bronze.withColumn("_parsed", parsed_time).select(
        *bronze.columns, evaluate_once(col("_parsed")).alias("business_time")
    )
