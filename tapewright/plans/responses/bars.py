"""Parsing of daily and five-minute bars from landed responses. Records are not deduplicated."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, when

from tapewright.functions.payloads import TEXT, Field, evaluate_once
from tapewright.functions.symbols import DEFAULT_EXCHANGE
from tapewright.functions.times import (
    from_epoch_seconds,
    parse_iso_date,
    parse_iso_time,
)
from tapewright.operators.ohlcv import OHLCV
from tapewright.plans.responses.records import PRICE_FIELDS, parse_response_records
from tapewright.sources.datasets import sort_across_files, write_and_read_back

DAILY_FIELDS = (Field("date", "date_text", TEXT), *PRICE_FIELDS)
INTRADAY_FIELDS = (Field("datetime", "time_text", TEXT), *PRICE_FIELDS)

_LINEAGE_COLUMNS = ("response_id", "position")


def daily_bars(
    responses: DataFrame,
    from_date: date | None = None,
    to_date: date | None = None,
    default_exchange: str = DEFAULT_EXCHANGE,
) -> DataFrame:
    """Parse daily bars from `from_date` to `to_date`; both bounds are inclusive and optional.

    Uses each record's `date`, falling back to its epoch `timestamp` if `date` is missing.
    """
    bar_date = when(
        isnull("date_text"), F.to_date(from_epoch_seconds(col("timestamp")))
    )
    bar_date = bar_date.otherwise(parse_iso_date(col("date_text")))

    def filter_to_date_range(records: DataFrame) -> DataFrame:
        bars = records.withColumn("date", evaluate_once(bar_date))
        bars = bars.where("date IS NOT NULL")
        if from_date:
            bars = bars.where(col("date") >= from_date)
        if to_date:
            bars = bars.where(col("date") <= to_date)
        return bars.select(*_LINEAGE_COLUMNS, "symbol", "date", *OHLCV, "fetched_at")

    return parse_response_records(
        responses, "eod", DAILY_FIELDS, default_exchange, filter_to_date_range
    )


def parse_intraday_bars(
    responses: DataFrame,
    look_back: timedelta = timedelta(days=7),
    default_exchange: str = DEFAULT_EXCHANGE,
) -> DataFrame:
    """Parse intraday bars in UTC, keeping those from `fetched_at - look_back` to `fetched_at`."""
    bar_timestamp = when(isnull("time_text"), from_epoch_seconds(col("timestamp")))
    bar_timestamp = bar_timestamp.otherwise(parse_iso_time(col("time_text")))
    fetched_at = col("fetched_at")

    def filter_to_look_back(records: DataFrame) -> DataFrame:
        return (
            records.withColumn("datetime", evaluate_once(bar_timestamp))
            .where(col("datetime").between(fetched_at - lit(look_back), fetched_at))
            .select(*_LINEAGE_COLUMNS, "symbol", "datetime", *OHLCV, "fetched_at")
        )

    return parse_response_records(
        responses, "intraday", INTRADAY_FIELDS, default_exchange, filter_to_look_back
    )


def write_sorted_bars(bars: DataFrame, time_column: str, path: str) -> DataFrame:
    """Write bars sorted by symbol and ascending `time_column` to enable file skipping on read."""
    return write_and_read_back(
        sort_across_files(
            bars.drop("fetched_at"), ["symbol", time_column, *_LINEAGE_COLUMNS]
        ),
        path,
    )
