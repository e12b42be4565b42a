"""Tests for loading 15-minute bars. The malformed payloads are synthetic."""

import json
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest

from tapewright.plans.intraday import stored
from tests.support.rows import make_stored_bar, table, collect_sorted_rows

RUN_TIME = datetime(2025, 7, 1, 5)


def june_datetime(day: int, hour: int, minute: int = 0) -> datetime:
    return datetime(2025, 6, day, hour, minute)


@pytest.fixture
def history(spark):
    return table(
        spark, "stored_bars", [make_stored_bar("A", june_datetime(2, 10), 9)] * 2
    )


NEW_DAYS = [
    ("A", june_datetime(3, 16), 2),
    ("A", june_datetime(3, 9, 30), 2),
    ("a", june_datetime(2, 10), 4),
]


def test_completeness_counts_only_scheduled_bars_and_treats_ticker_as_literal(spark):
    ticker = "' OR '1'='1"
    timestamps = [
        june_datetime(2, 9, 30),
        june_datetime(2, 9, 30),
        june_datetime(2, 9, 31),
        june_datetime(2, 16, 15),
    ]
    rows = [
        *(make_stored_bar(ticker, timestamp, 1) for timestamp in timestamps),
        make_stored_bar("B", timestamps[0], 1),
    ]
    result_df = stored.compute_day_completeness(
        table(spark, "stored_bars", rows), ticker
    )
    assert collect_sorted_rows(result_df) == [(ticker, date(2025, 6, 2), 4, 3, 26)]
