"""Tests for parsing market data API responses. The malformed response bodies are synthetic."""

import json
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapewright.plans.daily.history import upsert_fetched_bars
from tapewright.plans.responses import bars, health, quotes
from tests.support.rows import (
    NOON,
    NOON_MS,
    make_daily_bars,
    to_decimal,
    table,
    collect_sorted_rows,
)


def create_responses_df(spark, endpoint: str, *bodies: object):
    payloads = (
        body if isinstance(body, str | None) else json.dumps(body) for body in bodies
    )
    rows = [
        (response_id, endpoint, "a", None, NOON, payload)
        for response_id, payload in enumerate(payloads)
    ]
    return table(spark, "market_responses", rows)


def test_daily_bar_date_falls_back_to_timestamp(spark, caplog):
    records = [
        {"date": "2025-01-02", "open": "NA", "close": "1.5", "volume": 1.5},
        {"date": "2025-02-30", "timestamp": 0},
        "noise",
        {"date": None, "timestamp": 86_399, "close": 2, "volume": "7"},
    ]
    result_df = bars.daily_bars(
        create_responses_df(spark, "eod", records, None, "[{", [])
    )
    assert collect_sorted_rows(
        result_df, "position", "symbol", "date", "open", "close", "volume"
    ) == [
        (0, "a.US", date(2025, 1, 2), None, 1.5, None),
        (3, "a.US", date(1970, 1, 1), None, 2.0, 7),
    ]
    assert "Skipped 2 unreadable 'eod' responses" in caplog.text


def test_date_range_bounds_are_optional_and_inclusive(spark):
    responses_df = create_responses_df(
        spark, "eod", [{"date": f"2025-01-0{day}"} for day in (1, 2, 3)]
    )
    boundary_date = date(2025, 1, 2)
    assert collect_sorted_rows(
        bars.daily_bars(responses_df, from_date=boundary_date), "position"
    ) == [(1,), (2,)]
    assert collect_sorted_rows(
        bars.daily_bars(responses_df, to_date=boundary_date), "position"
    ) == [(0,), (1,)]


def test_intraday_bars_are_filtered_to_inclusive_lookback_window(spark):
    offsets = (-86_401, -86_400, 0, 1)
    responses_df = create_responses_df(
        spark, "intraday", [{"timestamp": NOON_MS // 1000 + x} for x in offsets]
    )
    result_df = bars.parse_intraday_bars(responses_df, look_back=timedelta(days=1))
    assert collect_sorted_rows(result_df, "datetime") == [
        (NOON - timedelta(days=1),),
        (NOON,),
    ]


@pytest.mark.usefixtures("many_slices")
def test_bars_are_written_in_time_order(spark, folder):
    responses_df = create_responses_df(
        spark, "eod", [{"date": f"2025-01-{day}"} for day in range(31, 9, -1)]
    )
    bars.write_sorted_bars(bars.daily_bars(responses_df), "date", f"{folder}/bars")
    files = sorted(Path(folder, "bars").glob("*.parquet"))
    days = [
        day.day for file in files for day in pq.read_table(file)["date"].to_pylist()
    ]
    assert len(files) > 1 and days == list(range(10, 32))


def test_quotes_use_requested_timezone(spark):
    responses_df = create_responses_df(
        spark, "real-time", {"code": "A.US", "timestamp": NOON_MS // 1000}, [{}]
    )
    result_df = quotes.parse_delayed_quotes(responses_df, "Europe/Berlin")
    assert collect_sorted_rows(result_df, "code", "datetime_str", "datetime") == [
        (None, None, None),
        ("A.US", "2025-06-30 14:00:00 CEST", datetime(2025, 6, 30, 14)),
    ]


def test_daily_summary_uses_latest_quote_per_code(spark):
    price_changes = [
        ("B.X", 1, 9),
        ("B.X", 2, 3),
        ("A.X", 1, -3),
        ("C.X", 1, "NA"),
        ("D", 1, None),
    ]
    records = [
        {"code": code, "timestamp": ts, "change_p": change_pct}
        for code, ts, change_pct in price_changes
    ]
    quotes_df = quotes.parse_delayed_quotes(
        create_responses_df(spark, "real-time", records)
    )
    result_df = quotes.summarise_exchange_days(quotes_df).drop("date")
    assert collect_sorted_rows(result_df) == [
        ("", 1, 0, 0, 0, None, None),
        ("X", 3, 1, 1, 0, "A.X", -3),
    ]


def test_upsert_ignores_invalid_fetched_bars(spark):
    records = [
        {"date": "2024-01-01", "close": 2.00005},
        {"date": "2024-01-01", "close": 3, "high": 1e10},
        {"date": "2024-01-02", "open": 4},
    ]
    history_df = table(spark, "daily_bars", make_daily_bars({"a.US": [1, 1]}))
    merged_df = upsert_fetched_bars(
        history_df, bars.daily_bars(create_responses_df(spark, "eod", records))
    )
    assert collect_sorted_rows(merged_df, "open", "close", "action") == [
        (None, to_decimal("2.0001"), "updated"),
        (1, 1, "kept"),
    ]


def test_fetch_report_distinguishes_unreadable_from_empty_responses(spark):
    series_df = table(spark, "series_payloads", [(1, "A", NOON, '{"Note": "quota"}')])
    report_df = health.build_fetch_report(
        create_responses_df(spark, "eod", None, [], [{}, 1, {}]), series_df
    )
    assert collect_sorted_rows(report_df.drop("fetch_date")) == [
        ("eod", 3, 1, 1, 2),
        ("series", 1, 1, 0, 0),
    ]
