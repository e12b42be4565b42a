"""Tests for streams across micro-batches, stops and restarts. Malformed messages are synthetic."""

import os
import random
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tapewright.sources.tables import read_with_schema, stream_with_schema, table_path
from tapewright.sources.trade_files import stream_trade_files
from tapewright.sql_specs import load_sql
from tapewright.streaming import book_pnl, prices, trade_windows
from tapewright.streaming.running import run
from tapewright.streaming.watch import read_table_if_exists
from tests.support.comparison import assert_same_rows, run_sql
from tests.support.rows import (
    NOON_MS,
    create_arrow_table,
    make_feed_message,
    make_order_message,
    table,
    make_topic_rows,
    collect_sorted_rows,
)
from tests.support.ticks import make_trade


class LandingZone:
    """Landing directory for one table, where each file is streamed as a separate micro-batch."""

    def __init__(self, spark, folder: str, name: str):
        self._spark = spark
        self._name = name
        self._numbers = count(1)
        self._path = Path(table_path(folder, name))
        self._path.mkdir()

    def add(self, *batches: list[tuple]) -> None:
        for rows, file_number in zip(batches, self._numbers):
            file = self._path / f"{file_number}.parquet"
            pq.write_table(create_arrow_table(self._name, rows), file)
            os.utime(file, (file_number, file_number))

    def stream(self):
        return stream_with_schema(
            self._spark, str(self._path), self._name, files_per_batch=1
        )

    def table(self):
        return read_with_schema(self._spark, str(self._path), self._name)


def assert_stored_rows_match(stored_df, expected_df) -> None:
    expected_table = expected_df.toArrow()
    assert expected_table.num_rows > 0
    assert_same_rows(stored_df.toArrow(), expected_table)


@pytest.fixture
def coin_frames(spark, folder) -> LandingZone:
    landing_zone = LandingZone(spark, folder, "feed_messages")
    landing_zone.add(
        [
            make_feed_message(1, "crypto", 0.1, s="A", p="1"),
            make_feed_message(2, "crypto", 0.2, s="B", p="2.675"),
        ],
        [
            make_feed_message(4, "crypto", 0.9, s="A", p="4"),
            make_feed_message(5, "crypto", 1, s="A", p=5.125, t=7),
        ],
        [
            make_feed_message(3, "crypto", 0.9, s="A", p="3"),
            make_feed_message(6, "crypto", 2, s="A", p="NA"),
        ],
        [
            make_feed_message(7, "crypto", 3, s="C", p="7"),
            make_feed_message(8, "crypto", 3, status_code=200),
        ],
    )
    return landing_zone


def test_out_of_order_files_cause_no_data_loss(spark, folder):
    landing_zone = LandingZone(spark, folder, "feed_messages")
    for msg_id, second in enumerate((9_000, 9_001, 0)):
        landing_zone.add(
            [
                make_feed_message(msg_id, "crypto", second, s="A-USD", p=1),
                make_trade(9 + msg_id, second, 5),
            ]
        )
    run(
        prices.start_price_sample_stream(
            prices.extract_subscribed_prices(landing_zone.stream(), ["A-USD"]), folder
        )
    )
    run(*trade_windows.start_minute_bar_streams(landing_zone.stream(), folder))
    samples = (
        read_table_if_exists(spark, f"{folder}/price_samples")
        .drop(*prices.ARRIVAL_ORDER)
        .toArrow()
    )
    bars = read_table_if_exists(spark, f"{folder}/minute_bars").toArrow()
    assert samples.num_rows == sum(bars["trade_count"].to_pylist()) == 3
    assert_same_rows(samples, run_sql(load_sql("stream_price_samples"), folder))
    assert_same_rows(bars, run_sql(load_sql("stream_minute_bars"), folder))


def test_run_stops_active_query_after_timeout(coin_frames, folder):
    prices_df = prices.extract_subscribed_prices(coin_frames.stream(), ["A"])
    query = prices.start_last_price_stream(prices_df, folder, every="1 hour")
    run(query, seconds=2)
    assert not query.isActive


def test_minute_bars_deduplicate_and_quarantine_late_trades(spark, folder):
    landing_zone = LandingZone(spark, folder, "feed_messages")
    next_year_ms = NOON_MS + 365 * 86_400_000
    landing_zone.add(
        [make_trade(1, 5, 10), make_trade(2, 6, 1, symbol="B", t=next_year_ms)],
        [make_trade(3, 9, 30, 3)],
    )
    run(*trade_windows.start_minute_bar_streams(landing_zone.stream(), folder))
    landing_zone.add(
        [make_trade(4, 400, 10, t=NOON_MS + 5_000), make_trade(5, 600, 20, t=NOON_MS)],
        [make_trade(6, 600.001, 99, t=NOON_MS)],
    )
    run(*trade_windows.start_minute_bar_streams(landing_zone.stream(), folder))
    bars_df = (
        trade_windows.get_minute_bar_table(folder).read(spark).drop("minute_start")
    )
    assert collect_sorted_rows(bars_df) == [
        ("A", 20, 30, 10, 30, 5, 3, 24),
        ("B", 1, 1, 1, 1, 1, 1, 1),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{folder}/{trade_windows.LATE_TRADES}"), "msg_id"
    ) == [(6,)]


def test_volume_overflow_does_not_fail_stream(spark, folder):
    landing_zone = LandingZone(spark, folder, "feed_messages")
    landing_zone.add([make_trade(1, 0, 2, 2**63 - 1), make_trade(2, 1, 4, 2**63 - 1)])
    run(*trade_windows.start_minute_bar_streams(landing_zone.stream(), folder))
    bars_df = trade_windows.get_minute_bar_table(folder).read(spark)
    assert collect_sorted_rows(bars_df, "volume", "vwap") == [(None, 3)]


@pytest.fixture
def order_records(spark, folder) -> LandingZone:
    rng = random.Random(0)
    distinct_messages = [
        make_order_message(rng.choice("ADEFXZ"), 40 * second, buy_sell_indicator=side)
        for second in range(20)
        for side in "BS"
    ]
    rows = make_topic_rows(
        rng.choices([*distinct_messages, "{}", "{}"], k=116) + ["ping", None] * 2
    )
    landing_zone = LandingZone(spark, folder, "order_messages")
    landing_zone.add(rows[::3], rows[1::3], rows[2::3])
    return landing_zone


def test_book_pnl_stream_accumulates_new_csv_files(spark, tmp_path):
    landing_dir = tmp_path / "landed"
    folder = str(tmp_path)
    landing_dir.mkdir()
    for file_name in ("first.csv", "second.csv"):
        csv_text = (
            'TradeID,PortfolioId,businessDate,PnL\r\n"T\r\n1",7,1/2/2024,-1.5\r\n\r\n'
        )
        (landing_dir / file_name).write_bytes(csv_text.encode("utf-8-sig"))
        run(
            book_pnl.start_book_pnl_stream(
                stream_trade_files(spark, str(landing_dir)), folder
            )
        )
    result_df = book_pnl.book_pnl_table(folder).read(spark)
    assert collect_sorted_rows(result_df, "portfolio_id", "row_count", "total_pnl") == [
        (7, 2, -3)
    ]
