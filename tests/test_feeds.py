"""Tests for parsing and analysing recorded feed frames. The malformed frames are synthetic."""

import random
from datetime import timedelta

import pytest

from tapewright.plans.feeds import (
    frames,
    halts,
    latency,
    market_making,
    microstructure,
)
from tapewright.streaming.circuit_breaker import phase_table
from tests.support.rows import (
    NOON,
    NOON_MS,
    make_feed_message,
    table,
    collect_sorted_rows,
)
from tests.support.ticks import expected_halts, make_trade, make_random_walk_trades


def create_messages_df(spark, *rows):
    return table(spark, "feed_messages", rows)


def make_quote(
    msg_id: int, offset_seconds: float, bid: float, ask: float, symbol: str = "A"
) -> tuple:
    return make_feed_message(
        msg_id, "us-quote", offset_seconds, s=symbol, bp=bid, ap=ask
    )


def test_malformed_field_does_not_affect_other_fields(spark, folder, caplog):
    messages_df = create_messages_df(
        spark,
        make_feed_message(
            1, "us", 0.5, s="", p="1.5", v="7", c=[3, 1], dp=True, ms="open"
        ),
        make_feed_message(
            2, "us", 0, s="a", P=1, p="NA", v=1.5, c=[1, "x"], dp="true", t="soon"
        ),
        make_feed_message(3, "us", 0, s=12, p={"x": 1}, v=[1], c=[], dp=1, t=None),
        make_feed_message(4, "US", 0, s="other feed"),
        (5, "us", None, NOON, '{"s": "cut", "p": 1'),
        (6, "us", None, NOON, "[]"),
        (7, "us", None, NOON, None),
    )
    result_df = frames.write_feed(
        messages_df, "us", f"{folder}/trades", "America/New_York"
    )
    assert collect_sorted_rows(result_df.drop("datetime")) == [
        (1, "2025-06-30 08:00:00", "", 1.5, 7, [3, 1], True, "open", NOON_MS + 500),
        (2, None, "a", None, None, None, None, None, None),
        (3, None, "12", None, None, [], None, None, None),
    ]
    assert "Skipped 3 unreadable frames" in caplog.text


def test_unify_feeds_preserves_unmapped_fields(spark):
    messages_df = create_messages_df(
        spark,
        make_feed_message(1, "forex", 0, s="EURUSD", a=2, p=3, Venue={"id": 1}),
        (2, "index", None, NOON, '{"s": "X", "t": 5, "s": "X"}'),
        make_feed_message(3, "crypto", 0, s="A-B", p="4"),
    )
    columns = ("msg_id", "symbol", "price", "ask", "other_fields", "other_values")
    assert collect_sorted_rows(frames.unify_feeds(messages_df), *columns) == [
        (1, "EURUSD", None, 2, "Venue,p", {"Venue": '{"id":1}', "p": "3"}),
        (2, None, None, None, "s", {"s": "X"}),
        (3, "A-B", 4, None, "", {}),
    ]


def test_trades_join_latest_valid_quote_and_classify_side_using_decimals(spark):
    messages_df = create_messages_df(
        spark,
        make_quote(10, 1, 5, 6),
        make_quote(11, 1, 0.1, 0.2),
        make_quote(12, 2, 9, 8),
        make_trade(1, 0, 1),
        make_trade(2, 1, 0.15),
        make_trade(3, 9_000, 0.15000001),
        make_trade(4, 2, 0.1, symbol="a"),
    )
    result_df = microstructure.match_trades_to_quotes(
        frames.extract_stock_trades(messages_df),
        frames.extract_stock_quotes(messages_df),
    )
    assert collect_sorted_rows(
        result_df, "msg_id", "quote_msg_id", "quote_age_ms", "side"
    ) == [
        (1, None, None, None),
        (2, 11, 0, "mid"),
        (3, 11, 8_999_000, "buy"),
        (4, None, None, None),
    ]
    trade_flow = collect_sorted_rows(
        microstructure.compute_trade_flow(result_df),
        "symbol",
        "trade_count",
        "imbalance",
    )
    assert trade_flow == [("A", 1, 1), ("A", 2, None), ("a", 1, None)]


def test_quote_duration_spans_window_boundary_and_is_capped_at_one_minute(spark):
    messages_df = create_messages_df(
        spark,
        make_quote(1, 0, 1, 2),
        make_quote(2, 280, 1, 6),
        make_quote(3, 900, 1, 3),
    )
    result_df = microstructure.compute_spread_profile(
        frames.extract_stock_quotes(messages_df)
    )
    assert [row[2:5] for row in collect_sorted_rows(result_df)] == [
        (80_000, 2, 2),
        (40_000, 0, 5),
        (60_000, 1, 2),
    ]


def test_latency_quantiles_are_within_rank_error_tolerance(spark):
    latencies = sorted(random.Random(0).sample(range(-500, 90_000), 12_000))
    us_messages = [
        make_feed_message(i, "us", 0, t=NOON_MS - latency_ms)
        for i, latency_ms in enumerate(latencies)
    ]
    forex_messages = [
        make_feed_message(-latency_ms, "forex", 0, t=str(NOON_MS - latency_ms))
        for latency_ms in (1, 2, 49, 50)
    ]
    forex_row, us_row = collect_sorted_rows(
        latency.compute_latency_profile(
            create_messages_df(spark, *us_messages, *forex_messages)
        )
    )
    assert forex_row[:6] == ("forex", NOON, 4, 1, False, 50)
    assert us_row[:6] == (
        "us",
        NOON,
        12_000,
        sum(latency_ms >= 50 for latency_ms in latencies),
        True,
        latencies[-1],
    )
    for estimate, quantile in zip(us_row[6:], (0.5, 0.95, 0.99), strict=True):
        assert abs(latencies.index(estimate) + 1 - quantile * 12_000) <= 0.002 * 12_000


@pytest.mark.usefixtures("many_slices")
def test_market_maker_matches_reference_replay(spark):
    rng = random.Random(5)
    config = market_making.MarketMakerConfig(10, inventory_limit=25, fee_per_share=0.5)
    messages = []
    inventory = 0
    cash = 0.0
    traded_shares = 0
    for second in range(400):
        if second % 100 == 0:
            bid = rng.randint(10, 20)
            messages.append(make_quote(-second, second, bid, bid + 2))
        price = bid + rng.randint(-1, 3)
        volume = rng.randint(1, 30)
        messages.append(make_trade(second + 1, second, price, volume))
        side = 0 if second % 100 > 60 else (price <= bid) - (price >= bid + 2)
        fill = max(-25, min(25, inventory + side * min(volume, 10))) - inventory
        inventory = inventory + fill
        traded_shares = traded_shares + abs(fill)
        cash -= fill * (bid if fill > 0 else bid + 2)

    rng.shuffle(messages)
    messages_df = create_messages_df(spark, *messages)
    replay_df = market_making.replay_trades(
        frames.extract_stock_trades(messages_df),
        frames.extract_stock_quotes(messages_df),
        config,
    )
    (summary,) = market_making.summarise_replay(replay_df, config).collect()
    assert (summary.final_inventory, summary.max_inventory) == (inventory, 25)
    assert (
        summary.bought_shares + summary.sold_shares == traded_shares
        and summary.declined_shares > 0
    )
    assert summary.profit == pytest.approx(cash + inventory * price - traded_shares / 2)


def find_halts(spark, folder, rows, rule=halts.BreakerRule()) -> list[tuple]:
    trades_df = frames.extract_stock_trades(create_messages_df(spark, *rows))
    phases_df = halts.compute_phases(trades_df, phase_table(folder).read(spark), rule)
    return collect_sorted_rows(halts.extract_halts(phases_df))


def test_halt_triggers_at_exactly_five_percent_and_lasts_exactly_five_minutes(
    spark, folder
):
    ticks = [
        (0, 1.1),
        (1, 1.15499999),
        (2, 1.155),
        (2, 9),
        (301.999, 9),
        (302, 20),
        (303, 19),
    ]
    rows = [make_trade(msg_id, *tick) for msg_id, tick in enumerate(ticks)]
    assert find_halts(spark, folder, rows) == [
        (2, "A", NOON + timedelta(seconds=2), 1.155, 1.1, "up", 2),
        (6, "A", NOON + timedelta(seconds=303), 19, 20, "down", 0),
    ]


@pytest.mark.usefixtures("many_slices")
@pytest.mark.parametrize(("step", "gap"), [(0.02, 9), (0.003, 9), (0.01, 0.4)])
def test_halts_match_reference_when_symbol_spans_many_partitions(
    spark, configure, folder, step, gap
):
    configure("spark.sql.shuffle.partitions", "16")
    rows = make_random_walk_trades(2_000, step, gap)
    assert find_halts(spark, folder, rows) == expected_halts(rows) != []
