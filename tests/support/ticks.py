"""Synthetic stock trades and a reference implementation of trading halt detection."""

import json
import random
from datetime import timedelta
from decimal import Decimal

from tests.support.rows import make_feed_message


def make_trade(
    msg_id: int,
    second: float,
    price: float,
    volume: int = 1,
    symbol: str = "A",
    **fields
):
    return make_feed_message(
        msg_id, "us", second, s=symbol, p=price, v=volume, **fields
    )


def make_random_walk_trades(
    num_trades: int, volatility: float, interval_seconds: float
) -> list[tuple]:
    """Generate trades in arrival order, two per timestamp, skewed toward one symbol."""
    rng = random.Random(num_trades)
    prices = dict.fromkeys(["A", "HOT", "M", "Z"], 50.0)
    rows = []
    for msg_id, symbol in enumerate(
        rng.choices(list(prices), [1, 12, 2, 1], k=num_trades)
    ):
        prices[symbol] = round(prices[symbol] * (1 + rng.gauss(0, volatility)), 2)
        rows.append(
            make_trade(
                msg_id,
                msg_id // 2 * 2 * interval_seconds,
                prices[symbol],
                1 + msg_id % 7,
                symbol,
            )
        )
    return rows


def expected_halts(rows: list[tuple]) -> list[tuple]:
    halts, reference_prices, active_halts = [], {}, {}
    for msg_id, _, symbol, received_at, payload in rows:
        price = json.loads(payload, parse_float=Decimal)["p"]
        halt = active_halts.get(symbol)
        if halt and received_at - halt[2] < timedelta(minutes=5):
            halt[-1] += 1
        elif active_halts.pop(symbol, None) or symbol not in reference_prices:
            reference_prices[symbol] = price
        elif 20 * abs(price - reference_prices[symbol]) >= reference_prices[symbol]:
            direction = "up" if price > reference_prices[symbol] else "down"
            prices = float(price), float(reference_prices[symbol])
            active_halts[symbol] = [msg_id, symbol, received_at, *prices, direction, 0]
            halts.append(active_halts[symbol])
    return sorted(map(tuple, halts))
