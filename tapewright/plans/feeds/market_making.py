"""Market-making backtest on historical tick data.

The strategy always quotes at the best bid and ask. A recorded trade at or through either price
fills up to one lot, subject to the inventory limit. The backtest assumes first queue priority and
no market impact, so the result is an upper bound.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapewright.operators.running import with_bounded_sum
from tapewright.plans.feeds.microstructure import MINUTE_MS, match_trades_to_quotes


@dataclass(frozen=True)
class MarketMakerConfig:
    """Strategy parameters. Quotes older than `max_quote_age_ms` are stale and get no fills."""

    lot_size: int = 100
    inventory_limit: int = 1_000
    max_quote_age_ms: int = MINUTE_MS
    fee_per_share: float = 0.0


def replay_trades(
    trades: DataFrame, quotes: DataFrame, config: MarketMakerConfig
) -> DataFrame:
    """Replay trades in event-time order, adding `fill` (positive for buys) and `inventory`."""
    max_fill_size = f"least(volume, {config.lot_size})"
    candidate_fills = match_trades_to_quotes(trades, quotes).selectExpr(
        "symbol",
        "timestamp_ms",
        "msg_id",
        "price",
        "bid_price",
        "ask_price",
        f"""CASE WHEN quote_age_ms > {config.max_quote_age_ms} OR bid_price = ask_price THEN 0
                 WHEN price <= bid_price THEN {max_fill_size}
                 WHEN price >= ask_price THEN -{max_fill_size}
                 ELSE 0 END AS offered""",
    )
    limit = config.inventory_limit
    fill_price = expr(
        "CASE sign(fill) WHEN 1 THEN bid_price WHEN -1 THEN ask_price END"
    )
    return (
        with_bounded_sum(
            candidate_fills,
            "symbol",
            ["timestamp_ms", "msg_id"],
            "offered",
            limit,
            "held",
        )
        .withColumn(
            "inventory", expr(f"greatest({-limit}, least({limit}, held + offered))")
        )
        .withColumn("fill", expr("inventory - held"))
        .withColumn("fill_price", fill_price)
        .drop("held")
    )


def summarise_replay(
    replayed_trades: DataFrame, config: MarketMakerConfig
) -> DataFrame:
    """Aggregate fills, inventory and profit per symbol, marking inventory to the last trade price.

    `spread_earned` is the half-spread captured on every filled share; the rest of the profit comes
    from price moves on open inventory. `declined_shares` went unfilled due to the inventory limit.
    """
    return (
        replayed_trades.groupBy("symbol")
        .agg(
            expr("count(*) AS trade_count"),
            expr("count_if(fill != 0) AS fill_count"),
            expr("sum(greatest(fill, 0)) AS bought_shares"),
            expr("sum(greatest(-fill, 0)) AS sold_shares"),
            expr("sum(abs(offered - fill)) AS declined_shares"),
            expr("max(abs(inventory)) AS max_inventory"),
            expr("sum(fill) AS final_inventory"),
            expr(
                "coalesce(sum(abs(fill) * (ask_price - bid_price) / 2), 0) AS spread_earned"
            ),
            expr(f"double(sum(abs(fill))) * {config.fee_per_share} AS fees"),
            expr("coalesce(sum(-fill * fill_price), 0) AS cash"),
            expr("max_by(price, struct(timestamp_ms, msg_id)) AS last_price"),
        )
        .withColumn("profit", expr("cash + final_inventory * last_price - fees"))
    )
