"""Market microstructure metrics from stock trades and prevailing quotes, in event time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lead, least, when

from tapewright.functions.numbers import to_decimal_price, floor_to_multiple
from tapewright.functions.times import from_epoch_millis
from tapewright.operators.asof import asof_join
from tapewright.scratch import materialise

MINUTE_MS = 60_000


def match_trades_to_quotes(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """As-of join each trade to the latest quote at or before it, adding quote age and `side`.

    Trades above the mid price are classified as buyer-initiated, those below as seller-initiated.
    """
    matched_trades = asof_join(
        materialise(trades), materialise(quotes), ["symbol"], "timestamp_ms", "quote"
    )
    price = col("price")
    bid = col("quote.bid_price")
    ask = col("quote.ask_price")
    mid_offset = coalesce(
        to_decimal_price(price) * 2 - to_decimal_price(bid) - to_decimal_price(ask),
        price - (bid / 2 + ask / 2),
    )
    return matched_trades.select(
        *trades.columns,
        expr("quote.msg_id AS quote_msg_id"),
        "quote.bid_price",
        "quote.ask_price",
        expr("try_subtract(timestamp_ms, quote.timestamp_ms) AS quote_age_ms"),
        when(mid_offset > 0, "buy")
        .when(mid_offset < 0, "sell")
        .when(mid_offset == 0, "mid")
        .alias("side"),
    )


def compute_trade_flow(
    matched_trades: DataFrame, period_ms: int = 5 * MINUTE_MS
) -> DataFrame:
    """Compute order flow imbalance and effective spread per symbol and period.

    Expects the output of `match_trades_to_quotes`. `imbalance` ranges from -1 (all sells) to 1 (all
    buys). The effective spread is twice the trade's distance from the mid price, volume-weighted.
    """
    period = floor_to_multiple(col("timestamp_ms"), period_ms)
    mid_price = expr("bid_price / 2 + ask_price / 2")
    return (
        matched_trades.withColumn("bps", 20_000 * F.abs(col("price") / mid_price - 1))
        .groupBy("symbol", from_epoch_millis(period).alias("period_start"))
        .agg(
            expr("count(*) AS trade_count"),
            expr("sum(if(side = 'buy', volume, 0)) AS buy_volume"),
            expr("sum(if(side = 'sell', volume, 0)) AS sell_volume"),
            expr(
                "sum(volume * bps) / sum(volume) FILTER (WHERE bps IS NOT NULL) AS bps"
            ),
        )
        .selectExpr(
            "* EXCEPT (bps)",
            "try_divide(buy_volume - sell_volume, buy_volume + sell_volume) AS imbalance",
            "bps AS effective_spread_bps",
        )
    )


def compute_spread_profile(
    quotes: DataFrame, period_ms: int = 5 * MINUTE_MS, quote_ttl_ms: int = MINUTE_MS
) -> DataFrame:
    """Compute the time-weighted bid-ask spread per symbol and period.

    A quote is valid until the next one, for at most `quote_ttl_ms`. Quotes are deduplicated to one
    per millisecond and each period is aggregated independently. Only a period's last quote can
    carry over into the next period, so the carry-over is computed from the per-period aggregates.
    """
    if quote_ttl_ms > period_ms:
        raise ValueError("A quote's life must not be longer than a period.")
    period_window = Window.partitionBy("symbol", "period").orderBy("since")
    period_stats = (
        quotes.groupBy("symbol", col("timestamp_ms").alias("since"))
        .agg(
            expr("max_by(bid_price, msg_id) AS bid"),
            expr("max_by(ask_price, msg_id) AS ask"),
        )
        .where(from_epoch_millis(col("since")).isNotNull())
        .withColumns(
            {
                "period": floor_to_multiple(col("since"), period_ms),
                "spread": expr("ask - bid"),
                "bps": expr("(ask - bid) / (bid / 2 + ask / 2) * 10000"),
            }
        )
        .withColumn("next", lead("since").over(period_window))
        .withColumn(
            "until", expr(f"least(next, since + {quote_ttl_ms}, period + {period_ms})")
        )
        .withColumn("life", expr("until - since"))
        .groupBy("symbol", "period")
        .agg(
            expr("count(*) AS quote_count"),
            expr("sum(life) AS covered_ms"),
            expr("sum(life * spread) AS spread_ms"),
            expr("sum(life * bps) AS bps_ms"),
            expr("min(since) AS first_since"),
            expr("max(since) AS last_since"),
            expr("max_by(spread, since) AS last_spread"),
            expr("max_by(bps, since) AS last_bps"),
        )
    )
    next_quote_ms = lead("first_since").over(
        Window.partitionBy("symbol").orderBy("period")
    )
    period_and_carryover_rows = f"""inline(array(
        struct(period, quote_count, covered_ms, spread_ms, bps_ms),
        struct(period + {period_ms} AS period, 0L AS quote_count, overhang AS covered_ms,
               overhang * last_spread AS spread_ms, overhang * last_bps AS bps_ms)))"""
    return (
        period_stats.withColumn(
            "last_until", least(next_quote_ms, col("last_since") + quote_ttl_ms)
        )
        .withColumn("overhang", expr(f"last_until - period - {period_ms}"))
        .selectExpr("symbol", period_and_carryover_rows)
        .where("covered_ms > 0")
        .groupBy("symbol", from_epoch_millis(col("period")).alias("period_start"))
        .agg(
            expr("sum(covered_ms) AS covered_ms"),
            expr("sum(quote_count) AS quote_count"),
            expr("sum(spread_ms) / sum(covered_ms) AS mean_spread"),
            expr("sum(bps_ms) / sum(covered_ms) AS mean_spread_bps"),
        )
    )
