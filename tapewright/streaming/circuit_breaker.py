"""Streaming circuit breaker that detects trading halts as trades arrive.

A stateful function would send all trades for a hot symbol to one task, so each stock's phase is
stored in a table instead, and each batch is processed in slices. Files may arrive out of order: all
trades are logged, and a stock is replayed from the log when a batch has a trade older than its last
processed one.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import StreamingQuery

from tapewright.operators.joins import broadcast_if_small
from tapewright.operators.latest import latest_per_key
from tapewright.plans.feeds.frames import extract_stock_trades
from tapewright.plans.feeds.halts import BreakerRule, compute_phases, extract_halts
from tapewright.scratch import materialise
from tapewright.streaming.live_table import LiveTable, by_key, by_period, merge_together

_ARRIVAL_ORDER = "struct(received_at, msg_id)"


def phase_table(folder: str) -> LiveTable:
    """Return the table of each stock's current phase (reference price or halt) and `last_trade`."""
    schema = """
        symbol string, since timestamp_ntz, msg_id bigint, price double, reference_price double,
        blocked_trades bigint, last_trade struct<received_at: timestamp_ntz, msg_id: bigint>"""
    return LiveTable(folder, "phases", ["symbol"], schema, by_key(["symbol"]))


def halt_table(folder: str) -> LiveTable:
    """Return the table of halt alerts.

    A halt is inserted by the batch that triggers it, updated while it is active, and retracted if
    late data invalidates it.
    """
    schema = """
        msg_id bigint, symbol string, halted_at timestamp_ntz, price double,
        reference_price double, direction string, blocked_trades bigint"""
    by_day = by_period("halted_at", 24 * 60)
    return LiveTable(
        folder, "halts", ["msg_id"], schema, by_day, withdrawn="blocked_trades < 0"
    )


def start_halt_stream(
    messages: DataFrame,
    folder: str,
    rule: BreakerRule = BreakerRule(),
    every: str | None = None,
) -> StreamingQuery:
    """Start a stream that updates `halt_table` and `phase_table`."""
    halts = halt_table(folder)
    phases = phase_table(folder)
    log_path = f"{folder}/trade_log"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch_path = f"{log_path}/batch_{batch_id}"
        batch.write.parquet(batch_path, "overwrite")
        trades = spark.read.schema(batch.schema).parquet(batch_path)
        state = phases.read(spark)
        stale_halts = halts.read(spark).limit(0)

        first_trades = trades.groupBy("symbol").agg(
            expr(f"min({_ARRIVAL_ORDER}) AS first_trade")
        )
        late_symbols = state.join(first_trades, "symbol").where(
            "first_trade < last_trade"
        )
        if not late_symbols.isEmpty():
            replay_symbols = broadcast_if_small(
                materialise(late_symbols.select("symbol"))
            )
            history = spark.read.schema(batch.schema).parquet(
                log_path, recursiveFileLookup=True
            )
            trades = trades.join(replay_symbols, "symbol", "left_anti").unionByName(
                history.join(replay_symbols, "symbol", "left_semi")
            )
            state = state.join(replay_symbols, "symbol", "left_anti")
            stale_halts = halts.read(spark).join(replay_symbols, "symbol", "left_semi")

        new_phases = compute_phases(trades, state, rule)
        last_trades = trades.groupBy("symbol").agg(
            expr(f"max({_ARRIVAL_ORDER}) AS last_trade")
        )
        tombstones = stale_halts.withColumn("blocked_trades", lit(-1))
        changes = {
            halts: extract_halts(new_phases).unionByName(tombstones),
            phases: latest_per_key(new_phases, ["symbol"], ["since", "msg_id"]).join(
                last_trades, "symbol"
            ),
        }
        merge_together(changes, batch_id)

    trades = extract_stock_trades(messages).select(
        "symbol", "received_at", "msg_id", "price"
    )
    return halts.follow(trades, every, write_batch)
