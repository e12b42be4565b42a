"""Circuit breaker that halts a stock when its price moves too far from its reference price.

Trades are processed in arrival order. A stock's first trade sets its reference price. A trade that
breaches the price band starts a halt, during which further trades are blocked, and the first trade
after the halt sets a new reference price.

This scan is sequential, but a high-volume symbol must not end up in a single task. To avoid that
skew, trades are range-partitioned into equal-sized slices, and each slice is scanned separately,
starting from the closing phase of the previous slice.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    spark_partition_id,
    timestamp_micros,
    unix_micros,
)

from tapewright.functions.times import from_instant, to_instant
from tapewright.operators.ranking import SLICE_ID_COLUMN
from tapewright.scratch import materialise, passing_folder

# Prices are compared at this decimal scale so that floating-point error cannot trigger a halt.
_DECIMALS = 8
_TICK = Decimal(10) ** -_DECIMALS
_SORT_COLUMNS = ("symbol", "is_trade", "since", "msg_id")
_PHASE_SCHEMA = """
    symbol string, since bigint, msg_id bigint, price double, level double,
    reference_price double, blocked_trades bigint"""


@dataclass(frozen=True)
class BreakerRule:
    """Halt for `pause` when the price deviates from the reference by a fraction `move` or more."""

    move: Decimal = Decimal("0.05")
    pause: timedelta = timedelta(minutes=5)


class _Phase(NamedTuple):
    """Task-local state of a trading period or halt, described by the trade that started it.

    `since` is in epoch microseconds, `level` is the rounded price, and a `reference_price` of 0
    represents null.
    """

    symbol: str
    since: int
    msg_id: int
    price: float
    level: float
    reference_price: float
    blocked_trades: int

    @property
    def halted(self) -> bool:
        return self.reference_price > 0

    def limits(self, rule: BreakerRule) -> tuple[float, float, float]:
        """Return the (lower, upper, deadline) limits; a trade that reaches one ends the phase."""
        if self.halted:
            return (
                -math.inf,
                math.inf,
                self.since + rule.pause // timedelta(microseconds=1),
            )
        reference = Decimal(repr(self.level))
        threshold = math.ceil(reference * rule.move / _TICK) * _TICK
        return float(reference - threshold), float(reference + threshold), math.inf

    def after(self, num_trades: int) -> "_Phase":
        """Return the phase after `num_trades` more trades, counting them as blocked if halted."""
        return (
            self._replace(blocked_trades=self.blocked_trades + num_trades)
            if self.halted
            else self
        )


def compute_phases(
    trades: DataFrame, current_phases: DataFrame, rule: BreakerRule
) -> DataFrame:
    """Compute all phases of the symbols in `trades`, resuming from `current_phases`.

    A phase is (symbol, since, msg_id, price, reference_price, blocked_trades), described by the
    trade that started it. During a halt, `reference_price` is the breached reference; otherwise it
    is null and `price` is the reference. `trades` should already be materialised.
    """
    trades = trades.selectExpr("symbol", "received_at AS since", "msg_id", "price")
    combined = (
        current_phases.join(trades.select("symbol").distinct(), "symbol", "left_semi")
        .unionByName(trades, allowMissingColumns=True)
        .withColumns(
            {
                "is_trade": isnull("blocked_trades"),
                "since": unix_micros(to_instant(col("since"))),
                "level": F.round("price", _DECIMALS),
            }
        )
        .fillna(0, ["reference_price", "blocked_trades"])
        .select("is_trade", *_Phase._fields)
    )
    with passing_folder(trades.sparkSession, "halts") as temp_dir:
        partitioned = combined.repartitionByRange(*_SORT_COLUMNS).withColumn(
            SLICE_ID_COLUMN, spark_partition_id()
        )
        partitioned.write.parquet(f"{temp_dir}/slices", partitionBy=SLICE_ID_COLUMN)
        slices = trades.sparkSession.read.schema(partitioned.schema).parquet(
            f"{temp_dir}/slices"
        )
        # A phase spanning several slices is emitted by each, with a running blocked trade count.
        return materialise(
            _scan_slices(slices, _resolve_opening_phases(slices, rule), rule)
            .groupBy("symbol", "since", "msg_id", "price", "reference_price")
            .agg(expr("max(blocked_trades) AS blocked_trades"))
            .withColumn("since", from_instant(timestamp_micros("since")))
            .withColumn("reference_price", expr("nullif(reference_price, 0)"))
        )


def extract_halts(phases: DataFrame) -> DataFrame:
    """Return the halt phases, with the direction of the price move that triggered each one."""
    return phases.where("reference_price IS NOT NULL").selectExpr(
        "msg_id",
        "symbol",
        "since AS halted_at",
        "price",
        "reference_price",
        "if(price > reference_price, 'up', 'down') AS direction",
        "blocked_trades",
    )


def _resolve_opening_phases(
    slices: DataFrame, rule: BreakerRule
) -> dict[int, _Phase | None]:
    """Return the opening phase of each slice, or None for a slice that starts with a new symbol.

    A slice is skipped if its price range and last arrival time cannot end its opening phase. Other
    slices are scanned once, as soon as their opening phase is known; each pass reads only those.
    """
    # Collects one row per range partition, regardless of input size.
    slice_stats = sorted(
        slices.groupBy(col(SLICE_ID_COLUMN).alias("number"))
        .agg(
            expr("min(symbol) AS first_symbol"),
            expr("max(symbol) AS last_symbol"),
            expr("min(level) AS low"),
            expr("max(level) AS high"),
            expr("max(since) AS until"),
            expr("count(*) AS trades"),
        )
        .collect()
    )
    closing_phases = {}
    while True:
        opening_phases, pending_ids = _propagate_phases(
            slice_stats, closing_phases, rule
        )
        if len(opening_phases) == len(slice_stats):
            return opening_phases
        scanned = _scan_slices(
            slices.where(col(SLICE_ID_COLUMN).isin(pending_ids)),
            opening_phases,
            rule,
            only_last=True,
        )
        closing_phases |= {
            slice_id: _Phase(*phase) for *phase, slice_id in scanned.collect()
        }


def _propagate_phases(
    slice_stats: Sequence[Row], closing_phases: Mapping[int, _Phase], rule: BreakerRule
) -> tuple[dict[int, _Phase | None], list[int]]:
    """Return the opening phases implied by `closing_phases`, and the slice ids to scan next."""
    opening_phases, pending_ids = {}, []
    symbol, is_resolved, phase = None, True, None
    for stats in slice_stats:
        if stats.first_symbol != symbol:
            is_resolved, phase = True, None
        if is_resolved:
            opening_phases[stats.number] = phase
        symbol = stats.last_symbol
        is_single_symbol = stats.first_symbol == symbol
        if stats.number in closing_phases:
            is_resolved = True
            phase = closing_phases[stats.number]
        elif (
            is_resolved
            and phase
            and is_single_symbol
            and _phase_spans_slice(phase, stats, rule)
        ):
            phase = phase.after(stats.trades)
        elif is_resolved or not is_single_symbol:
            pending_ids.append(stats.number)
            is_resolved = False
    return opening_phases, pending_ids


def _phase_spans_slice(phase: _Phase, stats: Row, rule: BreakerRule) -> bool:
    lower, upper, deadline = phase.limits(rule)
    return lower < stats.low and stats.high < upper and stats.until < deadline


def _scan_slices(
    slices: DataFrame,
    opening_phases: Mapping[int, _Phase | None],
    rule: BreakerRule,
    only_last: bool = False,
) -> DataFrame:
    """Return the phases of each slice, or only its closing phase if `only_last` is set."""

    def scan_slice(trades: pa.Table) -> pa.Table:
        slice_id = trades[SLICE_ID_COLUMN][0].as_py()
        trades = trades.sort_by([(name, "ascending") for name in _SORT_COLUMNS])
        phases = [*_iter_phases(opening_phases.get(slice_id), trades, rule)][
            -1 if only_last else 0 :
        ]
        columns = [*map(pa.array, zip(*phases)), pa.repeat(slice_id, len(phases))]
        return pa.table(columns, names=[*_Phase._fields, SLICE_ID_COLUMN])

    return slices.groupBy(SLICE_ID_COLUMN).applyInArrow(
        scan_slice, f"{_PHASE_SCHEMA}, {SLICE_ID_COLUMN} bigint"
    )


def _iter_phases(
    phase: _Phase | None, trades: pa.Table, rule: BreakerRule
) -> Iterator[_Phase]:
    """Yield successive phases from sorted trades. Each trade row has the fields of a `_Phase`."""
    columns = [trades[name].combine_chunks() for name in _Phase._fields]
    times = trades["since"].to_numpy()
    prices = trades["level"].to_numpy()
    symbol_ids = columns[0].dictionary_encode().indices.to_numpy()

    def start_phase_at(idx: int) -> _Phase:
        return _Phase(*(column[idx].as_py() for column in columns))

    for idx, stop in pairwise(
        [0, *(np.flatnonzero(np.diff(symbol_ids)) + 1).tolist(), len(symbol_ids)]
    ):
        if phase is None or phase.symbol != columns[0][idx].as_py():
            phase, idx = start_phase_at(idx), idx + 1
        while True:
            num_trades = _count_trades_within_limits(
                phase.limits(rule), times[idx:stop], prices[idx:stop]
            )
            yield phase.after(num_trades)
            if idx + num_trades == stop:
                break
            breached_reference = 0.0 if phase.halted else phase.price
            phase = start_phase_at(idx + num_trades)._replace(
                reference_price=breached_reference
            )
            idx += num_trades + 1


def _count_trades_within_limits(
    limits: tuple[float, ...], times: np.ndarray, prices: np.ndarray
) -> int:
    """Count trades before one reaches a limit. Chunks grow geometrically to keep the scan linear."""
    lower, upper, deadline = limits
    start = 0
    while start < len(times):
        chunk = slice(start, 2 * start + 256)
        reaches_limit = (
            (prices[chunk] <= lower)
            | (prices[chunk] >= upper)
            | (times[chunk] >= deadline)
        )
        if reaches_limit.any():
            return start + int(reaches_limit.argmax())
        start = chunk.stop
    return len(times)
