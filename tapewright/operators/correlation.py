"""Exact top-k correlation search across time series."""

import math
from itertools import combinations_with_replacement, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from tapewright.operators.latest import top_per_key
from tapewright.operators.series import align_to_calendar
from tapewright.scratch import materialise

_PEER_SCHEMA = (
    "name string, peer string, correlation double, common_dates bigint, score double"
)
# Correlations that agree to this many decimals are tied, so rounding noise cannot reorder them.
_SCORE_DECIMALS = 9
# A variance below this fraction of the mean square is unreliable due to catastrophic cancellation.
_CANCELLATION_TOLERANCE = 1e-5


def top_correlated(
    series: DataFrame,
    num_peers: int,
    min_common_dates: int,
    block_size: int = 32_768,
    matrix_size: int = 1_024,
) -> DataFrame:
    """Find the top `num_peers` peers by Pearson correlation for each of the packed `series`.

    Each pair is compared on its overlapping dates. It qualifies if there are at least
    `min_common_dates` and neither series is constant over them. Returns
    (name, peer_rank, peer, correlation, common_dates).

    An exact result requires scoring every pair, but the cross join is never materialised. Series
    are hashed into blocks of up to about `block_size`. Each task scores a tile (a pair of blocks)
    by multiplying matrices of `matrix_size` series, and emits only the top candidates per series.
    """
    series = materialise(series)
    num_series = series.count()
    num_cores = series.sparkSession.sparkContext.defaultParallelism
    min_blocks_for_parallelism = math.isqrt(4 * num_cores)
    num_blocks = max(math.ceil(num_series / block_size), min_blocks_for_parallelism)
    num_tiles = num_blocks * (num_blocks + 1) // 2

    def score_tile(tile: pa.Table) -> pa.Table:
        return _top_peers_in_tile(tile, num_peers, min_common_dates, matrix_size)

    candidates = (
        series.withColumn("block", pmod(xxhash64("name"), lit(num_blocks)))
        .selectExpr("*", f"explode(sequence(0L, {num_blocks - 1})) AS other")
        .selectExpr("*", "least(block, other) AS low", "greatest(block, other) AS high")
        .withColumn("tile", expr("int(high * (high + 1) div 2 + low)"))
        .repartitionById(max(num_cores, num_tiles // 2), "tile")
        .groupBy("tile")
        .applyInArrow(score_tile, _PEER_SCHEMA)
    )
    top_peers = top_per_key(
        candidates, ["name"], [desc("score"), "peer"], num_peers, "peer_rank"
    )
    return top_peers.select("name", "peer_rank", "peer", "correlation", "common_dates")


def _top_peers_in_tile(
    tile: pa.Table, num_peers: int, min_common_dates: int, matrix_size: int
) -> pa.Table:
    (series,) = tile.sort_by("name").combine_chunks().to_batches()
    calendar = np.unique(series["days"].flatten())
    block_ids = series["block"].to_numpy()
    low = series["low"][0].as_py()
    high = series["high"][0].as_py()
    low_chunks, high_chunks = (
        np.array_split(indices, len(indices) // matrix_size + 1)
        for indices in (
            np.flatnonzero(block_ids == low),
            np.flatnonzero(block_ids == high),
        )
    )
    candidates = []
    pairs = (
        combinations_with_replacement(low_chunks, 2)
        if low == high
        else product(low_chunks, high_chunks)
    )
    for left, right in pairs:
        x, y = (
            align_to_calendar(series.take(indices), calendar)
            for indices in (left, right)
        )
        correlation, overlap = _correlations(*x, *y, min_common_dates)
        directions = [
            (left, right, correlation, overlap),
            (right, left, correlation.T, overlap.T),
        ]
        if left is right:
            # Mirror one triangle so that corr(a, b) and corr(b, a) are bitwise identical.
            symmetric = np.where(
                np.tri(len(left), dtype=bool), correlation, correlation.T
            )
            np.fill_diagonal(symmetric, np.nan)
            directions = [(left, right, symmetric, overlap)]
        candidates += [
            _top_peers_per_row(series["name"], *direction, num_peers)
            for direction in directions
        ]
    return pa.concat_tables(candidates)


def _correlations(
    x: np.ndarray,
    has_x: np.ndarray,
    y: np.ndarray,
    has_y: np.ndarray,
    min_common_dates: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return pairwise row correlations of `x` and `y` (NaN if ineligible) and overlap counts."""
    overlap = has_x @ has_y.T
    has_min_overlap = overlap >= min_common_dates
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    square_x = overlap * ((x * x) @ has_y.T)
    square_y = overlap * (has_x @ (y * y).T)
    scaled_var_x = square_x - sum_x**2
    scaled_var_y = square_y - sum_y**2
    is_stable = (scaled_var_x > _CANCELLATION_TOLERANCE * square_x) & (
        scaled_var_y > _CANCELLATION_TOLERANCE * square_y
    )
    with np.errstate(divide="ignore", invalid="ignore"):
        correlation = (overlap * (x @ y.T) - sum_x * sum_y) / np.sqrt(
            scaled_var_x * scaled_var_y
        )
    correlation[~(has_min_overlap & is_stable)] = np.nan
    for row, column in np.argwhere(
        has_min_overlap & ~is_stable & (square_x > 0) & (square_y > 0)
    ):
        overlap_mask = has_x[row] * has_y[column] > 0
        x_values = x[row, overlap_mask]
        y_values = y[column, overlap_mask]
        if np.ptp(x_values) > 0 and np.ptp(y_values) > 0:
            correlation[row, column] = np.corrcoef(x_values, y_values)[0, 1]
    return correlation.clip(-1, 1), overlap


def _top_peers_per_row(
    names: pa.Array,
    rows: np.ndarray,
    columns: np.ndarray,
    correlation: np.ndarray,
    overlap: np.ndarray,
    num_peers: int,
) -> pa.Table:
    """Select the top `num_peers` per row. Columns are sorted by name, so ties break by name."""
    scores = correlation.round(_SCORE_DECIMALS)
    remaining = np.ascontiguousarray(np.where(np.isnan(scores), -np.inf, scores))
    selected = np.zeros(scores.shape, dtype=bool)
    for _ in range(min(num_peers, len(columns))):
        max_indices = np.arange(len(rows)), remaining.argmax(axis=1)
        selected[max_indices] |= remaining[max_indices] > -np.inf
        remaining[max_indices] = -np.inf
    row, column = selected.nonzero()
    return pa.table(
        {
            "name": names.take(rows[row]),
            "peer": names.take(columns[column]),
            "correlation": correlation[row, column],
            "common_dates": overlap[row, column].astype(np.int64),
            "score": scores[row, column],
        }
    )
