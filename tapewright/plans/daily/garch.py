"""Per-symbol GARCH(1,1) models with variance targeting.

With V the symbol's mean squared log return, the variance is initialised to V and then follows
h' = V * (1 - alpha - beta) + alpha * r * r + beta * h.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ln

from tapewright.operators.series import rebatch_by_length, pack_series, to_padded_matrix
from tapewright.plans.daily.history import BAR_KEYS, with_returns

MAX_PERSISTENCE = 0.999

_RESULT_COLUMNS = ("alpha", "beta", "log_likelihood", "next_volatility")
_RETURNS_PER_BATCH = 32_000
_GRID_POINTS = 21
_NUM_STARTS = 4
# A local search converges when the log likelihood varies by less than this across all neighbours.
_CONVERGENCE_TOLERANCE = 0.01
_NEIGHBOUR_OFFSETS = np.array([(dx, dy) for dx in (0, -1, 1) for dy in (0, -1, 1)])


def fit_garch(bars: DataFrame, min_returns: int = 100) -> DataFrame:
    """Fit alpha and beta per symbol by maximum likelihood and forecast next-day volatility."""

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_length(batches, _RETURNS_PER_BATCH):
            returns, mask = to_padded_matrix(batch["values"])
            yield pa.record_batch(
                [
                    batch["name"],
                    mask.sum(axis=1),
                    *_maximise_likelihood(returns**2, mask),
                ],
                names=["symbol", "return_count", *_RESULT_COLUMNS],
            )

    returns = (
        with_returns(bars).where("growth IS NOT NULL").withColumn("r", ln("growth"))
    )
    series = pack_series(returns, *BAR_KEYS, "r").where(
        f"size(values) >= {min_returns} AND exists(values, r -> r != 0)"
    )
    schema = "symbol string, return_count bigint, " + ", ".join(
        f"{x} double" for x in _RESULT_COLUMNS
    )
    # Fitting is CPU-bound on small inputs, so partition by core count rather than data size.
    num_partitions = bars.sparkSession.sparkContext.defaultParallelism
    return (
        series.drop("days").repartition(num_partitions).mapInArrow(fit_batches, schema)
    )


def _maximise_likelihood(
    squared_returns: np.ndarray, mask: np.ndarray
) -> list[np.ndarray]:
    """Run a grid search, then hill-climb from each symbol's top local maxima until convergence.

    Splits and trading suspensions make the likelihood multimodal, so multiple starts are needed.
    """
    symbol_idx = np.arange(len(squared_returns))[:, None]
    axis = np.linspace(0, 1, _GRID_POINTS)
    grid = np.stack(np.meshgrid(axis, axis, indexing="ij"), axis=-1).reshape(-1, 2)
    log_lik, _ = _compute_log_likelihood(
        squared_returns, mask, *_to_garch_params(grid[None])
    )
    points = grid[_find_top_local_maxima(log_lik)]

    steps = np.full(points.shape[:2], axis[1] / 2)
    while len(active := np.flatnonzero(steps.any(axis=1))):
        trials = (
            points[active, :, None] + steps[active, :, None, None] * _NEIGHBOUR_OFFSETS
        ).clip(0, 1)
        params = _to_garch_params(trials.reshape(len(active), -1, 2))
        log_lik = _compute_log_likelihood(
            squared_returns[active], mask[active], *params
        )[0].reshape(trials.shape[:3])
        improved = log_lik.max(axis=2) - log_lik[..., 0] > _CONVERGENCE_TOLERANCE / 10
        best_trial_idx = log_lik.argmax(axis=2) * improved
        points[active] = trials[
            symbol_idx[: len(active)], np.arange(_NUM_STARTS), best_trial_idx
        ]
        steps[active] *= np.where(
            improved, 1, 0.5 * (np.ptp(log_lik, axis=2) > _CONVERGENCE_TOLERANCE)
        )

    alpha, beta = _to_garch_params(points)
    log_lik, next_variance = _compute_log_likelihood(squared_returns, mask, alpha, beta)
    best_idx = symbol_idx[:, 0], log_lik.argmax(axis=1)
    return [
        alpha[best_idx],
        beta[best_idx],
        log_lik[best_idx],
        np.sqrt(next_variance[best_idx]),
    ]


def _to_garch_params(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Map the unit square onto the feasible (alpha, beta), with finer resolution near the edges.

    The likelihood is steepest where alpha, beta or 1 - alpha - beta is small.
    """
    decay = (1 - MAX_PERSISTENCE) ** points[..., 0] ** 2
    persistence = np.minimum(1 - decay, MAX_PERSISTENCE - 1e-12)
    alpha_weight = points[..., 1] ** 3
    alpha = persistence * alpha_weight / (alpha_weight + (1 - points[..., 1]) ** 3)
    return alpha, np.maximum(persistence - alpha, 0)


def _find_top_local_maxima(log_lik: np.ndarray) -> np.ndarray:
    """Return the grid indices of the highest local maxima for each symbol."""
    surface = log_lik.reshape(-1, _GRID_POINTS, _GRID_POINTS).copy()
    # Exclude the two edges where alpha is 0, as both reduce to the same constant-variance model.
    surface[:, 0, :] = surface[:, :, 0] = -np.inf
    padded = np.pad(surface, ((0, 0), (1, 1), (1, 1)), constant_values=-np.inf)
    window_max = np.lib.stride_tricks.sliding_window_view(
        padded, (3, 3), axis=(1, 2)
    ).max(axis=(3, 4))
    local_maxima = np.where(surface >= window_max, surface, -np.inf).reshape(
        log_lik.shape
    )
    return np.argsort(-local_maxima, axis=1, kind="stable")[:, :_NUM_STARTS]


def _compute_log_likelihood(
    squared_returns: np.ndarray, mask: np.ndarray, alpha: np.ndarray, beta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log likelihood and next-day variance, each with shape (symbols, trials)."""
    long_run_variance = squared_returns.sum(axis=1, keepdims=True) / mask.sum(
        axis=1, keepdims=True
    )
    omega = long_run_variance * (1 - alpha - beta)
    variance = np.broadcast_to(long_run_variance, omega.shape).copy()
    deviance = np.zeros(omega.shape)
    for squared_return, is_valid in zip(
        squared_returns.T[:, :, None], mask.T[:, :, None]
    ):
        deviance += is_valid * (np.log(variance) + squared_return / variance)
        np.copyto(
            variance, omega + alpha * squared_return + beta * variance, where=is_valid
        )
    return -deviance / 2, variance
