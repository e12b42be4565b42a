"""Distributed principal component analysis (PCA) for large numbers of daily series."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tapewright.operators.series import align_to_calendar
from tapewright.scratch import materialise

BLOCK_WIDTH = 96

_KEPT_BLOCKS = 4
_TOLERANCE = 1e-5
# Eigenvalues below this fraction of the largest are treated as rounding noise.
_NOISE_THRESHOLD = 1e-10


def leading_factors(
    series: DataFrame, num_factors: int, block_width: int = BLOCK_WIDTH
) -> DataFrame:
    """Return the leading principal components as (name, factor, loading, explained_share).

    The packed `series` form the rows of a matrix X. A factor's loadings are a unit eigenvector of
    X X' with a non-negative sum. That matrix is quadratic in the number of series, so the solver
    uses X'X, which has the same non-zero eigenvalues and one row per date. Each pass over the series
    multiplies it by `block_width` vectors, until every factor's residual is within tolerance.
    """
    series = materialise(series)
    # Collects only one row per calendar date.
    daily_stats = sorted(
        series.selectExpr("inline(arrays_zip(days, values))")
        .groupBy("days")
        .agg(expr("sum(values)"), expr("sum(values * values)"))
        .collect()
    )
    calendar, daily_sums, daily_sum_squares = np.array(daily_stats).reshape(-1, 3).T
    eigenvalues, eigenvectors = _eigenpairs(
        series, calendar, num_factors, max(block_width, num_factors)
    )
    weights = (
        eigenvectors
        * np.where(daily_sums @ eigenvectors < 0, -1, 1)
        / np.sqrt(eigenvalues)
    )
    explained_shares = eigenvalues / daily_sum_squares.sum()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            loadings = align_to_calendar(batch, calendar)[0] @ weights
            for index, share in enumerate(explained_shares):
                yield pa.record_batch(
                    {
                        "name": batch["name"],
                        "factor": np.full(len(batch), index + 1, dtype=np.int32),
                        "loading": loadings[:, index],
                        "explained_share": np.full(len(batch), share),
                    }
                )

    schema = "name string, factor int, loading double, explained_share double"
    return series.mapInArrow(project, schema)


def _eigenpairs(
    series: DataFrame, calendar: np.ndarray, count: int, block_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return up to `count` positive eigenvalues of X'X, largest first, and eigenvectors as columns.

    Uses a restarted block Krylov method that extends the leading Ritz vectors with their residuals.
    """
    num_dates = len(calendar)
    if not num_dates:
        return np.empty(0), np.empty((0, 0))
    basis = image = np.empty((num_dates, 0))
    residuals = np.random.default_rng(0).standard_normal((num_dates, block_width))
    while True:
        new_block = np.linalg.qr(np.hstack((basis, residuals)))[0][:, basis.shape[1] :]
        basis = np.hstack((basis, new_block))
        image = np.hstack((image, _gram_product(series, calendar, new_block)))
        values, vectors = np.linalg.eigh(basis.T @ image)
        top_indices = np.argsort(-values)[: _KEPT_BLOCKS * block_width]
        values = values[top_indices]
        basis = basis @ vectors[:, top_indices]
        image = image @ vectors[:, top_indices]
        residuals = (image - basis * values)[:, :block_width]
        leading = np.flatnonzero(values > _NOISE_THRESHOLD * values[0])[:count]
        residual_norms = np.linalg.norm(residuals[:, leading], axis=0)
        if (
            residual_norms
            <= _TOLERANCE * values[leading] + _NOISE_THRESHOLD * values[0]
        ).all():
            return values[leading], basis[:, leading]


def _gram_product(
    series: DataFrame, calendar: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute X'X @ `basis` by summing per-partition partial products for each date."""
    broadcast_basis = series.sparkSession.sparkContext.broadcast(basis)

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            values, _ = align_to_calendar(batch, calendar)
            total = total + values.T @ (values @ broadcast_basis.value)
        if np.ndim(total):
            yield pa.record_batch({"row": np.arange(len(total)), "values": list(total)})

    def sum_partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for row, values in zip(
                batch["row"].to_pylist(), batch["values"].to_numpy(False)
            ):
                totals[row] = totals.get(row, 0) + values
        if totals:
            yield pa.record_batch(
                {"row": list(totals), "values": list(totals.values())}
            )

    schema = "row bigint, values array<double>"
    sums = (
        series.mapInArrow(multiply_partition, schema)
        .repartition("row")
        .mapInArrow(sum_partials, schema)
    )
    product = (
        sums.toArrow().sort_by("row")["values"].combine_chunks().flatten().to_numpy()
    )
    broadcast_basis.unpersist()
    return product.reshape(basis.shape)
