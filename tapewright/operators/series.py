"""Daily time series packed into one row per series for processing with NumPy."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct, unix_date


def pack_series(
    df: DataFrame, name_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Collect each series into a (name, days, values) row, with both arrays sorted by date.

    Days are counted from 1970-01-01. `df` must have one row per name and date, so array length is
    bounded by the date range.
    """
    point = struct(
        unix_date(date_col).alias("day"), col(value_col).cast("double").alias("value")
    )
    return (
        df.groupBy(col(name_col).alias("name"))
        .agg(sort_array(collect_list(point)).alias("points"))
        .selectExpr("name", "points.day AS days", "points.value AS values")
    )


def align_to_calendar(
    series: pa.RecordBatch, calendar: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Convert packed series to a matrix with one column per day of the sorted `calendar`.

    Returns the values, with gaps filled with 0, and a mask that is 1 where a value is present.
    """
    row_indices = np.repeat(np.arange(len(series)), series["days"].value_lengths())
    col_indices = np.searchsorted(calendar, series["days"].flatten())
    values, valid_mask = np.zeros((2, len(series), len(calendar)))
    values[row_indices, col_indices] = series["values"].flatten()
    valid_mask[row_indices, col_indices] = 1
    return values, valid_mask


def rebatch_by_length(
    batches: Iterator[pa.RecordBatch], target_cells: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of similar-length packed series, each about `target_cells` once padded."""
    for batch in batches:
        lengths = batch["values"].value_lengths().to_numpy()
        remaining = np.argsort(-lengths, kind="stable")
        while len(remaining):
            indices, remaining = np.split(
                remaining, [max(1, target_cells // lengths[remaining[0]])]
            )
            yield batch.take(indices)


def to_padded_matrix(series: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix with one series per row, right-padded with zeros, and its validity mask."""
    lengths = series.value_lengths().to_numpy()
    valid_mask = np.arange(lengths.max(initial=0)) < lengths[:, None]
    values = np.zeros(valid_mask.shape)
    values[valid_mask] = series.flatten()
    return values, valid_mask
