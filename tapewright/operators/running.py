"""Running aggregates for keys with too many rows to process in a single task."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import lit

from tapewright.operators.ranking import SLICE_ID_COLUMN, range_partition_and_sort


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    aggregate: Callable[[str], Column],
    values: Mapping[str, Column],
    include_current: bool = True,
) -> DataFrame:
    """Add a running `aggregate` of each of `values`, partitioned by `keys` and sorted by `order`.

    `chunk` splits each key's rows into chunks and must be non-decreasing in `order`, e.g. a date.
    Each chunk is a separate window partition, seeded with one extra row that aggregates all earlier
    chunks. `aggregate` must therefore be able to merge its own partial results, as `F.sum`, `F.min`
    and `F.max` can.

    `df` is scanned twice.
    """
    chunked_df = df.withColumns({**values, "_chunk": chunk, "_is_row": lit(True)})
    prior_chunks_window = (
        Window.partitionBy(*keys)
        .orderBy("_chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_df = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(*(aggregate(name).alias(name) for name in values))
        .withColumns(
            {name: aggregate(name).over(prior_chunks_window) for name in values}
        )
        .withColumn("_is_row", lit(False))
    )
    running_window = (
        Window.partitionBy(*keys, "_chunk")
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0 if include_current else -1)
    )
    return (
        chunked_df.unionByName(seed_df, allowMissingColumns=True)
        .withColumns({name: aggregate(name).over(running_window) for name in values})
        .where("_is_row")
        .drop("_chunk", "_is_row")
    )


def with_bounded_sum(
    df: DataFrame,
    key_col: str,
    order: Sequence[str],
    delta_col: str,
    limit: int,
    output_col: str,
) -> DataFrame:
    """Add `output_col`, a running sum of preceding rows clamped to [-limit, limit] at every step.

    The integers in `delta_col` are summed from 0 for each value of the string column `key_col`.

    A clamped sum is path-dependent, but any sequence of deltas reduces to a single transform: add
    their total, then clamp to a floor and a ceiling. The first pass computes that transform for
    each sorted partition. Chaining them gives each partition's initial state for the second pass.
    """
    sorted_df = range_partition_and_sort(df, [key_col, *order])

    def summarise_last_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_key = transform = None
        for batch in batches:
            batch_transform = _scan_bounded_sums(
                batch[key_col], batch[delta_col], limit
            )[:, -1]
            is_same_key = (
                transform is not None and batch[key_col][-1].as_py() == last_key
            )
            last_key = batch[key_col][-1].as_py()
            transform = (
                _compose_transforms(transform, batch_transform)
                if is_same_key
                else batch_transform
            )
        if transform is not None:
            partition_id = batch[SLICE_ID_COLUMN][0].as_py()
            yield pa.record_batch(
                {"number": [partition_id], "name": [last_key], "effect": [transform]}
            )

    summaries_df = sorted_df.select(SLICE_ID_COLUMN, key_col, delta_col).mapInArrow(
        summarise_last_key, "number bigint, name string, effect array<bigint>"
    )
    initial_states, state = {}, (None, 0)
    # Safe to collect: one row per partition, regardless of input size.
    for partition_id, last_key, (total, floor, ceiling) in sorted(
        summaries_df.collect()
    ):
        initial_states[partition_id] = state
        running_sum = state[1] if state[0] == last_key else 0
        state = (last_key, max(floor, min(ceiling, running_sum + total)))

    def append_running_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_sum = None
        for batch in batches:
            if running_sum is None:
                current_key, running_sum = initial_states[
                    batch[SLICE_ID_COLUMN][0].as_py()
                ]
            running_sum = running_sum if batch[key_col][0].as_py() == current_key else 0
            total, floor, ceiling = _scan_bounded_sums(
                batch[key_col], batch[delta_col], limit
            )
            inclusive_sums = np.clip(running_sum + total, floor, ceiling)
            exclusive_sums = np.where(
                _key_boundary_mask(batch[key_col]),
                0,
                np.append(running_sum, inclusive_sums[:-1]),
            )
            current_key = batch[key_col][-1].as_py()
            running_sum = inclusive_sums[-1]
            yield batch.append_column(output_col, pa.array(exclusive_sums, pa.int64()))

    schema = sorted_df.withColumn(output_col, lit(None).cast("bigint")).schema
    return sorted_df.mapInArrow(append_running_sums, schema).drop(SLICE_ID_COLUMN)


def _scan_bounded_sums(keys: pa.Array, deltas: pa.Array, limit: int) -> np.ndarray:
    """Compute each row's cumulative (sum, floor, ceiling) with a Hillis-Steele prefix scan.

    At a key boundary the floor equals the ceiling, which resets the sum regardless of earlier rows.
    """
    clipped_deltas = deltas.to_numpy().clip(-2 * limit, 2 * limit)
    is_new_key = _key_boundary_mask(keys)
    bounds = (
        np.where(is_new_key, clipped_deltas.clip(-limit, limit), bound)
        for bound in (-limit, limit)
    )
    transforms = np.stack((clipped_deltas, *bounds)).astype(np.int64)
    stride = 1
    while stride < len(clipped_deltas):
        transforms[:, stride:] = _compose_transforms(
            transforms[:, :-stride], transforms[:, stride:]
        )
        stride *= 2
    return transforms


def _compose_transforms(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Compose two (sum, floor, ceiling) transforms, applying `first` and then `second`."""
    composed = first + second[0]
    composed[1:] = np.clip(composed[1:], second[1], second[2])
    return composed


def _key_boundary_mask(keys: pa.Array) -> np.ndarray:
    """Flag rows whose key differs from the previous row's. The first row is never flagged."""
    return np.diff(keys.dictionary_encode().indices.to_numpy(), prepend=0) != 0
