"""Exact row indexes in a sort order, without a window over an entire table or group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from tapewright.scratch import materialise

SLICE_ID_COLUMN = "_slice"
_ROW_ID_COLUMN = "_serial"


def range_partition_and_sort(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID as `SLICE_ID_COLUMN`.

    Range boundaries are sampled, so the result is materialised to ensure that later passes and
    task retries see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return materialise(sorted_df.withColumn(SLICE_ID_COLUMN, spark_partition_id()))


def with_row_index(
    df: DataFrame, order: Sequence[Column | str], index_col: str, count_col: str
) -> DataFrame:
    """Add the 0-based row index in `order` as `index_col` and the row count as `count_col`."""
    sorted_df = range_partition_and_sort(df, order).withColumn(
        _ROW_ID_COLUMN, monotonically_increasing_id()
    )
    # Safe to collect: one row per partition, regardless of input size.
    partition_stats = (
        sorted_df.groupBy(SLICE_ID_COLUMN)
        .agg(F.min(_ROW_ID_COLUMN), count("*"))
        .collect()
    )
    offsets = ["0L"] * (
        1 + max((row[SLICE_ID_COLUMN] for row in partition_stats), default=0)
    )
    row_count = 0
    for partition_id, first_row_id, size in sorted(partition_stats):
        offsets[partition_id] = f"{row_count - first_row_id}L"
        row_count += size
    return sorted_df.select(
        *df.columns,
        expr(
            f"{_ROW_ID_COLUMN} + array({', '.join(offsets)})[{SLICE_ID_COLUMN}]"
        ).alias(index_col),
        lit(row_count).cast("bigint").alias(count_col),
    )


def with_group_row_index(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    index_col: str,
    count_col: str,
) -> DataFrame:
    """Add the 0-based row index per group as `index_col` and the group size as `count_col`.

    A large group spans many partitions, and only its per-partition counts are shuffled to a single
    task. Keys must not be null.
    """
    sorted_df = range_partition_and_sort(df, [*keys, *order])
    sorted_df = sorted_df.withColumn(_ROW_ID_COLUMN, monotonically_increasing_id())
    group_window = Window.partitionBy(*keys)
    preceding_count = F.sum("_size").over(group_window.orderBy(SLICE_ID_COLUMN)) - col(
        "_size"
    )
    offsets_df = (
        sorted_df.groupBy(*keys, SLICE_ID_COLUMN)
        .agg(F.min(_ROW_ID_COLUMN).alias("_first"), count("*").alias("_size"))
        .select(
            *keys,
            SLICE_ID_COLUMN,
            (preceding_count - col("_first")).alias("_shift"),
            F.sum("_size").over(group_window).alias(count_col),
        )
    )
    return sorted_df.join(offsets_df, [*keys, SLICE_ID_COLUMN]).select(
        *df.columns, expr(f"{_ROW_ID_COLUMN} + _shift").alias(index_col), count_col
    )
