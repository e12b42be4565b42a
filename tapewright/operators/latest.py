"""Latest-record deduplication and top-N selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    max_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the greatest `order_by` values.

    A single ordering column must not be null. With multiple columns, nulls sort lowest.

    Implemented as an aggregation, so superseded rows are dropped map-side before the shuffle and
    streaming DataFrames are supported.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Avoiding a struct lets Spark use hash aggregation and prune unused columns.
        latest_values = (max_by(name, order_by[0]).alias(name) for name in value_cols)
        return grouped.agg(
            F.max(order_by[0]).alias(order_by[0]), *latest_values
        ).select(*df.columns)
    latest = grouped.agg(F.max(struct(*order_by, *value_cols)).alias("_latest"))
    return latest.select(*keys, "_latest.*").select(*df.columns)


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, numbered from 1 in `rank_col`.

    Spark applies the limit before and after the shuffle, so a hot key shuffles few rows.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_col, row_number().over(window)).where(
        col(rank_col) <= limit
    )


def top_rows(
    df: DataFrame, order_by: Sequence[str], limit: int, rank_col: str
) -> DataFrame:
    """Return the first `limit` rows by ascending `order_by`, prepending a 1-based `rank_col`."""
    other_cols = [name for name in df.columns if name not in order_by]
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(struct(*order_by, *other_cols))).alias("_rows"))
        .select(posexplode("_rows").alias("_position", "_row"))
        .select(
            (col("_position") + 1).alias(rank_col),
            *(f"_row.{name}" for name in df.columns),
        )
    )
