"""Discrete quantiles that return observed amounts without interpolation."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    posexplode,
    struct,
    when,
)

# Two-decimal amounts below this limit have at most 15 digits, so they round-trip through a double.
_DOUBLE_SAFE_LIMIT = 10**13


def exceeds_double_precision(amount: Column) -> Column:
    """Check whether a two-decimal amount could lose precision when cast to double."""
    return (amount >= _DOUBLE_SAFE_LIMIT) | (amount <= -_DOUBLE_SAFE_LIMIT)


def exact_quantiles(
    df: DataFrame,
    amount_col: str,
    queries: Sequence[tuple[Column, float]],
    ranges: int = 1_024,
) -> list:
    """Compute an exact quantile for each (condition, probability) pair in `queries`.

    Each result is the amount at index floor(probability * n) of the n sorted matching rows, or None
    if there is no such row. Only counts are sorted or shuffled: each pass builds a histogram with
    `ranges` buckets and narrows to the one containing the target rank, until all of its amounts are
    equal. `df` should be materialised, and amounts must not be null.
    """
    value = col(amount_col)

    def collect_histograms(bucket_exprs: Sequence[Column]) -> list:
        bucketed = df.select(value, posexplode(array(*bucket_exprs))).where(
            "col IS NOT NULL"
        )
        bucket_stats = bucketed.groupBy("pos", "col").agg(
            F.count("*"), F.min(value), F.max(value)
        )
        return sorted(bucket_stats.collect())

    def assign_bucket(query_id: int) -> Column:
        low, high = bounds[query_id]
        if low == high:
            return lit(None)
        normalised = (value - lit(low)).cast("double") / float(high - low)
        return when(
            queries[query_id][0] & value.between(low, high), floor(normalised * ranges)
        )

    bounds, ranks = [(None, None)] * len(queries), {}
    for query_id, _, count, low, high in collect_histograms(
        [when(condition, 0) for condition, _ in queries]
    ):
        ranks[query_id] = math.floor(queries[query_id][1] * count)
        if 0 <= ranks[query_id] < count:
            bounds[query_id] = low, high
    while any(low != high for low, high in bounds):
        remaining = dict(ranks)
        for query_id, _, count, low, high in collect_histograms(
            [*map(assign_bucket, range(len(queries)))]
        ):
            if 0 <= remaining[query_id] < count:
                ranks[query_id], bounds[query_id] = remaining[query_id], (low, high)
            remaining[query_id] -= count
    return [low for low, _ in bounds]


def restore_amounts(
    estimates: DataFrame,
    estimate_col: str,
    source: DataFrame,
    amount_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Convert each double in `estimate_col` back to the original `amount_col` value in its group.

    Spark's quantile sketch selects an observed value but stores it as a double. Most amounts are
    recovered with a cast; only the rare ones exceeding double precision are looked up in `source`.
    """
    amount_type = source.schema[amount_col].dataType
    large_amounts = (
        source.where(exceeds_double_precision(col(amount_col)))
        .groupBy(
            struct(*keys, col(amount_col).cast("double").alias(estimate_col)).alias(
                "_sought"
            )
        )
        .agg(F.min(amount_col).alias("_exact"))
    )
    return (
        estimates.withColumn("_sought", struct(*keys, estimate_col))
        .join(large_amounts, "_sought", "left")
        .withColumn(
            estimate_col, coalesce("_exact", col(estimate_col).try_cast(amount_type))
        )
        .drop("_sought", "_exact")
    )
