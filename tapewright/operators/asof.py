"""Skew-tolerant as-of join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, xxhash64

from tapewright.operators.ranking import SLICE_ID_COLUMN, range_partition_and_sort
from tapewright.operators.running import with_running_aggregate


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    match_col: str,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its timestamp.

    Returns `left` plus the struct column `match_col`, which is null for unmatched rows. Lookback is
    unbounded. Timestamp ties go to the right row with the greatest remaining columns, in order.

    Both sides are range-partitioned together into similarly sized slices, which may split rows with
    the same key and timestamp. The last right row of each slice is carried forward to the next.
    Range partitioning samples its input, so both sides should be materialised.
    """
    join_cols = [*keys, time_col]
    value_cols = [name for name in right.columns if name not in join_cols]
    candidates = right.dropna(subset=join_cols).select(
        *join_cols, struct(time_col, *value_cols).alias(match_col)
    )
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        candidates, allowMissingColumns=True
    )
    partitioned = range_partition_and_sort(
        combined, [*join_cols, "_is_left", xxhash64(*combined.columns)]
    )
    order_by = [time_col, "_is_left"]
    agg_inputs = {match_col: col(match_col)}
    matched = with_running_aggregate(
        partitioned, keys, order_by, col(SLICE_ID_COLUMN), F.max, agg_inputs
    )
    return matched.where("_is_left").select(*left.columns, match_col)
