"""Merging and comparing two versions of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    lit,
    struct,
    to_date,
    unix_date,
)

ACTIONS = ("inserted", "updated", "kept")


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert `source` into `target` by key. Source values overwrite target values, even when null.

    Keys must be unique on each side. Target-only columns are passed through, and `action` records
    whether the row was 'inserted', 'updated' or 'kept'.
    """
    value_cols = [name for name in source.columns if name not in keys]
    passthrough_cols = [name for name in target.columns if name not in source.columns]
    existing = target.select(
        *keys, struct(*value_cols).alias("_old"), *passthrough_cols
    )
    incoming = source.select(*keys, struct(*value_cols).alias("_new"))
    return existing.join(incoming, list(keys), "full").selectExpr(
        *keys,
        *(f"coalesce(_new, _old).{name} AS {name}" for name in value_cols),
        *passthrough_cols,
        """CASE WHEN _old IS NULL THEN 'inserted'
                WHEN _new IS NULL OR _new <=> _old THEN 'kept'
                ELSE 'updated' END AS action""",
    )


def filter_to_date_range(
    target: DataFrame, source: DataFrame, column: str
) -> DataFrame:
    """Filter `target` to the inclusive range of days `source` spans in a date or timestamp `column`.

    The bounds are literals to allow predicate pushdown. Returns no rows if `source` is empty.
    """
    day = unix_date(to_date(column))
    start, end = (
        date_from_unix_date(lit(bound).cast("int")).cast(target.schema[column].dataType)
        for bound in source.agg(F.min(day), F.max(day) + 1).first()
    )
    return target.where((col(column) >= start) & (col(column) < end))


def compare_row_counts(
    left: DataFrame, right: DataFrame, left_count_col: str, right_count_col: str
) -> DataFrame:
    """Return each distinct row of two keyless tables with its occurrence count on each side."""
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )
    return combined.groupBy(*left.columns).agg(
        expr("count_if(_is_left)").alias(left_count_col),
        expr("count_if(NOT _is_left)").alias(right_count_col),
    )
