"""Broadcast joins for small lookup tables and salted joins for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

MAX_BROADCAST_BYTES = 16 * 1024 * 1024
HOT_KEY_ROWS = 200


def broadcast_if_small(
    lookup: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint if `lookup` measures at most `max_bytes`; otherwise leave it to shuffle.

    Spark cannot estimate the size of a database table in advance, and would first shuffle the large
    side on a low-cardinality join key.
    """
    size_bytes = lookup.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    return broadcast(lookup) if size_bytes <= max_bytes else lookup


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot_key_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Run an inner or left join, salting hot keys to distribute their rows across tasks.

    A right join may add unmatched copies of a hot key's lookup rows, so group by key after it.
    """
    return SaltedRows(rows, keys, hot_key_rows).join(lookup, how)


class SaltedRows:
    """A DataFrame with precomputed hot keys, reusable across salted joins.

    A key is hot if its row count exceeds both half the average partition size and `hot_key_rows`.
    It is split into salt buckets of that threshold size, and its lookup rows are replicated once per
    bucket. There are therefore at most two hot keys per shuffle partition. `rows` must be
    materialised: it is read more than once, and a retried task needs the same row order to assign
    the same salts.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], hot_key_rows: int = HOT_KEY_ROWS
    ):
        self._rows = rows
        self._keys = list(keys)
        self._hot = None
        spark, row_count = rows.sparkSession, rows.count()
        if row_count > hot_key_rows:
            num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
            num_buckets = ceil(
                count("*") / max(row_count / (2 * num_partitions), hot_key_rows)
            )
            bucket_counts = rows.groupBy(xxhash64(*keys).alias("_key")).agg(
                num_buckets.alias("_pieces")
            )
            hot_keys = bucket_counts.where("_pieces > 1").toArrow()
            self._hot = (
                broadcast(spark.createDataFrame(hot_keys)) if len(hot_keys) else None
            )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        if self._hot is None:
            return self._rows.join(lookup, self._keys, how)
        num_buckets = coalesce("_pieces", lit(1))
        hashed_rows = self._rows.withColumn(
            "_salt", xxhash64(monotonically_increasing_id())
        )
        salted_rows = self._with_salt(hashed_rows, pmod("_salt", num_buckets))
        replicated_lookup = self._with_salt(
            lookup, explode(sequence(lit(0), num_buckets - 1))
        )
        return salted_rows.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        with_bucket_counts = df.withColumn("_key", xxhash64(*self._keys)).join(
            self._hot, "_key", "left"
        )
        return with_bucket_counts.withColumn("_salt", salt).drop("_key", "_pieces")
