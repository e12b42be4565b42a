"""Inspect a stream's output table by path, independently of the streaming query."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc, lit, struct

from tapewright.operators.latest import top_per_key
from tapewright.scratch import materialise
from tapewright.sources.files import FileSystem
from tapewright.streaming.live_table import PART

logger = logging.getLogger(__name__)


def read_table_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """Read the table at `path`, or return None if the stream has not written any rows yet."""
    fs = FileSystem(spark, path)
    if not fs.find(path, "{*=*,*.parquet}"):
        return None
    return spark.read.parquet(path).drop(PART)


def get_latest_rows(
    df: DataFrame, key_cols: Sequence[str], order_col: str, n: int = 5
) -> DataFrame:
    """Return the latest `n` rows by `order_col` for each combination of `key_cols`.

    `recency` is 1 for the latest row; `key_rows` and `table_rows` are the per-key and total row
    counts. The result is materialised, so later micro-batches do not change it.
    """
    key = struct(lit(0).alias("_all"), *key_cols).alias("_key")
    keyed_df = df.select(key, "*")
    total_rows = df.count()
    logger.info("The table holds %d rows", total_rows)
    key_counts = keyed_df.groupBy("_key").agg(count("*").alias("key_rows"))
    latest_df = top_per_key(keyed_df, ["_key"], [desc(order_col)], n, "recency").join(
        key_counts, "_key"
    )
    return materialise(
        latest_df.drop("_key").withColumn("table_rows", lit(total_rows).cast("bigint"))
    )
