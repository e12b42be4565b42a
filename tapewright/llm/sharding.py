"""Write a corpus as equal-sized, randomly ordered shards using a two-pass external shuffle.

The first pass partitions records by a seeded hash into buckets that fit in memory. The second
applies a Fisher-Yates shuffle to each bucket and writes it. The concatenated buckets form a uniform
permutation of the corpus, and the shards are equal-sized contiguous ranges of that permutation.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import StructType

from tapewright.llm.arrays import sizes_to_offsets
from tapewright.llm.tables import text_or_empty
from tapewright.operators.joins import broadcast_if_small
from tapewright.scratch import materialise_as_parquet

BUCKET_BYTES = 32 << 20


def write_shards(
    documents_df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write the documents to the new directory `path`, partitioned by shard, and return the rows.

    Each row has a `shard`, a consecutive zero-based `slot` within that shard, and the input row
    nested in a `record` struct to avoid column name collisions. Shard row counts differ by at most
    one. The order depends on the rows, `seed` and `bucket_bytes`, not on the input partitioning, so
    task retries produce the same output.

    Nulls, empty texts and duplicate rows are preserved, and a text may exceed the bucket size.
    Empty input produces no rows.
    """
    spark = documents_df.sparkSession
    metadata_json = to_json(struct("*").withField("text", col("text").isNull()))
    records_df = documents_df.select(
        struct("*").alias("record"),
        xxhash64(lit(seed), "text", metadata_json).alias("key"),
        (octet_length(text_or_empty()) + octet_length(metadata_json)).alias("size"),
    )
    key_stats_df = materialise_as_parquet(
        records_df.groupBy("key").agg(
            count("*").alias("copies"), F.sum("size").alias("bytes")
        ),
        "shard_census",
    )
    num_buckets = (key_stats_df.agg(F.sum("bytes")).first()[0] or 0) // bucket_bytes + 1
    records_df, key_stats_df = _salt_hot_keys(
        records_df, key_stats_df, bucket_bytes // 4
    )

    bucket_col = pmod("key", lit(num_buckets)).cast("int").alias("bucket")
    # Collects only one row count per second-pass task to the driver.
    bucket_counts = (
        key_stats_df.groupBy(bucket_col).agg(F.sum("copies").alias("rows")).toArrow()
    )
    bucket_sizes = np.zeros(num_buckets, np.int64)
    bucket_sizes[bucket_counts["bucket"].to_numpy()] = bucket_counts["rows"].to_numpy()
    bucket_offsets = spark.sparkContext.broadcast(sizes_to_offsets(bucket_sizes))
    shard_offsets = -(np.arange(num_shards) * -bucket_sizes.sum() // num_shards)

    def shuffle_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (buffered_batches := list(batches)):
            return
        table = pa.Table.from_batches(buffered_batches)
        bucket_id = table["bucket"][0].as_py()
        order = np.argsort(table["key"].to_numpy())
        # NumPy's in-place shuffle is Fisher-Yates.
        np.random.default_rng([seed % 2**64, bucket_id]).shuffle(order)
        positions = bucket_offsets.value[bucket_id] + np.arange(len(order))
        shard_ids = np.searchsorted(shard_offsets, positions, "right") - 1
        columns = {
            "shard": shard_ids.astype(np.int32),
            "slot": positions - shard_offsets[shard_ids],
            "record": table["record"].take(order),
        }
        yield from pa.table(columns).to_batches()

    schema = (
        StructType()
        .add("shard", "integer")
        .add("slot", "long")
        .add(records_df.schema["record"])
    )
    bucketed_df = records_df.select("record", "key", bucket_col).repartitionById(
        num_buckets, "bucket"
    )
    shuffled_df = bucketed_df.mapInArrow(shuffle_bucket, schema).sortWithinPartitions(
        "shard", "slot"
    )
    shuffled_df.write.partitionBy("shard").parquet(path)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def _salt_hot_keys(
    records_df: DataFrame, key_stats_df: DataFrame, threshold_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Salt the keys of heavily duplicated rows, which would otherwise overload a single bucket."""
    is_hot_key = (col("copies") > 1) & (col("bytes") > threshold_bytes)
    hot_keys_df = key_stats_df.where(is_hot_key).select("key")
    if hot_keys_df.isEmpty():
        return records_df, key_stats_df
    hot_keys_df = broadcast_if_small(hot_keys_df)
    duplicate_counts_df = (
        records_df.join(hot_keys_df, "key", "left_semi")
        .groupBy(*records_df.columns)
        .count()
    )
    rows_per_chunk = ceil(threshold_bytes / col("size"))
    max_salt = col("count") - 1
    salts = sequence("first", least(col("first") + rows_per_chunk - 1, max_salt))
    salted_df = (
        materialise_as_parquet(duplicate_counts_df, "shard_floods")
        .withColumn("first", explode(sequence(lit(0), max_salt, rows_per_chunk)))
        .repartition("key", "first")
        .withColumn("copy", explode(salts))
        .select("record", xxhash64("key", "copy").alias("key"), "size")
    )
    return (
        records_df.join(hot_keys_df, "key", "left_anti").unionByName(salted_df),
        key_stats_df.where(~is_hot_key).union(salted_df.select("key", lit(1), "size")),
    )
