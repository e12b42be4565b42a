"""Utilities for writing Parquet datasets and inspecting their files."""

import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    left,
    lit,
    regexp_replace,
    replace,
    substr,
    url_decode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType, StructType

from tapewright.operators.running import with_running_aggregate
from tapewright.sources.files import FileSystem

logger = logging.getLogger(__name__)

BYTES_PER_MB = 1024 * 1024


class Shape(NamedTuple):
    """Row and column counts of a written dataset."""

    rows: int
    columns: int


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    struct_type = DataType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        to_arrow_schema(struct_type).empty_table(), struct_type
    ).where("false")


def write_with_row_count(
    df: DataFrame, target: str, write_fn: Callable[[DataFrameWriter], None]
) -> Shape:
    """Write `df` to files or a table using `write_fn` and return its shape without a second pass."""
    observation = Observation()
    write_fn(df.observe(observation, expr("count(*) AS rows")).write)
    return log_shape(observation.get["rows"], df, target)


def log_shape(row_count: int, df: DataFrame, target: str) -> Shape:
    """Log and return the shape of the data written to `target`."""
    shape = Shape(row_count, len(df.columns))
    logger.info("Wrote %d rows of %d columns to %s", *shape, target)
    return shape


def write_dataset(df: DataFrame, path: str, compression: str = "snappy") -> Shape:
    """Overwrite the dataset at `path`."""
    return write_with_row_count(
        df,
        path,
        lambda writer: writer.parquet(path, "overwrite", compression=compression),
    )


def write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at `path` and read it back."""
    write_dataset(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_with_value_counts(
    df: DataFrame, path: str, column: str, values: Sequence[str]
) -> tuple[DataFrame, dict[str, int]]:
    """Like `write_and_read_back`, but also return the row count for each of `values` in `column`."""
    observation = Observation()
    count_exprs = (count_if(df[column] == value).alias(value) for value in values)
    written_df = write_and_read_back(df.observe(observation, *count_exprs), path)
    logger.info("Rows per %s in %s: %s", column, path, observation.get)
    return written_df, observation.get


def write_partitioned(
    df: DataFrame,
    path: str,
    partition_column: str,
    spread_by: Column,
    compression: str = "gzip",
) -> Shape:
    """Overwrite the dataset at `path`, partitioned by `partition_column`.

    `spread_by` salts each partition across tasks and should have a few dozen distinct values. Its
    cardinality caps the file count of small partitions; Spark further splits oversized buckets.
    """
    return write_with_row_count(
        df.withColumn("_share", spread_by)
        .hint("rebalance", partition_column, "_share")
        .drop("_share"),
        path,
        lambda writer: writer.parquet(path, "overwrite", partition_column, compression),
    )


def sort_across_files(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort `df` so that its output files, read in name order, are globally sorted.

    End `order_by` with a unique tiebreaker to avoid skew: rows with equal keys share a partition.
    """
    return df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)


class ValidationSplit(NamedTuple):
    """The accepted and rejected rows of a validated dataset."""

    accepted: DataFrame
    rejected: DataFrame
    rejected_count: int


def write_with_rejects(
    df: DataFrame, path: str, is_rejected: Column
) -> ValidationSplit:
    """Write `df` to `path` in one pass, partitioned into `rejected=false` and `rejected=true`."""
    flagged_df = df.withColumn("rejected", is_rejected)
    observation = Observation()
    observed_df = flagged_df.observe(
        observation, expr("count(*) AS rows"), expr("count_if(rejected) AS bad")
    )
    observed_df.write.parquet(path, "overwrite", "rejected")
    counts = observation.get
    logger.info("Wrote %d rows to %s", counts["rows"] - counts["bad"], path)
    if counts["bad"]:
        logger.warning("Set aside %d rows in %s/rejected=true", counts["bad"], path)
    written_df = df.sparkSession.read.schema(flagged_df.schema).parquet(path)
    return ValidationSplit(
        written_df.where("NOT rejected").drop("rejected"),
        written_df.where("rejected").drop("rejected"),
        counts["bad"],
    )


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the name, size and row count of each non-empty data file in the dataset at `path`.

    No data columns are read. Names are relative to `path`, or the base name if `path` is a file.
    """
    fs = FileSystem(spark, path)
    absolute_path = fs.absolute(path)
    base_folder = (
        absolute_path.rpartition("/")[0] if fs.is_file(path) else absolute_path
    )
    # File paths are URIs, where '+' is literal. Escape it so url_decode does not turn it into a space.
    encoded_path = regexp_replace("file_path", r"\A[^/]*(//[^/]*)?", "")
    decoded_path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    size_mb = col("file_size").cast("decimal(20,0)") / BYTES_PER_MB
    return (
        spark.read.parquet(path, recursiveFileLookup=True)
        .groupBy("_metadata.file_path", "_metadata.file_size")
        .agg(expr("count(*) AS row_count"))
        .select(
            substr(decoded_path, lit(len(base_folder) + 2)).alias("file_name"),
            col("file_size").alias("size_bytes"),
            size_mb.cast("decimal(18,2)").alias("size_mb"),
            "row_count",
        )
    )


def compute_file_row_offsets(spark: SparkSession, path: str) -> DataFrame:
    """Compute the row offset (`rows_before`) of each `file` in an unpartitioned dataset, in name order."""
    row_counts = (
        spark.read.parquet(path)
        .groupBy(col("_metadata.file_name").alias("file"))
        .count()
    )
    file_prefix = left("file", lit(len("part-000")))
    running_totals = with_running_aggregate(
        row_counts, [], ["file"], file_prefix, F.sum, {"rows": col("count")}
    )
    return running_totals.selectExpr("file", "rows - count AS rows_before")
