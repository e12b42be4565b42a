"""Read and write balances as Parquet datasets. These jobs preserve all column values."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, expr, to_date, trunc
from pyspark.sql.types import DataType

from tapewright.functions.times import time_literal
from tapewright.sources.datasets import (
    Shape,
    compute_file_row_offsets,
    write_dataset,
    write_partitioned,
)
from tapewright.sources.files import require_no_path_overlap
from tapewright.sources.tables import SCHEMAS

SORT_COLUMNS = ("company_code", "as_of_date")


def read_balances(spark: SparkSession, path: str) -> DataFrame:
    """Read a balances dataset, either unpartitioned or partitioned by company.

    The explicit schema prevents a partition value such as '007' from being inferred as a number.
    """
    schema = DataType.fromDDL(SCHEMAS["balances"])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def filter_by_company(balances: DataFrame, company_code: str) -> DataFrame:
    """Filter to one company. Partition pruning applies if the dataset is partitioned by company."""
    return balances.where(col("company_code") == company_code)


def filter_after_cutoff(balances: DataFrame, cutoff: datetime) -> DataFrame:
    """Filter to rows strictly after `cutoff`. Predicate pushdown skips earlier row groups."""
    return balances.where(col("as_of_date") > time_literal(cutoff))


def extract_company(
    spark: SparkSession, input_path: str, output_path: str, company_code: str
) -> Shape:
    """Overwrite `output_path` with one company's rows from `input_path`."""
    require_no_path_overlap(spark, output_path, input_path)
    company_df = filter_by_company(read_balances(spark, input_path), company_code)
    return write_dataset(company_df, output_path)


def write_by_company(spark: SparkSession, input_path: str, output_path: str) -> Shape:
    """Write all balances partitioned by company, with gzip compression.

    An empty company code goes to the null partition and is read back as null. Rows are distributed
    by week so that a large company is written by many tasks.
    """
    require_no_path_overlap(spark, output_path, input_path)
    balances = read_balances(spark, input_path)
    week = trunc(to_date("as_of_date"), "week")
    return write_partitioned(balances, output_path, "company_code", spread_by=week)


def write_sorted(spark: SparkSession, input_path: str, output_path: str) -> Shape:
    """Write all balances globally sorted by company and date, nulls last."""
    require_no_path_overlap(spark, output_path, input_path)
    order = list(map(asc_nulls_last, SORT_COLUMNS))
    # Salt by input position so that a skewed (company, date) key can span many files.
    # The salt is excluded from the sort, which is much faster when it need not break ties.
    salt = expr("hash(_metadata.file_name, _metadata.row_index div 16)")
    sorted_df = (
        read_balances(spark, input_path)
        .withColumn("origin", salt)
        .repartitionByRange(*order, "origin")
        .drop("origin")
        .sortWithinPartitions(*order)
    )
    return write_dataset(sorted_df, output_path)


def describe_sorted_layout(spark: SparkSession, path: str) -> DataFrame:
    """Return the first physical row offset across files and the row count per company and date."""
    file_stats_df = (
        read_balances(spark, path)
        .groupBy(expr("_metadata.file_name AS file"), *SORT_COLUMNS)
        .agg(
            expr("min(_metadata.row_index) AS first_row"), expr("count(*) AS row_count")
        )
    )
    return (
        file_stats_df.join(compute_file_row_offsets(spark, path), "file")
        .groupBy(*SORT_COLUMNS)
        .agg(
            expr("min(rows_before + first_row) AS first_position"),
            expr("sum(row_count) AS row_count"),
        )
    )
