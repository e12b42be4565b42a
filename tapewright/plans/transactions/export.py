"""Export a large table to Parquet and reconcile the export against its source."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr

from tapewright.operators.merge import compare_row_counts
from tapewright.scratch import materialise
from tapewright.sources.appends import append_idempotent
from tapewright.sources.database import Database
from tapewright.sources.datasets import write_dataset

logger = logging.getLogger(__name__)

DEFAULT_BATCH_SIZE = 1_000_000


class Export(NamedTuple):
    """The result of an export: the written data, its file count and its row count."""

    stored: DataFrame
    batches: int
    rows: int


def export_rows(
    source_df: DataFrame,
    path: str,
    export_id: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Export:
    """Append `source_df` to `path` as gzip-compressed Parquet files of at most `batch_size` rows.

    Each task streams its partition directly to files. Rerunning with the same `export_id` completes
    an interrupted export and adds no rows to a completed one.
    """
    if batch_size < 1:
        raise ValueError("The batch size must be at least 1.")
    options = {"compression": "gzip", "maxRecordsPerFile": batch_size}
    exported_df = append_idempotent(source_df, path, export_id, options)
    batch_count, row_count = exported_df.agg(
        count_distinct("_metadata.file_name"), count("*")
    ).first()
    logger.info(
        "Export %s holds %d rows in %d batches in %s",
        export_id,
        row_count,
        batch_count,
        path,
    )
    return Export(exported_df, batch_count, row_count)


def export_database_table(
    spark: SparkSession,
    database: Database,
    table: str,
    path: str,
    export_id: str,
    partition_column: str = "transaction_id",
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> Export:
    """Export a database table with `export_rows`, reading ranges of `partition_column` in parallel."""
    return export_rows(
        database.read(spark, table, partition_column), path, export_id, batch_size
    )


def reconcile(
    source_df: DataFrame, exported_df: DataFrame, differences_path: str
) -> DataFrame:
    """Compare row counts and amounts per date and product, reporting missing and surplus rows.

    The table has no primary key, so whole rows are compared by occurrence count. Rows with
    mismatched counts are written to `differences_path`.
    """
    row_counts = materialise(
        compare_row_counts(source_df, exported_df, "source_copies", "export_copies")
    )
    write_dataset(row_counts.where("source_copies != export_copies"), differences_path)
    return row_counts.groupBy("transaction_date", "product_name").agg(
        expr("sum(source_copies) AS source_rows"),
        expr("sum(export_copies) AS export_rows"),
        expr("sum(greatest(source_copies - export_copies, 0)) AS missing_rows"),
        expr("sum(greatest(export_copies - source_copies, 0)) AS surplus_rows"),
        expr("coalesce(sum(amount_gbp * source_copies), 0) AS source_amount"),
        expr("coalesce(sum(amount_gbp * export_copies), 0) AS export_amount"),
    )
