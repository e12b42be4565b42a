"""Helpers for corpus tables, each stored as a file or directory at `<data_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    replace,
    split,
)

from tapewright.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the `documents`, `pages`, `benchmark` or `labels` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def select_id_and_text(documents_df: DataFrame) -> DataFrame:
    """Select `doc_id` as a long and `text` as a string, replacing null text with an empty string."""
    return documents_df.select(
        col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def text_or_empty(column_name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column_name).cast("string")), lit(""))


def split_on_whitespace(column_name: str) -> Column:
    """Split a column on ASCII whitespace, keeping empty tokens. A regex would be much slower."""
    normalised_text = col(column_name)
    for whitespace_char in "\t\n\x0b\x0c\r":
        normalised_text = replace(normalised_text, lit(whitespace_char), lit(" "))
    return split(normalised_text, " ")


def estimate_num_partitions(
    documents_df: DataFrame, partition_bytes: int, row_overhead_bytes: int = 64
) -> int:
    """Estimate how many partitions are needed for each to hold about `partition_bytes`.

    Each row counts as its text size plus `row_overhead_bytes`, so short texts also fill partitions.
    """
    total_bytes = documents_df.select(
        F.sum(octet_length(text_or_empty()) + row_overhead_bytes)
    ).first()[0]
    return (total_bytes or 0) // partition_bytes + 1
