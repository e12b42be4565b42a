"""Idempotent appends to a Parquet folder, so that interrupted jobs can be retried safely.

A plain append that fails during commit leaves partial output, which a retry then duplicates.
Here each append is first staged in full under `_appends/<id>/`, which readers ignore, and then
moved into place. A retry finds the completed staging write and moves its remaining files.
Concurrent appends to the same folder are not supported.
"""

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tapewright.sources.files import FileSystem
from tapewright.sources.tables import read_with_schema

_STAGING_FOLDER = "_appends"
_SUCCESS_MARKER = "_SUCCESS"


def write_attempt(
    df: DataFrame, folder: str, options: Mapping[str, object] | None = None
) -> None:
    """Write `df` to a unique subfolder of `folder`, with a success marker to signal completion."""
    (
        df.write.options(**(options or {}))
        .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        .parquet(f"{folder}/{uuid.uuid4().hex}")
    )


def find_completed_attempt(spark: SparkSession, folder: str) -> str | None:
    """Return the subfolder of `folder` that contains a success marker, if any."""
    markers = FileSystem(spark, folder).find(folder, f"*/{_SUCCESS_MARKER}")
    return markers[0].removesuffix(f"/{_SUCCESS_MARKER}") if markers else None


def append_idempotent(
    df: DataFrame,
    path: str,
    append_id: str,
    options: Mapping[str, object] | None = None,
) -> DataFrame:
    """Append `df` to the dataset at `path` unless `append_id` has already been committed.

    Return the rows written under `append_id`, read back from storage.
    """
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_-]*", append_id):
        raise ValueError(
            f"An append id holds letters, digits, '-' and '_'; got {append_id!r}."
        )
    spark = df.sparkSession
    staging_path = f"{path}/{_STAGING_FOLDER}/{append_id}"
    if not find_completed_attempt(spark, staging_path):
        write_attempt(df, staging_path, options)
    commit_pending_appends(spark, path)
    return spark.read.schema(df.schema).parquet(
        path, pathGlobFilter=f"{append_id}.part-*"
    )


def read_before_append(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Commit any pending appends, then read `table_name` from `path`. A new table reads as empty."""
    FileSystem(spark, path).make_folder(path)
    commit_pending_appends(spark, path)
    return read_with_schema(spark, path, table_name)


def commit_pending_appends(spark: SparkSession, path: str) -> None:
    """Move the remaining files of every fully staged append into the dataset."""
    fs = FileSystem(spark, path)
    staged_files = fs.find(f"{path}/{_STAGING_FOLDER}", "*/*/part-*")
    for append_id in sorted({file.split("/")[-3] for file in staged_files}):
        if attempt_path := find_completed_attempt(
            spark, f"{path}/{_STAGING_FOLDER}/{append_id}"
        ):
            for file in fs.find(attempt_path, "part-*"):
                fs.move(file, f"{path}/{append_id}.{file.rpartition('/')[2]}")
