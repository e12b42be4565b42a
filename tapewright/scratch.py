"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapewright.session import is_local_mode
from tapewright.sources.files import FileSystem

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint folder.

    If none is set, fall back to a temporary folder in local mode and raise an error otherwise.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tapewright-"))
    return sc.getCheckpointDir()


def create_run_folder(spark: SparkSession, label: str) -> str:
    """Create a unique shared folder for one run. It is removed when the application exits."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{label}_{uuid.uuid4().hex}"
    FileSystem(spark, folder).make_temporary_folder(folder)
    return folder


@contextmanager
def passing_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new run folder and remove it on exit, so streaming jobs do not accumulate folders."""
    folder = create_run_folder(spark, label)
    try:
        yield folder
    finally:
        FileSystem(spark, folder).remove_temporary_folder(folder)


def materialise(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to shared storage so that plans can reuse it without recomputation."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_folder(df.sparkSession))
    return df.checkpoint()


def materialise_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as Parquet so that downstream reads benefit from column pruning."""
    path = f"{create_run_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
