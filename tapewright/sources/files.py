"""File system operations that Spark's readers and writers do not provide."""

import re

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that `path` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_no_path_overlap(
    spark: SparkSession, output_path: str, *input_paths: str
) -> None:
    """Raise if `output_path` contains an input, which Spark would delete before reading it."""
    output_prefix = (
        FileSystem(spark, output_path).qualified(output_path).rstrip("/") + "/"
    )
    for path in input_paths:
        if f"{FileSystem(spark, path).qualified(path)}/".startswith(output_prefix):
            raise ValueError(f"Replacing {output_path} would destroy the input {path}.")


class FileSystem:
    """Wrapper around the Hadoop file system for `path`: HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._hadoop.isFile(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def absolute(self, path: str) -> str:
        """Return the absolute path, without scheme and host."""
        return self._hadoop.makeQualified(self._path(path)).toUri().getPath()

    def find(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths under `folder` that match the glob `pattern`."""
        matches = self._hadoop.globStatus(
            self._path(f"{escape_glob(folder)}/{pattern}")
        )
        return sorted(status.getPath().toString() for status in matches or ())

    def move(self, source: str, target: str) -> None:
        """Move `source` to `target`, failing if `target` already exists."""
        if self.exists(target) or not self._hadoop.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"Could not move {source} to {target}.")

    def make_folder(self, path: str) -> None:
        self._hadoop.mkdirs(self._path(path))

    def make_temporary_folder(self, path: str) -> None:
        """Create a folder that is deleted on application exit, failing if it already exists."""
        if self.exists(path):
            raise FileExistsError(path)
        self.make_folder(path)
        self._hadoop.deleteOnExit(self._path(path))

    def remove_temporary_folder(self, path: str) -> None:
        """Delete a folder created by `make_temporary_folder` now. Other paths are ignored."""
        if self._hadoop.cancelDeleteOnExit(self._path(path)):
            self._hadoop.delete(self._path(path), True)
