"""File and directory helpers for any Hadoop-compatible file system configured in Spark."""

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession

# Included in the name of every table file this process writes. The process never deletes a table file without it.
RUN_ID = uuid.uuid4().hex


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def make_dirs(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """List the entry names in a small directory, or return an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return [entry.getPath().getName() for entry in entries]


def read_text(spark: SparkSession, path: str) -> str | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write ``text`` to a small file, overwriting any existing contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(text.encode())


def set_modification_time(spark: SparkSession, path: str, epoch_ms: int) -> None:
    """Set a file's modification time, if the file system supports it."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.setTimes(hadoop_path, epoch_ms, -1)


def move_dir(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a directory so that its files appear atomically at ``new_path``, which must not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if not fs.rename(hadoop_path, _get_fs_and_path(spark, new_path)[1]):
        raise OSError(f"cannot move {path} to {new_path}")


def is_own_file(path: str) -> bool:
    """Return whether the file was written by this run."""
    return RUN_ID in path.rpartition("/")[2]


def remove_own_file(spark: SparkSession, path: str) -> None:
    """Delete a file written by this run. Raises ``PermissionError`` for any other path."""
    if not is_own_file(path):
        raise PermissionError(f"{path} was not written by this run")
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, False)


@contextmanager
def temporary_subfolder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and recursively delete only that directory on exit."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)
