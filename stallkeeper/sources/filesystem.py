"""Basic file operations for any Hadoop-compatible file system that Spark can access."""

import os
import uuid

from pyspark.sql import SparkSession


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file path, folder path or glob pattern matches anything."""
    fs, path = _resolve_hadoop_path(spark, location)
    return bool(fs.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark, location)
    return fs.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    fs, path = _resolve_hadoop_path(spark, location)
    fs.mkdirs(path)


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List the entry names in a small folder. Returns an empty list if the folder does not exist."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [status.getPath().getName() for status in fs.listStatus(path)]
        if fs.exists(path)
        else []
    )


def read_bytes(spark: SparkSession, location: str) -> bytes:
    fs, path = _resolve_hadoop_path(spark, location)
    stream = fs.open(path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    return read_bytes(spark, location).decode()


def create_text_atomically(spark: SparkSession, location: str, text: str) -> bool:
    """Create a small file atomically, so readers never see a partial write. Returns False if it already exists."""
    fs, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    try:
        if fs.getScheme() != "file":
            return not fs.exists(path) and fs.rename(temp_path, path)
        # Use a hard link because a local rename would overwrite a file created concurrently by another process.
        os.link(temp_path.toUri().getPath(), path.toUri().getPath())
        return True
    except FileExistsError:
        return False
    finally:
        fs.delete(temp_path, False)


class TemporaryFolder:
    """A temporary folder created under `parent`. These are the only folders the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        self.location = f"{parent.rstrip('/')}/stallkeeper-{uuid.uuid4().hex}"
        self._system, self._path = _resolve_hadoop_path(spark, self.location)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder now instead of at application exit."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
