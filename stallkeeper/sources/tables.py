"""Batch and streaming readers for the source tables."""

import posixpath
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from stallkeeper.sources import filesystem
from stallkeeper.sources.schemas import SOURCE_TABLES


class SourceTables:
    """Reader for source tables stored under `folder` as `<name>.parquet`, either a file or a folder of files.

    `locations` overrides the path of tables stored elsewhere. Source tables are read-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        locations: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.locations = {
            name: str(location) for name, location in (locations or {}).items()
        }
        if unknown_tables := sorted(self.locations.keys() - SOURCE_TABLES.keys()):
            raise ValueError(f"Unknown source tables: {', '.join(unknown_tables)}")

    def __repr__(self) -> str:
        return f"SourceTables({self.folder!r}, {self.locations!r})"

    def location(self, name: str) -> str:
        return self.locations.get(name, f"{self.folder}/{name}.parquet")

    def has(self, name: str) -> bool:
        return name in SOURCE_TABLES and filesystem.exists(
            self.spark, self.location(name)
        )

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SOURCE_TABLES[name]).parquet(self.location(name))

    def read_stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame that reads the table's files as they arrive."""
        reader = self.spark.readStream.schema(SOURCE_TABLES[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        location = self.location(name)
        if filesystem.is_file(self.spark, location):
            # The file stream source requires a folder or a glob, so match a single file with a glob pattern.
            folder, file_name = posixpath.split(location)
            location = posixpath.join(folder, f"{{{file_name}}}")
        return reader.parquet(location)
