"""Ingest files of any size from a landing folder as small `landed_files` rows.

Small, well-formed files are ingested as is. Others are split into pages, each a self-contained file of the same
kind, so downstream jobs and streams can treat all `landed_files` rows alike.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    bool_and,
    col,
    concat_ws,
    lit,
    unix_micros,
    xxhash64,
)

from stallkeeper.operators.core.joins import semi_join, lookup_join
from stallkeeper.session import materialize
from stallkeeper.sources.feed_pages import read_feed_pages
from stallkeeper.sources.files import read_whole_files
from stallkeeper.sources.landed import RECORDS_FIELD, SEPARATOR
from stallkeeper.sources.split_csv import OnMalformed, read_csv_pages
from stallkeeper.sources.split_json import read_json_pages
from stallkeeper.sources.splits import is_small_file

PAGE_BYTES = 2**21


class LandingFolder:
    """Reader for the files of one `kind` under `path`. Files of a kind that no job reads are never split."""

    def __init__(
        self, spark: SparkSession, kind: str, path: str, page_bytes: int = PAGE_BYTES
    ):
        if page_bytes < 1:
            raise ValueError(f"page_bytes must be positive: {page_bytes}")
        self._spark = spark
        self._kind = kind
        self._path = path
        self._page_bytes = page_bytes
        self._found = read_whole_files(spark, path)
        self._is_small = (
            is_small_file(page_bytes)
            if kind in RECORDS_FIELD | SEPARATOR
            else lit(True)
        )

    def listing(self) -> DataFrame:
        """List each file's `path`, `modified_at`, `kind` and the metadata `pages` needs, without opening it."""
        metadata_columns = {
            "kind": lit(self._kind),
            "file": col("_metadata.file_path"),
            "is_small": self._is_small,
        }
        return self._found.withColumns(metadata_columns).select(
            "path", "modified_at", *metadata_columns
        )

    def pages(self, selected_files: DataFrame, on_malformed: OnMalformed) -> DataFrame:
        """Return the `body` of each page of `selected_files`, a subset of the rows from `listing`.

        `page_no` increases within a file but may have gaps. Files older than every selected file are not opened.
        Pages of a split file also have a `part_key`, which only matches the same page of an identical file.
        """
        min_modified_micros, all_small = selected_files.agg(
            unix_micros(F.min("modified_at")), bool_and("is_small")
        ).first()
        is_recent = unix_micros("_metadata.file_modification_time") >= lit(
            min_modified_micros
        )
        small_files = self._found.filter(is_recent & self._is_small).select(
            col("_metadata.file_path").alias("file"),
            lit(0).cast("bigint").alias("page_no"),
            col("content").cast("string").alias("body"),
            lit(None).cast("string").alias("part_key"),
        )
        if min_modified_micros is None or (all_small and self._kind not in SEPARATOR):
            return lookup_join(small_files, selected_files, "file")
        if self._kind in SEPARATOR:
            split_pages = materialize(
                self._delimited_pages(selected_files, is_recent, on_malformed)
            )
        else:
            split_pages = self._json_pages(is_recent & ~self._is_small)
        file_hashes = materialize(
            split_pages.groupBy("file").agg(
                bit_xor(xxhash64("page_no", "body")).alias("part_key")
            )
        )
        keyed_pages = lookup_join(split_pages, file_hashes, "file").withColumn(
            "part_key", concat_ws("/", F.hex("part_key"), "page_no")
        )
        # Emit an empty placeholder for a file that yields no pages, or every later run would reopen it.
        placeholders = selected_files.filter("NOT is_small").select(
            "file", lit(0), lit(""), lit(None)
        )
        unsplit_files = lookup_join(
            small_files.union(placeholders), file_hashes, "file", "left_anti"
        )
        return lookup_join(
            unsplit_files.unionByName(keyed_pages), selected_files, "file"
        )

    def _json_pages(self, file_filter: Column) -> DataFrame:
        spark = self._spark
        path = self._path
        page_bytes = self._page_bytes
        if field := RECORDS_FIELD[self._kind]:
            pages = read_feed_pages(
                spark,
                path,
                field,
                only=file_filter,
                whole_bytes=page_bytes,
                page_bytes=page_bytes,
            )
        else:
            pages = read_json_pages(
                spark, path, only=file_filter, page_bytes=page_bytes
            )
        return pages.select("file", col("records_before").alias("page_no"), "body")

    def _delimited_pages(
        self, selected_files: DataFrame, file_filter: Column, on_malformed: OnMalformed
    ) -> DataFrame:
        """Paginate large files, and small ones whose unclosed quote would otherwise consume the rest of the file."""
        pages, malformed = read_csv_pages(
            self._spark,
            self._path,
            SEPARATOR[self._kind],
            self._page_bytes,
            only=file_filter,
        )
        malformed = materialize(
            semi_join(
                malformed,
                selected_files.select(col("file").alias("record_key")),
                "record_key",
            )
        )
        on_malformed(malformed.withColumn("file_id", lit(None)))
        files_to_split = (
            selected_files.filter("NOT is_small")
            .select("file")
            .union(malformed.select("record_key"))
        )
        return semi_join(pages, files_to_split, "file").withColumnRenamed(
            "first_line", "page_no"
        )
