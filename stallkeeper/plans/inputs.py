"""Incremental readers for the files and commands that a job has not processed yet."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, unix_micros

from stallkeeper.functions.text import null_to_empty
from stallkeeper.operators.catalogue.products import filter_commands
from stallkeeper.operators.core.joins import lookup_join, filter_new_keys
from stallkeeper.plans import journal
from stallkeeper.session import materialize
from stallkeeper.sources import files, landed
from stallkeeper.sources.feed_pages import read_feed_pages
from stallkeeper.sources.split_json import read_json_pages
from stallkeeper.sources.warehouse import Run


def read_new_files(run: Run, *kinds: str) -> DataFrame:
    """Read files of the given kinds that landed since the job last ran."""
    return _read_after_cursor(
        run,
        "+".join(kinds),
        landed.filter_by_kind(run.read("landed_files"), *kinds),
        "file_id",
    )


def with_dedup_body(run: Run, landed_files: DataFrame) -> DataFrame:
    """Turn `body` into a deduplication key. Pages of large files are duplicates only if their source files are."""
    if not run.has("landed_paths"):
        return landed_files
    part_keys = (
        run.read("landed_paths").dropna(subset="part_key").select("file_id", "part_key")
    )
    return lookup_join(landed_files, part_keys, "file_id", "left").withColumn(
        "body", concat(null_to_empty("part_key"), "body")
    )


def read_new_commands(run: Run, *kinds: str) -> DataFrame:
    """Read commands of the given kinds that arrived since the job last ran."""
    return _read_after_cursor(
        run,
        "+".join(kinds),
        filter_commands(run.read("catalogue_commands"), *kinds),
        "command_id",
    )


def read_new_calls(run: Run, endpoint: str) -> DataFrame:
    """Read API calls to `endpoint` that were logged since the job last ran."""
    return _read_after_cursor(
        run,
        endpoint,
        run.read("api_calls").filter(col("endpoint") == endpoint),
        "call_id",
    )


def read_rows_from_new_files(run: Run, table: str) -> DataFrame:
    """Read rows from unprocessed source files, for tables with out-of-order ids. May include already processed rows."""
    source = run.warehouse.source
    key_columns = ["path", "modified_at", "job"]
    source_files = files.read_whole_files(run.spark, source.location(table)).withColumn(
        "job", lit(run.job)
    )
    new_files = materialize(
        filter_new_keys(
            source_files.select(key_columns), run.read("read_files"), key_columns
        )
    )
    run.append("read_files", new_files)
    min_modified_micros = new_files.agg(unix_micros(F.min("modified_at"))).first()[0]
    return source.read(table).filter(
        unix_micros("_metadata.file_modification_time") >= lit(min_modified_micros)
    )


def read_appended_rows(run: Run, table: str) -> DataFrame:
    """Read rows that jobs appended to `table` since this job last ran. The first column must be its serial id."""
    stored = run.warehouse.read_stored(table, run.start.stored(table))
    return (
        _read_after_cursor(run, table, stored, stored.columns[0])
        if table in run.start.tables
        else stored
    )


def read_new_json_files(
    run: Run, kind: str, path: str | None, id_field: str | None = None
) -> DataFrame:
    """Read the files under `path` if given, otherwise newly landed files of `kind`. Invalid input is quarantined."""
    json_files = (
        read_new_files(run, kind)
        if path is None
        else _read_json_files_at(run.spark, kind, path)
    )
    journal.quarantine_json(run, json_files, kind, id_field)
    return json_files


def read_all_json_files(
    run: Run, kind: str, path: str | None, id_field: str | None = None
) -> DataFrame:
    """Read the files under `path` if given, otherwise all landed files of `kind`.

    Invalid input is quarantined. For landed files, this happens only in the first run that reads them.
    """
    new_files = read_new_json_files(run, kind, path, id_field)
    return (
        landed.filter_by_kind(run.read("landed_files"), kind)
        if path is None
        else new_files
    )


def read_dataset_records(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read the records of a JSON dataset that the run will overwrite. A missing or empty dataset yields no rows.

    An unparseable file raises an error, because the overwrite would otherwise silently drop its records.
    """
    pages = _read_json_files_at(spark, kind, path)
    first_pages = landed.parse_json_files(
        pages.filter("records_before = 0"), [kind], str
    )
    if not first_pages.filter(~col("verdict").isin("ok", "empty")).isEmpty():
        raise ValueError(
            f"{path} holds a file that is neither a JSON array nor JSON Lines"
        )
    return landed.unnest_feed_pages(pages, kind)


def _read_json_files_at(spark: SparkSession, kind: str, path: str) -> DataFrame:
    """Read the files under `path` as `landed_files`-style rows, with ids assigned in file name order.

    Files may be of any size. JSON Lines is accepted in place of an array, so a job can read its own export. A path
    that is missing or contains only empty files yields one row with a null body, which the job reports as empty.
    """
    if not files.has_content(spark, path):
        null_columns = files.null_column_exprs("body string, landed_at timestamp")
        pages = spark.range(1).selectExpr(
            "1L AS file_id", "0 AS records_before", *null_columns
        )
    elif landed.RECORDS_FIELD[kind] is None:
        pages = read_json_pages(spark, path)
    else:
        pages = read_feed_pages(spark, path, landed.RECORDS_FIELD[kind])
    return pages.withColumn("kind", lit(kind))


def _read_after_cursor(
    run: Run, cursor_name: str, df: DataFrame, id_column: str
) -> DataFrame:
    """Return rows past the cursor and advance it. Ids must rise in arrival order. It commits with the run's tables."""
    last_seen_id = run.cursor(cursor_name)
    new_rows = df if last_seen_id is None else df.filter(col(id_column) > last_seen_id)
    max_id = new_rows.agg(F.max(id_column)).first()[0]
    if max_id is not None:
        run.move_cursor(cursor_name, max_id)
    return new_rows
