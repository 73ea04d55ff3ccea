"""Read a JSON array or JSON Lines file of any size in parallel, even if it is all on one line.

The file is read in chunks. Running counts of quotes and brackets give the parser state at the start of each
chunk, from which it finds its record boundaries (see `json_chunks`). Only records that span chunks are shuffled.
The per-file window functions process a few numbers per chunk, never its text.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    min_by,
    nvl2,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    timestamp_micros,
    when,
)

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.documents import record, with_parsed_json
from stallkeeper.functions.text import fill
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import with_row_number
from stallkeeper.session import materialize
from stallkeeper.sources import json_chunks
from stallkeeper.sources.splits import read_text_segments

PAGE_BYTES, MAX_RECORD_BYTES = 2**18, 2**28

_CHUNK_KEY = ["file", "split", "chunk_no"]
_PAGE_COLUMNS = ["file", "file_id", "body", "records_before", "landed_at"]
_UNTERMINATED_RECORD = "A record that does not end."


def read_json_pages(
    spark: SparkSession,
    path: str,
    *,
    only: Column | str = "true",
    page_bytes: int = PAGE_BYTES,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the files under `path` as pages of about `page_bytes`, each with a small JSON array as its `body`.

    `file_id` numbers the files by path, and `records_before` counts the records on a file's earlier pages.
    A blank file yields one page with a null body. A file that is neither an array nor JSON Lines yields no
    partial records: its only page holds the first unparsable text, which is invalid JSON. The same applies to
    a file in which no record ends within `max_record_bytes`, e.g. after an unbalanced quote. `only` filters
    files as in `read_text_segments`.
    """
    chunks = build_chunks(
        read_text_segments(spark, path, json_chunks.DELIMITER, only), page_bytes
    )
    files = materialize(with_row_number(summarize_files(chunks), "file_id", ["file"]))
    is_single_page = (
        col("is_array") & (col("chunks") == 1) & (col("bytes") <= max_record_bytes)
    )
    if files.filter(~is_single_page).isEmpty():
        # Fast path: manually maintained lists are usually small enough to use as a single page.
        page_columns = {
            "body": col("text").cast("string"),
            "records_before": lit(0).cast("bigint"),
        }
        return (
            lookup_join(chunks, files, "file")
            .withColumns(page_columns)
            .select(_PAGE_COLUMNS)
        )
    return paginate_chunks(
        with_chunk_start_state(chunks, files), files, max_record_bytes
    )


def build_chunks(segments: DataFrame, chunk_bytes: int) -> DataFrame:
    """Concatenate text segments into materialized chunks, each with its quote and bracket counts."""
    summarize = partial(json_chunks.summarize, chunk_bytes=chunk_bytes)
    binary_segments = segments.withColumn("text", col("text").cast("binary"))
    return materialize(binary_segments.mapInArrow(summarize, json_chunks.CHUNK_SCHEMA))


def summarize_files(chunks: DataFrame) -> DataFrame:
    """Return one row per `file` with its modification time, `chunks` and `bytes` totals, and `is_array` flag."""
    chunk_order = when(col("opens_array").isNotNull(), struct("split", "chunk_no"))
    file_stats = chunks.groupBy("file").agg(
        timestamp_micros(F.max("modified_micros")).alias("landed_at"),
        is_true(min_by("opens_array", chunk_order)).alias("is_array"),
        count("*").alias("chunks"),
        F.sum("size").alias("bytes"),
    )
    return materialize(file_stats)


def with_chunk_start_state(chunks: DataFrame, files: DataFrame) -> DataFrame:
    """Return each chunk's `text` with its position and initial parser state. `files` must have a `file_id`."""
    start_states = materialize(
        lookup_join(
            _compute_start_states(chunks),
            files.select("file", "file_id", "is_array"),
            "file",
        )
    )
    return lookup_join(
        chunks.select(*_CHUNK_KEY, "text", "size"), start_states, _CHUNK_KEY
    )


def paginate_chunks(
    chunks: DataFrame, files: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Build the pages for `read_json_pages` from the output of `with_chunk_start_state`."""
    chunk_parts = materialize(
        chunks.mapInArrow(json_chunks.cut, json_chunks.CHUNK_PARTS_SCHEMA)
    )
    interior_pages = chunk_parts.filter("records > 0").select(
        "file_id",
        (2 * col("position") - 1).alias("page_no"),
        fill("[{}]", "middle").alias("body"),
        "records",
    )
    return _validate_pages(
        materialize(
            _with_record_counts(
                interior_pages.unionByName(
                    _stitch_boundary_records(chunk_parts, files, max_record_bytes)
                )
            )
        ),
        files,
    )


def _compute_start_states(chunks: DataFrame) -> DataFrame:
    """Compute each chunk's `position` and byte `offset` in its file, and its initial `in_string` and `depth`."""
    file_window = Window.partitionBy("file").orderBy("split", "chunk_no")
    in_string = (F.sum("quotes").over(file_window) - col("quotes")) % 2 == 1
    depth_delta = when(col("in_string"), col("descent_if_inside")).otherwise(
        col("descent_if_outside")
    )
    numbered_chunks = chunks.withColumns(
        {
            "position": row_number().over(file_window).cast("bigint"),
            "in_string": in_string,
        }
    )
    depth, offset = (
        F.sum(delta).over(file_window) - delta for delta in (depth_delta, col("size"))
    )
    return numbered_chunks.select(
        *_CHUNK_KEY,
        "position",
        "in_string",
        depth.alias("depth"),
        offset.alias("offset"),
    )


def _stitch_boundary_records(
    chunk_parts: DataFrame, files: DataFrame, max_record_bytes: int
) -> DataFrame:
    """Build a page for each record that starts in a chunk's tail or at the file start and ends in a later head."""
    boundary_position = when(col("records").isNotNull(), col("position"))
    preceding_window = (
        Window.partitionBy("file_id")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    heads = chunk_parts.withColumn("size", length("head")).withColumn(
        "seam", coalesce_zero(F.max(boundary_position).over(preceding_window))
    )
    is_oversized = (
        F.sum("size").over(Window.partitionBy("file_id", "seam")) > max_record_bytes
    )
    heads = materialize(
        heads.select("file_id", "position", "seam", is_oversized.alias("runs_on"))
    )

    head_and_tail = array(
        record(
            page_no=2 * col("seam"),
            text=when(~col("runs_on"), col("head")),
            is_end=boundary_position.isNull(),
        ),
        record(page_no=2 * boundary_position, text=col("tail"), is_end=True),
    )
    fragments = lookup_join(chunk_parts, heads, ["file_id", "position"]).select(
        "file_id", "position", inline(head_and_tail)
    )
    sorted_texts = sort_array(
        collect_list(struct("position", col("text").cast("string").alias("text")))
    )["text"]
    stitched = (
        fragments.dropna(subset="page_no")
        .groupBy("file_id", "page_no")
        .agg(
            when(bool_or(col("text").isNull()), _UNTERMINATED_RECORD)
            .otherwise(array_join(sorted_texts, ""))
            .alias("text"),
            F.max(when(col("is_end"), col("position"))).alias("end"),
        )
    )

    # A top-level array's brackets are in its first and last stitched pages. If one page has both, it may be empty.
    is_array = col("is_array")
    is_non_blank = col("text").rlike(r"[^ \t\r\n]")
    has_opening = is_array & (col("page_no") == 0)
    has_closing = is_array & col("end").eqNullSafe(col("chunks"))
    body = concat(
        when(has_opening, "").otherwise("["),
        "text",
        when(has_closing, "").otherwise("]"),
    )
    expected_count = when(
        ~(has_opening & has_closing), (is_array | is_non_blank).cast("int")
    )
    enriched = lookup_join(stitched, files, "file_id")
    return enriched.select(
        "file_id", "page_no", body.alias("body"), expected_count.alias("records")
    )


def _with_record_counts(pages: DataFrame) -> DataFrame:
    """Count each page's `records`. The count is null unless the page is a JSON array of the expected length."""
    parsed_count = array_size("document")
    validated_count = when(
        parsed_count == coalesce("records", parsed_count), parsed_count
    ).alias("records")
    return with_parsed_json(pages, "body", [str]).select(
        "file_id", "page_no", "body", validated_count, "is_json"
    )


def _validate_pages(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Return the non-empty pages of valid files, and a single page for each empty or malformed file."""
    file_window = Window.partitionBy("file_id")
    record_count = col("records")
    page_no = col("page_no")
    first_invalid_page_no = F.min(when(record_count.isNull(), page_no)).over(
        file_window
    )
    single_page_no = coalesce(
        first_invalid_page_no, when(F.sum(record_count).over(file_window) == 0, 0)
    )
    page_offsets = pages.select(
        "file_id",
        "page_no",
        coalesce(page_no == single_page_no, record_count > 0).alias("is_kept"),
        nvl2(
            single_page_no,
            lit(0),
            F.sum(record_count).over(file_window.orderBy(page_no)) - record_count,
        ).alias("records_before"),
    )
    selected_pages = materialize(
        lookup_join(page_offsets.filter("is_kept"), files, "file_id")
    )

    # If only the added brackets made the text valid (e.g. an empty value between commas), strip the closing one.
    invalid_body = when(
        record_count.isNull() & col("is_json"), regexp_replace("body", r"\]\s*+\z", "")
    )
    body = invalid_body.when(col("is_array") | ~record_count.eqNullSafe(0), col("body"))
    return (
        lookup_join(pages, selected_pages, ["file_id", "page_no"])
        .withColumn("body", body)
        .select(_PAGE_COLUMNS)
    )
