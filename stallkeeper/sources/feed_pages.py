"""Reader for feed pages of any size: JSON objects that hold their records in a single array field.

Most pages are small and are read whole. Large ones, such as a full backfill, are read in chunks like a large array.
Each chunk is first reduced to its part of the object's top-level structure, with array contents replaced by byte
offsets. The resulting outline is small enough for the standard JSON parser to locate the records array.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_and,
    col,
    collect_list,
    concat,
    get,
    greatest,
    least,
    lit,
    ltrim,
    octet_length,
    regexp_replace,
    sort_array,
    struct,
    substring,
    when,
)

from stallkeeper.functions.documents import with_parsed_json
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import with_row_number
from stallkeeper.session import materialize
from stallkeeper.sources import json_chunks, split_json
from stallkeeper.sources.files import read_whole_files
from stallkeeper.sources.splits import is_small_file, read_text_segments

_OFFSETS_PATTERN = r"(?<=\[)[0-9]+(,[0-9]+)?"
_ENVELOPE_TOO_LARGE = "Too much text beside the records."


def read_feed_pages(
    spark: SparkSession,
    path: str,
    field: str,
    *,
    only: Column | str = "true",
    whole_bytes: int = 2**22,
    page_bytes: int = split_json.PAGE_BYTES,
    max_record_bytes: int = split_json.MAX_RECORD_BYTES,
) -> DataFrame:
    """Read the files under `path` as pages whose `body` is a JSON object with its records under `field`.

    Files that are compressed or larger than `whole_bytes` are split into pages of about `page_bytes`, dropping all
    other fields. `file_id` numbers the files in path order, and `records_before` counts the records on a file's
    earlier pages. A malformed file yields a single invalid page rather than partial records. The same applies
    if a record, or the envelope around the records, exceeds `max_record_bytes`. `only` filters the files
    as in `read_text_segments`.
    """
    is_small = is_small_file(whole_bytes)
    input_files = read_whole_files(spark, path).filter(only)
    file_listing = input_files.select(
        "path", col("_metadata.file_path").alias("file"), is_small.alias("is_small")
    )
    file_index = materialize(
        with_row_number(materialize(file_listing), "file_id", ["path"])
    )
    small_file_pages = lookup_join(
        input_files.filter(is_small), file_index, "path"
    ).select(
        "file",
        "file_id",
        ltrim(col("content").cast("string"), lit("\ufeff")).alias("body"),
        lit(0).cast("bigint").alias("records_before"),
        col("modified_at").alias("landed_at"),
    )
    if file_index.filter("NOT is_small").isEmpty():
        return small_file_pages
    chunks = split_json.build_chunks(
        read_text_segments(spark, path, json_chunks.DELIMITER, only).filter(~is_small),
        page_bytes,
    )
    files = materialize(
        split_json.summarize_files(chunks).join(
            file_index.select("file", "file_id"), "file"
        )
    )
    return small_file_pages.unionByName(
        _paginate_feed_files(
            split_json.with_chunk_start_state(chunks, files),
            files,
            field,
            max_record_bytes,
        )
    )


def _paginate_feed_files(
    chunks: DataFrame, files: DataFrame, field: str, max_bytes: int
) -> DataFrame:
    """Locate each file's records array, validate the surrounding envelope, and paginate it as a standalone array."""
    array_offsets = col("document")[field]
    outlines = _parse_fragments(
        chunks.mapInArrow(json_chunks.outline, json_chunks.OUTLINE_SCHEMA),
        field,
        max_bytes,
    )
    start, end = (get(array_offsets, index).cast("bigint") for index in (0, 1))
    spans = materialize(
        outlines.filter(array_offsets.isNotNull()).select(
            "file_id", start.alias("start"), end.alias("end")
        )
    )
    chunks_with_spans = lookup_join(chunks, spans, "file_id")

    envelope_text = concat(
        _slice_chunk_text(lit(0), col("start") + 1),
        _slice_chunk_text(col("end") - 1, lit(2**62)),
    )
    envelopes = _parse_fragments(
        chunks_with_spans.withColumn("text", envelope_text), field, max_bytes
    )
    valid_files = materialize(
        files.join(envelopes.filter("is_json").select("file_id"), "file_id")
    )
    array_columns = {
        "text": _slice_chunk_text(col("start"), col("end")),
        "is_array": lit(True),
    }
    is_past_start = col("offset") > col("start")
    state_columns = {
        "in_string": is_past_start & col("in_string"),
        "depth": when(is_past_start, col("depth") - 1).otherwise(0),
    }
    array_chunks = lookup_join(
        chunks_with_spans, valid_files.select("file_id"), "file_id", "left_semi"
    ).withColumns(array_columns | state_columns)
    pages = split_json.paginate_chunks(
        array_chunks, valid_files.withColumn("is_array", lit(True)), max_bytes
    )

    invalid_outlines = outlines.filter(array_offsets.isNull()).withColumn(
        "text", regexp_replace("text", _OFFSETS_PATTERN, "")
    )
    invalid_files = lookup_join(
        invalid_outlines.unionByName(envelopes.filter("NOT is_json")), files, "file_id"
    )
    return pages.withColumn(
        "body", concat(lit(f'{{"{field}":'), "body", lit("}"))
    ).unionByName(
        invalid_files.select(
            "file",
            "file_id",
            col("text").alias("body"),
            lit(0).alias("records_before"),
            "landed_at",
        )
    )


def _slice_chunk_text(start: Column, end: Column) -> Column:
    """Return the part of a chunk's text that falls within the file byte range [`start`, `end`)."""
    slice_start, slice_end = (
        least(greatest(bound - col("offset"), lit(0)), "size").cast("int")
        for bound in (start, end)
    )
    return substring("text", slice_start + 1, slice_end - slice_start)


def _parse_fragments(fragments: DataFrame, field: str, max_bytes: int) -> DataFrame:
    """Concatenate each file's fragments into `text`, if they fit in `max_bytes`, and parse it into `document`."""
    fragments = materialize(
        fragments.select("file_id", "position", col("text").cast("string"))
    )
    size_checks = materialize(
        fragments.groupBy("file_id").agg(
            (F.sum(octet_length("text")) <= max_bytes).alias("fits")
        )
    )
    fragment = when(col("fits") & (col("text") != ""), struct("position", "text"))
    concatenated_text = array_join(sort_array(collect_list(fragment))["text"], "")
    by_file = lookup_join(fragments, size_checks, "file_id").groupBy("file_id")
    file_texts = by_file.agg(
        when(bool_and("fits"), concatenated_text)
        .otherwise(_ENVELOPE_TOO_LARGE)
        .alias("text")
    )
    return materialize(with_parsed_json(file_texts, "text", {field: [str]}))
