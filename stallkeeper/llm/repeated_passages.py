"""Exact substring deduplication: use suffix arrays to remove passages that occur in an earlier document.

A corpus-wide suffix array is too large for one task, so suffixes are partitioned into shards by an anchor q-gram,
which co-locates those with a common prefix (see the `stretches` module). Each shard is sorted by bucket-pointer
refinement (see `suffix_array`). Hashes only select a shard or rule out a match; every match is verified on the bytes.

Suffixes are shuffled as text segments in compressed blocks. With millions of shards, each block would hold a single
segment, so the shuffle then runs in multiple passes, as in a radix sort: first to wide shard ranges, then to narrower ones.
"""

import math
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    pmod,
    size,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from stallkeeper.functions.columns import unique_column_name, bind_once
from stallkeeper.functions.documents import record
from stallkeeper.llm.document_filter import split_by_candidate_documents
from stallkeeper.llm.documents import skew_safe_join, make_rowwise_udf
from stallkeeper.llm.stretches import Segments
from stallkeeper.llm.suffix_array import min_value_by_substring
from stallkeeper.llm.text_batches import (
    sizes_to_offsets,
    to_bytes_and_offsets,
    ranges,
    rebatch_by_bytes,
    find_runs,
)
from stallkeeper.session import materialize, shuffle_partitions

# A mark covers a run of consecutive `windows` in a document. It either flags them as repeats or records that
# they are identical to the windows at offset `same_as` in the same document and inherit their repeat status.
_MARKS_SCHEMA = "doc_id long, variant long, start int, windows int, same_as int"
_REPEAT_SENTINEL = -1
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
_SHUFFLE_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), **dict.fromkeys(("places", "texts", "marks"), pa.binary())}
)

# To detect skew, anchors are counted in hash cells, and a cell with over 8x the mean count is hot. At most
# an eighth of `_MOST_CELLS` can be hot, which bounds the data the driver collects and sends to the tasks.
_CELLS_PER_SHARD = 64
_MOST_CELLS = 2**24
_CROWDING = 8
_SAMPLING_INTERVAL = 32
_MAX_TASKS = 2**18
# Maximum number of shuffle blocks that a task splits its buffered data into in one pass.
_FAN_OUT = 2**12
# Approximate ratio of segment bytes to source text bytes, since segments overlap.
_OVERLAP = 4
_BYTES_CUT_AT_ONCE = 2**20
_BYTES_SORTED_AT_ONCE = 2**18
_SEGMENTS_PER_SPLIT_BATCH = 2**12


def find_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 50, shard_bytes: int = 2**23
) -> DataFrame:
    """Find all bytes covered by a substring of length `min_bytes` that also occurs in a document with a smaller `doc_id`.

    Texts are compared as UTF-8, and matches never cross documents. Adds `n_bytes`, `repeated_spans` (maximal
    runs of repeated bytes, as half-open [`start`, `end`) ranges), `n_repeated` and `kept_bytes` (the remaining bytes).
    Each task processes about `shard_bytes` of text at a time; this setting does not affect the result.

    Null texts are treated as empty. Ids must be integers. Rows with the same id, including exact duplicates,
    are not matched against each other, and repetition within a text is ignored. Rows with a null id have no
    defined order, so they are excluded from both sides of the match.
    """
    text = _text_as_binary()
    spans = col("repeated_spans")
    n_repeated = aggregate(
        spans, lit(0).cast("long"), lambda acc, span: acc + span["end"] - span["start"]
    )
    kept_bytes = array_join(
        _slices_outside_spans(text, spans).cast("array<string>"), ""
    ).cast("binary")
    output_cols = {
        "n_bytes": length(text).cast("long"),
        "n_repeated": n_repeated,
        "kept_bytes": kept_bytes,
    }
    return _with_repeated_spans(
        docs, "repeated_spans", min_bytes, shard_bytes
    ).withColumns(output_cols)


def remove_repeated_passages(
    docs: DataFrame, *, min_bytes: int = 50, shard_bytes: int = 2**23
) -> DataFrame:
    """Remove the spans found by `find_repeated_passages` from `text`, plus any partial UTF-8 characters left behind.

    No rows are dropped. Texts without repeats, including nulls, are unchanged.
    """

    def remove_spans(text: bytes | None, spans: list[dict]) -> str:
        boundaries = [
            0,
            *(span[field] for span in spans for field in ("start", "end")),
            None,
        ]
        slices = (
            (text or b"")[start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
        )
        return "".join(chunk.decode(errors="ignore") for chunk in slices)

    spans_col = unique_column_name(docs, "spans")
    has_repeats = size(spans_col) > 0
    deduplicated_text = make_rowwise_udf(remove_spans, pa.string())(
        when(has_repeats, _text_as_binary()), spans_col
    )
    with_spans = _with_repeated_spans(docs, spans_col, min_bytes, shard_bytes)
    return with_spans.withColumn(
        "text", when(has_repeats, deduplicated_text).otherwise(col("text"))
    ).drop(spans_col)


@dataclass(frozen=True)
class _ShardPlan:
    """Partitions windows by anchor hash, or by a hash of the full window if the anchor is in a hot (`crowded`) cell."""

    window: int
    shard_bytes: int
    shards: int
    crowded: np.ndarray | None = None

    @property
    def cells(self) -> int:
        return min(_CELLS_PER_SHARD * self.shards, _MOST_CELLS)

    def strides(self) -> list[int]:
        """Return the number of consecutive shards that share a shuffle block in each pass. The last stride is 1."""
        n_passes = 1
        while _FAN_OUT**n_passes < self.shards:
            n_passes += 1
        fan_out = math.ceil(self.shards ** (1 / n_passes))
        return [
            fan_out**remaining_passes for remaining_passes in reversed(range(n_passes))
        ]

    def stretches(self, docs: Iterable[pa.RecordBatch]) -> Iterator[Segments]:
        for batch in rebatch_by_bytes(docs, min(self.shard_bytes, _BYTES_CUT_AT_ONCE)):
            yield from Segments.of_documents(batch, self.window)

    def spread(self, stretches: Segments) -> Iterator[Segments]:
        """Split segments with hot anchors into single-window segments, and yield the rest unchanged."""
        is_hot = self._is_crowded(stretches.anchor_hashes())
        yield stretches.take(np.flatnonzero(~is_hot)) if is_hot.any() else stretches
        hot_indices = np.flatnonzero(is_hot)
        for offset in range(0, len(hot_indices), _SEGMENTS_PER_SPLIT_BATCH):
            yield stretches.take(
                hot_indices[offset : offset + _SEGMENTS_PER_SPLIT_BATCH]
            ).single_windows()

    def buckets(self, stretches: Segments) -> np.ndarray:
        """Return a bucket id for each segment produced by `spread`. Segments that share a window get the same id."""
        buckets = stretches.anchor_hashes()
        hot_indices = np.flatnonzero(self._is_crowded(buckets))
        buckets[hot_indices] = stretches.take(hot_indices).first_window_hashes()
        return buckets

    def _is_crowded(self, anchor_hashes: np.ndarray) -> np.ndarray:
        return np.isin(
            (anchor_hashes % self.cells).astype(np.int64), self.crowded, kind="table"
        )


def _with_repeated_spans(
    docs: DataFrame, name: str, window: int, shard_bytes: int
) -> DataFrame:
    """Add the repeated spans as column `name`. Only documents that may contain repeats go through the join."""
    if window < 1:
        raise ValueError(f"min_bytes must be positive: {window}")

    def resolve_spans(marks: pa.Array) -> pa.Array:
        return pa.array(
            (
                _marks_to_spans(doc_marks.values.to_numpy(), window)
                for doc_marks in marks
            ),
            _SPANS_TYPE,
        )

    key = unique_column_name(docs, "doc")
    keyed = _with_join_key(docs, key)
    texts = keyed.select(f"{key}.*", _text_as_binary().alias("text")).where(
        col("doc_id").isNotNull()
    )
    by_document = _compute_marks(
        texts, _plan_shards(texts, window, shard_bytes)
    ).groupBy("doc_id", "variant")
    marks_df = by_document.agg(
        flatten(collect_list(array("start", "windows", "same_as"))).alias("marks")
    )
    spans_expr = arrow_udf(resolve_spans, from_arrow_type(_SPANS_TYPE))("marks").alias(
        name
    )
    spans = materialize(
        marks_df.select(struct("doc_id", "variant").alias("doc"), spans_expr)
    ).where(size(name) > 0)

    candidates, non_candidates = split_by_candidate_documents(
        keyed.drop(name), key, spans
    )
    with_spans = skew_safe_join(candidates, col(key), spans).unionByName(
        non_candidates, allowMissingColumns=True
    )
    return with_spans.withColumn(name, coalesce(name, array())).drop(key)


def _with_join_key(docs: DataFrame, key: str) -> DataFrame:
    """Add a (`doc_id`, `variant`) struct as `key`. It is shuffled with every segment, so only duplicate ids get a text hash."""
    doc_id = col("doc_id").cast("long")
    id_counts = docs.groupBy(doc_id.alias("doc_id")).agg(count("*").alias(key))
    flagged = skew_safe_join(docs, doc_id, materialize(id_counts.where(col(key) > 1)))
    variant = when(col(key).isNotNull(), xxhash64("text")).otherwise(0)
    return flagged.withColumn(key, record(doc_id=doc_id, variant=variant))


def _plan_shards(texts: DataFrame, window: int, shard_bytes: int) -> _ShardPlan:
    """Choose the shard count and detect hot cells from a sample. This affects load balancing only, not the result."""
    total_bytes = texts.agg(F.sum(length("text"))).first()[0] or 1
    sharding = _ShardPlan(window, shard_bytes, math.ceil(total_bytes / shard_bytes))

    def count_anchors_by_cell(
        docs: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for segments in sharding.stretches(docs):
            cell_ids, counts = np.unique(
                segments.anchor_hashes() % sharding.cells, return_counts=True
            )
            yield pa.record_batch(
                {"cell": cell_ids.astype(np.int64), "anchors": counts}
            )

    sample = texts.where(
        pmod(
            xxhash64("doc_id", "variant"), lit(min(_SAMPLING_INTERVAL, sharding.shards))
        )
        == 0
    )
    partial_counts = sample.mapInArrow(count_anchors_by_cell, "cell long, anchors long")
    cell_counts = materialize(
        partial_counts.groupBy("cell").agg(F.sum("anchors").alias("anchors"))
    )
    mean_count = cell_counts.agg(F.sum("anchors") / sharding.cells).scalar()
    hot_cells = cell_counts.where(col("anchors") > _CROWDING * mean_count).select(
        "cell"
    )
    return replace(sharding, crowded=hot_cells.toArrow()["cell"].to_numpy())


def _compute_marks(texts: DataFrame, sharding: _ShardPlan) -> DataFrame:
    def match_shard(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _match_shard(parcels, sharding)

    (first_stride, *later_strides), schema = sharding.strides(), from_arrow_schema(
        _SHUFFLE_BLOCK_SCHEMA
    )
    n_partitions = max(
        shuffle_partitions(texts.sparkSession), min(sharding.shards, _MAX_TASKS)
    )
    blocks = texts.mapInArrow(
        partial(_partition_documents, sharding=sharding, stride=first_stride), schema
    )
    for stride in later_strides:
        # Sort deterministically so that a retried task emits the same blocks.
        shuffled = blocks.repartitionById(n_partitions, "shard").sortWithinPartitions(
            "marks", "shard", "places"
        )
        blocks = shuffled.mapInArrow(
            partial(_repartition_blocks, sharding=sharding, stride=stride), schema
        )
    return (
        blocks.repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(match_shard, _MARKS_SCHEMA)
    )


def _coalesce_segments(
    parts: Iterable[Segments], target_bytes: int
) -> Iterator[Segments]:
    buffer, buffered_bytes = [], 0
    for part in parts:
        buffer.append(part)
        buffered_bytes += part.texts.nbytes
        if buffered_bytes >= target_bytes:
            merged = Segments.joined(buffer)
            buffer = []
            buffered_bytes = 0
            yield merged
    if buffer:
        yield Segments.joined(buffer)


def _partition_documents(
    docs: Iterable[pa.RecordBatch], sharding: _ShardPlan, stride: int
) -> Iterator[pa.RecordBatch]:
    """Run the first shuffle pass. Map-side deduplication lets a batch of duplicate documents send each segment once."""
    for segments in _coalesce_segments(
        sharding.stretches(docs), _OVERLAP * sharding.shard_bytes
    ):
        distinct, marks = _deduplicate_segments(segments)
        yield from _pack_shuffle_blocks(
            sharding.spread(distinct), marks, sharding, stride
        )
        del distinct, marks


def _repartition_blocks(
    parcels: Iterable[pa.RecordBatch], sharding: _ShardPlan, stride: int
) -> Iterator[pa.RecordBatch]:
    """Run a subsequent shuffle pass, also deduplicating segments that came from different upstream tasks."""
    blocks = (block for batch in parcels for block in batch.to_pylist())
    for has_marks, group in groupby(blocks, lambda block: bool(block["marks"])):
        if has_marks:
            yield from (
                pa.RecordBatch.from_pylist([block], _SHUFFLE_BLOCK_SCHEMA)
                for block in group
            )
            continue
        parts = (
            Segments.unpacked(sharding.window, block["places"], block["texts"])
            for block in group
        )
        for distinct, marks in map(
            _deduplicate_segments,
            _coalesce_segments(parts, _OVERLAP * sharding.shard_bytes),
        ):
            yield from _pack_shuffle_blocks([distinct], marks, sharding, stride)


def _pack_shuffle_blocks(
    parts: Iterable[Segments], marks: np.ndarray, sharding: _ShardPlan, stride: int
) -> Iterator[pa.RecordBatch]:
    """Emit a compressed block per range of `stride` shards, hashed to a shard in that range to balance the next pass."""
    pa.default_memory_pool().release_unused()
    if len(marks):
        # Marks are only passed through, so they can go to any shard.
        marks_block = {
            "shard": int(marks.sum()) % sharding.shards,
            "marks": marks.tobytes(),
        }
        yield pa.RecordBatch.from_pylist([marks_block], _SHUFFLE_BLOCK_SCHEMA)
    for part in parts:
        range_starts = sharding.buckets(part) % sharding.shards // stride * stride
        order = np.argsort(range_starts, kind="stable")
        blocks = []
        for run_start, run_length in zip(*find_runs(range_starts[order]), strict=True):
            locations, texts = part.take(
                order[run_start : run_start + run_length]
            ).packed()
            shard = int(range_starts[order[run_start]]) + zlib.crc32(locations) % stride
            blocks.append({"shard": shard, "places": locations, "texts": texts})
        yield pa.RecordBatch.from_pylist(blocks, _SHUFFLE_BLOCK_SCHEMA)


def _match_shard(
    parcels: Iterable[pa.RecordBatch], sharding: _ShardPlan
) -> Iterator[pa.RecordBatch]:
    """Compute the marks for one shard. Segments are deduplicated before sorting, and earlier if the buffer grows too large."""
    buffer = []
    buffered_bytes = 0
    buffer_limit = 2 * _OVERLAP * sharding.shard_bytes
    for block in (block for batch in parcels for block in batch.to_pylist()):
        if block["marks"]:
            yield _marks_to_record_batch(np.frombuffer(block["marks"], np.int64))
            continue
        buffer.append(
            Segments.unpacked(sharding.window, block["places"], block["texts"])
        )
        buffered_bytes += buffer[-1].texts.nbytes
        if buffered_bytes > buffer_limit:
            distinct, marks = _deduplicate_segments(Segments.joined(buffer))
            buffer = [distinct]
            buffered_bytes = distinct.texts.nbytes
            buffer_limit = max(buffer_limit, 2 * distinct.texts.nbytes)
            yield _marks_to_record_batch(marks)
    if buffer:
        segments, buffer = Segments.joined(buffer), None
        pa.default_memory_pool().release_unused()
        segments, marks = _deduplicate_segments(segments.contested())
        yield _marks_to_record_batch(marks)
        yield from (
            _marks_to_record_batch(_mark_repeated_windows(chunk))
            for chunk in _batch_by_bucket(segments, sharding.buckets(segments))
        )


def _batch_by_bucket(stretches: Segments, buckets: np.ndarray) -> Iterator[Segments]:
    """Group whole buckets into batches sized so that each suffix array roughly fits in the CPU cache."""
    order = np.argsort(buckets)
    bucket_starts, _ = find_runs(buckets[order])
    byte_offsets = sizes_to_offsets(stretches.places["size"][order])[bucket_starts]
    batch_starts, _ = find_runs(byte_offsets // _BYTES_SORTED_AT_ONCE)
    return map(stretches.take, np.split(order, bucket_starts[batch_starts])[1:])


def _mark_repeated_windows(stretches: Segments) -> np.ndarray:
    """Use a suffix array to mark the windows that also occur in a document with a smaller id."""
    (data, offsets), window_counts = (
        to_bytes_and_offsets(stretches.texts),
        stretches.window_counts(),
    )
    starts = ranges(offsets[:-1], window_counts)
    segment_indices = np.repeat(np.arange(len(window_counts)), window_counts)
    doc_ids = stretches.places["doc_id"][segment_indices]
    is_repeat = (
        min_value_by_substring(data, starts, doc_ids, stretches.window) < doc_ids
    )
    starts = starts[is_repeat]
    segment_indices = segment_indices[is_repeat]
    run_starts, run_lengths = find_runs(
        segment_indices, starts - np.arange(len(starts))
    )
    locations = stretches.places.take(segment_indices[run_starts])
    relative_offsets = starts[run_starts] - offsets[segment_indices[run_starts]]
    return _build_marks(
        locations,
        relative_offsets,
        run_lengths,
        np.full(len(run_starts), _REPEAT_SENTINEL),
    )


def _deduplicate_segments(stretches: Segments) -> tuple[Segments, np.ndarray]:
    """Among identical segments, keep the first in each document with the smallest id and return marks for the rest."""
    hashes = stretches.first_window_hashes()
    hash_order = np.argsort(hashes)
    _, run_lengths = find_runs(hashes[hash_order])
    candidates = hash_order[np.repeat(run_lengths > 1, run_lengths)]
    codes = stretches.texts.take(candidates).dictionary_encode().indices.to_numpy()
    locations = stretches.places.take(candidates)
    order = np.lexsort(
        (locations["start"], locations["variant"], locations["doc_id"], codes)
    )
    candidates = candidates[order]
    codes = codes[order]
    locations = locations.take(order)

    first_in_group = np.repeat(*find_runs(codes))
    first_in_document = np.repeat(
        *find_runs(codes, locations["doc_id"], locations["variant"])
    )
    is_repeat = locations["doc_id"] > locations["doc_id"][first_in_group]
    same_as = np.where(
        is_repeat, _REPEAT_SENTINEL, locations["start"][first_in_document]
    )
    is_duplicate = same_as != locations["start"]
    keep_mask = np.ones(len(hashes), bool)
    keep_mask[candidates[is_duplicate]] = False
    marks = _build_marks(locations, 0, stretches.window_counts()[candidates], same_as)
    return stretches.take(np.flatnonzero(keep_mask)), marks[is_duplicate]


def _build_marks(
    places: np.ndarray,
    relative_offsets: np.ndarray | int,
    windows: np.ndarray,
    same_as: np.ndarray,
) -> np.ndarray:
    return np.column_stack(
        [
            places["doc_id"],
            places["variant"],
            places["start"] + relative_offsets,
            windows,
            same_as,
        ]
    )


def _marks_to_record_batch(marks: np.ndarray) -> pa.RecordBatch:
    dtypes = {
        "doc_id": np.int64,
        "variant": np.int64,
        "start": np.int32,
        "windows": np.int32,
        "same_as": np.int32,
    }
    columns = zip(dtypes.items(), marks.reshape(-1, len(dtypes)).T, strict=True)
    return pa.record_batch(
        {name: values.astype(dtype) for (name, dtype), values in columns}
    )


def _marks_to_spans(marks: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Resolve all marks of one document into the maximal byte ranges covered by repeated windows."""
    starts, windows, same_as = marks.reshape(-1, 3).T
    is_repeat = np.zeros((starts + windows).max(), bool)
    is_repeat_mark = same_as == _REPEAT_SENTINEL
    is_repeat[ranges(starts[is_repeat_mark], windows[is_repeat_mark])] = True
    targets, sources = (
        ranges(offsets[~is_repeat_mark], windows[~is_repeat_mark])
        for offsets in (starts, same_as)
    )
    while (needs_update := is_repeat[sources] & ~is_repeat[targets]).any():
        is_repeat[targets[needs_update]] = True

    repeat_offsets = np.flatnonzero(is_repeat)
    run_starts, run_lengths = find_runs(
        np.cumsum(np.diff(repeat_offsets, prepend=0) > window)
    )
    return list(
        zip(
            repeat_offsets[run_starts].tolist(),
            (repeat_offsets[run_starts + run_lengths - 1] + window).tolist(),
            strict=True,
        )
    )


def _text_as_binary() -> Column:
    return coalesce("text", lit("")).cast("binary")


def _slices_outside_spans(text: Column, spans: Column) -> Column:
    """Return the slices of the binary `text` before, between and after the `spans`."""

    def slice_text(bound_text: Column) -> Column:
        starts = array_prepend(spans["end"], 0)
        ends = array_append(spans["start"], length(bound_text))
        return zip_with(
            starts,
            ends,
            lambda start, end: substring(bound_text, start + 1, end - start),
        )

    return bind_once(text, slice_text)
