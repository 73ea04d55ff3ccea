"""Executor-side functions that find record boundaries in chunks of a JSON file without parsing the records."""

import sys
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from stallkeeper.sources.splits import group_consecutive_rows

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Files are split into segments on this character because they may not contain any line breaks.
DELIMITER = "{"

CHUNK_SCHEMA = """
    file string, modified_micros bigint, split bigint, chunk_no bigint, text binary, opens_array boolean,
    size bigint, quotes bigint, descent_if_outside bigint, descent_if_inside bigint"""
CHUNK_PARTS_SCHEMA = "file_id bigint, position bigint, head binary, middle binary, records bigint, tail binary"
OUTLINE_SCHEMA = "file_id bigint, position bigint, text binary"

_CHUNK_PARTS_ARROW_SCHEMA = pa.schema(
    {
        "head": pa.binary(),
        "middle": pa.binary(),
        "records": pa.int64(),
        "tail": pa.binary(),
    }
)
_WHITESPACE = b" \t\r\n"
_DEPTH_DELTA = np.zeros(256, np.int8)
_DEPTH_DELTA[list(b"[{")], _DEPTH_DELTA[list(b"]}")] = 1, -1


def summarize(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Combine each split's segments into chunks, and compute each chunk's quote parity and nesting depth change.

    The depth change is computed for both possible start states: inside and outside a string.
    """
    key_columns = ("file", "modified_micros", "split")
    for split_key, segments in group_consecutive_rows(batches, *key_columns):
        for chunk_no, text in enumerate(
            _assemble_chunks(segments, chunk_bytes, begins_file=split_key[-1] == 0)
        ):
            byte_values = np.frombuffer(text, np.uint8)
            stripped = text.lstrip(_WHITESPACE)
            is_quoted = _quote_parity(text)
            depth_deltas = _DEPTH_DELTA[byte_values]
            yield pa.record_batch(
                {
                    **{
                        name: [value]
                        for name, value in zip(key_columns, split_key, strict=True)
                    },
                    "chunk_no": [chunk_no],
                    "text": [text],
                    "opens_array": pa.array(
                        [stripped.startswith(b"[") if stripped else None], pa.bool_()
                    ),
                    "size": [len(text)],
                    "quotes": [int(is_quoted[-1:].sum())],
                    "descent_if_outside": [int(depth_deltas[~is_quoted].sum())],
                    "descent_if_inside": [int(depth_deltas[is_quoted].sum())],
                }
            )


def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each chunk at its first and last record boundaries, given its start state.

    `middle` holds the complete records between them, comma-separated, and `records` is their count.
    A chunk with no boundary is returned entirely as `head`.
    """
    for chunk, text, masked_bytes, depths in _scan_chunk_structure(batches):
        is_array = chunk["is_array"][0].as_py()
        boundaries = np.flatnonzero(
            (masked_bytes == ord("," if is_array else "\n")) & (depths == int(is_array))
        ).tolist()
        parts = {"head": text}
        if boundaries:
            candidates = (text[start + 1 : end] for start, end in pairwise(boundaries))
            records = [
                record for record in candidates if is_array or record.strip(_WHITESPACE)
            ]
            parts = {
                "head": text[: boundaries[0]],
                "middle": b",".join(records),
                "records": len(records),
            }
            parts["tail"] = text[boundaries[-1] + 1 :]
        columns = pa.RecordBatch.from_pylist([parts], _CHUNK_PARTS_ARROW_SCHEMA).columns
        yield pa.record_batch(
            [chunk["file_id"], chunk["position"], *columns],
            ["file_id", "position", *_CHUNK_PARTS_ARROW_SCHEMA.names],
        )


def outline(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce each chunk to its top-level text. Nested objects are emptied and arrays become [start, end] offsets."""
    for chunk, text, masked_bytes, depths in _scan_chunk_structure(batches):
        depth_deltas = _DEPTH_DELTA[masked_bytes]
        offset = chunk["offset"][0].as_py()
        parts = []
        copy_start = 0 if chunk["depth"][0].as_py() <= 1 else len(text)
        for index in np.flatnonzero(
            ((depth_deltas > 0) & (depths == 2)) | ((depth_deltas < 0) & (depths == 1))
        ).tolist():
            if depth_deltas[index] > 0:
                parts += [
                    text[copy_start : index + 1],
                    b"%d" % (offset + index) if text[index] == ord("[") else b"",
                ]
                copy_start = len(text)
            else:
                parts.append(
                    b",%d" % (offset + index + 1) if text[index] == ord("]") else b""
                )
                copy_start = index
        outline_text = pa.array([b"".join([*parts, text[copy_start:]])])
        yield pa.record_batch(
            [chunk["file_id"], chunk["position"], outline_text],
            ["file_id", "position", "text"],
        )


def _scan_chunk_structure(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, bytes, np.ndarray, np.ndarray]]:
    """Yield each chunk with its text, its bytes with string contents zeroed, and the nesting depth after each byte."""
    for chunk in (
        batch[index : index + 1] for batch in batches for index in range(len(batch))
    ):
        text, in_string, depth = (
            chunk[name][0].as_py() for name in ("text", "in_string", "depth")
        )
        masked_bytes = np.frombuffer(text, np.uint8) * (
            _quote_parity(text) == in_string
        )
        yield chunk, text, masked_bytes, depth + np.cumsum(
            _DEPTH_DELTA[masked_bytes], dtype=np.int64
        )


def _assemble_chunks(
    segments: Iterable[pa.RecordBatch], chunk_bytes: int, begins_file: bool
) -> Iterator[bytes]:
    chunk = bytearray()
    delimiter = b"" if begins_file else DELIMITER.encode()
    for segment in (
        segment for batch in segments for segment in batch["text"].to_pylist()
    ):
        if len(chunk) >= chunk_bytes:
            yield bytes(chunk)
            chunk.clear()
        chunk += delimiter + segment
        delimiter = DELIMITER.encode()
    yield bytes(chunk)


def _quote_parity(text: bytes) -> np.ndarray:
    """Return, for each byte, whether the number of unescaped quotes up to and including it is odd."""
    masked_text = text.replace(b"\\\\", b"..").replace(b'\\"', b"..")
    return np.logical_xor.accumulate(np.frombuffer(masked_text, np.uint8) == ord('"'))
