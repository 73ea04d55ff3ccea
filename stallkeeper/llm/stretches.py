"""Split texts into segments, so identical windows reach the same task without shuffling one row per window.

A window is a substring with a fixed number of bytes. Its anchor is its minimizer, the q-gram with the smallest
hash (Roberts et al., 2004), so identical windows have identical anchors. Adjacent windows usually share
an anchor and are shuffled together as one segment.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view

from stallkeeper.llm.suffix_array import QGramReader
from stallkeeper.llm.text_batches import (
    from_bytes_and_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    ranges,
    find_runs,
)

# A segment's document, its offset in that document, its size, and the offset of its anchor within the segment.
_LOCATION_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("variant", "<i8"),
        ("start", "<i4"),
        ("size", "<i4"),
        ("anchor", "<i4"),
    ]
)
_MAX_ANCHOR_SIZE = 12
_WINDOWS_PER_BATCH = 2**16


@dataclass(frozen=True)
class Segments:
    """Document segments, each made of consecutive windows of `window` bytes that share an anchor."""

    window: int
    places: np.ndarray
    texts: pa.Array

    @classmethod
    def of_documents(cls, docs: pa.RecordBatch, window: int):
        """Yield bounded batches of segments that cover each window of `docs` (`doc_id`, `variant`, `text`) once."""
        data, offsets = to_bytes_and_offsets(docs["text"])
        window_ends = np.maximum(offsets[1:] - window + 1, offsets[:-1])
        forced_splits = np.union1d(offsets, window_ends)
        for chunk_start in range(0, len(data) - window + 1, _WINDOWS_PER_BATCH):
            chunk = data[chunk_start : chunk_start + _WINDOWS_PER_BATCH + window - 1]
            anchors = _find_anchors(chunk, window)
            low, high = np.searchsorted(
                forced_splits, [chunk_start, chunk_start + len(anchors)]
            )
            starts = np.sort(
                np.concatenate(
                    [find_runs(anchors)[0], forced_splits[low:high] - chunk_start]
                )
            )
            window_counts = np.diff(starts, append=len(anchors))
            doc_indexes = (
                np.searchsorted(offsets, chunk_start + starts, side="right") - 1
            )
            is_valid = (chunk_start + starts < window_ends[doc_indexes]) & (
                window_counts > 0
            )
            starts = starts[is_valid]
            doc_indexes = doc_indexes[is_valid]

            locations = np.empty(len(starts), _LOCATION_DTYPE)
            for name in ("doc_id", "variant"):
                locations[name] = docs[name].to_numpy()[doc_indexes]
            locations["start"], locations["size"] = (
                chunk_start + starts - offsets[doc_indexes],
                window_counts[is_valid] + window - 1,
            )
            locations["anchor"] = anchors[starts] - starts
            yield cls(
                window, locations, _extract_substrings(chunk, starts, locations["size"])
            )

    @classmethod
    def joined(cls, parts: list[Self]) -> Self:
        locations = np.frombuffer(
            b"".join(part.places.tobytes() for part in parts), _LOCATION_DTYPE
        )
        return cls(
            parts[0].window, locations, pa.concat_arrays([part.texts for part in parts])
        )

    @classmethod
    def unpacked(cls, window: int, locations: bytes, texts: bytes) -> Self:
        byte_planes = np.frombuffer(zstandard.decompress(locations), np.uint8).reshape(
            _LOCATION_DTYPE.itemsize, -1
        )
        locations = np.frombuffer(np.ascontiguousarray(byte_planes.T), _LOCATION_DTYPE)
        return cls(
            window,
            locations,
            from_bytes_and_offsets(
                zstandard.decompress(texts), sizes_to_offsets(locations["size"])
            ),
        )

    def packed(self) -> tuple[bytes, bytes]:
        """Compress the locations and texts. Locations are stored as byte planes, since most of their bytes barely vary."""
        byte_planes = np.ascontiguousarray(
            self.places.view(np.uint8).reshape(-1, _LOCATION_DTYPE.itemsize).T
        )
        return zstandard.compress(byte_planes, 1), zstandard.compress(
            to_bytes_and_offsets(self.texts)[0], 1
        )

    def take(self, indexes: np.ndarray) -> Self:
        return Segments(
            self.window, self.places.take(indexes), self.texts.take(indexes)
        )

    def window_counts(self) -> np.ndarray:
        return self.places["size"] - self.window + 1

    def single_windows(self) -> Self:
        """Explode the segments into one segment per window."""
        (data, offsets), counts = to_bytes_and_offsets(self.texts), self.window_counts()
        shifts = ranges(np.zeros_like(counts), counts)
        locations = np.repeat(self.places, counts)
        locations["start"] += shifts
        locations["anchor"] -= shifts
        locations["size"] = self.window
        return Segments(
            self.window,
            locations,
            _extract_substrings(data, ranges(offsets[:-1], counts), locations["size"]),
        )

    def anchor_hashes(self) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(self.texts)
        return QGramReader(data).hashes(
            offsets[:-1] + self.places["anchor"], _anchor_size(self.window)
        )

    def first_window_hashes(self) -> np.ndarray:
        data, offsets = to_bytes_and_offsets(self.texts)
        return QGramReader(data).hashes(offsets[:-1], self.window)

    def contested(self) -> Self:
        """Drop segments whose q-gram buckets hold no other `doc_id`, as they cannot share a window with one.

        At least half of a window's non-anchor bytes lie on one side of its anchor. Extending the anchor that
        far to the left and to the right gives two long q-grams, and every window of the segment contains one.
        """
        data, offsets = to_bytes_and_offsets(self.texts)
        reader = QGramReader(data)
        extension = (self.window - _anchor_size(self.window) + 1) // 2
        length = _anchor_size(self.window) + extension
        is_candidate = np.zeros(len(self.places), bool)
        for qgram_starts in (self.places["anchor"] - extension, self.places["anchor"]):
            in_bounds = np.flatnonzero(
                (qgram_starts >= 0) & (qgram_starts + length <= self.places["size"])
            )
            hashes = reader.hashes(offsets[in_bounds] + qgram_starts[in_bounds], length)
            hash_order = np.argsort(hashes)
            (run_starts, run_lengths), segment_indexes = (
                find_runs(hashes[hash_order]),
                in_bounds[hash_order],
            )
            doc_ids = self.places["doc_id"][segment_indexes]
            has_multiple_docs = np.minimum.reduceat(
                doc_ids, run_starts
            ) < np.maximum.reduceat(doc_ids, run_starts)
            is_candidate[segment_indexes[np.repeat(has_multiple_docs, run_lengths)]] = (
                True
            )
        return self.take(np.flatnonzero(is_candidate))


def _anchor_size(window: int) -> int:
    return min(_MAX_ANCHOR_SIZE, (window + 1) // 2)


def _find_anchors(text: np.ndarray, window: int) -> np.ndarray:
    """Return the position of each window's anchor. Hash ties go to the leftmost q-gram."""
    anchor_size = _anchor_size(window)
    position_mask = np.uint64(2**32 - 1)
    num_qgrams = len(text) - anchor_size + 1
    qgrams_per_window = window - anchor_size + 1
    min_keys = QGramReader(text).hashes(
        slice(num_qgrams), anchor_size
    ) & ~position_mask | np.arange(num_qgrams, dtype=np.uint64)
    covered = 1
    while covered < qgrams_per_window:
        step = min(covered, qgrams_per_window - covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        covered = covered + step
    return (min_keys & position_mask).view(np.int64)


def _extract_substrings(
    text: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    max_size = int(sizes.max(initial=1))
    rows = sliding_window_view(
        np.concatenate([text, np.zeros(max_size, np.uint8)]), max_size
    )[starts]
    return from_bytes_and_offsets(
        rows[np.arange(max_size, dtype=np.int32) < sizes[:, None]],
        sizes_to_offsets(sizes),
    )
