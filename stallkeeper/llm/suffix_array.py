"""Sort suffixes by bucket-pointer refinement (Schürmann and Stoye, 2007), on NumPy arrays within a task."""

import numpy as np

from stallkeeper.llm.text_batches import find_runs

# Suffixes are initially bucketed by q-grams that fit in one machine word.
_QGRAM_BYTES = 8
_SUFFIXES_PER_WAVE = 2**14
_ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class QGramReader:
    """Read substrings at given positions of a text as 64-bit words."""

    def __init__(self, text: np.ndarray):
        self._text = text

    def padded_words(self) -> np.ndarray:
        """Return the zero-padded word at each position, including the end. Only this method copies the text."""
        return _as_uint64_view(
            np.concatenate([self._text, np.zeros(_QGRAM_BYTES, np.uint8)])
        )

    def parts(self, starts: np.ndarray | slice, length: int) -> list[np.ndarray]:
        """Return words that together cover exactly `length` bytes from each start."""
        if length < _QGRAM_BYTES:
            return [self.padded_words()[starts] & np.uint64(256**length - 1)]
        words = _as_uint64_view(self._text)
        return [
            words[offset:][starts]
            for offset in (
                *range(0, length - _QGRAM_BYTES, _QGRAM_BYTES),
                length - _QGRAM_BYTES,
            )
        ]

    def hashes(self, starts: np.ndarray | slice, length: int) -> np.ndarray:
        state = _ODD_MULTIPLIER
        for part in self.parts(starts, length):
            state = state ^ part
            state *= _ODD_MULTIPLIER
            state ^= state >> np.uint64(32)
        return state


def sort_suffixes(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix array of `starts`: the positions sorted by the first `depth` bytes of their suffixes.

    All suffixes are first bucketed by their leading q-gram, and each gets a pointer to its bucket. A bucket
    whose suffixes share a prefix is then sorted by the pointers of the suffixes that follow that prefix,
    and the pointers of the resulting sub-buckets are updated immediately. Buckets are refined in batches,
    so later batches sort by pointers that already represent long prefixes and skip those bytes in one step.
    """
    qgrams = QGramReader(text).padded_words().byteswap()
    order = np.argsort(qgrams)
    is_requested = np.zeros(len(order), bool)
    is_requested[starts] = True
    # A bucket is a range of slots in `order`, identified by its first slot.
    bucket_pointers = np.empty_like(order)
    prefix_lengths = np.full(len(order), _QGRAM_BYTES)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Turn each run of equal keys into a bucket, and return the slots of buckets that need further refinement."""
        run_starts, run_lengths = find_runs(keys)
        suffixes = order[slots]
        buckets = slots[run_starts]
        bucket_pointers[suffixes] = np.repeat(buckets, run_lengths)
        has_ties = (
            np.add.reduceat(is_requested[suffixes], run_starts, dtype=np.int32) > 1
        )
        return slots[
            np.repeat(has_ties & (prefix_lengths[buckets] < depth), run_lengths)
        ]

    pending_slots = split_buckets(np.arange(len(order)), qgrams[order])
    batch_starts = bucket_pointers[order[pending_slots[::_SUFFIXES_PER_WAVE]]]
    for slots in np.split(pending_slots, np.searchsorted(pending_slots, batch_starts)):
        while len(slots):
            suffixes = order[slots]
            buckets = bucket_pointers[suffixes]
            offsets = prefix_lengths[buckets]
            next_buckets = bucket_pointers[np.minimum(suffixes + offsets, len(text))]
            keys = buckets << 32 | next_buckets
            key_order = np.argsort(keys, kind="stable")
            order[slots] = suffixes[key_order]
            prefix_lengths[slots] = np.minimum(
                offsets + prefix_lengths[next_buckets], depth
            )[key_order]
            slots = split_buckets(slots, keys[key_order])
    return order[is_requested[order]]


def min_value_by_substring(
    text: np.ndarray, starts: np.ndarray, values: np.ndarray, length: int
) -> np.ndarray:
    """For each start, return the minimum of `values` over all starts with the same `length`-byte substring.

    `starts` must not contain duplicates.
    """
    sorted_starts = sort_suffixes(text, starts, length)
    run_starts, run_lengths = find_runs(*QGramReader(text).parts(sorted_starts, length))
    values_by_position = np.empty(len(text), values.dtype)
    values_by_position[starts] = values
    values_by_position[sorted_starts] = np.repeat(
        np.minimum.reduceat(values_by_position[sorted_starts], run_starts), run_lengths
    )
    return values_by_position[starts]


def _as_uint64_view(text: np.ndarray) -> np.ndarray:
    return np.ndarray(max(len(text) - _QGRAM_BYTES + 1, 0), "<u8", text, strides=(1,))
