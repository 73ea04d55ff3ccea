"""Exact Hamming-distance self-join of 64-bit fingerprints, using a pairwise traversal of a binary trie.

The traversal visits pairs of trie nodes, counts the bits in which their prefixes differ, and prunes a
pair once the count exceeds the error budget. Allowing the full budget at the root would pair nearly all
upper-level nodes. However, if k bits differ across k + 1 cyclically ordered blocks, there is a starting
block from which the first j blocks contain fewer than j differences, for every j. We therefore build
one trie per starting block and increase its budget by one per block.

The first block must match exactly, so the subtrees below it are independent and Spark distributes them
across tasks. A node pair with too many fingerprints for one task is expanded with DataFrame operations
until its descendants fit. The rest of the traversal runs locally within each task.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    call_function,
    col,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftleft,
    xxhash64,
)

from stallkeeper.functions.documents import record
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize, shuffle_partitions

# A node pair is keyed by its trie (`rotation`), its smaller prefix (`node`) and the XOR of both prefixes (`flips`).
_NODE_PAIR_KEY = ["rotation", "node", "flips"]
_BITS_PER_STEP = 4
_PAIRS_PER_BATCH = 2**14


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, *, keys_per_task: int = 50_000
) -> DataFrame:
    """Return edges (`one`, `other`) between values of the `fingerprint` column.

    Two values are in the same connected component if and only if a path joins them in which each hop differs
    by at most `max_distance` bits. Each task emits a spanning forest of its matches, which avoids producing all
    pairs of a dense cluster. `keys_per_task` bounds task memory and does not affect connectivity.
    """
    if not 0 <= max_distance < 64 or keys_per_task < 2:
        raise ValueError(
            "max_distance must be from 0 to 63, and keys_per_task at least 2"
        )

    def traverse(batch: pa.Table) -> pa.Table:
        return _traverse_batch(batch, max_distance)

    batches = reduce(
        DataFrame.unionByName,
        _batches_by_depth(fingerprints, max_distance, keys_per_task),
    )
    edges = batches.groupBy("rotation", "depth", "batch").applyInArrow(
        traverse, "rotation int, one long, other long"
    )
    return edges.select(
        *(
            _rotate_left(col(endpoint), -col("rotation")).alias(endpoint)
            for endpoint in ("one", "other")
        )
    )


def error_budget(depth, max_distance: int):
    """Return how many of the first `depth` bits may differ. `depth` is a scalar or array with values of at least 1."""
    return (depth * (max_distance + 1) - 1) // 64


def _batches_by_depth(
    fingerprints: DataFrame, max_distance: int, keys_per_task: int
) -> Iterator[DataFrame]:
    """Traverse the upper levels in Spark, yielding node pairs that fit in a task, one row per `key` in either node."""
    num_blocks = max_distance + 1
    rotations = [lit(block * 64 // num_blocks) for block in range(num_blocks)]
    rotated_keys = array(
        *(
            record(rotation=bits, key=_rotate_left(col("fingerprint"), bits))
            for bits in rotations
        )
    )
    distinct_fingerprints = materialize(
        fingerprints.select("fingerprint").dropna().distinct()
    )
    members = distinct_fingerprints.select(
        inline(rotated_keys), lit(0).cast("long").alias("flips")
    )
    depth = 64 // num_blocks
    while True:
        prefix = col("key").bitwiseAND(lit(-1 << (64 - depth)))
        members = members.withColumn(
            "node", least(prefix, prefix.bitwiseXOR(col("flips")))
        )
        both_exist = (col("flips") == 0) | (F.min(prefix) != F.max(prefix))
        pair_stats = members.groupBy(_NODE_PAIR_KEY).agg(
            count("*").alias("keys"), both_exist.alias("both_exist")
        )
        oversized_pairs = materialize(pair_stats.filter(col("keys") > keys_per_task))
        num_tasks = max(
            members.count() / keys_per_task, shuffle_partitions(members.sparkSession)
        )
        batch_id = pmod(
            xxhash64(*_NODE_PAIR_KEY), lit(math.ceil(num_tasks / num_blocks))
        )
        within_limit = lookup_join(
            members, oversized_pairs.select(_NODE_PAIR_KEY), _NODE_PAIR_KEY, "left_anti"
        )
        yield within_limit.withColumns({"depth": lit(depth), "batch": batch_id})

        oversized_pairs = oversized_pairs.filter("both_exist").select(_NODE_PAIR_KEY)
        if oversized_pairs.isEmpty():
            return
        step_bits = min(_BITS_PER_STEP, 64 - depth)
        depth += step_bits
        members = materialize(
            _descend(
                lookup_join(members, oversized_pairs, _NODE_PAIR_KEY, "left_semi"),
                step_bits,
                depth,
                max_distance,
            )
        )


def _descend(
    members: DataFrame, step_bits: int, depth: int, max_distance: int
) -> DataFrame:
    """Descend `step_bits` levels to `depth`, replicating each key into every descendant pair within the error budget."""
    flips = col("flips").bitwiseOR(shiftleft(col("choice").cast("long"), 64 - depth))
    exploded = members.withColumn(
        "choice", explode(sequence(lit(0), lit(2**step_bits - 1)))
    )
    descendants = exploded.select("rotation", "key", flips.alias("flips"))
    return descendants.filter(bit_count("flips") <= error_budget(depth, max_distance))


def _rotate_left(value: Column, bits: Column) -> Column:
    """Rotate `value` left by `bits`. Shift amounts are taken modulo 64, so a negative amount rotates right."""
    return call_function("shiftleft", value, bits).bitwiseOR(
        call_function("shiftrightunsigned", value, -bits)
    )


def _traverse_batch(batch: pa.Table, max_distance: int) -> pa.Table:
    """Traverse the lower levels locally. The trie is implicit: a node is the range of sorted keys with its prefix."""
    keys, nodes, flips = (
        batch[name].to_numpy().view(np.uint64) for name in ("key", "node", "flips")
    )
    keys = np.unique(keys)
    suffix_mask = np.uint64(2 ** (64 - batch["depth"][0].as_py()) - 1)
    prefixes = np.unique(np.stack([nodes, nodes ^ flips]), axis=1)
    first = np.searchsorted(keys, prefixes)
    last = np.searchsorted(keys, prefixes | suffix_mask, side="right") - 1
    both_exist = (first <= last).all(axis=0)

    components = _UnionFind(len(keys))
    stack = [(first[:, both_exist], last[:, both_exist])]
    while stack:
        first, last = _expand_node_pairs(keys, *stack.pop(), components, max_distance)
        for start in range(0, first.shape[1], _PAIRS_PER_BATCH):
            stack.append(
                (
                    first[:, start : start + _PAIRS_PER_BATCH],
                    last[:, start : start + _PAIRS_PER_BATCH],
                )
            )

    non_roots = np.flatnonzero(components.root != np.arange(len(keys)))
    rotation = np.full(len(non_roots), batch["rotation"][0].as_py(), np.int32)
    signed_keys = keys.view(np.int64)
    return pa.table(
        {
            "rotation": rotation,
            "one": signed_keys[non_roots],
            "other": signed_keys[components.root[non_roots]],
        }
    )


class _UnionFind:
    """Vectorized union-find that tracks connected components over the indices of the sorted keys."""

    def __init__(self, size: int):
        self.root = np.arange(size)
        self._run = np.arange(size)

    def connect(self, edges: np.ndarray) -> None:
        """Merge the components of the two key indices in each column of `edges`."""
        while (edges := edges[:, self.root[edges[0]] != self.root[edges[1]]]).size:
            roots = self.root[edges]
            np.minimum.at(self.root, roots.max(axis=0), roots.min(axis=0))
            while not np.array_equal(grandparents := self.root[self.root], self.root):
                self.root = grandparents
            self._run = np.cumsum(np.diff(self.root, prepend=0) != 0)

    def are_one(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Return, for each node pair, whether all of its keys are already in the same component."""
        return (self._run[first] == self._run[last]).all(axis=0) & (
            self.root[first[0]] == self.root[first[1]]
        )


def _expand_node_pairs(
    keys: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    components: _UnionFind,
    max_distance: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Prune node pairs, connect matching leaf pairs, and return the children of the remaining pairs.

    Each column of `first` and `last` describes one pair: the inclusive key index range of each of its two nodes.
    """
    suffix_masks = keys[first] ^ keys[last]
    for shift in (1, 2, 4, 8, 16, 32):
        suffix_masks |= suffix_masks >> shift
    prefix_mask = ~(suffix_masks[0] | suffix_masks[1])
    prefix_distance = np.bitwise_count((keys[first[0]] ^ keys[first[1]]) & prefix_mask)
    depth = np.bitwise_count(prefix_mask).astype(np.int64)
    is_candidate = prefix_distance <= error_budget(depth, max_distance)
    components.connect(first[:, is_candidate & (depth == 64)])
    is_candidate &= ~components.are_one(first, last)

    # Split the shallower node and pair each of its children with the other node.
    pair_indices = np.flatnonzero(is_candidate)
    split_side = (suffix_masks[1, pair_indices] > suffix_masks[0, pair_indices]).astype(
        np.intp
    )
    low = first[split_side, pair_indices]
    high = last[split_side, pair_indices]
    other_low = first[1 - split_side, pair_indices]
    other_high = last[1 - split_side, pair_indices]
    middle = np.searchsorted(
        keys, keys[high] & ~(suffix_masks[split_side, pair_indices] >> 1)
    )
    # A node paired with itself yields three child pairs: (left, right), (right, right) and (left, left).
    is_self_pair = low == other_low
    other_low = np.where(is_self_pair, middle, other_low)
    left_low = low[is_self_pair]
    left_high = middle[is_self_pair] - 1
    return (
        np.block([[low, middle, left_low], [other_low, other_low, left_low]]),
        np.block([[middle - 1, high, left_high], [other_high, other_high, left_high]]),
    )
