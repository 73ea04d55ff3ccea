"""Test SimHash against a reference implementation and the trie join against an all-pairs comparison."""

import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from stallkeeper.llm import queries
from stallkeeper.llm.hamming_trie import error_budget, find_hamming_edges
from stallkeeper.llm.simhash import drop_near_duplicates, group_near_duplicates, simhash
from tests.llm.corpus import collect_by_id, documents, make_df, prose
from tests.shop import values


def plain_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_component_ids(num_nodes, edges):
    parent = list(range(num_nodes))

    def find(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        low, high = sorted((find(src), find(dst)))
        parent[high] = low
    return [find(node) for node in range(num_nodes)]


def brute_force_clusters(fingerprints, max_distance):
    keys = np.array(fingerprints, np.uint64)
    return connected_component_ids(
        len(keys),
        np.argwhere(np.bitwise_count(keys[:, None] ^ keys) <= max_distance).tolist(),
    )


def flip_random_bits(rng, key, num_bits, positions=range(64)):
    return key ^ sum(1 << bit for bit in rng.sample(positions, num_bits))


def find_trie_edges(spark, keys, max_distance, **options):
    """Return the edges found by the trie join as pairs of indices into `keys`."""
    signed_keys = np.array(keys, np.uint64).view(np.int64).tolist()
    edges_df = find_hamming_edges(
        make_df(spark, "fingerprint long", zip([*signed_keys, *signed_keys, None])),
        max_distance,
        **options,
    )
    index_by_key = {key: i for i, key in enumerate(signed_keys)}
    return [(index_by_key[src], index_by_key[dst]) for src, dst in values(edges_df)]


@given(st.text("abABÉé \t\n\x0b\x1c\xa0😀", max_size=40))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text.encode(), 4) % 2**64 == plain_simhash(text)


def test_bit_counts_do_not_overflow_on_long_text():
    assert simhash(b"word " * 200_000, 4) == simhash(b"word " * 4, 4)


@given(st.sets(st.integers(0, 63), max_size=9))
def test_some_rotation_keeps_near_pair_within_error_budget_at_every_depth(
    differing_bits,
):
    distance = len(differing_bits)
    rotations = [block * 64 // (distance + 1) for block in range(distance + 1)]
    depths_per_rotation = [
        sorted((bit - rotation) % 64 + 1 for bit in differing_bits)
        for rotation in rotations
    ]
    assert any(
        all(n <= error_budget(depth, distance) for n, depth in enumerate(depths, 1))
        for depths in depths_per_rotation
    )


@pytest.mark.parametrize("max_distance", [0, 1, 4, 7])
def test_chains_at_and_beyond_max_distance_match_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    keys = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(60))]
    for _ in range(1500):
        keys.append(
            flip_random_bits(
                rng, rng.choice(keys), rng.choice([max_distance, max_distance + 1])
            )
        )
    keys = sorted(set(keys))
    assert connected_component_ids(
        len(keys), find_trie_edges(spark, keys, max_distance)
    ) == brute_force_clusters(keys, max_distance)


def test_splitting_oversized_nodes_preserves_connectivity(spark, large_data_plans):
    rng = random.Random(5)
    keys = [rng.getrandbits(44) for _ in range(80)]
    for _ in range(500):
        keys.append(
            flip_random_bits(rng, rng.choice(keys), rng.choice([4, 5]), range(48))
        )
    keys = sorted(set(keys))
    assert connected_component_ids(
        len(keys), find_trie_edges(spark, keys, 4, keys_per_task=150)
    ) == brute_force_clusters(keys, 4)


def test_dense_cluster_avoids_quadratic_edge_count(spark):
    rng = random.Random(6)
    keys = sorted({flip_random_bits(rng, 0x0123456789ABCDEF, 2) for _ in range(3000)})
    edges = find_trie_edges(spark, keys, 4)
    assert set(connected_component_ids(len(keys), edges)) == {0} and len(
        edges
    ) < 5 * len(keys)


def test_groups_duplicates_near_duplicates_and_empty_texts(spark):
    long_text = prose(1, 5000)
    texts = [
        prose(2),
        long_text,
        None,
        f"{long_text} indeed",
        long_text.replace(" ", " \t").replace("b", "B"),
        " \n",
        "two words",
    ]
    grouped = collect_by_id(
        group_near_duplicates(documents(spark, texts)), "fingerprint", "component_id"
    )
    assert [component for _, component in grouped] == [0, 1, 2, 1, 1, 2, 6]
    assert [fingerprint % 2**64 for fingerprint, _ in grouped] == list(
        map(plain_simhash, texts)
    )


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (None, "first"),
        (7, "first"),
        (7, "first"),
        (7, "second"),
        (None, "third"),
        (None, "fourth"),
        (8, "first"),
    ]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string", rows)
    )
    assert values(deduplicated_df) == [
        (None, "fourth"),
        (None, "third"),
        (7, "first"),
        (7, "second"),
    ]


def test_report_matches_brute_force(spark, sample_corpus):
    docs = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    fingerprints = list(map(plain_simhash, docs["text"]))
    roots = brute_force_clusters(fingerprints, 4)
    expected = [
        (f"{key:016x}", docs["doc_id"][root])
        for key, root in zip(fingerprints, roots, strict=True)
    ]
    assert (
        collect_by_id(
            queries.near_duplicate_groups(spark, sample_corpus),
            "fingerprint",
            "component_id",
        )
        == expected
    )
