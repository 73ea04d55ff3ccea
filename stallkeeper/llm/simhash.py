"""Near-duplicate detection using SimHash fingerprints (Charikar 2002; Manku, Jain and Das Sarma 2007)."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from stallkeeper.llm.document_filter import semi_join_documents, anti_join_documents
from stallkeeper.llm.documents import (
    skew_safe_join,
    document_key,
    make_rowwise_udf,
    sanitize_text,
)
from stallkeeper.llm.hamming_trie import find_hamming_edges
from stallkeeper.operators.core.graph import connected_components
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize, new_scratch_path, scratch_scope

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash fingerprint of UTF-8 text as a signed 64-bit integer.

    Text is ASCII-lowercased and split on ASCII whitespace. A bit is set if it is set in the XXH64 hash of
    more than half of the shingles. A text shorter than `shingle_words` forms a single shingle; empty text returns 0.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        ),
        strict=False
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_HASH_SEED)), ">u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def group_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Add each document's `fingerprint` and `component_id`, the smallest id in its near-duplicate group.

    Groups are the connected components of fingerprints within a Hamming distance of `max_distance`.
    Texts with no words have fingerprint 0 and are matched like any other. Null ids
    sort last, so `component_id` is null only if every id in the group is null.
    """
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance).withColumn(
        "component_id", col("first.doc_id")
    )
    return skew_safe_join(
        docs, document_key(), groups.select("doc", "fingerprint", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep one unchanged row per `group_near_duplicates` group: the row with the smallest id."""
    groups = _assign_duplicate_groups(docs, shingle_words, max_distance)
    is_canonical = col("doc") == col("first")
    unique_docs = anti_join_documents(
        docs,
        materialize(groups.filter(~is_canonical | (col("rows") > 1)).select("doc")),
    )
    duplicated_keys = materialize(
        groups.filter(is_canonical & (col("rows") > 1)).select("doc")
    )
    return (
        unique_docs
        if duplicated_keys.isEmpty()
        else unique_docs.union(semi_join_documents(docs, duplicated_keys))
    )


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return one row per `doc` with its row count (`rows`), `fingerprint` and group's canonical document (`first`).

    Exact duplicates collapse to one fingerprint before the similarity search, so they add no search cost.
    """
    spark = docs.sparkSession
    fingerprint = make_rowwise_udf(
        partial(simhash, shingle_words=shingle_words), pa.int64()
    )(sanitize_text().cast("binary"))
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        fingerprints = docs.select(document_key(), fingerprint.alias("fingerprint"))
        fingerprints = materialize(
            fingerprints.groupBy("doc", "fingerprint").agg(count("*").alias("rows"))
        )
        edges = find_hamming_edges(fingerprints.select("fingerprint"), max_distance)
        components = connected_components(edges, "one", "other").withColumnRenamed(
            "node", "fingerprint"
        )
        with_roots = lookup_join(
            fingerprints, components, "fingerprint", "left"
        ).withColumn("root", coalesce("root", "fingerprint"))
        with_roots = materialize(with_roots)
        sort_key = struct(isnull("doc.doc_id"), "doc")
        canonical_docs = with_roots.groupBy("root").agg(
            F.min(sort_key)["doc"].alias("first"), count("*").alias("members")
        )
        multi_doc_groups = materialize(
            canonical_docs.filter(col("members") > 1).drop("members")
        )
        grouped = lookup_join(with_roots, multi_doc_groups, "root", "left").withColumn(
            "first", coalesce("first", "doc")
        )
        return materialize(grouped.drop("root"), path=result_path)
