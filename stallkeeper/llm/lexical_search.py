"""Ranked search with integer BM25 scores, using term-at-a-time evaluation with accumulator pruning.

The index is sharded by document, so a frequent term's postings are spread evenly across shards. Spark
computes the corpus statistics and groups the required posting lists by shard and query block. Each shard
computes its exact top-k documents, and these are merged into the global top k.
"""

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    asc_nulls_last,
    col,
    collect_list,
    desc,
    explode,
    floor,
    inline,
    lit,
    log,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from stallkeeper.functions.columns import unique_column_name
from stallkeeper.llm.documents import (
    skew_safe_join,
    materialize_compressed,
    sanitize_text,
)
from stallkeeper.llm.positional_index import tokenize_terms
from stallkeeper.llm.text_batches import (
    from_bytes_and_offsets,
    sizes_to_offsets,
    to_bytes_and_offsets,
    rebatch_by_bytes,
    find_runs,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import top_n_per_key
from stallkeeper.session import (
    materialize,
    new_scratch_path,
    scratch_scope,
    shuffle_partitions,
)

_POSTING_LISTS_SCHEMA = "shard long, term string, df int, slots array<int>, counts array<int>, doc_ids array<long>"
# Sentinel term that never occurs in text. Its posting list stores the id and length of every document in a shard.
_DOC_LIST_TERM = ""
_MAX_TASKS = 2**18

# Byte translation table that lowercases A-Z and maps non-alphanumeric ASCII to a space.
_CASE_FOLD_TABLE = np.arange(256, dtype=np.uint8)
_CASE_FOLD_TABLE[[code for code in range(128) if not chr(code).isalnum()]] = ord(" ")
_CASE_FOLD_TABLE[list(string.ascii_uppercase.encode())] = list(
    string.ascii_lowercase.encode()
)


@dataclass(frozen=True)
class Bm25:
    """BM25 scoring in 64-bit integers, so that scores do not depend on summation order."""

    k1_tenths: int = 8
    b_percent: int = 75

    def norms(self, lengths: np.ndarray, num_docs: int, num_tokens: int) -> np.ndarray:
        """Return each document's length normalization factor, as a percentage of that of an average-length document.

        The product uses Python integers because it can overflow 64 bits for a long document in a very large corpus.
        """
        return (
            100
            - self.b_percent
            + self.b_percent * num_docs * lengths.astype(object) // num_tokens
        ).astype(np.int64)

    def impacts(self, term_freqs: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight, given its term frequency and length norm."""
        return (
            1_000_000_000 * term_freqs // (1000 * term_freqs + self.k1_tenths * norms)
        )


@dataclass(frozen=True)
class SearchIndex:
    """Persisted posting `lists`: shard-local document indices (`slots`) and term frequencies (`counts`) per `shard` and `term`.

    Tokenization matches `positional_index.tokenize_terms`. Every row with at least one term is a document, so
    duplicate rows are counted and ranked separately. An index can be reused for any number of searches.
    """

    lists: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str, shard_bytes: int = 2**23) -> Self:
        """Index `docs` into the new directory `path` without a shuffle, with about `shard_bytes` of text per shard."""

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard_index, shard in enumerate(rebatch_by_bytes(batches, shard_bytes)):
                yield from _build_posting_lists(
                    shard, TaskContext.get().partitionId() << 32 | shard_index
                )

        texts = docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))
        return cls(
            materialize_compressed(
                texts.mapInArrow(index_partition, _POSTING_LISTS_SCHEMA), path
            )
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.schema(_POSTING_LISTS_SCHEMA).parquet(path))

    def search(
        self,
        queries: DataFrame,
        k: int,
        scoring: Bm25 = Bm25(),
        queries_per_block: int = 1024,
    ) -> DataFrame:
        """Return the top `k` documents with a positive score for each row of `queries` (unique long `query_no`, `text`).

        The output columns are `query_no`, `rank`, `doc_id` and `score`. Ties are broken by ascending id, nulls last.
        """
        doc_lists = self.lists.filter(col("term") == _DOC_LIST_TERM)
        shard_tokens = aggregate(
            "counts", lit(0).cast("long"), lambda acc, count: acc + count
        )
        num_shards, num_docs, num_tokens = doc_lists.agg(
            F.count("*"), F.sum("df"), F.sum(shard_tokens)
        ).first()
        num_blocks = max(math.ceil(queries.count() / queries_per_block), 1)

        def rank_shard(posting_lists: pa.Table) -> pa.Table:
            return _search_shard(posting_lists, k, scoring, num_docs, num_tokens)

        matched_lists = lookup_join(
            self.lists, self._weighted_terms(queries, num_blocks, num_docs or 0), "term"
        )
        num_partitions = max(
            shuffle_partitions(queries.sparkSession),
            min(num_shards * num_blocks // 16, _MAX_TASKS),
        )
        by_shard = matched_lists.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )
        candidates = by_shard.applyInArrow(
            rank_shard, "query_no long, doc_id long, score long"
        )
        top_k = top_n_per_key(
            candidates, "query_no", [desc("score"), asc_nulls_last("doc_id")], k, "rank"
        )
        return top_k.select("query_no", "rank", "doc_id", "score")

    def _weighted_terms(
        self, queries: DataFrame, num_blocks: int, num_docs: int
    ) -> DataFrame:
        """Return one row per query `block` and `term`, with its IDF `weight` and per-query occurrence counts (`uses`)."""
        block = pmod(xxhash64("query_no"), lit(num_blocks)).alias("block")
        terms = queries.select(
            block,
            "query_no",
            explode(array_append(tokenize_terms("text"), _DOC_LIST_TERM)).alias("term"),
        )
        term_counts = terms.groupBy("block", "term", "query_no").agg(
            F.count("*").alias("repeats")
        )
        uses = collect_list(struct("query_no", "repeats")).alias("uses")
        block_terms = materialize(term_counts.groupBy("block", "term").agg(uses))

        shard_freqs = lookup_join(
            self.lists.select("term", "df"),
            block_terms.select("term").distinct(),
            "term",
            "left_semi",
        )
        doc_freqs = materialize(
            shard_freqs.groupBy("term").agg(F.sum("df").alias("corpus_df"))
        )
        idf = floor(1000 * log(lit(2.0 * num_docs + 2) / (2 * col("corpus_df") + 1)))
        return materialize(
            lookup_join(block_terms, doc_freqs, "term").withColumn("weight", idf)
        )


def rank_documents(
    docs: DataFrame,
    queries: DataFrame,
    *,
    k: int = 10,
    scoring: Bm25 = Bm25(),
    shard_bytes: int = 2**23,
) -> DataFrame:
    """Join each row of `queries` to the top `k` documents for its `text`, adding `rank`, `doc_id` and `score`.

    A term's weight is floor(1000 ln((2N + 2) / (2 df + 1))), multiplied by its frequency in the query. Only positive
    scores are ranked, so null or empty queries return no rows, and null or empty documents never match.
    Ties are broken by ascending integer id, nulls last. Duplicate rows in `docs` are separate
    documents, and duplicate queries get identical results. Results do not depend on `shard_bytes`.
    """
    if k < 1:
        raise ValueError(f"k must be positive: {k}")
    spark = docs.sparkSession
    hits_col = unique_column_name(queries, "hits")
    digest = sha2(sanitize_text(), 256)
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        texts = queries.select(sanitize_text().alias("text")).distinct()
        unique_queries = materialize(
            texts.withColumn("query_no", monotonically_increasing_id())
        )
        top_k = SearchIndex.build(docs, new_scratch_path(spark), shard_bytes).search(
            unique_queries, k, scoring
        )
        hit_lists = top_k.groupBy("query_no").agg(
            collect_list(struct("rank", "doc_id", "score")).alias(hits_col)
        )
        hits = materialize(
            unique_queries.join(hit_lists, "query_no").select(
                digest.alias("digest"), hits_col
            ),
            path=result_path,
        )
    joined_df = skew_safe_join(queries, digest, hits, "inner").drop(
        "rank", "doc_id", "score"
    )
    return joined_df.select("*", inline(hits_col)).drop(hits_col)


def accumulate_top_k_scores(
    posting_lists: list[tuple[np.ndarray, np.ndarray]],
    weights: np.ndarray,
    upper_bounds: np.ndarray,
    num_docs: int,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate slots for the top `k` of `num_docs` documents, including ties, and their exact scores.

    `posting_lists` holds each term's sorted slots and impacts, rarest term first, and `upper_bounds` each term's
    maximum contribution. New accumulators are created only while the remaining terms could together reach the kth
    best partial score (MaxScore pruning). After that, the long lists are only probed for candidates that can still reach it.
    """
    scores = np.zeros(num_docs, np.int64)
    threshold = 0
    remaining_bound = int(upper_bounds.sum())
    candidates = None
    for (slots, impacts), weight, bound in zip(
        posting_lists, weights.tolist(), upper_bounds.tolist(), strict=True
    ):
        if candidates is None:
            scores[slots] += weight * impacts
        else:
            positions = slots.searchsorted(candidates).clip(max=len(slots) - 1)
            scores[candidates] += (
                weight * impacts[positions] * (slots[positions] == candidates)
            )
        remaining_bound -= bound
        active_slots = np.flatnonzero(scores) if candidates is None else candidates
        partial_scores = scores[active_slots]
        if len(active_slots) >= k:
            threshold = np.partition(partial_scores, -k)[-k]
        if remaining_bound < threshold:
            candidates = active_slots[partial_scores + remaining_bound >= threshold]
    candidates = np.flatnonzero(scores) if candidates is None else candidates
    return candidates, scores[candidates]


def _build_posting_lists(
    docs: pa.RecordBatch, shard_id: int
) -> Iterator[pa.RecordBatch]:
    """Yield the document list and posting lists of one shard, or nothing if it has no terms."""
    data, text_offsets = to_bytes_and_offsets(docs["text"])
    tokens = pc.ascii_split_whitespace(
        from_bytes_and_offsets(_CASE_FOLD_TABLE[data], text_offsets, pa.large_string())
    )
    is_term = pc.not_equal(tokens.flatten(), "")
    row_indices = pc.list_parent_indices(tokens).filter(is_term).to_numpy()
    if not len(row_indices):
        return
    encoded = tokens.flatten().filter(is_term).dictionary_encode()
    doc_starts, doc_lengths = find_runs(row_indices)
    slots = np.arange(len(doc_starts))
    occurrences = np.sort(
        encoded.indices.to_numpy().astype(np.int64) << 32
        | np.repeat(slots, doc_lengths)
    )
    posting_starts, term_freqs = find_runs(occurrences)
    _, doc_freqs = find_runs(occurrences[posting_starts] >> 32)

    def build_batch(
        terms: pa.Array,
        doc_freqs: np.ndarray,
        slots: np.ndarray,
        counts: np.ndarray,
        doc_ids: pa.Array,
    ):
        offsets = sizes_to_offsets(doc_freqs).astype(np.int32)
        list_arrays = (
            pa.ListArray.from_arrays(offsets, values.astype(np.int32))
            for values in (slots, counts)
        )
        columns = [
            np.full(len(doc_freqs), shard_id),
            terms.cast(pa.string()),
            doc_freqs.astype(np.int32),
            *list_arrays,
            doc_ids,
        ]
        return pa.record_batch(
            columns, ["shard", "term", "df", "slots", "counts", "doc_ids"]
        )

    ids = pa.ListArray.from_arrays(
        [0, len(slots)], docs["doc_id"].take(row_indices[doc_starts])
    )
    yield build_batch(
        pa.array([_DOC_LIST_TERM]), np.array([len(slots)]), slots, doc_lengths, ids
    )
    null_ids = pa.nulls(len(doc_freqs), ids.type)
    yield build_batch(
        encoded.dictionary,
        doc_freqs,
        occurrences[posting_starts] % 2**32,
        term_freqs,
        null_ids,
    )


def _search_shard(
    posting_lists: pa.Table, k: int, scoring: Bm25, num_docs: int, num_tokens: int
) -> pa.Table:
    """Return the top `k` documents in one shard for each query in one block."""
    doc_list = posting_lists.filter(pc.field("term") == _DOC_LIST_TERM)
    doc_ids = doc_list["doc_ids"][0].values
    doc_lengths = doc_list["counts"][0].values.to_numpy().astype(np.int64)
    id_ranks = pc.rank(doc_ids).to_numpy()
    posting_lists = posting_lists.filter(
        (pc.field("term") != _DOC_LIST_TERM) & (pc.field("weight") > 0)
    ).sort_by("corpus_df")

    slots, term_freqs = (
        pc.list_flatten(posting_lists[name]).to_numpy().astype(np.int64)
        for name in ("slots", "counts")
    )
    impacts = scoring.impacts(
        term_freqs, scoring.norms(doc_lengths, num_docs, num_tokens)[slots]
    )
    offsets = sizes_to_offsets(posting_lists["df"].to_numpy())
    postings = [
        (slots[start:end], impacts[start:end])
        for start, end in zip(offsets[:-1], offsets[1:], strict=True)
    ]
    uses = posting_lists["uses"].combine_chunks()
    term_indices = pc.list_parent_indices(uses).to_numpy()
    query_nos, query_term_freqs = (
        column.to_numpy() for column in uses.flatten().flatten()
    )
    weights = posting_lists["weight"].to_numpy()[term_indices] * query_term_freqs
    upper_bounds = weights * np.maximum.reduceat(impacts, offsets[:-1])[term_indices]

    query_order = np.argsort(query_nos, kind="stable")
    results = [np.empty((3, 0), np.int64)]
    for run_start, run_length in zip(*find_runs(query_nos[query_order]), strict=True):
        indices = query_order[run_start : run_start + run_length]
        query_postings = [postings[term_index] for term_index in term_indices[indices]]
        candidates, scores = accumulate_top_k_scores(
            query_postings, weights[indices], upper_bounds[indices], len(doc_lengths), k
        )
        top_k = np.lexsort((id_ranks[candidates], -scores))[:k]
        results.append(
            np.stack(
                [
                    np.full(len(top_k), query_nos[indices[0]]),
                    candidates[top_k],
                    scores[top_k],
                ]
            )
        )
    query_no, slot, score = np.concatenate(results, axis=1)
    return pa.table(
        {"query_no": query_no, "doc_id": doc_ids.take(slot), "score": score}
    )
