import math
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallkeeper.llm.lexical_search import (
    Bm25,
    SearchIndex,
    accumulate_top_k_scores,
    rank_documents,
)
from stallkeeper.llm.queries import benchmark_search
from stallkeeper.queries import load_query_sql
from tests.duck import assert_same_rows
from tests.llm.corpus import documents, make_df, prose


def terms(text):
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [term.encode().lower() for term in tokens]


def brute_force_search(rows, query, k):
    term_counts = [
        (doc_id, Counter(terms(text))) for doc_id, text in rows if terms(text)
    ]
    n_docs = len(term_counts)
    n_tokens = sum(counts.total() for _, counts in term_counts)
    doc_freq = Counter(term for _, counts in term_counts for term in counts)
    scored = []
    for doc_id, tf in term_counts:
        norm = 25 + 75 * tf.total() * n_docs // n_tokens
        idfs = (
            (
                term,
                math.floor(
                    1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1))
                ),
            )
            for term in terms(query)
        )
        score = sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + 8 * norm))
            for term, idf in idfs
        )
        scored.append((-score, doc_id is None, doc_id or 0, doc_id))
    return [
        (rank, hit[-1], -hit[0])
        for rank, hit in enumerate(sorted(scored)[:k], 1)
        if hit[0] < 0
    ]


def group_hits_by(df, key):
    hits_by_key = {}
    for row in df.orderBy("rank").collect():
        hits_by_key.setdefault(row[key], []).append(
            (row["rank"], row.doc_id, row.score)
        )
    return hits_by_key


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 14), st.integers(1, 4), min_size=1), max_size=8
    ),
    st.integers(1, 4),
)
def test_pruning_keeps_top_k_documents_including_ties(postings, k):
    posting_lists = [tuple(np.array(sorted(by_doc.items())).T) for by_doc in postings]
    weights = np.arange(len(posting_lists), 0, -1)
    upper_bounds = weights * np.array(
        [impacts.max() for _, impacts in posting_lists], int
    )
    exact_scores = [
        sum(
            int(w) * by_doc.get(doc, 0)
            for w, by_doc in zip(weights, postings, strict=True)
        )
        for doc in range(15)
    ]
    candidates, scores = accumulate_top_k_scores(
        posting_lists, weights, upper_bounds, 15, k
    )
    top_k_docs = {
        doc
        for doc, score in enumerate(exact_scores)
        if score >= max(sorted(exact_scores)[-k], 1)
    }
    assert top_k_docs <= set(candidates) and scores.tolist() == [
        exact_scores[doc] for doc in candidates
    ]


def test_common_term_contributes_to_scores_without_adding_candidates():
    rare = (np.array([3, 7, 9]), np.array([50, 50, 5]))
    common = (np.arange(1000), np.arange(1000) % 5 + 1)
    candidates, scores = accumulate_top_k_scores(
        [rare, common], np.array([1, 1]), np.array([50, 5]), 1000, 2
    )
    assert (candidates.tolist(), scores.tolist()) == ([3, 7], [54, 53])


def test_bm25_is_exact_for_long_documents_in_huge_corpus():
    lengths = [1, 500, 2_000_000, 2**31 - 1]
    n_docs = 10**11
    n_tokens = 500 * 10**11 + 7
    expected = [
        3 * 10**9 // (3000 + 8 * (25 + 75 * length * n_docs // n_tokens))
        for length in lengths
    ]
    assert (
        Bm25()
        .impacts(np.full(4, 3), Bm25().norms(np.array(lengths), n_docs, n_tokens))
        .tolist()
        == expected
    )


def test_report_matches_reference_sql(spark, sample_corpus):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_corpus}/{table}.parquet").create_view(
                table
            )
        expected = pa.table(connection.sql(load_query_sql(benchmark_search)))
    assert_same_rows(benchmark_search(spark, sample_corpus).toArrow(), expected)


@pytest.mark.parametrize("shard_bytes", [2**23, 3000])
def test_edge_case_rows_match_brute_force(spark, large_data_plans, shard_bytes):
    rows = [(i, f"the {prose(i, 20 + i % 50)}") for i in range(150)] + [
        (900 - i, prose(3)) for i in range(30)
    ]
    rows += [
        (None, prose(5)),
        (200, prose(5)),
        (200, prose(5)),
        (201, None),
        (202, ""),
        (203, "?! \n"),
    ]
    rows += [
        (204, prose("long", 30_000)),
        (205, "ÉCOLE Éa b snake_case\0NUL"),
        (-1, "école SNAKE"),
    ]
    texts = [
        prose(3),
        prose(5),
        prose(5),
        "THE the the",
        "École snake Éa b nul",
        "unheard",
        "",
        None,
    ]
    queries_df = make_df(
        spark,
        "hits long, text string, score string",
        [(*query, "x") for query in enumerate(texts)],
    )
    ranked_df = rank_documents(
        make_df(spark, "doc_id long, text string", rows),
        queries_df,
        k=7,
        shard_bytes=shard_bytes,
    )
    expected = {
        i: hits
        for i, text in enumerate(texts)
        if (hits := brute_force_search(rows, text, 7))
    }
    assert ranked_df.columns == ["hits", "text", "rank", "doc_id", "score"]
    assert group_hits_by(ranked_df, "hits") == expected and len(expected) == 5


def test_persisted_index_handles_multiple_query_blocks(spark, tmp_path):
    texts = [prose(seed) for seed in range(60)]
    queries = list(enumerate(prose(seed, 9) for seed in range(12)))
    SearchIndex.build(documents(spark, texts), str(tmp_path / "index"))
    index = SearchIndex.open(spark, str(tmp_path / "index"))
    hits_df = index.search(
        make_df(spark, "query_no long, text string", queries), 3, queries_per_block=4
    )
    assert group_hits_by(hits_df, "query_no") == {
        i: brute_force_search(list(enumerate(texts)), text, 3) for i, text in queries
    }


@pytest.mark.parametrize(
    ("texts", "queries"),
    [([], ["a"]), (["a"], []), ([None, "."], ["a"]), (["a"] * 2000, ["a"])],
)
def test_returns_no_hits_for_empty_inputs_or_zero_idf_terms(spark, texts, queries):
    assert (
        rank_documents(documents(spark, texts), documents(spark, queries)).count() == 0
    )
