"""Tests for pairwise quality ranking and quantile thresholding. The low-quality texts are synthetic."""

import zlib
from bisect import bisect_left

import numpy as np
import pytest

from stallkeeper.llm import queries
from stallkeeper.llm.quality_ranking import (
    FEATURES,
    QualityRanker,
    drop_low_quality,
    grade_quality,
    quality_features,
    train_on_labels,
    train_on_preferences,
)
from tests.llm.corpus import (
    collect_by_id,
    documents,
    make_df,
    make_labelled_texts,
    labels,
    prose,
)
from tests.shop import values

LENGTH_RANKER = QualityRanker(
    tuple(float(name == "log_words") for name in FEATURES), 0.0
)


def test_learns_full_ranking_from_adjacent_pairs(spark):
    def make_noisy_text(seed, level):
        return " ".join(
            word + "#" * (i % 10 < 2 * level)
            for i, word in enumerate(prose(seed, 200).split())
        )

    docs = documents(spark, [make_noisy_text(seed, seed % 5) for seed in range(200)])
    pairs = [(seed, seed + 1) for seed in range(200) if seed % 5 < 4] + [
        (None, 1),
        (1, 999),
        (2, 2),
    ]
    ranker = train_on_preferences(
        docs, make_df(spark, "better long, worse long", pairs)
    )
    held_out_df = documents(
        spark, [make_noisy_text(500 + level, level) for level in range(5)]
    )
    assert collect_by_id(
        grade_quality(held_out_df, ranker, 0.4), "quantile", "accepted"
    ) == [
        (0.8, True),
        (0.6, True),
        (0.4, True),
        (0.2, False),
        (0, False),
    ]


def test_quantile_tuned_on_labels_keeps_exactly_the_clean_documents(spark):
    texts, quality = make_labelled_texts(300)
    docs = documents(spark, [*texts, prose(1, 3000)])
    labels_df = labels(spark, quality[:150])
    filtered_df = drop_low_quality(docs, train_on_labels(docs, labels_df), labels_df)
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, is_clean in enumerate([*quality, 1]) if is_clean
    ]


@pytest.mark.parametrize(
    ("quantile", "rejected"), [(0, 0), (0.2, 1), (0.5, 1), (0.8, 4), (1, 5)]
)
def test_ties_are_not_split_and_acceptance_matches_score_threshold(
    spark, quantile, rejected
):
    docs = documents(spark, [None, "a b", "c d", "e f", "g h i j"])
    graded = collect_by_id(
        grade_quality(docs, LENGTH_RANKER, quantile, pass_mark=0.7), "accepted", "score"
    )
    assert [accepted for accepted, _ in graded] == [False] * rejected + [True] * (
        5 - rejected
    )
    assert all(
        accepted == (score >= 0.7) and 0 <= score <= 1 for accepted, score in graded
    )


@pytest.mark.parametrize("given", [[], [1, 1, None]])
def test_keeps_all_documents_without_negative_labels(spark, given):
    docs = documents(spark, ["a", "$$$", None])
    labels_df = labels(spark, given)
    assert (
        drop_low_quality(docs, train_on_labels(docs, labels_df), labels_df).count() == 3
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_corpus):
    scored_df = queries.quality_scores(spark, sample_corpus)
    rows = values(
        scored_df.join(queries.read_table(spark, sample_corpus, "labels"), "doc_id"),
        *scored_df.columns,
        "quality"
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, held_out, *_ in rows
    )
    correct = [
        predicted == quality == (score >= 0.7)
        for _, held_out, score, predicted, _, quality in rows
        if held_out
    ]
    assert sum(correct) / len(correct) > 0.97


@pytest.mark.parametrize("split", [queries.QUALITY_LABELS, queries.TOXICITY_LABELS])
def test_training_labels_exclude_held_out_fold(spark, sample_corpus, split):
    train_ids = values(split.training_labels(spark, sample_corpus), "doc_id")
    folds = {zlib.crc32(str(doc_id).encode()) % split.folds for doc_id in train_ids}
    assert folds == set(range(split.folds)) - {split.held_out_fold}


@pytest.mark.parametrize("scale", [1e-9, 1e9])
def test_cutoff_matches_exact_sort_at_extreme_score_scales(spark, scale):
    ranker = QualityRanker(
        tuple(scale * weight for weight in LENGTH_RANKER.weights), 0.0
    )
    graded_df = grade_quality(
        documents(spark, ["a " * num_words for num_words in range(1, 201)]),
        ranker,
        0.365,
    )
    assert collect_by_id(graded_df, "quantile", "accepted") == [
        (rank / 200, rank >= 73) for rank in range(200)
    ]


def test_report_matches_brute_force_threshold_search(spark, sample_corpus):
    docs = queries.read_table(spark, sample_corpus, "documents")
    labels_df = queries.QUALITY_LABELS.training_labels(spark, sample_corpus)
    weights = train_on_labels(docs, labels_df).weights
    label_rows = values(labels_df)
    raw_scores = {
        doc_id: np.dot(weights, quality_features(text))
        for doc_id, text in values(docs, "doc_id", "text")
    }
    sorted_scores = sorted(raw_scores.values())

    def evaluate_threshold(rank):
        errors = sum(
            (raw_scores[doc_id] >= sorted_scores[rank]) != label
            for doc_id, label in label_rows
        )
        return -errors, sorted_scores[rank] - sorted_scores[rank - 1]

    threshold = sorted_scores[max(range(1, len(sorted_scores)), key=evaluate_threshold)]
    expected = [
        (
            bisect_left(sorted_scores, score) / len(sorted_scores),
            int(score >= threshold),
        )
        for score in raw_scores.values()
    ]
    assert (
        collect_by_id(
            queries.quality_scores(spark, sample_corpus), "quantile", "predicted"
        )
        == expected
    )
