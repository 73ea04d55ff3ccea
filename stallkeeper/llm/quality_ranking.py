"""Rank documents by quality with a Bradley-Terry model and filter out the lowest quantile.

A document's strength is a linear function of its text features. The log-odds that one document is
preferred to another equal the difference between their strengths.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    count,
    exp,
    explode,
    greatest,
    least,
    lit,
    when,
    zip_with,
)

from stallkeeper.llm.document_filter import anti_join_documents
from stallkeeper.llm.documents import (
    skew_safe_join,
    document_key,
    make_rowwise_udf,
    sanitize_text,
)
from stallkeeper.llm.learning.optimize import minimize, sigmoid
from stallkeeper.llm.learning.samples import (
    to_feature_matrix,
    sample_by_hash,
    sample_labelled_documents,
)
from stallkeeper.llm.text_shape import SHAPE_FEATURES, compute_shape_features
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import PreviousNonNull, RunningSum, scan
from stallkeeper.session import materialize

_BASE_FEATURES = (*SHAPE_FEATURES, "repeated_pair_share", "repeated_line_share")
FEATURES = (*_BASE_FEATURES, *(f"root_of_{name}" for name in _BASE_FEATURES))


def quality_features(text: str) -> list[float]:
    """Compute the `FEATURES` of a text. Square roots help a linear model separate small values from zero."""
    words = text.split()
    lines = [line for line in text.splitlines() if line.strip()]
    n_bigrams = max(len(words) - 1, 0)
    base_features = [
        *compute_shape_features(text, words),
        (n_bigrams - len(set(zip(words, words[1:], strict=False)))) / max(n_bigrams, 1),
        (len(lines) - len(set(lines))) / max(len(lines), 1),
    ]
    return [*base_features, *map(math.sqrt, base_features)]


@dataclass(frozen=True)
class QualityRanker:
    """Linear model with one weight per entry in `FEATURES`. The offset centers the mean training strength at 0."""

    weights: tuple[float, ...]
    offset: float

    def strength(self, text: Column) -> Column:
        terms = zip_with(
            _feature_vector(text),
            lit(list(self.weights)),
            lambda value, weight: value * weight,
        )
        return aggregate(terms, lit(self.offset), lambda acc, term: acc + term)


def train_on_preferences(
    docs: DataFrame,
    preferences: DataFrame,
    *,
    max_pairs: int = 50_000,
    penalty: float = 1e-4,
) -> QualityRanker:
    """Train a ranker on up to `max_pairs` rows of `preferences`, each with a `better` and a `worse` document id.

    Pairs that reference an unknown document are ignored. If no pairs remain, all documents tie.
    """
    pairs = materialize(
        sample_by_hash(preferences.select("better", "worse").dropna(), max_pairs)
    )
    pair_ids = pairs.select(explode(array("better", "worse")).alias("doc_id"))
    training_docs = docs.select("doc_id", "text").join(
        broadcast(pair_ids), "doc_id", "left_semi"
    )
    features_df = training_docs.select(
        "doc_id", _feature_vector(sanitize_text()).alias("features")
    )
    sample = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    row_by_id = {doc_id: row for row, doc_id in enumerate(sample["doc_id"].to_pylist())}
    row_pairs = sorted(
        (row_by_id[better], row_by_id[worse])
        for better, worse in pairs.collect()
        if better in row_by_id and worse in row_by_id
    )
    return _fit_pairwise_ranker(
        to_feature_matrix(sample["features"], len(FEATURES)),
        *np.array(row_pairs, int).reshape(-1, 2).T,
        penalty,
    )


def train_on_labels(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_documents: int = 20_000,
    pairs_per_document: int = 20,
    penalty: float = 1e-4,
) -> QualityRanker:
    """Train a ranker on random positive/negative pairs drawn from up to `max_training_documents` documents.

    `labels` has the columns `doc_id` and `label`, where 1 means high quality. If either class is missing, all documents tie.
    """
    labelled = sample_labelled_documents(docs, labels, max_training_documents)
    features_df = labelled.select(
        "doc_id", "label", _feature_vector(col("text")).alias("features")
    ).distinct()
    sample = sample_by_hash(features_df, max_training_documents).toArrow()
    positives, negatives = (
        np.flatnonzero(sample["label"].to_numpy() == label) for label in (1, 0)
    )
    n_pairs = (
        pairs_per_document * len(sample) if len(positives) and len(negatives) else 0
    )
    choice = np.random.default_rng(0).choice
    return _fit_pairwise_ranker(
        to_feature_matrix(sample["features"], len(FEATURES)),
        choice(positives, n_pairs),
        choice(negatives, n_pairs),
        penalty,
    )


def grade_quality(
    docs: DataFrame,
    ranker: QualityRanker,
    reject: float | DataFrame,
    *,
    pass_mark: float = 0.5,
) -> DataFrame:
    """Add `strength`, `quantile` (the fraction of documents with a lower strength), `accepted` and `score`.

    `reject` is the quantile below which documents are rejected. Pass a labels DataFrame (`doc_id`, `label`)
    instead to use the cutoff that maximizes accuracy on those labels; if it is empty, nothing is rejected.
    Quantiles are exact. Equal strengths tie, and ties that span the cutoff are accepted. `score` is the
    strength scaled to between 0 and 1, such that it reaches `pass_mark` if and only if the document is accepted.
    A text with no words is ranked normally, using an all-zero feature vector.
    """
    doc_strengths, quantiles, threshold = _rank_by_strength(docs, ranker, reject)
    is_accepted = col("strength") >= threshold
    score = 1 / (1 + exp(threshold - col("strength")) * (1 - pass_mark) / pass_mark)
    accepted_score = greatest(score, lit(pass_mark))
    rejected_score = least(score, lit(math.nextafter(pass_mark, 0)))
    grades = lookup_join(
        doc_strengths, quantiles.select("strength", "quantile"), "strength"
    ).select(
        "doc",
        "strength",
        "quantile",
        is_accepted.alias("accepted"),
        when(is_accepted, accepted_score).otherwise(rejected_score).alias("score"),
    )
    return skew_safe_join(docs, document_key(), grades)


def drop_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject: float | DataFrame
) -> DataFrame:
    """Return the rows that `grade_quality` accepts, unchanged."""
    doc_strengths, _, threshold = _rank_by_strength(docs, ranker, reject)
    return anti_join_documents(
        docs,
        materialize(doc_strengths.filter(col("strength") < threshold).select("doc")),
    )


def _feature_vector(text: Column) -> Column:
    return make_rowwise_udf(quality_features, pa.list_(pa.float64()))(text)


def _fit_pairwise_ranker(
    features: np.ndarray,
    better_rows: np.ndarray,
    worse_rows: np.ndarray,
    penalty: float,
) -> QualityRanker:
    """Minimize the mean logistic loss on the feature differences between `better_rows` and `worse_rows`."""
    if not len(better_rows):
        return QualityRanker((0.0,) * len(FEATURES), 0.0)
    # Floor the standard deviation so a near-constant feature cannot get a weight that dominates on unseen data.
    mean = features.mean(axis=0)
    scale = np.maximum(features.std(axis=0), 0.05)
    standardized = (features - mean) / scale
    n_rows = len(features)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        strengths = standardized @ weights
        margins = strengths[better_rows] - strengths[worse_rows]
        residuals = sigmoid(-margins) / len(margins)
        strength_gradient = np.bincount(worse_rows, residuals, n_rows) - np.bincount(
            better_rows, residuals, n_rows
        )
        return np.logaddexp(0, -margins).mean(), strength_gradient @ standardized

    weights = (
        minimize(loss_and_gradient, len(FEATURES), penalty=penalty, tolerance=1e-10)
        / scale
    )
    return QualityRanker(tuple(weights.tolist()), float(-weights @ mean))


def _rank_by_strength(
    docs: DataFrame, ranker: QualityRanker, reject: float | DataFrame
) -> tuple[DataFrame, DataFrame, float]:
    """Return the `strength` per `doc`, the `quantile` per strength, and the inclusive acceptance threshold."""
    strengths = docs.select(
        document_key(), ranker.strength(sanitize_text()).alias("strength")
    )
    doc_strengths = materialize(
        strengths.groupBy("doc", "strength").agg(count("*").alias("rows"))
    )
    strength_counts = materialize(
        _count_by_strength(
            doc_strengths, reject if isinstance(reject, DataFrame) else None
        )
    )
    total_rows, total_balance, max_strength = strength_counts.agg(
        F.sum("rows"), F.sum("balance"), F.max("strength")
    ).first()

    running_aggs = {
        "rows_through": RunningSum("rows"),
        "errors": RunningSum("balance"),
        "weaker": PreviousNonNull("strength"),
    }
    exclusive_cols = {
        "quantile": (col("rows_through") - col("rows")) / total_rows,
        "errors": col("errors") - col("balance"),
    }
    quantiles = materialize(
        scan(strength_counts, [], ["strength"], **running_aggs).withColumns(
            exclusive_cols
        )
    )
    if isinstance(reject, DataFrame):
        # Pick the cutoff that misclassifies the fewest labels, breaking ties by the widest gap between strengths.
        gap = col("strength") - col("weaker")
        first_accepted = (
            quantiles.filter(col("errors") <= total_balance)
            .orderBy("errors", gap.desc_nulls_first(), "strength")
            .first()
        )
    else:
        first_accepted = (
            quantiles.filter(col("rows_through") / total_rows > reject)
            .orderBy("strength")
            .first()
        )

    if first_accepted is None:
        return doc_strengths, quantiles, (max_strength or 0) + 1
    if first_accepted.weaker is None:
        return doc_strengths, quantiles, first_accepted.strength
    return (
        doc_strengths,
        quantiles,
        max(
            (first_accepted.weaker + first_accepted.strength) / 2,
            math.nextafter(first_accepted.weaker, math.inf),
        ),
    )


def _count_by_strength(doc_strengths: DataFrame, labels: DataFrame | None) -> DataFrame:
    """Aggregate `rows` (the row count) and `balance` (positive minus negative labels) per distinct strength."""
    if labels is None:
        with_votes = doc_strengths.withColumn("vote", lit(0))
    else:
        vote = when(col("label") == 1, 1).when(col("label") == 0, -1)
        votes = labels.groupBy("doc_id").agg(F.sum(vote).alias("vote"))
        with_votes = lookup_join(
            doc_strengths.select("doc.doc_id", "strength", "rows"),
            votes,
            "doc_id",
            "left",
        ).fillna(0, "vote")
    return with_votes.groupBy("strength").agg(
        F.sum("rows").alias("rows"), F.sum("vote").alias("balance")
    )
