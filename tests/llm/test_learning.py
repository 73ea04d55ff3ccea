"""Tests for model fitting, checked against closed-form solutions, brute force and synthetic ground truth."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import col

from stallkeeper.llm.learning.boosting import BoostingParams, fit_boosted_trees
from stallkeeper.llm.learning.calibration import fit_isotonic
from stallkeeper.llm.learning.chain_crf import ChainCrf, negative_log_likelihood
from stallkeeper.llm.learning.label_model import fit_label_model
from stallkeeper.llm.learning.optimize import minimize
from stallkeeper.llm.learning.samples import sample_labelled_documents
from tests.llm.corpus import collect_by_id, documents, make_df
from tests.shop import values


@pytest.fixture
def draw():
    return np.random.default_rng(7)


def test_minimizing_squared_loss_matches_ridge_regression(draw):
    inputs = draw.normal(size=(50, 6)) * [1, 1, 1, 5, 20, 0.1]
    targets = draw.normal(size=50)

    def squared_loss(weights):
        residuals = inputs @ weights - targets
        return residuals @ residuals / 2, residuals @ inputs

    expected = np.linalg.solve(inputs.T @ inputs + 3 * np.eye(6), targets @ inputs)
    assert minimize(squared_loss, 6, penalty=3, tolerance=1e-14) == pytest.approx(
        expected, abs=1e-5
    )


def test_boosted_trees_learn_interaction_and_sql_margins_match_numpy(spark, draw):
    features = draw.uniform(-1, 1, (1500, 3))
    y_true = ((features[:, 0] > 0.2) != (features[:, 1] > -0.3)).astype(int)
    model = fit_boosted_trees(features[:1000], y_true[:1000], BoostingParams())
    assert np.mean((model.margins(features[1000:]) > 0) == y_true[1000:]) > 0.96
    df = make_df(
        spark, "doc_id long, vector array<double>", enumerate(features.tolist())
    )
    assert (
        collect_by_id(df.withColumn("margin", model.margin_column("vector")), "margin")
        == model.margins(features).tolist()
    )


def test_isotonic_calibration_matches_max_min_formula(spark, draw):
    margins = draw.integers(0, 15, 200).astype(float)
    outcomes = (draw.uniform(-3, 18, 200) < margins).astype(int)

    def mean_between(low, high):
        return outcomes[(low <= margins) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_between(low, high) for high in range(i, 15))
            for low in range(i + 1)
        )
        for i in range(15)
    ]
    probability = fit_isotonic(margins, outcomes).probability(col("id"))
    actual = collect_by_id(
        spark.range(-1, 16).withColumn("probability", probability),
        "probability",
        key="id",
    )
    assert actual == pytest.approx([expected[0], *expected, expected[-1]])


def path_score(parameters, features, labels):
    transition_score = sum(
        parameters[-4:][2 * prev + curr] for prev, curr in pairwise(labels)
    )
    return features @ parameters[:-4] @ np.array(labels) + transition_score


def test_viterbi_finds_highest_scoring_label_sequence(draw):
    for length in [0, 1, 2, *[7] * 20]:
        parameters, features = draw.normal(size=7), draw.normal(size=(length, 3))
        best_path = max(
            product((0, 1), repeat=length),
            key=lambda labels: path_score(parameters, features, labels),
        )
        assert ChainCrf(parameters[:3], parameters[3:].reshape(2, 2)).decode(
            features
        ) == list(best_path)


def test_forward_backward_matches_brute_force_loss_and_numerical_gradient(draw):
    lengths = np.array([1, 5, 3])
    parameters = draw.normal(size=7)
    features = draw.normal(size=(9, 3))
    labels = draw.integers(0, 2, 9)

    def brute_force_loss(theta):
        return sum(
            np.logaddexp.reduce(
                [
                    path_score(theta, features[rows], path)
                    for path in product((0, 1), repeat=len(rows))
                ]
            )
            - path_score(theta, features[rows], labels[rows])
            for rows in np.split(np.arange(9), lengths.cumsum()[:-1])
        )

    loss, gradient = negative_log_likelihood(parameters, features, labels, lengths)
    numerical_grad = [
        (brute_force_loss(parameters + step) - brute_force_loss(parameters - step))
        / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert loss == pytest.approx(
        brute_force_loss(parameters)
    ) and gradient == pytest.approx(numerical_grad, abs=1e-6)


def test_em_recovers_true_accuracies_and_beats_majority_vote(draw):
    accuracies = np.array([0.93, 0.85, 0.62, 0.6, 0.6])
    y_true = np.where(draw.random(20_000) < 0.3, 1, -1)
    votes = (
        y_true[:, None]
        * np.where(draw.random((20_000, 5)) < accuracies, 1, -1)
        * (draw.random((20_000, 5)) < 0.8)
    )
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(counts), int), patterns, counts, 1)
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.base_rates == pytest.approx([0.3], abs=0.02)
    model_preds = model.posterior(np.zeros(20_000, int), votes) > 0.5
    majority_preds = votes.sum(axis=1) > 0
    assert (
        np.mean(model_preds == (y_true > 0))
        > np.mean(majority_preds == (y_true > 0)) + 0.03
    )


def test_sample_is_bounded_deterministic_and_excludes_invalid_labels(spark):
    docs = documents(spark, ["text"] * 50)
    rows = [
        (0, 0),
        (0, 1),
        (1, None),
        (2, 7),
        (None, 1),
        *((doc_id, 1) for doc_id in [3, *range(3, 50)]),
    ]
    labels = make_df(spark, "doc_id long, label int", rows)
    assert values(sample_labelled_documents(docs, labels, 99), "doc_id") == list(
        range(3, 50)
    )
    sample = values(sample_labelled_documents(docs, labels, 10))
    assert len(sample) == 10 and sample == values(
        sample_labelled_documents(docs.repartition(3), labels.repartition(5), 10)
    )
