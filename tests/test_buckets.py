"""Splitting oversized buckets, checked against a brute-force all-pairs comparison. All messages are synthetic."""

import random
from fractions import Fraction
from itertools import product

import pandas as pd

from stallkeeper.operators.support.buckets import generate_candidate_pairs
from stallkeeper.session import materialize
from tests.shop import values

GREETING_WORDS = [f"z{number}" for number in range(8)]


def find_matches_in_one_bucket(spark, questions, answers, thresholds):
    """Generate candidate pairs within a single bucket. Words are sorted alphabetically, so greeting words come last."""

    def make_word_sets_df(word_sets, **extra_columns):
        columns = {
            "wording": range(len(word_sets)),
            "size": map(len, word_sets),
            "words": map(sorted, word_sets),
            **extra_columns,
        }
        pandas_df = pd.DataFrame(
            {name: list(column) for name, column in columns.items()}
        )
        return materialize(
            spark.createDataFrame(pandas_df).selectExpr("*", "0L AS bucket")
        )

    questions_df = make_word_sets_df(questions, goal=map(float, thresholds))
    answers_df = make_word_sets_df(answers)
    return generate_candidate_pairs(
        questions_df.select("wording", "bucket"),
        answers_df.select("wording", "bucket"),
        questions_df,
        answers_df,
    )


def make_word_sets_with_greeting(rng, count, vocab_size, sizes):
    return [
        {
            *GREETING_WORDS,
            *(f"w{n}" for n in rng.sample(range(vocab_size), rng.choice(sizes))),
        }
        for _ in range(count)
    ]


def test_candidates_include_every_pair_meeting_its_jaccard_threshold(
    spark, large_data_plans
):
    rng = random.Random(0)
    questions, answers = (
        make_word_sets_with_greeting(rng, 900, 70, range(7, 13)) for _ in range(2)
    )
    thresholds = [Fraction(rng.choice([6, 6, 7, 10]), 10) for _ in questions]
    answers += [
        {*GREETING_WORDS, *rng.sample(sorted(words - {*GREETING_WORDS}), 7)}
        for words in questions[:300]
    ]
    expected_pairs = {
        (question_id, answer_id)
        for (question_id, question), (answer_id, answer) in product(
            enumerate(questions), enumerate(answers)
        )
        if len(question & answer) * thresholds[question_id].denominator
        >= thresholds[question_id].numerator * len(question | answer)
    }
    candidate_pairs = values(
        find_matches_in_one_bucket(spark, questions, answers, thresholds),
        "wording",
        "candidate",
    )
    assert len(expected_pairs) > 300 and expected_pairs <= set(candidate_pairs)
    assert len(candidate_pairs) < len(questions) * len(answers) / 2


def test_bucket_of_near_duplicates_keeps_all_pairs(spark):
    near_duplicates = [{*GREETING_WORDS, f"w{number}"} for number in range(800)]
    assert (
        find_matches_in_one_bucket(
            spark, near_duplicates, near_duplicates, [0.5] * 800
        ).count()
        == 800 * 800
    )


def test_shared_greeting_does_not_cause_cartesian_product(spark):
    rng = random.Random(1)
    questions, answers = (
        make_word_sets_with_greeting(rng, 20_000, 2000, [10]) for _ in range(2)
    )
    assert (
        find_matches_in_one_bucket(spark, questions, answers, [0.5] * 20_000).count()
        < 20 * 20_000
    )
