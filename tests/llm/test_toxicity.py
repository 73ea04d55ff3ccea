"""Tests for toxicity scoring on held-out texts. The insults are synthetic test data."""

import random
from collections import Counter

import numpy as np
import pytest

from stallkeeper.llm import queries
from stallkeeper.llm.toxicity import score_toxicity, train_toxicity_model
from stallkeeper.llm.toxicity_features import (
    FEATURES,
    SEED_WORDS,
    Lexicon,
    ToxicityFeatureExtractor,
    stem_rates,
)
from tests.llm.corpus import collect_by_id, documents, labels, reference_margin, prose
from tests.shop import values


def extract_features(text, **stems):
    return dict(
        zip(
            FEATURES,
            ToxicityFeatureExtractor(Lexicon(SEED_WORDS, stems))(text),
            strict=True,
        )
    )


def make_text_with_insults(seed, insults):
    rng = random.Random(seed)
    words = prose(seed, 100).split(" ")
    for _ in range(3):
        words.insert(rng.randrange(len(words)), rng.choice(insults))
    return " ".join(words)


def test_extracts_features_from_obfuscated_second_person_insult():
    features = extract_features("YOU are an 1d10t! Why so very, very zorkish?", zork=2)
    expected = {
        "seed_density": 1 / 9,
        "density_of_tier_2": 2 / 9,
        "distinct_words_of_tier_3": 1,
        "second_person_density": 1 / 9,
        "addressed_density": 1 / 9,
        "second_person_closeness": 1 / 4,
        "capital_share": 1 / 9,
        "exclamation_rate": 1 / 9,
        "question_rate": 1 / 9,
        "obfuscation_rate": 1 / 9,
    }
    assert {name: features[name] for name in expected} == pytest.approx(expected)


@pytest.mark.parametrize("spelling", ["i.d.i.o.t", "idioooot", "(ID!OT)", "stup1d,"])
def test_detects_obfuscated_spellings(spelling):
    features = extract_features(spelling)
    assert features["seed_density"] == features["obfuscation_rate"] == 1


def test_benign_and_empty_texts_have_no_toxicity_signals():
    assert set(extract_features(" \n").values()) == {0}
    assert [
        name
        for name, value in extract_features("Scunthorpe idiom, 2025").items()
        if value
    ] == ["log_words"]


def test_learns_new_insults_and_generalizes_to_inflections(spark):
    seen = ["zorkan", "zorkel", "zorki", "zorkus", "idiot"]
    unseen = ["zorkette", "z0rkan", "moron"]
    toxic_labels = [int(seed % 4 == 0) for seed in range(240)]
    texts = [
        make_text_with_insults(seed, seen) if label else prose(seed, 103)
        for seed, label in enumerate(toxic_labels)
    ]
    model = train_toxicity_model(documents(spark, texts), labels(spark, toxic_labels))

    toxic_suffix_text = f"{prose(999, 20_000)} {' '.join(unseen * 300)}"
    held_out = [
        *(make_text_with_insults(seed, unseen) for seed in range(300, 310)),
        toxic_suffix_text,
        *map(prose, range(310, 320)),
        "",
        None,
    ]
    scores = collect_by_id(score_toxicity(documents(spark, held_out), model), "score")
    assert all(0.5 < score <= 1 for score in scores[:11]) and all(
        0 <= score < 0.5 for score in scores[11:]
    )


@pytest.mark.parametrize(("given", "score"), [([], 0), ([0, 0], 0), ([1, 1], 1)])
def test_scores_are_constant_without_both_classes(spark, given, score):
    docs = documents(spark, ["You idiot", None])
    assert collect_by_id(
        score_toxicity(docs, train_toxicity_model(docs, labels(spark, given))), "score"
    ) == [score, score]


def test_held_out_recall_and_precision_on_sample_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    outcomes = values(scored_df.filter("held_out"), "toxic", "predicted")
    tp, fn, fp = (outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.9 and tp / (tp + fp) > 0.95


def test_lexicon_and_report_match_reference(spark, sample_corpus):
    docs = queries.read_table(spark, sample_corpus, "documents")
    labels_df = queries.TOXICITY_LABELS.training_labels(spark, sample_corpus)
    model = train_toxicity_model(docs, labels_df)
    examples = set(values(docs.join(labels_df, "doc_id"), "text", "label"))
    support = [Counter(), Counter()]
    class_counts = Counter(label for _, label in examples)
    for text, label in examples:
        support[label].update(
            {stem: round(1000 * min(rate / 0.01, 1)) for stem, rate in stem_rates(text)}
        )

    def compute_tier(stem):
        clean, toxic = (counts[stem] / 1000 for counts in support)
        lift = toxic / (clean + 1) * (class_counts[0] / class_counts[1])
        return sum(
            toxic >= min_support and lift >= min_lift
            for min_support, min_lift in ((1.5, 8), (3, 16), (6, 50))
        )

    assert (
        model.lexicon.stems
        == {stem: compute_tier(stem) for stem in support[1] if compute_tier(stem)}
        != {}
    )
    margins = [
        reference_margin(model.trees, ToxicityFeatureExtractor(model.lexicon)(text))
        for text in collect_by_id(docs, "text")
    ]
    expected = np.interp(margins, *zip(*model.calibration.knots, strict=True))
    assert collect_by_id(
        queries.toxicity_scores(spark, sample_corpus), "score"
    ) == pytest.approx(expected.tolist())
