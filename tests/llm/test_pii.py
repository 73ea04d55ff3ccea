"""Tests for pattern-based and learned PII detection. All names, numbers, addresses and keys are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallkeeper.llm import queries
from stallkeeper.llm.pii import detect_pii, redact_pii, train_span_classifier
from stallkeeper.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import VOCABULARY, collect_by_id, documents, prose

REDACTIONS = {
    "Write to ana.w@mail.example.com or call +1 (555) 010-0199.": "Write to [EMAIL] or call [PHONE].",
    "Mail ana [at] example [dot] org, phone (555) 010-0123 😀": "Mail [EMAIL], phone [PHONE] 😀",
    "Seen from 192.0.2.7 4111111111111111 5500005555555559": "Seen from [IP] [CARD] [CARD]",
    'token = "0f1e2d3c4b5a69788796a5b4c3d2e1f001122334"': 'token = "[SECRET]"',
    "password: hunter2hunter2 for model XR200B4000": "password: [SECRET] for model XR200B4000",
    "Dear Maria Schmidt, we deliver to 12 Maple Street.": "Dear [NAME], we deliver to [ADDRESS].",
    "My SSN is 078-05-1120, my bank GB82 WEST 1234 5698 7654 32": "My SSN is [SSN], my bank [IBAN]",
    "+4111111111119@example.com": "[EMAIL]",
}
NON_PII_TEXTS = [
    "Order 9807915762804491 went from New York to the North Pole in 2025.",
    "See commit 0f1e2d3c4b5a69788796a5b4c3d2e1f001122334/file, version 300.1.2.3 or call some_long_function_name.",
    "Theo Theo Theo sang @home",
    "",
    None,
]


def is_luhn_valid(digits):
    doubled = [
        int(digit) * (1 + position % 2) for position, digit in enumerate(digits[::-1])
    ]
    return sum(value // 10 + value % 10 for value in doubled) % 10 == 0


def reference_spans(text):
    """Find pattern-based PII spans with a simple, unoptimized reference implementation."""
    patterns = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda value, digits: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value, digits: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda value, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value, digits: 9 <= len(digits) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in patterns.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    texts = [
        f"{prose(seed, 10)} {text}"
        for seed in range(10)
        for text in (*REDACTIONS, *NON_PII_TEXTS)
    ]
    return train_span_classifier(documents(spark, texts))


TEXT_FRAGMENTS = [
    *"a_@.. -+(٣é",
    "a@b.c",
    "1",
    "0",
    "0000",
    "255",
    "256",
    "1.2.",
    "4111111111111111",
    "+1 555",
    "555-0100",
]


@settings(max_examples=1500, deadline=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join))
def test_pattern_spans_match_reference(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_redacts_pii_and_preserves_other_text(spark, classifier):
    redacted_df = redact_pii(
        documents(spark, [*REDACTIONS, *NON_PII_TEXTS]), classifier
    )
    assert collect_by_id(redacted_df, "text") == [*REDACTIONS.values(), *NON_PII_TEXTS]


def test_spans_use_code_point_offsets_and_keep_overlapping_pattern_matches(
    spark, classifier
):
    docs = documents(spark, ["😀 +4111111111119@example.com, Dr John Smith", None])
    spans, null_text_spans = collect_by_id(detect_pii(docs, classifier), "spans")
    expected = [
        ("email", 2, 28, True),
        ("phone", 2, 16, True),
        ("card", 3, 16, True),
        ("name", 33, 43, False),
    ]
    assert [
        tuple(span.values()) for span in spans
    ] == expected and null_text_spans == []


@pytest.mark.parametrize(
    "piece", ["a", "1", "1.", "1 ", "a.", "a-", "+1", "Ab ", "@", "0"]
)
def test_detects_pii_after_very_long_runs(classifier, piece):
    text = f"{piece * 200_000}\nto ana@example.com"
    assert classifier.spans(text)[-1] == ("email", len(text) - 15, len(text), True)


def test_falls_back_to_patterns_and_votes_without_training_candidates(spark):
    untrained = train_span_classifier(documents(spark, [None, "nothing here"]))
    assert (
        untrained.redacted("John Smith, North Pole, 192.0.2.1")
        == "[NAME], North Pole, [IP]"
    )


def test_training_sample_retains_rare_vote_patterns(spark):
    texts = [
        *(f"{word} Theo Theo" for word in VOCABULARY),
        "We deliver to 12 Maple Street.",
    ]
    model, other_model = (
        train_span_classifier(
            documents(spark, texts).repartition(num_partitions), max_training_spans=12
        )
        for num_partitions in (1, 7)
    )
    assert (
        model == other_model
        and 1 <= sum(feature.startswith("name after") for feature in model.weights) < 12
    )
    assert (
        model.redacted(texts[-1]) == "We deliver to [ADDRESS]."
        and model.redacted(texts[0]) == texts[0]
    )


def test_report_includes_all_pattern_spans_and_secrets(spark, sample_corpus):
    texts = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    columns = ("n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")
    actual = collect_by_id(queries.personal_data_spans(spark, sample_corpus), *columns)
    for text, (*counts, digest, spans) in zip(texts, actual, strict=True):
        pattern_spans = [
            "{}:{}:{}".format(*span)
            for span in sorted(reference_spans(text), key=lambda span: span[1])
        ]
        assert counts == [
            sum(span.startswith(column[2:]) for span in pattern_spans)
            for column in columns[:4]
        ]
        assert digest == hashlib.sha256(",".join(pattern_spans).encode()).hexdigest()
        assert set(pattern_spans) <= set(spans.split(",")) and spans.count(
            "secret"
        ) >= text.count('token = "')
        assert not spans or re.search("[0-9@]", text)


@pytest.fixture(scope="module")
def sample_classifier(spark, data_dir):
    """Return a classifier trained on the sample corpus, which contains no person names."""
    return train_span_classifier(
        queries.read_table(spark, str(data_dir / "sf0.1"), "documents")
    )


def test_confident_votes_detect_pii_type_unseen_in_training(sample_classifier):
    texts = (
        "Dear John Smith",
        "Dr Maria Garcia",
        "My name is Anna Weber",
        "see 4111111111111112",
    )
    expected = ["Dear [NAME]", "Dr [NAME]", "My name is [NAME]", "see 4111111111111112"]
    assert list(map(sample_classifier.redacted, texts)) == expected


def make_pii_examples(rng):
    """Return a positive example and a similar-looking negative example for each PII type."""

    def random_digits(count):
        return "".join(rng.choices("123456789", k=count))

    card = "4" + random_digits(14)
    key = f"{rng.getrandbits(160):040x}"
    valid, invalid = (
        next(card + last for last in "0123456789" if is_luhn_valid(card + last) == ok)
        for ok in (True, False)
    )
    person = f"{rng.choice(['Anna', 'John', 'Priya'])} {rng.choice(['Weber', 'Lee', 'Okonkwo'])}"
    account = random_digits(18)
    return {
        "email": (
            f"mail u{random_digits(3)} [at] example [dot] org",
            f"see you@{rng.choice(VOCABULARY)}",
        ),
        "ip": (
            f"from 192.0.2.{random_digits(2)}",
            f"version 300.{random_digits(1)}.2.1",
        ),
        "card": (f"paid with {valid}", f"number {invalid}"),
        "phone": (
            f"call 555-010-{random_digits(4)}",
            f"order {random_digits(4)} {random_digits(3)} {random_digits(4)}",
        ),
        "ssn": (
            f"ssn 1{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
            f"part 9{random_digits(2)}-00-{random_digits(4)}",
        ),
        "iban": (
            f"iban DE{98 - int(account + '131400') % 97:02d}{account}",
            f"code DE00ABCD{random_digits(8)}",
        ),
        "secret": (f"token: {key}", f"commit {key}"),
        "name": (
            f"{rng.choice(['signed', 'dear', 'met'])} {person}",
            f"in {prose(rng.random(), 2).title()}",
        ),
        "address": (f"lives at {random_digits(2)} Maple Street", "the 0 Zero Way"),
    }


def recall_and_precision(classifier, num_trials=200):
    rng = random.Random(0)
    true_positives = Counter()
    false_positives = Counter()
    for seed in range(num_trials):
        for kind, phrases in make_pii_examples(rng).items():
            for counts, phrase in zip(
                (true_positives, false_positives), phrases, strict=True
            ):
                spans = classifier.spans(
                    f"{prose(seed, 5)} {phrase} {prose(-seed, 5).lower()}"
                )
                counts[kind] += any(span.kind == kind for span in spans)
    return {
        kind: (tp / num_trials, tp / max(tp + false_positives[kind], 1))
        for kind, tp in true_positives.items()
    }


def test_recall_and_precision_meet_threshold_for_every_pii_type(sample_classifier):
    metrics = recall_and_precision(sample_classifier)
    assert {kind: scores for kind, scores in metrics.items() if min(scores) < 0.9} == {}


def test_report_spans_match_local_inference(spark, sample_corpus):
    docs = queries.read_table(spark, sample_corpus, "documents")
    spans_per_doc = map(train_span_classifier(docs).spans, collect_by_id(docs, "text"))
    expected = [
        ",".join("{}:{}:{}".format(*span) for span in spans) for spans in spans_per_doc
    ]
    assert (
        collect_by_id(queries.personal_data_spans(spark, sample_corpus), "spans")
        == expected
    )
