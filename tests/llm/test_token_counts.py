"""Test that per-section token counts sum exactly to the document's token count."""

import os
import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from stallkeeper.llm import queries
from stallkeeper.llm.token_counts import (
    attribute_tokens,
    count_tokens,
    field_sections,
    paragraph_sections,
    sum_tokens_by_section,
)
from stallkeeper.llm.vocabularies import resolve_vocabulary_path, load_vocabulary
from tests.llm.corpus import collect_by_id, documents, make_df
from tests.shop import values

TEXTS = [
    "Héllo 😀 wörld.\n\nSecond 日本語 part\r\nthird <|endoftext|>",
    "\n\nlate start",
    " ",
    "",
    None,
]


@pytest.fixture(scope="module")
def tokenizer():
    """Load the default vocabulary with Hugging Face `tokenizers` as an independent reference."""
    hf_tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


@pytest.mark.parametrize("rule", ["first", "last", "largest", "proportional"])
def test_attribution_matches_per_character_lookup(rule):
    rng = random.Random(rule)
    for _ in range(50):
        token_bounds, section_bounds = [0, *sorted(rng.sample(range(1, 40), 9)), 40], [
            0,
            *sorted(rng.choices(range(41), k=12)),
            40,
        ]
        section_by_char = np.repeat(range(13), np.diff(section_bounds)).tolist()
        expected, n_crossing = np.zeros(13), 0
        for sections in (
            section_by_char[start:end]
            for start, end in zip(token_bounds, token_bounds[1:], strict=False)
        ):
            targets_by_rule = {
                "first": sections[:1],
                "last": sections[-1:],
                "largest": [max(sections, key=sections.count)],
            }
            np.add.at(
                expected,
                targets_by_rule.get(rule, sections),
                1 / len(targets_by_rule.get(rule, sections)),
            )
            n_crossing += len(set(sections)) > 1
        actual = attribute_tokens(
            np.array(token_bounds[:-1]),
            np.array(token_bounds[1:]),
            np.array(section_bounds),
            rule,
        )
        assert actual == (pytest.approx(expected), n_crossing)


def test_offsets_from_token_bytes_match_reference_tokenizer(spark, tokenizer):
    token_spans = load_vocabulary(spark, resolve_vocabulary_path())
    for text in TEXTS[:-1]:
        assert (
            list(zip(*token_spans(text), strict=True))
            == tokenizer.encode(text, add_special_tokens=False).offsets
        )


@pytest.mark.parametrize(
    "text", [" " * 1_100_000 + "end", "ab" * 300_000], ids=["blanks", "one word"]
)
def test_tokenizes_very_long_runs_without_truncation(spark, text):
    starts, ends = load_vocabulary(spark, resolve_vocabulary_path())(text)
    assert starts[0] == 0 and ends[-1] == len(text) and (starts[1:] == ends[:-1]).all()


@pytest.mark.parametrize(
    "name", ["byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_paragraphs_cover_text_and_counts_sum_to_total_for_each_vocabulary(spark, name):
    counts_df = count_tokens(
        documents(spark, TEXTS), resolve_vocabulary_path(name), paragraph_sections()
    )
    actual = collect_by_id(counts_df, "n_tokens", "sections")
    for text, (n_tokens, sections) in zip(TEXTS, actual, strict=True):
        assert sum(
            section["n_tokens"] for section in sections
        ) == n_tokens and sections[-1]["end"] == len(text or "")
    assert [
        (section["name"], section["start"], section["n_tokens"] > 2)
        for section in actual[0][1]
    ] == [
        ("lead", 0, True),
        ("body", 16, True),
        ("body", 33, True),
    ]
    assert actual[-1][0] == 0


def test_token_spanning_two_fields_follows_attribution_rule(spark):
    docs = make_df(
        spark,
        "doc_id long, title string, note string, body string",
        [(1, "Hello", "world", None)],
    )
    for rule, title_tokens in (
        ("first", 2),
        ("largest", 1),
        ("proportional", 1 + 1 / 6),
    ):
        counts_df = count_tokens(
            docs,
            resolve_vocabulary_path(),
            field_sections(["title", "note", "body"], " "),
            rule=rule,
        )
        assert collect_by_id(counts_df, "n_tokens", "n_crossing") == [(3, 1)]
        totals = dict(
            values(sum_tokens_by_section(counts_df, "doc_id"), "section", "n_tokens")
        )
        assert totals == pytest.approx(
            {"title": title_tokens, "note": 3 - title_tokens, "body": 0}
        )


def test_report_attributes_crossing_token_to_sentence_with_largest_overlap(
    spark, tmp_path
):
    texts = ["Hello there. Good day!\nYes? No", *TEXTS, "Wait.   " + "long " * 50_000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = collect_by_id(
        queries.paragraph_token_counts(spark, str(tmp_path)),
        "n_tokens",
        "n_crossing",
        "sections",
    )
    assert actual[0][:2] == (10, 2)
    assert [
        (section["name"], section["start"], section["n_tokens"])
        for section in actual[0][2]
    ] == [
        ("lead", 0, 3),
        ("lead", 13, 4),
        ("body", 23, 2),
        ("body", 28, 1),
    ]
    for text, (n_tokens, _, sections) in zip(texts, actual, strict=True):
        assert sum(
            section["n_tokens"] for section in sections
        ) == n_tokens and sections[-1]["end"] == len(text or "")


def test_report_counts_match_reference_tokenizer(spark, sample_corpus, tokenizer):
    texts = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    expected = [
        len(encoding)
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    assert (
        collect_by_id(queries.paragraph_token_counts(spark, sample_corpus), "n_tokens")
        == expected
    )
