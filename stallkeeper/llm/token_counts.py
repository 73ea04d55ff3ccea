"""Count tokens per document section, tokenizing the whole document once.

Tokenizing each section separately gives wrong counts, because tokens merge across section boundaries.
Instead, each token's character span is joined to the section spans. Both sides of this interval join
come from the same row, so it runs within the task and tokens are never shuffled.
"""

from collections.abc import Sequence
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    flatten,
    lit,
    regexp_extract_all,
    split,
    transform,
    when,
)

from stallkeeper.functions.columns import ColumnOrName, exact_column
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    make_rowwise_udf,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.vocabularies import load_vocabulary

# How to attribute a token that crosses a boundary: to the section of its first or last character, to the section
# with the largest overlap (the earlier one on a tie), or to each section in proportion to its overlap.
BoundaryRule = Literal["first", "last", "largest", "proportional"]

_SECTION_TYPE = pa.struct(
    [
        ("name", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("n_tokens", pa.float64()),
    ]
)
_TOKEN_COUNTS_TYPE = pa.struct(
    [
        ("n_tokens", pa.int64()),
        ("n_crossing", pa.int64()),
        ("sections", pa.list_(_SECTION_TYPE)),
    ]
)
# Match through a sentence terminator and its trailing spaces, or else to the end. Empty text is one empty sentence.
_SENTENCE_PATTERN = r"(?s).+?(?:(?<=[.!?])\h++(?=\S)|\z)|\A\z"


def paragraph_sections(text: ColumnOrName = "text") -> Column:
    """Split a text into a "lead" (the first paragraph) and "body" paragraphs, each keeping its line breaks."""
    paragraphs = split(sanitize_text(text), r"(?<=\n)(?=[^\r\n])")
    return transform(
        paragraphs,
        lambda paragraph, index: record(
            name=when(index == 0, "lead").otherwise("body"), text=paragraph
        ),
    )


def sentence_sections(text: ColumnOrName = "text") -> Column:
    """Split `paragraph_sections` into sentences, each keeping its paragraph's name and its trailing whitespace.

    Most tokenizers attach a space to the next word, so tokens cross these boundaries.
    """

    def split_sentences(name: str, texts: Column) -> Column:
        sentences = flatten(
            transform(
                texts,
                lambda paragraph: regexp_extract_all(
                    paragraph, lit(_SENTENCE_PATTERN), 0
                ),
            )
        )
        return transform(sentences, lambda sentence: record(name=name, text=sentence))

    paragraphs = paragraph_sections(text)["text"]
    lead = F.slice(paragraphs, 1, 1)
    body = F.filter(paragraphs, lambda _, index: index > 0)
    return concat(split_sentences("lead", lead), split_sentences("body", body))


def field_sections(fields: Sequence[str], separator: str = "\n") -> Column:
    """Build one section per column in `fields`. Each separator belongs to the preceding field."""
    suffixes = [*[separator] * (len(fields) - 1), ""]
    return array(
        *(
            record(
                name=field,
                text=concat(
                    sanitize_text(exact_column(field).cast("string")), lit(suffix)
                ),
            )
            for field, suffix in zip(fields, suffixes, strict=True)
        )
    )


def count_tokens(
    docs: DataFrame,
    vocabulary_path: str,
    sections: Column,
    *,
    rule: BoundaryRule = "largest",
) -> DataFrame:
    """Count the tokens of the document formed by concatenating `sections`, an array of `name` and `text` structs.

    Adds `n_tokens`, `n_crossing` (tokens that span multiple sections) and `sections`, which holds each section's
    `name`, its `start` and `end` in code points, and the `n_tokens` attributed to it by `rule`. Section counts
    sum to the document's count. Null or empty sections and null arrays have no tokens. Special tokens
    are neither added nor recognized. See `load_vocabulary` for the supported files.
    """
    if rule not in get_args(BoundaryRule):
        raise ValueError(f"Unknown border rule: {rule}")
    get_token_spans = load_vocabulary(docs.sparkSession, vocabulary_path)

    def count_document_tokens(doc_sections: list[dict] | None) -> dict:
        doc_sections = [
            section or {"name": None, "text": None} for section in doc_sections or []
        ]
        texts = [section["text"] or "" for section in doc_sections]
        boundaries = np.cumsum([0, *map(len, texts)])
        starts, ends = get_token_spans("".join(texts))
        section_counts, n_crossing = attribute_tokens(starts, ends, boundaries, rule)
        names = (section["name"] for section in doc_sections)
        section_rows = zip(
            names,
            boundaries[:-1].tolist(),
            boundaries[1:].tolist(),
            section_counts.tolist(),
            strict=True,
        )
        return {
            "n_tokens": len(starts),
            "n_crossing": n_crossing,
            "sections": list(section_rows),
        }

    return with_struct_fields(
        docs, make_rowwise_udf(count_document_tokens, _TOKEN_COUNTS_TYPE)(sections)
    )


def sum_tokens_by_section(token_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate the output of `count_tokens` by `group_cols` and `section` name."""
    sections = token_counts.select(*group_cols, explode("sections").alias("section"))
    return sections.groupBy(*group_cols, col("section.name").alias("section")).agg(
        count("*").alias("n_sections"), F.sum("section.n_tokens").alias("n_tokens")
    )


def attribute_tokens(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray, rule: BoundaryRule
) -> tuple[np.ndarray, int]:
    """Return the token count of each section between `boundaries`, and the number of tokens that cross a boundary."""
    first_section = np.searchsorted(boundaries[1:-1], starts, side="right")
    last_section = np.searchsorted(boundaries[1:-1], ends, side="left")
    is_crossing = last_section > first_section
    section_counts = np.bincount(
        first_section[~is_crossing], minlength=len(boundaries) - 1
    ).astype(np.float64)
    for token in np.flatnonzero(is_crossing):
        spanned_counts = section_counts[first_section[token] : last_section[token] + 1]
        overlaps = np.diff(
            boundaries[first_section[token] : last_section[token] + 2].clip(
                starts[token], ends[token]
            )
        )
        if rule == "proportional":
            spanned_counts += overlaps / overlaps.sum()
        else:
            spanned_counts[
                {"first": 0, "last": -1, "largest": overlaps.argmax()}[rule]
            ] += 1
    return section_counts, int(is_crossing.sum())
