"""Document quality filtering based on length and repetition metrics and a CRF boilerplate line classifier."""

import math
from collections import Counter
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    make_rowwise_udf,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.learning.chain_crf import ChainCrf, fit_chain_crf
from stallkeeper.llm.learning.samples import (
    to_feature_matrix,
    sample_by_hash,
    sample_labelled_documents,
)
from stallkeeper.llm.text_shape import SHAPE_FEATURES, compute_shape_features
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize

_ASCII_WHITESPACE = " \t\n\v\f\r"
_SYMBOLS = b"#*$%&|<>"
# Keywords typical of legal notices and website boilerplate.
_NOTICE_KEYWORDS = (
    "©",
    "copyright",
    "rights reserved",
    "licen",
    "cookie",
    "privacy",
    "subscribe",
    "sign in",
    "://",
)

LINE_FEATURES = (
    "constant",
    *SHAPE_FEATURES,
    *(f"weighted_{name}" for name in SHAPE_FEATURES),
    *("is_first", "is_last", "is_short_edge", "is_repeat", "is_repeated", "has_notice"),
)

_COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "content_chars",
)
_METRICS_TYPE = pa.struct(
    [
        *((name, pa.int64()) for name in _COUNT_COLUMNS),
        ("boilerplate_lines", pa.list_(pa.int32())),
    ]
)
_LINES_PER_SEQUENCE = 32
_SHORT_LINE_WORDS = 20


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the quality filter."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def apply_quality_rules(
    docs: DataFrame, labeller: ChainCrf, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and a pass/fail flag to each document, in a single pass with no shuffle.

    Words are split on ASCII whitespace. The added columns are:

    - `n_words`, `word_chars`: number of words and of characters in them.
    - `n_symbols`: number of `#*$%&|<>` characters.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that occurs more than once.
    - `base_failed`: whether the document has too few words or too many repeated words.
    - `boilerplate_lines`: zero-based indices of the lines `labeller` classifies as boilerplate.
    - `content_chars`, `content_share`: count and fraction of word characters in the remaining lines.
    - `kept`: whether the document passes all rules.

    A document with no words gets 0 for every metric and is not kept.
    """
    metrics_df = with_struct_fields(
        docs,
        make_rowwise_udf(
            partial(_compute_quality_metrics, labeller=labeller), _METRICS_TYPE
        )(sanitize_text()),
    )
    word_count = col("n_words")
    base_failed = (word_count < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * word_count
    )
    content_share = coalesce_zero(try_divide("content_chars", "word_chars"))
    passes_rules = (
        ~base_failed & (word_count > 0) & (content_share >= rules.min_content_share)
    )
    return with_struct_fields(
        metrics_df,
        record(base_failed=base_failed, content_share=content_share, kept=passes_rules),
    )


def label_lines(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_documents: int = 4_000,
    min_recurrence: int = 10,
) -> DataFrame:
    """Derive line-level training labels from document-level `labels` (`doc_id`, `label`: 1 for good).

    Samples up to `max_training_documents` documents. Every line of a bad document is boilerplate. In a
    good document, a line is boilerplate if it duplicates an earlier line or occurs in at least
    `min_recurrence` distinct texts across the corpus. If such recurring lines make up most of a document,
    it is treated as a copy and they remain content. Returns the array columns `lines` and `is_boilerplate`.
    """
    exploded_lines = posexplode(split(sanitize_text(), "\n")).alias("number", "line")
    text_id = xxhash64("text").alias("text_id")
    line_hash = xxhash64("line").alias("line_hash")
    sample_df = sample_labelled_documents(docs, labels, max_training_documents).select(
        text_id, "label", "text"
    )
    lines_df = sample_df.select("text_id", "label", exploded_lines).filter(
        btrim("line", lit(_ASCII_WHITESPACE)) != ""
    )
    lines_df = materialize(lines_df.select("*", line_hash).distinct())

    corpus_lines_df = (
        docs.select(text_id, "text")
        .select("text_id", exploded_lines)
        .select("text_id", line_hash)
        .distinct()
    )
    recurring_df = (
        corpus_lines_df.groupBy("line_hash")
        .agg((count("*") >= min_recurrence).alias("recurs"))
        .filter("recurs")
    )
    flagged_df = lookup_join(
        lines_df, materialize(recurring_df), "line_hash", "left"
    ).fillna(False, "recurs")

    doc_window = Window.partitionBy("text_id", "label")
    is_copy = (
        F.sum(length("line") * when(col("recurs"), 1).otherwise(-1)).over(doc_window)
        > 0
    )
    is_repeat = col("number") > F.min("number").over(
        Window.partitionBy("text_id", "label", "line")
    )
    labelled_df = flagged_df.withColumn(
        "is_boilerplate", (col("label") == 0) | (col("recurs") & ~is_copy) | is_repeat
    )
    sorted_lines = sort_array(collect_list(struct("number", "line", "is_boilerplate")))
    grouped_df = labelled_df.groupBy("text_id", "label").agg(
        sorted_lines.alias("lines")
    )
    return grouped_df.select(col("lines.line").alias("lines"), "lines.is_boilerplate")


def train_line_labeller(
    examples: DataFrame, *, max_training_runs: int = 5_000, penalty: float = 0.3
) -> ChainCrf:
    """Fit the CRF on `examples`, which has one row per document with the arrays `lines` and `is_boilerplate`.

    Documents are split into sequences of 32 lines, and up to `max_training_runs` sequences are sampled.
    With no examples, the model classifies every line as content.
    """
    features = make_rowwise_udf(line_features, pa.list_(pa.list_(pa.float64())))(
        "lines"
    ).alias("features")
    features_df = examples.filter(size("lines") > 0).select(
        features, col("is_boilerplate").cast("array<int>")
    )
    sequence_starts = explode(
        sequence(lit(1), size("features"), lit(_LINES_PER_SEQUENCE))
    )
    sequences_df = features_df.withColumn("start", sequence_starts).select(
        *(
            F.slice(name, "start", _LINES_PER_SEQUENCE).alias(name)
            for name in ("features", "is_boilerplate")
        )
    )
    sample = sample_by_hash(sequences_df, max_training_runs).toArrow()
    return fit_chain_crf(
        to_feature_matrix(sample["features"], len(LINE_FEATURES)),
        pc.list_flatten(sample["is_boilerplate"]).to_numpy(),
        pc.list_value_length(sample["is_boilerplate"]).to_numpy(),
        penalty=penalty,
    )


def line_features(lines: list[str]) -> list[list[float]]:
    """Compute `LINE_FEATURES` for each line of a document. The weighted shape features emphasize longer lines."""
    line_counts = Counter(lines)
    seen = set()
    features = []
    for index, line in enumerate(lines):
        words = line.split()
        shape_features, weight = compute_shape_features(line, words), math.log1p(
            len(words)
        )
        is_first = index == 0
        is_last = index == len(lines) - 1
        position_flags = (
            is_first,
            is_last,
            (is_first or is_last) and len(words) <= _SHORT_LINE_WORDS,
        )
        flags = (
            *position_flags,
            line in seen,
            line_counts[line] > 1,
            _has_notice(line),
        )
        features.append(
            [
                1.0,
                *shape_features,
                *(weight * math.sqrt(value) for value in shape_features),
                *map(float, flags),
            ]
        )
        seen.add(line)
    return features


def _has_notice(line: str) -> bool:
    return any(map(line.lower().__contains__, _NOTICE_KEYWORDS))


def _compute_quality_metrics(text: str, labeller: ChainCrf) -> dict:
    text_bytes = text.encode()
    words = text_bytes.split()
    lines = {
        index: line
        for index, line in enumerate(text.split("\n"))
        if line.strip(_ASCII_WHITESPACE)
    }
    predictions = labeller.decode(np.array(line_features(list(lines.values()))))
    boilerplate_indices = [
        index
        for index, is_boilerplate in zip(lines, predictions, strict=True)
        if is_boilerplate
    ]
    word_chars = _count_word_characters(text)
    return {
        "n_words": len(words),
        "word_chars": word_chars,
        "n_symbols": len(text_bytes) - len(text_bytes.translate(None, _SYMBOLS)),
        "n_dup_lines": len(lines) - len(set(lines.values())),
        "n_repeat_words": _count_repeated_words(words),
        "content_chars": word_chars
        - sum(_count_word_characters(lines[index]) for index in boilerplate_indices),
        "boilerplate_lines": boilerplate_indices,
    }


def _count_word_characters(text: str) -> int:
    return len(text) - sum(map(text.count, _ASCII_WHITESPACE))


def _count_repeated_words(words: list[bytes]) -> int:
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    if len(trigram_counts) == len(trigrams):
        return 0
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if trigram_counts[trigram] > 1
    ]
    return len({start + offset for start in repeat_starts for offset in range(3)})
