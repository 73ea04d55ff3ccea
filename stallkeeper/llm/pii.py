"""Detect and redact PII using weak supervision (Ratner et al. 2016), with no hand-labelled data.

Labeling functions vote on candidate spans, and a label model estimates each function's accuracy by
expectation-maximization over the votes from the whole corpus. The final classifier starts from the
label model's log odds and adds a correction for span shape and context, trained on the model's soft
labels. Spans whose features were not seen in training are therefore classified by their votes alone.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from operator import mul

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    inline,
    lit,
    pmod,
    when,
    xxhash64,
)

from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    make_rowwise_udf,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.learning.label_model import LabelModel, fit_label_model, log_odds
from stallkeeper.llm.learning.optimize import minimize, sigmoid
from stallkeeper.llm.learning.samples import to_feature_matrix
from stallkeeper.llm.pii_labelers import (
    LABELERS,
    Candidate,
    candidates,
    extract_span_features,
    apply_labelers,
)
from stallkeeper.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from stallkeeper.session import materialize, scratch_scope

_EXAMPLE_TYPE = pa.struct(
    [
        ("kind", pa.int32()),
        ("votes", pa.list_(pa.int8())),
        ("features", pa.list_(pa.string())),
    ]
)
_SPAN_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int32()),
        ("end", pa.int32()),
        ("certain", pa.bool_()),
    ]
)
# Cap the shape and context correction at about one labeler's log odds so it cannot override a clear vote.
_MAX_CORRECTION = 1.5


@dataclass(frozen=True)
class SpanClassifier:
    """Classifier for candidate PII spans.

    Holds the prior log odds per kind (`kind_odds`), the log odds per labeler vote (`vote_odds`) and the
    feature `weights`. `reliabilities` exposes the estimated labeler accuracies for inspection.
    """

    kind_odds: Mapping[str, float]
    vote_odds: tuple[float, ...]
    weights: Mapping[str, float]
    reliabilities: Mapping[str, float]

    def log_odds(self, candidate: Candidate) -> float:
        base_log_odds = self.kind_odds[candidate.kind] + sum(
            map(mul, self.vote_odds, apply_labelers(candidate))
        )
        correction = sum(
            self.weights.get(feature, 0) for feature in extract_span_features(candidate)
        )
        return base_log_odds + max(-_MAX_CORRECTION, min(correction, _MAX_CORRECTION))

    def spans(self, text: str) -> list[Span]:
        """Return all `certain` spans plus accepted candidates not already fully covered, sorted by start and kind."""
        spans, coverage_mask = [], bytearray(len(text))
        accepted_spans = (
            Span(candidate.kind, candidate.start, candidate.end, False)
            for candidate in candidates(text)
            if self.log_odds(candidate) > 0
        )
        for span in (*find_pattern_spans(text), *accepted_spans):
            if span.certain or 0 in coverage_mask[span.start : span.end]:
                coverage_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(
            spans, key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end)
        )

    def redacted(self, text: str) -> str:
        parts, cursor = [], 0
        for span in self.spans(text):
            if span.start >= cursor:
                parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
            cursor = max(cursor, span.end)
        return "".join(parts) + text[cursor:]


def train_span_classifier(
    docs: DataFrame,
    *,
    max_training_spans: int = 20_000,
    spans_per_pattern: int = 500,
    penalty: float = 0.1,
) -> SpanClassifier:
    """Train a span classifier on unlabelled `docs`.

    Labeler accuracies are estimated from the votes on all candidates, which Spark aggregates by vote
    pattern (at most 3 ** `len(LABELERS)` patterns per kind). The classifier is fitted on up to
    `max_training_spans` distinct candidates. Common patterns are downsampled to about `spans_per_pattern`
    so that rare ones stay represented. If the corpus has no candidates, all labelers are weighted equally.
    """
    with scratch_scope(docs.sparkSession):
        candidates_df = docs.select(
            inline(
                make_rowwise_udf(_examples, pa.list_(_EXAMPLE_TYPE))(sanitize_text())
            )
        )
        examples_df = materialize(
            candidates_df.groupBy("kind", "votes", "features").agg(
                count("*").alias("spans")
            )
        )
        count_exprs = (F.sum("spans").alias("spans"), count("*").alias("different"))
        pattern_counts_df = materialize(
            examples_df.groupBy("kind", "votes").agg(*count_exprs)
        )
        sample = _sample_by_vote_pattern(
            examples_df, pattern_counts_df, spans_per_pattern, max_training_spans
        ).toArrow()
        pattern_counts = pattern_counts_df.sort("kind", "votes").toArrow()

    model = fit_label_model(
        *_extract_kinds_and_votes(pattern_counts),
        pattern_counts["spans"].to_numpy(),
        len(PII_KINDS),
    )
    return SpanClassifier(
        kind_odds=dict(
            zip(PII_KINDS, log_odds(model.base_rates).tolist(), strict=True)
        ),
        vote_odds=tuple(log_odds(model.accuracies).tolist()),
        weights=_fit_correction(sample, model, penalty),
        reliabilities=dict(
            zip(
                (labeler.__name__ for labeler in LABELERS),
                model.accuracies.tolist(),
                strict=True,
            )
        ),
    )


def detect_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add `spans`, an array of (`kind`, `start`, `end`, `certain`) structs, in a single pass with no shuffle.

    Email addresses, IPv4 addresses, card numbers and international phone numbers in their standard
    formats are marked `certain` and always included, even if they overlap. The classifier detects
    other formats of these, as well as the remaining `PII_KINDS`. Null or empty text has no spans.
    """
    return with_struct_fields(
        docs,
        record(
            spans=make_rowwise_udf(classifier.spans, pa.list_(_SPAN_TYPE))(
                sanitize_text()
            )
        ),
    )


def redact_pii(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace each PII span in `text` with a placeholder for its kind, such as "[EMAIL]".

    Overlapping spans are merged into one placeholder, and nulls are preserved.
    """
    redacted_text = make_rowwise_udf(classifier.redacted, pa.string())(sanitize_text())
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_text))


def _examples(text: str) -> list[tuple]:
    return [
        (PII_KINDS.index(span.kind), apply_labelers(span), extract_span_features(span))
        for span in candidates(text)
    ]


def _sample_by_vote_pattern(
    examples_df: DataFrame,
    pattern_counts_df: DataFrame,
    per_pattern: int,
    max_examples: int,
) -> DataFrame:
    """Sample up to `max_examples` examples, stratified by vote pattern in approximately round-robin order.

    An example's rank within its pattern is estimated by scaling its hash by the pattern's distinct example
    count (`different`). This avoids a per-pattern sort, which would send all examples of a common pattern
    to a single task.
    """
    joined_df = examples_df.join(
        broadcast(pattern_counts_df.drop("spans")), ["kind", "votes"]
    )
    estimated_rank = pmod(xxhash64("features"), lit(2**53)) / 2**53 * col("different")
    return (
        joined_df.filter(estimated_rank < per_pattern)
        .orderBy(estimated_rank)
        .limit(max_examples)
    )


def _extract_kinds_and_votes(examples: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return examples["kind"].to_numpy(), to_feature_matrix(
        examples["votes"], len(LABELERS)
    )


def _fit_correction(
    examples: pa.Table, model: LabelModel, penalty: float
) -> dict[str, float]:
    """Fit logistic regression feature weights on the label model's soft labels, using its log odds as an offset.

    Each example is repeated once per non-abstaining vote, with that vote masked. The features thus learn to
    compensate for a labeler that abstains, as a gazetteer does on an unknown name.
    """
    kinds, votes = _extract_kinds_and_votes(examples)
    example_indices, masked_labelers = np.nonzero(votes)
    soft_labels = model.posterior(kinds, votes)[example_indices]
    base_margins = (
        model.log_odds(kinds, votes)[example_indices]
        - votes[example_indices, masked_labelers]
        * log_odds(model.accuracies)[masked_labelers]
    )
    features = examples["features"].combine_chunks().take(example_indices)
    encoded = pc.list_flatten(features).dictionary_encode()
    rows = pc.list_parent_indices(features).to_numpy()
    columns = encoded.indices.to_numpy()
    feature_names = encoded.dictionary

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        margins = base_margins + np.bincount(
            rows, weights[columns], len(example_indices)
        )
        residuals = sigmoid(margins) - soft_labels
        return (np.logaddexp(0, margins) - soft_labels * margins).sum(), np.bincount(
            columns, residuals[rows], len(feature_names)
        )

    return dict(
        zip(
            feature_names.to_pylist(),
            minimize(loss_and_gradient, len(feature_names), penalty=penalty).tolist(),
            strict=True,
        )
    )
