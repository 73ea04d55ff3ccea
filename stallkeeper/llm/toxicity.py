"""Score toxicity with gradient-boosted trees over dense features, calibrated by isotonic regression."""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, lit, pmod, struct, when
from pyspark.sql.pandas.types import from_arrow_schema

from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    unique_column_name,
    coalesce_zero,
)
from stallkeeper.llm.documents import (
    ROWS_PER_BATCH,
    make_rowwise_udf,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.learning.boosting import (
    BoostedTrees,
    BoostingParams,
    fit_boosted_trees,
)
from stallkeeper.llm.learning.calibration import Calibration, fit_isotonic
from stallkeeper.llm.learning.samples import (
    to_feature_matrix,
    sample_by_hash,
    sample_labelled_documents,
)
from stallkeeper.llm.toxicity_features import (
    FEATURES,
    SEED_WORDS,
    Lexicon,
    ToxicityFeatureExtractor,
    stem_rates,
)
from stallkeeper.session import materialize, scratch_scope

_NUM_FOLDS = 5
_FEATURE_VECTOR_TYPE = pa.list_(pa.float64())
_SUPPORT_SCHEMA = pa.schema(
    {
        "stem": pa.string(),
        "support": pa.int64(),
        "fold": pa.int32(),
        "label": pa.int32(),
    }
)

# A document's support for a stem grows linearly with the stem's share of its words and is capped at this rate.
_SATURATION_RATE = 0.01
# Per tier: a stem's minimum support in toxic documents, and its minimum lift over clean documents.
_TIER_THRESHOLDS = ((1.5, 8), (3, 16), (6, 50))


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    trees: BoostedTrees
    calibration: Calibration


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    seed_words: Iterable[str] = SEED_WORDS,
    max_training_documents: int = 20_000,
    boosting: BoostingParams = BoostingParams(),
) -> ToxicityModel:
    """Train on up to `max_training_documents` documents found in `labels` (`doc_id`, `label`: 1 for toxic).

    The lexicon includes every word stem that is much more frequent in toxic documents. A document contributes
    a total support of at most 500, so the sample size bounds the lexicon regardless of text length. A document
    would always look toxic under a lexicon it contributed to. To avoid this target leakage, the trees are trained
    on features from out-of-fold lexicons, and the calibration is fitted on out-of-fold margins.
    Duplicate texts count once. If only one label occurs, every score is that label; with no labels, it is 0.
    """
    with scratch_scope(docs.sparkSession):
        texts = (
            sample_labelled_documents(docs, labels, max_training_documents)
            .select("text", "label")
            .distinct()
        )
        texts = materialize(
            texts.withColumn("fold", pmod(F.hash("text"), lit(_NUM_FOLDS)))
        )
        *out_of_fold_lexicons, lexicon = (
            Lexicon(frozenset(seed_words), stems) for stems in _learn_stem_tiers(texts)
        )
        extractors = [
            ToxicityFeatureExtractor(fold_lexicon)
            for fold_lexicon in out_of_fold_lexicons
        ]
        feature_vector = make_rowwise_udf(
            lambda text, fold: extractors[fold](text), _FEATURE_VECTOR_TYPE
        )("text", "fold")
        sample = sample_by_hash(
            texts.select("label", "fold", feature_vector.alias("features")),
            max_training_documents,
        ).toArrow()

    features = to_feature_matrix(sample["features"], len(FEATURES))
    targets = sample["label"].to_numpy()
    margins = np.zeros(len(targets))
    for fold in range(_NUM_FOLDS):
        is_held_out = sample["fold"].to_numpy() == fold
        margins[is_held_out] = fit_boosted_trees(
            features[~is_held_out], targets[~is_held_out], boosting
        ).margins(features[is_held_out])
    return ToxicityModel(
        lexicon,
        fit_boosted_trees(features, targets, boosting),
        fit_isotonic(margins, targets),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score`, the probability that a text is toxic, in one pass without a shuffle.

    Null or empty texts are scored like any other, using an all-zero feature vector.
    """
    temp_col = unique_column_name(docs, "working")
    featurized = with_column_evaluated_once(
        docs,
        temp_col,
        make_rowwise_udf(ToxicityFeatureExtractor(model.lexicon), _FEATURE_VECTOR_TYPE)(
            sanitize_text()
        ),
    )
    margin = model.trees.margin_column(temp_col)
    score = model.calibration.probability(col(temp_col))
    return with_struct_fields(
        with_column_evaluated_once(featurized, temp_col, margin),
        struct(score.alias("score")),
    ).drop(temp_col)


def _learn_stem_tiers(texts: DataFrame) -> list[dict[str, int]]:
    """Return stem-to-tier mappings for the predictive stems: one per held-out fold, then one from all texts."""
    doc_counts = texts.groupBy("fold", "label").count().collect()
    partial_support = texts.mapInArrow(
        _compute_stem_support, from_arrow_schema(_SUPPORT_SCHEMA)
    )
    support_by_fold = partial_support.groupBy("stem", "fold", "label").agg(
        F.sum("support").alias("support")
    )

    def compute_tier(held_out_fold: int) -> Column:
        toxic_support, clean_support = (
            coalesce_zero(
                F.sum(
                    when(
                        (col("fold") != held_out_fold) & (col("label") == label),
                        col("support"),
                    )
                )
            )
            / 1000
            for label in (1, 0)
        )
        num_toxic, num_clean = (
            sum(
                row["count"]
                for row in doc_counts
                if row.fold != held_out_fold and row.label == label
            )
            for label in (1, 0)
        )
        lift = toxic_support / (clean_support + 1) * (num_clean / max(num_toxic, 1))
        return sum(
            ((toxic_support >= min_support) & (lift >= min_lift)).cast("int")
            for min_support, min_lift in _TIER_THRESHOLDS
        )

    tiers = support_by_fold.groupBy("stem").agg(
        array(*map(compute_tier, range(_NUM_FOLDS + 1))).alias("tiers")
    )
    predictive_stems = tiers.where(array_max("tiers") > 0).collect()
    return [
        {row.stem: row.tiers[fold] for row in predictive_stems if row.tiers[fold]}
        for fold in range(_NUM_FOLDS + 1)
    ]


def _compute_stem_support(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield partial support per stem, fold and label, in integer thousandths so that sums are order-independent."""
    for batch in batches:
        sorted_rows = batch.sort_by(
            [("fold", "ascending"), ("label", "ascending")]
        ).to_struct_array()
        for (fold, label), rows in groupby(
            sorted_rows, lambda row: (row["fold"].as_py(), row["label"].as_py())
        ):
            while texts := [
                row["text"].as_py() for row in islice(rows, ROWS_PER_BATCH)
            ]:
                support = Counter()
                for stem, rate in chain.from_iterable(map(stem_rates, texts)):
                    support[stem] += round(1000 * min(rate / _SATURATION_RATE, 1))
                columns = [
                    list(support),
                    list(support.values()),
                    [fold] * len(support),
                    [label] * len(support),
                ]
                yield pa.record_batch(columns, schema=_SUPPORT_SCHEMA)
