"""Intent classification for customer messages, trained on messages that staff labelled by hand."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    avg,
    col,
    concat,
    count,
    lit,
    size,
    when,
    zip_with,
)

from stallkeeper.functions.columns import with_column_evaluated_once
from stallkeeper.functions.text import words
from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.support.messages import is_from_customer

STATUS_INQUIRY = "order_status_inquiry"
AUTO_REPLY_CONFIDENCE_THRESHOLD = 0.95


def with_train_test_split(messages: DataFrame, test_from: datetime) -> DataFrame:
    """Return customer messages with their split in `role`. Labelled ones from `test_from` onward are held out."""
    role = (
        when(col("intent").isNull(), "unlabelled")
        .when(col("sent_at") >= timestamp_literal(test_from), "test")
        .otherwise("train")
    )
    return messages.filter(is_from_customer()).select(
        "message_id", role.alias("role"), "intent", "body"
    )


def train_intent_model(labelled: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression on unigrams and bigrams. Return None if the input is empty.

    The terms are hashed, so the model's size does not depend on the amount of text.
    """
    if labelled.isEmpty():
        return None
    stages = [
        StringIndexer(
            inputCol="intent", outputCol="label", stringOrderType="alphabetAsc"
        ),
        HashingTF(
            inputCol="terms", outputCol="features", numFeatures=2**15, binary=True
        ),
        LogisticRegression(
            family="multinomial", regParam=0.002, standardization=False, maxIter=25
        ),
    ]
    indexer, *scoring_stages = Pipeline(stages=stages).fit(_with_terms(labelled)).stages
    label_decoder = IndexToString(
        inputCol="prediction",
        outputCol="predicted_intent",
        labels=indexer.labelsArray[0],
    )
    return PipelineModel([*scoring_stages, label_decoder])


def triage(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `predicted_intent`, `confidence` and `route`. Only high-confidence status inquiries bypass staff."""
    if model is None:
        scored = messages.withColumns(
            {
                "predicted_intent": lit(None).cast("string"),
                "confidence": lit(None).cast("double"),
            }
        )
    else:
        confidence = F.round(array_max(vector_to_array("probability")), 6)
        scored = model.transform(_with_terms(messages)).withColumn(
            "confidence", confidence
        )
    can_auto_reply = (col("predicted_intent") == STATUS_INQUIRY) & (
        col("confidence") > AUTO_REPLY_CONFIDENCE_THRESHOLD
    )
    route = when(can_auto_reply, "automatic").otherwise("person")
    return scored.select(
        *messages.columns, "predicted_intent", "confidence", route.alias("route")
    )


def compute_accuracy_per_intent(triaged: DataFrame) -> DataFrame:
    """Compute the prediction accuracy for each intent on the test set."""
    is_correct = col("predicted_intent").eqNullSafe(col("intent"))
    return (
        triaged.filter(col("role") == "test")
        .groupBy("intent")
        .agg(
            count("*").alias("messages"),
            avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def _with_terms(messages: DataFrame) -> DataFrame:
    next_words = F.slice("terms", 2, size("terms"))
    bigrams = array_compact(
        zip_with(
            "terms",
            next_words,
            lambda word, next_word: concat(word, lit(" "), next_word),
        )
    )
    return with_column_evaluated_once(messages, "terms", words("body")).withColumn(
        "terms", concat("terms", bigrams)
    )
