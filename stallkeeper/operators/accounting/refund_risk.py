"""Predict refund risk from features available when an order is placed."""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_set,
    concat,
    count_if,
    explode_outer,
    greatest,
    lit,
    log1p,
    try_divide,
    when,
)

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.text import fill
from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.accounting.settlement import REFUND, SALE
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RunningSum, scan
from stallkeeper.operators.orders import documents

_NUMERIC_FEATURES = ("log_unit_price", "log_units")


def build_order_features(orders: DataFrame, listings: DataFrame) -> DataFrame:
    """Build one row per order: categorical `traits` (e.g. brand, province), log max unit price and log unit count."""
    province = documents.shipping_address()["state"].alias("province")
    order_lines = (
        documents.parse_orders(orders, "customer", "order_lines")
        .withColumn("line", explode_outer(documents.lines()))
        .select("order_id", "created_at", province, *documents.line_fields())
    )
    products = listings.select(
        col("shop_sku").alias("sku"), "brand", "base_product_id", "is_active"
    )
    categorical_features = (
        collect_set(fill(name + "={}", name))
        for name in ("brand", "base_product_id", "is_active", "province")
    )
    return (
        lookup_join(order_lines, products, "sku", "left")
        .groupBy("order_id", "created_at")
        .agg(
            concat(*categorical_features).alias("traits"),
            _log1p_non_negative(F.max("price_unit")).alias("log_unit_price"),
            _log1p_non_negative(F.sum("quantity")).alias("log_units"),
        )
    )


def with_refund_labels_and_split(
    features: DataFrame, ledger: DataFrame, test_from: datetime, test_until: datetime
) -> DataFrame:
    """Add each order's `refunded` label and its time-based dataset split (`role`).

    Booked orders before `test_from` form the training set, and those from then until `test_until` the test
    set. Later orders may still be refunded, so they are only scored.
    """
    entry_type = col("entry_type")
    order_labels = (
        ledger.filter(entry_type.isin(SALE, REFUND))
        .groupBy("order_id")
        .agg(
            bool_or(entry_type == SALE).alias("is_booked"),
            bool_or(entry_type == REFUND).alias("refunded"),
        )
    )
    split = (
        when(
            col("is_booked") & (col("created_at") < timestamp_literal(test_from)),
            "train",
        )
        .when(
            col("is_booked") & (col("created_at") < timestamp_literal(test_until)),
            "test",
        )
        .otherwise("score")
    )
    labelled = features.join(order_labels, "order_id", "left").withColumns(
        {"role": split, "refunded": is_true("refunded")}
    )
    return labelled.drop("is_booked")


def train_refund_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression pipeline, or return None if `examples` is empty."""
    if examples.isEmpty():
        return None
    stages = [
        HashingTF(
            inputCol="traits", outputCol="hashed_traits", numFeatures=2**13, binary=True
        ),
        VectorAssembler(
            inputCols=["hashed_traits", *_NUMERIC_FEATURES], outputCol="features"
        ),
        LogisticRegression(
            family="binomial", regParam=0.001, standardization=False, maxIter=30
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.withColumn("label", col("refunded").cast("double"))
    )


def predict_refund_risk(features: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add `risk`, the predicted refund probability. Defaults to 0 when `model` is None."""
    if model is None:
        return features.withColumn("risk", lit(0.0))
    risk = F.round(vector_to_array("probability")[1], 6)
    return model.transform(features).select(*features.columns, risk.alias("risk"))


def evaluate_refund_model(predictions: DataFrame) -> DataFrame:
    """Compute ROC AUC, mean predicted risk and the observed refund rate on the test set."""
    positives = col("refunds")
    negatives = col("kept")
    counts_by_risk = (
        predictions.filter(col("role") == "test")
        .groupBy("risk")
        .agg(
            count_if("refunded").alias("refunds"),
            count_if(~col("refunded")).alias("kept"),
        )
    )
    mann_whitney_u = F.sum(positives * (col("kept_so_far") - negatives / 2))
    return scan(counts_by_risk, [], ["risk"], kept_so_far=RunningSum("kept")).agg(
        try_divide(
            mann_whitney_u, F.sum(positives).cast("double") * F.sum(negatives)
        ).alias("area_under_roc"),
        try_divide(
            F.sum(col("risk") * (positives + negatives)), F.sum(positives + negatives)
        ).alias("mean_risk"),
        try_divide(F.sum(positives), F.sum(positives + negatives)).alias(
            "refund_share"
        ),
    )


def _log1p_non_negative(value: Column) -> Column:
    return log1p(greatest(coalesce_zero(value), lit(0)))
