"""Build a training mix from raw documents: quality filtering, deduplication, decontamination, redaction and mixing.

    spark-submit --conf spark.checkpoint.dir=hdfs:///scratch corpus_pipeline.py SOURCE_FOLDER OUTPUT_FOLDER

The source folder contains `documents`, `labels` and `benchmark`. Each stage consumes the full output of the
previous stage and follows the `stallkeeper.llm` conventions for nulls, duplicate rows and extra columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from stallkeeper.llm.decontamination import drop_contaminated
from stallkeeper.llm.mixing import assign_round_robin_weights, mix_sources
from stallkeeper.llm.pii import redact_pii, train_span_classifier
from stallkeeper.llm.quality_ranking import drop_low_quality, train_on_labels
from stallkeeper.llm.queries import QUALITY_LABELS, SOURCE_WEIGHTS, read_table
from stallkeeper.llm.simhash import drop_near_duplicates
from stallkeeper.session import build_session, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality ranker. If no document is labelled bad, all are kept."""
    labels = QUALITY_LABELS.training_labels(spark, sf_dir)
    return drop_low_quality(docs, train_on_labels(docs, labels), labels)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group. Texts without words form one group."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts without words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars`. Null text stays null."""
    redacted_df = redact_pii(docs, train_span_classifier(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, numbered by `copy_no`. Texts without words are excluded."""
    return mix_sources(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the `STAGES` to `documents`, materializing each result as Parquet in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "source", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the mix")
    arguments = parser.parse_args()
    run(build_session(), arguments.source).write.parquet(arguments.output)
