"""Deterministic, bounded-size training samples."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, xxhash64

from stallkeeper.llm.documents import sanitize_text


def sample_by_hash(df: DataFrame, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows, selected and ordered by a hash of all columns."""
    return df.orderBy(xxhash64(*df.columns)).limit(max_rows)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_ids: int
) -> DataFrame:
    """Return `doc_id`, `text` and `label` for up to `max_ids` of the ids in `labels` (`doc_id`, `label`).

    Labels other than 0 and 1, null ids and ids with conflicting labels are ignored.
    """
    valid_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent_df = (
        valid_df.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .filter(col("label").isin(0, 1))
    )
    sampled_df = sample_by_hash(
        consistent_df.withColumn("label", col("label").cast("int")), max_ids
    )
    return docs.select("doc_id", sanitize_text().alias("text")).join(
        broadcast(sampled_df), "doc_id"
    )


def to_feature_matrix(vectors: pa.ChunkedArray, num_features: int) -> np.ndarray:
    """Flatten a column of feature vectors, or lists of them, into a matrix with one row per vector."""
    return (
        pc.list_flatten(vectors, recursive=True)
        .to_numpy()
        .astype(np.float64)
        .reshape(-1, num_features)
    )
