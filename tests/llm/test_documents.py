"""Tests that documents are keyed by id and text, and that filters match keys exactly. All texts are synthetic."""

from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, md5

from stallkeeper.llm import document_filter
from stallkeeper.llm.document_filter import semi_join_documents, anti_join_documents
from stallkeeper.llm.documents import document_key
from stallkeeper.llm.simhash import group_near_duplicates
from tests.llm.corpus import collect_by_id, documents, make_df


@pytest.fixture(scope="module")
def lookalikes(spark):
    """Two documents with null ids and colliding 32-bit text hashes. 300,000 texts are enough to find a collision."""
    texts_df = spark.range(300_000).select(md5(col("id").cast("string")).alias("text"))
    by_hash_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("one"), F.max("text").alias("other")
    )
    colliding_pair = (
        by_hash_df.filter(col("one") != col("other"))
        .select("one", "other")
        .sort("one")
        .first()
    )
    return make_df(
        spark, "doc_id long, text string", [(None, text) for text in colliding_pair]
    )


def test_anti_join_drops_only_the_matching_null_id_document(lookalikes):
    first, second = collect_by_id(
        lookalikes.select("text", col("text").alias("doc_id")), "text"
    )
    drop_keys_df = lookalikes.filter(col("text") == first).select(document_key())
    assert collect_by_id(anti_join_documents(lookalikes, drop_keys_df), "text") == [
        second
    ]


def test_null_id_documents_get_one_result_each(lookalikes):
    fingerprints = collect_by_id(group_near_duplicates(lookalikes), "fingerprint")
    assert len(fingerprints) == len(set(fingerprints)) == 2


def test_saturated_bloom_filter_does_not_change_results(spark):
    docs = documents(spark, [f"text {i}" for i in range(900)])
    keys_df = docs.filter(col("doc_id") < 600).select(document_key())
    with mock.patch.object(document_filter, "_FILTER_WORDS", 1):
        assert collect_by_id(anti_join_documents(docs, keys_df), "text") == [
            f"text {i}" for i in range(600, 900)
        ]
        assert collect_by_id(
            semi_join_documents(docs.union(docs), keys_df), "text"
        ) == [f"text {i}" for i in range(600)]
