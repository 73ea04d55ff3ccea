"""Bloom filter prefiltering that avoids shuffling large rows when a join matches only a few documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from stallkeeper.functions.columns import unique_column_name
from stallkeeper.llm.documents import document_key
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key

# Maximum number of 64-bit words in the Bloom filter, which bounds the broadcast size.
_FILTER_WORDS = 2**21


def split_by_candidate_documents(
    df: DataFrame, key: str, listed: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` column may match a `doc` in `listed` and rows that definitely do not.

    The false positive rate rises as `listed` grows into the tens of millions of documents.
    """

    def hash_to_bit_position(doc: Column) -> tuple[Column, Column]:
        doc_hash = xxhash64(doc)
        return pmod(shiftright(doc_hash, 6), lit(_FILTER_WORDS)), pmod(
            doc_hash, lit(64)
        ).cast("int")

    word_index, bit_index = hash_to_bit_position(col("doc"))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    word_column = unique_column_name(df, "word")
    bits_column = unique_column_name(df, "bits")
    bitmap = broadcast(
        listed.groupBy(word_index.alias(word_column)).agg(
            bit_or(mask).alias(bits_column)
        )
    )
    word_index, bit_index = hash_to_bit_position(col(key))
    is_bit_set = (word_index == col(word_column)) & (
        getbit(bits_column, bit_index) == 1
    )
    return df.join(bitmap, is_bit_set, "left_semi"), df.join(
        bitmap, is_bit_set, "left_anti"
    )


def semi_join_documents(docs: DataFrame, included_keys: DataFrame) -> DataFrame:
    """Return one row of `docs` per matching `doc` in `included_keys`, which must not contain duplicates."""
    key = unique_column_name(docs, "doc")
    candidates, _ = split_by_candidate_documents(
        docs.withColumn(key, document_key()), key, included_keys
    )
    matched = lookup_join(
        candidates, included_keys.select(col("doc").alias(key)), key, "left_semi"
    )
    return first_per_key(matched, key, to_json(struct("*"))).drop(key)


def anti_join_documents(docs: DataFrame, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows of `docs` that match no `doc` in `excluded_keys`. Nearly all of them bypass the shuffle."""
    key = unique_column_name(docs, "doc")
    candidates, non_candidates = split_by_candidate_documents(
        docs.withColumn(key, document_key()), key, excluded_keys
    )
    false_positives = lookup_join(
        candidates, excluded_keys.select(col("doc").alias(key)), key, "left_anti"
    )
    return non_candidates.drop(key).union(false_positives.drop(key))
