"""Generate question-answer candidate pairs per LSH bucket, without enumerating every pair of a skewed bucket.

A greeting or a signature puts thousands of unrelated messages into the same bucket. Such a bucket is split by
prefix filtering on the next word that a pair could share, rarest first. Two messages that meet a question's target
similarity overlap so much that their first common word lies early in both, so each message goes to only a few
sub-buckets, and no such pair is lost. A sub-bucket that is still skewed is split again by the following word.

A bucket stays whole if splitting barely reduces its pairs. They are spread over tasks like those of any hot key.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    element_at,
    explode,
    greatest,
    lit,
    sequence,
    when,
    xxhash64,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize

# A bucket is skewed when it has more pairs than this per member, and more pairs than its members have words.
_MAX_PAIRS_PER_MEMBER = 8
_MAX_SPLIT_PAIR_RATIO = 0.75
# Up to this many pairs across all skewed buckets, scoring them is faster than another split pass.
_SPLIT_PASS_PAIR_THRESHOLD = 2**19

# `left` is the number of a member's words after the one on which its bucket was last split.
_MEMBER_COLUMNS = ["bucket", "is_open", "wording", "size", "left", "goal"]


def generate_candidate_pairs(
    probes: DataFrame, indexed: DataFrame, asked: DataFrame, answered: DataFrame
) -> DataFrame:
    """Return (`wording`, `candidate`) pairs, including all that share a bucket and meet the target similarity.

    `probes` and `indexed` list the `bucket`s of the word sets in `asked` and `answered`. Each word set has its `size`
    and its `words`, sorted in one global order. Rows of `asked` also have `goal`, the target Jaccard index.
    """
    probe_counts = materialize(probes.groupBy("bucket").count())
    if probe_counts.filter(col("count") > _MAX_PAIRS_PER_MEMBER).isEmpty():
        return _join_on_bucket(probes, indexed)

    member_key = ["is_open", "wording"]
    bucketed = materialize(
        _union_asked_and_answered(
            probes, lookup_join(indexed, probe_counts, "bucket", "left_semi")
        )
    )
    bucket_sizes = bucketed.groupBy("bucket").agg(
        _pair_count(), F.count("*").alias("members")
    )
    if not _should_split_buckets(
        bucket_sizes.filter(col("pairs") > _MAX_PAIRS_PER_MEMBER * col("members"))
    ):
        return _join_on_bucket(
            bucketed.filter("is_open"), bucketed.filter("NOT is_open")
        )

    word_sets = materialize(
        _union_asked_and_answered(asked, answered).select(
            *member_key, "size", "goal", "words"
        )
    )
    members = materialize(
        lookup_join(
            bucketed, word_sets.withColumn("left", F.size("words")), member_key
        ).select(_MEMBER_COLUMNS)
    )
    bucket_stats = _compute_bucket_stats(members, "bucket")
    finalized = []
    for depth in count():
        skewed = materialize(bucket_stats.filter(_is_crowded(depth)).drop("parent"))
        if not _should_split_buckets(skewed):
            break
        sub_buckets = materialize(
            _split_buckets(
                lookup_join(members, skewed, "bucket"),
                word_sets.select(*member_key, "words"),
                depth,
            )
        )
        sub_bucket_stats = materialize(
            _compute_bucket_stats(sub_buckets, "parent", "bucket")
        )
        effective_splits = materialize(
            _select_effective_splits(skewed, sub_bucket_stats)
        )
        finalized.append(
            lookup_join(
                members, effective_splits.toDF("bucket"), "bucket", "left_anti"
            ).select(_MEMBER_COLUMNS)
        )
        bucket_stats = materialize(
            lookup_join(sub_bucket_stats, effective_splits, "parent", "left_semi")
        )
        members = materialize(
            lookup_join(
                sub_buckets, bucket_stats.select("bucket"), "bucket", "left_semi"
            ).select(_MEMBER_COLUMNS)
        )

    leaves = reduce(DataFrame.unionByName, [*finalized, members]).select(
        "bucket", *member_key
    )
    return _join_on_bucket(leaves.filter("is_open"), leaves.filter("NOT is_open"))


def _join_on_bucket(probes: DataFrame, indexed: DataFrame) -> DataFrame:
    candidates = indexed.select("bucket", col("wording").alias("candidate"))
    return lookup_join(candidates, probes.select("bucket", "wording"), "bucket")


def _union_asked_and_answered(asked: DataFrame, answered: DataFrame) -> DataFrame:
    closed = answered.withColumn("is_open", lit(False))
    return asked.withColumn("is_open", lit(True)).unionByName(
        closed, allowMissingColumns=True
    )


def _pair_count() -> Column:
    return (count_if("is_open").cast("double") * count_if(~col("is_open"))).alias(
        "pairs"
    )


def _should_split_buckets(skewed: DataFrame) -> bool:
    return (skewed.agg(F.sum("pairs")).first()[0] or 0) > _SPLIT_PASS_PAIR_THRESHOLD


def _compute_bucket_stats(members: DataFrame, *group_keys: str) -> DataFrame:
    """Return each bucket that has `pairs`, with the minimum sizes and target that bound a match's word overlap."""
    is_open, size = col("is_open"), col("size")
    bucket_stats = members.groupBy(*group_keys).agg(
        _pair_count(),
        greatest(_MAX_PAIRS_PER_MEMBER * F.count("*"), F.sum("left")).alias(
            "affordable"
        ),
        F.min(when(is_open, size)).alias("least_asked"),
        F.min(when(~is_open, size)).alias("least_answered"),
        F.min("goal").alias("least_goal"),
    )
    return bucket_stats.filter("pairs > 0")


def _is_crowded(depth: int) -> Column:
    """Check whether a bucket has too many pairs and a match needs more than the `depth` words all members share."""
    min_overlap = _min_word_overlap(
        col("least_goal"), col("least_asked"), col("least_answered")
    )
    return (col("pairs") > col("affordable")) & (min_overlap > depth)


def _min_word_overlap(
    target_similarity: Column, size: Column, min_other_size: Column
) -> Column:
    """Return the minimum overlap a set of `size` needs with one of at least `min_other_size` to meet the target."""
    return ceil(
        greatest(
            target_similarity * size,
            target_similarity / (1 + target_similarity) * (size + min_other_size),
        )
        - 1e-9
    ).cast("int")


def _split_buckets(members: DataFrame, word_sets: DataFrame, depth: int) -> DataFrame:
    """Assign each member to the sub-bucket of every word after which enough words remain for a match."""
    min_other_size = when(col("is_open"), col("least_answered")).otherwise(
        col("least_asked")
    )
    remaining_overlap = (
        _min_word_overlap(coalesce("goal", "least_goal"), col("size"), min_other_size)
        - depth
    )
    eligible = members.select(
        *_MEMBER_COLUMNS, remaining_overlap.alias("needed")
    ).filter(col("left") >= col("needed"))
    suffix_lengths = explode(sequence(col("needed") - 1, col("left") - 1))
    exploded = lookup_join(eligible, word_sets, ["is_open", "wording"]).withColumn(
        "left", suffix_lengths
    )
    sub_bucket = xxhash64("bucket", element_at("words", -1 - col("left")))
    return exploded.withColumns({"parent": col("bucket"), "bucket": sub_bucket}).select(
        "parent", *_MEMBER_COLUMNS
    )


def _select_effective_splits(
    skewed: DataFrame, sub_bucket_stats: DataFrame
) -> DataFrame:
    """Return, as `parent`, the skewed buckets whose sub-buckets have substantially fewer pairs in total."""
    split_totals = sub_bucket_stats.groupBy("parent").agg(
        F.sum("pairs").alias("pairs_after")
    )
    compared = skewed.select(col("bucket").alias("parent"), "pairs").join(
        split_totals, "parent", "left"
    )
    return compared.filter(
        coalesce_zero("pairs_after") <= _MAX_SPLIT_PAIR_RATIO * col("pairs")
    ).select("parent")
