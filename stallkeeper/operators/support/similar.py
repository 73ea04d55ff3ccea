"""Match each open question to a similar one that staff have answered.

Similarity is the Jaccard index of two messages' word sets. It depends only on a message's word count and on
the words that occur in both open and answered questions. Duplicates, and near-duplicates that differ in a name
or a typo, are therefore searched once, as one word set keyed by `wording`. The search takes two passes:

1. Each question is compared with one answer from each of its MinHash buckets. That is linear work,
   however skewed a bucket is, and it gives most questions a good match.
2. Banded MinHash LSH looks for any answer that beats this match by more than the tolerance. It starts
   with wide bands, which only near-duplicates share, and moves on to narrower ones. A question exits early
   once an answer that good would have been found with high probability.

More answers mean better matches and earlier exits. Unmatched questions remain until the last round, where
boilerplate phrases skew their buckets. These are split by rare words, which loses no match (see `buckets`).
"""

import random
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_min,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    from_json,
    lit,
    md5,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from stallkeeper.functions.columns import with_column_evaluated_once
from stallkeeper.functions.text import words
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import NextNonNull, scan
from stallkeeper.operators.support.buckets import generate_candidate_pairs
from stallkeeper.operators.support.messages import (
    TECHNICIAN,
    is_from_customer,
    is_from_person,
)
from stallkeeper.session import materialize

_NUM_MINHASHES = 192
_FIRST_PASS_WIDTHS = (*[2] * 16, *[4] * 8, *[8] * 4, 32)
_BANDS_BY_WIDTH = {24: 48, 14: 96, 9: 160, 6: 160, 5: 164, 3: 160, 1: 160}
# A pair with this many expected bucket collisions is missed about 1% of the time.
_CONFIDENT_COLLISION_COUNT = 5


class _AnswerIndex(NamedTuple):
    """The word sets of answered questions, and one representative `candidate` per first-pass bucket."""

    wordings: DataFrame
    delegates: DataFrame


def get_customer_turns(messages: DataFrame) -> DataFrame:
    """Return customer messages that are open (last in their thread) or answered (followed by a technician's).

    `answer_id` is the id of that technician's message. Auto-replies are ignored.
    """
    turns = messages.filter(is_from_person()).withColumn(
        "turn", struct("message_id", "sender_type")
    )
    with_next_turn = scan(
        turns, ["thread_id"], ["message_id"], next=NextNonNull("turn")
    )
    is_open = col("next").isNull()
    return with_next_turn.filter(
        is_from_customer() & (is_open | (col("next.sender_type") == TECHNICIAN))
    ).select(
        "thread_id",
        "message_id",
        is_open.alias("is_open"),
        col("next.message_id").alias("answer_id"),
        array_distinct(words("body")).alias("words"),
    )


def find_similar_questions(
    messages: DataFrame, threshold: float = 0.5, tolerance: float = 0.1
) -> DataFrame:
    """Match each open message to an answered one from another thread with at least `threshold` similarity, if any."""
    turns = materialize(get_customer_turns(messages))
    with_word_sets = materialize(_with_word_set(turns))
    questions = with_word_sets.filter("is_open")
    answers = _index_answers(with_word_sets.filter(~col("is_open")))

    matches = materialize(_match_questions(questions, answers, threshold, tolerance))
    # A word set shared by several threads may be matched with one of those same threads. That
    # thread's question is searched again separately, which excludes its own thread.
    self_matches = matches.filter(col("match.thread_id") == col("thread_id")).select(
        "message_id"
    )
    if not self_matches.isEmpty():
        rematched = _match_questions(
            questions.join(self_matches, "message_id"), answers, threshold, tolerance
        )
        matches = matches.join(self_matches, "message_id", "left_anti").unionByName(
            rematched
        )
    results = (
        turns.filter("is_open").select("message_id").join(matches, "message_id", "left")
    )
    return results.select(
        "message_id",
        col("match.message_id").alias("match_id"),
        "similarity",
        "match.answer_id",
    )


def _with_word_set(turns: DataFrame) -> DataFrame:
    """Add `size` and keep the `words` common to open and answered turns, rarest first. Drop turns with none."""
    exploded = (
        turns.withColumn("size", size("words"))
        .withColumn("word", explode("words"))
        .drop("words")
    )
    is_on_both_sides = F.min("is_open") != F.max("is_open")
    word_stats = exploded.groupBy("word").agg(
        is_on_both_sides.alias("on_both"), count("*").alias("uses")
    )
    return (
        lookup_join(exploded, materialize(word_stats.filter("on_both")), "word")
        .groupBy("message_id", "thread_id", "is_open", "answer_id", "size")
        .agg(sort_array(collect_list(struct("uses", "word")))["word"].alias("words"))
        .withColumn("wording", unhex(md5(concat_ws(" ", "size", "words"))))
    )


def _deduplicate_word_sets(turns: DataFrame) -> DataFrame:
    """Return one row per word set, with its MinHashes and two of its messages, from different threads if possible."""
    turn = struct("thread_id", "message_id", "answer_id")
    grouped = turns.groupBy("wording", "size", "words").agg(
        F.min(turn).alias("one"), F.max(turn).alias("other")
    )
    only_thread = when(
        col("one.thread_id") == col("other.thread_id"), col("one.thread_id")
    )

    hashed = with_column_evaluated_once(
        grouped, "hashes", transform("words", lambda word: xxhash64(word))
    )
    seeds = sequence(lit(1), lit(_NUM_MINHASHES))
    minhashes = transform(
        seeds, lambda seed: array_min(transform("hashes", lambda h: F.hash(h, seed)))
    )
    return hashed.withColumns(
        {"only_thread": only_thread, "minhashes": minhashes}
    ).drop("hashes")


def _index_answers(answered: DataFrame) -> _AnswerIndex:
    word_sets = materialize(_deduplicate_word_sets(answered))
    representative = min_by("wording", xxhash64("wording", "bucket"))
    representatives = (
        _lsh_buckets(word_sets, _FIRST_PASS_WIDTHS)
        .groupBy("bucket")
        .agg(representative.alias("candidate"))
    )
    return _AnswerIndex(word_sets, materialize(representatives))


def _match_questions(
    questions: DataFrame, answers: _AnswerIndex, threshold: float, tolerance: float
) -> DataFrame:
    """Run both passes on the distinct word sets, and join each one's best match back to its questions."""
    asked = materialize(_deduplicate_word_sets(questions))
    pairs = lookup_join(
        _lsh_buckets(asked, _FIRST_PASS_WIDTHS), answers.delegates, "bucket"
    )
    best_matches = materialize(
        _select_best_matches(_scored(pairs, asked, answers.wordings), threshold)
    )

    target_similarity = coalesce(col("similarity") + tolerance, lit(threshold))
    high_recall_similarity = float("inf")
    is_attainable = target_similarity * col("size") <= size("words") + 1e-9
    for width, num_bands in _BANDS_BY_WIDTH.items():
        pending = asked.join(
            best_matches.select("wording", "similarity"), "wording", "left"
        )
        pending = pending.filter(
            is_attainable & (target_similarity < high_recall_similarity)
        ).withColumn("goal", target_similarity)
        probes = materialize(_lsh_buckets(pending, [width] * num_bands))
        if probes.isEmpty():
            break
        pairs = generate_candidate_pairs(
            probes,
            _lsh_buckets(answers.wordings, [width] * num_bands),
            pending,
            answers.wordings,
        )
        scored_pairs = _scored(pairs, asked, answers.wordings)
        best_matches = materialize(
            _select_best_matches(best_matches.unionByName(scored_pairs), threshold)
        )
        high_recall_similarity = (_CONFIDENT_COLLISION_COUNT / num_bands) ** (1 / width)

    match = when(col("one.thread_id") != col("thread_id"), col("one")).otherwise(
        col("other")
    )
    return lookup_join(questions, best_matches, "wording").select(
        "thread_id", "message_id", match.alias("match"), "similarity"
    )


def _lsh_buckets(word_sets: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one `bucket` per word set and band. Each band is a deterministic sample of `width` MinHashes."""
    rng = random.Random(sum(widths))
    bands = from_json(
        lit(str([rng.sample(range(_NUM_MINHASHES), width) for width in widths])),
        "array<array<int>>",
    )
    hash_args = ", ".join(f"minhashes[get(band, {i})]" for i in range(max(widths)))
    return word_sets.withColumn("band", explode(bands)).selectExpr(
        "wording", f"xxhash64({hash_args}) AS bucket"
    )


def _scored(pairs: DataFrame, asked: DataFrame, answers: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each pair, excluding pairs confined to a single thread."""
    pairs = materialize(pairs.select("wording", "candidate").distinct())
    scoring_columns = ("size", "words", "only_thread")
    candidates = answers.select(
        col("wording").alias("candidate"),
        struct(*scoring_columns).alias("their"),
        "one",
        "other",
    )
    joined = lookup_join(
        lookup_join(pairs, candidates, "candidate"),
        asked.select("wording", *scoring_columns),
        "wording",
    )
    cross_thread_pairs = joined.filter(
        coalesce(col("only_thread") != col("their.only_thread"), lit(True))
    )
    with_overlap = with_column_evaluated_once(
        cross_thread_pairs, "shared", size(array_intersect("words", "their.words"))
    )
    similarity = col("shared") / (col("size") + col("their.size") - col("shared"))
    return with_overlap.select(
        "wording", similarity.alias("similarity"), "one", "other"
    )


def _select_best_matches(scored_pairs: DataFrame, threshold: float) -> DataFrame:
    matches = scored_pairs.filter(col("similarity") >= threshold)
    return first_per_key(matches, "wording", desc("similarity"), "one.message_id")
