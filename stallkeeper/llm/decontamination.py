"""Detect and remove training documents that contain benchmark passages, using only DataFrame functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
)

from stallkeeper.functions.columns import coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.llm.document_filter import (
    split_by_candidate_documents,
    anti_join_documents,
)
from stallkeeper.llm.documents import skew_safe_join, document_key, with_struct_fields
from stallkeeper.llm.positional_index import (
    PositionalIndex,
    count_terms,
    tokenize_terms,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize, new_scratch_path, scratch_scope


def measure_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Measure the n-gram overlap between `docs` and the items (`item_id`, `text`) in `benchmark`.

    A window is an n-gram of `window_words` words from an item, or the whole item if it is shorter. A
    document word is a hit if it is part of a window match. Adds `n_words`, `n_hit`, `item_ids` (IDs of
    the items with a matching window, as sorted strings) and `contaminated`, which is true when there is
    at least one hit and hits make up at least `hit_percent` percent of the document's words.

    Null or empty documents are clean, and null or empty items produce no windows. Items that share an
    ID count as one. Items with a null ID produce hits but are omitted from `item_ids`. Duplicate rows
    each get the same result as a single copy would.

    These columns always count exact matches. A nonzero `slop` adds `n_near_hit`, `near_item_ids` and
    `near_contaminated`, which also count matches where each word is within `slop` positions of its
    expected position. Extra words inserted within a match are not hits.
    """
    return _with_contamination_metrics(
        docs, _find_hits(docs, benchmark, window_words, slop), hit_percent
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 13,
    hit_percent: int = 5,
    slop: int = 0,
) -> DataFrame:
    """Return the rows that `measure_contamination` considers clean, unchanged. With `slop`, near matches also count."""
    hits = _find_hits(docs, benchmark, window_words, slop)
    flag_column = "near_contaminated" if slop else "contaminated"
    candidates, _ = split_by_candidate_documents(
        docs.select(document_key(), "doc_id", "text"), "doc", hits
    )
    contaminated = (
        _with_contamination_metrics(candidates, hits, hit_percent)
        .filter(flag_column)
        .select("doc")
        .distinct()
    )
    return anti_join_documents(docs, materialize(contaminated))


def build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return the distinct (`item_id`, `terms`) pairs, where `terms` is one window of the item."""
    last_start = greatest(size("terms") - window_words + 1, lit(1))
    items = benchmark.select(
        col("item_id").cast("string"), tokenize_terms("text").alias("terms")
    )
    window_starts = items.filter(size("terms") > 0).withColumn(
        "start", explode(sequence(lit(1), last_start))
    )
    return window_starts.select(
        "item_id", F.slice("terms", "start", window_words).alias("terms")
    ).distinct()


def _find_hits(
    docs: DataFrame, benchmark: DataFrame, window_words: int, slop: int
) -> DataFrame:
    """Return hit counts and item IDs for each `doc` with a match. The temporary index is released afterwards."""
    if slop < 0:
        raise ValueError(f"slop must not be negative: {slop}")
    spark = docs.sparkSession
    result_path = new_scratch_path(spark)
    with scratch_scope(spark):
        windows = materialize(build_benchmark_windows(benchmark, window_words))
        distinct_windows = windows.select("terms").distinct()
        phrases = materialize(
            distinct_windows.withColumn("phrase_id", monotonically_increasing_id())
        )
        phrase_items = materialize(
            lookup_join(windows, phrases, "terms").select("phrase_id", "item_id")
        )
        matches = materialize(
            PositionalIndex.build(docs, new_scratch_path(spark)).search(phrases, slop)
        )
        if slop:
            near_hits = _aggregate_hits_by_document(matches, phrase_items).toDF(
                "doc", "n_near_hit", "near_item_ids"
            )
            hits = near_hits.join(
                _aggregate_hits_by_document(matches.filter("is_exact"), phrase_items),
                "doc",
                "left",
            )
        else:
            with_lengths = lookup_join(
                matches,
                phrases.select("phrase_id", size("terms").alias("length")),
                "phrase_id",
            )
            hits = _aggregate_hits_by_document(
                with_lengths.withColumn(
                    "positions", expr("sequence(start, start + length - 1)")
                ),
                phrase_items,
            )
        return materialize(hits, path=result_path)


def _aggregate_hits_by_document(
    matches: DataFrame, phrase_items: DataFrame
) -> DataFrame:
    """Aggregate hit counts and item IDs per document.

    Hits are counted before joining the items, so a window shared by many items does not fan out the positions.
    """
    hit_counts = (
        matches.select("doc", explode("positions"))
        .distinct()
        .groupBy("doc")
        .agg(count("*").alias("n_hit"))
    )
    matched_items = lookup_join(
        matches.select("doc", "phrase_id").distinct(), phrase_items, "phrase_id"
    )
    return hit_counts.join(
        matched_items.groupBy("doc").agg(
            array_sort(collect_set("item_id")).alias("item_ids")
        ),
        "doc",
    )


def _with_contamination_metrics(
    docs: DataFrame, hits: DataFrame, hit_percent: int
) -> DataFrame:
    """Add the contamination metrics to `docs`.

    Words are counted before the join, so the text column can be pruned from it unless the caller selects it.
    """
    joined = skew_safe_join(
        with_struct_fields(docs, record(n_words=count_terms("text"))),
        document_key(),
        hits,
    )

    def build_metrics(
        count_column: str, items_column: str, flag_column: str
    ) -> dict[str, Column]:
        n_hit = coalesce_zero(count_column)
        is_contaminated = (n_hit > 0) & (100 * n_hit >= hit_percent * col("n_words"))
        return {
            count_column: n_hit,
            items_column: coalesce(items_column, array()),
            flag_column: is_contaminated,
        }

    near_metrics = (
        build_metrics("n_near_hit", "near_item_ids", "near_contaminated")
        if "n_near_hit" in hits.columns
        else {}
    )
    return joined.withColumns(
        build_metrics("n_hit", "item_ids", "contaminated") | near_metrics
    )
