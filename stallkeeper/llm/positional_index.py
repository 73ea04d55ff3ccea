"""A positional inverted index with phrase and proximity search. Uses no UDFs."""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    asc_nulls_first,
    col,
    collect_list,
    collect_set,
    count,
    exists,
    explode,
    floor,
    forall,
    greatest,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    split,
    struct,
    translate,
    xxhash64,
)

from stallkeeper.functions.columns import ColumnOrName, with_column_evaluated_once
from stallkeeper.llm.document_filter import split_by_candidate_documents
from stallkeeper.llm.documents import (
    document_key,
    materialize_compressed,
    sanitize_text,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize

# A term is a run of ASCII letters, ASCII digits and non-ASCII characters.
_SEPARATORS = "".join(
    character for character in map(chr, range(128)) if not character.isalnum()
)

# Filtering on this many of a phrase's rarest terms eliminates almost all false-positive candidates.
_SELECTIVE_TERMS = 3

# Candidates are joined to postings in sections of this many positions, so no row or task holds an entire long document.
_SECTION_LENGTH = 64

_SECTION = ["doc", "section"]
_MATCH = ["phrase_id", "doc", "start"]


def tokenize_terms(text: ColumnOrName) -> Column:
    """Split text into an ordered array of terms, lowercasing A-Z. One `translate` is about 4x faster than a regex."""
    normalized = translate(
        sanitize_text(text),
        ascii_uppercase + _SEPARATORS,
        ascii_lowercase + " " * len(_SEPARATORS),
    )
    return array_remove(split(normalized, " "), "")


def count_terms(text: ColumnOrName) -> Column:
    return size(tokenize_terms(text)).cast("long")


@dataclass(frozen=True)
class PositionalIndex:
    """A persisted index whose `postings` have one (`term`, `doc`, zero-based `position`) row per term occurrence.

    Like the corpus, the index is partitioned by document. Building it therefore needs no shuffle, and a
    frequent term's posting list is spread evenly across partitions. An index can be reused across searches.
    """

    postings: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, path: str) -> Self:
        """Build an index of `docs` and write it to the new directory `path`."""
        keyed_df = docs.select(document_key(), "text")
        postings_df = keyed_df.select(
            "doc", posexplode(tokenize_terms("text")).alias("position", "term")
        )
        return cls(
            materialize_compressed(postings_df.select("term", "doc", "position"), path)
        )

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        return cls(spark.read.parquet(path))

    def search(self, phrases: DataFrame, slop: int = 0) -> DataFrame:
        """Return `phrase_id`, `doc` and `start` for every match of `phrases` (unique `phrase_id`, array `terms`).

        A phrase matches at `start` if, for each i, its i-th term occurs within `slop` positions of
        `start + i`. A slop of 0 is an exact phrase match; a positive slop is a proximity match that allows
        inserted and transposed words. An empty phrase matches nothing.

        Candidate starts come from the posting list of the phrase's rarest term, shifted by that term's
        offset. They are intersected with the shifted posting lists of the next rarest terms, and only the
        remaining candidates are checked against the long posting lists of common terms. With a positive slop,
        the result also includes the matched `positions` and `is_exact`. The postings are scanned three times.
        """
        query_terms_df = materialize(self._rarest_first(phrases))
        rank = col("rank")
        rare_term_index = PositionalIndex(
            materialize(
                self._lists_of(query_terms_df.filter(rank <= _SELECTIVE_TERMS)).drop(
                    "term_hash"
                )
            )
        )
        anchor_postings_df = lookup_join(
            rare_term_index.postings,
            materialize(query_terms_df.filter(rank == 1)),
            "term",
        )
        starts_df = (
            _expand_postings_by_slop(anchor_postings_df, slop)
            .withColumn("start", col("position") - col("offset"))
            .select(_MATCH)
        )
        candidates_df = materialize(starts_df.filter(col("start") >= 0))
        filtered_df = materialize(
            rare_term_index._intersect(
                candidates_df,
                query_terms_df.filter(rank.between(2, _SELECTIVE_TERMS)),
                slop,
            )
        )
        if slop:
            return self._locate(filtered_df, query_terms_df, slop)
        return self._intersect(
            filtered_df, query_terms_df.filter(rank > _SELECTIVE_TERMS), slop
        )

    def _lists_of(self, terms_df: DataFrame) -> DataFrame:
        """Return the postings whose term hash matches a term in `terms_df`. Hash lookups are much faster than string lookups."""
        term_hashes_df = materialize(terms_df.select(_term_hash()).distinct())
        return lookup_join(
            self.postings.select("*", _term_hash()),
            term_hashes_df,
            "term_hash",
            "left_semi",
        )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Return one row per phrase term, with its `offset` in the phrase and its `rank` by ascending corpus frequency."""
        terms_df = phrases.select(
            "phrase_id", posexplode("terms").alias("offset", "term")
        )
        frequencies_df = materialize(
            self._lists_of(terms_df)
            .groupBy("term_hash")
            .agg(count("*").alias("frequency"))
        )
        frequency_window = Window.partitionBy("phrase_id").orderBy(
            asc_nulls_first("frequency"), "offset"
        )
        joined_df = lookup_join(
            terms_df.select("*", _term_hash()), frequencies_df, "term_hash", "left"
        )
        return joined_df.select(
            *terms_df.columns, row_number().over(frequency_window).alias("rank")
        )

    def _intersect(
        self, candidates_df: DataFrame, query_terms_df: DataFrame, slop: int
    ) -> DataFrame:
        """Return the distinct candidates that have a matching posting for each of their terms in `query_terms_df`."""
        joined_df = self._expected_and_found(candidates_df, query_terms_df, slop)
        return (
            joined_df.filter(col("expected").isNull() | _all_terms_match(slop))
            .select(_MATCH)
            .distinct()
        )

    def _locate(
        self, candidates_df: DataFrame, query_terms_df: DataFrame, slop: int
    ) -> DataFrame:
        """Like `_intersect`, but expects deduplicated candidates and also returns `positions` and `is_exact`."""
        matches_df = self._expected_and_found(
            candidates_df, query_terms_df, slop
        ).filter(_all_terms_match(slop))
        matched_postings = F.filter(
            "found",
            lambda posting: exists(
                "expected",
                lambda query_term: _posting_matches(posting, query_term, slop),
            ),
        )
        return matches_df.select(
            *_MATCH,
            matched_postings["position"].alias("positions"),
            _all_terms_match(0).alias("is_exact")
        )

    def _expected_and_found(
        self, candidates_df: DataFrame, query_terms_df: DataFrame, slop: int
    ) -> DataFrame:
        """Join each candidate to its query terms (`expected`) and the postings in its position range (`found`).

        Each candidate is shuffled once rather than once per term. A posting is replicated to every section
        whose candidates could match it, which is usually just its own. Duplicate postings from duplicate
        input rows are counted once.
        """
        max_distance = (query_terms_df.agg(F.max("offset")).first()[0] or 0) + slop
        expected_df = query_terms_df.groupBy("phrase_id").agg(
            collect_list(struct("offset", "term")).alias("expected")
        )
        candidate_terms_df = lookup_join(
            candidates_df, materialize(expected_df), "phrase_id", "left"
        )

        start = col("start")
        position = col("position")
        postings_df, _ = split_by_candidate_documents(
            self._lists_of(query_terms_df), "doc", candidates_df
        )
        target_sections = sequence(
            _section_index(greatest(position - max_distance, lit(0))),
            _section_index(position + slop),
        )
        # Repartition first: a map-side partial aggregation would make each task sort all the postings it scans.
        repartitioned_df = postings_df.select(
            "doc", explode(target_sections).alias("section"), "position", "term"
        ).repartition(*_SECTION)
        sections_df = repartitioned_df.groupBy(_SECTION).agg(
            collect_set(struct("position", "term")).alias("postings")
        )

        joined_df = candidate_terms_df.withColumn(
            "section", _section_index(start)
        ).join(sections_df, _SECTION, "left")
        postings_in_range = F.filter(
            "postings",
            lambda posting: posting["position"].between(
                start - slop, start + max_distance
            ),
        )
        return with_column_evaluated_once(joined_df, "found", postings_in_range)


def _section_index(position: Column) -> Column:
    return floor(position / _SECTION_LENGTH)


def _posting_matches(posting: Column, query_term: Column, slop: int) -> Column:
    return (
        F.abs(posting["position"] - col("start") - query_term["offset"]) <= slop
    ) & (posting["term"] == query_term["term"])


def _all_terms_match(slop: int) -> Column:
    return forall(
        "expected",
        lambda query_term: exists(
            "found", lambda posting: _posting_matches(posting, query_term, slop)
        ),
    )


def _term_hash() -> Column:
    return xxhash64("term").alias("term_hash")


def _expand_postings_by_slop(postings_df: DataFrame, slop: int) -> DataFrame:
    """Explode each posting into one row for every position within `slop` of its own."""
    if not slop:
        return postings_df
    return postings_df.withColumn(
        "position", explode(sequence(col("position") - slop, col("position") + slop))
    )
