"""URL filtering with allow/block rules, falling back to gradient-boosted trees on lexical features.

Rule matching, feature extraction, suffix statistics and inference all run as DataFrame transformations.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_remove,
    arrays_overlap,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    exp,
    explode,
    get,
    greatest,
    length,
    lit,
    log1p,
    log2,
    lower,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    unique_column_name,
    bind_once,
    coalesce_zero,
)
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    ascii_lower,
    skew_safe_join,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.learning.boosting import (
    BoostedTrees,
    BoostingParams,
    fit_boosted_trees,
)
from stallkeeper.llm.learning.samples import sample_by_hash
from stallkeeper.session import materialize

# Hostname keywords that indicate adult, gambling, pharmacy, advertising and spam sites.
SPAM_WORDS = (
    "ads",
    "adult",
    "bets",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Weight of the prior, in URLs, when smoothing a suffix's block rate towards the global rate.
_PRIOR_PSEUDOCOUNT = 20
# Suffix statistics are computed out-of-fold for training (folds are assigned by host) and over all data for inference.
_FOLDS, _NO_FOLD = 5, -1


@dataclass(frozen=True)
class UrlRule:
    """A rule matching URLs on `host` (lowercase) or its subdomains whose path starts with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str


@dataclass(frozen=True)
class UrlModel:
    """A trained URL classifier: boosted trees, plus per-suffix `statistics` and the global block rate of the labelled URLs."""

    trees: BoostedTrees
    suffixes: DataFrame
    block_rate: float


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host between the first "://" and the next "/", "?" or "#". Empty if absent."""
    return ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1))


def extract_path(url: Column) -> Column:
    return regexp_extract(url, _HOST_AND_PATH_PATTERN, 2)


def match_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add each `url`'s `host` and `path`, plus the longest matching `rule` and its `verdict` (null if none matches).

    Ties go to the rule listed first.
    """
    host = col("host")
    path = col("path")
    url = sanitize_text("url")
    rule_matches = [
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            record(rule=rule.host + rule.path, verdict=rule.verdict),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    longest_match = coalesce(
        *rule_matches, lit(None).cast("struct<rule: string, verdict: string>")
    )
    return with_struct_fields(
        with_struct_fields(
            pages, record(host=extract_host(url), path=extract_path(url))
        ),
        longest_match,
    )


def label_urls(
    pages: DataFrame, rules: Sequence[UrlRule], spam_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Generate weak training labels (`url`, `verdict`) for a crawl without human annotations.

    A URL is labelled "block" if its host contains one of `spam_words`, otherwise "allow" if a rule allows it. Block
    rules produce no labels: they also cover harmless sections, so the model would learn to block similar URLs.
    A few spam hosts may share a separator pattern by chance, so each URL is augmented with two host variants: one
    with all words joined by dots, and one with the first two joined by a hyphen.
    """
    is_spam = arrays_overlap(split("host", "[^a-z]+"), lit(list(spam_words)))
    verdict = when(is_spam, "block").when(col("verdict") == "allow", "allow")
    labelled = (
        match_rules(pages.select("url"), rules)
        .withColumn("verdict", verdict)
        .dropna(subset="verdict")
    )
    dotted_host = translate("host", "-", ".")
    host_variants = (
        col("host"),
        dotted_host,
        regexp_replace(dotted_host, r"\A([^.]*)\.(?=.*\.)", "$1-"),
    )
    url_variants = array(*(replace("url", "host", host) for host in host_variants))
    return labelled.select(explode(url_variants).alias("url"), "verdict")


def train_url_model(
    labelled: DataFrame,
    *,
    max_training_urls: int = 20_000,
    boosting: BoostingParams = BoostingParams(trees=40),
) -> UrlModel:
    """Train a classifier on `labelled` (`url`, `verdict`) rows, ignoring verdicts other than "allow" and "block".

    Suffix statistics use all distinct labelled URLs, while the trees are fitted on a sample of at most
    `max_training_urls`. Training features use out-of-fold statistics, with folds assigned by host, to
    prevent target leakage. If there are no labels, the model allows every URL.
    """
    url = sanitize_text("url")
    blocked = (col("verdict") == "block").cast("int").alias("blocked")
    fold = pmod(F.hash(translate(extract_host(url), "-", ".")), lit(_FOLDS)).alias(
        "fold"
    )
    examples = labelled.filter(col("verdict").isin("allow", "block")).select(
        url.alias("url"), blocked, fold
    )
    examples = materialize(examples.distinct())
    block_rate = examples.agg(coalesce_zero(avg("blocked"))).first()[0]

    by_fold = examples.withColumn(
        "suffix", explode(array(*_extract_suffixes()))
    ).groupBy("suffix", "fold")
    counts = by_fold.agg(F.sum("blocked").alias("blocked"), count("*").alias("urls"))
    out_of_fold = counts.withColumn(
        "fold", explode(array_remove(lit([*range(_FOLDS), _NO_FOLD]), col("fold")))
    )
    smoothed_rate = (F.sum("blocked") + _PRIOR_PSEUDOCOUNT * block_rate) / (
        F.sum("urls") + _PRIOR_PSEUDOCOUNT
    )
    statistics = array(smoothed_rate, log1p(F.sum("urls"))).alias("statistics")
    suffix_stats = materialize(
        out_of_fold.groupBy(concat_ws(" ", "fold", "suffix").alias("suffix")).agg(
            statistics
        )
    )

    train_df = _with_features(
        materialize(sample_by_hash(examples, max_training_urls)),
        "features",
        suffix_stats,
        block_rate,
        "fold",
    )
    train_rows = sorted(train_df.select("features", "blocked").collect())
    features = np.array([row.features for row in train_rows])
    labels = np.array([row.blocked for row in train_rows])
    return UrlModel(
        fit_boosted_trees(features, labels, boosting), suffix_stats, block_rate
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel
) -> DataFrame:
    """Add the `match_rules` columns and the model's `block_score`, from 0 to 1.

    If no rule matches, `verdict` is "block" for scores above 0.5 and "allow" otherwise. A
    null or malformed URL has an empty host and path, and is classified by the model.
    """
    features_col = unique_column_name(pages, "working")
    featurized = _with_features(
        match_rules(pages, rules), features_col, model.suffixes, model.block_rate
    )
    margin = model.trees.margin_column(features_col)
    scored = with_struct_fields(
        featurized, record(block_score=1 / (1 + exp(-margin)))
    ).drop(features_col)
    predicted_verdict = when(col("block_score") > 0.5, "block").otherwise("allow")
    return scored.withColumn("verdict", coalesce("verdict", predicted_verdict))


def lexical_features(url: Column) -> dict[str, Column]:
    """Return the lexical feature columns for a URL, keyed by feature name."""
    host, path, query = (
        extract_host(url),
        extract_path(url),
        regexp_extract(url, r"^[^?#]*\?([^#]*)", 1),
    )

    def count_matches(text: Column, pattern: str) -> Column:
        return regexp_count(text, lit(pattern))

    def digit_ratio(text: Column) -> Column:
        return count_matches(text, "[0-9]") / greatest(length(text), lit(1))

    return {
        "length": length(url),
        "host_length": length(host),
        "path_length": length(path),
        "host_depth": count_matches(host, r"[^.]+"),
        "path_depth": count_matches(path, "[^/]+"),
        "host_hyphens": count_matches(host, "-"),
        "escapes": count_matches(url, "%[0-9A-Fa-f]{2}"),
        "digit_ratio": digit_ratio(url),
        "host_digit_ratio": digit_ratio(host),
        "entropy": _entropy(url),
        "host_entropy": _entropy(host),
        "parameters": count_matches(query, "[^&]+"),
        "query_length": length(query),
        "spam_words": F.size(
            array_intersect(split(host, "[^a-z]+"), lit(list(SPAM_WORDS)))
        ),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character, using run lengths of the sorted characters as counts."""

    def entropy_from_sorted(characters: Column) -> Column:
        size = F.size(characters)
        run_ends = F.filter(
            sequence(lit(0), size),
            lambda i: ~get(characters, i - 1).eqNullSafe(get(characters, i)),
        )

        def add_run(acc: Column, end: Column) -> Column:
            probability = (end - acc["end"]) / greatest(size, lit(1))
            return record(
                end=end,
                bits=acc["bits"] - coalesce_zero(probability * log2(probability)),
            )

        return aggregate(run_ends, record(end=0, bits=0.0), add_run)["bits"]

    return bind_once(sort_array(split(text, "")), entropy_from_sorted)


def _extract_suffixes() -> list[Column]:
    """Extract the top-level domain and file extension, prefixed so they can share one key column."""
    url = sanitize_text("url")
    return [
        concat(lit("host "), substring_index(extract_host(url), ".", -1)),
        concat(
            lit("file "), lower(regexp_extract(extract_path(url), r"\.(\w{1,8})$", 1))
        ),
    ]


def _with_features(
    pages: DataFrame,
    output_col: str,
    suffix_stats: DataFrame,
    block_rate: float,
    fold_col: str | None = None,
) -> DataFrame:
    """Add the feature vector as `output_col`. Unseen suffixes default to the global block rate."""
    stats_cols = []
    for suffix in _extract_suffixes():
        stats_cols.append(unique_column_name(pages, "statistics"))
        join_key = concat_ws(" ", fold_col or lit(_NO_FOLD), suffix)
        pages = skew_safe_join(
            pages,
            join_key,
            suffix_stats.withColumnRenamed("statistics", stats_cols[-1]),
        )
    lexical = array(
        *(
            feature.cast("double")
            for feature in lexical_features(sanitize_text("url")).values()
        )
    )
    statistics = (coalesce(column, lit([block_rate, 0.0])) for column in stats_cols)
    return with_column_evaluated_once(
        pages, output_col, concat(lexical, *statistics)
    ).drop(*stats_cols)
