"""Extract the main text of web pages by removing each site's template (Gibson, Punera and Tomkins 2005)."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    flatten,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from stallkeeper.functions.columns import unique_column_name, is_true, bind_once
from stallkeeper.functions.documents import record
from stallkeeper.llm.documents import (
    skew_safe_join,
    make_rowwise_udf,
    materialize_compressed,
    sanitize_text,
    with_struct_fields,
)
from stallkeeper.llm.html_outline import OUTLINE_TYPE, SUBHEADING, outline
from stallkeeper.llm.url_filter import extract_host
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.session import materialize, new_scratch_path

_SUBTREE_KEY = ["host", "hash", "may_be_content"]
# Templates with up to this many subtrees are joined to their host's pages as one array. Does not affect results.
_MOST_HASHES_IN_A_ROW = 4096


@dataclass(frozen=True)
class RecurrenceThresholds:
    """Thresholds on how many of a host's distinct pages must contain a subtree for it to count as template.

    Authors repeat and quote themselves, so paragraphs, headings and anything in or around an article
    must appear on `min_content_share` of the pages. The same applies to link lists that recur only by
    position. Other subtrees need either `min_pages` pages with distinct main text, regardless of host size,
    or `min_share` of the pages. A subtree on fewer than `min_pages` pages is never part of a template.
    """

    min_pages: int = 4
    min_share: float = 0.1
    min_content_share: float = 0.8


def extract_main_text(
    pages: DataFrame, thresholds: RecurrenceThresholds = RecurrenceThresholds()
) -> DataFrame:
    """Replace the `html` column of `pages` with the main `text`, and add `n_template_blocks`.

    Element subtrees are hashed and counted per `url` host. Recurring subtrees are removed, as are changing
    link lists and short slots that recur at the same position; `n_template_blocks` counts the text blocks
    they contained. Recurring prose within a page's own text is kept. Blocks marked up as menus, frames, ads,
    forms or comments are then dropped too, because they may differ on every page. If the page marks up
    an article, only the article's blocks are kept. Blocks are joined with newlines.

    Pages with identical content count once, so duplicates do not turn an article into a template. A page
    without a host has no template. Null, empty or textless HTML yields an empty string.
    """
    outline_col, page_col, template_col = (
        unique_column_name(pages, name) for name in ("outline", "page", "template")
    )
    host = extract_host(sanitize_text("url"))
    new_columns = {
        outline_col: make_rowwise_udf(outline, OUTLINE_TYPE)(sanitize_text("html")),
        page_col: monotonically_increasing_id(),
    }
    parsed_pages = materialize_compressed(
        pages.withColumns(new_columns).drop("html"),
        new_scratch_path(pages.sparkSession),
    )
    outlines = parsed_pages.select(
        col(page_col).alias("page"), host.alias("host"), f"{outline_col}.*"
    )
    templates = materialize(detect_site_templates(outlines, thresholds))

    # Small templates can be broadcast to avoid shuffling the text. Large ones are joined on host and hash.
    large_hosts = materialize(
        templates.groupBy("host")
        .count()
        .filter(col("count") > _MOST_HASHES_IN_A_ROW)
        .select("host")
    )
    hashes_by_host = _collect_subtree_hashes(
        "host", lookup_join(templates, large_hosts, "host", "left_anti"), template_col
    )
    joined = skew_safe_join(
        skew_safe_join(parsed_pages, host, large_hosts, "left_anti"),
        host,
        hashes_by_host,
    )
    if not large_hosts.isEmpty():
        occurrences = _find_subtree_occurrences(
            lookup_join(outlines, large_hosts, "host", "left_semi"), templates
        )
        hashes_by_page = _collect_subtree_hashes("page", occurrences, template_col)
        joined = joined.unionByName(
            skew_safe_join(
                skew_safe_join(parsed_pages, host, large_hosts, "left_semi"),
                col(page_col),
                hashes_by_page,
            )
        )

    def build_result(blocks: Column) -> Column:
        return record(
            text=_build_main_text(blocks),
            n_template_blocks=size(f"{outline_col}.blocks") - size(blocks),
        )

    remaining_blocks = _remove_template_blocks(
        col(outline_col), coalesce(template_col, array())
    )
    return with_struct_fields(joined, bind_once(remaining_blocks, build_result)).drop(
        outline_col, page_col, template_col
    )


def detect_site_templates(
    outlines: DataFrame, thresholds: RecurrenceThresholds
) -> DataFrame:
    """Return one row (`host`, `hash`, `may_be_content`) per template subtree, with no limit per host.

    Without article markup, copies of a page that differ only in their ads look like distinct pages. Subtrees
    whose count relies on such pages are recounted, deduplicating pages by their text outside recurring subtrees.
    """
    recurring = materialize(_find_recurring_subtrees(outlines, thresholds))
    confirmed = recurring.filter("is_certain").select(_SUBTREE_KEY)
    candidates = recurring.filter("NOT is_certain")
    if candidates.isEmpty():
        return confirmed
    occurrences = materialize(_find_subtree_occurrences(outlines, candidates))
    pages = lookup_join(
        outlines,
        materialize(occurrences.select("page").distinct()),
        "page",
        "left_semi",
    )
    pages = lookup_join(
        pages,
        _collect_subtree_hashes(
            "page", _find_subtree_occurrences(pages, recurring), "recurring"
        ),
        "page",
    )
    main_text = _build_main_text(
        _remove_template_blocks(struct("blocks", "subtrees"), col("recurring"))
    )
    with_content_hash = occurrences.join(
        pages.select("page", xxhash64(main_text).alias("content")), "page"
    )
    counts = with_content_hash.groupBy(_SUBTREE_KEY).agg(
        count_distinct("content").alias("pages")
    )
    return confirmed.union(
        counts.filter(col("pages") >= thresholds.min_pages).select(_SUBTREE_KEY)
    )


def _find_recurring_subtrees(
    outlines: DataFrame, thresholds: RecurrenceThresholds
) -> DataFrame:
    """Return the subtrees that occur on enough of a host's pages.

    `is_certain` is true if a subtree meets its share threshold or occurs with enough distinct articles.
    """
    pages = outlines.filter(col("host") != "")
    # Append a null sentinel subtree to every page, so the same aggregation also counts the pages per host.
    with_sentinel = array_append(
        "subtrees", lit(None).cast(pages.schema["subtrees"].dataType.elementType)
    )
    subtrees = pages.select("host", "content", "marked", inline(with_sentinel))
    deduplicated = subtrees.groupBy(*_SUBTREE_KEY, "content").agg(
        bool_or("marked").alias("marked")
    )
    counts = deduplicated.groupBy(_SUBTREE_KEY).agg(
        count("*").alias("pages"), count_if("marked").alias("articles")
    )
    counts = materialize(counts.filter(col("pages") >= thresholds.min_pages))

    host_totals = counts.filter(col("hash").isNull()).select(
        "host", col("pages").alias("host_pages")
    )
    required_share = when(
        col("may_be_content"), thresholds.min_content_share
    ).otherwise(thresholds.min_share)
    meets_share = col("pages") / col("host_pages") >= required_share
    is_certain = meets_share | (col("articles") >= thresholds.min_pages)
    recurring = lookup_join(counts.filter(col("hash").isNotNull()), host_totals, "host")
    return recurring.filter(meets_share | ~col("may_be_content")).select(
        *_SUBTREE_KEY, is_certain.alias("is_certain")
    )


def _find_subtree_occurrences(outlines: DataFrame, targets: DataFrame) -> DataFrame:
    """Pair each subtree in `targets` with every `page` of its host that contains it."""
    subtrees = outlines.select("page", "host", inline("subtrees")).select(
        "page", *_SUBTREE_KEY
    )
    return lookup_join(
        subtrees, targets.select(_SUBTREE_KEY), _SUBTREE_KEY, "left_semi"
    )


def _collect_subtree_hashes(key: str, subtrees: DataFrame, name: str) -> DataFrame:
    return materialize(
        subtrees.groupBy(key).agg(
            collect_set(xxhash64("hash", "may_be_content")).alias(name)
        )
    )


def _remove_template_blocks(page: Column, template: Column) -> Column:
    """Return the blocks of a page that are outside all template subtrees.

    Authors repeat headings and stock phrases, so recurring prose is kept if it is surrounded by the page's
    own text. A recurring subheading is also kept if it directly precedes that text.
    """
    blocks = page["blocks"]

    def subtree_key(subtree: Column) -> Column:
        return xxhash64(subtree["hash"], subtree["may_be_content"])

    def filter_subtrees(keys: Column) -> Column:
        return F.filter(
            page["subtrees"], lambda subtree: array_contains(keys, subtree_key(subtree))
        )

    def get_indexes_outside(subtrees: Column) -> Column:
        covered_indexes = flatten(
            transform(
                subtrees, lambda subtree: sequence(subtree["first"], subtree["end"] - 1)
            )
        )
        return array_except(transform(blocks, lambda _, index: index), covered_indexes)

    def is_within_content(subtree: Column, content_indexes: Column) -> Column:
        first = get(content_indexes, 0)
        last = try_element_at(content_indexes, lit(-1))
        is_leading_subheading = (subtree["part"] == SUBHEADING) & (
            subtree["end"] == first
        )
        return is_true(
            is_leading_subheading
            | (
                subtree["part"].isNotNull()
                & (subtree["first"] > first)
                & (subtree["end"] <= last)
            )
        )

    def get_remaining_indexes(recurring: Column) -> Column:
        content_indexes = _filter_main_content(
            get_indexes_outside(recurring), lambda index: blocks[index]
        )
        return bind_once(
            content_indexes,
            lambda indexes: get_indexes_outside(
                F.filter(
                    recurring, lambda subtree: ~is_within_content(subtree, indexes)
                )
            ),
        )

    # A host's template is much larger than a page, so scan it only once.
    recurring_subtrees = bind_once(
        array_intersect(template, transform(page["subtrees"], subtree_key)),
        filter_subtrees,
    )
    return transform(
        bind_once(recurring_subtrees, get_remaining_indexes),
        lambda index: blocks[index],
    )


def _build_main_text(blocks: Column) -> Column:
    return array_join(_filter_main_content(blocks, lambda block: block)["text"], "\n")


def _filter_main_content(
    items: Column, get_block: Callable[[Column], Column]
) -> Column:
    """Return the `items` whose blocks are not boilerplate. If any of them are in an article, return only those."""

    def prefer_article(candidates: Column) -> Column:
        article_items = F.filter(candidates, lambda item: get_block(item)["in_article"])
        return when(size(article_items) > 0, article_items).otherwise(candidates)

    return bind_once(
        F.filter(items, lambda item: ~get_block(item)["is_furniture"]), prefer_article
    )
