"""Report queries that run each corpus operator with its production settings on the tables in a folder.

The folder contains `documents`, `pages`, `benchmark`, `labels` and `conversations`, each stored as `<name>.parquet`.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from stallkeeper.llm.conversation_repair import repair_conversations
from stallkeeper.llm.decontamination import measure_contamination
from stallkeeper.llm.documents import limit_arrow_batches
from stallkeeper.llm.lexical_search import rank_documents
from stallkeeper.llm.line_quality import (
    apply_quality_rules,
    label_lines,
    train_line_labeller,
)
from stallkeeper.llm.mixing import assign_round_robin_weights, plan_mix
from stallkeeper.llm.pii import detect_pii, train_span_classifier
from stallkeeper.llm.quality_ranking import grade_quality, train_on_labels
from stallkeeper.llm.repeated_passages import find_repeated_passages
from stallkeeper.llm.simhash import group_near_duplicates
from stallkeeper.llm.site_templates import extract_main_text
from stallkeeper.llm.token_counts import count_tokens, sentence_sections
from stallkeeper.llm.toxicity import score_toxicity, train_toxicity_model
from stallkeeper.llm.url_filter import (
    UrlRule,
    classify_urls,
    label_urls,
    train_url_model,
)
from stallkeeper.llm.vocabularies import resolve_vocabulary_path


@dataclass(frozen=True)
class LabelSplit:
    """Hash-based train/test split of a label `column`, with one fold held out for evaluation."""

    column: str
    folds: int
    held_out_fold: int

    def held_out(self) -> Column:
        """Flag rows in the held-out fold. A document with a null id cannot have a label and is never held out."""
        return (
            (crc32(col("doc_id").cast("string")) % self.folds)
            .eqNullSafe(self.held_out_fold)
            .alias("held_out")
        )

    def training_labels(self, spark: SparkSession, folder: str) -> DataFrame:
        labels = read_table(spark, folder, "labels").filter(~self.held_out())
        return labels.select("doc_id", col(self.column).alias("label"))


TOXICITY_LABELS = LabelSplit("toxic", folds=5, held_out_fold=0)
QUALITY_LABELS = LabelSplit("quality", folds=4, held_out_fold=2)
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from `folder`. Every report calls this, so it also limits Arrow batch sizes for long texts."""
    limit_arrow_batches(spark)
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words of each document are covered by benchmark 13-grams, and which items match.

    The near-match columns also count n-grams whose words are shifted by up to one position.
    """
    docs = read_table(spark, folder, "documents")
    benchmark = read_table(spark, folder, "benchmark")
    contamination = measure_contamination(docs, benchmark, slop=1)
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "n_near_hit",
        size("near_item_ids").cast("long").alias("n_near_items"),
        "near_contaminated",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, using a model trained on 80% of the labels."""
    docs = read_table(spark, folder, "documents")
    scored = score_toxicity(
        docs, train_toxicity_model(docs, TOXICITY_LABELS.training_labels(spark, folder))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", TOXICITY_LABELS.held_out(), "score", predicted)


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, excluding site template boilerplate."""
    extracted = extract_main_text(
        read_table(spark, folder, "pages").select("page_id", "url", "html")
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a spam classifier trained on the crawl."""
    pages = read_table(spark, folder, "pages").select("page_id", "url")
    classified = classify_urls(
        pages, URL_RULES, train_url_model(label_urls(pages, URL_RULES))
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score document quality with a ranker trained on 75% of the labels. Scores of 0.7 or higher are accepted."""
    docs = read_table(spark, folder, "documents")
    labels = QUALITY_LABELS.training_labels(spark, folder)
    graded = grade_quality(docs, train_on_labels(docs, labels), labels, pass_mark=0.7)
    predicted = col("accepted").cast("int").alias("predicted")
    return graded.select(
        "doc_id", QUALITY_LABELS.held_out(), "score", predicted, "quantile"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component (Hamming distance <= 4 per edge)."""
    grouped = group_near_duplicates(read_table(spark, folder, "documents"))
    fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return grouped.select("doc_id", fingerprint, "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many words to take from each document for a weighted source mix the size of the corpus."""
    docs = read_table(spark, folder, "documents")
    mix_plan = plan_mix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS))
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Report which documents pass the length, repetition and boilerplate rules."""
    docs = read_table(spark, folder, "documents")
    labeller = train_line_labeller(
        label_lines(docs, QUALITY_LABELS.training_labels(spark, folder))
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return apply_quality_rules(docs, labeller).select(
        "doc_id", *count_cols, "base_failed", "kept", "content_share"
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Report PII per document: counts and a digest of the spans flagged `certain`, plus a list of all spans."""
    docs = read_table(spark, folder, "documents")
    certain_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(certain_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(formatted, ",")

    return detect_pii(docs, train_span_classifier(docs)).select(
        "doc_id",
        *map(count_spans, ("email", "ip", "card", "phone")),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def paragraph_token_counts(
    spark: SparkSession, folder: str, vocabulary_path: str | None = None
) -> DataFrame:
    """Count tokens per document and per sentence of each paragraph. Defaults to the installed byte-level BPE vocabulary."""
    docs = read_table(spark, folder, "documents")
    token_counts = count_tokens(
        docs, vocabulary_path or resolve_vocabulary_path(), sentence_sections()
    )
    return token_counts.select("doc_id", "n_tokens", "n_crossing", "sections")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    ranked = rank_documents(
        read_table(spark, folder, "documents"),
        read_table(spark, folder, "benchmark"),
        k=10,
    )
    return ranked.select("item_id", "rank", "doc_id", "score")


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Report per-document statistics for removing every 50-byte substring that occurs in an earlier document."""
    return find_repeated_passages(
        read_table(spark, folder, "documents"), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        col("n_repeated").alias("n_removed"),
        size("repeated_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repaired_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each conversation with a valid role order, along with the edits applied and the errors found."""
    return repair_conversations(read_table(spark, folder, "conversations"))


REPORTS = (
    page_main_text,
    url_verdicts,
    quality_rule_verdicts,
    quality_scores,
    toxicity_scores,
    near_duplicate_groups,
    benchmark_contamination,
    personal_data_spans,
    paragraph_token_counts,
    source_mix,
    benchmark_search,
    repeated_passage_removal,
    repaired_conversations,
)
