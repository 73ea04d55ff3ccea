"""Contract tests that run every operator and pipeline stage on edge-case rows. All rows are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from stallkeeper.llm import (
    decontamination,
    line_quality,
    mixing,
    pii,
    quality_ranking,
    simhash,
    site_templates,
    token_counts,
    toxicity,
    url_filter,
)
from stallkeeper.llm.queries import URL_RULES
from stallkeeper.llm.vocabularies import resolve_vocabulary_path
from tests.llm.corpus import make_df, junk, labels, prose
from tests.shop import records
from tests.side_by_side import submit_selected_queries

ROWS = [
    (0, prose(0), "a"),
    (1, junk(1), "a"),
    (2, prose(2), None),
    (2, prose(2), None),
    (2, prose(3), "b"),
    (None, prose(4), "b"),
    (None, None, None),
    (5, "", "b"),
    (6, prose(6, 40_000), "c"),
]
# Names that the operators use for intermediate or output columns.
CONFLICTING_COLUMNS = """doc join_key result working hits rows key term position size rate origin weight label fold features
    fingerprint root cell strength score host path verdict rule outline template statistics spans sections n_words
    n_hit copies target kept line Hits_ _salt _number""".split()


def make_quality_labels(docs):
    return labels(docs.sparkSession, [1, 0, 1, None])


def contamination(docs):
    benchmark = make_df(docs.sparkSession, "item_id long, text string", [(1, prose(2))])
    return decontamination.measure_contamination(docs, benchmark, slop=1)


def toxicity_score(docs):
    return toxicity.score_toxicity(
        docs, toxicity.train_toxicity_model(docs, make_quality_labels(docs))
    )


def main_text(docs):
    return site_templates.extract_main_text(docs.withColumn("html", col("text")))


def url_verdict(docs):
    return url_filter.classify_urls(
        docs,
        URL_RULES,
        url_filter.train_url_model(url_filter.label_urls(docs, URL_RULES)),
    )


def quality_grade(docs):
    return quality_ranking.grade_quality(
        docs,
        quality_ranking.train_on_labels(docs, make_quality_labels(docs)),
        make_quality_labels(docs),
    )


def mix_plan(docs):
    return mixing.plan_mix(docs, mixing.assign_round_robin_weights(docs, (2, 1)))


def rule_verdict(docs):
    labeller = line_quality.train_line_labeller(
        line_quality.label_lines(docs, make_quality_labels(docs))
    )
    return line_quality.apply_quality_rules(docs, labeller)


def personal_data(docs):
    return pii.detect_pii(docs, pii.train_span_classifier(docs))


def token_count(docs):
    return token_counts.count_tokens(
        docs, resolve_vocabulary_path(), token_counts.sentence_sections()
    )


ADDED_COLUMNS = {
    contamination: "n_words n_hit item_ids contaminated n_near_hit near_item_ids near_contaminated",
    toxicity_score: "score",
    main_text: "n_template_blocks",
    url_verdict: "host path rule verdict block_score",
    quality_grade: "strength quantile accepted score",
    simhash.group_near_duplicates: "fingerprint component_id",
    mix_plan: "size source_size target copies taken",
    rule_verdict: """n_words word_chars n_symbols n_dup_lines n_repeat_words content_chars boilerplate_lines
        base_failed content_share kept""",
    personal_data: "spans",
    token_count: "n_tokens n_crossing sections",
}
parametrize_operators = pytest.mark.parametrize(
    "query", ADDED_COLUMNS, ids=lambda operator: operator.__name__
)
parametrize_stages = pytest.mark.parametrize(
    "query", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = make_df(spark, "doc_id long, text string, source string", ROWS).coalesce(2)
    url = concat(lit("http://"), "source", lit(".com/"))
    return docs.withColumns(
        {
            "url": url,
            "n_chars": lit(None).cast("long"),
            **dict.fromkeys(CONFLICTING_COLUMNS, lit("own")),
        }
    )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("odd_corpus")
    tables = {
        "labels": (
            "doc_id long, quality int",
            [(0, 1), (1, 0), (2, 1), (2, 1), (6, 1), (5, None), (None, 0)],
        ),
        "benchmark": ("item_id long, text string", [(1, prose(0)), (None, None)]),
    }
    for name, (schema, rows) in tables.items():
        make_df(spark, schema, rows).write.parquet(str(path / f"{name}.parquet"))
    return str(path)


@pytest.fixture(scope="module")
def operator_results(request, odd_docs):
    return submit_selected_queries(
        request,
        lambda operator: (
            operator(odd_docs).toArrow(),
            operator(odd_docs.limit(0)).toArrow(),
        ),
    )


@pytest.fixture(scope="module")
def stage_results(request, spark, odd_docs, folder):
    inputs = (odd_docs, odd_docs.limit(0))
    return submit_selected_queries(
        request, lambda stage: [records(stage(spark, docs, folder)) for docs in inputs]
    )


@parametrize_operators
def test_operator_preserves_rows_and_passthrough_columns(
    operator_results, odd_docs, query
):
    table = operator_results[query].result()[0]
    added_columns = set(ADDED_COLUMNS[query].split())
    assert sorted(table.column_names) == sorted({*odd_docs.columns, *added_columns})
    assert Counter(table["doc_id"].to_pylist()) == Counter(
        doc_id for doc_id, _, _ in ROWS
    )
    assert all(
        (table[name].to_pylist() == ["own"] * len(ROWS)) != (name in added_columns)
        for name in CONFLICTING_COLUMNS
    )
    assert all(
        table[name].null_count == 0 for name in added_columns - {"rule", "component_id"}
    )
    assert len({repr(row) for row in table.to_pylist()}) == len(set(ROWS))


@pytest.mark.parametrize(
    ("query", "column", "expected"),
    [
        (contamination, "n_hit", lambda text: 80 * (text == prose(2))),
        (contamination, "near_contaminated", lambda text: text == prose(2)),
        (mix_plan, "size", lambda text: len(text.split())),
        (rule_verdict, "n_words", lambda text: len(text.split())),
        (personal_data, "spans", lambda text: []),
    ],
)
def test_edge_case_row_values_depend_only_on_text(
    operator_results, query, column, expected
):
    rows = operator_results[query].result()[0].to_pylist()
    assert [row[column] for row in rows] == [
        expected(row["text"] or "") for row in rows
    ]


@parametrize_operators
def test_empty_input_returns_empty_result_with_same_columns(operator_results, query):
    full_result, empty_result = operator_results[query].result()
    assert (
        empty_result.num_rows == 0
        and empty_result.column_names == full_result.column_names
    )


@parametrize_stages
def test_stage_preserves_clean_documents_and_input_columns(
    stage_results, odd_docs, query
):
    output_rows, empty_result = stage_results[query].result()
    assert (
        empty_result == []
        and [name for name in output_rows[0] if name != "copy_no"] == odd_docs.columns
    )
    assert {row[name] for row in output_rows for name in CONFLICTING_COLUMNS} == {"own"}
    assert {(row["doc_id"], row["text"]) for row in output_rows} >= {
        (2, prose(2)),
        (2, prose(3)),
        (None, prose(4)),
    }
