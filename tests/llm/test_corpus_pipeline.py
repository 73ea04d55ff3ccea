"""End-to-end test that each stage affects the final mix. The corpus and its email address are synthetic."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import make_df, make_labelled_texts, prose
from tests.shop import records


def test_pipeline_filters_redacts_and_upsamples_injected_documents(spark, tmp_path):
    texts, quality_labels = make_labelled_texts(150)
    long_text = prose("long", 3000)
    benchmark_text = prose("item", 30)
    injected = {
        200: long_text,
        201: f"{long_text} Indeed.",
        202: texts[1],
        203: f"{prose('before')} {benchmark_text}",
        204: f"{prose('mail', 200)} Ask ana@example.com today.",
    }
    rows = [
        (doc_id, text, "en", "a" if doc_id in injected else "b", len(text))
        for doc_id, text in (dict(enumerate(texts)) | injected).items()
    ]
    tables = {
        "documents": (
            "doc_id long, text string, lang string, source string, n_chars long",
            rows,
        ),
        "labels": ("doc_id long, quality int", enumerate(quality_labels[:100])),
        "benchmark": ("item_id long, text string", [(1, benchmark_text)]),
    }
    for name, (schema, table_rows) in tables.items():
        make_df(spark, schema, table_rows).coalesce(2).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )

    output_rows = records(corpus_pipeline.run(spark, str(tmp_path)))
    copies = Counter(row["doc_id"] for row in output_rows)
    assert {doc_id: copies[doc_id] for doc_id in injected} == {
        200: 3,
        201: 0,
        202: 0,
        203: 0,
        204: 3,
    }
    assert (
        all(quality_labels[doc_id] for doc_id in copies.keys() - injected.keys())
        and len(copies) > 50
    )
    assert all(
        row["n_chars"] == len(row["text"]) and "@" not in row["text"]
        for row in output_rows
    )
    assert all(
        row["text"].endswith("Ask [EMAIL] today.")
        for row in output_rows
        if row["doc_id"] == 204
    )
