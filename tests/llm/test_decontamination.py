"""Tests that index-based decontamination matches a brute-force scan. All benchmark items are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pytest

from stallkeeper.llm import queries
from stallkeeper.llm.decontamination import drop_contaminated, measure_contamination
from stallkeeper.llm.positional_index import PositionalIndex
from stallkeeper.queries import load_query_sql
from tests.duck import assert_same_rows
from tests.llm.corpus import collect_by_id, documents, make_df, prose
from tests.shop import values
from tests.tuning import session_setting, shuffled_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items):
    words = split_words(text)
    hit_positions = set()
    hit_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        n = min(13, len(item_words))
        ngrams = {
            tuple(item_words[start : start + n])
            for start in range(len(item_words) - n + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + n]) in ngrams:
                hit_positions.update(range(start, start + n))
                hit_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, hit_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


def test_contamination_matches_brute_force(spark, large_data_plans):
    rng = random.Random(1)
    passage = prose("item", 30)
    items = [
        (9, passage),
        (10, " ".join(passage.split()[10:25])),
        (9, "Émile said: 42"),
        (None, "nameless item"),
        (3, "?!"),
        (4, None),
        (5, "la " * 13),
        *((20 + i, " ".join(rng.choices("ab", k=4 + 4 * i))) for i in range(4)),
    ]
    texts = [
        f"{prose(1)} {passage.upper().replace('É', 'é')} {prose(2)}",
        " ".join(passage.split()[:12]),
        "--".join(passage.split()[5:18]),
        f"{prose(3, 30_000)} {passage}",
        "ÉMILE\0SAID_42, émile said 42",
        "A nameless\nitem",
        "la " * 40,
        "",
        None,
        *(" ".join(rng.choices("ab", k=3000)) for _ in range(3)),
    ]
    result_df = measure_contamination(
        documents(spark, texts), make_df(spark, ITEMS_SCHEMA, items)
    )
    expected = [brute_force_contamination(text, items) for text in texts]
    assert (
        collect_by_id(result_df, "n_words", "n_hit", "item_ids", "contaminated")
        == expected
    )
    assert expected[0][1:] == (30, ["10", "9"], True) and expected[3][1:] == (
        30,
        ["10", "9"],
        False,
    )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = documents(spark, ["needle" + " hay" * 19, "needle" + " hay" * 20, None])
    assert values(
        drop_contaminated(docs, make_df(spark, ITEMS_SCHEMA, [(1, "Needle")])), "doc_id"
    ) == [1, 2]


def test_slop_finds_near_matches_without_changing_exact_match_columns(spark):
    words = [f"w{i}" for i in range(20)]
    inserted = [*words[:10], "extra", *words[10:]]
    swapped = [*words[:9], words[10], words[9], *words[11:]]
    docs = documents(
        spark,
        [*map(" ".join, (["a", *words, "z"], inserted, swapped, words[::-1])), None],
    )
    benchmark = make_df(spark, ITEMS_SCHEMA, [(7, " ".join(words))])
    columns = (
        "n_hit",
        "item_ids",
        "contaminated",
        "n_near_hit",
        "near_item_ids",
        "near_contaminated",
    )
    hit, clean = (20, ["7"], True), (0, [], False)
    actual = collect_by_id(measure_contamination(docs, benchmark, slop=1), *columns)
    assert actual == [hit + hit, clean + hit, clean + hit, clean + clean, clean + clean]
    assert values(drop_contaminated(docs, benchmark, slop=1), "doc_id") == [3, 4]


def test_empty_benchmark_produces_no_hits(spark):
    assert collect_by_id(
        measure_contamination(
            documents(spark, ["a b"]), make_df(spark, ITEMS_SCHEMA, [])
        ),
        "n_hit",
    ) == [0]


@pytest.mark.parametrize("slop", [0, 2])
def test_persisted_index_supports_phrase_and_proximity_search(spark, tmp_path, slop):
    rng = random.Random(2)
    texts = [
        rng.choices("abcdefg", weights=[20, 9, 5, 3, 2, 1, 1], k=150) for _ in range(5)
    ]
    phrases = [texts[i % 5][i : i + 1 + i % 6] for i in range(12)] + [
        ["a", "unknown"],
        [],
    ]
    PositionalIndex.build(
        documents(spark, map(" ".join, texts)), str(tmp_path / "index")
    )

    index = PositionalIndex.open(spark, str(tmp_path / "index"))
    matches_df = index.search(
        make_df(spark, "phrase_id int, terms array<string>", enumerate(phrases)), slop
    )
    assert values(matches_df, "phrase_id", "doc.doc_id", "start") == [
        (phrase_id, doc_id, start)
        for phrase_id, phrase in enumerate(phrases)
        for doc_id, words in enumerate(texts)
        for start in range(len(words) + slop)
        if phrase
        and all(
            term in words[max(pos - slop, 0) : pos + slop + 1]
            for pos, term in enumerate(phrase, start)
        )
    ]


def test_search_matches_edge_case_rows_at_every_offset_without_per_term_shuffles(
    spark, tmp_path
):
    phrase = [f"w{i}" for i in range(13)]
    rows = [
        (offset or None, " ".join(["hay"] * offset + phrase)) for offset in range(140)
    ]
    docs = make_df(
        spark,
        "doc_id long, text string",
        [*rows, rows[0], rows[60], (None, None), (200, "")],
    )
    index = PositionalIndex.build(docs, str(tmp_path / "index"))
    matches_df = index.search(
        make_df(
            spark,
            "phrase_id int, terms array<string>",
            [(1, phrase), (2, ["w0", None])],
        ),
        slop=1,
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "-1"
    ), shuffled_rows(spark) as shuffle_counts:
        matches = matches_df.collect()

    assert len(matches) == 3 * len(rows) - 1
    assert {
        (row.doc.doc_id or 0, row.start, row.is_exact, *sorted(row.positions))
        for row in matches
    } == {
        (offset, start, start == offset, *range(offset, offset + 13))
        for offset in range(140)
        for start in range(max(offset - 1, 0), offset + 2)
    }
    assert sum(shuffle_counts) < 2 * 13 * len(rows)


def assert_report_matches_sql(spark, folder, glob_suffix=""):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(
                f"{folder}/{table}.parquet{glob_suffix}"
            ).distinct().create_view(table)
        expected = pa.table(
            connection.sql(load_query_sql(queries.benchmark_contamination))
        )
    assert any(expected["contaminated"].to_pylist())
    report_df = queries.benchmark_contamination(spark, folder)
    assert report_df.count() == queries.read_table(spark, folder, "documents").count()
    assert_same_rows(report_df.distinct().toArrow(), expected)


def test_report_matches_reference_sql(spark, sample_corpus):
    assert_report_matches_sql(spark, sample_corpus)


def test_report_matches_reference_sql_with_duplicate_rows(spark, tmp_path):
    item = prose("item", 20)
    texts = [
        item,
        f"{prose(1)} {item}",
        item.replace(" ", " extra ", 9).replace(" extra ", " ", 8),
        prose(2),
    ]
    rows = [
        (100 * copies + i, text)
        for copies in (1, 2, 13)
        for i, text in enumerate(texts)
        for _ in range(copies)
    ]
    make_df(spark, "doc_id long, text string", rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, ITEMS_SCHEMA, [(1, item)]).write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    assert_report_matches_sql(spark, str(tmp_path), "/*.parquet")
