import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallkeeper.llm import repeated_passages, suffix_array
from stallkeeper.llm.queries import repeated_passage_removal
from stallkeeper.llm.repeated_passages import (
    find_repeated_passages,
    remove_repeated_passages,
)
from stallkeeper.llm.stretches import Segments
from tests.llm.corpus import collect_by_id, documents, make_df, prose


def brute_force_repeated_spans(rows, window):
    """Yield the repeated spans and remaining bytes of each (id, text) row by indexing every window in a dict."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_doc_ids = {}
    for doc_id, text in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_doc_ids.setdefault(text[start : start + window], doc_id)
    for doc_id, text in encoded:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_doc_ids[text[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"x" * window
        spans = [run.span() for run in re.finditer(b"x+", removal_mask)]
        yield spans, bytes(
            byte
            for byte, is_removed in zip(text, removal_mask, strict=True)
            if not is_removed
        )


def found(spark, rows, window=50, num_partitions=3, **options):
    docs = make_df(
        spark,
        "row long, doc_id long, text string",
        [(i, *row) for i, row in enumerate(rows)],
    )
    result_df = find_repeated_passages(
        docs.repartition(num_partitions, "row"), min_bytes=window, **options
    )
    result_rows = collect_by_id(result_df, "repeated_spans", "kept_bytes", key="row")
    return [
        ([(span["start"], span["end"]) for span in spans], kept_bytes)
        for spans, kept_bytes in result_rows
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 11]), min_size=1
    ),
    st.integers(1, 60),
)
def test_sorts_suffixes_to_requested_depth(fragments, depth):
    text = b"".join(fragments)
    starts = np.array(
        [start for start in range(len(text) - depth + 1) if start % 7 != 3], int
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(suffix_array, "_SUFFIXES_PER_WAVE", 5)
        sorted_starts = suffix_array.sort_suffixes(
            np.frombuffer(text, np.uint8), starts, depth
        )
    assert sorted(sorted_starts) == list(starts)
    assert [text[pos : pos + depth] for pos in sorted_starts] == sorted(
        text[pos : pos + depth] for pos in starts
    )


@pytest.mark.parametrize("window", [1, 5, 50])
def test_segments_cover_each_window_once_after_serialization_round_trip(window):
    texts = [
        b"",
        prose(1, 15_000).encode(),
        b"abc",
        b"z" * 300,
        prose(2).encode()[:window],
    ]
    docs = pa.record_batch(
        {"doc_id": range(len(texts)), "variant": [0] * len(texts), "text": texts}
    )
    segments = Segments.joined(list(Segments.of_documents(docs, window)))
    windows = Segments.unpacked(window, *segments.packed()).single_windows()
    expected = [
        (doc_id, start)
        for doc_id, text in enumerate(texts)
        for start in range(len(text) - window + 1)
    ]
    assert windows.places[["doc_id", "start"]].tolist() == expected
    assert windows.texts.to_pylist() == [
        texts[doc_id][start : start + window] for doc_id, start in expected
    ]


def test_report_matches_brute_force(spark, sample_corpus):
    docs = (
        pq.read_table(f"{sample_corpus}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    rows = list(zip(docs["doc_id"], docs["text"], strict=True))
    expected = [
        (
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (_, text), (spans, kept_bytes) in zip(
            rows, brute_force_repeated_spans(rows, 50), strict=True
        )
    ]
    report_df = repeated_passage_removal(spark, sample_corpus)
    assert (
        collect_by_id(report_df, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_repeat_requires_fifty_bytes_from_one_earlier_document(spark):
    first, second = (prose(seed).encode("ascii", "ignore").decode() for seed in (1, 2))
    rows = [
        (1, first),
        (2, second),
        (3, f"#{first[:49]}#{first[60:110]}#"),
        (4, first[-30:] + second[:30]),
    ]
    assert [spans for spans, _ in found(spark, rows)] == [[], [], [(51, 101)], []]


def make_edge_case_rows():
    rng = random.Random(0)
    shared = prose("shared", 30)
    long_text = prose("long", 20_000)
    rows = [
        (1000 + i, f"{prose(i, 6)} all rights reserved by us {prose(-i, 6)}")
        for i in range(600)
    ]
    rows += [
        (rng.randrange(50), f"{prose(i, 5)} {shared[rng.randrange(90) :]} {shared}")
        for i in range(100)
    ]
    rows += [(2000 + i, shared) for i in range(300)] + [
        (2000, shared),
        (None, shared),
        (None, long_text),
    ]
    rows += [
        (-(2**63), None),
        (-5, ""),
        (60, "=" * 70_000),
        (61, "=" * 55),
        (59, "=" * 50),
        (62, "ab" * 400),
    ]
    rows += [
        (70, long_text),
        (2**63 - 1, long_text[999:90_000]),
        (71, "é☃" * 40),
        (72, "☃é" * 30),
        (73, "\0" * 99),
    ]
    return rows


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(50, 2**23), (50, 20_000), (7, 20_000)]
)
def test_edge_cases_hot_phrases_and_duplicates_match_brute_force(
    spark, window, shard_bytes
):
    rows = make_edge_case_rows()
    assert found(spark, rows, window, 8, shard_bytes=shard_bytes) == list(
        brute_force_repeated_spans(rows, window)
    )


def test_three_pass_shuffle_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(repeated_passages, "_FAN_OUT", 3)
    rows = make_edge_case_rows()
    shard_bytes = (
        sum(len((text or "").encode()) for doc_id, text in rows if doc_id is not None)
        // 13
    )
    assert repeated_passages._ShardPlan(50, shard_bytes, 14).strides() == [9, 3, 1]
    assert found(spark, rows, 50, 8, shard_bytes=shard_bytes) == list(
        brute_force_repeated_spans(rows, 50)
    )


def test_block_count_is_bounded_and_routing_is_correct_with_millions_of_shards(
    monkeypatch,
):
    monkeypatch.setattr(repeated_passages, "_FAN_OUT", 64)
    shard_plan = repeated_passages._ShardPlan(
        50, 2**23, 12_000_000, np.empty(0, np.int64)
    )
    texts = [prose(seed, 200).encode() for seed in range(20)]
    docs = pa.record_batch({"doc_id": range(20), "variant": [0] * 20, "text": texts})
    first_stride, *remaining_strides = shard_plan.strides()
    blocks = list(
        repeated_passages._partition_documents([docs], shard_plan, first_stride)
    )
    assert sum(map(len, blocks)) <= 65
    for stride in remaining_strides:
        blocks = list(repeated_passages._repartition_blocks(blocks, shard_plan, stride))

    def get_shard_assignments(batches):
        rows = (row for batch in batches for row in batch.to_pylist() if row["places"])
        unpacked = (
            (row["shard"], Segments.unpacked(50, row["places"], row["texts"]))
            for row in rows
        )
        return sorted(
            (shard, location)
            for shard, segments in unpacked
            for location in segments.places.tolist()
        )

    assert len(get_shard_assignments(blocks)) > 500
    assert get_shard_assignments(blocks) == get_shard_assignments(
        repeated_passages._partition_documents([docs], shard_plan, 1)
    )


def test_hot_phrase_does_not_skew_shards(spark):
    texts = [
        f"{prose(seed, 3)} all rights reserved by the owner of it {prose(-seed, 3)}"
        for seed in range(1, 4000)
    ]
    docs = documents(spark, texts).selectExpr(
        "doc_id", "0L AS variant", "CAST(text AS binary) AS text"
    )
    shard_plan = repeated_passages._plan_shards(docs, 50, 10_000)
    segments = Segments.joined(list(shard_plan.stretches(docs.toArrow().to_batches())))
    shard_sizes = 0
    for batch in shard_plan.spread(
        repeated_passages._deduplicate_segments(segments)[0]
    ):
        shard_ids = (shard_plan.buckets(batch) % shard_plan.shards).astype(int)
        shard_sizes += np.bincount(shard_ids, batch.places["size"], shard_plan.shards)
    assert len(shard_plan.crowded) > 0 and shard_sizes.max() < 2 * shard_sizes.mean()


def test_removal_preserves_other_columns_null_texts_and_valid_utf8(spark):
    shared = "x" * 25 + "y" * 25
    rows = [
        (1, f"{shared}é", "a", 1),
        (2, f"one {shared}è two", "b", 2),
        (3, None, "c", 3),
    ]
    cleaned_df = remove_repeated_passages(
        make_df(spark, "doc_id long, text string, spans string, doc int", rows)
    )
    assert cleaned_df.columns == ["doc_id", "text", "spans", "doc"]
    assert collect_by_id(cleaned_df, "text", "spans", "doc") == [
        (f"{shared}é", "a", 1),
        ("one  two", "b", 2),
        (None, "c", 3),
    ]


def test_handles_empty_input_and_column_name_collisions(spark):
    docs = make_df(
        spark,
        "doc_id int, text string, repeated_spans string, n_bytes string, variant int",
        [],
    )
    result_df = find_repeated_passages(docs)
    assert result_df.count() == 0 and dict(result_df.dtypes)["n_bytes"] == "bigint"
    assert sorted(result_df.columns) == sorted(
        [*docs.columns, "n_repeated", "kept_bytes"]
    )
