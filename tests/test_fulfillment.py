"""Tests for packing sessions, checked against a sequential reference implementation."""

import json
import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stallkeeper.operators.fulfillment import bench_rules
from stallkeeper.plans.fulfillment import replay_packing_sessions
from stallkeeper.streaming.fulfillment import stream_packing_sessions
from tests.shop import NOW, order, values
from tests.tuning import session_setting

REQUIRED_COMPONENTS = {"hot": {"RAM", "SSD"}, "single": {"RAM"}, "bare": set()}


@pytest.fixture
def bench(shop):
    variants = [
        {
            "sku": sku,
            "barcodes": [
                {"component": code.lower(), "barcode": code} for code in sorted(codes)
            ]
            * 2,
        }
        for sku, codes in REQUIRED_COMPONENTS.items()
    ]
    shop.add("catalogue_products", {"variants": variants})
    documents = {
        sku: order(sku, order_lines=[{"offer_sku": sku}])
        for sku in (*REQUIRED_COMPONENTS, "unlisted")
    }
    shop.add(
        "shop_orders",
        *(
            {"order_id": order_id, "raw_order_data": json.dumps(body)}
            for order_id, body in documents.items()
        ),
    )
    return shop


def random_events(count):
    rng = random.Random(count)
    return [
        {
            "event_id": 2 * index,
            "order_id": rng.choice(
                ["hot"] * 6 + ["single", "bare", "unlisted", "unknown", None]
            ),
            "event_type": rng.choice(
                [
                    "start",
                    "open",
                    "scan",
                    "scan",
                    "scan",
                    "finalize",
                    "finalize",
                    "Scan",
                ]
            ),
            "barcode": rng.choice(["RAM", "RAM", "SSD", "ram", None]),
            "label_ok": rng.choice([True, True, False, None]),
        }
        for index in range(count)
    ]


def reference_replay(events):
    scanned, outcomes = {}, []
    for event in sorted(events, key=lambda event: event["event_id"]):
        order_id = event["order_id"]
        event_type = event["event_type"]
        barcode = event["barcode"]
        if (
            order_id is None
            or event_type not in ("start", "open", "scan", "finalize")
            or (event_type == "scan" and barcode is None)
        ):
            result = "bad_request"
        elif order_id not in scanned and event_type in ("scan", "finalize"):
            result = "not_started"
        elif order_id not in REQUIRED_COMPONENTS:
            result = "not_found"
        elif order_id not in scanned:
            result, scanned[order_id] = "started", set()
        elif event_type == "scan":
            result = (
                "fail"
                if barcode not in REQUIRED_COMPONENTS[order_id]
                else "duplicate" if barcode in scanned[order_id] else "success"
            )
            scanned[order_id].add(barcode)
        elif event_type != "finalize":
            result = {"start": "conflict", "open": "resumed"}[event_type]
        elif REQUIRED_COMPONENTS[order_id] - scanned[order_id]:
            result = "incomplete"
        elif event["label_ok"]:
            result = "finalized"
            del scanned[order_id]
        else:
            result = "label_failed"
        outcomes.append(
            (
                event["event_id"],
                order_id,
                result,
                (
                    len(REQUIRED_COMPONENTS[order_id] - scanned[order_id])
                    if order_id in scanned
                    else None
                ),
            )
        )
    return outcomes


def summarize(outcomes):
    summaries = []
    for order_id in sorted({outcome[1] for outcome in outcomes} - {None}):
        _, _, results, missing_counts = zip(
            *(outcome for outcome in outcomes if outcome[1] == order_id)
        )
        counts = (len(results), results.count("started"), results.count("finalized"))
        summaries.append(
            (order_id, *counts, missing_counts[-1] is not None, missing_counts[-1])
        )
    return summaries


def test_replays_full_session_lifecycle_and_opens_next_session(bench):
    steps = [
        ("scan", "RAM", None, "not_started"),
        ("start", None, None, "started"),
        ("start", None, None, "conflict"),
        ("scan", "RAM", None, "success"),
        ("scan", "RAM", None, "duplicate"),
        ("scan", "wrong", None, "fail"),
        ("finalize", None, True, "incomplete"),
        ("scan", "SSD", None, "success"),
        ("finalize", None, False, "label_failed"),
        ("finalize", None, True, "finalized"),
        ("open", None, None, "started"),
        ("scan", "SSD", None, "success"),
    ]
    bench.add(
        "scan_events",
        *(
            {"order_id": "hot", "event_type": kind, "barcode": code, "label_ok": ok}
            for kind, code, ok, _ in steps
        ),
    )
    outcomes_df = replay_packing_sessions(bench.warehouse, NOW)
    assert [result for _, result in values(outcomes_df, "event_id", "result")] == [
        step[-1] for step in steps
    ]
    assert bench.table("finalized_sessions") == [("hot", 10)]
    assert bench.table("open_sessions") == [
        ("hot", 11, [{"component": "ssd", "barcode": "SSD"}], 1)
    ]


def test_sliced_replay_of_skewed_order_matches_sequential_reference(
    spark, bench, large_data_plans
):
    events = random_events(1500)
    bench.add("scan_events", *reversed(events), *events[::3])
    with session_setting(spark, "spark.sql.shuffle.partitions", "64"):
        assert values(
            replay_packing_sessions(bench.warehouse, NOW).drop("slot")
        ) == reference_replay(events)


@pytest.mark.parametrize("ids_per_block", [2**15, 16])
def test_stream_tracks_sessions_across_restarts_and_late_events(
    bench, monkeypatch, ids_per_block
):
    monkeypatch.setattr(
        "stallkeeper.streaming.fulfillment._IDS_PER_BLOCK", ids_per_block
    )
    events = random_events(400)
    late = events[5::40]
    on_time = [event for index, event in enumerate(events) if index % 40 != 5]
    received = {}
    for batch in (on_time[:150], on_time[140:300], late + on_time[300:]):
        bench.add("scan_events", *batch)
        stream_packing_sessions(bench.warehouse).awaitTermination()
        received |= {event["event_id"]: event for event in batch}
        assert bench.table("packing_sessions") == summarize(
            reference_replay(received.values())
        )


def test_orders_in_same_block_share_state_rows_but_keep_separate_sessions(
    bench, monkeypatch
):
    monkeypatch.setattr(
        "stallkeeper.streaming.fulfillment._SHARDS_PER_BLOCK", 1, raising=False
    )
    events = random_events(200)
    empty_order_id_event = {
        "event_id": 1,
        "order_id": "",
        "event_type": None,
        "barcode": None,
        "label_ok": None,
    }
    for batch in (events[1::2] * 2, [empty_order_id_event, *events[::2], *events[:50]]):
        bench.add("scan_events", *batch)
        query = stream_packing_sessions(bench.warehouse)
        query.awaitTermination()
    expected = [("", 1, 0, 0, False, None), *summarize(reference_replay(events))]
    assert bench.table("packing_sessions") == expected
    assert [
        operator.numRowsTotal for operator in query.lastProgress.stateOperators
    ] == [len(expected), 1]


STEP_STRATEGY = st.tuples(
    st.sampled_from(["start", "scan", "scan", "finalize", None]),
    st.integers(0, 2),
    st.booleans(),
)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(STEP_STRATEGY, min_size=1, max_size=25), min_size=1, max_size=6)
)
def test_chain_slices_computes_initial_session_state_per_slice(slices):
    rows, expected, session = [], [], None
    for slice_id, steps in enumerate(slices):
        expected.append(None if session is None else sorted(session))
        for step in steps:
            session, _ = bench_rules.answer(session, *step, 2)
            rows.append(
                {
                    "order_id": "A",
                    "slice": slice_id,
                    **dict(zip(bench_rules.STEP_COLUMNS, (*step, 2))),
                }
            )
    summaries = bench_rules.summarize_slices(
        pa.Table.from_pylist(rows).to_batches(max_chunksize=7)
    )
    assert (
        bench_rules.chain_slices(pa.Table.from_batches(summaries))[
            "entering"
        ].to_pylist()
        == expected
    )
