"""Check that streaming results are independent of batch boundaries, arrival order and restarts.

All conversations are synthetic.
"""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import lit

from stallkeeper.plans.jobs import repeatable_job
from stallkeeper.queries import accounting, orders, support
from stallkeeper.streaming.orders import (
    stream_order_import,
    stream_order_queues,
    stream_order_revenue,
)
from stallkeeper.streaming.reply_timers import (
    find_first_timeouts,
    select_relevant_messages,
)
from stallkeeper.streaming.runner import Pace
from stallkeeper.streaming.support import stream_auto_replies, stream_message_sync
from tests.shop import (
    NOW,
    Shop,
    make_feed_message,
    hours_ago,
    make_landed_file,
    message,
    order,
    make_thread_page,
    values,
)
from tests.side_by_side import submit_selected_queries
from tests.tuning import get_executed_plan, session_setting, written_plans

STREAM_QUERIES = [
    accounting.stream_order_financials,
    orders.stream_order_import,
    orders.stream_order_queues,
    orders.stream_api_failure_rates,
    support.stream_message_sync,
    support.stream_auto_replies,
]


@pytest.fixture(scope="module")
def file_by_file(request, spark, odd_shop):
    with mock.patch(
        "stallkeeper.queries.Pace", lambda as_of: Pace(files_per_batch=1, as_of=as_of)
    ):
        return submit_selected_queries(
            request, lambda query: query(spark, str(odd_shop.source)).toArrow()
        )


def crash_before_checkpoint(shop, start_stream):
    """Fail a stream after its first micro-batch is committed to the warehouse, but before Spark checkpoints it."""
    original_execute = shop.warehouse.execute

    def execute_then_crash(*args):
        original_execute(*args)
        raise ConnectionError("made-up crash")

    with mock.patch.object(
        shop.warehouse, "execute", execute_then_crash
    ), pytest.raises(StreamingQueryException):
        start_stream(shop.warehouse).awaitTermination()


def test_ledger_batch_replay_is_idempotent(shop):
    sale = {"order_id": "A", "entry_type": "Order amount", "amount": "$10"}
    shop.add("ledger_entries", sale, {**sale, "order_id": "B"})
    crash_before_checkpoint(shop, stream_order_revenue)
    shop.add(
        "ledger_entries", {**sale, "entry_type": "Order amount refund", "amount": "-$4"}
    )
    stream_order_revenue(shop.warehouse).awaitTermination()
    assert shop.table("order_revenue") == [("A", 6, 2, 3, True), ("B", 10, 1, 2, False)]
    assert shop.warehouse.latest_commit().number == 2


def test_order_page_batch_replay_is_idempotent(shop):
    shop.land("orders_page", {"orders": [order("A")]})
    crash_before_checkpoint(shop, stream_order_import)
    shop.land("orders_page", {"orders": [order("B")]})
    stream_order_import(shop.warehouse).awaitTermination()
    assert shop.table("order_deliveries", "order_id", "deliveries") == [
        ("A", 1),
        ("B", 1),
    ]


def test_late_arriving_page_updates_order_without_duplicate_status_event(shop):
    for file_id, price in ((5, 50), (9, 90), (2, 20)):
        shop.add(
            "landed_files",
            make_landed_file(
                "orders_page",
                {"orders": [order("A", total_price=price)]},
                file_id=file_id,
            ),
        )
    shop.add("landed_files", make_landed_file("orders_page", "<html>", file_id=10))
    stream_order_import(
        shop.warehouse, Pace(files_per_batch=2, as_of=NOW)
    ).awaitTermination()
    assert shop.table(
        "order_deliveries", "source_file_id", "total_price", "deliveries"
    ) == [(2, 20, 3)]
    assert [
        '"total_price":20' in raw_json
        for raw_json in shop.table("shop_orders", "raw_order_data")
    ] == [True]
    assert shop.table("order_status_history", "order_id", "status") == [
        ("A", "accepted")
    ]
    assert shop.table("quarantine", "file_id") == [10]


def test_message_sync_updates_customers_and_conversations(shop):
    shop.add(
        "landed_files",
        make_landed_file(
            "threads_page",
            make_thread_page("t", make_feed_message("m1", body="edited")),
            file_id=5,
        ),
    )
    stream_message_sync(shop.warehouse).awaitTermination()
    assert shop.table("support_conversations", "status", "messages") == [("unread", 1)]

    earlier_page = make_thread_page(
        "t", make_feed_message("m1", body="original"), make_feed_message("m2", "staff")
    )
    shop.add("landed_files", make_landed_file("threads_page", earlier_page, file_id=4))
    stream_message_sync(shop.warehouse).awaitTermination()
    assert shop.table("support_messages", "message_id", "body") == [
        (1, "original"),
        (2, "Hello?"),
    ]
    assert shop.table("support_conversations", "status", "messages") == [("read", 2)]
    assert shop.table("support_customers", "customer_id") == ["buyer", "staff"]


def test_message_sync_is_independent_of_page_arrival_order(spark, tmp_path):
    renamed_sender = {"from": {"id": "buyer", "type": "CUSTOMER", "firstname": "Later"}}
    pages = [
        make_thread_page(
            "t",
            make_feed_message("m1", age_hours=9),
            make_feed_message("m2", age_hours=8),
        ),
        make_thread_page("mistaken", make_feed_message("m1", **renamed_sender)),
        make_thread_page("t", make_feed_message("m3", "staff", age_hours=7)),
    ]

    def sync_and_read_tables(arrival_order):
        shop = Shop(spark, tmp_path / "".join(map(str, arrival_order)))
        for page_index in arrival_order:
            shop.add(
                "landed_files",
                make_landed_file("threads_page", pages[page_index], file_id=page_index),
            )
        stream_message_sync(
            shop.warehouse, Pace(files_per_batch=1, as_of=NOW)
        ).awaitTermination()
        stored_messages = values(
            shop.warehouse.read("support_messages").drop("message_id")
        )
        return (
            stored_messages,
            shop.table("support_customers"),
            shop.table("support_conversations"),
        )

    with ThreadPoolExecutor() as pool:
        in_order, *out_of_order = pool.map(
            sync_and_read_tables, [(0, 1, 2), (2, 1, 0), (1, 0, 2)]
        )
    assert out_of_order == [in_order] * 2
    assert in_order[2] == [("t", "buyer", "A", "Help", hours_ago(7), "read", 3, NOW)]


def test_small_batch_scans_and_rewrites_only_affected_key_ranges(spark, shop):
    @repeatable_job
    def fill_queues(run):
        columns = {
            "status": lit("accepted"),
            "changed_at": lit(hours_ago(9)),
            "queue": lit(None),
        }
        seed_df = spark.range(0, 200_000, 1, 20).selectExpr(
            "concat(400000000 + id, '-A') AS order_id", "id AS history_id"
        )
        run.replace("order_queues", seed_df.withColumns(columns))

    shop.warehouse.rows_per_range = 20_000
    fill_queues(shop.warehouse, NOW)
    initial_commit = shop.warehouse.latest_commit()
    order_ids = ["400000001-A", "400199998-A", "400200005-A"]
    shop.add(
        "order_status_history",
        *(
            {"order_id": order_id, "status": "shipped", "changed_at": NOW}
            for order_id in order_ids
        ),
    )
    with session_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold", "100000"
    ), written_plans() as plans:
        stream_order_queues(shop.warehouse).awaitTermination()
    scans = re.findall(
        r"FileScan .*\((\d+) paths\).*/tables/order_queues/(.*)", "".join(plans)
    )
    assert {path_count for path_count, _ in scans} == {"2"}
    assert sorted(set(re.findall(r"Equal\(order_id,(.*?)\)", scans[0][1]))) == order_ids
    old_ranges, new_ranges = (
        set(commit.stored("order_queues").ranges)
        for commit in (initial_commit, shop.warehouse.latest_commit())
    )
    assert (
        len(old_ranges) == 20
        and len(old_ranges - new_ranges) == len(new_ranges - old_ranges) == 2
    )

    queues_df = shop.warehouse.read("order_queues")
    assert not re.search("Join|Window|Exchange|Union", get_executed_plan(queues_df))
    assert (
        values(queues_df.filter("status = 'shipped'"), "order_id") == order_ids
        and queues_df.count() == 200_001
    )


def test_deleting_empty_thread_rewrites_only_affected_key_ranges(shop):
    shop.warehouse.rows_per_range = 50
    shop.add(
        "support_messages",
        *(message(f"t{index:03d}", "customer", 9) for index in range(300)),
    )
    ranges_per_run = []
    for file_id, thread_id in ((5, "mistaken"), (4, "t299")):
        shop.add(
            "landed_files",
            make_landed_file(
                "threads_page",
                make_thread_page(thread_id, make_feed_message("m1")),
                file_id=file_id,
            ),
        )
        stream_message_sync(shop.warehouse).awaitTermination()
        ranges_per_run.append(
            set(shop.warehouse.latest_commit().stored("support_conversations").ranges)
        )
    assert shop.table("support_conversations", "thread_id") == [
        f"t{index:03d}" for index in range(300)
    ]
    assert (
        len(ranges_per_run[0]) > 10 and len(ranges_per_run[0] - ranges_per_run[1]) == 2
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.tuples(st.integers(-9, 30), st.integers(0, 3)), max_size=8),
        max_size=5,
    )
)
def test_pruned_message_state_gives_same_timeouts_as_full_history(batches):
    batches, state = [
        [(sent_at, message_id, message_id > 0) for sent_at, message_id in batch]
        for batch in batches
    ], []
    for batch in batches:
        state = select_relevant_messages(
            [*state, *select_relevant_messages(batch, 4)], 4
        )
    assert find_first_timeouts(state, 4) == find_first_timeouts(
        sorted({msg for batch in batches for msg in batch}), 4
    )


def get_first_template_states(shop):
    return [
        state
        for template, state in shop.table("reply_decisions", "template", "state")
        if template == 1
    ]


def test_auto_reply_is_due_on_timeout_and_retracted_by_late_arriving_reply(shop):
    shop.add("support_messages", message("t", "customer", 4))
    for run_time, expected_state in ((hours_ago(1), "waiting"), (NOW, "due")):
        stream_auto_replies(shop.warehouse, Pace(as_of=run_time)).awaitTermination()
        assert get_first_template_states(shop) == [expected_state]
    shop.add("support_messages", message("t", "technician", 3))
    shop.add("support_messages", message("t", "robot", 2))
    query = stream_auto_replies(shop.warehouse, Pace(files_per_batch=1, as_of=NOW))
    query.awaitTermination()
    assert get_first_template_states(shop) == ["not_needed"]
    assert len(query.recentProgress) == 2


def test_trigger_without_timeouts_does_not_read_or_write_reply_decisions(shop):
    shop.add("support_messages", message("t", "customer", 4))
    stream_auto_replies(shop.warehouse, Pace(as_of=hours_ago(2))).awaitTermination()
    initial_commit = shop.warehouse.latest_commit()
    with mock.patch.object(
        shop.warehouse, "read_stored", wraps=shop.warehouse.read_stored
    ) as read_spy:
        stream_auto_replies(shop.warehouse, Pace(as_of=hours_ago(1))).awaitTermination()
    assert shop.warehouse.latest_commit() == initial_commit
    assert {spy_call.args[0] for spy_call in read_spy.call_args_list} == {
        "support_messages"
    }


def test_running_stream_fires_timeout_without_new_messages(shop):
    sent_at = datetime.now(UTC) - timedelta(hours=4, seconds=-15)
    shop.add("support_messages", message("t", "customer", None) | {"sent_at": sent_at})
    stream_auto_replies(shop.warehouse, Pace(as_of=sent_at)).awaitTermination()
    assert get_first_template_states(shop) == ["waiting"]
    query = stream_auto_replies(shop.warehouse, Pace(every="1 second"))
    try:
        deadline = time.monotonic() + 120
        while get_first_template_states(shop) != ["due"]:
            assert not query.awaitTermination(1) and time.monotonic() < deadline
        assert datetime.now(UTC) >= sent_at + timedelta(hours=4)
    finally:
        query.stop()
