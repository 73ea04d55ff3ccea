"""Tests for message sync, replies and reply drafts. All conversations are synthetic."""

import random
import re
from unittest import mock

import pytest
from pyspark.sql.functions import col, concat, lit, translate, when

from stallkeeper.operators.support import similar
from stallkeeper.operators.support.inbox import build_conversation_transcripts
from stallkeeper.operators.support.similar import find_similar_questions
from stallkeeper.plans import support as jobs
from stallkeeper.queries import support
from stallkeeper.settings import AutoReplyConfig
from stallkeeper.sources.tables import SourceTables
from tests.shop import (
    LATER,
    NOW,
    make_feed_message,
    hours_ago,
    message,
    records,
    make_thread_page,
    values,
)


def test_sync_deduplicates_messages_and_preserves_customer_names(shop):
    shop.add(
        "support_messages",
        message("old", "customer", 9, external_message_id="m0", sender_id="known"),
    )
    question = make_feed_message("m1")
    shop.land(
        "threads_page",
        make_thread_page(
            "new", make_feed_message("m0"), question, make_feed_message("m2", None)
        ),
        "<html>",
    )
    jobs.sync_messages(shop.warehouse, NOW)
    assert shop.table("support_conversations", "thread_id", "status") == [
        ("new", "unread"),
        ("old", "unread"),
    ]

    renamed_sender_message = {
        **make_feed_message("m3", age_hours=1),
        "from": {"id": "buyer", "firstname": "Renamed"},
    }
    shop.land(
        "threads_page",
        make_thread_page(
            "new",
            question,
            renamed_sender_message,
            make_feed_message("m4", "staff", age_hours=3),
        ),
    )
    assert values(jobs.sync_messages(shop.warehouse, LATER), "external_message_id") == [
        "m3",
        "m4",
    ]
    assert shop.table("support_messages", "message_id", "external_message_id") == [
        (1, "m0"),
        (2, "m1"),
        (3, "m3"),
        (4, "m4"),
    ]
    assert shop.table("support_customers", "customer_id", "firstname") == [
        ("buyer", "Ana"),
        ("known", None),
        ("staff", "Ana"),
    ]
    assert shop.table(
        "support_conversations",
        "thread_id",
        "status",
        "last_message_at",
        "messages",
        "updated_at",
    ) == [
        ("new", "read", hours_ago(3), 3, LATER),
        ("old", "unread", hours_ago(9), 1, NOW),
    ]
    assert shop.table("quarantine", "reason") == ["corrupt", "no_sender_id"]


def test_auto_reply_eligibility_and_template_selection(shop):
    threads = {
        "first": [("customer", 5)],
        "exactly_four_hours": [("customer", 4)],
        "second": [("customer", 9), ("robot", 8), ("customer", 5)],
        "too_recent": [("customer", 9), ("customer", 1)],
        "answered": [("customer", 9), ("technician", 8)],
        "asked_once": [("customer", 9), ("robot", 5)],
        "had_both": [
            ("customer", 9),
            ("robot", 8),
            ("customer", 7),
            ("robot", 6),
            ("customer", 5),
        ],
        "timeless": [("customer", None)],
    }
    shop.add(
        "support_messages",
        *(
            message(thread_id, *turn)
            for thread_id, turns in threads.items()
            for turn in turns
        ),
    )
    sent_df = jobs.send_auto_replies(shop.warehouse, NOW)
    assert values(sent_df, "thread_id", "template") == [
        ("exactly_four_hours", 1),
        ("first", 1),
        ("second", 2),
    ]


def test_thread_gets_one_auto_reply_per_run_and_stays_unread(shop):
    shop.add(
        "support_messages", message("t", "customer", 9), message("t", "customer", 8)
    )
    config = AutoReplyConfig(first_text="One", second_text="Two")
    for run_time in (NOW, NOW, LATER):
        jobs.send_auto_replies(shop.warehouse, run_time, auto_replies=config)
    assert shop.table("outbound_messages", "thread_id", "body", "recorded_at") == [
        ("t", "One", NOW),
        ("t", "Two", LATER),
    ]
    stored_rows = shop.table(
        "support_messages", "message_id", "sender_type", "sender_id", "message_type"
    )
    assert stored_rows[2:] == [
        (message_id, "technician", "auto_reply_bot", "auto_reply")
        for message_id in (3, 4)
    ]
    assert shop.table("support_conversations", "status", "last_message_at") == [
        ("unread", LATER)
    ]


def test_staff_replies_are_posted_once_and_mark_thread_as_read(shop):
    shop.add("support_messages", message("t", "customer", 9, order_id="A"))
    shop.land(
        "reply_batch",
        [
            {"thread_id": "t", "body": "Done."},
            {"thread_id": "t"},
            {"thread_id": "gone", "body": ""},
        ],
    )
    for run_time in (NOW, LATER):
        jobs.post_staff_replies(shop.warehouse, run_time)
    assert shop.table("outbound_messages", "thread_id", "body") == [("t", "Done.")]
    assert shop.table(
        "support_messages", "message_id", "order_id", "sender_id", "message_type"
    )[1:] == [(2, "A", "tech_01", "manual")]
    assert shop.table("support_conversations", "status", "last_message_at") == [
        ("read", NOW)
    ]
    assert shop.table("quarantine", "record_no", "reason") == [
        (2, "no_body"),
        (3, "unknown_thread"),
    ]


def test_status_question_is_answered_once(shop):
    shop.add_orders("shipped", "A")
    shop.add("shipments", {"order_id": "A", "tracking_pin": "0012"})
    shop.add(
        "support_messages",
        *(
            message(
                order_id,
                "customer",
                1,
                order_id=order_id,
                intent="order_status_inquiry",
            )
            for order_id in "AB"
        ),
    )
    for run_time in (NOW, LATER):
        jobs.answer_status_questions(shop.warehouse, run_time)
    assert shop.table("outbound_messages", "thread_id", "body") == [
        ("A", "You can follow order A with tracking number 0012.")
    ]


def test_builds_transcripts_for_selected_threads(spark, shop):
    shop.add(
        "support_messages",
        message("t", "customer", None),
        message("t", "customer", 1),
        message("other", "customer", 2),
    )
    transcripts_df = build_conversation_transcripts(
        shop.warehouse.read("support_messages"), spark.sql("SELECT 't' AS thread_id")
    )
    assert values(transcripts_df, "position", "message_id") == [(1, 2), (2, 1)]


def assert_matches_near_brute_force(messages_df, tolerance):
    """Assert that each match scores within ``tolerance`` of the best brute-force Jaccard similarity."""
    threads = {}
    for row in records(
        messages_df.filter("message_type <> 'auto_reply'").orderBy("message_id")
    ):
        threads.setdefault(row["thread_id"], []).append(
            {**row, "words": set(re.findall(r"[^\W\d_]+", row["body"].lower()))}
        )
    open_questions = {
        turns[-1]["message_id"]: turns[-1]
        for turns in threads.values()
        if turns[-1]["sender_type"] == "customer"
    }
    answered_questions = {
        (turn["message_id"], next_turn["message_id"]): turn
        for turns in threads.values()
        for turn, next_turn in zip(turns, turns[1:])
        if (turn["sender_type"], next_turn["sender_type"]) == ("customer", "technician")
    }

    matches = values(find_similar_questions(messages_df, tolerance=tolerance))
    assert [row[0] for row in matches] == sorted(open_questions)
    assert any(row[1] for row in matches)
    for message_id, match_id, similarity, answer_id in matches:
        question = open_questions[message_id]
        scores = {
            pair: len(question["words"] & turn["words"])
            / max(len(question["words"] | turn["words"]), 1)
            for pair, turn in answered_questions.items()
            if turn["thread_id"] != question["thread_id"]
        }
        if max(scores.values()) < 0.5:
            assert (match_id, similarity, answer_id) == (None, None, None)
        else:
            assert (
                similarity
                == scores[match_id, answer_id]
                >= max(0.5, max(scores.values()) - tolerance)
            )


def test_matches_are_within_tolerance_on_sample_data(spark, data_dir):
    assert_matches_near_brute_force(
        SourceTables(spark, data_dir / "sf0.01").read("support_messages"), tolerance=0.1
    )


@pytest.mark.usefixtures("large_data_plans")
def test_zero_tolerance_returns_best_match_excluding_same_thread(shop):
    rng = random.Random(0)
    vocabulary = "where is my order the box late ÉCRAN noir 顧客".split()
    rows = []
    for index in range(300):
        body = " 1,".join(rng.sample(vocabulary, rng.randrange(7)))
        rows.append(
            message(
                f"t{index % 90}",
                rng.choice(["customer", "customer", "technician", "robot"]),
                1,
                body,
            )
        )
    for thread_id, answered_body in (
        ("own", "rare words here"),
        ("twin", None),
        ("second_best", "rare words there too here"),
    ):
        rows += (
            [
                message(thread_id, "customer", 1, answered_body),
                message(thread_id, "technician", 1),
            ]
            if answered_body
            else []
        )
        rows.append(message(thread_id, "customer", 1, "Rare words, here!"))
    shop.add("support_messages", *rows)
    assert_matches_near_brute_force(
        shop.warehouse.read("support_messages"), tolerance=0
    )


def test_many_near_duplicates_avoid_all_pairs_comparison(spark):
    message_id = col("id")
    turn_index = col("id") % 3
    unique_token = translate(message_id.cast("string"), "0123456789", "qrstuvwxyz")
    messages_df = spark.range(150_000).select(
        message_id.alias("message_id"),
        (message_id - turn_index).cast("string").alias("thread_id"),
        when(turn_index == 1, "technician").otherwise("customer").alias("sender_type"),
        lit("manual").alias("message_type"),
        concat(lit("Where is my parcel? "), unique_token).alias("body"),
    )
    assert values(
        find_similar_questions(messages_df).groupBy("similarity").count()
    ) == [(4 / 6, 50_000)]


def test_candidate_pairs_scale_near_linearly_with_small_vocabulary(spark):
    rng = random.Random(1)
    vocabulary = [prefix + suffix for prefix in "abcdefgh" for suffix in "stuvw"]

    def count_candidate_pairs(num_threads):
        turns = [
            (thread_id, sender)
            for thread_id in range(num_threads)
            for sender in ("customer", "technician", "customer")
        ]
        rows = [
            (
                message_id,
                str(thread_id),
                sender,
                "manual",
                " ".join(rng.sample(vocabulary, 12)),
            )
            for message_id, (thread_id, sender) in enumerate(turns)
        ]
        schema = "message_id long, thread_id string, sender_type string, message_type string, body string"
        with mock.patch.object(
            similar, "_scored", wraps=similar._scored
        ) as scoring_spy:
            find_similar_questions(spark.createDataFrame(rows, schema))
        return sum(call.args[0].count() for call in scoring_spy.call_args_list)

    assert count_candidate_pairs(4000) < 8**1.4 * count_candidate_pairs(500)


def test_draft_reuses_past_answer_with_pii_redacted(spark, shop):
    shop.add_orders("shipped", "A")
    shop.add("shipments", {"order_id": "A", "tracking_pin": "0012"})
    past_answer = (
        "Hello Bea,<br />We traced 500000123-A as K0000099 within 2 days. "
        "We wrote to bea@post.example and (555) 555-0199."
    )
    shop.add(
        "support_messages",
        message("past", "customer", 9, "Where is my parcel?"),
        message("past", "technician", 8, past_answer),
        message(
            "open",
            "customer",
            1,
            "Where is my parcel now?",
            order_id="A",
            firstname="Ana",
        ),
        message("unlike", "customer", 1, ""),
    )
    assert values(
        support.reply_draft_generation(spark, shop.warehouse),
        "thread_id",
        "basis",
        "draft",
    ) == [
        (
            "open",
            "facts_and_past_answer",
            "Hello Ana,\nWe traced [...] as [...] within 2 days. We wrote to [...] and [...].\n"
            "You can follow order A with tracking number 0012.",
        ),
        (
            "unlike",
            "none",
            "Hello,\nThank you for your message. We are looking into it.",
        ),
    ]
