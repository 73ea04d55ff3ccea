"""Customer support jobs that sync messages and send replies."""

from datetime import timedelta
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, when

from stallkeeper.functions.documents import json_text
from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import semi_join, filter_new_keys
from stallkeeper.operators.core.sequences import with_serial_ids
from stallkeeper.operators.support import answers, intents, messages, replies
from stallkeeper.plans import journal
from stallkeeper.plans.inputs import read_new_json_files
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.plans.statuses import read_latest_event_candidates
from stallkeeper.session import materialize
from stallkeeper.settings import AutoReplyConfig
from stallkeeper.sources.files import write_json_documents
from stallkeeper.sources.warehouse import Run

INTENT_MODEL = "intent_model"


@job
def sync_messages(run: Run, pages_path: str | None = None) -> None:
    """Ingest new messages from the thread feed, with their senders and conversations. Returns the new messages."""
    feed_messages = read_thread_pages(
        run, read_new_json_files(run, "threads_page", pages_path)
    )
    append_customers(run, feed_messages)
    new_messages = run.save_result(
        messages.get_new_messages(
            run.read_if_present("support_messages"), feed_messages
        )
    )
    _append_messages(run, new_messages, messages.DELIVERY_ORDER)


@job
def merge_customer_directory(run: Run, pages_path: str | None = None) -> None:
    """Insert a customer for each new sender in the thread feed. Returns the new customers."""
    run.save_result(
        append_customers(
            run,
            messages.flatten_threads(
                read_new_json_files(run, "threads_page", pages_path)
            ),
        )
    )


@job
def send_auto_replies(
    run: Run, auto_replies: AutoReplyConfig = AutoReplyConfig()
) -> None:
    """Send the first or second canned reply to customers who have waited too long. Their threads stay unread."""
    due_replies = run.save_result(
        replies.find_auto_reply_candidates(
            run.read("support_messages"), run.as_of, auto_replies.delay
        )
    )
    _send_canned_replies(run, due_replies, auto_replies)


@job
def dispatch_reply_decisions(
    run: Run, auto_replies: AutoReplyConfig = AutoReplyConfig()
) -> None:
    """Send the canned replies that the auto-reply stream marked as due. Returns the outcome of every due decision.

    A reply is skipped if this job or `send_auto_replies` already sent it, or if a human reply has superseded it.
    """
    due_decisions = run.read("reply_decisions").filter(
        replies.reply_state(run.as_of) == replies.DUE
    )
    outcomes = run.save_result(
        replies.validate_reply_decisions(
            due_decisions, run.read("support_messages"), run.as_of, auto_replies.delay
        )
    )
    _send_canned_replies(
        run, outcomes.filter(col("outcome") == replies.SENT), auto_replies
    )


@job
def post_staff_replies(run: Run, replies_path: str | None = None) -> None:
    """Post staff replies to their conversations, mark those as read, and queue the replies for the marketplace."""
    batches = read_new_json_files(run, "reply_batch", replies_path)
    parsed_replies = run.save_result(
        replies.parse_staff_replies(batches, run.read("support_messages"), run.as_of)
    )

    is_posted = col("outcome") == "posted"
    content = json_text(struct("thread_id", "sender_id", "body"))
    quarantine_columns = {
        "kind": lit("reply_batch"),
        "reason": col("outcome"),
        "content": content,
    }
    journal.quarantine(
        run, parsed_replies.filter(~is_posted).withColumns(quarantine_columns)
    )
    posted_messages = replies.replies_to_messages(
        parsed_replies.filter(is_posted), messages.MANUAL
    )
    _queue_outbound(
        run, _append_messages(run, posted_messages, ["file_id", "record_no"])
    )


@job
def answer_status_questions(run: Run) -> None:
    """Queue an answer to each open order status question, once per question."""
    input_dfs = (
        run.read(table)
        for table in ("support_messages", "order_status_history", "shipments")
    )
    questions = run.save_result(answers.answer_order_status_questions(*input_dfs))
    answerable = questions.filter(col("reply").isNotNull()).withColumnRenamed(
        "reply", "body"
    )
    _queue_outbound(
        run, filter_new_keys(answerable, run.read("outbound_messages"), "message_id")
    )


@repeatable_job
def train_intent_triage(run: Run, test_days: int = 30) -> None:
    """Train and save the intent model, evaluate it on the last `test_days` days, and route every customer message."""
    customer_messages = intents.with_train_test_split(
        run.read("support_messages"), run.as_of - timedelta(days=test_days)
    )
    model = intents.train_intent_model(customer_messages.filter(col("role") == "train"))
    if model is not None:
        run.export(INTENT_MODEL, model.save)
    triaged = run.save_result(intents.triage(customer_messages, model).drop("body"))
    run.export(
        "intent_accuracy",
        partial(write_json_documents, intents.compute_accuracy_per_intent(triaged)),
    )


@repeatable_job
def triage_messages(run: Run) -> None:
    """Route the unlabelled customer messages with the saved intent model."""
    model = PipelineModel.load(run.saved_export(INTENT_MODEL))
    unlabelled = run.read("support_messages").filter(
        messages.is_from_customer() & col("intent").isNull()
    )
    run.save_result(
        intents.triage(unlabelled.select("message_id", "body"), model).drop("body")
    )


@job
def answer_open_questions(run: Run) -> None:
    """Answer and close open questions confidently classified as order status requests. Returns all open questions.

    Intents that staff did not label are predicted by the saved model, if there is one, and stored separately
    in `intent_predictions`.
    """
    existing_messages = run.read_if_present("support_messages")
    model = (
        PipelineModel.load(run.saved_export(INTENT_MODEL))
        if run.has_export(INTENT_MODEL)
        else None
    )
    open_questions = materialize(answers.get_open_questions(existing_messages))
    message_texts = semi_join(
        existing_messages.select("message_id", "subject", "body"),
        open_questions,
        "message_id",
    )
    triaged = materialize(
        intents.triage(open_questions.join(message_texts, "message_id"), model).drop(
            "body"
        )
    )
    run.upsert(
        "intent_predictions", triaged.filter(col("predicted_intent").isNotNull())
    )

    auto_answers = answers.build_automatic_answers(
        triaged, read_latest_event_candidates(run), run.read_if_present("shipments")
    )
    questions = run.save_result(
        auto_answers.withColumn("closed", col("reply").isNotNull())
    )
    reply_columns = {
        "body": col("reply"),
        "sender_id": lit(replies.ASSISTANT_ID),
        "sent_at": timestamp_literal(run.as_of),
    }
    closed_questions = questions.filter("closed").withColumns(reply_columns)
    _append_messages(
        run,
        replies.replies_to_messages(closed_questions, messages.MANUAL),
        ["thread_id"],
    )
    _queue_outbound(
        run,
        filter_new_keys(closed_questions, run.read("outbound_messages"), "message_id"),
    )


def read_thread_pages(run: Run, pages: DataFrame) -> DataFrame:
    """Flatten thread pages into messages and return all of them. Those that cannot be stored are also quarantined."""
    feed_messages = materialize(messages.flatten_threads(pages))
    quarantine_candidates = feed_messages.select(
        lit("threads_page").alias("kind"),
        "file_id",
        col("thread_no").alias("record_no"),
        col("external_message_id").alias("record_key"),
        messages.drop_reason().alias("reason"),
        json_text(struct("*")).alias("content"),
    )
    journal.quarantine(run, quarantine_candidates.filter(col("reason").isNotNull()))
    return feed_messages


def append_customers(run: Run, feed_messages: DataFrame) -> DataFrame:
    """Append new senders as customers and return them. The first run also backfills the senders of stored messages."""
    if run.has("support_customers"):
        existing_customers = run.read("support_customers")
    else:
        existing_customers = run.replace_and_read(
            "support_customers",
            messages.get_stored_customers(run.read_if_present("support_messages")),
        )
    new_customers = messages.get_new_customers(existing_customers, feed_messages)
    run.append("support_customers", new_customers)
    return new_customers


def update_conversations(
    run: Run,
    all_messages: DataFrame,
    affected_threads: DataFrame,
    deliveries: DataFrame | None,
) -> None:
    """Upsert the conversations of `affected_threads` from `all_messages`. The first run builds the whole table."""
    audit_columns = {"updated_at": timestamp_literal(run.as_of)}
    if not run.has("support_conversations"):
        run.replace(
            "support_conversations",
            messages.conversations(all_messages, deliveries).withColumns(audit_columns),
        )
        return
    # If a correction moved a thread's only message elsewhere, the thread has no conversation left, so its row is deleted.
    upserts = messages.build_conversation_upserts(
        all_messages, affected_threads, deliveries
    ).withColumns(audit_columns)
    run.upsert(
        "support_conversations",
        upserts,
        retracted=affected_threads.select("thread_id").distinct(),
    )


def _send_canned_replies(
    run: Run, due_replies: DataFrame, auto_replies: AutoReplyConfig
) -> None:
    body = when(col("template") == 1, auto_replies.first_text).otherwise(
        auto_replies.second_text
    )
    canned_replies = due_replies.withColumns(
        {"body": body, "sender_id": lit(replies.ROBOT_ID)}
    )
    _queue_outbound(
        run,
        _append_messages(
            run,
            replies.replies_to_messages(canned_replies, messages.AUTO_REPLY),
            ["thread_id"],
        ),
    )


def _append_messages(
    run: Run, new_messages: DataFrame, order_by: list[str]
) -> DataFrame:
    existing_messages = run.read_if_present("support_messages")
    messages_with_ids = materialize(
        with_serial_ids(new_messages, "message_id", order_by, existing_messages).select(
            existing_messages.columns
        )
    )
    run.append("support_messages", messages_with_ids)
    deliveries = (
        run.read("message_deliveries") if run.has("message_deliveries") else None
    )
    update_conversations(
        run,
        existing_messages.unionByName(messages_with_ids),
        messages_with_ids,
        deliveries,
    )
    return messages_with_ids


def _queue_outbound(run: Run, df: DataFrame) -> None:
    """Queue outbound messages. `message_id` identifies the stored reply or, for an order status answer, the question."""
    run.append("outbound_messages", journal.with_audit_columns(run, df))
