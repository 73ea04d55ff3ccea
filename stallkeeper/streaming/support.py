"""Streaming jobs for customer support messages and auto-replies."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros
from pyspark.sql.streaming import StreamingQuery

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import semi_join
from stallkeeper.operators.core.sequences import with_serial_ids
from stallkeeper.operators.support import messages, replies
from stallkeeper.plans import journal, support
from stallkeeper.session import materialize
from stallkeeper.settings import AutoReplyConfig
from stallkeeper.sources import landed
from stallkeeper.sources.warehouse import Run, Warehouse
from stallkeeper.streaming.reply_timers import (
    DECISION_SCHEMA,
    INPUT_SCHEMA,
    ReplyTimerProcessor,
)
from stallkeeper.streaming.runner import (
    StateInput,
    Pace,
    start_table_stream,
    start_stateful_stream,
    with_clock_watermark,
)


def stream_message_sync(warehouse: Warehouse, pace: Pace = Pace()) -> StreamingQuery:
    """Ingest and deduplicate messages as thread pages land, and update customers and conversations.

    `message_deliveries` records the source page of each message. If an earlier page arrives out of
    order, its versions of the message and the sender replace the stored ones under the same IDs.
    Apart from those IDs, the resulting tables do not depend on the order in which pages arrive.
    """

    def filter_thread_pages(files: DataFrame) -> DataFrame:
        return landed.filter_by_kind(files, "threads_page")

    def write_batch(run: Run, pages: DataFrame) -> None:
        journal.quarantine_json(run, pages, "threads_page")
        incoming_df = support.read_thread_pages(run, pages)
        support.append_customers(run, incoming_df)
        customer_corrections = materialize(
            messages.find_customer_corrections(
                run.read("support_customers"), incoming_df
            )
        )
        if not customer_corrections.isEmpty():
            run.upsert("support_customers", customer_corrections)

        messages_df, deliveries_df = run.read_if_present("support_messages"), run.read(
            "message_deliveries"
        )
        new_df = materialize(messages.get_new_messages(messages_df, incoming_df))
        inserts_df = materialize(
            with_serial_ids(new_df, "message_id", messages.DELIVERY_ORDER, messages_df)
        )
        updates_df = materialize(
            messages.find_earlier_deliveries(deliveries_df, incoming_df)
        )
        changes_df = inserts_df.unionByName(updates_df)
        run.append("support_messages", inserts_df)
        run.upsert("message_deliveries", changes_df)

        affected_threads = changes_df.select("thread_id")
        if not updates_df.isEmpty():
            run.upsert("support_messages", updates_df)
            affected_threads = materialize(
                affected_threads.union(
                    semi_join(messages_df, updates_df, "message_id").select("thread_id")
                )
            )
            messages_df, deliveries_df = (
                df.join(updates_df, "message_id", "left_anti")
                for df in (messages_df, deliveries_df)
            )
        messages_df, deliveries_df = (
            df.unionByName(changes_df.select(df.columns))
            for df in (messages_df, deliveries_df)
        )
        support.update_conversations(run, messages_df, affected_threads, deliveries_df)

    return start_table_stream(
        warehouse,
        "stream_message_sync",
        "landed_files",
        filter_thread_pages,
        write_batch,
        pace,
    )


def stream_auto_replies(
    warehouse: Warehouse,
    pace: Pace = Pace(),
    auto_replies: AutoReplyConfig = AutoReplyConfig(),
) -> StreamingQuery:
    """Upsert the auto-reply due time for each thread and template into `reply_decisions`.

    A late message may reschedule or retract a decision. A per-thread timer marks replies as due even when no
    new message arrives.
    """
    delay_micros = auto_replies.delay // timedelta(microseconds=1)

    def prepare_messages(run: Run, batch_df: DataFrame) -> DataFrame:
        return replies.select_timer_messages(batch_df, delay_micros).withColumn(
            "clock", unix_micros(timestamp_literal(run.as_of))
        )

    def compute_decisions(stream_df: DataFrame) -> DataFrame:
        by_thread = with_clock_watermark(stream_df, pace).groupBy("thread_id")
        decisions = by_thread.transformWithState(
            ReplyTimerProcessor(delay_micros), DECISION_SCHEMA, "append", "eventTime"
        )
        return decisions.withColumn("due_at", timestamp_micros("due"))

    state_input = StateInput("support_messages", INPUT_SCHEMA, prepare_messages)
    return start_stateful_stream(
        warehouse,
        "stream_auto_replies",
        state_input,
        compute_decisions,
        "reply_decisions",
        pace,
    )
