"""Customer support queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.operators.shipping.export import get_order_ids_awaiting_shipment
from stallkeeper.operators.support import answers, inbox, messages, replies, similar
from stallkeeper.plans import support as jobs
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    run_stream_to_completion,
    read_tables,
    create_temp_warehouse,
)
from stallkeeper.settings import AutoReplyConfig
from stallkeeper.streaming import support as streams


def message_sync(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Sync the thread feed, and return every conversation with its count of new messages."""
    warehouse = create_temp_warehouse(spark, data)
    new_message_counts = (
        jobs.sync_messages(warehouse, as_of)
        .groupBy("thread_id")
        .agg(count("*").alias("new_messages"))
    )
    threads = warehouse.read("support_conversations").drop("updated_at")
    return threads.join(new_message_counts, "thread_id", "left").withColumn(
        "new_messages", coalesce_zero("new_messages")
    )


def thread_feed_messages(spark: SparkSession, data: DataSource) -> DataFrame:
    """Flatten the thread feed to one row per delivered message."""
    return messages.filter_messages_with_sender(
        messages.flatten_threads(*read_tables(spark, data, "landed_files"))
    )


def customer_directory_merge(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Insert new senders from the feed into the customer directory, and return the merged directory."""
    warehouse = create_temp_warehouse(spark, data)
    new_customers = jobs.merge_customer_directory(warehouse, as_of).select(
        "customer_id", lit(True).alias("is_new")
    )
    directory = warehouse.read("support_customers").drop("delivery")
    return directory.join(new_customers, "customer_id", "left").withColumn(
        "is_new", is_true("is_new")
    )


def auto_reply_run(
    spark: SparkSession,
    data: DataSource,
    as_of: datetime = DEFAULT_AS_OF,
    auto_replies: AutoReplyConfig = AutoReplyConfig(),
) -> DataFrame:
    """Send auto-replies to waiting customers, and return the replies that were sent."""
    sent_replies = jobs.send_auto_replies(
        create_temp_warehouse(spark, data), as_of, auto_replies=auto_replies
    )
    return sent_replies.drop("order_id", "subject")


def reply_decision_dispatch(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the messages, send the auto-replies that are due, and return the outcome per decision."""
    warehouse = run_stream_to_completion(
        streams.stream_auto_replies, spark, data, as_of
    )
    return jobs.dispatch_reply_decisions(warehouse, as_of).drop("order_id", "subject")


def manual_reply_posting(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Post staff replies, and return the outcome per reply."""
    return jobs.post_staff_replies(create_temp_warehouse(spark, data), as_of).drop(
        "order_id", "subject"
    )


def order_status_answers(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Answer open order status questions, or escalate them to staff."""
    return jobs.answer_status_questions(create_temp_warehouse(spark, data), as_of)


def conversation_inbox(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return every conversation with a snippet of its latest message, most recently active first."""
    return inbox.build_conversation_inbox(*read_tables(spark, data, "support_messages"))


def latest_message(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return the latest message of each conversation, with its full body."""
    latest_messages = inbox.get_latest_message_per_thread(
        *read_tables(spark, data, "support_messages")
    )
    return latest_messages.select(
        "thread_id", "message_id", "sender_type", "sent_at", "body"
    )


def order_conversations(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return conversations about orders awaiting shipment, for staff to review before packing."""
    messages_df, export_df = read_tables(
        spark, data, "support_messages", "order_export"
    )
    return inbox.get_conversations_for_orders(
        messages_df, get_order_ids_awaiting_shipment(export_df)
    )


def conversation_transcripts(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each conversation's messages in reading order."""
    return inbox.build_conversation_transcripts(
        *read_tables(spark, data, "support_messages")
    )


def support_response_times(
    spark: SparkSession,
    data: DataSource,
    as_of: datetime = DEFAULT_AS_OF,
    auto_replies: AutoReplyConfig = AutoReplyConfig(),
) -> DataFrame:
    """Compute staff response times and compare them with the auto-reply delay."""
    return inbox.compute_response_times(
        *read_tables(spark, data, "support_messages"), as_of, auto_replies.delay
    )


def message_intent_triage(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Train an intent classifier on the labelled messages, and route every customer message."""
    return jobs.train_intent_triage(create_temp_warehouse(spark, data), as_of).drop(
        "intent"
    )


def similar_question_retrieval(spark: SparkSession, data: DataSource) -> DataFrame:
    """Match each open question to a similar question that staff have answered."""
    return similar.find_similar_questions(*read_tables(spark, data, "support_messages"))


def reply_draft_generation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Draft a reply to each open question from its order details and a previous answer."""
    messages_df, *order_tables = read_tables(
        spark,
        data,
        "support_messages",
        "shop_orders",
        "order_status_history",
        "shipments",
    )
    return answers.build_reply_drafts(
        messages_df, similar.find_similar_questions(messages_df), *order_tables
    )


def stream_message_sync(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the thread feed, and return the stored messages with the `file_id` of their source page."""
    warehouse = run_stream_to_completion(
        streams.stream_message_sync, spark, data, as_of
    )
    deliveries = warehouse.read("message_deliveries").select("message_id", "file_id")
    return (
        warehouse.read("support_messages")
        .join(deliveries, "message_id")
        .select(
            "external_message_id",
            "thread_id",
            "order_id",
            "sender_id",
            "sender_type",
            "sent_at",
            "body",
            "file_id",
        )
    )


def stream_auto_replies(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Stream the messages, and return the auto-replies that are due."""
    decisions = run_stream_to_completion(
        streams.stream_auto_replies, spark, data, as_of
    ).read("reply_decisions")
    return decisions.filter(col("state") == replies.DUE).drop("state")
