"""Service desk views: the inbox, transcripts and response times."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    max_by,
    min_by,
    struct,
    substring,
    when,
)

from stallkeeper.functions.text import full_name
from stallkeeper.functions.times import (
    format_iso,
    timestamp_literal,
    nulls_last_sort_key,
    seconds_between,
)
from stallkeeper.operators.core.joins import semi_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import NextNonNull, RowNumber, scan
from stallkeeper.operators.support.messages import (
    CUSTOMER,
    TECHNICIAN,
    is_from_customer,
    is_from_person,
)
from stallkeeper.session import materialize

SNIPPET_LENGTH = 100


def get_latest_message_per_thread(messages: DataFrame) -> DataFrame:
    """The newest message of each thread. A message without a time counts as newest."""
    return first_per_key(
        messages, "thread_id", *(column.desc() for column in _chronological_order())
    )


def build_conversation_inbox(messages: DataFrame) -> DataFrame:
    """Return every conversation with a snippet of its latest message, ranked by most recent activity."""
    snippet = max_by(
        substring("body", 1, SNIPPET_LENGTH), struct(*_chronological_order())
    )
    threads = messages.groupBy("thread_id").agg(
        *_thread_header_columns(), snippet.alias("snippet")
    )
    return scan(materialize(threads), [], _most_recent_first(), position=RowNumber())


def get_conversations_for_orders(
    messages: DataFrame, order_ids: DataFrame
) -> DataFrame:
    """Return the conversations for `order_ids`, ranked within each order by most recent activity."""
    threads = semi_join(
        messages.groupBy("thread_id").agg(*_thread_header_columns()),
        order_ids,
        "order_id",
    )
    ranked = scan(
        materialize(threads), ["order_id"], _most_recent_first(), position=RowNumber()
    )
    return ranked.select(
        "thread_id",
        "order_id",
        "customer_name",
        "subject",
        "last_message_at",
        "position",
    )


def build_conversation_transcripts(
    messages: DataFrame, thread_ids: DataFrame | None = None
) -> DataFrame:
    """Return the messages of all threads, or only of `thread_ids`, numbered chronologically within each thread."""
    selected = (
        messages if thread_ids is None else semi_join(messages, thread_ids, "thread_id")
    )
    return scan(
        selected, ["thread_id"], _chronological_order(), position=RowNumber()
    ).select(
        "message_id",
        "thread_id",
        "position",
        "sender_type",
        "sender_id",
        "body",
        format_iso("sent_at").alias("sent_at_iso"),
    )


def compute_response_times(
    messages: DataFrame, as_of: datetime, sla: timedelta
) -> DataFrame:
    """Return one row per run of consecutive customer messages, timed until a technician's reply or else `as_of`."""
    human_messages = messages.filter(
        col("sent_at").isNotNull()
        & col("sender_type").isin(CUSTOMER, TECHNICIAN)
        & is_from_person()
    )
    turns = human_messages.withColumn(
        "staff_turn",
        when(~is_from_customer(), struct("message_id", "sent_at", "sender_id")),
    )
    wait_periods = (
        scan(
            turns,
            ["thread_id"],
            ["sent_at", "message_id"],
            answer=NextNonNull("staff_turn"),
        )
        .filter(is_from_customer())
        .groupBy("thread_id", "answer")
        .agg(
            F.min(struct("sent_at", "message_id")).alias("first"),
            count("*").alias("customer_messages"),
        )
    )
    wait_seconds = greatest(
        seconds_between(
            "first.sent_at", coalesce("answer.sent_at", timestamp_literal(as_of))
        ),
        lit(0),
    )
    return wait_periods.select(
        col("first.message_id").alias("first_message_id"),
        "thread_id",
        col("first.sent_at").alias("asked_at"),
        "customer_messages",
        col("answer.sent_at").alias("answered_at"),
        col("answer.sender_id").alias("answered_by"),
        wait_seconds.alias("wait_seconds"),
        (wait_seconds >= sla.total_seconds()).alias("overdue"),
    )


def _chronological_order() -> list[Column]:
    return [nulls_last_sort_key("sent_at"), col("message_id")]


def _most_recent_first() -> list[Column]:
    return [-nulls_last_sort_key("last_message_at"), col("thread_id")]


def _thread_header_columns() -> list[Column]:
    return [
        min_by(full_name("firstname", "lastname"), "message_id").alias("customer_name"),
        min_by("order_id", "message_id").alias("order_id"),
        min_by("subject", "message_id").alias("subject"),
        max_by("sent_at", "message_id").alias("last_message_at"),
    ]
