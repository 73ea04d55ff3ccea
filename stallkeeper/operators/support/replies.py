"""Schedule auto-replies and post the replies that staff wrote."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from stallkeeper.functions.columns import is_true
from stallkeeper.functions.documents import texts
from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import top_n_per_key
from stallkeeper.operators.core.sequences import RunningSum, scan
from stallkeeper.operators.support.messages import (
    TECHNICIAN,
    is_from_customer,
    is_from_person,
    last_person_message_value,
)
from stallkeeper.session import materialize
from stallkeeper.sources import landed

# Sender ids for auto-replies, order status replies, and staff replies that have no sender.
ROBOT_ID = "auto_reply_bot"
ASSISTANT_ID = "status_assistant"
DEFAULT_STAFF_ID = "tech_01"

# The states of a scheduled reply.
DUE = "due"
WAITING = "waiting"
NOT_NEEDED = "not_needed"
# The outcome of a due reply that passes all checks.
SENT = "sent"


def find_auto_reply_candidates(
    messages: DataFrame, as_of: datetime, delay: timedelta
) -> DataFrame:
    """Return the unread threads whose customer has waited at least `delay`, with the `template` to send.

    A thread gets template 1 first. It gets template 2 in a later run if the customer wrote at
    least twice, and nothing after that.
    """
    threads = _aggregate_thread_reply_stats(messages)
    sent_count = col("auto_replies")
    template = when(sent_count == 0, 1).when(
        (sent_count == 1) & (col("customer_messages") >= 2), 2
    )
    waiting = threads.filter(
        col("is_unread") & (col("last_customer_at") <= timestamp_literal(as_of - delay))
    )
    due = waiting.withColumns(
        {"template": template, "sent_at": timestamp_literal(as_of)}
    ).filter(col("template").isNotNull())
    return due.select(
        "thread_id",
        "template",
        "customer_messages",
        "last_customer_at",
        "sent_at",
        "order_id",
        "subject",
    )


def validate_reply_decisions(
    decisions: DataFrame, messages: DataFrame, as_of: datetime, delay: timedelta
) -> DataFrame:
    """Check each due decision against its thread's current state, adding `outcome` and, if it is sent, `sent_at`.

    Template 2 is deferred until template 1 is sent, and both are deferred while the customer's last message is
    newer than `delay`. A thread therefore gets at most one reply per run, and no template twice.
    """
    sent_count = col("auto_replies")
    template = col("template")
    outcome = (
        when(sent_count >= template, "already_sent")
        .when(~col("is_unread"), "answered")
        .when(
            (template > sent_count + 1)
            | (col("last_customer_at") > timestamp_literal(as_of - delay)),
            "deferred",
        )
        .otherwise(SENT)
    )
    validated = decisions.join(
        _aggregate_thread_reply_stats(messages), "thread_id"
    ).withColumn("outcome", outcome)
    sent_at = when(col("outcome") == SENT, timestamp_literal(as_of)).alias("sent_at")
    return validated.select(
        "thread_id", "template", "due_at", "outcome", sent_at, "order_id", "subject"
    )


def parse_staff_replies(
    files: DataFrame, messages: DataFrame, as_of: datetime
) -> DataFrame:
    """Return every reply batch record with its `outcome` and, if it is posted, its position in the thread."""
    batches = landed.unnest_feed_pages(
        files, "reply_batch", texts("thread_id", "sender_id", "body")
    )
    records = batches.select("file_id", "record_no", "record.*").fillna(
        DEFAULT_STAFF_ID, ["sender_id"]
    )
    threads = messages.groupBy("thread_id").agg(
        count("*").alias("stored"), *_thread_fields()
    )
    outcome = (
        when(col("body").isNull(), "no_body")
        .when(col("stored").isNull(), "unknown_thread")
        .otherwise("posted")
    )
    validated = materialize(
        lookup_join(records, threads, "thread_id", "left").withColumn(
            "outcome", outcome
        )
    )

    is_posted = col("outcome") == "posted"
    flagged = validated.withColumn("posted", is_posted.cast("int"))
    return scan(
        flagged, ["thread_id"], ["file_id", "record_no"], rank=RunningSum("posted")
    ).select(
        *records.columns,
        "outcome",
        when(is_posted, timestamp_literal(as_of)).alias("sent_at"),
        when(is_posted, col("stored") + col("rank")).alias("message_no"),
        "order_id",
        "subject",
    )


def replies_to_messages(replies: DataFrame, message_type: str) -> DataFrame:
    """Add the remaining columns of the message schema to the replies, except the message id."""
    null_columns = dict.fromkeys(
        ("external_message_id", "firstname", "lastname", "email", "intent"),
        lit(None).cast("string"),
    )
    return replies.withColumns(
        {
            "sender_type": lit(TECHNICIAN),
            "message_type": lit(message_type),
            **null_columns,
        }
    )


def select_timer_messages(messages: DataFrame, delay_micros: int) -> DataFrame:
    """Return the messages that the auto-reply timers need, with `sent` in epoch microseconds.

    In a tumbling window as long as the delay, only the last message can time out, and only the first can answer
    an earlier one. The customer's first two messages determine which template a timeout triggers. A thread's
    size is therefore bounded by time rather than by traffic, and reducing batch by batch is lossless.
    """
    timestamped = messages.filter(is_from_person() & col("sent_at").isNotNull()).select(
        "thread_id",
        unix_micros("sent_at").alias("sent"),
        "message_id",
        is_true(is_from_customer()).alias("is_customer"),
    )
    message = struct("sent", "message_id", "is_customer")
    window_start = col("sent") - pmod("sent", lit(delay_micros))
    boundary_messages = timestamped.groupBy("thread_id", window_start).agg(
        array(F.min(message), F.max(message)).alias("ends")
    )
    first_customer_messages = top_n_per_key(
        timestamped.filter("is_customer"),
        "thread_id",
        ["sent", "message_id"],
        2,
        "number",
    )
    return (
        boundary_messages.select("thread_id", inline("ends"))
        .unionByName(first_customer_messages.drop("number"))
        .distinct()
    )


def reply_state(as_of: datetime) -> Column:
    return (
        when(col("due_at") <= timestamp_literal(as_of), DUE)
        .when(col("due_at").isNotNull(), WAITING)
        .otherwise(NOT_NEEDED)
    )


def _aggregate_thread_reply_stats(messages: DataFrame) -> DataFrame:
    return messages.groupBy("thread_id").agg(
        last_person_message_value(is_from_customer()).alias("is_unread"),
        count_if(~is_from_person()).alias("auto_replies"),
        count_if(is_from_customer()).alias("customer_messages"),
        F.max(when(is_from_customer(), col("sent_at"))).alias("last_customer_at"),
        *_thread_fields(),
    )


def _thread_fields() -> list[Column]:
    return [
        min_by(column, "message_id").alias(column) for column in ("order_id", "subject")
    ]
