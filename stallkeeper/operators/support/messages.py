"""Transform the marketplace's thread feed into messages, customers and conversations."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    lower,
    max_by,
    min_by,
    struct,
    when,
)

from stallkeeper.functions.columns import explode_with_position
from stallkeeper.functions.documents import texts
from stallkeeper.functions.text import is_non_empty
from stallkeeper.functions.times import parse_iso
from stallkeeper.operators.core.joins import (
    semi_join,
    prefilter_by_keys,
    filter_new_keys,
)
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.session import materialize
from stallkeeper.sources import landed

CUSTOMER, TECHNICIAN = "customer", "technician"
MANUAL, AUTO_REPLY = "manual", "auto_reply"

# Sort key for the order in which the feed delivered messages.
DELIVERY_ORDER = ["file_id", "thread_no", "message_no"]

_PERSON_FIELDS = ("firstname", "lastname", "email")
_THREAD_SCHEMA = {
    "id": str,
    "topic": texts("value"),
    "entities": [texts("id")],
    "messages": [
        {
            **texts("id", "body", "date_created"),
            "from": texts("id", "type", *_PERSON_FIELDS),
        }
    ],
}


def is_from_customer() -> Column:
    return col("sender_type") == CUSTOMER


def is_from_person() -> Column:
    return col("message_type") != AUTO_REPLY


def last_person_message_value(value: Column) -> Column:
    """Return an aggregate that takes `value` from the thread's last processed message, ignoring auto-replies."""
    return max_by(value, when(is_from_person(), col("message_id")))


def flatten_threads(files: DataFrame) -> DataFrame:
    """Flatten the landed thread pages to one row per message. Duplicate deliveries are kept."""
    threads = landed.unnest_feed_pages(files, "threads_page", _THREAD_SCHEMA).select(
        "file_id",
        col("record_no").alias("thread_no"),
        col("record.id").alias("thread_id"),
        get("record.entities", 0)["id"].alias("order_id"),
        col("record.topic.value").alias("subject"),
        "record.messages",
    )
    return explode_with_position(threads, "messages", "message_no", "message").select(
        *DELIVERY_ORDER,
        "thread_id",
        "order_id",
        "subject",
        col("message.id").alias("external_message_id"),
        col("message.from.id").alias("sender_id"),
        coalesce(lower("message.from.type"), lit(CUSTOMER)).alias("sender_type"),
        parse_iso("message.date_created").alias("sent_at"),
        "message.body",
        *(f"message.from.{field}" for field in _PERSON_FIELDS),
    )


def filter_messages_with_sender(feed_messages: DataFrame) -> DataFrame:
    """Keep the feed messages that have a sender id, and drop the sender's personal details."""
    return feed_messages.filter(is_non_empty("sender_id")).drop(*_PERSON_FIELDS)


def drop_reason() -> Column:
    """Return the reason a feed message cannot be stored, or null if it is valid."""
    return (
        when(~is_non_empty("thread_id"), "no_thread_id")
        .when(~is_non_empty("external_message_id"), "no_message_id")
        .when(~is_non_empty("sender_id"), "no_sender_id")
        .when(col("body").isNull(), "no_body")
    )


def get_first_deliveries(feed_messages: DataFrame) -> DataFrame:
    """Deduplicate to the first valid delivery of each message, with all stored message columns except the id."""
    deduplicated = first_per_key(
        feed_messages.filter(drop_reason().isNull()),
        "external_message_id",
        *DELIVERY_ORDER,
    )
    return deduplicated.withColumns(
        {"message_type": lit(MANUAL), "intent": lit(None).cast("string")}
    )


def get_new_messages(messages: DataFrame, feed_messages: DataFrame) -> DataFrame:
    """Return the feed messages to append: those whose `external_message_id` is not stored yet."""
    return filter_new_keys(
        get_first_deliveries(feed_messages), messages, "external_message_id"
    )


def find_earlier_deliveries(
    known_deliveries: DataFrame, feed_messages: DataFrame
) -> DataFrame:
    """Return the feed messages that precede their known delivery, each with its stored `message_id`."""
    known_positions = prefilter_by_keys(
        known_deliveries, feed_messages, "external_message_id"
    ).select(
        "external_message_id",
        "message_id",
        struct(*DELIVERY_ORDER).alias("known_place"),
    )
    redelivered = get_first_deliveries(feed_messages).join(
        known_positions, "external_message_id"
    )
    return redelivered.filter(struct(*DELIVERY_ORDER) < col("known_place")).drop(
        "known_place"
    )


def get_stored_customers(messages: DataFrame) -> DataFrame:
    """Return the distinct human senders of stored messages, with the details from their first message."""
    return _get_distinct_senders(
        messages.filter(is_from_person()).withColumn("delivery", lit(None)),
        "message_id",
    )


def extract_feed_customers(feed_messages: DataFrame) -> DataFrame:
    """Return the distinct senders of any type in the feed, with the details from their first `delivery`."""
    return _get_distinct_senders(
        feed_messages.withColumn("delivery", struct(*DELIVERY_ORDER)), "delivery"
    )


def get_new_customers(customers: DataFrame, feed_messages: DataFrame) -> DataFrame:
    """Return the customers to append: those who appear in the feed for the first time."""
    return filter_new_keys(
        extract_feed_customers(feed_messages), customers, "customer_id"
    )


def find_customer_corrections(
    customers: DataFrame, feed_messages: DataFrame
) -> DataFrame:
    """Return the customers to correct: those with a late-arriving `delivery` that precedes the stored one."""
    senders = extract_feed_customers(feed_messages)
    existing = prefilter_by_keys(customers, senders, "customer_id").select(
        "customer_id", col("delivery").alias("known")
    )
    return (
        senders.join(existing, "customer_id")
        .filter(col("delivery") < col("known"))
        .drop("known")
    )


def conversations(
    messages: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Aggregate to one row per thread, with metadata from its first message and state from the last processed one.

    Messages in `deliveries` are ordered among themselves by feed position rather than by arrival.
    """
    attributes = struct(
        "sender_id",
        "order_id",
        "subject",
        "sent_at",
        is_from_customer().alias("is_customer"),
    )
    first = min_by(attributes, "message_id")
    last = max_by(attributes, "message_id")
    last_human = last_person_message_value(attributes)
    if deliveries is not None:
        feed_positions = deliveries.select(
            "message_id", struct(*DELIVERY_ORDER).alias("place")
        )
        messages = messages.join(feed_positions, "message_id", "left")
        has_position = col("place").isNotNull()
        first = when(
            min_by(has_position, "message_id"), min_by(attributes, "place")
        ).otherwise(first)
        last = when(
            max_by(has_position, "message_id"), max_by(attributes, "place")
        ).otherwise(last)
        last_human = when(
            last_person_message_value(has_position), max_by(attributes, "place")
        ).otherwise(last_human)
    return messages.groupBy("thread_id").agg(
        first["sender_id"].alias("customer_id"),
        first["order_id"].alias("order_id"),
        first["subject"].alias("subject"),
        last["sent_at"].alias("last_message_at"),
        when(last_human["is_customer"], "unread").otherwise("read").alias("status"),
        count("*").alias("messages"),
    )


def build_conversation_upserts(
    messages: DataFrame, changed_threads: DataFrame, deliveries: DataFrame | None = None
) -> DataFrame:
    """Return the conversations to upsert, recomputed from all `messages` of the `changed_threads`."""
    thread_messages = semi_join(messages, changed_threads, "thread_id")
    if deliveries is None:
        return conversations(thread_messages)
    thread_messages = materialize(thread_messages.drop("body"))
    return conversations(
        thread_messages, prefilter_by_keys(deliveries, thread_messages, "message_id")
    )


def _get_distinct_senders(messages: DataFrame, order_by: str) -> DataFrame:
    first_messages = first_per_key(
        messages.filter(is_non_empty("sender_id")), "sender_id", order_by
    )
    return first_messages.select(
        col("sender_id").alias("customer_id"), *_PERSON_FIELDS, "delivery"
    )
