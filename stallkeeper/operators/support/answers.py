"""Build replies to customer questions from order status and shipment data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    min_by,
    regexp_replace,
    struct,
    when,
)

from stallkeeper.functions.text import empty_to_null, fill, is_non_empty, strip
from stallkeeper.functions.times import utc_date
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.orders import status
from stallkeeper.operators.orders.documents import parse_orders, shipping_deadline
from stallkeeper.operators.shipping.shipments import get_latest_shipment_per_order
from stallkeeper.operators.support.intents import STATUS_INQUIRY
from stallkeeper.operators.support.messages import (
    is_from_customer,
    last_person_message_value,
)

SEND_TRACKING = "send_tracking"
NOT_SHIPPED_YET = "not_shipped_yet"
HAND_TO_PERSON = "hand_to_person"

_LINE_BREAK_TAG = r"(?i)<br\s*/?>"
_GREETING = r"(?iU)\A\s*(hello|hi|dear|bonjour)\b[^,.!\n]*[,.!\n]"
_EMAIL_OR_LONG_NUMBER = (
    r"(?<!\S)[^\s@]++@\S++|[+(]?\b[A-Za-z]*+\d(?:[ ().-]{0,2}\d){4,}+[\w-]*+"
)


def get_open_questions(messages: DataFrame) -> DataFrame:
    """Return the threads whose latest human message is from a customer, with that message and the order ID."""
    last_message = last_person_message_value(
        struct("message_id", "sender_type", "intent", "firstname")
    )
    threads = messages.groupBy("thread_id").agg(
        last_message.alias("last"), min_by("order_id", "message_id").alias("order_id")
    )
    return threads.select("thread_id", "order_id", "last.*").filter(is_from_customer())


def with_order_status_reply(
    questions: DataFrame, history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Add the order's `status` and `tracking_pin`, the resulting `answer` type, and the `reply` text."""
    latest_shipments = get_latest_shipment_per_order(shipments).select(
        "order_id", "tracking_pin", col("status").alias("shipment_status")
    )
    order_statuses = status.get_latest_status(history).join(
        latest_shipments, "order_id", "full"
    )
    is_shipment_active = (
        col("status").isin(status.LABEL_CREATED, status.SHIPPED)
        & col("shipment_status").isNull()
    )
    answer_type = (
        when(is_shipment_active & is_non_empty("tracking_pin"), SEND_TRACKING)
        .when(
            col("status").isin(status.PENDING_ACCEPTANCE, status.ACCEPTED),
            NOT_SHIPPED_YET,
        )
        .otherwise(HAND_TO_PERSON)
    )
    reply = when(
        answer_type == SEND_TRACKING,
        fill(
            "You can follow order {} with tracking number {}.",
            "order_id",
            "tracking_pin",
        ),
    ).when(
        answer_type == NOT_SHIPPED_YET,
        fill("We are preparing order {}; it has not shipped yet.", "order_id"),
    )
    return lookup_join(questions, order_statuses, "order_id", "left").withColumns(
        {"answer": answer_type, "reply": reply}
    )


def answer_order_status_questions(
    messages: DataFrame, history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Answer open order status questions, or escalate them to staff."""
    questions = get_open_questions(messages).filter(col("intent") == STATUS_INQUIRY)
    return with_order_status_reply(questions, history, shipments).select(
        "thread_id",
        "message_id",
        "order_id",
        "status",
        "tracking_pin",
        "answer",
        "reply",
    )


def build_automatic_answers(
    questions: DataFrame, history: DataFrame, shipments: DataFrame
) -> DataFrame:
    """Apply `with_order_status_reply` to triaged questions, replying only to high-confidence status inquiries.

    A manual label in `intent` takes precedence over the model's `route`.
    """
    is_automatic = coalesce(
        col("intent") == STATUS_INQUIRY, col("route") == "automatic"
    )
    answer_type = when(is_automatic, col("answer")).otherwise(HAND_TO_PERSON)
    reply = when(is_automatic, col("reply"))
    return with_order_status_reply(questions, history, shipments).withColumns(
        {"answer": answer_type, "reply": reply}
    )


def build_reply_drafts(
    messages: DataFrame,
    matches: DataFrame,
    orders: DataFrame,
    history: DataFrame,
    shipments: DataFrame,
) -> DataFrame:
    """Build a draft reply to every open question, for staff to review before sending.

    Each draft combines the staff answer to the most similar question (see `find_similar_questions`)
    with the status of this customer's order. `basis` records which of the two were available.
    """
    past_answers = messages.select(
        col("message_id").alias("answer_id"), col("body").alias("past_answer")
    )
    matched_answers = lookup_join(matches, past_answers, "answer_id").select(
        "message_id",
        "answer_id",
        "similarity",
        _redact_answer("past_answer").alias("past_answer"),
    )
    deadlines = parse_orders(orders, "shipping_deadline").select(
        "order_id", utc_date(shipping_deadline()).alias("deadline")
    )
    questions = lookup_join(get_open_questions(messages), deadlines, "order_id", "left")
    enriched_questions = with_order_status_reply(questions, history, shipments).join(
        matched_answers, "message_id", "left"
    )

    has_status_reply = col("reply").isNotNull()
    has_past_answer = col("past_answer").isNotNull()
    basis = (
        when(has_status_reply & has_past_answer, "facts_and_past_answer")
        .when(has_status_reply, "facts")
        .when(has_past_answer, "past_answer")
        .otherwise("none")
    )
    draft = concat_ws(
        "\n",
        coalesce(fill("Hello {},", empty_to_null(strip("firstname"))), lit("Hello,")),
        coalesce(
            "past_answer", lit("Thank you for your message. We are looking into it.")
        ),
        "reply",
        when(
            col("answer") == NOT_SHIPPED_YET,
            fill("Its shipping deadline is {}.", "deadline"),
        ),
    )
    return enriched_questions.select(
        "thread_id",
        "message_id",
        "order_id",
        "status",
        "tracking_pin",
        "answer_id",
        "similarity",
        basis.alias("basis"),
        draft.alias("draft"),
    )


def _redact_answer(answer_col: str) -> Column:
    """Strip the greeting from an answer sent to another customer, and mask email addresses and long numbers."""
    text = regexp_replace(
        regexp_replace(answer_col, _LINE_BREAK_TAG, "\n"), _GREETING, ""
    )
    return empty_to_null(strip(regexp_replace(text, _EMAIL_OR_LONG_NUMBER, "[...]")))
