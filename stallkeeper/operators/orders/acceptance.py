"""Order acceptance: build the API requests and resolve outcomes from the marketplace's responses."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat,
    lit,
    nvl2,
    transform,
    when,
)

from stallkeeper.functions.documents import json_text, record, texts, with_parsed_json
from stallkeeper.functions.text import fill
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import documents, status
from stallkeeper.session import materialize

# Marketplace order states that are terminal for the acceptance step.
ACCEPTED_STATES = ("WAITING_DEBIT_PAYMENT", "SHIPPING")
CANCELLED_STATE = "CANCELLED"

POLL_INTERVAL = timedelta(seconds=60)


def acceptance_requests(orders_df: DataFrame) -> DataFrame:
    """Build one request per order that accepts all of its lines."""
    accepted_lines = transform(
        documents.lines(), lambda line: record(accepted=True, id=line["order_line_id"])
    )
    body = json_text(record(order_lines=coalesce(accepted_lines, array())))
    request_cols = log.request_columns(
        log.MARKETPLACE, log.ACCEPT_ORDER, fill("/orders/{}/accept", "order_id"), body
    )
    output_cols = {**request_cols, "line_count": documents.line_count()}
    return (
        documents.parse_orders(orders_df, "order_lines")
        .withColumns(output_cols)
        .select("order_id", *output_cols)
    )


def resolve_acceptance_outcomes(
    queue_df: DataFrame, calls_df: DataFrame, max_polls: int = 3
) -> DataFrame:
    """Resolve the outcome of each queued order from its accept call and subsequent status polls.

    A rejected accept call fails the order immediately. Otherwise the first poll with a terminal state
    determines the outcome, and the order fails after `max_polls` polls without one. Until then it is pending.
    """
    accept_calls_df = log.get_first_calls(
        calls_df, log.ACCEPT_ORDER, queue_df
    ).withColumnRenamed("called_at", "accept_called_at")
    accept_calls_df = materialize(
        accept_calls_df.select(
            "order_id", "call_id", "is_success", "status_code", "accept_called_at"
        )
    )
    polls_df = log.get_calls_after(
        calls_df, log.GET_ORDER_STATUS, accept_calls_df.filter("is_success"), max_polls
    )
    state = col("last_state")
    polls_df = with_parsed_json(
        polls_df, when(col("is_success"), col("response_body")), texts("order_state")
    )
    polls_df = polls_df.withColumn("last_state", col("document.order_state"))
    is_terminal = state.isin(*ACCEPTED_STATES, CANCELLED_STATE)
    poll_results_df = log.get_deciding_attempt(
        polls_df, is_terminal, "last_state", "called_at"
    ).drop("call_id")

    is_rejected = ~col("is_success")
    outcome = (
        when(state.isin(*ACCEPTED_STATES), status.ACCEPTED)
        .when(state == CANCELLED_STATE, status.CANCELLED)
        .when(is_rejected | (col("attempt") == max_polls), status.ACCEPTANCE_FAILED)
        .otherwise(status.PENDING)
    )
    details = coalesce(
        when(
            is_rejected,
            fill(
                "The accept call was refused with status {}.",
                log.effective_status_code(),
            ),
        ),
        fill("State {} at poll {}.", coalesce(state, lit("unreadable")), "attempt"),
    )
    joined_df = (
        queue_df.select("order_id")
        .join(accept_calls_df, "order_id", "left")
        .join(poll_results_df, "order_id", "left")
    )
    return joined_df.select(
        "order_id",
        outcome.alias("outcome"),
        coalesce("attempt", lit(0)).alias("polls_used"),
        "last_state",
        details.alias("details"),
        array_compact(concat(array("call_id"), coalesce("call_ids", array()))).alias(
            "call_ids"
        ),
        nvl2("attempt", "called_at", "accept_called_at").alias("last_called_at"),
    )


def build_status_poll_requests(outcomes_df: DataFrame) -> DataFrame:
    """Build the next status poll for each order whose accept call succeeded but whose outcome is still pending."""
    pending_df = outcomes_df.filter(col("outcome") == status.PENDING)
    path = fill("/orders/{}", "order_id")
    return log.build_followup_requests(
        pending_df, log.GET_ORDER_STATUS, path, col("polls_used") + 1, POLL_INTERVAL
    )
