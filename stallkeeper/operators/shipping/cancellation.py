"""Cancel postal shipments by voiding the label, or by requesting a refund if the carrier already has the parcel."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    desc,
    inline,
    lit,
    nvl2,
    replace,
    struct,
    substring_index,
    when,
)

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.documents import record
from stallkeeper.functions.markup import render_xml_document
from stallkeeper.functions.text import fill, is_non_empty
from stallkeeper.operators.core.joins import lookup_join, filter_new_keys
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import status
from stallkeeper.operators.shipping.postal_xml import parse_postal_responses
from stallkeeper.settings import SenderConfig
from stallkeeper.sources import landed

# Columns that a cancellation list can use to identify shipments.
ID_TYPES = ("shipment_id", "order_id", "tracking_pin")
KIND_PREFIX = "cancel_by_"
LIST_KINDS = tuple(KIND_PREFIX + id_type for id_type in ID_TYPES)

# Shipment statuses. The first two are terminal, and each maps to an order history event.
CANCELLED = "cancelled"
REFUND_REQUESTED = "refund_requested"
CANCELLATION_FAILED = "cancellation_failed"
ORDER_EVENTS = {
    CANCELLED: status.SHIPMENT_CANCELLED,
    REFUND_REQUESTED: status.REFUND_REQUESTED,
}

# Carrier response codes for label voided, refund request accepted, and parcel already handed over.
VOIDED_STATUS, REFUND_ACCEPTED_STATUS = 204, 200
HANDED_OVER_CODE = "8064"


def parse_cancellation_identifiers(
    files: DataFrame, column: str = "identifier"
) -> DataFrame:
    """Return the distinct (`id_type`, `identifier`) pairs from the landed cancellation lists."""
    records = landed.parse_records_by_header(
        landed.filter_by_kind(files, *LIST_KINDS), {"identifier": column}
    )
    return (
        records.select(replace("kind", lit(KIND_PREFIX)).alias("id_type"), "identifier")
        .dropna()
        .distinct()
    )


def resolve_shipments(identifiers: DataFrame, shipments: DataFrame) -> DataFrame:
    """Join identifiers to shipments by exact string match. Unmatched identifiers get null shipment columns."""
    identifier_structs = array(
        *(
            record(id_type=id_type, identifier=col(id_type).cast("string"))
            for id_type in ID_TYPES
        )
    )
    unpivoted = shipments.select(
        "shipment_id", "order_id", "status", "label_url", inline(identifier_structs)
    )
    join_keys = ["id_type", "identifier"]
    matched = lookup_join(unpivoted, identifiers, join_keys)
    return matched.unionByName(
        filter_new_keys(identifiers, matched, join_keys), allowMissingColumns=True
    )


def build_cancellation_targets(resolved: DataFrame) -> DataFrame:
    """Add a `disposition` to each resolved identifier, plus `void_url` and `refund_url` where a request is needed."""
    disposition = (
        when(col("shipment_id").isNull(), "unmatched")
        .when(col("status").isin(*ORDER_EVENTS), "skipped")
        .when(~is_non_empty("label_url"), "no_label_url")
        .otherwise("request")
    )
    void_url = when(disposition == "request", substring_index("label_url", "/label", 1))
    return resolved.withColumns(
        {
            "disposition": disposition,
            "void_url": void_url,
            "refund_url": fill("{}/refund", void_url),
        }
    )


def deduplicate_target_shipments(targets: DataFrame) -> DataFrame:
    """Deduplicate the output of `build_cancellation_targets` to one row per matched shipment."""
    return (
        targets.filter(col("shipment_id").isNotNull())
        .drop("id_type", "identifier")
        .distinct()
    )


def cancellation_requests(targets: DataFrame, sender: SenderConfig) -> DataFrame:
    """Build one request per cancellable shipment, including the body for the fallback refund request."""
    refund_body = render_xml_document(
        "shipment-refund-request", {"email": sender.email}, sender.postal_namespace
    )
    cancellable = deduplicate_target_shipments(
        targets.filter(col("disposition") == "request")
    )
    return cancellable.select(
        "shipment_id",
        "order_id",
        "void_url",
        "refund_url",
        refund_body.alias("refund_body"),
    )


def resolve_cancellation_outcomes(targets: DataFrame, calls: DataFrame) -> DataFrame:
    """Derive each target shipment's outcome from the latest void and refund responses for its order.

    `next_call` is the endpoint that has no response yet, or whose last call failed with a retryable error.
    """
    shipments = deduplicate_target_shipments(targets)
    cancellable = shipments.filter(col("disposition") == "request")
    with_responses = shipments.join(
        _get_latest_responses(calls, cancellable), "order_id", "left"
    )

    is_handed_over = ~col("void.network_error") & col("void.error_code").eqNullSafe(
        HANDED_OVER_CODE
    )
    outcome = (
        when(col("disposition") == "skipped", "skipped")
        .when(col("disposition") == "no_label_url", "error")
        .when(col("void").isNull(), status.PENDING)
        .when(col("void.status_code") == VOIDED_STATUS, CANCELLED)
        .when(~is_handed_over, CANCELLATION_FAILED)
        .when(col("refund").isNull(), status.PENDING)
        .when(col("refund.network_error"), CANCELLATION_FAILED)
        .when(col("refund.status_code") != REFUND_ACCEPTED_STATUS, "error")
        .when(col("refund.ticket").isNotNull(), REFUND_REQUESTED)
        .otherwise(CANCELLATION_FAILED)
    )
    with_outcome = with_responses.withColumns(
        {
            "outcome": outcome,
            "refund": when(is_handed_over & (outcome != CANCELLED), col("refund")),
        }
    )

    outcome = col("outcome")
    last_response = coalesce("refund", "void")
    details = (
        when(outcome == CANCELLED, "The label was voided.")
        .when(
            outcome == REFUND_REQUESTED,
            fill("A refund was requested under ticket {}.", last_response["ticket"]),
        )
        .when(outcome == CANCELLATION_FAILED, _describe_failure(last_response))
    )
    is_retryable = last_response["network_error"] | (
        last_response["status_code"] >= log.SERVER_ERROR
    )
    next_call = when(
        outcome == status.PENDING,
        nvl2("void", lit(log.REQUEST_REFUND), lit(log.VOID_SHIPMENT)),
    ).when(
        (col("disposition") == "request") & ~outcome.isin(*ORDER_EVENTS) & is_retryable,
        last_response["endpoint"],
    )
    return with_outcome.select(
        "shipment_id",
        "order_id",
        outcome,
        when(is_status_change(), outcome).otherwise(col("status")).alias("new_status"),
        when(outcome == REFUND_REQUESTED, last_response["ticket"]).alias("ticket"),
        details.alias("details"),
        array_compact(array("void.call_id", "refund.call_id")).alias("call_ids"),
        next_call.alias("next_call"),
    )


def open_cancellation_requests(
    requests: DataFrame,
    outcomes: DataFrame,
    calls: DataFrame,
    max_attempts: int,
    retry_delay: timedelta,
) -> DataFrame:
    """Return the next request for each unresolved cancellation, in the schema shared by all request tables.

    A refund is requested only after the void is rejected because the parcel was handed over. Network and server
    errors are retried after `retry_delay`, up to `max_attempts` per endpoint. Any other rejection is final.
    """
    void_cols = log.request_columns(
        log.POSTAL, log.VOID_SHIPMENT, col("void_url"), lit(None).cast("string")
    )
    refund_cols = log.request_columns(
        log.POSTAL, log.REQUEST_REFUND, col("refund_url"), col("refund_body")
    )
    candidate_requests = requests.select(
        "shipment_id",
        "order_id",
        inline(array(record(**void_cols), record(**refund_cols))),
    )
    next_endpoints = outcomes.select("shipment_id", col("next_call").alias("endpoint"))
    attempt_counts = log.count_attempts(
        log.filter_calls_by_endpoint(calls, log.VOID_SHIPMENT, log.REQUEST_REFUND)
    )
    retry_cols = {
        "attempt": (coalesce_zero("tries") + 1).cast("int"),
        "not_before": log.next_request_time(retry_delay),
    }
    next_requests = candidate_requests.join(
        next_endpoints, ["shipment_id", "endpoint"]
    ).join(attempt_counts, ["order_id", "endpoint"], "left")
    open_requests = next_requests.withColumns(retry_cols).filter(
        col("attempt") <= max_attempts
    )
    return open_requests.select("order_id", *void_cols).distinct()


def is_status_change() -> Column:
    """Return a condition that is true when `outcome` should become the shipment's status."""
    return col("outcome").isin(CANCELLED, REFUND_REQUESTED, CANCELLATION_FAILED)


def _get_latest_responses(calls: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return each order's latest `void` and `refund` responses. Older responses are dropped before parsing."""
    endpoints_by_step = {"void": log.VOID_SHIPMENT, "refund": log.REQUEST_REFUND}
    latest_calls = first_per_key(
        log.filter_calls_for_orders(calls, shipments, *endpoints_by_step.values()),
        ["order_id", "endpoint"],
        desc("call_id"),
    )
    response = struct(
        "call_id",
        "endpoint",
        log.effective_status_code().alias("status_code"),
        is_true("network_error").alias("network_error"),
        "error_code",
        "error_text",
        "ticket",
    )
    pivot_cols = (
        F.max(when(col("endpoint") == endpoint, response)).alias(step)
        for step, endpoint in endpoints_by_step.items()
    )
    return parse_postal_responses(latest_calls).groupBy("order_id").agg(*pivot_cols)


def _describe_failure(response: Column) -> Column:
    summary = fill(
        "{} failed with status {}.", response["endpoint"], response["status_code"]
    )
    return concat_ws(
        " ", summary, fill("Code {}.", response["error_code"]), response["error_text"]
    )
