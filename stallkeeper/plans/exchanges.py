"""Build the state of each order workflow step: queued orders, requests, responses and follow-up requests.

This module writes nothing itself. Each step's job persists its exchange, while request-only jobs just read it.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stallkeeper.operators.orders import acceptance, status
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.shipping import courier, postal, tracking
from stallkeeper.plans import answers as steps
from stallkeeper.plans.answers import StepResponses
from stallkeeper.plans.statuses import read_queue_events
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig
from stallkeeper.sources.warehouse import Run

# Persists the outcomes and reads them back, since many downstream DataFrames depend on them.
SaveFn = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Exchange:
    """The initial requests for the orders in a step's `queue`, their `outcomes`, and any follow-up polls or retries."""

    queue: DataFrame
    first_requests: DataFrame
    answers: StepResponses
    outcomes: DataFrame
    next_requests: DataFrame

    def requests(self) -> DataFrame:
        return self.first_requests.unionByName(
            self.next_requests, allowMissingColumns=True
        )


def build_acceptance_exchange(
    run: Run, max_polls: int = 3, save: SaveFn = materialize
) -> Exchange:
    queue = status.get_orders_pending_acceptance(
        run.read("shop_orders"), read_queue_events(run, status.PENDING_ACCEPTANCE)
    )
    requests = materialize(acceptance.acceptance_requests(queue))
    responses = StepResponses(run, steps.ACCEPTANCE, requests)
    outcomes = save(
        acceptance.resolve_acceptance_outcomes(requests, responses.calls, max_polls)
    )
    return Exchange(
        requests,
        requests,
        responses,
        outcomes,
        acceptance.build_status_poll_requests(outcomes),
    )


def build_postal_exchange(
    run: Run,
    sender: SenderConfig,
    max_attempts: int = 3,
    pause: timedelta = postal.RETRY_PAUSE,
    save: SaveFn = materialize,
) -> Exchange:
    """Build the postal label exchange. Queued orders with a non-null `problem` get no request."""
    queue = materialize(
        postal.build_postal_shipment_requests(
            read_shippable_orders(run), sender, "raw_order_data"
        )
    )
    request_columns = log.request_columns(
        log.POSTAL, log.CREATE_SHIPMENT, "/shipment", col("request_xml")
    )
    requests = (
        queue.filter(col("problem").isNull())
        .withColumns(request_columns)
        .select("order_id", *request_columns)
    )
    responses = StepResponses(run, steps.POSTAL_LABEL, queue)
    outcomes = save(
        postal.resolve_label_outcomes(
            queue.select("order_id", "raw_order_data"), responses.calls, max_attempts
        )
    )
    pending = outcomes.filter(col("outcome") == status.PENDING)
    return Exchange(
        queue,
        requests,
        responses,
        outcomes,
        log.build_retry_requests(requests, pending, responses.calls, pause),
    )


def build_tracking_exchange(run: Run, save: SaveFn = materialize) -> Exchange:
    queue = read_labelled_shipments(run)
    responses = StepResponses(run, steps.TRACKING, queue)
    outcomes = save(tracking.resolve_tracking_outcomes(queue, responses.calls))
    return Exchange(
        queue,
        tracking.tracking_requests(queue),
        responses,
        outcomes,
        tracking.build_ship_requests(outcomes),
    )


def build_courier_exchange(
    run: Run,
    sender: SenderConfig,
    pause: timedelta = courier.RETRY_DELAY,
    save: SaveFn = materialize,
) -> Exchange:
    consignments = courier.consignments_from_orders(read_shippable_orders(run))
    requests = materialize(
        courier.build_courier_shipment_requests(consignments, sender, run.as_of)
    )
    responses = StepResponses(run, steps.COURIER_LABEL, requests)
    outcomes = save(
        courier.resolve_courier_outcomes(
            requests, run.read_if_present("shipments"), responses.calls
        )
    )
    failed = outcomes.filter(col("outcome") == courier.LABEL_FAILED)
    return Exchange(
        requests,
        requests,
        responses,
        outcomes,
        log.build_retry_requests(requests, failed, responses.calls, pause),
    )


def read_shippable_orders(run: Run) -> DataFrame:
    orders = run.read("shop_orders").select("order_id", "raw_order_data")
    return status.get_shippable_orders(
        orders,
        read_queue_events(run, status.ACCEPTED),
        run.read_if_present("shipments"),
    )


def read_labelled_shipments(run: Run) -> DataFrame:
    events = read_queue_events(run, status.LABEL_CREATED)
    return materialize(
        status.get_shipments_awaiting_tracking(run.read("shipments"), events)
    )
