"""Jobs that create shipping labels and send tracking numbers to the marketplace."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from stallkeeper.functions.columns import explode_with_position
from stallkeeper.functions.text import fill
from stallkeeper.operators.core.joins import filter_new_keys
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.core.sequences import with_serial_ids
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import status
from stallkeeper.operators.shipping import courier, shipments, tracking
from stallkeeper.plans import exchanges, journal
from stallkeeper.plans.answers import COURIER_UPDATE, StepResponses
from stallkeeper.plans.inputs import read_new_calls
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.plans.requests import offer, update_outbox
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig
from stallkeeper.sources.warehouse import Run

TRACKING_PROCESS = "TrackingUpdate"
COURIER_PROCESS = "CourierLabelCreation"
PIN_PROCESS = "TrackingPinAssignment"


@job
def create_postal_labels(
    run: Run, sender: SenderConfig = SenderConfig(), max_attempts: int = 3
) -> None:
    """Request a postal label for every shippable order, validate the issued labels, and record the outcomes.

    An order without a usable label is retried under the next request number. Every order with a final outcome
    gets a shipment, even after a failure, so that it is not labelled twice.
    """
    exchange = exchanges.build_postal_exchange(
        run, sender, max_attempts, save=run.save_result
    )
    queue = exchange.queue
    outcomes = exchange.outcomes
    run.replace("postal_requests", exchange.requests())
    invalid_orders = queue.filter(col("problem").isNotNull())
    journal.quarantine_once(
        run,
        invalid_orders,
        "order",
        col("problem"),
        key="order_id",
        content="raw_order_data",
    )

    has_failed = col("outcome") == status.SHIPPING_FAILED
    journal.append_call_audit(
        run, outcomes, exchange.first_requests, exchange.answers.calls
    )
    journal.append_failures(
        run, outcomes.filter(has_failed), col("failed_process"), queue, "raw_order_data"
    )
    journal.append_run_summary(
        run, outcomes, col("outcome") == status.LABEL_CREATED, has_failed
    )
    journal.append_outcome_events(run, outcomes)

    label_path = when(
        ~has_failed,
        fill(f"labels/postal/{{}}_{run.as_of:%Y%m%d%H%M%S}.pdf", "order_id"),
    )
    final_outcomes = outcomes.filter(col("outcome") != status.PENDING).withColumn(
        "label_pdf_path", label_path
    )
    labels = materialize(
        shipments.mark_pin_conflicts(final_outcomes, run.read_if_present("shipments"))
    )
    conflicts = labels.filter("pin_conflict")
    journal.quarantine_once(
        run,
        conflicts,
        "postal_label",
        "pin_in_use",
        key="order_id",
        content="tracking_pin",
    )
    pin_failures = conflicts.withColumn(
        "details", fill("Pin {} is in use, so this shipment has none.", "tracking_pin")
    )
    journal.append_failures(run, pin_failures, PIN_PROCESS, queue, "raw_order_data")
    _insert_shipments(run, labels)
    exchange.answers.carry_over(outcomes.filter(col("outcome") == status.PENDING))
    update_outbox(run, exchange)


@job
def update_tracking(run: Run) -> None:
    """Send the tracking number of every labelled shipment, and record which orders are now shipped.

    The request to mark an order shipped is sent only after the marketplace has accepted its tracking number.
    """
    exchange = exchanges.build_tracking_exchange(run, run.save_result)
    requests = exchange.first_requests
    outcomes = exchange.outcomes
    run.replace("tracking_requests", exchange.requests())

    has_failed = col("outcome") == status.TRACKING_FAILED
    journal.append_call_audit(run, outcomes, requests, exchange.answers.calls)
    journal.append_failures(
        run, outcomes.filter(has_failed), TRACKING_PROCESS, requests
    )
    journal.append_run_summary(
        run, outcomes, col("outcome") == status.SHIPPED, has_failed
    )
    journal.append_outcome_events(run, outcomes)
    exchange.answers.carry_over(outcomes.filter(col("outcome") == status.PENDING))
    update_outbox(run, exchange)


@job
def create_courier_labels(run: Run, sender: SenderConfig = SenderConfig()) -> None:
    """Request a courier label for every shippable order, store the label and shipment, and mark the order shipped.

    An order without a usable label is retried under the next request number.
    """
    exchange = exchanges.build_courier_exchange(run, sender, save=run.save_result)
    requests = exchange.first_requests
    outcomes = exchange.outcomes
    run.replace("courier_requests", exchange.requests())
    unlabelled = outcomes.filter(col("tracking_pin").isNull())
    exchange.answers.carry_over(unlabelled.withColumn("call_ids", col("deciding_ids")))

    labels = courier.get_issued_labels(outcomes)
    run.append("shipping_labels", labels)
    updates = tracking.tracking_requests(labels, log.SHIP_WITH_TRACKING).select(
        requests.columns
    )
    run.replace("courier_tracking_requests", updates)

    has_failed = col("outcome").isin(
        courier.LABEL_FAILED, courier.PIN_CONFLICT, courier.UPDATE_FAILED
    )
    journal.append_call_audit(
        run, outcomes, requests.unionByName(updates), exchange.answers.calls
    )
    journal.append_failures(run, outcomes.filter(has_failed), COURIER_PROCESS, requests)
    journal.append_run_summary(
        run, outcomes, col("outcome") == status.SHIPPED, has_failed
    )
    labels_with_notes = labels.withColumn(
        "notes", fill("Courier label {}.", "tracking_pin")
    )
    journal.append_status_events(
        run,
        explode_with_position(labels_with_notes, "events", "step", "status"),
        order=("order_id", "step"),
    )
    _insert_shipments(run, labels)

    pending_requests = requests.join(
        outcomes.filter(col("outcome") == status.PENDING), "order_id", "left_semi"
    )
    pending_updates = updates.join(
        outcomes.filter(col("outcome") == status.LABEL_CREATED), "order_id", "left_semi"
    )
    offer(
        run,
        log.PROCESS_SHIPMENT,
        pending_requests.union(pending_updates).union(
            exchange.next_requests.select(requests.columns)
        ),
    )


@job
def follow_up_courier_updates(run: Run) -> None:
    """Mark courier orders shipped when the marketplace response arrived after the run that stored their label.

    An update that the marketplace rejected is retried under the next request number.
    """
    queue = courier.filter_courier_shipments(exchanges.read_labelled_shipments(run))
    responses = StepResponses(run, COURIER_UPDATE, queue)
    outcomes = run.save_result(
        courier.resolve_marketplace_update_outcomes(queue, responses.calls)
    )
    courier_shipments = outcomes.withColumn("label_url", lit(None).cast("string"))
    requests = tracking.tracking_requests(courier_shipments, log.SHIP_WITH_TRACKING)
    is_shipped = col("outcome") == status.SHIPPED
    has_failed = col("outcome") == courier.UPDATE_FAILED
    order_outcomes = first_per_key(outcomes, "order_id", ~is_shipped, "shipment_id")
    order_requests = requests.join(order_outcomes, "shipment_id", "left_semi")
    retries = log.build_retry_requests(
        order_requests,
        order_outcomes.filter(has_failed),
        responses.calls,
        courier.RETRY_DELAY,
    )
    due_requests = order_requests.filter(col("outcome") == status.PENDING).unionByName(
        retries, allowMissingColumns=True
    )
    offer(
        run,
        log.SHIP_WITH_TRACKING,
        run.replace_and_read("courier_followup_requests", due_requests),
    )

    journal.append_call_audit(run, outcomes, requests, responses.calls)
    journal.append_failures(
        run, order_outcomes.filter(has_failed), COURIER_PROCESS, requests
    )
    journal.append_run_summary(run, outcomes, is_shipped, has_failed)
    journal.append_outcome_events(run, order_outcomes.filter(is_shipped))
    unshipped = outcomes.join(
        order_outcomes.filter(is_shipped), "order_id", "left_anti"
    )
    responses.carry_over(unshipped.withColumn("call_ids", col("deciding_ids")))


@repeatable_job
def request_courier_shipments(run: Run, sender: SenderConfig = SenderConfig()) -> None:
    """Write the courier requests for shippable orders and for export rows, without resolving any outcomes."""
    order_consignments = courier.consignments_from_orders(
        exchanges.read_shippable_orders(run)
    )
    consignments = run.save_result(
        order_consignments.unionByName(
            courier.consignments_from_export(run.read("order_export"))
        )
    )
    for source, table in (
        ("document", "courier_requests"),
        ("export", "export_courier_requests"),
    ):
        run.replace(
            table,
            courier.build_courier_shipment_requests(
                consignments.filter(col("source") == source), sender, run.as_of
            ),
        )


@job
def archive_courier_labels(run: Run) -> None:
    """Decode the labels in new courier responses into a binary table, and archive the responses as XML."""
    responses = run.save_result(
        courier.decode_labels(read_new_calls(run, log.PROCESS_SHIPMENT))
    )
    store_courier_answers(run, responses, responses.filter(col("content").isNotNull()))
    undecodable = responses.filter(col("content").isNull())
    journal.quarantine_once(
        run,
        undecodable,
        "courier_label",
        "label_does_not_decode",
        key="call_id",
        content="response_xml",
    )


def store_courier_answers(run: Run, responses: DataFrame, labels: DataFrame) -> None:
    """Archive courier responses and label files, skipping any that another job has already stored."""
    run.append(
        "courier_responses",
        filter_new_keys(responses, run.read("courier_responses"), "call_id"),
    )
    run.append(
        "shipping_labels",
        filter_new_keys(labels, run.read("shipping_labels"), ["call_id", "file_name"]),
    )


def _insert_shipments(run: Run, labels: DataFrame) -> None:
    new_shipments = shipments.build_new_shipments(labels, run.as_of)
    run.append(
        "shipments",
        with_serial_ids(
            new_shipments, "shipment_id", ["order_id"], run.read_if_present("shipments")
        ),
    )
