"""Jobs that cancel the shipments named in lists of identifiers."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from stallkeeper.functions.text import fill
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.shipping import cancellation, postal, shipments
from stallkeeper.plans import journal
from stallkeeper.plans.answers import CANCELLATION, StepResponses
from stallkeeper.plans.inputs import read_new_files
from stallkeeper.plans.jobs import job
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig
from stallkeeper.sources import landed
from stallkeeper.sources.files import read_identifiers
from stallkeeper.sources.warehouse import Run


@job
def request_cancellations(
    run: Run,
    sender: SenderConfig = SenderConfig(),
    list_path: str | None = None,
    id_type: str = "shipment_id",
    column: str = "identifier",
) -> None:
    """Write the void and refund requests for the listed shipments, without resolving their outcomes."""
    targets = run.save_result(
        _resolve_cancellation_targets(run, list_path, id_type, column)
    )
    _write_cancellation_requests(run, targets, sender)


@job
def cancel_shipments(
    run: Run,
    sender: SenderConfig = SenderConfig(),
    list_path: str | None = None,
    id_type: str = "shipment_id",
    column: str = "identifier",
    max_attempts: int = 3,
    pause_seconds: int = postal.RETRY_PAUSE.seconds,
) -> None:
    """Cancel the listed shipments: void each label, or request a refund if it was already handed to the carrier.

    `column` of the CSV at `list_path` holds identifiers of `id_type`. Without a path, all landed
    lists are read again, because a shipment stays pending until its API responses are recorded.
    `open_cancellation_requests` is overwritten with the next requests to send for this run's shipments.
    """
    targets = materialize(
        _resolve_cancellation_targets(run, list_path, id_type, column)
    )
    requests = _write_cancellation_requests(run, targets, sender)
    responses = StepResponses(run, CANCELLATION, requests)
    outcomes = run.save_result(
        cancellation.resolve_cancellation_outcomes(targets, responses.calls)
    )
    outcome = col("outcome")
    is_final = outcome.isin(*cancellation.ORDER_EVENTS)
    responses.carry_over(
        outcomes.filter(~is_final).join(
            requests.select("shipment_id"), "shipment_id", "left_semi"
        )
    )
    retry_delay = timedelta(seconds=pause_seconds)
    open_requests = cancellation.open_cancellation_requests(
        requests, outcomes, responses.calls, max_attempts, retry_delay
    )
    run.replace("open_cancellation_requests", open_requests)

    status_changes = outcomes.filter(cancellation.is_status_change()).withColumnRenamed(
        "details", "notes"
    )
    patches = status_changes.select(
        "shipment_id", col("new_status").alias("status"), "notes"
    )
    run.upsert("shipments", shipments.patch_shipments(run.read("shipments"), patches))
    refund_requests = requests.withColumns(
        {"endpoint": lit(log.REQUEST_REFUND), "body": col("refund_body")}
    )
    journal.append_call_audit(run, outcomes, refund_requests, responses.calls)

    journal.append_run_summary(
        run, outcomes, is_final, outcome.isin(cancellation.CANCELLATION_FAILED, "error")
    )
    event = coalesce(
        *(
            when(outcome == final_outcome, event_name)
            for final_outcome, event_name in cancellation.ORDER_EVENTS.items()
        )
    )
    journal.append_status_events(
        run,
        status_changes.filter(is_final).withColumn("status", event),
        order=("shipment_id",),
    )


def _resolve_cancellation_targets(
    run: Run, list_path: str | None, id_type: str, column: str
) -> DataFrame:
    if id_type not in cancellation.ID_TYPES:
        raise ValueError(f"id_type must be one of {', '.join(cancellation.ID_TYPES)}")
    if list_path is None:
        journal.quarantine(
            run,
            landed.find_files_missing_header(
                read_new_files(run, *cancellation.LIST_KINDS), column
            ),
        )
        identifiers = cancellation.parse_cancellation_identifiers(
            run.read("landed_files"), column
        )
    else:
        quarantine_handler = journal.make_quarantine_handler(
            run, cancellation.KIND_PREFIX + id_type
        )
        identifiers = read_identifiers(
            run.spark, list_path, column, quarantine_handler
        ).withColumn("id_type", lit(id_type))
    resolved = cancellation.resolve_shipments(
        materialize(identifiers), run.read("shipments")
    )
    return cancellation.build_cancellation_targets(resolved)


def _write_cancellation_requests(
    run: Run, targets: DataFrame, sender: SenderConfig
) -> DataFrame:
    """Overwrite `cancellation_requests`, and quarantine each unmatched identifier once."""
    requests = cancellation.cancellation_requests(targets, sender)
    run.replace("cancellation_requests", requests)
    unmatched = targets.filter(col("disposition") == "unmatched")
    kind = fill(cancellation.KIND_PREFIX + "{}", "id_type")
    journal.quarantine_once(
        run, unmatched, kind, "no_such_shipment", key="identifier", content="identifier"
    )
    return requests
