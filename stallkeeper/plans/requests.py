"""Jobs that queue outbound API requests. They record no outcomes, so they can be rerun whenever responses arrive."""

from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallkeeper.operators.core.joins import filter_new_keys
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import outbox
from stallkeeper.operators.shipping import courier, postal
from stallkeeper.plans import exchanges
from stallkeeper.plans.jobs import repeatable_job
from stallkeeper.settings import SenderConfig
from stallkeeper.sources.warehouse import Run


@repeatable_job
def request_followups(run: Run, max_polls: int = 3) -> None:
    """Append newly due status polls and ship requests to the request tables. Returns all due requests."""
    acceptance_exchange = exchanges.build_acceptance_exchange(run, max_polls)
    tracking_exchange = exchanges.build_tracking_exchange(run)
    followups = run.save_result(
        acceptance_exchange.next_requests.unionByName(tracking_exchange.next_requests)
    )
    _append_new_requests(
        run,
        followups,
        {
            log.GET_ORDER_STATUS: "acceptance_requests",
            log.MARK_AS_SHIPPED: "tracking_requests",
        },
    )


@repeatable_job
def request_label_retries(
    run: Run,
    sender: SenderConfig = SenderConfig(),
    postal_pause_seconds: int = postal.RETRY_PAUSE.seconds,
    courier_pause_seconds: int = courier.RETRY_DELAY.seconds,
) -> None:
    """Append the next label request attempt for each order whose carrier returned no usable label. Returns all retries.

    Postal requests get three attempts; courier requests are retried until a label is returned. Labels that fail
    validation or have a duplicate PIN are not retried. Each retry is due the configured delay after the last call.
    """
    postal_exchange = exchanges.build_postal_exchange(
        run, sender, pause=timedelta(seconds=postal_pause_seconds)
    )
    courier_exchange = exchanges.build_courier_exchange(
        run, sender, timedelta(seconds=courier_pause_seconds)
    )
    retries = run.save_result(
        postal_exchange.next_requests.unionByName(courier_exchange.next_requests)
    )
    _append_new_requests(
        run,
        retries,
        {
            log.CREATE_SHIPMENT: "postal_requests",
            log.PROCESS_SHIPMENT: "courier_requests",
        },
    )


@repeatable_job
def refresh_outbox(run: Run, sender: SenderConfig = SenderConfig()) -> None:
    """Match the order cycle's requests to their responses, and keep only the open ones in `open_requests`.

    Returns every request for a queued order with its state. The order cycle also keeps these tables up to date itself.
    """
    step_exchanges = (
        exchanges.build_acceptance_exchange(run),
        exchanges.build_postal_exchange(run, sender),
        exchanges.build_tracking_exchange(run),
    )
    run.save_result(update_outbox(run, *step_exchanges))


def update_outbox(run: Run, *step_exchanges: exchanges.Exchange) -> DataFrame:
    """Replace the given steps' entries in `request_outbox` and `open_requests`. Returns the new entries."""
    entries = (
        outbox.build_outbox_entries(
            exchange.outcomes, exchange.requests(), exchange.answers.step.endpoints
        )
        for exchange in step_exchanges
    )
    endpoints = [
        endpoint
        for exchange in step_exchanges
        for endpoint in exchange.answers.step.endpoints
    ]
    return _replace_entries(run, endpoints, reduce(DataFrame.unionByName, entries))


def offer(run: Run, endpoint: str, open_requests: DataFrame) -> None:
    """Replace all outbox entries for `endpoint` with the given requests, marked as open.

    Used by the courier steps, which have no retry limit. Their completed requests are kept only in the call audit.
    """
    _replace_entries(
        run, [endpoint], open_requests.withColumn("state", lit(outbox.OPEN))
    )


def _replace_entries(run: Run, endpoints: list[str], entries: DataFrame) -> DataFrame:
    is_replaced = col("endpoint").isin(endpoints)
    retained = run.read("request_outbox").filter(~is_replaced)
    updated_outbox = run.replace_and_read(
        "request_outbox", retained.unionByName(entries, allowMissingColumns=True)
    )
    run.replace("open_requests", updated_outbox.filter(col("state") == outbox.OPEN))
    return updated_outbox.filter(is_replaced)


def _append_new_requests(
    run: Run, requests: DataFrame, table_by_endpoint: dict[str, str]
) -> None:
    for endpoint, table in table_by_endpoint.items():
        endpoint_requests = requests.filter(col("endpoint") == endpoint)
        run.append(
            table,
            filter_new_keys(
                endpoint_requests, run.read(table), ["order_id", "endpoint", "attempt"]
            ),
        )
