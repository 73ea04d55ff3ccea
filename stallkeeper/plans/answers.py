"""Incrementally find the responses to a workflow step's requests without rescanning the whole call log.

Each step keeps a state table of its pending orders, with the few calls that their outcome still depends on.
The next run joins only the calls logged since then to its queue. An order that is new to the queue may have
older responses, because the log runs ahead of the tables. These are looked up once, by order id range.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from stallkeeper.operators.core.joins import semi_join, lookup_join, filter_new_keys
from stallkeeper.operators.orders import calls as log
from stallkeeper.session import materialize
from stallkeeper.sources.warehouse import Run


@dataclass(frozen=True)
class WorkflowStep:
    """An order workflow step: the `endpoints` it calls and the state `table` of its pending orders."""

    table: str
    endpoints: tuple[str, ...]


ACCEPTANCE = WorkflowStep(
    "awaiting_acceptance", (log.ACCEPT_ORDER, log.GET_ORDER_STATUS)
)
POSTAL_LABEL = WorkflowStep("awaiting_postal_label", (log.CREATE_SHIPMENT,))
TRACKING = WorkflowStep("awaiting_tracking", (log.UPDATE_TRACKING, log.MARK_AS_SHIPPED))
COURIER_LABEL = WorkflowStep(
    "awaiting_courier_label", (log.PROCESS_SHIPMENT, log.SHIP_WITH_TRACKING)
)
COURIER_UPDATE = WorkflowStep(
    "awaiting_courier_update", (log.PROCESS_SHIPMENT, log.SHIP_WITH_TRACKING)
)
CANCELLATION = WorkflowStep(
    "awaiting_cancellation", (log.VOID_SHIPMENT, log.REQUEST_REFUND)
)


class StepResponses:
    """The `calls` that determine a step's outcome for the queued orders, used in place of the full call log."""

    def __init__(self, run: Run, step: WorkflowStep, queue: DataFrame):
        self.step, self._run = step, run
        call_log = run.read("api_calls")
        watermark = run.cursor("call_id", owner=step.table)
        self._new = (
            call_log
            if watermark is None
            else call_log.filter(col("call_id") > watermark)
        )
        calls = log.filter_calls_for_orders(
            self._new, queue, *step.endpoints
        ).withColumn("tries", lit(None).cast("bigint"))
        if watermark is not None:
            pending = run.read(step.table)
            calls = calls.unionByName(
                semi_join(pending.dropna(subset="call_id"), queue, "order_id")
            )
            new_orders = materialize(
                filter_new_keys(queue.select("order_id"), pending, "order_id")
            )
            if not new_orders.isEmpty():
                older_calls = log.filter_calls_for_orders(
                    call_log.filter(col("call_id") <= watermark),
                    new_orders,
                    *step.endpoints,
                )
                calls = calls.unionByName(older_calls, allowMissingColumns=True)
        self.calls = materialize(calls.withColumnRenamed("order_id", "related_id"))

    def carry_over(self, pending: DataFrame) -> None:
        """Save the `pending` orders for the next run, each with the calls in its `call_ids`, and advance the cursor.

        Each order's last call to each endpoint is also kept, with the number of attempts so far.
        """
        calls = log.filter_calls_for_orders(self.calls, pending, *self.step.endpoints)
        attempt_counts = log.count_attempts(calls).select(
            "order_id", "endpoint", "tries", "after_call_id"
        )
        required_ids = pending.select(explode("call_ids").alias("call_id")).union(
            attempt_counts.select("after_call_id")
        )
        required_calls = lookup_join(
            calls.drop("tries"), required_ids.distinct(), "call_id", "left_semi"
        )
        retained_calls = required_calls.join(attempt_counts, ["order_id", "endpoint"])
        self._run.replace(
            self.step.table,
            pending.select("order_id")
            .distinct()
            .join(retained_calls, "order_id", "left"),
        )
        if (max_call_id := self._new.agg(F.max("call_id")).first()[0]) is not None:
            self._run.move_cursor("call_id", max_call_id, owner=self.step.table)
