"""Stateful processors for packing sessions, in two stages to spread a hot order over state entries and tasks.

The first stage stores an order's requests in blocks of event IDs and summarizes each block's effect on a session.
The second stores these summaries in map state and applies them in order. A late request changes only its own
block, so no other block is replayed.

Each key, and each state read or write, costs a Python-JVM round trip that is far more expensive than evaluating
the rules. The orders in a block therefore share a few keys, and a single-block order never accesses the map state.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Iterator

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import TimerValues

from stallkeeper.operators.fulfillment.bench_rules import (
    apply_slice_summary,
    summarize_slice,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_STEPS_FIELD = "steps array<struct<event_id: bigint, request: string, slot: int, label_ok: boolean>>"
INPUT_SCHEMA = f"order_id string, block bigint, required int, {_STEPS_FIELD}"
SUMMARY_SCHEMA = "order_id string, block bigint, events bigint, summary string"
SESSION_SCHEMA = "order_id string, events bigint, sessions bigint, finalized bigint, in_progress boolean, missing int"


class BlockSummaryProcessor(StatefulProcessor):
    """Summarizes each order's requests within a block, keyed by block and order shard.

    `steps` arrives as JSON. Requests are deduplicated by event ID.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._steps = handle.getValueState("steps", "by_order string")

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        rows_by_order = defaultdict(list)
        for row in rows:
            rows_by_order[row.order_id].append(row)

        (state_json,) = self._steps.get() or ("{}",)
        steps_by_order = json.loads(state_json)
        for order_id, order_rows in rows_by_order.items():
            stored_steps = steps_by_order.get(order_id, [])
            new_steps = (
                list(step.values())
                for row in order_rows
                for step in json.loads(row.steps)
            )
            steps_by_id = {step[0]: step for step in (*new_steps, *stored_steps)}
            if len(steps_by_id) > len(stored_steps):
                sorted_steps = steps_by_order[order_id] = [
                    steps_by_id[event_id] for event_id in sorted(steps_by_id)
                ]
                required = max(row.required for row in order_rows)
                summary = summarize_slice(
                    (*step[1:], required) for step in sorted_steps
                )
                yield Row(
                    order_id=order_id,
                    block=key[0],
                    events=len(sorted_steps),
                    summary=json.dumps(summary),
                )
        self._steps.update((json.dumps(steps_by_order),))


class OrderSessionProcessor(StatefulProcessor):
    """Combines block summaries into a packing session, keyed by order.

    The last block is held in value state along with the session state that precedes it. Only earlier blocks
    are in the map state, and in-order requests never read them.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._earlier = handle.getMapState(
            "summaries", "block bigint", "events bigint, summary string"
        )
        self._last = handle.getValueState(
            "last",
            "block bigint, size bigint, summary string, events bigint, finalized bigint, missing array<int>",
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        summaries = {row.block: (row.events, row.summary) for row in rows}
        last_block, size, summary, events, finalized, missing = self._last.get() or (
            min(summaries),
            0,
            None,
            0,
            0,
            None,
        )
        summaries.setdefault(last_block, (size, summary))
        blocks = sorted(summaries)
        for block in blocks[:-1]:
            self._earlier.updateValue((block,), summaries[block])

        if blocks[0] < last_block:
            blocks = [*sorted(block for (block,) in self._earlier.keys()), blocks[-1]]
            events, finalized, missing = 0, 0, None
        for block in blocks:
            size, summary = summaries.get(block) or self._earlier.getValue((block,))
            if block == blocks[-1]:
                self._last.update((block, size, summary, events, finalized, missing))
            missing, finalized_in_block = apply_slice_summary(
                json.loads(summary), missing
            )
            events = events + size
            finalized = finalized + finalized_in_block

        is_open = missing is not None
        counts = {
            "events": events,
            "sessions": finalized + is_open,
            "finalized": finalized,
        }
        yield Row(
            order_id=key[0],
            **counts,
            in_progress=is_open,
            missing=len(missing) if is_open else None,
        )
