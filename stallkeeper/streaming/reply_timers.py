"""Per-thread state and timers for scheduling auto-replies. Times are in microseconds unless marked as ms."""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby, zip_longest

from pyspark import cloudpickle
from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from stallkeeper.operators.support.replies import DUE, NOT_NEEDED, WAITING

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

INPUT_SCHEMA = "thread_id string, sent bigint, message_id bigint, is_customer boolean, clock bigint"
DECISION_SCHEMA = (
    "thread_id string, template int, due bigint, message_id bigint, state string"
)

# (sent, message_id, is_customer)
Message = tuple[int, int, bool]


class ReplyTimerProcessor(StatefulProcessor):
    """Emits a thread's decisions for both templates when a message arrives, however late, or its timer expires."""

    def __init__(self, delay: int):
        self._delay = delay

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._thread = handle.getValueState(
            "thread",
            "messages array<struct<sent: bigint, message_id: bigint, is_customer: boolean>>, timer bigint",
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        if new_rows := [row for row in rows if row.sent is not None]:
            stored_messages, timer_ms = self._thread.get() or ([], None)
            if timer_ms is not None:
                self._handle.deleteTimer(timer_ms)
            messages = [
                *map(tuple, stored_messages),
                *((row.sent, row.message_id, row.is_customer) for row in new_rows),
            ]
            yield from self._decide(
                key,
                select_relevant_messages(messages, self._delay),
                max(row.clock for row in new_rows),
                timerValues,
            )

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator[Row]:
        stored_messages, _ = self._thread.get()
        yield from self._decide(
            key,
            list(map(tuple, stored_messages)),
            1000 * expiredTimerInfo.getExpiryTimeInMs(),
            timerValues,
        )

    def _decide(
        self, key: tuple, messages: list[Message], clock: int, timer_values: TimerValues
    ) -> list[Row]:
        """Return the thread's decisions, save its state and register one timer for the next pending due time."""
        now = max(clock, 1000 * timer_values.getCurrentWatermarkInMs())
        decisions = []
        for template, (due, message_id) in enumerate(
            find_first_timeouts(messages, self._delay), 1
        ):
            state = NOT_NEEDED if due is None else DUE if due <= now else WAITING
            decisions.append(
                Row(
                    thread_id=key[0],
                    template=template,
                    due=due,
                    message_id=message_id,
                    state=state,
                )
            )
        timer_ms = min(
            (-(-row.due // 1000) for row in decisions if row.state == WAITING),
            default=None,
        )
        if timer_ms is not None:
            self._handle.registerTimer(timer_ms)
        self._thread.update((messages, timer_ms))
        return decisions


def select_relevant_messages(messages: Iterable[Message], delay: int) -> list[Message]:
    """Return the messages that `replies.select_timer_messages` keeps, sorted and deduplicated."""
    sorted_messages = sorted(set(messages))
    buckets = (
        list(bucket)
        for _, bucket in groupby(sorted_messages, lambda message: message[0] // delay)
    )
    boundary_messages = {
        message for bucket in buckets for message in (bucket[0], bucket[-1])
    }
    return sorted(
        boundary_messages.union(
            [message for message in sorted_messages if message[2]][:2]
        )
    )


def find_first_timeouts(
    messages: list[Message], delay: int
) -> list[tuple[int | None, int | None]]:
    """Return the due time and triggering message ID for each template.

    A customer message times out when no other message follows within `delay`. Template 1 is due at the first
    timeout, and template 2 at the first timeout from the second customer message onward.
    """
    timeouts, customer_message_count = {}, 0
    for (sent, message_id, is_customer), next_message in zip_longest(
        messages, messages[1:]
    ):
        customer_message_count += is_customer
        if is_customer and (next_message is None or next_message[0] >= sent + delay):
            for template in range(min(customer_message_count, 2)):
                timeouts.setdefault(template, (sent + delay, message_id))
    return [timeouts.get(template, (None, None)) for template in range(2)]
