"""A single ID sequence for the status history, which both jobs and upstream systems append to.

Upstream systems continue their own sequence in the source table, unaware of the IDs that jobs assign. Any
event they deliver after the first job-written event is therefore renumbered to follow all stored events, and
keeps its original ID in `delivered_id`. Readers see the new ID immediately. The next job that appends an event
persists the renumbered event under that same ID.
"""

from collections.abc import Mapping
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

HISTORY_TABLE = "order_status_history"


class HistoryIdOffsets(NamedTuple):
    """Source IDs up to `unchanged` are kept as is. Later IDs up to `stored` have a persisted, renumbered copy."""

    unchanged: int
    stored: int
    last_id: int

    @classmethod
    def from_cursors(cls, cursors: Mapping[str, int]) -> Self | None:
        """Load the offsets from `cursors`, or return None if no job has appended an event yet."""
        offsets = [cursors.get(f"{HISTORY_TABLE}/{name}") for name in cls._fields]
        return None if None in offsets else cls(*offsets)

    def without_stored(self, source_events: DataFrame) -> DataFrame:
        """Return the `source_events` that have no persisted copy, with their final IDs."""
        source_id = col("history_id")
        id_columns = {
            "history_id": source_id + (self.last_id - self.stored),
            "delivered_id": source_id,
        }
        new_events = source_events.filter(source_id >= self.stored + 1).withColumns(
            id_columns
        )
        return source_events.filter(source_id <= self.unchanged).unionByName(new_events)
