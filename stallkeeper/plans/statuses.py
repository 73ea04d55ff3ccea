"""Maintain a snapshot of each order's current status, so that jobs need not aggregate the full history.

`current_status` holds each order's latest event up to a high-water mark id. The history is append-only,
so the snapshot plus the events after that id always give the correct status, however stale the snapshot is.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit, unix_micros

from stallkeeper.operators.orders import status
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.session import materialize
from stallkeeper.sources.shared_history import HISTORY_TABLE, HistoryIdOffsets
from stallkeeper.sources.warehouse import Run

_EVENT_COLUMNS = ("status", "changed_at", "history_id")


@job
def refresh_current_status(run: Run) -> None:
    """Incrementally update `current_status` with the events since the last run. Returns the last event's id."""
    last_id = (
        run.save_result(
            read_history_tail(run).agg(F.max("history_id").alias("history_id"))
        )
        .first()
        .history_id
    )
    if last_id is None or last_id == _last_processed_history_id(run):
        return
    latest = status.get_latest_status(
        read_history_tail(run).filter(col("history_id") <= last_id), _EVENT_COLUMNS
    ).drop("events")
    if _last_processed_history_id(run) is not None:
        latest = materialize(latest)
        latest = status.get_latest_status(
            run.look_up("current_status", latest).unionByName(latest), _EVENT_COLUMNS
        )
    run.upsert("current_status", latest)
    run.move_cursor("history_id", last_id)


@repeatable_job
def take_in_status_events(run: Run) -> None:
    """Ingest the status events that external systems have delivered since the last run, each under a unique id.

    Returns the maximum `delivered_id` and the latest timestamp, `newest_micros`, over all events ever delivered.
    """
    save_numbering(run, store_external_events(run))
    last_delivered_id = run.cursor("delivered_id")
    source_events = run.warehouse.source.read(HISTORY_TABLE)
    new_events = (
        source_events
        if last_delivered_id is None
        else source_events.filter(col("history_id") > last_delivered_id)
    )
    max_exprs = {
        "delivered_id": F.max("history_id"),
        "newest_micros": unix_micros(F.max("changed_at")),
    }
    high_water_marks = new_events.agg(
        *(
            greatest(expr, lit(run.cursor(name))).alias(name)
            for name, expr in max_exprs.items()
        )
    )
    for name, position in run.save_result(high_water_marks).first().asDict().items():
        if position is not None:
            run.move_cursor(name, position)


def store_external_events(run: Run) -> HistoryIdOffsets:
    """Store external events that arrived after job-written events. The caller must save the returned id offsets."""
    offsets = HistoryIdOffsets.from_cursors(run.start.cursors)
    if offsets is None:
        last_id = (
            read_history_tail(run)
            .agg(coalesce(F.max("history_id"), lit(-1)))
            .first()[0]
        )
        return HistoryIdOffsets(last_id, last_id, max(last_id, 0))
    external_events = run.read_if_present(HISTORY_TABLE).filter(
        col("history_id") >= offsets.last_id + 1
    )
    last_delivered_id, last_id = external_events.agg(
        F.max("delivered_id"), F.max("history_id")
    ).first()
    if last_delivered_id is None:
        return offsets
    run.append(HISTORY_TABLE, external_events)
    return HistoryIdOffsets(offsets.unchanged, last_delivered_id, last_id)


def save_numbering(run: Run, offsets: HistoryIdOffsets) -> None:
    for name, position in offsets._asdict().items():
        run.move_cursor(name, position, owner=HISTORY_TABLE)


def read_history_tail(run: Run, since: datetime | None = None) -> DataFrame:
    """Read the history starting at the last event that `current_status` covers. Older files are pruned by id range."""
    history = run.read_if_present(HISTORY_TABLE, since)
    last_processed_id = _last_processed_history_id(run)
    return (
        history
        if last_processed_id is None
        else history.filter(col("history_id") >= last_processed_id)
    )


def read_queue_events(run: Run, queue_status: str) -> DataFrame:
    """Read the events needed to determine which orders currently have `queue_status`."""
    if _last_processed_history_id(run) is None:
        return run.read(HISTORY_TABLE)
    snapshot = run.read("current_status")
    recent_events = materialize(
        read_history_tail(run).select("order_id", *_EVENT_COLUMNS)
    )
    queued_orders = snapshot.filter(col("status") == queue_status)
    changed_orders = run.look_up("current_status", recent_events)
    return recent_events.unionByName(queued_orders).unionByName(changed_orders)


def read_latest_event_candidates(run: Run, since: datetime | None = None) -> DataFrame:
    """Read each order's latest event, along with some older ones. Events before `since` may be omitted."""
    return (
        read_history_tail(run, since)
        .select("order_id", *_EVENT_COLUMNS)
        .unionByName(run.read("current_status"))
    )


def _last_processed_history_id(run: Run) -> int | None:
    return run.cursor("history_id", owner=refresh_current_status.name)
