"""The packing session state machine, and the Arrow UDFs that run it over slices of events.

Whether a finalize request closes a session depends on the results of earlier ones, so the logic cannot
be expressed as a window function. The session state is the set of required barcodes not yet scanned,
identified by slot (1-based position in the work order), or None if no session is open.
"""

import sys
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Session = frozenset[int] | None

NO_WORK_ORDER = -1
STEP_COLUMNS = ("request", "slot", "label_ok", "required")
SUMMARY_SCHEMA = """
    order_id string, slice int, scanned array<int>, if_closed struct<leaves: array<int>, finalized: bigint>,
    endings array<struct<scanned: array<int>, leaves: array<int>, finalized: bigint>>"""

_SLOTS_TYPE = pa.list_(pa.int32())
_OUTCOME_FIELDS = {"leaves": _SLOTS_TYPE, "finalized": pa.int64()}
_SUMMARY_ARROW_SCHEMA = pa.schema(
    {
        "order_id": pa.string(),
        "slice": pa.int32(),
        "scanned": _SLOTS_TYPE,
        "if_closed": pa.struct(_OUTCOME_FIELDS),
        "endings": pa.list_(pa.struct({"scanned": _SLOTS_TYPE, **_OUTCOME_FIELDS})),
    }
)


def answer(
    missing_slots: Session,
    request: str | None,
    slot: int,
    label_ok: bool,
    num_required: int,
) -> tuple[Session, str]:
    """Apply one request and return the new session state and the result shown at the bench."""
    if request is None:
        return missing_slots, "bad_request"
    if request in ("start", "open"):
        if missing_slots is not None:
            return missing_slots, "conflict" if request == "start" else "resumed"
        return (
            (None, "not_found")
            if num_required == NO_WORK_ORDER
            else (frozenset(range(1, num_required + 1)), "started")
        )
    if missing_slots is None:
        return None, "not_started"
    if request == "scan":
        if slot in missing_slots:
            return missing_slots - {slot}, "success"
        return missing_slots, "duplicate" if slot else "fail"
    if missing_slots:
        return missing_slots, "incomplete"
    return (None, "finalized") if label_ok else (missing_slots, "label_failed")


def summarize_slice(steps: Iterable[tuple]) -> dict:
    """Summarize how a slice of an order's steps transforms any initial session state, without enumerating states.

    An initially open session closes at the first valid finalize after the slice has scanned all of its
    missing slots. Later steps are independent of the initial state. The scanned set only grows, so there
    is at most one such ending per required barcode, plus one.
    """

    def apply_step(outcome: tuple[Session, int], step: tuple) -> tuple[Session, int]:
        session, result = answer(outcome[0], *step)
        return session, outcome[1] + (result == "finalized")

    def outcome_to_dict(outcome: tuple[Session, int]) -> dict:
        return {"leaves": _session_to_slots(outcome[0]), "finalized": outcome[1]}

    scanned_slots, outcome_if_closed, endings = frozenset(), (None, 0), {}
    for step in steps:
        outcome_if_closed = apply_step(outcome_if_closed, step)
        endings = {
            slots: apply_step(outcome, step) for slots, outcome in endings.items()
        }
        request, slot, label_ok, _ = step
        if request == "scan" and slot:
            scanned_slots |= {slot}
        elif request == "finalize" and label_ok:
            endings.setdefault(scanned_slots, (None, 1))
    ending_records = [
        {"scanned": _session_to_slots(slots), **outcome_to_dict(outcome)}
        for slots, outcome in endings.items()
    ]
    return {
        "scanned": _session_to_slots(scanned_slots),
        "if_closed": outcome_to_dict(outcome_if_closed),
        "endings": ending_records,
    }


def apply_slice_summary(
    summary: dict, missing_slots: list[int] | None
) -> tuple[list[int] | None, int]:
    """Apply a slice summary to an initial state, returning the final state and the number of finalized sessions."""
    matching_endings = (
        ending
        for ending in summary["endings"]
        if set(missing_slots).issubset(ending["scanned"])
    )
    outcome = (
        summary["if_closed"] if missing_slots is None else next(matching_endings, None)
    )
    if outcome is None:
        return sorted(set(missing_slots).difference(summary["scanned"])), 0
    return outcome["leaves"], outcome["finalized"]


def summarize_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply `summarize_slice` to the sorted events of each slice."""
    rows = (row for batch in batches for row in _iter_keyed_steps(batch))
    for (order_id, slice_id), events in groupby(rows, key=itemgetter(0)):
        summary = {
            "order_id": order_id,
            "slice": slice_id,
            **summarize_slice(step for _, step in events),
        }
        yield pa.RecordBatch.from_pylist([summary], _SUMMARY_ARROW_SCHEMA)


def chain_slices(summaries: pa.Table) -> pa.Table:
    """Compute the initial session state of each slice of one order by applying its summaries in sequence."""
    summaries = summaries.sort_by("slice")
    missing_slots, initial_states = None, []
    for summary in summaries.to_pylist():
        initial_states.append(missing_slots)
        missing_slots, _ = apply_slice_summary(summary, missing_slots)
    return summaries.select(["order_id", "slice"]).append_column(
        "entering", pa.array(initial_states, _SLOTS_TYPE)
    )


def replay_slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replay each slice's sorted events from its initial session state, producing one result per event."""
    current_key, missing_slots = None, None
    for batch in batches:
        results, missing_counts = [], []
        initial_states = batch.column("entering")
        for index, (slice_key, step) in enumerate(_iter_keyed_steps(batch)):
            if slice_key != current_key:
                current_key = slice_key
                missing_slots = _slots_to_session(initial_states[index].as_py())
            missing_slots, result = answer(missing_slots, *step)
            results.append(result)
            missing_counts.append(None if missing_slots is None else len(missing_slots))
        result_batch = batch.select(["event_id", "order_id", "slot"]).append_column(
            "result", pa.array(results, pa.string())
        )
        yield result_batch.append_column(
            "missing", pa.array(missing_counts, pa.int32())
        )


def _iter_keyed_steps(batch: pa.RecordBatch) -> Iterator[tuple[tuple, tuple]]:
    """Iterate over `((order_id, slice), step)` pairs. Converting via NumPy is much faster than `to_pylist`."""
    order_ids, slice_ids, *step_columns = (
        batch.column(name).to_numpy(zero_copy_only=False).tolist()
        for name in ("order_id", "slice", *STEP_COLUMNS)
    )
    return zip(zip(order_ids, slice_ids), zip(*step_columns))


def _slots_to_session(slots: list[int] | None) -> Session:
    return None if slots is None else frozenset(slots)


def _session_to_slots(session: Session) -> list[int] | None:
    return None if session is None else sorted(session)
