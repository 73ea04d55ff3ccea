"""Writers for the shared log tables: status history, call audit, failures, run summaries and rejected input."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, col, count, count_if, explode, lit, when

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import semi_join, lookup_join, filter_new_keys
from stallkeeper.operators.core.sequences import with_row_number
from stallkeeper.operators.orders import status
from stallkeeper.operators.orders.calls import effective_status_code
from stallkeeper.plans.statuses import (
    read_latest_event_candidates,
    save_numbering,
    store_external_events,
)
from stallkeeper.sources import landed
from stallkeeper.sources.shared_history import HISTORY_TABLE
from stallkeeper.sources.warehouse import Run


def append_status_events(
    run: Run,
    events: DataFrame,
    order: Sequence[str] = ("order_id",),
    event_time: datetime | None = None,
) -> None:
    """Append events (`order_id`, `status`, `notes`) to the history as their orders' latest status. Call once per run.

    Events are timestamped with `event_time`, defaulting to `run.as_of`. If an order already has an event that sorts
    later (a later or null timestamp), the new event reuses that timestamp and its higher id breaks the tie.
    """
    numbering = store_external_events(run)
    timestamp = event_time or run.as_of
    is_later = col("changed_at").isNull() | (
        col("changed_at") > timestamp_literal(timestamp)
    )
    later_events = status.get_latest_status(
        read_latest_event_candidates(run, since=timestamp).filter(is_later),
        ("changed_at",),
    )
    event_columns = {
        "history_id": col("history_id") + numbering.last_id,
        "changed_at": when(
            col("events").isNull(), timestamp_literal(timestamp)
        ).otherwise(col("changed_at")),
        "delivered_id": lit(None),
        "job": lit(run.job),
    }
    rows = with_row_number(events, "history_id", list(order)).select(
        "history_id", "order_id", "status", "notes"
    )
    run.append(
        HISTORY_TABLE,
        rows.join(later_events, "order_id", "left").withColumns(event_columns),
    )
    save_numbering(run, numbering._replace(last_id=numbering.last_id + events.count()))


def append_outcome_events(
    run: Run, outcomes: DataFrame, event_time: datetime | None = None
) -> None:
    """Append a status event for every non-pending `outcome`."""
    resolved = outcomes.filter(col("outcome") != status.PENDING)
    events = resolved.withColumnsRenamed({"outcome": "status", "details": "notes"})
    append_status_events(run, events, event_time=event_time)


def append_call_audit(
    run: Run, outcomes: DataFrame, requests: DataFrame, calls: DataFrame
) -> None:
    """Audit the `calls` referenced by the outcomes' `call_ids`, once each, along with their request payloads."""
    new_call_ids = filter_new_keys(
        outcomes.select(explode("call_ids").alias("call_id")),
        run.read("call_audit"),
        "call_id",
    )
    calls = semi_join(calls, new_call_ids, "call_id")
    payloads = requests.groupBy(col("order_id").alias("related_id"), "endpoint").agg(
        F.min("body").alias("request_payload")
    )
    audit_rows = calls.join(payloads, ["related_id", "endpoint"], "left")
    run.append(
        "call_audit",
        with_audit_columns(
            run, audit_rows.withColumn("status_code", effective_status_code())
        ),
    )


def append_failures(
    run: Run,
    failed: DataFrame,
    process: str | Column,
    payloads: DataFrame,
    payload_column: str = "body",
) -> None:
    """Record `failed` outcomes for manual review, each with its order's `payload_column` value.

    An order may fail again in a later run. That counts as a new failure only if it comes from a new call.
    """
    payloads = lookup_join(
        payloads, failed.select("order_id").distinct(), "order_id", "left_semi"
    )
    enriched = failed.join(
        payloads.groupBy("order_id").agg(F.min(payload_column).alias("payload")),
        "order_id",
        "left",
    )
    failures = enriched.withColumns(
        {
            "related_id": col("order_id"),
            "process_name": lit(process),
            "call_id": array_max("call_ids"),
        }
    )
    new_failures = filter_new_keys(
        failures, run.read("process_failures"), ["process_name", "call_id"]
    )
    run.append("process_failures", with_audit_columns(run, new_failures))


def append_run_summary(
    run: Run, df: DataFrame, is_success: Column, is_failure: Column
) -> None:
    """Append the run's total, succeeded and failed row counts. The remaining rows are pending."""
    counts = df.agg(
        count("*").alias("found"),
        count_if(is_success).alias("succeeded"),
        count_if(is_failure).alias("failed"),
    )
    run.append("run_summaries", with_audit_columns(run, counts))


def quarantine(run: Run, df: DataFrame) -> None:
    """Append invalid input to the quarantine table with its `kind`, `reason`, `content` and any source location."""
    missing_columns = {
        name: lit(None)
        for name in ("file_id", "record_no", "record_key")
        if name not in df.columns
    }
    run.append("quarantine", with_audit_columns(run, df.withColumns(missing_columns)))


def make_quarantine_handler(run: Run, kind: str) -> Callable[[DataFrame], None]:
    """Return a callback that file readers use to quarantine malformed records."""
    return lambda malformed: quarantine(run, malformed.withColumn("kind", lit(kind)))


def quarantine_once(
    run: Run,
    df: DataFrame,
    kind: str | Column,
    reason: str | Column,
    key: str,
    content: str,
) -> None:
    """Quarantine rows identified by the `key` column, skipping those already quarantined for the same reason."""
    key_columns = {
        "kind": lit(kind),
        "record_key": col(key).cast("string"),
        "reason": lit(reason),
    }
    entries = df.withColumns({**key_columns, "content": col(content)})
    quarantine(run, filter_new_keys(entries, run.read("quarantine"), list(key_columns)))


def quarantine_json(
    run: Run, files: DataFrame, kind: str, id_field: str | None = None
) -> None:
    """Quarantine unparseable JSON files of `kind` and, if `id_field` is given, records missing that field."""
    quarantine(run, landed.find_invalid_json(files, kind, id_field))


def reject_commands(run: Run, commands: DataFrame) -> None:
    """Append commands with a non-null `reason` to `rejected_commands`."""
    run.append(
        "rejected_commands",
        with_audit_columns(run, commands.filter(col("reason").isNotNull())),
    )


def with_audit_columns(run: Run, df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"job": lit(run.job), "recorded_at": timestamp_literal(run.as_of)}
    )
