"""Jobs that ingest and accept orders."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators.core.joins import filter_new_keys
from stallkeeper.operators.orders import documents, intake, legacy, status
from stallkeeper.plans import journal
from stallkeeper.plans.exchanges import build_acceptance_exchange
from stallkeeper.plans.inputs import read_all_json_files, read_new_json_files
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.plans.requests import update_outbox
from stallkeeper.session import materialize
from stallkeeper.sources.files import write_json_texts
from stallkeeper.sources.warehouse import Run

ACCEPTANCE_PROCESS = "OrderAcceptance"


@job
def import_orders(run: Run, pages_path: str | None = None) -> None:
    """Insert new feed orders that are awaiting shipment, and mark them accepted. Returns the inserted orders."""
    pages = read_new_json_files(run, "orders_page", pages_path, id_field="order_id")
    imported = run.save_result(
        intake.import_new_orders(run.read_if_present("shop_orders"), pages)
    )
    run.append(
        "shop_orders",
        imported.withColumns(
            dict.fromkeys(("created_at", "updated_at"), timestamp_literal(run.as_of))
        ),
    )
    run.append(
        "run_summaries",
        journal.with_audit_columns(run, intake.count_import_results(pages, imported)),
    )
    mark_imported(run, imported)


def mark_imported(run: Run, orders: DataFrame) -> None:
    """The marketplace lists only accepted orders as awaiting shipment, so they skip acceptance."""
    event_columns = {
        "status": lit(status.ACCEPTED),
        "notes": lit("Imported from the order feed."),
    }
    journal.append_status_events(
        run, orders.select("order_id").withColumns(event_columns)
    )


@job
def accept_orders(
    run: Run, max_polls: int = 3, event_time: datetime | None = None
) -> None:
    """Request acceptance of every pending order, and record the outcomes resolved by the responses so far.

    Orders that the marketplace has acknowledged but not yet confirmed get their next status poll. Status events
    are timestamped with `event_time`, defaulting to `run.as_of`.
    """
    exchange = build_acceptance_exchange(run, max_polls, run.save_result)
    requests = exchange.first_requests
    outcomes = exchange.outcomes
    run.replace("acceptance_requests", exchange.requests())

    has_failed = col("outcome") == status.ACCEPTANCE_FAILED
    journal.append_call_audit(run, outcomes, requests, exchange.answers.calls)
    journal.append_failures(
        run, outcomes.filter(has_failed), ACCEPTANCE_PROCESS, requests
    )
    journal.append_run_summary(
        run,
        outcomes,
        col("outcome").isin(status.ACCEPTED, status.CANCELLED),
        has_failed,
    )
    journal.append_outcome_events(run, outcomes, event_time)
    exchange.answers.carry_over(outcomes.filter(col("outcome") == status.PENDING))
    update_outbox(run, exchange)


@job
def migrate_legacy_orders(
    run: Run,
    pending_path: str | None = None,
    accepted_log_path: str | None = None,
    label_log_path: str | None = None,
) -> None:
    """Migrate the legacy JSON order lists and logs into the orders, order lines and status tables."""
    pending_files = read_new_json_files(
        run, "pending_orders", pending_path, id_field="order_id"
    )
    accepted_log = read_new_json_files(run, "accepted_log", accepted_log_path)
    logs = accepted_log.unionByName(
        read_new_json_files(run, "label_log", label_log_path), allowMissingColumns=True
    )

    orders = run.read_if_present("shop_orders")
    history = run.read_if_present("order_status_history")
    pending = materialize(legacy.parse_pending_documents(pending_files))
    migrated = legacy.get_latest_pending_documents(pending)
    lines = filter_new_keys(
        legacy.extract_pending_order_lines(pending),
        run.read("order_lines"),
        "order_line_id",
    )
    run.append("order_lines", lines)
    timestamps = {
        "created_at": coalesce("created_at", timestamp_literal(run.as_of)),
        "updated_at": timestamp_literal(run.as_of),
    }
    replacements = migrated.join(
        orders.select("order_id", "created_at"), "order_id", "left"
    )
    run.upsert("shop_orders", replacements.withColumns(timestamps))

    report = run.save_result(
        legacy.backfill_orders(orders, history, migrated, lines, logs)
    )
    status_changes = report.filter(~col("status").eqNullSafe(col("status_before")))
    journal.append_status_events(
        run,
        status_changes.withColumn("notes", lit("Migrated from the old order files.")),
    )


@job
def clear_shipped_orders(
    run: Run, pending_path: str | None = None, label_log_path: str | None = None
) -> None:
    """Remove orders that have a label from the pending order list. Returns the remaining orders.

    Without `pending_path`, the list is the orders retained by earlier runs plus newly landed files. The
    `pending_orders` export is rewritten only if at least one order was removed.
    """
    label_logs = read_all_json_files(run, "label_log", label_log_path)
    pending = materialize(
        legacy.parse_pending_documents(
            read_new_json_files(run, "pending_orders", pending_path)
        )
    )
    if pending_path is None:
        pending = pending.unionByName(run.read("pending_orders"))
    remaining = run.save_result(legacy.exclude_shipped_orders(pending, label_logs))
    if pending_path is None:
        run.replace("pending_orders", remaining)
    if remaining.count() < pending.count():
        run.export(
            "pending_orders", partial(write_json_texts, remaining, "raw_order_data")
        )


@repeatable_job
def build_order_lines(run: Run) -> None:
    """Rebuild the order lines table from the stored order documents."""
    run.replace(
        "order_lines", documents.build_order_line_table(run.read("shop_orders"))
    )
