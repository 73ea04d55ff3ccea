"""Jobs that replay packing station requests and post component usage for packed orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from stallkeeper.operators.catalogue.inventory import compute_component_demand
from stallkeeper.operators.core.joins import semi_join, filter_new_keys
from stallkeeper.operators.fulfillment import sessions, usage
from stallkeeper.operators.fulfillment.work_orders import build_order_requirements
from stallkeeper.operators.orders.documents import explode_order_lines
from stallkeeper.plans.inputs import read_rows_from_new_files
from stallkeeper.plans.jobs import repeatable_job
from stallkeeper.session import materialize
from stallkeeper.sources.warehouse import Run


@repeatable_job
def replay_packing_sessions(run: Run) -> None:
    """Compute the result of every packing station request, and overwrite the finalized and open session tables."""
    requirements = materialize(
        build_order_requirements(
            run.read("shop_orders"), run.read("catalogue_products")
        )
    )
    scan_results = run.save_result(
        sessions.classify_scans(
            sessions.deduplicate_requests(run.read("scan_events")), requirements
        )
    )
    run.replace("finalized_sessions", scan_results.filter(col("result") == "finalized"))
    run.replace("open_sessions", sessions.open_sessions(scan_results, requirements))


@repeatable_job
def post_component_usage(run: Run) -> None:
    """Post component withdrawals for newly packed orders. Returns the rows written, with running totals.

    Only orders with new requests, or that could not be posted earlier, are replayed. An order's posted units stay
    fixed even if a bill of materials changes later. Running totals follow the event order of the packing station
    requests, including late-arriving ones.
    """
    updated_order_ids = (
        read_rows_from_new_files(run, "scan_events").select("order_id").dropna()
    )
    affected_order_ids = materialize(
        updated_order_ids.union(run.read("unbooked_orders")).distinct()
    )
    orders, events, existing = (
        semi_join(run.read(table), affected_order_ids, "order_id")
        for table in ("shop_orders", "scan_events", "component_withdrawals")
    )
    requirements, existing = map(
        materialize,
        (build_order_requirements(orders, run.read("catalogue_products")), existing),
    )
    scan_results = sessions.classify_scans(
        sessions.deduplicate_requests(events), requirements
    )
    packed = materialize(usage.get_packed_orders(scan_results, events))

    unposted = materialize(filter_new_keys(packed, existing, "order_id"))
    listings = run.read("shop_listings")
    lines = explode_order_lines(semi_join(orders, unposted, "order_id"))
    lines = materialize(lines.select("order_id", "line_no", "sku", "quantity"))
    retained_lines = filter_new_keys(run.read("unbooked_lines"), unposted, "order_id")
    run.replace(
        "unbooked_lines",
        retained_lines.unionByName(usage.unbooked_lines(lines, listings)),
    )

    demand = compute_component_demand(lines, listings).drop("lines")
    withdrawals = materialize(
        existing.select(demand.columns).union(demand).join(packed, "order_id")
    )
    unresolved = filter_new_keys(
        affected_order_ids, requirements.filter(col("requires").isNotNull()), "order_id"
    )
    run.replace(
        "unbooked_orders",
        unresolved.union(
            filter_new_keys(unposted, withdrawals, "order_id").select("order_id")
        ),
    )
    _replace_withdrawals(run, existing.select(withdrawals.columns), withdrawals)


def _replace_withdrawals(run: Run, existing: DataFrame, updated: DataFrame) -> None:
    """Replace `existing` withdrawals with `updated`, recomputing running totals from the first changed event onward."""
    changed = existing.subtract(updated).union(updated.subtract(existing))
    needs_recompute = col("event_id") >= lit(changed.agg(F.min("event_id")).first()[0])
    superseded = (
        run.read("component_withdrawals")
        .filter(needs_recompute)
        .select(updated.columns)
    )
    replacements = materialize(
        filter_new_keys(superseded, existing, "order_id").unionByName(
            updated.filter(needs_recompute)
        )
    )

    reversals = superseded.withColumn("units", -col("units"))
    opening_totals = materialize(
        usage.sum_component_units(run.read("component_usage"), reversals)
    )
    run.upsert(
        "component_withdrawals",
        run.save_result(usage.with_running_totals(replacements, opening_totals)),
        superseded,
    )
    run.replace(
        "component_usage", usage.sum_component_units(opening_totals, replacements)
    )
