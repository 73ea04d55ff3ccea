"""Jobs that process the marketplace's order export."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stallkeeper.operators.shipping import courier, manifest
from stallkeeper.operators.shipping import export as order_export
from stallkeeper.plans import journal
from stallkeeper.plans.inputs import read_new_files
from stallkeeper.plans.jobs import job
from stallkeeper.plans.shipping import store_courier_answers
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig
from stallkeeper.sources.files import (
    has_content,
    read_named_columns,
    read_order_export,
    write_delimited,
)
from stallkeeper.sources.schemas import EXPORT_HEADERS, SKU_MAPPING_HEADERS
from stallkeeper.sources.warehouse import Run


@job
def ingest_order_exports(run: Run) -> None:
    """Incrementally load landed export files into the `order_export` table. Returns the rows from the new files.

    The first non-empty batch replaces the source table and later batches are appended, so the table
    contents do not depend on how often the job runs.
    """
    files = read_new_files(run, *order_export.SEPARATORS)
    journal.quarantine(run, order_export.find_invalid_export_files(files))
    rows = run.save_result(order_export.parse_export_files(files))
    if new_count := rows.count():
        previous_count = run.cursor("rows") or 0
        (run.append if previous_count else run.replace)("order_export", rows)
        run.move_cursor("rows", previous_count + new_count)


@job
def export_courier_manifest(
    run: Run,
    sender: SenderConfig = SenderConfig(),
    export_path: str | None = None,
    separator: str = ",",
    mapping_path: str | None = None,
) -> None:
    """Overwrite the courier's import file with the order export rows, and append them to the manifest history.

    Address mismatches and previously exported orders are reported but not filtered out.
    """
    export = _load_order_export(run, export_path, separator)
    run.export(
        "address_mismatches",
        partial(write_delimited, order_export.address_mismatches(export)),
    )

    mapping = _load_sku_mapping(run, mapping_path)
    rows = run.save_result(
        manifest.build_manifest_rows(manifest.remap_skus(export, mapping), run.as_of)
    )
    carrier_manifest = manifest.build_carrier_manifest(rows, sender)
    run.export("courier_manifest", partial(write_delimited, carrier_manifest))
    run.append(
        "manifest_history",
        manifest.build_export_history_rows(carrier_manifest, run.as_of),
    )

    history = (
        run.read("manifest_history")
        .drop("manifest_row")
        .unionByName(manifest.parse_export_history(run.read_if_present("landed_files")))
    )
    run.export(
        "already_exported",
        partial(write_delimited, manifest.already_exported(export, history)),
    )


@job
def label_order_export(
    run: Run,
    sender: SenderConfig = SenderConfig(),
    export_path: str | None = None,
    separator: str = "\t",
) -> None:
    """Request courier labels for export rows awaiting shipment, and write the export back with statuses and PINs.

    The export is overwritten only if at least one row was shipped.
    """
    export = _load_order_export(run, export_path, separator)
    consignments = courier.consignments_from_export(export)
    run.replace(
        "export_courier_requests",
        courier.build_courier_shipment_requests(consignments, sender, run.as_of),
    )

    results = materialize(
        courier.get_export_label_results(export, run.read("api_calls"))
    )
    valid_labels = results.filter("usable")
    store_courier_answers(run, valid_labels, valid_labels)
    updated = run.save_result(courier.update_order_export(export, results))
    outcome = col("outcome")
    journal.append_run_summary(
        run,
        updated.filter(outcome.isNotNull()),
        outcome == order_export.SHIPPED,
        outcome == order_export.FAILED,
    )

    if not valid_labels.isEmpty():
        rows = updated.drop("label_file", "outcome")
        run.export(
            "order_export",
            partial(write_delimited, rows, separator=separator, headers=EXPORT_HEADERS),
        )
        if export_path is None:
            run.replace("order_export", rows)


def _load_order_export(run: Run, path: str | None, separator: str) -> DataFrame:
    """Load the export from `path`, or else the table. The file feeds several outputs, so it is parsed only once."""
    if path is None:
        return run.read("order_export")
    return materialize(
        read_order_export(
            run.spark,
            path,
            separator,
            journal.make_quarantine_handler(run, "order_export"),
        )
    )


def _load_sku_mapping(run: Run, path: str | None) -> DataFrame:
    """Load the SKU mapping from the CSV at `path`, or else all landed files. A missing or empty file yields no rows."""
    if path is not None and has_content(run.spark, path):
        rows = read_named_columns(
            run.spark,
            path,
            SKU_MAPPING_HEADERS,
            journal.make_quarantine_handler(run, "sku_mapping"),
        )
        return manifest.get_latest_sku_mappings(rows, "line_no")
    return manifest.sku_mapping(
        run.read_if_present("landed_files").filter(lit(path is None))
    )
