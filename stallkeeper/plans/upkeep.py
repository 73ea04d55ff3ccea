"""Data maintenance jobs: file ingestion, data quality checks and table compaction."""

from functools import partial

from pyspark.sql.functions import col

from stallkeeper.functions.times import timestamp_literal
from stallkeeper.operators import quality
from stallkeeper.operators.core.joins import lookup_join, filter_new_keys
from stallkeeper.operators.core.sequences import with_serial_ids
from stallkeeper.plans import journal
from stallkeeper.plans.inputs import read_new_files
from stallkeeper.plans.jobs import repeatable_job
from stallkeeper.session import materialize
from stallkeeper.sources import landed, landing
from stallkeeper.sources.files import write_json_documents
from stallkeeper.sources.warehouse import Run


@repeatable_job
def land_files(
    run: Run, kind: str, path: str, page_bytes: int = landing.PAGE_BYTES
) -> None:
    """Ingest new and modified files under `path` into `landed_files`, oldest first. Returns the assigned ids.

    A file that is compressed or larger than `page_bytes` is split into pages of about that size, with consecutive ids.
    In a delimited file, a line with an unclosed quote is quarantined and the rest of the file is ingested.
    """
    folder = landing.LandingFolder(run.spark, kind, path, page_bytes)
    key_columns = ["modified_at", "path", "kind"]
    new_files = materialize(
        filter_new_keys(folder.listing(), run.read("landed_paths"), key_columns)
    )
    pages = folder.pages(new_files, journal.make_quarantine_handler(run, kind))
    order_by = [*key_columns, "page_no"]
    existing_files = run.read_if_present("landed_files")
    page_keys = materialize(pages.select(*order_by, "part_key"))
    page_ids = run.save_result(
        with_serial_ids(page_keys, "file_id", order_by, existing_files)
    )
    run.append("landed_paths", page_ids)
    pages_with_ids = lookup_join(
        pages.select("path", "page_no", "body"), page_ids, ["path", "page_no"]
    )
    run.append(
        "landed_files",
        pages_with_ids.withColumn("landed_at", timestamp_literal(run.as_of)),
    )


@repeatable_job
def audit_landed_json(run: Run) -> None:
    """Validate every landed JSON file, and quarantine the newly landed ones that fail."""
    audit = run.save_result(quality.audit_json_files(run.read("landed_files")))
    failures = audit.filter(col("verdict") != "ok").select(
        "file_id", col("verdict").alias("reason")
    )
    invalid_files = lookup_join(
        read_new_files(run, *landed.JSON_KINDS), failures, "file_id"
    )
    journal.quarantine(run, invalid_files.withColumnRenamed("body", "content"))


@repeatable_job
def check_constraints(run: Run) -> None:
    """Overwrite the table of key, unique, not-null and length constraint violations, and export the count per rule."""
    input_dfs = (
        run.read(table)
        for table in (
            "shop_orders",
            "order_status_history",
            "shipments",
            "support_messages",
        )
    )
    rules = quality.build_shop_rules()
    violations = run.replace_and_read(
        "constraint_violations",
        quality.constraint_violations(
            quality.prepare_tables_for_validation(*input_dfs), rules
        ),
    )
    run.export(
        "violations_per_rule",
        partial(write_json_documents, quality.violations_per_rule(violations, rules)),
    )


@repeatable_job
def compact_table(run: Run, table: str) -> None:
    """Compact a table's appended files into a few files sorted by key, without changing its rows."""
    run.compact(table)
