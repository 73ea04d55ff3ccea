"""Queries for shipping labels, tracking, manifests and cancellations."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from stallkeeper.operators.orders import status
from stallkeeper.operators.shipping import export, manifest, postal, tracking
from stallkeeper.plans import exports as export_jobs
from stallkeeper.plans import requests
from stallkeeper.plans import shipping as jobs
from stallkeeper.plans.cancellations import cancel_shipments, request_cancellations
from stallkeeper.queries import (
    DEFAULT_AS_OF,
    DataSource,
    read_tables,
    create_temp_warehouse,
)
from stallkeeper.settings import SenderConfig


def postal_label_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Create and validate postal labels for shippable orders, and return the outcome per order."""
    outcomes = jobs.create_postal_labels(create_temp_warehouse(spark, data), as_of)
    return outcomes.select(
        "order_id", "outcome", "attempts", "tracking_pin", "label_url", "failed_process"
    )


def postal_shipment_requests(
    spark: SparkSession, data: DataSource, sender: SenderConfig = SenderConfig()
) -> DataFrame:
    """Build the postal carrier's XML request for each shippable order."""
    shippable_orders = status.get_shippable_orders(
        *read_tables(spark, data, "shop_orders", "order_status_history", "shipments")
    )
    return postal.build_postal_shipment_requests(shippable_orders, sender)


def postal_response_fields(spark: SparkSession, data: DataSource) -> DataFrame:
    """Parse the postal carrier's logged XML responses into columns."""
    return postal.extract_postal_response_fields(*read_tables(spark, data, "api_calls"))


def label_content_validation(spark: SparkSession, data: DataSource) -> DataFrame:
    """Validate each fetched postal label against its order."""
    return postal.validate_label_content(
        *read_tables(spark, data, "api_calls", "shop_orders")
    )


def unused_postal_labels(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return postal labels that were paid for but are not linked to any shipment."""
    return postal.find_unused_postal_labels(
        *read_tables(spark, data, "api_calls", "shipments")
    )


def tracking_update_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Report labelled shipments to the marketplace, and return the outcome per shipment."""
    return jobs.update_tracking(create_temp_warehouse(spark, data), as_of).drop(
        "details", "call_ids", "last_called_at"
    )


def followup_request_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the next status polls and mark-as-shipped requests."""
    followups = requests.request_followups(create_temp_warehouse(spark, data), as_of)
    return followups.select(
        "order_id",
        "endpoint",
        "method",
        "path",
        "attempt",
        "after_call_id",
        "not_before",
    )


def label_retry_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write and return the next label request attempt for each order whose carrier returned no usable label."""
    retries = requests.request_label_retries(create_temp_warehouse(spark, data), as_of)
    carrier = col("service").alias("carrier")
    return retries.select(
        "order_id", carrier, "endpoint", "attempt", "after_call_id", "not_before"
    )


def request_outbox_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Refresh the outbox, and return all requests for queued orders with their state: answered, open or blocked."""
    outbox = requests.refresh_outbox(create_temp_warehouse(spark, data), as_of)
    return outbox.select("order_id", "endpoint", "attempt", "state", "call_id")


def tracking_requests(spark: SparkSession, data: DataSource) -> DataFrame:
    """Build the marketplace tracking update request for each labelled shipment."""
    pending_shipments = status.get_shipments_awaiting_tracking(
        *read_tables(spark, data, "shipments", "order_status_history")
    )
    return tracking.tracking_requests(pending_shipments).select(
        "shipment_id", "order_id", "carrier", "path", "body"
    )


def courier_label_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Create courier labels for shippable orders, and return the outcome per order."""
    outcomes = jobs.create_courier_labels(create_temp_warehouse(spark, data), as_of)
    return outcomes.select(
        "order_id",
        "outcome",
        "tracking_pin",
        "label_file",
        size("events").alias("events_appended"),
    )


def courier_update_followup(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Mark labelled courier orders as shipped based on later marketplace responses, and return the outcomes."""
    outcomes = jobs.follow_up_courier_updates(create_temp_warehouse(spark, data), as_of)
    return outcomes.drop("details", "call_ids", "deciding_ids")


def courier_outbox_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Follow up on courier labels, create new ones, and return the open requests with their attempt numbers."""
    warehouse = create_temp_warehouse(spark, data)
    jobs.follow_up_courier_updates(warehouse, as_of)
    jobs.create_courier_labels(warehouse, as_of)
    return warehouse.read("open_requests").select(
        "order_id", "endpoint", "attempt", "not_before"
    )


def courier_shipment_requests(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write courier requests for orders and export rows, and return the shipment details of each request."""
    return jobs.request_courier_shipments(create_temp_warehouse(spark, data), as_of)


def courier_label_archive(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Archive the courier's labels and responses, and return the archive index."""
    return jobs.archive_courier_labels(create_temp_warehouse(spark, data), as_of).drop(
        "content"
    )


def bulk_shipment_cancellation(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cancel the shipments in the landed cancellation lists, and return the outcome per shipment."""
    return cancel_shipments(create_temp_warehouse(spark, data), as_of).drop(
        "details", "call_ids", "next_call"
    )


def cancellation_outbox_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Cancel the listed shipments, and return the next void or refund request for each pending cancellation."""
    warehouse = create_temp_warehouse(spark, data)
    cancel_shipments(warehouse, as_of)
    open_requests = warehouse.read("open_cancellation_requests")
    return open_requests.select(
        "order_id", "endpoint", "method", "path", "attempt", "not_before"
    )


def cancellation_requests(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the cancellation requests, and return the disposition of each listed identifier."""
    targets = request_cancellations(create_temp_warehouse(spark, data), as_of)
    return targets.select(
        "id_type", "identifier", "shipment_id", "disposition", "void_url", "refund_url"
    )


def order_export_file_ingest(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Ingest the landed order export files, and return their records."""
    export_df = export_jobs.ingest_order_exports(
        create_temp_warehouse(spark, data), as_of
    )
    columns = (
        "order_number",
        "status",
        "offer_sku",
        "details",
        "quantity",
        "ship_zip",
        "ship_phone",
        "ship_info",
    )
    return export_df.select(
        "file_id",
        "record_no",
        *columns,
        export.is_awaiting_shipment().alias("awaiting")
    )


def export_label_run(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Create courier labels for export rows awaiting shipment, and return all rows with their updated status."""
    export_df = export_jobs.label_order_export(
        create_temp_warehouse(spark, data), as_of
    )
    return export_df.select(
        "order_number", "order_line_no", "status", "tracking_number", "label_file"
    )


def courier_manifest_export(
    spark: SparkSession, data: DataSource, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Write the courier's import file from the order export, and return the fields that vary by row."""
    return export_jobs.export_courier_manifest(
        create_temp_warehouse(spark, data), as_of
    )


def remap_skus(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return each export row's listed SKU and the mapped SKU printed on the manifest."""
    export_df, landed_files = read_tables(spark, data, "order_export", "landed_files")
    mapped_df = manifest.remap_skus(
        export_df.withColumn("listed_sku", col("offer_sku")),
        manifest.sku_mapping(landed_files),
    )
    return mapped_df.select(
        "order_number",
        "order_line_no",
        "listed_sku",
        col("offer_sku").alias("printed_sku"),
    )


def address_mismatches(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return export rows whose shipping and billing details differ in name or street."""
    return export.address_mismatches(*read_tables(spark, data, "order_export"))


def already_exported_orders(spark: SparkSession, data: DataSource) -> DataFrame:
    """Return orders in the export that already appeared in an earlier manifest."""
    export_df, landed_files = read_tables(spark, data, "order_export", "landed_files")
    return manifest.already_exported(
        export_df, manifest.parse_export_history(landed_files)
    )
