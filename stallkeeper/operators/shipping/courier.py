"""Courier label creation for stored orders and for rows of the marketplace order export."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_min,
    bool_or,
    coalesce,
    col,
    desc,
    get,
    length,
    lit,
    sha2,
    struct,
    transform,
    when,
)

from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    exact_column,
    is_true,
    coalesce_zero,
)
from stallkeeper.functions.documents import json_text, record, texts, with_parsed_json
from stallkeeper.functions.markup import json_to_xml
from stallkeeper.functions.money import parse_decimal
from stallkeeper.functions.text import (
    decode_base64,
    fill,
    full_name,
    is_non_empty,
    null_to_empty,
    strip,
)
from stallkeeper.functions.times import to_utc
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import documents, status
from stallkeeper.operators.shipping import export as order_export
from stallkeeper.operators.shipping.shipments import carrier, mark_pin_conflicts
from stallkeeper.session import materialize
from stallkeeper.settings import SenderConfig

# Courier service settings and standard parcel size, in pounds and inches.
COUNTRY = "CA"
SERVICE_TYPE = "1"
WEIGHT, LENGTH, WIDTH, HEIGHT = 2, 14, 10, 2

# Outcomes that are not order statuses. All of them are logged as failures.
LABEL_FAILED = "label_failed"
PIN_CONFLICT = "pin_conflict"
UPDATE_FAILED = "update_failed"

RETRY_DELAY = timedelta(minutes=30)

_RESPONSE_SCHEMA = {
    "return": {"error": str, "shipment": {"packages": [texts("barcode", "label")]}}
}


def consignments_from_orders(orders: DataFrame) -> DataFrame:
    """Extract the consignment fields the courier requires for each order. `attention` lists all order lines."""
    address = documents.shipping_address()
    return documents.parse_orders(
        orders, "customer", "order_lines", "total_price"
    ).select(
        lit("document").alias("source"),
        "order_id",
        full_name(address["firstname"], address["lastname"]).alias("name"),
        null_to_empty(
            array_join(transform(documents.lines(), documents.line_contents), ", ")
        ).alias("attention"),
        null_to_empty(address["street_1"]).alias("street"),
        null_to_empty(address["city"]).alias("city"),
        null_to_empty(address["state"]).alias("province"),
        null_to_empty(address["zip_code"]).alias("postal_code"),
        null_to_empty(address["phone"]).alias("phone"),
        null_to_empty(documents.customer_email()).alias("email"),
        coalesce_zero(documents.total_price()).alias("declared_value"),
    )


def consignments_from_export(export: DataFrame) -> DataFrame:
    """Extract the consignment fields for each export row awaiting shipment. The declared value includes tax."""
    return export.filter(order_export.is_awaiting_shipment()).select(
        lit("export").alias("source"),
        null_to_empty("order_number").alias("order_id"),
        full_name("ship_first_name", "ship_last_name").alias("name"),
        null_to_empty("details").alias("attention"),
        null_to_empty("ship_street_1").alias("street"),
        null_to_empty("ship_city").alias("city"),
        null_to_empty("ship_state").alias("province"),
        null_to_empty("ship_zip").alias("postal_code"),
        null_to_empty("ship_phone").alias("phone"),
        null_to_empty("ship_email").alias("email"),
        coalesce_zero(parse_decimal("total_amount")).alias("declared_value"),
    )


def build_courier_shipment_requests(
    consignments: DataFrame, sender: SenderConfig, as_of: datetime
) -> DataFrame:
    """Build one request per consignment, without credentials. Field names and spelling follow the courier API."""
    delivery_address = record(
        name=col("name"),
        attention=col("attention"),
        address_line_1=col("street"),
        city=col("city"),
        province=col("province"),
        postal_code=col("postal_code"),
        country=COUNTRY,
        phone=col("phone"),
        email=col("email"),
    )
    pickup_address = record(
        name=sender.company,
        address_line_1=sender.street,
        city=sender.city,
        province=sender.province,
        postal_code=sender.postal_code,
        country=COUNTRY,
        phone=sender.phone,
    )
    package = record(
        reported_weight=WEIGHT,
        length=LENGTH,
        width=WIDTH,
        height=HEIGHT,
        declared_value=col("declared_value"),
    )
    shipment = record(
        order_id=col("order_id"),
        shipper_num=sender.courier_shipper_number,
        shipping_date=to_utc(as_of).date().isoformat(),
        service_type=SERVICE_TYPE,
        delivery_address=delivery_address,
        pickup_address=pickup_address,
        packages=array(package),
        dimention_unit="I",
        reported_weight_unit="L",
        nsr=True,
        send_email_to_delivery=True,
    )
    request = log.request_columns(
        log.COURIER, log.PROCESS_SHIPMENT, "/shipment", json_text(shipment)
    )
    return consignments.withColumns(request).select("order_id", *request)


def parse_courier_responses(calls: DataFrame) -> DataFrame:
    """Add the `tracking_pin` and decoded label `content` of the first package in each response.

    The courier reports a rejection as a successful call with an error in the body. Both columns are then null.
    """
    parsed = with_parsed_json(
        calls, when(col("is_success"), col("response_body")), _RESPONSE_SCHEMA
    )
    package = get("document.return.shipment.packages", 0)
    accepted_package = when(
        ~is_non_empty("document.return.error") & is_non_empty(package["barcode"]),
        package,
    )
    encoded_labels = with_column_evaluated_once(
        parsed.withColumn("tracking_pin", accepted_package["barcode"]),
        "content",
        strip(accepted_package["label"]),
    )
    return with_column_evaluated_once(
        encoded_labels, "content", decode_base64("content")
    ).drop("document", "is_json")


def decode_labels(calls: DataFrame) -> DataFrame:
    """Return each shipment the courier accepted, with its label file (if decodable) and the response as XML."""
    responses = parse_courier_responses(
        log.filter_calls_by_endpoint(calls, log.PROCESS_SHIPMENT)
    )
    return responses.filter(col("tracking_pin").isNotNull()).select(
        "call_id",
        "order_id",
        "tracking_pin",
        when(col("content").isNotNull(), _label_file_name()).alias("file_name"),
        "content",
        length("content").alias("label_bytes"),
        sha2("content", 256).alias("label_sha256"),
        _response_xml(),
    )


def resolve_courier_outcomes(
    queue: DataFrame, shipments: DataFrame, calls: DataFrame
) -> DataFrame:
    """Resolve each queued order's outcome from its first usable label and the subsequent marketplace update.

    `events` lists the order's status transitions. A failed label produces none, so the order stays
    queued for the next run. Only the calls in `deciding_ids` can affect a later outcome.
    """
    is_usable = col("content").isNotNull()
    labels = materialize(_get_deciding_label_attempts(queue, calls))
    updates = log.get_calls_after(
        calls, log.SHIP_WITH_TRACKING, labels.filter(col("tracking_pin").isNotNull())
    )
    orders_with_responses = (
        queue.select("order_id")
        .join(mark_pin_conflicts(labels, shipments), "order_id", "left")
        .join(
            updates.select("order_id", struct("call_id", "is_success").alias("update")),
            "order_id",
            "left",
        )
    )

    outcome = (
        when(col("call_id").isNull(), status.PENDING)
        .when(~is_usable, LABEL_FAILED)
        .when(col("pin_conflict"), PIN_CONFLICT)
        .when(col("update").isNull(), status.LABEL_CREATED)
        .when(col("update.is_success"), status.SHIPPED)
        .otherwise(UPDATE_FAILED)
    )
    has_valid_label = is_usable & ~col("pin_conflict")
    events = array_compact(
        array(
            when(has_valid_label, status.LABEL_CREATED),
            when(outcome == status.SHIPPED, status.SHIPPED),
        )
    )
    details = (
        when(outcome == LABEL_FAILED, "The courier gave no usable label.")
        .when(
            outcome == PIN_CONFLICT, fill("Pin {} is already in use.", "tracking_pin")
        )
        .when(
            outcome == UPDATE_FAILED,
            fill("The marketplace refused courier label {}.", "tracking_pin"),
        )
        .otherwise(fill("Courier label {}.", "tracking_pin"))
    )
    return orders_with_responses.select(
        "order_id",
        outcome.alias("outcome"),
        when(has_valid_label, col("tracking_pin")).alias("tracking_pin"),
        when(has_valid_label, _label_file_name()).alias("label_file"),
        when(has_valid_label, col("content")).alias("content"),
        events.alias("events"),
        details.alias("details"),
        array_compact(
            array("call_id", when(has_valid_label, col("update.call_id")))
        ).alias("call_ids"),
        array_compact(array("call_id", "update.call_id")).alias("deciding_ids"),
    )


def filter_courier_shipments(shipments: DataFrame) -> DataFrame:
    """Return the shipments that have a courier label."""
    courier_shipments = shipments.filter(
        is_non_empty("tracking_pin") & (carrier() == log.COURIER)
    )
    return courier_shipments.select("shipment_id", "order_id", "tracking_pin")


def resolve_marketplace_update_outcomes(
    queue: DataFrame, calls: DataFrame
) -> DataFrame:
    """Resolve each queued shipment's outcome from the marketplace responses logged after its label was issued.

    `queue` holds rows from `filter_courier_shipments`. Any successful call marks the order as shipped; until
    then, the latest failed call is reported. Only the calls in `deciding_ids` can affect a later outcome.
    """
    label_responses = with_parsed_json(
        log.filter_calls_for_orders(calls, queue, log.PROCESS_SHIPMENT).filter(
            "is_success"
        ),
        "response_body",
        _RESPONSE_SCHEMA,
    )
    tracking_pin = get("document.return.shipment.packages", 0)["barcode"].alias(
        "tracking_pin"
    )
    label_calls = label_responses.groupBy("order_id", tracking_pin).agg(
        F.min("call_id").alias("label_call_id")
    )
    queue_with_label_calls = materialize(
        queue.join(label_calls, ["order_id", "tracking_pin"], "left")
    )

    update_calls = lookup_join(
        log.filter_calls_by_endpoint(calls, log.SHIP_WITH_TRACKING),
        queue_with_label_calls,
        "order_id",
    )
    call_status = struct("call_id", log.effective_status_code().alias("status_code"))
    update_summary = (
        update_calls.filter(~is_true(col("call_id") <= col("label_call_id")))
        .groupBy("shipment_id")
        .agg(
            F.min(when(col("is_success"), col("call_id"))).alias("success_id"),
            F.max(call_status).alias("last"),
        )
    )
    failure = when(col("success_id").isNull(), col("last"))
    call_id = coalesce("success_id", failure["call_id"])
    outcome = (
        when(call_id.isNull(), status.PENDING)
        .when(failure.isNull(), status.SHIPPED)
        .otherwise(UPDATE_FAILED)
    )
    details_verb = when(outcome == UPDATE_FAILED, "refused").when(
        outcome == status.SHIPPED, "has"
    )
    return queue_with_label_calls.join(update_summary, "shipment_id", "left").select(
        *queue.columns,
        outcome.alias("outcome"),
        call_id.alias("call_id"),
        failure["status_code"].alias("status_code"),
        when(outcome == status.SHIPPED, status.SHIPPED)
        .otherwise(status.LABEL_CREATED)
        .alias("status_after"),
        fill(
            "The marketplace {} courier label {}.", details_verb, "tracking_pin"
        ).alias("details"),
        array_compact(array(call_id)).alias("call_ids"),
        array_compact(array("label_call_id", call_id)).alias("deciding_ids"),
    )


def get_issued_labels(outcomes: DataFrame) -> DataFrame:
    """Return the `resolve_courier_outcomes` rows that have a label, adding the label and shipment table columns."""
    columns = {
        "call_id": array_min("call_ids"),
        "file_name": col("label_file"),
        "label_pdf_path": fill("labels/courier/{}", "label_file"),
        "label_url": lit(None).cast("string"),
        "pin_conflict": lit(False),
    }
    return outcomes.filter(col("tracking_pin").isNotNull()).withColumns(columns)


def get_export_label_results(export: DataFrame, calls: DataFrame) -> DataFrame:
    """The courier's first answer for each order that has an export row awaiting shipment."""
    awaiting_order_ids = order_export.get_order_ids_awaiting_shipment(export)
    responses = parse_courier_responses(
        log.get_first_calls(calls, log.PROCESS_SHIPMENT, awaiting_order_ids)
    )
    return responses.select(
        "order_id",
        "call_id",
        col("content").isNotNull().alias("usable"),
        "tracking_pin",
        fill("{}.pdf", "order_id").alias("file_name"),
        "content",
        _response_xml(),
    )


def update_order_export(export: DataFrame, results: DataFrame) -> DataFrame:
    """Mark export rows with a courier response as shipped or failed, and add `label_file` and `outcome`.

    If none of the labels is usable, the courier is assumed to be down and no row is updated, so the
    same export can be retried.
    """
    responses = results.select(
        col("order_id").alias("order_number"),
        struct("usable", "tracking_pin", "file_name").alias("answer"),
    )
    outcome = when(
        order_export.is_awaiting_shipment(),
        when(col("answer").isNull(), status.PENDING)
        .when(col("answer.usable"), order_export.SHIPPED)
        .otherwise(order_export.FAILED),
    )
    export_with_outcomes = lookup_join(
        export, responses, "order_number", "left"
    ).withColumn("outcome", outcome)
    is_shipped = col("outcome") == order_export.SHIPPED
    is_failed = (col("outcome") == order_export.FAILED) & is_true(
        results.agg(bool_or("usable")).scalar()
    )
    updated = export_with_outcomes.withColumns(
        {
            "status": when(is_shipped | is_failed, col("outcome")).otherwise(
                col("status")
            ),
            "tracking_number": when(is_shipped, col("answer.tracking_pin")).otherwise(
                col("tracking_number")
            ),
            "label_file": when(is_shipped, col("answer.file_name")),
        }
    )
    return updated.select(*map(exact_column, export.columns), "label_file", "outcome")


def _get_deciding_label_attempts(queue: DataFrame, calls: DataFrame) -> DataFrame:
    """Return each queued order's first attempt with a usable label, or else its last attempt with a null PIN."""
    is_usable = col("content").isNotNull()
    attempts = parse_courier_responses(
        log.filter_calls_for_orders(calls, queue, log.PROCESS_SHIPMENT)
    ).select(
        "order_id",
        "call_id",
        when(is_usable, col("tracking_pin")).alias("tracking_pin"),
        "content",
    )
    return first_per_key(
        attempts,
        "order_id",
        when(is_usable, col("call_id")).asc_nulls_last(),
        desc("call_id"),
    )


def _label_file_name() -> Column:
    return fill("{}_{}.pdf", "order_id", "tracking_pin")


def _response_xml() -> Column:
    return json_to_xml("response", col("response_body")).alias("response_xml")
