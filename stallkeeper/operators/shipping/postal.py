"""Postal labels: build requests, validate labels against their orders, and resolve outcomes."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    concat_ws,
    count,
    get,
    lit,
    min_by,
    replace,
    struct,
    upper,
    when,
)

from stallkeeper.functions.columns import is_true, coalesce_zero
from stallkeeper.functions.markup import render_xml_document
from stallkeeper.functions.text import fill, full_name, null_to_empty
from stallkeeper.operators.core.joins import lookup_join, filter_new_keys
from stallkeeper.operators.orders import calls as log
from stallkeeper.operators.orders import documents, status
from stallkeeper.operators.shipping.postal_xml import FIELDS, parse_postal_responses
from stallkeeper.settings import SenderConfig

# Postal service settings and standard parcel size, in kilograms and centimetres.
SERVICE_CODE = "DOM.EP"
OPTION_CODE = "DC"
PARCEL = {"weight": "1.8", "dimensions": {"length": "35", "width": "25", "height": "5"}}

RETRY_PAUSE = timedelta(seconds=60)

# Process names used when logging failures.
CREATION_PROCESS = "ShippingLabelCreation"
VALIDATION_PROCESS = "ShippingLabelValidation"


def build_postal_shipment_requests(
    orders: DataFrame, sender: SenderConfig, *passthrough_cols: str
) -> DataFrame:
    """Build each order's destination and XML request, or set `problem` if invalid. Retains `passthrough_cols`."""
    address = documents.shipping_address()
    destination = {
        "name": full_name(address["firstname"], address["lastname"]),
        "company": documents.line_contents(get(documents.lines(), 0)),
        "street": null_to_empty(address["street_1"]),
        "city": null_to_empty(address["city"]),
        "province": null_to_empty(address["state"]),
        "postal_code": null_to_empty(address["zip_code"]),
    }
    validation_error = when(documents.line_count() == 0, "no_lines").when(
        address.isNull(), "no_address"
    )
    is_valid = col("problem").isNull()
    return (
        documents.parse_orders(orders, "customer", "order_lines")
        .withColumn("problem", validation_error)
        .withColumns(
            {name: when(is_valid, value) for name, value in destination.items()}
        )
        .select("order_id", *passthrough_cols, "problem", *destination)
        .withColumn("request_xml", when(is_valid, _request_xml(sender)))
    )


def extract_postal_response_fields(calls: DataFrame) -> DataFrame:
    """Parse every logged postal response into columns."""
    parsed = parse_postal_responses(calls.filter(col("service") == log.POSTAL))
    return parsed.select("call_id", "endpoint", "well_formed", *FIELDS)


def with_expected_recipient(df: DataFrame, orders: DataFrame) -> DataFrame:
    """Add the `expected_postal_code` and `expected_name` of each row's order."""
    return lookup_join(df, _get_expected_recipients(orders), "order_id", "left")


def validate_label_address(labels: DataFrame) -> DataFrame:
    """Add `postal_ok` and `name_ok` by comparing parsed responses with the `with_expected_recipient` columns."""
    checks = {
        "postal_ok": is_true(
            _normalize_postal_code("postal_code") == col("expected_postal_code")
        ),
        "name_ok": is_true(upper("destination_name").contains(col("expected_name"))),
    }
    return labels.withColumns(checks).drop("expected_postal_code", "expected_name")


def validate_label_text(labels: DataFrame) -> DataFrame:
    """Add `pin_ok` to parsed responses: whether the label text contains the PIN, even across a page break."""
    return labels.withColumn(
        "pin_ok", is_true(array_join("label_pages", "").contains(col("tracking_pin")))
    )


def validate_label_content(calls: DataFrame, orders: DataFrame) -> DataFrame:
    """Validate the postal code, name and PIN of every fetched label.

    The join runs first so that sampling its keys does not trigger XML parsing.
    """
    fetched_labels = with_expected_recipient(
        log.filter_calls_by_endpoint(calls, log.CREATE_SHIPMENT).filter(
            _is_label_fetched()
        ),
        orders,
    )
    validated = validate_label_address(
        validate_label_text(parse_postal_responses(fetched_labels))
    )
    return validated.select(
        "call_id",
        "order_id",
        "postal_ok",
        "name_ok",
        "pin_ok",
        _is_label_valid().alias("valid"),
    )


def resolve_label_outcomes(
    queue: DataFrame, calls: DataFrame, max_attempts: int = 3
) -> DataFrame:
    """Resolve each queued order's outcome from its first attempt that returned a label.

    A label that fails validation is not retried: the postage is already paid, so it needs manual review.
    """
    attempts = parse_postal_responses(
        log.get_first_calls(calls, log.CREATE_SHIPMENT, queue, max_attempts)
    )
    has_label = (
        _is_label_fetched()
        & col("tracking_pin").isNotNull()
        & col("label_url").isNotNull()
    )
    deciding_attempts = log.get_deciding_attempt(
        validate_label_text(attempts),
        has_label,
        "tracking_pin",
        "label_url",
        "destination_name",
        "postal_code",
        "pin_ok",
    )
    validated = validate_label_address(
        _get_expected_recipients(queue).join(deciding_attempts, "order_id", "left")
    )

    is_created = col("decided") & _is_label_valid()
    failed_process = (
        when(is_created, None)
        .when(col("decided"), VALIDATION_PROCESS)
        .when(col("attempt") == max_attempts, CREATION_PROCESS)
    )
    outcome = (
        when(is_created, status.LABEL_CREATED)
        .when(failed_process.isNotNull(), status.SHIPPING_FAILED)
        .otherwise(status.PENDING)
    )
    checks = {"postal code": "postal_ok", "name": "name_ok", "pin": "pin_ok"}
    mismatches = concat_ws(
        ", ",
        *(when(~col(check_col), check_name) for check_name, check_col in checks.items())
    )
    details = (
        when(is_created, fill("Postal label {}.", "tracking_pin"))
        .when(
            col("decided"),
            fill("Label {} does not match the order: {}.", "tracking_pin", mismatches),
        )
        .otherwise(fill("No usable label after {} attempts.", coalesce_zero("attempt")))
    )
    return validated.select(
        "order_id",
        outcome.alias("outcome"),
        coalesce_zero("attempt").alias("attempts"),
        when(is_created, col("tracking_pin")).alias("tracking_pin"),
        when(is_created, col("label_url")).alias("label_url"),
        failed_process.alias("failed_process"),
        details.alias("details"),
        "call_id",
        "call_ids",
    )


def find_unused_postal_labels(calls: DataFrame, shipments: DataFrame) -> DataFrame:
    """Return labels issued for a processed order but not used by any shipment. Their postage can be refunded."""
    successful_calls = log.filter_calls_by_endpoint(calls, log.CREATE_SHIPMENT).filter(
        "is_success"
    )
    processed_orders = shipments.groupBy("order_id").agg(
        bool_or(col("tracking_pin").isNotNull()).alias("replaced")
    )
    call_details = struct(
        "order_id", col("called_at").alias("issued_at"), "label_url", "replaced"
    )
    labels = (
        parse_postal_responses(
            lookup_join(successful_calls, processed_orders, "order_id")
        )
        .filter(col("tracking_pin").isNotNull())
        .groupBy("tracking_pin")
        .agg(min_by(call_details, "call_id").alias("first"), count("*").alias("calls"))
    )
    return filter_new_keys(labels, shipments, "tracking_pin").select(
        "tracking_pin",
        "first.order_id",
        "first.issued_at",
        "first.label_url",
        "calls",
        "first.replaced",
    )


def _get_expected_recipients(orders: DataFrame) -> DataFrame:
    orders_with_address = documents.parse_orders(orders, "customer").withColumn(
        "address", documents.shipping_address()
    )
    return orders_with_address.select(
        "order_id",
        _normalize_postal_code("address.zip_code").alias("expected_postal_code"),
        upper(fill("{} {}", "address.firstname", "address.lastname")).alias(
            "expected_name"
        ),
    )


def _is_label_fetched() -> Column:
    return col("is_success") & col("label_pages").isNotNull()


def _is_label_valid() -> Column:
    return col("postal_ok") & col("name_ok") & col("pin_ok")


def _normalize_postal_code(column: str) -> Column:
    return upper(replace(column, lit(" ")))


def _address_details(
    street: Column | str,
    city: Column | str,
    province: Column | str,
    postal_code: Column | str,
) -> dict:
    return {
        "address-line-1": street,
        "city": city,
        "prov-state": province,
        "postal-zip-code": postal_code,
    }


def _request_xml(sender: SenderConfig) -> Column:
    """Render the carrier's XML request. The destination's `company` line tells the packer what to pack."""
    delivery_spec = {
        "service-code": SERVICE_CODE,
        "sender": {
            "name": sender.name,
            "company": sender.company,
            "contact-phone": sender.phone,
            "address-details": _address_details(
                sender.street, sender.city, sender.province, sender.postal_code
            ),
        },
        "destination": {
            "name": col("name"),
            "company": col("company"),
            "address-details": _address_details(
                *map(col, ("street", "city", "province", "postal_code"))
            ),
        },
        "options": {"option": {"option-code": OPTION_CODE}},
        "parcel-characteristics": PARCEL,
        "preferences": {
            "show-packing-instructions": "true",
            "show-postage-rate": "false",
        },
        "references": {"customer-ref-1": col("order_id")},
        "settlement-info": {
            "paid-by-customer": sender.postal_paying_customer,
            "contract-id": sender.postal_contract_id,
        },
    }
    shipment = {
        "transmit-shipment": "true",
        "requested-shipping-point": sender.postal_code.replace(" ", ""),
        "delivery-spec": delivery_spec,
    }
    return render_xml_document("shipment", shipment, sender.postal_namespace)
