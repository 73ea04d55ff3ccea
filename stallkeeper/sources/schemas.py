"""Explicit schemas for every table and file. Schemas are never inferred from data."""

from functools import cache

from pyspark.sql.types import StructType

ATTRIBUTES = ("ram", "storage", "color", "processor")

# The `extras` columns preserve JSON fields that are not in the schema, mapping each key to its JSON text.
VARIANT_SCHEMA = """struct<
    sku: string, attributes: struct<ram: string, storage: string, color: string, processor: string>,
    upc: string, images: array<string>, barcodes: array<struct<component: string, barcode: string>>,
    extras: map<string, string>, attribute_extras: map<string, string>>"""

# Tables delivered by the shop's upstream systems. Columns missing from their files are read as null.
SOURCE_TABLES = {
    "ledger_entries": """
        line_no bigint, creation_date string, billing_cycle_date string, order_id string, order_ref string,
        document_id string, quantity string, description string, entry_type string, amount string,
        payment_status string, balance string""",
    "shop_orders": "order_id string, raw_order_data string, created_at timestamp, updated_at timestamp",
    "order_status_history": """
        history_id bigint, order_id string, status string, notes string, changed_at timestamp,
        delivered_id bigint, job string""",
    "shipments": """
        shipment_id bigint, order_id string, tracking_pin string, label_pdf_path string, label_url string,
        status string, notes string, created_at timestamp""",
    "api_calls": """
        call_id bigint, service string, endpoint string, related_id string, response_body string,
        status_code int, is_success boolean, network_error boolean, label_pages array<string>,
        called_at timestamp""",
    "order_export": """
        order_number string, order_line_no string, date_created string, shipping_deadline string,
        status string, quantity string, offer_sku string, details string, total_amount string,
        tracking_number string, ship_first_name string, ship_last_name string, ship_street_1 string,
        ship_street_2 string, ship_info string, ship_city string, ship_state string, ship_zip string,
        ship_phone string, ship_email string, bill_first_name string, bill_last_name string,
        bill_street_1 string""",
    "support_messages": """
        message_id bigint, external_message_id string, thread_id string, order_id string, subject string,
        sender_type string, sender_id string, firstname string, lastname string, email string, body string,
        sent_at timestamp, message_type string, intent string""",
    "scan_events": """
        event_id bigint, order_id string, event_type string, barcode string, label_ok boolean,
        happened_at timestamp""",
    "catalogue_products": f"""
        product_no bigint, product_id string, brand string, model string, series string, description string,
        base_image_url string, variants array<{VARIANT_SCHEMA}>, variants_before int, extras map<string, string>,
        base_extras map<string, string>""",
    "catalogue_commands": """
        command_id bigint, issued_at timestamp, command string, sku string, product_id string, brand string,
        model string, series string, description string, upc string, ram string, storage string,
        color string, processor string, price decimal(18,2), stock int, component_name string,
        component_type string, specs string""",
    "shop_listings": """
        shop_sku string, listing_title string, is_active boolean, variant_id bigint, internal_sku string,
        base_product_id bigint, model_name string, brand string,
        components array<struct<
            component_id: bigint, name: string, component_type: string, specs: string, quantity: int>>""",
    "landed_files": "file_id bigint, kind string, landed_at timestamp, body string",
}

# Each request should be sent once per order, endpoint and `attempt`, no earlier than `not_before`.
_REQUESTS_SCHEMA = """
    order_id string, service string, endpoint string, method string, path string, body string, attempt int,
    not_before timestamp"""

# A pending order, an API call its outcome depends on (if any), and its attempt count (`tries`) for that endpoint.
_AWAITING_SCHEMA = (
    SOURCE_TABLES["api_calls"].replace("related_id", "order_id") + ", tries bigint"
)

# Tables written only by jobs.
JOB_TABLES = {
    "acceptance_requests": _REQUESTS_SCHEMA,
    "postal_requests": _REQUESTS_SCHEMA,
    "tracking_requests": _REQUESTS_SCHEMA,
    "courier_requests": _REQUESTS_SCHEMA,
    "courier_tracking_requests": _REQUESTS_SCHEMA,
    "courier_followup_requests": _REQUESTS_SCHEMA,
    "export_courier_requests": _REQUESTS_SCHEMA,
    "request_outbox": f"{_REQUESTS_SCHEMA}, state string, call_id bigint",
    "open_requests": _REQUESTS_SCHEMA,
    "awaiting_acceptance": _AWAITING_SCHEMA,
    "awaiting_postal_label": _AWAITING_SCHEMA,
    "awaiting_tracking": _AWAITING_SCHEMA,
    "awaiting_courier_label": _AWAITING_SCHEMA,
    "awaiting_courier_update": _AWAITING_SCHEMA,
    "awaiting_cancellation": _AWAITING_SCHEMA,
    "open_cancellation_requests": _REQUESTS_SCHEMA,
    "cancellation_requests": """
        shipment_id bigint, order_id string, void_url string, refund_url string, refund_body string""",
    "current_status": "order_id string, status string, changed_at timestamp, history_id bigint",
    "call_audit": """
        call_id bigint, service string, endpoint string, related_id string, request_payload string,
        response_body string, status_code int, is_success boolean, called_at timestamp, job string,
        recorded_at timestamp""",
    "process_failures": """
        related_id string, process_name string, details string, payload string, call_id bigint, job string,
        recorded_at timestamp""",
    "run_summaries": """
        job string, recorded_at timestamp, found bigint, succeeded bigint, failed bigint""",
    "quarantine": """
        kind string, file_id bigint, record_no int, record_key string, reason string, content string,
        job string, recorded_at timestamp""",
    "rejected_commands": """
        command_id bigint, command string, sku string, reason string, job string, recorded_at timestamp""",
    "constraint_violations": "rule string, row_key string",
    "landed_paths": "file_id bigint, kind string, path string, modified_at timestamp, part_key string",
    "order_lines": """
        order_line_id string, order_id string, line_no int, sku string, quantity int, price decimal(18,2),
        raw_line_data string, occurrences bigint""",
    "pending_orders": """
        file_id bigint, record_no int, order_id string, total_price decimal(18,2), raw_order_data string""",
    "typed_ledger": """
        file_id bigint, record_no int, created_at timestamp, billing_cycle_date date, order_id string,
        order_ref string, document_id string, quantity int, description string, entry_type string,
        amount decimal(18,2), payment_status string, balance decimal(18,2), problem string""",
    "ledger_files": "file_id bigint, digest string",
    "ledger_file_entries": """
        file_id bigint, record_no int, creation_date string, billing_cycle_date string, order_id string,
        order_ref string, document_id string, quantity string, description string, entry_type string,
        amount string, payment_status string, balance string""",
    "shipping_labels": """
        call_id bigint, order_id string, tracking_pin string, file_name string, content binary""",
    "courier_responses": "call_id bigint, order_id string, response_xml string",
    "manifest_history": "reference string, import_timestamp string, manifest_row string",
    "support_customers": """
        customer_id string, firstname string, lastname string, email string,
        delivery struct<file_id: bigint, thread_no: int, message_no: int>""",
    "support_conversations": """
        thread_id string, customer_id string, order_id string, subject string, last_message_at timestamp,
        status string, messages bigint, updated_at timestamp""",
    "intent_predictions": "message_id bigint, predicted_intent string, confidence double",
    "outbound_messages": "thread_id string, body string, message_id bigint, job string, recorded_at timestamp",
    "offers": """
        sku string, price decimal(18,2), stock int, command_id bigint, updates bigint, extras map<string, string>""",
    "components": "component_id bigint, name string, component_type string, specs string, command_id bigint",
    "base_products": "base_product_id bigint, model_name string, brand string, command_id bigint",
    "finalized_sessions": "order_id string, event_id bigint",
    "component_withdrawals": """
        order_id string, component_id bigint, event_id bigint, booked_at timestamp, units bigint,
        used_to_date bigint""",
    "unbooked_orders": "order_id string",
    "read_files": "job string, path string, modified_at timestamp",
    "component_usage": "component_id bigint, units bigint",
    "unbooked_lines": "order_id string, line_no int, sku string, reason string",
    "open_sessions": """
        order_id string, started_event_id bigint, scanned array<struct<component: string, barcode: string>>,
        missing int""",
    "order_deliveries": """
        order_id string, source_file_id bigint, record_no int, accepted_at timestamp, customer_id string,
        total_price decimal(18,2), deliveries bigint""",
    "message_deliveries": """
        external_message_id string, message_id bigint, file_id bigint, thread_no int, message_no int""",
    "order_queues": "order_id string, status string, changed_at timestamp, history_id bigint, queue string",
    "order_revenue": """
        order_id string, net_revenue decimal(18,2), entries bigint, last_line_no bigint,
        has_refund boolean""",
    "failure_rates": """
        window_start timestamp, service string, calls bigint, failed bigint, failure_rate double,
        alert boolean""",
    "reply_decisions": "thread_id string, template int, due_at timestamp, message_id bigint, state string",
    "packing_sessions": """
        order_id string, events bigint, sessions bigint, finalized bigint, in_progress boolean, missing int""",
}

TABLES = {**SOURCE_TABLES, **JOB_TABLES}

# Primary key columns of the tables that support updates.
KEYS = {
    "shop_orders": ["order_id"],
    "shipments": ["shipment_id"],
    "current_status": ["order_id"],
    "support_messages": ["message_id"],
    "support_conversations": ["thread_id"],
    "support_customers": ["customer_id"],
    "intent_predictions": ["message_id"],
    "order_deliveries": ["order_id"],
    "message_deliveries": ["external_message_id"],
    "order_queues": ["order_id"],
    "order_revenue": ["order_id"],
    "failure_rates": ["window_start", "service"],
    "reply_decisions": ["thread_id", "template"],
    "packing_sessions": ["order_id"],
    "component_withdrawals": ["event_id", "component_id"],
}

# Maps table columns to the headers of the marketplace's ledger download, in file order.
LEDGER_HEADERS = {
    "creation_date": "Creation date",
    "billing_cycle_date": "Billing cycle date",
    "order_id": "Order ID",
    "order_ref": "Order ref.",
    "document_id": "Document ID",
    "quantity": "Quantity",
    "description": "Description",
    "entry_type": "Type",
    "amount": "Amount",
    "payment_status": "Payment status",
    "balance": "Balance",
}

# Maps table columns to the headers of the marketplace's order export. Files have extra columns, in any order.
EXPORT_HEADERS = {
    "order_number": "Order number",
    "order_line_no": "Order line no.",
    "date_created": "Date created",
    "shipping_deadline": "Shipping deadline",
    "status": "Status",
    "quantity": "Quantity",
    "offer_sku": "Offer SKU",
    "details": "Details",
    "total_amount": "Total order amount incl. VAT (including shipping charges)",
    "tracking_number": "Tracking number",
    "ship_first_name": "Shipping address first name",
    "ship_last_name": "Shipping address last name",
    "ship_street_1": "Shipping address street 1",
    "ship_street_2": "Shipping address street 2",
    "ship_info": "Shipping address additional information",
    "ship_city": "Shipping address city",
    "ship_state": "Shipping address state",
    "ship_zip": "Shipping address zip",
    "ship_phone": "Shipping address phone",
    "ship_email": "Shipping address email",
    "bill_first_name": "Billing address first name",
    "bill_last_name": "Billing address last name",
    "bill_street_1": "Billing address street 1",
}

# The headers of a SKU mapping file.
SKU_MAPPING_HEADERS = {"offer_sku": "Offer SKU", "universal_sku": "universal-offer-SKU"}


@cache
def column_types(schema: str) -> dict[str, str]:
    """Map each column in a DDL schema to its SQL type, in schema order."""
    return {
        column.name: column.dataType.simpleString()
        for column in StructType.fromDDL(schema)
    }
