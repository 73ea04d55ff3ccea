"""Generate schema-conforming shop data with edge cases: nulls, ties, duplicates, skewed keys and malformed text.

All data is synthetic, including the corrupted files.
"""

import csv
import io
import json
import random
from datetime import timedelta
from decimal import Decimal

from stallkeeper.operators.accounting.transactions import ENTRY_TYPES
from stallkeeper.operators.orders.timeline import EXPECTED_TRANSITIONS
from stallkeeper.sources.schemas import ATTRIBUTES, EXPORT_HEADERS, LEDGER_HEADERS
from tests.shop import (
    NOW,
    Shop,
    call,
    courier_label,
    make_landed_file,
    make_postal_error,
    postal_label,
)

_ORDERS = [f"o{number}" for number in range(150)] + ['o"quoted', " o1", "O1", "ö😀"]
_SKUS = ["LAPTOP", "laptop", "LAPTOP ", "TABLET", "BARE", "PHONE", "", None]
_TEXTS = [
    "plain",
    " padded\t",
    "\u00a0no-break\u00a0",
    'a "quote", a comma',
    "two\nlines",
    "back\\slash",
    "é😀" * 70,
    "",
    None,
]
_AMOUNTS = [
    "$10.00",
    "-$1,204.60",
    " $0.005 ",
    "-0.005",
    "$-3",
    "+7.1",
    "1e3",
    "nan",
    "12.",
    ".5",
    "5\n",
    "",
    None,
]
_LEDGER_TIMES = [
    "Mar 4, 2025, 8:05 p.m.",
    "Jan 31, 2025, 12:00 a.m.",
    "Feb 30, 2025, 1:00 p.m.",
    "2025-03-04",
    "",
    None,
]
_PINS = [f"0{number}" for number in range(90)]


class EdgeCaseShop:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def fill(self, shop: Shop) -> None:
        """Populate each source table with shuffled rows split across three files."""
        stored_order_ids = _ORDERS[20:] + ["hot"]
        events = self.serial("event_id", 500, self.scan_event)
        tables = {
            "ledger_entries": self.serial("line_no", 600, self.ledger_entry),
            "shop_orders": [
                self.stored_order(order_id) for order_id in stored_order_ids
            ],
            "order_status_history": self.serial("history_id", 500, self.status_event),
            "shipments": [
                self.shipment(*entry)
                for entry in enumerate(self.random.sample(_ORDERS, 70), 1)
            ],
            "api_calls": self.serial("call_id", 3500, self.api_call),
            "order_export": [self.export_row() for _ in range(100)] * 2,
            "support_messages": self.serial("message_id", 300, self.message),
            "scan_events": events + events[::5],
            "catalogue_products": self.serial("product_no", 12, self.product),
            "catalogue_commands": self.serial("command_id", 400, self.command),
            "shop_listings": [self.listing(sku) for sku in _SKUS[:5]],
            "landed_files": self.serial("file_id", 300, self.landed_file),
        }
        for table, rows in tables.items():
            self.random.shuffle(rows)
            for part in range(3):
                shop.add(table, *rows[part::3])

    def one(self, *choices):
        return self.random.choice(choices)

    def some(self, factory, max_count: int = 3) -> list:
        return [factory() for _ in range(self.random.randint(0, max_count))]

    def usually(self, value, *edge_cases):
        return (
            value if self.random.random() < 0.85 else self.one(*edge_cases or (None,))
        )

    def serial(self, column: str, count: int, factory) -> list[dict]:
        return [
            {**factory(), column: row_id}
            for row_id in sorted(self.random.sample(range(1, 3 * count), count))
        ]

    def order_id(self) -> str:
        return "hot" if self.random.random() < 1 / 3 else self.one(*_ORDERS)

    def thread_id(self) -> str:
        return (
            "hot" if self.random.random() < 1 / 3 else f"t{self.random.randrange(70)}"
        )

    def time(self):
        hours = self.one(
            -2,
            0,
            2,
            4,
            8,
            8,
            24,
            30 * 24,
            113 * 24 + 18,
            181 * 24,
            200 * 24,
            self.random.randrange(2000),
        )
        return self.usually(
            NOW - timedelta(hours=hours, microseconds=self.one(0, 0, 1, -1))
        )

    def iso_time(self):
        time = self.time()
        return self.usually(
            time and time.isoformat(),
            "2025-06-01T01:30:00+02:00",
            "2025-02-30T00:00:00Z",
            "soon",
            "",
        )

    def misshapen(self, value):
        """Return the JSON value, occasionally replacing it with one of a different type."""
        return self.usually(
            value, None, 7, "text", [] if isinstance(value, dict) else {}
        )

    def json_text(self, value) -> str | None:
        text = json.dumps(
            value, ensure_ascii=self.one(True, False), indent=self.one(None, 1)
        )
        return self.usually(
            text,
            None,
            "",
            " \n",
            "<html>",
            "null",
            text[: len(text) // 2],
            f"{text} x",
            f"{text},{text}",
        )

    def csv_text(
        self, header: list[str], rows: list[list], separator: str = ","
    ) -> str | None:
        buffer = io.StringIO()
        quoting = self.one(csv.QUOTE_MINIMAL, csv.QUOTE_ALL)
        csv.writer(
            buffer,
            delimiter=separator,
            quoting=quoting,
            lineterminator=self.one("\n", "\r\n"),
        ).writerows([header, [], *rows])
        return self.usually(self.one("", "\ufeff") + buffer.getvalue(), None, "")

    def ledger_entry(self) -> dict:
        return {
            "creation_date": self.one(*_LEDGER_TIMES),
            "billing_cycle_date": self.one(
                "Mar 12, 2025", "Mar 19, 2025", "-", "", None
            ),
            "order_id": self.usually(self.order_id(), "-", "", None),
            "description": self.one(
                "Tax (GST)", "Tax (QST)", "Tax (PST) ", "(HST)\n", *_TEXTS[:5], None
            ),
            "entry_type": self.one(
                *ENTRY_TYPES.values(), "Shipping tax", "Payment", "order amount", None
            ),
            "amount": self.one(*_AMOUNTS),
            "balance": self.one(*_AMOUNTS),
        }

    def price(self):
        return self.usually(
            self.one(10, 33.33, 0.01, 499.995), None, 0, -5, "n/a", "12.50", True, []
        )

    def line(self):
        line = {
            "order_line_id": self.usually(
                f"l{self.random.randrange(300)}", None, "", 'l"\\é'
            ),
            "offer_sku": self.one("LAPTOP", "LAPTOP", *_SKUS),
            "quantity": self.usually(self.one(1, 2), None, 0, -1, "two", 2**31 - 1),
            "price_unit": self.price(),
            "price": self.price(),
        }
        return self.misshapen(line)

    def document(self, order_id: str | None):
        address = {
            "firstname": self.usually("Ana"),
            "lastname": self.usually("Weiß"),
            "street_1": self.one(*_TEXTS),
            "state": self.one("ON", "QC", None),
            "zip_code": self.usually("a1a 1a1"),
            "phone": self.one(
                f"(555) 01{self.random.randrange(90):02}",
                f"55501{self.random.randrange(90):02}",
                "0000000",
                "911",
            ),
        }
        customer = {
            "customer_id": self.usually(f"c{self.random.randrange(90)}", None, ""),
            "email": self.one(
                f"a{self.random.randrange(60)}@x.example",
                f" A{self.random.randrange(60)}@X.example",
                "none",
            ),
            "shipping_address": self.misshapen(address),
        }
        document = {
            "order_id": order_id,
            "order_state": self.usually("SHIPPING", "shipping", None),
            "created_date": self.iso_time(),
            "shipping_deadline": self.iso_time(),
            "total_price": self.price(),
            "customer": self.misshapen(customer),
            "order_lines": self.misshapen(self.some(self.line)),
        }
        return self.misshapen(document)

    def stored_order(self, order_id: str) -> dict:
        return {
            "order_id": order_id,
            "raw_order_data": self.json_text(self.document(order_id)),
            "created_at": self.time(),
        }

    def status_event(self) -> dict:
        queued_statuses = ("pending_acceptance", "accepted", "label_created") * 3
        status = self.one(
            *queued_statuses,
            *EXPECTED_TRANSITIONS,
            "cancelled",
            "acceptance_failed",
            "shipping_failed",
            "Accepted",
            "é" * 51,
        )
        return {
            "order_id": self.order_id(),
            "status": status,
            "notes": self.one(*_TEXTS),
            "changed_at": self.time(),
        }

    def shipment(self, shipment_id: int, order_id: str) -> dict:
        return {
            "shipment_id": shipment_id,
            "order_id": order_id,
            "tracking_pin": self.usually(self.one(*_PINS[:40]), None, ""),
            "label_url": self.usually(
                "https://postal.example/1/label/label",
                "https://postal.example/2",
                "",
                None,
            ),
            "status": self.usually(
                None, "cancelled", "refund_requested", "cancellation_failed"
            ),
        }

    def api_call(self) -> dict:
        order_id = self.usually(self.order_id())
        pin = self.one(*_PINS)
        code = self.one(200, 200, 200, 204, 400, 503, None)
        state = {
            "order_state": self.one(
                "SHIPPING",
                "WAITING_DEBIT_PAYMENT",
                "CANCELLED",
                "shipping",
                "WAITING",
                None,
            )
        }
        pages = self.one([f"PIN {pin}"], [pin[:1], None, pin[1:]], [], None)
        call_row = self.one(
            call(order_id, self.one("AcceptOrder", "UpdateTracking"), code=code),
            call(order_id, self.one("MarkAsShipped", "ShipWithTracking"), code=code),
            call(order_id, "GetOrderStatus", self.json_text(state), code),
            postal_label(
                order_id,
                pin,
                self.usually("Attn ANA WEISS", "Else", ""),
                label_pages=pages,
            ),
            courier_label(
                order_id,
                self.usually(pin, "", None),
                self.one("JVBERg==", " JVBE\n", "JVBER", "", None),
                self.usually(None, "", "No"),
            ),
            call(
                order_id,
                "VoidShipment",
                self.usually(
                    make_postal_error("8064"),
                    make_postal_error("1"),
                    "<messages>",
                    None,
                ),
                code,
            ),
            call(
                order_id,
                "RequestShipmentRefund",
                self.one("<r><service-ticket-id>T1</service-ticket-id></r>", "OK"),
                code,
            ),
        )
        return {
            **call_row,
            "network_error": self.usually(False, True, None),
            "called_at": self.time(),
        }

    def export_row(self) -> dict:
        return {
            **{column: self.one(*_TEXTS) for column in EXPORT_HEADERS},
            "order_number": self.usually(self.order_id(), None, ""),
            "status": self.usually(
                "Awaiting shipment", "awaiting shipment", "Shipped", None
            ),
            "offer_sku": self.one(*_SKUS),
            "total_amount": self.one(*_AMOUNTS),
        }

    def person(self) -> dict:
        return {
            field: self.one(*_TEXTS) for field in ("firstname", "lastname", "email")
        }

    def message(self) -> dict:
        return {
            **self.person(),
            "external_message_id": self.usually(f"m{self.random.randrange(600)}"),
            "thread_id": self.thread_id(),
            "order_id": self.usually(self.order_id()),
            "subject": self.one(*_TEXTS),
            "sender_type": self.one(
                "customer", "customer", "customer", "technician", "operator", "Customer"
            ),
            "sender_id": self.usually(f"c{self.random.randrange(40)}", None, ""),
            "body": self.one(*_TEXTS[:-1]),
            "sent_at": self.time(),
            "message_type": self.usually("manual", "auto_reply"),
            "intent": self.one("order_status_inquiry", "complaint", "", None),
        }

    def scan_event(self) -> dict:
        return {
            "order_id": self.usually(self.order_id()),
            "event_type": self.one(
                "start", "open", "scan", "scan", "scan", "finalize", "Scan"
            ),
            "barcode": self.one("RAM", "SSD", "ram", None),
            "label_ok": self.usually(True, False, None),
        }

    def attributes(self) -> dict:
        return {name: self.one("8GB", "16GB", "", None) for name in ATTRIBUTES}

    def product(self) -> dict:
        def make_barcode():
            return self.usually(
                {
                    "component": self.one("ram", "ssd", None),
                    "barcode": self.one("RAM", "SSD", None),
                }
            )

        def make_variant():
            barcodes = self.usually(self.some(make_barcode))
            return self.usually(
                {
                    "sku": self.one(*_SKUS),
                    "attributes": self.usually(self.attributes()),
                    "barcodes": barcodes,
                }
            )

        product_fields = {
            "product_id": self.usually(f"p{self.random.randrange(8)}"),
            "brand": self.one(*_TEXTS),
            "model": self.one(*_TEXTS),
        }
        return {**product_fields, "variants": self.usually(self.some(make_variant))}

    def command(self) -> dict:
        return {
            **self.attributes(),
            "issued_at": self.time(),
            "command": self.one(
                "add", "update", "offer", "offer", "component", "base_product", "Offer"
            ),
            "sku": self.one("LAPTOP", "LAPTOP", *_SKUS),
            "product_id": self.usually(f"p{self.random.randrange(16)}"),
            "brand": self.one("Acme", "é" * 100, "b" * 101, "", None),
            "model": self.one("One", "m" * 256, "", None),
            "price": self.usually(Decimal(self.one("10", "33.33", "-1"))),
            "stock": self.usually(self.one(0, 5, -(2**31))),
            "component_name": self.one("ram", "Ram", "n" * 256, None),
            "component_type": self.one("RAM", "t" * 51, None),
            "specs": self.one("{}", "", "{ }", None),
        }

    def listing(self, sku: str) -> dict:
        def make_component():
            fields = {
                "name": self.one("ram", None),
                "component_type": self.one("RAM", "SSD", None),
                "quantity": self.one(1, 2, None),
            }
            return self.usually(
                {"component_id": self.usually(self.one(1, 2, 3)), **fields}
            )

        variant_id = self.one(1, 2)
        variant_fields = {
            "variant_id": variant_id,
            "internal_sku": f"V{variant_id}",
            "base_product_id": 9,
            "model_name": "One",
        }
        return {
            "shop_sku": sku,
            "is_active": self.one(True, False, None),
            "components": self.usually(self.some(make_component, 5)),
            **variant_fields,
        }

    def transaction(self) -> dict:
        return {
            "id": self.usually(f"x{self.random.randrange(40)}", None, ""),
            "type": self.one(*ENTRY_TYPES, "PAYMENT", "Commission", None),
            "amount": self.price(),
            "date_created": self.iso_time(),
            "last_updated": self.iso_time(),
            "entities": self.misshapen(
                {"order": {"id": self.usually(self.order_id(), "-", "", None)}}
            ),
        }

    def thread(self) -> dict:
        def make_message():
            sender = {
                "id": self.usually(f"c{self.random.randrange(60)}", None, ""),
                "type": self.one("CUSTOMER", "Operator", None),
            }
            fields = {
                "body": self.one(*_TEXTS),
                "date_created": self.iso_time(),
                "from": self.misshapen(sender | self.person()),
            }
            return self.misshapen(
                {
                    "id": self.usually(f"m{self.random.randrange(560, 640)}", None, ""),
                    **fields,
                }
            )

        metadata = {
            "topic": {"value": self.one(*_TEXTS)},
            "entities": self.misshapen(self.some(lambda: {"id": self.order_id()})),
        }
        return {
            "id": self.usually(self.thread_id(), "new", None, ""),
            "messages": self.misshapen(self.some(make_message, 5)),
            **metadata,
        }

    def landed_file(self) -> dict:
        def make_order_id():
            return self.usually(self.order_id(), None, "")

        json_factories = {
            "orders_page": lambda: self.document(
                self.usually(self.one(*_ORDERS[:30]), None, "")
            ),
            "pending_orders": lambda: self.document(make_order_id()),
            "transactions_page": self.transaction,
            "threads_page": self.thread,
            "accepted_log": lambda: {"order_id": make_order_id()},
            "label_log": lambda: {
                "order_id": make_order_id(),
                "order_details": {"order_id": make_order_id()},
                "tracking_pin": self.one("1", "", None),
            },
            "manifest_history": lambda: {
                "Reference": make_order_id(),
                "Import_Timestamp": self.one(*_TEXTS),
            },
            "reply_batch": lambda: {
                "thread_id": self.usually(self.thread_id(), None, "gone"),
                "sender_id": self.one("t", None),
                "body": self.one(*_TEXTS),
            },
        }
        kind = self.one(
            *json_factories,
            "cancel_by_",
            "sku_mapping",
            "ledger_csv",
            "export_tsv",
            "export_csv",
        )
        if kind not in json_factories:
            return self.delimited_file(kind)
        entries = self.misshapen(
            self.some(lambda: self.misshapen(json_factories[kind]()), 8)
        )
        field = "orders" if kind == "orders_page" else "data"
        return make_landed_file(
            kind,
            self.json_text({field: entries} if kind.endswith("_page") else entries),
        )

    def delimited_file(self, kind: str) -> dict:
        if kind == "cancel_by_":
            id_type, identifiers = self.one(
                ("shipment_id", [*map(str, range(80)), "01"]),
                ("order_id", _ORDERS),
                ("tracking_pin", _PINS),
            )
            rows = self.some(
                lambda: [self.one(*_TEXTS), self.usually(self.one(*identifiers))], 15
            )
            return make_landed_file(
                kind + id_type,
                self.csv_text(["reason", self.usually("identifier", "id")], rows),
            )
        if kind == "sku_mapping":
            rows = self.some(lambda: [self.one(*_SKUS), self.one(*_TEXTS)])
            return make_landed_file(
                kind, self.csv_text(["Offer SKU", "universal-offer-SKU"], rows)
            )
        headers, row_factory = (
            (LEDGER_HEADERS, self.ledger_entry)
            if kind == "ledger_csv"
            else (EXPORT_HEADERS, self.export_row)
        )
        columns = (
            list(headers)
            if kind == "ledger_csv"
            else self.random.sample(list(headers), 20)
        )
        rows = [
            [row.get(column) for column in columns] for row in self.some(row_factory, 5)
        ]
        rows = [self.usually(row, row[:-2], [*row, "extra"]) for row in rows]
        return make_landed_file(
            kind,
            self.csv_text(
                [headers[column] for column in columns],
                rows,
                "\t" if kind == "export_tsv" else ",",
            ),
        )
