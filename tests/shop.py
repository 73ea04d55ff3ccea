"""Test harness and record builders for a small shop. All people, addresses and messages are synthetic."""

import csv
import itertools
import json
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stallkeeper.sources.schemas import SOURCE_TABLES
from stallkeeper.sources.tables import SourceTables
from stallkeeper.sources.warehouse import Warehouse

NOW = datetime(2025, 7, 1, tzinfo=UTC)
LATER = NOW + timedelta(minutes=15)

_arrow_schemas: dict[str, pa.Schema] = {}


class Shop:
    """A test warehouse backed by initially empty source tables. Each `add` call appends one Parquet file."""

    def __init__(self, spark, folder: Path):
        self.spark = spark
        self.folder = folder
        self.source = folder / "source"
        self.warehouse = Warehouse(
            SourceTables(spark, self.source), folder / "warehouse"
        )
        self._ids = {table: itertools.count(1) for table in SOURCE_TABLES}
        self._files = itertools.count()
        for table, schema_ddl in SOURCE_TABLES.items():
            if table not in _arrow_schemas:
                _arrow_schemas[table] = to_arrow_schema(StructType.fromDDL(schema_ddl))
            (self.source / f"{table}.parquet").mkdir(parents=True)

    def add(self, table: str, *rows: dict) -> None:
        """Append rows as a new Parquet file. Missing serial IDs are generated, and other missing columns are null."""
        schema = _arrow_schemas[table]
        if schema[0].type == pa.int64():
            rows = [{schema[0].name: next(self._ids[table]), **row} for row in rows]
        file_index = next(self._files)
        path = self.source / f"{table}.parquet" / f"part-{file_index:05d}.parquet"
        pq.write_table(pa.Table.from_pylist(list(rows), schema), path)
        os.utime(path, (NOW.timestamp() + file_index,) * 2)

    def land(self, kind: str, *bodies) -> None:
        self.add("landed_files", *(make_landed_file(kind, body) for body in bodies))

    def add_orders(self, status: str, *order_ids: str) -> None:
        self.add(
            "shop_orders",
            *(
                {"order_id": order_id, "raw_order_data": json.dumps(order(order_id))}
                for order_id in order_ids
            ),
        )
        events = (
            {"order_id": order_id, "status": status, "changed_at": hours_ago(24)}
            for order_id in order_ids
        )
        self.add("order_status_history", *events)

    def file(self, name: str, content) -> str:
        path = self.folder / name
        path.parent.mkdir(exist_ok=True)
        path.write_text(
            content if isinstance(content, str) else json.dumps(content, indent=1),
            "utf-8",
            newline="",
        )
        return str(path)

    def table(self, name: str, *columns: str) -> list:
        return values(self.warehouse.read(name), *columns)

    def json_export(self, name: str) -> list:
        return [
            json.loads(line)
            for part in self._parts(name)
            for line in part.read_bytes().splitlines()
        ]

    def csv_export(self, name: str, separator: str = ",") -> list[dict]:
        records = []
        for part in self._parts(name):
            with part.open(encoding="utf-8", newline="") as csv_file:
                records += csv.DictReader(csv_file, delimiter=separator)
        return records

    def _parts(self, name: str) -> list[Path]:
        return sorted(Path(self.warehouse.export_location(name)).glob("part-*"))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect sorted rows as tuples, or as scalars if exactly one column is requested. Nulls sort first."""
    rows = [
        tuple(row.values()) for row in records(df.select(*columns) if columns else df)
    ]
    rows.sort(
        key=lambda row: [
            (
                value is not None,
                repr(value) if isinstance(value, list | dict) else value,
            )
            for value in row
        ]
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def hours_ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def make_landed_file(kind: str, body, **fields) -> dict:
    return {"kind": kind, "landed_at": hours_ago(1), "body": _as_text(body), **fields}


def order(order_id: str | None, **fields) -> dict:
    address = {
        "firstname": "Ana",
        "lastname": "Weiß",
        "street_1": "1 Test Road",
        "city": "Testville",
        "state": "ON",
        "zip_code": "a1a 1a1",
    }
    line = {
        "order_line_id": f"{order_id}-1",
        "offer_sku": "LAPTOP",
        "quantity": 1,
        "price_unit": 500,
        "price": 500,
    }
    customer = {"customer_id": "buyer", "shipping_address": address}
    return {
        "order_id": order_id,
        "order_state": "SHIPPING",
        "total_price": 500,
        "customer": customer,
        "order_lines": [line],
        **fields,
    }


def call(
    order_id: str | None, endpoint: str, body=None, code: int | None = 200, **fields
) -> dict:
    service = (
        "courier"
        if endpoint == "ProcessShipment"
        else "postal" if "Shipment" in endpoint else "marketplace"
    )
    return {
        "service": service,
        "endpoint": endpoint,
        "related_id": order_id,
        "response_body": _as_text(body),
        "status_code": code,
        "is_success": code is not None and code < 300,
        **fields,
    }


def postal_label(
    order_id: str, pin: str, name: str = "ANA WEISS", code: str = "A1A1A1", **fields
) -> dict:
    body = (
        f'<shipment-info xmlns="urn:test"><tracking-pin>{pin}</tracking-pin><destination><name>{name}</name>'
        f"<address-details><postal-zip-code>{code}</postal-zip-code></address-details></destination>"
        f'<links><link rel="label" href="https://postal.example/{pin}/label"/></links></shipment-info>'
    )
    return call(
        order_id, "CreateShipment", body, **{"label_pages": [f"PIN {pin}"], **fields}
    )


def make_postal_error(code: str) -> str:
    return f"<messages><message><code>{code}</code><description>Refused.</description></message></messages>"


def courier_label(
    order_id: str | None,
    pin: str | None,
    label: str | None = "JVBERg==",
    error: str | None = None,
) -> dict:
    shipment = {"id": 1, "packages": [{"barcode": pin, "label": label}]}
    return call(
        order_id, "ProcessShipment", {"return": {"error": error, "shipment": shipment}}
    )


def message(
    thread_id: str,
    sender_type: str,
    age_hours: float | None,
    body: str = "Hello?",
    **fields,
) -> dict:
    """Build a stored support message. The sender type `robot` is shorthand for an auto-reply."""
    is_auto_reply = sender_type == "robot"
    return {
        "thread_id": thread_id,
        "sender_type": "technician" if is_auto_reply else sender_type,
        "sender_id": sender_type,
        "body": body,
        "sent_at": None if age_hours is None else hours_ago(age_hours),
        "message_type": "auto_reply" if is_auto_reply else "manual",
        **fields,
    }


def make_feed_message(
    message_id: str | None,
    sender_id: str | None = "buyer",
    age_hours: float = 5,
    **fields,
) -> dict:
    sender = {
        "id": sender_id,
        "type": "CUSTOMER" if sender_id == "buyer" else "TECHNICIAN",
        "firstname": "Ana",
    }
    return {
        "id": message_id,
        "body": "Hello?",
        "date_created": hours_ago(age_hours).isoformat(),
        "from": sender,
        **fields,
    }


def make_thread_page(thread_id: str, *messages: dict) -> dict:
    return {
        "data": [
            {
                "id": thread_id,
                "topic": {"value": "Help"},
                "entities": [{"id": "A"}],
                "messages": list(messages),
            }
        ]
    }


def _as_text(body) -> str | None:
    return body if body is None or isinstance(body, str) else json.dumps(body)
