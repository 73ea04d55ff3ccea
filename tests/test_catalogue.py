"""Tests for staff commands that modify the catalogue, offers and inventory master data."""

import json
from decimal import Decimal

import pytest

from stallkeeper.operators.catalogue.documents import assemble_product_documents
from stallkeeper.plans import catalogue as jobs
from stallkeeper.queries import catalogue, fulfillment
from stallkeeper.sources.schemas import ATTRIBUTES
from stallkeeper.sources.warehouse import Warehouse
from tests.odd_shop import EdgeCaseShop
from tests.shop import LATER, NOW, records, values


def reference_add_variants(products, commands):
    """Apply add commands sequentially, mutating `products` in place, and return the outcomes."""
    outcomes = []
    for command in commands:
        product = next(
            (
                existing
                for existing in products
                if existing["product_id"] == command["product_id"]
            ),
            None,
        )
        outcome = "variant_added"
        details = (None, None, None)
        if command["product_id"] is None or command["sku"] is None:
            outcome = "invalid"
        elif product and any(
            variant and variant["sku"] == command["sku"]
            for variant in product["variants"] or []
        ):
            outcome = "duplicate_sku"
        elif not product and not (command["brand"] and command["model"]):
            outcome = "needs_brand_model"
        else:
            if not product:
                fields = {
                    name: command.get(name)
                    for name in (
                        "product_id",
                        "brand",
                        "model",
                        "series",
                        "description",
                    )
                }
                outcome, product = "product_created", {
                    "product_no": products[-1]["product_no"] + 1,
                    **fields,
                    "variants": [],
                }
                products.append(product)
            attributes = {name: command[name] for name in ATTRIBUTES}
            null_fields = dict.fromkeys(
                ("upc", "images", "barcodes", "extras", "attribute_extras")
            )
            variant = {"sku": command["sku"], "attributes": attributes, **null_fields}
            product["variants"] = [*(product["variants"] or []), variant]
            details = (
                len(product["variants"]),
                product["brand"],
                sum(value is not None for value in attributes.values()),
            )
        outcomes.append(
            (
                command["command_id"],
                command["product_id"],
                command["sku"],
                outcome,
                *details,
            )
        )
    return outcomes


def collect_catalogue(shop):
    """Collect the catalogue, merging each product's chunked records into a single dict."""
    products_df = shop.warehouse.read("catalogue_products").orderBy(
        "product_no", "variants_before"
    )
    products = {}
    for chunk in records(
        products_df.drop("variants_before", "base_image_url", "extras", "base_extras")
    ):
        product = products.setdefault(chunk["product_no"], chunk)
        if product is not chunk:
            assert product | {"variants": None} == chunk | {"variants": None}
            product["variants"] += chunk["variants"]
    return list(products.values())


def test_batched_add_variants_matches_sequential_reference(shop, large_data_plans):
    generator = EdgeCaseShop(seed=2)
    shop.add(
        "catalogue_products", *generator.serial("product_no", 8, generator.product)
    )
    commands = [
        {**command, "command": "add"}
        for command in generator.serial("command_id", 160, generator.command)
    ]
    expected = collect_catalogue(shop)
    for as_of, batch in ((NOW, commands[:60]), (LATER, commands[60:])):
        shop.add("catalogue_commands", *batch)
        assert values(
            jobs.add_variants(shop.warehouse, as_of).drop("product_no")
        ) == reference_add_variants(expected, batch)
    assert collect_catalogue(shop) == expected
    assert set(shop.table("rejected_commands", "reason")) == {
        "invalid",
        "duplicate_sku",
        "needs_brand_model",
    }


def test_every_chunk_of_large_product_includes_product_fields(spark, shop):
    add_command = {
        "command": "add",
        "product_id": "p",
        "brand": "Acme",
        "model": "One",
        "ram": "8GB",
    }
    for as_of, skus in ((NOW, range(1, 10_000)), (LATER, range(9_999, 10_002))):
        shop.add(
            "catalogue_commands", *({**add_command, "sku": str(sku)} for sku in skus)
        )
        outcomes_df = jobs.add_variants(shop.warehouse, as_of)
    assert values(outcomes_df, "variant_no", "sku") == [
        (None, "9999"),
        (10_000, "10000"),
        (10_001, "10001"),
    ]

    shop.add("catalogue_commands", {"command": "update", "sku": "10001", "ram": "16GB"})
    jobs.update_attributes(
        shop.warehouse,
        LATER,
        catalogue_path=shop.warehouse.export_location("catalogue"),
    )
    expected = [
        (number, str(number), "Acme", "16GB" if number > 10_000 else "8GB")
        for number in range(1, 10_002)
    ]
    assert expected == [
        (
            chunk["variants_before"] + 1,
            variant["sku"],
            chunk["brand"],
            variant["attributes"]["ram"],
        )
        for chunk in shop.json_export("catalogue")
        for variant in chunk["variants"]
    ]
    variants_df = catalogue.catalogue_variant_list(spark, shop.warehouse)
    assert values(variants_df, "variant_no", "sku", "brand", "ram") == expected


def test_catalogue_export_round_trips(shop):
    generator = EdgeCaseShop(seed=3)
    shop.add(
        "catalogue_products", *generator.serial("product_no", 30, generator.product)
    )
    expected = collect_catalogue(shop)
    jobs.update_attributes(shop.warehouse, NOW)
    jobs.update_attributes(
        shop.warehouse,
        LATER,
        catalogue_path=shop.warehouse.export_location("catalogue"),
    )
    assert collect_catalogue(shop) == expected and shop.table("quarantine") == []


def to_product_row(product):
    variants = []
    for variant in filter(None, product["variants"] or []):
        attributes = {
            name: value
            for name, value in (variant["attributes"] or {}).items()
            if value is not None
        }
        variants.append(
            {"sku": variant["sku"], "attributes": attributes, "upc": variant["upc"]}
        )
        if variant["images"] is not None:
            variants[-1]["images"] = variant["images"]
        if variant["barcodes"] is not None:
            barcodes = variants[-1]["barcodes"] = {}
            for entry in filter(
                lambda entry: entry and entry["component"] is not None,
                variant["barcodes"],
            ):
                barcodes.pop(entry["component"], None)
                barcodes[entry["component"]] = entry["barcode"]
    base = {
        name: product[name]
        for name in ("product_id", "brand", "model", "series", "description")
    }
    document = json.dumps(
        {"base_product": base, "variants": variants},
        separators=(",", ":"),
        ensure_ascii=False,
    )
    return product["product_id"], len(variants), document


def test_round_trip_query_returns_document_per_product(spark, odd_shop, data_dir):
    for source_dir in (odd_shop.source, data_dir / "sf0.01"):
        products = records(
            spark.read.parquet(str(source_dir / "catalogue_products.parquet")).orderBy(
                "product_no"
            )
        )
        expected = [
            (position, *to_product_row(product))
            for position, product in enumerate(products, 1)
        ]
        assert (
            values(catalogue.catalogue_round_trip(spark, str(source_dir))) == expected
        )


def test_updates_manual_catalogue_file_and_quarantines_only_invalid_values(shop):
    base = {
        "product_id": "p",
        "brand": "A",
        "model": "M",
        "series": None,
        "description": None,
        "base_image_url": "u",
    }
    variant = {
        "sku": "S",
        "attributes": {"ram": "8GB"},
        "upc": "1",
        "barcodes": {"ssd": "B"},
    }
    path = shop.file(
        "products.json",
        [{"base_product": base, "variants": [{**variant, "images": 7}]}, 42],
    )
    shop.add("catalogue_commands", {"command": "update", "sku": "S", "ram": "16GB"})
    jobs.update_attributes(shop.warehouse, NOW, catalogue_path=path)
    (document,) = values(
        assemble_product_documents(jobs.export_catalogue(shop.warehouse, NOW)),
        "document",
    )
    assert json.loads(document) == {
        "base_product": base,
        "variants": [variant | {"attributes": {"ram": "16GB"}}],
    }
    assert shop.table("quarantine", "reason", "content") == [
        ("no_product", "42"),
        ("unreadable_images", "7"),
    ]


@pytest.mark.parametrize(
    "content", ['[{"base_product": {"product_id": "p"', [{"sku": "an offer"}]]
)
def test_malformed_file_does_not_overwrite_catalogue(shop, content):
    shop.add("catalogue_products", {"product_id": "kept"})
    with pytest.raises(ValueError, match="holds a file"):
        jobs.add_variants(
            shop.warehouse, NOW, catalogue_path=shop.file("products.json", content)
        )
    assert shop.table("catalogue_products", "product_id") == ["kept"]


def test_apply_offers_quarantines_only_invalid_values(shop):
    offers = [
        {"sku": "a", "price": 1, "stock": 2},
        {"sku": "b", "price": 3, "stock": "n/a"},
        {"price": 4},
    ]
    offers_df = jobs.apply_offers(
        shop.warehouse, NOW, offers_path=shop.file("offers.json", offers)
    )
    assert values(offers_df, "sku", "price", "stock") == [("a", 1, 2), ("b", 3, None)]
    assert shop.table("quarantine", "reason", "content") == [
        ("no_sku", '{"price":4}'),
        ("unreadable_stock", "n/a"),
    ]


def test_component_lookup_by_name_prefers_listed_over_loaded_components(shop):
    shop.add(
        "shop_listings",
        {"shop_sku": "S", "components": [{"component_id": 7, "name": "RAM"}]},
    )
    names = ("RAM", "Fan", "Fan", "Lid")
    shop.add(
        "catalogue_commands",
        *(
            {"command": "component", "component_name": n, "component_type": n}
            for n in names
        ),
    )
    jobs.load_inventory_masters(shop.warehouse, NOW)
    result_df = jobs.look_up_components(
        shop.warehouse, NOW, names_path=shop.file("names.csv", "name\nFan\nRAM\nfan\n")
    )
    assert values(result_df) == [
        ("Fan", 0, 2, None, 2, 9, "Fan", None),
        ("RAM", 1, 1, 7, None, None, None, None),
    ]


def test_missing_catalogue_starts_empty_and_its_export_can_be_updated(shop):
    add_command = {
        "command": "add",
        "product_id": "p",
        "sku": "S",
        "brand": "Acme",
        "model": "One",
        "ram": "8GB",
    }
    updates = [
        {"command": "update", "sku": sku, "ram": "16GB", "color": "Red"}
        for sku in ("S", "unknown")
    ]
    shop.add("catalogue_commands", add_command, *updates)
    jobs.add_variants(
        shop.warehouse, NOW, catalogue_path=str(shop.folder / "missing.json")
    )
    jobs.update_attributes(
        shop.warehouse, NOW, catalogue_path=shop.warehouse.export_location("catalogue")
    )
    variants = [{"sku": "S", "attributes": {"ram": "16GB"}}]
    chunk_offset = {"variants_before": 0}
    assert shop.json_export("catalogue") == [
        {
            "product_no": 1,
            "product_id": "p",
            "brand": "Acme",
            "model": "One",
            "variants": variants,
            **chunk_offset,
        }
    ]
    assert shop.table("rejected_commands", "command_id", "reason") == [
        (3, "unknown_sku")
    ]


def test_builds_work_orders_from_imported_catalogue(spark, shop):
    variant = {
        "sku": "LAPTOP",
        "attributes": {"ram": "8GB"},
        "barcodes": {"ssd": "SSD-1", "ram": "SAME", "charger": "SAME"},
    }
    path = shop.file(
        "products.json",
        [{"base_product": {"product_id": "p", "brand": "Acme"}, "variants": [variant]}],
    )
    jobs.import_catalogue(shop.warehouse, NOW, path=path)
    shop.add_orders("accepted", "A")
    assert values(
        fulfillment.work_orders(spark, shop.warehouse), "barcode", "component"
    ) == [
        ("SAME", "charger"),
        ("SSD-1", "ssd"),
    ]
    with pytest.raises(ValueError, match="no readable list"):
        jobs.import_catalogue(shop.warehouse, NOW, path=shop.file("empty.json", []))


def test_offer_upsert_into_existing_file_is_idempotent(spark, shop):
    shop.add("catalogue_products", {"variants": [{"sku": "S"}]})
    prices = [("S", "10"), ("unknown", "5"), ("S", "-1"), ("S", None)]
    commands = [
        {"command": "offer", "sku": sku, "price": price and Decimal(price), "stock": 3}
        for sku, price in prices
    ]
    shop.add("catalogue_commands", *commands)
    path = shop.file(
        "offers.json",
        [
            {"sku": "S", "price": 99.99, "stock": 1},
            {"sku": "other", "price": 7, "stock": 2},
        ],
    )
    expected = [("S", Decimal(-1), 3, 3, 2), ("other", Decimal(7), 2, None, 0)]
    assert values(jobs.apply_offers(shop.warehouse, NOW, offers_path=path)) == expected
    assert shop.table("rejected_commands", "command_id", "reason") == [
        (2, "unknown_sku"),
        (4, "needs_price_and_stock"),
    ]

    new_warehouse = Warehouse(shop.warehouse.source, shop.folder / "elsewhere")
    assert (
        values(
            jobs.apply_offers(
                new_warehouse,
                LATER,
                offers_path=shop.warehouse.export_location("offers"),
            )
        )
        == expected
    )


def test_master_data_ids_are_stable_and_increment_across_runs(shop):
    shop.add(
        "shop_listings",
        {"shop_sku": "S", "base_product_id": 50, "components": [{"component_id": 7}]},
    )
    component = {
        "command": "component",
        "component_name": "RAM",
        "component_type": "RAM",
        "specs": "{}",
    }
    shop.add(
        "catalogue_commands",
        component,
        {"command": "base_product", "model": "One"},
        {**component, "component_type": None},
    )
    jobs.load_inventory_masters(shop.warehouse, NOW)
    shop.add("catalogue_commands", component)
    jobs.load_inventory_masters(shop.warehouse, LATER)
    assert shop.table("components", "component_id", "command_id", "specs") == [
        (8, 1, None),
        (9, 4, None),
    ]
    assert shop.table("base_products", "base_product_id", "model_name") == [(51, "One")]
    assert shop.table("rejected_commands", "command_id", "reason") == [
        (3, "no_component_type")
    ]
