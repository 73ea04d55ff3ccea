"""Tests for commands that update the catalogue and offers in place. All products and edge-case values are synthetic."""

import copy
import json
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql.functions import col, when

from stallkeeper.functions.members import parse_json_object, build_json_object
from stallkeeper.plans import catalogue as jobs
from stallkeeper.queries.catalogue import catalogue_command_run
from stallkeeper.sources.schemas import ATTRIBUTES
from stallkeeper.sources.warehouse import Warehouse
from tests.odd_shop import EdgeCaseShop
from tests.shop import LATER, NOW, records, values
from tests.test_catalogue import reference_add_variants, collect_catalogue

EDGE_CASE_JSON = '{"z":[1,"1",10.50,1E400,-0.0,true,"true",null,"null"],"a":{"é\\"":"{\\\\\\n"},"":123456789012345678901234567890}'
PRODUCTS_JSON = f"""[
  {{"warranty": {{"years": 2}}, "brand": "beside the base product", "nothing": null,
    "base_product": {{"product_id": "p", "brand": "Acme", "model": 14, "series": null, "description": null,
                     "eol": false}},
    "variants": [
      {{"sku": "S", "attributes": {{"screen": 15.60, "ram": 8, "storage": 512, "ports": ["usb"]}}, "upc": 12,
        "weight": "1.5", "odd": {EDGE_CASE_JSON}, "images": [{{"url": "u"}}], "barcodes": {{"ssd": 7}}}},
      {{"sku": "T", "attributes": {{"ram": "4GB", "touch": true}}, "upc": null, "weight": 1.5}}]}},
  {{"base_product": {{"product_id": "q", "brand": "B", "model": "M", "series": null, "description": null}},
    "variants": [], "retired": "2024"}}]"""
OFFERS_JSON = """[
  {"sku": "S", "price": 9, "stock": 1, "note": {"by": "Ana"}},
  {"sku": "T", "price": "7.5", "stock": 2, "note": 5}]"""


def exact(text):
    """Parse JSON with numbers as tagged literals, so they never equal strings, booleans or reformatted numbers."""
    return json.loads(
        text,
        parse_float=lambda literal: ("number", literal),
        parse_int=lambda literal: ("number", literal),
    )


def read_exported_products(warehouse):
    jobs.export_catalogue(warehouse, NOW)
    part_files = sorted(
        Path(warehouse.export_location("catalogue_files")).rglob("part-*")
    )
    return [
        product for part_file in part_files for product in exact(part_file.read_text())
    ]


def read_exported_offers(warehouse):
    lines = (
        line
        for part_file in Path(warehouse.export_location("offers")).glob("part-*")
        for line in part_file.open()
    )
    return {
        offer["sku"]: (offer["price"], offer["stock"], offer.get("note"))
        for offer in map(exact, lines)
    }


def build_expected_products():
    expected = exact(PRODUCTS_JSON)
    expected[0]["variants"][0]["attributes"]["ram"] = "16GB"
    expected[0]["variants"].append(
        {"sku": "N", "attributes": {"color": "Red"}, "upc": None}
    )
    return expected


EXPECTED_OFFERS = {
    "S": tuple(exact('[20.00, 3, {"by": "Ana"}]')),
    "T": tuple(exact('["7.5", 2, 5]')),
}


@pytest.fixture
def paths(shop):
    shop.add(
        "catalogue_commands",
        {"command": "add", "product_id": "p", "sku": "N", "color": "Red"},
        {"command": "update", "sku": "S", "ram": "16GB", "color": "Blue"},
        {"command": "offer", "sku": "S", "price": Decimal(20), "stock": 3},
    )
    return {
        "catalogue_path": shop.file("products.json", PRODUCTS_JSON),
        "offers_path": shop.file("offers.json", OFFERS_JSON),
    }


def test_json_object_round_trip_preserves_raw_values(spark):
    texts = [
        EDGE_CASE_JSON,
        "{}",
        ' {"a": 1, "b": [ ], "a": "last"}',
        "[{}]",
        '"{}"',
        None,
    ]
    members = parse_json_object(col("text"))
    input_df = spark.createDataFrame(enumerate(texts), "id int, text string")
    serialized_df = input_df.select(
        "id", when(members.isNotNull(), build_json_object(members)).alias("text")
    )
    assert [text for _, text in values(serialized_df)] == [
        EDGE_CASE_JSON,
        "{}",
        '{"b":[],"a":"last"}',
        None,
        None,
        None,
    ]


def test_unknown_keys_are_preserved_by_mixed_commands_and_rerun_on_exports(shop, paths):
    for _ in range(2):
        jobs.apply_catalogue_commands(shop.warehouse, NOW, **paths)
    export_paths = {
        f"{name}_path": shop.warehouse.export_location(name)
        for name in ("catalogue", "offers")
    }
    jobs.apply_catalogue_commands(shop.warehouse, LATER, **export_paths)
    assert read_exported_products(shop.warehouse) == build_expected_products()
    assert read_exported_offers(shop.warehouse) == EXPECTED_OFFERS
    assert shop.table("quarantine") == shop.table("rejected_commands") == []


def test_unknown_keys_are_preserved_by_individual_jobs_and_round_trip(shop, paths):
    jobs.add_variants(shop.warehouse, NOW, catalogue_path=paths["catalogue_path"])
    jobs.update_attributes(shop.warehouse, NOW)
    jobs.apply_offers(shop.warehouse, NOW, offers_path=paths["offers_path"])
    assert (
        read_exported_products(shop.warehouse),
        read_exported_offers(shop.warehouse),
    ) == (build_expected_products(), EXPECTED_OFFERS)
    target_warehouse = Warehouse(shop.warehouse.source, shop.folder / "elsewhere")
    jobs.import_catalogue(
        target_warehouse, NOW, path=shop.warehouse.export_location("catalogue_files")
    )
    assert read_exported_products(target_warehouse) == build_expected_products()


def test_duplicate_sku_offer_is_quarantined_and_corrupt_file_commits_nothing(
    shop, paths
):
    with pytest.raises(ValueError, match="holds a file"):
        jobs.apply_catalogue_commands(
            shop.warehouse, NOW, offers_path=shop.file("cut.json", OFFERS_JSON[:-9])
        )
    assert shop.warehouse.latest_commit().number == 0
    duplicates_path = shop.file(
        "twice.json", [{"sku": "X", "stock": 1}, {"sku": "X", "stock": 2}]
    )
    assert values(
        jobs.apply_offers(shop.warehouse, NOW, offers_path=duplicates_path), "stock"
    ) == [1]
    assert shop.table("quarantine", "reason", "content") == [
        ("repeated_sku", '{"sku":"X","stock":2}')
    ]


def apply_commands_sequentially(products, offers, commands):
    """Apply mixed commands in order, mutating `products` and `offers`. Return the overview and rejected command IDs."""
    added_by, update_counts, rejected_ids = {}, {}, []
    for command in commands:
        variants = (
            variant
            for product in products
            for variant in product["variants"] or []
            if variant
        )
        matched_variant = next(
            (
                v
                for v in variants
                if command["sku"] is not None and v["sku"] == command["sku"]
            ),
            None,
        )
        if command["command"] == "add":
            ((*_, variant_no, _, _),) = reference_add_variants(products, [command])
            if is_accepted := variant_no is not None:
                product = next(
                    p for p in products if p["product_id"] == command["product_id"]
                )
                added_by[id(product["variants"][-1])] = command["command_id"]
        elif command["command"] == "update":
            if is_accepted := matched_variant is not None:
                update_counts[id(matched_variant)] = (
                    update_counts.get(id(matched_variant), 0) + 1
                )
                for name, value in (matched_variant["attributes"] or {}).items():
                    if value is not None and command[name] is not None:
                        matched_variant["attributes"][name] = command[name]
        elif command["command"] != "offer":
            continue
        elif is_accepted := matched_variant is not None and None not in (
            command["price"],
            command["stock"],
        ):
            offers[command["sku"]] = (command["price"], command["stock"])
        if not is_accepted:
            rejected_ids.append(command["command_id"])

    overview = []
    for position, product in enumerate(products, 1):
        for variant_no, variant in enumerate(product["variants"] or [], 1):
            sku, attributes = (
                (variant["sku"], variant["attributes"] or {}) if variant else (None, {})
            )
            command_fields = (
                added_by.get(id(variant)),
                update_counts.get(id(variant), 0),
                *offers.get(sku, (None, None)),
            )
            key_fields = (position, variant_no, product["product_id"], sku)
            overview.append(
                (*key_fields, *map(attributes.get, ATTRIBUTES), *command_fields)
            )
    return overview, rejected_ids


def test_mixed_commands_on_sample_data_match_sequential_reference(spark, data_dir):
    sample_dir = data_dir / "sf0.01"
    products, commands = (
        records(
            spark.read.parquet(str(sample_dir / f"catalogue_{name}.parquet")).orderBy(1)
        )
        for name in ("products", "commands")
    )
    assert (
        values(catalogue_command_run(spark, str(sample_dir)))
        == apply_commands_sequentially(products, {}, commands)[0]
    )


def test_batched_edge_case_commands_match_sequential_reference(shop, large_data_plans):
    generator = EdgeCaseShop(seed=4)
    shop.add(
        "catalogue_products", *generator.serial("product_no", 5, generator.product)
    )
    commands = generator.serial("command_id", 300, generator.command)
    products = copy.deepcopy(collect_catalogue(shop))
    offers = {}
    rejected_ids = []
    for run_time, batch in ((NOW, commands[:120]), (LATER, commands[120:])):
        shop.add("catalogue_commands", *batch)
        overview, batch_rejected_ids = apply_commands_sequentially(
            products, offers, batch
        )
        assert (
            values(jobs.apply_catalogue_commands(shop.warehouse, run_time)) == overview
        )
        rejected_ids += batch_rejected_ids
    assert (
        collect_catalogue(shop) == products
        and shop.table("rejected_commands", "command_id") == rejected_ids
    )


def test_command_matches_only_previously_added_variants(shop):
    shop.add("catalogue_products", {"product_id": "first"}, {"product_id": "second"})
    add_command = {"command": "add", "sku": "S", "ram": "4GB"}
    update_command = {"command": "update", "sku": "S"}
    shop.add(
        "catalogue_commands",
        {"command": "offer", "sku": "S", "price": Decimal(1), "stock": 1},
        add_command | {"product_id": "second"},
        update_command | {"ram": "8GB"},
        add_command | {"product_id": "first"},
        update_command | {"ram": "16GB"},
    )
    overview_df = jobs.apply_catalogue_commands(shop.warehouse, NOW)
    assert values(overview_df, "product_id", "ram", "price") == [
        ("first", "16GB", None),
        ("second", "8GB", None),
    ]
    assert shop.table("rejected_commands", "command_id", "reason") == [
        (1, "unknown_sku")
    ]
