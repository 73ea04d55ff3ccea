"""Jobs that apply staff commands to the catalogue, offers and inventory master data."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, inline, lit, when

from stallkeeper.operators.catalogue import (
    documents,
    forecast,
    inventory,
    offers,
    products,
)
from stallkeeper.operators.catalogue.commands import (
    resolve_command_targets,
    build_catalogue_overview,
)
from stallkeeper.operators.core.keyed import first_per_key
from stallkeeper.plans import journal
from stallkeeper.plans.inputs import read_dataset_records, read_new_commands
from stallkeeper.plans.jobs import job, repeatable_job
from stallkeeper.session import materialize
from stallkeeper.sources.files import (
    read_identifiers,
    write_json_arrays,
    write_json_documents,
    write_json_texts,
)
from stallkeeper.sources.schemas import TABLES, column_types
from stallkeeper.sources.warehouse import Run


@job
def import_catalogue(run: Run, path: str) -> None:
    """Overwrite the catalogue table with the JSON catalogue at `path`.

    Malformed values are quarantined and skipped. An unparseable file, or a path with no
    products, raises an error and leaves the catalogue unchanged.
    """
    catalogue = _load_catalogue(run, path)
    if catalogue.isEmpty():
        raise ValueError(f"{path} holds no readable list of products")
    _write_catalogue(run, catalogue)


@repeatable_job
def export_catalogue(run: Run) -> None:
    """Export the catalogue for external tools, as JSON arrays of `base_product` and `variants`.

    Returns the exported JSON as one fragment per variant.
    """
    fragments = run.save_result(
        documents.build_product_fragments(run.read_if_present("catalogue_products"))
    )
    run.export("catalogue_files", partial(write_json_arrays, fragments))


@job
def apply_catalogue_commands(
    run: Run, catalogue_path: str | None = None, offers_path: str | None = None
) -> None:
    """Apply new add, update and offer commands in submission order. Returns the resulting state of every variant.

    An update or offer command only matches variants added before it. The catalogue and offers are read from their
    JSON paths if given, otherwise from the tables. Values that no command sets are preserved.
    """
    catalogue = _load_catalogue(run, catalogue_path)
    stored_offers = _load_offers(run, offers_path)
    commands = read_new_commands(run, "add", "update", "offer")
    outcomes = materialize(products.validate_add_commands(catalogue, commands))
    _record_rejected_additions(run, outcomes)
    base_products, variants = map(
        materialize, products.apply_add_commands(catalogue, commands, outcomes)
    )

    resolved = materialize(resolve_command_targets(variants, commands))
    journal.reject_commands(run, resolved)
    updates = products.filter_commands(resolved, "update").filter(
        col("reason").isNull()
    )
    variants = materialize(
        products.apply_patches(
            variants, products.merge_updates(updates, products.VARIANT_KEY)
        )
    )
    _write_catalogue(run, products.join_products_with_variants(base_products, variants))
    current_offers = _write_offers(
        run,
        offers.upsert_offers(
            stored_offers, products.filter_commands(resolved, "offer")
        ),
    )
    run.save_result(build_catalogue_overview(base_products, variants, current_offers))


@job
def add_variants(run: Run, catalogue_path: str | None = None) -> None:
    """Apply new add commands to the catalogue. Returns the outcome of each command.

    The catalogue is read from `catalogue_path` if given, otherwise from the table. If missing, it is treated as empty.
    """
    catalogue = _load_catalogue(run, catalogue_path)
    commands = read_new_commands(run, "add")
    outcomes = run.save_result(products.validate_add_commands(catalogue, commands))
    _record_rejected_additions(run, outcomes)
    _write_catalogue(
        run, products.add_catalogue_variants(catalogue, commands, outcomes)
    )


@job
def update_attributes(run: Run, catalogue_path: str | None = None) -> None:
    """Apply new update commands to the catalogue. Returns the resulting state of every variant."""
    catalogue = _load_catalogue(run, catalogue_path)
    commands = read_new_commands(run, "update")
    flagged = products.with_known_sku_flag(commands, catalogue)
    journal.reject_commands(
        run, flagged.withColumn("reason", when(~col("is_known_sku"), "unknown_sku"))
    )
    variants = run.save_result(products.patch_variant_attributes(catalogue, commands))
    _write_catalogue(run, products.join_products_with_variants(catalogue, variants))


@job
def apply_offers(
    run: Run, offers_path: str | None = None, catalogue_path: str | None = None
) -> None:
    """Upsert price and stock from new offer commands. Returns all offers after the upsert."""
    catalogue = _load_catalogue(run, catalogue_path)
    commands = read_new_commands(run, "offer")
    validated = offers.validate_offer_commands(commands, catalogue)
    journal.reject_commands(run, validated)
    run.save_result(
        _write_offers(
            run, offers.upsert_offers(_load_offers(run, offers_path), validated)
        ).drop("extras")
    )


@job
def load_inventory_masters(run: Run) -> None:
    """Assign ids to new components and base products and append them. Returns the outcome of each command."""
    listings = run.read_if_present("shop_listings")
    max_component_id = _max_id(
        "component_id",
        inventory.explode_listing_components(listings),
        run.read("components"),
    )
    max_base_product_id = _max_id(
        "base_product_id", listings, run.read("base_products")
    )
    commands = read_new_commands(run, inventory.COMPONENT, inventory.BASE_PRODUCT)
    validated = run.save_result(
        inventory.validate_master_data_commands(
            commands, max_component_id, max_base_product_id
        )
    )

    master_tables = {
        "components": (
            inventory.COMPONENT,
            {"new_id": "component_id", "detail": "component_type"},
        ),
        "base_products": (
            inventory.BASE_PRODUCT,
            {"new_id": "base_product_id", "name": "model_name", "detail": "brand"},
        ),
    }
    for table, (kind, column_mapping) in master_tables.items():
        run.append(
            table,
            validated.filter(
                col("accepted") & (col("kind") == kind)
            ).withColumnsRenamed(column_mapping),
        )
    journal.reject_commands(
        run, validated.withColumns({"command": col("kind"), "sku": lit(None)})
    )


@repeatable_job
def look_up_components(
    run: Run, names_path: str | None = None, column: str = "name"
) -> None:
    """Export the component matching each name in a CSV column at `names_path`, or the full lookup if no path is given.

    Includes components added by `load_inventory_masters`. Unknown names produce no rows.
    """
    lookup = inventory.build_component_lookup(
        run.read_if_present("shop_listings"), run.read("components")
    )
    if names_path is not None:
        names = read_identifiers(
            run.spark,
            names_path,
            column,
            journal.make_quarantine_handler(run, "component_names"),
        )
        lookup = lookup.join(names.toDF("name"), "name", "left_semi")
    run.export(
        "found_components", partial(write_json_documents, run.save_result(lookup))
    )


@repeatable_job
def forecast_component_demand(run: Run) -> None:
    """Forecast weekly demand per component, and export the backtest error alongside that of a mean baseline."""
    weekly_forecast = run.save_result(
        forecast.forecast_demand(
            run.read("shop_orders"), run.read("shop_listings"), run.as_of.date()
        )
    )
    run.export(
        "forecast_errors",
        partial(
            write_json_documents, forecast.compute_backtest_errors(weekly_forecast)
        ),
    )


def _max_id(id_column: str, *tables: DataFrame) -> int:
    """Return the maximum of `id_column` across the tables, with a lower bound of 0."""
    return max(0, *(table.agg(F.max(id_column)).first()[0] or 0 for table in tables))


def _load_catalogue(run: Run, json_path: str | None) -> DataFrame:
    if json_path is None:
        return run.read_if_present("catalogue_products")
    records = read_dataset_records(run.spark, "catalogue", json_path)
    parsed = materialize(documents.parse_products(records))
    _quarantine_invalid_records(
        run, json_path, parsed, records, col("is_product"), "no_product"
    )
    return materialize(documents.to_catalogue_table(parsed))


def _load_offers(run: Run, json_path: str | None) -> DataFrame:
    if json_path is None:
        return run.read("offers")
    records = read_dataset_records(run.spark, "offers", json_path)
    parsed = materialize(documents.parse_offers(records))
    has_sku = col("sku").isNotNull()
    _quarantine_invalid_records(run, json_path, parsed, records, has_sku, "no_sku")
    deduplicated = materialize(
        first_per_key(parsed.filter(has_sku), "sku", "file_id", "record_no")
    )
    duplicates = parsed.filter(has_sku).join(
        deduplicated, ["file_id", "record_no"], "left_anti"
    )
    journal.quarantine(
        run,
        duplicates.withColumns(
            {"reason": lit("repeated_sku"), "content": col("record")}
        ),
    )
    return deduplicated.select(*column_types(TABLES["offers"]))


def _quarantine_invalid_records(
    run: Run,
    path: str,
    parsed: DataFrame,
    records: DataFrame,
    is_valid: Column,
    reason: str,
) -> None:
    """Quarantine malformed values and invalid records. Raise if a file has no valid record: it is the wrong dataset."""
    if (
        not parsed.groupBy("file_id")
        .agg(bool_or(is_valid).alias("has_any"))
        .filter(~col("has_any"))
        .isEmpty()
    ):
        raise ValueError(f"{path} holds a file without a single usable record")
    key_columns = ["kind", "file_id", "record_no"]
    invalid = records.join(parsed.filter(~is_valid), key_columns, "left_semi").select(
        *key_columns, lit(reason), "record"
    )
    journal.quarantine(
        run, parsed.select(*key_columns, inline("unreadable")).union(invalid)
    )


def _record_rejected_additions(run: Run, outcomes: DataFrame) -> None:
    reason = when(col("variant_no").isNull(), col("outcome"))
    journal.reject_commands(
        run, outcomes.withColumns({"command": lit("add"), "reason": reason})
    )


def _write_catalogue(run: Run, catalogue: DataFrame) -> None:
    sorted_catalogue = run.replace_and_read("catalogue_products", catalogue).orderBy(
        "product_no", "variants_before"
    )
    run.export(
        "catalogue",
        partial(
            write_json_texts, sorted_catalogue, documents.catalogue_record_to_json()
        ),
    )


def _write_offers(run: Run, current_offers: DataFrame) -> DataFrame:
    stored_offers = run.replace_and_read("offers", current_offers)
    run.export(
        "offers",
        partial(write_json_texts, stored_offers, documents.offer_record_to_json()),
    )
    return stored_offers
