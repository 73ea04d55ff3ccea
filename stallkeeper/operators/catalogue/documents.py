"""JSON parsing and serialization of the catalogue and offers, in the layouts used by staff, tools and earlier runs.

A manually maintained product is `{"base_product": {...}, "variants": [...]}`, with barcodes as an object mapping
component to barcode. A record exported by a job holds one variant, with its position in `product_no` and
`variants_before`. Both layouts are parsed field by field, and `unreadable` lists the values that failed to parse.

Documents have an open schema. Anything the table's columns cannot hold is preserved in the `extras` of its
nesting level and written back unchanged.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    from_json,
    lit,
    map_entries,
    map_filter,
    map_from_entries,
    nullif,
    nvl2,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from stallkeeper.functions.columns import (
    with_column_evaluated_once,
    is_true,
    coalesce_zero,
)
from stallkeeper.functions.documents import record, texts, with_parsed_json
from stallkeeper.functions.members import (
    parse_json_array,
    extract_extra_members,
    deduplicate_keep_last,
    serialize_members,
    parse_json_object,
    build_json_object,
    coalesce_json_null,
    to_json_value,
)
from stallkeeper.functions.text import fill
from stallkeeper.operators.catalogue.products import (
    PRODUCT_FIELDS,
    flatten_catalogue,
    get_first_product_records,
)
from stallkeeper.operators.core.joins import lookup_join
from stallkeeper.operators.core.sequences import RowNumber, RunningSum, scan
from stallkeeper.session import materialize
from stallkeeper.sources.schemas import ATTRIBUTES, TABLES, VARIANT_SCHEMA, column_types

OFFER_FIELDS = ("sku", "price", "stock", "command_id", "updates")

_BARCODES_SCHEMA = "array<struct<component: string, barcode: string>>"
_STRUCTURAL_FIELDS = ("base_product", "variants", "product_no", "variants_before")
_PRODUCT_SCHEMA = texts(*_STRUCTURAL_FIELDS, *PRODUCT_FIELDS)
_VARIANT_NESTED_SCHEMA = {"attributes": texts(*ATTRIBUTES), "images": [str]}


def parse_products(records: DataFrame) -> DataFrame:
    """Parse the JSON strings in `record` into one row per variant, or a single row for a product without variants.

    The result has the catalogue table's columns, `unreadable`, and `is_product` (false if neither layout matches).
    """
    raw = col("document")
    members = col("members")
    base = col("base")
    parsed = with_column_evaluated_once(
        with_parsed_json(records, "record", _PRODUCT_SCHEMA),
        "members",
        parse_json_object("record"),
    )
    parsed = with_parsed_json(
        parsed, members["base_product"], texts(*PRODUCT_FIELDS), "base"
    )
    parsed = with_column_evaluated_once(
        parsed, "entries", parse_json_array(members["variants"])
    )

    flat_fields = map_filter(members, lambda key, _: key.isin(*PRODUCT_FIELDS))
    fields = {name: nvl2(base, base[name], raw[name]) for name in PRODUCT_FIELDS}
    base_members = nvl2(base, parse_json_object(members["base_product"]), flat_fields)
    nested_fields = {"base_product": base, "variants": col("entries")}
    parse_errors = (
        _parse_error(name, raw[name], value) for name, value in nested_fields.items()
    )
    products = parsed.select(
        "file_id",
        "kind",
        "record_no",
        raw["product_no"].try_cast("bigint").alias("product_no"),
        *(value.alias(name) for name, value in fields.items()),
        coalesce_zero(raw["variants_before"].try_cast("int")).alias("variants_before"),
        nvl2(
            base,
            extract_extra_members(members, *_STRUCTURAL_FIELDS),
            extract_extra_members(members, *_PRODUCT_SCHEMA),
        ).alias("extras"),
        extract_extra_members(
            base_members,
            **{name: to_json_value(value) for name, value in fields.items()},
        ).alias("base_extras"),
        coalesce(*(raw[name] for name in _PRODUCT_SCHEMA))
        .isNotNull()
        .alias("is_product"),
        array(*parse_errors).alias("lost_parts"),
        col("entries").isNotNull().alias("has_list"),
        "entries",
    )
    # Evaluate the product fields once as a struct, so a large product is not re-parsed or copied for each variant.
    headers = with_column_evaluated_once(
        products, "head", struct(*products.drop("entries").columns)
    )
    variant_rows = _with_parsed_variant(
        headers.select("head.*", posexplode_outer("entries").alias("index", "entry"))
    )

    product_errors = when(coalesce_zero("index") == 0, col("lost_parts")).otherwise(
        array()
    )
    columns = {
        "variants": when(col("index").isNotNull(), array("variant")).when(
            col("has_list"), array()
        ),
        "variants_before": col("variants_before") + coalesce_zero("index"),
        "unreadable": array_compact(concat(product_errors, "unreadable")),
    }
    source_cols = ("file_id", "kind", "record_no", "index")
    return variant_rows.withColumns(columns).select(
        *source_cols, *_catalogue_columns(), "is_product", "unreadable"
    )


def to_catalogue_table(parsed: DataFrame) -> DataFrame:
    """Build the catalogue table from `parse_products` output, renumbering in file order if any `product_no` is null."""
    products = parsed.filter("is_product")
    if not products.filter(col("product_no").isNull()).isEmpty():
        flagged = products.withColumn(
            "begins", (col("variants_before") == 0).cast("int")
        ).drop("product_no")
        products = scan(
            flagged,
            [],
            ["file_id", "record_no", "index"],
            product_no=RunningSum("begins"),
        )
    return products.select(*_catalogue_columns())


def catalogue_record_to_json() -> Column:
    """Serialize a catalogue table record to JSON, omitting nulls.

    A product with extras keeps its fields nested in `base_product` to avoid key collisions.
    """
    has_no_extras = col("extras").isNull() & col("base_extras").isNull()
    fields = {name: to_json_value(name) for name in PRODUCT_FIELDS}
    variants = transform(
        "variants",
        lambda variant: coalesce_json_null(_variant_to_json(variant, hand_kept=False)),
    )
    return build_json_object(
        "extras",
        product_no=to_json_value("product_no"),
        **{
            name: when(has_no_extras, json_value) for name, json_value in fields.items()
        },
        base_product=when(~has_no_extras, build_json_object("base_extras", **fields)),
        variants=fill("[{}]", array_join(variants, ",")),
        variants_before=to_json_value("variants_before"),
    )


def build_product_fragments(products: DataFrame) -> DataFrame:
    """Serialize each product in the manually maintained layout, as one `text` fragment per variant to bound row size.

    `position` is the product's position in the catalogue. Its fragments are ordered by `piece_no`, with
    `opens` and `closes` flagging the first and last fragment of the document.
    """
    variants = flatten_catalogue(products).filter(col("variant").isNotNull())
    variant_stats = variants.groupBy("product_no").agg(
        count("*").alias("variant_count"),
        F.min("variant_no").alias("first_no"),
        F.max("variant_no").alias("last_no"),
    )
    fields = {name: coalesce_json_null(to_json_value(name)) for name in PRODUCT_FIELDS}
    base_json = build_json_object(
        "base_extras", **fields | {"base_image_url": to_json_value("base_image_url")}
    )
    json_prefix = concat(
        lit("{"),
        serialize_members("extras", base_product=base_json),
        lit(',"variants":['),
    ).alias("opening")
    headers = materialize(
        get_first_product_records(products).select(
            "product_no", "product_id", json_prefix
        )
    )
    headers = materialize(
        scan(headers, [], ["product_no"], position=RowNumber()).join(
            variant_stats, "product_no", "left"
        )
    )

    without_variants = headers.filter(col("variant_count").isNull())
    fragments = lookup_join(variants, headers, "product_no").unionByName(
        without_variants, allowMissingColumns=True
    )
    is_first, is_last = (
        col("variant_no").eqNullSafe(col(bound)) for bound in ("first_no", "last_no")
    )
    variant_json = _variant_to_json(col("variant"), hand_kept=True)
    return fragments.select(
        "position",
        "product_id",
        coalesce_zero("variant_count").alias("variant_count"),
        coalesce_zero("variant_no").alias("piece_no"),
        is_first.alias("opens"),
        is_last.alias("closes"),
        concat_ws(
            "",
            when(is_first, col("opening")).otherwise(","),
            variant_json,
            when(is_last, "]}"),
        ).alias("text"),
    )


def assemble_product_documents(fragments: DataFrame) -> DataFrame:
    """Concatenate the fragments from `build_product_fragments` into one `document` per product."""
    sorted_fragments = sort_array(collect_list(struct("piece_no", "text")))["text"]
    return fragments.groupBy("position", "product_id", "variant_count").agg(
        array_join(sorted_fragments, "").alias("document")
    )


def parse_offers(records: DataFrame) -> DataFrame:
    """Parse the JSON strings in `record` into the offers table's columns, listing parse errors in `unreadable`."""
    raw = col("document")
    types = column_types(TABLES["offers"])
    typed_fields = {name: raw[name].try_cast(types[name]) for name in OFFER_FIELDS}
    parse_errors = array_compact(
        array(
            *(
                _parse_error(name, raw[name], value)
                for name, value in typed_fields.items()
            )
        )
    )
    extras = extract_extra_members(
        parse_json_object("record"),
        **{name: to_json_value(value) for name, value in typed_fields.items()},
    )
    parsed = with_parsed_json(records, "record", texts(*typed_fields))
    return parsed.withColumns(
        {**typed_fields, "extras": extras, "unreadable": parse_errors}
    )


def offer_record_to_json() -> Column:
    """Serialize a row of the offers table to JSON."""
    return build_json_object(
        "extras",
        **{name: coalesce_json_null(to_json_value(name)) for name in OFFER_FIELDS},
    )


def _catalogue_columns() -> list[str]:
    return list(column_types(TABLES["catalogue_products"]))


def _with_parsed_variant(entries: DataFrame) -> DataFrame:
    """Parse the JSON string in `entry` into a `variant` column, listing parse errors in `unreadable`."""
    raw = col("fields")
    nested = col("parts")
    members = col("members")
    parsed = with_parsed_json(
        entries,
        "entry",
        texts("sku", "upc", "barcodes", *_VARIANT_NESTED_SCHEMA),
        "fields",
    )
    parsed = with_parsed_json(
        parsed,
        "entry",
        {**_VARIANT_NESTED_SCHEMA, "barcodes": [texts("component", "barcode")]},
        "parts",
    )
    parsed = with_column_evaluated_once(parsed, "members", parse_json_object("entry"))

    is_object = is_true(members["barcodes"].startswith("{"))
    barcode_map = from_json(members["barcodes"], "map<string, string>")
    barcodes = when(
        is_object, map_entries(barcode_map).cast(_BARCODES_SCHEMA)
    ).otherwise(nested["barcodes"])
    serialized = {
        "sku": to_json_value(raw["sku"]),
        "upc": to_json_value(raw["upc"]),
        "images": to_json_value(nested["images"]),
        "barcodes": when(is_object, to_json_value(barcode_map)).otherwise(
            to_json_value(nested["barcodes"])
        ),
    }
    attributes = {
        name: to_json_value(nested["attributes"][name]) for name in ATTRIBUTES
    }
    extras = (
        extract_extra_members(members, "attributes", **serialized),
        extract_extra_members(parse_json_object(members["attributes"]), **attributes),
    )
    variant = struct(
        raw["sku"],
        nested["attributes"],
        raw["upc"],
        nested["images"],
        barcodes,
        *extras,
    )
    typed = with_column_evaluated_once(
        parsed, "variant", when(raw.isNotNull(), variant.cast(VARIANT_SCHEMA))
    )

    parse_errors = (
        _parse_error(name, raw[name], col("variant")[name])
        for name in (*_VARIANT_NESTED_SCHEMA, "barcodes")
    )
    return typed.withColumn(
        "unreadable",
        array(
            _parse_error("variant", nullif("entry", lit("null")), raw), *parse_errors
        ),
    )


def _parse_error(name: str, raw: Column, parsed: Column) -> Column:
    """Return a struct of `reason` and `content` if the value is present but failed to parse, otherwise null."""
    return when(
        raw.isNotNull() & parsed.isNull(),
        record(reason=f"unreadable_{name}", content=raw),
    )


def _variant_to_json(variant: Column, hand_kept: bool) -> Column:
    """Serialize a variant. With `hand_kept`, always emit `sku`, `upc` and `attributes`; keep each component's last barcode."""
    attributes = {
        name: to_json_value(variant["attributes"][name]) for name in ATTRIBUTES
    }
    has_attributes = lit(hand_kept) | variant["attributes"].isNotNull()
    fields = {
        "sku": to_json_value(variant["sku"]),
        "attributes": when(
            has_attributes, build_json_object(variant["attribute_extras"], **attributes)
        ),
        **{
            name: to_json_value(variant[name]) for name in ("upc", "images", "barcodes")
        },
    }
    if hand_kept:
        barcodes = map_from_entries(
            deduplicate_keep_last(variant["barcodes"], "component")
        )
        fields |= {
            "sku": coalesce_json_null(fields["sku"]),
            "upc": coalesce_json_null(fields["upc"]),
            "barcodes": to_json_value(barcodes),
        }
    return when(variant.isNotNull(), build_json_object(variant["extras"], **fields))
