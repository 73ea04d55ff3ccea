"""Parse the postal carrier's XML responses.

This requires a Python UDF. Spark's `xpath` functions fail the whole job on a body that is not XML,
and `from_xml` needs fixed paths, whereas the carrier nests the same element at different depths.
"""

import sys
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from stallkeeper.functions.columns import with_column_evaluated_once

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Element path for each field. Each step matches the first element with that tag at any depth.
_ELEMENT_PATHS = {
    "tracking_pin": ("tracking-pin",),
    "destination_name": ("destination", "name"),
    "postal_code": ("destination", "postal-zip-code"),
    "error_code": ("message", "code"),
    "error_text": ("message", "description"),
    "ticket": ("service-ticket-id",),
}
FIELDS = (
    "tracking_pin",
    "label_url",
    "destination_name",
    "postal_code",
    "error_code",
    "error_text",
    "ticket",
)


def parse_postal_responses(calls: DataFrame) -> DataFrame:
    """Replace `response_body` with `well_formed` and the `FIELDS` columns. Missing or empty values are null."""
    parse_udf = arrow_udf(
        _parse_response_batch, ", ".join(f"{name} string" for name in FIELDS)
    )
    parsed = with_column_evaluated_once(calls, "response", parse_udf("response_body"))
    return parsed.select(
        "*", col("response").isNotNull().alias("well_formed"), "response.*"
    ).drop("response", "response_body")


def _parse_response_batch(bodies: pa.Array) -> pa.Array:
    response_type = pa.struct([(name, pa.string()) for name in FIELDS])
    return pa.array(
        [_parse_response(body or "") for body in bodies.to_pylist()], response_type
    )


def _parse_response(body: str) -> dict[str, str] | None:
    try:
        root = ElementTree.fromstring(body)
    except (ElementTree.ParseError, ValueError):
        return None
    for element in root.iter():
        element.tag = element.tag.rpartition("}")[2]
    values = {
        name: _find_element_text(root, path) for name, path in _ELEMENT_PATHS.items()
    }
    values["label_url"] = next(
        (
            link.get("href", "")
            for link in root.iter("link")
            if link.get("rel") == "label"
        ),
        "",
    )
    return {name: value.strip() or None for name, value in values.items()}


def _find_element_text(element: ElementTree.Element, path: tuple[str, ...]) -> str:
    for tag in path:
        element = next(element.iter(tag), None)
        if element is None:
            return ""
    return "".join(element.itertext())
