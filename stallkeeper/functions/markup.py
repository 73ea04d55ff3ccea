"""XML serialization that produces well-formed output for any input value."""

import json
import re
import sys
from collections.abc import Iterator
from itertools import groupby
from xml.sax import saxutils

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, concat, lit, regexp_replace, replace

from stallkeeper.functions.text import null_to_empty

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Carriage returns are escaped because XML parsers would normalize them to line feeds.
_XML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_INVALID_XML_CHAR_PATTERN = r"[\x00-\x08\x0B\x0C\x0E-\x1F\uD800-\uDFFF\uFFFE\uFFFF]"
_INVALID_XML_NAME_PATTERN = r"\A(?=[0-9.-]|\Z)|[^A-Za-z0-9_.-]"


def escape(value: Column) -> Column:
    """Escape a value as XML element text. Null becomes an empty string, and invalid XML characters become U+FFFD."""
    text = regexp_replace(null_to_empty(value), _INVALID_XML_CHAR_PATTERN, "\ufffd")
    for character, entity in _XML_ESCAPES.items():
        text = replace(text, lit(character), lit(entity))
    return text


def render_xml_document(
    root: str, content: dict, namespace: str | None = None
) -> Column:
    """Render nested dicts as XML elements. Leaves are columns or string literals."""
    opening_tag = f'<{root} xmlns="{namespace}">' if namespace else f"<{root}>"
    fragments = []
    for is_literal, group in groupby(
        [opening_tag, *_pieces(content), f"</{root}>"],
        lambda fragment: isinstance(fragment, str),
    ):
        fragments += [lit("".join(group))] if is_literal else group
    return concat(*fragments)


def json_to_xml(root: str, text: Column) -> Column:
    """Convert arbitrarily nested JSON to XML. Array entries become `item` elements, and invalid JSON yields null.

    Column expressions cannot recurse, so this runs as a Python UDF on Arrow batches.
    """

    def render(batch: pa.Array) -> pa.Array:
        return pa.array(
            [_render_json_elements(root, text or "") for text in batch.to_pylist()],
            pa.string(),
        )

    return arrow_udf(render, "string")(text)


def _pieces(content: dict) -> Iterator[Column | str]:
    for name, value in content.items():
        yield f"<{name}>"
        if isinstance(value, dict):
            yield from _pieces(value)
        else:
            yield saxutils.escape(value) if isinstance(value, str) else escape(value)
        yield f"</{name}>"


def _render_json_elements(root: str, text: str) -> str | None:
    try:
        stack = [
            (
                root,
                json.loads(
                    text, parse_int=str, parse_float=str, object_pairs_hook=tuple
                ),
            )
        ]
    except (ValueError, RecursionError):
        return None
    fragments = []
    while stack:
        match stack.pop():
            case str(closing_tag):
                fragments.append(closing_tag)
            case name, list(entries):
                stack.append((name, tuple(("item", entry) for entry in entries)))
            case name, tuple(members):
                fragments.append(f"<{name}>")
                stack += [
                    f"</{name}>",
                    *(
                        (re.sub(_INVALID_XML_NAME_PATTERN, "_", key), value)
                        for key, value in members[::-1]
                    ),
                ]
            case name, value:
                content = (
                    value
                    if isinstance(value, str)
                    else "" if value is None else json.dumps(value)
                )
                content = re.sub(
                    _INVALID_XML_CHAR_PATTERN, "\ufffd", content
                ).translate(str.maketrans(_XML_ESCAPES))
                fragments.append(f"<{name}>{content}</{name}>")
    return "".join(fragments)
