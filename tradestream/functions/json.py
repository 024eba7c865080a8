"""Strict JSON decoding and encoding.

A missing or mistyped field becomes null without affecting other fields. Text that is not exactly
one JSON value of the expected type parses to null. Plain ``from_json`` is more permissive: it
accepts single quotes, quoted NaN literals and trailing content after the first value.
"""

import re
import secrets
from collections.abc import Callable, Iterator
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from tradestream.functions.arrays import let
from tradestream.functions.numbers import is_finite
from tradestream.schemas import DOUBLE, TEXT

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false"}
# Randomly generated per process so that it does not collide with input text.
_END_SENTINEL = secrets.token_hex(8)


def _double_fields(schema: DataType) -> Iterator[str]:
    if isinstance(schema, ArrayType):
        yield from _double_fields(schema.elementType)
    elif isinstance(schema, StructType):
        for field in schema:
            yield from (
                [field.name]
                if field.dataType == DOUBLE
                else _double_fields(field.dataType)
            )


def _contains_non_finite(value: Column, schema: DataType) -> Column:
    """Return whether any double nested in ``value`` is NaN or infinite."""
    if schema == DOUBLE:
        return ~is_finite(value)
    if not any(_double_fields(schema)):
        return F.lit(False)
    if isinstance(schema, ArrayType):
        return F.exists(
            value, lambda element: _contains_non_finite(element, schema.elementType)
        )
    return reduce(
        or_,
        (_contains_non_finite(value[field.name], field.dataType) for field in schema),
    )


def _replace_quoted_non_finite(
    text: Column, schema: DataType, replacement: str
) -> Column:
    names = "|".join(map(re.escape, _double_fields(schema)))
    pattern = rf'("(?:{names})"\s*:\s*)"([+-]?(?:NaN|INF|Infinity))"'
    return F.regexp_replace(text, pattern, f"$1{replacement}")


def blank_quoted_non_finite(text: Column, schema: DataType) -> Column:
    """Blank out ``"NaN"`` and ``"Infinity"`` in double fields so they do not parse as numbers."""
    return _replace_quoted_non_finite(text, schema, '""')


def _build_sentinel(schema: DataType) -> tuple[str, list[str | int]]:
    """Return a JSON value of ``schema`` containing `_END_SENTINEL`, and the sentinel's path."""
    if isinstance(schema, ArrayType):
        element, path = _build_sentinel(schema.elementType)
        return f"[{element}]", [0, *path]
    if schema == TEXT:
        return f'"{_END_SENTINEL}"', []
    fields = schema.fields if isinstance(schema, StructType) else []
    name = next((field.name for field in fields if field.dataType == TEXT), "end")
    return f'{{"{name}":"{_END_SENTINEL}"}}', [name]


def _get_element(value: Column, step: str | int) -> Column:
    return F.get(value, step) if isinstance(step, int) else value[step]


def parse_strict(text: Column, schema: DataType) -> Column:
    """Parse ``text`` as exactly one JSON value of ``schema``, returning null for anything else.

    The schema's outermost object must contain a string field.
    """
    sanitised = blank_quoted_non_finite(text, schema)
    sentinel, path = _build_sentinel(schema)

    def parse(source: Column) -> Column:
        # The sentinel is the second and last element only if the input is exactly one value.
        wrapped = F.concat(F.lit("["), source, F.lit(f",{sentinel}]"))
        return F.from_json(wrapped, ArrayType(schema), _STRICT_JSON_OPTIONS)

    def validate(values: Column) -> Column:
        # Reparse only the rare rows with a non-finite value, to check whether it was quoted.
        return (
            F.when(
                ~reduce(_get_element, [1, *path], values).eqNullSafe(_END_SENTINEL),
                None,
            )
            .when(_contains_non_finite(values[0], schema), parse(sanitised)[0])
            .otherwise(values[0])
        )

    return let(parse(text), validate)


def parse_once(text: Column, schema: DataType) -> Column:
    """Wrap `parse_strict` in a single-row generator, for columns that are filtered downstream.

    The generator blocks predicate pushdown, which would make each filter parse the text again.
    """
    return F.explode_outer(F.array(parse_strict(text, schema)))


def _prefix_strings(text: Column) -> Column:
    """Prefix each JSON string with ``s`` to distinguish it from other values parsed as strings."""
    return F.regexp_replace(text, r'"((?:[^"\\]++|\\.)*+)"', '"s$1"')


def parse_elements(
    text: Column, get_elements: Callable[[Column], Column], schema: StructType
) -> Column:
    """Parse each element from ``get_elements`` independently; non-object elements become null."""

    def parse(element: Column, marked: Column) -> Column:
        return F.when(
            marked.startswith("{"), F.from_json(element, schema, _STRICT_JSON_OPTIONS)
        )

    marked_values = F.regexp_replace(_prefix_strings(text), r'"s(\w+"\s*:)', '"$1')
    return F.zip_with(get_elements(text), get_elements(marked_values), parse)


def field_types(text: Column) -> Column:
    """Return a single-row generator of an object's field ``names`` and JSON ``types``, or null.

    Duplicate keys are preserved.
    """

    def describe_fields(fields: Column) -> Column:
        names = F.transform(F.map_keys(fields), lambda name: F.substr(name, F.lit(2)))
        types = F.transform(F.map_values(fields), _json_type)
        return F.when(
            fields.isNotNull(), F.struct(names.alias("names"), types.alias("types"))
        )

    fields = parse_strict(_prefix_strings(text), MapType(TEXT, TEXT))
    return F.explode_outer(F.transform(F.array(fields), describe_fields))


def _json_type(marked: Column) -> Column:
    return (
        F.when(marked.isNull(), "null")
        .when(marked.startswith("s"), "string")
        .when(marked.startswith("["), "array")
        .when(marked.startswith("{"), "object")
        .when(marked.isin("true", "false"), "boolean")
        .when(marked.rlike(r"^-?\d+$"), "integer")
        .otherwise("number")
    )


def encode(schema: StructType) -> Column:
    """Serialise the columns in ``schema`` as a JSON object. NaN is unquoted so it round-trips."""
    record = F.struct(*schema.names)
    text = F.to_json(record, {"ignoreNullFields": "false"})
    unquoted = _replace_quoted_non_finite(text, schema, "$2")
    return F.when(_contains_non_finite(record, schema), unquoted).otherwise(text)
