"""Strictly typed JSON field extraction using Spark's variant type.

`from_json` coerces between types, and a type mismatch in one field can affect other fields. Here
values keep their JSON type, and only the missing or mistyped field becomes null.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    schema_of_variant,
    substring_index,
    try_variant_get,
    when,
)

from loadgate.functions.numbers import finite_or_null

_HIGH_SURROGATE = r"u[dD][89abAB]\p{XDigit}{2}"
_LOW_SURROGATE = r"u[dD][c-fC-F]\p{XDigit}{2}"
_SURROGATE = f"(?:{_HIGH_SURROGATE}|{_LOW_SURROGATE})"
# Consumes whole escapes from the previous match, so an escaped backslash never starts a new one.
_UP_TO_LONE_SURROGATE = rf"(?s)\G((?:[^\\]++|\\{_HIGH_SURROGATE}\\{_LOW_SURROGATE}|\\(?!{_SURROGATE}).)*+)\\{_SURROGATE}"


def replace_lone_surrogates(text: Column) -> Column:
    """Replace unpaired surrogate escapes in JSON text, which are invalid characters, with U+FFFD."""
    repaired = regexp_replace(text, _UP_TO_LONE_SURROGATE, r"$1\\ufffd")
    return when(text.contains(r"\ud") | text.contains(r"\uD"), repaired).otherwise(text)


def _field(value: Column, name: str, data_type: str) -> Column:
    return try_variant_get(value, f"$.{name}", data_type)


def _field_type(value: Column, name: str) -> Column:
    return substring_index(schema_of_variant(_field(value, name, "variant")), "(", 1)


def is_json_number(value: Column, name: str) -> Column:
    return coalesce(
        _field_type(value, name).isin("BIGINT", "DECIMAL", "DOUBLE"), lit(False)
    )


def json_string(value: Column, name: str) -> Column:
    return when(_field_type(value, name) == "STRING", _field(value, name, "string"))


def json_boolean(value: Column, name: str) -> Column:
    return when(_field_type(value, name) == "BOOLEAN", _field(value, name, "boolean"))


def json_double(value: Column, name: str) -> Column:
    return when(
        is_json_number(value, name), finite_or_null(_field(value, name, "double"))
    )


def json_integer(value: Column, name: str) -> Column:
    """Return the field as a 64-bit integer, or null if it has a fractional part."""
    as_long = _field(value, name, "bigint")
    return when(
        is_json_number(value, name) & (as_long == _field(value, name, "double")),
        as_long,
    )


def json_list(value: Column, name: str) -> Column:
    return _field(value, name, "array<variant>")


def as_json_object(value: Column) -> Column:
    """Return the value as a map from key to variant, or null if it is not an object."""
    return try_variant_get(value, "$", "map<string, variant>")
