"""Column expressions for parsing individual CSV lines and JSON strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    forall,
    from_csv,
    from_json,
    get,
    lit,
    map_entries,
    map_values,
    octet_length,
    regexp_replace,
    replace,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StringType, VariantType

# Possessive quantifiers prevent a regex stack overflow on very long fields.
_QUOTED_FIELD = r'(?<![^,])"[^"]*+(?:""[^"]*+)*+"?'
_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_record(line: Column, num_fields: int) -> Column:
    """Parse the first ``num_fields`` fields of a line into a struct of strings; empty and missing fields are null."""
    schema = ", ".join(
        f"field_{position} string" for position in range(max(num_fields, 1))
    )
    return from_csv(line, schema, {"escape": '"'})


def csv_field_count(line: Column) -> Column:
    """Count the fields in a CSV line, ignoring commas inside quotes."""
    unquoted = when(
        line.contains('"'), regexp_replace(line, _QUOTED_FIELD, "")
    ).otherwise(line)
    return octet_length(unquoted) - octet_length(replace(unquoted, lit(","))) + 1


def parse_json_values(text: Column, data_type: DataType) -> Column:
    """Parse a string into an array of complete JSON values of ``data_type``, or null if malformed.

    Well-formed input yields exactly one element. ``from_json`` stops reading after the first value, so
    the input is wrapped in an array to detect trailing content.
    """
    return from_json(
        concat(lit("["), text, lit("]")), ArrayType(data_type), _STANDARD_JSON
    )


def single_element_or_null(items: Column) -> Column:
    """Return the element of a single-element array, or null for any other size."""
    return when(size(items) == 1, get(items, 0))


def _is_json_string(value: Column) -> Column:
    return schema_of_variant(value).eqNullSafe("STRING")


def json_string_list(text: Column) -> Column:
    """Parse a JSON array of strings as ``array<string>``; null for any other input."""
    items = single_element_or_null(parse_json_values(text, ArrayType(VariantType())))
    return when(forall(items, _is_json_string), items.cast("array<string>"))


def json_string_entries(text: Column) -> Column:
    """Parse a JSON object of strings as ``array<struct<key, value>>`` in source order; null for any other input."""
    members = single_element_or_null(
        parse_json_values(text, MapType(StringType(), VariantType()))
    )
    entries = map_entries(members.cast("map<string, string>"))
    return when(forall(map_values(members), _is_json_string), entries)
