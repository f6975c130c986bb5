"""Strict parsing of strings into typed values. Invalid input becomes null and never fails a job.

A plain cast is too permissive for raw feeds: it accepts ``1d``, ``NaN`` and ``2024`` as numbers or timestamps.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_and, bool_or, lit, when

_INTEGER = r"\A-?[0-9]+\z"
_DECIMAL = r"\A-?[0-9]+(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"

# Each value's compatible types form a bitmask, so a bitwise AND gives the types compatible with the whole column.
_FITS_INTEGER = 1
_FITS_DOUBLE = 2
_FITS_TIMESTAMP = 4


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional minus sign. Values outside the range of ``data_type`` become null."""
    return when(text.rlike(_INTEGER), text.try_cast(data_type))


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional minus sign, fraction and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL) & (F.abs(value) < math.inf), value)


def parse_timestamp(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS`` timestamp. Invalid dates become null instead of rolling over."""
    return when(text.rlike(rf"\A{_DATE} {_TIME}\z"), text.try_cast("timestamp_ntz"))


def parse_loose_timestamp(text: Column) -> Column:
    """Parse like ``parse_timestamp``, but also accept surrounding spaces, a ``T`` separator or a date only."""
    return when(
        text.rlike(rf"\A *{_DATE}(?:[ T]{_TIME})? *\z"), text.try_cast("timestamp_ntz")
    )


def parse_as(text: Column, data_type: str) -> Column:
    """Parse a string as the declared SQL type. Empty strings become null for every type."""
    match data_type:
        case "string":
            return when(text != "", text)
        case "int" | "bigint":
            return parse_integer(text, data_type)
        case "double":
            return parse_double(text)
        case "timestamp_ntz":
            return parse_timestamp(text)
    return text.try_cast(data_type)


def infer_kind(text: Column) -> Column:
    """Build an aggregate that infers a column's type.

    The result is the first of ``integer``, ``double``, ``timestamp`` and ``string`` compatible with every value.
    """
    type_mask = (
        # Numbers and timestamps start with a character that sorts before ":", so words can skip the regex checks.
        when(text >= ":", 0)
        .when(parse_integer(text).isNotNull(), _FITS_INTEGER | _FITS_DOUBLE)
        .when(text.rlike(_DECIMAL), _FITS_DOUBLE)
        .when(parse_loose_timestamp(text).isNotNull(), _FITS_TIMESTAMP)
        .when(text != "", 0)
    )
    common_mask = bit_and(type_mask)
    return (
        when(common_mask == (_FITS_INTEGER | _FITS_DOUBLE), "integer")
        .when(common_mask == _FITS_DOUBLE, "double")
        .when(common_mask == _FITS_TIMESTAMP, "timestamp")
        .otherwise("string")
    )


def evolve_kind(text: Column, stored_type: str) -> Column:
    """Build an aggregate that resolves the type of new values in an existing column.

    Integer columns widen to double once a decimal value appears.
    """
    if stored_type != "bigint":
        return lit("timestamp" if stored_type == "timestamp_ntz" else stored_type)
    is_decimal = parse_integer(text).isNull() & parse_double(text).isNotNull()
    return when(bool_or(is_decimal), "double").otherwise("integer")


def parse_kind(text: Column, kind: str) -> Column:
    """Parse a string as a type returned by ``infer_kind``."""
    match kind:
        case "integer":
            return parse_integer(text)
        case "timestamp":
            return parse_loose_timestamp(text)
    return parse_as(text, kind)
