"""Schema evolution for writes to existing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ByteType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from cupel.errors import JobError
from cupel.functions.columns import column

_INTEGER_TYPES = (ByteType(), ShortType(), IntegerType(), LongType())
_NUMERIC_TYPES = (*_INTEGER_TYPES, FloatType(), DoubleType())


def evolve_schema(existing: StructType, incoming: StructType) -> StructType:
    """Append new columns to the existing schema and widen numeric types. Any other type change raises ``JobError``."""
    fields = {field.name.lower(): field for field in existing.toNullable()}
    for incoming_field in incoming.toNullable():
        existing_field = fields.setdefault(incoming_field.name.lower(), incoming_field)
        dtypes = existing_field.dataType, incoming_field.dataType
        existing_type, incoming_type = (dtype.simpleString() for dtype in dtypes)
        if existing_type == incoming_type:
            continue
        if not all(dtype in _NUMERIC_TYPES for dtype in dtypes):
            raise JobError(
                f"column {incoming_field.name!r} is {existing_type} in the table, not {incoming_type}"
            )
        wider_type = (
            max(dtypes, key=_INTEGER_TYPES.index)
            if all(dtype in _INTEGER_TYPES for dtype in dtypes)
            else DoubleType()
        )
        fields[incoming_field.name.lower()] = StructField(
            existing_field.name, wider_type
        )
    return StructType(list(fields.values()))


def is_read_compatible(write_schema: StructType, read_schema: StructType) -> bool:
    """Return whether files written with ``write_schema`` can be read with the evolved ``read_schema``."""
    return _types_by_name(write_schema).items() <= _types_by_name(read_schema).items()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to the schema's types and add missing ones as nulls. Extra columns are preserved."""
    current_types = _types_by_name(df.schema)
    casts = {
        field.name: (
            column(field.name) if field.name.lower() in current_types else lit(None)
        ).cast(field.dataType)
        for field in schema
        if current_types.get(field.name.lower()) != field.dataType.simpleString()
    }
    return df.withColumns(casts) if casts else df


def _types_by_name(schema: StructType) -> dict[str, str]:
    return {field.name.lower(): field.dataType.simpleString() for field in schema}
