"""Deduplicate records by business key using configurable precedence rules."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, min_by, struct
from pyspark.sql.types import (
    AnsiIntervalType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from cupel.errors import JobError
from cupel.functions.columns import all_not_null, quoted
from cupel.functions.times import EPOCH
from cupel.operators.frames import require_columns


@dataclass(frozen=True)
class Precedence:
    """Sort order for duplicates: ``latest`` descending, ``nearest_zero`` by magnitude, then ``smallest`` ascending.

    Nulls always sort last. With enough tie-break columns, the result is independent of input order.
    """

    latest: tuple[str, ...]
    nearest_zero: tuple[str, ...] = ()
    smallest: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        return self.latest + self.nearest_zero + self.smallest

    def within(self, available_columns: Collection[str]) -> Precedence:
        """Return a copy with the ``smallest`` tie-break columns restricted to ``available_columns``."""
        return replace(
            self,
            smallest=tuple(name for name in self.smallest if name in available_columns),
        )

    def rank(self, schema: StructType, qualifier: str | None = None) -> Column:
        """Build a sort key that is smallest for the preferred record."""
        sort_exprs = [
            *(
                _descending_sort_expr(quoted(name, qualifier), schema[name].dataType)
                for name in self.latest
            ),
            *(f"abs({quoted(name, qualifier)})" for name in self.nearest_zero),
            *(quoted(name, qualifier) for name in self.smallest),
        ]
        fields = (
            f"{quoted(name, qualifier)} IS NULL AS null_{index}, {sort_expr} AS by_{index}"
            for index, (name, sort_expr) in enumerate(
                zip(self.columns, sort_exprs, strict=True)
            )
        )
        return F.expr(f"struct({', '.join(fields)})")


def _descending_sort_expr(expr: str, data_type: DataType) -> str:
    """Return a SQL expression that sorts in the reverse order of ``expr``."""
    match data_type:
        case TimestampNTZType():
            return f"TIMESTAMP_NTZ '{EPOCH}' - {expr}"
        case TimestampType():
            return f"~unix_micros({expr})"
        case DateType():
            return f"~unix_date({expr})"
        case IntegralType():
            return f"~{expr}"
        case BooleanType():
            return f"NOT {expr}"
        case DecimalType():
            # Subtract from zero because unary negation rounds a decimal to 34 digits.
            return f"0 - {expr}"
        case FractionalType() | AnsiIntervalType():
            return f"-{expr}"
        case StringType() | BinaryType():
            # The trailing 'G' makes a string sort before any of its prefixes.
            return (
                f"translate(hex({expr}), '0123456789ABCDEF', 'FEDCBA9876543210') || 'G'"
            )
    raise JobError(
        f"{expr} is {data_type.simpleString()}, by which versions cannot be ordered"
    )


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    precedence: Precedence,
    *,
    count_as: str | None = None,
) -> DataFrame:
    """Keep the preferred row per key, including null keys; ``count_as`` adds each key's input row count.

    Partial aggregation means each task shuffles one row per key, regardless of the number of duplicates.
    Spark cannot prune columns through this aggregation, so select the ones you need first.
    """
    value_columns = [name for name in df.columns if name not in keys]
    count_columns = [count_as] if count_as else []
    deduplicated_df = df.groupBy(*map(quoted, keys)).agg(
        min_by(struct(*map(quoted, value_columns)), precedence.rank(df.schema)).alias(
            "_best"
        ),
        *(count("*").alias(name) for name in count_columns),
    )
    output_columns = (
        quoted(name) if name in keys else quoted(name, "_best") for name in df.columns
    )
    return deduplicated_df.select(*output_columns, *count_columns)


@dataclass(frozen=True)
class CleaningRules:
    """Rules for cleaning raw data: drop rows with nulls in required columns, then deduplicate by key.

    The null filter runs first so that a newer incomplete record never replaces an older complete one.
    """

    keys: tuple[str, ...]
    precedence: Precedence
    required: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by these rules."""
        return tuple(dict.fromkeys(self.keys + self.required + self.precedence.columns))

    def requiring(self, *columns: str) -> CleaningRules:
        return replace(self, required=self.required + columns)

    def breaking_ties_by(self, *columns: str) -> CleaningRules:
        """Return a copy that breaks remaining ties by the smallest values of ``columns``."""
        return replace(
            self,
            precedence=replace(
                self.precedence, smallest=self.precedence.smallest + columns
            ),
        )

    def is_complete(self) -> Column:
        return all_not_null(self.required)

    def apply(self, df: DataFrame) -> DataFrame:
        require_columns(df, self.columns)
        return deduplicate_by_key(
            df.filter(self.is_complete()), self.keys, self.precedence
        )
