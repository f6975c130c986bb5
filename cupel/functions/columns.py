"""Helpers for quoting column names and building multi-column checks."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Iterator, Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, concat_ws, lit, nullif, when


def quoted(name: str, side: str | None = None) -> str:
    """Quote a SQL identifier that may contain dots or spaces; ``side`` is an optional DataFrame or struct alias."""
    return (f"{side}.`" if side else "`") + name.replace("`", "``") + "`"


def column(name: str, side: str | None = None) -> Column:
    """Return the column with exactly this name, escaping special characters."""
    return col(quoted(name, side))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. The result is true if there are no conditions."""
    return reduce(operator.and_, conditions, lit(True))


def all_not_null(names: Iterable[str], side: str | None = None) -> Column:
    """Return true where all named columns are non-null. Empty strings count as non-null."""
    return all_of(column(name, side).isNotNull() for name in names)


def failed_rule_names(rules: Mapping[str, Column]) -> Column:
    """Return the comma-separated names of rules that evaluate to false or null, in order; null if all pass."""
    names = (when(rule, None).otherwise(name) for name, rule in rules.items())
    return nullif(concat_ws(",", *names), lit(""))


def count_weighted(condition: Column, weight_col: str) -> Column:
    """Compute ``count_if`` over pre-aggregated rows, where ``weight_col`` holds the original row count."""
    return F.sum(when(condition, column(weight_col)).otherwise(0))


def is_first_in_partition(key: Column) -> Column:
    """Flag the first row for each non-null key within a partition, avoiding the shuffle a window would need."""

    def flag_first_occurrences(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen = np.zeros(0, np.int64)
        for keys in batches:
            non_null_indices = np.flatnonzero(
                keys.is_valid().to_numpy(zero_copy_only=False)
            )
            unique_keys, first_indices = np.unique(
                keys.drop_null().to_numpy(), return_index=True
            )
            flags = np.zeros(len(keys), bool)
            flags[non_null_indices[first_indices[~np.isin(unique_keys, seen)]]] = True
            seen = np.union1d(seen, unique_keys)
            yield pa.array(flags)

    return arrow_udf(flag_first_occurrences, "boolean").asNondeterministic()(
        key.cast("long")
    )
