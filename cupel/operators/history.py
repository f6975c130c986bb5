"""Build a type 2 slowly changing dimension (SCD2): every version of a key with its validity interval."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from cupel.functions.columns import column
from cupel.operators.dedupe import CleaningRules
from cupel.operators.ordering import ROWS_PER_SLICE, running_totals


def build_scd2_history(
    df: DataFrame,
    rules: CleaningRules,
    time_column: str,
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Deduplicate by key and time, then add ``valid_from``, ``valid_to``, ``version_no`` and ``is_current``.

    Each version is valid until the key's next version (exclusive), so late-arriving rows are ordered by event
    time and intervals have no gaps or overlaps. Rows with a null key or timestamp are dropped.
    """
    scd_rules = rules.requiring(*rules.keys, time_column)
    versions_df = (
        replace(scd_rules, keys=(*scd_rules.keys, time_column))
        .apply(df)
        .withColumn("versions", lit(1))
    )
    sequenced_df = running_totals(
        versions_df,
        scd_rules.keys,
        time_column,
        ["versions"],
        sample_from=df.filter(scd_rules.is_complete()),
        rows_per_slice=rows_per_slice,
    )
    valid_to = column(f"next_{time_column}")
    return sequenced_df.select(
        *map(column, df.columns),
        column(time_column).alias("valid_from"),
        valid_to.alias("valid_to"),
        col("versions_through").alias("version_no"),
        valid_to.isNull().alias("is_current"),
    )
