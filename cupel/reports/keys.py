"""Reports on business keys: hot keys, keys with conflicting records and keys dropped by cleaning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
)

from cupel.functions.columns import all_not_null, column
from cupel.operators.dedupe import CleaningRules, Precedence, deduplicate_by_key
from cupel.operators.ordering import top_per_group
from cupel.sources.landing import INGESTION_TS
from cupel.transactions import CLEANING


def find_hot_keys(df: DataFrame, candidate_keys: Sequence[str], top: int) -> DataFrame:
    """Return the ``top`` most frequent values of each candidate key, including null, with their share of all rows."""
    string_keys_df = df.select(
        *(column(name).cast("string").alias(name) for name in candidate_keys)
    )
    counts_df = (
        string_keys_df.unpivot([], None, "key_column", "key_value")
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("row_count"))
    )
    sort_order = [desc("row_count"), asc_nulls_last("key_value")]
    total_rows = df.select(count("*")).scalar()
    return top_per_group(counts_df, ["key_column"], sort_order, top, "key_rank").select(
        "key_column",
        "key_rank",
        "key_value",
        "row_count",
        (col("row_count") / total_rows).alias("row_share"),
    )


def conflicting_latest_amounts(
    bronze: DataFrame, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """Return keys whose latest complete rows differ in ``amt``, so deduplication depends on a tie-breaker."""
    keys = cleaning.keys
    time_column = cleaning.precedence.latest[0]
    stats_df = (
        bronze.filter(cleaning.requiring(*keys).is_complete())
        .groupBy(*keys, time_column)
        .agg(
            count("*").alias("tied_rows"),
            count_distinct("amt").alias("amount_count"),
            F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"),
        )
    )
    return deduplicate_by_key(stats_df, keys, Precedence(latest=(time_column,))).filter(
        col("amount_count") > 1
    )


def find_never_complete_keys(
    bronze: DataFrame, silver: DataFrame, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """Return keys missing from silver whose bronze rows all have a null in a required column."""
    return (
        bronze.filter(all_not_null(cleaning.keys))
        .groupBy(*cleaning.keys)
        .agg(
            bool_or(cleaning.is_complete()).alias("_has_complete_row"),
            count("*").alias("row_count"),
            *(
                count_if(column(name).isNull()).alias(f"null_{name}_rows")
                for name in cleaning.required
            ),
            F.max(INGESTION_TS).alias("last_ingestion_ts"),
        )
        .filter(~col("_has_complete_row"))
        .drop("_has_complete_row")
        .join(silver, list(cleaning.keys), "left_anti")
    )
