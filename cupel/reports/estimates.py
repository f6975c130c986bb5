"""Approximate statistics from mergeable sketches, which need one scan and shuffle only fixed-size summaries."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    call_function,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    struct,
    when,
    xxhash64,
)

from cupel.functions.columns import column
from cupel.functions.times import time_literal
from cupel.operators.frames import local_frame, materialize
from cupel.operators.ordering import cumulative_over_time
from cupel.sources.landing import INGESTION_TS

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_PRECISION = 14
# The rank error of a quantile is at most the value count divided by this accuracy.
QUANTILE_ACCURACY = 5_000
# With m counters, a frequent-items sketch has a per-key count error of at most 3.5 / m of the total row count.
_FREQUENT_ITEMS_ERROR = 3.5


def estimate_distinct_per_delivery(bronze: DataFrame) -> DataFrame:
    """Estimate distinct transactions and cards per delivery, plus the cumulative distinct transaction count."""

    def build_sketch(name: str) -> Column:
        # Hash the value first: the sketch ignores empty strings, which are valid keys.
        return hll_sketch_agg(when(isnotnull(name), xxhash64(name)), HLL_PRECISION)

    sketches_df = bronze.groupBy(INGESTION_TS).agg(
        count("*").alias("row_count"),
        build_sketch("trans_num").alias("txns"),
        build_sketch("card_id").alias("cards"),
    )
    estimates = (
        hll_sketch_estimate(name).alias(f"approx_{name}") for name in ("txns", "cards")
    )
    deliveries_df = materialize(
        sketches_df.select(INGESTION_TS, "row_count", *estimates, "txns")
    )
    cumulative_df = cumulative_over_time(
        deliveries_df, INGESTION_TS, {"txns": hll_union_agg}
    )
    return cumulative_df.withColumn(
        "approx_txns_so_far", hll_sketch_estimate("txns")
    ).drop("txns")


def find_heavy_hitters(bronze: DataFrame, key: str, share: float) -> DataFrame:
    """Find the heavy hitters in each delivery, ignoring rows with a null key.

    Returns every key with more than ``share`` of the rows and none with less than ``share / 2``. The error is at
    most ``share / 10`` regardless of row order, so a threshold of ``0.75 * share`` satisfies both guarantees.
    """
    num_counters = math.ceil(_FREQUENT_ITEMS_ERROR / (share / 10))
    top_k = call_function(
        "approx_top_k", column(key), lit(math.ceil(2 / share)), lit(num_counters)
    )
    return (
        bronze.filter(column(key).isNotNull())
        .groupBy(INGESTION_TS)
        .agg(count("*").alias("keyed_rows"), top_k.alias("found"))
        .select(INGESTION_TS, "keyed_rows", inline("found").alias(key, "approx_rows"))
        .filter(col("approx_rows") >= 0.75 * share * col("keyed_rows"))
        .select(INGESTION_TS, column(key), "keyed_rows", "approx_rows")
    )


def estimate_percentiles(
    df: DataFrame, keys: Sequence[str], value_column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles per group as ``approx_<value_column>``. Each estimate is an actual value from the group."""
    estimates = percentile_approx(
        column(value_column), [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        df.filter(column(value_column).isNotNull())
        .groupBy(*keys)
        .agg(
            count("*").alias("value_count"),
            arrays_zip(lit(list(percents)), estimates).alias("found"),
        )
        .select(
            *keys,
            "value_count",
            inline("found").alias("percentile", f"approx_{value_column}"),
        )
        .select(*keys, "percentile", "value_count", f"approx_{value_column}")
    )


def estimate_time_cutoffs(
    df: DataFrame, time_column: str, percents: Sequence[int]
) -> DataFrame:
    """Estimate a cutoff at each percentile of the non-null timestamps, with exact row counts for each cutoff."""
    ts = column(time_column)
    non_null_df = df.filter(ts.isNotNull())
    (cutoffs,) = non_null_df.agg(
        percentile_approx(ts, [p / 100 for p in percents], QUANTILE_ACCURACY)
    ).first()
    if cutoffs is None:
        schema = "train_percent int, timed_rows long, cutoff_ts timestamp_ntz, rows_before long, rows_through long"
        return local_frame(df.sparkSession, [], schema)
    cutoff_stats = (
        struct(
            lit(percent).alias("train_percent"),
            count("*").alias("timed_rows"),
            cutoff.alias("cutoff_ts"),
            count_if(ts < cutoff).alias("rows_before"),
            count_if(ts <= cutoff).alias("rows_through"),
        )
        for percent, cutoff in zip(percents, map(time_literal, cutoffs), strict=True)
    )
    return non_null_df.agg(array(*cutoff_stats).alias("cutoffs")).select(
        inline("cutoffs")
    )
