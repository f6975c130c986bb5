"""Approximate reports for sizing loads and detecting data issues at a fraction of the cost of exact reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cupel.model.features import filter_complete_rows
from cupel.operators.frames import union_all
from cupel.reports.estimates import (
    estimate_distinct_per_delivery,
    find_heavy_hitters,
    estimate_percentiles,
    estimate_time_cutoffs,
)
from cupel.sources.datasets import read_table


def approx_distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct transactions and cards per delivery, and the cumulative distinct transaction count."""
    return estimate_distinct_per_delivery(read_table(spark, data_dir, "bronze_txns"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the transaction numbers that account for more than about 1% of a delivery."""
    return find_heavy_hitters(
        read_table(spark, data_dir, "bronze_txns"), "trans_num", share=0.01
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles per category in bronze and silver. Inflated duplicates make the layers diverge."""
    amounts_df = union_all(
        read_table(spark, data_dir, f"{layer}_txns").select(
            lit(layer).alias("layer"), "category", "amt"
        )
        for layer in ("bronze", "silver")
    )
    return estimate_percentiles(amounts_df, ["layer", "category"], "amt", (50, 90, 99))


def approx_split_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the event time cutoffs that put 70%, 80% and 90% of the usable silver rows in the training set."""
    return estimate_time_cutoffs(
        filter_complete_rows(read_table(spark, data_dir, "silver_txns")),
        "event_ts",
        (70, 80, 90),
    )
