"""Fraud metrics on the silver table that require multi-step aggregation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnotnull,
    lit,
    unix_date,
    when,
)

from cupel.operators.ordering import median_per_group, top_per_group


def is_fraud() -> Column:
    """Return a predicate matching rows labeled as fraud. Unlabeled rows do not match."""
    return col("is_fraud") == 1


def _count_aggregates() -> list[Column]:
    return [count("*").alias("txn_count"), count_if(is_fraud()).alias("fraud_count")]


def compute_daily_trend(silver: DataFrame, days: int = 7) -> DataFrame:
    """Compute daily volume and fraud counts per category, with a rolling fraud rate over ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("category")
        .orderBy(unix_date("event_day"))
        .rangeBetween(1 - days, 0)
    )
    fraud_rate = F.sum("fraud_count").over(rolling_window) / F.sum("txn_count").over(
        rolling_window
    )
    return (
        silver.filter(isnotnull("event_ts"))
        .groupBy("category", col("event_ts").cast("date").alias("event_day"))
        .agg(*_count_aggregates(), F.sum("amt").alias("total_amount"))
        .withColumn(f"fraud_rate_{days}d", fraud_rate)
    )


def compute_card_metrics(silver: DataFrame) -> DataFrame:
    """Compute per-card metrics, including the exact distinct merchant count and exact median amount."""
    totals_df = silver.groupBy("card_id").agg(
        *_count_aggregates(),
        count_distinct("merchant").alias("merchant_count"),
        F.sum("amt").alias("total_amount"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )
    amounts_df = silver.select(col("card_id").alias("card"), "amt")
    medians_df = median_per_group(amounts_df, ["card"], "amt", "median_amount")
    *leading_columns, first_ts_column, last_ts_column = totals_df.columns
    joined_df = totals_df.join(
        medians_df, col("card_id").eqNullSafe(col("card")), "left"
    )
    return joined_df.select(
        *leading_columns, "median_amount", first_ts_column, last_ts_column
    )


def find_top_fraud_merchants(silver: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` merchants per category by fraud amount rounded to cents, breaking ties by name."""
    fraud_amount = F.round(coalesce(F.sum(when(is_fraud(), col("amt"))), lit(0.0)), 2)
    fraud_df = (
        silver.groupBy("category", "merchant")
        .agg(*_count_aggregates(), fraud_amount.alias("fraud_amount"))
        .filter(col("fraud_count") > 0)
        .withColumn("fraud_rate", col("fraud_count") / col("txn_count"))
    )
    ranked_df = top_per_group(
        fraud_df,
        ["category"],
        [desc("fraud_amount"), asc("merchant")],
        top,
        "fraud_rank",
    )
    return ranked_df.select("category", "fraud_rank", *fraud_df.columns[1:])
