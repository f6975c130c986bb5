"""Fault injection: generate a dirty feed from the clean export, with individual faults or all of them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.functions.parsing import parse_timestamp
from cupel.operators import faults
from cupel.operators.dedupe import Precedence
from cupel.plans.dirty_feed import write_dirty_feed
from cupel.plans.gold import FRAUD_METRICS, publish
from cupel.queries import sql_parts as sql
from cupel.queries.silver import build_main_load
from cupel.session import create_work_dir
from cupel.sources.datasets import create_empty_lake, read_table
from cupel.sources.exports import export_read_options, read_export, write_export
from cupel.sources.landing import LandingSource
from cupel.transactions import CLEANING, LAYOUT

_VALUE_COLUMNS = ("trans_num", "merchant", "category", "amt")


def corrupt_sampled_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with five random samples of its rows appended as exact duplicates."""
    source_df = read_table(spark, data_dir, "source_txns")
    return faults.append_sampled_duplicates(source_df, ["id"]).select(
        "id", "sample_no", *_VALUE_COLUMNS
    )


def corrupt_null_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with 20% of its rows appended again with null merchant and category."""
    source_df = read_table(spark, data_dir, "source_txns")
    return faults.append_null_copies(source_df, ["id"]).select(
        "id", "copy_no", *_VALUE_COLUMNS
    )


def corrupt_skew_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with 2% of its rows appended 50 times to simulate key skew."""
    source_df = read_table(spark, data_dir, "source_txns")
    return faults.append_skew_copies(source_df, ["id"]).select(
        "id", "copy_no", *_VALUE_COLUMNS
    )


def corrupt_conflicting_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with 10% of its rows appended 10 times, with the amount multiplied by 50."""
    source_df = read_table(spark, data_dir, "source_txns")
    return faults.append_conflicting_copies(source_df, ["id"]).select(
        "id", "copy_no", *_VALUE_COLUMNS
    )


def corrupt_late_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export with 10% of its rows appended again, backdated by one to three days."""
    source_df = read_table(spark, data_dir, "source_txns")
    timestamped_df = source_df.withColumn(
        "event_ts", parse_timestamp(col("trans_date_trans_time"))
    )
    return faults.append_late_copies(timestamped_df, ["id"]).select(
        "id",
        "copy_no",
        "trans_num",
        "trans_date_trans_time",
        "amt",
        "days_late",
        "event_ts",
    )


def corrupt_raw_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the CSV export into a CSV feed with all five faults injected, and return the feed's rows."""
    source_df = read_table(spark, data_dir, "source_txns")
    work_dir = create_work_dir(spark, "feed")
    write_export(source_df, work_dir / "clean")
    feed_df = write_dirty_feed(
        read_export(spark, work_dir / "clean", source_df.schema), work_dir / "dirty"
    )
    return feed_df.select("stage", "id", *_VALUE_COLUMNS, "event_ts")


def corrupt_to_gold_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dirty feed through bronze and silver to gold. The resulting metrics match the clean export's."""
    lake = create_empty_lake(spark)
    landing_zone = create_work_dir(spark, "feed")
    write_dirty_feed(read_table(spark, data_dir, "source_txns"), landing_zone / "dirty")
    feed = LandingSource(
        spark, landing_zone, "dirty", "csv", LAYOUT, export_read_options()
    )
    bronze_df = lake.table("bronze_txns").append(feed.read().drop("stage"))
    # Break ties by absolute amount: an inflated copy of a refund is smaller than the original, but further from zero.
    original_first = Precedence(latest=("event_ts",), nearest_zero=("amt",))
    load = replace(
        build_main_load(lake), cleaning=replace(CLEANING, precedence=original_first)
    )
    load.run(bronze_df)
    return publish(lake.table("fraud_metrics"), FRAUD_METRICS.over(load.target.read()))


CLEAN_METRICS_SQL = sql.fraud_metrics("source_txns")
