"""Tests for data skew: no single task may receive all rows of a hot key, whether they are duplicates or distinct."""

import json
import os
import time
import uuid

import pytest
from pyspark.sql.functions import col

from cupel.operators.history import build_scd2_history
from cupel.operators.ordering import median_per_group
from cupel.queries.bronze import land_card_feed
from cupel.reports.deliveries import (
    profile_columns,
    profile_duplicates,
    profile_lateness,
)
from cupel.reports.keys import conflicting_latest_amounts, find_hot_keys
from cupel.sources.datasets import read_table
from cupel.transactions import CLEANING

ROWS, PARTITIONS = 90_000, 16

OPERATORS = {
    "cleaning": CLEANING.apply,
    "history": lambda df: build_scd2_history(
        df, CLEANING, "event_ts", rows_per_slice=300
    ),
    "median": lambda df: median_per_group(
        df, ["trans_num"], "amt", "median", rows_per_slice=300
    ),
    "columns": lambda df: profile_columns(df, ["trans_num"]),
    "duplicates": lambda df: profile_duplicates(df, "trans_num"),
    "lateness": lambda df: profile_lateness(df, "trans_num", "event_ts"),
    "conflicts": conflicting_latest_amounts,
    "hot keys": lambda df: find_hot_keys(df, ["trans_num"], 20),
}


def make_skewed_bronze(spark, exact_copies):
    """Build a bronze DataFrame in which a third of the rows share one key and ingestion timestamp."""
    version_expr = "if(id % 3 = 0, 0, id)" if exact_copies else "id"
    return spark.range(0, ROWS, 1, 2).selectExpr(
        "if(id % 3 = 0, 'hot', string(id)) AS trans_num",
        f"{version_expr} AS id",
        "'Mill' AS merchant",
        "'food' AS category",
        f"double({version_expr}) AS amt",
        "0 AS is_fraud",
        f"timestampadd(SECOND, {version_expr}, TIMESTAMP_NTZ '2024-01-01') AS event_ts",
        "timestampadd(DAY, id % 3, TIMESTAMP_NTZ '2024-05-01') AS ingestion_ts",
    )


def collect_task_metrics(spark, event_log, build_df):
    """Build and execute a DataFrame, then return each task's metrics from the event log."""
    (path,) = event_log.glob("[!.]*")
    end_marker = uuid.uuid4().hex
    deadline = time.monotonic() + 60
    log_text = ""
    with path.open() as log:
        log.seek(0, os.SEEK_END)
        build_df().write.format("noop").mode("append").save()
        # Events are logged asynchronously but in order, so the log is complete once a later marker job appears.
        spark.sparkContext.setJobDescription(end_marker)
        spark.range(1).collect()
        spark.sparkContext.setJobDescription(None)
        while end_marker not in log_text:
            assert time.monotonic() < deadline
            time.sleep(0.05)
            log_text += log.read()
    events = map(json.loads, log_text[: log_text.index(end_marker)].splitlines()[:-1])
    return [
        event["Task Metrics"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    ]


@pytest.fixture
def largest_share(spark, event_log, configure):
    """Return a function that measures an operator's largest per-task shuffle read as a fraction of input rows.

    Adaptive query execution and automatic broadcast joins are disabled because they would hide skew on a small table.
    """
    configure("spark.sql.adaptive.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", str(PARTITIONS))

    def measure_skew(operator, exact_copies):
        result_df = operator(make_skewed_bronze(spark, exact_copies))
        tasks = collect_task_metrics(spark, event_log, lambda: result_df)
        return (
            max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
            / ROWS
        )

    return measure_skew


def test_skew_metric_detects_hot_key(largest_share):
    assert (
        largest_share(lambda df: df.repartition(col("trans_num")), exact_copies=True)
        > 1 / 3
    )


@pytest.mark.parametrize("exact_copies", [True, False])
@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_does_not_skew_shuffle_reads(largest_share, name, exact_copies):
    assert 0 < largest_share(OPERATORS[name], exact_copies) < 2 / PARTITIONS


def test_landing_and_reading_feed_use_one_scan_each_and_no_shuffle(
    spark, event_log, small_data
):
    tasks = collect_task_metrics(
        spark, event_log, lambda: land_card_feed(spark, small_data).read()
    )
    line_count = read_table(spark, small_data, "landing_lines").count()
    assert (
        line_count
        < sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < 2 * line_count
    )
    assert not any(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
