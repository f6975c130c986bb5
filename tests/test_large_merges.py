"""Tests for shuffle volume and driver result size in large merges, with thresholds scaled down to a small table."""

from collections import Counter

import pytest
from pyspark.sql.functions import col

from cupel.operators import upsert as merging
from cupel.operators.frames import local_frame
from cupel.operators.upsert import STORED, MatchRule, not_older, upsert
from cupel.sources.datasets import create_empty_lake
from tests.test_skew import collect_task_metrics

ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
NUM_ROWS = 20_000


@pytest.fixture(autouse=True)
def large_batches(monkeypatch):
    monkeypatch.setattr(merging, "MAX_BROADCAST_BATCH_BYTES", 0, raising=False)


def time_partition():
    return col("time").cast("string")


def make_wide_rows(spark, start, end, version):
    value_expr = " || ".join(f"sha2(concat(id, '{version}{i}'), 512)" for i in range(4))
    return spark.range(start, end, 1, 2).selectExpr(
        "md5(string(id)) AS key", "id % 2 AS time", f"{value_expr} AS value"
    )


def run_and_profile_merge(spark, event_log, start, end):
    """Upsert a range of keys and verify the result. Return the task metrics and the pre-merge table size in bytes."""
    table = create_empty_lake(spark).table("t")
    source_df = make_wide_rows(spark, start, end, "new")
    table.overwrite(make_wide_rows(spark, 0, NUM_ROWS, "old"), time_partition())
    table_bytes = table.location.size()

    def run_merge():
        assert (
            upsert(table, source_df, MatchRule(["key"]), time_partition()).updated
            == NUM_ROWS - start
        )
        return spark.range(0)

    tasks = collect_task_metrics(spark, event_log, run_merge)
    assert sorted(table.read().collect()) == sorted(
        make_wide_rows(spark, 0, start, "old").union(source_df).collect()
    )
    return tasks, table_bytes


def test_large_batch_keys_are_not_collected_to_driver(spark, event_log):
    tasks, _ = run_and_profile_merge(spark, event_log, NUM_ROWS - 100, 3 * NUM_ROWS)
    key_bytes = 32 * 2 * NUM_ROWS
    assert sum(task["Result Size"] for task in tasks) < key_bytes


def test_rows_in_full_size_files_are_not_shuffled(spark, event_log, configure):
    configure(ADVISORY_SIZE_SETTING, "8m")
    tasks, table_bytes = run_and_profile_merge(
        spark, event_log, NUM_ROWS - 100, NUM_ROWS + 100
    )
    assert (
        sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 0.25 * table_bytes
    )


def test_shuffles_once_when_replaced_rows_exceed_broadcast_limit(
    spark, event_log, configure, monkeypatch
):
    configure(ADVISORY_SIZE_SETTING, "8m")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(merging, "MAX_BROADCAST_REPLACED", 99, raising=False)
    tasks, table_bytes = run_and_profile_merge(
        spark, event_log, NUM_ROWS - 100, NUM_ROWS + 100
    )
    assert (
        0.9 * table_bytes
        < sum(task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks)
        < 1.4 * table_bytes
    )


@pytest.mark.parametrize("advised", ["8b", "64m"])
@pytest.mark.parametrize("broadcast_keys", [0, 100])
def test_large_merge_handles_null_duplicate_and_protected_keys(
    spark, configure, monkeypatch, advised, broadcast_keys
):
    configure(ADVISORY_SIZE_SETTING, advised)
    monkeypatch.setattr(
        merging, "MAX_BROADCAST_REPLACED", broadcast_keys, raising=False
    )
    table = create_empty_lake(spark, "orc").table("t")
    unchanged = [("b", 3, 0), ("b", 2, 0), ("c", 1, 0), (None, 1, 0)]
    replaced = [("a", 1, 0), ("a", 1, 0), ("a", 2, 0), (None, 1, 7)]
    upserted = [("a", 2, 0.5), ("d", 3, 0.5), (None, 1, 0.5)]
    stale = [("b", 1, 0.5)]
    table.overwrite(
        local_frame(spark, unchanged + replaced, "key string, time int, wins int"),
        time_partition(),
    )
    rule = MatchRule(
        ["key"], not_older("time"), null_keys_match=col(f"{STORED}.wins") == 7
    )
    result = upsert(
        table,
        local_frame(spark, upserted + stale, "key string, time int, wins double"),
        rule,
        time_partition(),
    )
    assert Counter(table.read().collect()) == Counter(unchanged + upserted)
    assert Counter(result.changed.collect()) == Counter(replaced + upserted)
    assert (result.updated, result.protected) == (4, 2)
