"""Tests for incremental loads and watermarks: reruns, interrupted runs, concurrent runs and late-arriving data."""

from dataclasses import replace
from datetime import timedelta

import pytest

from cupel.plans import watermarks
from cupel.plans.gold import FRAUD_METRICS
from cupel.plans.silver import SILVER_TS, SilverJob, SilverLoad, seed_watermarks
from cupel.plans.watermarks import INITIAL_WATERMARK, WatermarkStore
from cupel.queries.silver import silver_storage_upkeep
from cupel.reports.loads import build_delivery_log
from cupel.session import run_concurrently
from cupel.sources.lake import TableName
from tests.compare import assert_same_rows
from tests.rows import day, make_txns_df, txn

FIRST_DELIVERY = [txn("a", 1.0, event=5), txn("b", 1.0), txn(None, 1.0)]
SECOND_DELIVERY = [
    txn("a", 2.0, event=4, delivery=2),
    txn("c", 2.0, delivery=2),
    txn(None, 2.0, delivery=2),
]
FAILED_DELIVERY = [txn("d", 3.0, delivery=3, merchant=None)]
FOURTH_DELIVERY = [
    txn("c", 4.0, delivery=4),
    txn("c", 5.0, delivery=4),
    txn("b", 4.0, event=None, delivery=4),
]


@pytest.fixture
def load(lake):
    return SilverLoad(
        "1",
        lake.table("silver.txns"),
        WatermarkStore(lake.table(watermarks.TABLE_NAME)),
    )


def read_amounts(load):
    return load.target.read().select("trans_num", "amt")


def test_upsert_overwrites_newer_rows_and_never_matches_null_keys(spark, load):
    load.run(make_txns_df(spark, FIRST_DELIVERY))
    report = load.run(
        make_txns_df(spark, FIRST_DELIVERY + SECOND_DELIVERY + FAILED_DELIVERY)
    )
    assert_same_rows(
        read_amounts(load),
        [("a", 2.0), ("b", 1.0), ("c", 2.0), (None, 1.0), (None, 2.0)],
    )
    assert (
        report.rows_read,
        report.rows_dropped,
        report.rows_inserted,
        report.rows_updated,
    ) == (4, 1, 2, 1)
    assert (report.mark_before, report.mark_after, load.marks.of("1")) == (
        day(1),
        day(2),
        day(2),
    )


def test_keep_newer_preserves_newer_target_row(spark, load):
    load.run(make_txns_df(spark, FIRST_DELIVERY))
    report = replace(load, keep_newer=True).run(make_txns_df(spark, SECOND_DELIVERY))
    assert read_amounts(load).filter("trans_num = 'a'").first().amt == 1.0
    assert (report.rows_protected, report.rows_inserted) == (1, 2)


def test_load_without_valid_rows_only_creates_empty_target(spark, load):
    bronze_df = make_txns_df(spark, FAILED_DELIVERY)
    assert load.run(bronze_df).batch is None
    assert (load.target.read().columns, load.target.read().count()) == (
        [*bronze_df.columns, SILVER_TS],
        0,
    )
    assert not load.marks.table.exists()


def test_rerun_is_noop(spark, load):
    load.run(make_txns_df(spark, FIRST_DELIVERY))
    before = load.target.current(), load.marks.table.current()
    assert load.run(make_txns_df(spark, FIRST_DELIVERY + FIRST_DELIVERY)).rows_read == 0
    assert (load.target.current(), load.marks.table.current()) == before


def test_loads_interrupted_before_watermark_commit_do_not_affect_retry(spark, load):
    for bronze_rows in (
        FIRST_DELIVERY,
        FIRST_DELIVERY,
        FIRST_DELIVERY + SECOND_DELIVERY,
    ):
        load.merge(make_txns_df(spark, bronze_rows))
    assert load.marks.of("1") == INITIAL_WATERMARK
    load.run(make_txns_df(spark, FIRST_DELIVERY + SECOND_DELIVERY))
    assert_same_rows(
        read_amounts(load), [("a", 1.0), ("b", 1.0), ("c", 2.0), (None, 2.0)]
    )


def test_stale_load_does_not_revert_newer_rows_or_watermark(spark, load):
    newer_report = load.merge(make_txns_df(spark, SECOND_DELIVERY + FOURTH_DELIVERY))
    stale_report = load.merge(make_txns_df(spark, SECOND_DELIVERY))
    load.store_mark(newer_report)
    load.store_mark(stale_report)
    assert_same_rows(
        read_amounts(load), [("a", 2.0), ("b", 4.0), ("c", 4.0), (None, 2.0)]
    )
    assert load.marks.of("1") == day(4)


def test_gold_reads_consistent_snapshots_during_concurrent_loads(
    spark, load, monkeypatch
):
    load.run(
        make_txns_df(spark, [txn("a", 1.0), txn("b", 1.0, event=40, merchant="Bar")])
    )
    second_delivery = [
        txn("a", 2.0, event=80, delivery=2, merchant="Bar"),
        txn("b", 2.0, event=1, delivery=2),
    ]
    third_delivery = [
        txn("a", 3.0, event=120, delivery=3, merchant="Inn"),
        txn("c", 5.0, event=40, delivery=3),
    ]
    snapshots = []
    original_stage = load.target.stage_partitions
    original_sql = spark.sql

    def record_gold_snapshot(result):
        metrics_df = FRAUD_METRICS.over(spark.table(load.target.name))
        snapshots.append(
            sorted(
                metrics_df.select(
                    "merchant", "total_txn_count", "total_amount"
                ).collect()
            )
        )
        return result

    def stage_with_concurrent_load(df):
        monkeypatch.setattr(
            load.target,
            "stage_partitions",
            lambda df: record_gold_snapshot(original_stage(df)),
        )
        staged = load.target.stage_partitions(df)
        load.run(make_txns_df(spark, second_delivery + third_delivery))
        return staged

    monkeypatch.setattr(load.target, "stage_partitions", stage_with_concurrent_load)
    monkeypatch.setattr(
        spark, "sql", lambda statement: record_gold_snapshot(original_sql(statement))
    )
    assert (
        record_gold_snapshot(load.run(make_txns_df(spark, second_delivery))).batch
        is None
    )
    before = [("Bar", 1, 1.0), ("Mill", 1, 1.0)]
    after = [("Inn", 1, 3.0), ("Mill", 2, 7.0)]
    assert snapshots == [before] * 3 + [after] * (len(snapshots) - 3)
    assert load.marks.of("1") == day(3)


def test_repeated_updates_rewrite_only_affected_partition_and_keep_storage_bounded(
    spark, load
):
    load.run(make_txns_df(spark, [txn(str(i), event=i) for i in range(365)]))
    initial_partitions = load.target.current().parts
    initial_size = load.target.location.size()
    for delivery in range(2, 12):
        load.merge(
            make_txns_df(
                spark, [txn(str(delivery), 9.0, event=delivery, delivery=delivery)]
            )
        )
        load.target.retire(writes=2, age=timedelta(0))
    assert [
        name
        for name, _ in load.target.current().parts.items() - initial_partitions.items()
    ] == ["2024-03"]
    assert (
        len(load.target.location.glob("*/storage_part=*"))
        == len(initial_partitions) + 2
    )
    assert load.target.location.size() < 1.5 * initial_size
    assert read_amounts(load).filter("amt = 9").count() == 10


def test_maintenance_keeps_one_file_per_partition_and_at_most_three_copies(
    spark, small_data
):
    loads = silver_storage_upkeep(spark, small_data).collect()
    assert all(
        row.live_files == row.parts and row.stored_bytes < 3.2 * row.live_bytes
        for row in loads
    )
    assert min(row.written_parts for row in loads) == 0 < loads[-1].retired_folders
    assert sum(row.written_bytes for row in loads) > loads[-1].stored_bytes


def test_concurrent_jobs_on_same_target_have_no_lost_updates(spark, load):
    load.run(make_txns_df(spark, [txn(key, 0.0) for key in "abc"]))
    run_concurrently(
        spark,
        lambda key: replace(load, job=key).run(make_txns_df(spark, [txn(key, 9.0)])),
        "abc",
    )
    assert_same_rows(read_amounts(load), [(key, 9.0) for key in "abc"])
    assert_same_rows(load.marks.read(), [(job, day(1)) for job in "1abc"])


@pytest.mark.parametrize("keep_newer", [False, True])
def test_catch_up_matches_sequential_loads(spark, lake, load, keep_newer):
    sequential_load = replace(load, keep_newer=keep_newer)
    catch_up_load = replace(
        sequential_load, job="2", target=lake.table("silver.at_once")
    )
    for delivery in (FIRST_DELIVERY, SECOND_DELIVERY, FOURTH_DELIVERY):
        sequential_load.run(make_txns_df(spark, delivery))
    assert catch_up_load.catch_up(
        make_txns_df(spark, FIRST_DELIVERY + SECOND_DELIVERY + FOURTH_DELIVERY)
    ).mark_after == day(4)
    assert_same_rows(
        catch_up_load.target.read().drop(SILVER_TS),
        sequential_load.target.read().drop(SILVER_TS),
    )


def test_delivery_log_matches_actual_load_metrics(spark, load):
    load.run(make_txns_df(spark, FIRST_DELIVERY))
    initial_silver_df = load.target.read()
    bronze_rows = list(FIRST_DELIVERY)
    expected = []
    for load_number, delivery in enumerate(
        (SECOND_DELIVERY, FAILED_DELIVERY, FOURTH_DELIVERY), 1
    ):
        bronze_rows += delivery
        run = load.run(make_txns_df(spark, bronze_rows))
        counts = (
            run.rows_read,
            run.rows_dropped,
            run.rows_inserted,
            run.rows_updated,
            load.target.read().count(),
        )
        expected.append((load_number, run.mark_before, run.mark_after, *counts))
    assert_same_rows(
        build_delivery_log(make_txns_df(spark, bronze_rows), initial_silver_df, day(1)),
        expected,
    )


def test_backfill_inserts_late_rows_missed_by_watermark(spark, load):
    load.run(make_txns_df(spark, FIRST_DELIVERY))
    bronze_df = make_txns_df(
        spark, [*FIRST_DELIVERY, txn("late", 7.0), txn("a", 7.0, event=9)]
    )
    assert load.run(bronze_df).batch is None
    assert_same_rows(load.backfill(bronze_df).select("trans_num"), [("late",)])
    assert_same_rows(
        read_amounts(load), [("a", 1.0), ("b", 1.0), (None, 1.0), ("late", 7.0)]
    )


def test_load_skips_already_processed_bronze_files(spark, lake, load, tmp_path):
    bronze_table = lake.table("bronze.feed")
    bronze_table.append(make_txns_df(spark, FIRST_DELIVERY))
    load.run(bronze_table)
    # Corrupt the processed files so that the load fails if it opens any of them.
    assert [
        file.write_bytes(b"not parquet")
        for file in tmp_path.glob("*/bronze/feed/*/*/*.parquet")
    ]
    bronze_table.append(make_txns_df(spark, SECOND_DELIVERY))
    assert load.run(bronze_table).rows_read == len(SECOND_DELIVERY)
    assert load.run(bronze_table).rows_read == 0


def test_rewind_reprocesses_bronze_without_duplicates(spark, lake, load):
    bronze_table = lake.table("bronze.feed")
    bronze_table.append(make_txns_df(spark, FIRST_DELIVERY))
    load.run(bronze_table)
    load.rewind(INITIAL_WATERMARK)
    assert (
        load.run(bronze_table).rows_read
        == load.target.read().count()
        == len(FIRST_DELIVERY)
    )
    load.run(bronze_table.append(make_txns_df(spark, SECOND_DELIVERY)))
    load.rewind(INITIAL_WATERMARK)
    load.run(bronze_table)
    assert_same_rows(
        read_amounts(load), [("a", 1.0), ("b", 1.0), ("c", 2.0), (None, 2.0)]
    )


def test_recovery_from_future_file_timestamp_requires_rewind(spark, load):
    load.run(make_txns_df(spark, [txn("a", delivery=9_999)]))
    load.marks.reset("1", day(1))
    assert (
        load.run(make_txns_df(spark, SECOND_DELIVERY)).batch,
        load.marks.of("1"),
    ) == (None, day(1))
    load.rewind(day(1))
    assert (
        load.run(make_txns_df(spark, SECOND_DELIVERY)).mark_after
        == load.marks.of("1")
        == day(2)
    )
    assert_same_rows(read_amounts(load), [("a", 2.0), ("c", 2.0), (None, 2.0)])


def test_missing_watermarks_are_seeded_from_target_tables(spark, lake, load):
    load.run(make_txns_df(spark, SECOND_DELIVERY))
    targets = {"1": "silver.absent", "2": "silver.txns", "3": "silver.absent"}
    source = TableName.parse("bronze.feed")
    jobs = [
        SilverJob(job, source, TableName.parse(name), "trans_num", "event_ts")
        for job, name in targets.items()
    ]
    assert (seed_watermarks(lake, jobs), seed_watermarks(lake, jobs)) == (
        ["2", "3"],
        [],
    )
    assert_same_rows(
        load.marks.read(), [("1", day(2)), ("2", day(2)), ("3", INITIAL_WATERMARK)]
    )
