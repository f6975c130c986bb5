"""Tests for reports, using small inputs and hand-computed expected results."""

import pytest
from pyspark.sql.functions import concat_ws, lit

from cupel.operators.frames import local_frame
from cupel.plans.watermarks import INITIAL_WATERMARK, SCHEMA
from cupel.reports import deliveries, fraud, keys, loads
from cupel.reports.arrivals import find_missed_files
from cupel.sources.archive import Archive
from tests.compare import assert_same_rows
from tests.rows import day, make_txns_df, txn

LOADED_ROWS = [txn("a", 1.0, event=1), txn("b", 2.0, event=1, is_fraud=1)]
PENDING_ROWS = [
    *[txn("a", 3.0, event=0, delivery=2)] * 2,
    txn("c", 4.0, event=2, delivery=2, category="travel"),
    txn("c", 200.0, event=2, delivery=2, category="travel"),
    txn("d", 5.0, event=None, delivery=2, merchant=None),
    txn("b", 2.0, event=1, delivery=3, is_fraud=1),
]


@pytest.fixture
def bronze(spark):
    return make_txns_df(spark, LOADED_ROWS + PENDING_ROWS).withColumn(
        "source_file", concat_ws("/", "ingestion_ts", "category")
    )


@pytest.fixture
def silver(spark):
    return make_txns_df(spark, LOADED_ROWS)


def test_backlog(spark, bronze):
    jobs_df = local_frame(spark, [(1,), (2,), (3,)], "pipeline_id long")
    watermarks_df = local_frame(
        spark, [("1", day(0)), ("1", day(1)), ("2", day(3)), ("03", day(3))], SCHEMA
    )
    expected = [
        (1, day(1), 6, 3, day(2), day(3)),
        (2, day(3), 0, 0, None, None),
        (3, INITIAL_WATERMARK, 8, 4, day(1), day(3)),
    ]
    assert_same_rows(loads.compute_backlog(jobs_df, watermarks_df, bronze), expected)


def test_reconciliation(bronze, silver):
    expected = [
        (day(1), 2, 2, 0, 0, 0, 0),
        (day(2), 5, 0, 1, 2, 1, 1),
        (day(3), 1, 0, 0, 0, 1, 0),
    ]
    assert_same_rows(loads.reconcile(bronze, silver, day(1)), expected)


def test_merge_preview(spark, silver):
    expected = [
        ("a", "update", 1.0, 3.0, True),
        ("b", "same", 2.0, 2.0, False),
        ("c", "insert", None, 4.0, False),
    ]
    assert_same_rows(
        loads.preview_merge(
            make_txns_df(spark, PENDING_ROWS), silver, ["amt"], ["amt"]
        ),
        expected,
    )


def test_cleaning_effect(bronze):
    expected = [("food", 6, 2, 2, 1, 16.0, 3.0), ("travel", 2, 1, 0, 0, 204.0, 4.0)]
    assert_same_rows(loads.measure_cleaning_effect(bronze, "category"), expected)


def test_delivery_profiles(bronze):
    lateness = [
        (day(1), 0, 2, 0),
        (day(2), 2, 2, 2),
        (day(2), 0, 2, 0),
        (day(2), None, 1, 0),
        (day(3), 2, 1, 0),
    ]
    assert_same_rows(
        deliveries.profile_lateness(bronze, "trans_num", "event_ts"), lateness
    )
    duplicates = [
        (day(1), 2, 2, 2, 0, 0, 0),
        (day(2), 5, 4, 3, 2, 1, 1),
        (day(3), 1, 1, 1, 0, 0, 1),
    ]
    assert_same_rows(deliveries.profile_duplicates(bronze, "trans_num"), duplicates)
    merchants = [
        (day(1), 2, 0, 0, 1, 0.0),
        (day(2), 5, 1, 0, 1, 0.2),
        (day(3), 1, 0, 0, 1, 0.0),
    ]
    assert_same_rows(
        deliveries.profile_columns(bronze, ["merchant"]).drop("column_name"), merchants
    )


def test_key_reports(bronze, silver):
    assert_same_rows(
        keys.find_hot_keys(bronze, ["trans_num"], 2).drop("key_column"),
        [(1, "a", 3, 3 / 8), (2, "b", 2, 2 / 8)],
    )
    assert_same_rows(
        keys.conflicting_latest_amounts(bronze), [("c", day(2), 2, 2, 4.0, 200.0)]
    )
    assert_same_rows(
        keys.find_never_complete_keys(bronze, silver), [("d", 1, 1, 0, 0, day(2))]
    )


def test_fraud_reports(spark):
    rows = [
        txn("a", 1.0, is_fraud=1),
        txn("b", 2.0, event=7),
        txn("c", 4.0, event=8, is_fraud=None, merchant="Bar"),
    ]
    rows.append(txn("d", 9.0, event=None, is_fraud=1, merchant="Bar"))
    silver_df = make_txns_df(spark, rows).withColumn("card_id", lit(7))
    trend = [
        (day(1).date(), 1, 1, 1.0, 1.0),
        (day(7).date(), 1, 0, 2.0, 0.5),
        (day(8).date(), 1, 0, 4.0, 0.0),
    ]
    assert_same_rows(fraud.compute_daily_trend(silver_df).drop("category"), trend)
    assert_same_rows(
        fraud.compute_card_metrics(silver_df), [(7, 4, 2, 2, 16.0, 3.0, day(1), day(8))]
    )
    top_merchants = [
        ("food", 1, "Bar", 2, 1, 9.0, 0.5),
        ("food", 2, "Mill", 2, 1, 1.0, 0.5),
    ]
    assert_same_rows(fraud.find_top_fraud_merchants(silver_df), top_merchants)


def test_missed_files(spark):
    contents = {
        "prompt": (2, ["a", "b"]),
        "late": (2, ["b", "c", "c", "d", ""]),
        "empty": (9, []),
        "next": (4, ["d"]),
    }
    header = "trans_num,id,merchant,category"
    files = [
        (file_id, name, "csv", day(modified), header)
        for file_id, (name, (modified, _)) in enumerate(contents.items())
    ]
    lines = [
        (file_id, f"{key},1,Mill,food")
        for file_id, (_, txn_keys) in enumerate(contents.values())
        for key in txn_keys
    ]
    schema = "file_id long, source_file string, file_format string, modified_ts timestamp_ntz, header_line string"
    archive = Archive(
        local_frame(spark, files, schema),
        local_frame(
            spark,
            [(n, *line) for n, line in enumerate(lines)],
            "line_id long, file_id long, line string",
        ),
    )
    arrivals_df = local_frame(
        spark, [(1, day(3)), (2, day(3))], "file_id long, arrived_ts timestamp_ntz"
    )
    expected = [
        ("prompt", INITIAL_WATERMARK, False, 2, 0),
        ("late", day(2), True, 5, 1),
        ("empty", day(2), False, 0, 0),
    ]
    assert_same_rows(
        find_missed_files(archive, arrivals_df).drop("modified_ts", "arrived_ts"),
        [*expected, ("next", day(2), False, 1, 0)],
    )
