"""Tests for streaming jobs under restarts, replayed batches and out-of-order data."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from cupel.model.scoring import load_latest_model
from cupel.plans.gold import GOLD_TS
from cupel.queries import streams
from cupel.sources.datasets import read_table
from cupel.sources.landing import LandingSource
from cupel.streaming import jobs
from cupel.streaming.runner import MicroBatch
from cupel.transactions import CORE_COLUMNS, LAYOUT, VERSION_COLUMNS
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import land

HEADER = "Unnamed: 0,trans_num,merchant,category,amt\n"


def run_sink_with_replay(job):
    """Write the job's rows to its sink in two micro-batches, late-arriving rows first, then replay the first batch."""
    late_df = job.rows.filter(
        "ingestion_ts > '2024-05-01'"
        if "ingestion_ts" in job.rows.columns
        else "id = 1"
    )
    for i, batch_df in enumerate((late_df, job.rows.exceptAll(late_df), late_df)):
        job.sink(MicroBatch(batch_df, "stream", i % 2))


def test_silver_and_gold_handle_out_of_order_and_replayed_batches(
    spark, lake, awkward_data
):
    silver = lake.table("silver")
    gold = lake.table("gold")
    run_sink_with_replay(
        jobs.maintain_gold(read_table(spark, awkward_data, "bronze_txns"), silver, gold)
    )
    assert_matches_sql(
        silver.read().select(*CORE_COLUMNS), streams.DEDUPED_ROWS_SQL, awkward_data
    )
    assert_matches_sql(
        gold.read().drop(GOLD_TS), streams.DEDUPED_METRICS_SQL, awkward_data
    )


@pytest.mark.usefixtures("any_table_size")
def test_replayed_batch_emits_no_duplicates(spark, lake, awkward_data):
    versions = lake.table("versions")
    run_sink_with_replay(
        jobs.deduplicate_stream(
            read_table(spark, awkward_data, "bronze_txns"), versions, VERSION_COLUMNS
        )
    )
    assert_matches_sql(versions.read(), streams.DISTINCT_VERSIONS_SQL, awkward_data)


@pytest.mark.usefixtures("any_table_size")
def test_replayed_batch_leaves_alerts_unchanged(spark, lake, awkward_data):
    alerts = lake.table("alerts")
    model = load_latest_model(read_table(spark, awkward_data, "saved_models"))
    run_sink_with_replay(
        jobs.raise_alerts(read_table(spark, awkward_data, "bronze_txns"), model, alerts)
    )
    assert_matches_sql(alerts.read(), streams.ALERTS_SQL, awkward_data)


def test_crash_after_write_does_not_ingest_file_twice(spark, lake, tmp_path):
    bronze, silver, gold = map(lake.table, ("bronze", "silver", "gold"))
    land(spark, tmp_path / "cards/a.csv", f"{HEADER}1,a,Mill,food,2\n1,,Mill,food,3\n")
    job = jobs.refine_files(
        LandingSource(spark, str(tmp_path), "cards", "csv", LAYOUT),
        bronze,
        silver,
        gold,
    )

    def write_then_crash(batch):
        job.sink(batch)
        raise OSError("made-up loss of the application")

    with pytest.raises(StreamingQueryException):
        replace(job, sink=write_then_crash).drain(str(tmp_path / "progress"))
    job.drain(str(tmp_path / "progress"))
    assert (
        bronze.read().count(),
        silver.read().count(),
        gold.read().first().total_amount,
    ) == (2, 2, 5.0)


def test_ingests_late_arriving_file_with_old_timestamp(spark, lake, tmp_path):
    bronze = lake.table("bronze")
    job = jobs.ingest_files(
        LandingSource(spark, str(tmp_path), "cards", "csv", LAYOUT),
        bronze,
        files_per_batch=1,
    )
    land(spark, tmp_path / "cards/new.csv", f"{HEADER}1,new\n", delivery=400)
    job.drain(str(tmp_path / "progress"))
    land(
        spark, tmp_path / "cards/deeper/same [1].csv", f"{HEADER}2,same\n", delivery=400
    )
    land(spark, tmp_path / "cards/old.csv", "channel,trans_num\nweb,old\n", delivery=1)
    job.drain(str(tmp_path / "progress"))
    assert_same_rows(
        bronze.read().select("trans_num", "channel"),
        [("new", None), ("same", None), ("old", "web")],
    )
