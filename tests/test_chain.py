"""Tests for control tables and config-driven pipeline runs."""

import json
from pathlib import Path

import pytest

from cupel.errors import JobError
from cupel.plans.chain import run_pipeline
from cupel.plans.control import ControlTables, parse_silver_jobs
from cupel.plans.jobs import raise_on_unexpected_failure
from cupel.queries.chains import run_all_configured_stages
from tests.compare import assert_same_rows, fetch_rows
from tests.rows import make_txns_df, land, txn

EXAMPLE_CONFIG_PATH = Path(__file__).parent.parent / "examples" / "control_tables.json"
HEADER = "Unnamed: 0,trans_num,merchant,category,amt\n"


@pytest.fixture
def tables():
    return json.loads(EXAMPLE_CONFIG_PATH.read_text())


def test_store_overwrites_existing_control_tables(spark, lake, tables):
    ControlTables.for_card_feed(spark, "earlier").store(lake)
    tables["bronze_ingestion_config"].append({"table_name": "switched off"})
    ControlTables.from_records(spark, tables).store(lake)
    stored = ControlTables.load(lake)
    assert stored.bronze.count() == 2
    expected = [
        ("bronze", "cards", "cards", "bronze.card_feed"),
        ("silver", "1", "bronze.card_feed", "silver.card_txns"),
        ("gold", "1", "silver.card_txns", "gold.category_spend"),
    ]
    assert_same_rows(stored.active_jobs(), expected)


def test_store_writes_nothing_when_required_setting_is_null(spark, lake, tables):
    tables["silver_to_gold_config"][0]["metrics"] = None
    with pytest.raises(JobError, match="without metrics"):
        ControlTables.from_records(spark, tables).store(lake)
    assert not lake.root.exists()


def test_rejects_unknown_setting(spark):
    with pytest.raises(JobError, match="'writemode' is not one of the settings"):
        ControlTables.from_records(
            spark, {"bronze_ingestion_config": [{"writemode": "append"}]}
        )


def test_rejects_job_with_malformed_setting(spark, lake, tables):
    tables["bronze_ingestion_config"][0]["reader_options"] = "sep=;"
    tables["bronze_to_silver_config"][0]["required_columns"] = [1]
    outcomes = run_pipeline(
        lake, ControlTables.from_records(spark, tables), stages=["bronze", "silver"]
    )
    assert [outcome.reason.split()[0] for outcome in outcomes] == [
        "reader_options",
        "required_columns",
    ]


def test_job_name_defaults_to_source_and_target(spark, tables):
    (job,) = parse_silver_jobs(
        ControlTables.from_records(spark, tables).silver.drop("pipeline_id")
    )
    assert job.name == "bronze.card_feed_to_silver.card_txns"


def test_invalid_job_does_not_block_other_jobs(spark, lake, tables, tmp_path):
    land(spark, tmp_path / "cards/a.csv", f"{HEADER}1,a,Mill,food,2.5\n")
    bronze, silver, gold = tables.values()
    bronze += [
        bronze[0] | {"table_name": "empty", "source_path": "none"},
        bronze[0] | {"write_mode": "upsert"},
    ]
    silver += [
        silver[0] | {"pipeline_id": 2, "business_key": "ID"},
        silver[0] | {"pipeline_id": 3, "scd_type": "other"},
    ]
    gold += [
        gold[0] | {"pipeline_id": 2, "metrics": "{"},
        gold[0] | {"pipeline_id": 3, "is_active": 0},
    ]
    outcomes = run_pipeline(
        lake, ControlTables.from_records(spark, tables), str(tmp_path)
    )
    assert [
        f"{outcome.job.stage} {outcome.status}"
        for outcome in raise_on_unexpected_failure(outcomes)
    ] == [
        *("bronze written", "bronze refused", "bronze skipped"),
        *("silver written", "silver refused", "silver refused"),
        *("gold written", "gold refused"),
    ]
    assert lake.table("gold.category_spend").read().first().spend == 2.5


def test_unexpected_error_is_reported_as_failed(spark, lake, tables, tmp_path):
    lake.table("silver.card_txns").append(make_txns_df(spark, [txn("a")]))
    # Corrupt the data files to force a read failure.
    for file in tmp_path.rglob("*.parquet"):
        file.write_bytes(b"not parquet")
    (outcome,) = run_pipeline(
        lake, ControlTables.from_records(spark, tables), stages=["gold"]
    )
    assert outcome.status == "failed"
    with pytest.raises(type(outcome.error)):
        raise_on_unexpected_failure([outcome])


def test_gold_job_can_read_upstream_gold_table(spark, lake, tables):
    lake.table("silver.card_txns").append(
        make_txns_df(spark, [txn("a", 2.0), txn("b", 3.0, category="travel")])
    )
    gold_configs = tables["silver_to_gold_config"]
    table_overrides = {
        "source_schema": "gold",
        "source_table_name": "category_spend",
        "target_table_name": "best",
    }
    job_overrides = {
        "pipeline_id": 10,
        "group_by_columns": [],
        "metrics": {"spend": "max(spend)"},
    }
    gold_configs[:] = [
        gold_configs[0] | table_overrides | job_overrides,
        gold_configs[0] | {"pipeline_id": 9},
    ]
    run_pipeline(lake, ControlTables.from_records(spark, tables), stages=["gold"])
    assert lake.table("gold.best").read().first().spend == 3.0


def test_each_configured_stage_reads_upstream_output(spark, small_data):
    report = {
        (row.stage, row.job): row
        for row in run_all_configured_stages(spark, small_data).collect()
    }
    lines_per_feed = fetch_rows(
        small_data,
        """SELECT table_name, count(*) FROM landing_lines JOIN landing_files USING (file_id)
           JOIN bronze_ingestion_config ON folder = source_path WHERE is_active = 1 AND line <> '' GROUP BY ALL""",
    )
    ingested_counts = [
        (row.job, row.rows_written) for row in report.values() if row.stage == "bronze"
    ]
    assert_same_rows(ingested_counts, lines_per_feed)
    # The source tables of these two jobs are populated only by this run.
    assert report["silver", "10"].rows_written > report["gold", "9"].rows_written > 0
    assert {row.status for row in report.values()} == {"written", "skipped", "refused"}
    assert all(
        (row.status == "refused") == (row.reason is not None) for row in report.values()
    )
