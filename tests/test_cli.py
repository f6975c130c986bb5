"""Tests for the CLI commands, in typical workflow order."""

import json

import pytest

from cupel.cli import main
from cupel.plans.gold import GOLD_TS
from cupel.queries.faults import CLEAN_METRICS_SQL
from cupel.sources.datasets import read_table
from cupel.sources.exports import read_export, write_export
from tests.compare import assert_matches_sql, assert_same_rows
from tests.rows import make_txns_df, land, txn


@pytest.fixture
def cupel(lake, configure, spark):
    """Return a CLI runner for the test lake. Commands set the session time zone, so it is restored on teardown."""
    configure(
        "spark.sql.session.timeZone", spark.conf.get("spark.sql.session.timeZone")
    )
    return lambda command, *options: main(
        [command, "--lake", str(lake.root), *map(str, options)]
    )


@pytest.mark.parametrize("typing", [[], ["--infer-types"]])
def test_pipeline_cleans_corrupted_export(
    spark, lake, cupel, small_data, tmp_path, typing
):
    write_export(
        read_table(spark, small_data, "source_txns").drop("memo"),
        str(tmp_path / "clean"),
    )
    assert (
        main(
            [
                "corrupt",
                "--files",
                str(tmp_path / "clean"),
                "--to",
                str(tmp_path / "zone/cards"),
                *typing,
            ]
        )
        == 0
    )
    assert cupel("setup", "--card-feed", "cards") == 0
    assert cupel("run", "--zone", tmp_path / "zone", *typing) == 0
    assert cupel("check") == 0
    assert spark.table("bronze.card_feed").filter("event_ts IS NULL").isEmpty()
    assert (
        spark.table("config.bronze_to_silver_config").count()
        == spark.table("config.watermark_table").count()
        == 1
    )
    assert (
        spark.table("silver.card_txns").count()
        == read_table(spark, small_data, "source_txns").count()
    )
    assert_matches_sql(
        spark.table("gold.fraud_metrics").drop(GOLD_TS), CLEAN_METRICS_SQL, small_data
    )


def test_invalid_config_returns_exit_code_one(cupel, spark, tmp_path, capsys):
    feed = {
        "table_name": "cards",
        "source_format": "csv",
        "source_path": "cards",
        "target_table": "feed",
    }
    config_path = tmp_path / "control.json"
    config_path.write_text(
        json.dumps(
            {
                "bronze_ingestion_config": [
                    feed | {"write_mode": "upsert", "is_active": 1}
                ]
            }
        )
    )
    land(spark, tmp_path / "cards/a.csv", "amt\n1\n")
    assert cupel("setup", "--config", config_path) == 0
    assert (cupel("check"), cupel("run", "--zone", tmp_path)) == (1, 1)
    assert "unknown write mode 'upsert'" in capsys.readouterr().err


def test_stream_rerun_does_not_reingest_files(cupel, spark, lake, tmp_path, capsys):
    land(
        spark,
        tmp_path / "cards/a.csv",
        "Unnamed: 0,trans_num,merchant,category,amt\n1,a,Mill,food,2.5\n",
    )
    for _ in range(2):
        assert (
            cupel(
                "stream",
                "--files",
                tmp_path / "cards",
                "--checkpoint",
                tmp_path / "progress",
            )
            == 0
        )
    assert lake.table("bronze.card_feed").read().count() == 1
    assert cupel("show", "--table", "gold.fraud_metrics") == 0
    assert "Mill" in capsys.readouterr().out


def test_export_prints_output_directory(cupel, spark, lake, tmp_path, capsys):
    silver_df = lake.table("silver.card_txns").append(
        make_txns_df(spark, [txn("a"), txn(None, None)])
    )
    assert cupel("export", "--to", tmp_path / "exports") == 0
    assert_same_rows(
        read_export(spark, capsys.readouterr().out.strip(), silver_df.schema), silver_df
    )


@pytest.mark.usefixtures("cupel")
def test_query_runs_builtin_job_by_name(small_data, capsys):
    assert main(["query", "quality.hot_key_report", "--data", small_data]) == 0
    assert "row_share" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "quality.unknown", "--data", small_data])
    assert "there is no job" in capsys.readouterr().err


def test_train_starts_from_scratch_and_score_uses_latest_model(
    spark, cupel, lake, small_data
):
    silver = lake.table("silver.card_txns")
    for condition in ("id % 2 = 0", "true"):
        silver.overwrite(read_table(spark, small_data, "silver_txns").filter(condition))
        assert cupel("train", "--epochs", 1, "--progress", "models.progress") == 0
    assert spark.table("models.saved_models").select("w3").distinct().count() == 2
    assert cupel("score") == 0
    scores_df = lake.table("gold.fraud_scores").read()
    assert_same_rows(
        scores_df.groupBy("model_version").count(), [(2, silver.read().count())]
    )
