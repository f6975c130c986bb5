"""Streaming queries. Each processes several micro-batches and restarts once from its checkpoint."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.model.features import FEATURES
from cupel.model.scoring import load_latest_model
from cupel.plans.gold import GOLD_TS
from cupel.queries import sql_parts as sql
from cupel.queries.bronze import CARD_FOLDER
from cupel.session import create_work_dir
from cupel.sources.archive import ArchiveRestorer
from cupel.sources.datasets import create_empty_lake, read_archive, read_table
from cupel.sources.landing import INGESTION_TS, SOURCE_FILE, LandingSource
from cupel.streaming import jobs
from cupel.streaming.replay import TableReplay
from cupel.streaming.runner import StreamJob
from cupel.transactions import CORE_COLUMNS, LAYOUT, REQUIRED_COLUMNS, VERSION_COLUMNS


def _stream_card_feed(
    spark: SparkSession,
    data_dir: str,
    job_factory: Callable[[LandingSource], StreamJob],
    stopped_at: datetime,
) -> None:
    """Land and process files modified before ``stopped_at``, then land the rest and resume from the checkpoint."""
    restorer = ArchiveRestorer(read_archive(spark, data_dir, [CARD_FOLDER]))
    checkpoint = create_work_dir(spark, "checkpoint")
    layout = replace(LAYOUT, types={**LAYOUT.types, "channel": "string"})
    job = job_factory(LandingSource(spark, restorer.zone, CARD_FOLDER, "csv", layout))
    restorer.land(lambda file: file.modified_ts < stopped_at)
    job.drain(checkpoint)
    restorer.land()
    job.drain(checkpoint)


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Stream the card feed into bronze, ingesting each file exactly once across a restart."""
    bronze = create_empty_lake(spark).table("card_feed")
    _stream_card_feed(
        spark, data_dir, lambda source: jobs.ingest_files(source, bronze), stopped_at
    )
    data_columns = (
        "id",
        "trans_num",
        "merchant",
        "category",
        "amt",
        "is_fraud",
        "event_ts",
        "channel",
    )
    return bronze.read().select(SOURCE_FILE, INGESTION_TS, *data_columns)


CARD_FEED_ROWS_SQL = f"""
    WITH {sql.LANDED_ROWS}
    SELECT source_file, ingestion_ts, id, trans_num, merchant, category, amt, is_fraud, event_ts, channel
    FROM card_feed"""


def stream_files_to_gold(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Stream the card feed through bronze and silver to the gold fraud metrics, with a restart and no watermark."""
    bronze, silver, gold = map(
        create_empty_lake(spark).table, ("card_feed", "card_txns", "fraud_metrics")
    )
    _stream_card_feed(
        spark,
        data_dir,
        lambda source: jobs.refine_files(source, bronze, silver, gold),
        stopped_at,
    )
    return gold.read().drop(GOLD_TS)


DEDUPED_FEED_METRICS_SQL = (
    f"WITH {sql.LANDED_ROWS} {sql.fraud_metrics(sql.cleaned('card_feed'))}"
)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bronze stream into an empty silver table. The result matches a single batch load of all rows."""
    replay = TableReplay(read_table(spark, data_dir, "bronze_txns"))
    silver = create_empty_lake(spark).table("silver_txns")
    replay.play_with_restart(jobs.maintain_silver(replay.stream, silver))
    return silver.read().select(*CORE_COLUMNS)


DEDUPED_ROWS_SQL = f"SELECT {sql.CORE} FROM {sql.cleaned('bronze_txns')}"


def stream_gold_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the fraud metrics from the bronze stream, retracting superseded versions."""
    replay = TableReplay(read_table(spark, data_dir, "bronze_txns"), *CORE_COLUMNS)
    lake = create_empty_lake(spark)
    gold = lake.table("fraud_metrics")
    replay.play_with_restart(
        jobs.maintain_gold(replay.stream, lake.table("counted_txns"), gold)
    )
    return gold.read().drop(GOLD_TS)


DEDUPED_METRICS_SQL = sql.fraud_metrics(sql.cleaned("bronze_txns"))


def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bronze stream across deliveries, emitting each distinct version once."""
    replay = TableReplay(read_table(spark, data_dir, "bronze_txns"), *VERSION_COLUMNS)
    versions = create_empty_lake(spark).table("txn_versions")
    replay.play_with_restart(
        jobs.deduplicate_stream(replay.stream, versions, VERSION_COLUMNS)
    )
    return versions.read()


DISTINCT_VERSIONS_SQL = f"SELECT DISTINCT {', '.join(VERSION_COLUMNS)} FROM bronze_txns"


def stream_daily_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw stream by event day: row count, incomplete rows, fraud rows and total amount."""
    replay = TableReplay(read_table(spark, data_dir, "bronze_txns"), *CORE_COLUMNS[1:])
    daily_metrics = create_empty_lake(spark).table("daily_quality")
    replay.play_with_restart(jobs.monitor_daily_quality(replay.stream, daily_metrics))
    return daily_metrics.read()


DAILY_QUALITY_SQL = f"""
    SELECT event_ts::DATE AS event_day, count(*) AS row_count,
           count(*) FILTER (NOT ({sql.IS_COMPLETE})) AS incomplete_rows,
           count(*) FILTER (is_fraud = 1) AS fraud_rows, sum(amt) AS total_amount,
           max(ingestion_ts) AS last_ingestion_ts
    FROM bronze_txns GROUP BY ALL"""


def stream_fraud_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the bronze stream with the latest saved model, keeping one alert per suspicious transaction."""
    model = load_latest_model(read_table(spark, data_dir, "saved_models"))
    alerts = create_empty_lake(spark).table("alerts")
    replay = TableReplay(
        read_table(spark, data_dir, "bronze_txns"),
        "trans_num",
        INGESTION_TS,
        *REQUIRED_COLUMNS,
        *FEATURES,
    )
    replay.play_with_restart(jobs.raise_alerts(replay.stream, model, alerts))
    return alerts.read()


ALERTS_SQL = f"""
    SELECT trans_num, max(score) AS max_score, min(ingestion_ts) AS first_ingestion_ts
    FROM {sql.scored("bronze_txns", sql.LATEST_MODEL)}
    WHERE {sql.IS_COMPLETE} AND trans_num IS NOT NULL AND score >= 0.5 GROUP BY trans_num"""
