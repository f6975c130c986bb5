"""Streaming jobs that incrementally update stored tables.

Late data is never dropped, so there are no event-time watermarks. Every table converges to the same state
regardless of arrival order or micro-batch boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, least

from cupel.model.features import is_scorable
from cupel.model.scoring import FraudModel
from cupel.operators.dedupe import CleaningRules
from cupel.operators.frames import with_ingestion_timestamp
from cupel.operators.upsert import MatchRule, Merge, insert_missing, period_of, upsert
from cupel.plans.gold import FRAUD_METRICS, GOLD_TS, Metrics, refresh_gold
from cupel.plans.silver import SILVER_TS, merge_if_better
from cupel.sources.landing import INGESTION_TS, LandingSource
from cupel.sources.tables import Table
from cupel.streaming.runner import MicroBatch, StreamJob, append_once
from cupel.transactions import CLEANING

FILES_PER_BATCH = 10_000
ALERT_THRESHOLD = 0.5


def ingest_files(
    source: LandingSource, bronze: Table, files_per_batch: int = FILES_PER_BATCH
) -> StreamJob:
    """Append each landing file to bronze exactly once, using the source's declared schema."""
    bronze.create(source.declared_schema())
    return StreamJob(
        source.stream_files(files_per_batch),
        lambda batch: append_once(
            bronze, batch._replace(rows=source.read_files(batch.rows))
        ),
    )


def maintain_silver(
    bronze_df: DataFrame, silver: Table, cleaning: CleaningRules = CLEANING
) -> StreamJob:
    """Upsert the highest-precedence row for each key into silver. The table is the only state."""
    silver.create(with_ingestion_timestamp(bronze_df, SILVER_TS).schema)

    def merge_batch(batch: MicroBatch) -> Merge:
        silver.retire()
        return merge_if_better(silver, batch.rows, cleaning)

    return StreamJob(bronze_df.filter(cleaning.is_complete()), merge_batch)


def maintain_gold(
    bronze_df: DataFrame,
    silver: Table,
    gold: Table,
    metrics: Metrics = FRAUD_METRICS,
    cleaning: CleaningRules = CLEANING,
) -> StreamJob:
    """Merge each batch into silver, then refresh the gold groups affected by its inserted and replaced rows."""
    silver_job = maintain_silver(bronze_df, silver, cleaning)
    gold.create(with_ingestion_timestamp(metrics.over(silver.read()), GOLD_TS).schema)

    def process_batch(batch: MicroBatch) -> None:
        gold.retire()
        refresh_gold(gold, silver, metrics, [silver_job.sink(batch)])

    return StreamJob(silver_job.rows, process_batch)


def refine_files(
    source: LandingSource,
    bronze: Table,
    silver: Table,
    gold: Table,
    metrics: Metrics = FRAUD_METRICS,
    cleaning: CleaningRules = CLEANING,
) -> StreamJob:
    """Build a single stream that ingests each landing file into bronze once, then updates silver and gold.

    Spark's file source log replaces the watermark. Unlike the batch pipeline, this never ingests a file into
    bronze twice and never skips a late-arriving file with an old modification time.
    """
    bronze_job = ingest_files(source, bronze)
    gold_job = maintain_gold(bronze.read(), silver, gold, metrics, cleaning)
    return StreamJob(
        bronze_job.rows,
        lambda batch: gold_job.sink(batch._replace(rows=bronze_job.sink(batch))),
    )


def deduplicate_stream(
    bronze_df: DataFrame, target: Table, columns: Sequence[str]
) -> StreamJob:
    """Append each distinct combination of ``columns`` once, no matter how far apart duplicates arrive.

    The target table is the deduplication state. Streaming ``dropDuplicates`` would keep a second copy of it
    indefinitely and shuffle all duplicates of a row to one task; ``distinct`` deduplicates map-side first.
    """
    versions_df = bronze_df.select(*columns)
    target.create(versions_df.schema)
    return StreamJob(
        versions_df,
        lambda batch: insert_missing(target, batch.rows.distinct(), columns),
    )


def monitor_daily_quality(
    bronze_df: DataFrame, target: Table, cleaning: CleaningRules = CLEANING
) -> StreamJob:
    """Track daily volume, incomplete rows, fraud count and total amount. Late rows count toward their event day."""
    metrics_df = bronze_df.groupBy(col("event_ts").cast("date").alias("event_day")).agg(
        count("*").alias("row_count"),
        count_if(~cleaning.is_complete()).alias("incomplete_rows"),
        count_if(col("is_fraud") == 1).alias("fraud_rows"),
        F.sum("amt").alias("total_amount"),
        F.max(INGESTION_TS).alias("last_ingestion_ts"),
    )
    target.create(metrics_df.schema)
    # With one row per day, a full overwrite is cheaper than merging the changed rows.
    return StreamJob(
        metrics_df, lambda batch: target.overwrite(batch.rows), output_mode="complete"
    )


def raise_alerts(
    bronze_df: DataFrame,
    model: FraudModel,
    alerts: Table,
    threshold: float = ALERT_THRESHOLD,
    cleaning: CleaningRules = CLEANING,
) -> StreamJob:
    """Upsert one alert for each transaction that has a version scoring at least ``threshold``.

    The table is the only state. Max and min are idempotent, so reprocessing a batch is safe.
    """
    keys = list(cleaning.keys)
    scorable_df = bronze_df.filter(
        cleaning.requiring(*keys).is_complete() & is_scorable()
    )
    flagged_df = (
        model.score(scorable_df)
        .filter(col("score") >= threshold)
        .select(*keys, "score", INGESTION_TS)
    )
    alerts.create(flagged_df.toDF(*keys, "max_score", "first_ingestion_ts").schema)

    def upsert_alerts(batch: MicroBatch) -> None:
        batch_alerts_df = batch.rows.groupBy(*keys).agg(
            F.max("score").alias("score"), F.min(INGESTION_TS).alias(INGESTION_TS)
        )
        updates_df = batch_alerts_df.join(alerts.read(), keys, "left").select(
            *keys,
            greatest("score", "max_score").alias("max_score"),
            least(INGESTION_TS, "first_ingestion_ts").alias("first_ingestion_ts"),
        )
        alerts.retire()
        upsert(alerts, updates_df, MatchRule(keys), period_of("first_ingestion_ts"))

    return StreamJob(flagged_df, upsert_alerts)
