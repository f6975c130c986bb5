"""Check every built-in job that has a SQL equivalent against its reference query in DuckDB."""

import pytest

from cupel.queries import (
    bronze,
    chains,
    control,
    faults,
    features,
    gold,
    models,
    quality,
    silver,
    streams,
)
from tests.compare import assert_matches_sql

STATEMENTS = {
    control.control_tables_setup: control.ACTIVE_JOBS_SQL,
    control.job_config_validation: control.INVALID_SETTINGS_SQL,
    control.derived_job_ids: control.DERIVED_JOB_IDS_SQL,
    control.watermark_seed: control.SEEDED_WATERMARKS_SQL,
    control.watermark_backlog: control.BACKLOG_SQL,
    bronze.bronze_ingest_files: bronze.INGESTED_ROWS_SQL,
    bronze.bronze_ingest_inferred: bronze.STORED_TYPES_SQL,
    bronze.bronze_schema_evolution: bronze.NON_NULL_COUNTS_PER_FILE_SQL,
    bronze.bronze_write_modes: bronze.WRITE_MODE_OUTCOMES_SQL,
    bronze.landing_schema_inference: bronze.INFERRED_TYPES_SQL,
    bronze.landing_bad_line_quarantine: bronze.BAD_LINES_SQL,
    bronze.required_columns_check: bronze.MISSING_COLUMNS_SQL,
    bronze.parse_event_time: bronze.PARSED_TIMES_SQL,
    silver.dedupe_latest: silver.LATEST_ROWS_SQL,
    silver.silver_first_load: silver.FIRST_LOAD_SQL,
    silver.silver_incremental_load: silver.INCREMENTAL_LOAD_SQL,
    silver.silver_restart_after_stop: silver.UNINTERRUPTED_LOAD_SQL,
    silver.silver_upsert_keep_newer: silver.KEEP_NEWER_SQL,
    silver.silver_replay_deliveries: silver.REPLAYED_DELIVERIES_SQL,
    silver.silver_run_log: silver.RUN_LOG_SQL,
    silver.silver_backfill_missed: silver.MISSED_ROWS_SQL,
    silver.silver_run_configured_jobs: silver.CONFIGURED_TARGETS_SQL,
    silver.upsert_composite_key: silver.LATEST_PURCHASES_SQL,
    silver.silver_schema_evolution: silver.EVOLVED_SILVER_SQL,
    silver.silver_version_history: silver.VERSION_HISTORY_SQL,
    silver.silver_csv_export: silver.UNCHANGED_SILVER_SQL,
    gold.gold_fraud_metrics: gold.FRAUD_METRICS_SQL,
    gold.gold_overwrite_new_schema: gold.CATEGORY_METRICS_SQL,
    gold.gold_incremental_refresh: gold.AFFECTED_GROUPS_SQL,
    gold.gold_daily_fraud_trend: gold.DAILY_TREND_SQL,
    gold.gold_card_metrics: gold.CARD_METRICS_SQL,
    gold.gold_top_fraud_merchants: gold.TOP_FRAUD_MERCHANTS_SQL,
    chains.files_to_gold_run: chains.CARD_FEED_METRICS_SQL,
    chains.files_to_gold_repeated_runs: chains.REPEATED_RUNS_SQL,
    chains.bronze_to_gold_resume: chains.MERGED_METRICS_SQL,
    chains.silver_overlapping_runs: chains.CONCURRENT_LOAD_SQL,
    faults.corrupt_to_gold_recovery: faults.CLEAN_METRICS_SQL,
    quality.bronze_column_profile: quality.COLUMN_PROFILE_SQL,
    quality.bronze_duplicate_profile: quality.DUPLICATE_PROFILE_SQL,
    quality.late_arrival_profile: quality.LATENESS_PROFILE_SQL,
    quality.hot_key_report: quality.HOT_KEYS_SQL,
    quality.conflicting_amounts: quality.CONFLICTING_AMOUNTS_SQL,
    quality.lost_transactions: quality.LOST_TRANSACTIONS_SQL,
    quality.layer_reconciliation: quality.RECONCILIATION_SQL,
    quality.silver_merge_changes: quality.MERGE_PREVIEW_SQL,
    quality.gold_cleaning_effect: quality.CLEANING_EFFECT_SQL,
    features.valid_range_check: features.RANGE_VIOLATIONS_SQL,
    features.chronological_split: features.SPLIT_SQL,
    features.class_weight: features.CLASS_WEIGHT_SQL,
    features.scaler_parameters: features.SCALERS_SQL,
    features.model_feature_table: features.FEATURE_TABLE_SQL,
    models.saved_model_scoring: models.SCORES_SQL,
    models.validation_loss: models.VALIDATION_LOSS_SQL,
    models.validation_threshold_metrics: models.THRESHOLD_METRICS_SQL,
    models.validation_ranking_quality: models.RANKING_QUALITY_SQL,
    control.watermark_missed_files: control.MISSED_FILES_SQL,
    chains.catalog_layers_publish: chains.LAYER_STATS_SQL,
    chains.mixed_feeds_to_gold: chains.FEED_TOTALS_SQL,
    streams.stream_bronze_ingest: streams.CARD_FEED_ROWS_SQL,
    streams.stream_files_to_gold: streams.DEDUPED_FEED_METRICS_SQL,
    streams.stream_silver_upsert: streams.DEDUPED_ROWS_SQL,
    streams.stream_gold_metrics: streams.DEDUPED_METRICS_SQL,
    streams.stream_drop_repeats: streams.DISTINCT_VERSIONS_SQL,
    streams.stream_daily_quality: streams.DAILY_QUALITY_SQL,
    streams.stream_fraud_alerts: streams.ALERTS_SQL,
}


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
@pytest.mark.parametrize("job", STATEMENTS, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, request, job, dataset):
    data_dir = request.getfixturevalue(dataset)
    assert_matches_sql(job(spark, data_dir), STATEMENTS[job], data_dir)
