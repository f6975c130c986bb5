"""Control tables and watermarks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.plans import watermarks
from cupel.plans.control import SCHEMAS, ControlTables, job_id, parse_silver_jobs
from cupel.plans.silver import SILVER_TS, seed_watermarks
from cupel.queries import sql_parts as sql
from cupel.queries.bronze import CARD_FOLDER
from cupel.reports.arrivals import find_missed_files
from cupel.reports.loads import compute_backlog
from cupel.sources.datasets import (
    create_empty_lake,
    create_lake_with_copies,
    read_archive,
    read_table,
)


def read_control_tables(spark: SparkSession, data_dir: str) -> ControlTables:
    return ControlTables(*(read_table(spark, data_dir, name) for name in SCHEMAS))


def control_tables_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all control rows in a new lake, and list the active jobs from the stored tables."""
    lake = create_empty_lake(spark, namespaces=True)
    read_control_tables(spark, data_dir).store(lake)
    return ControlTables.load(lake).active_jobs()


_SOURCE_NAME = "concat_ws('.', source_catalog, source_schema, source_table_name)"
_TARGET_NAME = "concat_ws('.', target_catalog, target_schema, target_table_name)"

ACTIVE_JOBS_SQL = f"""
    SELECT 'bronze' AS stage, table_name AS job, source_path AS source_name,
           concat_ws('.', target_catalog, target_schema, target_table) AS target_name
    FROM bronze_ingestion_config WHERE is_active = 1
    UNION ALL SELECT 'silver', pipeline_id::VARCHAR, {_SOURCE_NAME}, {_TARGET_NAME}
    FROM bronze_to_silver_config WHERE is_active = 1
    UNION ALL SELECT 'gold', pipeline_id::VARCHAR, {_SOURCE_NAME}, {_TARGET_NAME}
    FROM silver_to_gold_config WHERE is_active = 1"""


def job_config_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the invalid settings that would prevent a job from running, without processing any data."""
    columns_by_table = {
        name: read_table(spark, data_dir, name).columns
        for name in ("bronze_txns", "silver_txns")
    }
    return read_control_tables(spark, data_dir).faulty_settings(columns_by_table)


INVALID_SETTINGS_SQL = """
    WITH known AS (
        SELECT 'bronze_txns' AS source_table_name, list(column_name) AS names FROM (DESCRIBE bronze_txns)
        UNION ALL SELECT 'silver_txns', list(column_name) FROM (DESCRIBE silver_txns)),
    checks AS (
        SELECT 'bronze' AS stage, table_name AS job, 'write_mode' AS setting,
               write_mode IN ('append', 'overwrite', 'ignore', 'error') AS holds
        FROM bronze_ingestion_config
        UNION ALL
        SELECT 'silver', pipeline_id::VARCHAR,
               unnest(['dedupe_strategy', 'scd_type', 'business_key', 'event_ts_column']),
               unnest([dedupe_strategy = 'latest_event_ts', scd_type = 'scd_type_1',
                       list_contains(coalesce(names, [business_key]), business_key),
                       list_contains(coalesce(names, [event_ts_column]), event_ts_column)])
        FROM bronze_to_silver_config LEFT JOIN known USING (source_table_name)
        UNION ALL
        SELECT 'gold', pipeline_id::VARCHAR, unnest(['group_by_columns', 'metrics']),
               unnest([
                   CASE WHEN json_valid(group_by_columns) THEN json_type(group_by_columns) = 'ARRAY'
                       AND list_has_all(['VARCHAR'], json_type(group_by_columns, '$[*]'))
                       AND (names IS NULL OR list_has_all(names, group_by_columns ->> '$[*]')) END,
                   CASE WHEN json_valid(metrics) THEN json_type(metrics) = 'OBJECT'
                       AND list_distinct(json_type(metrics, '$.*')) = ['VARCHAR'] END])
        FROM silver_to_gold_config LEFT JOIN known USING (source_table_name))
    SELECT stage, job, setting FROM checks WHERE holds IS NOT true"""


def derived_job_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each silver job's ID from a control table without ``pipeline_id``, and look up that ID's watermark."""
    jobs_df = read_table(spark, data_dir, "bronze_to_silver_config").drop("pipeline_id")
    job_ids_df = jobs_df.select(job_id(jobs_df).alias("derived_id"))
    return watermarks.with_watermarks(
        job_ids_df, col("derived_id"), read_table(spark, data_dir, "watermark_table")
    )


DERIVED_JOB_IDS_SQL = f"""
    SELECT derived_id, {sql.watermark_for("derived_id")} AS mark
    FROM (SELECT {_SOURCE_NAME} || '_to_' || {_TARGET_NAME} AS derived_id FROM bronze_to_silver_config)"""


def watermark_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed missing silver job watermarks from each target's last load time, and return all watermarks."""
    lake = create_lake_with_copies(
        spark, data_dir, "watermark_table", sources=["silver_txns"]
    )
    jobs = parse_silver_jobs(read_table(spark, data_dir, "bronze_to_silver_config"))
    is_seeded = col("pipeline_id").isin(
        seed_watermarks(lake, jobs, from_column=SILVER_TS)
    )
    return (
        lake.table(watermarks.TABLE_NAME)
        .read()
        .withColumn("seeded", is_seeded.eqNullSafe(True))
    )


SEEDED_WATERMARKS_SQL = f"""
    SELECT pipeline_id, last_ingestion_ts, false AS seeded FROM watermark_table
    UNION ALL
    SELECT jobs.pipeline_id::VARCHAR,
           coalesce((SELECT max(silver_ingestion_ts) FROM silver_txns WHERE target_table_name = 'silver_txns'),
                    {sql.INITIAL_WATERMARK}),
           true
    FROM bronze_to_silver_config AS jobs
    ANTI JOIN watermark_table AS marks ON marks.pipeline_id = jobs.pipeline_id::VARCHAR"""


def watermark_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pending bronze rows and files for each silver job, and report their ingestion time range."""
    jobs_df = read_table(spark, data_dir, "bronze_to_silver_config")
    return compute_backlog(
        jobs_df.filter(col("source_table_name") == "bronze_txns"),
        read_table(spark, data_dir, "watermark_table"),
        read_table(spark, data_dir, "bronze_txns"),
    )


BACKLOG_SQL = f"""
    SELECT pipeline_id, mark, count(ingestion_ts) AS pending_rows, count(DISTINCT source_file) AS pending_files,
           min(ingestion_ts) AS oldest_pending_ts, max(ingestion_ts) AS newest_pending_ts
    FROM (SELECT pipeline_id, {sql.watermark_for("jobs.pipeline_id::VARCHAR")} AS mark
          FROM bronze_to_silver_config AS jobs WHERE source_table_name = 'bronze_txns')
    LEFT JOIN bronze_txns ON ingestion_ts > mark
    GROUP BY pipeline_id, mark"""


def watermark_missed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the late-arriving card feed files that a watermark would skip, and count the keys that would be lost."""
    return find_missed_files(
        read_archive(spark, data_dir, [CARD_FOLDER]),
        read_table(spark, data_dir, "landing_arrivals"),
    )


MISSED_FILES_SQL = f"""
    WITH {sql.LANDED_ROWS},
    complete AS (SELECT source_file, trans_num FROM card_feed WHERE {sql.IS_COMPLETE}),
    files AS (
        SELECT source_file, modified_ts, coalesce(arrived_ts, modified_ts) AS arrived_ts,
               (SELECT count(*) FROM complete WHERE complete.source_file = landing_files.source_file) AS complete_rows
        FROM landing_files LEFT JOIN landing_arrivals USING (file_id) WHERE folder = '{CARD_FOLDER}'),
    judged AS (
        SELECT *, modified_ts <= mark AS missed
        FROM (SELECT *, (SELECT coalesce(max(modified_ts), {sql.INITIAL_WATERMARK}) FROM files AS earlier
                         WHERE earlier.complete_rows > 0 AND earlier.arrived_ts < files.arrived_ts) AS mark
              FROM files)),
    lost AS (
        FROM complete ANTI JOIN (FROM complete JOIN judged USING (source_file) WHERE NOT missed) USING (trans_num))
    SELECT source_file, modified_ts, arrived_ts, mark AS mark_at_arrival, missed, complete_rows,
           (SELECT count(DISTINCT trans_num) FROM lost WHERE lost.source_file = judged.source_file) AS lost_keys
    FROM judged"""
