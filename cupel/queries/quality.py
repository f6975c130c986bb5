"""Exact data quality reports on bronze, and previews of the next silver load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cupel.plans.silver import is_after_watermark
from cupel.plans.watermarks import get_current_watermark
from cupel.queries import sql_parts as sql
from cupel.queries.silver import MAIN_JOB_ID
from cupel.reports.deliveries import (
    profile_columns,
    profile_duplicates,
    profile_lateness,
)
from cupel.reports.keys import (
    conflicting_latest_amounts,
    find_hot_keys,
    find_never_complete_keys,
)
from cupel.reports.loads import measure_cleaning_effect, preview_merge, reconcile
from cupel.sources.datasets import read_table
from cupel.transactions import VERSION_COLUMNS

PROFILED_COLUMNS = (
    "id",
    "trans_num",
    "card_id",
    "merchant",
    "category",
    "amt",
    "is_fraud",
    "event_ts",
)
CANDIDATE_KEYS = ("trans_num", "merchant", "card_id")


def _read_pre_load_state(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, datetime]:
    """Return the bronze table, the silver table and the main job's watermark."""
    watermark = get_current_watermark(
        read_table(spark, data_dir, "watermark_table"), MAIN_JOB_ID
    )
    return (
        read_table(spark, data_dir, "bronze_txns"),
        read_table(spark, data_dir, "silver_txns"),
        watermark,
    )


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and distinct values in the main columns of each delivery."""
    return profile_columns(read_table(spark, data_dir, "bronze_txns"), PROFILED_COLUMNS)


COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT ingestion_ts, '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (trim({name}::VARCHAR, ' ') = '') AS blank_count,
           count(DISTINCT {name}) AS distinct_count, null_count / row_count AS null_share
    FROM bronze_txns GROUP BY ingestion_ts""" for name in PROFILED_COLUMNS)


def bronze_duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile exact duplicates, conflicting versions and resent transactions in each delivery."""
    return profile_duplicates(read_table(spark, data_dir, "bronze_txns"), "trans_num")


DUPLICATE_PROFILE_SQL = """
    WITH different AS (SELECT * EXCLUDE (source_file), count(*) AS copies FROM bronze_txns GROUP BY ALL),
    keyed AS (SELECT ingestion_ts, trans_num, sum(copies) AS n, count(*) AS versions FROM different GROUP BY ALL),
    firsts AS (SELECT trans_num, min(ingestion_ts) AS first_sent FROM bronze_txns GROUP BY trans_num)
    SELECT ingestion_ts, sum(n)::BIGINT AS row_count, sum(versions)::BIGINT AS distinct_rows,
           count(trans_num) AS key_count, count(trans_num) FILTER (n > 1) AS repeated_keys,
           count(trans_num) FILTER (versions > 1) AS conflicting_keys,
           count(trans_num) FILTER (first_sent < ingestion_ts) AS resent_keys
    FROM keyed LEFT JOIN firsts USING (trans_num) GROUP BY ingestion_ts"""


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each delivery's rows by age, including how many arrived after a newer version of their transaction."""
    return profile_lateness(
        read_table(spark, data_dir, "bronze_txns"), "trans_num", "event_ts"
    )


LATENESS_PROFILE_SQL = """
    SELECT ingestion_ts, (ingestion_ts::DATE - event_ts::DATE)::INTEGER AS age_days, count(*) AS row_count,
           count(trans_num) FILTER (known_before > event_ts) AS out_of_order_rows
    FROM (SELECT *, max(event_ts) OVER (PARTITION BY trans_num ORDER BY ingestion_ts
                        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING) AS known_before
          FROM bronze_txns)
    GROUP BY ALL"""


def hot_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequent values of each candidate business key."""
    return find_hot_keys(
        read_table(spark, data_dir, "bronze_txns"), CANDIDATE_KEYS, top=20
    )


HOT_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS key_column, row_number() OVER (ORDER BY row_count DESC, key_value)::INTEGER AS key_rank,
           key_value, row_count, row_count / sum(row_count) OVER () AS row_share
    FROM (SELECT {name}::VARCHAR AS key_value, count(*) AS row_count FROM bronze_txns GROUP BY ALL)
    QUALIFY key_rank <= 20""" for name in CANDIDATE_KEYS)


def conflicting_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions whose silver amount is determined by a deduplication tie-breaker."""
    return conflicting_latest_amounts(read_table(spark, data_dir, "bronze_txns"))


CONFLICTING_AMOUNTS_SQL = f"""
    SELECT trans_num, event_ts, count(*) AS tied_rows, count(DISTINCT amt) AS amount_count,
           min(amt) AS min_amt, max(amt) AS max_amt
    FROM (FROM bronze_txns WHERE {sql.IS_COMPLETE} AND trans_num IS NOT NULL
          QUALIFY rank() OVER (PARTITION BY trans_num ORDER BY event_ts DESC) = 1)
    GROUP BY ALL HAVING amount_count > 1"""


def lost_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions that will never reach silver unless they are resent with all required fields."""
    return find_never_complete_keys(
        read_table(spark, data_dir, "bronze_txns"),
        read_table(spark, data_dir, "silver_txns"),
    )


LOST_TRANSACTIONS_SQL = f"""
    SELECT trans_num, count(*) AS row_count, count(*) - count(merchant) AS null_merchant_rows,
           count(*) - count(category) AS null_category_rows, count(*) - count(id) AS null_id_rows,
           max(ingestion_ts) AS last_ingestion_ts
    FROM bronze_txns ANTI JOIN silver_txns USING (trans_num) WHERE trans_num IS NOT NULL
    GROUP BY trans_num HAVING NOT bool_or({sql.IS_COMPLETE})"""


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bronze rows by next-load outcome: behind the watermark, incomplete, superseded, updated or inserted."""
    return reconcile(*_read_pre_load_state(spark, data_dir))


RECONCILIATION_SQL = f"""
    WITH classed AS (
        SELECT ingestion_ts,
               CASE WHEN ingestion_ts <= mark THEN 'behind_mark'
                    WHEN NOT complete THEN 'incomplete'
                    WHEN row_number() OVER (PARTITION BY trans_num, complete, ingestion_ts > mark
                                            ORDER BY {sql.DEDUP_ORDER}) > 1 THEN 'superseded'
                    WHEN trans_num IN (SELECT trans_num FROM silver_txns) THEN 'updated'
                    ELSE 'inserted' END AS class
        FROM (SELECT *, {sql.WATERMARK} AS mark, {sql.IS_COMPLETE} AS complete FROM bronze_txns))
    SELECT ingestion_ts, count(*) AS bronze_rows, count(*) FILTER (class = 'behind_mark') AS behind_mark,
           count(*) FILTER (class = 'incomplete') AS incomplete,
           count(*) FILTER (class = 'superseded') AS superseded,
           count(*) FILTER (class = 'updated') AS updated, count(*) FILTER (class = 'inserted') AS inserted
    FROM classed GROUP BY ingestion_ts"""


def silver_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next silver merge as a dry run, showing old and new values side by side."""
    bronze, silver, watermark = _read_pre_load_state(spark, data_dir)
    pending_df = bronze.filter(is_after_watermark(watermark))
    return preview_merge(
        pending_df,
        silver,
        compared=VERSION_COLUMNS[1:],
        shown=("amt", "is_fraud", "event_ts"),
    )


MERGE_PREVIEW_SQL = f"""
    SELECT trans_num,
           CASE WHEN s.ingestion_ts IS NULL THEN 'insert'
                WHEN (s.id, s.merchant, s.category, s.amt, s.is_fraud, s.event_ts) IS NOT DISTINCT FROM
                     (b.id, b.merchant, b.category, b.amt, b.is_fraud, b.event_ts) THEN 'same'
                ELSE 'update' END AS change,
           s.amt AS old_amt, b.amt AS new_amt, s.is_fraud AS old_is_fraud, b.is_fraud AS new_is_fraud,
           s.event_ts AS old_event_ts, b.event_ts AS new_event_ts, (b.event_ts < s.event_ts) IS true AS stale
    FROM {sql.cleaned(sql.PENDING_ROWS)} AS b LEFT JOIN silver_txns AS s USING (trans_num)"""


def gold_cleaning_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's gold metrics when computed from raw versus cleaned rows."""
    return measure_cleaning_effect(
        read_table(spark, data_dir, "bronze_txns"), "category"
    )


CLEANING_EFFECT_SQL = f"""
    SELECT category, count(*) FILTER (raw) AS raw_rows, count(*) FILTER (NOT raw) AS clean_rows,
           count(*) FILTER (raw AND is_fraud = 1) AS raw_frauds,
           count(*) FILTER (NOT raw AND is_fraud = 1) AS clean_frauds,
           coalesce(sum(amt) FILTER (raw), 0) AS raw_amount, coalesce(sum(amt) FILTER (NOT raw), 0) AS clean_amount
    FROM (SELECT *, true AS raw FROM bronze_txns UNION ALL SELECT *, false FROM {sql.cleaned("bronze_txns")})
    GROUP BY category"""
