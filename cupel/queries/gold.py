"""Publishing gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, concat_ws, inline, lit, struct

from cupel.functions.columns import column
from cupel.operators.frames import local_frame, union_all
from cupel.plans.control import filter_active, parse_gold_jobs
from cupel.plans.gold import FRAUD_METRICS, GOLD_TS, Metrics, publish, refresh_gold
from cupel.plans.jobs import WRITTEN, JobResult, run_stage, raise_on_unexpected_failure
from cupel.queries import sql_parts as sql
from cupel.queries.silver import build_main_load
from cupel.reports.fraud import (
    compute_card_metrics,
    compute_daily_trend,
    find_top_fraud_merchants,
)
from cupel.sources.datasets import (
    create_empty_lake,
    create_lake_with_copies,
    read_table,
)

CATEGORY_METRICS = Metrics(
    group_by=("category",),
    aggregates={
        "total_txn_count": "count(*)",
        "fraud_rate": "avg(is_fraud)",
        "mean_amount": "avg(amt)",
        "largest_amount": "max(amt)",
    },
)


def gold_fraud_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish total and fraudulent transaction counts and amounts per merchant and category."""
    silver_df = read_table(spark, data_dir, "silver_txns")
    return publish(
        create_empty_lake(spark).table("fraud_metrics"), FRAUD_METRICS.over(silver_df)
    )


FRAUD_METRICS_SQL = sql.fraud_metrics("silver_txns")


def gold_overwrite_new_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the fraud metrics, overwrite them with the category metrics, and return the final table."""
    silver_df = read_table(spark, data_dir, "silver_txns")
    gold_table = create_empty_lake(spark).table("fraud_metrics")
    for metrics in (FRAUD_METRICS, CATEGORY_METRICS):
        publish(gold_table, metrics.over(silver_df))
    return gold_table.read().drop(GOLD_TS)


CATEGORY_METRICS_SQL = """
    SELECT category, count(*) AS total_txn_count, avg(is_fraud) AS fraud_rate, avg(amt) AS mean_amount,
           max(amt) AS largest_amount
    FROM silver_txns GROUP BY category"""


def gold_run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every active, runnable gold job, and return the published tables as one row per group and metric."""
    source_lake = create_lake_with_copies(
        spark, data_dir, sources=["silver_txns", "bronze_txns"]
    )
    target_lake = create_empty_lake(spark)
    jobs = parse_gold_jobs(
        filter_active(read_table(spark, data_dir, "silver_to_gold_config"))
    )
    results = raise_on_unexpected_failure(
        run_stage(target_lake, jobs, lambda job: job.run(target_lake, source_lake))
    )
    empty_df = local_frame(
        spark,
        [],
        "pipeline_id bigint, group_key string, metric string, metric_value double",
    )
    return union_all(
        [
            empty_df,
            *(
                _to_long_format(result)
                for result in results
                if result.status == WRITTEN
            ),
        ]
    )


def _to_long_format(result: JobResult) -> DataFrame:
    metrics = result.job.metrics
    group_columns = (
        coalesce(column(name).cast("string"), lit("<null>"))
        for name in metrics.group_by
    )
    metric_structs = (
        struct(lit(name), column(name).try_cast("double").alias("value"))
        for name in metrics.aggregates
    )
    return result.rows.select(
        lit(result.job.name).cast("bigint").alias("pipeline_id"),
        concat_ws("|", *group_columns).alias("group_key"),
        inline(array(*metric_structs)).alias("metric", "metric_value"),
    )


def gold_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver and refresh only the affected gold groups. Groups left with no rows report a count of 0."""
    lake = create_lake_with_copies(spark, data_dir, "silver_txns", "watermark_table")
    load = build_main_load(lake)
    gold_table = lake.table("fraud_metrics")
    refresh_gold(gold_table, load.target)
    merge_result = load.run(read_table(spark, data_dir, "bronze_txns")).merge
    affected_groups_df = refresh_gold(gold_table, load.target, merges=[merge_result])
    return affected_groups_df.join(
        gold_table.read().drop(GOLD_TS), affected_groups_df.columns, "left"
    ).fillna({"total_txn_count": 0})


AFFECTED_GROUPS_SQL = f"""
    WITH kept AS {sql.cleaned(sql.PENDING_ROWS)},
    touched AS (
        SELECT merchant, category FROM kept
        UNION SELECT merchant, category FROM silver_txns SEMI JOIN kept USING (trans_num))
    SELECT * REPLACE (coalesce(total_txn_count, 0) AS total_txn_count)
    FROM touched LEFT JOIN ({sql.fraud_metrics(sql.merged("kept"))}) USING (merchant, category)"""


def gold_daily_fraud_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each category's daily volume, fraud count and rolling seven-day fraud rate."""
    trend_df = compute_daily_trend(read_table(spark, data_dir, "silver_txns"))
    return publish(create_empty_lake(spark).table("daily_fraud_trend"), trend_df)


DAILY_TREND_SQL = """
    SELECT *, sum(fraud_count) OVER week / sum(txn_count) OVER week AS fraud_rate_7d
    FROM (SELECT category, event_ts::DATE AS event_day, count(*) AS txn_count,
                 count(*) FILTER (is_fraud = 1) AS fraud_count, sum(amt) AS total_amount
          FROM silver_txns WHERE event_ts IS NOT NULL GROUP BY ALL)
    WINDOW week AS (PARTITION BY category ORDER BY event_day RANGE INTERVAL 6 DAYS PRECEDING)"""


def gold_card_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each card's volume, fraud count, merchant count, median amount, and first and last event times."""
    card_metrics_df = compute_card_metrics(read_table(spark, data_dir, "silver_txns"))
    return publish(create_empty_lake(spark).table("card_metrics"), card_metrics_df)


CARD_METRICS_SQL = """
    SELECT card_id, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
           count(DISTINCT merchant) AS merchant_count, sum(amt) AS total_amount, median(amt) AS median_amount,
           min(event_ts) AS first_event_ts, max(event_ts) AS last_event_ts
    FROM silver_txns GROUP BY card_id"""


def gold_top_fraud_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by fraud amount in each category."""
    return find_top_fraud_merchants(read_table(spark, data_dir, "silver_txns"))


TOP_FRAUD_MERCHANTS_SQL = """
    SELECT category,
           row_number() OVER (PARTITION BY category ORDER BY fraud_amount DESC, merchant)::INTEGER AS fraud_rank,
           merchant, txn_count, fraud_count, fraud_amount, fraud_count / txn_count AS fraud_rate
    FROM (SELECT category, merchant, count(*) AS txn_count, count(*) FILTER (is_fraud = 1) AS fraud_count,
                 round(coalesce(sum(amt) FILTER (is_fraud = 1), 0), 2) AS fraud_amount
          FROM silver_txns GROUP BY ALL)
    WHERE fraud_count > 0 QUALIFY fraud_rank <= 10"""
