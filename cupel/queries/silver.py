"""Silver load queries: the standard incremental load, plus recovery scenarios and edge cases."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from cupel.errors import JobError
from cupel.functions.columns import column
from cupel.functions.times import time_literal
from cupel.operators.dedupe import Precedence, deduplicate_by_key
from cupel.operators.frames import (
    local_frame,
    materialize,
    union_all,
    with_missing_columns,
)
from cupel.operators.history import build_scd2_history
from cupel.plans import watermarks
from cupel.plans.control import parse_silver_jobs
from cupel.plans.jobs import WRITTEN, run_stage, raise_on_unexpected_failure
from cupel.plans.silver import (
    SILVER_TS,
    SilverJob,
    SilverLoad,
    is_after_watermark,
    merge_batch,
    written_at,
)
from cupel.plans.watermarks import WatermarkStore
from cupel.queries import sql_parts as sql
from cupel.queries.bronze import land_card_feed
from cupel.reports.loads import (
    build_delivery_log,
    with_match_flag,
    simulate_writes_per_delivery,
)
from cupel.session import create_work_dir
from cupel.sources.datasets import (
    create_empty_lake,
    create_lake_with_copies,
    read_table,
)
from cupel.sources.exports import read_export, replace_export
from cupel.sources.lake import Lake, TableName
from cupel.sources.landing import INGESTION_TS, SOURCE_FILE
from cupel.sources.tables import KEPT_WRITES
from cupel.transactions import CLEANING, CORE_COLUMNS

# The job that loads bronze_txns into silver_txns.
MAIN_JOB_ID = "1"


def build_main_load(lake: Lake) -> SilverLoad:
    return SilverLoad(
        MAIN_JOB_ID,
        lake.table("silver_txns"),
        WatermarkStore(lake.table(watermarks.TABLE_NAME)),
    )


def _prepare_next_load(
    spark: SparkSession, data_dir: str
) -> tuple[SilverLoad, DataFrame]:
    """Return the main load, set up on copies of the silver and watermark tables, and its bronze input."""
    lake = create_lake_with_copies(spark, data_dir, "silver_txns", "watermark_table")
    return build_main_load(lake), read_table(spark, data_dir, "bronze_txns")


def _with_stored_watermark(df: DataFrame, load: SilverLoad) -> DataFrame:
    return df.withColumn("new_mark", time_literal(load.marks.of(load.job)))


def dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's latest bronze row, complete or not, with its row count before deduplication."""
    bronze = read_table(spark, data_dir, "bronze_txns").select(*CORE_COLUMNS)
    return deduplicate_by_key(
        bronze, CLEANING.keys, CLEANING.precedence, count_as="row_count"
    )


LATEST_ROWS_SQL = f"""
    SELECT {sql.CORE}, count(*) OVER (PARTITION BY trans_num) AS row_count FROM bronze_txns
    QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY {sql.DEDUP_ORDER}) = 1"""


def silver_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the initial full load from bronze into an empty lake, creating silver and its watermark."""
    load = replace(
        build_main_load(create_empty_lake(spark)),
        cleaning=CLEANING.breaking_ties_by("card_id", SOURCE_FILE),
    )
    load.run(read_table(spark, data_dir, "bronze_txns"))
    return _with_stored_watermark(
        load.target.read().select(*CORE_COLUMNS, "card_id", SOURCE_FILE), load
    )


FIRST_LOAD_SQL = f"""
    WITH taken AS (SELECT * FROM bronze_txns WHERE ingestion_ts > {sql.INITIAL_WATERMARK} AND {sql.IS_COMPLETE})
    SELECT {sql.CORE}, card_id, source_file, (SELECT max(ingestion_ts) FROM taken) AS new_mark
    FROM {sql.cleaned("taken", order=f"{sql.DEDUP_ORDER}, card_id, source_file")}"""


def silver_incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge bronze rows newer than the watermark and return silver with the newly loaded rows flagged."""
    load, bronze = _prepare_next_load(spark, data_dir)
    is_loaded = written_at(load.run(bronze).run_time).alias("loaded")
    return _with_stored_watermark(
        load.target.read().select(*CORE_COLUMNS, is_loaded), load
    )


INCREMENTAL_LOAD_SQL = f"""
    SELECT {sql.CORE}, loaded, {sql.NEW_WATERMARK} AS new_mark FROM {sql.merged(sql.cleaned(sql.PENDING_ROWS))}"""


def silver_restart_after_stop(
    spark: SparkSession, data_dir: str, stopped_at: datetime = datetime(2024, 5, 21)
) -> DataFrame:
    """Interrupt a load between the merge and the watermark update, rerun it with more rows, and return silver."""
    load, bronze = _prepare_next_load(spark, data_dir)
    load.merge(bronze.filter(col(INGESTION_TS) < time_literal(stopped_at)))
    load.run(bronze)
    return _with_stored_watermark(load.target.read().select(*CORE_COLUMNS), load)


UNINTERRUPTED_LOAD_SQL = f"SELECT * EXCLUDE (loaded) FROM ({INCREMENTAL_LOAD_SQL})"


def silver_upsert_keep_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert into silver, skipping late versions older than the stored row. ``action`` gives each row's outcome."""
    load, bronze = _prepare_next_load(spark, data_dir)
    before_df = load.target.read()
    report = replace(load, keep_newer=True).run(bronze)
    batch_df = before_df.limit(0) if report.batch is None else report.batch
    after_df = load.target.read()
    is_written = written_at(report.run_time)

    def with_action(
        df: DataFrame, lookup_df: DataFrame, matched_action: str, unmatched_action: str
    ) -> DataFrame:
        action = (
            when(col("present"), matched_action)
            .otherwise(unmatched_action)
            .alias("action")
        )
        return with_match_flag(df, lookup_df, CLEANING.keys, "present").select(
            *CORE_COLUMNS, action
        )

    written_df = with_action(
        after_df.filter(is_written), before_df, "updated", "inserted"
    )
    return written_df.union(
        with_action(after_df.filter(~is_written), batch_df, "protected", "untouched")
    )


KEEP_NEWER_SQL = f"""
    WITH batch AS {sql.cleaned(sql.PENDING_ROWS)},
    verdicts AS (
        SELECT trans_num, stored.event_ts IS NOT NULL AND (batch.event_ts >= stored.event_ts) IS NOT true AS older
        FROM batch JOIN silver_txns AS stored USING (trans_num))
    SELECT {sql.CORE}, if(older IS NULL, 'inserted', 'updated') AS action
    FROM batch LEFT JOIN verdicts USING (trans_num) WHERE older IS NOT true
    UNION ALL
    SELECT {sql.CORE}, if(older, 'protected', 'untouched')
    FROM silver_txns LEFT JOIN verdicts USING (trans_num) WHERE older IS NOT false"""


def silver_replay_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch silver up as if pending deliveries were loaded sequentially, and count the writes to each row."""
    load, bronze = _prepare_next_load(spark, data_dir)
    report = load.catch_up(bronze)
    write_counts = (
        simulate_writes_per_delivery(
            bronze.filter(is_after_watermark(report.mark_before))
        )
        .groupBy("trans_num")
        .count()
    )
    times_written = coalesce("count", written_at(report.run_time).cast("bigint")).alias(
        "times_written"
    )
    return (
        load.target.read()
        .join(write_counts, "trans_num", "left")
        .select(*CORE_COLUMNS, times_written)
    )


REPLAYED_DELIVERIES_SQL = f"""
    WITH last_writes AS (
        SELECT *, if(trans_num IS NULL, 1, count(*) OVER (PARTITION BY trans_num)) AS writes
        FROM {sql.cleaned(sql.PENDING_ROWS, key="trans_num, ingestion_ts")}
        QUALIFY trans_num IS NULL OR ingestion_ts = max(ingestion_ts) OVER (PARTITION BY trans_num))
    SELECT {sql.CORE}, coalesce(writes, 0) AS times_written FROM {sql.merged("last_writes")}"""


def silver_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch silver up and return one row of metrics per delivery, plus one for a final no-op run."""
    load, bronze = _prepare_next_load(spark, data_dir)
    before_df = load.target.read()
    log_df = materialize(
        build_delivery_log(bronze, before_df, load.catch_up(bronze).mark_before)
    )
    noop_run = load.run(bronze)
    metrics = (
        noop_run.rows_read,
        noop_run.rows_dropped,
        noop_run.rows_inserted,
        noop_run.rows_updated,
    )
    noop_row = (
        log_df.count() + 1,
        noop_run.mark_before,
        noop_run.mark_after,
        *metrics,
        load.target.read().count(),
    )
    return log_df.union(local_frame(spark, [noop_row], log_df.schema))


RUN_LOG_SQL = f"""
    WITH runs AS (
        SELECT row_number() OVER (ORDER BY seen)::INTEGER AS run_no, seen,
               (SELECT coalesce(max(ingestion_ts), {sql.WATERMARK}) FROM {sql.PENDING_ROWS}
                WHERE {sql.IS_COMPLETE} AND ingestion_ts < seen) AS mark_before
        FROM (SELECT ingestion_ts AS seen FROM {sql.PENDING_ROWS} UNION SELECT TIMESTAMP 'infinity')),
    writes AS (SELECT DISTINCT trans_num, ingestion_ts AS seen FROM {sql.PENDING_ROWS} WHERE {sql.IS_COMPLETE}),
    written AS (
        SELECT seen, count(*) AS n,
               count_if(EXISTS (FROM silver_txns WHERE trans_num = own.trans_num)
                        OR EXISTS (FROM writes WHERE trans_num = own.trans_num AND seen < own.seen)) AS known
        FROM writes AS own GROUP BY seen),
    taken AS (
        SELECT run_no, count(*) AS n, count_if(NOT ({sql.IS_COMPLETE})) AS dropped
        FROM runs JOIN bronze_txns ON ingestion_ts > mark_before AND ingestion_ts <= seen GROUP BY run_no)
    SELECT run_no, mark_before, if(written.n > 0, seen, mark_before) AS mark_after,
           coalesce(taken.n, 0) AS rows_read, coalesce(dropped, 0)::BIGINT AS rows_dropped,
           coalesce(written.n - known, 0)::BIGINT AS rows_inserted, coalesce(known, 0)::BIGINT AS rows_updated,
           (SELECT count(*) FROM silver_txns) + sum(rows_inserted) OVER (ORDER BY run_no)::BIGINT AS silver_rows
    FROM runs LEFT JOIN written USING (seen) LEFT JOIN taken USING (run_no)"""


def silver_storage_upkeep(
    spark: SparkSession, data_dir: str, retained_writes: int = KEPT_WRITES
) -> DataFrame:
    """Load pending deliveries one day at a time, and report write and storage metrics after each load.

    Each load rewrites the affected monthly partitions as a few large files. Superseded files are vacuumed
    ``retained_writes`` loads later, so storage never exceeds ``retained_writes`` + 1 times the table's peak size.
    """
    load, bronze = _prepare_next_load(spark, data_dir)
    silver = load.target
    pending_df = bronze.filter(is_after_watermark(load.marks.of(load.job)))
    metric_rows = []
    days = pending_df.select(col(INGESTION_TS).cast("date")).distinct().collect()
    for load_no, (day,) in enumerate(sorted(days), start=1):
        previous_folders = silver.current().parts.values()
        report = load.run(
            bronze.filter(~is_after_watermark(datetime.combine(day, time.max)))
        )
        vacuumed_count = silver.retire(retained_writes, age=timedelta(0))
        live_sizes = {
            folder: folder.size() for folder in silver.current().parts.values()
        }
        written_sizes = [
            size
            for folder, size in live_sizes.items()
            if folder not in previous_folders
        ]
        silver_df = silver.read()
        sizes = (sum(written_sizes), sum(live_sizes.values()), silver.location.size())
        counts = (
            silver_df.count(),
            len(live_sizes),
            len(written_sizes),
            len(silver_df.inputFiles()),
        )
        metric_rows.append(
            (load_no, report.mark_after, *counts, *sizes, vacuumed_count)
        )
    return local_frame(
        spark,
        metric_rows,
        """load_no int, mark timestamp_ntz, silver_rows long, parts int, written_parts int, live_files int,
        written_bytes long, live_bytes long, stored_bytes long, retired_folders int""",
    )


def silver_backfill_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill transactions at or before the watermark that were never loaded, and return the inserted rows."""
    load, bronze = _prepare_next_load(spark, data_dir)
    return load.backfill(bronze).select(*CORE_COLUMNS)


MISSED_ROWS_SQL = f"""
    SELECT {sql.CORE}
    FROM {sql.cleaned("bronze_txns", also=f"trans_num IS NOT NULL AND ingestion_ts <= {sql.WATERMARK}")}
    ANTI JOIN silver_txns USING (trans_num)"""


def silver_run_configured_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each configured silver job against its own empty target, and return the loaded keys and timestamps.

    Only a job's source, business key, ordering column and watermark are used; disabled jobs run too. The output
    supports integer and string keys ordered by a timestamp, so jobs with other types are reported and skipped.
    """
    lake = create_lake_with_copies(
        spark, data_dir, "watermark_table", sources=["bronze_txns"]
    )
    jobs = [
        SilverJob(
            job.name,
            job.source,
            TableName.parse(f"job_{job.name}"),
            job.business_key,
            job.order_column,
        )
        for job in parse_silver_jobs(
            read_table(spark, data_dir, "bronze_to_silver_config")
        )
    ]
    dtypes = dict(read_table(spark, data_dir, "bronze_txns").dtypes)

    def run_job(job: SilverJob) -> DataFrame | None:
        if job.source.table != "bronze_txns":
            raise JobError(f"the source is {job.source.table!r}, not bronze_txns")
        if dtypes.get(job.business_key) not in ("string", "bigint", "int"):
            raise JobError(
                f"business key {job.business_key!r} is no integer or text column of the source"
            )
        if dtypes.get(job.order_column) != "timestamp_ntz":
            raise JobError(
                f"ordering column {job.order_column!r} is no timestamp column of the source"
            )
        return job.run(lake).batch

    outcomes = raise_on_unexpected_failure(run_stage(lake, jobs, run_job))
    loaded_jobs = [outcome.job for outcome in outcomes if outcome.status == WRITTEN]
    job_watermarks = WatermarkStore(lake.table(watermarks.TABLE_NAME)).of_each(
        [job.name for job in loaded_jobs]
    )

    def read_target_keys(job: SilverJob) -> DataFrame:
        target_df = lake.table(job.target).read()
        return target_df.select(
            lit(job.name).cast("bigint").alias("pipeline_id"),
            column(job.business_key).cast("string").alias("key_value"),
            column(job.order_column).alias("order_ts"),
            time_literal(job_watermarks[job.name]).alias("new_mark"),
        )

    schema = "pipeline_id bigint, key_value string, order_ts timestamp_ntz, new_mark timestamp_ntz"
    return union_all(
        [local_frame(spark, [], schema), *map(read_target_keys, loaded_jobs)]
    )


CONFIGURED_TARGETS_SQL = f"""
    WITH keyed AS (
        FROM (SELECT event_ts, ingestion_ts, COLUMNS(['id', 'card_id', 'city_pop', 'unix_time', 'is_fraud',
                  'trans_date_trans_time', 'merchant', 'category', 'home_area', 'trans_num', 'memo',
                  'source_file'])::VARCHAR
              FROM bronze_txns WHERE {sql.IS_COMPLETE})
        UNPIVOT INCLUDE NULLS (key_value FOR business_key IN (COLUMNS(* EXCLUDE (event_ts, ingestion_ts)))))
    SELECT pipeline_id, key_value, max(if(event_ts_column = 'event_ts', event_ts, ingestion_ts)) AS order_ts,
           max(max(ingestion_ts)) OVER (PARTITION BY pipeline_id) AS new_mark
    FROM bronze_to_silver_config AS jobs JOIN keyed USING (business_key)
    WHERE source_table_name = 'bronze_txns' AND event_ts_column IN ('event_ts', 'ingestion_ts')
      AND ingestion_ts > {sql.watermark_for("jobs.pipeline_id::VARCHAR")}
    GROUP BY pipeline_id, key_value"""


def upsert_composite_key(
    spark: SparkSession,
    data_dir: str,
    second_batch_from: datetime = datetime(2024, 5, 21),
) -> DataFrame:
    """Upsert two batches on the composite key (card, merchant) and return the latest purchase per key."""
    bronze = read_table(spark, data_dir, "bronze_txns")
    table = create_empty_lake(spark).table("latest_purchases")
    precedence = Precedence(latest=("event_ts", INGESTION_TS), smallest=("amt", "id"))
    cleaning = replace(CLEANING, keys=("card_id", "merchant"), precedence=precedence)
    in_first_batch = col(INGESTION_TS) < time_literal(second_batch_from)
    for batch_no, in_batch in enumerate((in_first_batch, ~in_first_batch), start=1):
        batch_df = bronze.filter(in_batch).select(
            *cleaning.columns, lit(batch_no).alias("batch_no")
        )
        merge_batch(table, batch_df, cleaning)
    return table.read().select(
        *cleaning.keys, "batch_no", "id", "amt", "event_ts", INGESTION_TS
    )


LATEST_PURCHASES_SQL = f"""
    WITH numbered AS (SELECT *, if(ingestion_ts < TIMESTAMP '2024-05-21', 1, 2) AS batch_no FROM bronze_txns)
    SELECT card_id, merchant, batch_no, id, amt, event_ts, ingestion_ts
    FROM {sql.cleaned("numbered", key="card_id, merchant, batch_no")}
    QUALIFY card_id IS NULL OR batch_no = max(batch_no) OVER (PARTITION BY card_id, merchant)"""


def silver_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the landed card feed into silver, evolving the schema to add the ``channel`` column from later files."""
    silver = create_lake_with_copies(spark, data_dir, "silver_txns").table(
        "silver_txns"
    )
    feed_df = with_missing_columns(
        land_card_feed(spark, data_dir).read(), {"channel": "string"}
    )
    merge_batch(silver, feed_df, CLEANING.breaking_ties_by("channel"))
    return silver.read().select(*CORE_COLUMNS, "channel")


EVOLVED_SILVER_SQL = f"""
    WITH {sql.LANDED_ROWS}, kept AS {sql.cleaned("card_feed", order=f"{sql.DEDUP_ORDER}, channel")}
    SELECT {sql.CORE}, channel FROM {sql.merged("kept")}"""


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history: every transaction version with its validity period."""
    bronze = read_table(spark, data_dir, "bronze_txns").select(*CORE_COLUMNS)
    history_df = (
        create_empty_lake(spark)
        .table("txn_versions")
        .overwrite(build_scd2_history(bronze, CLEANING, "event_ts"))
    )
    scd2_columns = ("valid_from", "valid_to", "version_no", "is_current")
    return history_df.select(
        "trans_num", *scd2_columns, "merchant", "category", "amt", "is_fraud"
    )


VERSION_HISTORY_SQL = f"""
    SELECT trans_num, event_ts AS valid_from, lead(event_ts) OVER in_time AS valid_to,
           row_number() OVER in_time AS version_no, valid_to IS NULL AS is_current,
           merchant, category, amt, is_fraud
    FROM {sql.cleaned("bronze_txns", key="trans_num, event_ts")}
    WHERE trans_num IS NOT NULL AND event_ts IS NOT NULL
    WINDOW in_time AS (PARTITION BY trans_num ORDER BY event_ts)"""

_DETAIL_COLUMNS = (
    "card_id",
    "lat",
    "long",
    "city_pop",
    "unix_time",
    "merch_lat",
    "merch_long",
    "memo",
    SILVER_TS,
)


def silver_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export silver to CSV, replacing an earlier empty export, and read the files back."""
    silver = read_table(spark, data_dir, "silver_txns")
    export_root = create_work_dir(spark, "exports")
    replace_export(silver.limit(0), export_root)
    export_dir = replace_export(silver, export_root)
    return read_export(spark, export_dir, silver.schema).select(
        *CORE_COLUMNS, *_DETAIL_COLUMNS
    )


UNCHANGED_SILVER_SQL = (
    f"SELECT {sql.CORE}, {', '.join(_DETAIL_COLUMNS)} FROM silver_txns"
)
