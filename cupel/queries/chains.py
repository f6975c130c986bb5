"""Multi-layer pipeline runs: end-to-end, repeated, resumed and concurrent."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from cupel.functions.times import time_literal
from cupel.operators.frames import local_frame, union_all
from cupel.plans import watermarks
from cupel.plans.chain import run_pipeline, build_run_report
from cupel.plans.control import SCHEMAS, PipelineTables, ControlTables, parse_feeds
from cupel.plans.gold import FRAUD_METRICS, GOLD_TS, publish
from cupel.plans.jobs import raise_first_failure
from cupel.plans.silver import LATEST_EVENT, SCD_TYPE_1, silver_partition_expr
from cupel.plans.watermarks import WatermarkStore
from cupel.queries import sql_parts as sql
from cupel.queries.bronze import CARD_FOLDER
from cupel.queries.control import read_control_tables
from cupel.queries.silver import MAIN_JOB_ID, UNINTERRUPTED_LOAD_SQL, build_main_load
from cupel.session import run_concurrently, create_work_dir
from cupel.sources.archive import Archive, ArchiveRestorer
from cupel.sources.catalog import TableVersion
from cupel.sources.datasets import (
    create_empty_lake,
    create_lake_with_copies,
    read_archive,
    read_table,
)
from cupel.sources.landing import INGESTION_TS
from cupel.transactions import CORE_COLUMNS, LAYOUT, REQUIRED_COLUMNS


def files_to_gold_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the card feed, run the pipeline on a new lake, and return the published fraud metrics."""
    lake = create_empty_lake(spark)
    landing_zone = ArchiveRestorer(read_archive(spark, data_dir, [CARD_FOLDER])).land()
    raise_first_failure(
        run_pipeline(
            lake, ControlTables.for_card_feed(spark, CARD_FOLDER), landing_zone
        )
    )
    return lake.table("fraud_metrics").read().drop(GOLD_TS)


CARD_FEED_METRICS_SQL = (
    f"WITH {sql.LANDED_ROWS} {sql.fraud_metrics(sql.cleaned('card_feed'))}"
)


def files_to_gold_repeated_runs(
    spark: SparkSession, data_dir: str, first_run_at: datetime = datetime(2024, 7, 1)
) -> DataFrame:
    """Run the pipeline on the early files, then twice on all files, and return table statistics after each run.

    Bronze grows on every run, while the watermark prevents double counting in silver and gold.
    """
    lake = create_empty_lake(spark)
    control = ControlTables.for_card_feed(spark, CARD_FOLDER)
    restorer = ArchiveRestorer(read_archive(spark, data_dir, [CARD_FOLDER]))
    stat_queries = (
        lambda: WatermarkStore(lake.table(watermarks.TABLE_NAME)).of(MAIN_JOB_ID),
        lambda: lake.table("card_feed").read().count(),
        lambda: lake.table("card_txns").read().count(),
        lambda: lake.table("fraud_metrics").read().count(),
        lambda: lake.table("card_txns").read().agg(F.sum("amt")).first()[0],
    )

    def run_and_collect_stats(run_no: int, run_ts: datetime) -> tuple:
        raise_first_failure(
            run_pipeline(
                lake, control, restorer.land(lambda file: file.modified_ts < run_ts)
            )
        )
        return run_no, *run_concurrently(spark, lambda query: query(), stat_queries)

    return local_frame(
        spark,
        [
            run_and_collect_stats(1, first_run_at),
            run_and_collect_stats(2, datetime.max),
            run_and_collect_stats(3, datetime.max),
        ],
        "run_no int, mark timestamp_ntz, bronze_rows long, silver_rows long, gold_rows long, total_amount double",
    )


REPEATED_RUNS_SQL = f"""
    WITH {sql.LANDED_ROWS},
    early AS (SELECT * FROM card_feed WHERE ingestion_ts < TIMESTAMP '2024-07-01'),
    marks AS (
        SELECT coalesce(max(ingestion_ts) FILTER (ingestion_ts < TIMESTAMP '2024-07-01'), {sql.INITIAL_WATERMARK}) AS one,
               coalesce(max(ingestion_ts), {sql.INITIAL_WATERMARK}) AS two
        FROM card_feed WHERE {sql.IS_COMPLETE}),
    first_silver AS {sql.cleaned("early")},
    second_batch AS {sql.cleaned("card_feed", also="ingestion_ts > (SELECT one FROM marks)")},
    second_silver AS (
        FROM second_batch UNION ALL FROM first_silver ANTI JOIN second_batch USING (trans_num))
    SELECT 1 AS run_no, (SELECT one FROM marks) AS mark, (SELECT count(*) FROM early) AS bronze_rows,
           count(*) AS silver_rows, count(DISTINCT (merchant, category)) AS gold_rows, sum(amt) AS total_amount
    FROM first_silver
    UNION ALL
    SELECT unnest([2, 3]), (SELECT two FROM marks),
           (SELECT count(*) FROM early) + unnest([1, 2]) * (SELECT count(*) FROM card_feed),
           count(*), count(DISTINCT (merchant, category)), sum(amt)
    FROM second_silver"""


def run_all_configured_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the configured feeds, run every active job in the control tables, and return each job's result."""
    lake = create_lake_with_copies(
        spark, data_dir, "silver_txns", "watermark_table", sources=["bronze_txns"]
    )
    control = read_control_tables(spark, data_dir)
    configured_sources = {
        (feed.path, feed.file_format) for feed in parse_feeds(control.bronze)
    }
    landing_zone = ArchiveRestorer(read_archive(spark, data_dir)).land(
        lambda file: (file.folder, file.file_format) in configured_sources
    )
    return build_run_report(spark, run_pipeline(lake, control, landing_zone))


def bronze_to_gold_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a run after silver, then restart it. Gold is refreshed even though silver has no new rows to load."""
    lake = create_lake_with_copies(
        spark, data_dir, "silver_txns", "watermark_table", sources=["bronze_txns"]
    )
    tables = PipelineTables.named("bronze_txns", "silver_txns", "fraud_metrics")
    control = ControlTables.for_card_feed(spark, CARD_FOLDER, tables)
    initial_stages = ["gold"]
    interrupted_stages = ["silver"]
    restart_stages = ["silver", "gold"]
    for stages in (initial_stages, interrupted_stages, restart_stages):
        raise_first_failure(run_pipeline(lake, control, stages=stages))
    return lake.table("fraud_metrics").read().drop(GOLD_TS)


MERGED_METRICS_SQL = sql.fraud_metrics(sql.merged(sql.cleaned(sql.PENDING_ROWS)))


def silver_overlapping_runs(
    spark: SparkSession,
    data_dir: str,
    slow_run_started_at: datetime = datetime(2024, 5, 21),
) -> DataFrame:
    """Run two concurrent loads of the same job, one of which reads fewer deliveries, while publishing gold.

    Returns the final silver table with the stored watermark. Both match the result of a single load,
    regardless of commit order. ``gold_was_consistent`` confirms that gold, which reads silver by table name,
    exactly matches the metrics of a silver snapshot from before or after one of the loads.
    """
    lake = create_lake_with_copies(spark, data_dir, "silver_txns", "watermark_table")
    load = build_main_load(lake)
    bronze_df = read_table(spark, data_dir, "bronze_txns")
    gold_table = lake.table("fraud_metrics")
    initial_version = load.target.current()

    def run_in_parallel(*steps: Callable) -> list:
        return run_concurrently(spark, lambda step: step(), steps)

    slow_result, full_result, published_df = run_in_parallel(
        lambda: load.merge(
            bronze_df.filter(col(INGESTION_TS) < time_literal(slow_run_started_at))
        ),
        lambda: load.merge(bronze_df),
        lambda: publish(gold_table, FRAUD_METRICS.over(spark.table(load.target.name))),
    )
    # The slow load stores its older watermark last.
    load.store_mark(full_result)
    load.store_mark(slow_result)

    def matches_gold(version: TableVersion) -> bool:
        return FRAUD_METRICS.differences(
            published_df, FRAUD_METRICS.over(load.target.read(version))
        ).isEmpty()

    is_consistent = any(
        run_concurrently(
            spark,
            matches_gold,
            filter(None, (initial_version, slow_result.version, full_result.version)),
        )
    )
    return load.target.read().select(
        *CORE_COLUMNS,
        time_literal(load.marks.of(load.job)).alias("new_mark"),
        lit(is_consistent).alias("gold_was_consistent"),
    )


CONCURRENT_LOAD_SQL = (
    f"SELECT *, true AS gold_was_consistent FROM ({UNINTERRUPTED_LOAD_SQL})"
)


def catalog_layers_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register all layers in the catalog as Parquet and as ORC, load silver, and query statistics by table name."""
    tables = PipelineTables.named(
        "cards.bronze.bronze_txns",
        "cards.silver.silver_txns",
        "cards.gold.fraud_metrics",
    )

    def publish_as(file_format: str) -> DataFrame:
        lake = create_empty_lake(spark, file_format, namespaces=True)
        silver_df = read_table(spark, data_dir, "silver_txns")
        setup_steps = (
            lambda: ControlTables.for_card_feed(spark, CARD_FOLDER, tables).store(lake),
            lambda: lake.table(watermarks.TABLE_NAME).overwrite(
                read_table(spark, data_dir, "watermark_table")
            ),
            lambda: lake.table(tables.bronze).append(
                read_table(spark, data_dir, "bronze_txns")
            ),
            lambda: lake.table(tables.silver).overwrite(
                silver_df, silver_partition_expr(silver_df.schema)
            ),
        )
        run_concurrently(spark, lambda step: step(), setup_steps)
        for stages in (["gold"], ["silver", "gold"]):
            raise_first_failure(
                run_pipeline(lake, ControlTables.load(lake), stages=stages)
            )
        return union_all(
            spark.table(lake.table(name).name).agg(
                lit(file_format).alias("storage_format"),
                lit(layer).alias("layer"),
                count("*").alias("row_count"),
                F.sum("total_amount" if layer == "gold" else "amt").alias(
                    "total_amount"
                ),
            )
            for layer, name in tables._asdict().items()
        )

    return union_all(run_concurrently(spark, publish_as, ("parquet", "orc")))


LAYER_STATS_SQL = f"""
    SELECT * FROM (VALUES ('parquet'), ('orc')) AS formats(storage_format), (
        SELECT 'bronze' AS layer, count(*) AS row_count, sum(amt) AS total_amount FROM bronze_txns
        UNION ALL SELECT 'silver', count(*), sum(amt) FROM {sql.merged(sql.cleaned(sql.PENDING_ROWS))}
        UNION ALL SELECT 'gold', count(*), sum(total_amount) FROM ({MERGED_METRICS_SQL}))"""


def _build_control_rows(
    pipeline_id: int,
    feed: str,
    schema_config: dict,
    business_key: str,
    order_column: str,
    amount_column: str,
    *required_columns: str,
) -> tuple:
    """Build the bronze, silver and gold control rows that load a feed and aggregate it by merchant."""

    def build_job_config(source_schema: str, target_schema: str) -> dict:
        table_config = {
            "source_schema": source_schema,
            "source_table_name": feed,
            "target_schema": target_schema,
            "target_table_name": feed,
        }
        return {"pipeline_id": pipeline_id, "is_active": 1, **table_config}

    source_config = {
        "table_name": feed,
        "source_format": "csv",
        "source_path": f"landing/{feed}",
        "is_active": 1,
        **schema_config,
    }
    cleaning_config = {
        "business_key": business_key,
        "event_ts_column": order_column,
        "tie_breaks": [amount_column, "merchant"],
    }
    cleaning_config |= {
        "required_columns": [business_key, *required_columns],
        "dedupe_strategy": LATEST_EVENT,
        "scd_type": SCD_TYPE_1,
    }
    metrics = {
        "row_count": "count(*)",
        "total_amount": f"sum(try_cast({amount_column} AS double))",
    }
    return (
        source_config
        | {"target_schema": "bronze", "target_table": feed, "write_mode": "append"},
        build_job_config("bronze", "silver") | cleaning_config,
        build_job_config("silver", "gold")
        | {"group_by_columns": ["merchant"], "metrics": metrics},
    )


def mixed_feeds_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load cards (explicit schema) and settlements (inferred schema) per delivery, using shared control tables."""
    feed_configs = {
        "cards": (
            {"column_types": LAYOUT.types},
            "trans_num",
            "event_ts",
            "amt",
            *REQUIRED_COLUMNS,
        ),
        "settlements": ({"infer_types": 1}, "payout_id", "revision", "fee", "merchant"),
    }
    control_rows = (
        _build_control_rows(pipeline_id, feed, *config)
        for pipeline_id, (feed, config) in enumerate(feed_configs.items(), start=1)
    )
    lake = create_empty_lake(spark, namespaces=True)
    ControlTables.from_records(
        spark, dict(zip(SCHEMAS, zip(*control_rows, strict=True), strict=True))
    ).store(lake)
    control = ControlTables.load(lake)

    settlement_files_df = read_table(spark, data_dir, "settlement_files").withColumn(
        "file_format", lit("csv")
    )
    archives = (
        read_archive(spark, data_dir, [CARD_FOLDER]),
        Archive(settlement_files_df, read_table(spark, data_dir, "settlement_lines")),
    )
    restorers = list(map(ArchiveRestorer, archives))
    for delivery_ts in sorted(
        {file.modified_ts for archive in archives for file in archive.files}
    ):
        landing_zone = create_work_dir(spark, "zone")
        for restorer in restorers:
            restorer.land(
                lambda file, delivery_ts=delivery_ts: file.modified_ts == delivery_ts,
                landing_zone,
            )
        results = run_pipeline(lake, control, landing_zone)
        # Until a feed's first delivery, its downstream jobs have no source table, so ignore their failures.
        raise_first_failure(
            result
            for result in results
            if all(lake.table(name).exists() for name in result.job.reads())
        )

    gold_tables = {feed: lake.table(f"gold.{feed}") for feed in feed_configs}
    empty_df = local_frame(
        spark, [], "feed string, merchant string, row_count long, total_amount double"
    )
    published_dfs = (
        table.read().withColumn("feed", lit(feed))
        for feed, table in gold_tables.items()
        if table.exists()
    )
    return union_all([empty_df, *published_dfs]).drop(GOLD_TS)


_PAYOUT_CELL = "any_value(text) FILTER (name = '{}')".format
FEED_TOTALS_SQL = f"""
    WITH {sql.LANDED_ROWS},
    payouts AS (
        SELECT modified_ts, {sql.double(_PAYOUT_CELL("payout_id"))} AS payout_id,
               {_PAYOUT_CELL("merchant")} AS merchant,
               {sql.double(_PAYOUT_CELL("revision"))} AS revision, {sql.double(_PAYOUT_CELL("fee"))} AS fee
        FROM (SELECT *, unnest({sql.csv_fields("header_line")}) AS name, unnest({sql.csv_fields("line")}) AS text
              FROM settlement_lines JOIN settlement_files USING (file_id))
        WHERE text <> '' GROUP BY line_id, modified_ts)
    SELECT 'cards' AS feed, merchant, count(*) AS row_count, sum(amt) AS total_amount
    FROM {sql.cleaned("card_feed", order="ingestion_ts DESC, event_ts DESC, amt, merchant", also="trans_num NOT NULL")}
    GROUP BY merchant
    UNION ALL
    SELECT 'settlements', merchant, count(*), sum(fee)
    FROM (FROM payouts WHERE payout_id IS NOT NULL AND merchant IS NOT NULL
          QUALIFY row_number() OVER (PARTITION BY payout_id
                                     ORDER BY modified_ts DESC, revision DESC, fee, merchant) = 1)
    GROUP BY merchant"""
