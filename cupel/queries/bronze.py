"""Jobs that ingest landing zone files into bronze tables."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnull, lit, struct

from cupel.errors import TableExistsError
from cupel.functions.columns import column
from cupel.functions.parsing import parse_loose_timestamp
from cupel.functions.times import seconds_between, time_literal
from cupel.operators.frames import local_frame, union_all
from cupel.plans.bronze import (
    append_deliveries,
    infer_file_schemas,
    load_with_quarantine,
    split_by_required,
)
from cupel.plans.control import filter_active, parse_feeds
from cupel.plans.jobs import (
    REFUSED,
    SKIPPED,
    WRITTEN,
    JobResult,
    run_stage,
    raise_on_unexpected_failure,
)
from cupel.queries import sql_parts as sql
from cupel.session import run_concurrently, create_work_dir
from cupel.sources.archive import ArchiveRestorer
from cupel.sources.datasets import create_empty_lake, read_archive, read_table
from cupel.sources.landing import (
    INGESTION_TS,
    SOURCE_FILE,
    LandingSource,
    is_metadata_column,
)
from cupel.sources.layouts import FeedLayout
from cupel.sources.tables import WRITE_MODES
from cupel.transactions import INFERRED_LAYOUT, LAYOUT, REQUIRED_COLUMNS

CARD_FOLDER = "landing/cards"

_INGESTED_SCHEMA = """target_table string, source_file string, ingestion_ts timestamp_ntz, id bigint,
    trans_num string, merchant string, category string, amt double, city_pop bigint, is_fraud int,
    event_ts timestamp_ntz, memo string, channel string"""


def land_card_feed(
    spark: SparkSession, data_dir: str, layout: FeedLayout = LAYOUT
) -> LandingSource:
    """Restore all of the dataset's card feed files to a landing zone and return a source for them."""
    landing_zone = ArchiveRestorer(read_archive(spark, data_dir, [CARD_FOLDER])).land()
    return LandingSource(spark, landing_zone, CARD_FOLDER, "csv", layout)


def bronze_ingest_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the files of every active, fully configured feed and write them to its bronze table.

    Returns each feed's rows, even if its write mode prevented the write or a later feed overwrote them.
    """
    feeds = parse_feeds(
        filter_active(read_table(spark, data_dir, "bronze_ingestion_config")).dropna()
    )
    archive = read_archive(spark, data_dir, [feed.path for feed in feeds])
    lake = create_empty_lake(spark)
    restorer = ArchiveRestorer(archive)
    # Feeds read their folders recursively, so each (folder, format) pair needs its own landing zone.
    landing_zones = {
        zone_key: restorer.land(
            lambda file, zone_key=zone_key: (file.folder, file.file_format) == zone_key,
            create_work_dir(spark, "zone"),
        )
        for zone_key in {(file.folder, file.file_format) for file in archive.files}
    }
    jobs = [feed for feed in feeds if (feed.path, feed.file_format) in landing_zones]

    def get_feed_rows(result: JobResult) -> DataFrame:
        feed = result.job
        feed_df = (
            feed.source(lake, landing_zones[feed.path, feed.file_format]).read()
            if result.rows is None
            else result.rows
        )
        return feed_df.withColumn("target_table", lit(feed.target.table))

    results = raise_on_unexpected_failure(
        run_stage(
            lake,
            jobs,
            lambda feed: feed.run(lake, landing_zones[feed.path, feed.file_format]),
        )
    )
    empty_df = local_frame(spark, [], _INGESTED_SCHEMA)
    return union_all([empty_df, *map(get_feed_rows, results)]).select(*empty_df.columns)


INGESTED_ROWS_SQL = f"""
    WITH {sql.LANDED_ROWS}
    SELECT target_table, source_file, ingestion_ts, id, trans_num, merchant, category, amt, city_pop, is_fraud,
           event_ts, memo, channel
    FROM (SELECT * FROM bronze_ingestion_config WHERE is_active = 1 AND COLUMNS(*) IS NOT NULL)
    JOIN landed ON folder = source_path AND file_format = source_format"""


def bronze_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each card feed delivery with schema evolution, then count non-null values per file and column."""
    table = create_empty_lake(spark).table("card_feed")
    append_deliveries(
        land_card_feed(spark, data_dir, replace(LAYOUT, fill_absent=False)), table
    )
    if not table.exists():
        return local_frame(
            spark,
            [],
            "source_file string, column_name string, row_count long, filled_count long",
        )
    bronze_df = table.read()
    non_null_counts = (
        struct(lit(name), count(column(name)))
        for name in bronze_df.columns
        if not is_metadata_column(name)
    )
    return (
        bronze_df.groupBy(SOURCE_FILE)
        .agg(count("*").alias("row_count"), array(*non_null_counts).alias("filled"))
        .select(
            SOURCE_FILE,
            "row_count",
            inline("filled").alias("column_name", "filled_count"),
        )
        .select(SOURCE_FILE, "column_name", "row_count", "filled_count")
    )


NON_NULL_COUNTS_PER_FILE_SQL = f"""
    WITH {sql.LANDED_CELLS},
    files AS (
        SELECT file_id, source_file, count(*) AS row_count,
               (SELECT list(DISTINCT if(name = 'Unnamed: 0', 'id', name)) FROM {sql.HEADER_NAMES}
                WHERE folder = '{CARD_FOLDER}') AS names
        FROM split WHERE folder = '{CARD_FOLDER}' AND line <> '' GROUP BY file_id, source_file),
    filled AS (SELECT file_id, name, count(*) AS n FROM cells WHERE {sql.CELL_MATCHES_TYPE} GROUP BY file_id, name)
    SELECT source_file, name AS column_name, row_count, coalesce(n, 0) AS filled_count
    FROM (SELECT *, unnest(names) AS name FROM files) LEFT JOIN filled USING (file_id, name)"""


def bronze_write_modes(
    spark: SparkSession, data_dir: str, cutoff_ts: datetime = datetime(2024, 5, 1)
) -> DataFrame:
    """Write the newer bronze rows in each write mode, both to a new table and to one holding the older rows."""
    bronze_df = read_table(spark, data_dir, "bronze_txns")
    lake = create_empty_lake(spark)
    is_old = col(INGESTION_TS) < time_literal(cutoff_ts)

    def run_write_case(case: tuple[str, bool]) -> tuple:
        mode, target_existed = case
        table = lake.table(f"{mode}_to_{'existing' if target_existed else 'absent'}")
        if target_existed:
            table.append(bronze_df.filter(is_old))
        try:
            outcome = (
                SKIPPED
                if table.write(bronze_df.filter(~is_old), mode) is None
                else WRITTEN
            )
        except TableExistsError:
            outcome = REFUSED
        return (
            mode,
            target_existed,
            outcome,
            *table.read().agg(count("*"), F.sum("amt"), F.max(INGESTION_TS)).first(),
        )

    return local_frame(
        spark,
        run_concurrently(spark, run_write_case, product(WRITE_MODES, (False, True))),
        """write_mode string, target_existed boolean, outcome string, row_count bigint, total_amount double,
        last_ingestion_ts timestamp_ntz""",
    )


WRITE_MODE_OUTCOMES_SQL = """
    SELECT write_mode, target_existed, outcome, count(ingestion_ts) AS row_count, sum(amt) AS total_amount,
           max(ingestion_ts) AS last_ingestion_ts
    FROM (VALUES ('append', false, 'written', false), ('append', true, 'written', true),
                 ('overwrite', false, 'written', false), ('overwrite', true, 'written', false),
                 ('ignore', false, 'written', false), ('ignore', true, 'skipped', true),
                 ('error', false, 'written', false), ('error', true, 'refused', true))
         AS cases(write_mode, target_existed, outcome, keeps_old)
    LEFT JOIN bronze_txns ON if(ingestion_ts < TIMESTAMP '2024-05-01', keeps_old, outcome = 'written')
    GROUP BY write_mode, target_existed, outcome"""


def landing_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each CSV file, showing where malformed values force a fallback to string."""
    return infer_file_schemas(read_archive(spark, data_dir))


def _narrowest_type(integer_type: str, timestamp_type: str) -> str:
    return f"""CASE WHEN count(text) = 0 THEN 'string'
                    WHEN count({sql.parse_integer("text")}) = count(text) THEN '{integer_type}'
                    WHEN bool_and(regexp_full_match(text, '{sql.DECIMAL_PATTERN}')) THEN 'double'
                    WHEN count({sql.parse_lenient_timestamp("text")}) = count(text) THEN '{timestamp_type}'
                    ELSE 'string' END"""


INFERRED_TYPES_SQL = f"""
    WITH {sql.LANDED_CELLS}
    SELECT source_file, position::INTEGER AS column_no, header.name AS column_name,
           {_narrowest_type("integer", "timestamp")} AS inferred_type, count(text) AS value_count
    FROM {sql.HEADER_NAMES} AS header LEFT JOIN cells USING (file_id, position)
    GROUP BY source_file, position, header.name"""


def bronze_ingest_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the card feed with schema inference and return each stored column's type and non-null count."""
    table = create_empty_lake(spark).table("card_feed")
    bronze_df = table.append(land_card_feed(spark, data_dir, INFERRED_LAYOUT).read())
    column_stats = (
        struct(lit(name), lit(dtype), count(column(name)))
        for name, dtype in bronze_df.dtypes
    )
    return (
        bronze_df.agg(array(*column_stats).alias("described"))
        .select(inline("described").alias("column_name", "data_type", "filled_count"))
        .filter(~col("column_name").isin(INGESTION_TS, SOURCE_FILE))
    )


STORED_TYPES_SQL = f"""
    WITH {sql.LANDED_CELLS}
    SELECT if(header.name = 'Unnamed: 0', 'id', header.name) AS column_name,
           {_narrowest_type("bigint", "timestamp_ntz")} AS data_type, count(text) AS filled_count
    FROM {sql.HEADER_NAMES} AS header LEFT JOIN cells USING (file_id, position)
    WHERE folder = '{CARD_FOLDER}' GROUP BY column_name"""


def landing_bad_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid lines from the landing files into bronze and return the quarantined malformed lines."""
    lake = create_empty_lake(spark)
    quarantine = lake.table("quarantine")
    load_with_quarantine(
        read_archive(spark, data_dir), lake.table("landed_txns"), quarantine
    )
    return quarantine.read()


BAD_LINES_SQL = f"""
    WITH {sql.LANDED_CELLS},
    misfits AS (
        SELECT line_id, arg_min(name, list_position({list(LAYOUT.types)}, name)) AS name
        FROM cells WHERE NOT {sql.CELL_MATCHES_TYPE} GROUP BY line_id),
    judged AS (
        SELECT *, CASE WHEN line = '' THEN 'empty'
                       WHEN file_format = 'json' AND NOT is_object THEN 'broken_json'
                       WHEN len(texts) <> len(names) THEN 'field_count'
                       WHEN name IS NOT NULL THEN 'mistyped' END AS reason
        FROM split LEFT JOIN misfits USING (line_id))
    SELECT line_id, source_file, reason, if(reason = 'mistyped', name, NULL) AS bad_column, line
    FROM judged WHERE reason IS NOT NULL"""


def required_columns_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete and incomplete bronze rows to separate tables; return both with each row's missing columns."""
    lake = create_empty_lake(spark)
    accepted = lake.table("accepted")
    rejected = lake.table("rejected")
    split_by_required(
        read_table(spark, data_dir, "bronze_txns"), REQUIRED_COLUMNS, accepted, rejected
    )
    return union_all([accepted.read(), rejected.read()]).select(
        "trans_num",
        "id",
        "merchant",
        "category",
        SOURCE_FILE,
        isnull("missing").alias("accepted"),
        "missing",
    )


MISSING_COLUMNS_SQL = f"""
    SELECT trans_num, id, merchant, category, source_file, {sql.IS_COMPLETE} AS accepted,
           nullif(concat_ws(',', if(merchant IS NULL, 'merchant', NULL), if(category IS NULL, 'category', NULL),
                            if(id IS NULL, 'id', NULL)), '') AS missing
    FROM bronze_txns"""


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each bronze row's transaction timestamp and compute the offset in seconds from it to ``event_ts``."""
    parsed_ts = parse_loose_timestamp(col("trans_date_trans_time"))
    shift_seconds = seconds_between(col("parsed_ts"), col("event_ts"))
    return (
        read_table(spark, data_dir, "bronze_txns")
        .withColumn("parsed_ts", parsed_ts)
        .select(
            "trans_num",
            "trans_date_trans_time",
            "parsed_ts",
            shift_seconds.alias("shift_seconds"),
        )
    )


PARSED_TIMES_SQL = f"""
    SELECT trans_num, trans_date_trans_time, {sql.parse_lenient_timestamp("trans_date_trans_time")} AS parsed_ts,
           date_diff('second', parsed_ts, date_trunc('second', event_ts)) AS shift_seconds
    FROM bronze_txns"""
