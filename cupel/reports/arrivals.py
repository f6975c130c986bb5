"""Report late-arriving files that a watermark on file modification time would skip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, when

from cupel.functions.columns import all_not_null
from cupel.functions.times import time_literal
from cupel.operators.dedupe import CleaningRules
from cupel.operators.frames import materialize
from cupel.plans.watermarks import INITIAL_WATERMARK
from cupel.sources.archive import Archive
from cupel.sources.landing import SOURCE_FILE
from cupel.sources.layouts import FeedLayout, parse_csv_fields
from cupel.transactions import CLEANING, LAYOUT


def find_missed_files(
    archive: Archive,
    arrivals: DataFrame,
    layout: FeedLayout = LAYOUT,
    cleaning: CleaningRules = CLEANING,
) -> DataFrame:
    """Flag the CSV files that would be skipped if a load ran after every arrival, and count their lost keys.

    ``arrivals`` maps ``file_id`` to ``arrived_ts``; unlisted files default to their modification time. A file is
    missed if another file with a complete row and the same or a later modification time arrived strictly earlier.
    Its keys are lost unless they also appear in a file that is not missed. Lines are parsed once and aggregated
    to one row per file and key.
    """
    keys = list(cleaning.keys)
    modified_ts = col("modified_ts")
    fields = parse_csv_fields(archive.lines_of("csv"), archive.csv_headers(), layout)
    values = fields.values()
    parsed_df = fields.rows.select(
        "file_id", *(values[name].alias(name) for name in {*keys, *cleaning.required})
    )
    key_counts = materialize(
        parsed_df.filter(cleaning.is_complete()).groupBy("file_id", *keys).count()
    )
    files = (
        archive.file_table.join(
            arrivals.select("file_id", "arrived_ts"), "file_id", "left"
        )
        .join(
            key_counts.groupBy("file_id").agg(F.sum("count").alias("complete_rows")),
            "file_id",
            "left",
        )
        .withColumn("arrived_ts", coalesce("arrived_ts", modified_ts))
    )
    files_with_watermark = files.join(_watermarks_before_arrival(files), "arrived_ts")
    flagged_files = materialize(
        files_with_watermark.withColumn("missed", modified_ts <= col("mark_at_arrival"))
    )
    flagged_keys = key_counts.filter(all_not_null(keys)).join(
        flagged_files.select("file_id", "missed"), "file_id"
    )
    lost_keys = flagged_keys.filter("missed").join(
        flagged_keys.filter("NOT missed"), keys, "left_anti"
    )
    return (
        flagged_files.join(
            lost_keys.groupBy("file_id").agg(count("*").alias("lost_keys")),
            "file_id",
            "left",
        )
        .fillna(0, ["complete_rows", "lost_keys"])
        .select(
            SOURCE_FILE,
            modified_ts,
            "arrived_ts",
            "mark_at_arrival",
            "missed",
            "complete_rows",
            "lost_keys",
        )
    )


def _watermarks_before_arrival(files: DataFrame) -> DataFrame:
    """Return the watermark in effect just before each arrival time.

    The running maximum is partitioned by day, so the unpartitioned window only processes one row per day.
    """

    def max_over_preceding(order_column: str, *partition_columns: str) -> Column:
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(window)

    max_loaded_ts = F.max(when(col("complete_rows") > 0, col("modified_ts"))).alias(
        "newest"
    )
    max_per_arrival = files.groupBy(
        col("arrived_ts").cast("date").alias("day"), "arrived_ts"
    ).agg(max_loaded_ts)
    max_per_day = max_per_arrival.groupBy("day").agg(F.max("newest").alias("newest"))
    day_start_watermarks = max_per_day.select(
        "day", max_over_preceding("day").alias("carried")
    )
    watermark = coalesce(
        greatest(max_over_preceding("arrived_ts", "day"), "carried"),
        time_literal(INITIAL_WATERMARK),
    )
    return max_per_arrival.join(day_start_watermarks, "day").select(
        "arrived_ts", watermark.alias("mark_at_arrival")
    )
