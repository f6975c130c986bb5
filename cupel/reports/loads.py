"""Read-only reports on the backlog after each watermark and the effect of loading it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from cupel.functions.columns import all_of, all_not_null, column
from cupel.functions.times import time_literal
from cupel.operators.dedupe import CleaningRules, Precedence, deduplicate_by_key
from cupel.operators.frames import collect_bounded, local_frame, materialize, union_all
from cupel.operators.ordering import cumulative_over_time
from cupel.plans.control import MAX_JOBS, job_id
from cupel.plans.silver import is_after_watermark
from cupel.plans.watermarks import INITIAL_WATERMARK, with_watermarks
from cupel.sources.landing import INGESTION_TS, SOURCE_FILE
from cupel.transactions import CLEANING


def compute_backlog(
    jobs_df: DataFrame, watermarks_df: DataFrame, bronze: DataFrame
) -> DataFrame:
    """Return the watermark and the pending row and file counts for each silver job that reads ``bronze``.

    All jobs share one scan: bronze is aggregated per file before it is compared with the watermarks.
    """
    job_watermarks_df = with_watermarks(jobs_df, job_id(jobs_df), watermarks_df).select(
        "pipeline_id", "mark"
    )
    job_rows = collect_bounded(job_watermarks_df, MAX_JOBS, "control rows")
    watermarks = sorted({row.mark for row in job_rows}) or [INITIAL_WATERMARK]
    pending_df = (
        bronze.filter(is_after_watermark(watermarks[0]))
        .groupBy(SOURCE_FILE, INGESTION_TS)
        .agg(count("*").alias("rows"))
        .withColumn("mark", explode(array(*map(time_literal, watermarks))))
        .filter(col(INGESTION_TS) > col("mark"))
        .groupBy("mark")
        .agg(
            F.sum("rows").alias("pending_rows"),
            count_distinct(SOURCE_FILE).alias("pending_files"),
            F.min(INGESTION_TS).alias("oldest_pending_ts"),
            F.max(INGESTION_TS).alias("newest_pending_ts"),
        )
    )
    return (
        local_frame(jobs_df.sparkSession, job_rows, job_watermarks_df.schema)
        .join(pending_df, "mark", "left")
        .fillna(0, ["pending_rows", "pending_files"])
        .select("pipeline_id", *pending_df.columns)
    )


def with_match_flag(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Flag each row whose join key exists in ``lookup_df``. Non-null keys in ``lookup_df`` must be unique."""
    lookup_keys_df = lookup_df.select(*join_keys, lit(True).alias(flag_column))
    return df.join(lookup_keys_df, list(join_keys), "left").fillna({flag_column: False})


def preview_merge(
    pending_df: DataFrame,
    silver: DataFrame,
    compared: Sequence[str],
    shown: Sequence[str],
    cleaning: CleaningRules = CLEANING,
) -> DataFrame:
    """Return one row per key the next load would upsert, with the old and new values of the ``shown`` columns.

    ``change`` is ``insert`` for a new key, ``same`` if all ``compared`` columns match, and ``update`` otherwise.
    ``stale`` flags a row that would overwrite a newer one.
    """
    time_column = cleaning.precedence.latest[0]
    source_df = cleaning.apply(
        pending_df.select(*dict.fromkeys((*cleaning.columns, *compared, *shown)))
    ).alias("new")
    target_df = silver.withColumn("_stored", lit(True)).alias("old")
    is_unchanged = all_of(
        column(name, "old").eqNullSafe(column(name, "new")) for name in compared
    )
    return source_df.join(target_df, list(cleaning.keys), "left").select(
        *cleaning.keys,
        when(isnull("_stored"), "insert")
        .when(is_unchanged, "same")
        .otherwise("update")
        .alias("change"),
        *(
            column(name, side).alias(f"{side}_{name}")
            for name in shown
            for side in ("old", "new")
        ),
        coalesce(
            column(time_column, "new") < column(time_column, "old"), lit(False)
        ).alias("stale"),
    )


def reconcile(
    bronze: DataFrame,
    silver: DataFrame,
    watermark: datetime,
    cleaning: CleaningRules = CLEANING,
) -> DataFrame:
    """Count each delivery's rows by their outcome in the next load. The five counts sum to ``bronze_rows``."""
    is_pending = is_after_watermark(watermark)
    is_complete = cleaning.is_complete()
    delivery_counts_df = bronze.groupBy(INGESTION_TS).agg(
        count("*").alias("bronze_rows"),
        count_if(~is_pending).alias("behind_mark"),
        count_if(is_pending & ~is_complete).alias("incomplete"),
        count_if(is_pending & is_complete).alias("competing"),
    )
    # Tie-breakers after the timestamps only choose between rows of the same delivery, so they do not affect counts.
    time_columns = tuple(dict.fromkeys((*cleaning.precedence.latest, INGESTION_TS)))
    candidates_df = bronze.filter(is_pending & is_complete).select(
        *cleaning.keys, *time_columns
    )
    latest_df = deduplicate_by_key(
        candidates_df, cleaning.keys, Precedence(latest=time_columns)
    )
    upsert_counts_df = (
        with_match_flag(latest_df, silver, cleaning.keys, "stored")
        .groupBy(INGESTION_TS)
        .agg(
            count_if("stored").alias("updated"),
            count_if(~col("stored")).alias("inserted"),
        )
    )
    superseded = (col("competing") - col("updated") - col("inserted")).alias(
        "superseded"
    )
    return (
        delivery_counts_df.join(upsert_counts_df, INGESTION_TS, "left")
        .fillna(0, ["updated", "inserted"])
        .select(
            INGESTION_TS,
            "bronze_rows",
            "behind_mark",
            "incomplete",
            superseded,
            "updated",
            "inserted",
        )
    )


def simulate_writes_per_delivery(
    pending_df: DataFrame, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """Return the key and ``ingestion_ts`` of every row that would be written by loading each delivery separately."""
    return (
        pending_df.filter(cleaning.is_complete())
        .select(*cleaning.keys, INGESTION_TS)
        .distinct()
    )


def build_delivery_log(
    bronze: DataFrame,
    silver: DataFrame,
    watermark: datetime,
    cleaning: CleaningRules = CLEANING,
) -> DataFrame:
    """Compute, in a single pass, the run metrics of one load per delivery after the watermark, numbered from 1.

    A key counts as an insert in the first delivery that contains it, unless it already exists in ``silver``,
    and as an update otherwise. A delivery with no complete rows does not advance the watermark, so the next
    run reads and drops its rows again.
    """
    pending_df = bronze.filter(is_after_watermark(watermark))
    is_complete = cleaning.is_complete()
    in_earlier_delivery = F.min(INGESTION_TS).over(
        Window.partitionBy(*cleaning.keys)
    ) < col(INGESTION_TS)
    upsert_counts_df = (
        with_match_flag(
            simulate_writes_per_delivery(pending_df, cleaning),
            silver,
            cleaning.keys,
            "stored",
        )
        .withColumn(
            "updates",
            all_not_null(cleaning.keys) & (col("stored") | in_earlier_delivery),
        )
        .groupBy(INGESTION_TS)
        .agg(
            count_if(~col("updates")).alias("rows_inserted"),
            count_if("updates").alias("rows_updated"),
        )
    )
    delivery_counts_df = pending_df.groupBy(INGESTION_TS).agg(
        count("*").alias("rows"), count_if(~is_complete).alias("incomplete")
    )

    runs_df = materialize(
        delivery_counts_df.join(upsert_counts_df, INGESTION_TS, "left").fillna(
            0, ["rows_inserted", "rows_updated"]
        )
    )
    runs_df = runs_df.withColumns(
        {
            "moves_mark": col("rows") > col("incomplete"),
            "run_no": lit(1),
            "added": col("rows_inserted"),
        }
    )
    cumulative_df = cumulative_over_time(
        runs_df,
        INGESTION_TS,
        dict.fromkeys(("run_no", "rows", "incomplete", "added"), F.sum),
    )
    # Each run reads the cumulative row count minus the total processed when the watermark last advanced (``done``).
    processed = when(
        col("moves_mark"), struct(col(INGESTION_TS).alias("mark"), "rows", "incomplete")
    )
    previous_watermark = coalesce("done.mark", time_literal(watermark))
    return cumulative_over_time(
        cumulative_df.withColumn("done", processed),
        INGESTION_TS,
        {"done": F.max},
        with_own=False,
    ).select(
        col("run_no").cast("int"),
        previous_watermark.alias("mark_before"),
        when(col("moves_mark"), col(INGESTION_TS))
        .otherwise(previous_watermark)
        .alias("mark_after"),
        (col("rows") - zeroifnull("done.rows")).alias("rows_read"),
        (col("incomplete") - zeroifnull("done.incomplete")).alias("rows_dropped"),
        "rows_inserted",
        "rows_updated",
        (col("added") + silver.select(count("*")).scalar()).alias("silver_rows"),
    )


def measure_cleaning_effect(
    bronze: DataFrame, group_column: str, cleaning: CleaningRules = CLEANING
) -> DataFrame:
    """Compare row count, fraud count and total amount per ``group_column`` value before and after cleaning."""
    raw_df = bronze.select(
        *dict.fromkeys((*cleaning.columns, group_column, "is_fraud", "amt"))
    )
    layers = {"raw": raw_df, "clean": cleaning.apply(raw_df)}
    measures = {
        "rows": lit(1),
        "frauds": (col("is_fraud") == 1).cast("int"),
        "amount": col("amt"),
    }
    return (
        union_all(df.withColumn("_layer", lit(layer)) for layer, df in layers.items())
        .groupBy(group_column)
        .agg(
            *(
                coalesce(F.sum(when(col("_layer") == layer, measure)), lit(0)).alias(
                    f"{layer}_{name}"
                )
                for name, measure in measures.items()
                for layer in layers
            )
        )
    )
