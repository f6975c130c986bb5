"""Silver layer: one clean row per business key, loaded incrementally from bronze using a watermark."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, cached_property
from typing import ClassVar, NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when
from pyspark.sql.types import DateType, StructType, TimestampNTZType

from cupel.errors import JobError
from cupel.functions.columns import all_not_null, column
from cupel.functions.times import time_literal, utc_now
from cupel.operators.dedupe import CleaningRules, Precedence, deduplicate_by_key
from cupel.operators.frames import require_columns, with_ingestion_timestamp
from cupel.operators.upsert import (
    INCOMING,
    STORED,
    MatchRule,
    Merge,
    insert_missing,
    not_older,
    period_of,
    prepare_merge,
    stage_batch,
    upsert,
)
from cupel.plans import watermarks
from cupel.plans.watermarks import INITIAL_WATERMARK, WatermarkStore
from cupel.sources.catalog import TableVersion
from cupel.sources.lake import Lake, TableName
from cupel.sources.landing import INGESTION_TS
from cupel.sources.tables import StagedWrite, Table
from cupel.transactions import CLEANING, REQUIRED_COLUMNS, TIE_BREAKERS

log = logging.getLogger(__name__)

SILVER_TS = "silver_ingestion_ts"
# The deduplication strategy and SCD type that silver jobs support.
LATEST_EVENT, SCD_TYPE_1 = "latest_event_ts", "scd_type_1"


def is_after_watermark(watermark: datetime) -> Column:
    """Return a predicate for bronze rows ingested after the watermark. It is pushed down to the scan."""
    return col(INGESTION_TS) > time_literal(watermark)


def written_at(run_time: datetime, side: str | None = None) -> Column:
    """Return a predicate for silver rows written by the load with the given run time."""
    return column(SILVER_TS, side).eqNullSafe(time_literal(run_time))


def silver_partition_expr(
    schema: StructType, cleaning: CleaningRules = CLEANING, period: str = "month"
) -> Column:
    """Return the partition expression: by ordering column if it is a date or timestamp_ntz, else by ingestion time."""
    order_column = cleaning.precedence.latest[0]
    is_temporal = isinstance(schema[order_column].dataType, TimestampNTZType | DateType)
    return period_of(order_column if is_temporal else INGESTION_TS, period)


@dataclass(frozen=True, eq=False)
class LoadReport:
    """Summary of a load, with its incoming ``batch``, ``merge`` and resulting silver ``version``, if any."""

    run_time: datetime
    mark_before: datetime
    mark_after: datetime
    rows_read: int
    rows_dropped: int
    batch: DataFrame | None = None
    merge: Merge | None = None
    version: TableVersion | None = None

    @property
    def rows_updated(self) -> int:
        return self.merge.updated if self.merge else 0

    @property
    def rows_protected(self) -> int:
        return self.merge.protected if self.merge else 0

    @cached_property
    def rows_inserted(self) -> int:
        return (
            0
            if self.batch is None
            else self.batch.count() - self.rows_updated - self.rows_protected
        )


class _MergeCheckpoint(NamedTuple):
    """Load progress, committed to the target atomically with the data.

    ``through`` is the latest file timestamp merged, and ``last_write`` is the last bronze write that was read.
    """

    through: datetime
    run_time: datetime
    last_write: str | None

    @classmethod
    def of(cls, job: str, target_version: TableVersion | None) -> _MergeCheckpoint:
        if target_version is None or f"silver job {job}" not in target_version.notes:
            return cls(datetime.min, datetime.min, None)
        *timestamps, last_write = target_version.notes[f"silver job {job}"]
        return cls(*map(datetime.fromisoformat, timestamps), last_write)

    def as_note(self, job: str) -> dict[str, list]:
        return {
            f"silver job {job}": [
                self.through.isoformat(),
                self.run_time.isoformat(),
                self.last_write,
            ]
        }


@dataclass(frozen=True)
class SilverLoad:
    """An incremental load for one job and target table.

    An incoming row overwrites the stored row with the same key, even a newer one, unless ``keep_newer`` is set.
    Rows with a null key never match and are inserted. The watermark is committed after the data, so an
    interrupted load can safely be rerun. Concurrent loads of the same job are also supported.

    The table is partitioned by ``period``, and a load only rewrites partitions with changed rows.
    """

    job: str
    target: Table
    marks: WatermarkStore
    cleaning: CleaningRules = CLEANING
    keep_newer: bool = False
    period: str = "month"

    def run(self, bronze: DataFrame | Table) -> LoadReport:
        """Merge the rows after the watermark as one batch, then advance the watermark.

        If ``bronze`` is a table, only files added since the job's last load are read.
        """
        return self.store_mark(self.merge(bronze))

    def merge(self, bronze: DataFrame | Table) -> LoadReport:
        """Merge pending rows without advancing the watermark. This is the first step of ``run``."""
        return self._merge(bronze, self.cleaning.apply)

    def store_mark(self, report: LoadReport) -> LoadReport:
        """Advance the watermark if the load made progress. This is the second step of ``run``."""
        if report.mark_after > report.mark_before:
            self.marks.advance(self.job, report.mark_after)
        return report

    def catch_up(self, bronze: DataFrame | Table) -> LoadReport:
        """Load all pending deliveries in a single merge, with the same result as one ``run`` per delivery."""
        return self.store_mark(self._merge(bronze, self._last_written))

    def backfill(self, bronze_df: DataFrame) -> DataFrame:
        """Insert and return rows at or before the watermark whose keys are missing from silver.

        This recovers late-arriving files with old timestamps, which ``run`` never reads. Existing rows and
        the watermark are unchanged.
        """
        historical_df = bronze_df.filter(~is_after_watermark(self.marks.of(self.job)))
        cleaned_df = self.cleaning.requiring(*self.cleaning.keys).apply(historical_df)
        return insert_missing(
            self.target,
            with_ingestion_timestamp(cleaned_df, SILVER_TS),
            self.cleaning.keys,
        )

    def rewind(self, watermark: datetime) -> None:
        """Make the next load reprocess everything after ``watermark``. Do not call while the job is running."""

        def stage_checkpoint_reset(base: TableVersion) -> StagedWrite:
            previous_checkpoint = _MergeCheckpoint.of(self.job, base)
            merged_through = min(
                previous_checkpoint.through, watermark + datetime.resolution
            )
            commit_metadata = _MergeCheckpoint(
                merged_through, previous_checkpoint.run_time, None
            ).as_note(self.job)
            return replace(self.target.empty_draft(base.schema), notes=commit_metadata)

        if self.target.exists():
            self.target.publish(stage_checkpoint_reset)
        self.marks.reset(self.job, watermark)

    def _last_written(self, pending_df: DataFrame) -> DataFrame:
        """Keep the row per key that sequential loads would leave. Null keys are deduplicated per delivery."""
        keys = self.cleaning.keys
        precedence = self.cleaning.precedence
        leading_sort_cols = (
            (precedence.latest[0], INGESTION_TS) if self.keep_newer else (INGESTION_TS,)
        )
        precedence = replace(
            precedence,
            latest=tuple(dict.fromkeys(leading_sort_cols + precedence.latest)),
        )
        complete_df = pending_df.filter(self.cleaning.is_complete())
        tagged_df = complete_df.withColumn(
            "_delivery", when(~all_not_null(keys), col(INGESTION_TS))
        )
        return deduplicate_by_key(tagged_df, (*keys, "_delivery"), precedence).drop(
            "_delivery"
        )

    def _unread(
        self, bronze: Table, watermark: datetime
    ) -> tuple[DataFrame, str | None]:
        """Return potentially unprocessed rows and the table's last write. A rewound watermark forces a full read."""
        previous_checkpoint = _MergeCheckpoint.of(self.job, self.target.current())
        return bronze.read_after(
            previous_checkpoint.last_write
            if previous_checkpoint.through <= watermark
            else None
        )

    def _merge(
        self, source: DataFrame | Table, clean_batch: Callable[[DataFrame], DataFrame]
    ) -> LoadReport:
        run_time = utc_now()
        watermark = self.marks.of(self.job)
        bronze_df, last_write = (
            self._unread(source, watermark)
            if isinstance(source, Table)
            else (source, None)
        )
        require_columns(bronze_df, (*self.cleaning.columns, INGESTION_TS))

        pending_df = bronze_df.filter(is_after_watermark(watermark))
        is_complete = self.cleaning.is_complete()
        max_ingestion_ts = F.max(when(is_complete, col(INGESTION_TS))).cast("string")
        input_metrics = (
            count("*").alias("read"),
            count_if(~is_complete).alias("dropped"),
            max_ingestion_ts.alias("through"),
        )
        input_observation = Observation()
        output_observation = Observation()
        cleaned_df = with_ingestion_timestamp(
            clean_batch(pending_df.observe(input_observation, *input_metrics)),
            SILVER_TS,
            run_time,
        )
        partition_expr = silver_partition_expr(
            bronze_df.schema, self.cleaning, self.period
        )
        staged_batch = stage_batch(
            self.target,
            cleaned_df.observe(output_observation, count("*").alias("rows")),
            partition_expr,
        )
        if not staged_batch.parts() or not output_observation.get["rows"]:
            # Spark discards observed metrics when it prunes an empty plan branch, so recompute the counts.
            self.target.create(staged_batch.schema)
            return LoadReport(
                run_time,
                watermark,
                watermark,
                *pending_df.agg(*input_metrics[:2]).first(),
            )

        new_watermark = datetime.fromisoformat(input_observation.get["through"])
        report = LoadReport(
            run_time,
            watermark,
            watermark,
            input_observation.get["read"],
            input_observation.get["dropped"],
        )
        merge, version = self._publish(
            staged_batch,
            partition_expr,
            watermark,
            _MergeCheckpoint(new_watermark, run_time, last_write),
        )
        if merge is None:
            log.warning(
                "silver job %s has already merged files later than %s; nothing was loaded",
                self.job,
                new_watermark,
            )
            return report
        batch_df = (
            self.target.read(version)
            if merge.changed is None
            else self.target.read_draft(staged_batch)
        )
        return replace(
            report,
            mark_after=new_watermark,
            batch=batch_df,
            merge=merge,
            version=version,
        )

    def _publish(
        self,
        batch: StagedWrite,
        partition_expr: Column,
        watermark: datetime,
        checkpoint: _MergeCheckpoint,
    ) -> tuple[Merge | None, TableVersion]:
        """Atomically upsert the batch and commit its checkpoint. The merge is None if another load is further ahead."""
        update_condition = (
            not_older(self.cleaning.precedence.latest[0]) if self.keep_newer else None
        )
        commit_metadata, merge = checkpoint.as_note(self.job), None

        def stage_merge(base: TableVersion | None) -> StagedWrite | None:
            nonlocal merge
            merge, is_replayed, previous_checkpoint = (
                None,
                None,
                _MergeCheckpoint.of(self.job, base),
            )
            if previous_checkpoint.through > checkpoint.through:
                # A concurrent load already merged these rows and newer ones, which must not be overwritten.
                return None
            if previous_checkpoint.through > watermark:
                # Part of this batch was already merged. Replace its null-key rows to avoid duplicates.
                is_replayed = column(INGESTION_TS, STORED) > time_literal(watermark)
                if (
                    base.notes.keys() != commit_metadata.keys()
                ):  # Preserve null-key rows written by other jobs.
                    is_replayed &= written_at(previous_checkpoint.run_time, STORED)
            merge = prepare_merge(
                self.target,
                base,
                batch,
                MatchRule(self.cleaning.keys, update_condition, is_replayed),
                partition_expr,
            )
            merge = replace(
                merge,
                draft=replace(
                    merge.draft or self.target.empty_draft(base.schema),
                    notes=commit_metadata,
                ),
            )
            return merge.draft

        version = self.target.publish(stage_merge)
        return merge, version


def merge_batch(
    target: Table, df: DataFrame, cleaning: CleaningRules = CLEANING
) -> Merge:
    """Clean, timestamp and upsert rows without a watermark. New columns are added to the target schema."""
    batch_df = with_ingestion_timestamp(cleaning.apply(df), SILVER_TS)
    return upsert(
        target,
        batch_df,
        MatchRule(cleaning.keys),
        silver_partition_expr(df.schema, cleaning),
    )


def merge_if_better(
    target: Table, df: DataFrame, cleaning: CleaningRules = CLEANING
) -> Merge:
    """Like ``merge_batch``, but updates require strictly higher precedence and key matching is null-safe.

    The merge is idempotent and order-independent: the table keeps the top-ranked row per key across all batches.
    """
    batch_df = with_ingestion_timestamp(cleaning.apply(df), SILVER_TS)
    takes_precedence = cleaning.precedence.rank(
        df.schema, INCOMING
    ) < cleaning.precedence.rank(df.schema, STORED)
    rule = MatchRule(
        cleaning.keys, replaces=takes_precedence, null_keys_match=lit(True)
    )
    return upsert(target, batch_df, rule, silver_partition_expr(df.schema, cleaning))


@dataclass(frozen=True)
class SilverJob:
    """A silver job defined by a control table row. If ``required`` is None, the columns passed to ``run`` apply."""

    stage: ClassVar[str] = "silver"

    name: str
    source: TableName
    target: TableName
    business_key: str | None
    order_column: str | None
    dedupe_strategy: str | None = LATEST_EVENT
    scd_type: str = SCD_TYPE_1
    required: Sequence[str] | None = None
    tie_breaks: Sequence[str] | None = None
    unreadable: str | None = None

    def reads(self) -> Sequence[TableName]:
        return (self.source,)

    def run(
        self, lake: Lake, required_columns: Sequence[str] = REQUIRED_COLUMNS
    ) -> LoadReport:
        if self.unreadable:
            raise JobError(f"{self.unreadable} must be a JSON list of strings")
        if self.dedupe_strategy != LATEST_EVENT:
            raise JobError(
                f"dedupe strategy {self.dedupe_strategy!r} is not {LATEST_EVENT}"
            )
        if self.scd_type != SCD_TYPE_1:
            raise JobError(f"dimension type {self.scd_type!r} is not {SCD_TYPE_1}")
        bronze = lake.source(self.source)
        watermark_store = WatermarkStore(lake.table(watermarks.TABLE_NAME))
        cleaning = self._cleaning(bronze.schema, required_columns)
        return SilverLoad(
            self.name, lake.table(self.target), watermark_store, cleaning
        ).run(bronze)

    def _cleaning(
        self, bronze_schema: StructType, required_columns: Sequence[str]
    ) -> CleaningRules:
        for setting, name in (
            ("business key", self.business_key),
            ("ordering column", self.order_column),
        ):
            if name not in bronze_schema.names:
                raise JobError(f"{setting} {name!r} is no column of the source")
        precedence = Precedence(
            tuple(dict.fromkeys((self.order_column, INGESTION_TS))),
            smallest=TIE_BREAKERS,
        )
        precedence = precedence.within(bronze_schema.names)
        if self.tie_breaks is not None:
            precedence = replace(precedence, smallest=tuple(self.tie_breaks))
        return CleaningRules(
            (self.business_key,),
            precedence,
            tuple(required_columns if self.required is None else self.required),
        )


def seed_watermarks(
    lake: Lake, jobs: Sequence[SilverJob], from_column: str = INGESTION_TS
) -> list[str]:
    """Initialize the watermark of each job that has no watermark row, and return those job names.

    A job starts at the maximum ``from_column`` in its target, or at ``INITIAL_WATERMARK`` if there is none.
    The default is the latest file timestamp in the target. Using ``SILVER_TS``, the time of the last load,
    also skips files that had landed by then but were never loaded.
    """

    @cache
    def get_initial_watermark(target: TableName) -> datetime:
        if not target.table or not (
            lake.table(target).exists() or lake.table(target).is_foreign()
        ):
            return INITIAL_WATERMARK
        target_df = lake.read(target)
        return (
            from_column in target_df.columns
            and target_df.agg(F.max(from_column)).first()[0]
        ) or INITIAL_WATERMARK

    watermark_store = WatermarkStore(lake.table(watermarks.TABLE_NAME))
    existing_watermarks = watermark_store.of_each([job.name for job in jobs])
    initial_watermarks = {
        job.name: get_initial_watermark(job.target)
        for job in jobs
        if job.name not in existing_watermarks
    }
    watermark_store.seed(initial_watermarks)
    return list(initial_watermarks)
