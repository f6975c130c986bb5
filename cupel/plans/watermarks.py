"""Watermarks for silver jobs: the timestamp of the latest bronze file each job has merged."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from cupel.functions.times import time_literal
from cupel.operators.frames import local_frame
from cupel.sources.catalog import TableVersion
from cupel.sources.tables import StagedWrite, Table

TABLE_NAME = "config.watermark_table"
SCHEMA = "pipeline_id string, last_ingestion_ts timestamp_ntz"
# Watermark for a job that has not processed any data yet.
INITIAL_WATERMARK = datetime(1900, 1, 1)


def get_current_watermark(watermarks_df: DataFrame, job: str) -> datetime:
    """Return the job's latest watermark, or ``INITIAL_WATERMARK`` if it has none."""
    timestamps_df = (
        watermarks_df.filter(col("pipeline_id") == job)
        .select("last_ingestion_ts")
        .dropna()
    )
    latest_row = timestamps_df.orderBy(desc("last_ingestion_ts")).first()
    return latest_row.last_ingestion_ts if latest_row else INITIAL_WATERMARK


def with_watermarks(
    jobs_df: DataFrame, job_col: Column, watermarks_df: DataFrame
) -> DataFrame:
    """Add a ``mark`` column with the current watermark of each row's job."""
    latest_df = watermarks_df.groupBy(col("pipeline_id").alias("_job")).agg(
        F.max("last_ingestion_ts").alias("mark")
    )
    joined_df = jobs_df.join(latest_df, job_col == col("_job"), "left").drop("_job")
    return joined_df.withColumn(
        "mark", coalesce("mark", time_literal(INITIAL_WATERMARK))
    )


class WatermarkStore:
    """Reads and updates the watermark table, which is created on first write."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self._rows(self.table.current())

    def of(self, job: str) -> datetime:
        return get_current_watermark(self.read(), job)

    def of_each(self, jobs: list[str]) -> dict[str, datetime]:
        """Return the watermark of each given job that has a row, even if its timestamp is null."""
        watermarks_df = self.read().filter(col("pipeline_id").isin(jobs))
        latest_df = watermarks_df.groupBy("pipeline_id").agg(F.max("last_ingestion_ts"))
        return {
            job: watermark or INITIAL_WATERMARK
            for job, watermark in latest_df.collect()
        }

    def advance(self, job: str, watermark: datetime) -> None:
        """Replace the job's earlier watermarks. Later ones are kept, so a load never moves the watermark back."""
        self._store(
            job, watermark, keeping=col("last_ingestion_ts") > time_literal(watermark)
        )

    def reset(self, job: str, watermark: datetime) -> None:
        """Replace all of the job's watermarks, including later ones."""
        self._store(job, watermark, keeping=lit(False))

    def seed(self, initial_watermarks: Mapping[str, datetime]) -> None:
        """Insert initial watermarks, skipping jobs that already have a row at write time."""
        if not initial_watermarks and self.table.exists():
            return
        seed_df = local_frame(self.table.spark, initial_watermarks.items(), SCHEMA)

        def stage_missing_watermarks(base: TableVersion | None) -> StagedWrite:
            existing_df = self._rows(base)
            return self._stage(
                existing_df.union(seed_df.join(existing_df, "pipeline_id", "left_anti"))
            )

        self.table.publish(stage_missing_watermarks)

    def _store(self, job: str, watermark: datetime, keeping: Column) -> None:
        should_keep = ~col("pipeline_id").eqNullSafe(job) | keeping
        new_row_df = local_frame(self.table.spark, [(job, watermark)], SCHEMA)
        self.table.publish(
            lambda base: self._stage(
                self._rows(base).filter(should_keep).union(new_row_df)
            )
        )

    def _rows(self, version: TableVersion | None) -> DataFrame:
        if version is None:
            return local_frame(self.table.spark, [], SCHEMA)
        return self.table.read(version).select("pipeline_id", "last_ingestion_ts")

    def _stage(self, df: DataFrame) -> StagedWrite:
        """Stage the rows as a single file, since the table only has about one row per job."""
        return self.table.stage_all(df.coalesce(1))
