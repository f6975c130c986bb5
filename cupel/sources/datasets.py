"""Helpers for datasets: read-only directories that store each table as ``<name>.parquet``."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cupel.operators.upsert import period_of
from cupel.session import run_concurrently, create_work_dir
from cupel.sources.archive import Archive
from cupel.sources.lake import Lake


def _table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(_table_path(data_dir, name))


def read_archive(
    spark: SparkSession, data_dir: str, folders: list[str] | None = None
) -> Archive:
    """Read the dataset's landing file archive, optionally filtered to the given landing folders."""
    files_df = read_table(spark, data_dir, "landing_files")
    if folders is not None:
        files_df = files_df.filter(col("folder").isin(folders))
    return Archive(files_df, read_table(spark, data_dir, "landing_lines"))


def create_empty_lake(
    spark: SparkSession, file_format: str = "parquet", *, namespaces: bool = False
) -> Lake:
    """Create a lake with its own schemas in the shared directory. Like a dataset, it defaults to unqualified names."""
    prefix = f"scratch_{uuid.uuid4().hex[:12]}"
    return Lake(
        spark,
        create_work_dir(spark, "lake"),
        file_format,
        prefix=prefix,
        namespaces=namespaces,
    )


def create_lake_with_copies(
    spark: SparkSession, data_dir: str, *table_names: str, sources: Sequence[str] = ()
) -> Lake:
    """Create a lake with copies of the named dataset tables. ``sources`` are registered in place as read-only."""
    lake = create_empty_lake(spark)

    def add_table(name: str) -> None:
        if name in sources:
            lake.add_source(name, _table_path(data_dir, name))
        else:
            df = read_table(spark, data_dir, name)
            lake.table(name).overwrite(
                df, period_of("event_ts") if "event_ts" in df.columns else None
            )

    run_concurrently(spark, add_table, (*table_names, *sources))
    return lake
