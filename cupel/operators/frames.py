"""DataFrame utilities, including the size checks that guard every collect and broadcast."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import array, broadcast, inline, lit, struct
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from cupel.errors import JobError
from cupel.functions.columns import column
from cupel.functions.times import as_utc, time_literal, utc_now
from cupel.session import create_work_dir

MAX_ROWS_IN_PLAN = 100_000


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which embeds the rows in the query plan and avoids Python tasks."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def require_columns(rows: DataFrame, columns: Iterable[str | None]) -> None:
    """Raise ``JobError`` if any of the columns is missing. Names are case-sensitive."""
    missing_columns = [
        name for name in dict.fromkeys(columns) if name not in rows.columns
    ]
    if missing_columns:
        raise JobError(
            f"the source has no column {', '.join(map(repr, missing_columns))}"
        )


def with_missing_columns(rows: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Add each missing column in ``types`` as a typed null column."""
    missing_columns = {
        name: lit(None).cast(dtype)
        for name, dtype in types.items()
        if name not in rows.columns
    }
    return rows.withColumns(missing_columns)


def with_utc_times(rows: DataFrame) -> DataFrame:
    """Convert an external source's ``timestamp`` columns to ``timestamp_ntz`` in UTC."""
    return rows.withColumns(
        {
            name: as_utc(column(name))
            for name, dtype in rows.dtypes
            if dtype == "timestamp"
        }
    )


def with_columns_evaluated_once(
    rows: DataFrame, values: Mapping[str, Column]
) -> DataFrame:
    """Add columns that are evaluated exactly once per row, for expensive expressions such as parsing.

    With ``withColumns``, Spark inlines an expression into every downstream filter that references the
    column. Generator output is not inlined.
    """
    values_struct = struct(*(expr.alias(name) for name, expr in values.items()))
    return rows.select("*", inline(array(values_struct))) if values else rows


def with_ingestion_timestamp(
    rows: DataFrame, name: str, run_time: datetime | None = None
) -> DataFrame:
    """Add an ingestion timestamp column set to ``run_time``, which defaults to the current UTC time."""
    return rows.withColumn(name, time_literal(run_time or utc_now()))


def collect_bounded(rows: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small metadata DataFrame to the driver, raising ``JobError`` if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise JobError(f"more than {limit:,} {description}")
    return collected


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so the result survives executor loss."""
    path = str(create_work_dir(rows.sparkSession, "rows") / "parquet")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class MaterializedFrame(NamedTuple):
    """A materialized DataFrame and its row count."""

    rows: DataFrame
    count: int

    def join_side(self, max_broadcast_rows: int) -> DataFrame:
        """Return the DataFrame, with a broadcast hint if it has at most ``max_broadcast_rows`` rows."""
        return broadcast(self.rows) if self.count <= max_broadcast_rows else self.rows


def materialize_for_join(rows: DataFrame) -> MaterializedFrame:
    """Materialize a join input of unknown size: in the query plan if small, otherwise in shared storage."""
    arrow_table = rows.limit(MAX_ROWS_IN_PLAN + 1).toArrow()
    if arrow_table.num_rows <= MAX_ROWS_IN_PLAN:
        return MaterializedFrame(
            rows.sparkSession.createDataFrame(arrow_table, rows.schema),
            arrow_table.num_rows,
        )
    materialized_df = materialize(rows)
    return MaterializedFrame(materialized_df, materialized_df.count())


def ensure_parallelism(rows: DataFrame, key: str) -> DataFrame:
    """Repartition across all cores before expensive per-row work, unless there are already enough partitions."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows
        if 2 * rows.rdd.getNumPartitions() > parallelism
        else rows.repartition(parallelism, key)
    )
