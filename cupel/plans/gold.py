"""Gold layer: aggregate tables, fully recomputed or incrementally refreshed from silver changes."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from cupel.errors import JobError
from cupel.functions.columns import all_of, column
from cupel.operators.frames import (
    materialize_for_join,
    require_columns,
    with_ingestion_timestamp,
    union_all,
)
from cupel.operators.upsert import Merge
from cupel.sources.lake import Lake, TableName
from cupel.sources.tables import Table

GOLD_TS = "gold_ingestion_ts"
MAX_BROADCAST_GROUPS = 500_000

_SOURCE_VERSION_KEY = "computed from"
# SQLSTATE class for data exceptions caused by invalid values, such as non-numeric text in a sum.
_DATA_EXCEPTION_SQLSTATE_CLASS = "22"


@dataclass(frozen=True)
class Metrics:
    """Grouping columns and Spark SQL aggregates keyed by output name. An empty ``group_by`` aggregates globally.

    Division by zero fails the job, so write ratios as ``try_divide(sum(amt), sum(is_fraud))``.
    """

    group_by: tuple[str, ...]
    aggregates: Mapping[str, str]

    def over(self, rows: DataFrame) -> DataFrame:
        require_columns(rows, self.group_by)
        grouped = rows.groupBy(*map(column, dict.fromkeys(self.group_by)))
        return grouped.agg(
            *(expr(sql).alias(name) for name, sql in self.aggregates.items())
        )

    def differences(self, left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        """Return the groups that are missing from either result or differ beyond floating-point tolerance."""

        def values_match(value: Column) -> Column:
            is_close = F.max(value) - F.min(value) <= 1e-9 * (1 + F.abs(F.max(value)))
            return (count(value) == 0) | ((count(value) == 2) & is_close)

        group_cols = [column(name) for name in self.group_by]
        is_same = (count("*") == 2) & all_of(
            values_match(column(name)) for name in self.aggregates
        )
        comparison_df = (
            left_df.unionByName(right_df)
            .groupBy(*group_cols)
            .agg(is_same.alias("_same"))
        )
        return comparison_df.filter(~col("_same")).select(*group_cols)


# Default gold metrics: transaction and fraud totals per merchant and category.
FRAUD_METRICS = Metrics(
    group_by=("merchant", "category"),
    aggregates={
        "total_txn_count": "count(*)",
        "fraud_txn_count": "sum(is_fraud)",
        "total_amount": "sum(amt)",
        "fraud_amount": "sum(case when is_fraud = 1 then amt else 0 end)",
    },
)


def publish(table: Table, result_df: DataFrame) -> DataFrame:
    """Overwrite the table's data and schema, adding ``GOLD_TS``. Return the stored rows without that column."""
    return table.overwrite(with_ingestion_timestamp(result_df, GOLD_TS)).drop(GOLD_TS)


@dataclass(frozen=True)
class GoldJob:
    """A gold job defined by a control table row. ``metrics`` is None if the row's JSON is invalid."""

    stage: ClassVar[str] = "gold"

    name: str
    source: TableName
    target: TableName
    metrics: Metrics | None

    def reads(self) -> Sequence[TableName]:
        return (self.source,)

    def run(self, lake: Lake, sources: Lake | None = None) -> DataFrame:
        """Overwrite the target in ``lake``, reading from ``sources`` if given and from ``lake`` otherwise."""
        if self.metrics is None:
            raise JobError(
                "grouping and metrics must be a JSON list and a non-empty JSON object of strings"
            )
        source_df = (sources or lake).read(self.source)
        try:
            return publish(lake.table(self.target), self.metrics.over(source_df))
        except PySparkException as error:
            if isinstance(error, AnalysisException) or (
                error.getSqlState() or ""
            ).startswith(_DATA_EXCEPTION_SQLSTATE_CLASS):
                raise JobError(f"the metrics cannot be computed: {error}") from error
            raise


def refresh_gold(
    gold: Table,
    silver: Table,
    metrics: Metrics = FRAUD_METRICS,
    merges: Sequence[Merge | None] = (),
) -> DataFrame:
    """Refresh gold from silver and return the keys of the recomputed groups.

    Gold records the silver version it was computed from. If ``merges`` covers every write since that version,
    only groups with inserted or replaced rows are recomputed and timestamped, and empty groups are removed.
    Groups are recomputed from their rows rather than adjusted by deltas, so any aggregate is supported.
    Any other write, a missing gold table or a changed definition triggers a full refresh.
    """
    silver_version = silver.current()
    gold_version = gold.current()
    silver_df = silver.read(silver_version)
    group_cols = [column(name) for name in metrics.group_by]
    definition = [
        str(silver.location),
        list(metrics.group_by),
        dict(metrics.aggregates),
    ]
    *stored_definition, last_processed_version = (
        gold_version.notes.get(_SOURCE_VERSION_KEY, [None]) if gold_version else [None]
    )
    merges = [
        merge for merge in merges if merge and merge.draft and merge.changed is not None
    ]

    def overwrite_gold(result_df: DataFrame) -> DataFrame:
        staged_write = replace(
            gold.stage_all(result_df),
            notes={_SOURCE_VERSION_KEY: [*definition, silver_version.number]},
        )
        return gold.read(gold.publish(lambda base: staged_write))

    version_lag = (
        silver_version.number - last_processed_version
        if stored_definition == definition
        else -1
    )
    if version_lag == 0:
        return silver_df.select(*group_cols).limit(0)
    if (
        not group_cols
        or version_lag < 0
        or {merge.base for merge in merges}
        != set(range(last_processed_version, silver_version.number))
    ):
        return overwrite_gold(
            with_ingestion_timestamp(metrics.over(silver_df), GOLD_TS)
        ).select(*group_cols)

    changed_keys_df = union_all(
        merge.changed.select(*group_cols) for merge in merges
    ).distinct()
    affected_groups = materialize_for_join(
        changed_keys_df.select(struct(*group_cols).alias("_touched"))
    )
    affected_df = affected_groups.join_side(MAX_BROADCAST_GROUPS)
    is_affected = struct(*group_cols) == col("_touched")
    if affected_groups.count <= MAX_BROADCAST_GROUPS:
        recomputed_df = metrics.over(
            silver_df.join(affected_df, is_affected, "left_semi")
        )
    else:
        # Aggregate first to keep the rows of skewed groups out of the join's shuffle.
        recomputed_df = metrics.over(silver_df).join(
            affected_df, is_affected, "left_semi"
        )
    unchanged_df = gold.read(gold_version).join(affected_df, is_affected, "left_anti")
    overwrite_gold(
        unchanged_df.unionByName(with_ingestion_timestamp(recomputed_df, GOLD_TS))
    )
    return affected_groups.rows.select("_touched.*")
