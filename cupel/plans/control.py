"""The three control tables that configure ingestion, cleaning and aggregation."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    explode,
    forall,
    isnull,
    lit,
    size,
    split,
)
from pyspark.sql.types import StructType

from cupel.errors import JobError
from cupel.functions.columns import failed_rule_names
from cupel.functions.records import json_string_entries, json_string_list
from cupel.operators.frames import (
    collect_bounded,
    local_frame,
    require_columns,
    union_all,
    with_missing_columns,
)
from cupel.plans.bronze import Feed
from cupel.plans.gold import FRAUD_METRICS, GoldJob, Metrics
from cupel.plans.silver import LATEST_EVENT, SCD_TYPE_1, SilverJob
from cupel.session import run_concurrently
from cupel.sources.lake import Lake, TableName
from cupel.sources.tables import WRITE_MODES

NAMESPACE = "config"
MAX_JOBS = 100_000

_COMMON_JOB_SCHEMA = """pipeline_id bigint not null, source_table_name string, source_catalog string,
    source_schema string, target_catalog string, target_schema string, target_table_name string"""

# The control tables in stage order, with their declared schemas.
SCHEMAS = {
    "bronze_ingestion_config": """table_name string, source_format string, source_path string,
        target_catalog string, target_schema string, target_table string, write_mode string, is_active int""",
    "bronze_to_silver_config": f"""{_COMMON_JOB_SCHEMA}, business_key string, dedupe_strategy string,
        event_ts_column string, scd_type string not null, is_active int""",
    "silver_to_gold_config": f"""{_COMMON_JOB_SCHEMA}, group_by_columns string not null, metrics string not null,
        is_active int not null""",
}

# Optional columns for feeds whose layout differs from the pipeline run's. The string columns contain JSON.
OPTIONAL_SETTINGS = {
    "bronze_ingestion_config": {
        "reader_options": "string",
        "column_types": "string",
        "infer_types": "int",
    },
    "bronze_to_silver_config": {"required_columns": "string", "tie_breaks": "string"},
    "silver_to_gold_config": {},
}

_SOURCE_COLUMNS = ("source_catalog", "source_schema", "source_table_name")
_TARGET_COLUMNS = ("target_catalog", "target_schema", "target_table_name")
_FEED_TARGET_COLUMNS = ("target_catalog", "target_schema", "target_table")


class PipelineTables(NamedTuple):
    """The bronze, silver and gold table names for one feed."""

    bronze: TableName
    silver: TableName
    gold: TableName

    @classmethod
    def named(cls, *qualified_names: str) -> PipelineTables:
        return cls(*map(TableName.parse, qualified_names))


STANDARD_TABLES = PipelineTables.named(
    "bronze.card_feed", "silver.card_txns", "gold.fraud_metrics"
)


def filter_active(config: DataFrame) -> DataFrame:
    """Return the active config rows. A null ``is_active`` is treated as inactive."""
    return config.filter(col("is_active") == 1)


def job_id(config: DataFrame) -> Column:
    """Return a silver or gold job's id as a string, or ``<source>_to_<target>`` if there is no id column."""
    if "pipeline_id" in config.columns:
        return col("pipeline_id").cast("string")
    return concat(
        concat_ws(".", *_SOURCE_COLUMNS), lit("_to_"), concat_ws(".", *_TARGET_COLUMNS)
    )


def _table_name(row: Row, name_cols: Sequence[str]) -> TableName:
    return TableName(*(row[name] for name in name_cols))


def _collect_sorted_jobs(config: DataFrame) -> list[Row]:
    """Collect config rows sorted by job id, so jobs that share a target run in a deterministic order."""
    rows = collect_bounded(
        config.withColumn("job", job_id(config)), MAX_JOBS, "control rows"
    )
    return sorted(rows, key=lambda row: (len(row.job), row.job))


def _with_settings(
    config: DataFrame, table: str, parse: Callable[[Column], Column]
) -> DataFrame:
    """Add missing optional settings, parse the JSON ones, and list any that fail to parse in ``unreadable``."""
    json_cols = [
        name
        for name, data_type in OPTIONAL_SETTINGS[table].items()
        if data_type == "string"
    ]
    parse_errors = failed_rule_names(
        {name: isnull(name) | parse(col(name)).isNotNull() for name in json_cols}
    )
    settings_df = with_missing_columns(config, OPTIONAL_SETTINGS[table]).withColumn(
        "unreadable", parse_errors
    )
    return settings_df.withColumns({name: parse(col(name)) for name in json_cols})


def parse_feeds(config: DataFrame) -> list[Feed]:
    """Parse ``bronze_ingestion_config`` rows into feeds, sorted by name."""
    rows = collect_bounded(
        _with_settings(config, "bronze_ingestion_config", json_string_entries),
        MAX_JOBS,
        "control rows",
    )
    return [
        Feed(
            name=row.table_name,
            path=row.source_path,
            file_format=row.source_format,
            target=_table_name(row, _FEED_TARGET_COLUMNS),
            write_mode=row.write_mode,
            options=dict(row.reader_options or ()),
            types=None if row.column_types is None else dict(row.column_types),
            infer_types=row.infer_types == 1,
            unreadable=row.unreadable,
        )
        for row in sorted(rows, key=lambda row: row.table_name or "")
    ]


def parse_silver_jobs(config: DataFrame) -> list[SilverJob]:
    """The jobs that rows of ``bronze_to_silver_config`` describe."""
    return [
        SilverJob(
            name=row.job,
            source=_table_name(row, _SOURCE_COLUMNS),
            target=_table_name(row, _TARGET_COLUMNS),
            business_key=row.business_key,
            order_column=row.event_ts_column,
            dedupe_strategy=row.dedupe_strategy,
            scd_type=row.scd_type,
            required=row.required_columns,
            tie_breaks=row.tie_breaks,
            unreadable=row.unreadable,
        )
        for row in _collect_sorted_jobs(
            _with_settings(config, "bronze_to_silver_config", json_string_list)
        )
    ]


def _with_parsed_metrics(config: DataFrame) -> DataFrame:
    """Parse the gold config's two JSON columns. Values that fail to parse become null."""
    return config.withColumns(
        {
            "group_by_columns": json_string_list(col("group_by_columns")),
            "metrics": json_string_entries(col("metrics")),
        }
    )


def parse_gold_jobs(config: DataFrame) -> list[GoldJob]:
    """Parse ``silver_to_gold_config`` rows into gold jobs. The target table defaults to ``gold_<id>``."""

    def build_job(row: Row) -> GoldJob:
        is_valid = row.group_by_columns is not None and row.metrics
        metrics = (
            Metrics(tuple(row.group_by_columns), dict(row.metrics))
            if is_valid
            else None
        )
        target = _table_name(row, _TARGET_COLUMNS)._replace(
            table=row.target_table_name or f"gold_{row.job}"
        )
        return GoldJob(row.job, _table_name(row, _SOURCE_COLUMNS), target, metrics)

    return [
        build_job(row) for row in _collect_sorted_jobs(_with_parsed_metrics(config))
    ]


@dataclass(frozen=True, eq=False)
class ControlTables:
    """The three control tables as DataFrames."""

    bronze: DataFrame
    silver: DataFrame
    gold: DataFrame

    @classmethod
    def load(cls, lake: Lake) -> ControlTables:
        return cls(*(lake.table(f"{NAMESPACE}.{name}").read() for name in SCHEMAS))

    @classmethod
    def from_records(
        cls, spark: SparkSession, tables: Mapping[str, Sequence[Mapping[str, Any]]]
    ) -> ControlTables:
        """Build the control tables from dict records. Missing settings are null; lists and dicts become JSON."""
        if unknown := sorted(tables.keys() - SCHEMAS.keys()):
            raise JobError(
                f"{unknown[0]!r} is not one of the control tables {', '.join(SCHEMAS)}"
            )

        def build_df(name: str) -> DataFrame:
            schema = _declared_schema(name).toNullable()
            return local_frame(
                spark,
                [_as_row(record, schema.names) for record in tables.get(name, ())],
                schema,
            )

        return cls(*map(build_df, SCHEMAS))

    @classmethod
    def for_card_feed(
        cls, spark: SparkSession, path: str, tables: PipelineTables = STANDARD_TABLES
    ) -> ControlTables:
        """Configure the standard pipeline: card transaction CSVs, deduplicated by trans_num, to fraud metrics."""

        def common_fields(source: TableName, target: TableName) -> tuple:
            return 1, source.table, source.catalog, source.schema, *target

        metrics_json = map(
            json.dumps, (FRAUD_METRICS.group_by, FRAUD_METRICS.aggregates)
        )
        rows = (
            ("cards", "csv", path, *tables.bronze, "append", 1),
            (
                *common_fields(tables.bronze, tables.silver),
                "trans_num",
                LATEST_EVENT,
                "event_ts",
                SCD_TYPE_1,
                1,
            ),
            (*common_fields(tables.silver, tables.gold), *metrics_json, 1),
        )
        return cls(
            *(
                local_frame(spark, [row], ddl)
                for row, ddl in zip(rows, SCHEMAS.values(), strict=True)
            )
        )

    def store(self, lake: Lake) -> None:
        """Overwrite the lake's control tables. Nothing is written if any row is missing a required value."""
        configs = zip((self.bronze, self.silver, self.gold), SCHEMAS, strict=True)
        typed_dfs = {name: _cast_to_declared_schema(df, name) for df, name in configs}
        run_concurrently(
            lake.spark,
            lambda name: lake.table(f"{NAMESPACE}.{name}").overwrite(typed_dfs[name]),
            typed_dfs,
        )

    def active_jobs(self) -> DataFrame:
        """Return the stage, id, source and target of every active job."""

        def list_jobs(
            stage: str,
            config: DataFrame,
            job: Column,
            source: Column,
            target: Sequence[str],
        ) -> DataFrame:
            return filter_active(config).select(
                lit(stage).alias("stage"),
                job.alias("job"),
                source.alias("source_name"),
                concat_ws(".", *target).alias("target_name"),
            )

        return union_all(
            [
                list_jobs(
                    "bronze",
                    self.bronze,
                    col("table_name"),
                    col("source_path"),
                    _FEED_TARGET_COLUMNS,
                ),
                list_jobs(
                    "silver",
                    self.silver,
                    job_id(self.silver),
                    concat_ws(".", *_SOURCE_COLUMNS),
                    _TARGET_COLUMNS,
                ),
                list_jobs(
                    "gold",
                    self.gold,
                    job_id(self.gold),
                    concat_ws(".", *_SOURCE_COLUMNS),
                    _TARGET_COLUMNS,
                ),
            ]
        )

    def source_columns(self, lake: Lake) -> dict[str, list[str]]:
        """Return the column names of each job's source table, skipping tables that do not exist."""
        columns = {}
        for source in {
            job.source
            for job in (*parse_silver_jobs(self.silver), *parse_gold_jobs(self.gold))
        }:
            with suppress(JobError):
                columns[source.table] = lake.source(source).schema.names
        return columns

    def faulty_settings(self, source_columns: Mapping[str, Sequence[str]]) -> DataFrame:
        """Return the stage, job and name of every invalid setting, including those of inactive jobs.

        ``source_columns`` maps existing source tables to their columns. For any other source, such as
        one that an upstream stage has not written yet, any column name is accepted.
        """

        def is_source_column(name: Column) -> Column:
            is_valid = name.isNotNull()
            for table, columns in source_columns.items():
                is_valid &= ~col("source_table_name").eqNullSafe(table) | name.isin(
                    *columns
                )
            return is_valid

        def validate(
            stage: str, config: DataFrame, job: Column, **rules: Column
        ) -> DataFrame:
            invalid_settings = explode(split(failed_rule_names(rules), ","))
            return config.select(
                lit(stage).alias("stage"),
                job.alias("job"),
                invalid_settings.alias("setting"),
            )

        bronze_errors = validate(
            "bronze",
            self.bronze,
            col("table_name"),
            write_mode=col("write_mode").isin(*WRITE_MODES),
        )
        silver_errors = validate(
            "silver",
            self.silver,
            job_id(self.silver),
            dedupe_strategy=col("dedupe_strategy") == LATEST_EVENT,
            scd_type=col("scd_type") == SCD_TYPE_1,
            business_key=is_source_column(col("business_key")),
            event_ts_column=is_source_column(col("event_ts_column")),
        )
        gold_errors = validate(
            "gold",
            _with_parsed_metrics(self.gold),
            job_id(self.gold),
            group_by_columns=forall("group_by_columns", is_source_column),
            metrics=size("metrics") > 0,
        )
        return union_all([bronze_errors, silver_errors, gold_errors])


def _as_row(record: Mapping[str, Any], columns: Sequence[str]) -> list:
    if unknown := sorted(record.keys() - set(columns)):
        raise JobError(
            f"{unknown[0]!r} is not one of the settings {', '.join(columns)}"
        )
    return [
        json.dumps(value) if isinstance(value, list | dict) else value
        for value in map(record.get, columns)
    ]


def _declared_schema(name: str) -> StructType:
    return StructType.fromDDL(
        ", ".join([SCHEMAS[name], *map(" ".join, OPTIONAL_SETTINGS[name].items())])
    )


def _cast_to_declared_schema(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns and cast them to their types. The id and optional settings may be omitted."""
    omitted_cols = {"pipeline_id", *OPTIONAL_SETTINGS[name]}.difference(df.columns)
    fields = [
        field for field in _declared_schema(name) if field.name not in omitted_cols
    ]
    require_columns(df, (field.name for field in fields))
    not_null_rules = {
        field.name: col(field.name).isNotNull()
        for field in fields
        if not field.nullable
    }
    if not_null_rules and (
        violation := df.select(failed_rule_names(not_null_rules).alias("names"))
        .dropna()
        .first()
    ):
        raise JobError(f"{name} has a row without {violation.names}")
    return df.select(*(col(field.name).cast(field.dataType) for field in fields))
