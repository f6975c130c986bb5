"""Bronze layer: raw data ingestion, and validation that quarantines invalid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    struct,
    when,
)
from pyspark.sql.types import StructType

from cupel.errors import JobError
from cupel.functions.columns import failed_rule_names, column
from cupel.functions.parsing import infer_kind
from cupel.functions.records import csv_field_count
from cupel.operators.frames import (
    local_frame,
    require_columns,
    union_all,
    with_columns_evaluated_once,
)
from cupel.session import run_concurrently
from cupel.sources.archive import Archive
from cupel.sources.lake import Lake, TableName
from cupel.sources.landing import (
    INGESTION_TS,
    SOURCE_FILE,
    LandingSource,
    is_metadata_column,
)
from cupel.sources.layouts import (
    ParsedFields,
    FeedLayout,
    parse_csv_fields,
    parse_header,
    parse_json_fields,
    with_field_list,
)
from cupel.sources.storage import StoragePath
from cupel.sources.tables import StagedWrite, Table
from cupel.transactions import LAYOUT

# Temporary column that holds the quarantine record for an invalid line.
_PARSED_LINE_COLUMN = "_quarantined_line"


@dataclass(frozen=True)
class Feed:
    """An ingestion job that loads files of one format from a source path into a bronze table.

    A feed that sets ``types`` or ``infer_types`` uses its own layout; otherwise it uses the pipeline run's layout.
    """

    stage: ClassVar[str] = "bronze"

    name: str | None
    path: str | None
    file_format: str | None
    target: TableName
    write_mode: str | None = "append"
    options: Mapping[str, str] | None = None
    types: Mapping[str, str] | None = None
    infer_types: bool = False
    unreadable: str | None = None

    def reads(self) -> Sequence[TableName]:
        return ()

    def source(
        self, lake: Lake, landing_zone: str | StoragePath, layout: FeedLayout = LAYOUT
    ) -> LandingSource:
        if not self.path or not self.file_format:
            raise JobError("the feed needs a source path and a format")
        if self.unreadable:
            raise JobError(f"{self.unreadable} must be a JSON object of strings")
        if self.types is not None or self.infer_types:
            layout = replace(
                layout, types=self.types or {}, infer_others=self.infer_types
            )
        if (
            layout.infer_others
            and self.write_mode == "append"
            and (version := lake.table(self.target).current())
        ):
            layout = replace(
                layout,
                stored={
                    field.name: field.dataType.simpleString()
                    for field in version.schema
                },
            )
        return LandingSource(
            lake.spark, landing_zone, self.path, self.file_format, layout, self.options
        )

    def run(
        self, lake: Lake, landing_zone: str | StoragePath, layout: FeedLayout = LAYOUT
    ) -> DataFrame | None:
        """Ingest all current source files. If there are none, the table is unchanged, even in overwrite mode.

        Appending the same files again creates duplicate rows, which the silver watermark skips.
        """
        files = self.source(lake, landing_zone, layout).files()
        target = lake.table(self.target)
        return files and target.write(files.read(), self.write_mode)


def append_deliveries(source: LandingSource, table: Table) -> None:
    """Append each delivery of a feed separately. Deliveries are staged concurrently and published oldest first."""
    for staged in run_concurrently(
        table.spark, lambda files: table.stage(files.read()), source.deliveries()
    ):
        table.append_draft(staged)


def split_by_required(
    df: DataFrame, required_cols: Sequence[str], accepted: Table, rejected: Table
) -> None:
    """Append rows with all required values to ``accepted`` and the rest, with a ``missing`` column, to ``rejected``."""
    require_columns(df, required_cols)
    validated_df = df.withColumn(
        "missing",
        failed_rule_names({name: column(name).isNotNull() for name in required_cols}),
    )
    staged_valid, staged_invalid = accepted.stage_split(
        validated_df, col("missing").isNull(), rejected
    )
    rejected.append_draft(staged_invalid)
    accepted.append_draft(_project_draft(staged_valid, df.columns))


def load_with_quarantine(
    archive: Archive, bronze: Table, quarantine: Table, layout: FeedLayout = LAYOUT
) -> None:
    """Append valid lines to bronze as typed rows, and invalid lines to a quarantine table with a reason.

    The first applicable reason is recorded, in this order: ``empty``, ``broken_json``, ``field_count`` and
    ``mistyped``. For ``mistyped``, ``bad_column`` is the first declared column whose value fails type conversion.
    """
    csv_fields = parse_csv_fields(
        archive.lines_of("csv"), archive.csv_headers(), layout
    )
    json_fields = parse_json_fields(archive.lines_of("json"), layout)
    validated_df = union_all(
        [
            _parse_and_validate(
                csv_fields, "field_count", csv_field_count(col("line")) != col("_width")
            ),
            _parse_and_validate(json_fields, "broken_json", col("_record").isNull()),
        ]
    )
    staged_valid, staged_invalid = bronze.stage_split(
        validated_df, isnull(_PARSED_LINE_COLUMN), quarantine
    )
    quarantine.append(
        quarantine.read_draft(staged_invalid).select(f"{_PARSED_LINE_COLUMN}.*")
    )
    bronze.append_draft(
        _project_draft(staged_valid, validated_df.drop(_PARSED_LINE_COLUMN).columns)
    )


def _parse_and_validate(
    fields: ParsedFields, malformed_reason: str, is_malformed: Column
) -> DataFrame:
    """Return each line's typed values together with any validation error, so that it is parsed only once."""
    values = {
        name: value
        for name, value in fields.values().items()
        if not is_metadata_column(name)
    }
    typed_cols = {name: f"_value_{i}" for i, name in enumerate(values)}
    type_errors = (
        when((fields.texts[name] != "") & isnull(typed_cols[name]), name)
        for name in values
        if fields.layout.types.get(name, "string") != "string"
    )
    format_error = when(col("line") == "", "empty").when(is_malformed, malformed_reason)
    validated_df = (
        with_columns_evaluated_once(fields.rows, {"_shape": format_error})
        .withColumns({typed_cols[name]: value for name, value in values.items()})
        .withColumn(
            "bad_column",
            when(isnull("_shape"), coalesce(*type_errors, lit(None).cast("string"))),
        )
        .withColumn(
            "reason", coalesce("_shape", when(isnotnull("bad_column"), "mistyped"))
        )
        .withColumn(
            _PARSED_LINE_COLUMN,
            when(
                isnotnull("reason"),
                struct("line_id", SOURCE_FILE, "reason", "bad_column", "line"),
            ),
        )
    )
    output_cols = (col(typed_cols[name]).alias(name) for name in values)
    return validated_df.select(
        *output_cols,
        col("modified_ts").alias(INGESTION_TS),
        SOURCE_FILE,
        _PARSED_LINE_COLUMN,
    )


def _project_draft(staged: StagedWrite, columns: Sequence[str]) -> StagedWrite:
    return replace(staged, schema=StructType([staged.schema[name] for name in columns]))


def infer_file_schemas(archive: Archive) -> DataFrame:
    """Infer the narrowest type for each column of each CSV file, and count its non-empty values."""
    header_cols = {header: parse_header(header) for header in archive.csv_headers()}
    columns_df = local_frame(
        archive.spark,
        [
            (header, position, name)
            for header, names in header_cols.items()
            for position, name in enumerate(names, 1)
        ],
        "header_line string, column_no int, column_name string",
    )
    text = col("text")
    inferred_df = (
        with_field_list(
            archive.lines_of("csv"), max(map(len, header_cols.values()), default=1)
        )
        .select("file_id", posexplode_outer("_fields").alias("position", "text"))
        .groupBy("file_id", (col("position") + 1).alias("column_no"))
        .agg(
            infer_kind(text).alias("inferred_type"),
            count_if(text != "").alias("value_count"),
        )
    )
    return (
        archive.file_table.filter(col("file_format") == "csv")
        .join(columns_df, "header_line")
        .join(inferred_df, ["file_id", "column_no"], "left")
        .fillna({"inferred_type": "string", "value_count": 0})
        .select(SOURCE_FILE, "column_no", "column_name", "inferred_type", "value_count")
    )
