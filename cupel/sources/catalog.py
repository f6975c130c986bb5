"""Registers tables in the Spark catalog as standard external tables that can be queried by name."""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, StructField, StructType

from cupel.functions.columns import quoted
from cupel.sources.storage import StoragePath

SESSION_CATALOG = "spark_catalog"
# PART is the partition column. An unpartitioned table has one internal partition, WHOLE, and none in the catalog.
PART, WHOLE = "storage_part", "all"

_LAYOUT_PROPERTY = "cupel.layout"


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot after ``number`` writes. ``since`` is the version of the most recent full overwrite."""

    number: int
    since: int
    schema: StructType
    file_format: str
    parts: Mapping[str, StoragePath]
    notes: Mapping[str, Any]

    @property
    def is_whole(self) -> bool:
        return list(self.parts) == [WHOLE]


def create_schema(spark: SparkSession, name: str, location: StoragePath) -> None:
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {quoted(name, SESSION_CATALOG)} LOCATION {_sql_literal(location)}"
    )


class CatalogEntry:
    """Keeps a table's catalog entry in sync with its current data directories."""

    def __init__(
        self, spark: SparkSession, schema: str, table: str, location: StoragePath
    ):
        self._spark = spark
        self._schema = schema
        self._table = table
        self._location = location
        self.name = self._qualified(table)

    def is_foreign(self) -> bool:
        """Return whether the name belongs to an existing table that this library did not create."""
        return (
            metadata := self._metadata()
        ) is not None and not metadata.properties().contains(_LAYOUT_PROPERTY)

    def show(self, version: TableVersion | None) -> None:
        """Publish a version in one step. Recreate the table only if its layout or existing columns have changed."""
        if version is None:
            return
        metadata = self._metadata()
        current_fields = (
            metadata and DataType.fromDDL(metadata.dataSchema().toDDL()).fields
        )
        same_layout = metadata is not None and metadata.properties().apply(
            _LAYOUT_PROPERTY
        ) == self._layout(version)
        if not same_layout or _columns_ddl(current_fields) != _columns_ddl(
            version.schema.fields[: len(current_fields)]
        ):
            self._define(version, replacing=metadata is not None)
            return
        if new_fields := version.schema.fields[len(current_fields) :]:
            self._spark.sql(
                f"ALTER TABLE {self.name} ADD COLUMNS ({_columns_ddl(new_fields)})"
            )
        if version.is_whole:
            self._spark.sql(
                f"ALTER TABLE {self.name} SET LOCATION {_sql_literal(version.parts[WHOLE])}"
            )
        else:
            self._move_partitions(version.parts)

    def _define(self, version: TableVersion, replacing: bool) -> None:
        """Create the catalog table. Multi-step changes use a staging name to hide intermediate state from readers."""
        create_schema(self._spark, self._schema, self._location.parent)
        name = (
            self.name
            if version.is_whole and not replacing
            else self._qualified(f"draft_{uuid.uuid4().hex}")
        )
        partition_clause = "" if version.is_whole else f"PARTITIONED BY ({PART} string)"
        self._spark.sql(
            f"""CREATE TABLE {name} ({_columns_ddl(version.schema.fields)}) USING {quoted(version.file_format)}
            {partition_clause} LOCATION {_sql_literal(version.parts[WHOLE] if version.is_whole else self._location)}
            TBLPROPERTIES ('{_LAYOUT_PROPERTY}' = {_sql_literal(self._layout(version))})"""
        )
        if not version.is_whole:
            self._add_partitions(name, version.parts)
        if replacing:
            self._spark.sql(
                f"DROP TABLE {self.name}"
            )  # Dropping an external table does not delete its files.
        if name != self.name:
            self._spark.sql(
                f"ALTER TABLE {name} RENAME TO {self.name.partition('.')[2]}"
            )

    def _move_partitions(self, locations: Mapping[str, StoragePath]) -> None:
        """Add missing partitions as empty, then update all locations in one catalog call, which SQL cannot express."""
        jvm = self._spark._jvm
        empty_location = self._location / "_nothing"
        updated = []
        registered = self._partitions()
        if missing := locations.keys() - registered.keys():
            self._add_partitions(self.name, dict.fromkeys(missing, empty_location))
            registered = self._partitions()
        option = getattr(jvm, "scala.Option")
        for name, partition in registered.items():
            if (
                uri := locations.get(name, empty_location).java_uri
            ) != partition.location():
                storage = partition.storage()
                format_args = (
                    storage.inputFormat(),
                    storage.outputFormat(),
                    storage.serde(),
                    storage.compressed(),
                    storage.properties(),
                )
                metadata = (
                    partition.parameters(),
                    partition.createTime(),
                    partition.lastAccessTime(),
                    option.empty(),
                )
                updated.append(
                    partition.copy(
                        partition.spec(),
                        storage.copy(option.apply(uri), *format_args),
                        *metadata,
                    )
                )
        self._catalog().alterPartitions(
            self._identifier(), jvm.PythonUtils.toSeq(updated)
        )
        self._spark.catalog.refreshTable(self.name)

    def _partitions(self) -> dict[str, Any]:
        partitions = self._catalog().listPartitions(
            self._identifier(), getattr(self._spark._jvm, "scala.Option").empty()
        )
        return {
            p.spec().apply(PART): p
            for p in map(partitions.toIndexedSeq().apply, range(partitions.size()))
        }

    def _add_partitions(
        self, table_name: str, locations: Mapping[str, StoragePath]
    ) -> None:
        clauses = [
            f"PARTITION ({PART} = {_sql_literal(value)}) LOCATION {_sql_literal(path)}"
            for value, path in locations.items()
        ]
        if clauses:
            self._spark.sql(
                f"ALTER TABLE {table_name} ADD IF NOT EXISTS {' '.join(clauses)}"
            )

    def _layout(self, version: TableVersion) -> str:
        return f"{'whole' if version.is_whole else 'partitioned'} {version.file_format} in {self._location}"

    def _qualified(self, table: str) -> str:
        return quoted(table, quoted(self._schema, SESSION_CATALOG))

    def _catalog(self) -> Any:
        return self._spark._jsparkSession.sessionState().catalog()

    def _identifier(self) -> Any:
        return (
            self._spark._jsparkSession.sessionState()
            .sqlParser()
            .parseTableIdentifier(self.name.partition(".")[2])
        )

    def _metadata(self) -> Any:
        catalog = self._catalog()
        identifier = self._identifier()
        return (
            catalog.getTableMetadata(identifier)
            if catalog.tableExists(identifier)
            else None
        )


def _columns_ddl(fields: list[StructField]) -> str:
    return StructType(
        [StructField(field.name, field.dataType) for field in fields]
    ).toDDL()


def _sql_literal(value: object) -> str:
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"
