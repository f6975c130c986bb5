"""Resolves the three-part names in control rows to tables."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from cupel.errors import JobError
from cupel.functions.columns import quoted
from cupel.operators.frames import with_utc_times
from cupel.sources.catalog import PART, SESSION_CATALOG, create_schema
from cupel.sources.storage import StoragePath
from cupel.sources.tables import Table


class TableName(NamedTuple):
    """A three-part table name from a control row. Any part may be missing."""

    catalog: str | None
    schema: str | None
    table: str | None

    @classmethod
    def parse(cls, qualified_name: str) -> TableName:
        parts = qualified_name.split(".", 2)
        return cls(*[None] * (3 - len(parts)), *parts)

    def __str__(self) -> str:
        return ".".join(part for part in self if part is not None)


class Lake:
    """Catalog tables stored under ``root/schema/table``. A schema is created along with its first table.

    All tables are registered in the session catalog. Any other catalog name is merged into the schema name, so
    ``cards.gold.spend`` becomes ``cards_gold.spend``, and ``prefix`` is prepended to every schema. With
    ``namespaces=False`` the prefix is the only schema, and tables are resolved by unqualified, case-sensitive name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | StoragePath,
        file_format: str = "parquet",
        *,
        prefix: str | None = None,
        namespaces: bool = True,
    ):
        self.spark = spark
        self.root = StoragePath.of(spark, root)
        self.file_format = file_format
        self._prefix = prefix
        self._namespaces = namespaces

    def path_of(self, name: TableName) -> str:
        """Return the table's directory relative to the root. Equivalent names map to the same path.

        Names come from control rows, so special characters are escaped to make them valid in the
        case-insensitive catalog and to prevent path traversal.
        """
        qualifiers = (
            None if name.catalog == SESSION_CATALOG else name.catalog,
            name.schema,
        ) * self._namespaces
        parts = (
            "_".join(filter(None, (self._prefix, *qualifiers))) or "default",
            name.table or "",
        )
        parts = map(str.lower, parts) if self._namespaces else parts
        return "/".join(
            re.sub(r"[^a-z0-9_]", lambda match: f"_x{ord(match[0]):x}_", part)
            for part in parts
        )

    def table(self, name: TableName | str) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        if isinstance(name, str):
            name = TableName.parse(name)
        if not name.table:
            raise JobError("the table has no name")
        path = self.path_of(name)
        return Table(self.spark, *path.split("/"), self.root / path, self.file_format)

    def source(self, name: TableName) -> Table | DataFrame:
        """Resolve a job's source name to a lake table, falling back to other tables in Spark's catalogs."""
        table = self.table(name)
        if table.exists():
            return table
        for identifier in (table.name, *[_identifier(*name)] * self._namespaces):
            if _table_exists(self.spark, identifier):
                return with_utc_times(self.spark.table(identifier).drop(PART))
        raise JobError(f"table {str(name)!r} does not exist")

    def read(self, name: TableName) -> DataFrame:
        """Read the table resolved by ``source`` as a DataFrame."""
        source = self.source(name)
        return source.read() if isinstance(source, Table) else source

    def add_source(self, name: str, parquet_path: str) -> None:
        """Register external Parquet data as a read-only source table for jobs."""
        table = self.table(name)
        create_schema(self.spark, table.location.parent.name, table.location.parent)
        self.spark.catalog.createTable(
            table.name, str(StoragePath.of(self.spark, parquet_path)), "parquet"
        )

    def attach(self) -> None:
        """Register all tables in the catalog, which starts out empty in a session without a metastore."""
        for table in self.tables():
            table.publish(lambda base_version: None)

    def tables(self) -> list[Table]:
        table_dirs = self.root.glob("*/*")
        candidates = (
            Table(self.spark, path.parent.name, path.name, path, self.file_format)
            for path in table_dirs
        )
        return [table for table in candidates if table.exists()]


def _identifier(*parts: str | None) -> str:
    return ".".join(quoted(part) for part in parts if part)


def _table_exists(spark: SparkSession, name: str) -> bool:
    try:
        return spark.catalog.tableExists(name)
    except AnalysisException:
        # The named catalog is not registered in this session.
        return False
