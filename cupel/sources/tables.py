"""Atomic writes to catalog tables.

Each write is staged in a hidden directory and committed by a single rename to the table's next version number. It
contains only the partitions it adds or replaces, and the catalog is then updated to point to them::

    silver/card_txns/000000000001/storage_part=2024-03/
    silver/card_txns/000000000001/storage_part=2024-04/    superseded; expires after the retention period
    silver/card_txns/000000000002/storage_part=2024-04/

Writers use optimistic concurrency: if two applications conflict, the second retries against the version the first
committed. This requires a file system with atomic directory renames.
"""

from __future__ import annotations

import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field, replace
from datetime import timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import substring_index, when
from pyspark.sql.types import StructType

from cupel.errors import JobError, TableExistsError
from cupel.functions.times import utc_now
from cupel.operators.frames import local_frame, union_all
from cupel.sources.catalog import PART, WHOLE, CatalogEntry, TableVersion
from cupel.sources.schemas import conform_to_schema, is_read_compatible, evolve_schema
from cupel.sources.storage import StoragePath

WRITE_MODES = ("append", "overwrite", "ignore", "error")
# Retain superseded data for at least this many later writes and this long, since readers may still be using it.
KEPT_WRITES, KEPT_TIME = 2, timedelta(days=1)

_DESCRIPTION, _DRAFT, _LOAD = "_table.json", "_draft-", "load-"
_WRITE_DIR_GLOB = "[0-9]" * 12
_WRITE_LOCKS: dict[str, threading.RLock] = {}


@dataclass(frozen=True)
class StagedWrite:
    """An uncommitted write. ``notes`` lets a job commit its progress atomically with its data."""

    folder: StoragePath
    schema: StructType
    replaces_all: bool = False
    notes: Mapping[str, Any] = field(default_factory=dict)

    def parts(self) -> list[StoragePath]:
        return self.folder.glob(f"{PART}=*")


def stored_partition() -> Column:
    """Return the storage partition name of each row from ``Table.read``."""
    return substring_index(
        substring_index("_metadata.file_path", f"/{PART}=", -1), "/", 1
    )


def rebalance_by_partition(df: DataFrame) -> DataFrame:
    """Shuffle by the partition column, so small partitions get one file each and large ones are split across tasks."""
    return df.hint("rebalance", PART)


def compaction_threshold_bytes(spark: SparkSession) -> int:
    """Return the file size at which compaction stops being worthwhile.

    ``rebalance_by_partition`` targets the session's advisory partition size per task, which yields files of about
    half that size.
    """
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    number, unit = re.match(r"(\d+)([kmgtp]?)", advisory_size.strip().lower()).groups()
    return max(int(number) * 1024 ** "bkmgtp".index(unit) // 8, 1)


def part_name(folder: StoragePath) -> str:
    return folder.name.removeprefix(f"{PART}=")


class Table:
    """A catalog table stored in its own directory, in a file format that includes column names."""

    def __init__(
        self,
        spark: SparkSession,
        schema: str,
        name: str,
        location: StoragePath,
        file_format: str,
    ):
        self.spark = spark
        self.location = location
        self.file_format = file_format
        self._entry = CatalogEntry(spark, schema, name, location)
        self.name = self._entry.name

    def exists(self) -> bool:
        return self.location.last_match(_WRITE_DIR_GLOB) is not None

    def is_foreign(self) -> bool:
        return self._entry.is_foreign()

    def current(self) -> TableVersion | None:
        """Return the current table version, or None if the table does not exist."""
        if (latest_dir := self.location.last_match(_WRITE_DIR_GLOB)) is None:
            return None
        metadata = json.loads((latest_dir / _DESCRIPTION).read_text())
        number = int(latest_dir.name)
        folders = (
            latest_dir
            if metadata["since"] == number
            else self.location / _WRITE_DIR_GLOB
        ).glob(f"{PART}=*")
        partitions = {
            part_name(folder): folder
            for folder in folders
            if metadata["since"] <= _get_write_number(folder) <= number
        }
        schema = StructType.fromJson(metadata["schema"])
        return TableVersion(
            number,
            metadata["since"],
            schema,
            metadata["format"],
            partitions,
            metadata["notes"],
        )

    @property
    def schema(self) -> StructType:
        return self._existing().schema

    def read(
        self,
        version: TableVersion | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a snapshot of the current or given version, optionally limited to ``partitions``.

        Later writes do not affect the result.
        """
        version = version or self._existing()
        folders = [
            version.parts[name]
            for name in (version.parts if partitions is None else partitions)
        ]
        return self._load(folders, version.schema, version.file_format)

    def read_after(self, load_name: str | None) -> tuple[DataFrame, str | None]:
        """Return the rows written after the append ``load_name``, and the name of the latest append.

        If ``load_name`` is None or no longer in the table, all rows are returned.
        """
        version = self._existing()
        last_read_number = (
            _get_write_number(version.parts[load_name])
            if load_name in version.parts
            else 0
        )
        new_partitions = (
            name
            for name, folder in version.parts.items()
            if _get_write_number(folder) > last_read_number
        )
        return self.read(version, new_partitions), next(
            (name for name in reversed(version.parts) if _LOAD in name), None
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        return self._load(staged.parts(), staged.schema, self.file_format)

    def create(self, schema: StructType) -> TableVersion:
        """Create an empty table if it does not exist."""
        return self.publish(lambda base: None if base else self.empty_draft(schema))

    def write(
        self, df: DataFrame, mode: str, partition: Column | None = None
    ) -> DataFrame | None:
        """Write using one of ``WRITE_MODES`` and return the rows as stored, or None if the write was ignored.

        Every mode creates the table if needed. ``append`` adds the rows as a new partition, adds new columns and
        widens numeric types. The other modes take the schema from ``df`` and optionally partition by ``partition``.
        """
        if mode not in WRITE_MODES:
            raise JobError(
                f"unknown write mode {mode!r}; use one of {', '.join(WRITE_MODES)}"
            )
        if mode == "append":
            return self.append_draft(self.stage(df))
        staged = None

        def prepare_write(base: TableVersion | None) -> StagedWrite | None:
            nonlocal staged
            if base and mode == "error":
                raise TableExistsError(f"table {self.name} exists already")
            staged = (
                None
                if base and mode == "ignore"
                else staged or self.stage_all(df, partition)
            )
            return staged

        committed = self.publish(prepare_write)
        return staged and self.read(committed)

    def append(self, df: DataFrame) -> DataFrame:
        return self.write(df, "append")

    def overwrite(self, df: DataFrame, partition: Column | None = None) -> DataFrame:
        return self.write(df, "overwrite", partition)

    def append_draft(
        self,
        staged: StagedWrite,
        unless: Callable[[TableVersion], bool] = lambda base: False,
    ) -> DataFrame:
        """Append staged rows and read them back from storage. Widening a column's type rewrites the whole table."""
        to_commit = None

        def prepare_write(base: TableVersion | None) -> StagedWrite | None:
            nonlocal to_commit
            schema = (
                evolve_schema(base.schema, staged.schema) if base else staged.schema
            )
            if base and unless(base):
                to_commit = None
            elif base and not is_read_compatible(base.schema, schema):
                combined_df = union_all(
                    conform_to_schema(df, schema)
                    for df in (self.read(base), self.read_draft(staged))
                )
                to_commit = self.stage_all(combined_df)
            elif not is_read_compatible(staged.schema, schema):
                to_commit = self.stage(
                    conform_to_schema(self.read_draft(staged), schema)
                )
            else:
                to_commit = staged
            return to_commit and replace(
                to_commit,
                schema=schema,
                notes={**(base.notes if base else {}), **staged.notes},
            )

        partition_names = [part_name(folder) for folder in staged.parts()]
        committed = self.publish(prepare_write)
        return (
            self.read(committed, partition_names)
            if to_commit is staged
            else self.read_draft(staged)
        )

    def empty_draft(self, schema: StructType) -> StagedWrite:
        folder = self.location / f"{_DRAFT}{uuid.uuid4().hex}"
        folder.make_new_folder()
        return StagedWrite(folder, schema.toNullable())

    def stage(
        self, df: DataFrame, partition: Column | str | None = None
    ) -> StagedWrite:
        """Stage rows as one new partition, or as the partitions named by ``partition``.

        On commit, each overwrites any partition of the same name. Names may contain letters, digits and dashes.
        """
        if PART in map(str.lower, df.columns):
            raise JobError(
                f"the column name {PART!r} is taken by the table's partitions"
            )
        if isinstance(partition, Column):
            return self.stage_partitions(
                rebalance_by_partition(df.withColumn(PART, partition))
            )
        staged = self.empty_draft(df.schema)
        df.write.save(
            str(staged.folder / f"{PART}={partition or _new_load_name()}"),
            self.file_format,
        )
        return staged

    def stage_partitions(self, df: DataFrame) -> StagedWrite:
        """Stage rows that already have the partition column. Each task writes one file per partition in its data."""
        staged = self.empty_draft(df.drop(PART).schema)
        df.write.save(str(staged.folder), self.file_format, "append", partitionBy=PART)
        return staged

    def stage_split(
        self, df: DataFrame, condition: Column, other: Table
    ) -> tuple[StagedWrite, StagedWrite]:
        """In a single pass, stage rows matching ``condition`` in this table and all remaining rows in ``other``."""
        matched = self.empty_draft(df.schema)
        unmatched = other.empty_draft(df.schema)
        unmatched_partition = _new_load_name()
        routed_df = df.select(
            "*",
            when(condition, _new_load_name())
            .otherwise(unmatched_partition)
            .alias(PART),
        )
        routed_df.write.save(
            str(matched.folder), self.file_format, "append", partitionBy=PART
        )
        for folder in matched.folder.glob(f"{PART}={unmatched_partition}"):
            folder.move_to(unmatched.folder / folder.name)
        return matched, unmatched

    def stage_all(self, df: DataFrame, partition: Column | None = None) -> StagedWrite:
        """Stage a full overwrite of the table."""
        return replace(
            self.stage(df, WHOLE if partition is None else partition), replaces_all=True
        )

    def publish(
        self, prepare_write: Callable[[TableVersion | None], StagedWrite | None]
    ) -> TableVersion | None:
        """Commit what ``prepare_write`` stages for the current version, if anything, and return the resulting version.

        A lock serializes commits across threads. If another application commits first, ``prepare_write`` is retried.
        """
        with _WRITE_LOCKS.setdefault(str(self.location), threading.RLock()):
            if self.is_foreign():
                raise JobError(
                    f"table {self.name} was made elsewhere; it can be a source, but not a target"
                )
            while (staged := prepare_write(base := self.current())) and not self._claim(
                staged, base
            ):
                pass
            committed = self.current() if staged else base
            self._entry.show(committed)
            return committed

    def superseded(
        self, writes: int = KEPT_WRITES, age: timedelta = KEPT_TIME
    ) -> list[StoragePath]:
        """Return the directories that are past retention.

        These are partitions superseded at least ``writes`` commits and ``age`` ago, and staging directories
        unmodified for at least ``age``.
        """
        version = self._existing()
        cutoff = utc_now() - age
        replaced_by = {}
        expired = [
            path
            for path in self.location.glob(f"{_DRAFT}*")
            if path.modified() <= cutoff
        ]
        for folder in reversed(self.location.glob(f"{_WRITE_DIR_GLOB}/{PART}=*")):
            successors = [
                replaced_by.get(folder.name),
                version.since if _get_write_number(folder) < version.since else None,
            ]
            replaced_by[folder.name] = _get_write_number(folder)
            successor = min(filter(None, successors), default=None)
            if (
                successor
                and successor + writes <= version.number
                and self._folder(successor).modified() <= cutoff
            ):
                expired.append(folder)
        return expired

    def retire(self, writes: int = KEPT_WRITES, age: timedelta = KEPT_TIME) -> int:
        """Delete only the ``superseded`` directories created by this run, and return the number deleted."""
        return sum(folder.remove_if_own() for folder in self.superseded(writes, age))

    def _claim(self, staged: StagedWrite, base: TableVersion | None) -> bool:
        """Try to commit by renaming the staging directory to the next version number. Return False on conflict.

        If a concurrent writer wins the race, the rename nests the staging directory inside that writer's version
        directory, so it is moved back.
        """
        number = base.number + 1 if base else 1
        is_incremental = base and not staged.replaces_all
        if is_incremental and base.file_format != self.file_format:
            raise JobError(
                f"table {self.name} is stored as {base.file_format}, not {self.file_format}"
            )
        metadata = {
            "draft": staged.folder.name,
            "since": base.since if is_incremental else number,
            "schema": staged.schema.jsonValue(),
            "format": self.file_format,
            "notes": {**(base.notes if is_incremental else {}), **staged.notes},
        }
        metadata_json = json.dumps(metadata)
        version_dir = self._folder(number)
        (staged.folder / _DESCRIPTION).remove_if_own()
        (staged.folder / _DESCRIPTION).write_text(metadata_json)
        if version_dir.exists():
            return False
        staged.folder.move_to(version_dir)
        if has_conflict := (version_dir / _DESCRIPTION).read_text() != metadata_json:
            (version_dir / staged.folder.name).move_to(staged.folder)
        else:
            version_dir.inherit_ownership(staged.folder)
        return not has_conflict

    def _existing(self) -> TableVersion:
        if (version := self.current()) is None:
            raise JobError(f"table {self.name} does not exist")
        return version

    def _folder(self, number: int) -> StoragePath:
        return self.location / f"{number:012d}"

    def _load(
        self, folders: list[StoragePath], schema: StructType, file_format: str
    ) -> DataFrame:
        if not folders:
            return local_frame(self.spark, [], schema)
        return self.spark.read.load(list(map(str, folders)), file_format, schema)


def _new_load_name() -> str:
    return f"{_LOAD}{uuid.uuid4().hex}"


def _get_write_number(partition_dir: StoragePath) -> int:
    return int(partition_dir.parent.name)
