"""An archive of landing files, stored as two tables: one row per file and one row per raw line."""

from __future__ import annotations

import posixpath
from collections import defaultdict
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import array, col, inline, lit, struct, when

from cupel.errors import JobError
from cupel.functions.columns import is_first_in_partition
from cupel.operators.frames import materialize_for_join, ensure_parallelism
from cupel.session import create_work_dir
from cupel.sources.landing import MAX_BROADCAST_FILES, PIECE_PREFIX
from cupel.sources.storage import STORAGE_THREADS, StoragePath


class Archive:
    """Archived landing files. ``files_df`` has the columns file_id, source_file, file_format, modified_ts and
    header_line; ``lines_df`` has line_id, file_id and line.
    """

    def __init__(self, files: DataFrame, lines: DataFrame):
        self.spark = lines.sparkSession
        materialized = materialize_for_join(files)
        self.file_table = materialized.rows
        self._joined_files = materialized.join_side(MAX_BROADCAST_FILES)
        self._lines = lines

    @cached_property
    def files(self) -> Sequence[Row]:
        """File metadata collected to the driver, used to restore the files to storage."""
        return self.file_table.collect()

    def csv_headers(self) -> set[str]:
        headers_df = self.file_table.filter(col("file_format") == "csv").select(
            "header_line"
        )
        return {header for (header,) in headers_df.distinct().collect()}

    def lines(self) -> DataFrame:
        """Return all lines joined with their file metadata."""
        return self._lines.join(self._joined_files, "file_id")

    def lines_of(self, file_format: str) -> DataFrame:
        """Return the lines and file metadata for one format, distributed across all cores for parsing."""
        files_df = self._joined_files.filter(col("file_format") == file_format)
        return ensure_parallelism(self._lines, "line_id").join(files_df, "file_id")


class ArchiveRestorer:
    """Restores archived files to storage with their original paths and modification times.

    Executors write one part file per input split, so no file is funneled through a single task.
    """

    def __init__(self, archive: Archive):
        self._archive = archive
        self._folder = create_work_dir(archive.spark, "landing")
        self._waiting = {file.file_id: file for file in archive.files}
        self.zone = self._folder / "zone"

    def land(
        self,
        predicate: Callable[[Row], bool] = lambda file: True,
        zone: StoragePath | None = None,
    ) -> StoragePath:
        """Move pending files matching ``predicate`` to a landing zone (default ``self.zone``) and return its path."""
        zone = zone or self.zone
        selected_files = [
            self._waiting.pop(file.file_id)
            for file in list(self._waiting.values())
            if predicate(file)
        ]
        part_files = [self._pieces[file.file_id] for file in selected_files]
        with ThreadPoolExecutor(STORAGE_THREADS) as pool:
            list(pool.map(partial(self._land_file, zone), selected_files, part_files))
        return zone

    @cached_property
    def _pieces(self) -> dict[int, list[StoragePath]]:
        needs_header = is_first_in_partition(
            when(col("file_format") == "csv", col("file_id"))
        )
        line = struct("line_id", "line")
        header = struct(
            lit(None).cast("long").alias("line_id"), col("header_line").alias("line")
        )
        output_lines = when(col("needs_header"), array(header, line)).otherwise(
            array(line)
        )
        lines_df = (
            self._archive.lines()
            .withColumn("needs_header", needs_header)
            .select("file_id", inline(output_lines))
        )
        output_dir = self._folder / "written"
        lines_df.sortWithinPartitions("file_id", "line_id").drop(
            "line_id"
        ).write.partitionBy("file_id").text(str(output_dir))
        parts_by_file_id = defaultdict(list)
        for part_file in output_dir.glob("file_id=*/part-*"):
            parts_by_file_id[
                int(part_file.parent.name.removeprefix("file_id="))
            ].append(part_file)
        return parts_by_file_id

    def _land_file(
        self, zone: StoragePath, file: Row, part_files: list[StoragePath]
    ) -> None:
        """Stage the part files and move them in one step, so readers never see a partial file."""
        if posixpath.normpath(file.source_file).split("/")[0] in ("", ".", ".."):
            raise JobError(
                f"{file.source_file!r} is not a path inside the landing zone"
            )
        staging_dir = self._folder / "gathered" / str(file.file_id)
        for index, part_file in enumerate(part_files or [None]):
            staged_path = staging_dir / f"{PIECE_PREFIX}{index:05d}.{file.file_format}"
            if part_file:
                part_file.move_to(staged_path)
            else:
                staged_path.write_text(f"{file.header_line}\n")
            staged_path.set_modified(file.modified_ts)
        staging_dir.move_to(zone / file.source_file)
