"""CSV exports that round-trip losslessly.

The files are standard RFC 4180 CSV with a header. Null is written as an empty field and an empty string as ``""``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cupel.sources.storage import StoragePath

# Limit the file size: values may contain line breaks, so the files are not splittable on read.
ROWS_PER_FILE = 500_000

SECONDS = "yyyy-MM-dd HH:mm:ss"
MICROSECONDS = "yyyy-MM-dd HH:mm:ss.SSSSSS"

# Subdirectory of the export root that holds the current export.
CURRENT_EXPORT_DIR = "current"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX",
}


def write_export(
    df: DataFrame, path: str | StoragePath, time_format: str = MICROSECONDS
) -> None:
    """Write ``df`` to a new directory as CSV files."""
    _export_writer(df, time_format).csv(str(path))


def replace_export(df: DataFrame, root: str | StoragePath) -> StoragePath:
    """Replace the current export under ``root`` and return its path, which is stable across runs.

    The new export is staged and swapped in once complete, so a failed write leaves the previous one intact. The
    previous export is deleted if this run wrote it, or else moved to a hidden ``_replaced-...`` directory for its owner.
    """
    root = StoragePath.of(df.sparkSession, root)
    current_dir, staging_dir, backup_dir = root / CURRENT_EXPORT_DIR, *(
        root / f"_{kind}-{uuid.uuid4().hex}" for kind in ("draft", "replaced")
    )
    staging_dir.make_new_folder()
    _export_writer(df, MICROSECONDS).mode("append").csv(str(staging_dir))
    if current_dir.exists() and not current_dir.remove_if_own():
        current_dir.move_to(backup_dir)
    staging_dir.move_to(current_dir)
    current_dir.inherit_ownership(staging_dir)
    return current_dir


def export_read_options() -> dict[str, str]:
    """Return the options that Spark's CSV reader, and therefore a feed, needs to read an export losslessly."""
    # The parser returns an unquoted empty field as nullValue and a quoted one as an empty string. A sentinel
    # that cannot collide with any value keeps the two distinct; it is never written to a file.
    return {name: str(value) for name, value in _CSV_OPTIONS.items()} | {
        "multiLine": "true",
        "nullValue": uuid.uuid4().hex,
    }


def read_export(
    spark: SparkSession, path: str | StoragePath, schema: StructType
) -> DataFrame:
    """Read an export with the given schema. A mismatched header or malformed value fails the job."""
    return (
        spark.read.options(
            **export_read_options(), mode="FAILFAST", enforceSchema=False
        )
        .schema(schema)
        .csv(str(path))
    )


def _export_writer(df: DataFrame, time_format: str) -> DataFrameWriter:
    return df.write.options(
        **_CSV_OPTIONS, timestampNTZFormat=time_format, maxRecordsPerFile=ROWS_PER_FILE
    )
