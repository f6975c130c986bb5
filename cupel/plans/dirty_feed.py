"""Generate a raw feed for pipeline testing by injecting known faults into a clean export."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from cupel.functions.parsing import parse_loose_timestamp
from cupel.operators.faults import SEED, inject_faults
from cupel.operators.frames import require_columns, ensure_parallelism
from cupel.sources.exports import SECONDS, read_export, write_export
from cupel.sources.storage import StoragePath


def write_dirty_feed(
    export_df: DataFrame, output_dir: str | StoragePath, seed: int = SEED
) -> DataFrame:
    """Add ``event_ts``, inject all faults tagged by ``stage``, write to a new CSV directory and read it back.

    The export must have one row per ``id``. The feed is about five times its size and, like any landed feed,
    has timestamps with second precision.
    """
    require_columns(
        export_df, ("id", "trans_date_trans_time", "merchant", "category", "amt")
    )
    purchased_at = parse_loose_timestamp(col("trans_date_trans_time").cast("string"))
    dirty_df = inject_faults(
        ensure_parallelism(export_df, "id").withColumn("event_ts", purchased_at),
        ["id"],
        seed=seed,
    )
    write_export(dirty_df, output_dir, time_format=SECONDS)
    return read_export(export_df.sparkSession, output_dir, dirty_df.schema)
