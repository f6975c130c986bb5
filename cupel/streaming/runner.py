"""Run streaming queries that write their micro-batches to stored tables."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cupel.sources.storage import StoragePath
from cupel.sources.tables import Table


class MicroBatch(NamedTuple):
    """A micro-batch. When Spark retries it after a failure, the stream ID and batch number stay the same."""

    rows: DataFrame
    stream_id: str
    number: int


@dataclass(frozen=True, eq=False)
class StreamJob:
    """A streaming DataFrame and its micro-batch handler. ``sink`` must be idempotent, as batches can be retried."""

    rows: DataFrame
    sink: Callable[[MicroBatch], object]
    output_mode: str = "update"

    def start(self, checkpoint: str | StoragePath, **trigger: object) -> StreamingQuery:
        """Start the query, or resume it from ``checkpoint``. ``trigger`` options are passed through to Spark."""
        checkpoint_dir = StoragePath.of(self.rows.sparkSession, checkpoint)

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.sink(
                MicroBatch(
                    batch_df,
                    json.loads((checkpoint_dir / "metadata").read_text())["id"],
                    batch_id,
                )
            )

        writer = self.rows.writeStream.outputMode(self.output_mode).foreachBatch(
            process_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)
        return writer.start(checkpointLocation=str(checkpoint_dir))

    def drain(self, checkpoint: str | StoragePath) -> None:
        """Process all available data in micro-batches, then stop."""
        self.start(checkpoint, availableNow=True).awaitTermination()


def append_once(table: Table, batch: MicroBatch) -> DataFrame:
    """Append a batch unless it is already committed, and return its rows from storage either way.

    The batch number is committed atomically with the rows, so a failure cannot leave one without the other.
    """
    stream_key = f"stream {batch.stream_id}"
    draft = replace(table.stage(batch.rows), notes={stream_key: batch.number})
    return table.append_draft(
        draft, unless=lambda base: base.notes.get(stream_key, -1) >= batch.number
    )
