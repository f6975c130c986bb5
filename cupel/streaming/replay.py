"""Replay a stored bronze table as a stream, to backfill a new streaming table or test restart recovery."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from cupel.session import create_work_dir
from cupel.sources.landing import SOURCE_FILE
from cupel.streaming.runner import StreamJob

NUM_CHUNKS = 3


class TableReplay:
    """Splits a table, or a subset of its columns, into chunks and streams them one at a time.

    Rows are hash-partitioned by source file and transaction, so rows that share both stay together. A
    transaction's versions can arrive out of order, as in a real stream, and a large file is spread over all chunks.
    """

    def __init__(
        self, bronze_df: DataFrame, *columns: str, num_chunks: int = NUM_CHUNKS
    ):
        spark = bronze_df.sparkSession
        self._folder = create_work_dir(spark, "replay")
        chunk_id = pmod(xxhash64(SOURCE_FILE, "trans_num"), lit(num_chunks))
        chunked_df = bronze_df.select(*(columns or ["*"]), chunk_id.alias("part"))
        chunked_df.write.partitionBy("part").parquet(str(self._folder / "waiting"))
        self._waiting = (self._folder / "waiting").glob("part=*")
        self.stream = spark.readStream.schema(chunked_df.drop("part").schema).parquet(
            str(self._folder / "arrived/*")
        )

    def play(self, job: StreamJob, num_chunks: int) -> None:
        """Start or resume the job, process the next ``num_chunks`` chunks as one micro-batch each, then stop."""
        chunk_dirs, self._waiting = (
            self._waiting[:num_chunks],
            self._waiting[num_chunks:],
        )
        query = job.start(self._folder / "checkpoint")
        try:
            for chunk_dir in chunk_dirs:
                chunk_dir.move_to(
                    self._folder / "arrived" / chunk_dir.name.replace("=", "-")
                )
                query.processAllAvailable()
        finally:
            query.stop()

    def play_with_restart(self, job: StreamJob) -> None:
        """Replay all chunks, restarting the job from its checkpoint before the last one."""
        self.play(job, len(self._waiting) - 1)
        self.play(job, 1)
