"""Partition the training data into cached shards and aggregate per-shard results with Spark."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    col,
    collect_list,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
    zip_with,
)

from cupel.model.features import FEATURES, LABEL, ModelData, Scaler
from cupel.model.network import Shard
from cupel.operators.frames import cached

# The largest shard takes about 70 MB in memory.
MIN_SHARD_ROWS, MAX_SHARD_ROWS = 4_096, 1_000_000
# Above this shard count, results are aggregated with a shuffle and only the sum is collected to the driver.
MAX_FETCHED_SHARDS = 4
# Up to this shard count, each slice is summed in shard order. Above it, values are summed as decimals, which
# makes the result independent of arrival order.
MAX_ORDERED_SHARDS = 32
_SLICE_VALUES = 1_024
_SUM_TYPE = "decimal(38, 22)"


class TrainingShards:
    """Cached standardized features, labels and train/validation flags, with one random shard per partition."""

    def __init__(self, rows: DataFrame, num_shards: int):
        self._rows, self.count = rows, num_shards

    def portion(
        self, index: int, num_portions: int, seed: tuple[int, ...]
    ) -> TrainingShards:
        """Split every shard into ``num_portions`` buckets by a seeded hash and select bucket ``index``."""
        bucket = pmod(xxhash64(lit(str(seed)), "draw"), lit(num_portions))
        return (
            TrainingShards(self._rows.filter(bucket == index), self.count)
            if num_portions > 1
            else self
        )

    def sum(self, shard_fn: Callable[[Shard], np.ndarray]) -> np.ndarray:
        """Apply ``shard_fn`` to every shard and return the element-wise sum of the resulting vectors."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = [
                np.column_stack([values.to_numpy() for values in batch.columns])
                for batch in batches
            ]
            if blocks:
                shard = Shard.of(
                    TaskContext.get().partitionId(), np.concatenate(blocks)
                )
                vector = shard_fn(shard).astype(np.float64, copy=False)
                starts = np.arange(0, len(vector), _SLICE_VALUES, dtype=np.int32)
                values = pa.ListArray.from_arrays(
                    pa.array([*starts, len(vector)], pa.int32()), vector
                )
                yield pa.record_batch(
                    {
                        "start": starts,
                        "shard": np.full_like(starts, shard.number),
                        "values": values,
                    }
                )

        slices_df = self._rows.drop("draw").mapInArrow(
            process_partition, "start int, shard int, values array<double>"
        )
        if self.count <= MAX_FETCHED_SHARDS:
            elements_df = _explode_slices(slices_df)
        elif self.count <= MAX_ORDERED_SHARDS:
            elements_df = _explode_slices(_sum_in_shard_order(slices_df))
        else:
            total = F.sum(col("value").cast(_SUM_TYPE)).cast("double")
            elements_df = (
                _explode_slices(slices_df).groupBy("position").agg(total.alias("value"))
            )
        arrow_table = elements_df.toArrow()
        return np.bincount(
            arrow_table["position"].to_numpy(), weights=arrow_table["value"].to_numpy()
        )


def _explode_slices(slices_df: DataFrame) -> DataFrame:
    """Explode the slices into one row per ``value``, with its ``position`` in the full vector."""
    return slices_df.selectExpr("start", "posexplode(values)").selectExpr(
        "start + pos AS position", "col AS value"
    )


def _sum_in_shard_order(slices_df: DataFrame) -> DataFrame:
    """Sum the slices at each start offset element-wise, in ascending shard order."""
    sorted_slices = sort_array(collect_list(struct("shard", "values")))["values"]
    zeros = array_repeat(lit(0.0), size(col("ordered")[0]))
    total = aggregate(
        "ordered", zeros, lambda acc, values: zip_with(acc, values, lambda x, y: x + y)
    )
    return (
        slices_df.groupBy("start")
        .agg(sorted_slices.alias("ordered"))
        .select("start", total.alias("values"))
    )


def shard_count(train_rows: int) -> int:
    """Return the number of training shards. It ignores cluster size so the model is reproducible across clusters.

    More shards finish an epoch sooner, but each takes fewer optimizer steps, which slows convergence. The count
    therefore grows with the square root of the row count until shards reach ``MAX_SHARD_ROWS``.
    """
    return max(
        round(math.sqrt(train_rows / MIN_SHARD_ROWS)),
        math.ceil(train_rows / MAX_SHARD_ROWS),
    )


@contextmanager
def sharded(
    data: ModelData, scaler: Scaler, dtype: str, num_shards: int | None = None
) -> Iterator[TrainingShards]:
    """Hash-partition the rows into cached shards, cast to ``dtype`` (``float`` or ``double``).

    A shard's contents and row order are independent of the input partitioning, so a shard is recomputed
    identically after an executor failure.
    """
    num_shards = num_shards or shard_count(data.counts.train_rows)
    columns = zip(
        (*FEATURES, LABEL, "trains"),
        (*scaler.standardized(), col(LABEL), data.is_training),
        strict=True,
    )
    row_hash = xxhash64("trans_num", *FEATURES).alias("draw")
    hashed_df = data.rows.select(
        row_hash, *(expr.cast(dtype).alias(name) for name, expr in columns)
    )
    with cached(
        hashed_df.repartition(num_shards, "draw").sortWithinPartitions("draw", LABEL)
    ) as sharded_df:
        yield TrainingShards(sharded_df, num_shards)
