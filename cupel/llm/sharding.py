"""Shard by proportional stratified interleaving, so each shard and each range in it has the corpus's source mix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    floor,
    isnull,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from cupel.llm.frames import (
    pack_columns,
    int_div,
    row_hash,
    shuffle_partitions,
    source_key,
    seeded_uniform,
    unpack_columns,
    with_offsets,
)
from cupel.operators.frames import materialize

# Each source is ranked in this many buckets per shuffle partition, so that a dominant source does not cause skew.
BUCKETS_PER_PARTITION = 8


def assign_shards(docs: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add each row's zero-based ``shard`` and its ``slot`` in that shard, numbered consecutively from 0.

    The rows of each ``source`` are shuffled by a seeded hash of ``doc_id`` and ranked. Sorting all rows by rank
    divided by source size spreads each source evenly, and the result is split into shards whose row counts differ
    by at most one. Rows are returned in this order, which is independent of the input partitioning.

    A null source is treated as a separate source. Rows with a null id are shuffled by a hash of their other
    columns. Rows with duplicate ids each get a slot and are spread across shards, with ties broken by their other
    columns. With fewer rows than shards, some shards stay empty. The text is not otherwise used, so it may be
    null, empty, long or missing. Extra columns pass through, and empty input returns no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    num_slices = shuffle_partitions(docs)
    id_key, content_key = (
        seeded_uniform(seed, "shuffle", value)
        for value in (col("doc_id"), row_hash(docs))
    )
    shuffle_key = when(isnull("doc_id"), content_key).otherwise(id_key)
    packed = pack_columns(
        docs, stratum=source_key(), draw=shuffle_key, tie=row_hash(docs)
    )
    packed = packed.withColumn(
        "bucket", floor(col("draw") * num_slices * BUCKETS_PER_PARTITION)
    )
    buckets = materialize(
        with_offsets(packed.groupBy("stratum", "bucket").count(), "bucket", "stratum")
    )

    fractional_rank = _fractional_rank(num_shards, seed)
    slice_id = (
        least(floor(fractional_rank * num_slices), lit(num_slices - 1))
        .cast("int")
        .alias("slice")
    )
    ranked = (
        packed.withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("stratum", "bucket").orderBy("draw", "tie")
            ),
        )
        .join(buckets, ["stratum", "bucket"])
        .withColumn("rank", col("before") + col("rank") - 1)
        .select("row", "stratum", fractional_rank.alias("fraction"), slice_id)
    )
    # Derive the ranks from the bucket counts to compute slice sizes without rescanning the documents.
    ranks = explode(sequence("before", col("before") + col("count") - 1))
    slice_sizes = (
        buckets.repartition(num_slices, "stratum", "bucket")
        .withColumn("rank", ranks)
        .groupBy(slice_id)
        .count()
    )
    interleaved = (
        ranked.repartitionById(num_slices, col("slice"))
        .withColumn(
            "position",
            row_number().over(
                Window.partitionBy("slice").orderBy("fraction", "stratum")
            ),
        )
        .join(
            broadcast(with_offsets(slice_sizes, "slice")), "slice"
        )  # One row per shuffle partition.
    )
    position = col("before") + col("position") - 1
    shard = int_div(position * num_shards, col("total"))
    shard_start = int_div(shard * col("total") + num_shards - 1, num_shards)
    return unpack_columns(
        interleaved, shard=shard.cast("int"), slot=position - shard_start
    )


def _fractional_rank(num_groups: int, seed: int) -> Column:
    """Map a row's ``rank`` among the ``total`` rows of its ``stratum`` to a position in [0, 1).

    Duplicates of a document share a shuffle key and so have consecutive ranks. Assigning ranks to groups
    round-robin and concatenating the groups separates them. A per-source phase offset keeps many tiny sources
    from clustering at the midpoint.
    """
    group = col("rank") % num_groups
    total = col("total")
    permuted_rank = (
        group * int_div(total, num_groups)
        + least(group, total % num_groups)
        + int_div(col("rank"), num_groups)
    )
    return (permuted_rank + seeded_uniform(seed, "phase", col("stratum"))) / total


def write_shards(sharded_docs: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``. Reading a partition's files in name order yields slot order."""
    sharded_docs.orderBy("shard", "slot").write.parquet(path, partitionBy="shard")
