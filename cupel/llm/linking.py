"""Group verified near-duplicates from hash buckets without enumerating all pairs in any bucket.

Two items match if they share a bucket, pass the sketch filter and pass an exact comparison of their texts. Only the
connected components are needed, so pairs that are already connected can skip verification:

1. Collapse items with equal digests into one node.
2. Verify each node against the smallest node in any of its buckets. This connects most near-duplicates.
3. In buckets that still span several components, compare the sketches of nodes outside the largest component with
   those of all nodes, in tiles of bounded size, and verify the nearest neighbors. Repeat with more neighbors until
   no candidate list is truncated. Rejected pairs are not verified again.

The result is the same as verifying every pair in every bucket. A bucket of near-duplicates has linear cost, while
a bucket of non-matching items costs one sketch comparison per pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    isnotnull,
    least,
    length,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from cupel.llm.arrays import distinct, list_array, run_starts
from cupel.llm.components import connected_components
from cupel.llm.frames import join_side, store, store_wide
from cupel.llm.screening import closest_in_tiles, passes_sketch_filter
from cupel.operators.frames import MaterializedFrame, materialize
from cupel.operators.ordering import top_per_group

TILE_SIDE = 2048
FIRST_PARTNERS = 3
NEIGHBOR_GROWTH_FACTOR = 32
# Number of text pairs a task converts to Python objects at a time.
PAIRS_PER_BATCH = 64
# Approximate number of bucket keys a task checks for duplicates at a time.
KEYS_PER_BATCH = 250_000


def group_near_duplicates(
    items: DataFrame,
    buckets: Column,
    slack: Column,
    with_texts: Callable[[DataFrame], DataFrame],
    is_match: Callable[[str, str], bool],
) -> MaterializedFrame:
    """Map each ``digest`` in a group of two or more items to ``first``, the group's smallest ``place``.

    ``items`` must have ``place`` (the location of the item's text), ``digest``, ``sketch``, ``size`` and any columns
    used by ``buckets`` and ``slack``. All columns except ``place`` must be determined by the digest.
    ``buckets`` is an array of 64-bit hashes, and ``slack`` is the item's sketch distance tolerance.
    ``with_texts`` adds a ``text`` column to rows that have a ``place``, and is called once.
    """
    digest_columns = (
        any_value(name).alias(name)
        for name in items.columns
        if name not in ("place", "digest")
    )
    nodes, n_bucket_keys = store(
        items.groupBy("digest")
        .agg(
            F.min("place").alias("place"), F.count("*").alias("copies"), *digest_columns
        )
        .withColumn("node", monotonically_increasing_id()),
        counting=size(buckets),
    )
    members = _get_bucket_members(nodes, buckets, n_bucket_keys)
    bucket_min_nodes = store(
        members.groupBy("bucket").agg(F.min("node").alias("first"))
    )
    initial_pairs = store(
        members.join(join_side(bucket_min_nodes), "bucket")
        .groupBy("node")
        .agg(F.min("first").alias("other"))
    )
    candidates = nodes.select("node", "place", "sketch", "size", slack.alias("slack"))
    candidates = store_wide(
        candidates.join(join_side(initial_pairs), "node", "left_semi"), length("sketch")
    )
    candidate_texts = materialize(
        with_texts(join_side(candidates)).select(
            "node", "text", "sketch", "size", "slack"
        )
    )

    edges, rejected = _verify_pairs(initial_pairs, candidate_texts, is_match)
    labels = connected_components(edges.rows)
    n_neighbors = FIRST_PARTNERS
    while True:
        members, n_unresolved = _get_unresolved_members(members, labels)
        if not n_unresolved:
            break
        pairs, may_have_more = _find_closest_pairs(
            members.join(join_side(candidates), "node"), n_neighbors
        )
        unverified = _canonicalize_pairs(pairs.rows).join(
            join_side(rejected), ["node", "other"], "left_anti"
        )
        edges, newly_rejected = _verify_pairs(
            MaterializedFrame(unverified, pairs.count), candidate_texts, is_match
        )
        rejected = MaterializedFrame(
            rejected.rows.union(newly_rejected.rows),
            rejected.count + newly_rejected.count,
        )
        if edges.count:
            labels = connected_components(labels.rows.unionByName(edges.rows))
        if not may_have_more:
            break
        n_neighbors *= NEIGHBOR_GROWTH_FACTOR
    return _get_group_representatives(nodes, labels)


def _get_bucket_members(
    nodes: DataFrame, buckets: Column, n_bucket_keys: int
) -> DataFrame:
    """Return the members of buckets with multiple nodes. ``n_bucket_keys`` is the total key count over all nodes."""
    shared_buckets = store(
        find_duplicate_hashes(
            nodes.select(buckets.alias("hashes")), 1 + n_bucket_keys // KEYS_PER_BATCH
        ).toDF("bucket")
    )
    return materialize(
        nodes.select("node", explode(buckets).alias("bucket")).join(
            join_side(shared_buckets), "bucket"
        )
    )


def find_duplicate_hashes(df: DataFrame, n_ranges: int) -> DataFrame:
    """Return each 64-bit ``hash`` that occurs more than once across the array column ``hashes``.

    Nearly all hashes are unique, so exploding and grouping them would be wasteful. Instead, they are partitioned
    into ``n_ranges`` equal-width ranges and shuffled as arrays. Each batch emits a hash at most twice, so frequent
    hashes do not cause skew.
    """

    def partition_by_range(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = np.sort(batch["hashes"].flatten().to_numpy().astype(np.int64))
            hashes = np.delete(hashes, np.flatnonzero(hashes[2:] == hashes[:-2]))
            range_ids = ((hashes >> 32) + (1 << 31)) * n_ranges >> 32
            starts = run_starts(range_ids)
            hash_lists = list_array(hashes, np.diff(starts, append=len(hashes)))
            yield pa.record_batch([range_ids[starts], hash_lists], ["part", "hashes"])

    def find_duplicates(partition: pa.Table) -> pa.Table:
        hashes = np.sort(partition["hashes"].combine_chunks().flatten().to_numpy())
        return pa.table({"hash": distinct(hashes[1:][hashes[1:] == hashes[:-1]])})

    return (
        df.mapInArrow(partition_by_range, "part long, hashes array<long>")
        .groupBy("part")
        .applyInArrow(find_duplicates, "hash long")
    )


def _canonicalize_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        greatest("node", "other").alias("node"), least("node", "other").alias("other")
    )


def _verify_pairs(
    pairs: MaterializedFrame,
    candidate_texts: DataFrame,
    is_match: Callable[[str, str], bool],
) -> tuple[MaterializedFrame, MaterializedFrame]:
    """Split candidate pairs into matched and rejected pairs. The rejected count is an upper bound.

    Texts are shuffled by pair, so a node with many neighbors does not become a hot key.
    """

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            match_flags = [
                passes_sketch_filter(pair["mine"], pair["theirs"])
                and is_match(pair["mine"]["text"], pair["theirs"]["text"])
                for start in range(0, len(batch), PAIRS_PER_BATCH)
                for pair in batch.slice(start, PAIRS_PER_BATCH).to_pylist()
            ]
            yield batch.select(["node", "other"]).append_column(
                "linked", pa.array(match_flags, pa.bool_())
            )

    endpoints = (
        _canonicalize_pairs(pairs.rows)
        .filter("node != other")
        .withColumn("end", explode(array("node", "other")))
    )
    payloads = candidate_texts.select(
        "node", struct("text", "sketch", "size", "slack")
    ).toDF("end", "side")

    def get_payload(endpoint_col: str) -> Column:
        return any_value(when(col("end") == col(endpoint_col), col("side")), True)

    paired_payloads = (
        payloads.join(join_side(MaterializedFrame(endpoints, 2 * pairs.count)), "end")
        .groupBy("node", "other")
        .agg(get_payload("node").alias("mine"), get_payload("other").alias("theirs"))
    )
    results, n_matches = store(
        paired_payloads.mapInArrow(
            verify_batches, "node long, other long, linked boolean"
        ),
        counting=col("linked"),
    )
    return (
        MaterializedFrame(results.filter("linked").drop("linked"), n_matches),
        MaterializedFrame(
            results.filter("NOT linked").drop("linked"), pairs.count - n_matches
        ),
    )


def _get_unresolved_members(
    members: DataFrame, labels: MaterializedFrame
) -> MaterializedFrame:
    """Return the members of buckets spanning several components. ``outsider`` flags nodes outside the largest one."""
    component = coalesce("other", "node").alias("component")
    labeled_members = members.join(join_side(labels), "node", "left").select(
        "bucket", "node", component
    )
    unresolved_buckets = store(
        labeled_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.sum("count").alias("nodes"),
            F.max("count").alias("most"),
            max_by("component", "count").alias("largest"),
        )
        .filter("nodes > most")
    )
    if not unresolved_buckets.count:
        return MaterializedFrame(members.limit(0), 0)
    return store(
        labeled_members.join(join_side(unresolved_buckets), "bucket").select(
            *labeled_members.columns,
            (col("component") != col("largest")).alias("outsider"),
            ceil((col("nodes") - col("most")) / TILE_SIDE).alias("tile_rows"),
            ceil(col("nodes") / TILE_SIDE).alias("tile_columns"),
        )
    )


def _find_closest_pairs(
    members: DataFrame, n_neighbors: int
) -> tuple[MaterializedFrame, bool]:
    """Return each ``outsider`` node's nearest neighbors in other components, and whether any node may have more.

    Each bucket is split into a grid of tiles. An ``outsider`` is replicated across one row as a query (``asking``)
    and every node across one column as a candidate (``offered``), so each such pair is compared in exactly one tile.
    """

    def search_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield closest_in_tiles(batch.column(0), n_neighbors)

    n_rows = col("tile_rows")
    n_columns = col("tile_columns")
    row = pmod(xxhash64("node"), n_rows)
    column = pmod(xxhash64("node"), n_columns)
    candidate_tiles = sequence(column, n_rows * n_columns - 1, n_columns)
    query_tiles = sequence(row * n_columns, (row + 1) * n_columns - 1)
    tile = explode(
        when(col("outsider"), array_union(candidate_tiles, query_tiles)).otherwise(
            candidate_tiles
        )
    )
    is_query = col("outsider") & col("tile").between(
        row * n_columns, (row + 1) * n_columns - 1
    )
    is_candidate = col("tile") % n_columns == column
    item = struct(
        "node",
        "component",
        "sketch",
        "size",
        "slack",
        is_query.alias("asking"),
        is_candidate.alias("offered"),
    )
    candidate_pairs = (
        members.withColumn("tile", tile)
        .groupBy("bucket", "tile")
        .agg(collect_list(item).alias("items"))
        .select("items")
        .mapInArrow(search_tiles, "node long, other long, distance long")
        .distinct()
    )
    ranked = store(
        top_per_group(
            candidate_pairs,
            ["node"],
            [col("distance"), col("other")],
            n_neighbors,
            "rank",
        )
    )
    return ranked, not ranked.rows.filter(col("rank") == n_neighbors).isEmpty()


def _get_group_representatives(
    nodes: DataFrame, labels: MaterializedFrame
) -> MaterializedFrame:
    labels_with_roots = MaterializedFrame(
        labels.rows.union(labels.rows.select("other", "other").distinct()),
        2 * labels.count,
    )
    grouped_nodes, count = store(
        nodes.join(join_side(labels_with_roots), "node", "left")
        .filter(isnotnull("other") | (col("copies") > 1))
        .select("digest", "place", coalesce("other", "node").alias("component"))
    )
    representatives = store(
        grouped_nodes.groupBy("component").agg(F.min("place").alias("first"))
    )
    return MaterializedFrame(
        grouped_nodes.join(join_side(representatives), "component").select(
            "digest", "first"
        ),
        count,
    )
