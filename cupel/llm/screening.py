"""Prefilter candidate pairs by the Hamming distance of their bit sketches before comparing any text.

Each item has a ``sketch`` of whole 64-bit words, a ``size`` and a ``slack``; a shorter sketch's length must divide a
longer one's. A pair passes if neither the Hamming distance nor the size difference exceeds the sum of the two
``slack`` values.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from cupel.llm.arrays import list_offsets


def passes_sketch_filter(left: dict, right: dict) -> bool:
    width = min(len(left["sketch"]), len(right["sketch"]))
    distance = np.bitwise_count(
        _xor_fold(left["sketch"], width) ^ _xor_fold(right["sketch"], width)
    ).sum()
    return (
        max(distance, abs(left["size"] - right["size"]))
        <= left["slack"] + right["slack"]
    )


def closest_in_tiles(tiles: pa.Array, limit: int) -> pa.RecordBatch:
    """Find up to ``limit`` nearest neighbors for each query (``asking``) item within its tile.

    Neighbors are candidate (``offered``) items from other components that pass the sketch filter.
    """
    items = tiles.flatten()
    sketches = items.field("sketch").to_pylist()
    field_names = "node", "component", "size", "slack", "asking", "offered"
    columns = {
        name: items.field(name).to_numpy(zero_copy_only=False) for name in field_names
    }
    offsets = list_offsets(tiles.value_lengths().to_numpy()).tolist()
    pairs = [
        pair
        for tile in map(slice, offsets, offsets[1:])
        for pair in _find_nearest_neighbors(
            sketches[tile],
            {name: values[tile] for name, values in columns.items()},
            limit,
        )
    ]
    return pa.record_batch(
        list(np.array(pairs, np.int64).reshape(-1, 3).T), ["node", "other", "distance"]
    )


def _find_nearest_neighbors(
    sketches: list[bytes], tile: dict[str, np.ndarray], limit: int
) -> Iterator[tuple[int, int, int]]:
    nodes = tile["node"]
    widths = np.array([len(sketch) for sketch in sketches])
    matrices = {}
    for query in np.flatnonzero(tile["asking"]).tolist():
        max_distances = tile["slack"] + tile["slack"][query]
        is_eligible = tile["offered"] & (tile["component"] != tile["component"][query])
        candidates = np.flatnonzero(
            is_eligible & (np.abs(tile["size"] - tile["size"][query]) <= max_distances)
        )
        common_widths = np.minimum(widths[candidates], widths[query])
        distances = np.zeros(len(candidates), np.int64)
        for width in set(common_widths.tolist()):
            if width not in matrices:
                matrices[width] = np.array(
                    [
                        _xor_fold(sketch.ljust(width, b"\0"), width)
                        for sketch in sketches
                    ]
                )
            matrix = matrices[width]
            width_mask = common_widths == width
            distances[width_mask] = np.bitwise_count(
                matrix[candidates[width_mask]] ^ matrix[query]
            ).sum(axis=1)
        matches = np.flatnonzero(distances <= max_distances[candidates])
        for neighbor in matches[
            np.lexsort((nodes[candidates[matches]], distances[matches]))[:limit]
        ]:
            yield nodes[query], nodes[candidates[neighbor]], distances[neighbor]


def _xor_fold(sketch: bytes, width: int) -> np.ndarray:
    """XOR-fold the sketch to ``width`` bytes. Folding never increases the Hamming distance between sketches."""
    words = np.frombuffer(sketch, np.uint64)
    return (
        words
        if len(sketch) == width
        else np.bitwise_xor.reduce(words.reshape(-1, width // 8))
    )
