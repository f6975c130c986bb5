"""Vectorized executor-side helpers for splitting batches of text into words, shingles and characters."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Intermediate arrays are many times larger than the input text. Chunking keeps them within the CPU cache.
CHUNK_BYTES = 1 << 17
CHUNK_ROWS = 1 << 10

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class RaggedArray(NamedTuple):
    """One variable-length list per text, stored as a flat array of values and the length of each list."""

    values: np.ndarray
    counts: np.ndarray

    def lists(self) -> list[np.ndarray]:
        offsets = list_offsets(self.counts).tolist()
        return [
            self.values[start:end]
            for start, end in zip(offsets, offsets[1:], strict=False)
        ]


def list_offsets(counts: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def list_parent_indices(counts: np.ndarray) -> np.ndarray:
    """Return the index of each value's parent list."""
    return np.repeat(np.arange(len(counts)), counts)


def positions_in_list(counts: np.ndarray) -> np.ndarray:
    """Return each value's position within its list."""
    offsets = list_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def run_starts(array: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(array), bool)
    np.not_equal(array[1:], array[:-1], out=is_run_start[1:])
    return np.flatnonzero(is_run_start)


def distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every output bit depends on every input bit."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def rolling_hash(values: np.ndarray, window_size: int) -> np.ndarray:
    """Compute a 64-bit polynomial hash of the window starting at each position, zero-padded past the end."""
    hashes = values.astype(np.uint64)
    for step in range(1, window_size):
        hashes *= GOLDEN_RATIO_64
        hashes[:-step] += values[step:]
    return hashes


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield size-bounded chunks of texts, replacing nulls with empty strings.

    Texts are never split: an oversized text gets its own chunk.
    """
    offsets = list_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + CHUNK_BYTES, side="right")
            - 1
            - start
        )
        length = min(max(rows_within_limit, 1), CHUNK_ROWS)
        yield texts.slice(start, length).fill_null("")
        start += length


def make_text_udf(
    kernel: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a kernel that maps a chunk of texts to one value per text."""

    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_chunks(texts)])

    return arrow_udf(apply_kernel, return_type)


def list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(list_offsets(counts), pa.int32()), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def byte_class(pattern: bytes) -> bytes:
    """Build a lookup table flagging the bytes that match a regex character class."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty byte span, reading it in eight-byte blocks."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(7), strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_offsets = np.repeat(starts, block_counts) + 8 * positions_in_list(
        block_counts
    )
    remaining_bytes = np.repeat(ends, block_counts) - block_offsets
    values = uint64_view[block_offsets] << (
        8 * np.maximum(8 - remaining_bytes, 0)
    ).view(np.uint64)
    return np.add.reduceat(
        mix64(values + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64),
        list_offsets(block_counts)[:-1],
    )


def hash_words(texts: pa.Array, word_bytes: bytes) -> RaggedArray:
    """Hash each text's words after ASCII lowercasing. A word is a run of bytes in the ``word_bytes`` class."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b" ".join([b"", *encoded, b""]).lower()
    word_boundaries = run_starts(np.frombuffer(data.translate(word_bytes), bool))[1:]
    starts = word_boundaries[::2]
    ends = word_boundaries[1::2]
    text_starts = list_offsets(np.array([len(text) + 1 for text in encoded]))
    return RaggedArray(
        hash_spans(data, starts, ends), np.diff(np.searchsorted(starts, text_starts))
    )


def hash_shingles(
    words: RaggedArray, size: int, *, keep_short: bool = False
) -> RaggedArray:
    """Hash each text's ``size``-word shingles. With ``keep_short``, a shorter non-empty text yields one shingle."""
    counts = np.maximum(
        words.counts - size + 1, np.minimum(words.counts, int(keep_short))
    )
    padded_starts = list_offsets(words.counts + size)
    padded = np.zeros(padded_starts[-1], np.uint64)
    padded[np.arange(len(words.values)) + size * list_parent_indices(words.counts)] = (
        words.values
    )
    return RaggedArray(
        mix64(
            rolling_hash(padded, size)[
                np.repeat(padded_starts[:-1], counts) + positions_in_list(counts)
            ]
        ),
        counts,
    )


def normalize_characters(
    texts: list[str], normalize_char: Callable[[str], str]
) -> RaggedArray:
    """Return each text's normalized code points, padded with a space at each end and with repeated spaces collapsed."""
    code_points = np.frombuffer(
        f" {'  '.join(texts)} ".encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    lookup = np.bincount(code_points).astype(np.uint32)
    unique_code_points = np.flatnonzero(lookup)
    lookup[unique_code_points] = [
        ord(normalize_char(chr(code_point)))
        for code_point in unique_code_points.tolist()
    ]
    normalized = lookup[code_points]
    starts = list_offsets(np.array([len(text) + 2 for text in texts]))
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= keep_mask[:-1]
    keep_mask[starts[:-1]] = True
    keep_indices = np.flatnonzero(keep_mask)
    return RaggedArray(
        normalized[keep_indices], np.diff(np.searchsorted(keep_indices, starts))
    )
