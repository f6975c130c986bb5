"""Near-duplicate document detection using circulant MinHash (Li and Li, 2022), LSH banding and exact Jaccard similarity.

Classic MinHash needs one permutation per signature coordinate. Circulant MinHash needs only two: an initial
permutation of the shingles, and a second that is shifted by one position per coordinate. A shingle's values for all
coordinates are then a contiguous slice of a lookup table. Words are split on ASCII whitespace, with A-Z lowercased.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    isnotnull,
    isnull,
    min_by,
    struct,
)

from cupel.llm.arrays import (
    GOLDEN_RATIO_64,
    byte_class,
    distinct,
    hash_shingles,
    hash_words,
    list_array,
    make_text_udf,
    mix64,
    struct_array,
)
from cupel.llm.frames import (
    document_key,
    join_side,
    pack_columns,
    row_hash,
    store,
    unpack_columns,
)
from cupel.llm.linking import group_near_duplicates
from cupel.operators.frames import materialize, ensure_parallelism

WORD_BYTES = byte_class(rb"[^\x20\x09-\x0D]")
# Only this many leading bits of a shingle hash are permuted, so the permutation tables fit in the CPU cache.
PERMUTED_BITS = 16
SHINGLES_PER_BATCH = 512
# Target per-band collision probability for a pair at the threshold. Bands are as wide as this allows.
BAND_HIT_RATE = 0.3
MAX_ROWS_PER_BAND = 16
SKETCH_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class MinHashConfig:
    """MinHash LSH settings. Documents match if their word shingle sets have Jaccard similarity >= ``threshold``.

    A text with fewer than ``shingle_words`` words is a single shingle. The number of bands is chosen so that a pair
    exactly at the threshold is missed with probability at most ``miss_rate``, and more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-6
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(
                "shingles need a word, and the threshold and the miss rate must lie between 0 and 1"
            )

    @property
    def band_width(self) -> int:
        return max(
            width
            for width in range(1, MAX_ROWS_PER_BAND + 1)
            if width == 1 or self.threshold**width >= BAND_HIT_RATE
        )

    @property
    def bands(self) -> int:
        band_miss_rate = 1 - self.threshold**self.band_width
        return (
            math.ceil(math.log(self.miss_rate, band_miss_rate)) if band_miss_rate else 1
        )


def near_duplicate_groups(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row of ``docs`` to its near-duplicate group, producing one output row per input row.

    Returns ``doc_id``, ``n_shingles`` (the number of distinct shingles), ``component_id`` (the smallest id in the
    document's connected component, including its own) and ``kept``, which flags the document with that id.

    A text that is null or has no words has no shingles, matches nothing and is kept. Texts are never truncated.
    Different texts with the same id are separate documents, and rows with the same id and text get the same
    result. Null ids sort last, so ``component_id`` is null only if every id in the group is null.
    Other columns are ignored, and empty input returns no rows.
    """
    assignments = _assign_duplicate_groups(docs, config)
    return assignments.select(
        "place.key.doc_id",
        col("size").alias("n_shingles"),
        col("first.key.doc_id").alias("component_id"),
        (col("place") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one unmodified row per near-duplicate group, plus all rows without words.

    The row with the smallest id is kept. Ties are broken using the remaining columns.
    """
    is_representative = col("place") == col("first")
    duplicate_keys = store(
        _assign_duplicate_groups(docs, config)
        .filter("grouped")
        .groupBy("place.key", is_representative.alias("stays"))
        .count()
        .filter(~col("stays") | (col("count") > 1))
    )
    packed_docs = pack_columns(docs, key=document_key(), tie=row_hash(docs))
    unique_rows = packed_docs.join(
        join_side(duplicate_keys), "key", "left_anti"
    ).select("row")
    if duplicate_keys.rows.filter("stays").isEmpty():
        return unpack_columns(unique_rows)
    tied_rows = packed_docs.join(
        join_side(duplicate_keys).filter("stays"), "key", "left_semi"
    )
    deduplicated_rows = tied_rows.groupBy("key").agg(min_by("row", "tie").alias("row"))
    return unpack_columns(unique_rows.union(deduplicated_rows.select("row")))


def _assign_duplicate_groups(docs: DataFrame, config: MinHashConfig) -> DataFrame:
    """Return each row's sort key (``place``), ``size``, ``grouped`` flag and its group's smallest key (``first``)."""
    sort_key = struct(isnull("doc_id").alias("unnamed"), document_key().alias("key"))
    keyed_docs = docs.select(sort_key.alias("place"), "text")
    sketch_udf = make_text_udf(
        _make_sketch_kernel(config),
        "digest binary, size long, bands array<long>, sketch binary",
    )
    sketches = materialize(
        ensure_parallelism(keyed_docs, "place").select(
            "place", inline(array(sketch_udf("text")))
        )
    )

    threshold = Fraction(str(config.threshold))
    shingle_words = config.shingle_words

    def is_match(left: str, right: str) -> bool:
        left_shingles = _shingle_set(left, shingle_words)
        right_shingles = _shingle_set(right, shingle_words)
        intersection_size = len(left_shingles & right_shingles)
        return intersection_size >= threshold * (
            len(left_shingles) + len(right_shingles) - intersection_size
        )

    # The symmetric difference of two matching sets is at most this fraction of their combined size.
    # The extra 0.25 guards against rounding errors.
    slack = col("size") * float((1 - threshold) / (1 + threshold)) + 0.25
    groups = group_near_duplicates(
        sketches.filter("size > 0"),
        col("bands"),
        slack,
        lambda candidates: keyed_docs.join(candidates, "place"),
        is_match,
    )
    return sketches.join(join_side(groups), "digest", "left").select(
        "place",
        "size",
        isnotnull("first").alias("grouped"),
        coalesce("first", "place").alias("first"),
    )


def _shingle_set(text: str, shingle_words: int) -> set[tuple[bytes, ...]]:
    words = text.encode().lower().split()
    return set(
        zip(*(words[shift:] for shift in range(shingle_words)), strict=False)
    ) or {tuple(words)}


def make_circulant_minhash(
    signature_length: int, seed: int
) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that computes the circulant MinHash signature of a set of 64-bit hashes.

    For each shift, the signature holds the element with the smallest permuted value; ties on the leading bits go to
    the smaller hash. It stores the element's full hash rather than its permuted value, so disjoint sets never agree
    on a coordinate, regardless of their number or size.
    """
    rng = np.random.RandomState(seed)
    table_size = 1 << PERMUTED_BITS
    initial_perm, circulant_perm = (
        rng.permutation(table_size).astype(np.uint16) for _ in range(2)
    )
    initial_inverse, circulant_inverse = (
        np.argsort(permutation).astype(np.uint16)
        for permutation in (initial_perm, circulant_perm)
    )
    wrapped_perm = np.resize(circulant_perm, table_size + signature_length - 1)
    shifts = np.arange(signature_length) % table_size

    def compute_signature(hashes: np.ndarray) -> np.ndarray:
        if not len(hashes):
            return np.zeros(signature_length, np.uint64)
        sorted_hashes = np.sort(hashes)
        prefixes = (sorted_hashes >> np.uint64(64 - PERMUTED_BITS)).view(np.int64)
        shift_table = np.ndarray(
            (table_size, signature_length),
            wrapped_perm.dtype,
            wrapped_perm,
            strides=wrapped_perm.strides * 2,
        )
        batches = (
            initial_perm[prefixes[start : start + SHINGLES_PER_BATCH]]
            for start in range(0, len(sorted_hashes), SHINGLES_PER_BATCH)
        )
        min_values = reduce(
            np.minimum, (shift_table[indices].min(axis=0) for indices in batches)
        )
        return sorted_hashes[
            prefixes.searchsorted(
                initial_inverse[circulant_inverse[min_values] - shifts]
            )
        ]

    return compute_signature


def _parity_sketch(hashes: np.ndarray) -> bytes:
    """Flip one bit per element, so the Hamming distance of two sketches is at most their symmetric difference size."""
    n_bits = max(64, 1 << (SKETCH_BITS_PER_SHINGLE * len(hashes)).bit_length())
    return np.packbits(
        np.bincount(hashes.view(np.int64) & (n_bits - 1), minlength=n_bits).astype(
            np.uint8
        )
        & 1
    ).tobytes()


def _make_sketch_kernel(config: MinHashConfig) -> Callable[[pa.Array], pa.Array]:
    bands = config.bands
    band_width = config.band_width
    shingle_words = config.shingle_words
    compute_signature = make_circulant_minhash(bands * band_width, config.seed)

    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = list(
            map(
                distinct,
                hash_shingles(
                    hash_words(texts, WORD_BYTES), shingle_words, keep_short=True
                ).lists(),
            )
        )
        signatures = np.array(
            [compute_signature(hashes) for hashes in shingle_sets], np.uint64
        )
        salted_hashes = mix64(
            signatures
            + np.arange(bands * band_width, dtype=np.uint64) * GOLDEN_RATIO_64
        )
        return struct_array(
            digest=pa.array(
                [hashlib.sha256(hashes).digest()[:16] for hashes in shingle_sets]
            ),
            size=np.array([len(hashes) for hashes in shingle_sets]),
            bands=list_array(
                salted_hashes.reshape(-1, band_width).sum(axis=1).view(np.int64),
                np.full(len(shingle_sets), bands),
            ),
            sketch=pa.array([_parity_sketch(hashes) for hashes in shingle_sets]),
        )

    return compute_sketches
