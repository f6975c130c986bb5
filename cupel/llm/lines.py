"""Corpus-wide deduplication of exact and near-duplicate lines.

Lines are normalized: lowercased, with digits mapped to 0 and runs of anything other than letters, marks and digits
collapsed to one space. Each line gets a SimHash (Charikar, 2002) of its character 5-grams, made of 64-bit blocks.
Two n-block fingerprints with a Hamming distance below n must share a block (Manku et al., 2007), so blocks are the
join keys.

If every n-gram voted on every bit, one changed word would flip a few bits in every block of a short line. Instead,
each block is the bitwise majority of a few n-grams (its voters), sampled by hash from the whole line. An edit then
affects only the blocks whose voters it changes, even if it shifts the rest of the line.
"""

from __future__ import annotations

import unicodedata
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    get,
    inline,
    isnull,
    lit,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    xxhash64,
)

from cupel.llm.arrays import (
    RaggedArray,
    normalize_characters,
    list_array,
    list_offsets,
    make_text_udf,
    positions_in_list,
    rolling_hash,
    run_starts,
    mix64,
    struct_array,
)
from cupel.llm.frames import (
    document_key,
    join_side,
    pack_columns,
    store_wide,
    unpack_columns,
)
from cupel.llm.linking import group_near_duplicates
from cupel.operators.frames import materialize, ensure_parallelism

BLOCK_BYTES = 8
BLOCKS = 8
FEATURES_PER_BLOCK = 7
NGRAM_SIZE = 5
# An n-gram that occurs more often than this in a line is combined with the following n-gram. Otherwise, the common
# n-grams of a language would give all long lines similar fingerprints.
FREQUENT_NGRAM_THRESHOLD = 8
# If fingerprints differ in more than this fraction of their bits, a shared block is treated as a chance collision.
MAX_DIFFERING_SHARE = 0.25
# A feature key packs the line index into the high bits and the feature hash into the low bits.
_LINE_BITS = np.uint64(26)
_FEATURE_BITS = np.uint64(38)
# Approximate number of candidate features sorted per voter. Affects performance only, never the result.
_CANDIDATE_OVERSAMPLING = 2
# Number of characters the greedy word alignment searches ahead for a match.
_LOOKAHEAD = 12


def remove_repeated_lines(
    docs: DataFrame,
    *,
    similarity: float = 0.8,
    blocks: int = BLOCKS,
    voters: int = FEATURES_PER_BLOCK,
) -> DataFrame:
    """Keep the first line in each connected group of near-duplicates, and add ``n_lines`` and ``n_removed``.

    Lines match if they are equal after normalization. They also match if their fingerprints agree on at least one
    of the ``blocks`` and three quarters of all bits, and 1 - edit distance / longer length is at least
    ``similarity``. Lines are ordered by ``doc_id`` (nulls last), then by position in the document.

    With the defaults, recall for a 100-character line is close to 100% after a one-character edit and about 90%
    after a one-word edit. Recall increases with line length and with ``blocks``. More ``voters`` (features per
    block) reduce collisions between unrelated lines, so increase both beyond ten million lines.

    Texts are split on line feeds. Lines without letters, such as blank or numeric lines, are always kept. A null
    text stays null and has no lines, an empty text has one line, and a text with every line removed becomes empty.
    Different texts with the same id are separate documents; rows with the same id and text count as one document
    and get the same result. Lines are never truncated. Other columns pass through, and empty input returns no rows.
    """
    if not 0 < similarity <= 1 or blocks < 1 or voters < 1 or voters % 2 == 0:
        raise ValueError(
            "similarity must lie between 0 and 1, and at least one block needs an odd number of voters"
        )
    packed_docs = pack_columns(docs, key=document_key(), text=col("text"))
    lines = split("text", "\n")
    fingerprint_udf = make_text_udf(
        partial(fingerprint_lines, blocks=blocks, voters=voters),
        "array<struct<line int, digest binary, sketch binary>>",
    )
    fingerprints = materialize(
        ensure_parallelism(packed_docs.select("key", "text"), "key").select(
            "key", inline(fingerprint_udf("text"))
        )
    )
    items = fingerprints.select(
        struct(isnull("key.doc_id").alias("unnamed"), "key", "line").alias("place"),
        "digest",
        "sketch",
        lit(0).alias("size"),
    )

    def with_texts(candidates: DataFrame) -> DataFrame:
        doc_lines = packed_docs.select("key", lines.alias("lines"))
        return doc_lines.join(candidates, col("key") == col("place.key")).withColumn(
            "text", get("lines", "place.line")
        )

    max_edit_ratio = 1 - Fraction(str(similarity))

    def is_match(left: str, right: str) -> bool:
        left_norm = _normalize_line(left)
        right_norm = _normalize_line(right)
        return within_edit_distance(
            left_norm,
            right_norm,
            int(max_edit_ratio * max(len(left_norm), len(right_norm))),
        )

    slack = lit(MAX_DIFFERING_SHARE * blocks * BLOCK_BYTES * 8 / 2)
    groups = group_near_duplicates(
        items, _block_keys(blocks), slack, with_texts, is_match
    )
    removed_lines = store_wide(
        items.join(join_side(groups), "digest")
        .filter(col("place") != col("first"))
        .groupBy("place.key")
        .agg(collect_set("place.line").alias("removed")),
        4 * size("removed"),
    )
    n_lines = array_size("lines")
    removed_indices = col("removed")
    retained_lines = transform(
        array_except(sequence(lit(0), n_lines - 1), removed_indices),
        lambda idx: get("lines", idx),
    )
    return unpack_columns(
        packed_docs.join(join_side(removed_lines), "key", "left").withColumn(
            "lines", lines
        ),
        text=coalesce(array_join(retained_lines, "\n"), "text"),
        n_lines=coalesce(n_lines, lit(0)).cast("long"),
        n_removed=coalesce(array_size(removed_indices), lit(0)).cast("long"),
    )


def _block_keys(blocks: int) -> Column:
    starts = range(1, blocks * BLOCK_BYTES, BLOCK_BYTES)
    return array(
        *(
            xxhash64(lit(start), substring("sketch", start, BLOCK_BYTES))
            for start in starts
        )
    )


def _normalize_char(character: str) -> str:
    category = unicodedata.category(character)[0]
    return character.lower()[0] if category in "LM" else "0" if category == "N" else " "


class _NormalizationTable(dict):
    """A ``str.translate`` table that lazily computes and caches each character's normalized form."""

    def __missing__(self, code_point: int) -> int:
        return self.setdefault(code_point, ord(_normalize_char(chr(code_point))))


_NORMALIZATION_TABLE = _NormalizationTable()


def _normalize_line(line: str) -> str:
    return " ".join(line.translate(_NORMALIZATION_TABLE).split())


def fingerprint_lines(
    texts: pa.Array, blocks: int = BLOCKS, voters: int = FEATURES_PER_BLOCK
) -> pa.Array:
    """Return, for each text, the index, content digest and SimHash of every line that contains a letter."""
    split_texts = [text.split("\n") for text in texts.to_pylist()]
    lines_per_text = np.array([len(lines) for lines in split_texts])
    code_points, lengths = normalize_characters(
        [line for lines in split_texts for line in lines], _normalize_char
    )
    has_letter = np.maximum.reduceat(code_points, list_offsets(lengths)[:-1]) > ord("0")
    ngrams, counts = _hash_ngrams(code_points, lengths)
    features = _select_candidate_features(
        _extract_features(ngrams, counts), counts, blocks, voters
    )
    sketches = _compute_simhashes(features, len(counts), blocks, voters)
    # Spark sorts and joins much faster on a single binary value than on a struct.
    digests = np.column_stack([_hash_lines(ngrams, counts), sketches.sum(axis=1)])
    fingerprints = struct_array(
        line=positions_in_list(lines_per_text).astype(np.int32)[has_letter],
        digest=_to_binary_array(digests[has_letter]),
        sketch=_to_binary_array(sketches[has_letter]),
    )
    return list_array(
        fingerprints, np.add.reduceat(has_letter, list_offsets(lines_per_text)[:-1])
    )


def _to_binary_array(matrix: np.ndarray) -> pa.Array:
    return pa.array(
        matrix.view(f"V{matrix.shape[1] * matrix.itemsize}").ravel().tolist(),
        pa.binary(),
    )


def _hash_ngrams(code_points: np.ndarray, lengths: np.ndarray) -> RaggedArray:
    """Hash each line's n-grams in order. A line shorter than ``NGRAM_SIZE`` counts as a single n-gram."""
    hashes = mix64(rolling_hash(code_points, NGRAM_SIZE))
    offsets = list_offsets(lengths)
    is_ngram_start = np.ones(len(code_points), bool)
    is_ngram_start[
        np.maximum(offsets[1:, None] - np.arange(1, NGRAM_SIZE), offsets[:-1, None])
    ] = False
    is_ngram_start[offsets[:-1]] = True
    short_lines = np.flatnonzero(lengths < NGRAM_SIZE)
    if len(short_lines):
        starts = offsets[short_lines]
        sizes = lengths[short_lines]
        positions = positions_in_list(sizes)
        indexed_chars = (positions << 32) + code_points[
            np.repeat(starts, sizes) + positions
        ]
        hashes[starts] = np.add.reduceat(
            mix64(indexed_chars.view(np.uint64)), list_offsets(sizes)[:-1]
        )
    return RaggedArray(hashes[is_ngram_start], np.maximum(lengths - NGRAM_SIZE + 1, 1))


def _hash_lines(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Hash each line as a weighted sum of its n-gram hashes, with an odd pseudorandom weight per position."""
    weights = mix64(np.arange(counts.max(), dtype=np.uint64)) | np.uint64(1)
    return np.add.reduceat(
        weights.take(positions_in_list(counts)) * ngrams, list_offsets(counts)[:-1]
    )


def _extract_features(ngrams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return a feature key for each n-gram, ordered by line but unordered within a line.

    A frequent n-gram is combined with the following n-gram in its line, if any. Duplicate keys are then
    distinguished by their occurrence index.
    """
    keys = ngrams >> _LINE_BITS
    keys |= np.repeat(np.arange(len(counts), dtype=np.uint64) << _FEATURE_BITS, counts)
    upper_bounds = _count_upper_bounds(keys, counts)
    frequent_idx = _find_frequent_ngrams(
        keys, np.flatnonzero(upper_bounds > FREQUENT_NGRAM_THRESHOLD)
    )
    keys[frequent_idx] = _number_repeats(
        np.sort(
            _combine_hashes(
                keys[frequent_idx], keys[frequent_idx + NGRAM_SIZE] << _LINE_BITS
            )
        )
    )
    upper_bounds[frequent_idx] = 0
    collision_idx = np.flatnonzero(upper_bounds > 1)
    keys[collision_idx] = _number_repeats(np.sort(keys[collision_idx]))
    return keys


def _count_upper_bounds(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Upper-bound each key's frequency by bucketing on its low bits, which rules out most keys without a sort."""
    table_sizes = 1 << np.log2(6 * counts).astype(
        np.int64
    )  # Each line gets three to six slots per n-gram.
    slots = np.repeat(table_sizes - 1, counts)
    slots &= keys.view(np.int64)
    slots += np.repeat(list_offsets(table_sizes)[:-1], counts)
    slot_counts = np.zeros(table_sizes.sum(), np.uint32)
    np.add.at(slot_counts, slots, np.uint32(1))
    return slot_counts.take(slots)


def _find_frequent_ngrams(keys: np.ndarray, candidate_idx: np.ndarray) -> np.ndarray:
    """Return the candidate indices whose n-gram is frequent in its line and followed by another in the same line."""
    _, inverse, occurrences = np.unique(
        keys[candidate_idx], return_inverse=True, return_counts=True
    )
    frequent_idx = candidate_idx[
        (occurrences[inverse] > FREQUENT_NGRAM_THRESHOLD)
        & (candidate_idx < len(keys) - NGRAM_SIZE)
    ]
    return frequent_idx[
        keys[frequent_idx] >> _FEATURE_BITS
        == keys[frequent_idx + NGRAM_SIZE] >> _FEATURE_BITS
    ]


def _number_repeats(sorted_keys: np.ndarray) -> np.ndarray:
    """Rehash duplicate keys in place with their occurrence index, leaving each first occurrence unchanged."""
    duplicate_idx = np.flatnonzero(sorted_keys[1:] == sorted_keys[:-1]) + 1
    duplicate_keys = sorted_keys[duplicate_idx]
    occurrence_idx = (
        positions_in_list(
            np.diff(run_starts(duplicate_keys), append=len(duplicate_idx))
        )
        + 1
    )
    sorted_keys[duplicate_idx] = _combine_hashes(
        duplicate_keys, occurrence_idx.view(np.uint64)
    )
    return sorted_keys


def _combine_hashes(keys: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Mix ``values`` into the feature hashes of ``keys``, preserving the line index bits."""
    return keys ^ (mix64(mix64(keys << _LINE_BITS) + values) >> _LINE_BITS)


def _select_candidate_features(
    features: np.ndarray, counts: np.ndarray, blocks: int, voters: int
) -> np.ndarray:
    """Return the sorted features that lie just after a block's position on the hash ring.

    A line with too few candidates for any block keeps all of its features.
    """
    max_offset = np.minimum(
        (_CANDIDATE_OVERSAMPLING * voters * blocks / counts) * 2**32, 2**32 - 1
    ).astype(np.uint32)
    # The product overflows at each block boundary, leaving the fractional offset between adjacent blocks.
    is_candidate = (features >> (_FEATURE_BITS - 32)).astype(np.uint32) * np.uint32(
        blocks
    ) <= np.repeat(max_offset, counts)
    candidates = np.sort(features.compress(is_candidate))
    block_counts = np.diff(
        _block_starts(candidates, len(counts), blocks).ravel(), append=len(candidates)
    ).reshape(-1, blocks)
    needs_fallback = block_counts.min(axis=1) < voters
    merged = np.concatenate(
        [
            candidates,
            np.sort(features[np.repeat(needs_fallback, counts) & ~is_candidate]),
        ]
    )
    merged.sort(kind="stable")  # The stable sort merges two sorted runs in one pass.
    return merged


def _block_starts(features: np.ndarray, n_lines: int, blocks: int) -> np.ndarray:
    """Return each line's block start indices in the sorted features. Blocks are evenly spaced on the hash ring."""
    ring_positions = np.array(
        [-(-(block << 32) // blocks) for block in range(blocks)], np.uint64
    ) << (_FEATURE_BITS - 32)
    return np.searchsorted(
        features,
        np.arange(n_lines, dtype=np.uint64)[:, None] << _FEATURE_BITS | ring_positions,
    )


def _compute_simhashes(
    features: np.ndarray, n_lines: int, blocks: int, voters: int
) -> np.ndarray:
    """Compute one row of SimHash blocks per line.

    Each block is the bitwise majority of the hashes of the next ``voters`` features on the hash ring.
    """
    indices = _block_starts(features, n_lines, blocks)
    starts = indices[:, :1]
    ends = np.append(indices[1:, 0], len(features))[:, None]
    # vote_masks[n] holds the bits that have received at least n votes.
    vote_masks = np.zeros((voters // 2 + 2, n_lines, blocks), np.uint64)
    vote_masks[0] = ~np.uint64(0)
    for _ in range(voters):
        indices = np.where(indices == ends, starts, indices)
        vote_masks[1:] |= vote_masks[:-1] & mix64(
            (features[indices] << _LINE_BITS) + np.arange(blocks, dtype=np.uint64)
        )
        indices += 1
    return vote_masks[-1]


def within_edit_distance(left: str, right: str, max_distance: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_distance``.

    Any alignment gives an upper bound, so a greedy word alignment confirms most near-duplicates in linear time.
    """
    if abs(len(left) - len(right)) > max_distance:
        return False
    return (
        _word_alignment_cost(left, right) <= max_distance
        or edit_distance(left, right) <= max_distance
    )


def _word_alignment_cost(left: str, right: str) -> int:
    """Return the edit cost of greedily matching each word to its next nearby occurrence and replacing the gaps."""
    edits = skipped = cursor = 0
    right += " "
    for word in left.split(" "):
        length = len(word) + 1
        match_pos = right.find(
            f"{word} ", cursor, cursor + 2 * skipped + length + _LOOKAHEAD
        )
        if match_pos < 0:
            skipped += length
        else:
            edits = edits + max(skipped, match_pos - cursor)
            skipped = 0
            cursor = match_pos + length
    return edits + max(skipped, len(right) - cursor)


def edit_distance(left: str, right: str) -> int:
    """Compute the Levenshtein distance with the bit-parallel algorithm of Myers (1999).

    Two bit vectors hold the positive and negative vertical deltas of a whole column of the distance matrix.
    """
    char_masks: dict[str, int] = {}
    for i, char in enumerate(left):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    full_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = full_mask, 0
    for char in right:
        match_mask = char_masks.get(char, 0) | vert_neg
        diag_zero = (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | full_mask ^ (diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | full_mask ^ (diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()
