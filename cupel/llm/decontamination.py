"""Benchmark decontamination using a set similarity join with prefix filtering (Chaudhuri et al., 2006; Xiao et al., 2008).

A *probe* is the set of word shingles in a benchmark item, or in a sliding window over its words. A document span
of the same length matches if it contains a given fraction of that set. Any match must include one of the probe's
few rarest shingles, so only those are joined and common phrases generate no candidates.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. Shingles are compared
by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    arrays_zip,
    asc_nulls_first,
    ceil,
    coalesce,
    col,
    collect_set,
    dense_rank,
    element_at,
    explode,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
)

from cupel.llm.arrays import (
    byte_class,
    hash_shingles,
    hash_words,
    list_array,
    list_parent_indices,
    make_text_udf,
    positions_in_list,
    struct_array,
)
from cupel.llm.frames import (
    document_key,
    join_side,
    pack_columns,
    store,
    unpack_columns,
)
from cupel.operators.frames import materialize, ensure_parallelism

WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# The broadcast Bloom filter takes 0.5 MB to 64 MB. A benchmark that exceeds its capacity only sends more false
# positives to the join.
BLOOM_ADDRESS_BITS = range(22, 30)
BLOOM_BITS_PER_SHINGLE = 64


@dataclass(frozen=True)
class OverlapConfig:
    """Criteria for matching a document against a benchmark item.

    Each sliding window of ``window`` words in an item is a probe. A shorter item, or every item if ``window`` is
    None, forms a single probe. An item with fewer than ``shingle_words`` words forms a single shingle. A match
    must contain at least the fraction ``containment`` of the probe's distinct shingles and, if ``verbatim`` is
    set, all of its words in order.
    """

    window: int | None = None
    containment: float = 0.8
    verbatim: bool = False
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.containment <= 1:
            raise ValueError("containment must lie above 0 and be at most 1")
        if self.shingle_words < 1 or (
            self.window is not None and self.window < self.shingle_words
        ):
            raise ValueError(
                "a shingle needs at least one word, and a window at least one shingle"
            )


TEN_WORDS_VERBATIM = OverlapConfig(window=10, containment=1.0, verbatim=True)


def contamination_report(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = TEN_WORDS_VERBATIM
) -> DataFrame:
    """Report where each row of ``docs`` overlaps the ``benchmark`` (``item_id``, ``text``).

    Returns one row per input row with ``doc_id``, ``n_words``, ``spans`` (merged matches, as ``start`` and
    exclusive ``end`` word offsets), ``n_hit`` (the number of matched words) and the sorted, distinct ``item_ids``.

    A null or empty text on either side has no words and matches nothing. An item with a null id contributes
    spans but is omitted from ``item_ids``. Each row is checked on its own full text, regardless of length, even
    if its id is null or duplicated. Duplicate items count once, extra columns are ignored, and either DataFrame
    may be empty.
    """
    word_counts, hits = _find_contamination(docs, benchmark, overlap)
    filled_arrays = {
        name: coalesce(name, array().cast(hits.schema[name].dataType))
        for name in ("spans", "item_ids")
    }
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    report = word_counts.join(hits, "key", "left").withColumns(filled_arrays)
    return report.select(
        "key.doc_id", "n_words", "spans", n_hit.alias("n_hit"), "item_ids"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = TEN_WORDS_VERBATIM
) -> DataFrame:
    """Return the rows that have no match in ``contamination_report``, unchanged."""
    _, hits = _find_contamination(docs, benchmark, overlap)
    return unpack_columns(
        pack_columns(docs, key=document_key()).join(
            join_side(store(hits.select("key"))), "key", "left_anti"
        )
    )


def _find_contamination(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig
) -> tuple[DataFrame, DataFrame]:
    """Return word counts for all documents, and spans and item ids for those that match. Texts are read once."""
    items = materialize(_shingle_benchmark(benchmark, overlap.shingle_words))
    widths, num_shingles, max_item_length = items.agg(
        collect_set("width"), F.sum(size("shingles")), F.max(size("shingles"))
    ).first()
    max_probe_length = (
        overlap.window - overlap.shingle_words + 1
        if overlap.window
        else max_item_length or 1
    )
    scanned = materialize(
        _scan(
            docs,
            sorted({*widths, overlap.shingle_words}),
            _build_bloom_filter(items, num_shingles or 0),
        )
    )
    shingle_hits = _explode_shingle_hits(scanned, max_probe_length)
    prefixes = store(
        _select_prefix_shingles(
            _build_probes(items, max_probe_length, overlap.containment), shingle_hits
        ),
        counting=size("shingles"),
    )
    matches = _verify_candidates(
        shingle_hits.join(join_side(prefixes), ["width", "shingle"]), overlap.verbatim
    )
    hits = matches.groupBy("key").agg(
        collect_set(struct("start", "end")).alias("spans"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return scanned.select("key", "n_words"), _with_merged_spans(hits)


def _shingle_benchmark(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ordered ``shingles`` and their ``width`` in words for each item with at least one word."""

    def shingle_texts(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, WORD_BYTES)
        widths = words.counts.clip(1, shingle_words)
        shingles_by_width = {
            width: hash_shingles(words, width).lists() for width in set(widths.tolist())
        }
        shingles = [
            shingles_by_width[width][text_index].view(np.int64)
            for text_index, width in enumerate(widths.tolist())
        ]
        return struct_array(
            width=widths.astype(np.int32),
            shingles=pa.array(shingles, pa.list_(pa.int64())),
        )

    shingled = make_text_udf(shingle_texts, "width int, shingles array<long>")("text")
    return benchmark.select("item_id", inline(array(shingled))).filter(
        size("shingles") > 0
    )


def _build_bloom_filter(items: DataFrame, num_shingles: int) -> np.ndarray:
    """Build a Bloom filter of the benchmark shingles. Each shingle sets two bits, one per half of its hash."""
    address_bits = next(
        (
            bits
            for bits in BLOOM_ADDRESS_BITS
            if 1 << bits >= num_shingles * BLOOM_BITS_PER_SHINGLE
        ),
        BLOOM_ADDRESS_BITS[-1],
    )
    bitmasks = (
        items.select(explode("shingles").alias("shingle"))
        .select(explode(array("shingle", shiftright("shingle", 32))).alias("half"))
        .select(
            col("half").bitwiseAND((1 << address_bits) - 1).cast("int").alias("bit")
        )
        .groupBy(shiftright("bit", 6))
        .agg(expr("bit_or(shiftleft(1L, bit % 64))"))
        .toArrow()
    )
    bloom_filter = np.zeros(1 << address_bits >> 6, np.int64)
    bloom_filter[bitmasks.column(0).to_numpy()] = bitmasks.column(1).to_numpy()
    return bloom_filter


def _query_bloom_filter(shingles: np.ndarray, bloom_filter: np.ndarray) -> np.ndarray:
    """Return the indices of the shingles that pass the Bloom filter, which may include false positives."""

    def is_bit_set(hashes: np.ndarray) -> np.ndarray:
        return (
            (bloom_filter[(hashes >> 6) & (len(bloom_filter) - 1)] >> (hashes & 63)) & 1
        ).astype(bool)

    candidate_indices = np.flatnonzero(is_bit_set(shingles))
    return candidate_indices[is_bit_set(shingles[candidate_indices] >> 32)]


def _scan(docs: DataFrame, widths: list[int], bloom_filter: np.ndarray) -> DataFrame:
    """Return each document's word count and its Bloom filter hits (``seen``), ordered by width and position."""
    bloom_broadcast = docs.sparkSession.sparkContext.broadcast(bloom_filter)

    def scan_texts(texts: pa.Array) -> pa.Array:
        words = hash_words(texts, WORD_BYTES)
        hits_per_width = []
        for width in widths:
            hashes, counts = hash_shingles(words, width)
            hit_indices = _query_bloom_filter(
                hashes.view(np.int64), bloom_broadcast.value
            )
            columns = (
                list_parent_indices(counts),
                np.full(len(hashes), width),
                positions_in_list(counts),
                hashes.view(np.int64),
            )
            hits_per_width.append(np.stack([values[hit_indices] for values in columns]))
        all_hits = np.concatenate(hits_per_width, axis=1)
        text_index, width, position, shingle = all_hits[
            :, np.argsort(all_hits[0], kind="stable")
        ]
        hit_structs = struct_array(
            width=width.astype(np.int32), at=position.astype(np.int32), shingle=shingle
        )
        return struct_array(
            n_words=words.counts,
            seen=list_array(hit_structs, np.bincount(text_index, minlength=len(texts))),
        )

    scan_result = make_text_udf(
        scan_texts, "n_words long, seen array<struct<width int, at int, shingle long>>"
    )("text")
    keyed_docs = ensure_parallelism(
        docs.select(document_key().alias("key"), "text"), "key"
    )
    return keyed_docs.select("key", inline(array(scan_result)))


def _explode_shingle_hits(scanned: DataFrame, max_probe_length: int) -> DataFrame:
    """Explode to one row per shingle hit, with all ``nearby`` hits that could fall in the same probe-length span."""
    slice_start = greatest(col("index") - max_probe_length + 2, lit(1))
    return scanned.select(
        "key", "seen", posexplode("seen").alias("index", "sighting")
    ).select(
        "key",
        "sighting.*",
        F.slice(
            "seen", slice_start, col("index") + max_probe_length + 1 - slice_start
        ).alias("nearby"),
    )


def _build_probes(
    items: DataFrame, max_probe_length: int, containment: float
) -> DataFrame:
    """Split items into sliding windows of shingles, each with the distinct shingle count ``needed`` for a match."""
    starts = sequence(lit(1), greatest(size("shingles") - max_probe_length + 1, lit(1)))
    windows = transform(
        starts, lambda start: F.slice("shingles", start, max_probe_length)
    )
    min_overlap = ceil(
        size(array_distinct("shingles")) * lit(containment).cast("decimal(10, 9)")
    ).cast("int")
    return items.select(
        "item_id", "width", explode(windows).alias("shingles")
    ).withColumn("needed", min_overlap)


def _select_prefix_shingles(probes: DataFrame, shingle_hits: DataFrame) -> DataFrame:
    """Select each probe's rarest shingles, one more than a match may miss. Shingles with no hits are dropped."""
    distinct_shingles = array_distinct("shingles")
    frequency_window = Window.partitionBy("item_id", "shingles").orderBy(
        asc_nulls_first("count"), "shingle"
    )
    return (
        probes.withColumn("shingle", explode(distinct_shingles))
        .join(shingle_hits.groupBy("shingle").count(), "shingle", "left")
        .withColumn("rank", dense_rank().over(frequency_window))
        .filter(
            (col("rank") <= size(distinct_shingles) - col("needed") + 1)
            & isnotnull("count")
        )
        .select("item_id", "width", "shingles", "needed", "shingle")
        .distinct()
    )


def _verify_candidates(candidates: DataFrame, verbatim: bool) -> DataFrame:
    """Return the matching spans around each prefix shingle hit, from the first to the last matched word."""
    probe_length = size("shingles")
    min_overlap = col("needed")
    hit_position = col("at")
    start = col("first.at")
    has_enough_hits = size("nearby") >= min_overlap
    # The span must cover the prefix hit and contain at least min_overlap hits, counted from its start.
    is_valid_start = start.between(hit_position - probe_length + 1, hit_position) & (
        get("nearby", col("index") + min_overlap - 1).at < start + probe_length
    )
    matched_hits = F.filter(
        F.slice("nearby", col("index") + 1, probe_length),
        lambda hit: (hit.at < start + probe_length)
        & array_contains("shingles", hit.shingle),
    )
    matched_shingles = col("shared.shingle")
    return (
        candidates.filter(has_enough_hits)
        .select("*", posexplode("nearby").alias("index", "first"))
        .filter(is_valid_start & array_contains("shingles", col("first.shingle")))
        .withColumn("shared", matched_hits)
        .filter(
            matched_shingles == col("shingles")
            if verbatim
            else size(array_distinct(matched_shingles)) >= min_overlap
        )
        .select(
            "key",
            "item_id",
            start.alias("start"),
            (element_at("shared", -1).at + col("width")).alias("end"),
        )
    )


def _with_merged_spans(hits: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans.

    Starts and ends are sorted independently, so a start greater than the previous end marks a gap.
    """
    sorted_bounds = hits.withColumns(
        {"starts": sort_array("spans.start"), "ends": sort_array("spans.end")}
    )
    merged_starts = F.filter(
        "starts", lambda start, i: coalesce(start > get("ends", i - 1), lit(True))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: coalesce(get("starts", i + 1) > end, lit(True))
    )
    return sorted_bounds.select(
        "key",
        arrays_zip(merged_starts.alias("start"), merged_ends.alias("end")).alias(
            "spans"
        ),
        "item_ids",
    )
