"""Nearest-centroid language identification, with multiple centroids per language and outlier rejection.

Each text is represented as an L2-normalized TF-IDF vector of its hashed character 1-, 2- and 3-grams. Letters are
lower-cased, and all other characters are treated as word separators.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, desc, explode, isnotnull

from cupel.llm.arrays import (
    GOLDEN_RATIO_64,
    RaggedArray,
    iter_chunks,
    normalize_characters,
    list_array,
    list_offsets,
    list_parent_indices,
    make_text_udf,
    positions_in_list,
    run_starts,
    struct_array,
)
from cupel.llm.frames import (
    join_side,
    pack_columns,
    store,
    seeded_uniform,
    unpack_columns,
)
from cupel.operators.frames import MaterializedFrame, ensure_parallelism
from cupel.operators.ordering import top_per_group

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 3
FEATURE_BITS = 16
FEATURES = 1 << FEATURE_BITS
CLUSTERING_ROUNDS = 10
# A language gets one centroid per this many sampled texts, so that no centroid overfits to a single text.
TEXTS_PER_CENTROID = 25
# Dense and sparse centroids round differently, so cosine similarities within this margin are treated as ties.
TIE_MARGIN = 1e-6


class SparseVectors(NamedTuple):
    """A batch of sparse vectors, stored as concatenated entries with an entry count per vector."""

    features: np.ndarray
    weights: np.ndarray
    counts: np.ndarray

    def cosines(self, centroids: np.ndarray) -> np.ndarray:
        """Return the cosine similarity of each vector (rows) to each column of ``centroids``."""
        pairs = zip(
            RaggedArray(self.features, self.counts).lists(),
            RaggedArray(self.weights, self.counts).lists(),
            strict=True,
        )
        return np.stack(
            [weights @ centroids.take(features, axis=0) for features, weights in pairs]
        ).clip(0, 1)


class SparseCentroids(NamedTuple):
    """Sparse centroids as an inverted index: ``starts`` has each feature's offset into the centroid ids and weights."""

    starts: np.ndarray
    holders: np.ndarray
    weights: np.ndarray
    ceilings: RaggedArray

    def nearest(self, vectors: SparseVectors) -> tuple[np.ndarray, ...]:
        """Return the index, cosine similarity and distance of each vector's nearest centroid."""
        upper_bounds, sizes = self.ceilings
        nearest = np.zeros(len(vectors.counts), np.intp)
        cosine = np.zeros(len(vectors.counts))
        pairs = zip(
            *(RaggedArray(values, vectors.counts).lists() for values in vectors[:2]),
            strict=True,
        )
        for row, (features, weights) in enumerate(pairs):
            posting_counts = self.starts[features + 1] - self.starts[features]
            posting_indices = np.repeat(
                self.starts[features], posting_counts
            ) + positions_in_list(posting_counts)
            cosines = np.bincount(
                self.holders[posting_indices],
                self.weights[posting_indices] * np.repeat(weights, posting_counts),
                len(sizes),
            )
            nearest[row], cosine[row] = cosines.argmax(), min(cosines.max(), 1)
        upper_bound = upper_bounds[
            list_offsets(sizes)[nearest] + vectors.counts.clip(1, sizes[nearest]) - 1
        ]
        return nearest, cosine, (1 - cosine / upper_bound).clip(0, 1)


@dataclass(frozen=True)
class LanguageModel:
    """IDF weights and centroids for language identification.

    ``languages`` and the rejection ``radii`` list the dense ``centroids`` first, then the sparse ones in ``rare``.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: tuple[str, ...]
    radii: np.ndarray
    rare: SparseCentroids | None = None

    def predict(self, docs: DataFrame) -> DataFrame:
        """Classify each full ``text``. No other column is used, so identical texts get identical results.

        Adds ``lang_pred``, the language of the nearest centroid, and ``score``, the cosine similarity to it. Ties
        go to the language that sorts first. ``distance`` is 1 minus the ratio of that score to the maximum
        possible for a text with the same number of n-grams, which avoids penalizing short texts. A text is
        ``rejected`` if its distance exceeds the language's radius. A text that is null or has no letters is
        labelled ``und``, scores 0 and is rejected. Other columns pass through, and empty input returns no rows.
        """
        upper_bounds = _cosine_upper_bounds(self.centroids)
        classify_udf = make_text_udf(
            lambda texts: self._classify(texts, upper_bounds),
            "lang_pred string, score double, distance double, rejected boolean",
        )
        # Wrap the UDF in explode so that a filter on the prediction cannot make Spark evaluate it twice.
        predictions = pack_columns(docs, verdict=explode(array(classify_udf("text"))))
        return unpack_columns(
            predictions,
            **{
                name: col("verdict")[name]
                for name in predictions.schema["verdict"].dataType.names
            },
        )

    def drop_rejected(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``predict`` does not reject, unchanged."""
        return unpack_columns(
            self.predict(pack_columns(docs, text=col("text"))).filter(~col("rejected"))
        )

    def _classify(self, texts: pa.Array, upper_bounds: np.ndarray) -> pa.Array:
        vectors = _vectorize(texts, self.idf)
        nearest, cosine, distance = _find_nearest_centroids(
            vectors, self.centroids, upper_bounds
        )
        languages = np.array(self.languages, object)
        if self.rare is not None:
            sparse_nearest, sparse_cosine, sparse_distance = self.rare.nearest(vectors)
            sparse_nearest += self.centroids.shape[1]
            is_tie = np.abs(sparse_cosine - cosine) <= TIE_MARGIN
            use_sparse = np.where(
                is_tie,
                languages[sparse_nearest] < languages[nearest],
                sparse_cosine > cosine,
            )
            nearest[use_sparse], cosine[use_sparse], distance[use_sparse] = (
                sparse_nearest[use_sparse],
                sparse_cosine[use_sparse],
                sparse_distance[use_sparse],
            )
        has_letters = vectors.counts > 0
        return struct_array(
            lang_pred=np.where(has_letters, languages[nearest], UNDETERMINED),
            score=cosine,
            distance=distance,
            rejected=~has_letters | (distance > self.radii[nearest]),
        )


def fit_language_model(
    docs: DataFrame,
    *,
    centroids_per_language: int = 4,
    sample_per_language: int = 1000,
    sample_languages: int = 256,
    tolerance: float = 0.7,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of all rows that have a label and at least one letter.

    Document frequencies are computed over all these rows. Centroids are fitted with spherical k-means on a seeded
    sample of at most ``sample_per_language`` distinct full texts per label. Each label is clustered in one task.

    Every prediction task holds the model in memory. The ``sample_languages`` most frequent labels, with ties
    broken by sort order, get up to ``centroids_per_language`` dense centroids of 256 kB each. Every other label
    gets one sparse centroid, at 12 bytes per distinct n-gram in its sample, so rare labels are cheap and none is
    dropped.

    A language's rejection radius is ``median + tolerance * (1 - median)``, where ``median`` is the median distance
    of its texts and 1 is the distance of a text that shares no features with it.

    With no usable training data, the model predicts ``und`` for every text and rejects only those without letters.
    """
    if sample_languages < 1:
        raise ValueError("at least one language needs full centroids")
    labelled = docs.select("text", "lang").filter(isnotnull("lang"))
    idf = _compute_idf(ensure_parallelism(labelled.select("text"), "text"))
    label_counts = store(labelled.groupBy("lang").count())
    top_languages = {
        row.lang
        for row in label_counts.rows.orderBy(desc("count"), "lang")
        .limit(sample_languages)
        .collect()
    }

    def fit_centroids(sample: pa.Table) -> pa.Table:
        return _fit_spherical_kmeans(
            sample,
            centroids_per_language if sample["lang"][0].as_py() in top_languages else 1,
            tolerance,
        )

    centroids_df = (
        _sample_vectors(labelled, idf, label_counts, sample_per_language, seed)
        .groupBy("lang")
        .applyInArrow(
            fit_centroids, "lang string, features binary, weights binary, radius double"
        )
    )
    rows = sorted(centroids_df.collect())
    if not rows:
        return LanguageModel(
            idf, np.zeros((FEATURES, 1), np.float32), (UNDETERMINED,), np.ones(1)
        )
    # Fall back to the first fitted language if the top languages only have texts without letters.
    dense_languages = top_languages & {row.lang for row in rows} or {rows[0].lang}
    languages, features, weights, radii = zip(
        *sorted(rows, key=lambda row: row.lang not in dense_languages), strict=True
    )
    features = [np.frombuffer(buffer, np.int32) for buffer in features]
    weights = [np.frombuffer(buffer, np.float32) for buffer in weights]
    num_dense = sum(language in dense_languages for language in languages)
    centroids = np.zeros((FEATURES, num_dense), np.float32)
    for column in range(num_dense):
        centroids[features[column], column] = weights[column]
    sparse_centroids = (
        _build_sparse_centroids(features[num_dense:], weights[num_dense:])
        if num_dense < len(rows)
        else None
    )
    return LanguageModel(idf, centroids, languages, np.array(radii), sparse_centroids)


def _build_sparse_centroids(
    features: list[np.ndarray], weights: list[np.ndarray]
) -> SparseCentroids:
    sizes = np.array([len(centroid_features) for centroid_features in features])
    flat_features = np.concatenate(features)
    order = np.argsort(flat_features, kind="stable")
    return SparseCentroids(
        list_offsets(np.bincount(flat_features, minlength=FEATURES)),
        list_parent_indices(sizes).astype(np.int32)[order],
        np.concatenate(weights)[order],
        RaggedArray(
            np.concatenate([_cosine_upper_bounds(centroid) for centroid in weights]),
            sizes,
        ),
    )


def _letter_or_space(character: str) -> str:
    return character.lower()[0] if character.isalpha() else " "


def _count_ngrams(texts: pa.Array) -> SparseVectors:
    """Count the occurrences of each hashed n-gram feature in each text."""
    code_points, lengths = normalize_characters(texts.to_pylist(), _letter_or_space)
    text_keys = (list_parent_indices(lengths) << FEATURE_BITS).astype(np.uint32)
    hashes = np.zeros(len(code_points), np.uint64)
    keys = []
    for offset in range(MAX_NGRAM_SIZE):
        end = len(code_points) - offset
        hashes = (hashes[:end] + code_points[offset:]) * GOLDEN_RATIO_64
        is_valid = (
            text_keys[:end] == text_keys[offset:] if offset else code_points != ord(" ")
        )
        keys.append(
            (
                text_keys[:end]
                | (hashes >> np.uint64(64 - FEATURE_BITS)).astype(np.uint32)
            )[is_valid]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    starts = run_starts(sorted_keys)
    unique_keys = sorted_keys[starts].astype(np.int32)
    counts = np.bincount(unique_keys >> FEATURE_BITS, minlength=len(texts))
    return SparseVectors(
        unique_keys & (FEATURES - 1), np.diff(starts, append=len(sorted_keys)), counts
    )


def _vectorize(texts: pa.Array, idf: np.ndarray) -> SparseVectors:
    features, frequencies, counts = _count_ngrams(texts)
    weights = (1 + np.log(frequencies, dtype=np.float32)) * idf[features]
    norms = np.sqrt(
        np.add.reduceat(weights * weights, list_offsets(counts)[:-1][counts > 0])
    )
    return SparseVectors(
        features, weights / np.repeat(norms, counts[counts > 0]), counts
    )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute smoothed IDF per feature. Each task emits document frequencies, with its document count in the last slot."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(FEATURES + 1, np.int64)
        for batch in batches:
            for ngrams in map(_count_ngrams, iter_chunks(batch.column(0))):
                totals[:FEATURES] += np.bincount(ngrams.features, minlength=FEATURES)
                totals[FEATURES] += np.count_nonzero(ngrams.counts)
        yield pa.record_batch(
            {"slot": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    doc_frequencies = (
        texts.mapInArrow(count_doc_frequencies, "slot long, texts long")
        .groupBy("slot")
        .sum("texts")
        .toArrow()
    )
    totals = np.zeros(FEATURES + 1)
    totals[doc_frequencies.column(0).to_numpy()] = doc_frequencies.column(1).to_numpy()
    return (1 + np.log((1 + totals[FEATURES]) / (1 + totals[:FEATURES]))).astype(
        np.float32
    )


def _sample_vectors(
    labelled: DataFrame,
    idf: np.ndarray,
    label_counts: MaterializedFrame,
    sample_size: int,
    seed: int,
) -> DataFrame:
    """Vectorize the texts with the lowest random draws per language. Most others are filtered out before the shuffle."""

    def vectorize(texts: pa.Array) -> pa.Array:
        features, weights, counts = _vectorize(texts, idf)
        return list_array(struct_array(feature=features, weight=weights), counts)

    candidates = (
        labelled.join(join_side(label_counts), "lang")
        .withColumn("draw", seeded_uniform(seed, "language", col("text")))
        .filter(col("draw") * col("count") < 2 * sample_size)
        .dropDuplicates(["lang", "draw"])
        .select(
            "lang",
            "draw",
            make_text_udf(vectorize, "array<struct<feature int, weight float>>")(
                "text"
            ).alias("vector"),
        )
    )
    return top_per_group(candidates, ["lang"], [col("draw")], sample_size, "rank")


def _fit_spherical_kmeans(
    sample: pa.Table, max_centroids: int, tolerance: float
) -> pa.Table:
    """Run spherical k-means on one language's sample, using its first texts as the initial centroids."""
    arrow_vectors = sample.sort_by("rank")["vector"].combine_chunks()
    counts = arrow_vectors.value_lengths().to_numpy()
    vectors = SparseVectors(
        *(field.to_numpy() for field in arrow_vectors.flatten().flatten()),
        counts[counts > 0],
    )
    schema = pa.schema(
        {
            "lang": pa.string(),
            "features": pa.binary(),
            "weights": pa.binary(),
            "radius": pa.float64(),
        }
    )
    if not len(vectors.counts):
        return schema.empty_table()
    num_centroids = min(
        max_centroids, max(len(vectors.counts) // TEXTS_PER_CENTROID, 1)
    )
    assignments = np.minimum(np.arange(len(vectors.counts)), num_centroids)
    centroids = _compute_centroids(vectors, assignments)[:, :num_centroids].copy()
    for _ in range(CLUSTERING_ROUNDS):
        previous_assignments = assignments
        assignments = vectors.cosines(centroids).argmax(axis=1)
        if np.array_equal(previous_assignments, assignments):
            break
        centroids = _compute_centroids(vectors, assignments)
    median_distance = np.median(
        _find_nearest_centroids(vectors, centroids, _cosine_upper_bounds(centroids))[2]
    )
    language_fields = {
        "lang": sample["lang"][0].as_py(),
        "radius": median_distance + tolerance * (1 - median_distance),
    }
    nonzero_entries = (
        (np.flatnonzero(centroid).astype(np.int32), centroid[centroid != 0])
        for centroid in centroids.T
    )
    rows = [
        {
            **language_fields,
            "features": features.tobytes(),
            "weights": weights.tobytes(),
        }
        for features, weights in nonzero_entries
    ]
    return pa.Table.from_pylist(rows, schema)


def _compute_centroids(vectors: SparseVectors, assignments: np.ndarray) -> np.ndarray:
    """Return one column per non-empty cluster, holding the L2-normalized sum of its vectors."""
    cluster_ids, cluster_indices = np.unique(assignments, return_inverse=True)
    flat_indices = vectors.features * len(cluster_ids) + np.repeat(
        cluster_indices, vectors.counts
    )
    sums = np.bincount(
        flat_indices, vectors.weights, FEATURES * len(cluster_ids)
    ).reshape(FEATURES, len(cluster_ids))
    return (sums / np.linalg.norm(sums, axis=0)).astype(np.float32)


def _cosine_upper_bounds(centroids: np.ndarray) -> np.ndarray:
    """Return the maximum possible cosine similarity to each centroid. Row n applies to vectors with n + 1 entries."""
    return np.sqrt(
        np.cumsum(np.sort(centroids * centroids, axis=0)[::-1], axis=0)
    ).clip(1e-9, 1)


def _find_nearest_centroids(
    vectors: SparseVectors, centroids: np.ndarray, upper_bounds: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the index, cosine similarity and distance of each vector's nearest centroid."""
    cosines = vectors.cosines(centroids).astype(np.float64)
    nearest = cosines.argmax(axis=1)
    cosine = cosines.max(axis=1)
    return (
        nearest,
        cosine,
        (1 - cosine / upper_bounds[np.maximum(vectors.counts - 1, 0), nearest]).clip(
            0, 1
        ),
    )
