"""Tests for MinHash near-duplicate grouping, checked against brute-force comparison of shingle sets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from cupel.llm import linking, queries
from cupel.llm.components import connected_components
from cupel.llm.minhash import (
    MinHashConfig,
    make_circulant_minhash,
    drop_near_duplicates,
    near_duplicate_groups,
)
from cupel.operators.frames import local_frame
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    brute_force_components,
    generate_text,
    make_texts_df,
    with_colliding_columns,
    replace_words,
)

TRIGRAM_SIMILARITY = MinHashConfig(shingle_words=3, threshold=0.85)


def assert_equals_brute_force(spark, texts):
    tokenized = [text.encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))}
        for words in tokenized
    ]
    groups = brute_force_components(
        shingle_sets, lambda a, b: 100 * len(a & b) >= 85 * len(a | b)
    )
    expected = [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups)
    ]
    assert_same_rows(
        near_duplicate_groups(
            make_texts_df(spark, enumerate(texts)), TRIGRAM_SIMILARITY
        ),
        expected,
    )
    return groups


def test_signatures_estimate_jaccard_similarity():
    hashes = np.random.default_rng(0).integers(0, 2**64, 3_000, np.uint64)
    minhash = make_circulant_minhash(4_096, 0)
    assert np.mean(minhash(hashes[:2_400]) == minhash(hashes[600:])) == pytest.approx(
        0.6, abs=0.03
    )


@pytest.mark.parametrize(("sets", "size"), [(20_000, 1), (2, 2_000_000)])
def test_signatures_of_disjoint_sets_never_collide(sets, size):
    disjoint = np.random.default_rng(0).integers(0, 2**64, (sets, size), np.uint64)
    minhash = make_circulant_minhash(64, 0)
    signatures = np.array([minhash(hashes) for hashes in disjoint])
    assert all(len(set(coordinate)) == sets for coordinate in signatures.T.tolist())
    assert np.isin(signatures[0], disjoint[0]).all()


@pytest.mark.parametrize("union", [20, 400, 100_000])
def test_pair_at_threshold_shares_expected_number_of_bands(union):
    bands = TRIGRAM_SIMILARITY.bands
    width = TRIGRAM_SIMILARITY.band_width
    rng = np.random.default_rng(0)
    minhash = make_circulant_minhash(bands * width, 0)
    match_counts = []
    for _ in range(200):
        hashes = rng.integers(0, 2**64, union, np.uint64)
        match_counts.append(
            (minhash(hashes) == minhash(hashes[: union * 85 // 100]))
            .reshape(bands, width)
            .all(axis=1)
            .sum()
        )
    assert min(match_counts) > 0 and np.mean(match_counts) == pytest.approx(
        bands * 0.85**width, rel=0.06
    )


@pytest.mark.parametrize("threshold", [0.2, 0.8, 0.85, 1])
def test_lsh_bands_meet_false_negative_rate_target(threshold):
    config = MinHashConfig(threshold=threshold)
    assert (1 - threshold**config.band_width) ** config.bands <= 1e-6


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((199, leaf) for leaf in range(100, 200)),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(150)]
    undirected_edges = {*edges, *(edge[::-1] for edge in edges)}
    groups = brute_force_components(
        range(400), lambda src, dst: (src, dst) in undirected_edges
    )
    actual = connected_components(
        local_frame(spark, edges + edges[:9], "node long, other long")
    )
    assert_same_rows(
        actual.rows,
        [(node, group) for node, group in enumerate(groups) if node != group],
    )


@pytest.mark.parametrize("large_tables", [False, True])
def test_many_pairs_near_threshold_match_brute_force(
    spark, monkeypatch, configure, large_tables
):
    if large_tables:
        monkeypatch.setattr(linking, "TILE_SIDE", 16)
        monkeypatch.setattr(linking, "FIRST_PARTNERS", 1)
        monkeypatch.setattr("cupel.llm.frames.MAX_BROADCAST_ROWS", 0)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rng = random.Random(0)

    def replace_random_words(text, num_edits):
        return replace_words(text, *rng.sample(range(4, 120, 5), num_edits))

    texts = [
        replace_random_words(generate_text(0, rng.randrange(124, 136)), 2)
        for _ in range(30)
    ]
    texts += [replace_random_words(generate_text(1, 130), 3) for _ in range(60)]
    texts += [
        f"{generate_text(2, 100)} {generate_text(n % 3 + 3, 14)} {n}" for n in range(60)
    ]
    assert (
        5
        < len(set(assert_equals_brute_force(spark, rng.sample(texts, len(texts)))))
        < 60
    )


@pytest.mark.parametrize("ranges", [1, 7, 5_000])
def test_finds_duplicate_hashes_within_and_across_batches(spark, configure, ranges):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "20")
    rng = random.Random(0)
    pool = [rng.randrange(-(2**63), 2**63) for _ in range(2_000)]
    rows = [([-(2**63), 2**63 - 1],), ([],)] * 2 + [
        ([0, *rng.sample(pool, 3)],) for _ in range(500)
    ]
    counts = Counter(value for (values,) in rows for value in values)
    actual = linking.find_duplicate_hashes(
        local_frame(spark, rows, "hashes array<long>"), ranges
    )
    assert_same_rows(actual, [(value,) for value, count in counts.items() if count > 1])


def test_compares_each_pair_once_in_bucket_without_matches(spark):
    comparisons = spark.sparkContext.accumulator(0)

    def is_near_duplicate(a, b):
        comparisons.add(1)
        return False

    def with_texts(df):
        return df.withColumn("text", col("place").cast("string"))

    rows = [(n, n, bytes(8), 0) for n in range(10)]
    items_df = local_frame(
        spark, rows, "place long, digest long, sketch binary, size long"
    )
    assert (
        linking.group_near_duplicates(
            items_df, array(lit(0)), lit(1.0), with_texts, is_near_duplicate
        ).rows.collect()
        == []
    )
    assert comparisons.value == 10 * 9 // 2


def test_threshold_is_inclusive_and_grouping_is_transitive(spark):
    words = [f"w{n}" for n in range(402)]
    texts = [
        " ".join(words[: num_shingles + 2]) for num_shingles in (400, 340, 289, 245)
    ]
    assert assert_equals_brute_force(spark, texts) == [0, 0, 0, 3]


def test_edge_case_rows(spark):
    long_text = generate_text(0, 60_000)
    rows = [
        *(
            (1, None),
            (2, None),
            (3, ""),
            (4, " \n"),
            (5, "Two words"),
            (6, "two\tWORDS "),
        ),
        *((7, "two"), (8, "É"), (9, "é"), (None, "two"), (None, "no id")),
        *(
            (10, "again"),
            (10, "again"),
            (10, "other"),
            (11, long_text),
            (12, f"{long_text} more"),
        ),
        (13, f"{generate_text(0, 30_000)} {generate_text(1, 30_000)}"),
    ]
    docs = with_colliding_columns(make_texts_df(spark, rows))
    components = [1, 2, 3, 4, 5, 5, 7, 8, 9, 7, None, 10, 10, 10, 11, 11, 13]
    expected = [
        (doc_id, group, doc_id == group)
        for (doc_id, _), group in zip(rows, components, strict=True)
    ]
    assert_same_rows(near_duplicate_groups(docs).drop("n_shingles"), expected)
    deduped_rows = drop_near_duplicates(docs.withColumn("text_hash", lit(1))).collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        1,
        2,
        3,
        4,
        5,
        7,
        8,
        9,
        10,
        10,
        11,
        13,
    ]
    assert_colliding_columns_preserved(deduped_rows)


def test_empty_table_has_no_groups(spark):
    assert drop_near_duplicates(make_texts_df(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_data):
    assert_matches_sql(
        queries.near_duplicates(spark, medium_data),
        queries.NEAR_DUPLICATE_GROUPS_SQL,
        medium_data,
    )
