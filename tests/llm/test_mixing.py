"""Tests for weighted source mixing, checked against sorting each source by its sampling hash."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from cupel.llm import mixing, queries
from cupel.llm.mixing import cyclic_weights, plan_mix, word_count
from cupel.operators.frames import local_frame
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    capture_plan,
    with_colliding_columns,
)

SCHEMA = "doc_id long, source string, text string"


def weights(spark, **weight_by_source):
    return local_frame(spark, weight_by_source.items(), "source string, weight double")


@pytest.fixture
def docs(spark):
    source_expr = "CASE WHEN id % 100 = 0 THEN 'tiny' WHEN id % 4 = 0 THEN 'small' ELSE 'large' END AS source"
    return spark.range(0, 4_000, 1, 3).selectExpr(
        "id AS doc_id", source_expr, "id * 7 % 13 AS size"
    )


@pytest.mark.parametrize("bucket_bits", [12, 4])
def test_threshold_samples_match_sort_based_samples_and_are_nested(
    spark, docs, monkeypatch, bucket_bits
):
    monkeypatch.setattr(mixing, "BUCKET_BITS", bucket_bits)
    mix = plan_mix(
        docs, weights(spark, tiny=1, small=2, large=1), col("size"), shares=(0.1, 1)
    )
    hashed_df = docs.withColumn(
        "draw", shiftrightunsigned(xxhash64(lit("mix:0"), "doc_id"), 4)
    )
    small, full = (
        sorted(mix.with_copies(hashed_df, share).collect(), key=lambda row: row.draw)
        for share in (0.1, 1)
    )
    assert all(
        small_row.copies <= full_row.copies
        for small_row, full_row in zip(small, full, strict=True)
    )

    total_size = sum(row.size for row in full)
    tiny_size = sum(row.size for row in full if row.source == "tiny")
    expected = {
        "tiny": 3 * tiny_size,
        "small": (total_size - 3 * tiny_size) * 2 / 3,
        "large": (total_size - 3 * tiny_size) / 3,
    }
    assert {row.source: row.target for row in full} == pytest.approx(expected)
    for rows in (small, full):
        cumulative_size = Counter()
        for row in (row for row in rows if row.size):
            epochs, remainder = divmod(round(row.target), row.source_size)
            assert row.copies == epochs + (
                cumulative_size[row.source] + row.size / 2 <= remainder
            )
            cumulative_size[row.source] += row.size


def test_apply_replicates_rows_without_sort_shuffle_or_python_udf(spark, docs, capsys):
    mix = plan_mix(docs, weights(spark, small=1, large=1), col("size"))
    assert not any(
        node in capture_plan(mix.apply(docs), capsys)
        for node in ("Sort", ") Exchange", "Python", "Arrow")
    )
    copies = {
        row.doc_id: row.copies for row in mix.with_copies(docs).collect() if row.copies
    }
    assert Counter(row.doc_id for row in mix.apply(docs).collect()) == copies
    assert not any(doc_id % 100 == 0 for doc_id in copies)
    with pytest.raises(ValueError, match="planned for"):
        mix.apply(docs, 0.5)


def test_oversized_budget_repeats_every_row_max_epochs_times(spark, docs):
    mix = plan_mix(
        docs,
        weights(spark, tiny=5, small=1, large=2),
        col("size"),
        shares=[9],
        max_epochs=2,
    )
    assert {row.copies for row in mix.with_copies(docs, 9).collect()} == {2}


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = local_frame(
        spark,
        [(name,) for name in (None, "\U0001f600", "a", "B", "～", "a")],
        "source string",
    )
    assert_same_rows(
        cyclic_weights(sources, (1, 2, 3)),
        [("B", 1), ("a", 2), ("～", 3), ("\U0001f600", 1), (None, 2)],
    )


def test_edge_case_rows(spark):
    rows = [
        (1, "blank", None),
        (2, "blank", " \t\n"),
        (None, None, "a\x0bb c"),
        (3, "long", "w " * 100_000),
    ]
    docs = with_colliding_columns(
        local_frame(spark, [*rows, (4, "twice", "a"), (4, "twice", "a")], SCHEMA)
    )
    mixed_rows = (
        plan_mix(docs, cyclic_weights(docs, [1]), word_count("text"))
        .with_copies(docs)
        .collect()
    )
    expected = [
        (1, 0, 0.0, 0),
        (2, 0, 0.0, 0),
        (None, 2, 6.0, 3),
        (3, 100_000, 99_992.0, 1),
        *[(4, 2, 6.0, 3)] * 2,
    ]
    assert_same_rows(
        [(row.doc_id, row.source_size, row.target, row.copies) for row in mixed_rows],
        expected,
    )
    assert_colliding_columns_preserved(mixed_rows)


def test_empty_table_produces_empty_mix(spark):
    docs = local_frame(spark, [], SCHEMA)
    assert (
        plan_mix(docs, cyclic_weights(docs, [1]), word_count("text"))
        .apply(docs)
        .collect()
        == []
    )


def test_job_output_is_within_half_a_document_of_each_target(spark, medium_data):
    mixed_df = queries.source_mix(spark, medium_data)
    assert_matches_sql(
        mixed_df.select("doc_id", "size", "source_size", "target"),
        queries.SOURCE_TARGETS_SQL,
        medium_data,
    )
    totals_df = mixed_df.groupBy("source", "target").agg(
        F.sum("taken").alias("taken"), F.max("size").alias("size")
    )
    for row in totals_df.collect():
        assert abs(row.taken - row.target) <= row.size / 2 + 0.5
