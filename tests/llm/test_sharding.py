"""Tests that shards are evenly sized and preserve the overall source distribution."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from cupel.llm import queries
from cupel.llm.sharding import assign_shards, write_shards
from cupel.operators.frames import local_frame
from tests.compare import assert_matches_sql, assert_same_rows
from tests.llm.corpus import assert_colliding_columns_preserved, with_colliding_columns

SCHEMA = "doc_id long, source string, text string"


@pytest.fixture
def docs(spark):
    """A skewed corpus where one source has about half of the rows and 100 sources have one row each."""
    source_expr = "CASE WHEN id < 100 THEN string(id) WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 = 0 THEN 'small' END"
    return spark.range(0, 2_003, 1, 3).selectExpr(
        "id AS doc_id", f"{source_expr} AS source"
    )


def assert_contiguous_and_balanced(rows, num_shards):
    sizes = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (s, n) for s in range(num_shards) for n in range(sizes[s])
    ]
    assert max(sizes.values()) - min(sizes[shard] for shard in range(num_shards)) <= 1


def test_each_shard_and_its_first_half_preserve_source_distribution(docs):
    rows = assign_shards(docs, 7).collect()
    assert_contiguous_and_balanced(rows, 7)
    totals = Counter(row.source for row in rows)
    for shard in range(7):
        for length in (143, 286):
            counts = Counter(
                row.source for row in rows if row.shard == shard and row.slot < length
            )
            assert all(
                abs(counts[source] - totals[source] * length / 2_003) <= 6
                for source in ("hot", "small", None)
            )


def test_order_depends_on_seed_but_not_partitioning(docs, configure):
    baseline = assign_shards(docs, 4).collect()
    assert [(row.shard, row.slot) for row in baseline] == sorted(
        (row.shard, row.slot) for row in baseline
    )
    configure("spark.sql.shuffle.partitions", "3")
    assert assign_shards(docs.repartition(5), 4).collect() == baseline
    assert len(set(assign_shards(docs, 4, seed=1).collect()) & set(baseline)) < 20


def test_edge_case_rows_get_slots_and_duplicates_go_to_different_shards(spark):
    edge_cases = [
        (None, None, None),
        (None, "a", ""),
        (1, "a", "x" * 200_000),
        (1, "a", "tie"),
        *[(2, "a", "again")] * 3,
    ]
    rows = edge_cases + [(doc_id, "a", "plain") for doc_id in range(10, 40)]
    sharded = assign_shards(
        with_colliding_columns(local_frame(spark, rows, SCHEMA)).selectExpr(
            "*", "'old' AS Shard"
        ),
        4,
    )
    assert sharded.columns[-2:] == ["shard", "slot"] and "Shard" not in sharded.columns
    sharded = sharded.collect()
    assert_same_rows([row[:3] for row in sharded], rows)
    assert_contiguous_and_balanced(sharded, 4)
    assert_colliding_columns_preserved(sharded)
    assert len({row.shard for row in sharded if row.doc_id == 2}) == 3


def test_rows_with_null_ids_are_shuffled(spark):
    docs = local_frame(spark, [(None, "a", str(n)) for n in range(200)], SCHEMA)
    baseline, reseeded = (
        assign_shards(docs, 4, seed=seed).collect() for seed in (0, 1)
    )
    assert_contiguous_and_balanced(baseline, 4)
    assert len(set(baseline) & set(reseeded)) < 10


@pytest.mark.parametrize("rows", [0, 3])
def test_fewer_rows_than_shards_leave_shards_empty(spark, rows):
    sharded = assign_shards(
        local_frame(spark, [(n, "a", "") for n in range(rows)], SCHEMA), 16
    ).collect()
    assert [row.slot for row in sharded] == [0] * rows
    assert len({row.shard for row in sharded}) == rows


def test_shard_files_are_sorted_by_slot(docs, tmp_path):
    write_shards(assign_shards(docs, 2), str(tmp_path / "shards"))
    files = sorted(tmp_path.glob("shards/shard=1/*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(1_001))


def test_job_assigns_each_document_exactly_once(spark, medium_data):
    sharded = queries.interleaved_shards(spark, medium_data)
    assert_contiguous_and_balanced(sharded.collect(), 16)
    assert_matches_sql(
        sharded.select("doc_id", "size"), queries.DOCUMENT_BYTES_SQL, medium_data
    )
