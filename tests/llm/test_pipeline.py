"""Tests for the pipeline from raw documents to shards, using synthetic documents with injected defects."""

from collections import Counter

import pytest

import corpus_pipeline
from cupel.operators.frames import local_frame, materialize
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    generate_text,
    with_colliding_columns,
    replace_words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text("item", 30)


@pytest.fixture
def data_dir(spark, tmp_path):
    local_frame(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )
    return str(tmp_path)


def test_each_stage_removes_exactly_its_injected_bad_rows(spark, data_dir):
    clean_rows = [
        (n, generate_text(n, 150), "xx", f"source {n % 3}", 0) for n in range(60)
    ]
    clean_rows += [
        (None, generate_text("no id", 150), None, None, None),
        (60, generate_text("long", 20_000), "xx", "source 0", 0),
    ]
    bad_rows_by_stage = {
        "language_id": [
            (101, None),
            (102, ""),
            (103, "1234 5678"),
            (104, "αυτό είναι ένα άλλο κείμενο"),
        ],
        "near_dedup": [
            (105, generate_text(1, 150)),
            (106, replace_words(generate_text(2, 150), 70)),
            (3, generate_text(3, 150)),
        ],
        "decontamination": [(107, f"{generate_text('host', 100)} {ITEM}")],
    }
    rows = clean_rows + [
        (*row, None, "source 0", 0)
        for bad_rows in bad_rows_by_stage.values()
        for row in bad_rows
    ]
    docs = with_colliding_columns(local_frame(spark, rows, SCHEMA))
    id_counts = Counter(row[0] for row in rows)
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir))
        result = docs.collect()
        prev_id_counts = id_counts
        id_counts = Counter(row.doc_id for row in result)
        assert docs.columns == columns + ["shard", "slot"] * (name == "sharding")
        assert_colliding_columns_preserved(result)
        if name == "mixing":
            assert (
                set(id_counts) <= set(prev_id_counts) and max(id_counts.values()) == 3
            )
        else:
            assert (
                id_counts
                + Counter(doc_id for doc_id, _ in bad_rows_by_stage.get(name, ()))
                == prev_id_counts
            )


def test_empty_corpus_produces_no_shards(spark, data_dir):
    local_frame(spark, [], SCHEMA).write.parquet(f"{data_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, data_dir).collect() == []
