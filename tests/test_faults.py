"""Tests for fault injection: injected values, row counts, and independence from input order and partitioning."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from cupel.operators.faults import append_sampled_duplicates, inject_faults
from cupel.queries import faults
from cupel.sources.datasets import read_table
from tests.compare import assert_same_rows
from tests.rows import make_txns_df, txn


@pytest.fixture(scope="module")
def source(spark, medium_data):
    return {
        row.id: row for row in read_table(spark, medium_data, "source_txns").collect()
    }


def assert_within_binomial_bounds(observed, trials, probability):
    assert (
        abs(observed - trials * probability)
        <= 5 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def values(row, **changed):
    return tuple(
        changed.get(name, row[name])
        for name in ("trans_num", "merchant", "category", "amt")
    )


@pytest.mark.parametrize(
    ("job", "probability", "copies", "copy_of"),
    [
        (
            faults.corrupt_null_copies,
            0.2,
            1,
            lambda row: values(row, merchant=None, category=None),
        ),
        (faults.corrupt_skew_copies, 0.02, 50, values),
        (
            faults.corrupt_conflicting_copies,
            0.1,
            10,
            lambda row: values(row, amt=row.amt * 50),
        ),
    ],
    ids=["null", "skew", "conflict"],
)
def test_copies_sampled_rows_and_preserves_originals(
    spark, medium_data, source, job, probability, copies, copy_of
):
    rows = job(spark, medium_data).collect()
    sampled_ids = {row.id for row in rows if row.copy_no}
    originals = [(key, 0, *values(row)) for key, row in source.items()]
    appended = [
        (key, copy_no, *copy_of(source[key]))
        for key in sampled_ids
        for copy_no in range(1, copies + 1)
    ]
    assert_same_rows(rows, originals + appended)
    assert_within_binomial_bounds(len(sampled_ids), len(source), probability)
    assert_within_binomial_bounds(
        len(sampled_ids.intersection(sorted(source)[: len(source) // 2])),
        len(source) // 2,
        probability,
    )


def test_late_copies_are_backdated_one_to_three_days(spark, medium_data, source):
    rows = faults.corrupt_late_copies(spark, medium_data).collect()
    for row in rows:
        purchased_at = datetime.fromisoformat(source[row.id].trans_date_trans_time)
        assert row.event_ts == purchased_at - timedelta(days=row.days_late)
    counts = Counter((row.copy_no, row.days_late) for row in rows)
    assert counts.pop((0, 0)) == len(source)
    assert sorted(counts) == [(1, 1), (1, 2), (1, 3)]
    for count in counts.values():
        assert_within_binomial_bounds(count, len(source), 0.1 / 3)


def test_samples_have_exact_size_and_are_independent(spark, large_data):
    ids_by_sample = defaultdict(list)
    for row in (
        faults.corrupt_sampled_duplicates(spark, large_data)
        .select("id", "sample_no")
        .collect()
    ):
        ids_by_sample[row.sample_no].append(row.id)
    original_ids = ids_by_sample.pop(0)
    assert (
        len(original_ids)
        == len(set(original_ids))
        == read_table(spark, large_data, "source_txns").count()
    )
    assert {
        sample_no: (len(ids), len(set(ids))) for sample_no, ids in ids_by_sample.items()
    } == dict.fromkeys(range(1, 6), (10_000, 10_000))
    for left_ids, right_ids in combinations(ids_by_sample.values(), 2):
        assert_within_binomial_bounds(
            len(set(left_ids) & set(right_ids)), 10_000, 10_000 / len(original_ids)
        )


@pytest.mark.parametrize(("total", "sampled"), [(0, 0), (1, 0), (9, 4), (10, 10)])
def test_samples_half_of_table_when_smaller_than_sample_size(spark, total, sampled):
    assert (
        append_sampled_duplicates(
            spark.range(total), ["id"], samples=2, size=10
        ).count()
        == total + 2 * sampled
    )


def test_each_stage_samples_from_all_previous_stages(spark, medium_data, source):
    rows = faults.corrupt_raw_export(spark, medium_data).collect()
    assert_same_rows(
        [values(row) for row in rows if row.stage == 0], map(values, source.values())
    )
    stage_counts = Counter(row.stage for row in rows)
    assert stage_counts[1] == 5 * (len(source) // 2)
    for stage, probability, copies in (
        (2, 0.2, 1),
        (3, 0.02, 50),
        (4, 0.1, 10),
        (5, 0.1, 1),
    ):
        assert stage_counts[stage] % copies == 0
        assert_within_binomial_bounds(
            stage_counts[stage] // copies,
            sum(stage_counts[i] for i in range(stage)),
            probability,
        )

    for row in rows:
        original = source[row.id]
        time_shift = (
            datetime.fromisoformat(original.trans_date_trans_time) - row.event_ts
        )
        has_fault = {
            2: row.merchant is None,
            4: row.amt != original.amt,
            5: bool(time_shift),
        }
        assert has_fault.get(row.stage, True)
        assert not any(
            is_present for stage, is_present in has_fault.items() if stage > row.stage
        )
        assert row.amt in (original.amt, original.amt * 50)


def test_faults_depend_on_seed_not_partitioning(spark):
    clean_rows = [txn(f"t{i}", id=i) for i in range(200)]
    corrupted_rows = inject_faults(
        make_txns_df(spark, clean_rows).coalesce(1), ["id"]
    ).collect()
    assert_same_rows(
        inject_faults(make_txns_df(spark, reversed(clean_rows)).repartition(5), ["id"]),
        corrupted_rows,
    )
    assert Counter(
        inject_faults(make_txns_df(spark, clean_rows), ["id"], seed=7).collect()
    ) != Counter(corrupted_rows)
