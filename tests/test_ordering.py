"""Tests for exact order statistics. Low thresholds make small inputs exercise the large-input code paths."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import zip_longest

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from cupel.model.evaluation import compute_ranking_metrics
from cupel.operators.frames import local_frame
from cupel.operators.history import build_scd2_history
from cupel.operators.ordering import (
    median_per_group,
    cumulative_over_time,
    running_totals,
    value_at_rank,
)
from cupel.transactions import CLEANING
from tests.compare import assert_same_rows
from tests.rows import best_first, make_txns_df, txn

SLICE_SIZES = [5, 1_000_000]


@pytest.mark.parametrize("with_own", [True, False])
def test_cumulative_aggregates_span_day_boundaries(spark, with_own):
    rng = random.Random(0)
    times = [
        None,
        *(
            datetime(2024, 3, 8) + timedelta(hours=hour)
            for hour in sorted(rng.sample(range(400), 40))
        ),
    ]
    values = [rng.choice([None, rng.randrange(-50, 99)]) for _ in times]
    windows = [
        [value for value in values[: i + with_own] if value is not None]
        for i in range(len(times))
    ]
    expected = [
        (times[i], sum(window) if window else None, max(window, default=None))
        for i, window in enumerate(windows)
    ]
    df = local_frame(
        spark,
        zip(times, values, values, strict=True),
        "at timestamp_ntz, total long, most long",
    )
    assert_same_rows(
        cumulative_over_time(
            df, "at", {"total": F.sum, "most": F.max}, with_own=with_own
        ),
        expected,
    )


@pytest.mark.parametrize("rank", [1, 150, 480, 600])
def test_value_at_rank_matches_full_sort(spark, rank):
    rng = random.Random(rank)
    values = [
        (rng.choice([7, rng.randrange(30)]), rng.choice(["same", f"k{n}"]))
        for n in range(600)
    ]
    df = local_frame(spark, values, "time int, key string")
    assert (
        value_at_rank(df, struct("time", "key"), rank, len(values), sort_limit=100)
        == sorted(values)[rank - 1]
    )


@pytest.mark.parametrize("rank", [4_999, 5_001])
def test_value_at_rank_handles_low_cardinality(spark, rank):
    assert (
        value_at_rank(spark.range(10_000), col("id") % 2, rank, 10_000, sort_limit=20)
        == rank // 5_000
    )


def test_value_at_rank_rejects_out_of_range_rank(spark):
    with pytest.raises(ValueError, match="not among"):
        value_at_rank(spark.range(3), col("id"), 4, 3)


@pytest.mark.parametrize("rows_per_slice", SLICE_SIZES)
def test_running_totals_span_slice_boundaries(spark, rows_per_slice):
    sizes = {"hot": 300, None: 100, "cold": 2}
    values = [(key, i / 7, i) for key, size in sizes.items() for i in range(size)]
    df = local_frame(spark, values, "key string, at double, n bigint")
    totals_df = running_totals(df, ["key"], "at", ["n"], rows_per_slice=rows_per_slice)
    expected = [
        (
            key,
            sort_value,
            n,
            (n + 1) / 7 if n + 1 < sizes[key] else None,
            sum(range(n + 1)),
            sum(range(sizes[key])),
        )
        for key, sort_value, n in values
    ]
    assert_same_rows(totals_df, expected)


@pytest.mark.parametrize("rows_per_slice", SLICE_SIZES)
def test_medians_are_exact(spark, rows_per_slice):
    rng = random.Random(1)
    sizes = {1: 400, 2: 201, 3: 2, 4: 1, None: 50}
    groups = {
        key: [rng.randrange(-80, 80) / 4 for _ in range(size)]
        for key, size in sizes.items()
    }
    values = [
        (key, amount) for key, amounts in groups.items() for amount in [*amounts, None]
    ]
    df = local_frame(spark, values, "key int, amt double")
    medians_df = median_per_group(
        df, ["key"], "amt", "median", rows_per_slice=rows_per_slice
    )
    assert_same_rows(
        medians_df,
        [(key, statistics.median(amounts)) for key, amounts in groups.items()],
    )


@pytest.mark.parametrize("rows_per_slice", SLICE_SIZES)
def test_scd2_history_has_no_gaps_or_overlaps(spark, rows_per_slice):
    rng = random.Random(2)
    rows = [
        txn(
            rng.choice(["hot", "hot", "warm", None]),
            rng.random(),
            event=rng.choice([None, *range(120)]),
        )
        for _ in range(400)
    ]
    amounts = defaultdict(dict)
    for row in sorted(rows, key=best_first):
        if row["trans_num"] and row["event_ts"]:
            amounts[row["trans_num"]].setdefault(row["event_ts"], row["amt"])
    expected = [
        (key, versions[start], start, end, version_no, end is None)
        for key, versions in amounts.items()
        for version_no, (start, end) in enumerate(
            zip_longest(sorted(versions), sorted(versions)[1:]), 1
        )
    ]
    history_df = build_scd2_history(
        make_txns_df(spark, rows), CLEANING, "event_ts", rows_per_slice=rows_per_slice
    )
    assert_same_rows(
        history_df.select(
            "trans_num", "amt", "valid_from", "valid_to", "version_no", "is_current"
        ),
        expected,
    )


@pytest.mark.parametrize("rows_per_slice", SLICE_SIZES)
def test_ranking_metrics_match_pairwise_reference(spark, rows_per_slice):
    rng = random.Random(3)
    positives, negatives = (
        [round(rng.gauss(mean, 2), 1) for _ in range(size)]
        for mean, size in ((1, 60), (0, 240))
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    average_precision = statistics.mean(
        sum(logit >= pos for logit in positives)
        / sum(logit >= pos for logit in positives + negatives)
        for pos in positives
    )
    values = [
        ("both", logit, label)
        for label, logits in enumerate((negatives, positives))
        for logit in logits
    ]
    scored_df = local_frame(
        spark,
        [*values, ("frauds only", 0.5, 1)],
        "model string, logit double, is_fraud int",
    )
    metrics_df = compute_ranking_metrics(
        scored_df, ["model"], rows_per_slice=rows_per_slice
    )
    assert_same_rows(
        metrics_df,
        [("both", 300, 60, auc, average_precision), ("frauds only", 1, 1, None, None)],
    )
