"""Tests that approximate reports stay within their error bounds relative to exact counts."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from cupel.queries import estimates
from cupel.queries.sql_parts import SPLIT
from cupel.reports.estimates import find_heavy_hitters
from tests.compare import fetch_rows


@pytest.fixture(params=["large_data", "awkward_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_has_rank(value, sorted_values, percentile):
    low_rank = bisect_left(sorted_values, value)
    high_rank = bisect_right(sorted_values, value)
    quantile = percentile / 100
    assert low_rank < high_rank
    assert low_rank <= (quantile + 0.001) * len(sorted_values) + 1
    assert high_rank >= (quantile - 0.001) * len(sorted_values) - 1


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_rows = fetch_rows(
        data_dir,
        """SELECT ingestion_ts, count(*), count(DISTINCT trans_num), count(DISTINCT card_id),
                  (SELECT count(DISTINCT trans_num) FROM bronze_txns WHERE ingestion_ts <= own.ingestion_ts)
           FROM bronze_txns AS own GROUP BY ingestion_ts ORDER BY ingestion_ts""",
    )
    estimated_rows = sorted(
        estimates.approx_distinct_transactions(spark, data_dir).collect()
    )
    for actual, expected in zip(estimated_rows, exact_rows, strict=True):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    query = (
        "SELECT ingestion_ts, trans_num FROM bronze_txns WHERE trans_num IS NOT NULL"
    )
    rows = fetch_rows(data_dir, query)
    key_counts = Counter(rows)
    batch_sizes = Counter(ingestion_ts for ingestion_ts, _ in rows)
    actual = estimates.approx_heavy_keys(spark, data_dir).collect()
    assert {row[:2] for row in actual} >= {
        key for key, count in key_counts.items() if count > 0.01 * batch_sizes[key[0]]
    }
    for ingestion_ts, key, keyed_rows, approx_rows in actual:
        assert keyed_rows == batch_sizes[ingestion_ts]
        assert (
            key_counts[ingestion_ts, key]
            >= 0.005 * keyed_rows
            >= abs(approx_rows - key_counts[ingestion_ts, key])
        )


def test_finds_heavy_hitter_followed_by_many_distinct_keys(spark):
    df = spark.range(0, 200_000, 1, 2).selectExpr(
        "1 AS ingestion_ts", "if(id <= 2000, '', string(id)) AS key"
    )
    (heavy_hitter,) = find_heavy_hitters(df, "key", share=0.01).collect()
    assert (heavy_hitter.key, heavy_hitter.approx_rows) == (
        "",
        pytest.approx(2_001, abs=200),
    )


def test_amount_quantiles_are_within_rank_tolerance(spark, data_dir):
    query_template = "SELECT category, list(amt ORDER BY amt) FROM {}_txns WHERE amt IS NOT NULL GROUP BY category"
    amounts = {
        (layer, category): sorted_amounts
        for layer in ("bronze", "silver")
        for category, sorted_amounts in fetch_rows(
            data_dir, query_template.format(layer)
        )
    }
    actual = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert Counter(row[:3] for row in actual) == Counter(
        (*group, p) for group in amounts for p in (50, 90, 99)
    )
    for layer, category, percentile, value_count, amount in actual:
        assert value_count == len(amounts[layer, category])
        assert_has_rank(amount, amounts[layer, category], percentile)


def test_split_cutoffs_report_exact_counts(spark, data_dir):
    times = [
        ts
        for (ts,) in fetch_rows(
            data_dir,
            f"SELECT event_ts FROM {SPLIT} WHERE event_ts NOTNULL ORDER BY ALL",
        )
    ]
    actual = estimates.approx_split_cutoffs(spark, data_dir).collect()
    assert [row.train_percent for row in actual] == [70, 80, 90]
    for train_percent, row_count, cutoff, low_rank, high_rank in actual:
        assert (row_count, low_rank, high_rank) == (
            len(times),
            bisect_left(times, cutoff),
            bisect_right(times, cutoff),
        )
        assert_has_rank(cutoff, times, train_percent)
