"""Tests for the physical plan properties that jobs need to scale to very large tables."""

import re

import pytest

from cupel.errors import JobError
from cupel.operators.frames import collect_bounded, materialize
from cupel.plans.gold import FRAUD_METRICS
from cupel.plans.silver import is_after_watermark
from cupel.queries import control, estimates, faults, features, gold, quality, silver
from cupel.session import SHARED_DIR_SETTING
from cupel.sources.datasets import read_table
from cupel.sources.landing import LandingSource
from cupel.transactions import CLEANING, LAYOUT
from tests.rows import day, land


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_plan_operators(plan):
    """Return the plan's operator names in bottom-up order, starting at the scan."""
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_watermark_and_null_filters_are_pushed_down(spark, small_data, plan_of):
    pending_df = read_table(spark, small_data, "bronze_txns").filter(
        is_after_watermark(day(1))
    )
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", plan_of(CLEANING.apply(pending_df))
    )
    assert "GreaterThan(ingestion_ts" in pushed_filters
    assert "IsNotNull(merchant)" in pushed_filters


def test_deduplication_partially_aggregates_before_single_shuffle(
    spark, small_data, plan_of
):
    operators = parse_plan_operators(plan_of(silver.dedupe_latest(spark, small_data)))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1].endswith("Aggregate")


def test_gold_prunes_unused_columns(spark, small_data, plan_of):
    plan = plan_of(FRAUD_METRICS.over(read_table(spark, small_data, "silver_txns")))
    assert (
        "ReadSchema: struct<merchant:string,category:string,amt:double,is_fraud:int>"
        in plan
    )


def test_validation_split_filter_is_pushed_down(spark, small_data, plan_of):
    plan = plan_of(features.read_model_data(spark, small_data).validation)
    assert "Exchange" not in parse_plan_operators(plan)
    assert re.search("PushedFilters: .*GreaterThanOrEqual\\(event_ts", plan)


def test_top_n_applies_partial_limit_before_shuffle(spark, small_data, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        gold.gold_top_fraud_merchants(spark, small_data)
    )


def test_fault_injection_uses_one_scan_and_no_shuffle(spark, small_data, plan_of):
    operators = parse_plan_operators(
        plan_of(faults.corrupt_sampled_duplicates(spark, small_data))
    )
    assert (operators.count("Scan"), operators.count("Exchange")) == (1, 0)


def test_landing_source_parses_lines_once_without_shuffle(spark, tmp_path, plan_of):
    land(spark, tmp_path / "cards/a.csv", "id,merchant,category\n1,Mill,food\n")
    plan = plan_of(
        LandingSource(spark, str(tmp_path), "cards", "csv", LAYOUT)
        .read()
        .filter(CLEANING.is_complete())
    )
    assert (
        plan.count("Scan text  "),
        plan.count("from_csv("),
        parse_plan_operators(plan).count("Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    "report",
    [
        control.watermark_backlog,
        estimates.approx_distinct_transactions,
        quality.hot_key_report,
        quality.late_arrival_profile,
        quality.layer_reconciliation,
        quality.lost_transactions,
        quality.silver_merge_changes,
    ],
)
def test_reports_avoid_cartesian_and_nested_loop_joins(
    spark, small_data, plan_of, report
):
    assert {"CartesianProduct", "BroadcastNestedLoopJoin"}.isdisjoint(
        parse_plan_operators(plan_of(report(spark, small_data)))
    )


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(JobError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files
    assert all(spark.conf.get(SHARED_DIR_SETTING) in file for file in files)
