"""Tests for publishing and refreshing gold tables."""

import json

import duckdb
import pytest
from pyspark.sql.functions import col

from cupel.errors import JobError
from cupel.operators import frames
from cupel.plans import gold as gold_plans
from cupel.plans.gold import GOLD_TS, GoldJob, Metrics, refresh_gold
from cupel.plans.silver import merge_batch
from cupel.queries.gold import gold_run_configured_jobs
from cupel.sources.lake import TableName
from tests.compare import assert_same_rows, fetch_rows
from tests.rows import make_txns_df, txn

BY_MERCHANT = Metrics(
    ("merchant", "is_fraud"), {"txns": "count(*)", "largest": "max(amt)"}
)


@pytest.mark.parametrize("dataset", ["medium_data", "awkward_data"])
def test_configured_jobs_match_reference_sql(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected = []
    config_columns = "pipeline_id, source_table_name, group_by_columns, metrics"
    jobs = fetch_rows(
        data_dir,
        f"SELECT {config_columns} FROM silver_to_gold_config WHERE is_active = 1",
    )
    for pipeline_id, source_table, group_columns, metrics in jobs:
        try:
            group_sql = (
                ", ".join(
                    f"coalesce({name}::VARCHAR, '<null>')"
                    for name in json.loads(group_columns)
                )
                or "''"
            )
            for name, aggregate in json.loads(metrics).items():
                select_list = f"{pipeline_id}, concat_ws('|', {group_sql}), '{name}', ({aggregate})::DOUBLE"
                expected += fetch_rows(
                    data_dir, f"SELECT {select_list} FROM {source_table} GROUP BY 2"
                )
        except (json.JSONDecodeError, duckdb.BinderException, duckdb.CatalogException):
            continue
    assert expected
    assert_same_rows(gold_run_configured_jobs(spark, data_dir), expected)


@pytest.mark.parametrize(
    "aggregate", ["sum(amt", "amt", "sum(tip)", "sum(int(merchant))"]
)
def test_rejects_invalid_aggregate_and_preserves_existing_table(spark, lake, aggregate):
    source = TableName.parse("silver.txns")
    target = TableName.parse("gold.totals")
    lake.table(source).append(make_txns_df(spark, [txn("a")]))
    GoldJob("1", source, target, Metrics((), {"txns": "count(*)"})).run(lake)
    with pytest.raises(JobError, match="cannot be computed"):
        GoldJob("1", source, target, Metrics((), {"broken": aggregate})).run(lake)
    assert lake.read(target).columns == ["txns", GOLD_TS]


@pytest.mark.parametrize("many_groups", [False, True])
def test_incremental_refresh_updates_only_changed_groups(
    spark, lake, monkeypatch, many_groups
):
    if many_groups:
        monkeypatch.setattr(frames, "MAX_ROWS_IN_PLAN", 1)
        monkeypatch.setattr(gold_plans, "MAX_BROADCAST_GROUPS", 1)
    silver = lake.table("silver")
    gold = lake.table("gold")
    initial_rows = [
        txn("a", merchant="Left"),
        txn("b", 9.0),
        txn("c", 3.0),
        txn("d", merchant="Quiet"),
    ]
    merge_batch(silver, make_txns_df(spark, initial_rows))
    refresh_gold(gold, silver, BY_MERCHANT)
    unchanged_rows = gold.read().filter("merchant = 'Quiet'").collect()

    merge_results = [
        merge_batch(silver, make_txns_df(spark, [row]))
        for row in (txn("a", merchant="Right", is_fraud=None), txn("b", 2.0))
    ]
    assert_same_rows(
        refresh_gold(gold, silver, BY_MERCHANT, merge_results),
        [("Left", 0), ("Right", None), ("Mill", 0)],
    )
    assert_same_rows(
        gold.read().drop(GOLD_TS),
        [("Right", None, 1, 1.0), ("Mill", 0, 2, 3.0), ("Quiet", 0, 1, 1.0)],
    )
    assert gold.read().filter("merchant = 'Quiet'").collect() == unchanged_rows
    assert refresh_gold(gold, silver, BY_MERCHANT).isEmpty()


def test_refresh_detects_out_of_band_silver_write(spark, lake):
    silver = lake.table("silver")
    gold = lake.table("gold")
    merge_batch(
        silver, make_txns_df(spark, [txn("a", 2.0), txn("b", 3.0, merchant="Other")])
    )
    refresh_gold(gold, silver, BY_MERCHANT)
    silver.overwrite(silver.read().withColumn("amt", 2 * col("amt")))
    refresh_gold(
        gold,
        silver,
        BY_MERCHANT,
        [merge_batch(silver, make_txns_df(spark, [txn("c")]))],
    )
    assert_same_rows(
        gold.read().drop(GOLD_TS), [("Mill", 0, 2, 4.0), ("Other", 0, 1, 6.0)]
    )


def test_differences_returns_missing_and_mismatched_groups(spark):
    schema = "merchant string, is_fraud int, txns long, largest double"
    left_df = frames.local_frame(
        spark,
        [
            ("a", None, 1, 0.1 + 0.2),
            ("b", 0, 1, None),
            ("c", 0, 1, 1.0),
            ("d", 0, 1, None),
        ],
        schema,
    )
    right_df = frames.local_frame(
        spark, [("a", None, 1, 0.3), ("b", 0, 1, 1.0), ("c", 0, 2, 1.0)], schema
    )
    assert_same_rows(
        BY_MERCHANT.differences(left_df, right_df),
        [(merchant, 0) for merchant in "bcd"],
    )


def test_new_metrics_definition_triggers_full_refresh(spark, lake):
    silver = lake.table("silver")
    gold = lake.table("gold")
    merge_batch(silver, make_txns_df(spark, [txn("a", 2.0), txn("b", 3.0)]))
    refresh_gold(gold, silver, BY_MERCHANT)
    refresh_gold(gold, silver, Metrics(("category",), {"spend": "sum(amt)"}))
    assert_same_rows(gold.read().drop(GOLD_TS), [("food", 5.0)])
