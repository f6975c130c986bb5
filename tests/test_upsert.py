"""Tests for deduplicating rows by key and upserting them into a table."""

import math
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, col, lit

from cupel.operators.dedupe import Precedence, deduplicate_by_key
from cupel.operators.frames import local_frame
from cupel.operators.upsert import MatchRule, insert_missing, not_older, upsert
from cupel.sources.datasets import create_empty_lake
from cupel.transactions import CLEANING
from tests.compare import assert_same_rows
from tests.rows import best_first, make_txns_df, txn

BY_KEY = MatchRule(["key"])

transactions = st.builds(
    txn,
    st.sampled_from([None, "", "a", "A", "a "]),
    st.sampled_from([None, -1.0, 2.0]),
    event=st.sampled_from([None, 1, 2]),
    delivery=st.sampled_from([1, 2]),
    id=st.sampled_from([None, 1, 2]),
    merchant=st.sampled_from([None, "", "～", "\U0001f600"]),
    is_fraud=st.sampled_from([None, 0, 1]),
)


def not_older_rule():
    return MatchRule(["key"], not_older("time"))


def time_partition():
    return coalesce(col("time").cast("string"), lit("none"))


def batch(spark, *rows):
    return local_frame(spark, rows, "key string, time int, value string")


@given(st.lists(transactions, min_size=40, max_size=80))
def test_cleaning_keeps_highest_precedence_complete_row_per_key(spark, rows):
    expected_by_key = {}
    for row in sorted(rows, key=best_first):
        if row["merchant"] is not None and row["id"] is not None:
            expected_by_key.setdefault(row["trans_num"], row)
    assert_same_rows(
        CLEANING.apply(make_txns_df(spark, rows)),
        make_txns_df(spark, expected_by_key.values()),
    )


@pytest.mark.parametrize(
    ("kind", "ascending"),
    [
        ("string", ["", " ", "a", "a\0", "a ", "b", "～", "\U0001f600"]),
        ("long", [-(2**63), 0, 2**63 - 1]),
        ("double", [-math.inf, -0.5, 2.0]),
        ("decimal(38, 0)", [Decimal(10**37), Decimal(10**37 + 1)]),
        ("date", [date(1969, 1, 1), date(2024, 1, 1)]),
        ("boolean", [False, True]),
    ],
)
def test_deduplication_orders_versions_by_any_data_type(spark, kind, ascending):
    pairs = enumerate(zip([None, *ascending], ascending, strict=False))
    rows = [
        (key, value, rank) for key, pair in pairs for rank, value in enumerate(pair)
    ]
    versions_df = local_frame(spark, rows, f"key int, value {kind}, rank int")
    deduped_df = deduplicate_by_key(
        versions_df, ["key"], Precedence(latest=("value",), smallest=("rank",))
    )
    assert [row.rank for row in deduped_df.collect()] == [1] * len(ascending)


def test_nearest_zero_keeps_refund_with_smallest_absolute_amount(spark):
    cleaning = replace(
        CLEANING, precedence=Precedence(latest=("event_ts",), nearest_zero=("amt",))
    )
    assert (
        cleaning.apply(
            make_txns_df(spark, [txn("a", -100.0), txn("a", None), txn("a", -2.0)])
        )
        .first()
        .amt
        == -2.0
    )


@given(
    batches=st.lists(
        st.dictionaries(
            st.sampled_from([None, *"abcdef"]),
            st.sampled_from([None, 1, 2, 3]),
            min_size=3,
        ),
        min_size=3,
        max_size=3,
    ),
    keep_newer=st.booleans(),
)
def test_successive_upserts_match_reference_implementation(spark, batches, keep_newer):
    table = create_empty_lake(spark).table("t")
    expected_by_key = {}
    null_key_rows = []
    for batch_id, times_by_key in enumerate(batches):
        rows = [(key, time, f"batch {batch_id}") for key, time in times_by_key.items()]
        upsert(
            table,
            batch(spark, *rows).coalesce(2),
            not_older_rule() if keep_newer else BY_KEY,
            time_partition(),
        )
        for key, time, value in rows:
            if key is None:
                null_key_rows.append((key, time, value))
            elif not (
                keep_newer
                and key in expected_by_key
                and (time or 0) < (expected_by_key[key][1] or 0)
            ):
                expected_by_key[key] = (key, time, value)
    assert_same_rows(
        spark.table(table.name).drop("storage_part"),
        [*expected_by_key.values(), *null_key_rows],
    )


def test_upsert_rewrites_only_changed_partitions(spark, lake):
    table = lake.table("t")
    upsert(
        table,
        batch(
            spark, ("a", 1, "old"), ("b", 2, "old"), ("c", 2, "old"), ("d", 3, "old")
        ),
        BY_KEY,
        time_partition(),
    )

    def upsert_and_get_written_partitions(*rows):
        partitions_before = table.current().parts.items()
        upsert(table, batch(spark, *rows), not_older_rule(), time_partition())
        return sorted(
            name for name, _ in table.current().parts.items() - partitions_before
        )

    assert upsert_and_get_written_partitions(("b", 2, "new")) == ["2"]
    assert upsert_and_get_written_partitions(("d", 1, "stale")) == []
    assert upsert_and_get_written_partitions(("a", 4, "moved"), ("d", 2, "stale")) == [
        "1",
        "4",
    ]
    assert_same_rows(
        spark.table("t").select("key", "value"),
        [("a", "moved"), ("b", "new"), ("c", "old"), ("d", "old")],
    )


@pytest.mark.usefixtures("any_table_size")
def test_upsert_updates_rows_regardless_of_existing_partition_layout(spark, lake):
    table = lake.table("t")
    target_df = spark.range(6_000).selectExpr("id AS key", "1 AS time")
    table.overwrite(target_df.filter("key % 3 = 1"), time_partition())
    table.append(target_df.filter("key % 3 != 1"))
    source_df = spark.range(0, 9_000, 3).selectExpr(
        "id AS key", "int(id % 2 * 2) AS time"
    )
    merge_result = upsert(table, source_df, not_older_rule(), time_partition())

    expected = {key: 2 if key % 6 == 3 else 1 for key in range(6_000)}
    expected |= {key: key % 2 * 2 for key in range(6_000, 9_000, 3)}
    assert_same_rows(table.read(), expected.items())
    assert (merge_result.updated, merge_result.protected) == (1_000, 1_000)


def test_upsert_widens_column_type_in_all_partitions(spark, lake):
    table = lake.table("t")
    upsert(
        table,
        local_frame(
            spark, [("a", 1, 1), ("b", 2, 2)], "key string, time int, fee long"
        ),
        BY_KEY,
        time_partition(),
    )
    upsert(
        table,
        local_frame(spark, [("b", 2, 2.5)], "key string, time int, fee double"),
        BY_KEY,
        time_partition(),
    )
    assert_same_rows(spark.table("t").select("key", "fee"), [("a", 1.0), ("b", 2.5)])


def test_upsert_replaces_entire_matched_row(spark, lake):
    table = lake.table("t")
    upsert(
        table,
        batch(spark, ("a", 1, "old"), ("b", 1, "old")).coalesce(1),
        BY_KEY,
        time_partition(),
    )
    upsert(
        table,
        local_frame(spark, [("web", "a")], "channel string, key string"),
        BY_KEY,
        time_partition(),
    )
    assert_same_rows(table.read(), [("a", None, None, "web"), ("b", 1, "old", None)])


@pytest.mark.usefixtures("any_table_size")
def test_upsert_supports_null_safe_key_matching(spark, lake):
    table = lake.table("t")
    rule = MatchRule(["key", "time"], null_keys_match=lit(True))
    upsert(
        table,
        batch(spark, (None, 1, "old"), ("", 1, "old"), (None, None, "old")),
        rule,
        time_partition(),
    )
    upsert(table, batch(spark, (None, 1, "new")), rule, time_partition())
    assert_same_rows(
        table.read(), [(None, 1, "new"), ("", 1, "old"), (None, None, "old")]
    )


@pytest.mark.usefixtures("any_table_size")
def test_insert_missing_is_idempotent(spark, lake):
    table = lake.table("t")
    source_df = batch(spark, ("a", 2, "new"), (None, 2, "new"))
    table.append(batch(spark, ("a", 1, "old")))
    assert_same_rows(insert_missing(table, source_df, ["key"]), [(None, 2, "new")])
    assert insert_missing(table, source_df, ["key"]).isEmpty()
    assert_same_rows(table.read(), [("a", 1, "old"), (None, 2, "new")])
