"""Tests for table storage and table name resolution."""

from datetime import datetime, timedelta

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from cupel.errors import JobError, TableExistsError
from cupel.operators.frames import local_frame
from cupel.session import run_concurrently
from cupel.sources.lake import Lake, TableName
from tests.compare import assert_same_rows


def make_numbers_df(spark, *values):
    return local_frame(spark, [(value,) for value in values], "n int")


def stored(table):
    """Return the sorted values of column `n`, asserting that a Spark catalog read returns the same values."""
    direct_values, catalog_values = (
        sorted(row.n for row in df.collect())
        for df in (table.read(), table.spark.table(table.name))
    )
    assert direct_values == catalog_values
    return direct_values


@pytest.mark.parametrize(
    ("mode", "expected"), [("append", [1, 2]), ("overwrite", [2]), ("ignore", [1])]
)
def test_write_modes(spark, lake, mode, expected):
    table = lake.table("t")
    table.write(make_numbers_df(spark, 1), mode)
    table.write(make_numbers_df(spark, 2), mode)
    assert stored(table) == expected


def test_error_mode_creates_table_but_fails_if_it_exists(spark, lake):
    table = lake.table("t")
    table.write(make_numbers_df(spark, 1), "error")
    with pytest.raises(TableExistsError):
        table.write(make_numbers_df(spark, 2), "error")
    assert stored(table) == [1]


def test_rejects_unknown_mode_before_writing(spark, lake):
    with pytest.raises(JobError, match="unknown write mode"):
        lake.table("t").write(make_numbers_df(spark, 1), "upsert")
    assert not lake.root.exists()


def test_append_merges_schema_by_column_name(spark, lake):
    table = lake.table("t")
    table.append(local_frame(spark, [(1, "a")], "n int, old string"))
    table.append(local_frame(spark, [("b", 2)], "new string, n int"))
    assert table.read().columns == ["n", "old", "new"]
    assert_same_rows(
        spark.table("t").drop("storage_part"), [(1, "a", None), (2, None, "b")]
    )


def test_append_widens_numeric_types_of_source_or_target(spark, lake):
    table = lake.table("t")
    for df in (
        make_numbers_df(spark, 1),
        local_frame(spark, [(2.5,)], "n double"),
        make_numbers_df(spark, 3),
    ):
        assert table.append(df).count() == 1
    assert (stored(table), table.read().dtypes) == ([1, 2.5, 3], [("n", "double")])


def test_registers_external_catalog_table_in_configured_format(spark, lake):
    Lake(spark, lake.root, "orc").table("cards.silver.t").overwrite(
        make_numbers_df(spark, 1)
    )
    metadata = {
        row.col_name: row.data_type
        for row in spark.sql("DESCRIBE EXTENDED cards_silver.t").collect()
    }
    assert (metadata["Type"], metadata["Provider"]) == ("EXTERNAL", "orc")
    assert spark.newSession().table("spark_catalog.cards_silver.t").collect() == [(1,)]
    with pytest.raises(JobError, match="stored as orc"):
        lake.table("cards.silver.t").append(make_numbers_df(spark, 2))


def test_attach_reregisters_table_dropped_from_catalog(spark, lake):
    lake.table("silver.t").append(make_numbers_df(spark, 1))
    spark.sql("DROP TABLE silver.t")
    lake.attach()
    assert stored(lake.table("silver.t")) == [1]


def test_rejects_overwrite_of_table_created_outside_lake(spark, lake):
    make_numbers_df(spark, 1).write.saveAsTable("default.theirs")
    with pytest.raises(JobError, match="made elsewhere"):
        lake.table("theirs").overwrite(make_numbers_df(spark, 2))
    assert spark.table("theirs").collect() == [(1,)]


def test_retire_removes_only_superseded_data_from_current_run(spark, lake, monkeypatch):
    table = lake.table("t")
    table.overwrite(make_numbers_df(spark, 1))
    monkeypatch.setattr(
        "cupel.sources.storage._OWN_FOLDERS", set()
    )  # Simulate a new run.
    for value in (2, 3, 4):
        table.overwrite(make_numbers_df(spark, value))
    assert (table.retire(writes=0), table.retire(1, timedelta(0))) == (0, 1)
    assert [
        int(folder.parent.name) for folder in table.superseded(0, timedelta(0))
    ] == [3, 1]
    assert stored(table) == [4]


def test_incompatible_type_change_fails_on_append_but_succeeds_on_overwrite(
    spark, lake
):
    table = lake.table("t")
    strings_df = local_frame(spark, [("a",)], "n string")
    table.append(make_numbers_df(spark, 1))
    with pytest.raises(JobError, match="'n' is int"):
        table.append(strings_df)
    assert stored(table) == [1]
    table.overwrite(strings_df)
    assert stored(table) == ["a"]


def test_failed_write_leaves_table_unchanged(spark, lake):
    table = lake.table("t")
    table.append(make_numbers_df(spark, 1))
    failing_df = spark.range(0, 4, 1, 4).select(
        when(col("id") < 3, 0).otherwise(raise_error("lost")).alias("n")
    )
    with pytest.raises(PySparkException):
        table.overwrite(failing_df)
    assert stored(table) == [1]


def test_reader_keeps_snapshot_across_overwrite(spark, lake):
    table = lake.table("t")
    table.append(make_numbers_df(spark, 1))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.select((col("n") + 1).alias("n")))
    assert (snapshot_df.first().n, stored(table)) == (1, [2])


def test_concurrent_appends_all_commit(spark, lake):
    table = lake.table("t")
    staged_writes = [table.stage(make_numbers_df(spark, value)) for value in range(8)]
    run_concurrently(spark, table.append_draft, staged_writes)
    assert (stored(table), table.current().number) == (list(range(8)), 8)


def test_publish_retries_after_concurrent_commit(spark, lake):
    table, base_versions = lake.table("t"), []
    table.append(make_numbers_df(spark, 1))

    def stage_doubled_values(base):
        if not base_versions:
            table.append(make_numbers_df(spark, 2))
        base_versions.append(base.number)
        return table.stage_all(table.read(base).select((2 * col("n")).alias("n")))

    table.publish(stage_doubled_values)
    assert (base_versions, stored(table)) == ([1, 2], [2, 4])


def test_commit_retries_after_rename_conflict(spark, lake, monkeypatch):
    table = lake.table("t")
    original_move_to = type(lake.root).move_to

    def move_after_concurrent_append(folder, destination):
        monkeypatch.undo()
        table.append(make_numbers_df(spark, 2))
        original_move_to(folder, destination)

    monkeypatch.setattr(type(lake.root), "move_to", move_after_concurrent_append)
    table.append(make_numbers_df(spark, 1))
    assert stored(table) == [1, 2]


def test_incremental_read_returns_appended_rows_or_all_rows_after_overwrite(
    spark, lake
):
    table = lake.table("t")
    table.append(make_numbers_df(spark, 1))
    _, offset = table.read_after(None)
    assert table.read_after(offset)[0].isEmpty()
    table.append(make_numbers_df(spark, 2))
    assert_same_rows(table.read_after(offset)[0], [(2,)])
    table.overwrite(make_numbers_df(spark, 1, 3))
    assert_same_rows(table.read_after(offset)[0], [(1,), (3,)])


def test_stage_split_allows_one_empty_output(spark, lake):
    matched_table = lake.table("here")
    unmatched_table = lake.table("there")
    matched_draft, unmatched_draft = matched_table.stage_split(
        make_numbers_df(spark, 1, None), col("n") > 5, unmatched_table
    )
    assert matched_table.read_draft(matched_draft).isEmpty()
    assert_same_rows(unmatched_table.read_draft(unmatched_draft), [(1,), (None,)])


def test_table_names_cannot_cause_path_traversal_or_collisions(spark, lake, tmp_path):
    names = [
        TableName(None, "..", "t"),
        TableName(None, None, "../t"),
        *map(TableName.parse, ("t*", "t", "é t")),
    ]
    for i, name in enumerate(names):
        lake.table(name).append(make_numbers_df(spark, i))
    assert [stored(lake.table(name)) for name in names] == [[0], [1], [2], [3], [4]]
    assert [folder.name for folder in tmp_path.iterdir()] == [lake.root.name]


def test_rejects_missing_table_name(lake):
    with pytest.raises(JobError, match="no name"):
        lake.table(TableName("cards", "gold", None))


def test_read_falls_back_to_catalog_for_table_not_in_lake(spark, lake):
    spark.sql("SELECT TIMESTAMP '2024-05-01 12:00:00+02:00' AS at").write.saveAsTable(
        "default.from_elsewhere"
    )
    df = lake.read(TableName("spark_catalog", "default", "from_elsewhere"))
    assert (df.dtypes, df.first().at) == (
        [("at", "timestamp_ntz")],
        datetime(2024, 5, 1, 10),
    )
    for missing_name in ("default.nowhere", "unknown.default.from_elsewhere"):
        with pytest.raises(JobError, match="does not exist"):
            lake.read(TableName.parse(missing_name))
