"""Tests for reading landing zone files and writing exports. The malformed records are synthetic."""

import gzip
import json
import math
from datetime import UTC, datetime
from itertools import islice, permutations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from cupel.errors import JobError
from cupel.operators.frames import local_frame
from cupel.plans.bronze import Feed, load_with_quarantine, split_by_required
from cupel.session import create_work_dir
from cupel.sources import landing, layouts
from cupel.sources.archive import Archive, ArchiveRestorer
from cupel.sources.exports import (
    export_read_options,
    read_export,
    replace_export,
    write_export,
)
from cupel.sources.lake import TableName
from cupel.sources.landing import LandingSource
from cupel.sources.layouts import FeedLayout
from tests.compare import assert_same_rows
from tests.rows import day, make_txns_df, land, txn

LAYOUT = FeedLayout(
    types={"id": "bigint", "amt": "double"}, renames={"Unnamed: 0": "id"}
)


@pytest.fixture
def zone(tmp_path):
    return tmp_path / "zone 100% é+"


def read(spark, zone, file_format="csv", layout=LAYOUT, path="feed", **options):
    return LandingSource(spark, str(zone), path, file_format, layout, options).read()


def make_archive(spark, source_file, lines, header="id,amt"):
    schema = "file_id long, source_file string, file_format string, modified_ts timestamp_ntz, header_line string"
    files_df = local_frame(spark, [(1, source_file, "csv", day(1), header)], schema)
    line_rows = [(line_id, 1, line) for line_id, line in enumerate(lines)]
    return Archive(
        files_df,
        local_frame(spark, line_rows, "line_id long, file_id long, line string"),
    )


def test_uses_per_file_headers_and_adds_ingestion_metadata(spark, zone):
    land(
        spark,
        zone / "feed/a b.csv",
        'Unnamed: 0,amt,memo\n1,2.5," x,""y"" "\n\n2,n/a\n3,1,\\,surplus\n',
        1,
    )
    land(spark, zone / "feed/c.csv", "channel,amt,id\nweb,4,5\n", 2)
    land(spark, zone / "feed/notes.txt", "not,part\nof,the feed\n")
    df = read(spark, zone, pathGlobFilter="*.csv").select(
        "id", "amt", "memo", "channel", "ingestion_ts", "source_file"
    )
    expected = [
        (1, 2.5, ' x,"y" ', None, day(1), "feed/a b.csv"),
        (2, None, None, None, day(1), "feed/a b.csv"),
        (3, 1.0, "\\", None, day(1), "feed/a b.csv"),
        (5, 4.0, None, "web", day(2), "feed/c.csv"),
    ]
    assert_same_rows(df, expected)


def test_reads_gzip_files_and_files_with_bom_and_crlf(spark, zone):
    land(spark, zone / "feed/packed.csv.gz", gzip.compress(b",amt\n1,1\n"))
    land(spark, zone / "feed/sheet.csv", "﻿id,amt\r\n2,2\r\n")
    assert_same_rows(
        read(spark, zone).drop("ingestion_ts", "source_file"), [(1, 1.0), (2, 2.0)]
    )


@pytest.mark.parametrize("many_files", [False, True])
def test_header_applies_to_every_split_of_large_file(
    spark, zone, configure, monkeypatch, many_files
):
    configure("spark.sql.files.maxPartitionBytes", "2000")
    if many_files:
        monkeypatch.setattr(landing, "MAX_OPENED_FILES", 1)
        monkeypatch.setattr(layouts, "MAX_BROADCAST_HEADERS", 1)
        monkeypatch.setattr(landing, "MAX_BROADCAST_FILES", 1)
        configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    land(
        spark,
        zone / "feed/a.csv",
        "\nid,amt\n" * 2 + "".join(f"{n},0.5\n" for n in range(1_000)) + "id,amt",
    )
    land(
        spark,
        zone / "feed/b.csv",
        "amt,id\n" + "".join(f"0.5,{n}\n" for n in range(1_000, 2_000)),
    )
    repeated_header_rows = [(None, None)] * 2
    assert_same_rows(
        read(spark, zone).select("id", "amt"),
        [(n, 0.5) for n in range(2_000)] + repeated_header_rows,
    )


def test_reads_many_distinct_headers(spark, zone):
    for file_id, columns in enumerate(islice(permutations(["id", *"abcdef"]), 1_001)):
        (zone / "feed").mkdir(parents=True, exist_ok=True)
        values = (str(file_id) if name == "id" else name for name in columns)
        (zone / "feed" / str(file_id)).write_text(
            f"{','.join(columns)}\n{','.join(values)}"
        )
    assert_same_rows(
        read(spark, zone).select("id", "f"),
        [(file_id, "f") for file_id in range(1_001)],
    )


def test_reads_very_wide_json_record_without_data_loss(spark, zone):
    extra_fields = {f"key {i}": i for i in range(10_001)}
    land(
        spark,
        zone / "feed/a.json",
        f'{{"id": 1, "memo": "sound"}}\n{json.dumps(extra_fields | {"amt": 2})}',
    )
    normal, wide = (
        read(spark, zone, "json").drop("ingestion_ts", "source_file").collect()
    )
    assert (normal, wide[:3], json.loads(wide.other_fields)) == (
        (1, None, "sound", None),
        (None, 2.0, None),
        extra_fields,
    )


def test_malformed_json_line_yields_null_row(spark, zone):
    land(
        spark,
        zone / "feed/a.json",
        '{"Unnamed: 0": 1, "amt": "2.5", "memo": ""}\n\n{"id": 2, "amt": 1\n{"id": 3.5}',
    )
    df = read(spark, zone, "json").select("id", "amt", "memo")
    assert_same_rows(df, [(1, 2.5, None), (None, None, None), (None, None, None)])


def test_infers_undeclared_column_types_across_files(spark, zone):
    land(spark, zone / "feed/a.csv", "n,x,at,note\n1,1,2024-01-01 10:00:00,1\n")
    land(spark, zone / "feed/b.csv", "n,x,at,note\n,2.5,2024-01-02,n/a\n")
    df = read(spark, zone, layout=FeedLayout(infer_others=True))
    assert df.dtypes[:4] == [
        ("n", "bigint"),
        ("x", "double"),
        ("at", "timestamp_ntz"),
        ("note", "string"),
    ]
    assert_same_rows(df.select("n", "x"), [(1, 1.0), (None, 2.5)])


def test_inferred_types_are_stable_except_for_widening_to_double(spark, lake, zone):
    for batch_id, lines in enumerate(("1,1,1,", "2.5,n/a,,7\nx,3,,8", "4,4,4,4")):
        land(spark, zone / f"{batch_id}/a.csv", f"fee,count,sparse,note\n{lines}")
        Feed(
            "payouts",
            str(batch_id),
            "csv",
            TableName.parse("payouts"),
            infer_types=True,
        ).run(lake, str(zone))
    df = spark.table("payouts").select("fee", "count", "sparse", "note")
    assert [dtype for _, dtype in df.dtypes] == ["double", "bigint", "bigint", "string"]
    assert_same_rows(
        df,
        [
            (1.0, 1, 1, None),
            (2.5, None, None, "7"),
            (None, 3, None, "8"),
            (4.0, 4, 4, "4"),
        ],
    )


def test_reader_options_apply_to_files_with_different_headers(spark, zone):
    land(spark, zone / "feed/day=1/a.csv", 'id;memo\n1;"two\nlines"\n')
    land(spark, zone / "feed/day=2/b.csv", "memo;id\n007;2\n")
    df = read(spark, zone, sep=";", multiLine="true").select("id", "memo", "day")
    assert_same_rows(df, [(1, "two\nlines", "1"), (2, "007", "2")])


def test_export_round_trips_through_feed(spark, zone, small_data):
    silver_df = spark.read.parquet(f"{small_data}/silver_txns.parquet").drop(
        "ingestion_ts", "source_file"
    )
    replace_export(silver_df, str(zone / "feed"))
    df = read(
        spark, zone, layout=FeedLayout(dict(silver_df.dtypes)), **export_read_options()
    )
    assert_same_rows(df.select(*silver_df.columns), silver_df)


def test_renames_and_casts_columns_of_single_parquet_file(spark, zone):
    zone.mkdir()
    columns = {
        "Unnamed: 0": pa.array([1], pa.int32()),
        "at": [datetime(2024, 1, 1, tzinfo=UTC)],
    }
    pq.write_table(pa.table(columns), zone / "one.parquet")
    df = read(spark, zone, "parquet", path="one.parquet").drop("ingestion_ts")
    assert df.dtypes[:3] == [
        ("id", "bigint"),
        ("amt", "double"),
        ("at", "timestamp_ntz"),
    ]
    assert_same_rows(df, [(1, None, datetime(2024, 1, 1), "one.parquet")])


def test_reads_files_recursively_and_discovers_partition_columns(spark, zone):
    paths = (
        "b.CSV",
        "c.txt",
        "part-00000",
        "old/d.csv/piece-00000.csv",
        "year=2024/month=06/e",
        "month=a%2Fb/f",
    )
    for file_id, path in enumerate((*paths, "_SUCCESS")):
        land(spark, zone / "feed" / path, f"id\n{file_id}\n")
    rows = sorted(
        read(spark, zone, layout=FeedLayout(infer_others=True))
        .select("id", "year", "month", "source_file")
        .collect()
    )
    assert [row[:3] for row in rows] == [
        *((n, None, None) for n in range(4)),
        (4, 2024, "06"),
        (5, None, "a/b"),
    ]
    assert [row.source_file for row in rows] == [
        f"feed/{path}".removesuffix("/piece-00000.csv") for path in paths
    ]


def test_glob_matches_files_regardless_of_extension(spark, zone):
    land(spark, zone / "feed/cards_1.txt", "id\n1\n")
    land(spark, zone / "feed/kiosk_1.csv", "id\n2\n")
    assert_same_rows(
        read(spark, zone, path="feed/cards_*").select("id", "source_file"),
        [(1, "feed/cards_1.txt")],
    )


def test_feed_without_files_returns_declared_columns(spark, zone):
    df = read(spark, zone)
    assert (df.columns, df.count()) == (["id", "amt", "ingestion_ts", "source_file"], 0)


def test_archive_restore_rejects_path_traversal(spark):
    with pytest.raises(JobError, match="inside the landing zone"):
        ArchiveRestorer(make_archive(spark, "feed/../../a.csv", ["1,1"])).land()


def test_routes_every_line_to_bronze_or_quarantine(spark, lake):
    bronze = lake.table("bronze")
    quarantine = lake.table("quarantine")
    load_with_quarantine(
        make_archive(spark, "a.csv", ["1,2", "", "1", "x,y", '3,""']),
        bronze,
        quarantine,
        LAYOUT,
    )
    assert_same_rows(
        bronze.read(), [(1, 2.0, day(1), "a.csv"), (3, None, day(1), "a.csv")]
    )
    expected = [
        (1, "empty", None, ""),
        (2, "field_count", None, "1"),
        (3, "mistyped", "id", "x,y"),
    ]
    assert_same_rows(quarantine.read().drop("source_file"), expected)


def test_source_columns_do_not_collide_with_quarantine_columns(spark, lake):
    bronze = lake.table("bronze")
    quarantine = lake.table("quarantine")
    archive = make_archive(
        spark,
        "a.csv",
        ["1,a,b,c,d", "x,a,b,c,d"],
        header="id,reason,line,line_id,bad_column",
    )
    load_with_quarantine(archive, bronze, quarantine, LAYOUT)
    assert_same_rows(
        bronze.read().select("id", "reason", "line", "line_id", "bad_column"),
        [(1, *"abcd")],
    )
    assert_same_rows(quarantine.read(), [(1, "a.csv", "mistyped", "id", "x,a,b,c,d")])


def test_missing_required_column_raises(spark, lake):
    with pytest.raises(JobError, match="no column 'receipt'"):
        split_by_required(
            make_txns_df(spark, [txn("a")]),
            ["id", "receipt"],
            lake.table("accepted"),
            lake.table("rejected"),
        )


@given(
    st.lists(
        st.none() | st.text(' ,"\\\n\r\t#né\U0001f600', max_size=5),
        min_size=60,
        max_size=60,
    )
)
@example([None, "", "null", " ", '""', "a\r\nb", "x" * 50_000])
def test_export_round_trips_arbitrary_text(spark, texts):
    df = local_frame(
        spark, zip(texts, reversed(texts), strict=True), "first string, last string"
    )
    export_dir = create_work_dir(spark, "test") / "export"
    write_export(df, export_dir)
    assert_same_rows(read_export(spark, export_dir, df.schema), df)


def test_export_round_trips_doubles_and_timestamps_exactly(spark, tmp_path):
    doubles = [0.1 + 0.2, 5e-324, -math.inf, math.nan, None]
    timestamps = [
        day(1),
        datetime(1582, 10, 10),
        datetime(2024, 1, 1, 0, 0, 0, 1),
        datetime(1969, 1, 1, 0, 0, 0, 500),
        None,
    ]
    df = local_frame(
        spark, zip(doubles, timestamps, strict=True), "x double, at timestamp_ntz"
    )
    write_export(df, str(tmp_path / "export"))
    actual_df = read_export(spark, str(tmp_path / "export"), df.schema)
    assert sorted(map(repr, actual_df.collect())) == sorted(map(repr, df.collect()))


def test_new_export_replaces_previous_export(spark, tmp_path):
    old_df = make_txns_df(spark, [txn("old")])
    new_df = make_txns_df(spark, [txn("new")])
    assert replace_export(old_df, str(tmp_path)) == replace_export(
        new_df, str(tmp_path)
    )
    assert [path.name for path in tmp_path.iterdir()] == ["current"]
    assert_same_rows(
        read_export(spark, str(tmp_path / "current"), new_df.schema), new_df
    )


def test_export_does_not_delete_unmanaged_files(spark, tmp_path):
    land(spark, tmp_path / "current/theirs.csv", "id\n1\n")
    new_df = make_txns_df(spark, [txn("new")])
    assert_same_rows(
        read_export(spark, replace_export(new_df, str(tmp_path)), new_df.schema), new_df
    )
    assert len(list(tmp_path.glob("_replaced-*/theirs.csv"))) == 1
