"""A small, fully synthetic edge-case dataset with frequent ties, nulls and malformed text."""

from __future__ import annotations

import csv
import io
import json
import math
import random
import shutil
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Each entry defines an extra job by overriding fields in the first row of a control table.
EDGE_CASE_JOBS = {
    "bronze_ingestion_config": [
        {},
        {"source_path": ""},
        {"source_path": "landing"},
        {"source_path": "landing/cards/"},
        {"source_format": "CSV"},
        {"source_format": "json"},
        {"target_schema": None},
        {"source_path": "landing/kiosk", "write_mode": "error"},
        {"source_path": "landing/kiosk", "write_mode": "Append"},
        {"source_path": "landing/kiosk", "target_table": "kiosk feed/é"},
    ],
    "bronze_to_silver_config": [
        {"business_key": "memo", "target_table_name": None},
        {"business_key": "is_fraud", "source_catalog": "", "is_active": 2},
        {"business_key": "amt"},
        {"business_key": "Trans_Num"},
        {"event_ts_column": "unix_time", "target_table_name": "Silver_Txns"},
        {"source_table_name": "silver_txns", "target_table_name": "watermark_table"},
        {"source_table_name": None},
    ],
    "silver_to_gold_config": [
        {
            "group_by_columns": '["card_id", "card_id"]',
            "metrics": '{"a.b c": "count(memo)"}',
            "target_table_name": "",
        },
        {
            "group_by_columns": "[]",
            "metrics": '{"none": "sum(amt) FILTER (WHERE false)"}',
            "target_table_name": None,
        },
        {"group_by_columns": '["category"]', "target_table_name": "silver_txns"},
        {"source_catalog": None},
        {"source_table_name": "merchant_fraud", "metrics": '{"groups": "count(*)"}'},
        {"metrics": "{}"},
        {"metrics": '{"amount": "amt"}'},
    ],
}

WATERMARK = datetime(2024, 4, 29, 3, 0, 0, 1)
# Every row in these deliveries has a null merchant. One of them is the latest delivery overall.
FAILED_DELIVERIES = (datetime(2024, 5, 16), datetime(2024, 6, 20))
DELIVERIES = (
    datetime(1900, 1, 1),
    datetime(2024, 4, 22),
    WATERMARK,
    datetime(2024, 4, 29, 3, 0, 0, 2),
    datetime(2024, 5, 21),
    datetime(2024, 6, 3),
    *FAILED_DELIVERIES,
)
# Includes timestamps that fall in a DST gap or a DST overlap in some time zones.
EVENT_TIMES = (
    None,
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 30),
    datetime(2024, 3, 16, 23, 59, 59, 999_999),
    datetime(2024, 3, 17),
    datetime(1969, 12, 31, 23, 59, 59, 500_000),
)
# The last two keys sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_KEYS = ("", " ", "a1", "A1", "a1 ", "～", "\U0001f600")
KEYS = (*EDGE_CASE_KEYS, *(f"{i:032x}" for i in range(110)))
TIMESTAMP_STRINGS = (
    "2024-03-10 02:30:00",
    "2024-02-29T23:59:59",
    " 2024-01-05 ",
    "2023-02-29 10:00:00",
    "2024-01-05 24:00:00",
    "2024-1-5",
    "",
)
MEMOS = (
    None,
    "",
    " padded ",
    "null",
    'say "hi", twice',
    "back\\slash\\",
    "two\nlines",
    "\U0001f600" * 5_000,
)

# Raw field values for landing files, most of which are invalid for their column.
RAW_VALUES = {
    "Unnamed: 0": ("1", "2", "-3", "007", "", "+4", "9223372036854775808"),
    "trans_num": KEYS[:25],
    "merchant": ("Mill", " Mill", 'The "Mill", Ltd', "back\\", "#1", ""),
    "category": ("food", "travel", "null"),
    "amt": ("1.5", "2", "-0.25", "1e3", "", "n/a", "NaN", " 1", "1d"),
    "city_pop": ("10", "1.0", ""),
    "is_fraud": ("0", "1", "", "true"),
    "event_ts": (
        "2024-03-10 02:30:00",
        "2024-06-01 00:00:00",
        "2024-06-31 00:00:00",
        "2024-06-01",
        "",
    ),
    "memo": ("", " ", '"', ",", "a\tb"),
    "channel": ("web", "pos", ""),
}
_INITIAL_COLUMNS = tuple(RAW_VALUES)[:-1]
LANDED_FILES = (
    ("landing/cards/first.csv", datetime(2024, 6, 17), _INITIAL_COLUMNS),
    ("landing/cards/100% again+more.csv", datetime(2024, 6, 17), _INITIAL_COLUMNS),
    (
        "landing/cards/reordered é.csv",
        datetime(2024, 7, 1),
        tuple(reversed(RAW_VALUES)),
    ),
    ("landing/cards/narrow.csv", datetime(2024, 11, 3, 5, 30), _INITIAL_COLUMNS[:5]),
    ("landing/kiosk/kiosk.csv", datetime(2024, 7, 1), _INITIAL_COLUMNS),
    ("landing/acquirer/acquirer.json", datetime(2024, 6, 17), tuple(RAW_VALUES)),
    (
        "landing/cards/no lines.csv",
        datetime(2024, 7, 8),
        (*_INITIAL_COLUMNS, "terminal"),
    ),
)
MALFORMED_LINES = {
    "csv": ("", " ", "5", ",,,", "1," * 30),
    "json": (
        "",
        "{}",
        "[]",
        "7",
        "null",
        '{"merchant": "Mi',
        '{"amt": 1} x',
        '{"amt": 2.5, "Unnamed: 0": 8}',
    ),
}


def _generate_transaction(rng: random.Random) -> dict:
    def maybe_edge_case(default: object, *edge_cases: object) -> object:
        return rng.choice(edge_cases) if rng.random() < 0.08 else default

    return {
        "id": rng.randrange(3),
        "trans_date_trans_time": rng.choice(TIMESTAMP_STRINGS),
        "card_id": rng.choice((None, 1, 2, 10, -5)),
        "merchant": rng.choice(("Mill", "mill", "Mill ", "", "Café", "Café")),
        "category": rng.choice(("food", "travel", "", " ")),
        "amt": maybe_edge_case(
            rng.choice((0.25, 3.0, 12.5, 150.0, 625.0)), None, 0.0, -12.5
        ),
        "home_area": rng.choice((None, "north", "south")),
        "lat": maybe_edge_case(rng.uniform(30, 45), None, math.nan, 90.0, 90.5),
        "long": maybe_edge_case(rng.uniform(-110, -80), math.nan, -180.0, -181.0),
        "city_pop": maybe_edge_case(rng.randrange(10_000), None, 0, -1),
        "unix_time": maybe_edge_case(1_710_000_000 + rng.randrange(10**6), None, 0),
        "merch_lat": 40.125,
        "merch_long": maybe_edge_case(rng.uniform(-110, -80), None, 180.0),
        "is_fraud": maybe_edge_case(rng.choice((0, 0, 1)), None, 2),
        "memo": rng.choice(MEMOS),
        "event_ts": rng.choice(EVENT_TIMES),
        "source_file": f"file {rng.randrange(9)}.csv",
    }


def _generate_bronze_rows(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(600):
        row = _generate_transaction(rng)
        row["trans_num"] = rng.choice((None, KEYS[7], KEYS[7], *rng.choices(KEYS, k=4)))
        row["ingestion_ts"] = rng.choice(DELIVERIES)
        if row["ingestion_ts"] in FAILED_DELIVERIES:
            row["merchant"] = None
        if rng.random() < 0.2:
            row[rng.choice(("merchant", "category", "id", "trans_date_trans_time"))] = (
                None
            )
        rows += [row] * rng.choice((1, 1, 2))
    return rows


def _generate_line(
    rng: random.Random, file_format: str, columns: tuple[str, ...]
) -> str:
    values = {name: rng.choice(RAW_VALUES[name]) for name in columns}
    if file_format == "json":
        return json.dumps(values)
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(values.values())
    return buffer.getvalue()


def _generate_landing_files(rng: random.Random) -> tuple[list[dict], list[dict]]:
    files, lines = [], []
    for file_id, (path, modified_ts, columns) in enumerate(LANDED_FILES):
        file_format = path.rpartition(".")[2]
        files.append(
            {
                "file_id": file_id,
                "source_file": path,
                "folder": path.rpartition("/")[0],
                "file_format": file_format,
                "modified_ts": modified_ts,
                "header_line": ",".join(columns) if file_format == "csv" else "",
            }
        )
        if "no lines" not in path:
            raw_lines = [
                *MALFORMED_LINES[file_format],
                *(_generate_line(rng, file_format, columns) for _ in range(40)),
            ]
            raw_lines += [files[-1]["header_line"]]
            lines += [
                {"file_id": file_id, "line": text}
                for text in raw_lines + raw_lines[-2:]
            ]
    return files, [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def _generate_settlements(rng: random.Random) -> tuple[list[dict], list[dict]]:
    """Generate two deliveries with schema drift: integers first, then mixed types under a different header."""
    deliveries = {
        "payout_id,revision,merchant,fee": (
            ("1", "2", "3", "04"),
            ("9", "10", ""),
            ("Mill", " "),
            ("5", "-1", ""),
        ),
        "fee,merchant,payout_id,revision,rate": (
            ("2.5", "n/a", "3"),
            ('"a,b"', ""),
            "45x",
            ("1", "1.5", "?"),
        ),
    }
    files, lines = [], []
    for file_id, (header, values) in enumerate(deliveries.items()):
        path = f"landing/settlements/year=2024/month=0{6 + file_id}/payouts"
        modified_ts = LANDED_FILES[2 + file_id][1]
        files.append(
            {
                "file_id": file_id,
                "source_file": path,
                "modified_ts": modified_ts,
                "header_line": header,
            }
        )
        raw_lines = [
            "",
            header * file_id,
            "7",
            *(",".join(map(rng.choice, values)) for _ in range(20)),
        ]
        lines += [{"file_id": file_id, "line": text} for text in raw_lines]
    return files, [line | {"line_id": line_id} for line_id, line in enumerate(lines)]


def write_edge_case_dataset(
    output_dir: Path, control_from: Path, seed: int = 0
) -> None:
    """Write all tables, reusing the schemas, base job configs and models of the ``control_from`` dataset."""
    rng = random.Random(seed)
    files, lines = _generate_landing_files(rng)
    load_timestamps = {
        "ingestion_ts": datetime(2024, 4, 22),
        "silver_ingestion_ts": datetime(2024, 4, 23),
    }
    watermarks = [
        ("1", WATERMARK),
        ("1", WATERMARK),
        ("1", None),
        ("2", DELIVERIES[5]),
        ("03", WATERMARK),
        ("5", None),
        (None, WATERMARK),
    ]
    tables = {
        "source_txns": [
            _generate_transaction(rng)
            | {"id": row_id, "trans_num": key, "amt": rng.choice((-2.5, 0.0, 7.25))}
            for row_id, key in enumerate(KEYS)
        ],
        "bronze_txns": _generate_bronze_rows(rng),
        "silver_txns": [
            _generate_transaction(rng) | load_timestamps | {"trans_num": key}
            for key in KEYS[:80]
        ],
        "landing_files": files,
        "landing_lines": lines,
        "watermark_table": [
            {"pipeline_id": pipeline_id, "last_ingestion_ts": ts}
            for pipeline_id, ts in watermarks
        ],
    }
    tables["settlement_files"], tables["settlement_lines"] = _generate_settlements(rng)
    arrivals = {
        1: datetime(2024, 6, 17, 0, 0, 1),
        2: LANDED_FILES[3][1],
        6: datetime(2024, 6, 1),
    }
    tables["landing_arrivals"] = [
        {"file_id": file_id, "arrived_ts": ts} for file_id, ts in arrivals.items()
    ]
    for name, overrides in EDGE_CASE_JOBS.items():
        base_jobs = pq.read_table(control_from / f"{name}.parquet").to_pylist()
        tables[name] = base_jobs + [
            base_jobs[0] | {"pipeline_id": i} | override
            for i, override in enumerate(overrides, 100)
        ]
    for name, rows in tables.items():
        schema = pq.read_schema(control_from / f"{name}.parquet")
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    shutil.copyfile(
        control_from / "saved_models.parquet", output_dir / "saved_models.parquet"
    )
