"""Helpers for building small DataFrames of synthetic transactions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.frames import local_frame
from cupel.sources.storage import StoragePath

SCHEMA = """trans_num string, id bigint, merchant string, category string, amt double, is_fraud int,
    event_ts timestamp_ntz, ingestion_ts timestamp_ntz"""


def day(day_number: int | None) -> datetime | None:
    """Return the timestamp for a day number. Day 1 falls in a DST gap in the test session's time zone."""
    return (
        None
        if day_number is None
        else datetime(2024, 3, 9, 2, 30) + timedelta(days=day_number)
    )


def txn(
    key: str | None,
    amt: float | None = 1.0,
    *,
    event: int | None = 1,
    delivery: int = 1,
    **overrides,
) -> dict:
    """Build a complete bronze row, with the event and ingestion timestamps given as day numbers."""
    values = {
        "trans_num": key,
        "id": 1,
        "merchant": "Mill",
        "category": "food",
        "amt": amt,
        "is_fraud": 0,
    }
    return values | {"event_ts": day(event), "ingestion_ts": day(delivery)} | overrides


def make_txns_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return local_frame(spark, [tuple(row.values()) for row in rows], SCHEMA)


def best_first(row: Mapping) -> tuple:
    """Return a sort key for the standard deduplication order: latest timestamps first, then values, nulls last."""
    time_keys = [
        row[name] and datetime.max - row[name] for name in ("event_ts", "ingestion_ts")
    ]
    tiebreakers = [
        row[name] for name in ("amt", "id", "merchant", "category", "is_fraud")
    ]
    return tuple((value is None, value) for value in time_keys + tiebreakers)


def land(
    spark: SparkSession, path: Path, content: str | bytes, delivery: int = 1
) -> None:
    """Write a landing file and set its modification time to the given delivery day."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    StoragePath.of(spark, str(path)).set_modified(day(delivery))
