"""Spark session setup and the shared directory where jobs store intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from cupel.sources.storage import StoragePath

SHARED_DIR_SETTING = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Avoid repeated compilation: one pipeline run generates more classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Capturing call sites costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Jobs do not depend on these settings and can run in any session."""
    builder = SparkSession.builder.appName("cupel")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_dir(spark: SparkSession) -> StoragePath:
    """Return the directory shared by all executors. Only local mode may fall back to a temporary directory."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    if not configured_dir and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_DIR_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cupel-"))
    return StoragePath.of(spark, configured_dir or sc.getCheckpointDir())


def create_work_dir(spark: SparkSession, purpose: str) -> StoragePath:
    """Create a uniquely named subdirectory of the shared directory that is removed when the application ends."""
    work_dir = get_shared_dir(spark) / f"cupel-{purpose}-{uuid.uuid4().hex}"
    work_dir.make_temporary_folder()
    return work_dir


def run_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Submit independent Spark jobs from a thread pool to keep executors busy between stages."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each task gets its own copy of the caller's job group and tags; threads must not share one.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
