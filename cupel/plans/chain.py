"""Entry point for the end-to-end pipeline: landing zone to bronze, silver and gold."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from cupel.operators.frames import local_frame
from cupel.plans.control import (
    ControlTables,
    filter_active,
    parse_feeds,
    parse_gold_jobs,
    parse_silver_jobs,
)
from cupel.plans.jobs import JobResult, run_stage
from cupel.plans.silver import seed_watermarks
from cupel.session import run_concurrently
from cupel.sources.lake import Lake
from cupel.sources.layouts import FeedLayout
from cupel.sources.storage import StoragePath
from cupel.transactions import LAYOUT, REQUIRED_COLUMNS

STAGES = ("bronze", "seed", "silver", "gold")


def run_pipeline(
    lake: Lake,
    control: ControlTables,
    landing_zone: str | StoragePath | None = None,
    *,
    stages: Collection[str] = STAGES,
    layout: FeedLayout = LAYOUT,
    required: Sequence[str] = REQUIRED_COLUMNS,
) -> list[JobResult]:
    """Run the active jobs stage by stage, with each stage reading the previous stage's stored output.

    Relative feed paths resolve against ``landing_zone``, which defaults to the lake root. All state is stored
    in the lake, so an interrupted pipeline can simply be rerun. Gold is published even if silver had no new
    rows, so it catches up after a run that stopped before the gold stage.
    """
    results = []
    if "bronze" in stages:
        jobs = parse_feeds(filter_active(control.bronze))
        results += run_stage(
            lake, jobs, lambda feed: feed.run(lake, landing_zone or lake.root, layout)
        )
    silver_jobs = parse_silver_jobs(filter_active(control.silver))
    if "seed" in stages:
        seed_watermarks(lake, silver_jobs)
    if "silver" in stages:
        results += run_stage(
            lake, silver_jobs, lambda job: job.run(lake, required).batch
        )
    if "gold" in stages:
        jobs = parse_gold_jobs(filter_active(control.gold))
        results += run_stage(lake, jobs, lambda job: job.run(lake))
    return results


def build_run_report(spark: SparkSession, results: Sequence[JobResult]) -> DataFrame:
    """Return one row per job with its status, the number of rows written and, if it could not run, the reason."""

    def build_row(result: JobResult) -> tuple:
        job = result.job
        rows_written = 0 if result.rows is None else result.rows.count()
        return (
            job.stage,
            job.name,
            str(job.target),
            result.status,
            rows_written,
            result.reason,
        )

    return local_frame(
        spark,
        run_concurrently(spark, build_row, results),
        "stage string, job string, target_name string, status string, rows_written bigint, reason string",
    )
