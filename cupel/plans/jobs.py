"""Run the jobs of a stage, reporting each failure without blocking the other jobs."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import ClassVar, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame

from cupel.errors import JobError
from cupel.session import run_concurrently
from cupel.sources.lake import Lake, TableName

log = logging.getLogger(__name__)

WRITTEN = "written"
SKIPPED = "skipped"
REFUSED = "refused"
FAILED = "failed"


class Job(Protocol):
    """A runnable job defined by a control table row."""

    stage: ClassVar[str]
    name: str | None
    target: TableName

    def reads(self) -> Sequence[TableName]:
        """Return the job's source tables."""


@dataclass(frozen=True, eq=False)
class JobResult:
    """The result of a job: the rows it wrote (as stored), the error it raised, or neither if it was skipped.

    The status is ``refused`` for job configuration errors and ``failed`` for Spark or storage errors.
    """

    job: Job
    rows: DataFrame | None = None
    error: Exception | None = None

    @property
    def status(self) -> str:
        if self.error:
            return REFUSED if isinstance(self.error, JobError) else FAILED
        return SKIPPED if self.rows is None else WRITTEN

    @property
    def reason(self) -> str | None:
        return str(self.error).strip().partition("\n")[0] if self.error else None


def try_run_job(job: Job, run_job: Callable[[Job], DataFrame | None]) -> JobResult:
    """Run a job, capturing job and Spark errors. ``run_job`` returns the written rows, or None for a no-op."""
    try:
        return JobResult(job, run_job(job))
    except (JobError, PySparkException, Py4JJavaError) as error:
        result = JobResult(job, error=error)
        log.warning(
            "%s job %s %s: %s", job.stage, job.name, result.status, result.reason
        )
        return result


def raise_first_failure(results: Iterable[JobResult]) -> None:
    """Raise the first job error, if any. Use this when every job must succeed."""
    for result in results:
        if result.error:
            raise result.error


def raise_on_unexpected_failure(results: Sequence[JobResult]) -> Sequence[JobResult]:
    """Raise the first Spark or storage error so it is not mistaken for an empty result. Allow refused jobs."""
    raise_first_failure(result for result in results if result.status == FAILED)
    return results


def run_stage(
    lake: Lake, jobs: Sequence[Job], run_job: Callable[[Job], DataFrame | None]
) -> list[JobResult]:
    """Run all jobs with the same effect as sequential execution, and return their results in input order.

    Jobs with different targets run concurrently, unless a job reads a table that the stage also writes.
    """
    targets = [lake.path_of(job.target) for job in jobs]
    has_dependencies = not {
        lake.path_of(source) for job in jobs for source in job.reads()
    }.isdisjoint(targets)
    queues = defaultdict(list)
    for index, target in enumerate(targets):
        queues[None if has_dependencies else target].append(index)

    results = {}

    def run_queue(job_indices: list[int]) -> None:
        for index in job_indices:
            results[index] = try_run_job(jobs[index], run_job)

    run_concurrently(lake.spark, run_queue, queues.values())
    return [results[index] for index in range(len(jobs))]
