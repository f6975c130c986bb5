"""Fault injection: add data quality issues to a clean export to exercise the cleaning logic.

Each operator only appends copies and numbers them in a new column, where 0 is the unmodified original.
``id_columns`` must together uniquely identify an input row. Sampling depends only on these columns and the
seed, so the faults are independent of input partitioning. Each operator is a single ``explode`` over its
input: it needs no shuffle, and chained operators scan the input once.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    lit,
    make_dt_interval,
    posexplode,
    sequence,
    when,
)

from cupel.functions.columns import column
from cupel.functions.draws import uniform
from cupel.operators.frames import cached
from cupel.operators.ordering import top_per_group

# Default fault settings: how many rows are sampled, how many copies are added, and which values change.
SEED = 42
SAMPLES, SAMPLE_SIZE = 5, 10_000
NULL_PROBABILITY = 0.2
NULLED_COLUMNS = ("merchant", "category")
SKEW_PROBABILITY, SKEW_COPIES = 0.02, 50
CONFLICT_PROBABILITY = 0.1
CONFLICT_COPIES = 10
CONFLICT_FACTOR = 50
LATE_PROBABILITY, MAX_DAYS_LATE = 0.1, 3


def append_sampled_duplicates(
    rows: DataFrame,
    id_columns: Sequence[str],
    *,
    samples: int = SAMPLES,
    size: int = SAMPLE_SIZE,
    seed: int = SEED,
    number_as: str = "sample_no",
) -> DataFrame:
    """Append independent samples of exactly ``size`` distinct rows, or half the input if it has fewer rows.

    Each sample takes the rows with the smallest random values, so only one threshold per sample is needed.
    """
    draws = array(
        *(uniform(id_columns, seed, f"sample {index}") for index in range(samples))
    )
    with cached(rows.select(*map(column, id_columns))) as ids_df:
        total = ids_df.count()
        size = size if total >= size else total // 2
        thresholds = _find_sampling_thresholds(
            ids_df.select(posexplode(draws).alias("sample", "draw")),
            samples,
            size,
            total,
        )
    sample_numbers = (
        when(draws[index] <= threshold, index + 1)
        for index, threshold in sorted(thresholds.items())
    )
    exploded_df = rows.withColumn(number_as, explode(array(lit(0), *sample_numbers)))
    return exploded_df.filter(column(number_as).isNotNull())


def _find_sampling_thresholds(
    draws_df: DataFrame, samples: int, size: int, total_rows: int
) -> dict[int, float]:
    """Find each sample's ``size``-th smallest random value, pre-filtering to avoid sorting every row."""
    thresholds: dict[int, float] = {}
    expected_candidates = size + 6 * math.sqrt(size) + 20
    while size and len(thresholds) < samples:
        candidates_df = draws_df.filter(col("draw") < expected_candidates / total_rows)
        ranked_df = top_per_group(
            candidates_df, ["sample"], [col("draw")], size, "rank"
        )
        thresholds = dict(
            ranked_df.filter(col("rank") == size).select("sample", "draw").collect()
        )
        expected_candidates *= 2
    return thresholds


def _append_copies(
    rows: DataFrame,
    id_columns: Sequence[str],
    fault: str,
    probability: float,
    copies: int,
    seed: int,
    number_as: str,
) -> DataFrame:
    is_sampled = uniform(id_columns, seed, fault) < probability
    return rows.withColumn(
        number_as, explode(sequence(lit(0), when(is_sampled, copies).otherwise(0)))
    )


def append_null_copies(
    rows: DataFrame,
    id_columns: Sequence[str],
    *,
    probability: float = NULL_PROBABILITY,
    null_columns: Sequence[str] = NULLED_COLUMNS,
    seed: int = SEED,
    number_as: str = "copy_no",
) -> DataFrame:
    """Append one copy of each sampled row with ``null_columns`` set to null."""
    exploded_df = _append_copies(
        rows, id_columns, "null", probability, 1, seed, number_as
    )
    return exploded_df.withColumns(
        {name: when(column(number_as) == 0, column(name)) for name in null_columns}
    )


def append_skew_copies(
    rows: DataFrame,
    id_columns: Sequence[str],
    *,
    probability: float = SKEW_PROBABILITY,
    copies: int = SKEW_COPIES,
    seed: int = SEED,
    number_as: str = "copy_no",
) -> DataFrame:
    """Append many exact duplicates of a few rows to create hot keys."""
    return _append_copies(
        rows, id_columns, "skew", probability, copies, seed, number_as
    )


def append_conflicting_copies(
    rows: DataFrame,
    id_columns: Sequence[str],
    *,
    probability: float = CONFLICT_PROBABILITY,
    copies: int = CONFLICT_COPIES,
    amount: str = "amt",
    factor: float = CONFLICT_FACTOR,
    seed: int = SEED,
    number_as: str = "copy_no",
) -> DataFrame:
    """Append copies of each sampled row with the same key and the amount multiplied by ``factor``."""
    exploded_df = _append_copies(
        rows, id_columns, "conflict", probability, copies, seed, number_as
    )
    return exploded_df.withColumn(
        amount, column(amount) * when(column(number_as) > 0, factor).otherwise(1)
    )


def append_late_copies(
    rows: DataFrame,
    id_columns: Sequence[str],
    *,
    probability: float = LATE_PROBABILITY,
    max_days: int = MAX_DAYS_LATE,
    time_column: str = "event_ts",
    seed: int = SEED,
    number_as: str = "copy_no",
) -> DataFrame:
    """Append one copy of each sampled row, backdated by 1 to ``max_days`` days (recorded in ``days_late``)."""
    days_late = (uniform(id_columns, seed, "days late") * max_days).cast("int") + 1
    return (
        _append_copies(rows, id_columns, "late", probability, 1, seed, number_as)
        .withColumn("days_late", when(column(number_as) > 0, days_late).otherwise(0))
        .withColumn(time_column, column(time_column) - make_dt_interval("days_late"))
    )


FAULT_STAGES = (
    append_sampled_duplicates,
    append_null_copies,
    append_skew_copies,
    append_conflicting_copies,
    append_late_copies,
)


def inject_faults(
    rows: DataFrame, id_columns: Sequence[str], *, seed: int = SEED
) -> DataFrame:
    """Apply ``FAULT_STAGES`` in order, recording in ``stage`` which one added each row (0 for originals).

    Each stage samples from the previous stage's output. Earlier copy numbers are added to the ID columns
    so that identical copies are sampled independently.
    """
    dirty_df = rows
    id_columns = list(id_columns)
    stage = lit(0)
    for stage_number, inject_fault in enumerate(FAULT_STAGES, start=1):
        copy_column = f"_copy_{stage_number}"
        dirty_df = inject_fault(dirty_df, id_columns, seed=seed, number_as=copy_column)
        id_columns.append(copy_column)
        stage = when(col(copy_column) > 0, stage_number).otherwise(stage)
    return dirty_df.select(*map(column, rows.columns), stage.alias("stage"))
