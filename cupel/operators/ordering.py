"""Exact order-dependent operations that avoid sending a whole table or a skewed group to a single task."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    asc_nulls_first,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    rand,
    row_number,
    size,
    sort_array,
    split,
    struct,
    to_date,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from cupel.functions.columns import column, count_weighted
from cupel.functions.draws import uniform
from cupel.functions.times import time_literal
from cupel.operators.frames import local_frame, materialize

# Maximum number of values sorted in a single task when looking up a rank.
SORT_LIMIT = 100_000
# Skewed groups are split into slices of about this size, using at most MAX_SPLIT_POINTS across all groups.
ROWS_PER_SLICE = 25_000
MAX_SPLIT_POINTS = 16_384
# A group with fewer sampled split points is barely larger than one slice, so it is not split.
_MIN_SPLIT_POINTS_PER_GROUP = 3


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows per group, ranked from 1. Spark applies the limit before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, rank).filter(col(rank_col) <= limit)


def cumulative_over_time(
    df: DataFrame,
    time_col: str,
    aggs: Mapping[str, Callable[[str], Column]],
    *,
    with_own: bool = True,
) -> DataFrame:
    """Replace each column in ``aggs`` with its cumulative aggregate, including the current row if ``with_own``.

    ``time_col`` must be unique, and null sorts first. Each aggregate must accept its own output as input, as sums,
    maxima and sketch unions do. Days are processed in parallel, each starting from the aggregate of all previous
    days, so only one row per day goes through a single-partition window. ``df`` is read twice.
    """
    dated_df = df.withColumns({"_day": to_date(column(time_col)), "_is_row": lit(True)})
    daily_df = dated_df.groupBy("_day").agg(
        *(agg_fn(name).alias(name) for name, agg_fn in aggs.items())
    )
    daily_window = Window.orderBy("_day")
    day_end_df = daily_df.withColumns(
        {name: agg_fn(name).over(daily_window) for name, agg_fn in aggs.items()}
    )
    day_start_df = day_end_df.withColumns(
        {name: lag(name).over(daily_window) for name in aggs}
    )
    intraday_window = Window.partitionBy("_day").orderBy(
        asc_nulls_first("_is_row"), column(time_col)
    )
    running_window = intraday_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow if with_own else -1
    )
    return (
        dated_df.unionByName(day_start_df, allowMissingColumns=True)
        .withColumns(
            {name: agg_fn(name).over(running_window) for name, agg_fn in aggs.items()}
        )
        .filter("_is_row")
        .drop("_day", "_is_row")
    )


def value_at_rank(
    df: DataFrame,
    value: Column,
    rank: int,
    row_count: int,
    *,
    sort_limit: int = SORT_LIMIT,
) -> Any:
    """Return the ``rank``-th smallest value (1-based) of ``row_count`` rows. Values may be structs, but not null.

    Uses Floyd-Rivest selection (1975). A sample gives lower and upper bounds for the value. One scan then counts
    the values below the bounds and keeps those between them, and the search repeats until few enough remain to
    sort. Sampling affects only performance: the result is exact, and only about 2% of the values are shuffled.
    """
    if not 1 <= rank <= row_count:
        raise ValueError(f"rank {rank} is not among {row_count} rows")
    values_df = df.select(value.alias("value"))
    value = col("value")
    data_type = values_df.schema["value"].dataType
    for attempt in itertools.count():
        if row_count <= sort_limit:
            return values_df.orderBy(value).offset(rank - 1).first().value
        bounds = _estimate_rank_bounds(
            values_df, rank, row_count, sample_size=sort_limit, seed=attempt
        )
        if bounds.low is None:
            continue
        low = _literal(bounds.low, data_type)
        high = _literal(bounds.high, data_type)
        in_bounds_df, (num_lt_low, num_le_low, num_lt_high, num_le_high) = (
            _filter_to_bounds(values_df, low, high)
        )
        if rank <= num_lt_low:
            values_df = values_df.filter(value < low)
            row_count = num_lt_low
        elif rank <= num_le_low:
            return bounds.low
        elif rank <= num_lt_high:
            values_df = in_bounds_df
            rank = rank - num_le_low
            row_count = num_lt_high - num_le_low
        elif rank <= num_le_high:
            return bounds.high
        else:
            values_df = values_df.filter(value > high)
            rank = rank - num_le_high
            row_count = row_count - num_le_high


def _filter_to_bounds(
    values_df: DataFrame, low: Column, high: Column
) -> tuple[DataFrame, Row]:
    """Return the values strictly between the bounds and the counts ``<`` and ``<=`` each bound, in one scan."""
    value = col("value")
    flags = array(value < low, value <= low, value < high, value <= high).alias("sides")
    freq_df = materialize(
        values_df.groupBy(
            flags, when((value > low) & (value < high), value).alias("value")
        ).count()
    )
    counts = freq_df.agg(
        *(count_weighted(col("sides")[i], "count") for i in range(4))
    ).first()
    repeated_values = array_repeat(value, col("count").cast("int"))
    return (
        freq_df.filter(value.isNotNull()).select(
            explode(repeated_values).alias("value")
        ),
        counts,
    )


def _estimate_rank_bounds(
    values_df: DataFrame, rank: int, row_count: int, sample_size: int, seed: int
) -> Row:
    """Return the sampled values three standard deviations below and above the rank's expected position."""
    fraction = sample_size / row_count
    sample_df = values_df.filter(rand(seed) < fraction)
    sorted_values = sort_array(collect_list("value"))

    def value_at(position: float) -> Column:
        return get(
            sorted_values, least(lit(max(int(position), 0)), size(sorted_values) - 1)
        )

    centre = rank * fraction
    margin = 3 * math.sqrt(sample_size)
    return sample_df.agg(
        value_at(centre - margin).alias("low"), value_at(centre + margin).alias("high")
    ).first()


def _literal(value: object, data_type: DataType) -> Column:
    if isinstance(value, Row):
        return struct(
            *(
                _literal(value[field.name], field.dataType).alias(field.name)
                for field in data_type
            )
        )
    return (
        time_literal(value)
        if isinstance(value, datetime)
        else lit(value).cast(data_type)
    )


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    count_cols: Sequence[str],
    *,
    sample_from: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute running totals per group by ascending ``order_col``, which must be non-null and unique per group.

    Adds ``next_<order_col>`` and, for each of ``count_cols``, ``<count>_through`` (the sum up to and
    including the current row) and ``<count>_total`` (the sum over the group).

    A plain window would send a whole group to one task. Instead, skewed groups are split into slices at sampled
    order values. Each slice is windowed independently, then adjusted using one summary row per slice.
    If ``df`` is an aggregate, pass its input as ``sample_from`` to avoid computing it just for the sample.
    """
    split_points = _sample_split_points(
        df if sample_from is None else sample_from, keys, order_col, rows_per_slice
    )
    if not split_points:
        return _apply_running_window(df, keys, order_col, count_cols)

    sliced_df = _with_slices(df, keys, order_col, split_points)
    slice_totals_df = (
        sliced_df.filter(isnotnull("_hot_group"))
        .groupBy("_hot_group", "_slice")
        .agg(
            F.min(column(order_col)).alias("_first"),
            *(F.sum(name).alias(f"_{name}") for name in count_cols),
        )
    )
    offsets_df = _apply_running_window(
        slice_totals_df, ["_hot_group"], "_first", [f"_{name}" for name in count_cols]
    )
    adjusted_cols = {
        f"next_{order_col}": coalesce(column(f"next_{order_col}"), "next__first")
    }
    for name in count_cols:
        slice_offset = coalesce(col(f"_{name}_through") - col(f"_{name}"), lit(0))
        adjusted_cols[f"{name}_through"] = col(f"{name}_through") + slice_offset
        adjusted_cols[f"{name}_total"] = coalesce(f"_{name}_total", f"{name}_total")
    # The offsets are safe to broadcast: there are fewer than 2 * MAX_SPLIT_POINTS slices.
    joined_df = _apply_running_window(
        sliced_df, [*keys, "_slice"], order_col, count_cols
    ).join(broadcast(offsets_df), ["_hot_group", "_slice"], "left")
    return joined_df.withColumns(adjusted_cols).drop(*offsets_df.columns)


def _apply_running_window(
    df: DataFrame, keys: Sequence[str], order_col: str, count_cols: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*map(column, keys)).orderBy(column(order_col))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    exprs = {f"next_{order_col}": lead(column(order_col)).over(window)}
    for name in count_cols:
        exprs |= {
            f"{name}_through": F.sum(name).over(running_window),
            f"{name}_total": F.sum(name).over(full_window),
        }
    return df.withColumns(exprs)


def _sample_split_points(
    df: DataFrame, keys: Sequence[str], order_col: str, rows_per_slice: int
) -> list[Row]:
    """Return each skewed group's keys and sorted split points, with at most MAX_SPLIT_POINTS in total."""
    sample_score = uniform([*keys, order_col], 0, "cuts")
    sample_df = (
        df.select(*map(column, (*keys, order_col)))
        .filter(sample_score < 1 / rows_per_slice)
        .distinct()
    )
    return (
        sample_df.orderBy(sample_score)
        .limit(MAX_SPLIT_POINTS)
        .groupBy(*map(column, keys))
        .agg(sort_array(collect_list(column(order_col))).alias("_cuts"))
        .filter(size("_cuts") >= _MIN_SPLIT_POINTS_PER_GROUP)
        .collect()
    )


def _with_slices(
    df: DataFrame, keys: Sequence[str], order_col: str, split_points: Sequence[Row]
) -> DataFrame:
    """Add a ``_hot_group`` index and, by binary search, a ``_slice`` index. Both are null for non-skewed groups."""
    all_points, spans = [], []
    for group_id, (*key_values, group_points) in enumerate(split_points):
        spans.append(
            (
                tuple(key_values),
                group_id,
                len(all_points),
                len(all_points) + len(group_points),
            )
        )
        all_points += group_points
    group_type = StructType([df.schema[key] for key in keys])
    schema = StructType.fromDDL("_hot_group int, _start int, _end int")
    skewed_groups_df = local_frame(
        df.sparkSession, spans, StructType([StructField("_group", group_type), *schema])
    )
    # Pass the split points as one string literal, since building thousands of separate literals takes seconds.
    points = split(lit(",".join(map(str, all_points))), ",").cast(
        ArrayType(df.schema[order_col].dataType)
    )

    def advance(position: Column, step: Column) -> Column:
        can_advance = (position + step <= col("_end")) & (
            get(points, position + step - 1) <= column(order_col)
        )
        return when(can_advance, position + step).otherwise(position)

    steps = lit([1 << bit for bit in reversed(range(len(all_points).bit_length()))])
    return (
        df.join(
            broadcast(skewed_groups_df),
            struct(*map(column, keys)) == col("_group"),
            "left",
        )
        .withColumn(
            "_slice",
            when(isnotnull("_start"), aggregate(steps, col("_start"), advance)),
        )
        .drop("_group", "_start", "_end")
    )


def median_per_group(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    median_col: str,
    *,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Compute the exact median of each group's non-null values. Spark's ``median`` holds a group in memory."""
    non_null_df = df.filter(column(value_col).isNotNull())
    freq_df = non_null_df.groupBy(*map(column, (*keys, value_col))).agg(
        count("*").alias("rows")
    )
    totals_df = running_totals(
        freq_df,
        keys,
        value_col,
        ["rows"],
        sample_from=non_null_df,
        rows_per_slice=rows_per_slice,
    )
    running_count = col("rows_through")
    total_count = col("rows_total")
    is_middle = (2 * running_count >= total_count) & (
        2 * (running_count - col("rows")) <= total_count
    )
    return (
        totals_df.filter(is_middle)
        .groupBy(*map(column, keys))
        .agg(avg(column(value_col)).alias(median_col))
    )
