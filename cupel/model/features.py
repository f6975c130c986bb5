"""Prepare model inputs from silver rows: range checks, log transforms, scaling and a time-based split."""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    isnan,
    lit,
    log1p,
    stddev_pop,
    struct,
    when,
)

from cupel.functions.columns import all_of
from cupel.functions.times import time_literal
from cupel.operators.frames import local_frame
from cupel.operators.ordering import value_at_rank

# Feature columns in model input order, the subset transformed with log1p, and the label column.
FEATURES = ("amt", "lat", "long", "city_pop", "unix_time", "merch_lat", "merch_long")
LOG_FEATURES = ("amt", "city_pop")
LABEL = "is_fraud"

TRAIN_PERCENT = 80


def range_rules() -> dict[str, Column]:
    """Return per-column range checks for a valid transaction. Spark orders NaN above every number."""
    return {
        "amt": (col("amt") > 0) & ~isnan("amt"),
        "lat": col("lat").between(-90, 90),
        "long": col("long").between(-180, 180),
        "merch_lat": col("merch_lat").between(-90, 90),
        "merch_long": col("merch_long").between(-180, 180),
        "unix_time": col("unix_time") > 0,
    }


def is_scorable() -> Column:
    """Return a predicate for rows whose features are all present and in range."""
    return all_of(range_rules().values()) & (col("city_pop") >= 0)


def filter_complete_rows(silver: DataFrame) -> DataFrame:
    """Keep rows with valid features and a binary label."""
    return silver.filter(is_scorable() & col(LABEL).isin(0, 1))


def unscaled_features() -> list[Column]:
    return [
        log1p(name) if name in LOG_FEATURES else col(name).cast("double")
        for name in FEATURES
    ]


@dataclass(frozen=True)
class Scaler:
    """Per-feature mean and population standard deviation, and the number of rows they were fitted on."""

    means: tuple[float, ...]
    scales: tuple[float, ...]
    row_count: int | None = None

    @classmethod
    def fit(cls, df: DataFrame) -> Scaler:
        """Fit in a single aggregation. A constant feature gets its exact value as the mean and a scale of 1."""
        agg_exprs = (
            struct(avg(x), stddev_pop(x), F.min(x)) for x in unscaled_features()
        )
        count, *stats = df.agg(F.count("*"), *agg_exprs).first()
        means = tuple(
            mean if stddev else minimum or 0.0 for mean, stddev, minimum in stats
        )
        return cls(means, tuple(stddev or 1.0 for _, stddev, _ in stats), count)

    def rounded(self) -> Scaler:
        """Return a copy rounded to about 1e-7 of each scale, since the low-order bits depend on row order."""
        steps = [2.0 ** (math.frexp(scale)[1] - 24) for scale in self.scales]
        means, scales = (
            tuple(
                round(value / step) * step
                for value, step in zip(values, steps, strict=True)
            )
            for values in (self.means, self.scales)
        )
        return replace(self, means=means, scales=scales)

    def standardized(self) -> list[Column]:
        """Return the standardized ``z_<feature>`` columns, computed from the raw columns."""
        feature_params = zip(
            FEATURES, unscaled_features(), self.means, self.scales, strict=True
        )
        return [
            ((value - mean) / scale).alias(f"z_{name}")
            for name, value, mean, scale in feature_params
        ]

    def as_frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature in model input order, or no rows if fitted on empty input."""
        feature_params = (
            zip(FEATURES, self.means, self.scales, strict=True)
            if self.row_count != 0
            else ()
        )
        return local_frame(
            spark,
            [
                (number, name, self.row_count, mean, scale)
                for number, (name, mean, scale) in enumerate(feature_params, 1)
            ],
            "feature_no int, feature string, row_count bigint, mean_value double, scale_value double",
        )


class ClassCounts(NamedTuple):
    train_rows: int
    train_frauds: int
    val_rows: int
    val_frauds: int

    @property
    def pos_weight(self) -> float | None:
        """The positive class weight that balances fraud and non-fraud rows in the training set."""
        return (
            (self.train_rows - self.train_frauds) / self.train_frauds
            if self.train_frauds
            else None
        )

    @property
    def can_train(self) -> bool:
        return 0 < self.train_frauds < self.train_rows


class ModelData:
    """The complete rows of a silver table, split chronologically so that validation never precedes training.

    The scaler, split and class counts trigger Spark jobs, so each is computed lazily and cached.
    """

    def __init__(self, silver: DataFrame, train_percent: int = TRAIN_PERCENT):
        self.spark = silver.sparkSession
        self.rows = filter_complete_rows(silver)
        self._train_percent = train_percent

    @cached_property
    def scaler(self) -> Scaler:
        """The scaler fitted on all complete rows. To avoid validation leakage, fit one on ``training`` instead."""
        return Scaler.fit(self.rows)

    @cached_property
    def is_training(self) -> Column:
        """True for exactly the first ``train_percent`` percent of rows (rounded down) by time (nulls last), then key.

        Only the last training row has to be looked up. The split is then a predicate pushed down to the scan.
        """
        total_rows = self.scaler.row_count
        train_size = total_rows * self._train_percent // 100
        if train_size == 0:
            return lit(False)
        event_ts = col("event_ts")
        key = col("trans_num")
        boundary = value_at_rank(
            self.rows,
            struct(event_ts.isNull().alias("untimed"), event_ts, key),
            train_size,
            total_rows,
        )
        key_in_range = (
            key.isNull()
            if boundary.trans_num is None
            else key.isNull() | (key <= boundary.trans_num)
        )
        if boundary.untimed:
            return event_ts.isNotNull() | key_in_range
        cutoff = time_literal(boundary.event_ts)
        return event_ts.isNotNull() & (
            (event_ts < cutoff) | ((event_ts == cutoff) & key_in_range)
        )

    @cached_property
    def counts(self) -> ClassCounts:
        flags = self.rows.select(
            self.is_training.alias("trains"), (col(LABEL) == 1).alias("fraud")
        )
        is_train = col("trains")
        is_fraud = col("fraud")
        return ClassCounts(
            *flags.agg(
                *map(
                    count_if,
                    (is_train, is_train & is_fraud, ~is_train, ~is_train & is_fraud),
                )
            ).first()
        )

    @property
    def training(self) -> DataFrame:
        return self.rows.filter(self.is_training)

    @property
    def validation(self) -> DataFrame:
        return self.rows.filter(~self.is_training)

    def split_name(self) -> Column:
        return (
            when(self.is_training, "train").otherwise("validation").alias("split_name")
        )

    def row_weight(self) -> Column:
        return (
            when(col(LABEL) == 0, 1.0)
            .otherwise(self.counts.pos_weight)
            .alias("row_weight")
        )

    def feature_table(self) -> DataFrame:
        """Return each row's key, split name, label, class weight and standardized features."""
        return self.rows.select(
            "trans_num",
            self.split_name(),
            LABEL,
            self.row_weight(),
            *self.scaler.standardized(),
        )
