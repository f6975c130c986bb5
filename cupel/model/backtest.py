"""Walk-forward backtesting: validate on each month after training on all earlier data."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, trunc

from cupel.functions.times import time_literal
from cupel.model.features import (
    LABEL,
    ClassCounts,
    ModelData,
    Scaler,
    filter_complete_rows,
)
from cupel.model.training import SEED, train
from cupel.operators.frames import local_frame
from cupel.session import run_concurrently
from cupel.sources.tables import Table


class MonthlyFold(ModelData):
    """A fold that validates on one month's complete rows and fits the model and scaler on all earlier ones."""

    def __init__(self, silver: DataFrame, month: date, counts: ClassCounts):
        start = datetime(month.year, month.month, 1)
        end = (start + timedelta(days=31)).replace(day=1)
        super().__init__(silver.filter(col("event_ts") < time_literal(end)))
        self.month = month
        self.counts = counts
        self.is_training = col("event_ts") < time_literal(start)

    @cached_property
    def scaler(self) -> Scaler:
        return Scaler.fit(self.training)


def build_monthly_folds(silver: DataFrame) -> list[MonthlyFold]:
    """Build a fold for each month with complete rows and both classes in its training set, using one scan."""
    timestamped = filter_complete_rows(silver).filter(isnotnull("event_ts"))
    monthly_counts = timestamped.groupBy(
        trunc(col("event_ts").cast("date"), "month")
    ).agg(count("*"), F.sum(LABEL))
    folds, train_rows, train_frauds = [], 0, 0
    for month, val_rows, val_frauds in sorted(monthly_counts.collect()):
        folds.append(
            MonthlyFold(
                silver,
                month,
                ClassCounts(train_rows, train_frauds, val_rows, val_frauds),
            )
        )
        train_rows = train_rows + val_rows
        train_frauds = train_frauds + val_frauds
    return [fold for fold in folds if fold.counts.can_train]


def backtest(silver: DataFrame, model_table: Table, seed: int = SEED) -> DataFrame:
    """Train one network per monthly fold concurrently, save them in month order, and return their final losses."""
    folds = build_monthly_folds(silver)
    report_rows = []
    results = run_concurrently(
        silver.sparkSession, lambda fold: train(fold, seed=seed), folds
    )
    for fold, result in zip(folds, results, strict=True):
        result.model.save(model_table)
        fold_stats = (
            fold.counts.train_rows,
            fold.counts.val_rows,
            fold.counts.pos_weight,
        )
        report_rows.append((fold.month, *fold_stats, *result.losses[-1][1:]))
    schema = "val_month date, train_rows long, val_rows long, pos_weight double, train_loss double, val_loss double"
    return local_frame(silver.sparkSession, report_rows, schema)
