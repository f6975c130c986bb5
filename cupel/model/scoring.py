"""Persist a fraud network and its scaler as a table row, and use them to score raw transactions."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, exp, lit, when

from cupel.errors import JobError
from cupel.model import network
from cupel.model.features import FEATURES, Scaler, is_scorable
from cupel.operators.frames import local_frame
from cupel.sources.catalog import TableVersion
from cupel.sources.tables import StagedWrite, Table

MODEL_SCHEMA = """model_version bigint, features array<string>, scaler_mean array<double>,
    scaler_scale array<double>, w1 array<array<double>>, b1 array<double>, w2 array<array<double>>,
    b2 array<double>, w3 array<double>, b3 double"""


def probability(logit: Column) -> Column:
    return 1 / (1 + exp(-logit))


@dataclass(frozen=True, eq=False)
class FraudModel:
    """The feature scaler and network parameters needed to score a raw transaction."""

    scaler: Scaler
    parameters: np.ndarray
    version: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> FraudModel:
        """Deserialize a stored model, raising ``JobError`` if its feature list, shapes or values are invalid."""
        if tuple(row.features) != FEATURES:
            raise JobError(
                f"model {row.model_version} takes {row.features}, not {list(FEATURES)}"
            )
        parameters = np.empty(network.PARAMETER_COUNT)
        scaling = np.empty((2, len(FEATURES)))
        targets = (
            *scaling,
            *(view for layer in network.unpack_layers(parameters) for view in layer),
        )
        stored_arrays = (
            row.scaler_mean,
            row.scaler_scale,
            row.w1,
            row.b1,
            row.w2,
            row.b2,
            [row.w3],
            [row.b3],
        )
        for target, values in zip(targets, stored_arrays, strict=True):
            if (shape := np.array(values, dtype=object).shape) != target.shape:
                raise JobError(
                    f"model {row.model_version} has an array of shape {shape}, not {target.shape}"
                )
            target[:] = np.array(values, dtype=float)
        if not (
            np.isfinite(parameters).all()
            and np.isfinite(scaling).all()
            and (scaling[1] > 0).all()
        ):
            raise JobError(
                f"model {row.model_version} has a missing number or a scale that is not positive"
            )
        return cls(
            Scaler(tuple(row.scaler_mean), tuple(row.scaler_scale)),
            parameters,
            row.model_version,
        )

    def to_row(self) -> tuple:
        """Serialize the model to a row matching ``MODEL_SCHEMA``."""
        (w1, b1), (w2, b2), (w3, b3) = network.unpack_layers(self.parameters)
        weights = (array.tolist() for array in (w1, b1, w2, b2, w3[0], b3[0]))
        return self.version, FEATURES, self.scaler.means, self.scaler.scales, *weights

    def save(self, table: Table) -> FraudModel:
        """Append the model to the table with the next version number and return the versioned model."""
        saved_model = self

        def stage_model(base: TableVersion | None) -> StagedWrite:
            nonlocal saved_model
            latest_version = (
                table.read(base).agg(F.max("model_version")).first()[0]
                if base
                else None
            )
            saved_model = replace(self, version=(latest_version or 0) + 1)
            return table.stage(
                local_frame(table.spark, [saved_model.to_row()], MODEL_SCHEMA)
            )

        table.publish(stage_model)
        return saved_model

    def logit(self) -> Column:
        """Build the logit expression for raw rows. It is null if any feature is missing or invalid."""
        parameters = self.parameters
        compute_logits = network.logits

        def apply_network(*features: pa.Array) -> pa.Array:
            inputs = np.column_stack(
                [feature.to_numpy(zero_copy_only=False) for feature in features]
            )
            return pa.array(
                compute_logits(parameters, np.nan_to_num(inputs, posinf=0, neginf=0))
            )

        # The weights are a fixed 75 kB and are serialized in the UDF closure.
        return when(
            is_scorable(),
            arrow_udf(apply_network, "double")(*self.scaler.standardized()),
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``logit`` and ``score`` (the fraud probability) to a batch or streaming DataFrame."""
        return df.withColumn("logit", self.logit()).withColumn(
            "score", probability(col("logit"))
        )

    def score_table(self, df: DataFrame) -> DataFrame:
        """Return the transaction key, model version, logit and score for each row."""
        version = lit(self.version).cast("bigint").alias("model_version")
        return self.score(df).select("trans_num", version, "logit", "score")


def load_latest_model(models_df: DataFrame) -> FraudModel:
    row = models_df.orderBy(desc("model_version")).first()
    if row is None:
        raise JobError("there is no saved model")
    return FraudModel.from_row(row)


def iter_models(models_df: DataFrame) -> Iterator[FraudModel]:
    return map(FraudModel.from_row, models_df.toLocalIterator())
